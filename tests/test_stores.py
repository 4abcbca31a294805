"""Tests for store compaction, read efficiency, incremental reads, imports and idempotent batch writes."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest

from reviewtone import storage
from reviewtone.operators.reports import FEEDS, dashboard_feeds
from reviewtone.plans.reports import publish_dashboard_feeds
from reviewtone.schemas import MESSAGE_SCHEMA, RECORD_COLUMNS
from reviewtone.sources import batches, stores
from reviewtone.sources.batches import BatchTable, Snapshots
from reviewtone.sources.deliveries import MessageTable, read_duplicate_candidates
from reviewtone.sources.importing import import_store, read_with_origins
from reviewtone.sources.stores import KeyedTable, open_records
from reviewtone.streaming.feeds import FeedKeeper
from reviewtone.streaming.runner import StreamJob
from tests.scenes import POSITIVE_REVIEW, crash_and_resume, fail_once_sink, ids
from tests.support import START, make_table_df, message, get_physical_plan


def records(spark, *sentiments: float, day: int = 0):
    predictions = [
        {
            "predicted_sentiment": sentiment,
            "prediction_timestamp": START + timedelta(days=day),
        }
        for sentiment in sentiments
    ]
    return make_table_df(spark, "prediction_log", predictions).select(*RECORD_COLUMNS)


def published(feeds_dir) -> dict[str, str]:
    return {feed: (feeds_dir / f"{feed}.json").read_text() for feed in FEEDS}


def test_small_batches_are_compacted_and_read_without_file_listing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "ROLL_AFTER", 3)
    table = BatchTable(spark, str(tmp_path), "id bigint")
    for row_id in range(11):
        table.write(
            spark.range(row_id, row_id + 1, numPartitions=1).selectExpr(
                "id", "'kept' AS extra"
            ),
            2 * row_id,
        )
    monkeypatch.delattr(storage, "find")
    assert sorted(table.read().collect()) == [
        (row_id, 2 * row_id) for row_id in range(11)
    ]
    assert len(table.read().inputFiles()) == 3
    assert sorted(row.id for row in table.read(first=3, end=10).collect()) == [2, 3, 4]
    assert (
        BatchTable(spark, str(tmp_path), "extra string")
        .read()
        .filter("extra = 'kept'")
        .count()
        == 11
    )


def test_compaction_bounds_directory_count_over_thousands_of_batches(
    spark, tmp_path, monkeypatch
):
    table, parts = BatchTable(spark, str(tmp_path)), []
    monkeypatch.setattr(
        table,
        "_roll",
        lambda to_compact, _: [
            batches.Part(
                to_compact[0].first, to_compact[-1].last, to_compact[0].level + 1
            )
        ],
    )
    for batch_id in range(17_280):
        parts = table._tidy([*parts, batches.Part(batch_id, batch_id)], table.schema)
        assert len(parts) <= 3 * batches.ROLL_AFTER
    assert [
        batch_id for part in parts for batch_id in range(part.first, part.last + 1)
    ] == list(range(17_280))


def test_batch_retry_after_compaction_is_idempotent(scene, monkeypatch):
    monkeypatch.setattr(batches, "ROLL_AFTER", 2)
    for message_id in range(4):
        scene.send(message(message_id, POSITIVE_REVIEW))
    table = scene.table("received", MESSAGE_SCHEMA)
    crash_and_resume(
        StreamJob(scene.stream(), fail_once_sink(table.write, at=2), scene.checkpoint)
    )
    assert ids(table.read()) == [0, 1, 2, 3]


def test_latest_snapshot_is_found_without_file_listing(spark, tmp_path, monkeypatch):
    table = Snapshots(spark, str(tmp_path), "id bigint")
    for batch_id in (0, 1, 5):
        table.write(spark.range(batch_id, batch_id + 1), batch_id)
    monkeypatch.delattr(storage, "find")
    assert (table.latest().collect(), table.latest(before=5).collect()) == (
        [(5,)],
        [(1,)],
    )


def test_keyed_table_compacts_automatically(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stores, "COMPACT_EVERY", 2)
    table = KeyedTable(spark, str(tmp_path), "id bigint, version int", ["id"])
    for batch_id in range(5):
        table.write(
            spark.range(batch_id, 5, numPartitions=1).selectExpr(
                "id", f"{batch_id} AS version"
            ),
            batch_id,
        )
    assert sorted(table.read().collect()) == [
        (batch_id, batch_id) for batch_id in range(5)
    ]
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "batch_id=3",
        "batch_id=4",
    }
    assert sorted(table.read(end=3).collect()) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 2),
        (4, 2),
    ]


def test_late_message_deduplication_reads_only_nearby_offsets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "ROLL_AFTER", 1)
    monkeypatch.setattr(batches, "LARGE_PART_BYTES", 1)
    table = MessageTable(spark, str(tmp_path), MESSAGE_SCHEMA)
    for day in range(3):
        messages = [
            message(10_000 * day + index, None, hours=24 * day) for index in range(50)
        ]
        table.write(make_table_df(spark, "review_messages", messages))
    batch_df = make_table_df(
        spark, "review_messages", [message(7, None), message(30_000, None, hours=72)]
    )
    candidates_df = read_duplicate_candidates(batch_df, table, table.next_batch_id())
    assert ids(candidates_df) == [7]
    assert "EqualTo(topic_partition,0)" in get_physical_plan(candidates_df)
    assert not any("batch_id=1" in path for path in candidates_df.inputFiles())
    table.write(batch_df)
    assert table.read().count() == 151


def test_feeds_refresh_incrementally_with_stable_file_names_and_no_double_counting(
    spark, tmp_path
):
    def make_refresher() -> FeedKeeper:
        return FeedKeeper(
            spark,
            open_records(spark, f"{tmp_path}/store"),
            f"{tmp_path}/feeds",
            f"{tmp_path}/state",
        )

    refresher = make_refresher()
    refresher.refresh()
    assert set(published(tmp_path / "feeds").values()) == {"[]"}
    store = BatchTable(spark, f"{tmp_path}/store")
    store.write(records(spark, 0.0, 2.0, 2.0), 0)
    refresher.refresh()
    store.write(records(spark, 2.0, day=1), 3)
    expected = dict(dashboard_feeds(store.read()).collect())
    for path in (tmp_path / "store/batch_id=0").glob("part-*"):
        path.write_text(
            "spoilt on purpose, since a batch that is counted must not be read again"
        )
    for _ in range(2):
        make_refresher().refresh()
        assert published(tmp_path / "feeds") == expected
    assert json.loads(expected["overall-sentiment"]) == [
        {"_id": 0, "count": 1},
        {"_id": 2, "count": 3},
    ]


def test_republished_feeds_keep_their_file_names(spark, awkward, tmp_path):
    for _ in range(2):
        feed_bodies = dict(
            publish_dashboard_feeds(spark, awkward, str(tmp_path)).collect()
        )
    assert {
        path.stem: path.read_text() for path in (tmp_path / "feeds").iterdir()
    } == feed_bodies


def test_atomic_write_never_exposes_partial_file(spark, tmp_path):
    path = tmp_path / "feed.json"
    versions = [letter * 200_000 for letter in (b"a", b"b")]
    storage.write_file_atomic(spark, str(path), versions[0])
    with ThreadPoolExecutor(1) as pool:
        write_future = pool.submit(
            lambda: [
                storage.write_file_atomic(spark, str(path), version)
                for version in versions * 10
            ]
        )
        while not write_future.done():
            assert path.read_bytes() in versions
    assert len(write_future.result()) == 20


def test_multiple_stores_are_imported_exactly_once_despite_interruption(
    spark, tmp_path, monkeypatch
):
    for name, sentiments in (("one", [0.0, 0.0]), ("two", [2.0] * 3)):
        BatchTable(spark, f"{tmp_path}/{name}").write(records(spark, *sentiments), 0)
    import_store(spark, f"{tmp_path}/one", str(tmp_path))

    def move_then_crash(*args, move=storage.move) -> None:
        move(*args)
        raise OSError("the log went away")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="went away"):
        patch.setattr(storage, "move", move_then_crash)
        import_store(spark, f"{tmp_path}/two", str(tmp_path))
    for source_path in (f"{tmp_path}/two", f"file://{tmp_path}/one/"):
        import_store(spark, source_path, str(tmp_path))
    log_rows = read_with_origins(spark, str(tmp_path)).collect()
    assert (
        sorted((row.origin[-3:], row.predicted_sentiment) for row in log_rows)
        == [("one", 0)] * 2 + [("two", 2)] * 3
    )
    assert len({row.prediction_id for row in log_rows}) == 5
