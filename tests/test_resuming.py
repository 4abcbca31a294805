"""Tests that jobs resumed after new input arrives match a fresh run. All messages are synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reviewtone.operators.repairs import RepairRules
from reviewtone.plans import end_to_end, streams
from reviewtone.plans.catalog import JOBS
from reviewtone.sources import batches, models
from reviewtone.sources.stores import read_predictions
from reviewtone.streaming.monitor import Monitor
from tests import exact
from tests.awkward import build_edge_case_tables
from tests.scenes import POSITIVE_REVIEW, ids
from tests.support import (
    assert_same_rows,
    message,
    rows,
    run_sql,
    shuffle_volume,
    load_reference_sql,
    write_tables,
)


@pytest.mark.parametrize("files", [1, 2, 3])
@pytest.mark.parametrize(
    "name",
    ["score_stream_saved_model", "archive_review_stream", "stream_reject_counts"],
)
def test_resumed_job_reads_new_files(spark, awkward, tmp_path, name, files):
    messages = pq.read_table(f"{awkward}/review_messages.parquet")
    table_dir = tmp_path / "review_messages.parquet"
    (tmp_path / "saved_models.parquet").symlink_to(
        Path(awkward, "saved_models.parquet")
    )
    table_dir.mkdir()
    for file_index in range(files):
        pq.write_table(
            messages.slice(90 // files * file_index, 90 // files),
            table_dir / f"{file_index}.parquet",
        )
    JOBS[name](spark, str(tmp_path), f"{tmp_path}/out")
    pq.write_table(messages.slice(90), table_dir / "later.parquet")
    resumed_rows = rows(JOBS[name](spark, str(tmp_path), f"{tmp_path}/out"))
    expected = (
        run_sql(awkward, load_reference_sql(name)).to_pylist()
        if load_reference_sql(name)
        else rows(JOBS[name](spark, awkward))
    )
    assert_same_rows(resumed_rows, expected)


def test_only_new_rows_are_ingested_from_rewritten_single_file_table(spark, tmp_path):
    messages = [message(message_id, POSITIVE_REVIEW) for message_id in (1, 2, 2, 2, 3)]
    for row_count in (0, 2, 5):
        data_dir = write_tables(tmp_path / "data", review_messages=messages[:row_count])
        assert (
            ids(streams.parse_review_messages(spark, data_dir, f"{tmp_path}/out"))
            == [1, 2, 2, 2, 3][:row_count]
        )


def test_full_test_split_is_replayed_after_corpus_grows(spark, tmp_path):
    reviews = build_edge_case_tables()["reviews"]
    for available_reviews in (reviews[:60], reviews):
        data_dir = write_tables(tmp_path / "data", reviews=available_reviews)
        comparison_rows = rows(
            end_to_end.replay_test_split_end_to_end(spark, data_dir, f"{tmp_path}/out")
        )
    expected = [
        row["review_id"] for row in exact.documents(data_dir) if row["split"] == "test"
    ]
    assert sorted(row["review_id"] for row in comparison_rows) == expected
    assert all(
        row["predicted_sentiment"] == row["batch_prediction"] for row in comparison_rows
    )


@pytest.mark.parametrize(
    "job", [streams.stream_model_rollover, streams.stream_shadow_models]
)
def test_adding_model_beyond_group_limit_does_not_duplicate_messages(
    spark, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(models, "MAX_MODELS_AT_ONCE", 3)
    tables, results = build_edge_case_tables(), []
    for model_count in (3, 4):
        data_dir = write_tables(
            tmp_path / "data",
            **tables | {"saved_models": tables["saved_models"][:model_count]},
        )
        results.append(rows(job(spark, data_dir, f"{tmp_path}/out")))
    assert_same_rows(*results)
    assert len(list(tmp_path.glob("out/**/offsets"))) == 1


def test_seed_scorer_writes_preview_count_and_sample_for_each_batch(
    spark, awkward, tmp_path
):
    streams.score_stream_seed_model(spark, awkward, str(tmp_path))
    stored_rows = read_predictions(spark, f"{tmp_path}/store").collect()
    reports = Monitor(spark, f"{tmp_path}/monitor").batches.read().collect()
    preview_rows = (
        streams.monitor_seed_scorer(spark, awkward, str(tmp_path))
        .orderBy("position")
        .collect()
    )
    assert len(reports) >= 3 and sum(report.records for report in reports) == len(
        stored_rows
    )
    for report in reports:
        batch = sorted(
            (row for row in stored_rows if row.batch_id == report.batch_id),
            key=lambda row: row.message_id,
        )
        preview_columns = (
            "message_id",
            "reviewer_id",
            "product_id",
            "review_text",
            "rating",
            "predicted_sentiment",
        )
        assert [row[1:] for row in preview_rows if row.batch_id == report.batch_id] == [
            (
                position,
                len(batch),
                position == 1,
                *(row[name] for name in preview_columns),
            )
            for position, row in enumerate(batch[:20], 1)
        ]
        assert (report.sample_reviewer_id, report.sample_sentiment) == (
            batch[0].reviewer_id,
            batch[0][preview_columns[-1]],
        )


def test_batch_without_valid_records_is_reported_but_not_previewed(spark, tmp_path):
    data_dir = write_tables(tmp_path, review_messages=[message(1, b"{")])
    assert streams.monitor_seed_scorer(spark, data_dir, f"{tmp_path}/out").isEmpty()
    assert Monitor(spark, f"{tmp_path}/out/monitor").batches.read().collect() == [
        (0, 1, None, None, 0)
    ]


def test_redrive_stores_repaired_messages_once_and_preserves_unrepaired_payloads(
    spark, tmp_path
):
    cases = {
        b'{"reviewText": "caf\xe9"}': ("bad_encoding", "ok", "café"),
        b' [ {"reviewText": "wrapped"} ]\n': ("not_object", "ok", "wrapped"),
        b'{"reviewText": null, "review_body": "moved"}': ("no_text", "ok", "moved"),
        b'[{"review_body": "\xe0ll thr\xc3\xa9e"}]': (
            "bad_encoding",
            "ok",
            "àll thrÃ©e",
        ),
        b'[{"reviewText": "one"}, {"reviewText": "two"}]': (
            "not_object",
            "not_object",
            None,
        ),
        b'[[{"reviewText": "twice"}]]': ("not_object", "not_object", None),
        b'[{"review_body": 7}]': ("not_object", "no_text", None),
        b'{"Review_Body": "case", "x": {"review_body": "nested"}}': (
            "no_text",
            "no_text",
            None,
        ),
        b'{"review_body": "cut': ("not_json", "not_json", None),
        b"\xff\xfe": ("bad_encoding", "not_json", None),
        None: ("empty", "empty", None),
    }
    messages = [
        message(message_id, payload)
        for message_id, payload in enumerate(
            [*cases, json.dumps(POSITIVE_REVIEW).encode()]
        )
    ]
    data_dir = write_tables(
        tmp_path,
        review_messages=messages * 2,
        saved_models=build_edge_case_tables()["saved_models"],
    )
    for repair_rules in (RepairRules(), RepairRules(text_keys=())):
        outcomes_df = streams.redrive_rejected_messages(
            spark, data_dir, f"{tmp_path}/out", repairs=repair_rules
        )
        actual = sorted(outcomes_df.collect())
        assert [
            (row.reason, row.new_status, row.review_text) for row in actual
        ] == list(cases.values())
        assert all(
            (row.predicted_sentiment is None) == (row.review_text is None)
            for row in actual
        )
        assert ids(read_predictions(spark, f"{tmp_path}/out/store")) == [
            0,
            1,
            2,
            3,
            len(cases),
        ]
    unrepaired_rows = sorted(spark.read.parquet(f"{tmp_path}/out/unrepaired").collect())
    assert [row.payload for row in unrepaired_rows] == list(cases)[4:]


def test_redrive_scans_store_once(spark, tmp_path):
    payloads = [{"review_body": "moved"}, None, *[POSITIVE_REVIEW] * 98]
    messages = [
        message(message_id, payloads[message_id % 100]) for message_id in range(1000)
    ]
    data_dir = write_tables(
        tmp_path,
        review_messages=messages,
        saved_models=build_edge_case_tables()["saved_models"],
    )
    streams.stream_store_each_message_once(spark, data_dir, f"{tmp_path}/out")
    for _ in range(2):
        with shuffle_volume(spark) as metrics:
            assert (
                len(
                    streams.redrive_rejected_messages(
                        spark, data_dir, f"{tmp_path}/out"
                    ).collect()
                )
                == 20
            )
        # Allow for two scans: one of the store and one to count the topic's messages.
        assert metrics["rows_read"] < 2.2 * len(messages)


def test_incremental_redrives_find_earlier_records_in_compacted_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "ROLL_AFTER", 2)
    null_id_message = message(5, None) | {"message_id": None}
    steps = [
        ([], []),
        ([message(0, {"reviewText": "fine"})], []),
        (
            [message(1, {"review_body": "moved"}), null_id_message],
            [(1, "no_text", "ok", "moved")],
        ),
        (
            [message(0, None), message(2, None)],
            [(0, "empty", "ok", "fine"), (2, "empty", "empty", None)],
        ),
        (
            [message(1, {"review_body": "moved"}), message(3, {"review_body": ""})],
            [(3, "no_text", "ok", "")],
        ),
    ]
    messages, expected = [], []
    for new_messages, new_outcomes in steps:
        messages = messages + new_messages
        expected = sorted(expected + new_outcomes)
        data_dir = write_tables(
            tmp_path,
            review_messages=messages,
            saved_models=build_edge_case_tables()["saved_models"],
        )
        outcomes_df = streams.redrive_rejected_messages(
            spark, data_dir, f"{tmp_path}/out"
        )
        assert (
            sorted(
                outcomes_df.select(
                    "message_id", "reason", "new_status", "review_text"
                ).collect()
            )
            == expected
        )
    assert ids(read_predictions(spark, f"{tmp_path}/out/store")) == [0, 1, 3]
    assert {
        row.message_id
        for row in spark.read.parquet(f"{tmp_path}/out/unrepaired").collect()
    } == {None, 2}
