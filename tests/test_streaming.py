"""Test streaming jobs under failures, restarts, redeliveries and late data. All messages are synthetic."""

import signal
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from reviewtone.plans import streams
from reviewtone.plans.streams_sql import STREAM_MODEL_ROLLOVER, STREAM_SHADOW_MODELS
from reviewtone.schemas import MESSAGE_SCHEMA, MODEL_SCHEMA, REJECT_SCHEMA
from reviewtone.sources import models, topics
from reviewtone.sources.deliveries import MessageTable, SeenMessages
from reviewtone.streaming import live
from reviewtone.streaming.backlog import Backlog
from reviewtone.streaming.learning import EVALUATION_SCHEMA, learn_from_stream
from reviewtone.streaming.monitor import preview_sink
from reviewtone.streaming.runner import StreamJob, run_micro_batches
from reviewtone.streaming.scoring import (
    filter_accepted_records,
    score_stream,
    score_topic,
    write_predictions,
)
from reviewtone.streaming.sinks import BATCH_LOG_SCHEMA, fan_out, with_batch_log
from tests.scenes import (
    NEGATIVE_REVIEW,
    POSITIVE_REVIEW,
    StreamHarness,
    crash_and_resume,
    fail_once_sink,
    ids,
)
from tests.support import (
    assert_same_rows,
    message,
    rows,
    run_sql,
    table_rows,
    write_tables,
)


def test_sink_failure_stops_scoring_and_restart_completes_all_outputs(scene, model):
    scene.send(
        message(1, POSITIVE_REVIEW), message(2, b"{"), message(3, NEGATIVE_REVIEW)
    )
    scene.send(message(4, POSITIVE_REVIEW), message(5, {"overall": 2}))
    scene.send(message(6, None))
    scored_df = score_stream(model, scene.stream())
    reports = []
    primary, replica = (
        scene.table(name, filter_accepted_records(scored_df).schema)
        for name in ("store", "copy")
    )
    rejects = scene.table("rejects", REJECT_SCHEMA)
    sinks = [primary.write, fail_once_sink(replica.write, at=1)]
    crash_and_resume(
        write_predictions(
            scored_df, sinks, rejects.write, scene.checkpoint, reports.append
        )
    )

    stored = sorted(rows(primary.read()), key=lambda row: row["message_id"])
    predictions = [
        (row["message_id"], row["batch_id"], row["predicted_sentiment"])
        for row in stored
    ]
    assert predictions == [(1, 0, 2), (3, 0, 0), (4, 1, 2)]
    assert (
        stored[0]["prediction_timestamp"]
        == stored[1]["prediction_timestamp"]
        < stored[2]["prediction_timestamp"]
    )
    assert_same_rows(rows(replica.read()), stored)
    assert primary.batch_ids() == [0, 1]
    rejected = [
        (row["message_id"], row["payload"], row["reason"])
        for row in rows(rejects.read())
    ]
    assert sorted(rejected) == [
        (2, b"{", "not_json"),
        (5, b'{"overall": 2}', "no_text"),
        (6, None, "empty"),
    ]
    counts = [(report.batch_id, report.records, report.rejects) for report in reports]
    assert counts == [(0, 2, 1), (1, 1, 1), (2, 0, 1)]
    assert [report.sample for report in reports[1:]] == [("U1", 2.0), None]


def test_handler_error_retries_batch_without_duplicates(scene):
    scene.send(message(1, POSITIVE_REVIEW), message(2, None))
    scene.send(message(3, POSITIVE_REVIEW))
    received = scene.table("received", MESSAGE_SCHEMA)
    batch_log = scene.table("ledger", BATCH_LOG_SCHEMA)
    handler = fail_once_sink(received.write, at=1)
    crash_and_resume(
        StreamJob(scene.stream(), with_batch_log(handler, batch_log), scene.checkpoint)
    )
    assert ids(received.read()) == [1, 2, 3]
    assert {row.batch_id: row.batch_records for row in batch_log.read().collect()} == {
        0: 2,
        1: 1,
    }


def test_step_processes_one_batch_and_new_checkpoint_cannot_overwrite_it(scene):
    scene.send(message(1, POSITIVE_REVIEW))
    scene.send(message(2, POSITIVE_REVIEW))
    table = scene.table("received", MESSAGE_SCHEMA)
    StreamJob(scene.stream(), table.write, scene.checkpoint).step()
    assert ids(table.read()) == [1]
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        StreamJob(scene.stream(), table.write, f"{scene.folder}/other").drain()
    with pytest.raises(FileExistsError):
        table.write(scene.topic.read(), batch_id=0)


def test_starting_from_latest_skips_backlog_but_reads_messages_sent_during_downtime(
    scene, model
):
    table = scene.table("store", "message_id bigint")
    rejects = scene.table("rejects", REJECT_SCHEMA)
    for message_id in (1, 2, 3):
        scene.send(message(message_id, POSITIVE_REVIEW))
        score_topic(model, scene.topic, table, rejects.write, scene.checkpoint).drain()
    assert ids(table.read()) == [2, 3]


def test_messages_are_stored_exactly_once_after_checkpoint_loss(scene, model):
    scene.send(
        message(1, POSITIVE_REVIEW),
        message(1, POSITIVE_REVIEW),
        message(2, POSITIVE_REVIEW, hours=500),
    )
    scene.send(message(3, POSITIVE_REVIEW, hours=900), message(1, POSITIVE_REVIEW))
    scored_df = score_stream(model, scene.stream())
    table = MessageTable(
        scene.spark, f"{scene.folder}/store", filter_accepted_records(scored_df).schema
    )
    crash_and_resume(
        StreamJob(
            filter_accepted_records(scored_df),
            fail_once_sink(table.write, at=0),
            scene.checkpoint,
        )
    )
    rows_before_replay = rows(table.read())
    StreamJob(
        filter_accepted_records(scored_df), table.write, f"{scene.folder}/other"
    ).drain()
    assert ids(table.read()) == [1, 2, 3]
    assert_same_rows(rows(table.read()), rows_before_replay)


def test_late_message_does_not_overwrite_newer_opinion_after_compaction(scene, model):
    scene.send(message(1, POSITIVE_REVIEW, hours=1))
    scene.send(message(2, NEGATIVE_REVIEW, hours=5))
    view = live.live_opinions(
        filter_accepted_records(score_stream(model, scene.stream())),
        f"{scene.folder}/view",
        scene.checkpoint,
    )
    view.job.drain()
    view.compact()
    view.compact()
    scene.send(
        message(3, POSITIVE_REVIEW, hours=2),
        message(1, POSITIVE_REVIEW, hours=1),
        message(4, POSITIVE_REVIEW | {"asin": "P2"}),
    )
    view.job.drain()
    assert ids(view.read()) == [2, 4]
    partition_dirs = {
        tuple(path.split("/")[-3:-1]) for path in view.read().inputFiles()
    }
    assert partition_dirs == {("settled", "batch_id=1"), ("changes", "batch_id=2")}


def test_max_lateness_drops_only_messages_past_the_threshold(scene, model):
    accepted_df = filter_accepted_records(score_stream(model, scene.stream()))
    view = live.live_product_windows(
        accepted_df, f"{scene.folder}/view", scene.checkpoint, max_lateness="2 days"
    )
    scene.send(message(1, POSITIVE_REVIEW, hours=2400))
    view.job.drain()
    scene.send(
        message(1, POSITIVE_REVIEW, hours=2400),
        message(2, POSITIVE_REVIEW, hours=2370),
        message(3, NEGATIVE_REVIEW),
    )
    view.job.drain()
    assert Counter((row.negative, row.positive) for row in view.read().collect()) == {
        (0, 1): 8
    }
    seen = SeenMessages(scene.spark, scene.checkpoint)
    assert (ids(seen.entries.read()), ids(seen.too_late())) == ([1, 2, 3], [3])


def test_shadow_scoring_and_online_learning_respect_max_lateness(scene, model):
    evaluations = scene.table("verdicts", EVALUATION_SCHEMA)
    snapshots = scene.snapshots("models", MODEL_SCHEMA)
    learning_job = learn_from_stream(
        model,
        scene.stream(),
        evaluations.write,
        snapshots,
        f"{scene.folder}/learner",
        "2 days",
    )
    registry = models.ModelRegistry(models.model_to_row(scene.spark, model))
    view = live.live_shadow_scores(
        registry,
        model,
        scene.stream(),
        f"{scene.folder}/view",
        scene.checkpoint,
        "2 days",
    )
    latest_message = message(1, POSITIVE_REVIEW, hours=2400)
    for messages in (
        [latest_message],
        [
            latest_message,
            message(2, POSITIVE_REVIEW, hours=2370),
            message(3, POSITIVE_REVIEW),
        ],
    ):
        scene.send(*messages)
        for job in (learning_job, view.job):
            replace(job, partitions=1).drain()
    assert ids(evaluations.read()) == [1, 2]
    assert [row.messages for row in view.read().collect()] == [1, 1]


def test_only_updated_windows_are_emitted_regardless_of_lateness(scene, model):
    scene.send(message(1, POSITIVE_REVIEW), message(2, POSITIVE_REVIEW, hours=2400))
    scene.send(
        message(3, NEGATIVE_REVIEW, hours=6), message(2, POSITIVE_REVIEW, hours=2400)
    )
    accepted_df = filter_accepted_records(score_stream(model, scene.stream()))
    view = live.live_product_windows(
        accepted_df, f"{scene.folder}/view", scene.checkpoint
    )
    view.job.drain()
    assert (
        scene.spark.read.parquet(f"{scene.folder}/view/changes/batch_id=1").count() == 4
    )
    assert Counter((row.negative, row.positive) for row in view.read().collect()) == {
        (0, 1): 5,
        (1, 1): 3,
        (1, 0): 1,
    }


def test_health_counts_are_emitted_per_batch_and_not_double_counted_on_retry(scene):
    rejects = scene.table("rejects", REJECT_SCHEMA)
    view = live.live_topic_health(
        scene.stream(), rejects.write, f"{scene.folder}/view", scene.checkpoint
    )
    scene.send(message(1, b"\xff"))
    view.job.drain()
    assert [row[1:] for row in view.read().collect()] == [("bad_encoding", 1, 1)]
    scene.send(message(2, b"\xff\xff"))
    crash_and_resume(
        StreamJob(
            view.job.stream, fail_once_sink(view.job.sink, at=1), scene.checkpoint
        )
    )
    assert [row[1:] for row in view.read().collect()] == [("bad_encoding", 2, 3)]
    assert ids(rejects.read()) == [1, 2]


def test_model_update_is_idempotent_on_batch_retry(spark, model, tmp_path):
    def train_online(name: str, run_job) -> list[dict]:
        harness = StreamHarness(spark, tmp_path / name)
        for start_id in (0, 40):
            harness.send(
                *(
                    message(message_id, {"reviewText": "zonk", "overall": 1})
                    for message_id in range(start_id, start_id + 60)
                )
            )
        evaluations = harness.table("verdicts", EVALUATION_SCHEMA)
        snapshots = harness.snapshots("models", MODEL_SCHEMA)
        run_job(
            learn_from_stream(
                model,
                harness.stream(),
                evaluations.write,
                snapshots,
                harness.checkpoint,
            )
        )
        prediction_counts = Counter(
            (row.batch_id, row.prediction) for row in evaluations.read().collect()
        )
        assert prediction_counts == {(0, 2.0): 60, (1, 0.0): 40}
        return rows(snapshots.latest().drop("saved_at"))

    def run_with_crash(job: StreamJob) -> None:
        crash_and_resume(
            StreamJob(
                job.stream, fail_once_sink(job.sink, at=1), job.checkpoint, partitions=2
            )
        )

    assert_same_rows(
        train_online("crashed", run_with_crash), train_online("smooth", StreamJob.drain)
    )


def test_model_learns_new_term_from_single_message_batches(scene, model):
    for message_id in range(4):
        scene.send(message(message_id, {"reviewText": "zonk", "overall": 1}))
    evaluations = scene.table("verdicts", EVALUATION_SCHEMA)
    snapshots = scene.snapshots("models", MODEL_SCHEMA)
    learning_job = learn_from_stream(
        model, scene.stream(), evaluations.write, snapshots, scene.checkpoint
    )
    replace(learning_job, partitions=1).drain()
    first, *_, last = sorted(evaluations.read().collect())
    assert (first.prediction, last.prediction, last.initial_prediction) == (2, 0, 2)
    (updated_model,) = models.models_from_rows(snapshots.latest())
    assert (updated_model.weights != model.weights).any(axis=0).sum() == 1


def test_handler_and_preview_sink_receive_rows_as_they_arrive(scene):
    received_ids = []
    preview_table = scene.table("shown", "position int, message_id bigint")

    def collect_ids(batch_df, batch_id: int) -> None:
        received_ids.extend(ids(batch_df))

    job = StreamJob(
        scene.stream(),
        fan_out([collect_ids, preview_sink(preview_table.write, rows=2)]),
        scene.checkpoint,
    )
    with run_micro_batches(job, "0 seconds") as query:
        scene.send(*(message(message_id, POSITIVE_REVIEW) for message_id in (9, 4, 6)))
        query.processAllAvailable()
    assert received_ids == [4, 6, 9]
    assert preview_table.read().collect() == [(1, 4, 0), (2, 6, 0)]


def test_folder_topic_is_read_in_bounded_batches_from_any_starting_segment(
    scene, monkeypatch
):
    monkeypatch.setattr(topics, "MAX_BATCH_BYTES_PER_CORE", 1)
    topic = topics.open_topic(scene.spark, scene.topic.path)
    ids_per_batch = []
    scene.send(message(0, POSITIVE_REVIEW))
    (scene.folder / "topic/segment=7").mkdir()
    stream_df = topics.read_review_stream(topic, scene.checkpoint)
    for message_id in (8, 9, 10):
        scene.send(message(message_id, POSITIVE_REVIEW))
    StreamJob(
        stream_df,
        lambda batch_df, _: ids_per_batch.append(ids(batch_df)),
        scene.checkpoint,
    ).drain()
    assert ids_per_batch == [[8], [9], [10]]


def test_serve_stops_on_sigint_and_job_resumes_from_checkpoint(scene):
    scene.send(message(1, POSITIVE_REVIEW))
    table = scene.table("received", MESSAGE_SCHEMA)
    original_handler = signal.getsignal(signal.SIGINT)
    write_then_interrupt = fan_out(
        [table.write, lambda *_: signal.raise_signal(signal.SIGINT)]
    )
    StreamJob(scene.stream(), write_then_interrupt, scene.checkpoint).serve()
    assert not scene.spark.streams.active
    assert signal.getsignal(signal.SIGINT) is original_handler
    StreamJob(scene.stream(), table.write, scene.checkpoint).drain()
    assert ids(table.read()) == [1]


@pytest.mark.parametrize("deliveries", [3, 4, 50])
def test_batch_log_has_at_least_three_batches_when_all_messages_are_duplicates(
    spark, tmp_path, deliveries
):
    data_dir = write_tables(tmp_path, review_messages=[message(1, b"abc")] * deliveries)
    entries = rows(streams.stream_micro_batch_ledger(spark, data_dir))
    batch_sizes = Counter(row["batch_id"] for row in entries)
    assert len(batch_sizes) >= 3 and sorted(batch_sizes) == list(
        range(len(batch_sizes))
    )
    assert all(
        (row["payload_bytes"], row["batch_records"])
        == (3, batch_sizes[row["batch_id"]])
        for row in entries
    )
    assert len(entries) == deliveries


def test_multi_file_table_is_streamed_without_staging(spark, tmp_path):
    spark.range(70, numPartitions=7).write.parquet(f"{tmp_path}/table")
    backlog = Backlog.of(spark, f"{tmp_path}/table", "id bigint", f"{tmp_path}/staging")
    batch_sizes = []
    backlog.run(
        StreamJob(
            backlog.stream,
            lambda batch_df, _: batch_sizes.append(batch_df.count()),
            f"{tmp_path}/checkpoint",
        )
    )
    assert batch_sizes == [30, 30, 10]
    assert not (tmp_path / "staging").exists()
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_single_file_batch_is_partitioned_across_cores(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    spark.range(3_000 * cores, numPartitions=3).write.parquet(f"{tmp_path}/table")
    backlog = Backlog.of(spark, f"{tmp_path}/table", "id bigint", f"{tmp_path}/staging")
    partition_counts = []
    job = StreamJob(
        backlog.stream,
        lambda batch_df, _: partition_counts.append(batch_df.rdd.getNumPartitions()),
        f"{tmp_path}/state",
    )
    backlog.run(job)
    assert len(partition_counts) == 3 and min(partition_counts) >= cores / 2


def test_rerunning_completed_job_is_idempotent(spark, awkward, tmp_path):
    first, second = (
        rows(streams.live_sentiment_counts(spark, awkward, str(tmp_path)))
        for _ in range(2)
    )
    assert_same_rows(first, second)
    assert sum(row["count"] for row in second) == len(
        table_rows(awkward, "prediction_log")
    )


def test_online_learning_outperforms_initial_model(spark, sample):
    first_batch, *later_batches = sorted(
        rows(streams.update_model_from_stream(spark, sample)),
        key=lambda row: row["batch_id"],
    )
    assert first_batch["accuracy"] == first_batch["initial_accuracy"]
    assert sum(row["accuracy"] for row in later_batches) > sum(
        row["initial_accuracy"] for row in later_batches
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (streams.stream_model_rollover, STREAM_MODEL_ROLLOVER),
        (streams.stream_shadow_models, STREAM_SHADOW_MODELS),
    ],
    ids=["rollover", "shadow"],
)
def test_results_match_sql_when_model_count_exceeds_load_limit(
    spark, awkward, monkeypatch, job, sql
):
    monkeypatch.setattr(models, "MAX_MODELS_AT_ONCE", 2)
    assert_same_rows(rows(job(spark, awkward)), run_sql(awkward, sql).to_pylist())
