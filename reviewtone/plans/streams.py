"""Streaming jobs that replay the stored topic or log until all input is consumed.

Each job checkpoints to ``<out>/checkpoint``, stops after its first micro-batch and resumes from the checkpoint.
Scoring jobs append to ``store`` and quarantine invalid messages in ``rejects``. Live views publish to ``view``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from reviewtone.frames import cached, union_all
from reviewtone.model import SentimentModel
from reviewtone.operators.messages import (
    OK,
    parse_messages,
    extract_reviewer_and_text,
    rejected_messages,
)
from reviewtone.operators.repairs import RepairRules, parse_with_repairs
from reviewtone.operators.scoring import score_reviews
from reviewtone.operators.skew import lookup_join
from reviewtone.operators.training import train_from_seed
from reviewtone.plans.models import CHOSEN_MODEL, model_job, saved_model
from reviewtone.plans.replay import Replay
from reviewtone.schemas import (
    ENVELOPE_SCHEMA,
    MODEL_SCHEMA,
    RECORD_SCHEMA,
    RECORD_COLUMN_MAPPING,
    REJECT_SCHEMA,
    REVIEW_COLUMNS,
    RECORD_SCHEMA_WITHOUT_TIMESTAMP,
)
from reviewtone.sources.batches import Snapshots
from reviewtone.sources.deliveries import MessageTable
from reviewtone.sources.models import ModelRegistry
from reviewtone.sources.tables import read_table
from reviewtone.storage import write_table
from reviewtone.streaming import learning, live
from reviewtone.streaming.archive import archive_folder, archive_stream
from reviewtone.streaming.feeds import FeedKeeper, feed_entries, read_feeds
from reviewtone.streaming.monitor import Monitor
from reviewtone.streaming.runner import StreamJob
from reviewtone.streaming.scoring import (
    filter_accepted_records,
    to_scored_messages,
    score_stream,
    score_with_active_model,
    write_predictions,
)
from reviewtone.streaming.sinks import BATCH_LOG_SCHEMA, with_batch_log


def parse_review_messages(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Parse the topic's binary messages into typed fields, with a status giving the rejection reason, if any."""
    replay = Replay.of_topic(spark, data_dir, "parse_review_messages", out)
    parsed = parse_messages(replay.stream).select(
        "message_id", "status", *REVIEW_COLUMNS
    )
    table = replay.table("parsed", parsed.schema)
    replay.run(StreamJob(parsed, table.write, replay.checkpoint))
    return table.read().drop("batch_id")


def archive_review_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Archive the topic from the beginning as JSON Lines in ``archive``, separate from any training input."""
    replay = Replay.of_topic(spark, data_dir, "archive_review_stream", out)
    archive = archive_folder(spark, f"{replay.out}/archive")
    replay.run(
        archive_stream(
            replay.stream, archive.write, replay.rejects.write, replay.checkpoint
        )
    )
    rejected = replay.rejects.read().selectExpr(
        "'rejected' AS status", "message_id AS rejected_message_id"
    )
    archived = archive.read().selectExpr(
        "'archived' AS status", "line_text AS archived_line"
    )
    return rejected.unionByName(
        extract_reviewer_and_text(archived, "archived_line"), allowMissingColumns=True
    )


def stream_micro_batch_ledger(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Consume the topic, recording each payload's size and logging micro-batch record counts to ``ledger``."""
    replay = Replay.of_topic(spark, data_dir, "stream_micro_batch_ledger", out)
    payload_sizes = replay.table("received", "message_id bigint, payload_bytes bigint")
    batch_log = replay.table("ledger", BATCH_LOG_SCHEMA)

    def write_payload_sizes(batch: DataFrame, batch_id: int) -> None:
        payload_sizes.write(
            batch.selectExpr("message_id", "bigint(length(payload)) AS payload_bytes"),
            batch_id,
        )

    replay.run(
        StreamJob(
            replay.stream,
            with_batch_log(write_payload_sizes, batch_log),
            replay.checkpoint,
        )
    )
    entries = lookup_join(
        payload_sizes.read(),
        batch_log.read(),
        "batch_id",
        "left",
        spread_by="message_id",
    )
    return entries.select("message_id", "payload_bytes", "batch_id", "batch_records")


def stream_reject_counts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Monitor topic health with daily counts of valid and rejected messages by reason."""
    replay = Replay.of_topic(spark, data_dir, "stream_reject_counts", out)
    return replay.view(live.live_topic_health, replay.stream, replay.rejects.write)


@model_job(f"message_id bigint, {RECORD_SCHEMA_WITHOUT_TIMESTAMP}")
def score_stream_saved_model(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    model_name: str = CHOSEN_MODEL,
) -> DataFrame:
    """Score the topic with a saved model and store a record for every valid delivery."""
    model = saved_model(spark, data_dir, model_name)
    replay = Replay.of_topic(spark, data_dir, "score_stream_saved_model", out)
    return replay.store(score_stream(model, replay.stream))


def score_stream_seed_model(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Score the topic without a saved model: fit one on ``starter_examples``, then store and preview records.

    Each micro-batch's preview is written to ``monitor/preview``, and its count and sample to ``monitor/batches``.
    """
    predictions, _ = _run_seed_scorer(spark, data_dir, out)
    return predictions.select(
        "message_id", *RECORD_COLUMN_MAPPING.values(), "predicted_sentiment"
    )


def monitor_seed_scorer(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run the seed scorer and return its monitoring output: each micro-batch's preview, record count and sample."""
    _, monitor = _run_seed_scorer(spark, data_dir, out)
    detail_columns = (
        "message_id",
        "reviewer_id",
        "product_id",
        "review_text",
        "rating",
        "predicted_sentiment",
    )
    return monitor.read().select(
        "batch_id", "position", "batch_records", "is_sample", *detail_columns
    )


@model_job(
    "feed string, predicted_sentiment double, date string, position int, "
    "count bigint, negative bigint, neutral bigint, positive bigint"
)
def stream_to_dashboard_feeds(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    model_name: str = CHOSEN_MODEL,
) -> DataFrame:
    """Score the topic, refresh the dashboard JSON files in ``feeds`` from the store, and return their entries.

    Records are timestamped with their event time (``sent_at``), so that a replay produces the same timeline.
    """
    model = saved_model(spark, data_dir, model_name)
    replay = Replay.of_topic(spark, data_dir, "stream_to_dashboard_feeds", out)
    scored = score_stream(model, replay.stream, at="sent_at")
    store = replay.table("store", filter_accepted_records(scored).schema)
    rejects = replay.rejects
    feeds = FeedKeeper(spark, store, f"{replay.out}/feeds", f"{replay.out}/counts")
    feeds.refresh()
    scoring_job = write_predictions(
        scored,
        [store.write],
        rejects.write,
        replay.checkpoint,
        lambda _: feeds.refresh(),
    )
    replay.run(scoring_job)
    return feed_entries(read_feeds(spark, feeds.folder))


@model_job("sink string, predicted_sentiment double, records bigint, messages bigint")
def stream_fan_out(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    model_name: str = CHOSEN_MODEL,
) -> DataFrame:
    """Write one scored stream to the store and a JSON ``preview``, and count records and messages by sink and class."""
    model = saved_model(spark, data_dir, model_name)
    replay = Replay.of_topic(spark, data_dir, "stream_fan_out", out)
    scored = score_stream(model, replay.stream)
    preview = replay.table(
        "preview", filter_accepted_records(scored).schema, format="json"
    )
    predictions = replay.store(scored, also=[preview.write])
    sinks = {"store": predictions, "preview": preview.read()}
    return (
        union_all(
            records.withColumn("sink", lit(name)) for name, records in sinks.items()
        )
        .groupBy("sink", "predicted_sentiment")
        .agg(
            count("*").alias("records"), count_distinct("message_id").alias("messages")
        )
    )


@model_job(
    "message_id bigint, topic_partition int, topic_offset bigint, "
    "reviewer_id string, product_id string, predicted_sentiment double"
)
def stream_store_each_message_once(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    model_name: str = CHOSEN_MODEL,
) -> DataFrame:
    """Store exactly one record per message, despite redeliveries, retries or a lost checkpoint."""
    model = saved_model(spark, data_dir, model_name)
    store, _ = _store_deduplicated(
        model, Replay.of_topic(spark, data_dir, "stream_store_each_message_once", out)
    )
    return store.read()


@model_job(
    "message_id bigint, reason string, new_status string, reviewer_id string, product_id string, "
    "review_text string, predicted_sentiment double"
)
def redrive_rejected_messages(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    model_name: str = CHOSEN_MODEL,
    repairs: RepairRules = RepairRules(),
) -> DataFrame:
    """Reprocess quarantined messages with repair rules, store those that become valid, and return each outcome.

    The ``stream_store_each_message_once`` scoring job first catches up in the same folder. Its ``rejects`` are left
    unchanged so that better repair rules can be tried later. Messages that remain invalid go to ``unrepaired``.
    """
    model = saved_model(spark, data_dir, model_name)
    replay = Replay.of_topic(spark, data_dir, "redrive_rejected_messages", out)
    store, rejects = _store_deduplicated(model, replay)
    quarantined = rejects.read()
    with cached(
        to_scored_messages(
            score_reviews(model, parse_with_repairs(quarantined, repairs))
        )
    ) as retried:
        # Each redrive writes its recovered messages to one batch, so this is the only scan of the rest of the store.
        existing_batch_ids = store.batches_holding(retried)
        redrive_batch_id = store.next_batch_id()
        store.write(
            filter_accepted_records(retried), redrive_batch_id, among=existing_batch_ids
        )
        recovered = store.read_batches([*existing_batch_ids, redrive_batch_id])
        still_invalid = rejected_messages(retried).join(
            recovered, "message_id", "left_anti"
        )
        unrepaired = write_table(still_invalid, f"{replay.out}/unrepaired")
    failures = unrepaired.selectExpr("message_id", "reason AS new_status")
    outcomes = recovered.withColumn("new_status", lit(OK)).unionByName(
        failures, allowMissingColumns=True
    )
    return quarantined.select("message_id", "reason").join(outcomes, "message_id")


def stream_model_rollover(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Score each message with the model that was active when it was sent, so that replays are deterministic."""
    registry = ModelRegistry.in_folder(spark, data_dir)
    replay = Replay.of_topic(spark, data_dir, "stream_model_rollover", out)
    store = replay.table(
        "store", f"{ENVELOPE_SCHEMA}, model_name string, {RECORD_SCHEMA}"
    )
    scoring_job = score_with_active_model(
        registry, replay.stream, store.write, replay.rejects.write, replay.checkpoint
    )
    replay.run(scoring_job)
    return store.read().select(
        "message_id", "sent_at", "model_name", "predicted_sentiment"
    )


@model_job(
    "reviewer_id string, product_id string, message_id bigint, sent_at timestamp, "
    "rating double, predicted_sentiment double"
)
def stream_upsert_latest_prediction(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    model_name: str = CHOSEN_MODEL,
) -> DataFrame:
    """Upsert the latest prediction per reviewer and product as new and edited reviews arrive."""
    model = saved_model(spark, data_dir, model_name)
    replay = Replay.of_topic(spark, data_dir, "stream_upsert_latest_prediction", out)
    return replay.view(
        live.live_opinions, filter_accepted_records(score_stream(model, replay.stream))
    )


@model_job(
    "predicted_sentiment double, rank int, message_id bigint, sent_at timestamp, "
    "reviewer_id string, product_id string, rating double, review_text string"
)
def live_recent_predictions(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    model_name: str = CHOSEN_MODEL,
) -> DataFrame:
    """Maintain a feed of the 20 most recent reviews per predicted class, with their details."""
    model = saved_model(spark, data_dir, model_name)
    replay = Replay.of_topic(spark, data_dir, "live_recent_predictions", out)
    return replay.view(
        live.live_feed, filter_accepted_records(score_stream(model, replay.stream))
    )


@model_job(
    "product_id string, window_start timestamp, negative bigint, neutral bigint, positive bigint, negative_share double"
)
def stream_product_windows(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    model_name: str = CHOSEN_MODEL,
) -> DataFrame:
    """Track each product's sentiment in sliding 24-hour windows, to detect spikes in negative reviews."""
    model = saved_model(spark, data_dir, model_name)
    replay = Replay.of_topic(spark, data_dir, "stream_product_windows", out)
    return replay.view(
        live.live_product_windows,
        filter_accepted_records(score_stream(model, replay.stream)),
    )


@model_job(
    "model_name string, day date, messages bigint, rated bigint, correct bigint, accuracy double, same_as_tuned bigint"
)
def stream_shadow_models(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run all saved models in shadow mode, tracking their daily accuracy and agreement with ``tuned``."""
    registry = ModelRegistry.in_folder(spark, data_dir)
    reference_model = registry.get(CHOSEN_MODEL)
    replay = Replay.of_topic(spark, data_dir, "stream_shadow_models", out)
    metrics = replay.view(
        live.live_shadow_scores, registry, reference_model, replay.stream
    )
    return metrics.withColumnRenamed("same_as_chosen", "same_as_tuned")


@model_job(
    "batch_id bigint, messages bigint, rated bigint, accuracy double, initial_accuracy double"
)
def update_model_from_stream(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    model_name: str = CHOSEN_MODEL,
) -> DataFrame:
    """Incrementally train a saved model on the topic's ratings, saving it to ``model`` after each micro-batch.

    Reports the model's accuracy on each batch before training on it, alongside the initial model's accuracy.
    """
    model = saved_model(spark, data_dir, model_name)
    replay = Replay.of_topic(spark, data_dir, "update_model_from_stream", out)
    evaluations = replay.table("verdicts", learning.EVALUATION_SCHEMA)
    snapshots = Snapshots(spark, f"{replay.out}/model", MODEL_SCHEMA)
    replay.run(
        learning.learn_from_stream(
            model, replay.stream, evaluations.write, snapshots, replay.checkpoint
        )
    )
    return learning.learning_progress(evaluations.read())


def live_sentiment_counts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Update the live dashboard's class counts as predictions arrive."""
    replay = Replay.of_log(spark, data_dir, "live_sentiment_counts", out)
    return replay.view(live.live_sentiment_counts, replay.stream)


def live_daily_sentiment(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Update the daily sentiment counts as predictions arrive, without dropping late data."""
    replay = Replay.of_log(spark, data_dir, "live_daily_sentiment", out)
    return replay.view(live.live_daily_sentiment, replay.stream)


def _run_seed_scorer(
    spark: SparkSession, data_dir: str, out: str | None
) -> tuple[DataFrame, Monitor]:
    model = train_from_seed(read_table(spark, data_dir, "starter_examples"))
    replay = Replay.of_topic(spark, data_dir, "score_stream_seed_model", out)
    return replay.store_monitored(score_stream(model, replay.stream))


def _store_deduplicated(
    model: SentimentModel, replay: Replay
) -> tuple[MessageTable, MessageTable]:
    """Score the topic into a prediction store and a quarantine table, deduplicating messages in each."""
    spark = replay.stream.sparkSession
    scored = score_stream(model, replay.stream)
    store = MessageTable(
        spark, f"{replay.out}/store", filter_accepted_records(scored).schema
    )
    rejects = MessageTable(spark, replay.rejects.path, REJECT_SCHEMA)
    replay.run(
        write_predictions(scored, [store.write], rejects.write, replay.checkpoint)
    )
    return store, rejects
