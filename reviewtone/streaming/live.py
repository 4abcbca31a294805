"""Streaming views that are updated incrementally instead of being recomputed from the full log.

Each function returns the job that maintains a view, and a function that reads its current state.
None uses a watermark, so by default no late rows are dropped and each view matches its batch counterpart.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode_outer,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
    window,
)

from reviewtone.frames import cached
from reviewtone.functions.labels import CLASS_NAMES, class_counts, rating_label
from reviewtone.functions.numbers import ratio
from reviewtone.functions.times import utc_day
from reviewtone.model import SentimentModel
from reviewtone.operators.examples import drop_incomplete
from reviewtone.operators.messages import (
    deduplicate_messages,
    parse_messages,
    rejected_messages,
    extract_valid_reviews,
)
from reviewtone.operators.ranking import top_per_group
from reviewtone.operators.reports import (
    SENTIMENT_COL,
    daily_sentiment,
    sentiment_counts,
)
from reviewtone.operators.scoring import predict_with_models
from reviewtone.schemas import ENVELOPE_COLUMNS
from reviewtone.sources.batches import Snapshots
from reviewtone.sources.deliveries import SeenMessages, select_admitted_rows
from reviewtone.sources.models import ModelRegistry
from reviewtone.sources.stores import KeyedTable
from reviewtone.storage import scratch_folder
from reviewtone.streaming.runner import Sink, StreamJob
from reviewtone.streaming.sinks import snapshot_merge_sink, fan_out, with_transform

# State with one row per class or day receives only map-side partial counts, so it needs few partitions.
SMALL_STATE_PARTITIONS = 2

_SHADOW_METRICS_SCHEMA = "model_name string, day date, messages bigint, rated bigint, correct bigint, same_as_chosen bigint, accuracy double"


@dataclass(frozen=True)
class LiveView:
    """A streaming job, with functions to read its output and to compact it on demand."""

    job: StreamJob
    read: Callable[[], DataFrame]
    compact: Callable[[], None] = lambda: None


def live_sentiment_counts(
    predictions: DataFrame, path: str, checkpoint: str
) -> LiveView:
    """Publish the count of each class code after every micro-batch."""
    return _snapshot_view(sentiment_counts(predictions), path, checkpoint)


def live_daily_sentiment(
    predictions: DataFrame, path: str, checkpoint: str
) -> LiveView:
    """Publish the class counts per scoring day after every micro-batch."""
    return _snapshot_view(daily_sentiment(predictions), path, checkpoint)


def live_feed(records: DataFrame, path: str, checkpoint: str, n: int = 20) -> LiveView:
    """Publish the ``n`` most recently sent messages of each class. The previous snapshot is the only state."""
    snapshots = Snapshots(records.sparkSession, path, records.schema)

    def rank_by_recency(df: DataFrame) -> DataFrame:
        return top_per_group(
            df, SENTIMENT_COL, [desc("sent_at"), desc("message_id")], n
        )

    def get_latest_messages(df: DataFrame) -> DataFrame:
        """Rank only the ids, then filter to the top rows, to avoid shuffling the text of the other rows."""
        top_rows = (
            rank_by_recency(
                df.select(SENTIMENT_COL, "sent_at", "message_id").distinct()
            )
            .select("message_id")
            .collect()
        )
        return deduplicate_messages(
            df.filter(col("message_id").isin([row.message_id for row in top_rows]))
        )

    sink = fan_out([snapshot_merge_sink(snapshots, get_latest_messages)])
    return LiveView(
        StreamJob(records, sink, checkpoint),
        lambda: rank_by_recency(snapshots.latest()),
    )


def live_opinions(records: DataFrame, path: str, checkpoint: str) -> LiveView:
    """Upsert the most recently sent record per reviewer and product. Late messages never overwrite newer ones."""
    keys = ("reviewer_id", "product_id")
    opinions = drop_incomplete(records, keys).select(
        *keys, "message_id", "sent_at", "rating", SENTIMENT_COL
    )
    table = KeyedTable(
        records.sparkSession,
        path,
        opinions.schema,
        keys,
        order=("sent_at", "message_id"),
    )
    return LiveView(
        StreamJob(opinions, table.write, checkpoint), table.read, table.compact
    )


def live_product_windows(
    records: DataFrame,
    path: str,
    checkpoint: str,
    length: str = "24 hours",
    slide: str = "6 hours",
    max_lateness: str | None = None,
) -> LiveView:
    """Count classes per product in sliding windows over ``sent_at``, publishing only changed windows.

    Messages are deduplicated. Those that exceed ``max_lateness`` are kept in the checkpoint's ``SeenMessages``.
    """
    spark = records.sparkSession
    keys = ["product_id", "window_start"]
    product_records = drop_incomplete(records, ["product_id"]).select(
        *ENVELOPE_COLUMNS, "product_id", SENTIMENT_COL
    )

    def count_by_window(df: DataFrame) -> DataFrame:
        counts = df.groupBy("product_id", window("sent_at", length, slide)).agg(
            *class_counts(SENTIMENT_COL)
        )
        return counts.select(
            "product_id", col("window.start").alias("window_start"), *CLASS_NAMES
        )

    def with_negative_share(counts: DataFrame) -> DataFrame:
        return counts.withColumn(
            "negative_share", ratio("negative", expr("negative + neutral + positive"))
        )

    seen = SeenMessages(spark, checkpoint, max_lateness)
    table = KeyedTable(
        spark, path, with_negative_share(count_by_window(product_records)).schema, keys
    )

    def upsert_windows(batch: DataFrame, batch_id: int) -> None:
        with cached(batch), cached(
            count_by_window(select_admitted_rows(batch, seen.admit(batch, batch_id)))
        ) as new_counts:
            start_micros = unix_micros("window_start")
            bounds = new_counts.agg(F.min(start_micros), F.max(start_micros)).first()
            min_start, max_start = (
                timestamp_micros(lit(bound or 0)) for bound in bounds
            )
            existing_counts = table.read(end=batch_id).filter(
                col("window_start").between(min_start, max_start)
            )
            combined = new_counts.unionByName(
                existing_counts.join(new_counts, keys, "left_semi").select(
                    *new_counts.columns
                )
            )
            table.write(
                with_negative_share(_sum_by_keys(combined, keys, CLASS_NAMES)), batch_id
            )

    return LiveView(
        StreamJob(product_records, upsert_windows, checkpoint),
        table.read,
        table.compact,
    )


def live_topic_health(
    messages: DataFrame, rejects: Sink, path: str, checkpoint: str
) -> LiveView:
    """Count deliveries and bytes per send date and status, and quarantine invalid messages.

    Running totals are kept in the snapshots, so each message is parsed only once for both outputs.
    """
    parsed = parse_messages(messages).select(*ENVELOPE_COLUMNS, "payload", "status")

    def to_delivery_metrics(batch: DataFrame) -> DataFrame:
        return batch.withColumn("day", utc_day("sent_at")).selectExpr(
            "day",
            "status",
            "1L AS deliveries",
            "coalesce(length(payload), 0L) AS payload_bytes",
        )

    def aggregate_metrics(df: DataFrame) -> DataFrame:
        return _sum_by_keys(df, ["day", "status"], ["deliveries", "payload_bytes"])

    snapshots = Snapshots(
        messages.sparkSession, path, to_delivery_metrics(parsed).schema
    )
    sink = fan_out(
        [
            with_transform(rejected_messages, rejects),
            with_transform(
                to_delivery_metrics, snapshot_merge_sink(snapshots, aggregate_metrics)
            ),
        ]
    )
    return LiveView(StreamJob(parsed, sink, checkpoint), snapshots.latest)


def live_shadow_scores(
    registry: ModelRegistry,
    chosen: SentimentModel,
    messages: DataFrame,
    path: str,
    checkpoint: str,
    max_lateness: str | None = None,
) -> LiveView:
    """Track accuracy against star ratings and agreement with the ``chosen`` model, per saved model and send date.

    If there are too many models to load at once, each micro-batch is scored one model group at a time. A model saved
    between runs is evaluated from the next run on. Messages are scored before deduplication to avoid shuffling text.
    """
    spark = messages.sparkSession
    seen = SeenMessages(spark, checkpoint, max_lateness)
    snapshots = Snapshots(spark, path, _SHADOW_METRICS_SCHEMA)

    def aggregate_metrics(df: DataFrame) -> DataFrame:
        totals = _sum_by_keys(
            df,
            ["model_name", "day"],
            ["messages", "rated", "correct", "same_as_chosen"],
        )
        return totals.withColumn("accuracy", ratio("correct", "rated"))

    def evaluate_batch(batch: DataFrame, batch_id: int) -> None:
        def evaluate_model_group(models: list[SentimentModel]) -> DataFrame:
            models_by_name = {chosen.name: chosen} | {
                model.name: model for model in models
            }
            predictions = predict_with_models(
                list(models_by_name.values()), batch
            ).drop("review_text")
            return (
                select_admitted_rows(predictions, admitted)
                .select(
                    "*", explode_outer("predictions").alias("model_name", "prediction")
                )
                .filter(col("model_name").isin([model.name for model in models]))
                .groupBy("model_name", utc_day("sent_at").alias("day"))
                .agg(
                    count("*").alias("messages"),
                    count("label").alias("rated"),
                    expr("count_if(prediction = label) AS correct"),
                    count_if(
                        col("prediction") == col("predictions")[chosen.name]
                    ).alias("same_as_chosen"),
                )
            )

        with cached(batch), scratch_folder(
            spark, "model-groups", checkpoint
        ) as scratch_dir:
            admitted = seen.admit(batch, batch_id)
            batch_metrics = registry.for_all(
                evaluate_model_group, scratch_dir
            ).withColumn("accuracy", lit(None))
            snapshot_merge_sink(snapshots, aggregate_metrics)(batch_metrics, batch_id)

    reviews = extract_valid_reviews(messages).select(
        *ENVELOPE_COLUMNS, "review_text", rating_label("overall").alias("label")
    )
    return LiveView(StreamJob(reviews, evaluate_batch, checkpoint), snapshots.latest)


def _sum_by_keys(
    df: DataFrame, keys: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in count_cols))


def _snapshot_view(aggregate: DataFrame, path: str, checkpoint: str) -> LiveView:
    """Publish the complete result of a streaming aggregation after every micro-batch."""
    table = Snapshots(aggregate.sparkSession, path, aggregate.schema)
    return LiveView(
        StreamJob(
            aggregate, table.write, checkpoint, "complete", SMALL_STATE_PARTITIONS
        ),
        table.latest,
    )
