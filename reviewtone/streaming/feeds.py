"""JSON feeds polled by the dashboards, published under fixed names and refreshed from a prediction store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, posexplode, when

from reviewtone import storage
from reviewtone.operators.reports import (
    SENTIMENT_COL,
    FEEDS,
    LIVE_FEED,
    daily_class_counts,
    build_feeds_from_counts,
)
from reviewtone.sources.batches import Snapshots
from reviewtone.sources.stores import MongoCollection, RecordSource

_FEED_ENTRY_SCHEMA = "_id: double, date: string, count: bigint, negative: bigint, neutral: bigint, positive: bigint"


class FeedKeeper:
    """Incrementally refreshes the feeds in ``feed_dir``, reading only new batches from the store.

    Running counts are stored as a snapshot in ``state``, versioned by the last batch included. This commits counts
    and progress atomically, so a retried or interrupted refresh never double-counts.
    """

    def __init__(
        self, spark: SparkSession, store: RecordSource, feed_dir: str, state: str
    ):
        self.store = store
        self.folder = feed_dir
        self.counts = Snapshots(
            spark, state, f"date string, {SENTIMENT_COL} double, count bigint"
        )
        self._published_until: int | None = None

    def refresh(self) -> None:
        """Update the feeds with the store's new records. If the store is empty, each feed is an empty array."""
        if isinstance(self.store, MongoCollection):
            # In MongoDB, a redelivery moves its document to a later batch, so counts must be fully recomputed.
            publish_feeds(daily_class_counts(self.store.read()), self.folder)
            return
        start = self.counts.next_batch_id()
        end = self.store.next_batch_id()
        if end < start:
            raise ValueError(
                f"{self.counts.path} has counted more batches than this store holds. Use a new path."
            )
        if end > start:
            combined_df = self.counts.latest().unionByName(
                daily_class_counts(self.store.read(start, end))
            )
            self.counts.write(
                combined_df.groupBy("date", SENTIMENT_COL).agg(
                    F.sum("count").alias("count")
                ),
                end - 1,
            )
        if end != self._published_until:
            publish_feeds(self.counts.latest(), self.folder)
            self._published_until = end


def publish_feeds(counts_df: DataFrame, feed_dir: str) -> None:
    """Build the feeds from ``daily_class_counts`` output and atomically replace each ``<feed_dir>/<feed>.json``."""
    for feed, body in build_feeds_from_counts(counts_df).collect():
        storage.write_file_atomic(
            counts_df.sparkSession, f"{feed_dir}/{feed}.json", body.encode()
        )


def read_feeds(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Read the ``body`` of each published ``feed``."""
    documents_df = spark.read.text(
        [f"{feed_dir}/{feed}.json" for feed in FEEDS], wholetext=True
    )
    return documents_df.selectExpr(
        "substring_index(_metadata.file_name, '.', 1) AS feed", "value AS body"
    )


def feed_entries(feeds_df: DataFrame) -> DataFrame:
    """Explode each feed into one row per entry, with a 1-based ``position`` for ordered feeds."""
    parsed = from_json("body", f"array<struct<{_FEED_ENTRY_SCHEMA}>>")
    entries_df = feeds_df.select("feed", posexplode(parsed).alias("index", "entry"))
    position = when(col("feed") != LIVE_FEED, col("index") + 1).alias("position")
    count_cols = (
        f"entry.{name}" for name in ("count", "negative", "neutral", "positive")
    )
    return entries_df.select(
        "feed",
        col("entry._id").alias(SENTIMENT_COL),
        "entry.date",
        position,
        *count_cols,
    )
