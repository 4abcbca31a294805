"""Deduplicate message deliveries using a durable table with one entry per message.

Duplicates within a batch are combined map-side, so a hot key causes no skew. Duplicates share a topic partition and
offset, so each batch is then compared only with stored entries in the offset ranges it covers.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    shiftright,
    unix_micros,
)
from pyspark.sql.types import StructType

from reviewtone.frames import collect_if_small
from reviewtone.operators.messages import deduplicate_messages
from reviewtone.schemas import ENVELOPE_SCHEMA, ENVELOPE_COLUMNS
from reviewtone.sources.batches import BatchTable, Snapshots

# Maximum offset ranges per scan filter, and the increasing offset block sizes (in bits) tried to stay within it.
MAX_RANGES = 128
BLOCK_BITS = (12, 24, 63)


class MessageTable(BatchTable):
    """A table that enforces one record per ``message_id`` without relying on a checkpoint.

    Redeliveries are exact duplicates, so an upsert only needs to insert the ids not yet stored.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType):
        super().__init__(spark, path, schema, timed_by="sent_at")

    def write(
        self, batch_df: DataFrame, batch_id: int = 0, among: Sequence[int] | None = None
    ) -> None:
        """Append records for new messages under ``batch_id`` or the next available id. Cache ``batch_df`` first.

        ``among`` restricts the duplicate lookup to the batch ids returned by ``batches_holding``.
        """
        next_batch_id = self.next_batch_id()
        super().write(
            unseen(batch_df, self, next_batch_id, among), max(batch_id, next_batch_id)
        )

    def batches_holding(self, messages: DataFrame) -> list[int]:
        """Return the ids of the batches containing any of ``messages``. Only the stored message ids are read."""
        matched_df = self.read().join(messages, "message_id", "left_semi")
        return sorted(matched_df.agg(collect_set("batch_id")).first()[0])

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, skipping parts that cannot contain them."""
        parts = [
            part
            for part in self._parts()
            if any(part.first <= batch_id <= part.last for batch_id in batch_ids)
        ]
        return self._scan(parts, self.schema).filter(col("batch_id").isin(*batch_ids))


class SeenMessages:
    """Deduplication state for a streaming job: one envelope per id, stored in the batch that first delivered it.

    Lateness is unlimited by default. With ``max_lateness``, such as ``"30 days"``, the watermark trails the latest
    ``sent_at`` of earlier batches by that interval. Older messages are rejected and flagged ``late`` in ``entries``.
    """

    def __init__(
        self, spark: SparkSession, checkpoint: str, max_lateness: str | None = None
    ):
        self.entries = BatchTable(
            spark,
            f"{checkpoint}/seen",
            f"{ENVELOPE_SCHEMA}, late boolean",
            timed_by="sent_at",
        )
        self._newest = Snapshots(spark, f"{checkpoint}/newest", "sent_at timestamp")
        self._max_lateness = max_lateness

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Record a batch's new messages and return the ids of the on-time ones. A replay returns the same ids."""
        envelopes = batch_df.select(*ENVELOPE_COLUMNS)
        is_late = lit(False)
        if self._max_lateness:
            previous_max_df = self._newest.latest(before=batch_id)
            watermark = previous_max_df.agg(
                unix_micros(F.max("sent_at") - expr(f"INTERVAL {self._max_lateness}"))
            ).first()[0]
            is_late = coalesce(unix_micros("sent_at") < lit(watermark), is_late)
            event_times = previous_max_df.union(envelopes.select("sent_at"))
            self._newest.write(
                event_times.agg(F.max("sent_at").alias("sent_at")), batch_id
            )
        self.entries.write(
            unseen(envelopes, self.entries, batch_id).withColumn("late", is_late),
            batch_id,
        )
        return (
            self.entries.read(batch_id, batch_id + 1)
            .filter("NOT late")
            .select("message_id")
        )

    def too_late(self) -> DataFrame:
        """Return the envelopes of messages rejected as late, so they can be located in the topic."""
        return self.entries.read().filter("late").drop("late")


def select_admitted_rows(df: DataFrame, admitted_ids: DataFrame) -> DataFrame:
    """Return one row of ``df`` for each id returned by ``SeenMessages.admit``."""
    return deduplicate_messages(df).join(admitted_ids, "message_id", "left_semi")


def unseen(
    messages: DataFrame,
    table: BatchTable,
    end_batch_id: int,
    among: Sequence[int] | None = None,
) -> DataFrame:
    """Return one row per message not stored in ``table`` before ``end_batch_id``, in topic order within each file.

    If ``among`` is given, only those batches are searched.
    """
    new_messages = deduplicate_messages(messages)
    if end_batch_id and (among is None or among):
        stored_messages = read_duplicate_candidates(messages, table, end_batch_id)
        if among:
            stored_messages = stored_messages.filter(col("batch_id").isin(*among))
        new_messages = new_messages.join(stored_messages, "message_id", "left_anti")
    return new_messages.sortWithinPartitions("topic_partition", "topic_offset")


def read_duplicate_candidates(
    messages: DataFrame, table: BatchTable, end_batch_id: int
) -> DataFrame:
    """Read stored rows in the offset ranges of ``messages``. Parquet predicate pushdown skips the rest of each file."""
    offset_range = expr("array(min(topic_offset), max(topic_offset)) AS offsets")
    time_range = expr(
        "array(min(unix_seconds(sent_at)), max(unix_seconds(sent_at))) AS span"
    )
    for bits in BLOCK_BITS:
        blocks = messages.groupBy(
            "topic_partition", shiftright("topic_offset", bits).alias("block")
        )
        ranges = collect_if_small(blocks.agg(offset_range, time_range), MAX_RANGES)
        if ranges is not None:
            predicates = (
                f"topic_partition = {partition} AND topic_offset >= {low} AND topic_offset <= {high}"
                for partition, _, (low, high), _ in ranges
            )
            return table.read(
                end=end_batch_id, during=[row.span for row in ranges]
            ).filter(" OR ".join(["false", *predicates]))
    return table.read(end=end_batch_id)
