"""Storage backends for prediction records and derived tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from reviewtone import storage
from reviewtone.operators.ranking import latest_per_key
from reviewtone.schemas import RECORD_SCHEMA
from reviewtone.sources.batches import BatchTable, Snapshots

# Number of batches between compaction checks on a keyed table.
COMPACT_EVERY = 8

_MESSAGE_RECORD = f"{RECORD_SCHEMA}, message_id bigint"
_STORED_RECORD = f"{_MESSAGE_RECORD}, batch_id bigint"


class RecordSource(Protocol):
    """A source of prediction records that supports full and incremental reads."""

    def read(self, first: int = 0, end: int | None = None) -> DataFrame:
        """Read the records in the batch range ``[first, end)``, including their ``batch_id``."""

    def next_batch_id(self) -> int:
        """Return a batch ID below which all batches are complete."""


class PredictionStore(RecordSource, Protocol):
    """A store that a scoring job writes prediction records to."""

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch idempotently, so it can be retried after a failure at any point."""


class KeyedTable:
    """A merge-on-read table with one row per key, where upsert cost depends mostly on the batch size.

    Upserts are appended to a change log and deduplicated on read, keeping the row with the highest ``order``
    values and breaking ties by latest batch. The table is compacted when the pending changes reach half the
    snapshot size, so a read costs about as much as scanning the current rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str],
        order: Sequence[str] = (),
    ):
        self.changes = BatchTable(spark, f"{path}/changes", schema)
        self.settled = Snapshots(spark, f"{path}/settled", schema)
        self.keys = keys
        self.order = order

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch. Without ``order`` columns, keys must be unique within the batch."""
        self.changes.write(
            latest_per_key(batch_df, self.keys, self.order) if self.order else batch_df,
            batch_id,
        )
        if (batch_id + 1) % COMPACT_EVERY == 0:
            uncompacted_df = self.changes.read(self.settled.next_batch_id())
            if 2 * storage.size_in_bytes(uncompacted_df) >= storage.size_in_bytes(
                self.settled.latest()
            ):
                self.compact()

    def read(self, end: int | None = None) -> DataFrame:
        """Return the latest row per key, optionally before batch ``end``. Key filters are pushed down to the scan."""
        snapshot_end = self.settled.next_batch_id(end)
        snapshot_df = self.settled.latest(snapshot_end).withColumn("batch_id", lit(-1))
        combined_df = snapshot_df.unionByName(self.changes.read(snapshot_end, end))
        return latest_per_key(combined_df, self.keys, [*self.order, "batch_id"]).drop(
            "batch_id"
        )

    def compact(self) -> None:
        """Merge all pending changes into a new snapshot so that readers can skip them."""
        end = self.changes.next_batch_id()
        if end > self.settled.next_batch_id():
            self.settled.write(self.read(end), end - 1)


@dataclass(frozen=True)
class MongoCollection:
    """A MongoDB collection. Requires the MongoDB Spark connector, version 10 or later."""

    spark: SparkSession
    uri: str
    database: str = "sentiment"
    collection: str = "predictions"
    format: str = "mongodb"

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert by ``message_id`` so that retrying a batch is idempotent."""
        documents_df = batch_df.withColumns(
            {"_id": col("message_id"), "batch_id": lit(batch_id).cast("bigint")}
        )
        upsert_options = {
            "operationType": "replace",
            "idFieldList": "_id",
            "upsertDocument": "true",
        }
        documents_df.write.format(self.format).options(
            **self._options(), **upsert_options
        ).mode("append").save()

    def read(self, first: int = 0, end: int | None = None) -> DataFrame:
        """Read the batch range ``[first, end)``. An explicit schema avoids sampling for schema inference."""
        reader = self.spark.read.format(self.format).options(**self._options())
        return _filter_batch_range(reader.schema(_STORED_RECORD).load(), first, end)

    def next_batch_id(self) -> int:
        """Return the latest batch's own ID, since batch writes are not atomic and it may be incomplete."""
        return self.read().agg(F.max("batch_id")).first()[0] or 0

    def _options(self) -> dict[str, str]:
        return {
            "connection.uri": self.uri,
            "database": self.database,
            "collection": self.collection,
        }


@dataclass(frozen=True)
class ParquetRecords:
    """Prediction records in a plain Parquet table. Assumes complete batches are appended in ID order."""

    spark: SparkSession
    path: str

    def read(self, first: int = 0, end: int | None = None) -> DataFrame:
        """Read the batch range ``[first, end)``."""
        return _filter_batch_range(
            self.spark.read.schema(_STORED_RECORD).parquet(self.path), first, end
        )

    def next_batch_id(self) -> int:
        """Return the latest batch ID plus one, or 0 if the table is empty."""
        return self.read().agg(F.max("batch_id") + 1).first()[0] or 0


def open_store(spark: SparkSession, target: str) -> PredictionStore:
    """Open the prediction store at a ``mongodb://`` URI or directory path."""
    if target.startswith(("mongodb://", "mongodb+srv://")):
        return MongoCollection(spark, target)
    return BatchTable(spark, target, _MESSAGE_RECORD)


def open_records(spark: SparkSession, target: str) -> RecordSource:
    """Open ``target`` as a prediction store, which may not exist yet, or as a plain Parquet table."""
    store = open_store(spark, target)
    if isinstance(store, BatchTable) and not storage.exists(
        spark, f"{target}/_manifest.json"
    ):
        if not storage.is_empty(spark, target) and not storage.find(
            spark, target, "_writer-*"
        ):
            return ParquetRecords(spark, target)
    return store


def read_predictions(spark: SparkSession, target: str) -> DataFrame:
    """Read all records from the prediction store or plain Parquet table at ``target``."""
    source = open_records(spark, target)
    if isinstance(source, BatchTable) and not storage.exists(spark, target):
        raise FileNotFoundError(f"There is no store at {target}.")
    return source.read()


def write_by_day(report_df: DataFrame, path: str) -> DataFrame:
    """Overwrite only the ``date`` partitions present in ``report_df``, then read back the full table.

    The rebalance hint coalesces a small partition into one file and splits a skewed one across several.
    """
    writer = (
        report_df.hint("rebalance", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.parquet(path, partitionBy="date")
    return (
        report_df.sparkSession.read.schema(report_df.schema)
        .parquet(path)
        .select(*report_df.columns)
    )


def _filter_batch_range(records: DataFrame, first: int, end: int | None) -> DataFrame:
    records = records.filter(col("batch_id") >= first) if first else records
    return records if end is None else records.filter(col("batch_id") < end)
