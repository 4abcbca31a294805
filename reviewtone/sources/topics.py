"""The review topic, backed by Kafka or by a directory when no broker is available. Both have the same schema."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Literal, Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, spark_partition_id
from pyspark.sql.streaming import DataStreamReader

from reviewtone import storage
from reviewtone.frames import cached
from reviewtone.functions.numbers import generate_ids_after
from reviewtone.functions.strict_json import on_one_line
from reviewtone.operators.messages import encode_messages, split_valid_json
from reviewtone.schemas import ENVELOPE_COLUMNS, MESSAGE_SCHEMA, ReviewField

StartingOffsets = Literal["earliest", "latest"]

# Limit micro-batch size so that a batch can be cached. Any remaining backlog is deferred to later batches.
MAX_BATCH_BYTES_PER_CORE = 256 * 2**20
MAX_BATCH_MESSAGES_PER_CORE = 250_000


class Topic(Protocol):
    """A log of unkeyed binary messages."""

    def publish(self, messages_df: DataFrame) -> int:
        """Publish each row's ``payload`` as one message and return the number sent."""

    def subscribe(self, start: StartingOffsets, checkpoint_dir: str) -> DataFrame:
        """Stream the messages. ``start`` only applies when ``checkpoint_dir`` has no saved progress."""

    def read(self) -> DataFrame:
        """Read all messages currently in the topic as a batch DataFrame."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the Spark Kafka connector.

    ``options`` are passed to the connector, e.g. security settings, a ``maxOffsetsPerTrigger`` override,
    or ``minPartitions`` to split a hot partition across multiple tasks.
    """

    spark: SparkSession
    servers: str
    name: str = "reviews"
    options: Mapping[str, str] = field(default_factory=dict)
    format: str = "kafka"

    def publish(self, messages_df: DataFrame) -> int:
        """Publish from all executors in parallel. Delivery is at-least-once: task retries can produce duplicates."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        with cached(messages_df.selectExpr("payload AS value")) as values_df:
            values_df.write.format(self.format).options(**options).mode("append").save()
            return values_df.count()

    def subscribe(self, start: StartingOffsets, checkpoint_dir: str) -> DataFrame:
        """Stream the topic in bounded micro-batches, skipping offsets that the broker no longer retains."""
        max_offsets = (
            MAX_BATCH_MESSAGES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        return self._messages(
            self.spark.readStream.option("maxOffsetsPerTrigger", max_offsets), start
        )

    def read(self) -> DataFrame:
        """Read all messages that the broker still retains."""
        return self._messages(self.spark.read, "earliest")

    def _messages(
        self, reader: DataFrameReader | DataStreamReader, start: StartingOffsets
    ) -> DataFrame:
        """Load Kafka records, deriving each message ID from the partition and offset."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": start,
            "failOnDataLoss": "false",
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
        }
        records_df = reader.format(self.format).options(**options).load()
        return records_df.selectExpr(
            "shiftleft(bigint(partition), 48) + offset AS message_id",
            "partition AS topic_partition",
            "offset AS topic_offset",
            "timestamp AS sent_at",
            "value AS payload",
        )


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic with one ``segment=<n>`` directory per publish call. Supports one producer at a time."""

    spark: SparkSession
    path: str
    max_files_per_batch: int | None = None

    def publish(self, messages_df: DataFrame) -> int:
        """Append a segment. Existing envelope columns are preserved if all of them are present."""
        if not set(ENVELOPE_COLUMNS) <= set(messages_df.columns):
            messages_df = self._with_envelope(messages_df)
        segment_path = f"{self.path}/segment={self._next_segment()}"
        messages_df.select(*ENVELOPE_COLUMNS, "payload").write.parquet(segment_path)
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(segment_path).count()

    def subscribe(self, start: StartingOffsets, checkpoint_dir: str) -> DataFrame:
        """Stream the segments in bounded micro-batches, skipping files that have since been deleted.

        The starting segment is saved in ``checkpoint_dir`` for restarts. Files in earlier segments are never listed.
        """
        start_markers = _list_segments(self.spark, f"{checkpoint_dir}/start")
        first_segment = (
            min(start_markers)
            if start_markers
            else self._next_segment() if start == "latest" else 0
        )
        storage.make_folder(
            self.spark, f"{checkpoint_dir}/start/segment={first_segment}"
        )
        storage.make_folder(self.spark, self.path)
        reader = self.spark.readStream.schema(MESSAGE_SCHEMA).option(
            "ignoreMissingFiles", True
        )
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        else:
            num_cores = self.spark.sparkContext.defaultParallelism
            reader = reader.option(
                "maxBytesPerTrigger", MAX_BATCH_BYTES_PER_CORE * num_cores
            )
        return reader.parquet(
            f"{self.path}/segment={_glob_numbers_from(first_segment)}",
            recursiveFileLookup=True,
        )

    def read(self) -> DataFrame:
        """Read all messages published so far as a batch DataFrame."""
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(self.path).drop("segment")

    def _next_segment(self) -> int:
        return max(_list_segments(self.spark, self.path), default=-1) + 1

    def _with_envelope(self, messages_df: DataFrame) -> DataFrame:
        """Add envelope columns, with IDs above the current maximum. Spark partitions act as topic partitions."""
        max_id = (
            self.read().agg(F.max("message_id")).first()[0]
            if self._next_segment()
            else None
        )
        return messages_df.withColumn(
            "message_id", generate_ids_after(max_id)
        ).withColumns(
            {
                "topic_partition": spark_partition_id(),
                "topic_offset": col("message_id"),
                "sent_at": current_timestamp(),
            }
        )


def open_topic(
    spark: SparkSession, address: str, options: Mapping[str, str] | None = None
) -> Topic:
    """Open the topic at ``kafka://<servers>/<name>`` or a directory path. ``options`` only apply to Kafka."""
    if not address.startswith("kafka://"):
        return FolderTopic(spark, address)
    servers, _, name = address.removeprefix("kafka://").partition("/")
    return KafkaTopic(spark, servers, name or KafkaTopic.name, options or {})


def read_review_stream(
    topic: Topic, checkpoint_dir: str, start: StartingOffsets = "latest"
) -> DataFrame:
    """Subscribe to a topic for the job that checkpoints to ``checkpoint_dir``."""
    if start not in ("earliest", "latest"):
        raise ValueError(f"start must be 'earliest' or 'latest', not {start!r}.")
    return topic.subscribe(start, checkpoint_dir)


def publish_reviews(
    reviews: DataFrame, topic: Topic, extra: Sequence[ReviewField] = ()
) -> int:
    """Publish each review as one JSON message and return the number sent."""
    return topic.publish(encode_messages(reviews, extra).select("payload"))


def publish_lines(lines_df: DataFrame, topic: Topic) -> tuple[int, DataFrame]:
    """Publish each ``line_text`` that is strictly valid JSON. Return the number sent and the rejected lines."""
    valid_df, rejected_df = split_valid_json(lines_df, "line_text")
    return (
        topic.publish(
            valid_df.select(on_one_line("line_text").cast("binary").alias("payload"))
        ),
        rejected_df,
    )


def _list_segments(spark: SparkSession, folder: str) -> list[int]:
    return [
        int(path.rsplit("=", 1)[1]) for path in storage.find(spark, folder, "segment=*")
    ]


def _glob_numbers_from(first: int) -> str:
    """Build a glob for integers >= ``first``: the number itself, larger ones of equal length, and longer ones."""
    digits = str(first)
    greater_patterns = (
        f"{digits[:index]}[{int(digit) + 1}-9]{'?' * (len(digits) - index - 1)}"
        for index, digit in enumerate(digits)
        if digit != "9"
    )
    return "{" + ",".join([digits, *greater_patterns, "?" * len(digits) + "?*"]) + "}"
