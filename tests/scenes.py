"""Test harness and fault injection helpers for streaming jobs. All messages are synthetic."""

import pytest
from pyspark.errors import StreamingQueryException

from reviewtone.sources.batches import BatchTable, Snapshots
from reviewtone.sources.topics import FolderTopic, read_review_stream
from reviewtone.streaming.runner import StreamJob
from tests.support import make_table_df

POSITIVE_REVIEW = {
    "reviewerID": "U1",
    "asin": "P1",
    "reviewText": "great great excellent love",
    "overall": 5,
}
NEGATIVE_REVIEW = {
    "reviewerID": "U1",
    "asin": "P1",
    "reviewText": "awful broke flimsy useless refund " * 5,
    "overall": 1,
}


class StreamHarness:
    """Provides a file-based topic, read one published file per micro-batch, and output tables for a job."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir
        self.checkpoint = f"{base_dir}/checkpoint"
        self.topic = FolderTopic(spark, f"{base_dir}/topic", max_files_per_batch=1)

    def send(self, *messages: dict) -> None:
        self.topic.publish(
            make_table_df(self.spark, "review_messages", messages).coalesce(1)
        )

    def stream(self):
        return read_review_stream(self.topic, self.checkpoint, "earliest")

    def table(self, name: str, schema) -> BatchTable:
        return BatchTable(self.spark, f"{self.folder}/{name}", schema)

    def snapshots(self, name: str, schema) -> Snapshots:
        return Snapshots(self.spark, f"{self.folder}/{name}", schema)


def fail_once_sink(sink, at: int):
    """Wrap a sink so that it raises once, after first writing batch ``at``."""
    pending_failures = {at}

    def write(batch_df, batch_id: int) -> None:
        sink(batch_df, batch_id)
        if batch_id in pending_failures:
            pending_failures.clear()
            raise OSError("the store went away")

    return write


def crash_and_resume(job: StreamJob) -> None:
    with pytest.raises(StreamingQueryException, match="the store went away"):
        job.drain()
    job.drain()


def ids(df) -> list[int]:
    return sorted(row.message_id for row in df.select("message_id").collect())
