"""Monitoring for the streaming scorer: a preview and a report of every micro-batch."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import col, row_number

from reviewtone.frames import create_local_df
from reviewtone.operators.reports import sample_prediction
from reviewtone.schemas import RECORD_SCHEMA
from reviewtone.sources.batches import BatchTable
from reviewtone.streaming.runner import Sink
from reviewtone.streaming.sinks import with_transform

log = logging.getLogger(__name__)

PREVIEW_ROWS = 20

_REPORT_SCHEMA = (
    "records bigint, rejects bigint, sample_reviewer_id string, sample_sentiment double"
)


@dataclass(frozen=True)
class BatchReport:
    """Summary of a micro-batch. ``sample`` holds the reviewer and class of its first record by id, if any."""

    batch_id: int
    records: int
    rejects: int
    sample: Row | None


class Monitor:
    """Two small tables in one directory, ``preview`` and ``batches``, which can be read while the scorer runs."""

    def __init__(self, spark: SparkSession, path: str):
        self.preview = BatchTable(
            spark,
            f"{path}/preview",
            f"position int, message_id bigint, {RECORD_SCHEMA}",
        )
        self.batches = BatchTable(spark, f"{path}/batches", _REPORT_SCHEMA)

    def report(self, report: BatchReport) -> None:
        """Write and log the report of a completed micro-batch, even if it has no records."""
        row = (report.records, report.rejects, *(report.sample or (None, None)))
        self.batches.write(
            create_local_df(self.batches.spark, [row], _REPORT_SCHEMA), report.batch_id
        )
        log.info(report)

    def read(self) -> DataFrame:
        """Return each preview record with its batch's record count (``batch_records``) and an ``is_sample`` flag."""
        batch_sizes = self.batches.read().selectExpr(
            "batch_id", "records AS batch_records"
        )
        return (
            self.preview.read()
            .join(batch_sizes, "batch_id")
            .withColumn("is_sample", col("position") == 1)
        )


def preview_sink(sink: Sink, rows: int = PREVIEW_ROWS) -> Sink:
    """Wrap ``sink`` so that it receives the first ``rows`` scored records of each micro-batch with their position."""
    position = row_number().over(Window.orderBy("message_id")).alias("position")
    return with_transform(
        lambda batch: sample_prediction(batch, rows, ["message_id"]).select(
            position, "*"
        ),
        sink,
    )
