"""Replay a stored table through a streaming job, with the checkpoint and outputs in one directory."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reviewtone.schemas import MESSAGE_SCHEMA, REJECT_SCHEMA
from reviewtone.sources.batches import BatchTable
from reviewtone.sources.tables import table_path
from reviewtone.storage import output_folder
from reviewtone.streaming.backlog import Backlog
from reviewtone.streaming.live import LiveView
from reviewtone.streaming.monitor import Monitor
from reviewtone.streaming.runner import Sink, StreamJob
from reviewtone.streaming.scoring import (
    filter_accepted_records,
    monitored_scorer,
    write_predictions,
)


@dataclass(frozen=True)
class Replay:
    """A backlog and the output directory of the job that consumes it."""

    backlog: Backlog
    out: str

    @classmethod
    def of(cls, spark: SparkSession, path: str, schema: str, out: str) -> "Replay":
        """Create a replay of the ``schema`` columns of the Parquet table at ``path``."""
        return cls(Backlog.of(spark, path, schema, f"{out}/backlog"), out)

    @classmethod
    def of_topic(
        cls, spark: SparkSession, data_dir: str, job_name: str, out: str | None
    ) -> "Replay":
        """Create a replay of the ``review_messages`` table in ``data_dir``."""
        return cls.of(
            spark,
            table_path(data_dir, "review_messages"),
            MESSAGE_SCHEMA,
            output_folder(spark, job_name, out),
        )

    @classmethod
    def of_log(
        cls, spark: SparkSession, data_dir: str, job_name: str, out: str | None
    ) -> "Replay":
        """Create a replay of the sentiment and timestamp columns of the ``prediction_log`` table in ``data_dir``."""
        schema = "predicted_sentiment double, prediction_timestamp timestamp"
        return cls.of(
            spark,
            table_path(data_dir, "prediction_log"),
            schema,
            output_folder(spark, job_name, out),
        )

    @property
    def stream(self) -> DataFrame:
        """The source table as a streaming DataFrame."""
        return self.backlog.stream

    @property
    def checkpoint(self) -> str:
        """The job's checkpoint location."""
        return f"{self.out}/checkpoint"

    @property
    def rejects(self) -> BatchTable:
        """The dead-letter table for invalid messages."""
        return self.table("rejects", REJECT_SCHEMA)

    def table(
        self, name: str, schema: str | StructType, format: str = "parquet"
    ) -> BatchTable:
        """Return the table ``name`` in the job's output directory."""
        return BatchTable(
            self.stream.sparkSession, f"{self.out}/{name}", schema, format
        )

    def run(self, job: StreamJob) -> None:
        """Run a job until the backlog is drained."""
        self.backlog.run(job)

    def store(self, scored: DataFrame, also: Sequence[Sink] = ()) -> DataFrame:
        """Write a scored stream to the job's ``store`` and any additional sinks, then read the store back."""
        store = self.table("store", filter_accepted_records(scored).schema)
        self.run(
            write_predictions(
                scored, [store.write, *also], self.rejects.write, self.checkpoint
            )
        )
        return store.read()

    def store_monitored(self, scored: DataFrame) -> tuple[DataFrame, Monitor]:
        """Like ``store``, but also write a preview and a report of each micro-batch to the job's ``monitor``."""
        store = self.table("store", filter_accepted_records(scored).schema)
        monitor = Monitor(scored.sparkSession, f"{self.out}/monitor")
        self.run(
            monitored_scorer(
                scored, store.write, self.rejects.write, self.checkpoint, monitor
            )
        )
        return store.read(), monitor

    def view(self, view_factory: Callable[..., LiveView], *inputs) -> DataFrame:
        """Build a live view at ``view`` with ``view_factory(*inputs, path, checkpoint)``, run it and read the result."""
        view = view_factory(*inputs, f"{self.out}/view", self.checkpoint)
        self.run(view.job)
        return view.read()
