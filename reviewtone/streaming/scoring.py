"""Streaming jobs that score messages and write prediction records and rejected messages."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    current_timestamp,
    lit,
    when,
)

from reviewtone.frames import cached, run_in_parallel
from reviewtone.functions.numbers import ColumnOrName
from reviewtone.model import SentimentModel
from reviewtone.operators.messages import OK, parse_messages, rejected_messages
from reviewtone.operators.scoring import (
    active_model_name,
    to_prediction_records,
    score_with_selected_model,
    score_reviews,
)
from reviewtone.schemas import ENVELOPE_COLUMNS, ReviewField
from reviewtone.sources.models import ModelRegistry
from reviewtone.sources.stores import PredictionStore
from reviewtone.sources.topics import StartingOffsets, Topic, read_review_stream
from reviewtone.storage import scratch_folder
from reviewtone.streaming.monitor import BatchReport, Monitor, preview_sink
from reviewtone.streaming.runner import Sink, StreamJob

log = logging.getLogger(__name__)


def score_stream(
    model: SentimentModel,
    messages: DataFrame,
    extra: Sequence[ReviewField] = (),
    at: ColumnOrName | None = None,
) -> DataFrame:
    """Return one row per message, with its envelope, ``status`` and prediction record.

    Rows whose status is not ``ok`` have no predicted class and keep their ``payload`` instead. Records are
    timestamped with ``at``, which defaults to the scoring time. The transformation is stateless and needs no shuffle.
    """
    return to_scored_messages(
        score_reviews(model, parse_messages(messages, extra)),
        [field.column for field in extra],
        at,
    )


def to_scored_messages(
    scored: DataFrame, extra_cols: Sequence[str] = (), at: ColumnOrName | None = None
) -> DataFrame:
    """Project parsed and scored messages to the output schema of ``score_stream``."""
    pruned = scored.withColumn("payload", when(col("status") != OK, col("payload")))
    return to_prediction_records(
        pruned, [*ENVELOPE_COLUMNS, "status", "payload", *extra_cols], at
    )


def filter_accepted_records(scored: DataFrame) -> DataFrame:
    """Return the prediction records of messages whose status is ``ok``."""
    return scored.filter(col("status") == OK).drop("status", "payload")


def write_predictions(
    scored: DataFrame,
    sinks: Sequence[Sink],
    reject_sink: Sink,
    checkpoint: str,
    on_batch: Callable[[BatchReport], None] = log.info,
) -> StreamJob:
    """Build a job that writes prediction records to all ``sinks`` and rejected messages to ``reject_sink``.

    Each micro-batch is parsed and scored once, and its writes run in parallel. Empty writes are skipped.
    If any write fails, so does the job. ``on_batch`` is called with each batch's report after its writes complete.
    """
    return StreamJob(
        scored, _build_delivery_sink(sinks, reject_sink, on_batch), checkpoint
    )


def monitored_scorer(
    scored: DataFrame,
    record_sink: Sink,
    reject_sink: Sink,
    checkpoint: str,
    monitor: Monitor,
) -> StreamJob:
    """Build a ``write_predictions`` job that also writes a preview and a report of every micro-batch to ``monitor``."""
    sinks = [record_sink, preview_sink(monitor.preview.write)]
    return write_predictions(scored, sinks, reject_sink, checkpoint, monitor.report)


def score_topic(
    model: SentimentModel,
    topic: Topic,
    store: PredictionStore,
    reject_sink: Sink,
    checkpoint: str,
    starting_offsets: StartingOffsets = "latest",
    monitor: Monitor | None = None,
) -> StreamJob:
    """Build a long-running job that scores a topic into a store in bounded micro-batches, skipping lost messages."""
    scored = score_stream(
        model, read_review_stream(topic, checkpoint, starting_offsets)
    )
    if monitor:
        return monitored_scorer(scored, store.write, reject_sink, checkpoint, monitor)
    return write_predictions(scored, [store.write], reject_sink, checkpoint)


def score_with_active_model(
    registry: ModelRegistry,
    messages: DataFrame,
    record_sink: Sink,
    reject_sink: Sink,
    checkpoint: str,
) -> StreamJob:
    """Build a job that scores each message with the model active when it was sent, recorded in ``model_name``.

    If there are too many models to load at once, each micro-batch is scored one model group at a time,
    so models can be added between runs.
    """
    write_batch = _build_delivery_sink([record_sink], reject_sink, log.info)
    oldest_name = next((name for _, name in registry.schedule()), None)

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        def score_model_group(models: list[SentimentModel]) -> DataFrame:
            names = [model.name for model in models]
            # Messages that predate every model have a null model name and are assigned to the first group.
            in_group = coalesce(
                array_contains(lit(names), col("model_name")),
                lit(oldest_name in (None, *names)),
            )
            scored = score_with_selected_model(
                models, parse_messages(batch.filter(in_group)), "model_name"
            )
            return to_scored_messages(scored, ["model_name"], at="scored_at")

        with cached(batch), scratch_folder(
            batch.sparkSession, "model-groups", checkpoint
        ) as scratch_dir:
            write_batch(registry.for_all(score_model_group, scratch_dir), batch_id)

    scoring_cols = {
        "model_name": active_model_name(registry.schedule(), "sent_at"),
        "scored_at": current_timestamp(),
    }
    return StreamJob(messages.withColumns(scoring_cols), score_batch, checkpoint)


def _build_delivery_sink(
    sinks: Sequence[Sink], reject_sink: Sink, on_batch: Callable[[BatchReport], None]
) -> Sink:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            report = _build_batch_report(batch, batch_id)
            writes = (
                [(sink, filter_accepted_records(batch)) for sink in sinks]
                if report.records
                else []
            )
            if report.rejects:
                writes.append((reject_sink, rejected_messages(batch)))
            run_in_parallel(
                batch.sparkSession, lambda write: write[0](write[1], batch_id), writes
            )
        on_batch(report)

    return write_batch


def _build_batch_report(batch: DataFrame, batch_id: int) -> BatchReport:
    summary = batch.selectExpr(
        f"count_if(status = '{OK}')",
        f"count_if(status != '{OK}')",
        f"min_by(struct(reviewer_id, predicted_sentiment), message_id) FILTER (WHERE status = '{OK}')",
    )
    return BatchReport(batch_id, *summary.first())
