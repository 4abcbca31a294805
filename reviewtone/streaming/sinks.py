"""Composable ``foreachBatch`` sinks. Each is idempotent, so micro-batches can be replayed safely."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from reviewtone.frames import cached
from reviewtone.sources.batches import BatchTable, Snapshots
from reviewtone.streaming.runner import Sink

BATCH_LOG_SCHEMA = "batch_records bigint"


def fan_out(sinks: Sequence[Sink]) -> Sink:
    """Write each micro-batch to all ``sinks``, computing it once. A failure in any sink fails the batch."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            for sink in sinks:
                sink(batch, batch_id)

    return write_batch


def with_transform(transform: Callable[[DataFrame], DataFrame], sink: Sink) -> Sink:
    """Apply ``transform`` to each micro-batch before writing it to ``sink``."""
    return lambda batch, batch_id: sink(transform(batch), batch_id)


def with_batch_log(sink: Sink, batch_log: BatchTable) -> Sink:
    """Call ``sink``, and once it has succeeded record the batch's row count in ``batch_log``."""
    return fan_out(
        [
            sink,
            with_transform(
                lambda batch: batch.agg(count("*").alias("batch_records")),
                batch_log.write,
            ),
        ]
    )


def snapshot_merge_sink(
    snapshots: Snapshots, merge: Callable[[DataFrame], DataFrame]
) -> Sink:
    """Union each micro-batch with the previous snapshot, apply ``merge`` and write the result as a new snapshot.

    A replayed batch starts from the same previous snapshot, so nothing is merged twice.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        snapshots.write(
            merge(batch.unionByName(snapshots.latest(before=batch_id))), batch_id
        )

    return merge_batch
