"""Hashed examples cached as small sparse matrices, so multiple models can share a single pass over the data."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import unwrap_udt

from reviewtone.frames import evaluate_once
from reviewtone.shipping import ship_library

# Sized so that the arrays of one matrix product fit in the CPU cache.
BLOCK_ROWS = 4096
ENTRIES_PER_PRODUCT = 768
# Partial sums up to this total size go directly to the driver. Larger results are reduced on the executors first.
MAX_FETCHED_BYTES = 96 * 2**20


@dataclass(frozen=True, eq=False)
class SparseRows:
    """The non-empty ``rows`` of a sparse matrix, shortest first, grouped into ``runs`` of (row count, row length)."""

    rows: np.ndarray
    runs: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray
    ) -> "SparseRows":
        """Build a matrix from coordinate (COO) entries whose values are non-negative integer counts."""
        lengths = np.bincount(rows)
        nonempty = np.flatnonzero(lengths)
        nonempty = nonempty[np.argsort(lengths[nonempty], kind="stable")]
        runs = []
        for length, count in zip(*np.unique(lengths[nonempty], return_counts=True)):
            max_rows = max(1, ENTRIES_PER_PRODUCT // length)
            runs += [
                (min(max_rows, count - start), length)
                for start in range(0, count, max_rows)
            ]
        order = np.lexsort(
            (_downcast_integers(rows), _downcast_integers(lengths)[rows])
        )
        return cls(
            *map(
                _downcast_integers,
                (
                    nonempty,
                    np.array(runs, int).reshape(-1, 2),
                    columns[order],
                    values[order],
                ),
            )
        )

    def entry_rows(self) -> np.ndarray:
        """Return the row index of each entry."""
        return self.rows.astype(np.intp).repeat(self.runs[:, 1].repeat(self.runs[:, 0]))

    def products(self, dense: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Multiply by ``dense``, yielding the row indices and corresponding product rows for each run."""
        rows = self.rows.astype(np.intp)
        columns = self.columns.astype(np.intp)
        values = self.values.astype(float)
        row = entry = 0
        for count, length in self.runs.tolist():
            entries = slice(entry, entry + count * length)
            dense_rows = dense.take(columns[entries].reshape(count, length), axis=0)
            factors = values[entries].reshape(count, 1, length)
            yield rows[row : row + count], (
                factors @ dense_rows if length > 1 else factors * dense_rows
            )[:, 0]
            row, entry = row + count, entries.stop


@dataclass(frozen=True, eq=False)
class Block:
    """A batch of examples from one fold: their labels, their term count matrix and its transpose."""

    fold: int
    labels: np.ndarray
    by_example: SparseRows
    by_bucket: SparseRows


@dataclass(frozen=True, eq=False)
class BlockDataset:
    """All examples as cached blocks, reusable for any feature count that divides ``width``."""

    rdd: RDD
    width: int

    def add_up(
        self,
        partition_fn: Callable[..., Iterable[tuple]],
        shared: object,
        values_per_task: int,
    ) -> dict:
        """Run ``partition_fn(blocks, width, shared)`` on every partition and sum the resulting arrays by key."""
        broadcast = self.rdd.context.broadcast(shared)
        width = self.width
        try:
            sums = self.rdd.mapPartitions(
                lambda blocks: partition_fn(blocks, width, broadcast.value)
            )
            if 8 * values_per_task * self.rdd.getNumPartitions() > MAX_FETCHED_BYTES:
                sums = sums.reduceByKey(add)
            return sums.reduceByKeyLocally(add)
        finally:
            broadcast.destroy()


@contextmanager
def cached_blocks(rows: DataFrame, width: int) -> Iterator[BlockDataset]:
    """Pack ``fold``, ``label`` and ``counts`` into blocks, cached in one partition per core until the context exits."""
    spark = rows.sparkSession
    ship_library(spark)
    unwrapped_df = evaluate_once(rows, "counts", unwrap_udt("counts"))
    flat_df = unwrapped_df.selectExpr(
        "int(fold)", "tinyint(label)", "counts.indices", "counts.values"
    )
    blocks_df = flat_df.mapInArrow(
        partial(_pack_blocks, most=BLOCK_ROWS), "block binary"
    )
    rdd = blocks_df.repartition(spark.sparkContext.defaultParallelism).rdd.map(
        lambda row: pickle.loads(row.block)
    )
    rdd.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield BlockDataset(rdd, width)
    finally:
        rdd.unpersist()


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], most: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        folds = batch.column(0).to_numpy()
        for fold in np.unique(folds).tolist():
            fold_batch = batch.filter(folds == fold)
            for start in range(0, len(fold_batch), most):
                _, labels, buckets, values = fold_batch.slice(start, most).columns
                example_indices = np.arange(len(labels)).repeat(
                    buckets.value_lengths().to_numpy()
                )
                bucket_ids = buckets.flatten().to_numpy()
                counts = values.flatten().to_numpy()
                matrices = SparseRows.of(
                    example_indices, bucket_ids, counts
                ), SparseRows.of(bucket_ids, example_indices, counts)
                yield pa.record_batch(
                    [[pickle.dumps(Block(fold, labels.to_numpy(), *matrices))]],
                    names=["block"],
                )


def _downcast_integers(numbers: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that holds them all."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))
