"""Helpers for running NumPy and Arrow code on size-bounded chunks inside Spark tasks."""

import gc
import uuid
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewtone.shipping import ship_library

Built = TypeVar("Built")

CHUNK_BYTES = 2**20
CHUNK_ROWS = 4096
MAX_MODEL_FILE_BYTES = 64 * 2**20

_model_cache: dict[str, object] = {}


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    sized_by: str = "text",
    max_bytes: int = CHUNK_BYTES,
    max_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Apply ``func`` to chunks of rows. ``func`` must return one array or list per column of ``schema``.

    Spark strings can contain arbitrary bytes, so invalid UTF-8 is replaced with U+FFFD before ``func`` is called.
    """

    def process_chunks(batch: pa.RecordBatch) -> Iterator[Sequence]:
        return (
            func(batch[row_slice])
            for row_slice in iter_chunk_slices(batch[sized_by], max_bytes, max_rows)
        )

    valid_utf8_df = df.withColumns(
        {name: make_valid_utf8(name) for name, dtype in df.dtypes if dtype == "string"}
    )
    return map_batches(valid_utf8_df, process_chunks, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterator[Sequence]], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch. ``func`` yields zero or more results, each a sequence of columns."""
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in func(batch):
                yield pa.record_batch(list(columns), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def iter_chunk_slices(
    values: pa.Array, max_bytes: int = CHUNK_BYTES, max_rows: int = CHUNK_ROWS
) -> Iterator[slice]:
    """Yield row slices of a string or list column within both limits. An oversized value gets its own slice."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    offsets = lengths_to_offsets(sizes.fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def build_list_array(
    offsets: np.ndarray, values: np.ndarray, null_mask: pa.Array | None = None
) -> pa.ListArray:
    """Split ``values`` at ``offsets`` into one list per row. Rows where ``null_mask`` is true are null."""
    mask = None if null_mask is None else pa.array(np.asarray(null_mask))
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(values), mask=mask
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct integers in ascending order. Several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values.compress(is_first)


class ModelFile(Generic[Built]):
    """A size-limited model file that is read on the driver, broadcast, and compiled once per worker per job.

    Executors do not need access to the path. Each worker caches only its latest model, including that model's caches.
    """

    def __init__(
        self, spark: SparkSession, path: str, build_model: Callable[[bytes], Built]
    ):
        if Path(path).stat().st_size > MAX_MODEL_FILE_BYTES:
            raise ValueError(
                f"{path} is larger than {MAX_MODEL_FILE_BYTES} bytes, so it is not sent to the executors."
            )
        self._key = uuid.uuid4().hex
        self._content = spark.sparkContext.broadcast(Path(path).read_bytes())
        self._build = build_model

    def get(self) -> Built:
        """Return the compiled model."""
        if self._key not in _model_cache:
            _model_cache.clear()
            gc.collect()
            _model_cache[self._key] = self._build(self._content.value)
        return _model_cache[self._key]
