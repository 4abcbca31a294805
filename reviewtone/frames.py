"""DataFrame utilities shared by the operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, explode, octet_length, struct, to_json, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# Size limits for lookup tables serialized with each task. Together they keep a table under 5 MB.
SMALL_TABLE_ROWS = 20_000
SMALL_ROW_BYTES = 256


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    if not records:
        return create_empty_df(spark, struct_type)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in struct_type
    )
    return spark.range(0).selectExpr(*null_exprs).where("false")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def evaluate_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a column for an expensive expression, ensuring it is evaluated only once per row.

    During predicate pushdown, Catalyst inlines a projected expression at every reference in the filter.
    It cannot push through a generator, so the expression is wrapped in ``explode``.
    """
    return df.withColumn(name, explode(array(expression)))


def collect_if_small(
    df: DataFrame, max_rows: int = SMALL_TABLE_ROWS
) -> list[Row] | None:
    """Collect ``df``, or return ``None`` if it exceeds ``max_rows`` or any row exceeds ``SMALL_ROW_BYTES``.

    The check sends a bounded number of bytes to the driver, regardless of table or value size.
    """
    row = struct("*")
    row_if_small = when(octet_length(to_json(row)) <= SMALL_ROW_BYTES, row)
    rows = [record[0] for record in df.select(row_if_small).take(max_rows + 1)]
    return None if len(rows) > max_rows or None in rows else rows


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block. Lost partitions are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_in_parallel(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = 8,
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    The threads inherit the caller's job group, so cancelling the caller cancels them too.
    """
    items = list(items)
    if len(items) < 2 or parallelism < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(min(parallelism, len(items))) as pool:
        # Each call gets its own copy of the local properties, where Spark stores per-action state.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
