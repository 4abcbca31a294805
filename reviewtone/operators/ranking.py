"""Top-N and latest-row selection per group, without shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, max_by, row_number, struct

from reviewtone.functions.numbers import ColumnOrName


def top_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit in every map task before the shuffle (up to the window group limit
    threshold, 1,000 by default), so a skewed group shuffles only ``n`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key, using map-side partial aggregation."""
    values = struct(*(name for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(max_by(values, struct(*order_by)).alias("_latest"))
    return latest.select(*keys, "_latest.*").select(*df.columns)
