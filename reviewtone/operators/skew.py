"""Skew-resistant joins and row numbering for data with hot keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from reviewtone.frames import SMALL_TABLE_ROWS, collect_if_small, create_local_df

NUM_SALTS = 4096
COPIES_PER_BLOCK = 100_000


def salted_join(
    df: DataFrame, lookup: DataFrame, join_key: str, how: str, spread_by: str
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table of any size, which must be unique on ``join_key``.

    Rows are salted by ``spread_by`` to distribute hot keys across tasks. Lookup rows are replicated only
    for the (key, salt) pairs present in ``df``, which are deduplicated map-side before the shuffle.
    """
    salted = df.withColumn("_salt", pmod(xxhash64(spread_by), lit(NUM_SALTS)))
    salted_lookup = salted.select(join_key, "_salt").distinct().join(lookup, join_key)
    return salted.join(salted_lookup, [join_key, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    how: str,
    spread_by: str,
    max_broadcast_rows: int = SMALL_TABLE_ROWS,
) -> DataFrame:
    """Broadcast join a small ``lookup`` to avoid shuffling ``df``, or fall back to ``salted_join`` for a large one."""
    lookup_rows = collect_if_small(lookup, max_broadcast_rows)
    if lookup_rows is None:
        return salted_join(df, lookup, join_key, how, spread_by)
    return df.join(
        broadcast(create_local_df(df.sparkSession, lookup_rows, lookup.schema.toDDL())),
        join_key,
        how,
    )


def number_duplicates(
    df: DataFrame, index_col: str, block: int = COPIES_PER_BLOCK
) -> DataFrame:
    """Add a zero-based ``index_col`` within each group of identical rows.

    A window would sort all duplicates of a row in one task, so they are counted and regenerated instead.
    """
    row_counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    return repeat_rows(row_counts, "_copies", block).withColumnRenamed(
        "_copies", index_col
    )


def repeat_rows(
    df: DataFrame, count_col: str, block: int = COPIES_PER_BLOCK
) -> DataFrame:
    """Replicate each row ``count_col`` times, replacing that column with a zero-based copy index.

    Counts must be positive. Counts above ``block`` are split into blocks of that size and distributed across tasks.
    """
    data_cols = df.drop(count_col).columns
    num_copies = col(count_col)
    block_start = col("_first")
    single_block_rows = df.filter(num_copies <= block).withColumn(
        "_first", lit(0).cast("bigint")
    )
    multi_block_rows = (
        df.filter(num_copies > block).withColumn(
            "_first", explode(sequence(lit(0), num_copies - 1, lit(block)))
        )
        # Set the partition count explicitly, or AQE would coalesce these tiny partitions before the final explode.
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, "_first", *data_cols
        )
    )
    copy_indices = sequence(block_start, least(block_start + block, num_copies) - 1)
    return single_block_rows.unionByName(multi_block_rows).select(
        *data_cols, explode(copy_indices).alias(count_col)
    )
