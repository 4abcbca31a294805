"""Readers for the Parquet tables in a data directory, using explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from reviewtone.schemas import TABLE_SCHEMAS
from reviewtone.storage import size_in_bytes

SMALL_BYTES_PER_CORE = 2 * 2**20
LARGE_BYTES_PER_CORE = 128 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name``, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_for_text_processing(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table for parsing or tokenization, which is far more expensive than the scan.

    Repartitions the table if the scan would leave most cores idle. Predicate pushdown and column
    pruning still apply. Large tables are never shuffled.
    """
    df = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    bytes_per_core = size_in_bytes(df) / num_cores
    if bytes_per_core >= LARGE_BYTES_PER_CORE:
        return df
    # Parquet row groups are not splittable, so size alone does not determine the number of non-empty partitions.
    if (
        bytes_per_core >= SMALL_BYTES_PER_CORE
        and df.select(spark_partition_id()).distinct().count() > num_cores / 2
    ):
        return df
    return df.repartition(num_cores)
