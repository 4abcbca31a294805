"""Intermediate tables on the cluster's shared storage. They truncate lineage and survive executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reviewtone.storage import output_folder, scratch_folder

BYTES_PER_FILE = 32 * 2**20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """A scratch directory for an operator's temporary tables."""

    def __init__(self, folder: str):
        self.folder = folder

    def table(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` and return a DataFrame that reads the result."""
        return save(df, f"{self.folder}/{uuid.uuid4().hex}")


@contextmanager
def workspace(spark: SparkSession, job: str) -> Iterator[Workspace]:
    """Create a workspace and delete it, along with its tables, when the context exits."""
    with scratch_folder(spark, job) as folder:
        yield Workspace(folder)


def write_persistent_table(df: DataFrame, job: str) -> DataFrame:
    """Materialise ``df`` like ``Workspace.table``, but retain the files because the operator's result reads them."""
    return save(df, output_folder(df.sparkSession, job))


def save(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table, clean up its shuffle files, and read it back."""
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        _compact_partitions(df).write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def _compact_partitions(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if the session has far more shuffle partitions than the input size requires.

    This avoids writing a small file per partition, where file creation would cost more than the computation.
    """
    spark = df.sparkSession
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
    num_files = max(
        spark.sparkContext.defaultParallelism, input_bytes // BYTES_PER_FILE
    )
    return (
        df.repartition(num_files)
        if 16 * num_files < int(spark.conf.get("spark.sql.shuffle.partitions"))
        else df
    )
