"""Helpers for reading corpus tables from a data directory and sampling them deterministically."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from reviewtone.functions.draws import uniform_draw
from reviewtone.sources.tables import table_path
from reviewtone.storage import size_in_bytes

SMALL_BYTES_PER_CORE = 4 * 2**20


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings``, ``pages`` or ``conversations`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table stored in a few small files across all cores. Return other tables unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        size_in_bytes(df) < n_cores * SMALL_BYTES_PER_CORE
        and len(df.inputFiles()) < n_cores / 2
    ):
        return df.repartition(n_cores)
    return df


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that most operators expect."""
    return docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))


def document_uniform_draw(purpose: str) -> Column:
    """Return a uniform value in [0, 1) per distinct ``(doc_id, text)``, deterministic across task retries."""
    return uniform_draw(struct("doc_id", "text"), purpose)
