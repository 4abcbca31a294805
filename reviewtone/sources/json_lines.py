"""Read and write reviews as JSON Lines files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reviewtone.schemas import REVIEW_FIELDS, REVIEW_JSON_SCHEMA, ReviewField
from reviewtone.storage import replace_output


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into ``file_name`` and ``line_text`` columns, splitting on line feeds only."""
    return spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_name", "value AS line_text"
    )


def read_reviews(
    spark: SparkSession, path: str, schema: str | None = REVIEW_JSON_SCHEMA
) -> DataFrame:
    """Read trusted JSON Lines files and rename the JSON keys to review column names.

    ``schema=None`` infers the schema, which costs a second pass. Spark's reader is permissive, so
    raw exports should go through ``read_lines`` and ``parse_reviews`` instead.
    """
    return spark.read.json(path, schema=schema).withColumnsRenamed(
        {field.key: field.column for field in REVIEW_FIELDS}
    )


def write_splits(reviews: DataFrame, path: str, compression: str = "none") -> None:
    """Write reviews as JSON Lines partitioned into ``<path>/split=<name>``, overwriting existing output.

    All splits are written in one pass. Columns beyond the review fields are written too.
    """
    documents = reviews.withColumnsRenamed(
        {field.column: field.key for field in REVIEW_FIELDS}
    )
    replace_output(
        documents, path, partition_by="split", format="json", compression=compression
    )


def read_splits(
    spark: SparkSession, path: str, extra: Sequence[ReviewField] = ()
) -> DataFrame:
    """Read the output of ``write_splits``. Filtering on ``split`` prunes the other partitions."""
    schema = ", ".join(
        [
            *(f"`{field.key}` {field.type}" for field in extra),
            REVIEW_JSON_SCHEMA,
            "split string",
        ]
    )
    return read_reviews(spark, path, schema).withColumnsRenamed(
        {field.key: field.column for field in extra}
    )
