"""Access MLlib vectors as plain columns without converting sparse vectors to dense."""

from pyspark.sql import Column
from pyspark.sql.functions import arrays_zip, concat, lit, unwrap_udt

from reviewtone.functions.numbers import ColumnOrName


def vector_indices(sparse_vector: ColumnOrName) -> Column:
    """Return the stored bucket indices of a sparse vector, in ascending order."""
    return unwrap_udt(sparse_vector)["indices"]


def vector_values(vector: ColumnOrName) -> Column:
    """Return the stored values: every element of a dense vector, or one per stored index of a sparse vector."""
    return unwrap_udt(vector)["values"]


def vector_entries(
    sparse_vector: ColumnOrName, marker_bucket: int | None = None
) -> Column:
    """Return the entries of a sparse vector as an array of ``(bucket, value)`` structs.

    ``marker_bucket`` appends a sentinel entry with value 1 to every vector, so a single aggregation
    by bucket also yields the totals over all documents.
    """
    buckets = vector_indices(sparse_vector)
    values = vector_values(sparse_vector)
    if marker_bucket is not None:
        buckets = concat(buckets, lit([marker_bucket]))
        values = concat(values, lit([1.0]))
    return arrays_zip(buckets.alias("bucket"), values.alias("value"))
