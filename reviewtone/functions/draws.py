"""Repeatable random draws. Each is a hash of a key, so retries and partitioning never change it."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    conv,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from reviewtone.functions.numbers import ColumnOrName, column

DEFAULT_SEED = 42
SPLIT_BUCKETS = 100


def split_bucket(key: ColumnOrName, seed: int = DEFAULT_SEED) -> Column:
    """A number from 0 to 99, from the MD5 of ``<seed>:<key>``, which any other tool can repeat."""
    digest = md5(concat(lit(f"{seed}:"), column(key).cast("string")))
    return (conv(substring(digest, 1, 8), 16, 10).cast("bigint") % SPLIT_BUCKETS).cast(
        "int"
    )


def uniform_draw(key: ColumnOrName, purpose: str, seed: int = DEFAULT_SEED) -> Column:
    """A number in [0, 1). Draws for different purposes are independent of each other."""
    return shiftrightunsigned(xxhash64(lit(f"{purpose}:{seed}"), key), 11) / float(
        2**53
    )


def hash_fold(key: ColumnOrName, folds: int, seed: int = DEFAULT_SEED) -> Column:
    """A cross-validation fold from 0 to ``folds - 1``, independent of the key's split."""
    return (uniform_draw(key, "fold", seed) * folds).cast("int")
