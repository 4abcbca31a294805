"""Preparation of labelled examples, dataset splits and cross-validation folds."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, desc, row_number, when, xxhash64

from reviewtone.frames import evaluate_once, create_local_df
from reviewtone.functions.draws import (
    DEFAULT_SEED,
    SPLIT_BUCKETS,
    hash_fold,
    split_bucket,
)
from reviewtone.functions.labels import LABELS, rating_label
from reviewtone.functions.numbers import ratio
from reviewtone.operators.skew import number_duplicates

TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")
DEFAULT_WEIGHTS = (0.8, 0.1, 0.1)
DEFAULT_FOLDS = 3


def drop_incomplete(df: DataFrame, cols: Sequence[str] = ("review_text",)) -> DataFrame:
    """Drop the rows with a null or NaN in any of ``cols``. Empty strings are kept."""
    # Unlike dropna, plain IS NOT NULL predicates are pushed down to the file scan.
    float_cols = {name for name, dtype in df.dtypes if dtype in ("float", "double")}
    predicates = [
        f"`{name}` IS NOT NULL"
        + (f" AND NOT isnan(`{name}`)" if name in float_cols else "")
        for name in cols
    ]
    return df.filter(" AND ".join(predicates)) if predicates else df


def prepare_examples(
    reviews: DataFrame, keep: Sequence[str] = (), default_label: float | None = None
) -> DataFrame:
    """Label reviews and select the ``keep`` columns, ``review_text``, ``overall`` and ``label``.

    Reviews without text are dropped. Reviews without a rating are dropped unless ``default_label`` is set.
    """
    required_cols = (
        ("review_text", "overall") if default_label is None else ("review_text",)
    )
    label = rating_label("overall", default_label).alias("label")
    return drop_incomplete(reviews, required_cols).select(
        *keep, "review_text", "overall", label
    )


def split_dataset(
    df: DataFrame,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    seed: int = DEFAULT_SEED,
    key: str | None = None,
) -> DataFrame:
    """Add ``split_bucket`` (0 to 99) and ``split``: train, validation or test, in the given proportions.

    With a ``key``, the split depends only on the key: there is no shuffle, equal keys share a split and
    assignments are stable as data is added. A null key gets a null split. Without a key, every row is assigned
    independently, including duplicates, at the cost of one shuffle. Partitioning never changes the result.
    """
    if len(weights) != len(SPLITS) or min(weights) < 0 or sum(weights) <= 0:
        raise ValueError(
            f"Expected three non-negative weights with a positive sum, not {weights}."
        )
    if key is None:
        row_key = concat_ws(":", xxhash64(*df.columns), "_copy")
        keyed = number_duplicates(df, "_copy").withColumn("_key", row_key)
        return split_dataset(keyed, weights, seed, "_key").drop("_copy", "_key")
    train_end, validation_end = (
        round(SPLIT_BUCKETS * sum(weights[:end]) / sum(weights)) for end in (1, 2)
    )
    bucket = col("split_bucket")
    split = (
        when(bucket < train_end, TRAIN)
        .when(bucket < validation_end, VALIDATION)
        .when(bucket.isNotNull(), TEST)
    )
    return evaluate_once(df, "split_bucket", split_bucket(key, seed)).withColumn(
        "split", split
    )


def filter_splits(df: DataFrame, *splits: str) -> DataFrame:
    """Return the rows in the given splits."""
    return df.filter(col("split").isin(*splits))


def assign_folds(
    df: DataFrame, key: str, folds: int = DEFAULT_FOLDS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``fold``, which depends only on ``key`` and is independent of the split."""
    return df.withColumn("fold", hash_fold(key, folds, seed))


def class_balance(examples: DataFrame) -> DataFrame:
    """Count the examples per split and label, including zero counts, and flag each split's majority class."""
    zero_counts = create_local_df(
        examples.sparkSession,
        product(SPLITS, LABELS, [0]),
        "split string, label double, seen int",
    )
    counts = (
        examples.selectExpr("split", "label", "1 AS seen")
        .unionByName(zero_counts)
        .groupBy("split", "label")
        .agg(F.sum("seen").alias("examples"))
    )
    split_window = Window.partitionBy("split")
    is_most_frequent = (
        row_number().over(split_window.orderBy(desc("examples"), "label")) == 1
    )
    return counts.withColumns(
        {
            "share": ratio("examples", F.sum("examples").over(split_window)),
            "is_majority": is_most_frequent & (col("examples") > 0),
        }
    )
