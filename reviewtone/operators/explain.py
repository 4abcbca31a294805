"""Term-level explanations of a hashed-feature model and its individual predictions."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    get,
    inline,
    lit,
    min_by,
    sort_array,
    struct,
    transform,
    when,
)

from reviewtone.frames import evaluate_once, create_local_df
from reviewtone.functions.labels import LABELS
from reviewtone.model import SentimentModel
from reviewtone.operators.features import with_bucket
from reviewtone.operators.ranking import top_per_group
from reviewtone.operators.scoring import score_terms
from reviewtone.operators.vocabulary import term_occurrences


def top_buckets_per_class(
    model: SentimentModel, corpus: DataFrame, n: int = 20
) -> DataFrame:
    """Return each class's top ``n`` buckets by effect, with the most frequent of the corpus's ``terms`` in each."""
    top_bucket_rows = [
        (label, rank, int(bucket), float(effects[bucket]))
        for label, effects in zip(LABELS, model.effects)
        for rank, bucket in enumerate(np.argsort(-effects, kind="stable")[:n], start=1)
    ]
    buckets = create_local_df(
        corpus.sparkSession,
        top_bucket_rows,
        "label double, rank int, bucket int, effect double",
    )
    bucket_terms = (
        with_bucket(term_occurrences(corpus), model.num_features)
        .groupBy("bucket")
        .agg(
            min_by("term", struct(-col("occurrences"), "term")).alias("top_term"),
            count("*").alias("distinct_terms"),
        )
    )
    joined = buckets.join(bucket_terms, "bucket", "left").fillna({"distinct_terms": 0})
    return joined.select(*buckets.columns, "top_term", "distinct_terms")


def top_contributing_terms(
    model: SentimentModel, reviews: DataFrame, key: str, n: int = 3
) -> DataFrame:
    """Return the ``n`` ``terms`` of each review that contribute most to the margin of its predicted class.

    Everything up to the top-N limit runs map-side, so only ``n`` rows per review are shuffled.
    """
    code, bucket = np.argwhere(model.effects > 0).T.astype(np.int32)
    positive_effects = pa.table(
        {"code": code, "bucket": bucket, "effect": model.effects[code, bucket]}
    )
    # Safe to broadcast: at most one row per class and bucket, and the model's feature count has been validated.
    effects = broadcast(reviews.sparkSession.createDataFrame(positive_effects))

    scored = score_terms(model, reviews).selectExpr(
        key, "int(prediction) AS code", "terms"
    )
    contributions = (
        with_bucket(_count_term_frequencies(scored), model.num_features)
        .join(effects, ["code", "bucket"])
        .selectExpr(
            key,
            "double(code) AS prediction",
            "term",
            "repeats * effect AS contribution",
        )
    )
    ranked = top_per_group(contributions, key, [desc("contribution"), "term"], n)
    return ranked.select(key, "rank", "prediction", "term", "contribution")


def _count_term_frequencies(df: DataFrame) -> DataFrame:
    """Run-length encode each row's sorted terms into one row per non-empty ``term``, with its count in ``repeats``."""
    terms = col("terms")

    def get_run_end(term: Column, index: Column) -> Column:
        return when(~term.eqNullSafe(get(terms, index + 1)), index)

    def encode_run(end: Column, run_index: Column) -> Column:
        previous_end = coalesce(get("_ends", run_index - 1), lit(-1))
        return struct(terms[end].alias("term"), (end - previous_end).alias("repeats"))

    sorted_terms = evaluate_once(df, "terms", sort_array(array_remove("terms", "")))
    runs = evaluate_once(
        sorted_terms, "_ends", array_compact(transform(terms, get_run_end))
    )
    return runs.select("*", inline(transform("_ends", encode_run))).drop(
        "terms", "_ends"
    )
