"""TF-IDF feature extraction: ``review_text`` -> ``words`` -> ``terms`` -> ``counts`` -> ``features``."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    concat,
    explode,
    flatten,
    lit,
    posexplode,
    sort_array,
    struct,
)

from reviewtone.frames import SMALL_TABLE_ROWS, collect_if_small
from reviewtone.functions.text import (
    ENGLISH_STOP_WORDS,
    lower_case,
    replace_words,
    tokens,
    remove_words,
)
from reviewtone.functions.vectors import vector_indices
from reviewtone.model import DEFAULT_NUM_FEATURES, validate_num_features
from reviewtone.operators.skew import salted_join


@dataclass(frozen=True, eq=False)
class Idf:
    """Fitted IDF statistics: the document count and the document frequency of each bucket."""

    documents: int
    doc_freq: np.ndarray
    min_doc_freq: int = 0

    @property
    def weights(self) -> np.ndarray:
        """``ln((documents + 1) / (doc_freq + 1))`` per bucket, or 0 below the minimum document frequency."""
        weights = np.log((self.documents + 1) / (self.doc_freq + 1))
        return np.where(self.doc_freq >= self.min_doc_freq, weights, 0.0)


def tokenize(df: DataFrame, col: str = "review_text") -> DataFrame:
    """Add ``words``, the lower-cased tokens of ``col``. Null text yields null."""
    return df.withColumn("words", tokens(col))


def remove_stop_words(
    df: DataFrame, words: Iterable[str] | None = None, col: str = "words"
) -> DataFrame:
    """Add ``terms``: the tokens of ``col`` without ``words``, by default the English stop words."""
    stop_words = (
        ENGLISH_STOP_WORDS if words is None else (word.lower() for word in words)
    )
    return df.withColumn("terms", remove_words(col, stop_words))


def extract_terms(df: DataFrame, stop_words: Iterable[str] | None = None) -> DataFrame:
    """Add ``terms``, the model's input tokens: lower-cased, with stop words (English by default) removed."""
    return remove_stop_words(
        df.withColumn("terms", tokens("review_text")), stop_words, col="terms"
    )


def remove_listed_words(
    df: DataFrame,
    stop_list: DataFrame,
    key: str = "review_id",
    max_inline: int = SMALL_TABLE_ROWS,
) -> DataFrame:
    """Add ``terms``: the ``words`` that are not in the lower-cased ``word`` column of ``stop_list``.

    A small list is collected and inlined. A large one is joined, which requires ``key`` to be unique.
    """
    stop_words = stop_list.dropna(subset="word").select(
        lower_case("word").alias("word")
    )
    entries = collect_if_small(stop_words, max_inline)
    if entries is not None:
        return df.withColumn(
            "terms", remove_words("words", (entry.word for entry in entries))
        )
    removals = stop_words.distinct().withColumn(
        "replacement", array().cast("array<string>")
    )
    return _rewrite_by_join(df, removals, key, "terms")


def lemmatize(
    df: DataFrame,
    dictionary: DataFrame,
    key: str = "review_id",
    max_inline: int = SMALL_TABLE_ROWS,
) -> DataFrame:
    """Add ``lemmas``: the ``words`` with each exact ``word_form`` match replaced by its ``lemma``.

    A form with several lemmas uses the first in code point order, and replacements are not applied recursively.
    A small dictionary is collected and inlined. A large one is joined, which requires ``key`` to be unique.
    """
    forms = dictionary.selectExpr("word_form AS word", "lemma").dropna()
    entries = collect_if_small(forms, max_inline)
    if entries is not None:
        lemma_by_word = dict(sorted(entries, reverse=True))
        return df.withColumn("lemmas", replace_words("words", lemma_by_word))
    replacements = forms.groupBy("word").agg(array(F.min("lemma")).alias("replacement"))
    return _rewrite_by_join(df, replacements, key, "lemmas")


def hashed_tf(
    df: DataFrame,
    num_features: int = DEFAULT_NUM_FEATURES,
    col: str = "terms",
    out: str = "counts",
) -> DataFrame:
    """Add ``counts``, a sparse vector of term counts per MurmurHash3 bucket. Counts of colliding terms are summed.

    SQL's ``hash`` handles trailing bytes differently, so its buckets would not match those of saved models.
    """
    return HashingTF(inputCol=col, outputCol=out, numFeatures=num_features).transform(
        df
    )


def count_terms(
    df: DataFrame,
    num_features: int = DEFAULT_NUM_FEATURES,
    stop_words: Iterable[str] | None = None,
) -> DataFrame:
    """Add ``counts`` directly from ``review_text``, which must not be null."""
    return hashed_tf(extract_terms(df, stop_words), num_features).drop("terms")


def with_bucket(
    df: DataFrame, num_features: int = DEFAULT_NUM_FEATURES, out: str = "bucket"
) -> DataFrame:
    """Add the hash bucket of the single term in column ``term``."""
    hashed = hashed_tf(
        df.withColumn("_single", array("term")), num_features, "_single", "_hashed"
    )
    # Explode instead of indexing, so that a downstream filter on the bucket does not recompute the hash.
    return hashed.select(*df.columns, explode(vector_indices("_hashed")).alias(out))


def fit_idf(
    df: DataFrame, num_features: int = DEFAULT_NUM_FEATURES, min_doc_freq: int = 0
) -> Idf:
    """Compute the document count and each bucket's document frequency from ``counts``, in one pass."""
    validate_num_features(num_features)
    # Append a sentinel bucket to every document, so that its frequency is the document count.
    buckets = explode(concat(vector_indices("counts"), lit([num_features])))
    bucket_counts = (
        df.select(buckets.alias("bucket")).groupBy("bucket").count().toArrow()
    )
    doc_freq = np.zeros(num_features + 1, dtype=np.int64)
    doc_freq[bucket_counts["bucket"].to_numpy()] = bucket_counts["count"].to_numpy()
    return Idf(int(doc_freq[-1]), doc_freq[:-1], min_doc_freq)


def tfidf(df: DataFrame, idf: Idf) -> DataFrame:
    """Add ``features``: ``counts`` times the IDF weights, not normalised. Zero weights leave explicit zeros."""
    scaler = ElementwiseProduct(
        scalingVec=DenseVector(idf.weights), inputCol="counts", outputCol="features"
    )
    return scaler.transform(df)


def _rewrite_by_join(
    df: DataFrame, replacements: DataFrame, key: str, out: str
) -> DataFrame:
    """Replace each matching ``word`` with its ``replacement`` array. Each group holds only one review's tokens."""
    exploded_words = df.select(key, posexplode("words").alias("position", "word"))
    indexed_tokens = struct(
        "position", coalesce("replacement", array("word")).alias("tokens")
    )
    rewritten = (
        salted_join(exploded_words, replacements, "word", "left", spread_by=key)
        .groupBy(key)
        .agg(
            flatten(sort_array(collect_list(indexed_tokens))["tokens"]).alias(
                "_rewritten"
            )
        )
    )
    return (
        df.join(rewritten, key, "left")
        .withColumn(out, coalesce("_rewritten", "words"))
        .drop("_rewritten")
    )
