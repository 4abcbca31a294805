"""Jobs for each stage of text feature extraction and for corpus vocabulary statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, size

from reviewtone.functions.times import utc_week
from reviewtone.functions.vectors import vector_entries
from reviewtone.operators import features, vocabulary
from reviewtone.operators.examples import TRAIN, filter_splits
from reviewtone.operators.tuning import GRID_WIDTHS
from reviewtone.plans.inputs import (
    all_examples,
    reviews_with_text,
    split_examples,
    streamed_reviews,
)
from reviewtone.sources.tables import read_table

LENGTH_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each review's text into lower-case tokens."""
    return features.tokenize(reviews_with_text(spark, data_dir)).select(
        "review_id", "words"
    )


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove English stop words from each review's tokens and return the remaining terms."""
    return features.remove_stop_words(tokenize_reviews(spark, data_dir)).select(
        "review_id", "terms"
    )


def remove_custom_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter tokens with the ``custom_stop_words`` table instead of the English list, for example to keep negations."""
    stop_words = read_table(spark, data_dir, "custom_stop_words")
    filtered = features.remove_listed_words(
        tokenize_reviews(spark, data_dir), stop_words
    )
    return filtered.selectExpr(
        "review_id", "terms", "size(words) - size(terms) AS removed"
    )


def lemmatize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize tokens using the ``lemma_forms`` table, and count the changed tokens per review."""
    lemmatized = features.lemmatize(
        tokenize_reviews(spark, data_dir), read_table(spark, data_dir, "lemma_forms")
    )
    changed_tokens = F.filter(
        "lemmas", lambda lemma, position: lemma != col("words")[position]
    )
    return lemmatized.select(
        "review_id", "lemmas", size(changed_tokens).alias("changed")
    )


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each review's terms in 10,000 hash buckets, returning one row per non-empty bucket."""
    hashed = features.count_terms(reviews_with_text(spark, data_dir))
    entries = hashed.select("review_id", inline(vector_entries("counts")))
    return entries.selectExpr("review_id", "bucket", "bigint(value) AS term_count")


def fit_idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document frequency and IDF weight of every bucket over the whole corpus."""
    idf = features.fit_idf(features.count_terms(reviews_with_text(spark, data_dir)))
    buckets = np.arange(len(idf.doc_freq), dtype=np.int32)
    document_counts = np.full_like(idf.doc_freq, idf.documents)
    return spark.createDataFrame(
        pa.table(
            {
                "bucket": buckets,
                "doc_freq": idf.doc_freq,
                "documents": document_counts,
                "idf": idf.weights,
            }
        )
    )


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build TF-IDF features for all reviews, with IDF weights fitted on the training split only."""
    idf = features.fit_idf(
        features.count_terms(filter_splits(split_examples(spark, data_dir), TRAIN))
    )
    weighted = features.tfidf(
        features.count_terms(reviews_with_text(spark, data_dir)), idf
    )
    return weighted.select(
        "review_id", inline(vector_entries("features")).alias("bucket", "weight")
    )


def hash_collisions_by_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure vocabulary hash collisions for each feature vector size in the tuning grid."""
    return vocabulary.hash_collisions(remove_stop_words(spark, data_dir), GRID_WIDTHS)


def top_terms_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 25 terms most strongly associated with each class."""
    return vocabulary.typical_terms(
        features.extract_terms(all_examples(spark, data_dir))
    )


def weekly_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly feature drift between streamed reviews and the corpus, to detect when retraining is needed."""
    stream_terms = features.extract_terms(streamed_reviews(spark, data_dir)).withColumn(
        "week_start", utc_week("sent_at")
    )
    return vocabulary.feature_drift(
        remove_stop_words(spark, data_dir), stream_terms, "week_start"
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the corpus's most frequent terms, as candidates for a custom stop word list."""
    return vocabulary.frequent_terms(remove_stop_words(spark, data_dir))


def approx_review_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of review length, in tokens, for each class."""
    return vocabulary.length_quantiles(
        features.tokenize(all_examples(spark, data_dir)), LENGTH_QUANTILES
    )
