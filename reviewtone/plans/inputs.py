"""Input DataFrames shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from reviewtone.operators.examples import (
    drop_incomplete,
    filter_splits,
    prepare_examples,
    split_dataset,
)
from reviewtone.operators.messages import deduplicate_messages, extract_valid_reviews
from reviewtone.schemas import REVIEW_ID
from reviewtone.sources.json_lines import read_splits, write_splits
from reviewtone.sources.tables import read_for_text_processing, read_table


def reviews_with_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews with non-null text."""
    return drop_incomplete(read_for_text_processing(spark, data_dir, "reviews"))


def all_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled examples for all reviews that have both text and a rating."""
    return prepare_examples(
        read_for_text_processing(spark, data_dir, "reviews"), keep=["review_id"]
    )


def split_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all examples with a ``split`` column assigned by review id."""
    return split_dataset(all_examples(spark, data_dir), key="review_id").drop(
        "split_bucket"
    )


def materialize_splits(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Split all reviews by id, write the splits to ``path`` as JSON Lines, and read them back."""
    reviews = split_dataset(
        read_for_text_processing(spark, data_dir, "reviews"), key="review_id"
    )
    write_splits(reviews.drop("split_bucket"), path)
    return read_splits(spark, path, extra=[REVIEW_ID])


def materialize_training_splits(
    spark: SparkSession, data_dir: str, path: str, *splits: str
) -> DataFrame:
    """Like ``materialize_splits``, but compressed and limited to the ``splits`` and columns needed for training."""
    reviews = read_for_text_processing(spark, data_dir, "reviews").select(
        "review_id", "review_text", "overall"
    )
    write_splits(
        filter_splits(split_dataset(reviews, key="review_id"), *splits).drop(
            "split_bucket"
        ),
        path,
        "lz4",
    )
    return read_splits(spark, path, extra=[REVIEW_ID])


def streamed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic's messages and return the valid reviews."""
    return extract_valid_reviews(
        deduplicate_messages(read_table(spark, data_dir, "review_messages"))
    )
