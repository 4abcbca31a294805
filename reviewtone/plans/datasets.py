"""Jobs that build the training set: labels, splits and folds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from reviewtone.functions.labels import POSITIVE, rating_label, rating_label_stream
from reviewtone.operators import examples
from reviewtone.sources.tables import read_table


def rating_label_codings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each review from its star rating, and add the two legacy encodings used by older models and stores."""
    return read_table(spark, data_dir, "reviews").select(
        "review_id",
        rating_label("overall").alias("label"),
        rating_label("overall", missing=POSITIVE).alias("legacy_training_code"),
        rating_label_stream("overall").alias("legacy_stream_code"),
    )


def prepare_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert reviews that have both text and a rating into labelled examples."""
    return examples.prepare_examples(
        read_table(spark, data_dir, "reviews"), keep=["review_id"]
    )


def split_by_review_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign reviews to train, validation and test by id, so assignments stay stable as the data grows."""
    return examples.split_dataset(
        read_table(spark, data_dir, "reviews").select("review_id"), key="review_id"
    )


def split_and_fold_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign splits and training folds by review text, so duplicate texts cannot leak across them."""
    reviews = examples.drop_incomplete(read_table(spark, data_dir, "reviews"))
    assigned = examples.assign_folds(
        examples.split_dataset(reviews, key="review_text"), key="review_text"
    )
    return assigned.select(
        "review_id",
        "split",
        when(col("split") == examples.TRAIN, col("fold")).alias("fold"),
    )


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each split's class distribution, to check class coverage and the majority baseline before training."""
    return examples.class_balance(
        examples.split_dataset(prepare_examples(spark, data_dir), key="review_id")
    )
