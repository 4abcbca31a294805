"""Idempotent corrections to the prediction log and the review corpus."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from reviewtone.functions.labels import NEUTRAL, POSITIVE, swap_neutral_positive
from reviewtone.functions.numbers import generate_ids_after
from reviewtone.functions.text import content_digest
from reviewtone.functions.times import utc_day
from reviewtone.model import SentimentModel
from reviewtone.operators.evaluation import get_labelled_predictions
from reviewtone.operators.examples import drop_incomplete
from reviewtone.operators.reports import (
    SENTIMENT_COL,
    TIMESTAMP_COL,
    daily_sentiment_with_watermark,
)
from reviewtone.operators.scoring import score_reviews
from reviewtone.operators.skew import lookup_join, salted_join
from reviewtone.schemas import REVIEW_COLUMNS

REVIEW_KEY = ("reviewer_id", "asin")
REVIEW_IDENTITY = ("reviewer_id", "asin", "review_text")
RECORD_IDENTITY = ("reviewer_id", "product_id", "review_text")


def deduplicate_predictions(predictions: DataFrame) -> DataFrame:
    """Deduplicate on all columns except ``prediction_id``, keeping the lowest id and the row count in ``copies``."""
    dedup_cols = [name for name in predictions.columns if name != "prediction_id"]
    deduplicated = predictions.groupBy(*dedup_cols).agg(
        F.min("prediction_id").alias("prediction_id"), count("*").alias("copies")
    )
    return deduplicated.select(*predictions.columns, "copies")


def find_swapped_days(predictions: DataFrame) -> DataFrame:
    """Return the UTC days on which neutral and positive were confused more often than predicted correctly."""
    is_swappable = col("label").isin(NEUTRAL, POSITIVE) & col("prediction").isin(
        NEUTRAL, POSITIVE
    )
    by_day = (
        get_labelled_predictions(predictions)
        .filter(is_swappable & isnotnull(TIMESTAMP_COL))
        .groupBy(utc_day(TIMESTAMP_COL).alias("day"))
    )
    daily_flags = by_day.agg(
        expr(
            "count_if(prediction != label) > count_if(prediction = label) AS day_swapped"
        )
    )
    return daily_flags.filter("day_swapped")


def flag_swapped_days(predictions: DataFrame, days: DataFrame) -> DataFrame:
    """Add ``day_swapped``: whether a record was scored on one of the ``days`` from ``find_swapped_days``."""
    joined = lookup_join(
        predictions.withColumn("day", utc_day(TIMESTAMP_COL)),
        days,
        "day",
        "left",
        spread_by="prediction_id",
    )
    return joined.select(
        *predictions.columns, isnotnull("day_swapped").alias("day_swapped")
    )


def fix_swapped_codes(flagged: DataFrame) -> DataFrame:
    """Swap neutral and positive in the records flagged by ``flag_swapped_days``."""
    corrected = when(
        col("day_swapped"), swap_neutral_positive(SENTIMENT_COL)
    ).otherwise(col(SENTIMENT_COL))
    return flagged.withColumn(SENTIMENT_COL, corrected)


def rescore(model: SentimentModel, predictions: DataFrame) -> DataFrame:
    """Replace each record's sentiment code with the model's prediction. A record without text keeps its code.

    Records already include the review text, so no join is needed.
    """
    return (
        score_reviews(model, predictions)
        .withColumn(SENTIMENT_COL, coalesce("prediction", SENTIMENT_COL))
        .select(*predictions.columns)
    )


def find_new_reviews(
    messages: DataFrame, existing: DataFrame, key_cols: Sequence[str] = REVIEW_IDENTITY
) -> DataFrame:
    """Return the parsed messages with no null-safe match in ``existing`` on reviewer, product and text.

    ``key_cols`` names those three columns in ``existing``; only their digests are shuffled.
    ``messages`` is read twice, so it should be a table rather than an expensive query plan.
    """
    digests = existing.select(content_digest(*key_cols).alias("_digest")).distinct()
    keyed = messages.withColumn("_digest", content_digest(*REVIEW_IDENTITY))
    return salted_join(
        keyed, digests, "_digest", "left_anti", spread_by="message_id"
    ).drop("_digest")


def assign_next_batch_ids(records: DataFrame, predictions: DataFrame) -> DataFrame:
    """Assign the next ``batch_id`` and unused ``prediction_id`` values, and select the prediction log's columns."""
    max_ids = predictions.agg(
        F.max("prediction_id").alias("record"), F.max("batch_id").alias("batch")
    ).first()
    with_ids = records.withColumns(
        {
            "prediction_id": generate_ids_after(max_ids.record),
            "batch_id": lit(0 if max_ids.batch is None else max_ids.batch + 1).cast(
                "bigint"
            ),
        }
    )
    return with_ids.select(*predictions.columns)


def merge_reviews(corpus: DataFrame, messages: DataFrame) -> DataFrame:
    """Upsert parsed messages into the corpus, keeping the latest review per reviewer and product.

    Ties on ``unix_review_time`` prefer the corpus, then the higher id, which becomes ``source_id``.
    ``action`` records whether the corpus's review was ``kept`` or ``updated``, or a new one ``inserted``.
    Rows without a reviewer or product are dropped. Using a single aggregation avoids join skew
    and the need to deduplicate redelivered messages first.
    """
    existing = corpus.selectExpr(
        *REVIEW_COLUMNS, "true AS from_corpus", "review_id AS source_id"
    )
    incoming = messages.selectExpr(
        *REVIEW_COLUMNS, "false AS from_corpus", "message_id AS source_id"
    )
    value_cols = [name for name in existing.columns if name not in REVIEW_KEY]
    latest = max_by(
        struct(*value_cols), struct("unix_review_time", "from_corpus", "source_id")
    )
    merged = (
        drop_incomplete(existing.unionByName(incoming), REVIEW_KEY)
        .groupBy(*REVIEW_KEY)
        .agg(latest.alias("winner"), bool_or("from_corpus").alias("was_in_corpus"))
        .select(*REVIEW_KEY, "winner.*", "was_in_corpus")
    )
    action = (
        when(col("from_corpus"), "kept")
        .when(col("was_in_corpus"), "updated")
        .otherwise("inserted")
    )
    return merged.select(action.alias("action"), "source_id", *REVIEW_COLUMNS)


def get_updated_daily_rows(report: DataFrame, new_records: DataFrame) -> DataFrame:
    """Return updated ``daily_sentiment_with_watermark`` rows for only the days present in ``new_records``."""
    increments = daily_sentiment_with_watermark(new_records).withColumn(
        "changed", lit(True)
    )
    sums = (
        F.sum(name).alias(name) for name in ("negative", "neutral", "positive", "other")
    )
    merged = (
        increments.unionByName(report, allowMissingColumns=True)
        .groupBy("date")
        .agg(
            *sums,
            F.max("last_prediction_id").alias("last_prediction_id"),
            bool_or("changed").alias("changed")
        )
    )
    return merged.filter("changed").drop("changed")
