"""Aggregate reports over prediction records.

The data is skewed: most predictions are positive and a single product or day may dominate, so every report
uses map-side partial aggregation. Reports that do not sort also support streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    collect_list,
    concat,
    count_distinct,
    count_if,
    date_sub,
    desc,
    desc_nulls_last,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lead,
    lit,
    min_by,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    trunc,
    when,
)

from reviewtone.functions.labels import (
    CLASS_NAMES,
    LABELS,
    NEGATIVE,
    class_counts,
    get_class_count,
    is_valid_class,
    sentiment_name,
)
from reviewtone.functions.numbers import ColumnOrName, finite, ratio
from reviewtone.functions.times import month_key, utc_day
from reviewtone.operators.ranking import top_per_group

SENTIMENT_COL = "predicted_sentiment"
TIMESTAMP_COL = "prediction_timestamp"

# Feed names used by the dashboards: the live pie chart, the offline pie chart and the timeline.
LIVE_FEED, OVERALL_FEED, DAILY_FEED = FEEDS = (
    "sentiment-data",
    "overall-sentiment",
    "sentiment-by-date",
)


def sentiment_counts(predictions: DataFrame) -> DataFrame:
    """Count records per class code. Null and unknown codes form separate groups."""
    return predictions.groupBy(SENTIMENT_COL).count()


def overall_sentiment(predictions: DataFrame) -> DataFrame:
    """Return ``sentiment_counts`` sorted by ascending class code, nulls first."""
    return sentiment_counts(predictions).orderBy(SENTIMENT_COL)


def sentiment_share(
    predictions: DataFrame, unknown_label: str | None = "Positive"
) -> DataFrame:
    """Compute each sentiment's share of all records.

    Unknown codes are mapped to ``unknown_label`` and also counted in ``unknown_codes``.
    """
    count = F.col("count")
    counts_by_name = (
        sentiment_counts(predictions)
        .groupBy(sentiment_name(SENTIMENT_COL, unknown_label).alias("sentiment"))
        .agg(
            F.sum(count).alias("count"),
            F.sum(when(is_valid_class(SENTIMENT_COL), 0).otherwise(count)).alias(
                "unknown_codes"
            ),
        )
    )
    # The unpartitioned window is safe because there is only one row per sentiment.
    share = count / F.sum(count).over(Window.partitionBy())
    return counts_by_name.select(
        "sentiment", "count", share.alias("share"), "unknown_codes"
    )


def daily_class_counts(
    predictions: DataFrame, time_col: str = TIMESTAMP_COL
) -> DataFrame:
    """Count records per UTC ``date`` and class code."""
    return _cast_date_to_string(
        predictions.groupBy(utc_day(time_col).alias("date"), SENTIMENT_COL).count()
    )


def daily_class_lists(counts: DataFrame) -> DataFrame:
    """Collect ``daily_class_counts`` into one array per day, sorted by code, and add a count column per class."""
    pairs = sort_array(
        collect_list(struct(F.col(SENTIMENT_COL).alias("sentiment"), "count"))
    )
    totals = {
        name: get_class_count("sentiments", label)
        for label, name in zip(LABELS, CLASS_NAMES)
    }
    return counts.groupBy("date").agg(pairs.alias("sentiments")).withColumns(totals)


def daily_sentiment(predictions: DataFrame, time_col: str = TIMESTAMP_COL) -> DataFrame:
    """Count ``negative``, ``neutral`` and ``positive`` for each UTC ``date`` that has records."""
    return _cast_date_to_string(
        predictions.groupBy(utc_day(time_col).alias("date")).agg(
            *class_counts(SENTIMENT_COL)
        )
    )


def sentiment_timeline(
    predictions: DataFrame, time_col: str = TIMESTAMP_COL
) -> DataFrame:
    """Return ``daily_sentiment`` sorted by ascending date, nulls first."""
    return daily_sentiment(predictions, time_col).orderBy("date")


def dashboard_feeds(predictions: DataFrame) -> DataFrame:
    """Build the JSON ``body`` of each dashboard ``feed``: an array with one entry per class code or per day."""
    return build_feeds_from_counts(daily_class_counts(predictions))


def build_feeds_from_counts(counts: DataFrame) -> DataFrame:
    """Build all ``dashboard_feeds`` from a single ``daily_class_counts`` result to keep them consistent."""
    per_class = counts.groupBy(F.col(SENTIMENT_COL).alias("_id")).agg(
        F.sum("count").alias("count")
    )
    per_day = daily_class_lists(counts).drop("sentiments")

    def to_json_feeds(df: DataFrame, *feed_names: str) -> DataFrame:
        body = to_json(
            sort_array(collect_list(struct(*df.columns))), {"ignoreNullFields": "false"}
        )
        return df.agg(body.alias("body")).select(
            explode(lit(list(feed_names))).alias("feed"), "body"
        )

    return to_json_feeds(per_class, LIVE_FEED, OVERALL_FEED).unionByName(
        to_json_feeds(per_day, DAILY_FEED)
    )


def daily_sentiment_with_watermark(prediction_log: DataFrame) -> DataFrame:
    """Extend ``daily_sentiment`` for incremental reports with an ``other`` code count and a high-water mark ID."""
    counts = prediction_log.groupBy(utc_day(TIMESTAMP_COL).alias("date")).agg(
        *class_counts(SENTIMENT_COL),
        count_if(~is_valid_class(SENTIMENT_COL)).alias("other"),
        F.max("prediction_id").alias("last_prediction_id"),
    )
    return _cast_date_to_string(counts)


def monthly_sentiment(
    predictions: DataFrame, time_col: str = TIMESTAMP_COL
) -> DataFrame:
    """Compute class counts and the mean of finite ratings for each UTC ``month``."""
    by_month = predictions.groupBy(trunc(utc_day(time_col), "month").alias("month"))
    report = by_month.agg(
        *class_counts(SENTIMENT_COL), avg(finite("rating")).alias("mean_rating")
    )
    return report.withColumn("month", month_key("month"))


def rolling_trend(predictions: DataFrame, days: int = 7) -> DataFrame:
    """Compute gap-filled daily counts, with rolling volume and negative share over a window of ``days``.

    The unpartitioned windows process at most one row per calendar day, regardless of input size.
    """
    daily_counts = (
        predictions.filter(
            isnotnull(TIMESTAMP_COL) & F.col(SENTIMENT_COL).isin(*LABELS)
        )
        .groupBy(utc_day(TIMESTAMP_COL).alias("counted_day"))
        .agg(
            F.count("*").alias("predictions"),
            count_if(F.col(SENTIMENT_COL) == NEGATIVE).alias("negative"),
        )
    )
    gap_end_date = date_sub(lead("counted_day").over(Window.orderBy("counted_day")), 1)
    gap_filled = (
        daily_counts.withColumn("until", coalesce(gap_end_date, "counted_day"))
        .withColumn("day", explode(sequence("counted_day", "until")))
        .selectExpr(
            "day",
            *(
                f"IF(day = counted_day, {name}, 0) AS {name}"
                for name in ("predictions", "negative")
            ),
        )
    )
    rolling_window = Window.orderBy("day").rowsBetween(1 - days, Window.currentRow)
    volume = F.sum("predictions").over(rolling_window)
    return gap_filled.withColumns(
        {
            f"predictions_{days}d": volume,
            f"negative_share_{days}d": ratio(
                F.sum("negative").over(rolling_window), volume
            ),
        }
    )


def product_summary(predictions: DataFrame) -> DataFrame:
    """Compute class counts, distinct reviewers, mean finite rating and net sentiment (-1 to 1) per product.

    Spark computes the distinct count by first shuffling on product and reviewer, which mitigates product skew.
    """
    summary = predictions.groupBy("product_id").agg(
        F.count("*").alias("predictions"),
        *class_counts(SENTIMENT_COL),
        count_distinct("reviewer_id").alias("reviewers"),
        avg(finite("rating")).alias("mean_rating"),
    )
    return summary.withColumn(
        "net_sentiment",
        expr("try_divide(positive - negative, negative + neutral + positive)"),
    )


def top_helpful_negative_reviews(prediction_log: DataFrame, n: int = 3) -> DataFrame:
    """Deduplicate negative reviews and return the top ``n`` per product by helpful votes."""
    votes = finite(get("helpfulness_votes", 0))
    negative_reviews = prediction_log.filter(
        (F.col(SENTIMENT_COL) == NEGATIVE) & isnotnull("product_id")
    )
    most_helpful = F.min(
        struct(-F.col("helpful_votes"), "prediction_id", "helpful_votes")
    )
    deduplicated = (
        negative_reviews.withColumn(
            "helpful_votes", when(votes > 0, votes).otherwise(0.0)
        )
        .groupBy("product_id", "reviewer_id", "review_text")
        .agg(most_helpful.alias("best"))
        .select(
            "product_id",
            "best.prediction_id",
            "reviewer_id",
            "best.helpful_votes",
            "review_text",
        )
    )
    ranked = top_per_group(
        deduplicated, "product_id", [desc("helpful_votes"), "prediction_id"], n
    )
    return ranked.select("product_id", "rank", *deduplicated.columns[1:])


def recent_predictions(
    predictions: DataFrame, n: int = 20, tiebreak_col: str = "prediction_id"
) -> DataFrame:
    """Return the ``n`` latest records, ranked from 1. Ties are broken by descending ``tiebreak_col``."""
    sort_order = [desc_nulls_last(TIMESTAMP_COL), desc(tiebreak_col)]
    latest = sample_prediction(predictions, n, sort_order)
    return latest.select(
        row_number().over(Window.orderBy(*sort_order)).alias("rank"), "*"
    ).orderBy("rank")


def sample_prediction(
    predictions: DataFrame, n: int = 1, order_by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Return the first ``n`` records by ``order_by``, or ``n`` arbitrary records if no order is given."""
    return (predictions.orderBy(*order_by) if order_by else predictions).limit(n)


def batch_counts(predictions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count the stored ``records`` per micro-batch, along with any ``extra_aggs``."""
    return predictions.groupBy("batch_id").agg(
        F.count("*").alias("records"), *extra_aggs
    )


def batch_summary(prediction_log: DataFrame) -> DataFrame:
    """Return each micro-batch's record count, scoring time and a sample record (the one with the lowest ID)."""
    sample = min_by(
        struct("prediction_id", "reviewer_id", SENTIMENT_COL), "prediction_id"
    )
    return batch_counts(
        prediction_log, F.min(TIMESTAMP_COL).alias("scored_at"), sample.alias("sample")
    ).selectExpr(
        "batch_id",
        "records",
        "scored_at",
        "sample.prediction_id AS sample_prediction_id",
        "sample.reviewer_id AS sample_reviewer_id",
        f"sample.{SENTIMENT_COL} AS sample_sentiment",
    )


def approx_distinct_counts(predictions: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct reviewers and products per UTC day, per month and for ``all`` time.

    HyperLogLog sketches are built once per day and merged for the longer periods.
    The default precision has a standard error below 1%.
    """
    id_cols = {"reviewers": "reviewer_id", "products": "product_id"}
    # The sketch ignores empty strings, so add a prefix to ensure every non-null ID is counted.
    sketches = (
        hll_sketch_agg(concat(lit("#"), col), precision).alias(name)
        for name, col in id_cols.items()
    )
    daily_sketches = (
        predictions.filter(isnotnull(TIMESTAMP_COL))
        .groupBy(utc_day(TIMESTAMP_COL).alias("day"))
        .agg(F.count("*").alias("predictions"), *sketches)
    )
    periods = explode(array(F.col("day").cast("string"), month_key("day"), lit("all")))
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in id_cols
    )
    by_period = daily_sketches.withColumn("period", periods).groupBy("period")
    return by_period.agg(F.sum("predictions").alias("predictions"), *estimates)


def _cast_date_to_string(report: DataFrame) -> DataFrame:
    return report.withColumn("date", F.col("date").cast("string"))
