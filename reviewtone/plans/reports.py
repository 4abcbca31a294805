"""Dashboard reports built from the prediction log."""

from pyspark.sql import DataFrame, SparkSession

from reviewtone.operators import evaluation, reports
from reviewtone.sources.stores import read_predictions
from reviewtone.sources.tables import read_table, table_path
from reviewtone.storage import output_folder
from reviewtone.streaming.feeds import publish_feeds, read_feeds


def overall_sentiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all stored predictions by class code, ordered by code."""
    return reports.overall_sentiment(_read_prediction_log(spark, data_dir))


def daily_sentiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative, neutral and positive predictions per scoring day, ordered by date."""
    return reports.sentiment_timeline(_read_prediction_log(spark, data_dir))


def publish_dashboard_feeds(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the JSON feeds that the dashboards poll to ``feeds/<name>.json``, to be served as static files."""
    out = output_folder(spark, "publish_dashboard_feeds", out)
    records = read_predictions(spark, table_path(data_dir, "prediction_log"))
    publish_feeds(reports.daily_class_counts(records), f"{out}/feeds")
    return read_feeds(spark, f"{out}/feeds")


def sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of all predictions by class name, as shown in a pie chart."""
    return reports.sentiment_share(_read_prediction_log(spark, data_dir))


def daily_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions per scoring day and class code, including unknown codes."""
    return reports.daily_class_counts(_read_prediction_log(spark, data_dir))


def daily_class_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's class counts as one nested record."""
    return reports.daily_class_lists(daily_class_counts(spark, data_dir))


def rolling_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily counts and a rolling seven-day negative share, filling in missing dates to expose outages."""
    return reports.rolling_trend(_read_prediction_log(spark, data_dir))


def recent_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent predictions with their review details."""
    return reports.recent_predictions(
        _read_prediction_log(spark, data_dir).drop("batch_id")
    )


def micro_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the log per micro-batch for auditing: record count, scoring time and one sample record."""
    return reports.batch_summary(_read_prediction_log(spark, data_dir))


def product_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise predictions per product."""
    return reports.product_summary(_read_prediction_log(spark, data_dir))


def most_helpful_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top three negative reviews by helpful votes."""
    return reports.top_helpful_negative_reviews(_read_prediction_log(spark, data_dir))


def approx_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reviewer and product counts in the prediction log per day, per month and overall."""
    return reports.approx_distinct_counts(_read_prediction_log(spark, data_dir))


def logged_accuracy_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily accuracy of stored predictions against star ratings, with the majority-class baseline."""
    return evaluation.accuracy_by_day(_read_prediction_log(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of the stored predictions."""
    matrix = evaluation.confusion(
        evaluation.get_labelled_predictions(_read_prediction_log(spark, data_dir))
    )
    return matrix.withColumnRenamed("prediction", "predicted_sentiment")


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")
