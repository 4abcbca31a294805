"""Maintenance jobs for the prediction log and the corpus. Each writes a corrected copy and never modifies the source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, isnotnull, when

from reviewtone.functions.labels import sentiment_name
from reviewtone.functions.times import day_key
from reviewtone.operators import maintenance
from reviewtone.operators.messages import OK, parse_messages
from reviewtone.operators.reports import (
    SENTIMENT_COL,
    TIMESTAMP_COL,
    daily_sentiment_with_watermark,
)
from reviewtone.operators.scoring import to_prediction_records, score_reviews
from reviewtone.plans.inputs import streamed_reviews
from reviewtone.plans.models import CHOSEN_MODEL, model_job, saved_model
from reviewtone.schemas import RECORD_COLUMNS
from reviewtone.sources.stores import KeyedTable, write_by_day
from reviewtone.sources.tables import read_for_text_processing, read_table
from reviewtone.storage import output_folder, write_table


def export_predictions_by_day(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export the log to ``predictions``, partitioned by scoring date and with readable class names."""
    out = output_folder(spark, "export_predictions_by_day", out)
    predictions = read_table(spark, data_dir, "prediction_log").select(
        "prediction_id",
        day_key(TIMESTAMP_COL).alias("date"),
        sentiment_name(SENTIMENT_COL).alias("sentiment"),
        *RECORD_COLUMNS,
    )
    return write_by_day(predictions, f"{out}/predictions")


def compact_prediction_log(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Remove duplicates caused by write retries, count each row's copies, and write the log to ``store``."""
    out = output_folder(spark, "compact_prediction_log", out)
    deduplicated = maintenance.deduplicate_predictions(
        read_table(spark, data_dir, "prediction_log")
    )
    return write_table(deduplicated, f"{out}/store").select(
        "prediction_id", "batch_id", SENTIMENT_COL, "copies"
    )


def repair_swapped_class_codes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Find the days on which a scorer swapped neutral and positive, and write the repaired log to ``store``.

    The output includes the audit columns ``day_swapped`` and ``old_code``, which reports ignore.
    """
    out = output_folder(spark, "repair_swapped_class_codes", out)
    log = read_table(spark, data_dir, "prediction_log")
    flagged = maintenance.flag_swapped_days(log, maintenance.find_swapped_days(log))
    repaired = write_table(
        maintenance.fix_swapped_codes(
            flagged.withColumn("old_code", col(SENTIMENT_COL))
        ),
        f"{out}/store",
    )
    return repaired.select(
        "prediction_id", "day_swapped", "old_code", col(SENTIMENT_COL).alias("new_code")
    )


@model_job("prediction_id bigint, old_code double, new_code double, changed boolean")
def rescore_prediction_log(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    model_name: str = CHOSEN_MODEL,
) -> DataFrame:
    """Rescore the stored reviews, write the updated log to ``store``, and flag the class codes that changed.

    The output includes the audit column ``old_code``, which reports ignore.
    """
    model = saved_model(spark, data_dir, model_name)
    out = output_folder(spark, "rescore_prediction_log", out)
    log = read_for_text_processing(spark, data_dir, "prediction_log").withColumn(
        "old_code", col(SENTIMENT_COL)
    )
    rescored = write_table(
        maintenance.rescore(model, log), f"{out}/store"
    ).withColumnRenamed(SENTIMENT_COL, "new_code")
    return rescored.withColumn("changed", ~equal_null("old_code", "new_code"))


@model_job(
    "message_id bigint, sent_at timestamp, reviewer_id string, product_id string, predicted_sentiment double"
)
def score_missed_messages(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    model_name: str = CHOSEN_MODEL,
) -> DataFrame:
    """Backfill after downtime: score topic reviews missing from the log, and write the combined log to ``store``.

    The log has no message ids, so reviews are matched on reviewer, product and text.
    """
    model = saved_model(spark, data_dir, model_name)
    out = output_folder(spark, "score_missed_messages", out)
    log = read_table(spark, data_dir, "prediction_log")
    incoming = write_table(streamed_reviews(spark, data_dir), f"{out}/arrived")
    unscored = maintenance.find_new_reviews(incoming, log, maintenance.RECORD_IDENTITY)
    backfilled = write_table(
        to_prediction_records(
            score_reviews(model, unscored), ["message_id", "sent_at"]
        ),
        f"{out}/missed",
    )
    write_table(
        log.unionByName(maintenance.assign_next_batch_ids(backfilled, log)),
        f"{out}/store",
    )
    return backfilled


def merge_archive_into_reviews(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert the topic's reviews into the corpus, keeping the latest review per reviewer and product.

    The result is written to ``corpus``. Messages that are invalid or have a null key are quarantined with
    their payload in ``messages/mergeable=false``. Existing reviews with a null key go to ``keyless_reviews``.
    """
    out = output_folder(spark, "merge_archive_into_reviews", out)
    corpus = read_table(spark, data_dir, "reviews")
    has_key = isnotnull("reviewer_id") & isnotnull("asin")
    mergeable = (col("status") == OK) & has_key
    parsed = parse_messages(
        read_for_text_processing(spark, data_dir, "review_messages")
    )
    flagged = parsed.withColumns(
        {"mergeable": mergeable, "payload": when(~mergeable, col("payload"))}
    )
    messages = write_table(flagged, f"{out}/messages", partition_by="mergeable").filter(
        "mergeable"
    )
    write_table(corpus.filter(~has_key), f"{out}/keyless_reviews")
    merged = write_table(maintenance.merge_reviews(corpus, messages), f"{out}/corpus")
    return merged.select(
        "reviewer_id",
        "asin",
        "action",
        "source_id",
        "review_text",
        "overall",
        "unix_review_time",
    )


def refresh_daily_report(
    spark: SparkSession, data_dir: str, out: str | None = None, increments: int = 3
) -> DataFrame:
    """Refresh the daily table at ``report`` from the log, in ``increments`` runs of ``refresh_report``."""
    out = output_folder(spark, "refresh_daily_report", out)
    log = read_table(spark, data_dir, "prediction_log")
    min_id, max_id = (
        bound or 0
        for bound in log.agg(F.min("prediction_id"), F.max("prediction_id")).first()
    )
    for run in range(1, increments):
        refresh_report(
            log.filter(
                col("prediction_id") <= min_id + (max_id - min_id) * run // increments
            ),
            f"{out}/report",
        )
    return refresh_report(log, f"{out}/report")


def refresh_report(log: DataFrame, path: str) -> DataFrame:
    """Aggregate new log records, upsert the affected days into the daily table at ``path``, and return the table.

    The table's maximum ``last_prediction_id`` is the high-water mark. It is committed together with
    the counts, so a repeated or interrupted run never double-counts.
    """
    table = KeyedTable(
        log.sparkSession,
        path,
        daily_sentiment_with_watermark(log).schema,
        keys=["date"],
    )
    report = table.read()
    high_water_mark = report.agg(F.max("last_prediction_id")).first()[0]
    new_records = (
        log
        if high_water_mark is None
        else log.filter(col("prediction_id") > high_water_mark)
    )
    table.write(
        maintenance.get_updated_daily_rows(report, new_records),
        table.changes.next_batch_id(),
    )
    return table.read()
