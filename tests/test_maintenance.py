"""Check that maintenance jobs are idempotent and preserve unrelated data."""

import shutil
from datetime import timedelta

import pytest

from reviewtone.operators import maintenance as corrections
from reviewtone.operators.reports import batch_counts, daily_sentiment_with_watermark
from reviewtone.plans import maintenance, reports, scoring
from reviewtone.plans.inputs import streamed_reviews
from reviewtone.schemas import REVIEW_COLUMNS
from reviewtone.sources.models import load_model
from reviewtone.sources.stores import read_predictions, write_by_day
from reviewtone.sources.tables import read_table
from tests.support import START, assert_same_rows, make_table_df, rows, table_rows


@pytest.fixture
def with_new_log(spark, awkward, tmp_path):
    """Return a function that runs a job on the edge-case tables and builds a data directory with the updated log."""

    def run_job(job) -> str:
        job(spark, awkward, f"{tmp_path}/out")
        shutil.copytree(
            awkward,
            tmp_path / "next",
            ignore=shutil.ignore_patterns("prediction_log.*"),
        )
        shutil.copytree(
            tmp_path / "out/store", tmp_path / "next/prediction_log.parquet"
        )
        return f"{tmp_path}/next"

    return run_job


def read_log_without_sentiment(spark, data_dir: str) -> list[dict]:
    return rows(
        read_table(spark, data_dir, "prediction_log").drop("predicted_sentiment")
    )


def test_compaction_removes_duplicates(spark, with_new_log):
    recompacted_df = maintenance.compact_prediction_log(
        spark, with_new_log(maintenance.compact_prediction_log)
    )
    assert {row["copies"] for row in rows(recompacted_df)} == {1}


def test_repair_fixes_swapped_class_codes_and_preserves_other_columns(
    spark, awkward, with_new_log
):
    repaired_dir = with_new_log(maintenance.repair_swapped_class_codes)
    assert_same_rows(
        read_log_without_sentiment(spark, repaired_dir),
        read_log_without_sentiment(spark, awkward),
    )
    assert not corrections.find_swapped_days(
        read_table(spark, awkward, "prediction_log")
    ).isEmpty()
    assert corrections.find_swapped_days(
        read_table(spark, repaired_dir, "prediction_log")
    ).isEmpty()


def test_rescoring_is_idempotent_and_preserves_other_columns(
    spark, awkward, with_new_log
):
    rescored_dir = with_new_log(maintenance.rescore_prediction_log)
    assert_same_rows(
        read_log_without_sentiment(spark, rescored_dir),
        read_log_without_sentiment(spark, awkward),
    )
    assert (
        maintenance.rescore_prediction_log(spark, rescored_dir)
        .filter("changed")
        .isEmpty()
    )


def test_scoring_missed_messages_appends_all_missing_predictions(
    spark, awkward, with_new_log
):
    updated_dir = with_new_log(maintenance.score_missed_messages)
    before = table_rows(awkward, "prediction_log")
    after = sorted(
        rows(read_table(spark, updated_dir, "prediction_log")),
        key=lambda row: row["prediction_id"],
    )
    assert_same_rows(after[: len(before)], before)
    assert len({row["prediction_id"] for row in after}) == len(after) > len(before)
    assert maintenance.score_missed_messages(spark, updated_dir).isEmpty()


def test_merging_reviews_is_idempotent(spark, awkward, tmp_path):
    maintenance.merge_archive_into_reviews(spark, awkward, str(tmp_path))
    merged_df = spark.read.parquet(f"{tmp_path}/corpus").withColumnRenamed(
        "source_id", "review_id"
    )
    remerged_df = corrections.merge_reviews(merged_df, streamed_reviews(spark, awkward))
    assert_same_rows(
        rows(remerged_df.select(*REVIEW_COLUMNS)),
        rows(merged_df.select(*REVIEW_COLUMNS)),
    )
    null_key_rows = [
        row
        for row in table_rows(awkward, "reviews")
        if None in (row["reviewer_id"], row["asin"])
    ]
    assert_same_rows(
        rows(spark.read.parquet(f"{tmp_path}/keyless_reviews")), null_key_rows
    )


def test_reexporting_one_day_overwrites_only_that_partition(spark, awkward, tmp_path):
    exported_df = maintenance.export_predictions_by_day(spark, awkward, str(tmp_path))
    other_day_rows = rows(exported_df.filter("NOT date <=> '1970-01-01'"))
    one_row_df = spark.createDataFrame(
        exported_df.filter("date = '1970-01-01'").limit(1).toArrow()
    )
    assert_same_rows(
        rows(write_by_day(one_row_df, f"{tmp_path}/predictions")),
        other_day_rows + rows(one_row_df),
    )


def test_refresh_upserts_only_changed_days_and_recovers_from_interrupted_run(
    spark, tmp_path
):
    records = [
        {
            "prediction_id": index,
            "predicted_sentiment": 0.0,
            "prediction_timestamp": START + timedelta(days=day),
        }
        for index, day in enumerate([0, 1, 2, 0])
    ]
    log_df = make_table_df(spark, "prediction_log", records)
    maintenance.refresh_report(log_df.filter("prediction_id < 3"), str(tmp_path))
    # Simulate a run that failed after writing its rows but before committing them.
    changes_dir = tmp_path / "changes"
    shutil.copytree(
        changes_dir / "batch_id=0",
        changes_dir / "batch_id=1",
        ignore=shutil.ignore_patterns("*_SUCCESS*"),
    )
    for _ in range(2):
        assert_same_rows(
            rows(maintenance.refresh_report(log_df, str(tmp_path))),
            rows(daily_sentiment_with_watermark(log_df)),
        )
    assert [
        row.date
        for row in spark.read.parquet(f"{tmp_path}/changes/batch_id=1").collect()
    ] == ["2024-03-01"]


def test_backfill_is_idempotent_and_readable_by_reports(spark, awkward, tmp_path):
    first, second = (
        rows(scoring.backfill_prediction_records(spark, awkward, str(tmp_path)))
        for _ in range(2)
    )
    assert_same_rows(first, second)
    assert rows(batch_counts(read_predictions(spark, f"{tmp_path}/store"))) == [
        {"batch_id": 0, "records": len(first)}
    ]
    assert spark.read.parquet(f"{tmp_path}/set_aside").count() == len(
        table_rows(awkward, "reviews")
    ) - len(first)


def test_model_comparison_saves_best_model(spark, awkward, tmp_path):
    top_ranked = (
        scoring.compare_saved_models(spark, awkward, str(tmp_path))
        .filter("rank = 1")
        .first()
    )
    assert load_model(spark, f"{tmp_path}/chosen_model").name == top_ranked.model_name


@pytest.mark.parametrize(
    "job",
    [
        reports.overall_sentiment_report,
        reports.daily_sentiment_report,
        reports.recent_predictions,
    ],
)
def test_reports_are_sorted_by_first_column_with_nulls_first(spark, sample, job):
    keys = [row[0] for row in job(spark, sample).collect()]
    assert keys == sorted(keys, key=lambda key: (key is not None, key))
