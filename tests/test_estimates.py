"""Check that sketch and sample estimates stay within their error bounds, compared with exact counts."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import array, expr

from reviewtone.operators.reports import approx_distinct_counts
from reviewtone.operators.vocabulary import frequent_terms
from reviewtone.plans import reports, scoring, text
from reviewtone.plans.scoring_sql import SCORE_REVIEWS_BATCH
from tests import exact
from tests.support import (
    assert_same_rows,
    rows,
    run_sql,
    table_rows,
    is_within_binomial_tolerance,
)


def test_approx_distinct_counts_are_within_tolerance_by_day_month_and_overall(
    spark, data_dir
):
    by_period = defaultdict(list)
    for record in table_rows(data_dir, "prediction_log"):
        if record["prediction_timestamp"]:
            day = record["prediction_timestamp"].date().isoformat()
            for period in (day, day[:7], "all"):
                by_period[period].append(record)
    estimates = rows(reports.approx_daily_reach(spark, data_dir))
    assert {row["period"]: row["predictions"] for row in estimates} == {
        key: len(records) for key, records in by_period.items()
    }
    for row in estimates:
        for estimate_column, id_column in (
            ("reviewers", "reviewer_id"),
            ("products", "product_id"),
        ):
            distinct_ids = {
                record[id_column] for record in by_period[row["period"]]
            } - {None}
            assert row[estimate_column] == pytest.approx(len(distinct_ids), rel=0.05)


def test_approx_distinct_counts_are_within_tolerance_at_high_cardinality(spark):
    log_df = spark.range(600_000).selectExpr(
        "timestamp_seconds(id) AS prediction_timestamp",
        "string(id div 2) AS reviewer_id",
        "'' AS product_id",
    )
    overall = approx_distinct_counts(log_df).filter("period = 'all'").first()
    assert (overall.reviewers, overall.products) == (
        pytest.approx(300_000, rel=0.05),
        1,
    )


def test_frequent_terms_have_no_false_negatives(spark, data_dir):
    counts = Counter(
        term for review in exact.documents(data_dir) for term in review["terms"] if term
    )
    total = counts.total()
    estimates = rows(text.approx_frequent_terms(spark, data_dir))
    assert {term for term, count in counts.items() if count >= 0.002 * total} <= {
        row["term"] for row in estimates
    }
    for row in estimates:
        assert row["total_terms"] == total
        assert counts[row["term"]] >= 0.001 * total
        assert row["occurrences"] == pytest.approx(
            counts[row["term"]], abs=0.0005 * total
        )


def test_frequent_terms_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    term = expr(
        "CASE WHEN id % 500 = 0 THEN 'common' WHEN id % 1100 = 1 THEN 'scarce' ELSE string(id) END"
    )
    (actual,) = rows(
        frequent_terms(spark.range(500_000).select(array(term).alias("terms")))
    )
    assert actual == {
        "term": "common",
        "occurrences": pytest.approx(1000, abs=250),
        "total_terms": 500_000,
    }


def test_length_quantiles_are_exact(spark, data_dir):
    expected = []
    for label in range(3):
        texts = [
            row["review_text"]
            for row in exact.examples(data_dir)
            if row["label"] == label
        ]
        lengths = sorted(map(len, map(exact.words_of, texts)))
        for quantile in text.LENGTH_QUANTILES:
            expected.append(
                (
                    float(label),
                    quantile,
                    len(lengths),
                    lengths[math.ceil(quantile * len(lengths)) - 1],
                )
            )
    assert_same_rows(
        map(tuple, text.approx_review_length_quantiles(spark, data_dir).collect()),
        expected,
    )


def test_sampled_shares_are_within_sampling_error(spark, data_dir):
    exact_counts = Counter(
        run_sql(data_dir, SCORE_REVIEWS_BATCH)["prediction"].to_pylist()
    )
    shares = rows(scoring.sampled_sentiment_share(spark, data_dir))
    sample_size = sum(row["sampled"] for row in shares)
    assert [row["predicted_sentiment"] for row in shares] == [0, 1, 2]
    for row in shares:
        assert row["population"] == exact_counts.total()
        assert is_within_binomial_tolerance(
            row["sampled"], exact_counts[row["predicted_sentiment"]], 0.1
        )
        assert row["share"] == row["sampled"] / sample_size
        assert row["standard_error"] == pytest.approx(
            math.sqrt(row["share"] * (1 - row["share"]) / sample_size)
        )
