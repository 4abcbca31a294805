"""Tests that jobs preserve their output columns when models are missing or input tables are empty."""

import inspect

import pytest

from reviewtone.plans.catalog import JOBS
from tests.awkward import build_edge_case_tables
from tests.support import (
    assert_same_rows,
    rows,
    run_sql,
    load_reference_sql,
    write_tables,
)

JOBS_REQUIRING_MODEL = [
    name
    for name, job in JOBS.items()
    if "model_name" in inspect.signature(job).parameters
]

# Row counts for jobs that return one row per setting, candidate or class, even on empty input.
FIXED_ROW_COUNTS = {
    "tune_and_save_best_model": 27,
    "select_model_on_validation": 3,
    "train_text_variants": 3,
    "retrain_with_archive": 2,
    "sampled_sentiment_share": 3,
}


@pytest.fixture(scope="module")
def without_models(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("without_models"),
        **build_edge_case_tables() | {"saved_models": []}
    )


@pytest.mark.parametrize("name", [*JOBS_REQUIRING_MODEL, "stream_shadow_models"])
def test_result_is_empty_when_requested_model_is_missing(spark, without_models, name):
    result = JOBS[name](spark, without_models)
    assert result.isEmpty()
    if load_reference_sql(name):
        assert (
            result.columns
            == run_sql(without_models, load_reference_sql(name)).column_names
        )


@pytest.mark.parametrize(
    "name", ["compare_saved_models", "class_precision_recall", "stream_model_rollover"]
)
def test_multi_model_jobs_accept_empty_registry(spark, without_models, name):
    assert_same_rows(
        rows(JOBS[name](spark, without_models)),
        run_sql(without_models, load_reference_sql(name)).to_pylist(),
    )


@pytest.mark.parametrize(
    "name", [name for name in JOBS if not load_reference_sql(name)]
)
def test_jobs_without_reference_sql_accept_empty_tables(spark, empty, name):
    assert len(rows(JOBS[name](spark, empty))) == FIXED_ROW_COUNTS.get(name, 0)
