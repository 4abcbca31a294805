"""Test that cross-validation shares data passes across all fits and still matches independent MLlib fits."""

import uuid
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from reviewtone.frames import run_in_parallel
from reviewtone.model import Hyperparameters
from reviewtone.operators import blocks
from reviewtone.operators.evaluation import accuracy
from reviewtone.operators.examples import assign_folds
from reviewtone.operators.scoring import score_reviews
from reviewtone.operators.training import fit_classifier, train_pipeline, training_set
from reviewtone.operators.trials import solve_trials
from reviewtone.operators.tuning import cross_validate
from tests.test_models import make_corpus


def count_grid_search_spark_jobs(examples_df, grid) -> int:
    sc = examples_df.sparkSession.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        cross_validate(examples_df, grid)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def test_grid_search_runs_fewer_spark_jobs_than_fits(spark):
    grid = [
        Hyperparameters(num_features, 0.01, l1_ratio, max_iter=3)
        for num_features in (16, 32, 64)
        for l1_ratio in (0.0, 0.5)
    ]
    assert (
        3
        < count_grid_search_spark_jobs(
            assign_folds(make_corpus(spark), "review_id"), grid
        )
        < 18
    )


@pytest.mark.parametrize("labels", [(0, 1, 2), (1, 2)])
def test_shared_pass_fits_match_mllib_objective_history_and_coefficients(spark, labels):
    examples_df = make_corpus(spark).filter(col("label").isin(*labels))
    examples_df = examples_df.withColumn(
        "review_text", expr("repeat('always ', int(label) + 1) || review_text")
    )
    grid = [
        Hyperparameters(64, 0.0, max_iter=5),
        Hyperparameters(64, 1.0),
        Hyperparameters(64, 0.01, 0.5, max_iter=8),
        Hyperparameters(64, 0.1, 1.0, max_iter=8),
        Hyperparameters(64, 0.1, 0.5, max_iter=5, balanced=True),
    ]
    with training_set(examples_df, 64) as data, blocks.cached_blocks(
        data.rows.withColumn("fold", lit(1)), 64
    ) as feature_blocks:
        solutions = solve_trials(feature_blocks, {(0, params): data for params in grid})
        for params, mllib_fit in zip(
            grid,
            run_in_parallel(spark, lambda params: fit_classifier(data, params), grid),
        ):
            shared_pass_fit = fit_classifier(
                data, params, solution=solutions[0, params]
            )
            np.testing.assert_allclose(
                shared_pass_fit.objectives, mllib_fit.objectives, atol=1e-10
            )
            np.testing.assert_allclose(
                shared_pass_fit.model.weights, mllib_fit.model.weights, atol=1e-8
            )
            np.testing.assert_allclose(
                shared_pass_fit.model.intercepts, mllib_fit.model.intercepts, atol=1e-8
            )


def test_cross_validation_matches_independent_fits_on_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 7)
    monkeypatch.setattr(blocks, "MAX_FETCHED_BYTES", 0)
    text_expr = "CASE WHEN review_id < 30 THEN 'the' WHEN review_id = 41 THEN repeat('love ', 70000) ELSE review_text END"
    fold_expr = "array(0, 1, -5, NULL)[review_id % 4]"
    examples_df = make_corpus(spark, 160).withColumns(
        {"review_text": expr(text_expr), "fold": expr(fold_expr)}
    )
    grid = [
        Hyperparameters(num_features, 0.1, max_iter=2) for num_features in (4, 7, 64)
    ]

    def cross_validate_independently(params: Hyperparameters) -> float:
        models = {
            fold: train_pipeline(examples_df.filter(col("fold") != fold), params)
            for fold in (0, 1)
        }
        scored_dfs = (
            score_reviews(model, examples_df.filter(col("fold") == fold))
            for fold, model in models.items()
        )
        return fmean(
            accuracy(held_out_df).first().accuracy for held_out_df in scored_dfs
        )

    assert cross_validate(examples_df, grid, parallelism=3) == dict(
        zip(grid, run_in_parallel(spark, cross_validate_independently, grid))
    )


def test_rejects_out_of_range_elastic_net(spark):
    with pytest.raises(ValueError, match="elastic_net"):
        cross_validate(
            assign_folds(make_corpus(spark), "review_id"),
            [Hyperparameters(64, 0.01, 1.5)],
        )
