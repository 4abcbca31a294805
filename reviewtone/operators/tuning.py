"""Cross-validation. Inputs are examples with a ``fold`` column.

MLlib's ``CrossValidator`` would repeat tokenization, hashing and IDF weighting for every fit, and rescan
the data on each iteration. Here texts are hashed and cached once for all feature dimensions that divide
the largest, and each pass over the data is shared by many fits.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import product
from statistics import fmean

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from reviewtone.frames import cached, run_in_parallel
from reviewtone.model import TUNED, SentimentModel, Hyperparameters
from reviewtone.operators.blocks import BlockDataset, cached_blocks
from reviewtone.operators.examples import DEFAULT_FOLDS
from reviewtone.operators.features import count_terms
from reviewtone.operators.scoring import score_with_selected_model
from reviewtone.operators.training import (
    FitResult,
    TrainingSet,
    fit_classifier,
    fit_on_texts,
    needs_solver,
)
from reviewtone.operators.trials import (
    Trial,
    fold_totals,
    held_out_accuracies,
    solve_trials,
)

# Default parameter grid: every combination of these feature dimensions, regularisation strengths and L1 ratios.
GRID_WIDTHS = (1_000, 5_000, 10_000)
GRID_PENALTIES = (0.01, 0.1, 1.0)
GRID_L1_RATIOS = (0.0, 0.5, 1.0)
DEFAULT_GRID = tuple(
    Hyperparameters(*values)
    for values in product(GRID_WIDTHS, GRID_PENALTIES, GRID_L1_RATIOS)
)

# Solver state takes about 700 bytes per bucket per fit, so cap each batch at the size of one fold's default grid.
MAX_BUCKETS_PER_PASS = len(DEFAULT_GRID) * max(GRID_WIDTHS)


def cross_validate(
    examples: DataFrame,
    param_grid: Sequence[Hyperparameters] = DEFAULT_GRID,
    folds: int = DEFAULT_FOLDS,
    parallelism: int | None = None,
) -> dict[Hyperparameters, float | None]:
    """Return each parameter set's mean accuracy over the held-out folds, or ``None`` if there are no examples.

    IDF is refitted without the held-out fold. Fits run in batches of ``parallelism`` that share each pass
    over the data. The default is the largest batch that ``MAX_BUCKETS_PER_PASS`` allows.
    """
    params_by_dim = defaultdict(list)
    scores_by_params = {params: [] for params in param_grid}
    for params in scores_by_params:
        if not (
            min(params.reg_param, params.max_iter, params.tolerance) >= 0
            and 0 <= params.elastic_net <= 1
        ):
            raise ValueError(
                f"Expected no negative setting and an elastic_net of at most 1, not {params}."
            )
        max_dim = max(
            other.num_features
            for other in param_grid
            if other.num_features % params.num_features == 0
        )
        params_by_dim[max_dim].append(params)

    # Examples with an out-of-range fold are never held out, so group them into a single extra fold.
    fold = when(col("fold").between(0, folds - 1), col("fold")).otherwise(folds)
    with_folds = examples.filter("fold IS NOT NULL").withColumn("fold", fold)
    for dim, param_group in params_by_dim.items():
        with cached_blocks(count_terms(with_folds, dim), dim) as blocks:
            trials = _build_trials(with_folds, blocks, param_group, folds)
            batch_size = max(1, parallelism or MAX_BUCKETS_PER_PASS // dim)
            for start in range(0, len(trials), batch_size):
                for (_, params), score in _evaluate_trials(
                    blocks, dict(trials[start : start + batch_size])
                ).items():
                    scores_by_params[params].append(score)
    return {
        params: fmean(scores) if scores else None
        for params, scores in scores_by_params.items()
    }


def select_best(
    examples: DataFrame,
    accuracies: Mapping[Hyperparameters, float | None],
    name: str = "best",
) -> tuple[FitResult, Hyperparameters]:
    """Refit on all examples with the most accurate parameter set. Ties go to the set that sorts first."""
    best_params = max(sorted(accuracies), key=lambda params: accuracies[params] or 0.0)
    return fit_on_texts(examples, best_params, name), best_params


def predict_out_of_fold(
    examples: DataFrame, params: Hyperparameters = TUNED, folds: int = DEFAULT_FOLDS
) -> DataFrame:
    """Add ``margins`` and ``prediction`` to each example from a model fitted on the other folds."""
    with cached(
        count_terms(examples, params.num_features).select("label", "fold", "counts")
    ) as term_counts:

        def fit_excluding_fold(fold: int) -> SentimentModel:
            data = TrainingSet.of(
                term_counts.filter(col("fold") != fold), params.num_features
            )
            return fit_classifier(data, params, name=str(fold)).model

        # Materialise the cache first, or each concurrent fit would start hashing the texts itself.
        term_counts.count()
        models = run_in_parallel(
            examples.sparkSession, fit_excluding_fold, range(folds)
        )
    with_model_name = examples.withColumn("_model", col("fold").cast("string"))
    return score_with_selected_model(models, with_model_name, "_model").drop("_model")


def _build_trials(
    examples: DataFrame,
    blocks: BlockDataset,
    param_grid: list[Hyperparameters],
    folds: int,
) -> list[tuple[Trial, TrainingSet]]:
    """Build a trial for each parameter set and non-empty fold, paired with the training set of all other folds."""
    totals = fold_totals(
        blocks, sorted({params.num_features for params in param_grid}), folds
    )
    keys, trials = sorted(totals), []
    for fold, dim in (key for key in keys if key[0] < folds):
        other_fold_stats = (
            totals[other_fold, other_dim]
            for other_fold, other_dim in keys
            if other_fold != fold and other_dim == dim
        )
        train_stats = sum(other_fold_stats, np.zeros_like(totals[fold, dim]))
        term_counts = count_terms(examples.filter(col("fold") != fold), dim).select(
            "label", "counts"
        )
        data = TrainingSet(term_counts, train_stats[0, :, -1], *train_stats[:, :, :-1])
        trials += [
            ((fold, params), data)
            for params in param_grid
            if params.num_features == dim
        ]
    return trials


def _evaluate_trials(
    blocks: BlockDataset, trials: Mapping[Trial, TrainingSet]
) -> dict[Trial, float]:
    """Fit the trials as one batch and return each trial's accuracy on its held-out fold."""
    solutions = solve_trials(
        blocks,
        {trial: data for trial, data in trials.items() if needs_solver(data, trial[1])},
    )
    models = {
        trial: fit_classifier(data, trial[1], solution=solutions.get(trial)).model
        for trial, data in trials.items()
    }
    return held_out_accuracies(blocks, models)
