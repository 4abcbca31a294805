"""Online learning: incremental model updates from a batch of new examples, without reprocessing old ones."""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    expr,
    greatest,
    inline,
    lit,
    log,
    zip_with,
)

from reviewtone.functions.draws import uniform_draw
from reviewtone.functions.labels import LABELS, softmax
from reviewtone.functions.vectors import vector_entries
from reviewtone.model import SentimentModel
from reviewtone.operators.scoring import score_counts

STEP_SIZES = (1 / 256, 1 / 64, 1 / 16, 1 / 8, 1 / 4, 1 / 2, 1.0, 2.0)
HELD_OUT_SHARE = 0.2
# The line search is unreliable if the training or holdout split has fewer examples than this.
MIN_EXAMPLES_PER_SIDE = 5
# Upper bound on the second derivative of the log loss with respect to one margin.
MAX_CURVATURE = 0.25
# Added to the curvature, so that a term seen only once or twice barely changes the weights.
DAMPING = 1.0
# Probabilities are clipped to this floor to cap the loss of any single example, however long or misleading.
MIN_PROBABILITY = 1e-6


def refine_model(
    model: SentimentModel,
    examples: DataFrame,
    key: str,
    max_steps: int = 2,
    held_out_share: float = HELD_OUT_SHARE,
) -> SentimentModel:
    """Take up to ``max_steps`` preconditioned full-batch gradient steps on examples with ``label`` and ``counts``.

    The step size comes from a line search: ``held_out_share`` of the examples, sampled by ``key``, evaluate a
    direction computed from the rest. A batch too small to split uses a damped step of one over the mean
    number of active features per example. Cache ``examples``: each step reads them twice.
    """
    is_holdout = uniform_draw(key, "step size") < held_out_share
    for _ in range(max_steps):
        scored = score_counts(model, examples)
        stats = _aggregate_gradient_stats(
            model, scored.withColumn("side", is_holdout.cast("int"))
        )
        split_sizes = stats[0, :, -1]
        num_entries = stats[0].sum()
        if not num_entries:
            break
        if split_sizes.min() >= MIN_EXAMPLES_PER_SIDE:
            step_size = _select_step_size(
                _descent_direction(model, stats[:, 0]), scored.filter(is_holdout)
            )
        else:
            step_size = split_sizes.sum() / num_entries
        direction = _descent_direction(model, stats.sum(axis=1))
        intercepts = model.intercepts + step_size * direction.intercepts
        model = replace(
            model,
            intercepts=intercepts,
            weights=model.weights + step_size * direction.weights,
        )
        if step_size == STEP_SIZES[0]:
            break
    return model


def _aggregate_gradient_stats(model: SentimentModel, scored: DataFrame) -> np.ndarray:
    """Sum document counts, squared term counts and per-class negative gradients, by ``side`` and bucket.

    The last bucket corresponds to the intercept.
    """
    gradient_exprs = (
        f"sum(value * (double(label = {code}) - probabilities[{code}]))"
        for code in range(len(LABELS))
    )
    per_bucket = (
        scored.withColumn("probabilities", softmax("margins"))
        .select(
            "side",
            "label",
            "probabilities",
            inline(vector_entries("counts", marker_bucket=model.num_features)),
        )
        .groupBy("side", "bucket")
        .agg(*map(expr, ("count(*)", "sum(value * value)", *gradient_exprs)))
        .toArrow()
    )
    side, bucket, *aggregates = (values.to_numpy() for values in per_bucket.columns)
    stats = np.zeros((len(aggregates), 2, model.num_features + 1))
    stats[:, side, bucket] = aggregates
    return stats


def _descent_direction(model: SentimentModel, stats: np.ndarray) -> SentimentModel:
    """Divide each weight's negative gradient by a damped upper bound on its curvature."""
    delta = stats[2:] / (MAX_CURVATURE * stats[1] + DAMPING)
    weights = np.divide(
        delta[:, :-1], model.idf, out=np.zeros_like(model.weights), where=model.idf != 0
    )
    return replace(model, intercepts=delta[:, -1], weights=weights)


def _select_step_size(direction: SentimentModel, scored: DataFrame) -> float:
    """Return the step size with the lowest log loss, preferring the smallest on ties. Evaluates all in one pass."""
    updated_margins = zip_with(
        "margins", "shift", lambda margin, shift: margin + col("step") * shift
    )
    label_probability = softmax("moved")[col("label").cast("int")]
    best = (
        score_counts(direction, scored, out="shift")
        .withColumn("step", explode(lit(list(STEP_SIZES))))
        .withColumn("moved", updated_margins)
        .groupBy("step")
        .agg(avg(-log(greatest(label_probability, lit(MIN_PROBABILITY)))).alias("loss"))
        .orderBy("loss", "step")
        .first()
    )
    return best.step
