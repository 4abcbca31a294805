"""Sentiment model training. MLlib does the optimisation; texts are hashed once and reused across fits."""

import logging
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, lit

from reviewtone.frames import cached
from reviewtone.functions.labels import CLASS_NAMES, LABELS
from reviewtone.functions.vectors import vector_entries
from reviewtone.model import (
    DEFAULT_NUM_FEATURES,
    TUNED,
    SentimentModel,
    Hyperparameters,
    validate_num_features,
)
from reviewtone.operators.examples import prepare_examples
from reviewtone.operators.features import Idf, count_terms, tfidf

log = logging.getLogger(__name__)

# Each solver iteration is one Spark job. Below this many vector entries, task startup overhead dominates.
MIN_ENTRIES_PER_TASK = 500_000

# Weights and intercepts for the observed classes, and the solver's objective history.
Solution = tuple[np.ndarray, np.ndarray, list[float]]


@dataclass(frozen=True, eq=False)
class TrainingSet:
    """Training examples (``label``, ``counts``) with summary statistics by class (rows) and hash bucket (columns)."""

    rows: DataFrame
    class_sizes: np.ndarray
    doc_freq: np.ndarray
    sums: np.ndarray
    squares: np.ndarray

    @classmethod
    def of(
        cls, df: DataFrame, num_features: int = DEFAULT_NUM_FEATURES
    ) -> "TrainingSet":
        """Build a training set from ``df`` in one pass, collecting at most one row per class and bucket."""
        validate_num_features(num_features)
        value = col("value")
        totals = (
            df.select(
                col("label").cast("int"),
                inline(vector_entries("counts", marker_bucket=num_features)),
            )
            .groupBy("label", "bucket")
            .agg(count("*"), F.sum(value), F.sum(value * value))
            .toArrow()
        )
        label, bucket, *aggregates = (values.to_numpy() for values in totals.columns)
        stats = np.zeros((len(aggregates), len(LABELS), num_features + 1))
        stats[:, label, bucket] = aggregates
        return cls(df.select("label", "counts"), stats[0, :, -1], *stats[:, :, :-1])

    @property
    def size(self) -> int:
        """The number of examples."""
        return int(self.class_sizes.sum())

    @property
    def num_features(self) -> int:
        """The number of hash buckets."""
        return self.sums.shape[1]

    @property
    def classes(self) -> np.ndarray:
        """The codes of the classes that have examples."""
        return np.flatnonzero(self.class_sizes)

    @property
    def entries(self) -> int:
        """The total number of entries across all feature vectors."""
        return int(self.doc_freq.sum())

    @property
    def tasks(self) -> int:
        """The target number of tasks per solver iteration."""
        return max(1, math.ceil(self.entries / MIN_ENTRIES_PER_TASK))

    @property
    def idf(self) -> Idf:
        """The IDF statistics computed from this training set only."""
        return Idf(self.size, self.doc_freq.sum(axis=0))

    def strongest_signal(self) -> float:
        """Return lambda max: the largest absolute loss gradient over the standardised weights when all are 0.

        An L1 penalty of at least this size leaves every weight at 0 (Friedman, Hastie and
        Tibshirani, "Regularization Paths for Generalized Linear Models", 2010).
        """
        mean = self.sums.sum(axis=0) / self.size
        variance = (self.squares.sum(axis=0) - self.size * mean**2) / (self.size - 1)
        abs_gradients = (
            np.abs(self.sums - np.outer(self.class_sizes, mean)).max(axis=0) / self.size
        )
        has_variance = variance > 0
        return float(
            np.max(
                abs_gradients[has_variance] / np.sqrt(variance[has_variance]),
                initial=0.0,
            )
        )


@dataclass(frozen=True)
class FitResult:
    """A fitted model, its number of training examples, and the objective history starting at iteration 0."""

    model: SentimentModel
    examples: int
    objectives: list[float]


@contextmanager
def training_set(
    examples: DataFrame, num_features: int = DEFAULT_NUM_FEATURES
) -> Iterator[TrainingSet]:
    """Hash labelled texts and cache the vectors for the duration of a ``with`` block."""
    with cached(
        count_terms(examples, num_features).select("label", "counts")
    ) as term_counts:
        yield TrainingSet.of(term_counts, num_features)


def needs_solver(data: TrainingSet, params: Hyperparameters) -> bool:
    """Return whether the fit can produce any non-zero weights."""
    l1_penalty = params.reg_param * params.elastic_net
    return len(data.classes) > 1 and (
        params.balanced or l1_penalty < data.strongest_signal()
    )


def fit_classifier(
    data: TrainingSet,
    params: Hyperparameters,
    name: str = "model",
    solution: Solution | None = None,
) -> FitResult:
    """Fit IDF weights and a multinomial logistic regression on standardised TF-IDF features.

    A class without examples gets probability 0. The solver is skipped when the model is known to be
    intercept-only: with fewer than two classes, or an L1 penalty large enough to zero every weight.
    Pass ``solution`` to reuse a precomputed result from a batched fit.
    """
    if params.num_features != data.num_features:
        raise ValueError(
            f"The examples are hashed to {data.num_features} buckets, not {params.num_features}."
        )
    classes = data.classes
    if len(classes) < len(LABELS):
        missing = [
            class_name
            for class_name, size in zip(CLASS_NAMES, data.class_sizes)
            if not size
        ]
        log.warning(
            "Model %s is fitted without any %s example.", name, " or ".join(missing)
        )
    weights = np.zeros_like(data.sums)
    intercepts = _initial_intercepts(data)
    class_sizes = (
        np.ones(len(classes)) if params.balanced else data.class_sizes[classes]
    )
    priors = class_sizes / class_sizes.sum()
    # With all weights 0, the optimal intercepts are the log priors and the objective is the entropy of the priors.
    intercepts[classes] = np.log(priors)
    objectives = [float(priors @ np.log(1 / priors))] if data.size else []
    if needs_solver(data, params):
        weights[classes], intercepts[classes], objectives = (
            solution or solve_with_mllib(data, params)
        )
    model = SentimentModel(
        name,
        intercepts,
        data.idf.weights,
        weights,
        params.reg_param,
        params.elastic_net,
    )
    return FitResult(model, data.size, objectives)


def fit_naive_bayes(data: TrainingSet, name: str = "naive_bayes") -> SentimentModel:
    """Fit multinomial naive Bayes with add-one smoothing from the summary statistics, without scanning the data."""
    smoothed, classes = data.sums + 1, data.classes
    intercepts = _initial_intercepts(data)
    intercepts[classes] = np.log(
        (data.class_sizes[classes] + 1) / (data.size + len(classes))
    )
    weights = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return SentimentModel(name, intercepts, np.ones(data.num_features), weights)


def fit_on_texts(
    examples: DataFrame, params: Hyperparameters = TUNED, name: str = "model"
) -> FitResult:
    """Fit the feature extraction stages and classifier on ``review_text`` and ``label``."""
    with training_set(examples, params.num_features) as data:
        return fit_classifier(data, params, name)


def train_pipeline(
    examples: DataFrame, params: Hyperparameters = TUNED, name: str = "model"
) -> SentimentModel:
    """Run ``fit_on_texts`` and return only the model, which holds all fitted stages."""
    return fit_on_texts(examples, params, name).model


def train_from_seed(
    seed_reviews: DataFrame, params: Hyperparameters = TUNED
) -> SentimentModel:
    """Fit an initial model on a few ``(review_text, overall)`` rows, so a stream can start without a pretrained one."""
    return train_pipeline(prepare_examples(seed_reviews), params, "seed")


def _initial_intercepts(data: TrainingSet) -> np.ndarray:
    """Return ``-inf`` intercepts so unfitted classes get probability 0, or zeros (uniform) if there are no examples."""
    return np.full(len(LABELS), -np.inf if data.size else 0.0)


def solve_with_mllib(data: TrainingSet, params: Hyperparameters) -> Solution:
    """Run MLlib's solver on the observed classes and return the weights, intercepts and objective history."""
    idf = data.idf.weights
    # Standardisation cancels any positive feature scaling, so unless an IDF weight is 0 the solver
    # can train on raw counts, and its coefficients are divided by the IDF weights afterwards.
    if idf.all():
        features_df = data.rows.withColumnRenamed("counts", "features")
        divisor = idf
    else:
        features_df = tfidf(data.rows, data.idf)
        divisor = 1.0

    class_code = col("label").cast("int")
    label_index = lit((np.cumsum(data.class_sizes > 0) - 1.0).tolist())[class_code]
    columns = ["features", label_index.alias("label")]
    estimator = LogisticRegression(
        family="multinomial",
        regParam=params.reg_param,
        elasticNetParam=params.elastic_net,
        maxIter=params.max_iter,
        tol=params.tolerance,
        aggregationDepth=2 if data.tasks <= 10_000 else 3,
    )
    if params.balanced:
        class_weights = data.size / (
            len(data.classes) * np.maximum(data.class_sizes, 1)
        )
        columns.append(lit(class_weights.tolist())[class_code].alias("weight"))
        estimator.setWeightCol("weight")

    model = estimator.fit(features_df.select(*columns).coalesce(data.tasks))
    objectives = list(model.summary.objectiveHistory)
    return (
        model.coefficientMatrix.toArray() / divisor,
        model.interceptVector.toArray(),
        objectives,
    )
