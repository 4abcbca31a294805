"""Batched statistics, training and evaluation for many models. A trial is a (held-out fold, hyperparameters) pair.

A smaller model's hash bucket is the block's bucket modulo the model's ``num_features``. Only differences
between margins matter, so tasks compute margins relative to the first (reference) class.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

from reviewtone.functions.labels import LABELS
from reviewtone.model import SentimentModel, Hyperparameters
from reviewtone.operators.blocks import Block, BlockDataset
from reviewtone.operators.descent import minimize_lbfgs
from reviewtone.operators.training import Solution, TrainingSet, solve_with_mllib

NUM_CLASSES = len(LABELS)
NUM_NON_REFERENCE_CLASSES = NUM_CLASSES - 1
SOFTMAX_ROWS = 256

Trial = tuple[int, Hyperparameters]


class _Candidate(NamedTuple):
    """A trial's model parameters, as sent to tasks.

    ``leads`` holds the raw-count coefficients relative to the reference class, by non-reference class and bucket.
    """

    fold: int
    leads: np.ndarray
    intercepts: np.ndarray
    class_weights: np.ndarray | None = None


def fold_totals(
    blocks: BlockDataset, widths: Sequence[int], num_folds: int
) -> dict[tuple[int, int], np.ndarray]:
    """Compute document frequencies, sums and sums of squares by class and bucket, per fold and feature dimension.

    An extra trailing bucket holds the example counts.
    """
    return blocks.add_up(
        _compute_partition_totals, widths, num_folds * 3 * NUM_CLASSES * sum(widths)
    )


def solve_trials(
    blocks: BlockDataset, trials: Mapping[Trial, TrainingSet]
) -> dict[Trial, Solution]:
    """Fit each trial's regression on its training folds. Each pass computes the gradients for all active fits."""
    # Balanced intercepts start near 0, where an L1 fit is sensitive to rounding. Only MLlib reproduces its own rounding.
    mllib_solutions = {
        trial: solve_with_mllib(data, trial[1])
        for trial, data in trials.items()
        if _is_balanced_l1(trial[1])
    }
    states = {
        trial: _RegressionState(*trial, data)
        for trial, data in trials.items()
        if trial not in mllib_solutions
    }
    while active_states := [
        state for state in states.values() if state.solution is None
    ]:
        candidates = [state.candidate() for state in active_states]
        sums = blocks.add_up(
            _compute_gradients,
            candidates,
            sum(candidate.leads.size for candidate in candidates),
        )
        for index, state in enumerate(active_states):
            state.advance(sums.pop(index))
    return mllib_solutions | {trial: state.solution for trial, state in states.items()}


def held_out_accuracies(
    blocks: BlockDataset, models: Mapping[Trial, SentimentModel]
) -> dict[Trial, float]:
    """Compute every trial's accuracy on its held-out fold in a single pass."""
    candidates = [
        _Candidate(fold, model.effects[1:] - model.effects[0], model.intercepts)
        for (fold, _), model in models.items()
    ]
    counts = blocks.add_up(_count_correct_predictions, candidates, 2 * len(candidates))
    return {
        trial: float(np.divide(*counts[index])) for index, trial in enumerate(models)
    }


def _is_balanced_l1(params: Hyperparameters) -> bool:
    return params.balanced and params.reg_param * params.elastic_net > 0


class _RegressionState:
    """Optimiser state for one fit. ``point`` has one row per class: standardised weights, then the intercept."""

    def __init__(self, fold: int, params: Hyperparameters, data: TrainingSet):
        self.fold = fold
        self.classes = data.classes
        self.solution = None
        sizes = data.class_sizes
        self.idf = data.idf.weights
        weights = (
            data.size / (len(self.classes) * np.maximum(sizes, 1))
            if params.balanced
            else np.ones(NUM_CLASSES)
        )
        self.class_weights = weights
        self.total = weights @ sizes
        self.mean = weights @ data.sums / self.total
        variance = (weights @ data.squares - self.total * self.mean**2) / (
            self.total - weights**2 @ sizes / self.total
        )
        # Standardisation cancels a positive IDF weight; buckets with an IDF weight of 0 are excluded.
        self.scale = 1 / np.sqrt(
            np.where((variance > 0) & (self.idf > 0), variance, np.inf)
        )

        initial_point = np.zeros((len(self.classes), data.num_features + 1))
        log_counts = np.log1p(weights * sizes)[self.classes]
        initial_point[:, -1] = log_counts - log_counts.mean()
        l1 = np.zeros_like(initial_point)
        l1[:, :-1] = params.reg_param * params.elastic_net
        self.l2 = params.reg_param * (1 - params.elastic_net)
        self.descent = minimize_lbfgs(
            initial_point.ravel(), l1.ravel(), params.max_iter, params.tolerance
        )
        self.point = next(self.descent).reshape(initial_point.shape)

    def candidate(self) -> _Candidate:
        """Return the model to evaluate at the optimiser's current point."""
        coefficients = np.zeros((NUM_CLASSES, len(self.scale)))
        intercepts = np.full(NUM_CLASSES, -np.inf)
        coefficients[self.classes], intercepts[self.classes] = self._over_raw_counts(
            self.point
        )
        return _Candidate(
            self.fold,
            coefficients[1:] - coefficients[0],
            intercepts,
            self.class_weights,
        )

    def advance(self, sums: np.ndarray) -> None:
        """Step the optimiser with the candidate's ``_compute_gradients`` output, setting ``solution`` when done."""
        (loss,), intercept_grad, coef_grad = np.split(
            sums / self.total, [1, 1 + NUM_NON_REFERENCE_CLASSES]
        )
        coef_grad = (
            coef_grad.reshape(NUM_NON_REFERENCE_CLASSES, -1)
            - np.outer(intercept_grad, self.mean)
        ) * self.scale
        non_reference_grad = np.column_stack([coef_grad, intercept_grad])
        gradient = np.vstack([-non_reference_grad.sum(axis=0), non_reference_grad])[
            self.classes
        ]
        weights = self.point[:, :-1]
        gradient[:, :-1] += self.l2 * weights
        try:
            next_point = self.descent.send(
                (loss + self.l2 / 2 * np.sum(weights**2), gradient.ravel())
            )
            self.point = next_point.reshape(gradient.shape)
        except StopIteration as stop:
            best_point, objectives = stop.value
            coefficients, intercepts = self._over_raw_counts(
                best_point.reshape(gradient.shape)
            )
            self.solution = (
                coefficients / np.where(self.idf > 0, self.idf, 1),
                intercepts - intercepts.mean(),
                objectives,
            )

    def _over_raw_counts(self, point: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        coefficients = point[:, :-1] * self.scale
        return coefficients, point[:, -1] - coefficients @ self.mean


class _CandidateStack:
    """A subset of candidates stacked into one coefficient matrix with a row per bucket."""

    def __init__(
        self, candidates: Sequence[_Candidate], indices: Sequence[int], width: int
    ):
        self.numbers = indices
        self.members = [candidates[index] for index in indices]
        self.intercepts = np.column_stack(
            [member.intercepts for member in self.members]
        )[:, None]
        coefficients = np.stack(
            [
                np.tile(member.leads, width // member.leads.shape[1])
                for member in self.members
            ],
            axis=1,
        )
        self.table = np.ascontiguousarray(coefficients.reshape(-1, width).T)

    def leads(self, block: Block) -> np.ndarray:
        """Return the relative margins without intercepts, indexed by (example, non-reference class, member)."""
        relative_margins = np.zeros((len(block.labels), self.table.shape[1]))
        for row_indices, products in block.by_example.products(self.table):
            relative_margins[row_indices] = products
        return relative_margins.reshape(
            len(relative_margins), NUM_NON_REFERENCE_CLASSES, -1
        )

    def margins(self, relative_margins: np.ndarray) -> np.ndarray:
        """Return the margins including intercepts, indexed by (class, example, member)."""
        margins = self.intercepts.repeat(len(relative_margins), axis=1)
        margins[1:] += relative_margins.swapaxes(0, 1)
        return margins


class _GradientAccumulator(_CandidateStack):
    """Accumulates each member's weighted log loss and gradient across blocks."""

    def __init__(
        self, candidates: Sequence[_Candidate], indices: Sequence[int], width: int
    ):
        super().__init__(candidates, indices, width)
        self.class_weights = np.column_stack(
            [member.class_weights for member in self.members]
        )
        self.loss = np.zeros(len(indices))
        self.errors = np.zeros((NUM_NON_REFERENCE_CLASSES, len(indices)))
        self.slopes = np.zeros_like(self.table)

    def add(self, block: Block) -> None:
        residuals = self.leads(block)
        for start in range(0, len(residuals), SOFTMAX_ROWS):
            rows = slice(start, start + SOFTMAX_ROWS)
            margins = self.margins(residuals[rows])
            labels = block.labels[rows]
            true_class_index = (labels, np.arange(len(labels)))
            weights = self.class_weights[labels]
            margins -= margins.max(axis=0)
            multipliers = np.exp(margins)
            sum_exp = multipliers.sum(axis=0)
            self.loss += (weights * (np.log(sum_exp) - margins[true_class_index])).sum(
                axis=0
            )
            multipliers *= weights / sum_exp
            multipliers[true_class_index] -= weights
            residuals[rows] = multipliers[1:].swapaxes(0, 1)
        self.errors += residuals.sum(axis=0)
        for buckets, products in block.by_bucket.products(
            residuals.reshape(len(residuals), -1)
        ):
            self.slopes[buckets] += products

    def sums(self) -> Iterator[tuple[int, np.ndarray]]:
        coef_grad = np.ascontiguousarray(self.slopes.T).reshape(
            NUM_NON_REFERENCE_CLASSES, len(self.members), -1
        )
        for i, (candidate_index, member) in enumerate(zip(self.numbers, self.members)):
            member_grad = (
                coef_grad[:, i]
                .reshape(NUM_NON_REFERENCE_CLASSES, -1, member.leads.shape[1])
                .sum(axis=1)
            )
            yield candidate_index, np.concatenate(
                [[self.loss[i]], self.errors[:, i], member_grad.ravel()]
            )


def _compute_gradients(
    blocks: Iterator[Block], width: int, candidates: Sequence[_Candidate]
) -> Iterable[tuple]:
    """Return each candidate's loss, intercept gradient and coefficient gradient, summed over its training folds."""
    accumulators, sums = {}, defaultdict(float)
    for block in blocks:
        if indices := tuple(
            index
            for index, candidate in enumerate(candidates)
            if candidate.fold != block.fold
        ):
            if indices not in accumulators:
                accumulators[indices] = _GradientAccumulator(candidates, indices, width)
            accumulators[indices].add(block)
    for accumulator in accumulators.values():
        for index, partial_sum in accumulator.sums():
            sums[index] += partial_sum
    return sums.items()


def _count_correct_predictions(
    blocks: Iterator[Block], width: int, candidates: Sequence[_Candidate]
) -> Iterator[tuple]:
    """Yield each candidate's correct and total prediction counts for every block in its held-out fold."""

    @cache
    def get_validation_stack(fold: int) -> _CandidateStack | None:
        indices = [
            index
            for index, candidate in enumerate(candidates)
            if candidate.fold == fold
        ]
        return _CandidateStack(candidates, indices, width) if indices else None

    for block in blocks:
        if stack := get_validation_stack(block.fold):
            correct_counts = (
                stack.margins(stack.leads(block)).argmax(axis=0)
                == block.labels[:, None]
            ).sum(axis=0)
            yield from (
                (index, np.array([count, len(block.labels)]))
                for index, count in zip(stack.numbers, correct_counts)
            )


def _compute_partition_totals(
    blocks: Iterator[Block], _: int, widths: Sequence[int]
) -> Iterator[tuple]:
    totals = {}
    for block in blocks:
        counts = block.by_example
        row_indices = counts.entry_rows()
        buckets = counts.columns.astype(np.intp)
        for width in widths:
            if (block.fold, width) not in totals:
                totals[block.fold, width] = np.zeros((3, NUM_CLASSES, width + 1))
            stats = totals[block.fold, width]
            # Merge buckets that collide at this feature dimension before counting and squaring.
            unique_keys, inverse = np.unique(
                row_indices * width + buckets % width, return_inverse=True
            )
            values = np.bincount(inverse, counts.values)
            flat_indices = (
                block.labels[unique_keys // width].astype(np.intp) * (width + 1)
                + unique_keys % width
            )
            for stat, increments in zip(stats, (1.0, values, values**2)):
                np.add.at(stat.ravel(), flat_indices, increments)
            stats[0, :, -1] += np.bincount(block.labels, minlength=NUM_CLASSES)
    yield from totals.items()
