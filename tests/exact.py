"""Python and NumPy reference implementations of parsing, hashing and fitting, used to verify the Spark jobs."""

import hashlib
import json
import math
import re
from collections import Counter
from collections.abc import Sequence
from functools import cache

import numpy as np

from reviewtone.functions.text import ENGLISH_STOP_WORDS
from tests.support import table_rows

INVALID = object()
_STOP_WORDS = frozenset(ENGLISH_STOP_WORDS)


def strict_json(payload: bytes | str | None):
    """Parse ``payload`` as strict JSON, returning ``INVALID`` on failure."""

    def reject(reason: str):
        raise ValueError(reason)

    def require_unique_keys(pairs: list) -> dict:
        return dict(pairs) if len(dict(pairs)) == len(pairs) else reject("repeated key")

    try:
        text = payload.decode() if isinstance(payload, bytes) else payload or ""
        return json.loads(
            text, parse_constant=reject, object_pairs_hook=require_unique_keys
        )
    except ValueError:
        return INVALID


def words_of(text: str) -> list[str]:
    words = re.split(r"[ \t-\r]", text.lower())
    while text and words and not words[-1]:
        words.pop()
    return words


def without_stop_words(words: list[str]) -> list[str]:
    return [word for word in words if word not in _STOP_WORDS]


def extract_terms(text: str) -> list[str]:
    return without_stop_words(words_of(text))


@cache
def murmur3(term: str) -> int:
    def rotate_left(value: int, bits: int) -> int:
        value &= 0xFFFFFFFF
        return (value << bits | value >> (32 - bits)) & 0xFFFFFFFF

    data, state = term.encode(), 42
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51, 15) * 0x1B873593
            & 0xFFFFFFFF
        )
        if len(block) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) & 0xFFFFFFFF
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor & 0xFFFFFFFF
    return state - 2**32 if state >= 2**31 else state


def rating_to_label(rating: float | None) -> int | None:
    return (
        None if rating is None or math.isnan(rating) else (rating >= 3) + (rating > 3)
    )


def assign_split(review_id: int) -> str:
    bucket = int(hashlib.md5(f"42:{review_id}".encode()).hexdigest()[:8], 16) % 100
    return "train" if bucket < 80 else "validation" if bucket < 90 else "test"


def annotate(review: dict) -> dict:
    """Return the review with its ``label`` and ``terms`` added."""
    return review | {
        "label": rating_to_label(review["overall"]),
        "terms": extract_terms(review["review_text"]),
    }


@cache
def documents(data_dir: str) -> list[dict]:
    """Return the reviews with non-null text, annotated, assigned a ``split`` and sorted by id."""
    reviews = sorted(
        table_rows(data_dir, "reviews"), key=lambda review: review["review_id"]
    )
    return [
        annotate(row) | {"split": assign_split(row["review_id"])}
        for row in reviews
        if row["review_text"] is not None
    ]


def examples(data_dir: str, *splits: str) -> list[dict]:
    """Return the labelled documents in the given splits, or in all splits if none is given."""
    return [
        row
        for row in documents(data_dir)
        if row["label"] is not None and (not splits or row["split"] in splits)
    ]


class TermCountMatrix:
    """A sparse matrix of hashed term counts, one row per document."""

    def __init__(self, rows: Sequence[dict], width: int):
        entries = Counter(
            (index, murmur3(term) % width)
            for index, row in enumerate(rows)
            for term in row["terms"]
        )
        self.shape = (len(rows), width)
        self.row, self.bucket = np.array(list(entries), dtype=int).reshape(-1, 2).T
        self.count = np.array(list(entries.values()), dtype=float)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by ``weights`` of shape (classes, buckets), returning margins of shape (documents, classes)."""
        return np.stack(
            [
                np.bincount(self.row, self.count * coef[self.bucket], self.shape[0])
                for coef in weights
            ],
            1,
        )

    def column_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` by bucket, given one value per stored entry."""
        return np.bincount(self.bucket, values, self.shape[1])


class ReferenceRegression:
    """Regularised multinomial logistic regression, solved to convergence by accelerated proximal gradient descent."""

    def __init__(
        self,
        rows: Sequence[dict],
        penalty: float = 1.0,
        l1_share: float = 0.0,
        width: int = 10_000,
    ):
        self.counts = TermCountMatrix(rows, width)
        self.width = width
        self.l1 = penalty * l1_share
        self.l2 = penalty * (1 - l1_share)
        self.truth = np.eye(3)[[row["label"] for row in rows]]
        num_docs = len(rows)
        self.idf = np.log(
            (num_docs + 1) / (self.counts.column_sums(self.counts.count > 0) + 1)
        )
        self.mean = self.counts.column_sums(self.counts.count) / num_docs
        variance = (
            self.counts.column_sums(self.counts.count**2) - num_docs * self.mean**2
        ) / (num_docs - 1)
        self.deviation = np.sqrt(np.maximum(variance, 0)) * (self.idf > 0)
        self.effects, self.intercepts = self._solve()

    def objective(self, weights: np.ndarray, intercepts: np.ndarray) -> float:
        """Return the mean log loss plus the regularisation penalty, for weights on raw counts."""
        true_class_probs = (
            softmax(self.counts.times(weights) + intercepts) * self.truth
        ).sum(axis=1)
        scaled = weights * self.deviation
        return (
            -np.log(true_class_probs).mean()
            + self.l1 * np.abs(scaled).sum()
            + self.l2 / 2 * (scaled**2).sum()
        )

    @property
    def minimum(self) -> float:
        return self.objective(self.effects, self.intercepts)

    def probabilities(self, rows: Sequence[dict]) -> np.ndarray:
        return softmax(
            TermCountMatrix(rows, self.width).times(self.effects) + self.intercepts
        )

    def correct(self, rows: Sequence[dict]) -> int:
        return int(
            (
                self.probabilities(rows).argmax(axis=1)
                == [row["label"] for row in rows]
            ).sum()
        )

    def _unscale(self, params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights = params[:, :-1] / np.where(self.deviation > 0, self.deviation, np.inf)
        return weights, np.where(
            self.truth.any(axis=0), params[:, -1] - weights @ self.mean, -np.inf
        )

    def _gradient(self, params: np.ndarray) -> np.ndarray:
        weights, intercepts = self._unscale(params)
        errors = (
            softmax(self.counts.times(weights) + intercepts) - self.truth
        ).T / len(self.truth)
        raw = np.stack(
            [
                self.counts.column_sums(self.counts.count * error[self.counts.row])
                for error in errors
            ]
        )
        centred = (raw - np.outer(errors.sum(axis=1), self.mean)) / np.where(
            self.deviation > 0, self.deviation, np.inf
        )
        return np.column_stack([centred, errors.sum(axis=1)])

    def _solve(self) -> tuple[np.ndarray, np.ndarray]:
        params = lookahead = np.zeros((3, self.width + 1))
        step_size, momentum_steps = 1.0, 0
        for _ in range(20_000):
            gradient = self._gradient(lookahead)
            candidate = lookahead - step_size * gradient
            magnitudes = np.maximum(
                np.abs(candidate[:, :-1]) - step_size * self.l1, 0
            ) / (1 + step_size * self.l2)
            candidate[:, :-1] = np.sign(candidate[:, :-1]) * magnitudes
            step = candidate - lookahead
            if (
                step_size * ((self._gradient(candidate) - gradient) * step).sum()
                > (step**2).sum()
            ):
                step_size /= 2
                continue
            if np.abs(step).max() < 1e-6 * step_size:
                return self._unscale(candidate)
            momentum_steps = (
                0 if (step * (candidate - params)).sum() < 0 else momentum_steps + 1
            )
            params, lookahead, step_size = (
                candidate,
                candidate
                + momentum_steps / (momentum_steps + 3) * (candidate - params),
                step_size * 1.02,
            )
        raise AssertionError("The exact solver did not converge.")


@cache
def ridge(data_dir: str, *splits: str) -> ReferenceRegression:
    """Fit the reference model with an L2 penalty of 1 on the examples in the given splits."""
    return ReferenceRegression(examples(data_dir, *splits))


def softmax(margins: np.ndarray) -> np.ndarray:
    exp_margins = np.exp(margins - margins.max(axis=1, keepdims=True))
    return exp_margins / exp_margins.sum(axis=1, keepdims=True)
