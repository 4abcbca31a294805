"""A generative label model that converts labelling function (LF) votes into the probability of the latent label.

Given the label, each LF depends on at most one other, so correlated LFs are not double-counted.
Expectation-maximisation estimates the accuracies, fitting a Chow-Liu tree to the strongest correlations at each step.
Only the count of each vote pattern is needed. See Ratner et al., "Data Programming" (2016).
"""

from dataclasses import dataclass

import numpy as np

_NUM_ITERATIONS = 25
# Pseudo-count that shrinks both classes towards an LF's overall rate, so an LF that never fires adds no evidence.
_SMOOTHING = 0.5
_EPSILON = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """Model parameters: the ``prior`` of label 1, each LF's parent, and the rates ``firing[lf, label, parent_vote]``.

    The root of the tree is its own parent. ``accuracies`` holds the probability of label 1 given that an LF fires,
    and ``correlations`` holds the mutual information of each pair of LFs, conditional on the label.
    """

    prior: float
    parents: np.ndarray
    firing: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        initial_probs: np.ndarray,
    ) -> "LabelModel":
        """Fit the model to rows of binary ``votes`` weighted by ``counts``. ``labels`` is NaN for unlabelled rows.

        Unlabelled rows are initialised from ``initial_probs``. Their total weight is capped at that of the labelled
        rows, if any, so that a large corpus cannot make the latent classes drift away from the labels.
        """
        is_labelled = ~np.isnan(labels)
        unlabelled_weight = (
            min(counts[is_labelled].sum() / max(counts[~is_labelled].sum(), 1), 1) or 1
        )
        weights = np.where(is_labelled, counts, unlabelled_weight * counts)
        label_probs = initial_probs
        for _ in range(_NUM_ITERATIONS):
            model = cls._maximise(
                votes, weights, np.where(is_labelled, labels, label_probs)
            )
            label_probs = model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of votes."""
        rates = self.firing[
            np.arange(votes.shape[1]), :, _parent_votes(votes, self.parents)
        ]
        log_likelihood = np.log(np.where(votes[:, :, None], rates, 1 - rates)).sum(
            axis=1
        )
        return sigmoid(
            np.log(self.prior / (1 - self.prior))
            + log_likelihood[:, 1]
            - log_likelihood[:, 0]
        )

    @classmethod
    def _maximise(
        cls, votes: np.ndarray, weights: np.ndarray, label_probs: np.ndarray
    ) -> "LabelModel":
        soft_counts = weights * np.stack((1 - label_probs, label_probs))
        one_hot_votes = np.stack((1 - votes, votes)).astype(float)
        # Axes: label, LF i, LF j, vote of i, vote of j.
        joint = (
            np.einsum(
                "yn,ani,bnj->yijab",
                soft_counts,
                one_hot_votes,
                one_hot_votes,
                optimize=True,
            )
            + _EPSILON
        )
        independent = (
            joint.sum(4, keepdims=True)
            * joint.sum(3, keepdims=True)
            / joint.sum((3, 4), keepdims=True)
        )
        mutual_info = (joint * np.log(joint / independent)).sum((0, 3, 4)) / (
            weights.sum() + _EPSILON
        )
        parents = _maximum_spanning_tree(mutual_info)

        parent_votes = _parent_votes(votes, parents)
        one_hot_parents = np.stack((1 - parent_votes, parent_votes)).astype(float)
        total_counts, fire_counts = (
            np.einsum("yn,bni->iyb", soft_counts, mask)
            for mask in (one_hot_parents, one_hot_parents * votes)
        )
        prior = (soft_counts[1].sum() + _SMOOTHING) / (weights.sum() + 10 * _SMOOTHING)
        overall_rates = (fire_counts.sum(1, keepdims=True) + _EPSILON) / (
            total_counts.sum(1, keepdims=True) + 2 * _EPSILON
        )
        firing_rates = np.clip(
            (fire_counts + _SMOOTHING * overall_rates) / (total_counts + _SMOOTHING),
            _EPSILON,
            1 - _EPSILON,
        )
        accuracies = (soft_counts[1] @ votes + _SMOOTHING * prior) / (
            weights @ votes + _SMOOTHING
        )
        return cls(float(prior), parents, firing_rates, accuracies, mutual_info)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] * (parents != np.arange(len(parents)))


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree, using Prim's algorithm from node 0."""
    parents = np.zeros(len(edge_weights), int)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        parent, child = divmod(
            np.where(np.outer(in_tree, ~in_tree), edge_weights, -np.inf).argmax(),
            len(edge_weights),
        )
        parents[child], in_tree[child] = parent, True
    return parents
