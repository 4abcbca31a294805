"""Ball tree for branch-and-bound maximum inner product search (MIPS) over one shard of integer vectors.

The inner product of a query with any point in a ball is at most ``dot(query, centre) + radius * norm(query)``
(Ram and Gray, "Maximum Inner-Product Search using Tree Data-structures", 2012).
"""

import io
from typing import NamedTuple

import numpy as np

LEAF_ROWS = 256
INT64_MAX = np.iinfo(np.int64).max
# Bounds are computed in floating point, so pad them by a tolerance well above the rounding error.
_ROUNDING_TOLERANCE = 1e-9


class TopKBuffer:
    """Running top ``k`` (score, id) pairs for each query, with ties broken by smallest id.

    Every slot is initialized to the query's floor, its kth best pair already known, so only better pairs are accepted.
    """

    def __init__(self, floor_scores: np.ndarray, floor_ids: np.ndarray, k: int):
        self._floor = floor_scores[:, None], floor_ids[:, None]
        self.scores, self.ids = (np.repeat(column, k, axis=1) for column in self._floor)

    def offer(
        self,
        query_indices: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
        mask: np.ndarray,
    ) -> None:
        """Merge the ``scores`` selected by ``mask`` into the top k. Rows map to ``query_indices``, columns to ``ids``."""
        rows, columns = np.nonzero(
            mask
            & _ranks_higher(
                scores,
                ids,
                self.scores[query_indices, -1:],
                self.ids[query_indices, -1:],
            )
        )
        updated_queries = np.unique(query_indices[rows])
        k = self.scores.shape[1]
        all_query_indices = np.concatenate(
            (np.repeat(updated_queries, k), query_indices[rows])
        )
        all_scores = np.concatenate(
            (self.scores[updated_queries].ravel(), scores[rows, columns])
        )
        all_ids = np.concatenate((self.ids[updated_queries].ravel(), ids[columns]))
        order = np.lexsort((all_ids, ~all_scores, all_query_indices))
        top_k = order[
            np.searchsorted(all_query_indices[order], updated_queries)[:, None]
            + np.arange(k)
        ]
        self.scores[updated_queries], self.ids[updated_queries] = (
            all_scores[top_k],
            all_ids[top_k],
        )

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, ids and scores of the pairs that rank above the floor."""
        above_floor = _ranks_higher(self.scores, self.ids, *self._floor)
        return (
            np.nonzero(above_floor)[0],
            self.ids[above_floor],
            self.scores[above_floor],
        )


class BallTree(NamedTuple):
    """Array-backed balanced tree. Node ``n`` covers the rows in ``spans[n]`` and has children ``2n + 1``, ``2n + 2``."""

    ids: np.ndarray
    points: np.ndarray
    spans: np.ndarray
    centres: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, points: np.ndarray, leaf_rows: int = LEAF_ROWS
    ) -> "BallTree":
        """Build the tree by splitting each node at the median along the axis between two distant points."""
        num_leaves = 1 << ((len(ids) - 1) // leaf_rows).bit_length()
        order = np.arange(len(ids))
        spans = [(0, len(ids))]
        centres = []
        radii = []
        for node in range(2 * num_leaves - 1):
            start, stop = spans[node]
            node_points = points[order[start:stop]].astype(float)
            centres.append(node_points.mean(axis=0))
            distances = np.linalg.norm(node_points - centres[-1], axis=1)
            radii.append(
                distances.max() * (1 + _ROUNDING_TOLERANCE)
                + np.linalg.norm(centres[-1]) * _ROUNDING_TOLERANCE
            )
            if node < num_leaves - 1:
                pivot = node_points[distances.argmax()]
                axis = (
                    node_points[np.linalg.norm(node_points - pivot, axis=1).argmax()]
                    - pivot
                )
                order[start:stop] = order[start:stop][
                    np.argsort(node_points @ axis, kind="stable")
                ]
                spans += [(start, (start + stop) // 2), ((start + stop) // 2, stop)]
        min_dtype = np.min_scalar_type(-min(_max_abs(points), INT64_MAX) - 1)
        return cls(
            ids[order],
            points[order].astype(min_dtype),
            np.array(spans),
            np.array(centres),
            np.array(radii),
        )

    def search(
        self,
        queries: np.ndarray,
        top_k: TopKBuffer,
        query_ids: np.ndarray | None = None,
    ) -> int:
        """Update ``top_k`` with this tree's points and return the number of pairs scored.

        Each query visits the child with the higher upper bound first and prunes nodes whose bound is below its
        current kth score. Queries on the same path are scored as a batch. Pass ``query_ids`` to exclude self-matches.
        """
        num_dims = min(queries.shape[1], self.points.shape[1])
        queries, points, centres = (
            queries[:, :num_dims],
            self.points[:, :num_dims],
            self.centres[:, :num_dims],
        )
        float_queries = queries.astype(float)
        query_norms = np.linalg.norm(float_queries, axis=1)
        is_exact_in_float64 = _max_abs(queries) * _max_abs(points) * num_dims < 2**53

        def visit(node: int, active: np.ndarray, bounds: np.ndarray) -> int:
            active = active[bounds >= top_k.scores[active, -1]]
            if not len(active):
                return 0
            left, right = 2 * node + 1, 2 * node + 2
            if left < len(self.spans):
                children = [left, right]
                left_bounds, right_bounds = (
                    centres[children] @ float_queries[active].T
                    + self.radii[children, None] * query_norms[active]
                )
                left_first = left_bounds >= right_bounds
                num_scored = visit(
                    left, active[left_first], left_bounds[left_first]
                ) + visit(right, active, right_bounds)
                return num_scored + visit(
                    left, active[~left_first], left_bounds[~left_first]
                )
            rows = slice(*self.spans[node])
            if is_exact_in_float64:
                scores = float_queries[active] @ points[rows].T
            else:
                scores = np.clip(
                    queries[active].astype(object) @ points[rows].T.astype(object),
                    -INT64_MAX,
                    INT64_MAX,
                )
            mask = (
                np.True_
                if query_ids is None
                else query_ids[active, None] != self.ids[rows]
            )
            top_k.offer(active, scores.astype(np.int64), self.ids[rows], mask)
            return scores.size

        return visit(0, np.arange(len(queries)), np.full(len(queries), np.inf))

    def to_bytes(self) -> bytes:
        """Serialize the tree for storage in a binary column."""
        buffer = io.BytesIO()
        np.savez(buffer, **self._asdict())
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> "BallTree":
        """Deserialize a tree written by ``to_bytes``."""
        return cls(**np.load(io.BytesIO(content)))


def _ranks_higher(
    scores: np.ndarray, ids: np.ndarray, other_scores: np.ndarray, other_ids: np.ndarray
) -> np.ndarray:
    return (scores > other_scores) | ((scores == other_scores) & (ids < other_ids))


def _max_abs(values: np.ndarray) -> int:
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))
