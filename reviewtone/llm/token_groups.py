"""Task-level steps of the Jaccard similarity join: shingling, prefix filtering and verifying pairs of groups."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reviewtone.llm.tasks import distinct, lengths_to_offsets
from reviewtone.llm.words import hash_ngrams, hash_strings, split_words

_CHUNK_TOKENS = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their ``width``-word shingle sets is at least ``percent`` %."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the threshold is a percentage from 1 to 100."
            )

    def slack(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum number of each set's tokens that can be missing from a matching set."""
        return sizes * (100 - self.percent) // 100


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit tokens. Fewer than ``width`` words form one shingle."""
    words = split_words(pc.ascii_lower(texts))
    # Zero padding stops shingles from spanning texts and completes the single shingle of a short text.
    padded_hashes = np.zeros(len(words.index) + width * len(texts), np.uint64)
    padded_hashes[np.arange(len(words.index)) + width * words.owner] = hash_strings(
        words.vocabulary
    )[words.index]
    tokens = hash_ngrams(padded_hashes, width).view(np.int64)
    starts = words.first[:-1] + width * np.arange(len(texts))
    stops = starts + np.maximum(words.counts - width + 1, words.counts > 0)
    return [
        distinct(tokens[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]


class Group(NamedTuple):
    """A group of token sets in sparse form: member ``owners[i]`` contains the token ``union[places[i]]``."""

    ids: np.ndarray
    sizes: np.ndarray
    union: np.ndarray
    owners: np.ndarray
    places: np.ndarray

    @classmethod
    def read(cls, row: pa.StructScalar) -> "Group":
        """Build a group from a struct of ``members(set_id, tokens)`` and their sorted ``union``."""
        members = row["members"].values
        union = row["union"].values.to_numpy()
        sizes = (
            pc.list_value_length(members.field("tokens")).to_numpy().astype(np.int64)
        )
        indices = np.searchsorted(union, members.field("tokens").flatten().to_numpy())
        return cls(
            members.field("set_id").to_numpy(),
            sizes,
            union,
            np.repeat(np.arange(len(sizes)), sizes),
            indices,
        )

    def probes(
        self, shared: np.ndarray, config: SimilarityConfig
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the prefix-filter tokens used as join keys, with the minimum and maximum set size that probes each.

        ``shared`` lists the union's tokens that also occur outside the group, rarest first; all others rank before
        them. Under any global token order, the first common token of two matching sets falls within the slack of
        both, so frequent tokens are rarely probed.
        """
        rank_lookup = np.full(len(self.union), -1)
        rank_lookup[np.searchsorted(self.union, shared)] = np.arange(len(shared))
        ranks = rank_lookup[self.places]
        ranks = ranks[np.lexsort((ranks, self.owners))]
        positions = np.arange(len(ranks)) - lengths_to_offsets(self.sizes)[self.owners]
        is_probe = (positions <= config.slack(self.sizes)[self.owners]) & (ranks >= 0)
        min_sizes = np.full(len(shared), self.sizes.max())
        max_sizes = np.zeros(len(shared), np.int64)
        np.minimum.at(min_sizes, ranks[is_probe], self.sizes[self.owners[is_probe]])
        np.maximum.at(max_sizes, ranks[is_probe], self.sizes[self.owners[is_probe]])
        return shared[max_sizes > 0], min_sizes[max_sizes > 0], max_sizes[max_sizes > 0]

    def qualifying(
        self, common_tokens: np.ndarray, config: SimilarityConfig
    ) -> "Group":
        """Filter the group to the ``common_tokens`` of both unions and the members that can still reach the threshold.

        A set's overlap with the other group's union is an upper bound on its overlap with any member of that group.
        """
        column_lookup = np.full(len(self.union), -1)
        column_lookup[np.searchsorted(self.union, common_tokens)] = np.arange(
            len(common_tokens)
        )
        columns = column_lookup[self.places]
        max_overlaps = np.bincount(self.owners[columns >= 0], minlength=len(self.ids))
        is_candidate = 100 * max_overlaps >= config.percent * self.sizes
        entry_mask = (columns >= 0) & is_candidate[self.owners]
        member_rows = (np.cumsum(is_candidate) - 1)[self.owners[entry_mask]]
        return Group(
            self.ids[is_candidate],
            self.sizes[is_candidate],
            common_tokens,
            member_rows,
            columns[entry_mask],
        )

    def incidence(self, start: int) -> np.ndarray:
        """Return the member-by-token incidence matrix for the chunk of the union that begins at ``start``."""
        in_chunk = (self.places >= start) & (self.places < start + _CHUNK_TOKENS)
        matrix = np.zeros(
            (len(self.ids), min(_CHUNK_TOKENS, len(self.union) - start)), np.float32
        )
        matrix[self.owners[in_chunk], self.places[in_chunk] - start] = 1
        return matrix


def find_similar_pairs(
    query: Group, target: Group, config: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query id, target id and Jaccard similarity of every matching pair between two groups."""
    common_tokens = np.intersect1d(query.union, target.union, assume_unique=True)
    query = query.qualifying(common_tokens, config)
    target = target.qualifying(common_tokens, config)
    overlaps = np.zeros((len(query.ids), len(target.ids)), np.int64)
    for start in range(0, len(common_tokens) if overlaps.size else 0, _CHUNK_TOKENS):
        overlaps += (query.incidence(start) @ target.incidence(start).T).astype(
            np.int64
        )
    union_sizes = query.sizes[:, None] + target.sizes - overlaps
    rows, columns = np.nonzero(100 * overlaps >= config.percent * union_sizes)
    return (
        query.ids[rows],
        target.ids[columns],
        overlaps[rows, columns] / union_sizes[rows, columns],
    )
