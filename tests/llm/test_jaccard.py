"""Compare the token-group Jaccard join with a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from reviewtone.frames import create_local_df
from reviewtone.llm.components import connected_components
from reviewtone.llm.jaccard import jaccard_components, jaccard_join
from reviewtone.llm.token_groups import SimilarityConfig
from reviewtone.llm.workspace import workspace
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words


def build_corpus() -> list[tuple]:
    """Build near-threshold clusters, a chain of overlapping texts, texts with a shared footer and edge cases."""
    rng, texts = random.Random(5), []
    for cluster in range(14):
        base_words = generate_words(cluster, rng.choice([6, 30, 60, 140]))
        for member in range(60 if cluster == 3 else 9):
            words = list(base_words)
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = f"edit{rng.randrange(4 + member)}"
            texts.append(" ".join(words + generate_words("footer", rng.choice([0, 8]))))
    texts += [
        " ".join(generate_words("chain", 400)[start : start + 100])
        for start in range(0, 200, 7)
    ]
    texts += [" ".join(generate_words("tie", size)) for size in (23, 20, 19)]
    texts += [" ".join(generate_words("long", size)) for size in (70_000, 66_000)]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "A\tb", "a b", "a b b", "É", "é"]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (None, "a b"),
        (-1, "a b b"),
        (-1, "a b b"),
        (-2, "É"),
        (-2, " ".join(generate_words("own", 50))),
    ]


def shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(
    rows: list[tuple], similarity: SimilarityConfig
) -> list[tuple]:
    shingle_sets = [
        (doc_id, shingles(text, similarity.width))
        for doc_id, text in rows
        if doc_id is not None
    ]
    overlaps = (
        (id_a, id_b, len(a & b), len(a) + len(b))
        for (id_a, a), (id_b, b) in combinations(shingle_sets, 2)
    )
    return [
        (a, b, n / (total - n))
        for a, b, n, total in overlaps
        if n and 100 * n >= similarity.percent * (total - n)
    ]


def reference_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    for src, dst, *_ in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


@pytest.mark.parametrize(
    ("similarity", "group_tokens"),
    [(SimilarityConfig(4, 85), 600), (SimilarityConfig(2, 55), 65_536)],
)
def test_components_match_brute_force(spark, similarity, group_tokens):
    rows = build_corpus()
    labels = reference_components(
        (doc_id for doc_id, _ in rows), brute_force_similar_pairs(rows, similarity)
    )
    expected = Counter(
        (doc_id, len(shingles(text, similarity.width)), labels[doc_id])
        for doc_id, text in rows
    )
    actual = jaccard_components(
        documents(spark, rows), similarity, group_tokens
    ).collect()
    assert Counter(map(tuple, actual)) == expected


def test_join_returns_all_similar_pairs_of_distinct_sets(spark):
    rows = [
        (doc_id, text)
        for doc_id, text in build_corpus()
        if doc_id is not None and doc_id >= 0
    ]
    pairs = brute_force_similar_pairs(rows, SimilarityConfig())
    set_ids = reference_components(dict(rows), [pair for pair in pairs if pair[2] == 1])
    actual = jaccard_join(documents(spark, rows), group_tokens=1500)
    assert {row.doc_id: row.set_id for row in actual.members.collect()} == set_ids
    assert sorted(actual.links.collect()) == [
        (a, b, score) for a, b, score in pairs if (set_ids[a], set_ids[b]) == (a, b)
    ]


def test_components_are_merged_across_tasks(spark):
    nodes = random.Random(6).sample(range(-20, 100), 40)
    edges = [
        *zip(nodes[:15], nodes[1:16]),
        *((nodes[20], dst) for dst in nodes[21:]),
        (nodes[17], nodes[17]),
    ]
    random.Random(7).shuffle(edges)
    with workspace(spark, "test") as ws:
        actual = dict(
            connected_components(
                create_local_df(spark, [*edges, (1, None)], "a long, b long"), ws, 8
            ).collect()
        )
    assert actual == {
        node: root
        for node, root in reference_components(nodes, edges).items()
        if node != root
    }


def test_empty_input_returns_no_rows_and_zero_threshold_raises(spark):
    assert jaccard_components(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="percentage"):
        SimilarityConfig(percent=0)
