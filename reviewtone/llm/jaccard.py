"""An exact n-gram Jaccard similarity self-join using a token-group matrix.

1. Convert texts to sets of shingle tokens. Prune sets with too many exclusive tokens to match any other set,
   and deduplicate identical sets.
2. Partition similar sets into groups of bounded size, and store the union of each group's tokens.
3. Build a matrix mapping each token to the groups containing it. A set's rarest tokens give its candidate groups.
4. Use a set's overlap with a candidate group's union as an upper bound on its overlap with each member. Compare
   it with the members only if that bound reaches the threshold.

MinHash values only determine how sets are grouped, so they affect performance but never the result. The index follows
Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search" (2021).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    least,
    min_by,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from reviewtone.frames import create_empty_df
from reviewtone.llm.components import connected_components, compute_spanning_edges
from reviewtone.llm.tables import select_id_and_text
from reviewtone.llm.tasks import (
    build_list_array,
    map_batches,
    map_chunks,
    lengths_to_offsets,
)
from reviewtone.llm.token_groups import (
    Group,
    SimilarityConfig,
    find_similar_pairs,
    build_shingle_sets,
)
from reviewtone.llm.workspace import Workspace, write_persistent_table, workspace

# Target number of tokens per group, including an overhead of MEMBER_TOKENS per member.
GROUP_TOKENS = 65_536
MEMBER_TOKENS = 64
# Odd multipliers, each defining the token permutation for one MinHash value (anchor).
_ANCHOR_ORDERS = np.array(
    [[0x9E3779B97F4A7C15], [0xBF58476D1CE4E5B9], [0x94D049BB133111EB]], np.uint64
).view(np.int64)


class JaccardJoin(NamedTuple):
    """All similar pairs in a corpus, excluding pairs with identical shingle sets.

    ``members`` has ``doc_id``, ``n_shingles`` and ``set_id``, the smallest id with the same non-empty set.
    ``links`` has the set ids ``left_id`` < ``right_id`` and their ``jaccard`` similarity.
    """

    members: DataFrame
    links: DataFrame


def jaccard_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    group_tokens: int = GROUP_TOKENS,
) -> DataFrame:
    """Return ``n_shingles`` and ``component_id`` (the minimum connected id) for each row of ``docs(doc_id, text)``.

    The full text is tokenised on ASCII whitespace, with A-Z lowercased. Sets already known to be connected are
    not compared again, so runtime is linear in the size of a large near-duplicate cluster. The threshold is inclusive.
    Null or blank text has no shingles and forms its own component. Rows sharing an id form one node and are all
    returned. A null id matches nothing and gets a null component. Empty input gives an empty result.
    """
    with workspace(docs.sparkSession, "jaccard") as work:
        signatures = _compute_set_signatures(select_id_and_text(docs), similarity, work)
        sets, anchors = _deduplicate_sets(signatures, work)
        hot_anchors = anchors.filter(col("load") > group_tokens)
        seed_components = connected_components(
            _links_to_leaders(sets, hot_anchors, similarity), work
        )
        groups = _partition_sets(sets, anchors, seed_components, group_tokens, work)

        def emit_spanning_edges(pairs: pa.RecordBatch) -> Iterator[tuple]:
            return (
                compute_spanning_edges(left, right)
                for left, right, _ in _verify_candidate_pairs(pairs, similarity)
            )

        match_edges = map_batches(
            _find_candidate_pairs(groups, similarity, work),
            emit_spanning_edges,
            "left_id bigint, right_id bigint",
        )
        duplicate_edges = signatures.join(sets, "digest").select("doc_id", "set_id")
        components = connected_components(
            seed_components.union(match_edges).union(duplicate_edges), work
        ).toDF("doc_id", "component")
        labelled = signatures.join(components, "doc_id", "left")
        result = labelled.select(
            "doc_id",
            "n_shingles",
            coalesce("component", "doc_id").alias("component_id"),
        )
        return write_persistent_table(result, "jaccard-components")


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    group_tokens: int = GROUP_TOKENS,
) -> JaccardJoin:
    """Return all similar pairs of distinct sets, using the same matching rules as ``jaccard_components``.

    The output is quadratic in the size of a near-duplicate cluster, so prefer components unless pairs are needed.
    """
    with workspace(docs.sparkSession, "jaccard") as work:
        signatures = _compute_set_signatures(select_id_and_text(docs), similarity, work)
        sets, anchors = _deduplicate_sets(signatures, work)
        groups = _partition_sets(
            sets,
            anchors,
            create_empty_df(docs.sparkSession, "node long, component long"),
            group_tokens,
            work,
        )

        def emit_ordered_pairs(pairs: pa.RecordBatch) -> Iterator[tuple]:
            return (
                (np.minimum(a, b), np.maximum(a, b), scores)
                for a, b, scores in _verify_candidate_pairs(pairs, similarity)
            )

        schema = "left_id bigint, right_id bigint, jaccard double"
        similar_pairs = map_batches(
            _find_candidate_pairs(groups, similarity, work), emit_ordered_pairs, schema
        )
        members = signatures.join(
            sets.select("digest", "set_id"), "digest", "left"
        ).select("doc_id", "n_shingles", coalesce("set_id", "doc_id").alias("set_id"))
        distinct_pairs = similar_pairs.filter("left_id < right_id").distinct()
        return JaccardJoin(
            write_persistent_table(members, "jaccard-members"),
            write_persistent_table(distinct_pairs, "jaccard-links"),
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep rows whose ``doc_id`` is null or the smallest in its component, preserving all columns."""
    duplicate_ids = (
        jaccard_components(docs, similarity)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    return rows.join(duplicate_ids.hint("shuffle_hash"), "doc_id", "left_anti").select(
        "row.*"
    )


def _compute_set_signatures(
    docs: DataFrame, similarity: SimilarityConfig, work: Workspace
) -> DataFrame:
    """Compute each row's shingle count, plus ``digest``, ``anchors`` and ``tokens`` unless it provably has no match."""

    def compute_signatures(chunk: pa.RecordBatch) -> list:
        sets = build_shingle_sets(chunk["text"], similarity.width)
        sizes = np.array([len(tokens) for tokens in sets])
        has_id = chunk["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        is_candidate = (
            has_id
            & (sizes > 0)
            & (chunk["own"].fill_null(0).to_numpy() <= similarity.slack(sizes))
        )
        candidate_sets = [
            tokens if keep else None for tokens, keep in zip(sets, is_candidate)
        ]
        digests = [
            None if tokens is None else xxhash.xxh3_128_digest(tokens)
            for tokens in candidate_sets
        ]
        anchors = [
            None if tokens is None else (tokens * _ANCHOR_ORDERS).min(axis=1)
            for tokens in candidate_sets
        ]
        return [chunk["doc_id"], sizes, digests, anchors, candidate_sets]

    # Use a shuffle hash join to avoid sorting the texts or broadcasting a table that grows with the corpus.
    docs_with_counts = docs.join(
        work.table(_count_exclusive_tokens(docs, similarity)).hint("shuffle_hash"),
        "doc_id",
        "left",
    )
    schema = "doc_id bigint, n_shingles bigint, digest binary, anchors array<bigint>, tokens array<bigint>"
    return work.table(map_chunks(docs_with_counts, compute_signatures, schema))


def _count_exclusive_tokens(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return a lower bound on the number of tokens exclusive to each document.

    This bounds the document's overlap with the rest of the corpus. Only the low end of the token hash range is
    shuffled, a fraction about twice the allowed slack. That prunes nearly every unique document, and
    undercounting is safe because the document just proceeds to the group-level filters.
    """
    cutoff = 2**16 * 2 * (101 - similarity.percent) // 100

    def sample_tokens(chunk: pa.RecordBatch) -> list:
        sets = build_shingle_sets(chunk["text"], similarity.width)
        tokens = np.concatenate(sets)
        sample_idx = np.flatnonzero(tokens & 0xFFFF < cutoff)
        return [
            chunk["doc_id"],
            build_list_array(
                np.searchsorted(sample_idx, lengths_to_offsets([len(s) for s in sets])),
                tokens[sample_idx],
            ),
        ]

    doc_tokens = map_chunks(
        docs, sample_tokens, "doc_id bigint, tokens array<bigint>"
    ).withColumn("token", explode("tokens"))
    doc_frequencies = doc_tokens.groupBy("token").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("holders")
    )
    exclusive_counts = (
        doc_frequencies.filter("holders = 1")
        .groupBy("doc_id")
        .agg(count("*").alias("own"))
    )
    # Exclude duplicate ids, since their counts cannot be attributed to a single row.
    return exclusive_counts.join(
        docs.groupBy("doc_id").count().filter("count > 1"), "doc_id", "left_anti"
    )


def _deduplicate_sets(
    signatures: DataFrame, work: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct sets, and one row per set and MinHash anchor with its bucket's ``leader`` and ``load``."""
    signature_aggs = [
        any_value(column).alias(column)
        for column in ("n_shingles", "anchors", "tokens")
    ]
    sets = work.table(
        signatures.dropna(subset="digest")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("set_id"), *signature_aggs)
    )
    set_anchors = sets.selectExpr(
        "set_id", f"n_shingles + {MEMBER_TOKENS} AS cost", "explode(anchors) AS anchor"
    )
    leader = min_by("set_id", xxhash64("set_id", "anchor"))
    buckets = work.table(
        set_anchors.groupBy("anchor").agg(
            leader.alias("leader"), F.sum("cost").alias("load")
        )
    )
    return sets, work.table(set_anchors.join(buckets, "anchor"))


def _links_to_leaders(
    sets: DataFrame, anchors: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each set with its MinHash bucket leaders to find clusters that are too large for one group."""
    leaders = sets.select(
        col("set_id").alias("leader"), col("tokens").alias("leader_tokens")
    )
    leaders_by_set = (
        anchors.filter("set_id != leader")
        .groupBy("set_id")
        .agg(collect_set("leader").alias("leaders"))
    )
    pairs = (
        sets.join(leaders_by_set, "set_id")
        .withColumn("leader", explode("leaders"))
        .join(leaders, "leader")
    )
    overlap = size(array_intersect("tokens", "leader_tokens"))
    total_size = size("tokens") + size("leader_tokens")
    is_similar = (100 + similarity.percent) * overlap.cast(
        "bigint"
    ) >= similarity.percent * total_size.cast("bigint")
    return pairs.filter(is_similar).select("set_id", "leader")


def _partition_sets(
    sets: DataFrame,
    anchors: DataFrame,
    seed_components: DataFrame,
    group_tokens: int,
    work: Workspace,
) -> DataFrame:
    """Partition sets into groups by seed component, falling back to each set's largest MinHash bucket.

    ``label`` is the seed component id, or else the group id. Groups that share a label need not be compared.
    """
    membership = seed_components.selectExpr(
        "explode(array(node, component)) AS set_id", "component AS family"
    ).distinct()
    top_anchor = F.max(struct("load", "anchor"))["anchor"]
    clustered_sets = (
        anchors.groupBy("set_id")
        .agg(top_anchor.alias("anchor"), F.max("cost").alias("cost"))
        .join(membership, "set_id", "left")
        .withColumn("cluster", coalesce("family", "anchor"))
    )
    clustered_sets = work.table(clustered_sets)
    partition_counts = work.table(
        clustered_sets.groupBy("cluster").agg(
            ceil(F.sum("cost") / group_tokens).alias("parts")
        )
    )
    assignments = clustered_sets.join(partition_counts, "cluster").withColumn(
        "part", pmod(xxhash64("set_id"), "parts")
    )
    groups = (
        sets.join(assignments, "set_id")
        .groupBy("cluster", "family", "part")
        .agg(
            F.min("set_id").alias("group_id"),
            collect_list(struct("set_id", "tokens")).alias("members"),
        )
    )
    token_union = sort_array(array_distinct(flatten("members.tokens")))
    return work.table(
        groups.select(
            "group_id",
            coalesce("family", "group_id").alias("label"),
            (col("family").isNull() & (size("members") > 1)).alias("mixed"),
            struct("members", token_union.alias("union")).alias("content"),
        )
    )


def _find_candidate_pairs(
    groups: DataFrame, similarity: SimilarityConfig, work: Workspace
) -> DataFrame:
    """Pair groups that share a probe token and pass the length filter, and pair each ``mixed`` group with itself."""
    probes = work.table(_select_probe_tokens(groups, similarity, work))
    size_bounds = probes.groupBy("token", "label").agg(
        F.min("least").alias("least"), F.max("greatest").alias("greatest")
    )
    size_bounds = work.table(size_bounds)

    def passes_length_filter(left: str, right: str) -> Column:
        return 100 * col(f"{left}.greatest") >= similarity.percent * col(
            f"{right}.least"
        )

    token_matches = size_bounds.alias("a").join(size_bounds.alias("b"), "token")
    candidates = token_matches.filter(
        (col("a.label") < col("b.label"))
        & passes_length_filter("a", "b")
        & passes_length_filter("b", "a")
    )
    groups_by_label = probes.select("label", struct("cost", "group_id")).distinct()
    # Use the smaller group of each pair as the query, since the query is shuffled to the target.
    query, target = (
        selector("one", "other")["group_id"] for selector in (least, greatest)
    )
    pairs = (
        candidates.select(
            col("a.label").alias("one_label"), col("b.label").alias("other_label")
        )
        .distinct()
        .join(groups_by_label.toDF("one_label", "one"), "one_label")
        .join(groups_by_label.toDF("other_label", "other"), "other_label")
        .select(query.alias("query_id"), target.alias("target_id"))
        .union(groups.filter("mixed").select("group_id", "group_id"))
    )
    contents = groups.select("group_id", "content")
    with_query = work.table(pairs).join(contents.toDF("query_id", "query"), "query_id")
    return with_query.join(contents.toDF("target_id", "target"), "target_id").select(
        "query", "target"
    )


def _select_probe_tokens(
    groups: DataFrame, similarity: SimilarityConfig, work: Workspace
) -> DataFrame:
    """Compute token frequencies in the token-group matrix and select each group's probe tokens, rarest first."""
    matrix = groups.select("group_id", "label", explode("content.union").alias("token"))
    spans_labels = F.min("label") < F.max("label")
    token_stats = matrix.groupBy("token").agg(
        count("*").alias("weight"), spans_labels.alias("shared")
    )
    weights = work.table(token_stats.filter("shared").select("token", "weight"))
    tokens_by_frequency = sort_array(collect_list(struct("weight", "token")))["token"]
    shared_tokens = (
        matrix.join(weights, "token")
        .groupBy("group_id")
        .agg(tokens_by_frequency.alias("shared"))
    )

    def select_probes(batch: pa.RecordBatch) -> Iterator[tuple]:
        for group_id, label, content, tokens in zip(*batch.columns):
            group = Group.read(content)
            probes = group.probes(tokens.values.to_numpy(), similarity)
            if num_probes := len(probes[0]):
                yield *(
                    pa.repeat(value, num_probes)
                    for value in (group_id, label, len(group.places))
                ), *probes

    groups_with_tokens = groups.join(shared_tokens, "group_id").select(
        "group_id", "label", "content", "shared"
    )
    schema = "group_id bigint, label bigint, cost bigint, token bigint, least bigint, greatest bigint"
    return map_batches(groups_with_tokens, select_probes, schema)


def _verify_candidate_pairs(
    pairs: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for query, target in zip(pairs["query"], pairs["target"]):
        similar_pairs = find_similar_pairs(
            Group.read(query), Group.read(target), similarity
        )
        if len(similar_pairs[0]):
            yield similar_pairs
