"""Compare extendible-hash deduplication with a plain Python grouping."""

import hashlib
from collections import Counter

import pytest

from reviewtone.llm.exact_dedup import (
    build_index,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from tests.support import get_physical_plan

LONG_TEXT = "long " * 400_000
ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, "x ", "X", LONG_TEXT, LONG_TEXT + "!", LONG_TEXT]),
    *((100 + i, f"text {i % 70}") for i in range(200)),
    *((1000 + i, "a hot copy") for i in range(150)),
    (None, "x"),
    (None, "only without an id"),
    (-5, "twice"),
    (-5, "twice"),
    (-5, "same id, other text"),
]


def brute_force(rows) -> list[tuple]:
    def build_expected_row(doc_id, text):
        group_ids = [
            other_id for other_id, other_text in rows if (other_text or "") == text
        ]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        return (
            doc_id,
            keep_id,
            len(group_ids),
            doc_id == keep_id,
            hashlib.sha256(text.encode()).hexdigest(),
        )

    return [build_expected_row(doc_id, text or "") for doc_id, text in rows]


@pytest.mark.parametrize(("page_bytes", "key_bits"), [(None, 64), (1_000_000, 2)])
def test_duplicate_groups_are_exact_despite_hash_collisions(
    spark, page_bytes, key_bits
):
    actual = find_exact_duplicates(
        documents(spark, ROWS), page_bytes, key_bits
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(brute_force(ROWS))


def test_overfull_buckets_split_and_hot_key_uses_overflow_pages(spark, tmp_path):
    rows = [row for row in ROWS if len(row[1] or "") < 100]
    index = build_index(documents(spark, rows), str(tmp_path), page_bytes=12_000)
    buckets = index.buckets.collect()
    assert len({bucket.depth for bucket in buckets}) > 1
    assert [bucket.depth for bucket in buckets if bucket.pages > 1] == [
        max(bucket.depth for bucket in buckets)
    ]
    hot_key_entries = index.entries.filter("text = 'a hot copy'").collect()
    assert (
        len(hot_key_entries) > 2
        and max(entry.group_size for entry in hot_key_entries) < 75
    )
    assert Counter(map(tuple, index.copies().collect())) == Counter(brute_force(rows))
    assert not any(
        operator in get_physical_plan(index.copies())
        for operator in ("Python", "Arrow", "Cartesian")
    )


def test_repeated_and_null_ids_are_counted_instead_of_collected(spark, tmp_path):
    skewed_df = spark.range(250_000, numPartitions=4).selectExpr(
        "IF(id % 5 = 0, 7, NULL) AS doc_id", "'flood' AS text"
    )
    index = build_index(skewed_df, str(tmp_path), page_bytes=1_000_000)
    members = [
        tuple(member) for entry in index.entries.collect() for member in entry.members
    ]
    assert Counter(members) == {(7, 50_000): 1, (None, 200_000): 1}
    actual = (
        index.copies()
        .groupBy("doc_id", "keep_id", "group_size", "kept")
        .count()
        .collect()
    )
    assert set(map(tuple, actual)) == {
        (7, 7, 250_000, True, 50_000),
        (None, 7, 250_000, False, 200_000),
    }


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    docs = documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = {
        (row[0], row[1] or "")
        for row, result in zip(ROWS, brute_force(ROWS))
        if result[3]
    }
    assert Counter(
        (row.doc_id, row.text or "") for row in deduplicated_df.collect()
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
