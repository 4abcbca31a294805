"""Test that line and passage deduplication keeps first occurrences and reports the offsets of removed spans."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from reviewtone.llm import repeats
from reviewtone.llm.repeats import (
    SpanDedupConfig,
    remove_duplicate_spans,
    deduplicate_passages,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words, table
from tests.support import shuffle_volume


def line(seed, n_words: int) -> str:
    return " ".join(generate_words(seed, n_words))


def test_line_deduplication_matches_brute_force(spark):
    rng = random.Random(8)
    line_pool = [line(seed, 1 + seed % 5) for seed in range(120)]
    transforms = (str, str.upper, lambda text: text.replace(" ", " \t"))
    texts = [
        "\n".join(
            rng.choice(transforms)(rng.choice(line_pool))
            for _ in range(rng.randint(1, 6))
        )
        for _ in range(80)
    ]
    seen, expected = set(), []
    for text in texts:
        unique_lines = []
        for text_line in text.split("\n"):
            unique_lines += (
                [] if tuple(text_line.lower().split()) in seen else [text_line]
            )
            seen.add(tuple(text_line.lower().split()))
        expected.append("\n".join(unique_lines))
    config = SpanDedupConfig(min_words=1, passage_stride=None)
    assert [
        row.text
        for row in sorted(
            remove_duplicate_spans(documents(spark, enumerate(texts)), config).collect()
        )
    ] == expected


def test_removes_duplicate_lines_of_any_length_and_preserves_other_text(spark):
    footer = line("footer", 9)
    bodies = [line(f"body {n}", 80) for n in range(25)]
    cases = [
        (f"{body}\n{footer}", body if n else f"{body}\n{footer}")
        for n, body in enumerate(bodies)
    ]
    cases += [("Hi\nnew\nhi\nnewer", "Hi\nnew\nnewer"), (f"HI\n{footer}", "")]
    cases += [
        (text, text) for text in (f" Hi there\n\n{footer} too \n", *EDGE_CASE_TEXTS)
    ]
    cases += [(text, "" if text and text.strip() else text) for text in EDGE_CASE_TEXTS]
    texts, expected = zip(*cases)
    assert (
        tuple(
            row.text
            for row in sorted(
                remove_duplicate_spans(documents(spark, enumerate(texts))).collect()
            )
        )
        == expected
    )


def test_removes_duplicate_passages_at_any_offset_and_preserves_clean_texts(spark):
    passage = [f"pasted{i}" for i in range(51)]
    footer = line("footer", 9)
    with_passage = [
        f"👍 {line(n, n)} {' '.join(passage)} {line(f'after {n}', n % 7)}\n{footer}"
        for n in range(40)
    ]
    clean = [
        f"{line(f'clean {n}', 80)} {footer}\n{line(f'own {n}', 9)}" for n in range(10)
    ] + EDGE_CASE_TEXTS
    multiline = [
        f"{line(f'top {n}', 9)}\n{line('a', 30)}\nOk.\n{line('b', 30)}\n{line(f'end {n}', 9)}"
        for n in (0, 1)
    ]
    texts = [
        *with_passage,
        *clean,
        *multiline,
        " ".join(generate_words("long", 150_000) * 2),
    ]
    actual = sorted(
        remove_duplicate_spans(documents(spark, enumerate(texts))).collect()
    )

    for row, text in zip(actual, texts, strict=True):
        boundaries = [0, *(offset for span in row.removed for offset in span), None]
        assert row.text == (
            text
            and "".join(text[a:b] for a, b in zip(boundaries[::2], boundaries[1::2]))
        )
        assert row.removed_chars == len(text or "") - len(row.text or "")
    assert [row.text for row in (actual[0], *actual[40:-2])] == [
        with_passage[0],
        *clean,
        multiline[0],
    ]
    for row, text in zip(actual[1:40], with_passage[1:]):
        removed_words = set(text.split()) - set(row.text.split())
        assert removed_words == set(passage) | set(footer.split())
    assert actual[-2].text == f"{line('top 1', 9)}\n{line('end 1', 9)}"
    assert actual[-1].text.split() == generate_words("long", 150_000)


def test_fully_removes_duplicate_passages_at_or_above_min_length(spark):
    passages = {size: line(f"passage {size}", size) for size in range(28, 48)}
    originals = [f"a{size} {passage} b{size}" for size, passage in passages.items()]
    duplicates = [f"c{size} {passage} d{size}" for size, passage in passages.items()]
    expected = originals + [
        text if size < 32 else f"c{size} d{size}"
        for size, text in zip(passages, duplicates)
    ]
    actual = remove_duplicate_spans(documents(spark, enumerate(originals + duplicates)))
    assert [row.text for row in sorted(actual.collect())] == expected


@pytest.mark.parametrize("stride", [1, 5, 8, 30, 40])
def test_passage_deduplication_matches_brute_force_for_any_stride(spark, stride):
    rng = random.Random(5)
    sources = [generate_words("source", 600), ["la"] * 90, ["é", "👍", "so"] * 30]
    texts = [[f"own{i}"] for i in range(60)]
    for words in texts:
        for source in rng.choices(sources, [8, 1, 1], k=3):
            words += source[rng.randrange(len(source)) :][: rng.randint(20, 60)]
    seen, expected = set(), []
    for words in texts:
        removed_indices = set()
        for start in range(len(words) - 31):
            ngram = tuple(words[start : start + 32])
            removed_indices.update(range(start, start + 32) if ngram in seen else ())
            seen.add(ngram)
        expected.append(
            " ".join(word for i, word in enumerate(words) if i not in removed_indices)
        )
    actual = remove_duplicate_spans(
        documents(spark, enumerate(map(" ".join, texts))),
        SpanDedupConfig(passage_stride=stride),
    )
    assert [row.text for row in sorted(actual.collect())] == expected


def test_paragraph_deduplication_handles_ranks_null_ids_and_duplicate_rows(spark):
    paragraph = "one two\nthree"
    rows = [
        (1, f"{paragraph}\n\nfirst", None),
        (2, f"{paragraph}\n\nsecond", 5),
        (2, f"{paragraph}\n\nsecond", 5),
        (3, paragraph, 5),
        (3, "one two\nother", 5),
        (None, paragraph, 0),
        (4, "", 0),
    ]
    docs = table(spark, rows, "doc_id bigint, text string, crawled int")
    deduplicated_df = deduplicate_passages(
        docs, SpanDedupConfig("paragraph", 2, None), rank="crawled"
    )
    assert deduplicated_df.columns == docs.columns
    expected = [(1, "first", None), *rows[1:3], *rows[4:]]
    assert sorted((row[:3] for row in deduplicated_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


@pytest.mark.parametrize("partitions", [1, 12])
@pytest.mark.parametrize("rank", [None, "crawled"])
def test_edge_case_rows_keep_first_occurrence_regardless_of_partitioning(
    spark, rank, partitions
):
    rng, sources, rows = (
        random.Random(3),
        [generate_words("source", 400), ["la"] * 90],
        [],
    )
    for i in range(60):
        parts = (
            source[rng.randrange(0, len(source), 20) :][:45]
            for source in rng.choices(sources, [9, 1], k=3)
        )
        text = " ".join([f"own{i}", *(word for part in parts for word in part)])
        rows.append(
            (rng.choice([None, *range(-5, 15)]), text, rng.choice([None, 1, 2]))
        )
    rows += [*rows[:10], (-5, None, 1), (-5, "", 1), (None, None, None)]

    def sort_key(row: tuple) -> tuple:
        return (row[2] or 3) if rank else 0, row[0]

    def ngrams(text: str | None) -> list[tuple]:
        words = (text or "").split()
        return [tuple(words[start : start + 32]) for start in range(len(words) - 31)]

    def get_expected_text(row: tuple) -> str | None:
        if row[0] is None or not row[1]:
            return row[1]
        seen = {
            ngram
            for other in rows
            if other[0] is not None and sort_key(other) < sort_key(row)
            for ngram in ngrams(other[1])
        }
        removed_indices = set()
        for start, ngram in enumerate(ngrams(row[1])):
            removed_indices.update(range(start, start + 32) if ngram in seen else ())
            seen.add(ngram)
        return " ".join(
            word for i, word in enumerate(row[1].split()) if i not in removed_indices
        )

    docs = table(spark, rows, "doc_id bigint, text string, crawled int").repartition(
        partitions
    )
    actual = remove_duplicate_spans(docs, rank=rank).collect()
    assert Counter(row[:2] for row in actual) == Counter(
        (row[0], get_expected_text(row)) for row in rows
    )


def test_each_line_is_shuffled_once(spark):
    texts = [
        "\n".join(f"line {i} of {doc_id}" for i in range(500)) + "\nfooter"
        for doc_id in range(20)
    ]
    with shuffle_volume(spark) as volume:
        actual = remove_duplicate_spans(
            documents(spark, enumerate(texts)), SpanDedupConfig(passage_stride=None)
        ).collect()
    assert sum(row.removed_chars for row in actual) == 19 * len("\nfooter")
    assert volume["records"] < 1.1 * 20 * 500


def test_shuffles_about_one_record_per_six_ngrams(spark):
    docs = documents(spark, ((doc_id, line(doc_id, 3000)) for doc_id in range(20)))
    with shuffle_volume(spark) as volume:
        assert not any(row.removed for row in remove_duplicate_spans(docs).collect())
    assert volume["records"] < 20 * 3000 / 5.8


def test_frequent_passage_leaves_at_most_two_unresolved_units_per_digest_in_batch():
    texts = [f"before{i} {line('hot', 60)} after{i}\nfooter" for i in range(200)]
    batch = pa.record_batch(
        {"doc_id": range(200), "version": [0] * 200, "rank": [0.0] * 200, "text": texts}
    )
    *_, digests, _, _, _, statuses = repeats._build_unit_columns(
        batch, *repeats._units(batch["text"], SpanDedupConfig())
    )
    assert max(Counter(digests).values()) == 200
    assert max(Counter(digests[statuses == repeats._OPEN]).values()) == 2


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(documents(spark, [])).isEmpty()
