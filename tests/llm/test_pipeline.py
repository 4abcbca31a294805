"""Test every pipeline stage on a corpus with injected test cases. The toxic texts are synthetic."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import generate_words, table, tokenizer_file

STORY = " ".join(generate_words("story", 60))
LONG = " ".join(generate_words("long", 30_000))
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, STORY),
    (3, STORY),
    (4, STORY),
    (None, STORY),
    (5, LONG),
]


def write_corpus(data_dir, rows: list[tuple], toxic_ids: range) -> str:
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    nulls = pa.nulls(len(rows), pa.string())
    null_columns = dict.fromkeys(
        ("lang", "source", "row", "identity", "cut", "score"), nulls
    )
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts, "n_chars": ids, **null_columns}),
        data_dir / "documents.parquet",
    )
    labels = pa.array([int(row[0] in toxic_ids) for row in rows], pa.int32())
    pq.write_table(
        pa.table({"doc_id": ids, "toxic": labels}), data_dir / "labels.parquet"
    )
    return str(data_dir)


def edge_case_documents(spark):
    """Return ``EDGE_CASE_ROWS`` with null metadata and unhashable extra columns whose names collide or need quoting."""
    rows = [(*row, None, None, None) for row in EDGE_CASE_ROWS]
    docs = table(
        spark,
        rows,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )
    return docs.withColumns(
        dict.fromkeys(("identity", "label", "cut.text"), create_map(lit("a"), lit(1)))
    )


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("toxicity", []),
        ("exact_dedup", [(1, None), (3, STORY), (3, STORY), (None, STORY)]),
        ("jaccard_dedup", [(4, STORY)]),
        ("substring_dedup", [(4, STORY)]),
    ],
)
def test_each_cleaning_stage_handles_edge_cases_in_isolation(
    spark, tmp_path, name, dropped
):
    docs = edge_case_documents(spark)
    cleaned_df = dict(corpus_pipeline.STAGES)[name](
        spark, docs, write_corpus(tmp_path, EDGE_CASE_ROWS, range(0))
    )
    actual = cleaned_df.collect()
    assert cleaned_df.dtypes == docs.dtypes and all(
        row["cut.text"] == {"a": 1} and row.row == "clash" for row in actual
    )
    assert Counter(row[:2] for row in actual) == Counter(EDGE_CASE_ROWS) - Counter(
        dropped
    )


def test_packing_stage_handles_edge_cases_in_isolation(spark, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    expected = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        expected[doc_id] += (
            len(tokenizer.encode(text or "", add_special_tokens=False)) + 1
        )
    packed_df = corpus_pipeline.pack(spark, edge_case_documents(spark), str(tmp_path))
    assert dict(packed_df.groupBy("doc_id").sum("length").collect()) == expected


def test_removes_toxic_and_duplicate_text_and_packs_all_remaining_tokens(
    spark, tmp_path
):
    clean = {doc_id: " ".join(generate_words(doc_id, 120)) for doc_id in range(30)} | {
        30: " ".join(generate_words("long", 30_000))
    }
    passage = " ".join(generate_words("passage", 60))
    toxic = {
        40 + n: " ".join([*generate_words(f"toxic {n}", 40), "idiot", "moron"])
        for n in range(6)
    }
    duplicates = {
        50: clean[0],
        51: f"{clean[1]} more",
        52: f"first\n{passage}\n{clean.pop(2)}",
        53: f"second\n{passage}",
    }
    rows = [
        *clean.items(),
        *toxic.items(),
        *duplicates.items(),
        (60, ""),
        (61, None),
        (3, clean[3]),
        (None, "no id"),
    ]

    actual = defaultdict(list)
    for piece in (
        corpus_pipeline.run(spark, write_corpus(tmp_path, rows, range(40, 46)))
        .orderBy("start")
        .collect()
    ):
        actual[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    expected_texts = {
        50: clean.pop(0),
        **clean,
        52: duplicates[52],
        53: "second",
        61: "",
        None: "no id",
    }
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    assert actual == {
        n: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for n, text in expected_texts.items()
    }


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], range(0))).isEmpty()
