"""Validate the corpus queries on the sample tables against reference SQL or held-out labels."""

import html
import re

import duckdb
import pytest

from reviewtone.llm import queries, queries_sql
from reviewtone.llm.__main__ import JOBS, main
from tests.support import assert_same_rows, rows, table_rows


@pytest.mark.parametrize(
    "name", ["exact_copies", "nearest_embeddings", "near_copy_components"]
)
def test_query_matches_reference_sql(spark, sample, name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{sample}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    result = getattr(queries, name)(spark, sample)
    assert result.columns == expected.column_names
    assert_same_rows(rows(result), expected.to_pylist())


def test_language_accuracy_on_held_out_documents(spark, sample):
    labels = {row["doc_id"]: row["lang"] for row in table_rows(sample, "documents")}
    predictions = queries.document_languages(spark, sample).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == len(labels)
        and sum(is_correct) >= 0.97 * len(is_correct) > 100
    )


def test_toxicity_precision_and_recall_on_held_out_documents(spark, data_root):
    # The smaller samples have as few as two labelled toxic texts in a language, too few to learn its vocabulary.
    data_dir = str(data_root / "sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in table_rows(data_dir, "labels")}
    predictions = [
        row
        for row in queries.document_toxicity(spark, data_dir)
        .filter("held_out")
        .collect()
        if row[0] in labels
    ]
    toxic_ids = {row.doc_id for row in predictions if labels[row.doc_id]}
    flagged_ids = {row.doc_id for row in predictions if row.predicted}
    assert (
        len(toxic_ids & flagged_ids) >= 0.85 * max(len(toxic_ids), len(flagged_ids)) > 0
    )


def test_extracts_full_article_text(spark, sample):
    def extract_article(page: str) -> str:
        parts = re.split(
            "<p>|</p>|</h1>", page[page.index("<article>") : page.index("</article>")]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<[^>]*>", "", p)).split())
                    for p in parts
                ),
            )
        )

    actual = {
        row.page_id: row.text for row in queries.page_articles(spark, sample).collect()
    }
    assert actual == {
        row["page_id"]: extract_article(row["html"])
        for row in table_rows(sample, "pages")
    }


def test_job_runs_from_command_line(spark, sample, tmp_path):
    main(["formatted_chats", sample, f"{tmp_path}/chats"])
    chats = spark.read.parquet(f"{tmp_path}/chats").collect()
    assert (
        len(JOBS) == 10
        and chats
        and all(chat.text.startswith("<|im_start|>") for chat in chats)
    )
