"""Check that splitting, loading, publishing and archiving are lossless and quarantine invalid input."""

import json
import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import least, lit

from reviewtone.frames import create_local_df
from reviewtone.operators.examples import SPLITS, split_dataset
from reviewtone.operators.messages import parse_messages
from reviewtone.plans import datasets, ingest, streams
from reviewtone.plans.ingest_sql import LOAD_REVIEW_FILES
from reviewtone.schemas import REVIEW_COLUMNS, REVIEW_FIELDS, REVIEW_ID
from reviewtone.sources.batches import BatchTable
from reviewtone.sources.json_lines import read_reviews, read_splits, write_splits
from reviewtone.sources.tables import read_table
from reviewtone.sources.topics import FolderTopic
from tests import exact
from tests.support import (
    assert_same_rows,
    rows,
    run_sql,
    table_rows,
    is_within_binomial_tolerance,
    write_tables,
)


def assert_ingested_or_rejected(
    result: list[dict], inputs: list[tuple[int, str | bytes]], status: str
) -> None:
    """Assert that each strict JSON input is ingested as one line with the same value, and all others are rejected."""

    def build_expected_row(source_id: int, value) -> tuple:
        if value is exact.INVALID:
            return "rejected", source_id, None, None, None
        fields = (
            value.get(key) if isinstance(value, dict) else None
            for key in ("reviewerID", "reviewText")
        )
        return (
            status,
            None,
            json.dumps(value),
            *(field if isinstance(field, str) else None for field in fields),
        )

    actual = [tuple(row.values()) for row in result]
    assert not any(set(row[2] or "") & set("\r\n") for row in actual)
    normalized = [
        (*row[:2], row[2] and json.dumps(exact.strict_json(row[2])), *row[3:])
        for row in actual
    ]
    assert Counter(normalized) == Counter(
        build_expected_row(source_id, exact.strict_json(text))
        for source_id, text in inputs
    )


def test_corrupt_message_statuses_match_python_reference(spark):
    def get_expected_status(payload: bytes) -> str:
        value = exact.strict_json(payload)
        if not payload.strip(b" \t\r\n"):
            return "empty"
        if payload.decode(errors="ignore").encode() != payload:
            return "bad_encoding"
        if not isinstance(value, dict):
            return "not_json" if value is exact.INVALID else "not_object"
        return "no_text" if value.get("reviewText") is None else "ok"

    # Fuzz a synthetic message by splicing random JSON fragments into it.
    rng, payloads = random.Random(5), []
    fragments = [bytes([byte]) for byte in b"{}[]:,\"'\\ 0.e\n\x00\xe9"]
    fragments += [
        b"",
        b"NaN",
        b"null",
        b"{}",
        b',"asin":1',
        b',"_error":null',
        b',"x":{"a":1,"a":2}',
    ]
    for _ in range(20_000):
        payload = b'{"asin":"P1","helpful":[1,2],"reviewText":"ok","overall":4}'
        for _ in range(rng.randint(1, 3)):
            start = rng.randint(0, len(payload))
            payload = (
                payload[:start]
                + rng.choice(fragments)
                + payload[start + rng.choice([0, 0, 1, 4, 12]) :]
            )
        payloads.append(payload)
    parsed_df = parse_messages(
        create_local_df(spark, [(payload,) for payload in payloads], "payload binary")
    )
    assert [(row["payload"], row["status"]) for row in rows(parsed_df)] == [
        (raw, get_expected_status(raw)) for raw in payloads
    ]


def test_split_files_contain_each_review_once_and_are_reproducible(
    spark, data_dir, tmp_path
):
    first_run = rows(ingest.split_review_files(spark, data_dir, str(tmp_path)))
    lines = run_sql(data_dir, LOAD_REVIEW_FILES).to_pylist()
    reviews = [
        [line[name] for name in REVIEW_COLUMNS] for line in lines if line["loaded"]
    ]
    assert_same_rows(
        [[row[name] for name in REVIEW_COLUMNS] for row in first_run], reviews
    )
    sizes = Counter(row["split"] for row in first_run)
    assert all(
        is_within_binomial_tolerance(sizes[name], len(first_run), prob)
        for name, prob in zip(SPLITS, (0.8, 0.1, 0.1))
    )
    assert spark.read.json(
        f"{tmp_path}/splits/split=set_aside"
    ).dropna().count() == len(lines) - len(reviews)
    assert_same_rows(
        rows(ingest.split_review_files(spark, data_dir, str(tmp_path))), first_run
    )


def test_line_with_byte_order_mark_is_quarantined_at_any_position(spark, tmp_path):
    lines = [
        {"line_id": line_id, "file_name": "a", "line_text": '\ufeff{"reviewText": "x"}'}
        for line_id in range(40)
    ]
    assert ingest.split_review_files(
        spark, write_tables(tmp_path, review_lines=lines)
    ).isEmpty()


def test_unkeyed_split_assigns_duplicates_independently_regardless_of_partitioning(
    spark,
):
    df = spark.range(6000).select(least("id", lit(3000)).alias("value"))
    single_partition, multi_partition = (
        rows(split_dataset(df.repartition(n), (2, 1, 1))) for n in (1, 7)
    )
    assert_same_rows(single_partition, multi_partition)
    duplicate_counts = Counter(
        row["split"] for row in single_partition if row["value"] == 3000
    )
    assert all(
        is_within_binomial_tolerance(duplicate_counts[name], 3000, prob)
        for name, prob in zip(SPLITS, (0.5, 0.25, 0.25))
    )


@pytest.mark.parametrize("weights", [(0.8, 0.2), (0, 0, 0), (1.1, -0.1, 0)])
def test_split_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        split_dataset(spark.range(1), weights)


def test_duplicate_texts_share_split_and_fold(spark, sample):
    groups = {
        row.review_id: (row.split, row.fold)
        for row in datasets.split_and_fold_by_text(spark, sample).collect()
    }
    texts = {
        review["review_id"]: review["review_text"] for review in exact.documents(sample)
    }
    assert groups.keys() == texts.keys()
    assignments = {(texts[review_id], group) for review_id, group in groups.items()}
    assert len(assignments) == len(set(texts.values()))
    probs = {("validation", None): 0.1, ("test", None): 0.1} | {
        ("train", fold): 0.8 / 3 for fold in range(3)
    }
    sizes = Counter(group for _, group in assignments)
    assert sizes.keys() == probs.keys()
    assert all(
        is_within_binomial_tolerance(sizes[group], len(assignments), prob)
        for group, prob in probs.items()
    )


def test_split_files_round_trip(spark, awkward, tmp_path):
    reviews_df = split_dataset(
        read_table(spark, awkward, "reviews"), key="review_id"
    ).drop("split_bucket")
    write_splits(reviews_df, str(tmp_path))
    assert_same_rows(
        rows(read_splits(spark, str(tmp_path), [REVIEW_ID])), rows(reviews_df)
    )


def test_write_splits_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_splits(split_dataset(spark.range(3), key="id"), str(target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_schema_inference_includes_unknown_fields(spark, tmp_path):
    (tmp_path / "export.json").write_text(
        '{"reviewText": "fine", "overall": 4, "verified": true}\n'
    )
    inferred_df = read_reviews(spark, str(tmp_path), schema=None)
    assert rows(inferred_df) == [
        {"overall": 4, "review_text": "fine", "verified": True}
    ]
    assert read_reviews(spark, str(tmp_path)).columns == list(REVIEW_COLUMNS)


def test_loading_quarantines_corrupt_lines_with_their_source(spark, awkward, tmp_path):
    ingest.load_review_files(spark, awkward, str(tmp_path))
    lines = table_rows(awkward, "review_lines")
    corrupt = [
        line
        for line in lines
        if not isinstance(exact.strict_json(line["line_text"]), dict)
    ]
    assert_same_rows(
        rows(spark.read.parquet(f"{tmp_path}/lines/loaded=false").select(*corrupt[0])),
        corrupt,
    )


def test_validation_writes_every_review_as_clean_or_quarantined(
    spark, sample, tmp_path
):
    invalid_ids = {
        row["review_id"]
        for row in rows(ingest.validate_review_fields(spark, sample, str(tmp_path)))
    }
    clean = [
        review
        for review in table_rows(sample, "reviews")
        if review["review_id"] not in invalid_ids
    ]
    assert_same_rows(
        rows(spark.read.parquet(f"{tmp_path}/reviews/verdict=clean").drop("problems")),
        clean,
    )


def test_valid_lines_are_published_unchanged(spark, data_dir):
    lines = [
        (line["line_id"], line["line_text"])
        for line in table_rows(data_dir, "review_lines")
    ]
    assert_ingested_or_rejected(
        rows(ingest.publish_review_lines(spark, data_dir)), lines, "published"
    )


def test_publishing_records_sent_message_count(spark, awkward, tmp_path):
    sent_count = (
        ingest.publish_review_lines(spark, awkward, str(tmp_path))
        .filter("status = 'published'")
        .count()
    )
    assert BatchTable(spark, f"{tmp_path}/sent", ingest.SENT).read().collect() == [
        (f"{tmp_path}/topic", sent_count, 0)
    ]


def test_valid_messages_are_archived_unchanged(spark, data_dir):
    payloads = [
        (row["message_id"], row["payload"])
        for row in table_rows(data_dir, "review_messages")
    ]
    assert_ingested_or_rejected(
        rows(streams.archive_review_stream(spark, data_dir)), payloads, "archived"
    )


def test_encoded_reviews_round_trip_in_spark_and_python(spark, data_dir, tmp_path):
    def nullify_non_finite(value):
        if isinstance(value, list):
            return [nullify_non_finite(entry) for entry in value]
        return None if isinstance(value, float) and not math.isfinite(value) else value

    encoded = rows(ingest.encode_review_messages(spark, data_dir, str(tmp_path)))
    payloads = [row.pop("payload") for row in encoded]
    reviews = [
        {name: nullify_non_finite(value) for name, value in row.items()}
        for row in table_rows(data_dir, "reviews")
    ]
    assert_same_rows(encoded, reviews)
    for payload, row in zip(payloads, encoded):
        assert b"\n" not in payload
        assert list(exact.strict_json(payload).items()) == [
            (field.key, row[field.column]) for field in REVIEW_FIELDS
        ]
    published = rows(FolderTopic(spark, f"{tmp_path}/topic").read())
    assert Counter(row["payload"] for row in published) == Counter(payloads)
    assert len({row["message_id"] for row in published}) == len(payloads)
