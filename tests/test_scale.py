"""Scalability tests for query plans, size thresholds and large-input fallback paths."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, repeat, spark_partition_id

from reviewtone import storage
from reviewtone.frames import collect_if_small, create_local_df
from reviewtone.operators import features
from reviewtone.operators.messages import extract_valid_reviews
from reviewtone.operators.quality import find_offset_gaps
from reviewtone.operators.scoring import score_reviews
from reviewtone.operators.skew import lookup_join, number_duplicates, salted_join
from reviewtone.operators.vocabulary import frequent_terms
from reviewtone.plans import text
from reviewtone.plans.catalog import JOBS
from reviewtone.sources import tables
from reviewtone.sources.deliveries import SeenMessages
from reviewtone.sources.tables import read_table
from reviewtone.streaming.live import live_feed
from tests.support import assert_same_rows, get_physical_plan, rows, shuffle_volume

# Maximum number of shuffles allowed in each job's result plan on a large table.
EXPECTED_SHUFFLE_COUNTS = {
    "tokenize_reviews": 0,
    "remove_custom_stop_words": 0,
    "lemmatize_tokens": 0,
    "hashed_term_counts": 0,
    "split_and_fold_by_text": 0,
    "score_reviews_batch": 0,
    "recent_predictions": 0,
    "explain_predictions": 1,
    "infer_review_schema": 1,
    "monthly_sentiment_by_review_time": 1,
    "sampled_sentiment_share": 1,
    "micro_batch_summary": 1,
    "product_sentiment_summary": 2,
    "most_helpful_complaints": 2,
    "top_terms_by_label": 2,
    "class_precision_recall": 2,
    "approx_daily_reach": 2,
    "approx_frequent_terms": 2,
}


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-table plans by disabling small-table repartitioning, auto-broadcast joins and AQE coalescing."""
    monkeypatch.setattr(tables, "LARGE_BYTES_PER_CORE", 0)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def max_partition_row_count(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
def test_plans_have_single_scan_bounded_shuffles_and_no_python_udfs(
    spark, awkward, as_if_large, name
):
    plan = get_physical_plan(JOBS[name](spark, awkward))
    assert plan.count("FileScan") == 1
    assert plan.count("- Exchange") <= EXPECTED_SHUFFLE_COUNTS[name]
    assert not any(
        operator in plan for operator in ("Python", "Cartesian", "NestedLoop")
    )


@pytest.mark.parametrize(
    "name", ["most_helpful_complaints", "top_terms_by_label", "explain_predictions"]
)
def test_top_n_applies_partial_limit_before_shuffle(spark, awkward, name):
    plan = get_physical_plan(JOBS[name](spark, awkward))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, awkward):
    plan = get_physical_plan(JOBS["score_reviews_batch"](spark, awkward))
    assert "PushedFilters: [IsNotNull(review_text)]" in plan
    assert "ReadSchema: struct<review_id:bigint,review_text:string>" in plan


def test_filters_do_not_repeat_parsing_or_scoring(spark, awkward, model):
    scored_df = score_reviews(
        model, extract_valid_reviews(read_table(spark, awkward, "review_messages"))
    )
    plan = get_physical_plan(
        scored_df.filter("prediction = 0 AND asin IS NOT NULL AND overall > 3")
    )
    assert [
        plan.count(expression) for expression in ("parseJson", "from_json(", "split(")
    ] == [1, 1, 1]


def test_each_distinct_term_is_hashed_once_after_aggregation(spark, awkward):
    plan = (
        JOBS["model_top_terms"](spark, awkward)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    pre_aggregation_plan = plan[plan.index("\n", plan.index("Aggregate [term")) :]
    assert (plan.count("UDF("), pre_aggregation_plan.count("UDF(")) == (1, 0)


def test_sketches_merge_when_most_partitions_are_empty(spark, as_if_large):
    corpus_df = spark.range(3, numPartitions=1).select(
        array(lit("kettle")).alias("terms")
    )
    assert rows(frequent_terms(corpus_df)) == [
        {"term": "kettle", "occurrences": 3, "total_terms": 3}
    ]


def test_collect_if_small_enforces_row_count_and_row_size_limits(spark):
    assert len(collect_if_small(spark.range(5), max_rows=5)) == 5
    assert collect_if_small(spark.range(6), max_rows=5) is None
    assert collect_if_small(spark.range(1).select(repeat(lit("x"), 10_000))) is None


@pytest.mark.parametrize(
    ("operator", "table"),
    [
        (features.lemmatize, "lemma_forms"),
        (features.remove_listed_words, "custom_stop_words"),
    ],
)
def test_large_word_list_fallback_matches_inlined_result(
    spark, awkward, operator, table
):
    tokens_df = text.tokenize_reviews(spark, awkward)
    word_list_df = read_table(spark, awkward, table)
    assert_same_rows(
        rows(operator(tokens_df, word_list_df, max_inline=0)),
        rows(operator(tokens_df, word_list_df)),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_join_matches_standard_join_with_and_without_inlining(spark, how):
    facts_df = spark.range(200).selectExpr(
        "id", "nullif(least(id div 10, 6), 2) AS key"
    )
    lookup_df = spark.range(4, 9).selectExpr("id AS key", "string(id) AS name")
    for max_inline in (0, 100):
        joined_df = lookup_join(facts_df, lookup_df, "key", how, "id", max_inline)
        assert_same_rows(rows(joined_df), rows(facts_df.join(lookup_df, "key", how)))


def test_salted_join_distributes_hot_key_across_partitions(spark, as_if_large):
    facts_df = spark.range(40_000).selectExpr("id", "least(id, 100) AS key")
    joined_df = salted_join(
        facts_df,
        spark.range(200).selectExpr("id AS key"),
        "key",
        "inner",
        spread_by="id",
    )
    assert max_partition_row_count(joined_df) < 8_000


def test_number_duplicates_distributes_skewed_rows_across_partitions(
    spark, as_if_large
):
    numbered_df = number_duplicates(
        spark.range(5_003).selectExpr("least(id, 2) AS value"), "copy", block=100
    )
    assert sorted(map(tuple, numbered_df.collect())) == [
        (0, 0),
        (1, 0),
        *((2, duplicate_index) for duplicate_index in range(5_001)),
    ]
    assert max_partition_row_count(numbered_df) < 4_000


def test_skewed_messages_are_deduplicated_map_side_and_stored_once(spark, tmp_path):
    envelope = (
        "7L AS message_id",
        "0 AS topic_partition",
        "7L AS topic_offset",
        "timestamp_seconds(0) AS sent_at",
    )
    duplicates_df = spark.range(4_000, numPartitions=4).selectExpr(*envelope)
    seen_messages = SeenMessages(spark, str(tmp_path))
    with shuffle_volume(spark) as metrics:
        new_rows_by_batch = [
            seen_messages.admit(duplicates_df, batch_id).collect()
            for batch_id in (0, 1)
        ]
    assert new_rows_by_batch == [[(7,)], []]
    assert seen_messages.entries.read().count() == 1
    assert 0 < metrics["records"] <= 16


@pytest.mark.parametrize(
    ("name", "most"),
    [
        ("split_review_files", 0),
        ("rescore_prediction_log", 0),
        ("repair_swapped_class_codes", 100),
    ],
)
def test_table_rewrite_jobs_do_not_shuffle_table_rows(
    spark, sample, as_if_large, name, most
):
    with shuffle_volume(spark) as metrics:
        assert len(JOBS[name](spark, sample).collect()) > 1_000
    assert metrics["records"] <= most


def test_live_feed_shuffles_text_only_for_retained_rows(spark, tmp_path):
    columns = (
        "id AS message_id",
        "timestamp_seconds(id) AS sent_at",
        "double(id % 3) AS predicted_sentiment",
    )
    random_text_expr = "array_join(transform(sequence(1, 30), n -> md5(string(id * 100 + n))), '') AS review_text"
    records_df = spark.range(3_000).selectExpr(*columns, random_text_expr)
    view = live_feed(records_df, str(tmp_path), f"{tmp_path}/checkpoint")
    with shuffle_volume(spark) as metrics:
        view.job.sink(records_df, 0)
    assert view.read().count() == 60
    assert metrics["bytes"] < 3_000 * 960 / 10


def test_offset_gaps_are_detected_across_block_boundaries(spark):
    rng = random.Random(3)
    offsets = sorted({*rng.sample(range(-40, 300), 150), 2**41, 2**41 + 1, 2**63 - 1})
    partition_offsets = [(0, offset) for offset in offsets * 2] + [(1, 5)]
    messages_df = create_local_df(
        spark, partition_offsets, "topic_partition int, topic_offset bigint"
    )
    expected = [
        (0, low + 1, high - 1, high - low - 1)
        for low, high in zip(offsets, offsets[1:])
        if high - low > 1
    ]
    for block_bits in ((6, 7), (20, 40)):
        assert (
            sorted(map(tuple, find_offset_gaps(messages_df, block_bits).collect()))
            == expected
        )


def test_outputs_use_checkpoint_dir_and_require_it_on_cluster(spark):
    assert storage.output_folder(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert storage.output_folder(spark, "job") != storage.output_folder(spark, "job")
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.shared_folder(cluster_session)
