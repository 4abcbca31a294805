"""Exact top-k inner-product search over sharded ball trees.

Vectors are hash-partitioned into shards of bounded size, and each shard's tree is built once. A task searches one
shard for one block of queries, so neither side is ever broadcast. Shards are searched in waves of increasing size.
Each query's current kth score is the next wave's threshold, used to prune trees and filter hits before the shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from reviewtone.frames import create_empty_df
from reviewtone.llm.ball_tree import INT64_MAX, BallTree, TopKBuffer
from reviewtone.llm.tasks import ship_library
from reviewtone.llm.workspace import write_persistent_table, workspace

SHARD_ROWS = 16_384
BLOCK_ROWS = 2_048
# Shards are random samples, so growing each wave by this factor yields about WAVE_GROWTH * k hits per query.
WAVE_GROWTH = 16

_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"


def quantize(vector: Column, scale: float) -> Column:
    """Quantize each component x to floor(scale * x). Return null if any component is null or non-finite."""
    all_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_k_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    exclude_self: bool = True,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find the top ``k`` of ``vectors(vec_id, vector)`` by inner product for each of ``queries(vec_id, vector)``.

    All arithmetic is in integers. Returns ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``. Ties go to the
    smaller id. A query with fewer than ``k`` candidates returns all of them, so the result is empty if either input
    is. Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the minimum
    vector. Shorter vectors are zero-padded, and scores are clamped to the int64 range.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    n_shards = max(-(-vectors.count() // shard_rows), 1)
    with workspace(spark, "ball-trees") as ws:
        sharded_df = (
            _filter_valid_vectors(vectors)
            .withColumn("shard", _hash_bucket(n_shards))
            .repartition("shard")
        )
        trees = ws.table(
            _deduplicate_vectors(sharded_df, "shard")
            .groupBy("shard")
            .applyInArrow(_build, "shard bigint, tree binary")
        )
        query_df = ws.table(_deduplicate_vectors(_filter_valid_vectors(queries)))
        n_blocks = max(-(-query_df.count() // block_rows), 1)
        query_df = query_df.withColumn(
            "block", _hash_bucket(n_blocks)
        ).withColumnRenamed("vec_id", "query_id")

        top_k_df = create_empty_df(spark, _RESULT_SCHEMA)
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        for wave in _iter_shard_waves(n_shards):
            thresholds = top_k_df.filter(col("rank") == k).drop("rank")
            hits = _search_shards(
                trees,
                query_df.join(thresholds, "query_id", "left"),
                wave,
                n_blocks,
                k,
                exclude_self,
            )
            ranked_df = (
                top_k_df.drop("rank")
                .unionByName(hits)
                .withColumn("rank", row_number().over(rank_window))
            )
            top_k_df = ranked_df.filter(col("rank") <= k).select(*top_k_df.columns)
            top_k_df = (
                ws.table(top_k_df)
                if wave.stop < n_shards
                else write_persistent_table(top_k_df, "top-k")
            )
        return top_k_df


def _iter_shard_waves(n_shards: int) -> Iterator[range]:
    start, stop = 0, 1
    while start < n_shards:
        yield range(start, stop)
        start = stop
        stop = min(stop * WAVE_GROWTH, n_shards)


def _search_shards(
    trees: DataFrame,
    queries: DataFrame,
    wave: range,
    n_blocks: int,
    k: int,
    exclude_self: bool,
) -> DataFrame:
    """Search each shard in ``wave`` for each query block, using a query's ``score`` and ``vec_id`` as its threshold."""

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        query_ids = block["query_id"].to_numpy()
        thresholds = (
            block["score"].fill_null(-INT64_MAX - 1).to_numpy(),
            block["vec_id"].fill_null(INT64_MAX).to_numpy(),
        )
        top_k = TopKBuffer(*thresholds, k)
        for tree in shard["tree"].to_pylist():
            BallTree.from_bytes(tree).search(
                _to_matrix(block["vector"]), top_k, query_ids if exclude_self else None
            )
        query_indices, vec_ids, scores = top_k.found()
        return pa.table(
            {"query_id": query_ids[query_indices], "vec_id": vec_ids, "score": scores}
        )

    def explode_range(values: range) -> Column:
        return explode(sequence(lit(values[0]).cast("bigint"), lit(values[-1])))

    wave_trees = trees.filter(col("shard").between(wave[0], wave[-1])).withColumn(
        "block", explode_range(range(n_blocks))
    )
    grouped_queries = queries.withColumn("shard", explode_range(wave)).groupBy(
        "shard", "block"
    )
    schema = "query_id bigint, vec_id bigint, score bigint"
    return (
        wave_trees.groupBy("shard", "block")
        .cogroup(grouped_queries)
        .applyInArrow(search_shard, schema)
    )


def _build(shard: pa.Table) -> pa.Table:
    tree = BallTree.build(shard["vec_id"].to_numpy(), _to_matrix(shard["vector"]))
    return pa.table({"shard": shard["shard"][:1], "tree": [tree.to_bytes()]})


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    has_value = np.arange(lengths.max(initial=0)) < lengths[:, None]
    matrix = np.zeros(has_value.shape, np.int64)
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    return typed_df.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _deduplicate_vectors(vectors: DataFrame, *keys: str) -> DataFrame:
    return vectors.groupBy(*keys, "vec_id").agg(F.min("vector").alias("vector"))


def _hash_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_buckets))
