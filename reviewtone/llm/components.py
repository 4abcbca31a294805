"""Connected components: each task contracts its edges locally, then star steps merge components across tasks.

The large-star and small-star steps follow Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, when

from reviewtone.llm.tasks import distinct, ship_library
from reviewtone.llm.workspace import Workspace

# Approximate number of edges a task contracts at a time, regardless of component size.
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame, work: Workspace, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` and its ``component`` (the minimum reachable id) for a two-column edge list.

    Component roots have no row in the result. Null endpoints and self-loops are ignored. The number of iterations
    is logarithmic in the longest path. A node's neighbours are only aggregated to their minimum, never
    collected, and adaptive query execution splits joins skewed by high-degree nodes.
    """
    input_edges = work.table(edges_df.toDF("node", "component").dropna())
    edges = work.table(
        _contract_edges(
            input_edges.coalesce(input_edges.count() // edges_per_task + 1),
            edges_per_task,
        )
    )
    while not _is_star_forest(edges):
        edges = work.table(_small_star(work.table(_large_star(edges, work)), work))
    return edges


def compute_spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to at most one edge per node, pointing to the minimum id in its component."""
    ids = distinct(np.concatenate((left, right)))
    left = np.searchsorted(ids, left)
    right = np.searchsorted(ids, right)
    roots = np.arange(len(ids))
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_non_root = roots != np.arange(len(ids))
    return ids[is_non_root], ids[roots[is_non_root]]


def _contract_edges(edges: DataFrame, buffer_size: int) -> DataFrame:
    def build_star_edges(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(buffer).columns
        )
        return pa.record_batch(
            list(compute_spanning_edges(*endpoints)), schema=buffer[0].schema
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= buffer_size:
                yield build_star_edges(buffer)
                buffer = []
        if buffer:
            yield build_star_edges(buffer)

    ship_library(edges.sparkSession)
    return edges.mapInArrow(contract_partition, edges.schema)


def _large_star(edges: DataFrame, work: Workspace) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _find_min_neighbours(edges, work).withColumnRenamed(
        "node", "component"
    )
    new_component = coalesce("smallest", "component").alias("component")
    return edges.join(min_neighbours, "component", "left").select("node", new_component)


def _small_star(edges: DataFrame, work: Workspace) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_node = when(col("component") == col("smallest"), col("node")).otherwise(
        col("component")
    )
    joined = edges.join(_find_min_neighbours(edges, work), "node")
    return joined.select(
        new_node.alias("node"), col("smallest").alias("component")
    ).distinct()


def _find_min_neighbours(edges: DataFrame, work: Workspace) -> DataFrame:
    # Materialise the aggregate: Spark only splits a skewed join if there is no aggregation in the same stage.
    return work.table(edges.groupBy("node").agg(F.min("component").alias("smallest")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every source node has exactly one outgoing edge and no incoming edges."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, component, false) AS (id, points)"
    )
    return (
        not endpoints.groupBy("id")
        .agg((bool_or("points") & (count("*") > 1)).alias("busy"))
        .filter("busy")
        .count()
    )
