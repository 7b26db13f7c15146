"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each task first contracts its own partition of the edges into stars, which leaves little work for
the distributed steps.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    posexplode,
    when,
)

from ballast.llm.batches import coalesce_batches
from ballast.llm.tables import can_broadcast, store, stores_result
from ballast.operators.skew import skew_safe_join

# Minimum-neighbour hops per large-star step. Extra hops save whole iterations.
HOPS = 3

TASK_EDGES = 1 << 20


def label_components(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each of `count` nodes with the smallest node connected to it by `src`-`dst` edges."""
    roots = np.arange(count)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for edges in coalesce_batches(batches, 32 * TASK_EDGES):
        nodes, endpoints = np.unique([edges["high"], edges["low"]], return_inverse=True)
        roots = nodes[label_components(len(nodes), *endpoints.reshape(2, -1))]
        yield pa.record_batch({"id": nodes, "component": roots}).filter(nodes != roots)


def _with_min_neighbour(
    rows: DataFrame, node_col: str, edges_df: DataFrame, max_edges: int
) -> DataFrame:
    """Add a `lowest` column with the minimum lower neighbour of `node_col` in `edges_df`, or null.

    The broadcast join uses only the id as its key, which Spark stores far more compactly than a
    composite key.
    """
    min_neighbours_df = (
        edges_df.groupBy("high").agg(F.min("low")).toDF(node_col, "lowest")
    )
    if can_broadcast(min_neighbours_df, max_edges):
        return rows.join(broadcast(min_neighbours_df), node_col, "left")
    return skew_safe_join(rows, min_neighbours_df, [node_col], "left")


def _large_star(edges_df: DataFrame, max_edges: int) -> DataFrame:
    """Replace each edge's low endpoint with its minimum neighbour, up to `HOPS` times."""
    rewired_df = edges_df
    for _ in range(HOPS):
        joined_df = _with_min_neighbour(rewired_df, "low", edges_df, max_edges)
        rewired_df = joined_df.select("high", coalesce("lowest", "low").alias("low"))
    return rewired_df


def _small_star(edges_df: DataFrame, max_edges: int) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of those neighbours."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined_df = _with_min_neighbour(edges_df, "high", edges_df, max_edges)
    return joined_df.select(
        new_high.alias("high"), col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return degrees_df.filter((col("is_high") == 1) & (col("edges") > 1)).count() == 0


@stores_result
def connected_components(links: DataFrame) -> DataFrame:
    """Map each `id` in the two-column edge list `links` to its `component`, the smallest reachable id.

    The smallest id of each component gets no row. `links` is read several times, so it should be
    materialized. No step adds edges or collects adjacency lists: each is a min aggregation, which
    is combined map-side, and a join, whose skewed partitions Spark splits.
    """
    src, dst = (col(name) for name in links.columns)
    endpoints = greatest(src, dst).alias("high"), least(src, dst).alias("low")
    edges_df = links.filter(src != dst).select(*endpoints)
    max_edges = edges_df.count()
    num_tasks = max(math.ceil(max_edges / TASK_EDGES), 1)
    stars_df = store(
        edges_df.coalesce(num_tasks).mapInArrow(
            _contract_local_components, "id long, component long"
        )
    )
    while num_tasks > 1 and not _is_star_forest(
        edges_df := stars_df.toDF("high", "low")
    ):
        stars_df = store(
            _small_star(_large_star(edges_df, max_edges), max_edges).toDF(
                *stars_df.columns
            )
        )
    return stars_df
