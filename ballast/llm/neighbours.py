"""Euclidean nearest-neighbour search with one vantage-point tree per shard (Yianilos, 1993).

The space is partitioned into cells around centroids, each with a bounding ball that contains all
its vectors. Cells are hash-partitioned into shards of bounded size, so large groups of identical
vectors do not cause skew. A query first searches one shard of its own cell, its home shard. The
k-th distance found there becomes its search radius, which is used both to skip shards whose
bounding ball is too far away and to prune the trees of the remaining shards.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    broadcast,
    ceil,
    col,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from ballast.llm.batches import to_list_array, map_chunks, flat, counts_to_offsets
from ballast.llm.tables import bounded_sample, store, stores_result, uniform
from ballast.operators.skew import salt_groups, repartition_by_keys

LEAF_SIZE = 128

# Default approximation factor for pruning. Recall stays above 0.9 in both low and high dimensions.
FACTOR = 2.0

# Tolerance above the relative rounding error of a distance, so bounds never prune a true neighbour.
ROUNDING = 1e-9

# Number of vectors sampled per cell when selecting centroids.
SAMPLED_PER_CELL = 32

QUERIES_AT_ONCE = 1024

SHARD = ("dimension", "cell", "part")
TREES = """dimension int, cell int, part int,
    ids binary, points binary, vantages binary, radii binary"""
FOUND = "query_id long, variant long, vec_id long, score double"
PLACE = pa.struct({"cell": pa.int32(), "distance": pa.float64()})


def _euclidean_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(points - others).sum(axis=-1))


class _TopKNeighbours:
    """Tracks the `k` nearest points seen so far for each query, ordered by distance, then id.

    Points farther away than a query's entry in `limits` are not needed and may be skipped.
    """

    def __init__(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, limits=np.inf
    ):
        self.query_ids = query_ids
        self.queries = queries
        self.k = k
        self.limits = np.broadcast_to(limits, len(queries))
        self.scores = np.full((len(queries), k), np.inf)
        self.ids = np.zeros((len(queries), k), np.int64)

    def radii(self, query_idx: np.ndarray) -> np.ndarray:
        return np.minimum(self.scores[query_idx, -1], self.limits[query_idx])

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, points: np.ndarray) -> None:
        """Update the top k, pruning most `points` by matrix product and scoring the rest exactly."""
        queries = self.queries[query_idx]
        sq_norms = np.square(queries).sum(axis=1)[:, None] + np.square(points).sum(
            axis=1
        )
        sq_lower_bounds = sq_norms * (1 - ROUNDING) - 2 * queries @ points.T
        is_pruned = sq_lower_bounds > np.square(self.radii(query_idx))[:, None]
        is_candidate = ~is_pruned & (self.query_ids[query_idx, None] != ids)
        has_candidates = is_candidate.any(axis=1)
        query_idx, (row, column) = query_idx[has_candidates], np.nonzero(
            is_candidate[has_candidates]
        )
        distances = np.full((len(query_idx), len(ids)), np.inf)
        distances[row, column] = _euclidean_distances(
            self.queries[query_idx[row]], points[column]
        )
        merged_scores = np.hstack([self.scores[query_idx], distances])
        merged_ids = np.hstack(
            [self.ids[query_idx], np.broadcast_to(ids, distances.shape)]
        )
        top_k_idx = np.lexsort((merged_ids, merged_scores))[:, : self.k]
        self.scores[query_idx] = np.take_along_axis(merged_scores, top_k_idx, axis=1)
        self.ids[query_idx] = np.take_along_axis(merged_ids, top_k_idx, axis=1)


@dataclass(frozen=True)
class VantageTree:
    """A balanced tree stored in flat arrays, with root 1 and children `2n` and `2n + 1` of node `n`.

    Each node covers a range of `points`. The first half lies within the node's radius of its
    vantage point, and the second half lies at or beyond that radius.
    """

    ids: np.ndarray
    points: np.ndarray
    vantages: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray) -> "VantageTree":
        order = np.lexsort((points.sum(axis=1), ids))
        num_nodes = 2 * math.ceil(len(ids) / LEAF_SIZE)
        vantages = np.zeros((num_nodes, points.shape[1]))
        radii = np.zeros(num_nodes)
        stack = [(1, 0, len(ids))]
        while stack:
            node, start, stop = stack.pop()
            if stop - start > LEAF_SIZE:
                node_points = points[order[start:stop]]
                middle = (start + stop) // 2
                # Distances from an outlier have the widest spread, which gives the tightest bounds.
                vantages[node] = node_points[
                    _euclidean_distances(node_points, node_points.mean(axis=0)).argmax()
                ]
                distances = _euclidean_distances(node_points, vantages[node])
                by_distance = np.argsort(distances, kind="stable")
                order[start:stop] = order[start:stop][by_distance]
                radii[node] = distances[by_distance[middle - start]]
                stack += [(2 * node, start, middle), (2 * node + 1, middle, stop)]
        return cls(ids[order], points[order], vantages, radii)

    def search(self, top_k: _TopKNeighbours, factor: float) -> None:
        """Search each query's own leaf, then every leaf not pruned by the triangle inequality.

        A branch is pruned if `factor` times its distance lower bound exceeds the k-th best distance.
        """

        def visit(node, start, stop, query_idx, lower_bound, on_home_path, first_pass):
            is_active = (
                on_home_path
                if first_pass
                else ~(lower_bound * factor > top_k.radii(query_idx))
            )
            is_leaf = stop - start <= LEAF_SIZE
            if is_leaf and not first_pass:
                is_active &= ~on_home_path
            query_idx = query_idx[is_active]
            lower_bound = lower_bound[is_active]
            on_home_path = on_home_path[is_active]
            if len(query_idx) and is_leaf:
                top_k.offer(query_idx, self.ids[start:stop], self.points[start:stop])
            elif len(query_idx):
                distance = _euclidean_distances(
                    top_k.queries[query_idx], self.vantages[node]
                )
                margin = distance - self.radii[node]
                middle = (start + stop) // 2
                far_bound = np.maximum(
                    lower_bound,
                    np.abs(margin) - ROUNDING * (distance + self.radii[node]),
                )
                for child, is_near_side in (
                    ((2 * node, start, middle), margin < 0),
                    ((2 * node + 1, middle, stop), ~(margin < 0)),
                ):
                    child_bound = np.where(is_near_side, lower_bound, far_bound)
                    visit(
                        *child,
                        query_idx,
                        child_bound,
                        on_home_path & is_near_side,
                        first_pass,
                    )

        all_idx = np.arange(len(top_k.queries))
        for first_pass in (True, False):
            visit(
                1,
                0,
                len(self.ids),
                all_idx,
                np.zeros(len(all_idx)),
                all_idx >= 0,
                first_pass,
            )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the rows with a non-null id and a finite, non-zero vector."""
    # Spark orders NaN above infinity, so checking the min and max catches any non-finite component.
    max_abs = greatest(F.abs(array_min("embedding")), F.abs(array_max("embedding")))
    has_no_nulls = size(array_compact("embedding")) == size("embedding")
    is_valid = (
        col("vec_id").isNotNull()
        & has_no_nulls
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )
    return vectors.filter(is_valid).select(
        col("vec_id").cast("long"), "embedding", size("embedding").alias("dimension")
    )


def _to_ids_and_matrix(rows: pa.Table, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    values = rows["embedding"].combine_chunks().flatten().to_numpy()
    return rows["vec_id"].to_numpy(), values.astype(float).reshape(-1, dimension)


def _group_by_dimension(
    vectors: pa.Array | pa.ChunkedArray,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each dimension to the row indices of its vectors and a matrix of those vectors."""
    values, offsets = flat(vectors)
    lengths = np.diff(offsets)
    rows_by_dim = {
        int(length): np.flatnonzero(lengths == length) for length in np.unique(lengths)
    }
    return {
        d: (r, values[offsets[r, None] + np.arange(d)].astype(float))
        for d, r in rows_by_dim.items()
    }


def _distance_lower_bounds(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Compute a lower bound on each point-to-centre distance using a matrix product."""
    points = points - centres[0]
    centres = centres - centres[0]
    sq_norms = np.square(points).sum(axis=1)[:, None] + np.square(centres).sum(axis=1)
    return np.sqrt(np.maximum(sq_norms * (1 - ROUNDING) - 2 * points @ centres.T, 0))


def _select_centroids(sample: np.ndarray, count: int) -> np.ndarray:
    """Cluster by farthest-first traversal (Gonzalez, 1985) and return the mean of each cluster."""
    min_distances = _euclidean_distances(sample, sample[0])
    labels = np.zeros(len(sample), int)
    for label in range(1, count):
        distances = _euclidean_distances(sample, sample[min_distances.argmax()])
        labels[distances < min_distances], min_distances = label, np.minimum(
            min_distances, distances
        )
    return np.array(
        [sample[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def _assign_cells(centres: dict[int, np.ndarray], vectors: pa.Array) -> pa.Array:
    """Return each vector's cell and distance to its centre. Rare dimensions get a single cell."""
    cells = np.zeros(len(vectors), np.int32)
    distances = np.zeros(len(vectors))
    for dimension, (rows, points) in _group_by_dimension(vectors).items():
        dim_centres = centres.get(dimension, np.zeros((1, dimension)))
        cells[rows] = _distance_lower_bounds(points, dim_centres).argmin(axis=1)
        distances[rows] = _euclidean_distances(points, dim_centres[cells[rows]])
    return pa.StructArray.from_arrays([cells, distances], fields=list(PLACE))


@dataclass(frozen=True)
class CellBounds:
    """Bounding balls (`centres`, `radii`) of the non-empty `cells` for one vector dimension."""

    cells: np.ndarray
    centres: np.ndarray
    radii: np.ndarray


def _cells_to_probe(
    balls: dict[int, CellBounds], factor: float | None, queries: pa.Array
) -> pa.Array:
    """Return the cells within each query's radius, or only the nearest if `factor` is None."""
    vectors, radii = queries.flatten()
    probes = [np.zeros((2, 0), np.int64)]
    for dimension, (rows, points) in _group_by_dimension(vectors).items():
        if bounds := balls.get(dimension):
            distances = _distance_lower_bounds(points, bounds.centres)
            if factor is None:
                query_idx = np.arange(len(rows))
                cell_idx = distances.argmin(axis=1)
            else:
                lower_bounds = distances - bounds.radii * (1 + ROUNDING)
                query_idx, cell_idx = np.nonzero(
                    ~(lower_bounds * factor > radii.to_numpy()[rows, None])
                )
            probes.append([rows[query_idx], bounds.cells[cell_idx]])
    rows, cells = np.hstack(probes)
    offsets = counts_to_offsets(np.bincount(rows, minlength=len(queries)))
    return to_list_array(
        offsets, cells[np.argsort(rows, kind="stable")].astype(np.int32)
    )


@dataclass(frozen=True)
class VectorIndex:
    """One tree per shard (`trees`), shard counts per cell (`parts`) and cell bounds (`balls`)."""

    trees: DataFrame
    parts: DataFrame
    balls: dict[int, CellBounds]

    def visits(self, queries: DataFrame, factor: float | None) -> DataFrame:
        """Return one row per query and `cell` to probe, with the cell's shard count in `parts`."""
        route = partial(_cells_to_probe, self.balls, factor)
        query_struct = struct("embedding", "radius")
        cells = map_chunks(query_struct, lambda: route, pa.list_(pa.int32()), 1 << 14)
        probes = queries.withColumn("cell", cells).withColumn("cell", explode("cell"))
        return probes.join(broadcast(self.parts), ["dimension", "cell"])


def build_index(
    vectors: DataFrame, shard_values: int = 1 << 19, max_cells: int = 1024
) -> VectorIndex:
    """Build a nearest-neighbour index over `vectors` (`vec_id`, `embedding`).

    Each shard holds at most roughly `shard_values` vector components. Centres for up to `max_cells`
    cells are selected from a sample of `SAMPLED_PER_CELL` vectors per cell; only the centres are
    sent to every task.

    Rows with a null id are skipped, as are vectors that are null, empty, zero or contain a null or
    non-finite component. Vectors of different dimensions go into separate trees. Duplicate rows are
    indexed once per occurrence. Empty input produces an index that returns no results.
    """

    def build_shard_tree(key: tuple, rows: pa.Table) -> pa.Table:
        tree = VantageTree.build(*_to_ids_and_matrix(rows, key[0].as_py()))
        serialised = {name: [array.tobytes()] for name, array in vars(tree).items()}
        return pa.table(
            {**{name: [value] for name, value in zip(SHARD, key)}, **serialised}
        )

    valid_vectors = _filter_valid_vectors(vectors)
    total_values = valid_vectors.agg(F.sum("dimension")).first()[0] or 0
    sample_size = SAMPLED_PER_CELL * min(
        2 * total_values // shard_values + 1, max_cells
    )
    sample = bounded_sample(
        valid_vectors, sample_size, uniform("vec_id", "embedding"), "embedding"
    ).toArrow()
    centres = {
        dimension: _select_centroids(points, len(points) // SAMPLED_PER_CELL)
        for dimension, (_, points) in _group_by_dimension(sample["embedding"]).items()
    }
    assignment = map_chunks(
        col("embedding"), lambda: partial(_assign_cells, centres), PLACE, 1 << 14
    )
    assigned = valid_vectors.withColumn("place", assignment).select(
        *valid_vectors.columns, "place.*"
    )
    num_shards = ceil(F.sum("dimension") / shard_values).cast("int").alias("parts")
    cell_stats = (
        assigned.groupBy("dimension", "cell")
        .agg(num_shards, F.max("distance"))
        .toArrow()
    )
    dimensions, cell_ids, _, radii = (
        column.to_numpy() for column in cell_stats.columns
    )
    cell_bounds = {}
    for dimension in np.unique(dimensions).tolist():
        mask = dimensions == dimension
        dim_centres = centres.get(dimension, np.zeros((1, dimension)))
        cell_bounds[dimension] = CellBounds(
            cell_ids[mask], dim_centres[cell_ids[mask]], radii[mask]
        )

    shard_counts = vectors.sparkSession.createDataFrame(
        cell_stats.select(["dimension", "cell", "parts"])
    )
    sharded = assigned.join(broadcast(shard_counts), ["dimension", "cell"]).withColumn(
        "part", pmod(F.hash("vec_id", "embedding"), col("parts"))
    )
    trees = (
        repartition_by_keys(sharded, *SHARD)
        .groupBy(*SHARD)
        .applyInArrow(build_shard_tree, TREES)
    )
    return VectorIndex(store(trees), shard_counts, cell_bounds)


def _search_shards(
    trees: DataFrame, visits: DataFrame, k: int, factor: float, block_size: int
) -> DataFrame:
    """Return each query's top `k` per probed shard, processing each shard's queries in blocks."""

    def search_block(shard: pa.Table, block: pa.Table) -> pa.Table:
        tree_row, results = shard.to_pylist()[0], []
        tree = VantageTree(
            np.frombuffer(tree_row["ids"], np.int64),
            np.frombuffer(tree_row["points"]).reshape(-1, tree_row["dimension"]),
            np.frombuffer(tree_row["vantages"]).reshape(-1, tree_row["dimension"]),
            np.frombuffer(tree_row["radii"]),
        )
        for start in range(0, len(block), QUERIES_AT_ONCE):
            batch = block[start : start + QUERIES_AT_ONCE]
            top_k = _TopKNeighbours(
                *_to_ids_and_matrix(batch, tree_row["dimension"]),
                k,
                batch["radius"].to_numpy(),
            )
            tree.search(top_k, factor)
            hit_idx = np.nonzero(np.isfinite(top_k.scores))
            query_keys = top_k.query_ids[hit_idx[0]], batch["variant"].take(hit_idx[0])
            results.append([*query_keys, top_k.ids[hit_idx], top_k.scores[hit_idx]])
        return pa.concat_tables(
            pa.table(result, FOUND.split()[::2]) for result in results
        )

    group_keys = [*SHARD, "block"]
    query_blocks = salt_groups(store(visits), SHARD, "variant", block_size)
    tree_blocks = trees.join(
        query_blocks.select(*SHARD, "blocks").distinct(), list(SHARD)
    ).withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))
    # Both sides derive from `visits`, so re-alias the columns to avoid ambiguous references.
    tree_blocks, query_blocks = (
        repartition_by_keys(df.toDF(*df.columns), *group_keys).groupBy(*group_keys)
        for df in (tree_blocks, query_blocks)
    )
    return tree_blocks.cogroup(query_blocks).applyInArrow(search_block, FOUND)


@stores_result
def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    factor: float = FACTOR,
    block_size: int = 8192,
) -> DataFrame:
    """Return each query's `k` nearest neighbours as `query_id`, `rank`, `vec_id` and `score`.

    `score` is the exact distance in double precision, and ties are broken by the smaller id. The
    search is exact when `factor` is 1. Larger values prune more, but each result is at most
    `factor` times as far away as the true neighbour of the same rank.

    `queries` follows the same schema and filtering rules as the input to `build_index`. A query
    only matches vectors of the same dimension, never matches its own id, and returns fewer than `k`
    rows if there are not enough matches. Duplicate queries are deduplicated, while different
    vectors with the same id are searched separately. Empty input returns no rows.
    """
    if factor < 1 or k < 1:
        raise ValueError("factor and k must be at least 1")
    query_hash = xxhash64("vec_id", "embedding")
    queries = store(
        _filter_valid_vectors(queries).distinct().withColumn("variant", query_hash)
    )
    home_shard = pmod("variant", "parts").cast("int").alias("part")
    home_probes = index.visits(
        queries.withColumn("radius", lit(math.inf)), None
    ).select("*", home_shard)
    home_results = store(
        _search_shards(index.trees, home_probes, k, factor, block_size)
    )

    radii = home_results.groupBy(col("query_id").alias("vec_id"), "variant").agg(
        when(F.count("*") == k, F.max("score")).alias("radius")
    )
    bounded_queries = (
        home_probes.select(*queries.columns, struct("cell", "part").alias("home"))
        .join(radii, ["vec_id", "variant"], "left")
        .fillna({"radius": math.inf})
    )
    remaining_probes = (
        index.visits(bounded_queries, factor)
        .withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
        .filter(struct("cell", "part") != col("home"))
    )
    rank_window = Window.partitionBy("query_id", "variant").orderBy("score", "vec_id")
    return (
        home_results.union(
            _search_shards(index.trees, remaining_probes, k, factor, block_size)
        )
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )
