"""Connected components of a pair predicate within candidate groups, without materialising pairs.

Only connectivity matters, so items that are already connected are never compared, and a task emits
one link per item. A group too large for one task is split into blocks that share a few hub members.
A few members of each block are compared with all the rest, which connects a large group of similar
items in linear time. If many members remain outside the group's largest component, the group is not
homogeneous and is split by a secondary key. Any members still outside are then compared with their
whole group, tile by tile, so no link is missed.

Membership tables have the columns `group` and `id`. Component tables (`classes`) have an `id` and
its `component`, the smallest id connected to it. A pair only needs comparing if at least one of its
members is flagged as a `host`.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from ballast.llm.batches import release_memory, run_starts
from ballast.llm.components import connected_components, label_components
from ballast.llm.tables import (
    broadcast_if_small,
    sparse_join,
    store,
    stores_result,
    choose_num_partitions,
)
from ballast.operators.skew import skew_safe_join, get_task_count
from ballast.operators.skew import replicate_to_tiles as in_tiles

HUBS = 8

# A group is oversized, and gets split, if more members than this are outside its largest component.
CROWD = 256

# Tiles are processed in batches with a total weight of about this many blocks.
BLOCKS_AT_ONCE = 8

# Once every core is busy, an extra task needs this many members to justify its startup cost.
TASK_MEMBERS = 1 << 16

# Large groups are prefiltered in blocks of SCREEN_BLOCK members. Prefiltering is quadratic in group
# size, so above MOST_SCREENED it is cheaper to split the group by a secondary key.
SCREEN_BLOCK, MOST_SCREENED = 1 << 14, 1 << 18

# Takes two arrays of row indices and returns a mask of the pairs that are linked.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Takes rows sorted by `tile` and returns a mask of those that may have a link within their tile.
Prefilter = Callable[[pa.Table], np.ndarray]


def merge_labels(
    tiles: np.ndarray,
    labels: np.ndarray,
    predicate: PairPredicate,
    hosts: np.ndarray | bool = True,
    patience: float = math.inf,
) -> np.ndarray:
    """Merge the `labels` of rows linked within a tile. Rows must be sorted by tile, `hosts` first.

    All tiles are processed in lockstep: the first active row of each is the pivot, and is compared
    with the later rows that have a different label. A tile is finished once its active rows all
    share one label or none is a host, and is abandoned after `patience` iterations.
    """
    unique_labels, labels = np.unique(labels, return_inverse=True)
    active_rows = np.arange(len(tiles))
    hosts = np.broadcast_to(hosts, len(tiles))
    iteration = 0
    while len(active_rows) and iteration < patience:
        starts = run_starts(tiles[active_rows])
        sizes = np.diff(starts, append=len(active_rows))
        pivots = np.repeat(active_rows[starts], sizes)
        to_compare = (labels[active_rows] != labels[pivots]) & hosts[pivots]
        left = pivots[to_compare]
        right = active_rows[to_compare]
        matches = predicate(left, right)
        if matches.any():
            labels = label_components(
                len(unique_labels), labels[left[matches]], labels[right[matches]]
            )[labels]
        unfinished = np.repeat(np.logical_or.reduceat(to_compare, starts), sizes)
        active_rows = active_rows[unfinished & (active_rows != pivots)]
        iteration = iteration + 1
    return unique_labels[labels]


def _batch_by_tile(
    batches: Iterator[pa.RecordBatch], weight: int
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by tile into tables of whole tiles, each of about the given `weight`."""
    pending = []
    for batch in batches:
        rows = pa.Table.from_batches([*pending, batch])
        starts = run_starts(rows["tile"].to_numpy())
        cumulative_weight = np.cumsum(rows["weight"].to_numpy())[starts]
        bounds = starts[run_starts(cumulative_weight // weight)].tolist() or [0]
        yield from (rows[start:stop] for start, stop in zip(bounds, bounds[1:]))
        pending = rows[bounds[-1] :].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)
    release_memory()


def _with_component_labels(members: DataFrame, classes: DataFrame | None) -> DataFrame:
    if classes is None:
        return members.withColumn("label", col("id"))
    joined = skew_safe_join(members, classes, ["id"], "left")
    return joined.withColumn("label", coalesce("component", "id")).drop("component")


def _unresolved_groups(memberships: DataFrame, classes: DataFrame) -> DataFrame:
    """Return the labelled members of groups that have a host and span multiple components.

    Similar items share dozens of groups, so groups with the same minimum and maximum id are merged.
    """
    members = _with_component_labels(memberships, classes)
    is_unresolved = (F.min("label") != F.max("label")) & bool_or("host")
    merged_key = when(is_unresolved, xxhash64(F.min("id"), F.max("id"))).alias("merged")
    return (
        skew_safe_join(
            members, members.groupBy("group").agg(merged_key).dropna(), ["group"]
        )
        .groupBy(col("merged").alias("group"), "id", "label")
        .agg(bool_or("host").alias("host"))
    )


def _assign_blocks(members: DataFrame, block_weight: int, patience: float) -> DataFrame:
    """Assign each member to one block of its group, and replicate a few hosts to every block.

    The replicated hosts include the one with the lowest weight. A group that one task is guaranteed
    to finish forms a single block. Members of all other groups are flagged as `reported`.
    """
    host = col("host")
    num_blocks = col("blocks")
    member_hash = xxhash64("group", "id")
    jittered_weight = col("weight") + pmod(member_hash, lit(2**30)) / 2**30
    large_groups = store(
        members.groupBy("group")
        .agg(
            count_if(host).alias("hosts"),
            F.min(when(host, jittered_weight)).alias("lightest"),
            ceil(F.sum("weight") / block_weight).alias("blocks"),
        )
        .filter((num_blocks > 1) | (col("hosts") > patience))
    )
    is_sampled = pmod(member_hash, ceil(col("hosts") / HUBS)) == 0
    priority = (
        when(jittered_weight == col("lightest"), 0)
        .when(host & is_sampled, 1)
        .otherwise(2)
    )
    block_ids = when(priority < 2, sequence(lit(0), num_blocks - 1))
    block_ids = block_ids.otherwise(array(pmod(xxhash64("id", "group"), num_blocks)))
    return (
        members.join(
            broadcast_if_small(large_groups, large_groups.count()), "group", "left"
        )
        .withColumn("block", explode(block_ids))
        .select(
            *members.columns,
            xxhash64("group", "block").alias("tile"),
            priority.alias("turn"),
            num_blocks.isNotNull().alias("reported"),
        )
    )


def _unresolved_members(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Return the members of groups that span multiple components.

    `main` is the group's largest component, `inside` flags its members, and `outsiders` counts the
    rest.
    """
    members = _with_component_labels(members, classes)
    groups = (
        members.groupBy("group", "label")
        .count()
        .groupBy("group")
        .agg(
            F.max(struct("count", "label"))["label"].alias("main"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
        .filter(col("outsiders") > 0)
    )
    inside = (col("label") == col("main")).alias("inside")
    return skew_safe_join(members, groups, ["group"]).select("*", inside)


def _build_remaining_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Build tiles covering each pair in a group that has a host and a member outside `main`.

    Blocks are numbered in order: outside hosts, other outside members, then the main component.
    """
    inside, host = col("inside"), col("host")
    categories = {"hosts": ~inside & host, "guests": ~inside & ~host, "inner": inside}
    block_counts = members.groupBy("group").agg(
        *(
            ceil(F.sum(col("weight") * condition.cast("int")) / block_weight).alias(
                name
            )
            for name, condition in categories.items()
        )
    )
    host_blocks, non_host_blocks, inner_blocks = map(col, categories)
    id_hash = xxhash64("id")
    outer_blocks = host_blocks + non_host_blocks
    block = when(inside, outer_blocks + pmod(id_hash, inner_blocks)).when(
        host, pmod(id_hash, host_blocks)
    )
    block = block.otherwise(host_blocks + pmod(id_hash, non_host_blocks))
    num_tiles = when(host, outer_blocks).otherwise(host_blocks) + when(
        inside, 0
    ).otherwise(inner_blocks)
    step = col("step")
    other_block = when(~host & (step >= host_blocks), step + non_host_blocks).otherwise(
        step
    )
    tile = xxhash64("group", least(block, other_block), greatest(block, other_block))
    return (
        skew_safe_join(members, block_counts, ["group"])
        .filter(num_tiles > 0)
        .withColumn("step", explode(sequence(lit(0), num_tiles - 1)))
        .withColumns({"tile": tile, "turn": inside, "reported": lit(False)})
        .select("group", "id", "host", "weight", "label", "tile", "turn", "reported")
    )


def _with_roots(classes: DataFrame) -> DataFrame:
    return classes.union(classes.select("component", "component").distinct())


@dataclass(frozen=True)
class Linker:
    """Links group members that satisfy the pair predicate `test` builds from their `payloads`.

    `payloads` has an `id` and any other columns, from which `weight` is computed. The members of a
    block have a total weight of about `block_weight`, and the first pass compares each of them at
    most `patience` times. Memberships must be distinct and should be materialised with `store`.
    """

    payloads: DataFrame
    test: Callable[[pa.Table], PairPredicate]
    weight: Column
    block_weight: int
    patience: int = 16

    @stores_result
    def first_classes(self, memberships: DataFrame) -> DataFrame:
        """Return the first-pass components. Only those within large groups can be incomplete."""
        return _with_roots(self._first_pass(memberships, None)[0])

    @stores_result
    def neighbourhoods(
        self, memberships: DataFrame, prefilter: Prefilter | None = None
    ) -> DataFrame:
        """Return unions of whole components, computed in linear time for low-weight members.

        Groups of more than `patience` members are not compared pairwise. Their members are assumed
        to be connected unless the `prefilter` rules them out.
        """
        sizes = memberships.groupBy("group").agg(F.count("*").alias("crowd"))
        large_groups = store(sizes.filter(col("crowd") > self.patience))
        count = memberships.count()
        num_large = large_groups.count()
        members = memberships.join(
            broadcast_if_small(large_groups, num_large), "group", "left"
        )
        small_group_members = broadcast_if_small(
            members.filter(col("crowd").isNull()), count
        )
        tiles = self.payloads.join(small_group_members, "id").withColumns(
            {
                "tile": col("group"),
                "label": col("id"),
                "weight": self.weight.cast("long"),
            }
            | {"host": lit(True), "turn": lit(0), "reported": lit(False)}
        )
        links = self._link(tiles.drop("crowd"), count, math.inf, prefilter).select(
            "id", "label"
        )
        if num_large:
            candidates = members.filter(col("crowd").isNotNull())
            candidates = (
                self._screened(candidates, prefilter) if prefilter else candidates
            )
            hubs = candidates.groupBy("group").agg(F.min("id").alias("hub"))
            hub_links = candidates.join(
                broadcast_if_small(hubs, num_large), "group"
            ).select("id", "hub")
            links = links.union(store(hub_links.distinct()))
        return _with_roots(connected_components(links))

    @stores_result
    def classes(
        self,
        memberships: DataFrame,
        split: Callable[[DataFrame], DataFrame],
        known_components: DataFrame | None = None,
    ) -> DataFrame:
        """Return the connected components of all links, merged with `known_components`.

        The result does not depend on `block_weight` or `patience`.

        `split` turns the memberships of oversized groups into smaller groups that preserve every
        linked pair. It adds the column `host`; two non-host members need not be compared.
        """
        components, pending = self._first_pass(memberships, known_components)
        if pending.isEmpty():
            return _with_roots(components)
        members = store(_unresolved_members(pending.distinct(), components))
        oversized = members.filter(col("outsiders") > CROWD).select("group", "id")
        if not oversized.isEmpty():
            unsplit = members.filter(col("outsiders") <= CROWD).select(*pending.columns)
            subgroups = store(_unresolved_groups(split(oversized), components))
            components, pending = self._within_blocks(
                subgroups, subgroups.count(), components, math.inf
            )
            members = store(
                _unresolved_members(pending.union(unsplit).distinct(), components)
            )
        if (
            not members.isEmpty()
            and not (cross_block_links := self._across_blocks(members)).isEmpty()
        ):
            components = connected_components(components.union(cross_block_links))
        return _with_roots(components)

    def _screened(self, members: DataFrame, prefilter: Prefilter) -> DataFrame:
        """Keep the `members` that may have a link within their group. `crowd` is the group size."""

        def filter_tile(tile: pa.Table) -> pa.Table:
            return tile.select(["group", "id"]).filter(prefilter(tile))

        fits = col("crowd") <= MOST_SCREENED
        to_filter, too_large = (
            members.filter(condition).select("group", "id")
            for condition in (fits, ~fits)
        )
        tiled = in_tiles(to_filter, ["group"], "id", SCREEN_BLOCK)
        tiled = store(
            tiled.select("group", "id", xxhash64("group", "low", "high").alias("tile"))
        )
        count = tiled.count()
        num_partitions = min(
            choose_num_partitions(tiled, count, TASK_MEMBERS), get_task_count(tiled)
        )
        with_payloads = sparse_join(self.payloads, tiled, "id", count).repartition(
            num_partitions, "tile"
        )
        return store(
            with_payloads.groupBy("tile")
            .applyInArrow(filter_tile, to_filter.schema)
            .union(too_large)
        )

    def _first_pass(
        self, memberships: DataFrame, known_components: DataFrame | None
    ) -> tuple[DataFrame, DataFrame]:
        members = _with_component_labels(
            memberships.withColumn("host", lit(True)), known_components
        )
        return self._within_blocks(
            members, memberships.count(), known_components, self.patience
        )

    def _within_blocks(
        self,
        members: DataFrame,
        count: int,
        known_components: DataFrame | None,
        patience: float,
    ) -> tuple[DataFrame, DataFrame]:
        """Run one pass and return the components, and the members of possibly unresolved groups."""
        with_payloads = sparse_join(self.payloads, members, "id", count)
        weighted = store(with_payloads.withColumn("weight", self.weight.cast("long")))
        labelled = self._link(
            _assign_blocks(weighted, self.block_weight, patience), count, patience
        )
        links = labelled.select("id", "label")
        pending = labelled.filter("reported").select("group", "id", "host", "weight")
        return (
            connected_components(
                links if known_components is None else links.union(known_components)
            ),
            pending,
        )

    def _across_blocks(self, members: DataFrame) -> DataFrame:
        tiles = store(_build_remaining_tiles(members, self.block_weight))
        count = tiles.count()
        with_payloads = sparse_join(self.payloads, tiles, "id", count)
        return self._link(with_payloads, count, math.inf).select("id", "label")

    def _link(
        self,
        tiles: DataFrame,
        count: int,
        patience: float,
        prefilter: Prefilter | None = None,
    ) -> DataFrame:
        """Link rows within each tile and return those with a new `label` or the `reported` flag.

        `count` is the approximate number of input rows.
        """
        schema = tiles.select(
            "group", "id", "host", "weight", "reported", "label"
        ).schema
        build_predicate = self.test
        batch_weight = BLOCKS_AT_ONCE * self.block_weight

        def link_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in _batch_by_tile(batches, batch_weight):
                if prefilter and not len(table := table.filter(prefilter(table))):
                    continue
                tile, old_labels, host = (
                    table[name].to_numpy() for name in ("tile", "label", "host")
                )
                labels = merge_labels(
                    tile, old_labels, build_predicate(table), host, patience
                )
                result = table.select(schema.names[:-1]).append_column(
                    "label", pa.array(labels)
                )
                should_emit = (labels != old_labels) | table["reported"].to_numpy()
                yield from result.filter(should_emit).to_batches()

        num_partitions = min(
            choose_num_partitions(tiles, count, TASK_MEMBERS), get_task_count(tiles)
        )
        partitioned = tiles.repartition(num_partitions, "tile")
        ordered = partitioned.sortWithinPartitions("tile", desc("host"), "turn", "id")
        return store(ordered.mapInArrow(link_partition, schema))
