"""Connected components of a pairwise predicate evaluated within groups of any size.

Candidate pairs are never materialized. Members are collected into tiles of bounded weight, and a
task emits only a spanning forest per tile. A group that fits in one tile needs no further work.
Larger groups are hash-partitioned into slightly overlapping blocks, which connects a cluster of
near-duplicates in linear time. Only unmatched nodes, those still outside their group's largest
component, are then compared against every block. No edge that affects the components is missed,
and only unmatched nodes incur superlinear work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.llm.memory import Batches, map_batches
from tripline.operators.graphs import connected_components
from tripline.operators.joins import salted_join
from tripline.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Given a member's index and candidate indices in a tile, returns a mask of the linked candidates.
LinkTest = Callable[[int, np.ndarray], np.ndarray]


def _spanning_forest(size: int, is_linked: LinkTest) -> Iterator[tuple[int, int]]:
    """Yield (root, member) edges for each component. Visited members are not tested again."""
    unvisited = np.arange(size)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_adjacent = is_linked(frontier.pop(), unvisited)
            frontier.extend(unvisited[is_adjacent])
            yield from ((root, member) for member in unvisited[is_adjacent])
            unvisited = unvisited[~is_adjacent]


def _test_tiles(
    assignments: DataFrame, make_link_test: Callable[[pa.StructArray], LinkTest]
) -> DataFrame:
    """Return spanning forest edges (`a`, `b`) for the `node` and `payload` rows of each `tile`."""

    def find_edges(batches: Batches) -> Batches:
        for batch in batches:
            edges = []
            for tile in batch["members"]:
                nodes, payloads = tile.values.flatten()
                nodes = nodes.to_numpy()
                forest = _spanning_forest(len(nodes), make_link_test(payloads))
                edges.extend((nodes[root], nodes[member]) for root, member in forest)
            a, b = np.array(edges, np.int64).reshape(-1, 2).T
            yield pa.record_batch({"a": a, "b": b})

    # Repartition first: map-side aggregation with collect_list would not shrink the shuffle.
    tiles = assignments.repartition("tile").groupBy("tile")
    members = tiles.agg(F.collect_list(F.struct("node", "payload")).alias("members"))
    return map_batches(members.select("members"), find_edges, "a bigint, b bigint")


def _assign_block_tiles(block_members: DataFrame) -> DataFrame:
    """Assign a tile per block, copying 1 in 8 nodes to a random block, and deduplicate tiles."""
    overlap_block = "if(pmod(xxhash64(node, 1), 8) = 0, pmod(xxhash64(node, grp, 2), blocks), block)"
    return (
        block_members.selectExpr(
            "grp",
            "node",
            f"explode(array_distinct(array(block, {overlap_block}))) block",
        )
        .groupBy("grp", "block")
        .agg(F.sort_array(F.collect_list("node")).alias("nodes"))
        .select("nodes")
        .distinct()
        .select(F.xxhash64("nodes").alias("tile"), "nodes")
        .select("tile", F.explode("nodes").alias("node"))
    )


def _assign_unmatched_tiles(
    block_members: DataFrame, components: DataFrame, block_weight: int
) -> DataFrame | None:
    """Assign a tile per (block, unmatched block) pair in large groups; None if all nodes matched."""
    labelled_df = materialize(
        block_members.where("blocks > 1")
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    unresolved_groups, num_unresolved = materialize_with_count(
        labelled_df.groupBy("grp", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("grp")
        .agg(
            F.max(F.struct("weight", "component"))["component"].alias("largest"),
            F.ceil((F.sum("weight") - F.max("weight")) / block_weight).alias(
                "stray_blocks"
            ),
        )
        .where("stray_blocks > 0")
    )
    if not num_unresolved:
        return None
    member_tiles = (
        "transform(sequence(0L, stray_blocks - 1), row -> xxhash64(grp, row, block))"
    )
    unmatched_block = "pmod(xxhash64(node, 3), stray_blocks)"
    unmatched_tiles = f"transform(sequence(0L, blocks - 1), col -> xxhash64(grp, {unmatched_block}, col))"
    tiles = f"array_union({member_tiles}, if(component = largest, array(), {unmatched_tiles}))"
    assignments = salted_join(labelled_df, unresolved_groups, ["grp"]).selectExpr(
        f"explode({tiles}) tile", "node"
    )
    return materialize(assignments)


def linked_components(
    members: DataFrame,
    payloads: DataFrame,
    make_link_test: Callable[[pa.StructArray], LinkTest],
    block_weight: int,
) -> DataFrame:
    """Return the `component` of each `node` linked to another member of one of its groups.

    `members` has a row per `grp` and `node`, with a positive `weight`, and should be cheap to scan.
    `payloads` has each node's `payload`. `make_link_test` builds a symmetric predicate from a tile's
    payloads. A tile's total weight is at most about twice `block_weight`.
    """
    groups, (max_blocks,) = materialize_with_metrics(
        members.groupBy("grp")
        .agg(
            F.count("*").alias("size"),
            F.ceil(F.sum("weight") / block_weight).alias("blocks"),
        )
        .where("size > 1")
        .drop("size"),
        F.max("blocks"),
    )
    block = F.pmod(F.xxhash64("node", "grp"), F.col("blocks"))
    block_members = materialize(
        salted_join(members, groups, ["grp"]).withColumn("block", block)
    )
    edges = _test_tiles(
        _assign_block_tiles(block_members).join(payloads, "node"), make_link_test
    )
    components = connected_components(edges)
    assignments = (
        _assign_unmatched_tiles(block_members, components, block_weight)
        if (max_blocks or 0) > 1
        else None
    )
    if assignments is None:
        return components
    edges = _test_tiles(salted_join(assignments, payloads, ["node"]), make_link_test)
    return connected_components(edges.union(components))
