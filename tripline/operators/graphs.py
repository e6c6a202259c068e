"""Iterative graph algorithms built on joins and aggregations, materialized to truncate lineage."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.operators.joins import HotKeys, rows_per_task, salted_join
from tripline.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_ITERATIONS_PER_WRITE = 5
_CHUNK_EDGES = 500_000


def _follow_chain_locally(edges: DataFrame, start: int) -> DataFrame:
    """Traverse the chain in a single task. Used by `follow_chain` when the edges fit one chunk."""

    def traverse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        successors, path = {}, [start]
        for batch in batches:
            successors.update(zip(batch["node"].to_pylist(), batch["next"].to_pylist()))
        while path[-1] in successors:
            path.append(successors[path[-1]])
        yield pa.record_batch({"node": path})

    return edges.repartition(1).mapInArrow(traverse, "node bigint")


def follow_chain(
    edges: DataFrame, start: int, chunk_edges: int | None = None
) -> DataFrame:
    """Return every `node` reachable from `start`, where `edges` maps each `node` to its `next`.

    The edges must be acyclic. This uses pointer jumping: in the forward pass, each level doubles
    the jump length and keeps only the nodes that a jump lands on. A level with at most
    `chunk_edges` edges is traversed in a single task. The backward pass fills in each level's
    midpoints. A chain of length n takes at most log2(n) levels.
    """
    spark = edges.sparkSession
    start_df = spark.range(start, start + 1, numPartitions=1).toDF("node")
    metrics = F.count("*"), F.max(F.when(F.col("node") == start, F.col("next")))
    jumps = edges.select("node", "next")
    levels = []
    prev_target = None
    num_edges, target = jumps.agg(*metrics).first()
    while target != prev_target and num_edges > (chunk_edges or rows_per_task(spark)):
        levels.append(jumps)
        prev_target = target
        jumps, (num_edges, target) = materialize_with_metrics(
            jumps.join(start_df.union(jumps.select("next")).distinct(), "node", "semi")
            .join(jumps.toDF("next", "beyond"), "next", "left")
            .selectExpr("node", "coalesce(beyond, next) AS next"),
            *metrics,
        )
    visited = start_df if target == prev_target else _follow_chain_locally(jumps, start)
    for jumps in reversed(levels):
        path_edges = jumps.join(visited, "node", "semi")
        visited = path_edges.select(F.explode(F.array("node", "next")).alias("node"))
    return visited.distinct() if levels else visited


def _find_local_roots(edges: DataFrame, seed: int, chunk_edges: int) -> DataFrame:
    """Map each `node` to its `root`, the connected node of lowest `rank` within the same chunk."""

    def contract_chunk(chunk: pa.Table) -> pa.RecordBatch:
        a, b, rank_a, rank_b = (column.to_numpy() for column in chunk.columns)
        ranks, first_idx, endpoints = np.unique(
            [rank_a, rank_b], return_index=True, return_inverse=True
        )
        nodes = np.concatenate([a, b])[first_idx]
        parent = np.arange(len(ranks))
        endpoints = endpoints.reshape(2, -1)
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while (parent != (grandparent := parent[parent])).any():
                parent = grandparent
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return pa.record_batch(
            {"node": nodes, "root": nodes[parent], "rank": ranks[parent]}
        )

    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            buffer = pa.Table.from_batches(
                [*(buffer.to_batches() if buffer else ()), batch]
            )
            while len(buffer) >= chunk_edges:
                yield contract_chunk(buffer[:chunk_edges])
                buffer = buffer[chunk_edges:]
        if buffer:
            yield contract_chunk(buffer)

    ranked = edges.selectExpr("a", "b", f"xxhash64(a, {seed})", f"xxhash64(b, {seed})")
    return ranked.mapInArrow(find_roots, "node bigint, root bigint, rank bigint")


def connected_components(
    edges: DataFrame, chunk_edges: int = _CHUNK_EDGES
) -> DataFrame:
    """Assign a `component` to each `node` linked to another by the undirected edges `a`-`b`.

    A component is identified by one of its nodes. This uses randomised contraction (Boegeholz,
    Brand and Todor, 2020): each iteration merges every node into the lowest-ranked node it is
    connected to within a chunk, shrinking the graph by a constant factor regardless of its
    diameter. A task holds one chunk of at most `chunk_edges` distinct edges at a time. Iteration
    stops once all edges fit in a single chunk.
    """
    mappings = []
    for iteration in count():
        edges, num_edges = materialize_with_count(
            edges.where("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        chunks = edges.coalesce(max(ceil(num_edges / chunk_edges), 1))
        roots = materialize(_find_local_roots(chunks, iteration, chunk_edges))
        if num_edges <= chunk_edges:
            break
        mapping = materialize(
            roots.groupBy("node").agg(F.min_by("root", "rank").alias("component"))
        )
        mappings.append(mapping)
        edges = salted_join(roots, mapping.toDF("root", "a"), ["root"])
        edges = edges.join(mapping.toDF("node", "b"), "node")
    components = roots.selectExpr("node", "root AS component")
    for mapping in reversed(mappings):
        joined = salted_join(
            mapping, components.toDF("component", "final"), ["component"], "left"
        )
        components = joined.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return materialize(components) if mappings else components


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank `score` of each `node`.

    `edges` has string columns `source` and `target`, and a `weight`. Scores start uniform and sum
    to 1. A dangling node (no outgoing edges) distributes its score across all nodes.

    Each score is the sum of incoming edge contributions and a uniform base score. The base score
    is stored in a virtual node that has the summed edges of all other nodes. Each iteration is
    then a single join and aggregation, with no global sum to wait for.
    """
    virtual_node, prefix = "*", "="
    endpoints = edges.selectExpr("source AS name", "weight").union(
        edges.selectExpr("target", "NULL")
    )
    nodes = materialize(
        endpoints.groupBy("name").agg(F.sum("weight").alias("outgoing"))
    )
    num_nodes = max(nodes.count(), 1)
    normalized_edges = salted_join(
        edges, nodes.toDF("source", "outgoing"), ["source"]
    ).selectExpr(
        f"'{prefix}' || source AS node",
        f"'{prefix}' || target AS target",
        f"{damping}D * weight / outgoing AS share",
    )
    teleport_edges = nodes.selectExpr(
        f"'{prefix}' || name",
        f"'{virtual_node}'",
        f"(1 - nvl2(outgoing, {damping}D, 0)) / {num_nodes}",
    )
    transitions = materialize(
        normalized_edges.union(teleport_edges)
        .withColumn("node", F.explode(F.array("node", F.lit(virtual_node))))
        .groupBy("node", "target")
        .agg(F.sum("share").alias("share"))
    )
    hot_keys = HotKeys(transitions, ["node"])
    contribs = edges.sparkSession.sql(
        f"SELECT '{virtual_node}' AS node, 1D / {num_nodes} AS part"
    )
    for iteration in range(iterations):
        if iteration % _ITERATIONS_PER_WRITE == 0:
            contribs = materialize(contribs)
        inflow = F.expr("sum(share * part)")
        contribs = (
            hot_keys.join(transitions, contribs)
            .groupBy("target")
            .agg(inflow)
            .toDF("node", "part")
        )
    contribs = materialize(contribs)
    base_score = contribs.where(F.col("node") == virtual_node).select("part").scalar()
    return (
        nodes.selectExpr("name", f"'{prefix}' || name AS node")
        .join(contribs, "node", "left")
        .select("name", F.coalesce("part", F.lit(0)) + base_score)
        .toDF("node", "score")
    )
