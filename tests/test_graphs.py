"""Tests for outage correlation and root cause ranking against brute-force implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import pytest

from tests.support import row_multiset, expected, to_tuples, extract_template
from tripline import jobs
from tripline.operators.graphs import connected_components
from tripline.operators.records import read_records
from tripline.plans.diagnosis.outages import find_outages


def read_errors(data_dir: str) -> list[tuple]:
    """Return (arrived_at, msg_id, producer_id, template) for each error, in arrival order."""
    return sorted(
        (
            row["arrived_at"],
            row["msg_id"],
            row["producer_id"],
            extract_template(row["message"]),
        )
        for row in expected("topic_records", data_dir).to_pylist()
        if (row["log_level"] or "").upper() == "ERROR"
    )


def reference_components(nodes, edges) -> set[frozenset]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        smaller, larger = sorted((components[a], components[b]), key=len)
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(members)
        for members in {id(c): c for c in components.values()}.values()
    }


def expected_outages(data_dir: str, gap_seconds: int, min_errors: int) -> Counter:
    errors, edges = read_errors(data_dir), []
    for index, first in enumerate(errors):
        for second in errors[index + 1 :]:
            if (second[0] - first[0]).total_seconds() > gap_seconds:
                break
            if any(
                first[key] is not None and first[key] == second[key] for key in (2, 3)
            ):
                edges.append((first, second))
    outages = Counter()
    for component in reference_components(errors, edges):
        times, ids, *keys = zip(*component)
        if len(component) >= min_errors:
            distinct_counts = [len(set(values) - {None}) for values in keys]
            outages[
                (min(ids), min(times), max(times), len(component), *distinct_counts)
            ] += 1
    return outages


@pytest.mark.parametrize("chunk_edges", [150, 10_000])
def test_connected_components_on_path_star_and_random_graphs(spark, chunk_edges):
    rng = Random(0)
    path_edges = list(pairwise(range(500)))
    star_edges = [(1_000, leaf) for leaf in range(1_001, 1_300)]
    random_edges = [(rng.randint(-400, -1), rng.randint(-400, -1)) for _ in range(300)]
    edges = [
        (a, b) for a, b in path_edges + star_edges + random_edges + star_edges if a != b
    ]
    components = defaultdict(set)
    edges_df = spark.createDataFrame(edges, "a long, b long").repartition(8, "a", "b")
    for node, component_id in connected_components(edges_df, chunk_edges).collect():
        components[component_id].add(node)
    assert set(map(frozenset, components.values())) == reference_components(
        set().union(*edges), edges
    )
    assert all(component_id in nodes for component_id, nodes in components.items())


def test_outages_match_reference(spark, given_dir):
    assert row_multiset(jobs.correlate_outages(spark, given_dir)) == expected_outages(
        given_dir, 60, 10
    )


def test_outages_match_reference_for_edge_cases_and_single_errors(spark, odd_dir):
    assert row_multiset(
        find_outages(read_records(spark, odd_dir), 60, 1)
    ) == expected_outages(odd_dir, 60, 1)


def test_root_cause_ranking_matches_reference_pagerank(spark, data_dir):
    latest_by_producer, weights = {}, Counter()
    for time, _, producer, template in read_errors(data_dir):
        if producer is not None and template is not None:
            prev_time, prev_template = latest_by_producer.get(
                producer, (time, template)
            )
            if prev_template != template and (time - prev_time).total_seconds() <= 60:
                weights[template, prev_template] += 1
            latest_by_producer[producer] = time, template
    outgoing, incoming = Counter(), Counter()
    for (source, target), weight in weights.items():
        outgoing[source] += weight
        incoming[target] += weight
    nodes = outgoing.keys() | incoming.keys()
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        contributions = dict.fromkeys(
            nodes, sum(scores[n] for n in nodes if not outgoing[n]) / len(nodes)
        )
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / outgoing[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }

    ranking = to_tuples(jobs.root_cause_ranking(spark, data_dir).toArrow())
    assert sorted(row[:2] for row in ranking) == sorted(
        (node, incoming[node]) for node in nodes
    )
    assert {template: score for template, _, score in ranking} == pytest.approx(
        scores, rel=1e-9
    )
