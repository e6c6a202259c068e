"""TrustRank and Anti-TrustRank scores over the host link graph.

Good sites rarely link to bad ones, so trust propagates along links from trusted seeds (Gyongyi et
al., 2004), and distrust propagates in reverse from blocked seeds (Krishnan and Raj, 2006).
"""

from __future__ import annotations

import string
from functools import reduce
from math import ceil, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.operators.joins import HotKeys, salted_join
from tripline.sources.scratch import materialize, materialize_with_metrics

# Captures the host of an anchor with an absolute or protocol-relative (`//`) URL. Comments, scripts
# and styles match without capturing a host, which skips any anchors inside them.
_LINK_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(?:script|style)\b.*?(?:</(?:script|style)|\z)"
    r"|a(?=\s)[^<>]*?\shref\s*+=\s*+[\"']?\s*+(?:https?:)?//([^/?#\"'\s<>]++))"
)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Return the lowercased host, from the first `://` to `/`, `?` or `#`, or an empty string."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Return the path, from the end of the host to `?` or `#`, or an empty string."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def host_links(pages: DataFrame) -> DataFrame:
    """Build `source` to `target` host edges without self-loops. `weight` counts linking pages."""
    targets = F.transform(
        F.regexp_extract_all("html", F.lit(_LINK_PATTERN), 1), lower_ascii
    )
    return (
        pages.select(extract_host(F.col("url")).alias("source"), "html")
        .select("source", F.explode(F.array_distinct(targets)).alias("target"))
        .where("source != '' AND target != '' AND source != target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def _transition_weights(links: DataFrame, damping: float) -> DataFrame:
    """Compute the damped `share` of trust (`forward`) or distrust from `host` to `receiver`."""
    bidirectional_edges = materialize(
        links.selectExpr(
            "stack(2, true, source, target, false, target, source) AS (forward, host, receiver)",
            "weight",
        )
    )
    totals = bidirectional_edges.groupBy("forward", "host").agg(
        F.sum("weight").alias("total")
    )
    return materialize(
        salted_join(bidirectional_edges, totals, ["forward", "host"]).selectExpr(
            "forward", "host", "receiver", f"{damping}D * weight / total AS share"
        )
    )


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute `trust` and `distrust` for each `host` reached from a seed.

    `seeds` has a `host` and a `trusted` flag; a host with conflicting flags is treated as blocked.
    Each score solves x = seeds + damping * links * x. This is personalised PageRank, scaled so
    that each seed contributes 1 and thresholds are comparable across graphs.

    Each iteration propagates only the previous delta, using one join and one aggregation for both
    scores. Iteration stops when the delta is at most `tolerance` for every host, or when its total
    is at most `tolerance` times the seed mass.
    """
    transitions = _transition_weights(links, damping)
    hot_keys = HotKeys(transitions, ["forward", "host"])
    deltas = [
        materialize(
            seeds.where("host IS NOT NULL AND trusted IS NOT NULL")
            .groupBy("host")
            .agg(F.bool_and("trusted").alias("forward"))
            .select("forward", "host", F.lit(1.0).alias("mass"))
        )
    ]
    for _ in range(ceil(log(tolerance, damping))):
        contributions = hot_keys.join(transitions, deltas[-1]).groupBy(
            "forward", "receiver"
        )
        delta, (max_delta,) = materialize_with_metrics(
            contributions.agg(F.expr("sum(share * mass)")).toDF(
                "forward", "host", "mass"
            ),
            F.max("mass"),
        )
        deltas.append(delta)
        if (max_delta or 0) <= tolerance:
            break
    return (
        reduce(DataFrame.union, deltas)
        .groupBy("host")
        .agg(
            F.expr("sum(if(forward, mass, 0))").alias("trust"),
            F.expr("sum(if(forward, 0, mass))").alias("distrust"),
        )
    )
