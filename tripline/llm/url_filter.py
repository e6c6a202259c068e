"""URL filtering by longest matching rule, with host reputation as the fallback."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm.link_graph import (
    host_links,
    extract_host,
    lower_ascii,
    extract_path,
    propagate_trust,
)
from tripline.operators.joins import join_small_table
from tripline.sources.scratch import materialize

# Hostname tokens that indicate adult, gambling, pharmacy or spam sites. Only whole tokens match.
BLOCKED_WORDS = tuple("ads adult bets casino pills poker porn spam viagra xxx".split())


def create_rules_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """A few rules as a table. A key is a host and a path, as in `example.com/en/`."""
    keys, values = (
        F.lit(list(x)).cast("array<string>") for x in (verdicts, verdicts.values())
    )
    entries = F.explode(F.map_from_arrays(keys, values))
    return spark.range(1, numPartitions=1).select(entries.alias("rule", "verdict"))


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the `rules` for each `host` and its parent domains, omitting hosts with none."""
    rule_host = F.substring_index("rule", "/", 1)
    path = F.substring("rule", F.length(rule_host) + 1, F.length("rule"))
    # Field order sets precedence: structs sort by length, then "block" after "allow".
    ranked = F.struct(
        F.length("rule").alias("length"), "verdict", "rule", path.alias("path")
    )
    by_domain = rules.where(
        "rule IS NOT NULL AND verdict IN ('allow', 'block')"
    ).select(lower_ascii(rule_host).alias("domain"), ranked.alias("ranked"))
    num_labels = "size(split(host, '[.]'))"
    domains = f"explode(transform(sequence(1, {num_labels}), n -> substring_index(host, '.', -n)))"
    matched = join_small_table(
        hosts.selectExpr("host", f"{domains} domain"), by_domain, ["domain"]
    )
    return matched.groupBy("host").agg(F.collect_set("ranked").alias("rules"))


def _longest_matching_rule(path: Column) -> Column:
    return F.array_max(F.filter("rules", lambda rule: F.startswith(path, rule.path)))


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    seeds: DataFrame | None = None,
    blocked_words: Sequence[str] = BLOCKED_WORDS,
    max_distrust: float = 0.2,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `trust` and `distrust` for each page.

    `rules` has a `rule` such as `example.com/en/` and its `verdict`, `allow` or `block`. A rule
    matches by path prefix on its host and all subdomains. The longest match wins, and `block` wins
    ties. A page with no matching rule is blocked if its host's distrust exceeds both its trust
    and `max_distrust`; see `propagate_trust`.

    Trust is seeded from hosts whose root path is allowed by a rule. Distrust is seeded from hosts
    whose root path is blocked or whose name contains a token in `blocked_words`. `seeds` can supply
    additional hosts of either kind.

    A URL that is null or lacks `://` gets an empty host and path and is allowed. Null HTML has no
    links, and long HTML is not truncated. IDs are passed through, and rows are not deduplicated.
    Extra columns and rules with nulls or unknown verdicts are ignored. Empty input returns no rows.
    """
    url = F.col("url")
    parsed = pages.select(
        "page_id", extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    links = materialize(host_links(pages))
    hostnames = parsed.select("host").union(links.select("target")).where("host != ''")
    hostnames = materialize(hostnames.distinct())
    hosts = materialize(
        hostnames.join(_rules_by_host(hostnames, rules), "host", "left")
    )

    blocklist = F.lit(list(blocked_words)).cast("array<string>")
    has_blocked_word = F.arrays_overlap(F.split("host", "[^a-z]+"), blocklist)
    trusted = F.when(has_blocked_word, False).otherwise(
        _longest_matching_rule(F.lit("/")).verdict == "allow"
    )
    all_seeds = hosts.select("host", trusted.alias("trusted"))
    if seeds is not None:
        all_seeds = all_seeds.union(seeds.select(lower_ascii(F.col("host")), "trusted"))
    reputation = materialize(
        hosts.join(propagate_trust(links, all_seeds), "host", "left")
    )

    distrusted = F.col("distrust") > F.greatest("trust", F.lit(max_distrust))
    fallback_verdict = F.when(distrusted, "block").otherwise("allow")
    return (
        join_small_table(parsed, reputation, ["host"], "left")
        .fillna({"trust": 0.0, "distrust": 0.0})
        .withColumn("longest", _longest_matching_rule(F.col("path")))
        .withColumn("verdict", F.coalesce("longest.verdict", fallback_verdict))
        .select(
            "page_id", "host", "path", "longest.rule", "verdict", "trust", "distrust"
        )
    )
