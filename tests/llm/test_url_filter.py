"""Tests for URL verdicts against plain string matching, and link scores against a linear solver.

All hosts and pages are synthetic test data.
"""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    index_by_id,
    documents,
    read_input_rows,
    lower_ascii,
    with_conflicting_columns,
)
from tests.support import row_multiset
from tripline.llm.link_graph import host_links, propagate_trust
from tripline.llm.queries import URL_RULES, url_verdicts
from tripline.llm.url_filter import BLOCKED_WORDS, filter_urls, create_rules_table

PAGES_SCHEMA = "page_id bigint, url string, html string"


def classify_unlinked_url(url: str | None) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host, matching_rules = lower_ascii(host), []
    for rule in URL_RULES:
        domain, _, path_prefix = rule.partition("/")
        if f".{host}".endswith(f".{domain}") and path.startswith(f"/{path_prefix}"):
            matching_rules.append(rule)
    rule = max(matching_rules, key=len, default=None)
    hostname_verdict = (
        "block" if set(re.split("[^a-z]+", host)) & set(BLOCKED_WORDS) else "allow"
    )
    return host, path, rule, URL_RULES.get(rule, hostname_verdict)


def test_filter_urls_handles_edge_cases(spark):
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "http:///en/",
        "http://example.com",
        "x://com/",
    ]
    urls += [
        "HTTP://WWW.Example.COM/en/a?b#c",
        "http://a.www.example.com/en/",
        "http://É.net/es/",
    ]
    urls += [
        "http://awww.example.com/en/",
        "http://badexample.com/en/",
        "http://example.com/EN/",
    ]
    urls += [
        "http://example.com?/en/",
        "http://a.net#/es/",
        "http://example.com:80/en/",
    ]
    urls += ["http://a.org/?u=http://a.net/es/", "http://a.net/fr/\n" + "x" * 100_000]
    urls += [
        "http://best-casino.org/",
        "http://roads.org/",
        "http://u@a.net/fr",
        "http://.net/es/",
    ]
    rows = [
        (n % 20 or None, url, "<a " * 30_000 if n % 2 else None)
        for n, url in enumerate(urls)
    ]
    pages = with_conflicting_columns(
        documents(spark, rows * 2, PAGES_SCHEMA), "host", "rule", "verdict", "source"
    )
    actual = filter_urls(pages, create_rules_table(spark, URL_RULES)).drop(
        "trust", "distrust"
    )
    assert row_multiset(actual) == Counter(
        (page_id, *classify_unlinked_url(url)) for page_id, url, _ in rows * 2
    )


def test_host_links_extracts_only_anchors_to_other_hosts(spark):
    html = """<A class=x HREF='HTTPS://B.test/x'> <a href="//b.test"> <a\nhref=http://c.test?q>
        <a href="/local"> <a href="http://a.test/"> <a href="mailto:x@d.test">
        <a data-href="//e.test"> <link href="//f.test">
        <!-- <a href="//g.test"> --> <script>'<a href="//h.test">'</script>"""
    pages = documents(
        spark, [(1, "http://a.test/", html)] * 2 + [(2, None, html)], PAGES_SCHEMA
    )
    assert row_multiset(host_links(pages)) == Counter(
        [("a.test", "b.test", 2), ("a.test", "c.test", 2)]
    )


def test_scores_satisfy_pagerank_equations(spark):
    rng, weights = Random(6), np.zeros((120, 120))
    weights[1:, 0] = weights[3, 4:] = 1
    for _ in range(200):
        weights[tuple(rng.sample(range(120), 2))] += rng.randint(1, 5)
    edges = [
        (str(src), str(dst), int(weights[src, dst]))
        for src, dst in zip(*weights.nonzero())
    ]
    links = documents(spark, edges, "source string, target string, weight bigint")
    seeds = [
        ("3", True),
        ("4", True),
        ("4", True),
        ("0", True),
        ("0", False),
        (None, True),
    ]
    seeds = documents(spark, seeds, "host string, trusted boolean")
    scores = index_by_id(
        propagate_trust(links, seeds, damping=0.5, tolerance=1e-4), "host"
    )
    for name, matrix, seed_nodes in [
        ("trust", weights, [3, 4]),
        ("distrust", weights.T, [0]),
    ]:
        transition_matrix = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(120) - 0.5 * transition_matrix.T, np.isin(range(120), seed_nodes)
        )
        actual = [scores.get(str(host), {name: 0})[name] for host in range(120)]
        assert actual == pytest.approx(expected, abs=3e-4)


def test_blocks_hosts_linking_to_blocked_host_unless_trusted_or_allowlisted(spark):
    links = {
        "feeder.org": ["bad.test"],
        "feeder-of-feeder.org": ["feeder.org"],
        "reporter.org": ["bad.test"],
        "portal.com": ["reporter.org"],
        "allowed.com": ["bad.test"],
        "bad.test": ["victim.org"],
        "victim.org": [],
    }
    rows = [
        (
            page_id,
            f"http://{host}/",
            "".join(f'<a href="http://{target}/">' for target in targets),
        )
        for page_id, (host, targets) in enumerate(links.items())
    ]
    rules = [
        ("com/", "allow"),
        ("bad.test/", "block"),
        ("bad.test/", "allow"),
        (None, "block"),
    ]
    rules = documents(spark, [*rules, ("org/", None)], "rule string, verdict string")
    blocked_df = filter_urls(documents(spark, rows, PAGES_SCHEMA), rules).where(
        "verdict = 'block'"
    )
    assert set(index_by_id(blocked_df, "host")) == {
        "bad.test",
        "feeder.org",
        "feeder-of-feeder.org",
    }


def test_filter_urls_handles_empty_input(spark):
    assert filter_urls(
        documents(spark, [], PAGES_SCHEMA), create_rules_table(spark, {})
    ).isEmpty()


def test_url_verdicts_matches_reference_on_input_dataset(spark, given_dir):
    assert row_multiset(
        url_verdicts(spark, given_dir).drop("trust", "distrust")
    ) == Counter(
        (page["page_id"], *classify_unlinked_url(page["url"]))
        for page in read_input_rows(given_dir, "pages")
    )
