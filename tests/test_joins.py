"""Tests that salted, size-aware broadcast and interval joins match plain joins."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import row_multiset, get_physical_plan
from tripline.operators.joins import join_intervals, join_small_table, salted_join


@pytest.fixture
def tables(spark):
    """Return a skewed DataFrame, where half the rows share one join key, and a lookup table.

    Automatic broadcast joins and AQE partition coalescing are disabled in their session.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(6_000).selectExpr(
        "id", "nullif(if(id % 2 = 0, 0, id % 500), 7) AS key"
    )
    return skewed_df, session.range(400).selectExpr("id AS key", "id * 2 AS value")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_reduces_skew_and_preserves_results(tables, how):
    skewed_df, lookup_df = tables
    joined_df = salted_join(skewed_df, lookup_df, ["key"], how)
    assert row_multiset(joined_df) == row_multiset(
        skewed_df.join(lookup_df, "key", how)
    )
    assert (
        max(
            count
            for _, count in row_multiset(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < 1_500
    )


@pytest.mark.parametrize("max_bytes, is_broadcast", [(1_000_000, True), (100, False)])
def test_only_small_tables_are_broadcast(tables, max_bytes, is_broadcast):
    skewed_df, lookup_df = tables
    joined_df = join_small_table(skewed_df, lookup_df, ["key"], max_bytes=max_bytes)
    assert row_multiset(joined_df) == row_multiset(skewed_df.join(lookup_df, "key"))
    assert ("SortMergeJoin" not in get_physical_plan(joined_df)) == is_broadcast


def test_interval_join_handles_any_interval_length(spark):
    events = spark.range(-14, 15).selectExpr(
        "timestamp_seconds(sign(id) * pow(6, abs(id))) AS time"
    )
    intervals = spark.range(-1, 15).selectExpr(
        "timestamp_seconds(-id % 3 * 6) AS since",
        "timestamp_seconds(pow(6, nullif(id, 4))) AS until",
    )
    expected_df = events.join(intervals, F.expr("time BETWEEN since AND until"))
    assert row_multiset(
        join_intervals(events, "time", intervals, "since", "until")
    ) == row_multiset(expected_df)


def test_duplicate_rows_are_salted_when_lookup_is_too_large_to_broadcast(tables):
    skewed_df, lookup_df = tables
    joined_df = join_small_table(
        skewed_df.select("key"), lookup_df, ["key"], max_bytes=0
    )
    assert row_multiset(joined_df) == row_multiset(
        skewed_df.select("key").join(lookup_df, "key")
    )
    assert (
        max(
            count
            for _, count in row_multiset(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < 1_500
    )
