"""Funnels, sessions and reach from activity messages, which a crawler may heavily skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.messages import CARTED, PURCHASED, VIEWED
from tripline.functions.times import utc_date
from tripline.operators.joins import salted_join
from tripline.operators.sessions import to_spans, roll_up_spans, with_session_start
from tripline.plans.shop.fields import parse_activities
from tripline.sources.datasets import read_table
from tripline.sources.scratch import materialize, new_scratch_path
from tripline.sources.table import Step, Table

# 2 ** 14 registers: at most 16 kB per sketch, for a standard error of 0.8 percent.
_SKETCH_BITS = 14


def count_funnel(logs: DataFrame) -> DataFrame:
    """Count the users who viewed each product, then added it to the cart, then purchased it.

    Only the first view and last purchase per user and product are needed, and both are simple
    aggregates. Joining them to the add-to-cart events avoids sorting each user's history.
    """
    keys = ["product_id", "user_id"]

    def get_ts(action: str) -> Column:
        return F.when(F.col("action") == action, F.col("log_ts"))

    # Each key gets one row for all its views and purchases, plus one per add-to-cart timestamp.
    steps = materialize(
        parse_activities(logs)
        .groupBy(*keys, get_ts(CARTED).alias("carted_at"))
        .agg(
            F.min(get_ts(VIEWED)).alias("viewed_at"),
            F.max(get_ts(PURCHASED)).alias("sold_at"),
        )
    )
    funnel_bounds = steps.dropna(subset="viewed_at").drop("carted_at")
    cart_events = steps.dropna(subset="carted_at").select(*keys, "carted_at")
    conversions = (
        salted_join(cart_events, funnel_bounds, keys)
        .where("carted_at >= viewed_at")
        .groupBy(*keys)
        .agg(F.bool_or(F.expr("sold_at >= carted_at")).alias("bought"))
        .groupBy("product_id")
        .agg(F.count("*").alias("carters"), F.count_if("bought").alias("buyers"))
    )
    viewers = steps.groupBy("product_id").agg(F.count("viewed_at").alias("viewers"))
    return viewers.join(conversions, "product_id", "left").fillna(
        0, ["carters", "buyers"]
    )


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the view, cart and purchase funnel for each product in the stored logs.

    Returns one row per `product_id` with counts of distinct `viewers`, viewers who then added it
    to the cart (`carters`), and those who went on to purchase it (`buyers`).
    """
    return count_funnel(read_table(spark, data_dir, "all_logs"))


def build_sessions(logs: DataFrame, gap_seconds: int = 1_800) -> DataFrame:
    """Sessionize each user's activity, splitting on inactivity longer than `gap_seconds`."""
    actions = {"views": VIEWED, "carts": CARTED, "purchases": PURCHASED}
    counts = [
        F.count_if(F.col("action") == action).alias(name)
        for name, action in actions.items()
    ]
    spans = materialize(
        to_spans(
            parse_activities(logs),
            ["user_id", "product_id"],
            "log_ts",
            gap_seconds,
            *counts,
        )
    )
    session_starts = with_session_start(
        roll_up_spans(spans, ["user_id"]), ["user_id"], gap_seconds
    )
    return (
        salted_join(
            spans, session_starts.drop("first_at", "last_at"), ["user_id", "bucket"]
        )
        .groupBy("user_id", "started_at")
        .agg(
            F.max("last_at").alias("ended_at"),
            *(F.sum(name).alias(name) for name in actions),
            F.count_distinct("product_id").alias("products"),
        )
    )


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build user sessions from the stored logs with a 30-minute inactivity timeout.

    Returns one row per session with `user_id`, `started_at`, `ended_at` and counts of `views`,
    `carts`, `purchases` and distinct `products`.
    """
    return build_sessions(read_table(spark, data_dir, "all_logs"))


class ReachSketches(Table):
    """Mergeable daily HyperLogLog sketches of users and products.

    The sketches are small enough to retain after the logs expire.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "log_date date, actions bigint, users binary, products binary"
        super().__init__(spark, path, schema)

    def add(self, logs: DataFrame, step: Step | None = None) -> None:
        """Append sketches for logs not previously added. A day may span any number of batches."""
        daily_sketches = (
            parse_activities(logs)
            .groupBy(utc_date("log_ts").alias("log_date"))
            .agg(
                F.count("*").alias("actions"),
                F.hll_sketch_agg("user_id", _SKETCH_BITS).alias("users"),
                F.hll_sketch_agg("product_id", _SKETCH_BITS).alias("products"),
            )
        )
        self.append(daily_sketches, step)

    def estimates(self) -> DataFrame:
        """Count actions and estimate distinct users and products per `period` (a date or 'all')."""
        distinct_counts = [
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in ("users", "products")
        ]
        period = F.explode(F.array(F.col("log_date").cast("string"), F.lit("all")))
        by_period = self.read().withColumn("period", period).groupBy("period")
        return by_period.agg(F.sum("actions").alias("actions"), *distinct_counts)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and products in the stored logs, per day and overall.

    Returns one row per `period` (a date or 'all') with exact `actions` and estimated `users` and
    `products` counts. The estimates come from stored daily sketches rather than the raw logs.
    """
    sketches = ReachSketches(spark, new_scratch_path(spark))
    sketches.add(read_table(spark, data_dir, "all_logs"))
    return sketches.estimates()
