"""Message frequency reports and keyword search."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripline.functions.levels import is_error
from tripline.functions.messages import has_any_word, template
from tripline.functions.times import utc_date
from tripline.operators.ranking import top_n_per_group
from tripline.sources.datasets import read_table

_BUCKETS_PER_CANDIDATE = 32


def rank_error_templates(logs: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` most frequent error templates per date, with previous-day counts."""
    template_window = Window.partitionBy("template").orderBy(F.unix_date("log_date"))
    previous_day = template_window.rangeBetween(-1, -1)
    daily_counts = (
        logs.where(is_error())
        .dropna(subset=["message", "log_ts"])
        .groupBy(utc_date("log_ts").alias("log_date"), template().alias("template"))
        .agg(F.count("*").alias("errors"))
        .withColumn(
            "previous_errors", F.coalesce(F.sum("errors").over(previous_day), F.lit(0))
        )
    )
    ranked = top_n_per_group(
        daily_counts, ["log_date"], [F.desc("errors"), "template"], top_n
    )
    return ranked.select("log_date", "place", "template", "errors", "previous_errors")


def top_error_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's top ten error templates in the stored logs, compared with the previous day.

    Returns `log_date`, the rank (`place`), `template`, `errors` and `previous_errors`, which is 0
    if the template did not occur on the previous day.
    """
    return rank_error_templates(read_table(spark, data_dir, "all_logs"))


def count_stack_frames(logs: DataFrame) -> DataFrame:
    """Count the error stack traces containing each function, and those where it is the top frame."""
    frames = F.regexp_extract_all("message", F.lit(r"\n[ \t]+at ([^ \t\r\n(]+)"))
    return (
        logs.where(is_error() & F.col("message").contains("\n"))
        .select(
            "log_ts", F.posexplode(F.array_distinct(frames)).alias("depth", "frame")
        )
        .groupBy("frame")
        .agg(
            F.count("*").alias("traces"),
            F.count_if(F.col("depth") == 0).alias("raised_here"),
            F.min("log_ts").alias("first_ts"),
            F.max("log_ts").alias("last_ts"),
        )
    )


def stack_frame_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the functions that raise or propagate errors, based on stored stack traces.

    Returns one row per `frame` with the count of `traces` containing it, the count where it is the
    top frame (`raised_here`), `first_ts` and `last_ts`.
    """
    return count_stack_frames(read_table(spark, data_dir, "all_logs"))


def find_frequent_messages(logs: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find heavy hitters: messages that account for at least `min_share` of non-null messages.

    Two passes avoid shuffling the long tail of infrequent messages. The first counts messages per
    hash bucket. A frequent message always falls in a frequent bucket, and at most 1 / `min_share`
    buckets can be frequent. The second computes exact message counts for those buckets only.
    """
    messages = logs.select("message").dropna()
    bucket = F.pmod(F.hash("message"), ceil(_BUCKETS_PER_CANDIDATE / min_share))
    sizes = (
        messages.groupBy(bucket.alias("bucket")).count().rollup("bucket").sum("count")
    )
    top_buckets = dict(
        sizes.orderBy(F.desc("sum(count)"), "bucket").take(ceil(1 / min_share) + 1)
    )
    total = top_buckets.pop(None, 0)
    candidates = [
        bucket_id
        for bucket_id, size in top_buckets.items()
        if size / total >= min_share
    ]
    return (
        messages.where(bucket.isin(candidates))
        .groupBy("message")
        .agg(
            F.count("*").alias("occurrences"),
            F.lit(total).cast("long").alias("total_messages"),
        )
        .where(F.try_divide("occurrences", "total_messages") >= min_share)
    )


def approx_frequent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message texts that account for at least 0.1% of stored messages.

    Returns each such `message` with its `occurrences` and the non-null count `total_messages`.
    """
    return find_frequent_messages(read_table(spark, data_dir, "all_logs"))


def search(
    logs: DataFrame, required: Sequence[Sequence[str]], excluded: Sequence[str] = ()
) -> DataFrame:
    """Return rows whose message has a word from each `required` group and no `excluded` word."""
    matches = logs.dropna(subset="message")
    for alternatives in required:
        matches = matches.where(has_any_word(alternatives))
    return matches.where(~has_any_word(excluded)) if excluded else matches


def search_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search stored logs for ledger or gateway connection failures, excluding basket messages.

    Matching is whole-word and case-insensitive. Returns the four log columns. For other keywords,
    call `search`.
    """
    required = [("ledger", "gateway"), ("timeout", "refused", "503")]
    return search(
        read_table(spark, data_dir, "all_logs"), required, excluded=["basket"]
    )
