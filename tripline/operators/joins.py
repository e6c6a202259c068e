"""Joins for skewed data, where a few keys may account for most of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.sources.scratch import materialize

ROWS_PER_SALT_SETTING = "spark.tripline.join.rowsPerSalt"
MAX_BROADCAST_BYTES = 32 << 20

_ROWS_PER_SALT = 100_000
_SAMPLES_PER_SALT = 20
_MAX_HOT_KEYS = 50_000
# Using more salts than shuffle partitions would replicate the lookup side for no benefit.
_MAX_SALTS = 100_000
# Range join bin sizes, as log2(seconds): from about an hour to 2,000 years.
_GRIDS = (12, 18, 24, 30, 36)


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(spark.conf.get(ROWS_PER_SALT_SETTING, str(_ROWS_PER_SALT)))


class HotKeys:
    """The join keys of `df` that are too frequent for one task, with a salt count for each.

    Frequencies are estimated from a sample, so `df` should be cheap to scan. The estimate only
    affects load balancing: an undetected hot key is joined like any other key.
    """

    def __init__(self, df: DataFrame, on: Sequence[str]):
        self._on = list(on)
        spark = df.sparkSession
        rows_per_salt = rows_per_task(spark)
        fraction = min(1.0, _SAMPLES_PER_SALT / rows_per_salt)
        num_salts = F.least(
            F.ceil(F.count("*") / (fraction * rows_per_salt)), F.lit(_MAX_SALTS)
        )
        hot_keys = (
            df.select(*on)
            .sample(fraction, 0)
            .groupBy(F.xxhash64(*on).alias("_key"))
            .agg(num_salts.alias("_salts"))
            .where("_salts > 1")
            .orderBy(F.desc("_salts"))
            .take(_MAX_HOT_KEYS)
        )
        self._salts = (
            spark.createDataFrame(hot_keys, "_key bigint, _salts bigint")
            if hot_keys
            else None
        )

    def _with_salt_count(self, df: DataFrame) -> DataFrame:
        keyed = df.withColumn("_key", F.xxhash64(*self._on))
        joined = keyed.join(F.broadcast(self._salts), "_key", "left")
        return joined.fillna({"_salts": 1}).drop("_key")

    def join(self, df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Inner- or left-join `df` to `lookup`, salting the hot keys.

        `lookup` should have few rows per key, and the key types must match on both sides.

        The salt is a hash of the whole row, so it is deterministic across task retries. Duplicate
        rows therefore get the same salt: aggregate them first.
        """
        if self._salts is None:
            return df.join(lookup, self._on, how)
        row_salt = F.pmod(F.xxhash64(*df.columns), F.col("_salts"))
        all_salts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_salts") - 1))
        salted = self._with_salt_count(df).withColumn("_salt", row_salt).drop("_salts")
        replicated = (
            self._with_salt_count(lookup).withColumn("_salt", all_salts).drop("_salts")
        )
        return salted.join(replicated, [*self._on, "_salt"], how).drop("_salt")


def salted_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Detect the hot keys of `df` and salt them in a join with `lookup`."""
    return HotKeys(df, on).join(df, lookup, how)


def join_small_table(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Inner- or left-join a lookup table that is usually small, such as rules or tickets.

    The table is broadcast if its size as JSON is at most `max_bytes`. Otherwise the join is salted.
    """
    size_bytes = (
        lookup.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if size_bytes <= max_bytes:
        return df.join(F.broadcast(lookup), list(on), how)
    # Row IDs give duplicate rows different salts. Materialize them so that they stay stable.
    indexed = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    return salted_join(indexed, lookup, on, how).drop("_row")


def join_intervals(
    df: DataFrame, time_col: str, intervals: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Range-join rows to the intervals (usually few) that contain `time_col`, bounds inclusive.

    Each interval is exploded into the few time bins it overlaps, at a bin size suited to its
    length. Each row probes its own bin at every bin size in use, which makes this an equi-join.
    """

    def to_bin(column: str) -> Column:
        return F.expr(f"shiftright(unix_seconds({column}), _grid)")

    seconds = F.unix_seconds(end_col) - F.unix_seconds(start_col)
    bin_bits = F.greatest(
        F.lit(_GRIDS[0]), *(F.when(seconds >= 1 << bits, bits) for bits in _GRIDS)
    )
    binned = (
        intervals.where(F.col(start_col) <= F.col(end_col))
        .withColumn("_grid", bin_bits)
        .withColumn("_cell", F.explode(F.sequence(to_bin(start_col), to_bin(end_col))))
    )
    (used_bin_bits,) = binned.agg(F.collect_set("_grid")).first()
    probes = df.withColumn("_grid", F.explode(F.lit(used_bin_bits or [_GRIDS[0]])))
    return (
        join_small_table(
            probes.withColumn("_cell", to_bin(time_col)), binned, ["_grid", "_cell"]
        )
        .where(F.col(time_col).between(F.col(start_col), F.col(end_col)))
        .drop("_grid", "_cell")
    )
