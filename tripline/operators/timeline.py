"""Exact window functions over window partitions that are too large for one task.

`Window.partitionBy(key).orderBy(time)` sorts all rows of a key in one task, or the entire dataset
if there is no key. A `Timeline` instead range-partitions the rows into slices of roughly equal
size, evaluates the window on each slice in its own task, and propagates a small amount of state
across slice boundaries.

The boundaries are quantiles of the full sort key, including the tie-breaker, so slices stay
balanced when the data is skewed toward one key, minute or timestamp. They are estimated from a
sample, which only affects load balancing: any boundaries give the same results. They are literals
in the query plan, so slice assignment is deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

ARRIVAL_ORDER = ("arrived_at", "msg_id")

_SLICE = "_slice"
_MIN_SLICES, _MAX_SLICES = 8, 32_768
_MIN_ROWS_PER_SLICE = 10_000
_MAX_ROWS_PER_SLICE = 1_000_000
_SAMPLES_PER_SLICE, _MAX_SAMPLES = 200, 1_000_000


class Timeline:
    """A range partitioning of each key's rows by `order`, based on the distribution of `df`.

    The order columns must be integers or timestamps; nulls sort first. Methods accept any DataFrame
    with these columns, so boundaries can be sampled from a cheaper one with a similar distribution.
    The number of `slices` defaults to a value derived from the core and row counts.
    Pass the row count as `size` to avoid counting `df`.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str] = (),
        order: Sequence[str] = ARRIVAL_ORDER,
        slices: int | None = None,
        size: int | None = None,
    ):
        self.keys, self.order = list(keys), list(order)
        dtypes = dict(df.dtypes)
        sort_exprs = [F.xxhash64(*keys)] if keys else []
        for name in order:
            is_timestamp = dtypes[name] == "timestamp"
            sort_exprs.append(
                F.unix_micros(name) if is_timestamp else F.col(name).cast("long")
            )
        fields = {f"p{index}": expr for index, expr in enumerate(sort_exprs)}
        self._position = F.struct(*(expr.alias(name) for name, expr in fields.items()))
        size = max(df.count() if size is None else size, 1)
        self._slices = slices or _slice_count(size, df.sparkSession)
        self._cuts = F.lit(None)
        if self._slices > 1:
            sample_size = min(self._slices * _SAMPLES_PER_SLICE, _MAX_SAMPLES, size)
            sample = df.sample(sample_size / size, seed=0)
            self._cuts = _quantiles(
                sample.select(self._position.alias("position")), self._slices
            )

    @property
    def slice_keys(self) -> list[str]:
        """The grouping columns that identify one key within one slice."""
        return [_SLICE, *self.keys]

    @property
    def within_slice(self) -> WindowSpec:
        """A window limited to one slice, which needs no extra shuffle on the methods' results."""
        return Window.partitionBy(_SLICE, *self.keys).orderBy(*self.order)

    @property
    def _earlier_slices(self) -> WindowSpec:
        """A window over a key's preceding slices.

        Intended for tables with one row per slice and key, so at most `_MAX_SLICES` rows per key.
        """
        window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Add the slice ID: the number of boundaries at or before the row, by binary search."""
        if _SLICE in df.columns:
            return df
        search_cols = {
            "_cuts": self._cuts,
            "_position": self._position,
            _SLICE: F.lit(0),
        }
        df = df.withColumns(search_cols)
        for bit in reversed(range((self._slices - 1).bit_length())):
            probe = f"{_SLICE} + {1 << bit}"
            step = f"if(try_element_at(_cuts, {probe}) <= _position, {probe}, {_SLICE})"
            df = df.withColumn(_SLICE, F.expr(step))
        return df.drop("_cuts", "_position")

    def _in_slices(self, df: DataFrame) -> DataFrame:
        """Repartition by slice. Results keep the slice ID, so chained calls share one shuffle."""
        if _SLICE in df.columns:
            return df
        return self._with_slice(df).repartitionById(self._slices, _SLICE)

    def _attach(self, df: DataFrame, slice_stats: DataFrame) -> DataFrame:
        """Left-join a table with at most two narrow rows per slice, which bounds the broadcast."""
        aliases = {name: f"_of_{name}" for name in (_SLICE, *self.keys)}
        conditions = [
            F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
        ]
        lookup = F.broadcast(slice_stats.withColumnsRenamed(aliases))
        return df.join(lookup, conditions, "left").drop(*aliases.values())

    def placed(self, df: DataFrame) -> DataFrame:
        """Add the slice ID without shuffling, so that rows can be grouped by `slice_keys`."""
        return self._with_slice(df)

    def running_sums(
        self, df: DataFrame, columns: Sequence[str], summary: DataFrame | None = None
    ) -> DataFrame:
        """Replace each of `columns`, which must be non-null, with its running sum per key.

        A smaller `summary` with the same sums by `slice_keys` avoids a second scan of `df`.
        It may omit zero sums, provided that each key's values sum to zero overall.
        """
        return self._running(
            df, columns, F.sum, lambda a, b: a + F.coalesce(b, F.lit(0)), summary
        )

    def running_maxima(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Replace each of `columns` with its running maximum per key."""
        return self._running(df, columns, F.max, F.greatest)

    def _running(
        self,
        df: DataFrame,
        columns: Sequence[str],
        aggregate: Callable[[str], Column],
        combine: Callable[[Column, Column], Column],
        summary: DataFrame | None = None,
    ) -> DataFrame:
        """Compute a running aggregate per slice and `combine` it with that of preceding slices."""
        window = self.within_slice.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        sliced = self._in_slices(df)
        local_aggs = {c: aggregate(c).over(window) for c in columns}
        if self._slices == 1:
            return sliced.withColumns(local_aggs)
        by_slice = self._with_slice(df if summary is None else summary).groupBy(
            *self.slice_keys
        )
        totals = by_slice.agg(*(aggregate(c).alias(c) for c in columns))
        prefix_aggs = [
            aggregate(c).over(self._earlier_slices).alias(f"_before_{c}")
            for c in columns
        ]
        if summary is None:
            prefixes = totals.select(_SLICE, *self.keys, *prefix_aggs)
        else:
            # Slices missing from the summary sum to zero, so they share the next slice's prefix.
            slice_ids = F.sequence(F.max(_SLICE).over(self._earlier_slices) + 1, _SLICE)
            prefixes = totals.select(slice_ids.alias(_SLICE), *self.keys, *prefix_aggs)
            prefixes = prefixes.withColumn(_SLICE, F.explode(_SLICE))
        # Only the key that crosses a slice's lower boundary has a prefix aggregate for that slice.
        prefixes = prefixes.dropna(subset=f"_before_{columns[0]}")
        results = {c: combine(local_aggs[c], F.col(f"_before_{c}")) for c in columns}
        return (
            self._attach(sliced, prefixes).withColumns(results).select(*sliced.columns)
        )

    def preceding(self, df: DataFrame, column: str, num_lags: int = 1) -> DataFrame:
        """Add `preceding`, an array of the key's previous `num_lags` values of `column`.

        Values are ordered nearest first, with nulls for missing rows. The order must have no ties.
        """

        def get_lags(window: WindowSpec) -> Column:
            return F.array(
                *(F.lag(column, lag).over(window) for lag in range(1, num_lags + 1))
            )

        lagged = self._in_slices(df).withColumns(
            {
                "preceding": get_lags(self.within_slice),
                "_is_head": F.lag(_SLICE, num_lags).over(self.within_slice).isNull(),
                "_is_tail": F.lead(_SLICE, num_lags).over(self.within_slice).isNull(),
            }
        )
        # Recompute lags for the first rows of each slice, using only the few rows near boundaries.
        heads = (
            lagged.where("_is_head OR _is_tail")
            .withColumn(
                "preceding",
                get_lags(Window.partitionBy(*self.keys).orderBy(*self.order)),
            )
            .where("_is_head")
        )
        return (
            lagged.where("NOT _is_head").unionByName(heads).drop("_is_head", "_is_tail")
        )

    def middle_rows(self, df: DataFrame) -> DataFrame:
        """Return each key's median row, at position ceil(n / 2), sorting only that row's slice."""
        df = self._with_slice(df)
        key_window = Window.partitionBy(*self.keys)
        offset = F.coalesce(F.sum("count").over(self._earlier_slices), F.lit(0))
        median_pos = F.shiftright(F.sum("count").over(key_window) + 1, 1)
        multi_slice_keys = (
            df.groupBy(_SLICE, *self.keys)
            .count()
            .withColumns(
                {
                    "_place": median_pos - offset,
                    "_slices": F.count("*").over(key_window),
                }
            )
            .where("_slices > 1")
            .select(_SLICE, *self.keys, "_place", F.col("count").alias("_size"))
        )
        size = F.count("*").over(Window.partitionBy(_SLICE, *self.keys))
        local_pos = F.coalesce("_place", F.shiftright(size + 1, 1))
        return (
            self._attach(df, multi_slice_keys)
            .where("_place IS NULL OR _place BETWEEN 1 AND _size")
            .repartitionById(self._slices, _SLICE)
            .withColumn(
                "_is_middle", F.row_number().over(self.within_slice) == local_pos
            )
            .where("_is_middle")
            .select(*df.columns)
        )


def _slice_count(size: int, spark: SparkSession) -> int:
    """Choose enough slices to sort each in memory, and one per core unless they would be tiny."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, size // _MIN_ROWS_PER_SLICE
    )
    target_slices = max(ceil(size / _MAX_ROWS_PER_SLICE), parallelism, _MIN_SLICES)
    return min(target_slices, _MAX_SLICES)


def _quantiles(sample: DataFrame, slices: int) -> Column:
    """Return a literal array of the `position` values that split a bounded sample evenly."""
    quantile = f"get(sorted, int(size(sorted) * cut div {slices}))"
    (bounds_json,) = (
        sample.agg(F.sort_array(F.collect_list("position")).alias("sorted"))
        .selectExpr(
            f"to_json(array_compact(transform(sequence(1L, {slices - 1}), cut -> {quantile})))"
        )
        .first()
    )
    # With no boundaries the slice ID would be constant, making the join on it a nested loop join.
    non_empty_json = "[{}]" if bounds_json == "[]" else bounds_json
    return F.from_json(
        F.lit(non_empty_json), ArrayType(sample.schema["position"].dataType)
    )
