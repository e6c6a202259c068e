"""Helpers shared by the tests."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tripline.sources.datasets import SCHEMAS
from tripline.sqltext import load_sql


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def to_tuples(table: pa.Table) -> list[tuple]:
    """Return the rows of an Arrow table as tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    assert [(f.name, f.type.id) for f in actual.schema] == [
        (f.name, f.type.id) for f in expected.schema
    ]
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    actual_keys, expected_keys = (
        to_tuples(t.drop_columns(float_columns)) for t in (actual, expected)
    )
    unexpected = Counter(actual_keys) - Counter(expected_keys)
    missing = Counter(expected_keys) - Counter(actual_keys)
    assert not unexpected and not missing, (
        f"{unexpected.total()} surplus rows, like {list(unexpected)[:3]}; "
        f"{missing.total()} missing rows, like {list(missing)[:3]}"
    )
    for name in float_columns:
        expected_by_key = dict(zip(expected_keys, expected[name].to_pylist()))
        for key, value in zip(actual_keys, actual[name].to_pylist()):
            is_close = value == expected_by_key[key] or math.isclose(
                value, expected_by_key[key], abs_tol=1e-12
            )
            assert is_close, f"{name} of {key} is {value}, not {expected_by_key[key]}"


def expected(query_name: str, data_dir: str) -> pa.Table:
    """Run one of the library's SQL files on `data_dir` in DuckDB and return the result."""
    return connect(data_dir).sql(load_sql(query_name)).to_arrow_table()


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that `df` matches the result of the SQL file `query_name`."""
    assert_same_table(df.toArrow(), expected(query_name, data_dir))


def row_multiset(df: DataFrame) -> Counter:
    """Collect `df` as a multiset of tuples, with timestamps in UTC."""
    return Counter(to_tuples(df.toArrow()))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of `df`, which is the final adaptive plan once it has executed."""
    return df._jdf.queryExecution().executedPlan().toString()


def extract_template(message: str | None) -> str | None:
    """Return the first line of a message with each run of digits replaced by `#`."""
    return message and re.sub("[0-9]+", "#", message.split("\n")[0])


class InjectedFailure(Exception):
    """Raised deliberately by a test to simulate a failure."""


def fail_once(func: Callable, on_call: int = 1) -> Callable:
    """Wrap `func` so that call number `on_call` raises `InjectedFailure` instead of running it."""
    calls = []

    def wrapper(*args, **kwargs):
        calls.append(None)
        if len(calls) == on_call:
            raise InjectedFailure
        return func(*args, **kwargs)

    return wrapper


def fail_first_task_attempts(df: DataFrame) -> DataFrame:
    """Wrap `df` so that each task's first attempt fails after emitting partial output."""

    def inject_failure(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch[: len(batch) // 2]
                raise RuntimeError("a failure that the test has arranged")
            # Reverse the batch, since row order is not guaranteed across task retries.
            yield batch.take(list(reversed(range(len(batch)))))

    return df.mapInArrow(inject_failure, df.schema)
