"""Helpers for building and reading small test corpora. All texts are synthetic."""

from __future__ import annotations

import re
import string
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "One TWO",
    "\x00 nul \x00\x00 nul\x00",
    "non\u00a0breaking\u2003spaces \u0085 are\x1fno separators",
    "İstanbul ΟΔΟΣ ẞ e\u0301 😀😀 中文没有空格",
    "#*$%&|<> 12345 ... it's",
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(
    rng: Random, num_words: int, alphabet: str = "abcdefghiklmnoprstué"
) -> str:
    """Generate random words separated by spaces and occasional line breaks."""
    return "".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9)))
        + rng.choice(" " * 15 + "\n")
        for _ in range(num_words)
    ).strip()


def documents(
    spark: SparkSession, rows, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame from `rows`, using Arrow to avoid Python tasks."""
    rows, names = list(rows), [field.split()[0] for field in schema.split(", ")]
    table = pa.table({name: [row[i] for row in rows] for i, name in enumerate(names)})
    return spark.createDataFrame(table, schema).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, plus names used internally or that need quoting."""
    conflicting_names = (
        "version node grp row count place key weight _key _salt with.dot".split()
    )
    return df.withColumns(dict.fromkeys([*names, *conflicting_names], F.lit("extra")))


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = records(df)
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def read_input_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_input_texts(data_dir: str, table: str = "documents") -> list[tuple]:
    return [
        (next(iter(row.values())), row["text"])
        for row in read_input_rows(data_dir, table)
    ]
