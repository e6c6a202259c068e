"""Read corpus tables, each stored as a Parquet file or directory named `<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the following tables from `data_dir`, including any extra columns.

    - `documents`: doc_id, text, lang, source, n_chars
    - `labels`: doc_id, quality (0 or 1), toxic (0 or 1), for a subset of the documents
    - `benchmark`: item_id, text
    - `pages`: page_id, url, html
    - `conversations`: conv_id, turn, role, text
    """
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
