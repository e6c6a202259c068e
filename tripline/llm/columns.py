"""Helpers for adding columns to a DataFrame with an arbitrary schema."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame


def temp_column_name() -> str:
    """Generate a unique column name that won't collide with input columns."""
    return f"_{uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    temp_name = temp_column_name()
    df = df.withColumn(temp_name, struct_col)
    field_names = df.schema[temp_name].dataType.names
    return df.drop(*field_names).select("*", f"{temp_name}.*").drop(temp_name)
