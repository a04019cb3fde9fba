"""Helpers for safely handling caller-supplied column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def column_named(name: str) -> Column:
    """Return the column with this literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
