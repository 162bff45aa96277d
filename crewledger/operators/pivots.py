"""Conditional aggregation and sorting helpers for reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, bool_or, count_if, when


def pivot_flags(conditions: Mapping[str, Column]) -> list[Column]:
    """Return one aggregate per condition: ``YES`` if any row in the group matches, else ``NO``."""
    return [
        when(bool_or(condition), "YES").otherwise("NO").alias(name)
        for name, condition in conditions.items()
    ]


def pivot_counts(conditions: Mapping[str, Column]) -> list[Column]:
    """Return one aggregate per condition: the count of matching rows in the group, never null."""
    return [count_if(condition).alias(name) for name, condition in conditions.items()]


def sort_report(df: DataFrame, *keys: str) -> DataFrame:
    """Sort ascending with nulls last."""
    return df.orderBy(*map(asc_nulls_last, keys))
