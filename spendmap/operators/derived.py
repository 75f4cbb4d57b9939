"""Derived columns that are evaluated only once per row.

Predicate pushdown inlines a derived column's expression into the filter, then moves the filter
below the projection and any aggregation meant to reduce the work. This hurts performance for
expensive parsing. An explode blocks both steps, and exploding a one-element array is very cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_derived_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column whose expression is never inlined into downstream filters."""
    return df.withColumn(name, F.explode(F.array(expr)))


def with_required_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column using ``with_derived_column`` and drop rows where it is null."""
    return with_derived_column(df, name, expr).filter(F.col(name).isNotNull())
