"""Small building blocks for operators written in SQL array functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once.

    The optimizer may inline an ordinary column into a lambda, which computes it per element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indices_where(items: Column, holds: Callable[[Column], Column]) -> Column:
    """The places, from 0, of the array elements for which a condition holds."""
    return F.array_compact(
        F.transform(items, lambda item, place: F.when(holds(item), place))
    )
