"""Helpers for column expressions and aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def coalesce_zero(value: ColumnLike) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: ColumnLike, where: Column | None = None) -> Column:
    """Sum the value over rows matching ``where``, returning 0 instead of null if there are none."""
    return coalesce_zero(
        F.sum(value if where is None else F.when(where, as_column(value)))
    )
