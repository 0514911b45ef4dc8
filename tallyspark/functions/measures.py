"""Aggregate expressions for the report measures.

Measures are summed as decimals so totals do not depend on partitioning, then
returned as doubles.  An empty or all-null sum is 0, not null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(col: str | Column) -> Column:
    """Sum of a decimal measure as a double; 0 when there is nothing to sum."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0)).cast("double")


def total_value() -> Column:
    return total("net_value")


def total_cases() -> Column:
    return total("qty_cases")


def total_tonnes() -> Column:
    """Sum of kilograms (litres count as kilograms) converted to tonnes."""
    return total("qty_kg") / F.lit(1000.0)


def tonnes_of(decimal_sum: Column) -> Column:
    """Convert an already-summed decimal kilogram column to tonnes."""
    return F.coalesce(decimal_sum, F.lit(0)).cast("double") / F.lit(1000.0)


def value_of(decimal_sum: Column) -> Column:
    return F.coalesce(decimal_sum, F.lit(0)).cast("double")
