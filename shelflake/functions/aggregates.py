"""Aggregation and ratio helpers shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 instead of null if there are none."""
    return coalesce(F.sum(value), lit(0))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Return the :func:`total` of the rows that match ``condition``."""
    return total(when(condition, col(value) if isinstance(value, str) else value))


def safe_divide(numerator: str, denominator: str) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return when(col(denominator) > 0, col(numerator) / col(denominator))


def to_cents(amount: Column) -> Column:
    """Convert to integer cents so floating-point error cannot affect rankings or thresholds."""
    return F.round(amount * 100).cast("long")
