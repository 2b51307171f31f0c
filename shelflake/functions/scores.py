"""Book popularity scores and their daily updates.

``base_popularity`` is derived from bestseller list rank, ``real_world_popularity`` from weeks on
the list, and ``sales_popularity`` from the chain's own sales. A null score stays null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

# Daily decay factors, and smoothing weights for the previous sales score and the day's units.
BASE_DECAY = 0.995
REAL_WORLD_DECAY = 0.97
SALES_HISTORY_WEIGHT = 0.8
SALES_UNITS_WEIGHT = 0.2


def base_popularity(rank: Column) -> Column:
    """Return 40 minus the list rank, with a minimum of 5. A null rank counts as 0."""
    return greatest(40.0 - coalesce(rank, lit(0)), lit(5.0))


def real_world_popularity(weeks: Column) -> Column:
    """Return weeks on the list divided by 4, capped at 100. Null weeks count as 0."""
    return least(coalesce(weeks, lit(0)) / 4, lit(100.0))


def combined_popularity(
    base_col: str = "base_popularity",
    real_world_col: str = "real_world_popularity",
    sales_col: str = "sales_popularity",
) -> Column:
    """Sum the three score columns."""
    return col(base_col) + col(real_world_col) + col(sales_col)


def sampling_weight() -> Column:
    """Return the combined popularity as a sampling weight: at least 1, and 1 if null."""
    return greatest(combined_popularity(), lit(1.0))


def decay_score(score: Column, factor: float) -> Column:
    """Return ``score * factor``, clamping negative scores to 0."""
    return when(score < 0, 0.0).otherwise(score * factor)


def smooth_sales_score(
    score: Column,
    units: Column,
    history_weight: Column | float = SALES_HISTORY_WEIGHT,
    units_weight: Column | float = SALES_UNITS_WEIGHT,
) -> Column:
    """Exponentially smooth the score with a day's units. Null units (no sales) leave it as is."""
    return coalesce(score * history_weight + units * units_weight, score)
