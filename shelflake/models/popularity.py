"""Evaluation and tuning of popularity scores as predictors of sales."""

from collections.abc import Sequence
from datetime import date
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    count,
    covar_pop,
    date_sub,
    explode,
    least,
    lit,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from shelflake.functions.aggregates import total
from shelflake.functions.scores import combined_popularity, smooth_sales_score
from shelflake.operators.joins import lookup_join
from shelflake.operators.popularity import with_sold_days
from shelflake.schemas import SCORE_COLUMNS

UPDATE_RULES = ("sold_days", "every_day")

_COLLINEARITY_TOLERANCE = 1e-12


def next_day_correlation(
    history: DataFrame, books: DataFrame, sales: DataFrame
) -> DataFrame:
    """Correlate the combined score with next-day units, per snapshot date and genre.

    Multiple snapshots of a book on the same date are deduplicated by keeping the lowest score.
    """
    scores = (
        history.dropna(subset=list(SCORE_COLUMNS))
        .groupBy("isbn", "snapshot_date")
        .agg(F.min(combined_popularity()).alias("score"))
    )
    stddev_product = stddev_pop("score") * stddev_pop("units")
    correlation = try_divide(covar_pop("score", "units"), stddev_product)
    return (
        scores.join(_next_day_units(sales), ["isbn", "snapshot_date"], "left")
        .fillna({"units": 0})
        .join(books.select("isbn", "genre"), "isbn", "left")
        .groupBy("snapshot_date", "genre")
        .agg(
            count("*").alias("book_count"),
            F.sum("units").alias("next_day_units"),
            when(
                _is_non_constant("score") & _is_non_constant("units"), correlation
            ).alias("correlation"),
        )
    )


def fit_score_weights(history: DataFrame, sales: DataFrame) -> DataFrame:
    """Regress next-day units on the three scores by ordinary least squares, returning one row.

    Covariances are computed in one pass, and the normal equations are solved with Cramer's rule.
    All columns except the count are null if the scores are collinear or the units are constant.
    """
    variables = (*SCORE_COLUMNS, "units")
    variable_pairs = combinations_with_replacement(variables, 2)
    observations = lookup_join(
        history.dropna(subset=list(SCORE_COLUMNS)),
        _next_day_units(sales),
        ["isbn", "snapshot_date"],
    ).fillna({"units": 0})

    def covar_name(x: str, y: str) -> str:
        return "_by_".join(sorted((x, y)))

    moments = observations.agg(
        count("*").alias("observation_count"),
        least(*map(_is_non_constant, variables)).alias("all_vary"),
        *[avg(x).alias(x) for x in variables],
        *[covar_pop(*pair).alias(covar_name(*pair)) for pair in variable_pairs],
    )

    def determinant(columns: Sequence[str]) -> Column:
        rows = ([col(covar_name(x, y)) for y in columns] for x in SCORE_COLUMNS)
        (a, b, c), (d, e, f), (g, h, i) = rows
        return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)

    base_var, real_world_var, sales_var = (col(covar_name(x, x)) for x in SCORE_COLUMNS)
    is_solvable = col("all_vary") & (
        determinant(SCORE_COLUMNS)
        > _COLLINEARITY_TOLERANCE * base_var * real_world_var * sales_var
    )
    weight_names = {
        score: score.replace("popularity", "weight") for score in SCORE_COLUMNS
    }
    weights = {
        name: determinant(["units" if x == score else x for x in SCORE_COLUMNS])
        / determinant(SCORE_COLUMNS)
        for score, name in weight_names.items()
    }
    fitted_mean = sum(col(name) * col(x) for x, name in weight_names.items())
    explained_var = sum(
        col(name) * col(covar_name(x, "units")) for x, name in weight_names.items()
    )
    return moments.withColumns(
        {name: when(is_solvable, w) for name, w in weights.items()}
    ).select(
        "observation_count",
        (col("units") - fitted_mean).alias("intercept"),
        *weights,
        try_divide(explained_var, covar_name("units", "units")).alias("r_squared"),
    )


def backtest_smoothing(
    books: DataFrame,
    sales: DataFrame,
    start_date: date,
    end_date: date,
    keep_percents: Sequence[int] = (50, 60, 70, 80, 90),
) -> DataFrame:
    """Backtest the sales score as a predictor of daily units, per smoothing weight and update rule.

    With ``sold_days``, the score is unchanged on days without sales, as in the catalog. With
    ``every_day``, those days count as 0 units. Sales are sparse for most books, so the aggregation
    iterates only over days with sales and sums the errors in between as a geometric series.
    """
    num_days = (end_date - start_date).days + 1
    decay = col("keep_percent") / 100
    decays_daily = col("update_rule") == "every_day"

    def build_state(
        day: Column, score: Column, abs_error: Column, sq_error: Column
    ) -> Column:
        fields = {
            "day": day,
            "score": score,
            "absolute": abs_error,
            "squared": sq_error,
        }
        return struct(*[value.alias(name) for name, value in fields.items()])

    def advance_to(state: Column, day: Column) -> tuple[Column, Column, Column]:
        """Return the score and cumulative absolute and squared errors at the start of ``day``."""
        gap_days = day - state.day

        def geometric_sum(ratio: Column) -> Column:
            return when(
                decays_daily & (ratio < 1), (1 - ratio**gap_days) / (1 - ratio)
            ).otherwise(gap_days)

        return (
            when(decays_daily, state.score * decay**gap_days).otherwise(state.score),
            state.absolute + F.abs(state.score) * geometric_sum(decay),
            state.squared + state.score * state.score * geometric_sum(decay * decay),
        )

    def add_sale(state: Column, sale: Column) -> Column:
        score, abs_error, sq_error = advance_to(state, sale.day)
        error = sale.units - score
        new_score = smooth_sales_score(score, sale.units, decay, 1 - decay)
        return build_state(
            sale.day + 1, new_score, abs_error + F.abs(error), sq_error + error**2
        )

    def finalize(state: Column) -> Column:
        return build_state(lit(num_days), *advance_to(state, lit(num_days)))

    initial_state = build_state(lit(0), lit(0.0), lit(0.0), lit(0.0))
    book_days = count("*") * num_days
    return (
        with_sold_days(books.select("isbn"), sales, start_date, end_date)
        .withColumn("keep_percent", explode(lit(list(keep_percents))))
        .withColumn("update_rule", explode(lit(list(UPDATE_RULES))))
        .withColumn("errors", aggregate("sold_days", initial_state, add_sale, finalize))
        .groupBy("keep_percent", "update_rule")
        .agg(
            book_days.alias("book_days"),
            (F.sum("errors.absolute") / book_days).alias("mae"),
            sqrt(F.sum("errors.squared") / book_days).alias("rmse"),
        )
    )


def _next_day_units(sales: DataFrame) -> DataFrame:
    """Sum daily units per book, keyed by the previous day's snapshot date."""
    snapshot_date = date_sub("business_date", 1).alias("snapshot_date")
    return sales.groupBy("isbn", snapshot_date).agg(total("quantity").alias("units"))


def _is_non_constant(name: str) -> Column:
    """Check that min < max, since rounding error can give a constant column nonzero variance."""
    return F.min(name) < F.max(name)
