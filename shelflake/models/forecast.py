"""Seven-day forecasts of daily sales per store."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    greatest,
    lag,
    lit,
    median,
    regr_slope,
    regr_sxx,
    try_divide,
    var_pop,
    weekday,
    when,
)

from shelflake.models.scorecard import prediction_errors
from shelflake.operators.stores import build_store_calendar
from shelflake.session import materialize

_DAYS_PER_WEEK = 7
_RECENT_DAYS = 21
_OUTLIER_THRESHOLD = 5
# Typical daily drift in a store's sales, as a fraction of its mean.
_TYPICAL_DRIFT = 0.003


def forecast_store_sales(
    sales: DataFrame, stores: DataFrame, train_start: date, train_end: date
) -> DataFrame:
    """Train on ``train_start`` through ``train_end`` and forecast the next seven days.

    The forecast is the store's linear trend times a chain-wide weekday factor, because a single
    store's sales are too noisy to estimate weekly seasonality. Each row also includes
    ``actual_sales`` and the ``week_ago_sales`` baseline.
    """
    day = col("business_date")
    total_sales = col("total_sales")
    factor = col("weekday_factor")
    store_days = build_store_calendar(
        sales, stores, train_start, train_end + timedelta(days=_DAYS_PER_WEEK)
    )
    calendar = materialize(
        store_days.withColumns(
            {"weekday": weekday(day), "offset": datediff(day, lit(train_end))}
        )
    )
    history = calendar.filter(day <= train_end)
    factors = _weekday_factors(history)
    deseasonalized = history.join(factors, "weekday").withColumn(
        "size", try_divide(total_sales, factor)
    )
    forecast = (col("level") + col("slope") * col("offset")) * factor
    week_ago = lag(total_sales, _DAYS_PER_WEEK).over(
        Window.partitionBy("store_id").orderBy(day)
    )
    return (
        calendar.withColumn("week_ago_sales", week_ago)
        .filter(day > train_end)
        .join(factors, "weekday", "left")
        .join(_fit_trend_lines(deseasonalized), "store_id", "left")
        .select(
            "store_id",
            day.alias("forecast_date"),
            F.round(greatest(forecast, lit(0.0)), 2).alias("forecast_sales"),
            total_sales.alias("actual_sales"),
            "week_ago_sales",
        )
    )


def evaluate_forecast(forecast: DataFrame) -> DataFrame:
    """Compute error metrics for the model and the previous-week baseline."""
    return prediction_errors(
        forecast, "actual_sales", model="forecast_sales", baseline="week_ago_sales"
    )


def _weekday_factors(history: DataFrame) -> DataFrame:
    """Compute chain-wide mean sales per weekday, excluding dates over 50% from its median."""
    avg_sales = col("sold")
    median_sales = col("usual")
    inlier_sales = when(F.abs(avg_sales - median_sales) <= median_sales / 2, avg_sales)
    return (
        history.groupBy("weekday", "business_date")
        .agg(avg("total_sales").alias("sold"))
        .withColumn("usual", median(avg_sales).over(Window.partitionBy("weekday")))
        .groupBy("weekday")
        .agg(coalesce(avg(inlier_sales), F.max(median_sales)).alias("weekday_factor"))
    )


def _fit_trend_lines(deseasonalized: DataFrame) -> DataFrame:
    """Fit a linear trend per store, returning its ``level`` at offset 0 and its ``slope``.

    Days far from the recent median are excluded as outliers: outages, sales spikes and days before
    the store opened. The slope is shrunk towards 0 according to its uncertainty.
    """
    sales = col("size")
    offset = col("offset")
    store_window = Window.partitionBy("store_id")
    is_recent = offset > -_RECENT_DAYS
    deviation = F.abs(sales - col("usual"))
    inliers = (
        deseasonalized.withColumn(
            "usual", median(when(is_recent, sales)).over(store_window)
        )
        .withColumn("spread", median(when(is_recent, deviation)).over(store_window))
        .filter(
            deviation <= greatest(_OUTLIER_THRESHOLD * col("spread"), col("usual") / 2)
        )
    )
    ols_slope = regr_slope(sales, offset)
    residual_var = var_pop(sales) - ols_slope**2 * var_pop(offset)
    slope_var = try_divide(residual_var, regr_sxx(sales, offset))
    prior_var = (_TYPICAL_DRIFT * avg(sales)) ** 2
    slope = coalesce(ols_slope * try_divide(prior_var, prior_var + slope_var), lit(0.0))
    level = avg(sales) - slope * avg(offset)
    return inliers.groupBy("store_id").agg(level.alias("level"), slope.alias("slope"))
