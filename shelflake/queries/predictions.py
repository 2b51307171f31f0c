"""Queries that train models on earlier data and evaluate them on later data.

Each model's scorecard is logged and written to ``scorecard_dir``, which must be a new directory.
If it is not given, the scorecard is written to the query's work directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelflake.models import carts, demand, forecast, popularity, segments
from shelflake.models.recommender import Recommender
from shelflake.models.scorecard import publish_scorecard
from shelflake.queries.inputs import FIRST_DAY, LAST_DAY, LINES_CTE, UNITS_EXPR, Tables
from shelflake.session import materialize

LAST_TRAINING_DAY = date(2026, 3, 24)
HOLDOUT_START = date(2026, 3, 18)


def store_sales_forecast(
    spark: SparkSession,
    data_dir: str,
    train_start: date = FIRST_DAY,
    train_end: date = LAST_TRAINING_DAY,
    scorecard_dir: str | None = None,
) -> DataFrame:
    """Return forecast and actual daily sales per store for the week after ``train_end``."""
    tables = Tables(spark, data_dir)
    predictions = materialize(
        forecast.forecast_store_sales(
            tables.sales, tables.stores, train_start, train_end
        )
    )
    publish_scorecard(forecast.evaluate_forecast(predictions), scorecard_dir)
    return predictions.drop("week_ago_sales")


def book_demand_model(
    spark: SparkSession,
    data_dir: str,
    train_end: date = LAST_TRAINING_DAY,
    scorecard_dir: str | None = None,
) -> DataFrame:
    """Return predicted and actual units sold per catalog book for the week after ``train_end``."""
    tables = Tables(spark, data_dir)
    predictions = demand.predict_demand(tables.bronze, tables.books, train_end)
    publish_scorecard(demand.evaluate_demand(predictions), scorecard_dir)
    return predictions.drop("last_week_units")


def cart_purchase_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = HOLDOUT_START,
    scorecard_dir: str | None = None,
) -> DataFrame:
    """Return the purchase probability and actual outcome for each cart line item on or after ``cutoff``."""
    predictions = carts.predict_purchases(Tables(spark, data_dir).bronze, cutoff)
    publish_scorecard(carts.compute_roc_auc(predictions), scorecard_dir)
    return predictions


def book_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = HOLDOUT_START,
    scorecard_dir: str | None = None,
) -> DataFrame:
    """Recommend ten books per repeat customer using a model trained on purchases before ``cutoff``."""
    model = Recommender(Tables(spark, data_dir).bronze, cutoff)
    recommendations = materialize(model.recommendations())
    publish_scorecard(model.hits(recommendations), scorecard_dir)
    return recommendations


def book_sales_segments(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIRST_DAY,
    scorecard_dir: str | None = None,
) -> DataFrame:
    """Cluster catalog books into five segments by their sales in the eight weeks from ``start_date``."""
    tables = Tables(spark, data_dir)
    book_segments = segments.segment_curves(
        segments.weekly_curves(tables.sales, tables.books, start_date)
    )
    publish_scorecard(segments.describe_segments(book_segments), scorecard_dir)
    return book_segments.drop("curve")


def popularity_weight_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit weights for the three popularity scores as predictors of next-day units sold."""
    tables = Tables(spark, data_dir)
    return popularity.fit_score_weights(tables.history, tables.sales)


def popularity_vs_next_day_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate end-of-day popularity scores with next-day units sold, by date and genre."""
    tables = Tables(spark, data_dir)
    return popularity.next_day_correlation(tables.history, tables.books, tables.sales)


POPULARITY_VS_NEXT_DAY_SALES_SQL = f"""
WITH {LINES_CTE},
scored AS (
    SELECT isbn, snapshot_date,
        min(base_popularity + real_world_popularity + sales_popularity) AS score,
        (SELECT {UNITS_EXPR} FROM sales s WHERE s.isbn = h.isbn AND business_date = snapshot_date + 1)
            AS units
    FROM books_history h GROUP BY isbn, snapshot_date HAVING score IS NOT NULL
)
SELECT snapshot_date, genre, count(*) AS book_count, sum(units)::BIGINT AS next_day_units,
    if(count(DISTINCT score) > 1 AND count(DISTINCT units) > 1, corr(score, units), NULL)
        AS correlation
FROM scored LEFT JOIN books USING (isbn) GROUP BY snapshot_date, genre
"""


def smoothing_backtest(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIRST_DAY,
    end_date: date = LAST_DAY,
) -> DataFrame:
    """Backtest the sales score against daily units sold for several smoothing weights and two update rules."""
    tables = Tables(spark, data_dir)
    return popularity.backtest_smoothing(
        tables.books, tables.sales, start_date, end_date
    )


SMOOTHING_BACKTEST_SQL = f"""
WITH RECURSIVE {LINES_CTE},
sold AS MATERIALIZED (SELECT isbn, business_date, {UNITS_EXPR} AS units FROM sales GROUP BY ALL),
mornings AS (
    SELECT isbn, keep_percent, unnest(['sold_days', 'every_day']) AS update_rule,
        DATE '{FIRST_DAY}' AS business_date, 0::DOUBLE AS score
    FROM (SELECT isbn, unnest([50, 60, 70, 80, 90]) AS keep_percent FROM books)
    UNION ALL
    SELECT isbn, keep_percent, update_rule, business_date + 1,
        if(units IS NULL AND update_rule = 'sold_days', score,
            keep_percent / 100 * score + (1 - keep_percent / 100) * coalesce(units, 0))
    FROM mornings LEFT JOIN sold USING (isbn, business_date) WHERE business_date < '{LAST_DAY}'
)
SELECT keep_percent, update_rule, count(*) AS book_days,
    avg(abs(coalesce(units, 0) - score)) AS mae,
    sqrt(avg((coalesce(units, 0) - score) ** 2)) AS rmse
FROM mornings LEFT JOIN sold USING (isbn, business_date) GROUP BY ALL
"""
