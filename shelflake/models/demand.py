"""Next-week demand forecasting for every book in the catalog."""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_if,
    datediff,
    floor,
    greatest,
    inline,
    lit,
    struct,
    xxhash64,
)

from shelflake.functions.aggregates import sum_if
from shelflake.models.linear import linear_score
from shelflake.models.scorecard import prediction_errors
from shelflake.operators.events import filter_events_by_type
from shelflake.operators.periods import filter_date_range
from shelflake.schemas import BROWSE, EVENT, PURCHASE, SCORE_COLUMNS
from shelflake.session import materialize

_INPUT_WEEKS = 4
_TRAINING_WEEKS = (1, 2)
_OLDEST_WEEK = max(_TRAINING_WEEKS) + _INPUT_WEEKS


def predict_demand(bronze: DataFrame, books: DataFrame, train_end: date) -> DataFrame:
    """Train on events through ``train_end`` and predict units sold over the next seven days.

    A linear regression predicts weekly units from the previous four weeks' units and browses and
    the catalog scores. It is fitted on the last two weeks with inverse-variance weights so that
    bestsellers do not dominate. The prediction is the median of a count distribution with the
    fitted mean, which minimizes absolute error. Each row also includes ``actual_units`` and the
    ``last_week_units`` baseline.
    """
    activity = books.select("isbn", *SCORE_COLUMNS).join(
        weekly_activity(bronze, train_end), "isbn", "left"
    )
    weekly = materialize(activity.fillna(0))
    mean = lit(0.0) if weekly.isEmpty() else _fit(weekly)
    return weekly.select(
        "isbn",
        greatest(floor(mean + 1 / 3), lit(0)).cast("double").alias("predicted_units"),
        col("recorded_0").alias("actual_units"),
        col("recorded_1").alias("last_week_units"),
    )


def evaluate_demand(predictions: DataFrame) -> DataFrame:
    """Compute error metrics for the model and the previous-week baseline."""
    return prediction_errors(
        predictions, "actual_units", model="predicted_units", baseline="last_week_units"
    )


def weekly_activity(bronze: DataFrame, train_end: date) -> DataFrame:
    """Aggregate units and browses per book and week.

    Week 0 starts the day after ``train_end``, and week 1 ends on ``train_end``.

    A faulty POS terminal can resend an event thousands of times, which does not reflect demand.
    Events are therefore deduplicated, except in the ``recorded`` units used for evaluation.
    """
    forecast_end = train_end + timedelta(weeks=1)
    events = filter_date_range(
        bronze, train_end - timedelta(weeks=_OLDEST_WEEK, days=-1), forecast_end
    )
    deduplicated = (
        filter_events_by_type(events, PURCHASE, BROWSE)
        .groupBy(
            xxhash64(*EVENT.names),
            (col("event_type") == PURCHASE).alias("sold"),
            floor(datediff(lit(forecast_end), "business_date") / 7).alias("week"),
            arrays_zip("items.isbn", "items.quantity").alias("lines"),
        )
        .agg(count("*").alias("copies"))
    )
    is_sale, measures = col("sold"), []
    for week in range(_OLDEST_WEEK + 1):
        in_week = col("week") == week
        measures += [
            sum_if(in_week & is_sale, "quantity").alias(f"units_{week}"),
            sum_if(in_week & is_sale, col("quantity") * col("copies")).alias(
                f"recorded_{week}"
            ),
            count_if(in_week & ~is_sale).alias(f"browses_{week}"),
        ]
    lines = deduplicated.select(
        "sold", "week", "copies", inline("lines").alias("isbn", "quantity")
    )
    return lines.groupBy("isbn").agg(*measures)


def _build_features(week: int) -> list[Column]:
    """Build the features for predicting ``week``: lagged units and browses, and catalog scores."""
    lag_weeks = range(week + 1, week + 1 + _INPUT_WEEKS)
    names = [
        f"{measure}_{lag_week}"
        for lag_week in lag_weeks
        for measure in ("units", "browses")
    ]
    return [col(name).cast("double") for name in (*names, *SCORE_COLUMNS)]


def _fit(weekly: DataFrame) -> Column:
    """Fit the regression and return an expression over ``weekly`` for expected units in week 0."""
    examples = [
        struct(
            array(*_build_features(week)).alias("features"),
            col(f"units_{week}").cast("double").alias("label"),
            (1 / (2 + col(f"browses_{week + 1}") + col(f"browses_{week + 2}"))).alias(
                "weight"
            ),
        )
        for week in _TRAINING_WEEKS
    ]
    training = weekly.select(inline(array(*examples)))
    model = LinearRegression(weightCol="weight", solver="normal", regParam=1e-3).fit(
        training.withColumn("features", array_to_vector(col("features")))
    )
    return linear_score(model, _build_features(0))
