"""Computing and publishing evaluation metrics for models and their baselines."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, sqrt

from shelflake.session import new_work_path
from shelflake.sources.tables import table_scan

log = logging.getLogger(__name__)


def prediction_errors(
    predictions: DataFrame, label_column: str, **predictors: str
) -> DataFrame:
    """Return one row of MAE and RMSE per predictor, each passed as ``name=column``."""
    errors = predictions.select(
        *[
            (col(column) - col(label_column)).alias(name)
            for name, column in predictors.items()
        ]
    )
    error = col("error")
    return (
        errors.unpivot([], list(predictors), "predictor", "error")
        .groupBy("predictor")
        .agg(avg(F.abs(error)).alias("mae"), sqrt(avg(error * error)).alias("rmse"))
    )


def publish_scorecard(scorecard: DataFrame, path: str | None = None) -> None:
    """Write a small metrics table to a new Parquet directory and log each row."""
    path = path or new_work_path(scorecard.sparkSession, "scorecard")
    scorecard.write.parquet(path)
    for row in table_scan(scorecard.sparkSession, path, scorecard.schema).collect():
        log.info("%s: %s", path, row.asDict())
