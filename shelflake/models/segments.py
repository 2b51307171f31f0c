"""K-means segmentation of books by their weekly sales curves."""

import json
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    col,
    count,
    datediff,
    floor,
    from_json,
    get,
    greatest,
    lit,
    log1p,
    struct,
    transform,
    zip_with,
)

from shelflake.functions.aggregates import sum_if
from shelflake.operators.periods import filter_date_range
from shelflake.session import materialize

WEEKS = 8

_MOST_ITERATIONS = 1000
_SETTLED_SHARE = 0.98
_NO_CENTRES = np.empty(0)


def weekly_curves(
    sales: DataFrame, books: DataFrame, first: date, weeks: int = WEEKS
) -> DataFrame:
    """Build each book's ``curve``: ``log1p`` of units sold per seven-day period from ``first``."""
    week = floor(datediff("business_date", lit(first)) / 7)
    week_columns = [f"week_{n}" for n in range(weeks)]
    units = (
        filter_date_range(sales, first, first + timedelta(weeks=weeks, days=-1))
        .groupBy("isbn")
        .agg(
            *[
                sum_if(week == n, "quantity").alias(name)
                for n, name in enumerate(week_columns)
            ]
        )
    )
    curve = array(*[log1p(greatest(name, lit(0))) for name in week_columns])
    return (
        books.select("isbn")
        .join(units, "isbn", "left")
        .select("isbn", curve.alias("curve"))
    )


def segment_curves(curves: DataFrame, k: int = 5, weeks: int = WEEKS) -> DataFrame:
    """Assign each curve a k-means ``segment``, numbered from 0 by ascending sales volume.

    Centroids are initialized from equal-sized groups by sales volume, and iterating can only
    improve on those. The random initialization in ``pyspark.ml`` tends to waste clusters on a few
    bestsellers and depends on partitioning. Most books share their curve with others, so only
    distinct curves are clustered.
    """
    curves = materialize(curves)
    curve_counts = materialize(curves.groupBy("curve").agg(count("*").alias("books")))
    if curve_counts.isEmpty():
        return curves.withColumn("segment", lit(0))
    centroids = _run_kmeans(curve_counts, _init_centroids(curve_counts, k, weeks))
    segment_ids = centroids.sum(axis=1).argsort(kind="stable").argsort().tolist()
    return curves.withColumn(
        "segment", get(lit(segment_ids), _nearest_centroid(centroids).index)
    )


def describe_segments(segmented: DataFrame, weeks: int = WEEKS) -> DataFrame:
    """Return the book count and mean curve for each segment."""
    means = array(*[avg(col("curve")[week]) for week in range(weeks)])
    return segmented.groupBy("segment").agg(
        count("*").alias("books"), means.alias("mean_curve")
    )


def _init_centroids(curve_counts: DataFrame, k: int, weeks: int) -> np.ndarray:
    """Estimate the mean curves of ``k`` equal-sized groups from a histogram of curve totals."""
    volume = F.round(aggregate("curve", lit(0.0), lambda acc, x: acc + x), 2)
    bins = sorted(curve_counts.groupBy(volume).agg(*_weighted_sums(weeks)).collect())
    cum_counts = np.cumsum([0, *[row.books for row in bins]])
    cum_sums = np.cumsum([[0.0] * weeks, *[row.sums for row in bins]], axis=0)
    edges = np.linspace(0, cum_counts[-1], k + 1)
    return np.diff(
        [np.interp(edges, cum_counts, week_sums) for week_sums in cum_sums.T]
    ).T / (cum_counts[-1] / k)


def _run_kmeans(curve_counts: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm, one aggregation per iteration, until few assignments change.

    An empty cluster is reseeded with the curve that contributes most to the loss.
    """
    (k, weeks), prev_centroids = centroids.shape, _NO_CENTRES
    nearest = col("nearest")
    aggregates = [
        *_weighted_sums(weeks),
        sum_if(col("before.index") == nearest.index, "books").alias("stayed"),
        F.max(struct(nearest.distance * col("books"), "curve")).alias("worst"),
    ]
    for _ in range(_MOST_ITERATIONS):
        assignments = curve_counts.withColumns(
            {
                "nearest": _nearest_centroid(centroids),
                "before": _nearest_centroid(prev_centroids),
            }
        )
        clusters = sorted(assignments.groupBy(nearest.index).agg(*aggregates).collect())
        means = [np.array(cluster.sums) / cluster.books for cluster in clusters]
        loss, outlier = max(cluster.worst for cluster in clusters)
        if len(means) < k and loss > 0:
            prev_centroids = _NO_CENTRES
            centroids = np.array([*means, outlier])
        elif sum(c.stayed for c in clusters) >= _SETTLED_SHARE * sum(
            c.books for c in clusters
        ):
            return prev_centroids
        else:
            prev_centroids = centroids
            centroids = np.array(means)
    raise RuntimeError(f"The segments have not settled after {_MOST_ITERATIONS} steps.")


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the squared ``distance`` and ``index`` of the centroid nearest to each row's curve.

    Centroids and distances are limited to nine decimals, as later digits depend on summation order.
    """

    def measure_distance(centroid: Column, index: Column) -> Column:
        diffs = zip_with("curve", centroid, lambda value, mean: value - mean)
        distance = aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)
        return struct(
            (floor(distance * 1e9) / 1e9).alias("distance"), index.alias("index")
        )

    # Pass the centroids as a single literal so the generated code is the same across iterations.
    centroids_array = from_json(
        lit(json.dumps(centroids.round(9).tolist())), "array<array<double>>"
    )
    return array_min(transform(centroids_array, measure_distance))


def _weighted_sums(weeks: int) -> list[Column]:
    """Build aggregates over distinct curves: total ``books`` and book-weighted weekly ``sums``."""
    sums = array(*[F.sum(col("curve")[week] * col("books")) for week in range(weeks)])
    return [F.sum("books").alias("books"), sums.alias("sums")]
