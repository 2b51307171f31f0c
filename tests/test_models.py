"""Models outperform their baselines on holdout data without data leakage."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from shelflake import schemas
from shelflake.models import carts, demand, forecast, popularity, segments
from shelflake.models.recommender import Recommender
from shelflake.operators.events import silver_sales
from shelflake.queries import predictions
from shelflake.queries.inputs import (
    FIRST_DAY,
    LINES_CTE,
    REVENUE_EXPR,
    UNITS_EXPR,
    Tables,
)
from shelflake.queries.predictions import HOLDOUT_START, LAST_TRAINING_DAY
from shelflake.queries.streams import STREAM_CART_OUTCOMES_SQL
from tests.compare import assert_rows_equal, collect_sorted_rows, sql_over
from tests.rows import book, event, create_df, item, make_snapshot

OWNED_BOOKS_CTE = f"""
WITH {LINES_CTE},
bought AS (SELECT * FROM sales WHERE customer_id IS NOT NULL AND isbn IS NOT NULL),
owned AS (SELECT DISTINCT customer_id, isbn FROM bought WHERE business_date < '{HOLDOUT_START}'),
later AS (SELECT DISTINCT customer_id, isbn FROM bought WHERE business_date >= '{HOLDOUT_START}')
"""


def test_store_forecast_beats_naive_baseline_without_leakage(spark, large_dir):
    sql = f"WITH {LINES_CTE} SELECT (store_id, business_date), {REVENUE_EXPR} FROM sales GROUP BY ALL"
    revenue = dict(sql_over(large_dir).sql(sql).fetchall())
    forecast_rows = collect_sorted_rows(
        predictions.store_sales_forecast(spark, large_dir)
    )
    predicted, actual = np.array([row[2:] for row in forecast_rows]).T
    baseline = np.array(
        [
            revenue.get((store, day - timedelta(days=7)), 0)
            for store, day, *_ in forecast_rows
        ]
    )
    assert len(forecast_rows) == 32 * 7 and predicted.min() >= 0
    assert actual == pytest.approx([revenue.get(row[:2], 0) for row in forecast_rows])
    assert abs(predicted - actual).mean() < 0.85 * abs(baseline - actual).mean()

    tables = Tables(spark, large_dir)
    train_sales = tables.sales.filter(col("business_date") <= LAST_TRAINING_DAY)
    train_only_forecast = forecast.forecast_store_sales(
        train_sales, tables.stores, FIRST_DAY, LAST_TRAINING_DAY
    )
    assert [row[:3] for row in collect_sorted_rows(train_only_forecast)] == [
        row[:3] for row in forecast_rows
    ]
    expected_errors = [
        (name, values.mean(), np.sqrt((values**2).mean()))
        for name, values in {"model": predicted, "baseline": baseline}.items()
    ]
    assert_rows_equal(forecast.evaluate_forecast(train_only_forecast), expected_errors)


@pytest.mark.parametrize("noise", [0.005, 0.05])
def test_store_forecast_beats_naive_baseline_with_strong_weekly_seasonality(
    spark, noise
):
    """Simulate high-volume stores with steady trends, a late opening, anomalous days and one outlier sale."""
    rng, lines = np.random.default_rng(0), []
    for store in range(32):
        drift = rng.normal(0, 0.003)
        for n in range(25 if store == 0 else 0, 59):
            anomaly_factor = (
                rng.choice([1, 0, 3], p=[0.985, 0.01, 0.005]) if n < 45 else 1
            )
            amount = (
                1000
                * [1, 0.8, 0.8, 0.9, 1, 1.2, 1.8][n % 7]
                * (1 + drift * n)
                * anomaly_factor
            )
            day = FIRST_DAY + timedelta(days=n)
            revenue = amount * rng.normal(1, noise)
            lines.append(
                {"store_id": str(store), "business_date": day, "line_total": revenue}
            )
    lines.append(
        {"store_id": "1", "business_date": date(2026, 3, 7), "line_total": 1e9}
    )
    stores = create_df(
        spark, [{"store_id": str(store)} for store in range(32)], schemas.STORE
    )
    sales = create_df(spark, lines, schemas.SILVER)
    sales_forecast = forecast.forecast_store_sales(
        sales, stores, FIRST_DAY, LAST_TRAINING_DAY
    )
    mae = {
        row.predictor: row.mae
        for row in forecast.evaluate_forecast(sales_forecast).collect()
    }
    assert mae["model"] < 0.9 * mae["baseline"]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_demand_model_beats_naive_baseline_without_leakage(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    units_sql = f"SELECT {UNITS_EXPR} FROM sales WHERE isbn = b.isbn AND business_date - DATE '2026-03-25'"
    sql = f"""
        WITH {LINES_CTE}
        SELECT isbn, ({units_sql} BETWEEN -7 AND -1), ({units_sql} BETWEEN 0 AND 6) FROM books b"""
    baseline, units_sold = np.array(
        [row[1:] for row in collect_sorted_rows(sql_over(data_dir).sql(sql))]
    ).T
    forecast_rows = collect_sorted_rows(predictions.book_demand_model(spark, data_dir))
    predicted, actual = np.array([row[1:] for row in forecast_rows]).T
    assert list(actual) == list(units_sold) and predicted.min() >= 0
    assert abs(predicted - actual).mean() < 0.9 * abs(baseline - actual).mean()

    tables = Tables(spark, data_dir)
    train_events = tables.bronze.filter(
        col("business_date") <= LAST_TRAINING_DAY
    ).repartition(5)
    train_only_forecast = demand.predict_demand(
        train_events, tables.books.repartition(3), LAST_TRAINING_DAY
    )
    assert [row[:2] for row in collect_sorted_rows(train_only_forecast)] == [
        row[:2] for row in forecast_rows
    ]


def test_demand_model_is_robust_to_duplicate_events(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    first_isbn, second_isbn = (row.isbn for row in tables.books.take(2))
    duplicates = [
        event(at="2026-03-12T10:00:00", items=[first_isbn]),
        event("browse", items=[second_isbn]),
    ]
    bronze = tables.bronze.unionByName(create_df(spark, duplicates * 3000))
    demand_forecast = demand.predict_demand(bronze, tables.books, LAST_TRAINING_DAY)
    mae = {
        row.predictor: row.mae
        for row in demand.evaluate_demand(demand_forecast).collect()
    }
    assert mae["model"] < 0.9 * mae["baseline"]


@pytest.mark.parametrize("scale, least_area", [("sf0.01", 0.6), ("sf0.1", 0.67)])
def test_cart_model_meets_minimum_roc_auc(spark, data_root, scale, least_area):
    scored = predictions.cart_purchase_model(spark, f"{data_root}/{scale}")
    probability, purchased = np.array(
        [row[3:] for row in collect_sorted_rows(scored)]
    ).T
    pairwise_diffs = probability[purchased == 1, None] - probability[purchased == 0]
    auc = (np.sign(pairwise_diffs).mean() + 1) / 2
    assert auc >= least_area
    assert carts.compute_roc_auc(scored).first().area_under_roc == pytest.approx(
        auc, abs=1e-3
    )


def test_duplicate_cart_events_do_not_change_predictions(spark, sample_dir):
    bronze = Tables(spark, sample_dir).bronze
    cart = event("add_to_cart", items=["A"])
    without_duplicates, with_duplicates = (
        carts.predict_purchases(
            bronze.unionByName(create_df(spark, [cart] * copies)), HOLDOUT_START
        )
        for copies in (1, 5000)
    )
    assert_rows_equal(with_duplicates, without_duplicates)


def test_future_events_do_not_change_cart_probability(spark, sample_dir):
    bronze = Tables(spark, sample_dir).bronze
    cutoff = date(2026, 3, 22)
    full, truncated = (
        carts.predict_purchases(events, HOLDOUT_START).filter(col("cart_ts") < cutoff)
        for events in (bronze, bronze.filter(col("event_ts") < cutoff).repartition(5))
    )
    assert collect_sorted_rows(truncated.drop("purchased")) == collect_sorted_rows(
        full.drop("purchased")
    )


def test_models_handle_edge_case_rows(spark, awkward_dir):
    scored = predictions.cart_purchase_model(spark, awkward_dir)
    sql = f"""
        SELECT customer_id, isbn, cart_ts, NOT abandoned AS purchased
        FROM ({STREAM_CART_OUTCOMES_SQL}) WHERE cart_ts >= '{HOLDOUT_START}'"""
    assert_rows_equal(scored.drop("probability"), sql_over(awkward_dir).sql(sql))
    assert all(0 < row.probability < 1 for row in scored.collect())
    demand_rows = predictions.book_demand_model(spark, awkward_dir).collect()
    assert len(demand_rows) == 20 and all(
        row.predicted_units >= 0 for row in demand_rows
    )
    forecast_rows = predictions.store_sales_forecast(spark, awkward_dir).collect()
    assert len(forecast_rows) == 3 * 7 and all(
        row.forecast_sales >= 0 for row in forecast_rows
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_recommends_up_to_ten_unowned_books_to_repeat_buyers(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = f"{OWNED_BOOKS_CTE} SELECT customer_id, list(isbn) FROM owned GROUP BY ALL"
    owned = dict(sql_over(data_dir).sql(sql).fetchall())
    known_isbns = {isbn for isbns in owned.values() for isbn in isbns}
    recommendations = {customer: {} for customer in owned}
    for customer, rank, isbn in collect_sorted_rows(
        predictions.book_recommendations(spark, data_dir)
    ):
        recommendations[customer][isbn] = rank
    for customer, isbns in owned.items():
        eligible = known_isbns - set(isbns) if len(isbns) > 1 else set()
        assert set(recommendations[customer]) <= eligible
        assert sorted(recommendations[customer].values()) == list(
            range(1, min(10, len(eligible)) + 1)
        )


def test_weekly_activity_preserves_launch_spike_and_deduplicates_events(spark):
    launch = event(at="2026-03-20T10:00:00", items=[item("new", 400)])
    [activity] = demand.weekly_activity(
        create_df(spark, [launch] * 3), LAST_TRAINING_DAY
    ).collect()
    assert (activity.units_1, activity.recorded_1) == (400, 1200)


def test_recommender_finds_co_purchases_in_large_histories_and_baskets(spark):
    def make_purchase(customer, *isbns):
        return event(items=isbns, customer_id=customer)

    owned_isbns = [f"{n:04}" for n in range(1200)]
    events = [make_purchase("collector", isbn) for isbn in owned_isbns]
    events += [make_purchase("a", "0999", *owned_isbns[:40])] * 3 + [
        make_purchase("b", "0999", "rare")
    ] * 2
    events += [
        make_purchase("c", "first", *"ghijklmnop", "z"),
        make_purchase("d", "first", *"qrstu", "z"),
    ]
    events += [make_purchase("reader", "first", "unrelated")]
    model = Recommender(create_df(spark, events), HOLDOUT_START, k=1)
    top_isbns = {row.customer_id: row.isbn for row in model.recommendations().collect()}
    assert (top_isbns["collector"], top_isbns["reader"]) == ("rare", "z")


def test_segmentation_raises_when_not_converged(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(segments, "_MOST_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        predictions.book_sales_segments(spark, awkward_dir)


def test_recommendations_beat_bestseller_baseline_without_leakage(spark, large_dir):
    def fetch_rows(query):
        return sql_over(large_dir).sql(f"{OWNED_BOOKS_CTE} {query}").fetchall()

    holdout = set(fetch_rows("SELECT * FROM later"))
    bestsellers = [
        r[0]
        for r in fetch_rows(
            "SELECT isbn FROM owned GROUP BY ALL ORDER BY count(*) DESC, isbn"
        )
    ]
    baseline = {
        (customer, isbn)
        for customer, owned in fetch_rows(
            "SELECT customer_id, list(isbn) FROM owned GROUP BY ALL"
        )
        for isbn in [
            isbn for isbn in bestsellers[: len(owned) + 10] if isbn not in owned
        ][:10]
        if len(owned) > 1
    }
    bronze = Tables(spark, large_dir).bronze
    model = Recommender(bronze, HOLDOUT_START)
    recommendations = collect_sorted_rows(model.recommendations())
    hits = sum((customer, isbn) in holdout for customer, _, isbn in recommendations)
    assert hits >= 1.5 * len(baseline & holdout)
    expected = [("model", hits), ("baseline", len(baseline & holdout))]
    assert_rows_equal(model.hits(model.recommendations()), expected)
    train_events = bronze.filter(col("business_date") < HOLDOUT_START).repartition(5)
    assert (
        collect_sorted_rows(Recommender(train_events, HOLDOUT_START).recommendations())
        == recommendations
    )


def test_segments_have_low_inertia_and_are_deterministic(spark, large_dir):
    sql = f"""
        WITH {LINES_CTE},
        weekly AS (
            SELECT isbn, floor((business_date - DATE '{FIRST_DAY}') / 7) AS week, {UNITS_EXPR} AS units
            FROM sales GROUP BY ALL
        )
        SELECT isbn, list(ln(1 + greatest(units, 0)) ORDER BY week)
        FROM (SELECT isbn, unnest(range(8)) AS week FROM books) LEFT JOIN weekly USING (isbn, week)
        GROUP BY isbn"""
    curves = np.array(
        [curve for _, curve in collect_sorted_rows(sql_over(large_dir).sql(sql))]
    )
    actual = collect_sorted_rows(predictions.book_sales_segments(spark, large_dir))
    labels = np.array([segment for _, segment in actual])
    assert set(labels) == set(range(5))
    centroids = np.array(
        [curves[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((curves[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    volume_quintiles = np.array_split(curves[curves.sum(axis=1).argsort()], 5)
    baseline_inertia = sum(
        ((quintile - quintile.mean(axis=0)) ** 2).sum() for quintile in volume_quintiles
    )
    assert ((curves - centroids[labels]) ** 2).sum() < baseline_inertia

    tables = Tables(spark, large_dir)
    repartitioned = segments.weekly_curves(
        tables.sales, tables.books, FIRST_DAY
    ).repartition(7)
    rerun = segments.segment_curves(repartitioned)
    assert collect_sorted_rows(rerun.drop("curve")) == actual
    for segment, size, curve in collect_sorted_rows(segments.describe_segments(rerun)):
        assert size == (labels == segment).sum() and curve == pytest.approx(
            centroids[segment]
        )


@pytest.mark.parametrize("levels", [1, 3, 5])
def test_up_to_k_distinct_curves_get_separate_segments(spark, levels):
    units = {f"b{n}": [0, 1, 2, 3, 5000][n % levels] for n in range(20)}
    sales = silver_sales(
        create_df(spark, [event(items=[item(*entry) for entry in units.items()])])
    )
    books = create_df(spark, [book(isbn) for isbn in units], schemas.BOOKS)
    actual = segments.segment_curves(segments.weekly_curves(sales, books, FIRST_DAY))
    assert_rows_equal(actual.drop("curve"), [(f"b{n}", n % levels) for n in range(20)])


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_score_weights_match_least_squares_solution(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = f"""
        WITH {LINES_CTE}
        SELECT 1, base_popularity, real_world_popularity, sales_popularity,
            (SELECT {UNITS_EXPR} FROM sales WHERE isbn = h.isbn AND business_date = snapshot_date + 1)
        FROM books_history h
        WHERE base_popularity + real_world_popularity + sales_popularity IS NOT NULL"""
    rows = np.array(sql_over(data_dir).sql(sql).fetchall())
    weights, [residual], *_ = np.linalg.lstsq(rows[:, :4], rows[:, 4])
    expected = (len(rows), *weights, 1 - residual / len(rows) / rows[:, 4].var())
    assert_rows_equal(predictions.popularity_weight_fit(spark, data_dir), [expected])


@pytest.mark.parametrize(
    "scores, sold",
    [
        ([(n * 0.1, n * n * 0.3, n * 0.7 + n * n * 0.9) for n in range(9)], ["1"]),
        ([(n * 0.1, n * n * 0.3, 0.1) for n in range(9)], ["1"]),
        ([(n * 0.1, n * n * 0.3, n**3 * 0.7) for n in range(9)], []),
        ([], []),
    ],
    ids=["collinear", "constant score", "constant units", "no rows"],
)
def test_degenerate_fit_returns_nulls(spark, scores, sold):
    snapshots = [
        make_snapshot(str(n), scores=book_scores)
        for n, book_scores in enumerate(scores)
    ]
    history = create_df(spark, snapshots, schemas.HISTORY)
    fit = popularity.fit_score_weights(
        history, silver_sales(create_df(spark, [event(items=sold)]))
    )
    assert_rows_equal(fit, [(len(scores), *[None] * 5)])
