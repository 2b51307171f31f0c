"""Cart conversion model: the probability that a book added to a cart is bought within an hour."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    floor,
    lit,
    try_divide,
)

from shelflake.functions.dates import event_date, minute_of_day, minutes_interval
from shelflake.models.linear import linear_score
from shelflake.operators.joins import lookup_join
from shelflake.operators.shoppers import (
    CART_CONVERSION_MINUTES,
    build_cart_timeline,
    match_carts_to_purchases,
)
from shelflake.session import materialize

_SMOOTHING_CARTS = 25
_RETURNING_CUSTOMER_MINUTES = 180
_ROC_STEPS = 10_000


def predict_purchases(bronze: DataFrame, cutoff: date) -> DataFrame:
    """Train on events before ``cutoff`` and score every cart line on or after that date.

    The logistic regression uses the book's price, the time of day, the store's historical
    conversion rate and a returning-customer flag. Training deduplicates resent carts and excludes
    carts whose conversion window extends past the cutoff, since their labels were not yet known.
    """
    carts = materialize(_build_labelled_carts(bronze))
    event_ts = col("event_ts")
    matured_carts = carts.filter(
        event_date(event_ts + minutes_interval(CART_CONVERSION_MINUTES)) < cutoff
    )
    training = materialize(matured_carts.distinct())
    cart_count, purchase_count, avg_price = training.agg(
        count("*"), count_if("purchased"), F.round(avg("unit_price"), 2)
    ).first()
    prior_rate = (purchase_count + 1) / (cart_count + 2)
    smoothed_rate = (count_if("purchased") + _SMOOTHING_CARTS * prior_rate) / (
        count("*") + _SMOOTHING_CARTS
    )
    store_rates = training.groupBy("store_id").agg(smoothed_rate.alias("store_rate"))
    features = [
        coalesce("unit_price", lit(avg_price or 0.0)),
        minute_of_day(event_ts) / 60,
        coalesce("store_rate", lit(prior_rate)),
        col("returning").cast("double"),
    ]
    probability = lit(prior_rate)
    if 0 < purchase_count < cart_count:
        probability = _fit(lookup_join(training, store_rates, ["store_id"]), features)
    return lookup_join(
        carts.filter(event_date(event_ts) >= cutoff), store_rates, ["store_id"]
    ).select(
        "customer_id",
        "isbn",
        event_ts.alias("cart_ts"),
        probability.alias("probability"),
        "purchased",
    )


def compute_roc_auc(predictions: DataFrame) -> DataFrame:
    """Compute the area under the ROC curve, with probabilities binned to four decimal places."""
    positives = col("bought")
    negatives = col("abandoned")
    bins = predictions.groupBy(
        floor(col("probability") * _ROC_STEPS).alias("step")
    ).agg(
        count_if("purchased").cast("double").alias("bought"),
        count_if(~col("purchased")).cast("double").alias("abandoned"),
    )
    negatives_below = F.sum(negatives).over(Window.orderBy("step")) - negatives / 2
    return bins.withColumn("wins", positives * negatives_below).agg(
        F.sum(positives + negatives).cast("long").alias("cart_lines"),
        try_divide(F.sum("wins"), F.sum(positives) * F.sum(negatives)).alias(
            "area_under_roc"
        ),
    )


def _build_labelled_carts(bronze: DataFrame) -> DataFrame:
    carts = match_carts_to_purchases(build_cart_timeline(bronze)).filter("is_cart")
    first_seen = bronze.groupBy("customer_id").agg(
        F.min("event_ts").alias("first_seen")
    )
    is_returning = col("first_seen") + minutes_interval(
        _RETURNING_CUSTOMER_MINUTES
    ) < col("event_ts")
    return (
        lookup_join(carts, first_seen, ["customer_id"])
        .withColumns(
            {"returning": is_returning, "purchased": col("purchase_ts").isNotNull()}
        )
        .drop("is_cart", "purchase_ts", "first_seen")
    )


def _fit(training: DataFrame, features: list[Column]) -> Column:
    examples = training.select(
        array_to_vector(array(*features)).alias("features"),
        col("purchased").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1e-3, maxIter=30).fit(examples)
    return 1 / (1 + exp(-linear_score(model, features)))
