"""Cart outcome and store visit tables, updated incrementally from a stream of Bronze events.

After each batch, both tables reflect all events seen so far: a cart without a purchase is marked
abandoned and a visit ends at its latest event, until a later batch updates them. No pending state
needs to be flushed when the input ends.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, sequence, when
from pyspark.sql.streaming import StreamingQuery

from shelflake.functions.dates import event_date, minutes_interval
from shelflake.operators import shoppers
from shelflake.streaming.sinks import DRAIN, FOLD_EVERY, MergeRule, Trigger

_CART_SCHEMA = (
    "customer_id string, store_id string, isbn string, event_ts timestamp_ntz, "
    "purchase_ts timestamp_ntz, is_cart boolean"
)
_VISIT_SCHEMA = (
    "customer_id string, store_id string, visit_start timestamp_ntz, visit_end timestamp_ntz, "
    "event_count long, purchase_count long, spent double"
)
_CART_RULE = MergeRule(
    "cart_date",
    lambda old, new: shoppers.match_carts_to_purchases(old.unionByName(new)),
)
_VISIT_RULE = MergeRule(
    "visit_date",
    lambda old, new: shoppers.merge_visits(old.unionByName(new), ["visit_date"]),
    shoppers.visit_pieces,
)


def keep_carts(
    bronze: DataFrame,
    path: str,
    checkpoint: str,
    trigger: Trigger = DRAIN,
    fold_every: int = FOLD_EVERY,
) -> StreamingQuery:
    """Match carts to purchases regardless of arrival order. Read with :func:`cart_outcomes`.

    The table stores both carts and purchases. Purchases in the first hour of a day are also written
    to the previous day's partition, so each partition can be matched independently.
    """
    event_ts = col("event_ts")
    earliest_cart_ts = when(col("is_cart"), event_ts).otherwise(
        event_ts - minutes_interval(shoppers.CART_CONVERSION_MINUTES)
    )
    cart_dates = explode(sequence(event_date(earliest_cart_ts), event_date(event_ts)))
    timeline_df = (
        shoppers.build_cart_timeline(bronze)
        .drop("unit_price")
        .withColumn("cart_date", cart_dates)
    )
    return _CART_RULE.start(timeline_df, path, checkpoint, trigger, fold_every)


def cart_outcomes(spark: SparkSession, path: str) -> DataFrame:
    """Read each cart line with its purchase, flagged as abandoned if none followed within an hour."""
    carts_df = (
        _CART_RULE.read(spark, path, _CART_SCHEMA).filter("is_cart").drop("is_cart")
    )
    return carts_df.withColumnRenamed("event_ts", "cart_ts").withColumn(
        "abandoned", col("purchase_ts").isNull()
    )


def keep_visits(
    bronze: DataFrame,
    path: str,
    checkpoint: str,
    trigger: Trigger = DRAIN,
    fold_every: int = FOLD_EVERY,
) -> StreamingQuery:
    """Sessionize customer events into visits within each day. Read with :func:`customer_visits`."""
    return _VISIT_RULE.start(
        shoppers.get_visit_events(bronze), path, checkpoint, trigger, fold_every
    )


def customer_visits(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored visits, merging the few that span midnight."""
    visits_df = _VISIT_RULE.read(spark, path, _VISIT_SCHEMA)
    overnight_df = shoppers.merge_visits(visits_df.filter(shoppers.is_near_midnight()))
    return visits_df.filter(~shoppers.is_near_midnight()).unionByName(overnight_df)
