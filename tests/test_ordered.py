"""Running aggregates, rankings and as-of joins give the same results under any partitioning."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, xxhash64

from shelflake.operators import ordered
from shelflake.operators.joins import as_of_join, add_group_aggregates
from shelflake.operators.ordered import PrecedingLast, PrecedingSum
from shelflake.operators.ranking import add_global_rank
from tests.compare import NO_COALESCE_SETTINGS, assert_rows_equal, session_settings


@pytest.fixture(autouse=True)
def many_tasks(spark):
    with session_settings(spark, NO_COALESCE_SETTINGS):
        yield


def table(spark, rows, *names):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(names, row)) for row in rows])
    )


@pytest.mark.parametrize("crowded_rows", ["1", "50", "1000000"])
def test_running_aggregates_match_python_reference(spark, crowded_rows, monkeypatch):
    monkeypatch.setattr(ordered, "_MOST_CROWDED_KEYS", 4)
    rng = random.Random(3)
    keys = ["hot"] * 5 + [None] * 3 + list("abcdef")
    rows = [
        (rng.choice(keys), n, rng.choice([None] * 30 + [1, 5, -2])) for n in range(500)
    ]
    running_sums, last_values, expected = {}, {}, []
    for key, n, value in rows:
        expected.append((key, n, value, running_sums.get(key, 0), last_values.get(key)))
        if value is not None:
            running_sums[key], last_values[key] = (
                running_sums.get(key, 0) + value,
                value,
            )
    aggregates = {
        "so_far": PrecedingSum(col("value")),
        "last": PrecedingLast(col("value")),
    }
    with session_settings(spark, {ordered.CROWDED_ROWS_SETTING: crowded_rows}):
        input_df = table(spark, rows, "key", "n", "value")
        result_df = ordered.add_running_aggregates(
            input_df, ["key"], ["n"], **aggregates
        )
    assert_rows_equal(result_df, expected)


def test_find_skewed_keys_returns_only_the_hot_key(spark):
    df = spark.range(1_200_000).select(
        greatest(col("id") - 400_000, lit(0)).alias("key")
    )
    assert ordered.find_skewed_keys(df, ["key"]) == [
        df.select(xxhash64("key")).first()[0]
    ]


def test_global_rank_distributes_duplicate_rows_and_assigns_unique_ranks(spark):
    duplicates_df = spark.range(0, 8000, 1, 16).select(lit("same").alias("key"))
    ranked_df = add_global_rank(duplicates_df, ["key"])
    assert sorted(row.place for row in ranked_df.collect()) == list(range(1, 8001))
    rows_per_file_df = (
        spark.read.parquet(*ranked_df.inputFiles())
        .groupBy("_metadata.file_path")
        .count()
    )
    assert max(row["count"] for row in rows_per_file_df.collect()) <= 2000


def test_duplicates_from_single_input_partition_are_sorted_across_tasks(spark):
    duplicates_df = spark.range(0, 8000, 1, 1).select((col("id") * 0).alias("key"))
    with session_settings(spark, {ordered.CROWDED_ROWS_SETTING: "1000"}):
        result_df = ordered.add_running_aggregates(
            duplicates_df, ["key"], ["key"], before=PrecedingSum(lit(1))
        )
    assert sorted(row.before for row in result_df.collect()) == list(range(8000))
    rows_per_file_df = (
        spark.read.parquet(*result_df.inputFiles())
        .groupBy("_metadata.file_path")
        .count()
    )
    assert max(row["count"] for row in rows_per_file_df.collect()) <= 2000


@pytest.mark.parametrize("crowded_rows", ["1", "1000000"])
def test_as_of_join_matches_latest_record_and_breaks_ties_by_smallest_value(
    spark, crowded_rows
):
    right_rows = [
        ("k", 5, 9),
        ("k", 5, 7),
        ("k", 5, None),
        ("k", 8, None),
        ("k", None, 1),
        (None, 1, 1),
    ]
    left_rows = [
        ("k", 4),
        ("k", 5),
        ("k", 7),
        ("k", 7),
        ("k", 9),
        ("k", None),
        (None, 9),
        ("x", 9),
    ]
    all_rows = [
        *[(*right_row, 1) for right_row in right_rows],
        *[(*row, 0, None) for row in left_rows],
    ]
    timeline_df = table(spark, all_rows, "key", "t", "v", "side")
    with session_settings(spark, {ordered.CROWDED_ROWS_SETTING: crowded_rows}):
        joined_df = as_of_join(timeline_df, col("side") == 1, ["key"], "t", ["v"])
    matches = {("k", 5): (5, 7), ("k", 7): (5, 7), ("k", 9): (8, None)}
    expected = [(*row, *matches.get(row, (None, None))) for row in left_rows]
    assert_rows_equal(
        joined_df.select("key", "t", col("match.t").alias("since"), "match.v"), expected
    )


def test_group_aggregates_treat_null_key_as_separate_group(spark):
    df = table(spark, [("a", 1), (None, 2), (None, 3), ("", 4)], "key", "value")
    expected = [("a", 1, 1), (None, 2, 5), (None, 3, 5), ("", 4, 4)]
    assert_rows_equal(add_group_aggregates(df, ["key"], total=F.sum("value")), expected)
