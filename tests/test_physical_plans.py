"""Tests for the physical plan properties needed to scale to large inputs."""

import io
import re
from contextlib import redirect_stdout
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rand, spark_partition_id, when

from shelflake import schemas
from shelflake.operators import reports
from shelflake.operators.joins import add_group_aggregates
from shelflake.queries import discover_queries
from shelflake.queries.inputs import Tables
from shelflake.sources.tables import append_rows, replace_partitions, table_scan
from shelflake.streaming import sinks
from shelflake.streaming.medallion import stream_sales
from shelflake.streaming.sinks import DRAIN, await_all
from tests.compare import NO_COALESCE_SETTINGS, session_settings
from tests.rows import DEFAULT_DATE, list_data_files, event, append_parquet_file

QUERIES = discover_queries()

# Simulate large tables with kilobytes of data: disable broadcast joins and lower the AQE thresholds.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "64",
}


def get_final_plan(df) -> str:
    """Execute the DataFrame and return its final adaptive physical plan."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("\n+- == Initial Plan ==")[0]


def test_report_windows_prune_partitions(spark, awkward_dir, tmp_path):
    append_rows(Tables(spark, awkward_dir).sales, str(tmp_path), "business_date")
    sales_df = table_scan(spark, str(tmp_path), schemas.SILVER)
    plan = get_final_plan(reports.store_sales_trailing(sales_df, DEFAULT_DATE))
    assert re.search(rf"PartitionFilters: \[[^\]]*>= {date(2026, 2, 28)}", plan)


def test_listing_date_range_is_pushed_down_to_sales_scan(spark, awkward_dir):
    plan = get_final_plan(QUERIES["bestseller_rank_sales"](spark, awkward_dir))
    assert "GreaterThanOrEqual(business_date,2026-02-21)" in plan
    assert "LessThanOrEqual(business_date,2026-03-13)" in plan


@pytest.mark.parametrize("name", ["day_preview"])
def test_top_n_avoids_global_sort(spark, sample_dir, name):
    plan = get_final_plan(QUERIES[name](spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize("name", ["weekly_sales_chart", "catalog_as_of"])
def test_top_n_per_group_applies_limit_before_shuffle(spark, sample_dir, name):
    assert re.search(
        "WindowGroupLimit .* Partial", get_final_plan(QUERIES[name](spark, sample_dir))
    )


@pytest.mark.parametrize(
    "name",
    [
        "sales_cube",
        "book_return_rates",
        "lake_rows_by_date",
        "unsold_books",
        "bronze_day_profile",
        "sales_at_posted_price",
        "returns_matched_to_sales",
    ],
)
def test_events_are_scanned_once_without_python_udfs_or_cross_joins(
    spark, sample_dir, name
):
    plan = get_final_plan(QUERIES[name](spark, sample_dir))
    assert plan.count("raw_events.parquet") == 1
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_duplicate_audit_does_not_shuffle_payload_columns(spark, sample_dir):
    plan = get_final_plan(QUERIES["resent_event_audit"](spark, sample_dir))
    assert plan.count("raw_events.parquet") == 1 and "partial_count" in plan
    assert not re.search("Exchange .*(items|customer_id|timestamp|store_name)", plan)


@pytest.fixture
def skewed(spark):
    """Yield skewed line items in which one ISBN accounts for a third of the rows."""
    isbn = when(col("id") % 3 == 0, 0).otherwise(col("id")).cast("string")
    with session_settings(spark, LARGE_TABLE_CONF):
        yield spark.range(0, 90_000, 1, 8).select(
            isbn.alias("isbn"), rand(1).alias("amount")
        )


def test_author_join_splits_skewed_partition(spark, skewed):
    books_df = spark.range(1000).selectExpr("string(id) AS isbn", "'Ames' AS author")
    assert "skew=true" in get_final_plan(reports.enrich_with_authors(skewed, books_df))


def test_group_aggregate_join_splits_skewed_partition(skewed):
    assert "skew=true" in get_final_plan(
        add_group_aggregates(skewed, ["isbn"], total=F.sum("amount"))
    )


def test_stream_writes_large_date_partition_with_multiple_tasks(spark, tmp_path):
    for part in range(4):
        append_parquet_file(
            tmp_path / "in", [event(items=[f"{part}-{n}"]) for n in range(5000)]
        )
    with session_settings(spark, LARGE_TABLE_CONF):
        await_all(
            [
                stream_sales(
                    spark, *(f"{tmp_path}/{p}" for p in ("in", "out", "at")), DRAIN
                )
            ]
        )
    assert len(list_data_files(tmp_path / "out")) > 1


@pytest.fixture
def first_batch(spark, tmp_path, monkeypatch):
    """Provide a function that deduplicates a backlog and returns the write plan and partition sizes."""

    def run_deduplication(events: list[dict]) -> tuple[str, list[int]]:
        captured_writes = []

        def capture_write(df, path, partition_by, rebalance=True):
            df = df.hint("rebalance", partition_by) if rebalance else df
            partition_sizes_df = df.groupBy(spark_partition_id()).count()
            captured_writes.append(
                (
                    get_final_plan(df),
                    [count for _, count in partition_sizes_df.collect()],
                )
            )
            replace_partitions(df, path, partition_by, rebalance=False)

        monkeypatch.setattr(sinks, "replace_partitions", capture_write)
        append_parquet_file(tmp_path / "raw_events.parquet", events)
        QUERIES["stream_drop_resends"](spark, str(tmp_path))
        return captured_writes[0]

    return run_deduplication


def test_backlog_is_shuffled_once_without_hash_columns(first_batch):
    plan, _ = first_batch([event(customer_id=str(n // 2)) for n in range(100)])
    assert plan.count("Exchange") == 1
    assert "sha2" not in plan.partition("Exchange")[2]


@pytest.mark.parametrize("at", ["2026-03-07T10:00:00", None])
def test_backlog_with_single_timestamp_is_distributed_across_partitions(
    spark, first_batch, at
):
    with session_settings(spark, NO_COALESCE_SETTINGS):
        _, partition_sizes = first_batch(
            [event(at=at, customer_id=str(n)) for n in range(4000)]
        )
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 1000


def test_heavily_duplicated_backlog_is_aggregated_before_range_shuffle(first_batch):
    plan, partition_sizes = first_batch([event()] * 40_000 + [event("browse")] * 2)
    assert "HashAggregate" in plan.partition("Exchange rangepartitioning")[2]
    assert sum(partition_sizes) == 2
