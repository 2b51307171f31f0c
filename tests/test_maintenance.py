"""Backfill, compaction and replication preserve every row, even when interrupted."""

import shutil
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from shelflake import schemas
from shelflake.operators.events import silver_sales
from shelflake.plans.backfill import backfill_silver
from shelflake.plans.compaction import compact_table
from shelflake.queries.inspection import rows_per_file
from shelflake.sources import tables
from shelflake.sources.tables import append_rows, table_scan
from shelflake.streaming.medallion import stream_sales
from shelflake.streaming.sinks import await_all
from tests.awkward import generate_edge_case_events
from tests.compare import assert_rows_equal
from tests.faults import stopped_at
from tests.rows import (
    DEFAULT_DATE,
    list_data_files,
    event,
    create_df,
    append_parquet_file,
)

FIRST, SECOND = date(2026, 3, 1), date(2026, 3, 2)


def make_sale(day: date | None, isbn="A") -> dict:
    return event(at=day and f"{day}T10:00:00", items=[isbn])


def store(path: Path, *events: dict) -> list[dict]:
    """Append each event to a Bronze table as a separate file."""
    for row in events:
        partition_dir = tables.partition_folder(
            str(path), "business_date", row["business_date"]
        )
        append_parquet_file(Path(partition_dir), [row], schemas.BRONZE[:-1])
    return list(events)


def count_files_per_date(path) -> Counter:
    return Counter(file.parts[0].partition("=")[2] for file in list_data_files(path))


def assert_table_matches_events(spark, path, events):
    assert_rows_equal(
        table_scan(spark, str(path), schemas.BRONZE), create_df(spark, events)
    )


def test_backfill_overwrites_only_partitions_in_date_range(spark, tmp_path):
    out_of_range = [make_sale(DEFAULT_DATE, "stale"), make_sale(None, "stale")]
    stale = [make_sale(FIRST, "stale"), make_sale(SECOND, "stale"), *out_of_range]
    append_rows(silver_sales(create_df(spark, stale)), str(tmp_path), "business_date")
    bronze = create_df(
        spark,
        [make_sale(FIRST), make_sale(FIRST), make_sale(DEFAULT_DATE), make_sale(None)],
    )
    for _ in range(2):
        backfill_silver(bronze, str(tmp_path), FIRST, SECOND)
        expected = silver_sales(
            create_df(spark, [make_sale(FIRST), make_sale(FIRST), *out_of_range])
        )
        assert_rows_equal(table_scan(spark, str(tmp_path), schemas.SILVER), expected)


def test_compaction_rewrites_only_fragmented_partitions(spark, tmp_path):
    events = store(tmp_path, make_sale(FIRST))
    untouched_files = list_data_files(tmp_path)
    events += store(
        tmp_path,
        *[make_sale(SECOND)] * 3,
        *[make_sale(DEFAULT_DATE)] * 2,
        *[make_sale(None)] * 2,
    )
    assert compact_table(spark, str(tmp_path), schemas.BRONZE, before=DEFAULT_DATE) == [
        SECOND
    ]
    assert set(compact_table(spark, str(tmp_path), schemas.BRONZE)) == {
        DEFAULT_DATE,
        None,
    }
    assert compact_table(spark, str(tmp_path), schemas.BRONZE) == []
    assert set(count_files_per_date(tmp_path).values()) == {1}
    assert untouched_files < list_data_files(tmp_path)
    assert_table_matches_events(spark, tmp_path, events)


def test_compaction_splits_large_partition_by_target_file_size(spark, tmp_path):
    events = store(tmp_path, *[make_sale(None)] * 60)
    total_bytes = sum(
        (tmp_path / file).stat().st_size for file in list_data_files(tmp_path)
    )
    compact_table(
        spark, str(tmp_path), schemas.BRONZE, target_file_bytes=total_bytes // 3 + 1
    )
    assert len(list_data_files(tmp_path)) == 3
    assert_table_matches_events(spark, tmp_path, events)


def test_compaction_recovers_from_failed_overwrite_without_data_loss(spark, tmp_path):
    events = store(tmp_path, *[make_sale(FIRST)] * 2, *[make_sale(DEFAULT_DATE)] * 3)

    def delete_partition():
        shutil.rmtree(tmp_path / f"business_date={DEFAULT_DATE}")

    with stopped_at(tables, "replace_partitions", delete_partition, after=True):
        compact_table(spark, str(tmp_path), schemas.BRONZE)
    events += store(tmp_path, make_sale(DEFAULT_DATE, "arrived since"))
    for _ in range(2):
        compact_table(spark, str(tmp_path), schemas.BRONZE)
        assert_table_matches_events(spark, tmp_path, events)
    assert set(count_files_per_date(tmp_path).values()) == {1}


def test_file_row_counts_sum_to_partition_totals(spark, awkward_dir):
    file_stats = rows_per_file(spark, awkward_dir).collect()
    expected = Counter(row["business_date"] for row in generate_edge_case_events())
    assert {row.business_date: row.total_rows for row in file_stats} == expected
    for row in file_stats:
        assert (
            1
            <= row.min_file_rows
            <= row.total_rows / row.file_count
            <= row.max_file_rows
        )
