"""Tests for checksum-based reconciliation of source and replica tables."""

from datetime import date
from pathlib import Path

import pytest
from shelflake.operators.audits import compare_dates
from shelflake.queries.audits import REPLICA_DIFFERENCES_SQL, replica_content_audit
from shelflake.sources import tables
from shelflake.streaming.totals import STORE_SALES_SCHEMA
from tests.compare import assert_rows_equal, sql_over
from tests.rows import event, create_df, item


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_checksum_audit_matches_full_row_comparison(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    audit_df = replica_content_audit(spark, data_dir).drop(
        "source_checksum", "replica_checksum"
    )
    assert_rows_equal(audit_df, sql_over(data_dir).sql(REPLICA_DIFFERENCES_SQL))


def test_checksums_detect_null_and_array_order_differences_but_ignore_sign_of_zero(
    spark,
):
    pairs = [
        ({"items": []}, {"items": None}),
        ({"items": ["A", "B"]}, {"items": ["B", "A"]}),
        ({"items": [None]}, {"items": [item(None, None, None, genre=None)]}),
        ({"store_id": "x", "store_name": None}, {"store_id": None, "store_name": "x"}),
        ({"total_amount": 0.0}, {"total_amount": -0.0}),
    ]
    source_df, replica_df = (
        create_df(
            spark,
            [
                event(at=f"2026-03-0{day}T10:00:00", **row)
                for day, row in enumerate(side, 1)
            ],
        )
        for side in zip(*pairs)
    )
    audit_df = compare_dates(source_df, replica_df, "business_date").orderBy("row_date")
    assert [row.status for row in audit_df.collect()] == ["content_differs"] * 4 + [
        "equal"
    ]
