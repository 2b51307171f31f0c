"""End-to-end tests of the data lake lifecycle through the CLI."""

import re
from datetime import date
from pathlib import Path

import pytest

from shelflake import schemas
from shelflake.cli import main
from shelflake.sources.tables import table_scan
from tests.compare import assert_rows_equal


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a CLI command on a temporary lake and returns its stdout."""

    def run_command(command: str, lake=tmp_path / "lake") -> str:
        main([*command.split(), "--lake", str(lake)])
        return capsys.readouterr().out

    return run_command


def test_import_csv_quarantines_malformed_records(spark, tmp_path, run):
    # Synthetic, deliberately malformed records.
    header = ",".join(schemas.HISTORY.names)
    expected_rejections = {
        "B,,n/a,2,3,2026-01-31": "bad_value: base_popularity",
        'C,"never closed,1,2,3,2026-01-31': "quoting",
        "D,too few": "field_count",
    }
    lines = [
        header,
        *expected_rejections,
        'A,"Two\n""lines""",1e1,,3,2026-01-31',
        header,
    ]
    (tmp_path / "books_history.csv").write_text("\n".join(lines))
    (tmp_path / "books.csv").write_text("")
    assert re.search(r"header\| +2\|", run(f"import-csv --folder {tmp_path}"))
    catalog_dir = f"{tmp_path}/lake/gold/catalog"
    history = table_scan(spark, f"{catalog_dir}/books_history", schemas.HISTORY)
    assert_rows_equal(
        history, [("A", 'Two\n"lines"', 10.0, None, 3.0, date(2026, 1, 31))]
    )
    rejected_df = spark.read.parquet(f"{catalog_dir}/rejected/books_history")
    assert_rows_equal(
        rejected_df.select("csv_text", "reason"), list(expected_rejections.items())
    )


def test_missing_option_raises_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["report", "--lake", "anywhere"])
    assert "--day" in capsys.readouterr().err
