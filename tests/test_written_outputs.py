"""Test the outputs that jobs write, including after interruptions and reruns."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from blotter.plans.changes import duckdb_sql as changes_sql
from blotter.plans.changes.merge import merge_updates
from blotter.plans.changes.monthly_counts import MonthlyCounts, refresh_counts
from blotter.plans.ingest.reconciliation import reconcile_conversion
from blotter.plans.ingest.records import stack_crime_files
from blotter.plans.ingest.validation import validate_crime_lines
from blotter.plans.quality.cleaning import clean_crimes_by_year
from blotter.plans.quality.star_schema import (
    CODE_TABLES,
    build_crime_star_schema,
    check_referential_integrity,
)
from blotter.plans.reports.all_reports import run_all_reports, write_all_reports
from blotter.sources import schemas
from blotter.sources.data_folder import DataFolder
from blotter.sources.delivery import Delivery
from blotter.sources.output_table import OutputTable
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_change,
    make_crime,
    get_file_mtimes,
    frame,
    make_line_rows,
    opened_ranges,
    stopped_at,
)


def make_delivery(spark, files):
    return Delivery.of_lines(frame(spark, make_line_rows(files), schemas.LINES))


def test_reconciliation_detects_stale_copy(spark, tmp_path):
    lines = ["DR_NO,Date Rptd,DATE OCC", "1,,01/15/2020", "2,,02/15/2020"]
    reconcile_conversion(make_delivery(spark, {"crimes.csv": lines}), str(tmp_path))
    result_df = reconcile_conversion(
        make_delivery(spark, {"crimes.csv": [*lines, "3,,02/16/2020"]}), str(tmp_path)
    )
    assert_rows(
        result_df.drop("file_name", "year"), [(1, 1, 1, True), (2, 2, 1, False)]
    )


def test_header_mismatch_is_logged_only_when_normalized_names_differ(spark, caplog):
    header = ",".join(schemas.CRIMES.names)
    files = {
        "spaced.csv": [header.upper().replace("_", " ")],
        "other.csv": [header.replace("mocodes", "methods")],
    }
    stack_crime_files(make_delivery(spark, files))
    assert caplog.messages == [
        "other.csv: column 10 is headed 'methods' but is read as mocodes"
    ]


def test_rejected_lines_are_quarantined_with_full_text(spark, awkward_dir, tmp_path):
    validate_crime_lines(spark, awkward_dir, str(tmp_path))
    rejected_df = validate_crime_lines(spark, awkward_dir, str(tmp_path)).filter(
        "verdict != 'ok'"
    )
    expected = (
        DataFolder(spark, awkward_dir).read("crime_lines").join(rejected_df, "line_id")
    )
    expected = expected.select("file_name", "line_id", "verdict", "line_text").collect()
    assert {row.verdict for row in expected} == {
        "header",
        "blank",
        "open_quote",
        "field_count",
        "bad_coordinate",
    }
    assert_rows(spark.read.parquet(f"{tmp_path}/quarantine"), expected)


def test_cleaning_rerun_outputs_each_distinct_report_once(spark, awkward_dir, tmp_path):
    clean_crimes_by_year(spark, awkward_dir, str(tmp_path))
    clean_df = clean_crimes_by_year(spark, awkward_dir, str(tmp_path))
    reason_counts = dict(
        spark.read.parquet(f"{tmp_path}/quarantine").groupBy("reason").count().collect()
    )
    assert set(reason_counts) == {"bad_date", "bad_time", "bad_area"}
    assert (
        clean_df.count() + sum(reason_counts.values())
        == DataFolder(spark, awkward_dir).crimes().distinct().count()
    )
    assert {Path(file).parent.name for file in clean_df.inputFiles()} == {
        f"year={row.year}" for row in clean_df.collect()
    }
    assert_rows(
        spark.read.parquet(f"{tmp_path}/crimes").select(clean_df.columns),
        clean_df.collect(),
    )


def test_empty_clean_table_is_readable(spark, empty_dir, tmp_path):
    clean_df = clean_crimes_by_year(spark, empty_dir, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/crimes").dtypes == clean_df.dtypes


def test_star_schema_keeps_all_reports_and_referential_integrity(
    spark, awkward_dir, tmp_path
):
    dimensions_df = build_crime_star_schema(spark, awkward_dir, str(tmp_path))
    facts_df = spark.read.parquet(f"{tmp_path}/facts")
    assert (facts_df.count(), len(facts_df.columns)) == (
        DataFolder(spark, awkward_dir).crimes().count(),
        23,
    )
    assert_rows(
        spark.read.parquet(*(f"{tmp_path}/{name}" for name in CODE_TABLES)),
        dimensions_df.collect(),
    )
    for invalid_df in (
        dimensions_df.filter("code IS NOT NULL"),
        dimensions_df.union(dimensions_df.limit(1)),
    ):
        with pytest.raises(RuntimeError, match="entries in the table"):
            check_referential_integrity(facts_df, invalid_df)


def test_missing_column_raises_before_any_report_is_written(
    spark, awkward_dir, tmp_path
):
    data = DataFolder(spark, awkward_dir)
    with pytest.raises(ValueError, match="short lacks the columns lon"):
        write_all_reports(
            {"whole": data.crimes(), "short": data.crimes().drop("lon")},
            data.stations(),
            str(tmp_path),
        )
    assert not get_file_mtimes(tmp_path)


def test_merge_is_atomic_and_idempotent(spark, awkward_dir, tmp_path):
    data = DataFolder(spark, awkward_dir)
    table = OutputTable(spark, str(tmp_path))
    table.replace(data.read("crimes_recent"))
    with stopped_at(tmp_path.name):
        merge_updates(table.read(), data.updates(), str(tmp_path))
    assert_matches_sql(table.read(), awkward_dir, "FROM crimes_recent")
    for _ in range(2):
        merged_df = merge_updates(table.read(), data.updates(), str(tmp_path))
        assert_matches_sql(merged_df, awkward_dir, changes_sql.MERGED_CRIMES)


def test_monthly_counts_tolerate_failures_and_out_of_order_batches(
    spark, as_if_large, awkward_dir, tmp_path
):
    data = DataFolder(spark, awkward_dir)
    monthly_counts = MonthlyCounts(spark, str(tmp_path))
    first_df, second_df, third_df = (
        data.updates().filter(col("update_id") % 3 == remainder)
        for remainder in range(3)
    )
    monthly_counts.open(data.read("crimes_recent"))
    with stopped_at("counts"):
        monthly_counts.apply(third_df)
    for batch_df in (first_df, third_df, second_df):
        monthly_counts.apply(batch_df)
    assert_matches_sql(
        monthly_counts.counts.read(), awkward_dir, changes_sql.RECOUNTED_MONTHS
    )


def test_daily_batches_apply_amendments_and_withdrawals(spark, tmp_path):
    recent_df = frame(
        spark, [make_crime(dr_no=1), make_crime(dr_no=1), make_crime(dr_no=2)]
    )
    changes = [
        make_change(1, "2025-01-02 09:00", "AMEND", dr_no=1, date_occ="02/01/2020"),
        make_change(2, "2025-01-03 09:00", "WITHDRAW", dr_no=2),
        make_change(
            3,
            "2025-01-01 09:00",
            "AMEND",
            received_at="2025-01-09 09:00",
            dr_no=2,
            date_occ="03/01/2020",
        ),
    ]
    counts_df = refresh_counts(
        recent_df, frame(spark, changes, schemas.UPDATES), str(tmp_path)
    )
    assert_rows(counts_df, [(2020, 1, 3, 0, 2), (2020, 2, 0, 1, 1)])
    assert MonthlyCounts(spark, str(tmp_path)).counts.last_batch() == 3


def test_failed_backlog_commit_leaves_journal_only_one_batch_ahead(spark, tmp_path):
    recent_df = frame(spark, [make_crime(dr_no=dr_no) for dr_no in (1, 2, 3, 4)])
    changes_df = frame(
        spark,
        [
            make_change(day, f"2025-01-0{day}", "WITHDRAW", dr_no=day)
            for day in (1, 2, 3)
        ],
        schemas.UPDATES,
    )
    monthly_counts = MonthlyCounts(spark, str(tmp_path))
    monthly_counts.open(recent_df)
    with stopped_at("counts"):
        monthly_counts.apply_daily(changes_df)
    assert (
        monthly_counts.journal.table.last_batch(),
        monthly_counts.counts.last_batch(),
    ) == (1, 0)
    assert_rows(
        refresh_counts(recent_df, changes_df, str(tmp_path)), [(2020, 1, 4, 1, 1)]
    )


def test_batch_scans_only_affected_journal_partitions(spark, tmp_path):
    monthly_counts = MonthlyCounts(spark, str(tmp_path))
    monthly_counts.open(
        frame(spark, [make_crime(dr_no=dr_no) for dr_no in range(1000, 3000, 50)])
    )
    with opened_ranges() as scanned_partitions:
        monthly_counts.apply(
            frame(
                spark,
                [make_change(1, "2001-01-01", "WITHDRAW", dr_no=1250)],
                schemas.UPDATES,
            )
        )
    assert scanned_partitions == {"journal": {"1200"}}
    assert_rows(monthly_counts.counts.read(), [(2020, 1, 40, 39, 1)])
