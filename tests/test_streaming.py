"""Check that streaming jobs match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import random
from datetime import date, datetime, timedelta

import pytest

from blotter.sources import schemas
from blotter.sources.data_folder import DataFolder
from blotter.streaming import duckdb_sql as streaming_sql
from blotter.streaming.clearance import TimeToClearance
from blotter.streaming.current_state import CurrentReports, DistinctChanges
from blotter.streaming.job import read_stream
from blotter.streaming.lines import CsvToParquetSink
from blotter.streaming.reports import (
    STATE_PARTITIONS,
    RunningDivisionDistances,
    RunningStreetCounts,
    RunningTopMonths,
)
from blotter.streaming.windows import FirearmBursts, SlidingAreaCounts
from tests import awkward_city
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_change,
    make_crime,
    opened_ranges,
    run_sql,
    settings,
    stopped_at,
    write_parquet,
)


class Inbox:
    """A streaming source directory in which each delivered file becomes one micro-batch."""

    def __init__(self, spark, base_dir, schema):
        self.spark = spark
        self.folder = base_dir / "inbox"
        self.schema = schema
        self.delivered = 0

    def deliver(self, *rows):
        self.delivered += 1
        write_parquet(
            self.folder / f"{self.delivered}.parquet", list(rows), self.schema
        )
        return self.stream()

    def stream(self):
        return read_stream(self.spark, str(self.folder), self.schema, files_per_batch=1)


def split_into_thirds(*tables):
    rows = [row for table in tables for row in awkward_city.generate_tables()[table]]
    random.Random(1).shuffle(rows)
    return rows[0::3], rows[1::3], rows[2::3]


@pytest.mark.parametrize(
    "job_type, statement, table, published",
    [
        (DistinctChanges, "DISTINCT_CHANGES", "changes", True),
        (CurrentReports, "CURRENT_REPORTS", "reports", True),
        (SlidingAreaCounts, "SLIDING_AREA_COUNTS", "windows", False),
        (SlidingAreaCounts, "SLIDING_AREA_COUNTS", "windows", True),
        (FirearmBursts, "FIREARM_BURSTS", "bursts", False),
        (FirearmBursts, "FIREARM_BURSTS", "bursts", True),
        (TimeToClearance, "TIME_TO_CLEARANCE", "changes", False),
        (TimeToClearance, "TIME_TO_CLEARANCE", "matches", True),
    ],
)
def test_change_feed_job_recovers_from_mid_batch_failure(
    spark, awkward_dir, tmp_path, job_type, statement, table, published
):
    inbox = Inbox(spark, tmp_path, schemas.UPDATES)
    output_dir = f"{tmp_path}/job"
    first_batch, second_batch, third_batch = split_into_thirds("crime_updates")
    job_type(spark, output_dir).catch_up(inbox.deliver(*first_batch))
    with stopped_at(table, published):
        job_type(spark, output_dir).catch_up(inbox.deliver(*second_batch))
    result_df = job_type(spark, output_dir).catch_up(
        inbox.deliver(*third_batch, *first_batch)
    )
    assert_matches_sql(result_df, awkward_dir, getattr(streaming_sql, statement))


@pytest.mark.parametrize(
    "statement", ["TOP_MONTHS", "STREET_COUNTS", "DIVISION_DISTANCES"]
)
def test_running_report_recovers_from_mid_batch_failure(
    spark, awkward_dir, tmp_path, statement
):
    inbox = Inbox(spark, tmp_path, schemas.CRIMES)
    output_dir = f"{tmp_path}/job"
    job = {
        "TOP_MONTHS": RunningTopMonths(spark, output_dir),
        "STREET_COUNTS": RunningStreetCounts(spark, output_dir),
        "DIVISION_DISTANCES": RunningDivisionDistances(
            spark, output_dir, DataFolder(spark, awkward_dir).stations()
        ),
    }[statement]
    first_batch, second_batch, third_batch = split_into_thirds(
        "crimes_past", "crimes_recent"
    )
    job.catch_up(inbox.deliver(*first_batch))
    with stopped_at("report", published=True):
        job.catch_up(inbox.deliver(*second_batch))
    assert_matches_sql(
        job.catch_up(inbox.deliver(*third_batch)),
        awkward_dir,
        getattr(streaming_sql, statement),
    )


def test_lines_are_written_exactly_once_across_restarts(spark, awkward_dir, tmp_path):
    inbox = Inbox(spark, tmp_path, schemas.LINES)
    for lines in (*split_into_thirds("crime_lines"), []):
        stored_df = CsvToParquetSink(spark, f"{tmp_path}/job").catch_up(
            inbox.deliver(*lines)
        )
    assert stored_df.columns == ["line_id", "file_name", *schemas.CRIMES.names]
    columns, expected = run_sql(awkward_dir, streaming_sql.STORED_LINES)
    assert_rows(stored_df.select(columns), expected)


def test_outranked_month_is_removed_from_top_months(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, schemas.CRIMES)
    job = RunningTopMonths(spark, f"{tmp_path}/job")
    report_df = job.catch_up(
        inbox.deliver(
            *(make_crime(date_occ=f"0{month}/01/2020") for month in (1, 2, 3))
        )
    )
    assert_rows(report_df.select("month", "ranking"), [(1, 1), (2, 2), (3, 3)])
    report_df = job.catch_up(inbox.deliver(*[make_crime(date_occ="09/01/2020")] * 2))
    assert_rows(report_df.select("month", "ranking"), [(9, 1), (1, 2), (2, 3)])


def test_running_totals_limit_state_partitions_without_changing_session_conf(
    spark, tmp_path
):
    with settings(
        spark, {"spark.sql.shuffle.partitions": "500"}
    ), pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            spark.conf,
            "set",
            lambda *setting: pytest.fail(f"The job set {setting} for its caller."),
        )
        RunningTopMonths(spark, f"{tmp_path}/job").catch_up(
            Inbox(spark, tmp_path, schemas.CRIMES).deliver(make_crime())
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "500"
    assert len(list(tmp_path.glob("job/checkpoint/state/0/[0-9]*"))) == STATE_PARTITIONS


@pytest.mark.parametrize(
    "job_type, most",
    [
        (DistinctChanges, {"changes": 1}),
        (CurrentReports, {}),
        (SlidingAreaCounts, {"changes": 1}),
        (FirearmBursts, {"changes": 1, "bursts": 3}),
        (TimeToClearance, {"changes": 3}),
    ],
)
def test_late_change_scans_only_affected_partitions(spark, tmp_path, job_type, most):
    def make_firearm_change(update_id, day_offset):
        return make_change(
            update_id,
            str(date(2024, 1, 1) + timedelta(day_offset)),
            dr_no=100 * update_id,
            weapon_used_cd="102",
        )

    inbox = Inbox(spark, tmp_path, schemas.UPDATES)
    job = job_type(spark, f"{tmp_path}/job")
    job.start(
        inbox.deliver(
            *(make_firearm_change(update_id, 5 * update_id) for update_id in range(30))
        )
    ).awaitTermination()
    with opened_ranges() as scanned_partitions:
        job.start(
            inbox.deliver(make_firearm_change(50, 10), make_firearm_change(51, 400))
        ).awaitTermination()
    assert scanned_partitions.keys() == most.keys()
    assert all(len(scanned_partitions[table]) <= limit for table, limit in most.items())


def test_late_change_updates_long_running_burst(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, schemas.UPDATES)
    job = FirearmBursts(spark, f"{tmp_path}/job")
    days = [str(date(2024, 1, 1) + timedelta(3 * i)) for i in range(100)]
    job.catch_up(
        inbox.deliver(
            *(
                make_change(update_id, day, weapon_used_cd="102")
                for update_id, day in enumerate(days)
            )
        )
    )
    assert_rows(
        job.catch_up(
            inbox.deliver(make_change(500, days[80], weapon_used_cd="102"))
        ).select("n_reports"),
        [(101,)],
    )


def test_late_change_merges_two_bursts(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, schemas.UPDATES)
    job = FirearmBursts(spark, f"{tmp_path}/job")
    first, middle, last = (
        make_change(day, f"2025-01-0{day}", weapon_used_cd="102") for day in (1, 4, 7)
    )
    assert job.catch_up(inbox.deliver(first, last)).count() == 2
    merged_df = job.catch_up(inbox.deliver(middle))
    assert_rows(
        merged_df.drop("lat", "lon"), [(datetime(2025, 1, 1), datetime(2025, 1, 7), 3)]
    )


def test_only_newer_change_restores_withdrawn_report(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, schemas.UPDATES)
    job = CurrentReports(spark, f"{tmp_path}/job")
    job.catch_up(inbox.deliver(make_change(1, "2025-01-05", "WITHDRAW")))
    assert job.catch_up(inbox.deliver(make_change(2, "2025-01-01"))).isEmpty()
    assert_rows(
        job.catch_up(inbox.deliver(make_change(3, "2025-01-09", "AMEND"))).select(
            "update_id"
        ),
        [(3,)],
    )


def test_read_stream_raises_on_missing_source_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_stream(spark, f"{tmp_path}/nowhere", schemas.UPDATES)
