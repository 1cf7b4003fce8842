"""Streaming jobs that deduplicate the change feed and maintain each report's current state."""

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.crime_fields import is_withdrawal
from blotter.plans.changes.merge import RANGE_DIGITS, latest_changes
from blotter.scratch import new_scratch_path
from blotter.sources.ranged_table import RangePartitionedTable, number_range
from blotter.streaming.change_log import ChangeLog, ChangeFeedJob
from blotter.streaming.job import stream_tables

LATENESS_THRESHOLD = "INTERVAL 1 HOUR"

_STATE_COLUMNS = (
    "dr_no",
    "update_id",
    "changed_at",
    "date_occ",
    "area",
    "status_cd",
    "lat",
    "lon",
)
_STATE_SCHEMA = (
    "dr_no bigint, update_id bigint, changed_at timestamp_ntz, date_occ string, area string, status_cd string,"
    " lat double, lon double, withdrawn boolean"
)


class DistinctChanges(ChangeFeedJob):
    """Write each change exactly once to the `changes` table, flagging late arrivals."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.log = ChangeLog(
            spark,
            f"{output}/changes",
            "dr_no bigint, change_type string, is_late boolean",
        )

    def relevant(self, feed: DataFrame) -> DataFrame:
        is_late = f"received_at > changed_at + {LATENESS_THRESHOLD} AS is_late"
        return feed.selectExpr(
            "update_id", "changed_at", "dr_no", "change_type", is_late
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        self.log.admit(changes, batch_id)

    def read(self) -> DataFrame:
        return self.log.read().select(
            "update_id", "dr_no", "change_type", "changed_at", "is_late"
        )


class CurrentReports(ChangeFeedJob):
    """Maintain the latest state of each report in the `reports` table.

    Each batch appends its latest change per report to that report's range partition, where the newest takes precedence.
    Withdrawals are kept as tombstones so that an older change cannot restore a withdrawn report.
    """

    def __init__(
        self, spark: SparkSession, output: str, range_digits: int = RANGE_DIGITS
    ):
        super().__init__(spark, output)
        partition_key = number_range("dr_no", range_digits)
        self.reports = RangePartitionedTable(
            spark, f"{output}/reports", _STATE_SCHEMA, partition_key, latest_changes
        )

    def relevant(self, feed: DataFrame) -> DataFrame:
        return feed.select(*_STATE_COLUMNS, is_withdrawal().alias("withdrawn"))

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        self.reports.append(latest_changes(changes), batch_id)

    def read(self) -> DataFrame:
        return self.reports.read().filter("NOT withdrawn").drop("withdrawn")


def stream_dedup_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process available changes and return them deduplicated, flagging those that arrived over an hour late."""
    job = DistinctChanges(spark, output or new_scratch_path(spark, "distinct-changes"))
    return job.catch_up(stream_tables(spark, data_dir, "crime_updates"))


def stream_current_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process available changes and return the latest state of every report that is not withdrawn."""
    job = CurrentReports(spark, output or new_scratch_path(spark, "current-reports"))
    return job.catch_up(stream_tables(spark, data_dir, "crime_updates"))
