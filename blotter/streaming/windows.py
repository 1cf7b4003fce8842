"""Sliding window and session window (burst) aggregations of new reports, updated when late changes arrive."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    date_diff,
    expr,
    floor,
    lit,
    to_date,
    unix_date,
    window,
)

from blotter.functions.crime_fields import (
    area_number,
    is_firearm,
    is_located,
    is_new_report,
)
from blotter.operators.joins import lookup_join
from blotter.operators.sequences import with_session_start
from blotter.scratch import checkpoint, new_scratch_path, stage
from blotter.sources.ranged_table import RangePartitionedTable
from blotter.streaming.change_log import ChangeLog, ChangeFeedJob
from blotter.streaming.job import stream_tables

WINDOW_LENGTH = "24 hours"
WINDOW_SLIDE = "6 hours"
BURST_GAP_DAYS = 3

_WINDOW_SCHEMA = (
    "window_start timestamp_ntz, area int, new_reports bigint, firearm_reports bigint"
)
_BURST_SCHEMA = "lat double, lon double, first_at timestamp_ntz, last_at timestamp_ntz, n_reports bigint"
_LOCATION_COLUMNS = ("lat", "lon")
# Partition period lengths in days. The largest exceeds the full calendar range.
_BURST_PERIODS = [8**power for power in range(1, 9)]


class SlidingAreaCounts(ChangeFeedJob):
    """Count new reports per area in 24-hour windows sliding every six hours, and write them to `windows`.

    Each batch appends count deltas to the date partitions of the windows it affects, however old they are.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.log = ChangeLog(spark, f"{output}/changes", "area int, is_firearm boolean")
        partition_key = to_date("window_start")
        self.windows = RangePartitionedTable(
            spark,
            f"{output}/windows",
            _WINDOW_SCHEMA,
            partition_key,
            _sum_window_counts,
        )

    def relevant(self, feed: DataFrame) -> DataFrame:
        new_reports = feed.filter(is_new_report())
        return new_reports.select(
            "update_id", "changed_at", area_number(), is_firearm().alias("is_firearm")
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        deduplicated = self.log.admit(changes, batch_id)
        if deduplicated is None:
            return
        count_deltas = (
            deduplicated.changes.groupBy(
                window("changed_at", WINDOW_LENGTH, WINDOW_SLIDE), "area"
            )
            .agg(
                count("*").alias("new_reports"),
                count_if("is_firearm").alias("firearm_reports"),
            )
            .selectExpr(
                "window.start AS window_start", "area", "new_reports", "firearm_reports"
            )
        )
        self.windows.append(count_deltas, batch_id)

    def read(self) -> DataFrame:
        return self.windows.read()


class FirearmBursts(ChangeFeedJob):
    """Sessionize new firearm reports by location with a maximum gap of 72 hours, and write them to `bursts`.

    Each batch is merged with the stored bursts for its locations and dates, and may extend a burst at either end
    or merge two. A superseded burst is retracted by appending it again with a negative count.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.log = ChangeLog(spark, f"{output}/changes", "lat double, lon double")
        self.bursts = RangePartitionedTable(
            spark,
            f"{output}/bursts",
            _BURST_SCHEMA,
            _burst_partition_key(),
            _get_current_bursts,
        )

    def relevant(self, feed: DataFrame) -> DataFrame:
        return feed.filter(is_new_report() & is_firearm() & is_located()).select(
            "update_id", "changed_at", *_LOCATION_COLUMNS
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        deduplicated = self.log.admit(changes, batch_id)
        if deduplicated is None:
            return
        new_intervals = deduplicated.changes.selectExpr(
            *_LOCATION_COLUMNS,
            "changed_at AS first_at",
            "changed_at AS last_at",
            "1L AS n_reports",
            "true AS is_new",
        )
        # Same-day changes at a location always share a burst, so pre-aggregate to limit hot keys to one row per day.
        daily_intervals = stage(_merge_intervals(new_intervals, to_date("first_at")))
        candidates = lookup_join(
            self.bursts.entries(
                _get_burst_partitions_near(deduplicated.days), batch_id
            ),
            daily_intervals,
            _LOCATION_COLUMNS,
            "semi",
        )
        intervals = daily_intervals.frame.unionByName(
            _get_current_bursts(candidates).withColumn("is_new", lit(False))
        )
        gap = expr(f"INTERVAL {BURST_GAP_DAYS} DAYS")
        intervals = checkpoint(
            with_session_start(intervals, _LOCATION_COLUMNS, "first_at", "last_at", gap)
        )
        retractions = (
            intervals.filter("NOT is_new")
            .drop("session_start")
            .withColumn("n_reports", -col("n_reports"))
        )
        merged_bursts = _merge_intervals(intervals, col("session_start"))
        self.bursts.append(
            _get_current_bursts(merged_bursts.unionByName(retractions)), batch_id
        )

    def read(self) -> DataFrame:
        return self.bursts.read()


def stream_sliding_area_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process available changes and return new report counts per area in 24-hour windows sliding every six hours."""
    job = SlidingAreaCounts(spark, output or new_scratch_path(spark, "sliding-counts"))
    return job.catch_up(stream_tables(spark, data_dir, "crime_updates"))


def stream_firearm_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process available changes and return the bursts of new firearm reports at each location."""
    job = FirearmBursts(spark, output or new_scratch_path(spark, "firearm-bursts"))
    return job.catch_up(stream_tables(spark, data_dir, "crime_updates"))


def _sum_window_counts(counts: DataFrame) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in ("new_reports", "firearm_reports"))
    return counts.groupBy("window_start", "area").agg(*totals)


def _get_current_bursts(entries: DataFrame) -> DataFrame:
    bursts = entries.groupBy(*_LOCATION_COLUMNS, "first_at", "last_at").agg(
        F.sum("n_reports").alias("n_reports")
    )
    return bursts.filter("n_reports != 0")


def _burst_partition_key() -> Column:
    """Build the partition key by bucketing a burst's start date by the shortest period that exceeds its duration."""
    period_lengths = F.filter(
        lit(_BURST_PERIODS), lambda length: length > date_diff("last_at", "first_at")
    )
    return concat_ws(
        "_",
        period_lengths[0],
        floor(unix_date(to_date("first_at")) / period_lengths[0]),
    )


def _get_burst_partitions_near(days: Iterable[str]) -> set[str]:
    """Return the partitions that may hold a burst within the session gap of any of `days` (a few per period length)."""
    epoch_days = [(date.fromisoformat(day) - date(1970, 1, 1)).days for day in days]
    return {
        f"{length}_{period}"
        for day in epoch_days
        for length in _BURST_PERIODS
        for period in range(
            (day - BURST_GAP_DAYS) // length - 1, (day + BURST_GAP_DAYS) // length + 1
        )
    }


def _merge_intervals(intervals: DataFrame, group_key: Column) -> DataFrame:
    """Merge intervals by location and `group_key`, marking the result as new if any input interval is new."""
    merged = intervals.groupBy(*_LOCATION_COLUMNS, group_key.alias("by")).agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("n_reports").alias("n_reports"),
        bool_or("is_new").alias("is_new"),
    )
    return merged.drop("by")
