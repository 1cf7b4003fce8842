"""Join newly filed reports to their clearance events, regardless of arrival order."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date, trunc

from blotter.functions.crime_fields import is_cleared, is_new_report
from blotter.operators.joins import lookup_join
from blotter.scratch import new_scratch_path
from blotter.sources.ranged_table import RangePartitionedTable
from blotter.streaming.change_log import ChangeLog, ChangeFeedJob
from blotter.streaming.job import stream_tables

MAX_CLEARANCE_DAYS = 7

_MATCH_SCHEMA = "opening_id bigint, clearing_id bigint, dr_no bigint, seconds_between bigint, cleared_on date"


class TimeToClearance(ChangeFeedJob):
    """Match each report's opening events to clearances within a week and write each pair once to `matches`.

    A match is written by the batch in which the second of its two events arrives. Each batch reads
    the change log only for dates within a week of its own event dates.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.log = ChangeLog(spark, f"{output}/changes", "dr_no bigint, opens boolean")
        self.matches = RangePartitionedTable(
            spark, f"{output}/matches", _MATCH_SCHEMA, trunc("cleared_on", "month")
        )

    def relevant(self, feed: DataFrame) -> DataFrame:
        is_clearance = (col("change_type") == "AMEND") & is_cleared()
        is_opening = is_new_report()
        return feed.filter(is_opening | is_clearance).select(
            "update_id", "changed_at", "dr_no", is_opening.alias("opens")
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        deduplicated = self.log.admit(changes, batch_id)
        if deduplicated is None:
            return
        offsets = [
            timedelta(days)
            for days in range(-MAX_CLEARANCE_DAYS, MAX_CLEARANCE_DAYS + 1)
        ]
        candidate_days = {
            str(date.fromisoformat(day) + offset)
            for day in deduplicated.days
            for offset in offsets
        }
        existing_changes = self.log.entries(candidate_days, batch_id).withColumn(
            "is_new", lit(False)
        )
        new_changes = deduplicated.changes.withColumn("is_new", lit(True))
        self.matches.append(
            _find_new_matches(existing_changes.unionByName(new_changes)), batch_id
        )

    def read(self) -> DataFrame:
        return self.matches.read().drop("cleared_on")


def stream_time_to_clearance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process available changes and return the time to clearance for new reports cleared within a week."""
    job = TimeToClearance(spark, output or new_scratch_path(spark, "time-to-clearance"))
    return job.catch_up(stream_tables(spark, data_dir, "crime_updates"))


def _find_new_matches(changes: DataFrame) -> DataFrame:
    """Range join openings to clearances in the same or next time bucket, where at least one of the two is new."""
    changes = changes.selectExpr(
        "*", f"floor(unix_date(date(changed_at)) / {MAX_CLEARANCE_DAYS}) AS period"
    )
    openings = changes.filter("opens").selectExpr(
        "dr_no",
        "update_id AS opening_id",
        "changed_at AS opened_at",
        "explode(array(period, period + 1)) AS period",
        "explode(if(is_new, array(true, false), array(true))) AS is_new",
    )
    return (
        lookup_join(
            changes.filter("NOT opens"), openings, ["dr_no", "period", "is_new"]
        )
        .filter(
            f"changed_at BETWEEN opened_at AND opened_at + INTERVAL {MAX_CLEARANCE_DAYS} DAYS"
        )
        .withColumn(
            "seconds_between", (col("changed_at") - col("opened_at")).cast("bigint")
        )
        .withColumn("cleared_on", to_date("changed_at"))
        .selectExpr(
            "opening_id",
            "update_id AS clearing_id",
            "dr_no",
            "seconds_between",
            "cleared_on",
        )
    )
