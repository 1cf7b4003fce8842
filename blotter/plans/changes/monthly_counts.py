"""Maintain monthly crime counts incrementally from batches of changes.

A journal records a +1 delta for each report's month; a change that replaces or withdraws the report
records a reversing entry. Each journal batch is then applied to the counts table exactly once.
Both steps are atomic, and if a run stops between them, the next run completes it.
"""

from collections.abc import Iterable
from functools import partial
from operator import call

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    expr,
    lit,
    row_number,
    trunc,
    when,
)

from blotter.functions.crime_fields import is_withdrawal, occurrence_date
from blotter.operators.concurrency import run_in_parallel
from blotter.operators.joins import lookup_join
from blotter.plans.changes.merge import RANGE_DIGITS, latest_changes
from blotter.scratch import StagedDataFrame, new_scratch_path, split_by, stage
from blotter.sources.data_folder import DataFolder
from blotter.sources.output_table import OutputTable, Version
from blotter.sources.ranged_table import RangePartitionedTable, number_range

_INITIAL_BATCH = 0
_CHANGE_STRUCT = "struct<changed_at: timestamp_ntz, update_id: bigint>"
_JOURNAL_SCHEMA = f"dr_no bigint, period date, amount bigint, change {_CHANGE_STRUCT}"


class MonthlyCounts:
    """Manage the `journal` and `counts` tables in one output folder.

    The journal is partitioned by the first `range_digits` digits of the report number. This setting must not
    change for an existing output folder. A batch reads only the partitions that contain its reports.
    """

    def __init__(
        self, spark: SparkSession, output: str, range_digits: int = RANGE_DIGITS
    ):
        self.journal = RangePartitionedTable(
            spark,
            f"{output}/journal",
            _JOURNAL_SCHEMA,
            number_range("dr_no", range_digits),
            _aggregate_balances,
        )
        self.counts = OutputTable(spark, f"{output}/counts")

    def open(self, crimes: DataFrame) -> None:
        """Load the initial snapshot of reports, unless it has already been loaded."""
        entries = crimes.select("dr_no", _period().alias("period")).filter(
            "period IS NOT NULL"
        )
        entries = entries.selectExpr(
            "*", "1L AS amount", f"cast(NULL AS {_CHANGE_STRUCT}) AS change"
        )
        self.journal.append(_aggregate_balances(entries), _INITIAL_BATCH)
        self._post()

    def apply(self, updates: DataFrame) -> None:
        """Apply one batch of changes, ignoring any that are no newer than the report's latest journaled change."""
        self._book([_with_period(updates)])

    def apply_daily(self, updates: DataFrame) -> None:
        """Apply a backlog as one batch per received date, scanning the input only once."""
        dated_updates = _with_period(
            updates, col("received_at").cast("date").cast("string").alias("day")
        )
        with split_by(dated_updates, "day") as daily_partitions:
            self._book(map(daily_partitions.part, sorted(daily_partitions.values())))

    def _book(self, batches: Iterable[DataFrame]) -> None:
        """Write each batch's journal entries while applying the previous batch to the counts and prefetching the next.

        Entries are committed after all three finish, so the journal is at most one batch ahead of the counts.
        """
        pending_batches = map(self._offers, batches)
        staged_changes = next(pending_batches, None)
        while staged_changes:
            tasks = (
                partial(self._draft, staged_changes),
                self._post,
                partial(next, pending_batches, None),
            )
            draft_version, _, staged_changes = run_in_parallel(
                self.counts.spark, call, tasks
            )
            self.journal.table.commit(draft_version)
        self._post()

    def _offers(self, changes: DataFrame) -> StagedDataFrame:
        """Stage the latest change for each report in a batch and collect the affected range partitions."""
        latest = latest_changes(changes).selectExpr(
            "dr_no", "period", "struct(changed_at, update_id) AS offered"
        )
        return stage(latest, ranges=collect_set(self.journal.range_of))

    def _draft(self, staged_changes: StagedDataFrame) -> Version:
        """Write an uncommitted journal version that reverses superseded entries and records the newer changes."""
        batch_id = self.journal.table.last_batch() + 1
        existing_entries = lookup_join(
            self.journal.entries(set(staged_changes.measures["ranges"]), batch_id),
            staged_changes,
            ["dr_no"],
            "semi",
        )
        entries = (
            existing_entries.unionByName(staged_changes.frame, allowMissingColumns=True)
            .selectExpr(
                "dr_no",
                "period",
                "coalesce(-amount, 1) AS amount",
                "max(offered) OVER (PARTITION BY dr_no) AS change",
                "max(change) OVER (PARTITION BY dr_no) AS known",
            )
            .filter("known IS NULL OR change > known")
        )
        return self.journal.draft(
            _aggregate_balances(entries.filter("amount != 0")), batch_id
        )

    def _post(self) -> None:
        """Apply the latest journal batch to the counts, unless it has already been applied."""
        batch_id = self.journal.table.last_batch()
        if self.counts.last_batch() >= batch_id:
            return
        deltas = (
            self.journal.last_entries()
            .filter("period IS NOT NULL")
            .selectExpr(
                "year(period) AS year",
                "month(period) AS month",
                f"{'amount' if batch_id == _INITIAL_BATCH else '0L'} AS total_before",
                "amount AS total_after",
            )
        )
        if batch_id != _INITIAL_BATCH:
            deltas = deltas.unionByName(self.counts.read().drop("ranking"))
        totals = (
            deltas.groupBy("year", "month")
            .agg(
                F.sum("total_before").alias("total_before"),
                F.sum("total_after").alias("total_after"),
            )
            .filter("total_before > 0 OR total_after > 0")
        )
        ranking = row_number().over(
            Window.partitionBy("year").orderBy(desc("total_after"), "month")
        )
        self.counts.replace(totals.withColumn("ranking", ranking), batch_id)


def refresh_counts(
    recent: DataFrame, updates: DataFrame, output: str, since: str | None = None
) -> DataFrame:
    """Update the stored monthly counts and rankings in daily batches, using changes received on or after `since`."""
    counts = MonthlyCounts(recent.sparkSession, output)
    counts.open(recent)
    counts.apply_daily(
        updates.filter(col("received_at") >= lit(since).cast("date"))
        if since
        else updates
    )
    return counts.counts.read()


def refresh_monthly_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return monthly counts for the recent crime file before and after applying all daily change batches."""
    data = DataFolder(spark, data_dir)
    return refresh_counts(
        data.read("crimes_recent"),
        data.updates(),
        output or new_scratch_path(spark, "monthly-counts"),
    )


def _aggregate_balances(entries: DataFrame) -> DataFrame:
    """Sum entries per report and month. Zero balances are kept because they may hold the report's latest change."""
    return entries.groupBy("dr_no", "period").agg(
        expr("sum(amount) AS amount"), expr("max(change) AS change")
    )


def _with_period(updates: DataFrame, *extra_cols: Column) -> DataFrame:
    period = when(~is_withdrawal(), _period()).alias("period")
    return updates.select("dr_no", "changed_at", "update_id", period, *extra_cols)


def _period() -> Column:
    """Truncate the occurrence date to the first day of its month."""
    return trunc(occurrence_date(), "month")
