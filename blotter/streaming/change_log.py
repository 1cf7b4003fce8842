"""Exactly-once processing of the change feed, however late a duplicate arrives.

The feed has no bound on lateness. A watermark would drop late changes, and `dropDuplicates` without one
would keep every ID in executor state indefinitely, so processed changes are tracked in a Parquet table.
A duplicate has the same changed_at as the original, so a batch reads only the date partitions it affects.
"""

from abc import abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, to_date
from pyspark.sql.streaming import DataStreamWriter

from blotter.scratch import stage
from blotter.sources.ranged_table import RangePartitionedTable
from blotter.streaming.job import StreamJob


@dataclass(frozen=True)
class NewChanges:
    """The previously unseen changes in a batch. Every change date is in `days`."""

    changes: DataFrame
    days: set[str]


class ChangeLog(RangePartitionedTable):
    """A log of processed changes, with one row per update_id, partitioned by change date."""

    def __init__(self, spark: SparkSession, path: str, payload_schema: str):
        """`payload_schema` is the DDL for the columns stored alongside update_id and changed_at."""
        super().__init__(
            spark,
            path,
            f"update_id bigint, changed_at timestamp_ntz, {payload_schema}",
            to_date("changed_at"),
        )

    def admit(self, changes: DataFrame, batch_id: int) -> NewChanges | None:
        """Append and return a batch's unseen changes, or None for an empty batch. A replay returns the same changes."""
        deduplicated = stage(changes.distinct(), days=collect_set(self.range_of))
        if not deduplicated.n_rows:
            return None
        days = set(deduplicated.measures["days"])
        self.append(
            deduplicated.frame.join(self.entries(days, batch_id), "update_id", "anti"),
            batch_id,
        )
        return NewChanges(self.last_entries(), days)


class ChangeFeedJob(StreamJob):
    """Base class for change feed jobs that keep their state in tables rather than on the executors."""

    @abstractmethod
    def relevant(self, feed: DataFrame) -> DataFrame:
        """Select the rows and columns of the feed that the job needs."""

    @abstractmethod
    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of relevant changes to the job's tables."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return self.relevant(stream).writeStream.foreachBatch(self.apply)
