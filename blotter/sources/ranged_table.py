"""Incremental state partitioned by day or key range, so that a batch reads only the partitions it affects."""

from collections import defaultdict
from collections.abc import Callable, Collection
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from blotter.sources.output_table import OutputTable, Version

FOLDERS_PER_MERGE = 4


class RangePartitionedTable:
    """A table in which each batch appends a folder to every range partition it has rows for.

    `partition_expr` gives a row's range as a number or date. `merge_fn` aggregates or deduplicates rows by key, and
    must give the same result on partially merged input. Similarly sized folders in a partition are compacted once
    enough accumulate. This keeps the folder count low and rewrites a row only after the data around it grows by 50%.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_expr: Column,
        merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.table = OutputTable(spark, path, f"{schema}, _batch bigint")
        self.range_of = partition_expr.cast("string")
        self._fold = merge_fn

    def read(self) -> DataFrame:
        """Read all rows and apply the merge function."""
        return self._fold(self.table.read().drop("_batch"))

    def entries(self, partitions: Collection[str], before_batch: int) -> DataFrame:
        """Read the rows written to the given partitions before `before_batch`, without merging them."""
        return self._open(
            lambda _, folder: _parse_range(folder) in partitions,
            col("_batch") < before_batch,
        )

    def last_entries(self) -> DataFrame:
        """Read the rows appended by the latest batch."""
        is_last_batch = col("_batch") == self.table.last_batch()
        return self._open(
            lambda version_name, folder: folder.startswith(version_name), is_last_batch
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, skipping it if it is already committed."""
        if self.table.last_batch() < batch_id:
            self.table.commit(self.draft(df, batch_id))

    def draft(self, df: DataFrame, batch_id: int) -> Version:
        """Write a new batch, compacting as needed. Its rows are visible once the returned version is committed."""
        version = self.table.current()
        df, retained_folders = df.withColumn("_batch", lit(batch_id).cast("long")), (
            version.folders if version else {}
        )
        if version and (to_compact := _select_folders_to_compact(version)):
            compacted = self._fold(
                self.table.read_folders(version, to_compact).drop("_batch")
            )
            df = df.unionByName(compacted.withColumn("_batch", lit(version.batch)))
            retained_folders = {
                folder: size
                for folder, size in retained_folders.items()
                if folder not in to_compact
            }
        new_version = self.table.draft(
            df.withColumn("range", self.range_of).hint("rebalance", "range"),
            batch_id,
            "range",
        )
        return replace(new_version, folders=retained_folders | new_version.folders)

    def _open(
        self, folder_filter: Callable[[str, str], bool], row_filter: Column
    ) -> DataFrame:
        version = self.table.current()
        if version is None:
            return self.table.read().drop("_batch")
        folders = [
            folder for folder in version.folders if folder_filter(version.name, folder)
        ]
        return (
            self.table.read_folders(version, folders).filter(row_filter).drop("_batch")
        )


def number_range(column: str, prefix_length: int) -> Column:
    """Bucket a number by zeroing all but its first `prefix_length` characters, giving few ranges for any ID scheme."""
    return expr(
        f"rpad(left(string({column}), {prefix_length}), length(string({column})), '0')"
    )


def _parse_range(folder: str) -> str:
    return folder.partition("=")[2]


def _select_folders_to_compact(version: Version) -> set[str]:
    """Select folders for size-tiered compaction.

    In each partition, take folders from newest to oldest, stopping before one that is more than twice their
    combined size. Only runs of at least `FOLDERS_PER_MERGE` folders are selected.
    """
    runs = defaultdict(list)
    run_sizes = defaultdict(int)
    closed_partitions = set()
    for folder, size in reversed(version.folders.items()):
        partition = _parse_range(folder)
        if runs[partition] and size > 2 * run_sizes[partition]:
            closed_partitions.add(partition)
        if partition not in closed_partitions:
            runs[partition].append(folder)
            run_sizes[partition] += size
    return {
        folder
        for run in runs.values()
        if len(run) >= FOLDERS_PER_MERGE
        for folder in run
    }
