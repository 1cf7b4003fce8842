"""Working storage that outlives any executor: the shared folder named by `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from blotter.sources.filesystem import Folder, escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Approximate per-row overhead in a hash table, excluding the values.
_ROW_OVERHEAD_BYTES = 32
_UNKNOWN_SIZE = 2**63 - 1


@dataclass(frozen=True)
class StagedDataFrame:
    """A checkpointed DataFrame and the metrics observed while writing it."""

    frame: DataFrame
    n_rows: int
    n_bytes: int
    measures: dict[str, Any]


@dataclass(frozen=True)
class PartitionedDataset:
    """A Parquet dataset partitioned by the column `key`."""

    spark: SparkSession
    folder: Folder
    schema: StructType
    key: str

    def values(self) -> list[str]:
        """List the values of the non-empty partitions."""
        return [
            name.partition("=")[2]
            for name in self.folder.names_descending(f"{self.key}=*")
        ]

    def whole(self) -> DataFrame:
        """Read all partitions."""
        return self.spark.read.schema(self.schema).parquet(
            escape_glob(self.folder.path)
        )

    def part(self, value: str) -> DataFrame:
        """Read one partition, without the partition column. No other partition is listed or scanned."""
        partition_dir = f"{self.key}={value}"
        data_schema = StructType(
            [field for field in self.schema if field.name != self.key]
        )
        paths = (
            [escape_glob(self.folder / partition_dir)]
            if self.folder.holds(partition_dir)
            else []
        )
        return self.spark.read.schema(data_schema).parquet(*paths)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage."""
    spark = rows.sparkSession
    _get_checkpoint_dir(spark)
    checkpointed = rows.checkpoint()
    plan = checkpointed._jdf.queryExecution()
    if plan.analyzed().stats().sizeInBytes() <= _UNKNOWN_SIZE:
        return checkpointed
    # A checkpoint inherits Spark's size estimate, which every join multiplies. In iterative jobs it grows
    # until BigInt multiplication dominates planning, so rebuild the DataFrame to reset an inflated estimate.
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            plan.toRdd(), checkpointed._jdf.schema(), False
        ),
        spark,
    )


def stage(rows: DataFrame, **metrics: Column) -> StagedDataFrame:
    """Checkpoint the DataFrame, observing its row count, estimated size and any extra metrics in the same pass."""
    row_size_sql = " + ".join(
        _column_size_sql(f"`{field.name}`", field.dataType) for field in rows.schema
    )
    observation = Observation()
    checkpointed = checkpoint(
        rows.observe(
            observation,
            expr("count(*) AS n_rows"),
            expr(
                f"coalesce(sum({_ROW_OVERHEAD_BYTES} + {row_size_sql}), 0) AS n_bytes"
            ),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
    )
    observed = dict(observation.get)
    return StagedDataFrame(
        checkpointed, observed.pop("n_rows"), observed.pop("n_bytes"), observed
    )


@contextmanager
def split_by(rows: DataFrame, key: str) -> Iterator[PartitionedDataset]:
    """Write a dataset partitioned by `key`, a path-safe string column, in one pass. It is deleted on exit."""
    spark = rows.sparkSession
    with Folder(spark, _get_checkpoint_dir(spark)).temporary_child("split") as folder:
        rows.write.parquet(folder.path, partitionBy=key)
        yield PartitionedDataset(spark, folder, rows.schema, key)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, for jobs with no configured output path."""
    return f"{_get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="blotter-"))
    return sc.getCheckpointDir()


def _column_size_sql(column: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return " + ".join(
            _column_size_sql(f"{column}.`{field.name}`", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, (StringType, BinaryType, ArrayType, MapType)):
        return f"8L + coalesce(octet_length(cast({column} AS string)), 0)"
    return "8L"
