"""Shared file sources, checkpointing and trigger handling for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from blotter.operators.unions import union_tables
from blotter.sources.data_folder import TABLE_SCHEMAS, DataFolder
from blotter.sources.filesystem import Folder, escape_glob

BYTES_PER_BATCH = 256 * 1024**3


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet folder or a single Parquet file as a stream.

    Micro-batches are limited to `files_per_batch` files if given, otherwise to `BYTES_PER_BATCH` bytes.
    """
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"There is nothing to stream from at {path}.")
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    # The file source rejects a path to a single file, but accepts a glob that matches only that path.
    parent, separator, name = escape_glob(path.rstrip("/")).rpartition("/")
    return (
        spark.readStream.schema(schema)
        .options(**rate_limit)
        .parquet(f"{parent}{separator}{{{name}}}")
    )


def stream_tables(spark: SparkSession, data_dir: str, *tables: str) -> DataFrame:
    """Union the given tables from a data folder into one stream."""
    data_folder = DataFolder(spark, data_dir)
    return union_tables(
        read_stream(spark, data_folder.location(table), TABLE_SCHEMAS[table])
        for table in tables
    )


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables in one `output` folder.

    Restarting with the same folder resumes from the checkpoint. Spark replays at most the last batch,
    with the same batch ID, and every table recognises batches that it has already committed.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Transform the stream and return a writer configured with its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output published so far."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with `trigger_interval` (e.g. '1 minute'), or with an available-now trigger if omitted."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.writer(stream)
            .trigger(**trigger)
            .start(checkpointLocation=f"{self.output}/checkpoint")
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input, then return the published output."""
        self.start(stream).awaitTermination()
        return self.read()
