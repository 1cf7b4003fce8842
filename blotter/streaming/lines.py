"""Streaming conversion of raw crime CSV lines to Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from blotter.functions.text import is_blank
from blotter.plans.ingest.records import parse_crime_lines
from blotter.scratch import new_scratch_path
from blotter.sources import schemas
from blotter.streaming.job import StreamJob, stream_tables

# A stream has no first line, so header rows are detected by prefix.
CSV_HEADER_PREFIX = "DR_NO,"

_REPORT_COLUMNS = (
    "dr_no",
    "date_occ",
    "time_occ",
    "area",
    "premis_desc",
    "weapon_used_cd",
)
_RECORDS_SCHEMA = ", ".join(
    [
        "line_id bigint",
        "file_name string",
        *(f"{name} string" for name in schemas.CRIMES.names),
    ]
)


class CsvToParquetSink(StreamJob):
    """Parse each data line into 28 string fields and write it exactly once to the `records` Parquet table."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        data_lines = stream.filter(
            ~is_blank("line_text") & ~col("line_text").startswith(CSV_HEADER_PREFIX)
        )
        return (
            parse_crime_lines(data_lines)
            .writeStream.format("parquet")
            .option("path", f"{self.output}/records")
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(_RECORDS_SCHEMA).parquet(f"{self.output}/records")


def stream_csv_to_parquet(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream raw crime lines into a Parquet table and return the columns that the reports use."""
    job = CsvToParquetSink(spark, output or new_scratch_path(spark, "line-conversion"))
    records = job.catch_up(stream_tables(spark, data_dir, "crime_lines"))
    return records.select("line_id", "file_name", *_REPORT_COLUMNS)
