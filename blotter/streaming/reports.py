"""Streaming aggregations that keep the standard reports up to date as crime records arrive.

Records can arrive years late, so there is no watermark. State stays bounded without one: it holds
one row per month, area or division, regardless of input volume.
"""

import uuid
from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from blotter.functions.crime_fields import area_number, is_located
from blotter.plans.incidents import crime_total, filter_valid_dates
from blotter.plans.reports.divisions import (
    aggregate_division_distances,
    join_firearm_crimes_to_stations,
)
from blotter.plans.reports.months import rank_months
from blotter.plans.reports.street import count_street_crimes
from blotter.scratch import new_scratch_path
from blotter.sources.data_folder import CRIME_TABLES, DataFolder
from blotter.sources.output_table import OutputTable
from blotter.streaming.job import StreamJob, stream_tables

# Keep this low: each state store partition writes a file per batch, and the state is only a few hundred rows.
STATE_PARTITIONS = 4

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


class RunningReport(StreamJob):
    """Base class for streaming aggregations that overwrite the `report` table after every batch."""

    schema: str

    @abstractmethod
    def totals(self, crimes: DataFrame) -> DataFrame:
        """Build the streaming aggregation."""

    def finish(self, totals: DataFrame) -> DataFrame:
        """Apply post-aggregation steps that streaming DataFrames do not support, such as ranking."""
        return totals

    def writer(self, totals: DataFrame) -> DataStreamWriter:
        return totals.writeStream.outputMode("complete").foreachBatch(self._publish)

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query in an isolated session so that its shuffle partition count does not affect other jobs."""
        session = stream.sparkSession.newSession()
        for key, value in (
            stream.sparkSession.conf.getAll
            | {_SHUFFLE_PARTITIONS_KEY: STATE_PARTITIONS}
        ).items():
            if session.conf.isModifiable(key):
                session.conf.set(key, value)
        view = f"stream_{uuid.uuid4().hex}"
        self.totals(stream).createGlobalTempView(view)
        try:
            return super().start(
                session.table(
                    f"{session.conf.get('spark.sql.globalTempDatabase')}.{view}"
                ),
                trigger_interval,
            )
        finally:
            session.catalog.dropGlobalTempView(view)

    def read(self) -> DataFrame:
        return self._table().read()

    def _publish(self, totals: DataFrame, batch_id: int) -> None:
        self._table().replace(self.finish(totals).repartition(1), batch_id)

    def _table(self) -> OutputTable:
        return OutputTable(self.spark, f"{self.output}/report", self.schema)


class RunningTopMonths(RunningReport):
    """Track the top three months of each year by crime count."""

    schema = "year int, month int, crime_total bigint, ranking int"

    def totals(self, crimes: DataFrame) -> DataFrame:
        return filter_valid_dates(crimes).groupBy("year", "month").agg(crime_total())

    def finish(self, totals: DataFrame) -> DataFrame:
        return rank_months(totals)


class RunningStreetCounts(RunningReport):
    """Count street crimes by area and part of day."""

    schema = "area int, part_of_day string, crime_total bigint"

    def totals(self, crimes: DataFrame) -> DataFrame:
        return count_street_crimes(crimes, area_number())


class RunningDivisionDistances(RunningReport):
    """Track each division's firearm crime count and the mean distance of those crimes from its station."""

    schema = "division string, average_distance double, incidents_total bigint"

    def __init__(self, spark: SparkSession, output: str, stations: DataFrame):
        super().__init__(spark, output)
        self.stations = stations

    def totals(self, crimes: DataFrame) -> DataFrame:
        return aggregate_division_distances(
            join_firearm_crimes_to_stations(crimes.filter(is_located()), self.stations)
        )


def stream_top_months(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process available records and return the top three months of each year by crime count."""
    job = RunningTopMonths(spark, output or new_scratch_path(spark, "top-months"))
    return job.catch_up(stream_tables(spark, data_dir, *CRIME_TABLES))


def stream_street_day_parts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process available records and return street crime counts by area and part of day."""
    job = RunningStreetCounts(spark, output or new_scratch_path(spark, "street-counts"))
    return job.catch_up(stream_tables(spark, data_dir, *CRIME_TABLES))


def stream_division_distance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process available records and return each division's firearm crime count and mean distance to its station."""
    stations = DataFolder(spark, data_dir).stations()
    job = RunningDivisionDistances(
        spark, output or new_scratch_path(spark, "division-distances"), stations
    )
    return job.catch_up(stream_tables(spark, data_dir, *CRIME_TABLES))
