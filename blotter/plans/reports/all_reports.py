"""Resumable job that writes the top months, street crime and division reports."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit

from blotter.functions.crime_fields import off_null_island
from blotter.operators.concurrency import run_in_parallel
from blotter.operators.unions import union_tables
from blotter.plans.reports.divisions import join_firearm_crimes_to_stations
from blotter.plans.reports.months import count_crimes_by_month, rank_months
from blotter.plans.reports.street import count_street_crimes
from blotter.scratch import new_scratch_path
from blotter.sources import schemas
from blotter.sources.data_folder import DataFolder
from blotter.sources.dataset import Dataset
from blotter.sources.readers import (
    read_crime_files,
    read_source,
    require_columns,
    union_required_columns,
)

CRIME_COLUMNS = (
    "date_occ",
    "time_occ",
    "area",
    "premis_desc",
    "weapon_used_cd",
    "lat",
    "lon",
)
STATION_COLUMNS = ("fid", "division", "prec", "x", "y")


def write_all_reports(
    crime_files: Mapping[str, DataFrame],
    stations: DataFrame,
    output: str,
    overwrite: bool = False,
) -> DataFrame:
    """Write each of the three standard reports to its own dataset and return the union of the written rows.

    Inputs are validated before anything is written. Reports already completed in `output` are skipped
    unless `overwrite` is set, so an interrupted job can be resumed by rerunning it.
    """
    spark = stations.sparkSession
    crimes = union_required_columns(crime_files, CRIME_COLUMNS)
    stations = require_columns(stations, STATION_COLUMNS, "The station list")
    report_builders = {
        "top_months": partial(_top_months, crimes),
        "street_day_parts": partial(_street_day_parts, crimes),
        "division_firearms": partial(_division_firearms, crimes, stations),
    }

    def write_report(name: str) -> DataFrame:
        dataset = Dataset(spark, output, name)
        if dataset.is_finished() and not overwrite:
            return dataset.read()
        return dataset.write(
            report_builders[name]()
            .toDF("label", "total")
            .select(lit(name).alias("report"), "*")
        )

    return union_tables(run_in_parallel(spark, write_report, report_builders))


def run_all_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the three standard reports for a data folder and return their rows."""
    data = DataFolder(spark, data_dir)
    return write_all_reports(
        read_crime_files(spark, *data.crime_locations()),
        read_source(spark, data.location("police_stations"), schemas.STATIONS),
        output or new_scratch_path(spark, "reports"),
    )


def _top_months(crimes: DataFrame) -> DataFrame:
    top_months = rank_months(count_crimes_by_month(crimes, real_dates_only=True))
    return top_months.select(format_string("%04d-%02d", "year", "month"), "crime_total")


def _street_day_parts(crimes: DataFrame) -> DataFrame:
    return count_street_crimes(crimes).filter(col("part_of_day").isNotNull())


def _division_firearms(crimes: DataFrame, stations: DataFrame) -> DataFrame:
    return (
        join_firearm_crimes_to_stations(crimes.filter(off_null_island()), stations)
        .groupBy("division")
        .count()
    )
