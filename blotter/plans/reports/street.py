"""Street crime counts by part of day."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc

from blotter.functions.crime_fields import is_street
from blotter.functions.temporal import NIGHT, TimeEncoding, part_of_day
from blotter.plans.incidents import crime_total
from blotter.plans.ingest.records import with_fields
from blotter.sources import schemas
from blotter.sources.data_folder import DataFolder


def count_street_crimes(
    crimes: DataFrame,
    *group_cols: Column,
    encoding: TimeEncoding = "hhmm",
    unknown: str | None = None
) -> DataFrame:
    """Count street crimes by `group_cols` and part of day."""
    day_part = part_of_day("time_occ", encoding, unknown).alias("part_of_day")
    return crimes.filter(is_street()).groupBy(*group_cols, day_part).agg(crime_total())


def build_street_report(
    crimes: DataFrame, encoding: TimeEncoding = "hhmm", unknown: str | None = None
) -> DataFrame:
    """Count morning, afternoon, evening and night street crimes, sorted by count descending.

    `encoding` specifies the format of time_occ. Crimes with an unparseable time are grouped under `unknown`.
    """
    totals = count_street_crimes(crimes, encoding=encoding, unknown=unknown)
    return totals.orderBy(desc("crime_total"), "part_of_day")


def build_street_report_from_lines(records: DataFrame) -> DataFrame:
    """Build the street report from raw CSV lines, parsing time_occ only after filtering to street crimes."""
    street_records = with_fields(records, schemas.CRIMES, "premis_desc").filter(
        is_street()
    )
    return build_street_report(with_fields(street_records, schemas.CRIMES, "time_occ"))


def street_crimes_by_day_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count street crimes by part of day using HHMM times, grouping unparseable times under null."""
    return build_street_report(DataFolder(spark, data_dir).crimes())


def street_crimes_by_day_part_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the street report with time_occ parsed as minutes since midnight and invalid values counted as night.

    This classifies 08:30 as afternoon. Use it to reconcile with figures computed the same way.
    """
    return build_street_report(
        DataFolder(spark, data_dir).crimes(), encoding="minutes", unknown=NIGHT
    )


def street_crimes_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count street crimes by part of day directly from the raw CSV input."""
    return build_street_report_from_lines(
        DataFolder(spark, data_dir).delivery("crime_lines").records()
    )
