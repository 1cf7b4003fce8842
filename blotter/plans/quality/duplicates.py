"""Duplicate detection for crime reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from blotter.functions.crime_fields import is_located
from blotter.functions.temporal import clock_time
from blotter.operators.columns import FINGERPRINT_COLUMNS, with_fingerprint
from blotter.operators.joins import lookup_join
from blotter.plans.incidents import filter_valid_dates
from blotter.sources.data_folder import DataFolder

_INCIDENT_KEY = ("day", "clock", "lat", "lon", "crm_cd", "vict_age", "vict_sex")


def find_duplicate_report_numbers(past: DataFrame, recent: DataFrame) -> DataFrame:
    """Find report numbers with multiple rows, distinguishing exact duplicates (one version) from conflicts.

    Rows are compared by fingerprint to avoid shuffling their full contents.
    """
    versions = (
        with_fingerprint(past)
        .withColumn("is_past", lit(True))
        .unionByName(
            with_fingerprint(recent.select(past.columns)).withColumn(
                "is_past", lit(False)
            )
        )
        .groupBy("dr_no", "status_cd", *FINGERPRINT_COLUMNS)
        .agg(
            count_if("is_past").alias("rows_past"),
            count_if(~col("is_past")).alias("rows_recent"),
        )
    )
    return (
        versions.groupBy("dr_no")
        .agg(
            F.sum("rows_past").alias("rows_past"),
            F.sum("rows_recent").alias("rows_recent"),
            count("*").alias("n_versions"),
            (~F.min("status_cd").eqNullSafe(F.max("status_cd"))).alias(
                "status_conflict"
            ),
        )
        .filter("rows_past + rows_recent > 1")
    )


def find_refiled_reports(crimes: DataFrame) -> DataFrame:
    """Find reports that match a lower-numbered one on date, time, location, crime type, and victim age and sex.

    The lowest report number is aggregated and joined back to avoid collecting each incident's rows.
    """
    parsed = filter_valid_dates(
        crimes.filter(is_located()), clock=clock_time("time_occ")
    )
    keyed_reports = parsed.select(struct(*_INCIDENT_KEY).alias("incident"), "dr_no")
    duplicate_incidents = (
        keyed_reports.groupBy("incident")
        .agg(F.min("dr_no").alias("original_dr_no"), F.max("dr_no").alias("highest"))
        .filter("original_dr_no < highest")
        .drop("highest")
    )
    return (
        lookup_join(keyed_reports, duplicate_incidents, ["incident"])
        .filter("dr_no > original_dr_no")
        .drop("incident")
        .distinct()
    )


def repeated_report_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate report numbers in the union of both crime files."""
    return find_duplicate_report_numbers(
        *DataFolder(spark, data_dir).crime_files().values()
    )


def refiled_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crimes that appear to have been refiled under another report number."""
    return find_refiled_reports(DataFolder(spark, data_dir).crimes())
