"""Jobs that build a typed, validated crime table and impute missing coordinates."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnull, when, year, zeroifnull

from blotter.functions.crime_fields import (
    area_number,
    is_firearm,
    is_located,
    occurrence_date,
)
from blotter.functions.temporal import clock_time, local_timestamp
from blotter.functions.text import tidy_address, normalise_label
from blotter.operators.columns import FINGERPRINT_COLUMNS, with_fingerprint
from blotter.operators.concurrency import run_in_parallel
from blotter.operators.joins import lookup_join
from blotter.operators.ranking import first_per_group
from blotter.plans.incidents import count_incidents_by_location
from blotter.scratch import new_scratch_path
from blotter.sources.data_folder import DataFolder
from blotter.sources.dataset import Dataset


def clean_crimes(crimes: DataFrame, output: str) -> DataFrame:
    """Write deduplicated reports to the typed `crimes` dataset, partitioned by year, and return it.

    Reports with an invalid date, time or area go to the `quarantine` dataset with all source columns and a
    rejection reason. The job fails unless the written row counts add up to the number of distinct reports.
    A rerun overwrites both datasets.
    """
    spark = crimes.sparkSession
    observation = Observation()
    parsed = with_fingerprint(crimes).withColumns(
        {
            "day": occurrence_date(),
            "clock": clock_time("time_occ"),
            "area_key": area_number(),
        }
    )
    parsed = parsed.withColumn("reason", _rejection_reason())
    # Include the row fingerprint so deduplication accounts for columns that the clean table drops.
    typed = (
        parsed.select(*FINGERPRINT_COLUMNS, "reason", *_typed_columns())
        .distinct()
        .observe(observation, count("*").alias("n"))
    )
    accepted = typed.filter("reason IS NULL").drop("reason", *FINGERPRINT_COLUMNS)
    rejected = (
        parsed.filter("reason IS NOT NULL").select("reason", *crimes.columns).distinct()
    )

    write_args = {"crimes": (accepted, ["year"]), "quarantine": (rejected, [])}
    clean, quarantine = run_in_parallel(
        spark,
        lambda name: Dataset(spark, output, name).write(*write_args[name]),
        write_args,
    )
    n_written = clean.select("dr_no").union(quarantine.select("dr_no")).count()
    if n_written != (n_distinct := observation.get["n"]):
        raise RuntimeError(f"Wrote {n_written} rows for {n_distinct} distinct reports.")
    return clean


def repair_coordinates(crimes: DataFrame) -> DataFrame:
    """Impute missing coordinates from the most frequent point at the same address; `support` is its frequency."""
    address = tidy_address("address").alias("address")
    point_counts = (
        count_incidents_by_location(crimes, "address")
        .groupBy(address, "lat", "lon")
        .agg(F.sum("n_incidents").alias("support"))
    )
    address_lookup = first_per_group(
        point_counts.filter("address IS NOT NULL"),
        ["address"],
        [desc("support"), "lat", "lon"],
    )
    unlocated = crimes.filter(~is_located()).select("dr_no", address)
    imputed = lookup_join(unlocated, address_lookup, ["address"], "left")
    return imputed.select("dr_no", "lat", "lon", zeroifnull("support").alias("support"))


def clean_crimes_by_year(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean both crime files into one typed table partitioned by year."""
    return clean_crimes(
        DataFolder(spark, data_dir).crimes(), output or new_scratch_path(spark, "clean")
    )


def repair_missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing coordinates in both crime files from other reports at the same address."""
    return repair_coordinates(DataFolder(spark, data_dir).crimes())


def _rejection_reason() -> Column:
    reason = when(isnull("day"), "bad_date").when(isnull("clock"), "bad_time")
    return reason.when(isnull("area_key"), "bad_area")


def _typed_columns() -> list[Column | str]:
    return [
        "dr_no",
        local_timestamp("day", "clock").alias("occurred_at"),
        year("day").alias("year"),
        col("area_key").alias("area"),
        normalise_label("premis_desc").alias("premise"),
        is_firearm().alias("is_firearm"),
        *(
            when(is_located(), col(coordinate)).alias(coordinate)
            for coordinate in ("lat", "lon")
        ),
    ]
