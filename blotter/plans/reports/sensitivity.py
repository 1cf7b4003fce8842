"""Sensitivity of the standard reports to time parsing and coordinate filtering rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if, when

from blotter.functions.crime_fields import in_city, off_null_island
from blotter.functions.temporal import NIGHT, part_of_day
from blotter.plans.precincts import with_station_distance
from blotter.plans.reports.divisions import join_firearm_crimes_to_stations
from blotter.plans.reports.street import count_street_crimes
from blotter.sources.data_folder import DataFolder


def count_day_part_shifts(crimes: DataFrame) -> DataFrame:
    """Cross-tabulate street crimes by day part, with the time parsed as HHMM versus minutes since midnight.

    Summing over either column reproduces one of the two street reports, so the result fully reconciles
    them.
    """
    day_part_from_minutes = part_of_day("time_occ", "minutes", NIGHT).alias(
        "literal_part"
    )
    return count_street_crimes(crimes, day_part_from_minutes).selectExpr(
        "part_of_day AS clock_part",
        "literal_part",
        "crime_total",
        "part_of_day <=> literal_part AS agree",
    )


def compare_distances_by_filter(crimes: DataFrame, stations: DataFrame) -> DataFrame:
    """Compare the division report under three coordinate filters in a single scan.

    One zero coordinate or a missing sign puts a crime thousands of kilometres away, so a few such
    outliers can dominate a division's mean.
    """
    filters = {
        "both_rule": off_null_island("both"),
        "either_rule": off_null_island("either"),
        "in_city": in_city(),
    }
    agg_exprs = []
    for name, condition in filters.items():
        agg_exprs.append(count_if(condition).alias(f"{name}_total"))
        agg_exprs.append(avg(when(condition, col("distance_km"))).alias(f"{name}_km"))
    pairs = join_firearm_crimes_to_stations(
        crimes.filter(filters["both_rule"]), stations
    )
    return with_station_distance(pairs).groupBy("division").agg(*agg_exprs)


def street_day_part_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how street crimes move between day parts when HHMM times are parsed as minutes."""
    return count_day_part_shifts(DataFolder(spark, data_dir).crimes())


def division_distance_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how much coordinate outliers inflate each division's mean distance."""
    data = DataFolder(spark, data_dir)
    return compare_distances_by_filter(data.crimes(), data.stations())
