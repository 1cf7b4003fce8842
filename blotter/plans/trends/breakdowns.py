"""Counts and shares by premises, crime type, weapon and outcome."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    expr,
    grouping_id,
    lit,
    rank,
)

from blotter.functions.crime_fields import area_number, is_cleared, is_firearm
from blotter.functions.temporal import DAY_PART_HOURS, NIGHT, part_of_day
from blotter.functions.text import normalise_label
from blotter.operators.ranking import top_per_group
from blotter.plans.incidents import (
    crime_total,
    filter_valid_dates,
    filter_valid_dates_and_areas,
)
from blotter.sources.data_folder import DataFolder

_UNKNOWN_TIME = "unknown_time"


def pivot_premises_by_day_part(crimes: DataFrame) -> DataFrame:
    """Count crimes by premises type, pivoted to one column per part of day."""
    raw_label_counts = crimes.groupBy(
        "premis_desc", part_of_day("time_occ", unknown=_UNKNOWN_TIME).alias("part")
    ).count()
    day_parts = (*DAY_PART_HOURS, NIGHT, _UNKNOWN_TIME)
    return raw_label_counts.groupBy(
        normalise_label("premis_desc").alias("premise")
    ).agg(
        *(
            expr(f"sum(if(part = '{part}', count, 0))").alias(part.lower())
            for part in day_parts
        ),
        F.sum("count").alias("crime_total"),
    )


def find_top_crime_types(crimes: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the most frequent crime types per area and year, including ties, with their share of the group total."""
    group_cols = ["area", "year"]
    counts = (
        filter_valid_dates_and_areas(crimes.filter("crm_cd IS NOT NULL"))
        .groupBy(*group_cols, "crm_cd")
        .agg(crime_total())
    )
    shares = counts.withColumn(
        "share",
        col("crime_total") / F.sum("crime_total").over(Window.partitionBy(*group_cols)),
    )
    top_types = top_per_group(
        shares, group_cols, [desc("crime_total")], top_n, keep_ties=True
    )
    return top_types.select(*counts.columns, "ranking", "share")


def roll_up_firearm_shares(crimes: DataFrame) -> DataFrame:
    """Compute crime counts and firearm share by year and area, with subtotals and a grand total.

    Counts are pre-aggregated before the cube to avoid replicating raw rows for each grouping set.
    """
    base_counts = (
        filter_valid_dates(crimes)
        .groupBy("year", area_number())
        .agg(crime_total(), count_if(is_firearm()).alias("firearms"))
    )
    level = lit(["year_area", "year", "area", "all"])[grouping_id().cast("int")]
    return (
        base_counts.cube("year", "area")
        .agg(
            level.alias("level"),
            F.sum("crime_total").alias("crime_total"),
            F.sum("firearms").alias("firearm_total"),
        )
        .select("level", "year", "area", "crime_total", "firearm_total")
        .withColumn("firearm_share", col("firearm_total") / col("crime_total"))
    )


def rank_areas_by_clearance(crimes: DataFrame) -> DataFrame:
    """Rank areas per year by clearance rate over distinct reports. A report is cleared if any of its rows is."""
    return (
        filter_valid_dates_and_areas(crimes)
        .groupBy("year", "area", "dr_no")
        .agg(bool_or(is_cleared()).alias("cleared"))
        .groupBy("year", "area")
        .agg(count("*").alias("n_reports"), count_if("cleared").alias("n_cleared"))
        .withColumn("clearance_rate", col("n_cleared") / col("n_reports"))
        .withColumn(
            "ranking",
            rank().over(Window.partitionBy("year").orderBy(desc("clearance_rate"))),
        )
    )


def premise_day_part_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crimes by part of day for every premises type."""
    return pivot_premises_by_day_part(DataFolder(spark, data_dir).crimes())


def top_crime_types_per_area_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent crime types per area and year."""
    return find_top_crime_types(DataFolder(spark, data_dir).crimes())


def firearm_share_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the firearm share by year and area, by year, by area and overall."""
    return roll_up_firearm_shares(DataFolder(spark, data_dir).crimes())


def clearance_ranking_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank police areas by clearance rate within each year."""
    return rank_areas_by_clearance(DataFolder(spark, data_dir).crimes())
