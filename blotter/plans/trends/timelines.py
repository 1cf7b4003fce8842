"""Time series of crime counts. Window functions run over daily or monthly aggregates, never raw reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    expr,
    try_divide,
    unix_date,
    weekday,
    zeroifnull,
)

from blotter.functions.crime_fields import is_street
from blotter.functions.temporal import calendar_day, clock_time, extract_hour
from blotter.plans.incidents import (
    crime_total,
    filter_valid_dates,
    filter_valid_dates_and_areas,
)
from blotter.sources.data_folder import DataFolder

DELAY_PERCENTILES = (50, 90, 99)

_HOURS_PER_WEEK = 7 * 24


def compute_monthly_trend(crimes: DataFrame) -> DataFrame:
    """Compute monthly counts per area, with year-to-date totals and a year-over-year comparison."""
    ytd_window = Window.partitionBy("area", "year").orderBy("month")
    prior_year_window = (
        Window.partitionBy("area")
        .orderBy(col("year") * 12 + col("month"))
        .rangeBetween(-12, -12)
    )
    return (
        filter_valid_dates_and_areas(crimes)
        .groupBy("area", "year", "month")
        .agg(crime_total())
        .withColumn(
            "prior_year_total", zeroifnull(F.sum("crime_total").over(prior_year_window))
        )
        .select(
            "area",
            "year",
            "month",
            "crime_total",
            F.sum("crime_total").over(ytd_window).alias("year_to_date"),
            "prior_year_total",
            try_divide("crime_total", "prior_year_total").alias("year_ratio"),
        )
    )


def detect_daily_spikes(
    crimes: DataFrame, trailing_days: int = 28, factor: float = 3.0, min_count: int = 5
) -> DataFrame:
    """Flag daily counts per area that reach `min_count` and exceed `factor` times the trailing mean."""
    trailing_window = (
        Window.partitionBy("area")
        .orderBy(unix_date("day"))
        .rangeBetween(-trailing_days, -1)
    )
    daily_total = col("crime_total")
    trailing_total = col("before")
    return (
        filter_valid_dates_and_areas(crimes)
        .groupBy("area", "day")
        .agg(crime_total())
        .withColumn("before", zeroifnull(F.sum(daily_total).over(trailing_window)))
        .withColumns(
            {
                "baseline": trailing_total / trailing_days,
                "is_spike": (daily_total >= min_count)
                & (daily_total * trailing_days > factor * trailing_total),
            }
        )
        .drop("before")
    )


def count_street_crimes_by_hour_of_week(crimes: DataFrame) -> DataFrame:
    """Count street crimes for all 168 hours of the week, starting on Monday and including zero counts."""
    street_crimes = filter_valid_dates(
        crimes.filter(is_street()), clock=clock_time("time_occ")
    )
    hourly_counts = street_crimes.groupBy(
        (weekday("day") * 24 + extract_hour("clock")).alias("slot")
    ).count()
    week_summary = hourly_counts.selectExpr(
        "map_from_entries(collect_list(struct(slot, count))) AS counts",
        "sum(count) AS total",
    )
    return week_summary.selectExpr(
        "*", f"explode(sequence(0, {_HOURS_PER_WEEK - 1})) AS slot"
    ).selectExpr(
        "int(slot div 24) + 1 AS weekday",
        "slot % 24 AS hour",
        "zeroifnull(counts[slot]) AS crime_total",
        "zeroifnull(counts[slot]) / total AS share",
    )


def compute_reporting_delays(crimes: DataFrame) -> DataFrame:
    """Compute reporting delay statistics per crime type, which indicate how incomplete recent counts are.

    Percentiles are exact. They are derived from a histogram of whole-day delays to avoid sorting the reports.
    """
    type_window = Window.partitionBy("crm_cd")
    histogram = (
        filter_valid_dates(crimes, reported=calendar_day("date_rptd"))
        .groupBy("crm_cd", datediff("reported", "day").alias("delay"))
        .count()
        .filter("delay >= 0")
        .withColumns(
            {
                "reached": F.sum("count").over(type_window.orderBy("delay")),
                "total": F.sum("count").over(type_window),
            }
        )
    )
    return histogram.groupBy("crm_cd").agg(
        F.sum("count").alias("n_reports"),
        expr("sum(count * delay) / sum(count)").alias("mean_days"),
        *(
            expr(f"min(if(reached * 100 >= total * {percentile}, delay, NULL))").alias(
                f"p{percentile}_days"
            )
            for percentile in DELAY_PERCENTILES
        ),
    )


def monthly_trend_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts per area, with year-to-date totals and year-over-year ratios."""
    return compute_monthly_trend(DataFolder(spark, data_dir).crimes())


def daily_area_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts per area, flagging spikes against the trailing four-week mean."""
    return detect_daily_spikes(DataFolder(spark, data_dir).crimes())


def street_weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return street crime counts by weekday and hour, for shift planning."""
    return count_street_crimes_by_hour_of_week(DataFolder(spark, data_dir).crimes())


def report_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reporting delay percentiles for each crime type."""
    return compute_reporting_delays(DataFolder(spark, data_dir).crimes())
