"""Top months of each year by crime count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc

from blotter.functions.temporal import extract_date_text, written_month, written_year
from blotter.operators.ranking import top_per_group
from blotter.plans.incidents import filter_valid_dates
from blotter.plans.ingest.records import parse_crime_lines
from blotter.sources.data_folder import DataFolder

CRIME_VIEW = "crime_data"

_RANKED_MONTHS_SQL = f"""
WITH months AS (
    SELECT substr(date_occ, 7, 4) AS year, left(date_occ, 2) AS month, count(*) AS crime_total
    FROM {CRIME_VIEW}
    GROUP BY ALL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY year ORDER BY crime_total DESC) AS ranking FROM months
)
SELECT * FROM ranked WHERE ranking <= :top ORDER BY year, ranking, month
"""


def count_crimes_by_month(
    crimes: DataFrame, *group_cols: str, real_dates_only: bool = False
) -> DataFrame:
    """Count reports per year and month.

    By default both are extracted by position from the date string. Unparseable values form null groups,
    so every report is counted. `real_dates_only` excludes invalid calendar dates.
    """
    # Pre-aggregate by date to parse a few thousand dates instead of one per report.
    daily_counts = crimes.groupBy(
        *group_cols, extract_date_text("date_occ").alias("date_occ")
    ).count()
    if real_dates_only:
        daily_counts = filter_valid_dates(daily_counts)
    else:
        daily_counts = daily_counts.withColumns(
            {"year": written_year("date_occ"), "month": written_month("date_occ")}
        )
    return daily_counts.groupBy(*group_cols, "year", "month").agg(
        F.sum("count").alias("crime_total")
    )


def rank_months(monthly_totals: DataFrame, top: int = 3) -> DataFrame:
    """Keep each year's `top` months by crime_total, breaking ties by earliest month."""
    return top_per_group(
        monthly_totals, ["year"], [desc("crime_total"), asc_nulls_last("month")], top
    )


def busiest_months(
    crimes: DataFrame, top: int = 3, real_dates_only: bool = False
) -> DataFrame:
    """Return the months with the most crimes in each year, ranked from 1."""
    return rank_months(
        count_crimes_by_month(crimes, real_dates_only=real_dates_only), top
    ).orderBy("year", "ranking")


def busiest_months_with_ties(crimes: DataFrame, top: int = 3) -> DataFrame:
    """Rank the busiest months with Spark SQL, keeping all ties at the same rank. Year and month remain strings.

    Leaves `crimes` registered as the temporary view `crime_data` for further queries.
    """
    crimes.createOrReplaceTempView(CRIME_VIEW)
    return crimes.sparkSession.sql(_RANKED_MONTHS_SQL, {"top": top})


def top_months_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's three busiest months across both crime files."""
    return busiest_months(DataFolder(spark, data_dir).crimes())


def top_months_per_year_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's three busiest months, including ties, across both crime files."""
    return busiest_months_with_ties(DataFolder(spark, data_dir).crimes())


def top_months_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's three busiest months directly from the raw CSV lines."""
    records = DataFolder(spark, data_dir).delivery("crime_lines").records()
    return busiest_months(parse_crime_lines(records, "date_occ"))


def top_months_with_ties_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's three busiest months, including ties, directly from the raw CSV lines."""
    records = DataFolder(spark, data_dir).delivery("crime_lines").records()
    return busiest_months_with_ties(parse_crime_lines(records, "date_occ"))
