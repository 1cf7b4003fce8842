"""Estimate final counts for recent months by adjusting for reporting lag."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, floor, lit, pmod, try_divide

from blotter.functions.temporal import calendar_day
from blotter.plans.incidents import filter_valid_dates
from blotter.scratch import checkpoint
from blotter.sources.data_folder import DataFolder


def estimate_monthly_totals(
    crimes: DataFrame, as_of: date | None = None, recent_months: int = 24
) -> DataFrame:
    """Return reported and expected totals for the last `recent_months` months, as of the end of the `as_of` month.

    All earlier months provide the cumulative distribution of reporting lag per crime type, with no cap on the lag.
    Each recent month's count for a type is divided by the fraction historically reported by that age, or left
    unadjusted if no historical reports arrived that early. Months with no reports have totals of 0 and null
    completeness.

    `as_of` defaults to the latest filing month, ignoring low-volume months caused by outlier dates.
    """
    valid_reports = filter_valid_dates(
        crimes, reported=calendar_day("date_rptd")
    ).filter("reported >= day")
    month_indices = [
        expr(f"year({date_col}) * 12 + month({date_col}) - 1 AS {date_col}")
        for date_col in ("day", "reported")
    ]
    counts = checkpoint(
        valid_reports.groupBy("crm_cd", *month_indices)
        .count()
        .toDF("crm_cd", "occurred", "filed", "n")
    )
    cutoff_month = (
        as_of.year * 12 + as_of.month - 1 if as_of else _find_last_filing_month(counts)
    )

    # Key historical reports by reporting lag and recent ones by age, so one aggregation aligns them without a join.
    observed = counts.filter(col("filed") <= cutoff_month).withColumn(
        "age", lit(cutoff_month) - col("occurred")
    )
    lag_counts = observed.groupBy(
        "crm_cd", expr(f"if(age < {recent_months}, age, filed - occurred) AS months")
    ).agg(
        expr(f"sum(if(age < {recent_months}, 0, n)) AS older"),
        expr(f"sum(if(age < {recent_months}, n, 0)) AS recent"),
    )
    type_window = Window.partitionBy("crm_cd")
    scale_factor = try_divide(
        F.sum("older").over(type_window),
        F.sum("older").over(type_window.orderBy("months")),
    )
    expected = lag_counts.select(
        "months",
        "recent",
        (col("recent") * coalesce(scale_factor, lit(1.0))).alias("expected"),
    )
    month_spine = crimes.sparkSession.range(
        recent_months if cutoff_month else 0
    ).selectExpr("int(id)", "0L", "0D")
    period = lit(cutoff_month) - col("months")
    return (
        expected.filter("recent > 0")
        .union(month_spine)
        .groupBy(
            floor(period / 12).cast("int").alias("year"),
            (pmod(period, 12) + 1).alias("month"),
        )
        .agg(
            F.sum("recent").alias("reported_total"),
            F.sum("expected").alias("expected_total"),
        )
        .withColumn("completeness", try_divide("reported_total", "expected_total"))
    )


def expected_monthly_totals(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Estimate monthly totals for the last two years, adjusted for late-arriving reports."""
    return estimate_monthly_totals(DataFolder(spark, data_dir).crimes(), as_of)


def _find_last_filing_month(counts: DataFrame) -> int | None:
    """Return the latest month whose filing count is at least 25% of the average across non-empty months."""
    monthly_counts = dict(counts.groupBy("filed").sum("n").collect())
    total = sum(monthly_counts.values())
    return max(
        (
            month
            for month, n_filed in monthly_counts.items()
            if 4 * n_filed * len(monthly_counts) >= total
        ),
        default=None,
    )
