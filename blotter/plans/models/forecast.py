"""Forecast next year's monthly crime counts for each area.

The forecast is a seasonal naive baseline (the same month of the previous year) plus a correction for random noise.
A month's expected count is derived from the previous year's citywide total, the citywide seasonality and the area's
share; the last two are exponentially weighted over all earlier years. Corrections are clipped to the Poisson noise
of a count, so a real level shift, such as a sharp drop in one area, is never smoothed away. The blend weight of the
correction is chosen by backtesting: each training year is forecast from the years before it.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    map_from_entries,
    sort_array,
    struct,
    zeroifnull,
)

from blotter.operators.bounded import create_local_df
from blotter.operators.joins import lookup_join
from blotter.plans.incidents import filter_valid_dates_and_areas
from blotter.plans.models.quality import report_quality
from blotter.scratch import checkpoint, new_scratch_path, stage
from blotter.sources.data_folder import DataFolder

# Weight of each year relative to the following year.
YEARLY_DECAY = 0.75

_BLEND_WEIGHTS = (0.0, 0.25, 0.5, 0.75, 1.0)
_NOISE_DEVIATIONS = 2


def forecast_counts(crimes: DataFrame, output: str, year: int = 2024) -> DataFrame:
    """Return actual and forecast monthly counts per area for `year`, training on all earlier years.

    Months and years without reports count as 0. The total absolute errors of the model and of the
    seasonal naive baseline are written to the `quality` table.
    """
    monthly_counts = expr(
        f"array({', '.join(f'count_if(month = {month})' for month in range(1, 13))}) AS months"
    )
    valid_crimes = filter_valid_dates_and_areas(crimes).filter(col("year") <= year)
    yearly_counts = checkpoint(
        valid_crimes.groupBy("area", "year").agg(
            monthly_counts, F.count("*").alias("total")
        )
    )

    year_weight = f"if(year < {year}, pow({YEARLY_DECAY}, {year} - year), 0)"
    errors = (
        expr(
            f"sum({year_weight} * abs(repeated + {blend}D * correction - actual_total))"
        )
        for blend in _BLEND_WEIGHTS
    )
    backtest = stage(
        _compute_corrections(yearly_counts, year),
        errors=array(*map(zeroifnull, errors)),
    )
    blend = _BLEND_WEIGHTS[np.round(backtest.measures["errors"], 6).argmin()]

    forecast = col("repeated") + blend * col("correction")
    forecasts = backtest.frame.filter(col("year") == year).withColumn(
        "forecast", forecast
    )
    errors = forecasts.selectExpr(
        "sum(abs(forecast - actual_total))", "double(sum(abs(repeated - actual_total)))"
    )
    report_quality(crimes.sparkSession, output, "absolute_error", *errors.first())
    return forecasts.select("area", "month", "actual_total", "forecast")


def forecast_monthly_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast each area's monthly crime counts for 2024 from earlier years."""
    return forecast_counts(
        DataFolder(spark, data_dir).crimes(),
        output or new_scratch_path(spark, "forecast"),
    )


def _compute_corrections(yearly_counts: DataFrame, forecast_year: int) -> DataFrame:
    """Return `actual_total`, the previous year's count (`repeated`) and its `correction` per area, year and month.

    Covers `forecast_year` and every year that follows a year with reports. Other years are implicitly forecast as 0.
    """
    area_history = map_from_entries(
        sort_array(collect_list(struct("year", struct("total", "months"))))
    )
    weighted_total = f"if(past.key < year, past.value.total * pow({YEARLY_DECAY}, year - 1 - past.key), 0)"
    targets = (
        yearly_counts.groupBy("area")
        .agg(area_history.alias("history"), F.min("year").alias("first_year"))
        .selectExpr(
            "*",
            f"explode(array_union(transform(map_keys(history), y -> y + 1), array({forecast_year}))) AS year",
        )
        .filter(f"first_year < year AND year <= {forecast_year}")
        .withColumn(
            "weighted",
            expr(
                f"aggregate(map_entries(history), 0D, (so_far, past) -> so_far + {weighted_total})"
            ),
        )
    )

    def clip_to_noise(delta: str, count: str) -> str:
        return f"greatest(-{_NOISE_DEVIATIONS} * sqrt({count}), least({delta}, {_NOISE_DEVIATIONS} * sqrt({count})))"

    prev_total = "zeroifnull(history[year - 1].total)"
    return (
        lookup_join(
            targets, _compute_city_seasonality(yearly_counts, forecast_year), ["year"]
        )
        .selectExpr(
            "*",
            f"{prev_total} + {clip_to_noise(f'weighted * scale - {prev_total}', prev_total)} AS level",
        )
        .selectExpr("*", "posexplode(season) AS (index, share)")
        .selectExpr(
            "area",
            "year",
            "index + 1 AS month",
            "zeroifnull(history[year].months[index]) AS actual_total",
            "zeroifnull(history[year - 1].months[index]) AS repeated",
            f"{clip_to_noise('level * share - repeated', 'level * share')} AS correction",
        )
    )


def _compute_city_seasonality(
    yearly_counts: DataFrame, forecast_year: int
) -> DataFrame:
    """Estimate each year's monthly shares from earlier years, and the `scale` from weighted sum to prior-year total."""
    totals = yearly_counts.groupBy("year").agg(
        array(*(F.sum(col("months")[index]) for index in range(12)))
    )
    counts_by_year = dict(totals.collect())
    weighted_counts = np.zeros(12)
    rows = []
    for year in range(min(counts_by_year, default=forecast_year), forecast_year):
        counts = np.array(counts_by_year.get(year, [0] * 12))
        weighted_counts = YEARLY_DECAY * weighted_counts + counts
        rows.append(
            (
                year + 1,
                (weighted_counts / weighted_counts.sum()).tolist(),
                counts.sum() / weighted_counts.sum(),
            )
        )
    return create_local_df(
        yearly_counts.sparkSession, rows, "year int, season array<double>, scale double"
    )
