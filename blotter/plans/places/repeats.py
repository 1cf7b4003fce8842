"""Repeat and near-repeat crime analysis."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lit,
    struct,
    unix_date,
)

from blotter.functions.crime_fields import is_firearm, is_located
from blotter.functions.geometry import arc_to_chord, to_sphere_xyz
from blotter.operators.cells import AXES
from blotter.operators.joins import lookup_join
from blotter.operators.linking import with_connected_component
from blotter.operators.neighbours import sum_weights_within_radius
from blotter.operators.sequences import with_session_start
from blotter.plans.incidents import count_incidents_by_location, filter_valid_dates
from blotter.scratch import checkpoint
from blotter.sources.data_folder import DataFolder

_LOCATION_KEY = ("lat", "lon")
_EVENT_KEY = ("lat", "lon", "day")


def find_repeat_location_series(
    crimes: DataFrame, max_gap_days: int = 14, min_reports: int = 3
) -> DataFrame:
    """Find same-location crime series with no gap over `max_gap_days` and at least `min_reports` distinct reports.

    Sessionization runs on each location's distinct days. Reports are joined back afterwards to avoid sorting them.
    """
    reports = filter_valid_dates(crimes.filter(is_located())).select(
        *_EVENT_KEY, "dr_no"
    )
    series_window = Window.partitionBy(*_LOCATION_KEY, "first_day")
    series_days = (
        with_session_start(
            reports.groupBy(*_EVENT_KEY).count(),
            _LOCATION_KEY,
            "day",
            "day",
            lit(max_gap_days),
        )
        .withColumnRenamed("session_start", "first_day")
        .withColumns(
            {
                "last_day": F.max("day").over(series_window),
                "n_days": count("*").over(series_window),
                "count": F.sum("count").over(series_window),
            }
        )
        .filter(col("count") >= min_reports)
        .drop("count")
    )
    return (
        lookup_join(reports, series_days, _EVENT_KEY)
        .groupBy(*_LOCATION_KEY, "first_day", "last_day", "n_days")
        .agg(count_distinct("dr_no").alias("n_reports"))
        .filter(col("n_reports") >= min_reports)
    )


def count_firearm_near_repeats(
    crimes: DataFrame, radius_km: float = 0.4, max_days: int = 14
) -> DataFrame:
    """For each location and day with a firearm crime, count nearby firearm crimes in the next `max_days` days."""
    events = _aggregate_firearm_events(crimes).withColumn("time", unix_date("day"))
    # An event's follow-up window spans at most two time buckets of `max_days` days.
    period_expr = f"explode(sequence(floor((time + 1) / {max_days}), floor(time / {max_days}) + 1)) AS period"
    candidates = events.selectExpr(
        *AXES,
        "n_incidents AS weight",
        "time AS later",
        f"floor(time / {max_days}) AS period",
    )
    nearby = sum_weights_within_radius(
        events.selectExpr(*_EVENT_KEY, *AXES, "time", period_expr),
        candidates,
        arc_to_chord(radius_km),
        by=["later"],
        on=["period"],
        where=(col("later") - col("time")).between(1, max_days),
    )
    near_repeat_counts = nearby.groupBy(*_EVENT_KEY).agg(
        F.sum("weight").alias("n_followers"), expr("min(later - time) AS days_to_first")
    )
    follow_up_window = (
        Window.partitionBy(*_LOCATION_KEY).orderBy("time").rangeBetween(1, max_days)
    )
    return (
        events.withColumn("n_same_place", F.sum("n_incidents").over(follow_up_window))
        .join(near_repeat_counts, list(_EVENT_KEY), "left")
        .select(
            *_EVENT_KEY, "n_incidents", "n_followers", "n_same_place", "days_to_first"
        )
        .fillna({"n_followers": 0, "n_same_place": 0})
    )


def find_firearm_chains(
    crimes: DataFrame, radius_km: float = 0.4, max_days: int = 7
) -> DataFrame:
    """Group firearm crimes into chains: connected components of events within `radius_km` and `max_days`."""
    linked_events = with_connected_component(
        _aggregate_firearm_events(crimes), arc_to_chord(radius_km), "day", max_days
    )
    chains = linked_events.groupBy("group_id").agg(
        F.min(struct("day", "lat", "lon")).alias("first"),
        F.max("day").alias("last_day"),
        count("*").alias("n_events"),
        F.sum("n_incidents").alias("n_incidents"),
    )
    first_event_exprs = [
        f"first.{name} AS first_{name}" for name in ("day", "lat", "lon")
    ]
    return chains.selectExpr(*first_event_exprs, "last_day", "n_events", "n_incidents")


def repeat_location_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series of repeat crimes at the same location with no gap longer than two weeks."""
    return find_repeat_location_series(DataFolder(spark, data_dir).crimes())


def near_repeat_firearm_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the firearm crimes that follow each firearm event within 400 metres and two weeks."""
    return count_firearm_near_repeats(DataFolder(spark, data_dir).crimes())


def near_repeat_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chains of firearm crimes in which each link spans at most 400 metres and one week."""
    return find_firearm_chains(DataFolder(spark, data_dir).crimes())


def _aggregate_firearm_events(crimes: DataFrame) -> DataFrame:
    """Aggregate firearm crimes to one row per location and day, which limits skew from busy locations."""
    return checkpoint(
        count_incidents_by_location(
            filter_valid_dates(crimes.filter(is_firearm())), "day"
        ).withColumns(to_sphere_xyz())
    )
