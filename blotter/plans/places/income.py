"""Crimes by ZIP code and neighbourhood income.

Both lookup tables are deduplicated on their join keys first, so joins never duplicate crime rows.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    dense_rank,
    lpad,
    substring,
    translate,
    upper,
)

from blotter.functions.crime_fields import (
    is_firearm,
    is_located,
    is_street,
    off_null_island,
)
from blotter.functions.geometry import chord_to_arc, arc_to_chord, to_sphere_xyz
from blotter.functions.text import cast_if_matches, matches
from blotter.operators.joins import lookup_join
from blotter.operators.neighbours import join_nearest_within_radius
from blotter.plans.incidents import (
    count_incidents_by_location,
    crime_total,
    filter_valid_dates,
)
from blotter.scratch import checkpoint
from blotter.sources.data_folder import DataFolder

# Geocoded points whose distance is within this tolerance of the minimum count as tied for nearest.
TIE_TOLERANCE_KM = 1e-6

_POINT_KEY = ["lat", "lon"]


def build_point_zip_lookup(geocodes: DataFrame) -> DataFrame:
    """Return one ZIP code per geocoded point, taking the smallest five-digit prefix among its rows."""
    valid_geocodes = geocodes.filter(
        off_null_island("either") & col("zip_code").rlike(r"\A[0-9]{5}")
    )
    min_zip = F.min(substring("zip_code", 1, 5).try_cast("int"))
    return valid_geocodes.groupBy(*_POINT_KEY).agg(
        lpad(min_zip.cast("string"), 5, "0").alias("zip_code")
    )


def build_zip_income_lookup(incomes: DataFrame) -> DataFrame:
    """Return one median income in dollars per ZIP code, taking the highest parseable value among its rows."""
    parsed_income = cast_if_matches(
        translate("median_income", "$,", ""), "[0-9]{1,9}", "int"
    )
    return incomes.groupBy("zip_code").agg(F.max(parsed_income).alias("median_income"))


def build_point_income_lookup(geocodes: DataFrame, incomes: DataFrame) -> DataFrame:
    """Map each geocoded point to its ZIP code and, where available, median income."""
    return lookup_join(
        build_point_zip_lookup(geocodes),
        build_zip_income_lookup(incomes),
        ["zip_code"],
        "left",
    )


def enrich_with_income(
    crimes: DataFrame, geocodes: DataFrame, incomes: DataFrame
) -> DataFrame:
    """Return every crime with its ZIP code and that ZIP's median income, null where a lookup has no match."""
    enriched = lookup_join(
        crimes.select("dr_no", *_POINT_KEY),
        build_point_income_lookup(geocodes, incomes),
        _POINT_KEY,
        "left",
    )
    return enriched.select("dr_no", *_POINT_KEY, "zip_code", "median_income")


def fill_missing_zips(
    crimes: DataFrame, geocodes: DataFrame, max_km: float = 1.0
) -> DataFrame:
    """Assign each ungeocoded crime location the ZIP code of the nearest geocoded point within `max_km`."""
    zip_lookup = checkpoint(build_point_zip_lookup(geocodes.filter(is_located())))
    unmatched = checkpoint(
        count_incidents_by_location(crimes).join(zip_lookup, _POINT_KEY, "anti")
    )
    candidates = join_nearest_within_radius(
        unmatched.select(*_POINT_KEY).withColumns(to_sphere_xyz()),
        zip_lookup.withColumns(to_sphere_xyz()).drop(*_POINT_KEY),
        _POINT_KEY,
        arc_to_chord(max_km + TIE_TOLERANCE_KM),
        widen=lambda chord: chord + TIE_TOLERANCE_KM,
    )
    nearest = candidates.groupBy(*_POINT_KEY).agg(
        F.min("zip_code").alias("zip_code"),
        chord_to_arc(F.min("chord")).alias("distance_km"),
    )
    return unmatched.join(
        nearest.filter(col("distance_km") <= max_km), _POINT_KEY, "left"
    )


def count_victims_at_income_extremes(
    crimes: DataFrame,
    geocodes: DataFrame,
    incomes: DataFrame,
    year: int = 2015,
    top_n: int = 3,
) -> DataFrame:
    """Count a year's victims by descent code in the highest- and lowest-income ZIP codes that had victims."""
    victims = filter_valid_dates(
        crimes.filter(matches("vict_descent", "[A-Za-z]"))
    ).filter(col("year") == year)
    counts_by_zip = (
        victims.groupBy(*_POINT_KEY, "vict_descent")
        .count()
        .join(
            build_point_income_lookup(geocodes, incomes).filter(
                "median_income IS NOT NULL"
            ),
            _POINT_KEY,
        )
        .groupBy("zip_code", "median_income", "vict_descent")
        .agg(F.sum("count").alias("count"))
    )
    income_groups_expr = "stack(2, 'highest', -median_income, 'lowest', median_income) AS (income_group, extremity)"
    rank = dense_rank().over(
        Window.partitionBy("income_group").orderBy("extremity", "zip_code")
    )
    return (
        counts_by_zip.selectExpr("*", income_groups_expr)
        .withColumn("rank", rank)
        .filter(col("rank") <= top_n)
        .groupBy("income_group", upper("vict_descent").alias("vict_descent"))
        .agg(F.sum("count").alias("victim_total"))
    )


def count_crimes_by_income_band(
    crimes: DataFrame, geocodes: DataFrame, incomes: DataFrame, band_width: int = 20_000
) -> DataFrame:
    """Count total, street and firearm crimes per neighbourhood income band. Unknown incomes go in a null band."""
    total_cols = ("crime_total", "street_total", "firearm_total")
    counts_by_location = crimes.groupBy(*_POINT_KEY).agg(
        crime_total(),
        count_if(is_street()).alias("street_total"),
        count_if(is_firearm()).alias("firearm_total"),
    )
    income = col("median_income")
    return (
        counts_by_location.join(
            build_point_income_lookup(geocodes, incomes), _POINT_KEY, "left"
        )
        .groupBy((income - income % band_width).alias("band_start"))
        .agg(
            count_distinct("zip_code").alias("n_zips"),
            *(F.sum(name).alias(name) for name in total_cols),
        )
    )


def incident_zip_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every report in both crime files with its ZIP code and median income."""
    data = DataFolder(spark, data_dir)
    return enrich_with_income(data.crimes(), data.geocodes(), data.incomes())


def nearest_geocode_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute ZIP codes for ungeocoded crime locations from the nearest geocoded point within a kilometre."""
    data = DataFolder(spark, data_dir)
    return fill_missing_zips(data.crimes(), data.geocodes())


def victim_descent_by_income_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count victims in 2015 by descent in the three highest- and three lowest-income ZIP codes."""
    data = DataFolder(spark, data_dir)
    return count_victims_at_income_extremes(
        data.crimes(), data.geocodes(), data.incomes()
    )


def crimes_by_income_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crimes per income band of 20,000 dollars."""
    data = DataFolder(spark, data_dir)
    return count_crimes_by_income_band(data.crimes(), data.geocodes(), data.incomes())
