"""Coordinate and station key audits, column profiling, and sampling for manual review."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, length, when

from blotter.functions.crime_fields import area_number, off_null_island
from blotter.functions.text import code_number, is_blank
from blotter.operators.bounded import create_local_df
from blotter.operators.sampling import stratified_sample
from blotter.operators.unions import union_tables, union_with_source
from blotter.scratch import checkpoint
from blotter.sources.data_folder import DataFolder


def audit_coordinates(crime_files: Mapping[str, DataFrame]) -> DataFrame:
    """Count reports by source and coordinate validity, and flag which zero-coordinate filters keep them."""

    def classify_coordinate(coordinate: str, limit: int) -> Column:
        value = col(coordinate)
        state = (
            when(value.isNull(), "null")
            .when(value == 0, "zero")
            .when(F.abs(value) <= limit, "valid")
        )
        return state.otherwise("out_of_range").alias(f"{coordinate}_state")

    return (
        union_with_source(crime_files)
        .groupBy(
            "source", classify_coordinate("lat", 90), classify_coordinate("lon", 180)
        )
        .agg(
            count("*").alias("n_rows"),
            *(
                (count_if(off_null_island(rule)) > 0).alias(f"kept_by_{rule}_rule")
                for rule in ("both", "either")
            ),
        )
    )


def audit_station_keys(crimes: DataFrame, stations: DataFrame) -> DataFrame:
    """Audit the report-to-station join key per area number, including how many reports match on the raw string."""
    raw_key_counts = (
        crimes.selectExpr("area AS key", "1 AS incident", "0 AS station")
        .unionByName(
            stations.selectExpr("prec AS key", "0 AS incident", "1 AS station")
        )
        .groupBy("key")
        .agg(F.sum("incident").alias("incidents"), F.sum("station").alias("stations"))
    )
    finding = (
        when(col("area_key").isNull(), "unreadable")
        .when(col("n_stations") == 0, "no_station")
        .when(col("n_stations") > 1, "several_stations")
        .when(col("n_incidents") == 0, "no_incidents")
        .otherwise("ok")
    )
    return (
        raw_key_counts.groupBy(code_number("key").alias("area_key"))
        .agg(
            F.sum("incidents").alias("n_incidents"),
            F.sum("stations").alias("n_stations"),
            expr("sum(if(key IS NOT NULL AND stations > 0, incidents, 0))").alias(
                "n_text_matches"
            ),
        )
        .withColumn("finding", finding)
    )


def profile_columns(crime_files: Mapping[str, DataFrame]) -> DataFrame:
    """Compute null and exact distinct counts per file and column, plus blank count and maximum length for strings.

    Counts are pre-aggregated by value in a single scan, so a column dominated by one value causes no skew.
    """
    spark = next(iter(crime_files.values())).sparkSession
    column_metadata, unpivoted_dfs = [], []
    for source, df in crime_files.items():
        values_sql = ", ".join(
            _canonical_string_sql(name, data_type) for name, data_type in df.dtypes
        )
        exploded = df.selectExpr(
            f"posexplode(array({values_sql})) AS (position, value)"
        )
        unpivoted_dfs.append(
            exploded.selectExpr(
                f"position + {len(column_metadata)} AS column_id", "value"
            )
        )
        column_metadata += [
            (source, name, data_type == "string") for name, data_type in df.dtypes
        ]

    column_stats = (
        union_tables(unpivoted_dfs)
        .groupBy("column_id", "value")
        .count()
        .groupBy("column_id")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(col("value").isNull(), col("count"))).alias("n_null"),
            count("value").alias("n_distinct"),
            F.sum(when(is_blank("value"), col("count"))).alias("n_blank"),
            F.max(length("value")).alias("max_length"),
        )
    )
    metadata_df = create_local_df(
        spark,
        [(column_id, *column) for column_id, column in enumerate(column_metadata)],
        "column_id int, source string, column_name string, is_text boolean",
    )
    return metadata_df.join(column_stats, "column_id", "left").selectExpr(
        "source",
        "column_name",
        *(
            f"zeroifnull({count_col}) AS {count_col}"
            for count_col in ("n_rows", "n_null", "n_distinct")
        ),
        "if(is_text, zeroifnull(n_blank), NULL) AS n_blank",
        "if(is_text, max_length, NULL) AS max_length",
    )


def audit_sample(
    crimes: DataFrame, fraction: float = 0.05, seed: int = 42
) -> DataFrame:
    """Draw a reproducible, equal-probability sample of distinct report numbers, stratified by area."""
    return stratified_sample(
        checkpoint(crimes.select(area_number(), "dr_no").distinct()),
        "area",
        fraction,
        seed,
    )


def null_island_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the coordinates in both crime files."""
    return audit_coordinates(DataFolder(spark, data_dir).crime_files())


def station_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag areas with no station or multiple stations, and stations with no crimes."""
    data = DataFolder(spark, data_dir)
    return audit_station_keys(data.crimes(), data.stations())


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of both crime files."""
    return profile_columns(DataFolder(spark, data_dir).crime_files())


def stratified_area_sample(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Sample five percent of each area's reports for manual audit."""
    return audit_sample(DataFolder(spark, data_dir).crimes(), seed=seed)


def _canonical_string_sql(name: str, data_type: str) -> str:
    """Return SQL that casts a column to a canonical string. Adding zero normalizes -0.0 to 0.0."""
    quoted = f"`{name.replace('`', '``')}`"
    return (
        f"string({quoted} + 0)"
        if data_type in ("float", "double")
        else f"string({quoted})"
    )
