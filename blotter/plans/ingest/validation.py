"""Data quality checks on a raw delivery: line validation and schema drift detection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, posexplode, size, when

from blotter.functions.csv_fields import csv_fields, field_at, has_open_quote
from blotter.functions.text import (
    is_blank,
    is_plain_decimal,
    null_if_empty,
    plain_decimal,
)
from blotter.scratch import checkpoint, new_scratch_path
from blotter.sources import schemas
from blotter.sources.data_folder import DataFolder
from blotter.sources.dataset import Dataset
from blotter.sources.delivery import Delivery

_RETURNED_FIELDS = ("area", "weapon_used_cd", "lat", "lon")


def validate_lines(delivery: Delivery, output: str) -> DataFrame:
    """Validate every line of a delivery with line IDs and write rejected lines to the `quarantine` dataset.

    Returns a verdict per line, with area, weapon and typed coordinates for the lines that are 'ok'.
    All other lines are quarantined with their full text, file name, line ID and rejection reason.
    """
    field_cols = {
        name: field_at("fields", schemas.CRIMES.names.index(name))
        for name in _RETURNED_FIELDS
    }
    parsed = (
        delivery.with_header_flag()
        .withColumn("fields", csv_fields("line_text"))
        .withColumns(
            {
                **field_cols,
                "lat": plain_decimal(field_cols["lat"]),
                "lon": plain_decimal(field_cols["lon"]),
            }
        )
    )
    verdict = (
        when(col("is_header"), "header")
        .when(is_blank("line_text"), "blank")
        .when(has_open_quote("line_text"), "open_quote")
        .when(size("fields") != len(schemas.CRIMES), "field_count")
        .when(col("lat").isNull() | col("lon").isNull(), "bad_coordinate")
        .otherwise("ok")
    )
    validated = checkpoint(
        parsed.withColumn("verdict", verdict).selectExpr(
            "line_id",
            "verdict",
            *(f"if(verdict = 'ok', {name}, NULL) AS {name}" for name in field_cols),
            "if(verdict = 'ok', NULL, struct(file_name, line_id, verdict AS reason, line_text)) AS rejected",
        )
    )
    quarantine = Dataset(validated.sparkSession, output, "quarantine")
    quarantine.write(validated.filter("rejected IS NOT NULL").select("rejected.*"))
    return validated.drop("rejected")


def detect_schema_drift(delivery: Delivery) -> DataFrame:
    """For each file and column position, flag name drift and type drift (numeric vs. text) across files.

    Either kind of drift breaks a union of files whose schemas were inferred separately.
    """
    column_key = ["file_name", "column_index"]
    fields = posexplode(csv_fields("line_text")).alias("column_index", "text")
    type_counts = (
        delivery.records()
        .select("file_name", fields)
        .filter(col("text") != "")
        .withColumn("numeric", is_plain_decimal("text"))
        .groupBy(*column_key)
        .agg(
            count_if("numeric").alias("n_numeric"),
            count_if(~col("numeric")).alias("n_text"),
        )
    )
    column_stats = (
        delivery.headers.frame.select("file_name", fields)
        .join(type_counts, column_key, "left")
        .fillna(0)
    )

    column_window = Window.partitionBy("column_index")
    has_text = col("n_text") > 0
    is_numeric = ~has_text & (col("n_numeric") > 0)
    return column_stats.select(
        *column_key,
        null_if_empty(col("text")).alias("column_name"),
        "n_numeric",
        "n_text",
        (F.min("text").over(column_window) != F.max("text").over(column_window)).alias(
            "name_drift"
        ),
        (
            bool_or(has_text).over(column_window)
            & bool_or(is_numeric).over(column_window)
        ).alias("type_drift"),
    )


def validate_crime_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate every line of the raw crime delivery."""
    delivery = DataFolder(spark, data_dir).delivery("crime_lines")
    return validate_lines(delivery, output or new_scratch_path(spark, "validation"))


def csv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect column name and type drift across the files of the raw crime delivery."""
    return detect_schema_drift(DataFolder(spark, data_dir).delivery("crime_lines"))
