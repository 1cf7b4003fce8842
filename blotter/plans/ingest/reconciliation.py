"""Reconcile monthly counts between the CSV crime files and their Parquet copies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from blotter.operators.bounded import create_local_df
from blotter.operators.joins import lookup_join
from blotter.plans.ingest.conversion import IfExists, plan_conversions, write_datasets
from blotter.plans.ingest.records import parse_crime_lines
from blotter.plans.ingest.stacking import stack_by_position
from blotter.plans.reports.months import count_crimes_by_month
from blotter.scratch import new_scratch_path
from blotter.sources import schemas
from blotter.sources.data_folder import DataFolder
from blotter.sources.delivery import Delivery

_DATE_POSITION = schemas.CRIMES.names.index("date_occ")


def reconcile_conversion(
    delivery: Delivery, output: str, if_exists: IfExists = "skip"
) -> DataFrame:
    """Convert the crime files to Parquet, then compare each file's monthly counts in both formats.

    By default, existing copies in `output` are checked without being rewritten, which exposes stale ones.
    """
    spark = delivery.lines.sparkSession
    conversions = plan_conversions(delivery, output)
    write_datasets(delivery, conversions, if_exists, as_text=[_DATE_POSITION])
    csv_records = parse_crime_lines(
        delivery.records().selectExpr("file_name", "'csv' AS form", "line_text"),
        "date_occ",
    )
    converted = stack_by_position(
        spark,
        [conversion.dataset.path for conversion in conversions],
        {"date_occ": "string"},
    )
    file_lookup = [
        (conversion.dataset.name, conversion.file_name, "parquet")
        for conversion in conversions
    ]
    file_lookup = create_local_df(
        spark, file_lookup, "dataset string, file_name string, form string"
    )
    parquet_records = lookup_join(converted, file_lookup, ["dataset"])
    totals = count_crimes_by_month(
        csv_records.unionByName(parquet_records.drop("dataset")), "file_name", "form"
    )
    return (
        totals.groupBy("file_name", "year", "month")
        .agg(
            *(
                expr(
                    f"sum(if(form = '{file_format}', crime_total, 0)) AS {file_format}_total"
                )
                for file_format in ("csv", "parquet")
            )
        )
        .withColumn("agree", col("csv_total") == col("parquet_total"))
    )


def monthly_counts_csv_vs_parquet(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare monthly counts in the raw crime delivery with those in a fresh Parquet copy."""
    delivery = DataFolder(spark, data_dir).delivery("crime_lines")
    return reconcile_conversion(
        delivery, output or new_scratch_path(spark, "reconciled")
    )
