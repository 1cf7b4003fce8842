"""Star schema that splits the denormalized crime files into a fact table and small code (dimension) tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from blotter.functions.crime_fields import area_number
from blotter.operators.concurrency import run_in_parallel
from blotter.operators.unions import union_tables
from blotter.scratch import checkpoint, new_scratch_path
from blotter.sources.data_folder import DataFolder
from blotter.sources.dataset import Dataset

# Maps each code table to its (code column, description column).
CODE_TABLES = {
    "area": ("area", "area_name"),
    "crime_type": ("crm_cd", "crm_cd_desc"),
    "premises": ("premis_cd", "premis_desc"),
    "weapon": ("weapon_used_cd", "weapon_desc"),
    "status": ("status_cd", "status_desc"),
}


def build_star_schema(crimes: DataFrame, output: str) -> DataFrame:
    """Write the `facts` dataset and one dataset per code table, and return the union of the written code tables.

    The fact table keeps every report, drops the descriptions and strips leading zeros from the area. Each code,
    including null, gets its most frequent description, with ties broken by sort order; `n_conflicting` counts
    reports with a different one. Fails unless every written fact matches exactly one entry in each code table.
    """
    spark = crimes.sparkSession
    crimes = crimes.withColumn("area", area_number().cast("string"))
    code_entries = checkpoint(_build_code_tables(crimes))
    tables = {
        name: code_entries.filter(col("code_table") == name) for name in CODE_TABLES
    }
    tables["facts"] = crimes.drop(
        *(description_col for _, description_col in CODE_TABLES.values())
    )
    *code_tables, facts = run_in_parallel(
        spark, lambda name: Dataset(spark, output, name).write(tables[name]), tables
    )
    check_referential_integrity(facts, union_tables(code_tables))
    return union_tables(code_tables)


def check_referential_integrity(facts: DataFrame, code_entries: DataFrame) -> None:
    """Raise if a code table is missing a code used by the fact table or contains a duplicate code."""
    stack_args = ", ".join(
        f"'{name}', {code_col}" for name, (code_col, _) in CODE_TABLES.items()
    )
    fact_codes = facts.selectExpr(
        f"stack({len(CODE_TABLES)}, {stack_args}) AS (code_table, code)", "0 AS entries"
    )
    dimension_codes = code_entries.selectExpr("code_table", "code", "1 AS entries")
    entry_counts = (
        fact_codes.union(dimension_codes)
        .groupBy("code_table", "code")
        .agg(F.sum("entries").alias("entries"))
    )
    if violation := entry_counts.filter("entries != 1").first():
        raise RuntimeError(
            f"The code {violation.code!r} has {violation.entries} entries in the table {violation.code_table}."
        )


def build_crime_star_schema(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the star schema from both crime files and return the code tables with description conflict counts."""
    return build_star_schema(
        DataFolder(spark, data_dir).crimes(),
        output or new_scratch_path(spark, "star-schema"),
    )


def _build_code_tables(crimes: DataFrame) -> DataFrame:
    """Build all code tables in a single scan."""
    stack_args = ", ".join(
        f"'{name}', {code_col}, {description_col}"
        for name, (code_col, description_col) in CODE_TABLES.items()
    )
    unpivoted = crimes.selectExpr(
        f"stack({len(CODE_TABLES)}, {stack_args}) AS (code_table, code, description)"
    )
    non_null_count_sql = "if(description IS NULL, 0, count)"
    return (
        unpivoted.groupBy("code_table", "code", "description")
        .count()
        .groupBy("code_table", "code")
        .agg(
            expr(
                f"min(struct(-{non_null_count_sql}, description)).description AS description"
            ),
            expr("sum(count) AS crime_total"),
            expr(
                f"sum({non_null_count_sql}) - max({non_null_count_sql}) AS n_conflicting"
            ),
        )
    )
