"""Audit field-level corrections in the change feed to identify data entry errors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr, struct
from pyspark.sql.types import StringType, StructField

from blotter.functions.crime_fields import is_withdrawal
from blotter.operators.joins import lookup_join
from blotter.operators.sequences import with_preceding_aggregates
from blotter.scratch import checkpoint
from blotter.sources import schemas
from blotter.sources.data_folder import DataFolder

_CHANGE_COLUMNS = ("update_id", "dr_no", "changed_at")
_FIELDS = schemas.CRIMES[1:]


def get_field_corrections(recent: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per change, modified column and previous value.

    Each change is compared with the previous one, and a report's first change with each of its rows in
    `recent`. Withdrawals are skipped and redelivered changes are deduplicated. Comparisons are exact and
    null-safe. String columns populate old_text and new_text; numeric columns populate old_number and new_number.
    """
    report = struct(*_FIELDS.names)
    changes = (
        updates.filter(~is_withdrawal())
        .select(*_CHANGE_COLUMNS, *_FIELDS.names)
        .distinct()
    )
    order_cols = ["changed_at", "update_id"]
    with_previous = with_preceding_aggregates(
        changes.select(*_CHANGE_COLUMNS, report.alias("new")),
        ["dr_no"],
        order_cols,
        maxima={"previous": struct(*order_cols, "new")},
    )
    version_pairs = checkpoint(
        with_previous.selectExpr(*_CHANGE_COLUMNS, "new", "previous.new AS old")
    )
    original_reports = recent.select("dr_no", report.alias("old"))
    first_changes = lookup_join(
        original_reports, version_pairs.filter("old IS NULL").drop("old"), ["dr_no"]
    )
    return (
        version_pairs.filter("old IS NOT NULL")
        .unionByName(first_changes)
        .select(
            *_CHANGE_COLUMNS,
            explode(array(*map(_field_diff, _FIELDS))).alias("correction"),
        )
        .filter("correction IS NOT NULL")
        .select(*_CHANGE_COLUMNS, "correction.*")
        .distinct()
    )


def audit_field_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every field corrected by the change feed, with its old and new values."""
    data = DataFolder(spark, data_dir)
    return get_field_corrections(data.read("crimes_recent"), data.updates())


def _field_diff(field: StructField) -> Column:
    """Return a struct of the column's old and new values, or null if they are equal."""
    values = (f"old.{field.name}", f"new.{field.name}")
    nulls = ("NULL", "NULL")
    texts, numbers = (
        (values, nulls) if isinstance(field.dataType, StringType) else (nulls, values)
    )
    return expr(
        f"if({values[0]} <=> {values[1]}, NULL, struct('{field.name}' AS column_name,"
        f" string({texts[0]}) AS old_text, string({texts[1]}) AS new_text,"
        f" double({numbers[0]}) AS old_number, double({numbers[1]}) AS new_number))"
    )
