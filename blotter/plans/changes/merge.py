"""Merge the change feed into a crime table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from blotter.functions.crime_fields import is_withdrawal
from blotter.operators.joins import lookup_join
from blotter.operators.ranking import first_per_group
from blotter.scratch import new_scratch_path
from blotter.sources.data_folder import DataFolder
from blotter.sources.output_table import OutputTable

# Tables keyed by report number are range-partitioned on this many leading digits.
RANGE_DIGITS = 2


def latest_changes(updates: DataFrame) -> DataFrame:
    """Return the latest change for each report by changed_at, breaking ties by highest update_id."""
    return first_per_group(updates, ["dr_no"], [desc("changed_at"), desc("update_id")])


def merge_updates(recent: DataFrame, updates: DataFrame, output: str) -> DataFrame:
    """Upsert or delete each report according to its latest change, then write and return the result.

    Reports without changes are preserved. The previous table in `output` stays readable until the write
    completes, and may itself be passed as `recent`.
    """
    unchanged = lookup_join(
        recent, updates.select("dr_no").distinct(), ["dr_no"], "anti"
    )
    upserts = latest_changes(updates).filter(~is_withdrawal()).select(recent.columns)
    return OutputTable(recent.sparkSession, output).replace(
        upserts.unionByName(unchanged)
    )


def apply_crime_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the full change feed to the recent crime file and return the merged table."""
    data = DataFolder(spark, data_dir)
    return merge_updates(
        data.read("crimes_recent"),
        data.updates(),
        output or new_scratch_path(spark, "merged"),
    )
