"""Build each report's status history from the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from blotter.functions.crime_fields import is_withdrawal
from blotter.operators.sequences import runs
from blotter.sources.data_folder import DataFolder

WITHDRAWN = "WITHDRAWN"


def build_status_history(updates: DataFrame) -> DataFrame:
    """Return one row per report and consecutive run of the same status, with its validity interval (SCD Type 2)."""
    state = when(is_withdrawal(), WITHDRAWN).otherwise(col("status_cd")).alias("state")
    changes = updates.select("dr_no", "changed_at", "update_id", state).distinct()
    return runs(changes, "dr_no", "changed_at", "update_id", "state").withColumnRenamed(
        "n_rows", "n_updates"
    )


def case_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status history of every report in the change feed."""
    return build_status_history(DataFolder(spark, data_dir).updates())
