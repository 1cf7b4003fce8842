"""Row and column counts to verify that the crime files were fully loaded and unioned."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from blotter.functions.crime_fields import ZeroRule, off_null_island
from blotter.operators.unions import union_with_source
from blotter.sources.data_folder import DataFolder
from blotter.sources.readers import read_crime_files, require_columns


def build_shape_report(
    crime_files: Mapping[str, DataFrame], zero_rule: ZeroRule = "both"
) -> DataFrame:
    """Count rows and columns per crime file and for 'filtered', their union excluding missing coordinates."""

    def build_shape_struct(dataset: str, condition: Column, n_cols: int) -> Column:
        return struct(lit(dataset), count_if(condition), lit(n_cols))

    coordinate_dfs = {
        name: require_columns(df, ("lat", "lon"), name)
        for name, df in crime_files.items()
    }
    shapes = [
        build_shape_struct(name, col("source") == name, len(df.columns))
        for name, df in crime_files.items()
    ]
    max_cols = max(len(df.columns) for df in crime_files.values())
    shapes.append(build_shape_struct("filtered", off_null_island(zero_rule), max_cols))
    aggregated = union_with_source(coordinate_dfs).agg(array(*shapes).alias("shapes"))
    return aggregated.select(inline("shapes").alias("dataset", "n_rows", "n_cols"))


def dataset_shape_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shapes of both crime files as stored, and of their filtered union."""
    return build_shape_report(
        read_crime_files(spark, *DataFolder(spark, data_dir).crime_locations())
    )
