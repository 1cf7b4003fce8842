"""CSV and Parquet readers that conform column names and types to the declared schemas."""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from blotter.functions.text import column_named
from blotter.operators.unions import union_tables
from blotter.sources import schemas
from blotter.sources.output_table import OutputTable

FileFormat = Literal["csv", "parquet"]


def read_crimes(spark: SparkSession, *paths: str, **options) -> DataFrame:
    """Read and union the given crime files on their common columns. Options are passed to `read_source`."""
    datasets = read_crime_files(spark, *paths, **options)
    first_columns, *other_columns = (df.columns for df in datasets.values())
    return union_required_columns(
        datasets,
        [
            name
            for name in first_columns
            if all(name in columns for columns in other_columns)
        ],
    )


def read_crime_files(
    spark: SparkSession, *paths: str, **options
) -> dict[str, DataFrame]:
    """Read crime files keyed by dataset name. If any names collide, every key is prefixed with its position."""
    names = [dataset_name(path) for path in paths]
    if len(set(names)) < len(names):
        names = [f"{position}:{name}" for position, name in enumerate(names, 1)]
    return {
        name: read_source(spark, path, schemas.CRIMES, **options)
        for name, path in zip(names, paths)
    }


def read_source(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: FileFormat | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read a file, folder or output table. The format defaults to CSV if its name contains '.csv', else Parquet.

    Column names are normalized for case and whitespace. Columns in `schema` are cast to their declared
    type, with null for invalid values; other columns pass through. `multi_line` lets quoted CSV fields
    span lines, but limits parallelism to one task per file.
    """
    if file_format is None:
        file_format = "csv" if ".csv" in base_name(path).lower() else "parquet"
    df = (
        _read_csv(spark, path, multi_line)
        if file_format == "csv"
        else _read_parquet(spark, path)
    )
    names = [schemas.normalize_column_name(raw_name) for raw_name in df.columns]
    df = df.toDF(
        *(
            name if names.index(name) == i else f"{name}_c{i}"
            for i, name in enumerate(names)
        )
    )
    return df.withColumns(
        {
            field.name: col(field.name).try_cast(schema[field.name].dataType)
            for field in df.schema
            if field.name in schema.names
            and field.dataType != schema[field.name].dataType
        }
    )


def require_columns(
    df: DataFrame, required_columns: Sequence[str], source_name: str
) -> DataFrame:
    """Select the required columns, raising a ValueError that lists any that are missing."""
    missing = [name for name in required_columns if name not in df.columns]
    if missing:
        raise ValueError(f"{source_name} lacks the columns {', '.join(missing)}.")
    return df.select(*map(column_named, required_columns))


def union_required_columns(
    datasets: Mapping[str, DataFrame], required_columns: Sequence[str]
) -> DataFrame:
    """Union the datasets on the required columns, ignoring any other schema differences."""
    return union_tables(
        require_columns(df, required_columns, name) for name, df in datasets.items()
    )


def base_name(path: str) -> str:
    """Return the last component of a path or URI."""
    return path.rstrip("/").rpartition("/")[2]


def dataset_name(path: str) -> str:
    """Return the file name up to its first dot."""
    return base_name(path).partition(".")[0]


def _read_csv(spark: SparkSession, path: str, multi_line: bool) -> DataFrame:
    df = spark.read.csv(path, header=True, escape='"', multiLine=multi_line)
    # Concatenated exports contain repeated header rows. Detect them by the first column only, so that
    # column pruning still applies to the rest.
    return df.filter(~column_named(df.columns[0]).eqNullSafe(df.columns[0]))


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    table = OutputTable(spark, path)
    version = table.current()
    return table.read_version(version) if version else spark.read.parquet(path)
