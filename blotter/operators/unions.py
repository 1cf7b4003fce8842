"""Union tables by column name, so that files with different column orders stay aligned."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all tables by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, tables)


def union_with_source(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables like `union_tables`, adding each table's name as a `source` column."""
    return union_tables(
        df.withColumn("source", lit(name)) for name, df in tables.items()
    )
