"""Size-limited transfers of small tables between Spark and the Python driver."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType


def collect_if_small(df: DataFrame, limit: int) -> list[Row] | None:
    """Collect all rows, or return None if there are more than `limit`. Fetches at most `limit + 1` rows."""
    rows = df.take(limit + 1)
    return rows if len(rows) <= limit else None


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising ValueError instead of truncating if there are more than `limit`."""
    rows = collect_if_small(df, limit)
    if rows is None:
        raise ValueError(f"This job handles at most {limit:,} {description}.")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame through Arrow, so reading it does not need a Python worker."""
    struct_type = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
