"""Select the top N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    keep_ties: bool = False,
) -> DataFrame:
    """Return the top `n` rows of each group, with their rank in the `ranking` column.

    With `keep_ties`, rows that tie on `order_by` share a rank and are all kept. Spark applies the limit
    in each task before the shuffle, so even a very large group shuffles only its top rows.
    """
    rank = F.rank() if keep_ties else row_number()
    ranked_df = df.withColumn(
        "ranking", rank.over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return ranked_df.filter(col("ranking") <= n)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return exactly one row per group: the first when sorted by `order_by`."""
    return top_per_group(df, group_cols, order_by, 1).drop("ranking")
