"""Helpers to avoid recomputing expensive columns and shuffling wide rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct

FINGERPRINT_COLUMNS = ("fingerprint_high", "fingerprint_low")


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, but prevent downstream steps from re-evaluating them.

    Spark inlines projected expressions into later filters and lambdas, evaluating them for every
    reference and every array element. Generator output is not inlined. Filters on the other
    columns are still pushed down to the scan.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    replaced = [df[name] for name in columns if name in df.columns]
    return df.select("*", inline(array(values))).drop(*replaced)


def with_fingerprint(df: DataFrame) -> DataFrame:
    """Add the two `FINGERPRINT_COLUMNS`, a 128-bit hash of the whole row for duplicate detection.

    Equal rows get the same fingerprint, using null-safe equality. The probability of any collision
    among a trillion distinct rows is about 1e-15.
    """
    # xxhash64 skips nulls, so follow each value with a null indicator.
    hash_inputs = ", ".join(f"`{name}`, isnull(`{name}`)" for name in df.columns)
    return df.selectExpr(
        "*",
        *(
            f"xxhash64({seed}, {hash_inputs}) AS {alias}"
            for seed, alias in enumerate(FINGERPRINT_COLUMNS)
        ),
    )
