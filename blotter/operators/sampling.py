"""Deterministic stratified sampling with exact sample sizes."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from blotter.operators.joins import lookup_join

_BIN_BITS = 14


def stratified_sample(
    df: DataFrame, stratum_col: str, fraction: float, seed: int
) -> DataFrame:
    """Sample `fraction` of each stratum's distinct rows (rounded, minimum one); adds `stratum_size`.

    Each row is hashed with the seed, and the rows with the lowest hashes are selected. A histogram of
    the hashes locates each stratum's cutoff, which avoids sorting an entire stratum. Null is treated as
    its own stratum. `df` is read twice.
    """
    row_hash = shiftrightunsigned(xxhash64(lit(seed), *df.columns), 1)
    # Only a small stratum can have its cutoff above twice the fraction, so all hashes in that range share one bin.
    hash_bin = least(
        shiftright("_lot", 63 - _BIN_BITS), lit(math.ceil(2 * fraction * 2**_BIN_BITS))
    )
    hashed_df = df.withColumns(
        {"_stratum": struct(stratum_col), "_lot": row_hash}
    ).withColumn("_bin", hash_bin)

    stratum_window = Window.partitionBy("_stratum")
    stratum_size = F.sum("count").over(stratum_window)
    preceding_count = F.sum("count").over(stratum_window.orderBy("_bin")) - col("count")
    sample_size = greatest(F.round(stratum_size * fraction).cast("long"), lit(1))
    cutoffs = (
        hashed_df.groupBy("_stratum", "_bin")
        .count()
        .withColumns(
            {"stratum_size": stratum_size, "_left": sample_size - preceding_count}
        )
        .filter("_left BETWEEN 1 AND count")
        .selectExpr("_stratum", "stratum_size", "_bin AS _last_bin", "_left")
    )

    rank_in_bin = row_number().over(
        Window.partitionBy("_stratum", "_bin").orderBy("_lot", *df.columns)
    )
    return (
        lookup_join(hashed_df, cutoffs, ["_stratum"])
        .filter("_bin <= _last_bin")
        .withColumn("_place", rank_in_bin)
        .filter("_bin < _last_bin OR _place <= _left")
        .select(*df.columns, "stratum_size")
    )
