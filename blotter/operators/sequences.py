"""Skew-tolerant operators over the ordered rows of each key.

A plain window would sort all rows of a key in one task. Instead, rows are range-partitioned into slices
of similar size. Each slice is processed independently, and one summary row per slice carries its state
over to the next.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from blotter.operators.joins import lookup_join
from blotter.scratch import checkpoint


def runs(
    df: DataFrame, key_col: str, time_col: str, tiebreak_col: str, value_col: str
) -> DataFrame:
    """Collapse each key's consecutive rows with the same `value_col` into runs, using null-safe equality.

    Returns the key, a 1-based `version`, the value, `valid_from`, `valid_to` (the next run's start, or
    null for the last run) and `n_rows`.
    """
    slice_runs = checkpoint(
        _compute_runs_per_slice(
            with_range_slice(df, key_col, time_col, tiebreak_col),
            key_col,
            time_col,
            tiebreak_col,
            value_col,
        )
    )
    joined_df = lookup_join(
        slice_runs,
        _compute_slice_carryover(slice_runs, key_col, value_col),
        [key_col, "slice"],
        "left",
    )
    single_slice_df = joined_df.filter(col("earlier_runs").isNull())
    merged_df = (
        joined_df.filter(col("earlier_runs").isNotNull())
        .groupBy(
            key_col,
            (col("version") + col("earlier_runs")).cast("int").alias("version"),
            value_col,
        )
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by(coalesce("valid_to", "next_slice_from"), "slice").alias("valid_to"),
            F.sum("n_rows").alias("n_rows"),
        )
    )
    return merged_df.unionByName(single_slice_df.select(merged_df.columns))


def with_session_start(
    intervals: DataFrame,
    group_cols: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: Column,
) -> DataFrame:
    """Add `session_start`, beginning a new session whenever the gap between intervals exceeds `max_gap`.

    `intervals` should already be merged per day. Each key then has at most one row per day, regardless
    of its event count, and needs no range slicing.
    """
    window = Window.partitionBy(*group_cols).orderBy(start_col, end_col)
    max_previous_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_start = when(
        max_previous_end.isNull() | (col(start_col) > max_previous_end + max_gap),
        col(start_col),
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return intervals.withColumn("session_start", new_session_start).withColumn(
        "session_start", F.max("session_start").over(running_window)
    )


def with_preceding_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the named `sums` (0 if empty) and `maxima` (null if empty) over the preceding rows in each group."""
    sums, maxima = sums or {}, maxima or {}
    aggregates = {name: (F.sum, value) for name, value in sums.items()}
    aggregates |= {name: (F.max, value) for name, value in maxima.items()}
    keyed_df = checkpoint(with_range_slice(df, *group_cols, *order_by)).withColumn(
        "_of", struct(lit(0), *group_cols)
    )

    slices = keyed_df.groupBy("_of", "slice").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
    )
    preceding_slices = (
        Window.partitionBy("_of")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_cols = [
        agg_fn(name).over(preceding_slices).alias(name)
        for name, (agg_fn, _) in aggregates.items()
    ]
    # Only a slice's first key can continue from an earlier slice, so there is at most one carryover row per slice.
    carryover_df = slices.select(
        "_of",
        "slice",
        *carryover_cols,
        count("*").over(preceding_slices).alias("_follows"),
    )
    joined_df = lookup_join(
        keyed_df, carryover_df.filter("_follows > 0"), ["_of", "slice"], "left"
    )

    preceding_rows = (
        Window.partitionBy("_of", "slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return joined_df.select(
        *df.columns,
        *(
            (zeroifnull(name) + zeroifnull(F.sum(value).over(preceding_rows))).alias(
                name
            )
            for name, value in sums.items()
        ),
        *(
            greatest(name, F.max(value).over(preceding_rows)).alias(name)
            for name, value in maxima.items()
        ),
    )


def with_range_slice(df: DataFrame, *order_by: str) -> DataFrame:
    """Add `slice`, the range partition ID for `order_by`. Boundaries are sampled, so checkpoint before reuse."""
    return df.repartitionByRange(*order_by).withColumn("slice", spark_partition_id())


def _compute_runs_per_slice(
    df: DataFrame, key_col: str, time_col: str, tiebreak_col: str, value_col: str
) -> DataFrame:
    slice_window = Window.partitionBy(key_col, "slice").orderBy(time_col, tiebreak_col)
    unbounded_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_starts = df.withColumns(
        {
            "position": row_number().over(slice_window),
            "end": count("*").over(unbounded_window) + 1,
            "continues": col(value_col).eqNullSafe(lag(value_col).over(slice_window)),
        }
    ).filter("position = 1 OR NOT continues")
    return run_starts.select(
        key_col,
        "slice",
        value_col,
        row_number().over(slice_window).alias("version"),
        col(time_col).alias("valid_from"),
        lead(time_col).over(slice_window).alias("valid_to"),
        (coalesce(lead("position").over(slice_window), "end") - col("position")).alias(
            "n_rows"
        ),
    )


def _compute_slice_carryover(
    slice_runs: DataFrame, key_col: str, value_col: str
) -> DataFrame:
    """Return each slice's version offset and the next slice's start time, for the few keys that span slices."""
    slices = slice_runs.groupBy(key_col, "slice").agg(
        min_by(value_col, "version").alias("opens_with"),
        max_by(value_col, "version").alias("closes_with"),
        F.min("valid_from").alias("slice_from"),
        count("*").alias("n_runs"),
    )
    key_window = Window.partitionBy(key_col).orderBy("slice")
    has_previous_slice = lag("slice").over(key_window).isNotNull()
    continues_run = has_previous_slice & col("opens_with").eqNullSafe(
        lag("closes_with").over(key_window)
    )
    multi_slice_df = slices.withColumns(
        {
            "follows": has_previous_slice,
            "new_runs": col("n_runs") - continues_run.cast("int"),
            "next_slice_from": lead("slice_from").over(key_window),
        }
    ).filter("follows OR next_slice_from IS NOT NULL")
    version_offset = F.sum("new_runs").over(key_window) - col("n_runs")
    return multi_slice_df.select(
        key_col, "slice", version_offset.alias("earlier_runs"), "next_slice_from"
    )
