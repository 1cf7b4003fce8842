"""Skew-tolerant joins between a large fact table and a lookup table."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, lit, xxhash64

from blotter.scratch import StagedDataFrame, checkpoint, stage

JoinType = Literal["inner", "left", "semi", "anti"]

BROADCAST_BYTES_CONF = "spark.blotter.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_KEY_SAMPLE_FRACTION = 0.01
_STREAM_SALT_BUCKETS = 32


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame | StagedDataFrame,
    on: Sequence[str],
    how: JoinType = "inner",
    check_unique: bool = False,
) -> DataFrame:
    """Join on keys with matching names and types, choosing the strategy from the lookup's measured size.

    A lookup within `spark.blotter.broadcastBytes` is broadcast to avoid shuffling the facts. A larger
    one uses `salted_join`. `check_unique` raises if the lookup has duplicate join keys, which would
    duplicate fact rows.
    """
    if not isinstance(lookup, StagedDataFrame):
        lookup = stage(lookup)
    if check_unique:
        _require_unique_keys(lookup.frame, on)
    if lookup.n_bytes <= int(
        facts.sparkSession.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES))
    ):
        return facts.join(broadcast(lookup.frame), list(on), how)
    return salted_join(facts, lookup.frame, on, how)


def salted_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Run a shuffle join, salting each hot key in proportion to its share of the rows.

    A hot key's fact rows are split into salt buckets, and its lookup rows are replicated to each bucket. An inner
    join also splits keys that are hot in the lookup, so a key skewed on both sides is spread over a grid of tasks.

    A row's bucket is derived from its input partition ID, which also separates exact duplicates and is
    stable across task retries. Key frequencies are estimated from a sample, which affects only the bucket
    counts, not the result. A stream cannot be sampled, so all of its keys get the same number of buckets.
    """
    key_hash = xxhash64(*on).alias("_key")
    sides = {
        "_across": None if facts.isStreaming else facts,
        "_down": lookup if how == "inner" else None,
    }
    hot_keys = {
        name: _find_hot_keys(df.select(key_hash), name)
        for name, df in sides.items()
        if df is not None
    }
    defaults = {"_across": _STREAM_SALT_BUCKETS if facts.isStreaming else 1, "_down": 1}

    def with_salt(df: DataFrame, salts_expr: str) -> DataFrame:
        df = df.withColumns(
            {"_key": key_hash}
            | {name: lit(defaults[name]) for name in defaults if name not in hot_keys}
        )
        for hot_keys_df in hot_keys.values():
            df = df.join(broadcast(hot_keys_df), "_key", "left")
        return (
            df.fillna(defaults)
            .selectExpr("*", f"explode({salts_expr}) AS _salt")
            .drop("_key", *defaults)
        )

    left_df = with_salt(
        facts, "sequence(spark_partition_id() % _across, _across * _down - 1, _across)"
    )
    salt_offset = "spark_partition_id() % _down * _across"
    right_df = with_salt(
        lookup, f"sequence({salt_offset}, {salt_offset} + _across - 1)"
    )
    return left_df.join(right_df.hint("merge"), [*on, "_salt"], how).drop("_salt")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _find_hot_keys(keys_df: DataFrame, bucket_count_col: str) -> DataFrame:
    """Return keys that exceed one shuffle partition's share of the rows. There are fewer of them than partitions."""
    n_partitions = get_shuffle_partitions(keys_df.sparkSession)
    counts = stage(
        keys_df.sample(_KEY_SAMPLE_FRACTION, seed=0).groupBy("_key").count(),
        total=F.sum("count"),
    )
    n_buckets = ceil(
        col("count") * n_partitions / (counts.measures["total"] or 1)
    ).cast("int")
    return checkpoint(
        counts.frame.filter((col("count") > 1) & (n_buckets > 1)).select(
            "_key", n_buckets.alias(bucket_count_col)
        )
    )


def _require_unique_keys(lookup: DataFrame, on: Sequence[str]) -> None:
    duplicate = (
        lookup.dropna(subset=list(on)).groupBy(*on).count().filter("count > 1").first()
    )
    if duplicate:
        raise ValueError(f"The lookup repeats a key: {duplicate.asDict()}")
