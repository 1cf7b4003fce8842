"""Set similarity self-join using equi-joins on signatures.

With a small vocabulary, joining on single tokens would approach a cross join. Short sets are therefore
joined on the subsets left after dropping up to two tokens, which is exact and produces only qualifying
pairs. Long sets have too many such subsets and are joined on bottom-k MinHash signatures
(Broder, 1997). Longer sets share more tokens by chance, so more of their tokens must match.
"""

import math
from itertools import accumulate, takewhile
from operator import mul

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    col,
    expr,
    length,
    lit,
    replace,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from blotter.operators.columns import with_columns_once
from blotter.operators.joins import salted_join
from blotter.scratch import checkpoint

_MIN_BAND_MATCH_PROBABILITY = 0.015
_FALSE_NEGATIVE_RATE = 1e-3
_EPSILON = 1e-9


def find_similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Return pairs of distinct sets with Jaccard similarity of at least `threshold`, which must be in (0, 1).

    `sets` is read several times and has one row per set. Its first column, `words`, holds the distinct
    tokens separated by single spaces. Returns both rows as the structs `one` and `other`, ordered by
    `words`, and their exact `similarity`. Pairs involving a long set have a false negative rate of
    at most 0.1%.
    """
    left_tokens = split("one.words", " ")
    right_tokens = split("other.words", " ")
    intersection_size = size(array_intersect(left_tokens, right_tokens))
    pairs = with_columns_once(
        _candidates(sets, threshold), {"shared": intersection_size}
    )
    return (
        pairs.withColumn("similarity", expr("shared / (size + other_size - shared)"))
        .filter(col("similarity") >= threshold)
        .selectExpr(
            "least(one, other) AS one", "greatest(one, other) AS other", "similarity"
        )
        .distinct()
    )


def _candidates(sets: DataFrame, threshold: float) -> DataFrame:
    """Return candidate pairs that pass the size filter, with one row per shared subset or band signature."""
    max_short_size = math.ceil(3 / (1 - threshold) - _EPSILON) - 1
    hashed_df = sets.select(
        struct("*").alias("one"),
        transform(split("words", " "), lambda token: xxhash64(token)).alias("hashes"),
        (length("words") - length(replace("words", lit(" "))) + 1).alias("size"),
    )
    subsets = _subset_signatures(
        hashed_df.filter(col("size") <= max_short_size), threshold
    )
    bands = checkpoint(_band_signatures(hashed_df, threshold, max_short_size + 1))

    # Two sets qualify if and only if they share a subset that is large enough relative to the total tokens dropped.
    max_total_dropped = f"int((size - dropped) * {1 / threshold - 1 + _EPSILON}D)"
    other_dropped = f"explode(sequence(0, least(dropped, {max_total_dropped} - dropped))) AS dropped"
    join_keys = ["signature", "dropped"]
    left_df = subsets.filter("dropped > 0").selectExpr(
        "one", "size", "signature", other_dropped
    )
    left_df = left_df.unionByName(
        bands.filter("in_own_class").select("one", "size", *join_keys)
    )
    right_df = subsets.unionByName(bands.drop("in_own_class")).selectExpr(
        "one AS other", "size AS other_size", *join_keys
    )

    size_filter = f"least(size, other_size) >= {threshold - _EPSILON}D * greatest(size, other_size)"
    return salted_join(left_df, right_df, join_keys).filter(
        f"{size_filter} AND one.words != other.words"
    )


def _subset_signatures(sets: DataFrame, threshold: float) -> DataFrame:
    """Emit the XOR of the remaining hashes for each way to drop up to two tokens. Position 0 drops nothing."""
    return (
        sets.selectExpr(
            "*",
            f"int(size * {1 - threshold + _EPSILON}D) AS may_drop",
            "aggregate(hashes, 0L, (so_far, hash) -> so_far ^ hash) AS whole",
        )
        .selectExpr("*", "explode(sequence(0, if(may_drop >= 1, size, 0))) AS first")
        .selectExpr(
            "*",
            "explode(sequence(0, if(may_drop >= 2, greatest(first - 1, 0), 0))) AS second",
        )
        .selectExpr(
            "one",
            "size",
            "whole ^ zeroifnull(get(hashes, first - 1)) ^ zeroifnull(get(hashes, second - 1)) AS signature",
            "int(first > 0) + int(second > 0) AS dropped",
        )
    )


def _band_signatures(
    sets: DataFrame, threshold: float, min_long_size: int
) -> DataFrame:
    """Emit MinHash band signatures in doubling size classes. Both sets of a pair are hashed in the larger set's class."""
    lower_bounds = [min_long_size << exponent for exponent in range(32)]
    size_classes = ", ".join(
        f"struct({bound}L, {', '.join(map(str, _choose_band_parameters(bound, threshold)))})"
        for bound in lower_bounds
    )
    min_hashes = "slice(sort_array(transform(hashes, hash -> xxhash64(start, band, hash))), 1, band_size)"
    return (
        sets.filter(col("size") >= threshold * min_long_size - _EPSILON)
        .selectExpr(
            "*", f"inline(array({size_classes})) AS (start, band_size, n_bands)"
        )
        .filter(f"size >= {threshold}D * start - {_EPSILON}D AND size < 2 * start")
        .selectExpr("*", "explode(sequence(1, n_bands)) AS band")
        .selectExpr(
            "one",
            "size",
            f"xxhash64({min_hashes}) AS signature",
            "0 AS dropped",
            "size >= start AS in_own_class",
        )
    )


def _choose_band_parameters(union_size: int, threshold: float) -> tuple[int, int]:
    """Return the band size and number of bands for pairs whose union has at least `union_size` tokens.

    A band matches if the union's lowest-hashing tokens are all in the intersection.
    """
    match_probs = accumulate(
        (
            (threshold * union_size - i) / (union_size - i)
            for i in range(union_size // 2)
        ),
        mul,
    )
    eligible_probs = list(
        takewhile(lambda prob: prob >= _MIN_BAND_MATCH_PROBABILITY, match_probs)
    ) or [threshold]
    return len(eligible_probs), math.ceil(
        math.log(_FALSE_NEGATIVE_RATE) / math.log(1 - eligible_probs[-1])
    )
