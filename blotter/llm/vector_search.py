"""Exact top-k inner product search: branch and bound over a ball tree per shard (Ram and Gray, 2012).

Vectors are hash-partitioned into shards by id, so clusters and duplicates do not cause skew. Queries are processed
in blocks, and shards are searched in waves of increasing size. Each wave uses the kth-best scores from earlier waves
as thresholds, so later shards prune more of their trees and return few rows.
"""

import heapq
import pickle
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    forall,
    lit,
    pmod,
    transform,
    when,
    xxhash64,
)

from blotter.functions.text import column_named
from blotter.llm.batches import Batches, map_batches, ship_library
from blotter.operators.ranking import top_per_group
from blotter.scratch import checkpoint, stage

SHARD_BYTES = 8 * 2**20
BLOCK_BYTES = 16 * 2**20
LEAF_SIZE = 128

_WAVE_GROWTH = 8
_QUERY_BATCH_SIZE = 4096
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_NO_CANDIDATE = 2**31


def quantise(vector: Column, scale: int = 1024) -> Column:
    """Quantise each component to floor(scale * x); null if the vector is null or has a null or non-finite value."""
    values = vector.cast("array<double>")
    all_finite = forall(values, lambda x: F.abs(x) < float("inf"))
    return when(all_finite, transform(values, lambda x: floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    exclude_own_id: bool = True,
    vec_id: str = "vec_id",
    vector: str = "vector",
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return up to `k` top candidates per query, with columns query_id, rank (1-based), vec_id and score.

    Both inputs need an integer id and an integer vector, such as the output of `quantise`. Scores are exact, but
    are clamped to the bigint range. Ties go to the smaller id. Rows with a null id, vector or component are
    dropped, and shorter vectors are zero-padded. Rows are deduplicated by id, keeping the greatest vector.
    Other columns are ignored, and the result is empty if either input is empty.

    `shard_bytes` is the approximate size of the vectors in a shard. `block_bytes` is the approximate size of a
    query block, which is collected and broadcast with its kth-best scores.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    ship_library(candidates.sparkSession)
    staged_queries = stage(
        _deduplicate_by_id(_select_valid_vectors(queries, vec_id, vector))
    )
    valid_candidates = _select_valid_vectors(candidates, vec_id, vector)
    n_vectors, n_dims = (
        valid_candidates.union(staged_queries.frame)
        .selectExpr("count(*)", "greatest(max(size(vector)), 1)")
        .first()
    )
    n_shards = max(n_vectors * 8 * n_dims // shard_bytes + 1, _WAVE_GROWTH)
    n_blocks = staged_queries.n_rows * 8 * n_dims // block_bytes + 1

    def build_tree(shard_key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        tree = BallTree(table["id"].to_numpy(), _to_matrix(table["vector"], n_dims))
        return pa.table({"shard": [shard_key[0].as_py()], "tree": [pickle.dumps(tree)]})

    shards = (
        _deduplicate_by_id(valid_candidates)
        .withColumn("shard", _hash_bucket(n_shards))
        .repartition(n_shards, "shard")
        .groupBy("shard")
    )
    trees = checkpoint(shards.applyInArrow(build_tree, "shard bigint, tree binary"))
    blocks = (
        staged_queries.frame.filter(_hash_bucket(n_blocks) == bucket)
        .toArrow()
        .sort_by("id")
        for bucket in range(n_blocks)
    )
    block_results = [
        _search_block(trees, n_shards, block, n_dims, k, exclude_own_id)
        for block in blocks
    ]
    return reduce(DataFrame.union, block_results).selectExpr(
        "query_id", "ranking AS rank", "vec_id", "score"
    )


class _Ball(NamedTuple):
    rows: slice
    centre: np.ndarray
    radius: float
    halves: tuple["_Ball", ...]


class BallTree:
    """A ball tree over integer vectors. Scores within a ball are bounded above by dot(q, centre) + |q| * radius."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = LEAF_SIZE
    ):
        min_dtype = np.min_scalar_type(min(vectors.min(), ~vectors.max()))
        self.ids = np.sort(ids)
        self.vectors = vectors[ids.argsort()].astype(min_dtype)
        self.numbers = np.arange(len(ids))
        self.longest = np.linalg.norm(vectors, axis=1).max()
        self.root = self._ball(0, len(ids), leaf_size)

    def _ball(self, start: int, end: int, leaf_size: int) -> _Ball:
        """Build a subtree by median split along the axis between two distant points, reordering rows in place."""
        rows = slice(start, end)
        middle = (start + end) // 2
        points = self.vectors[rows].astype(float)
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        if end - start <= leaf_size:
            return _Ball(rows, centre, distances.max(), ())
        left_pivot = points[distances.argmax()]
        right_pivot = points[np.linalg.norm(points - left_pivot, axis=1).argmax()]
        order = start + (points @ (right_pivot - left_pivot)).argsort(kind="stable")
        self.vectors[rows], self.numbers[rows] = (
            self.vectors[order],
            self.numbers[order],
        )
        children = (
            self._ball(start, middle, leaf_size),
            self._ball(middle, end, leaf_size),
        )
        return _Ball(rows, centre, distances.max(), children)


class TreeSearch:
    """A batched top-k search of one tree. `floors` holds each query's minimum score threshold."""

    def __init__(self, tree: BallTree, queries: np.ndarray, floors: np.ndarray, k: int):
        self.tree = tree
        self.queries = queries
        self.floors = floors.copy()
        self.k = k
        self.directions = queries.astype(float)
        self.lengths = np.linalg.norm(self.directions, axis=1)
        self.scores = np.full((len(queries), k), _LOWEST)
        self.numbers = np.full((len(queries), k), _NO_CANDIDATE)
        self.n_scored = 0

    def run(
        self, excluded_ids: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, candidate id and score of each result. `excluded_ids` has one id to skip per query.

        Nodes are visited best-first by upper bound, and pruned for queries whose threshold exceeds their bound.
        """
        heap = [self._entry(self.tree.root, np.arange(len(self.queries)))]
        while heap:
            _, _, ball, query_indices, bounds = heapq.heappop(heap)
            active_queries = query_indices[bounds >= self.floors[query_indices]]
            if len(active_queries) and not ball.halves:
                self._score(ball.rows, active_queries, excluded_ids)
            for child in ball.halves if len(active_queries) else ():
                heapq.heappush(heap, self._entry(child, active_queries))
        matched_queries, ranks = np.nonzero(self.numbers != _NO_CANDIDATE)
        return (
            matched_queries,
            self.tree.ids[self.numbers[matched_queries, ranks]],
            self.scores[matched_queries, ranks],
        )

    def _entry(self, ball: _Ball, query_indices: np.ndarray) -> tuple:
        # Pad the radius by far more than any rounding error, so the upper bound is never too low.
        margins = self.lengths[query_indices] * (ball.radius + 1e-9 * self.tree.longest)
        bounds = np.maximum(
            self.directions[query_indices] @ ball.centre + margins, _LOWEST
        )
        return -bounds.mean(), ball.rows.start, ball, query_indices, bounds

    def _score(
        self, rows: slice, active_queries: np.ndarray, excluded_ids: np.ndarray | None
    ) -> None:
        # Floating point is exact, and much faster, as long as no sum can exceed 2^53.
        if self.lengths[active_queries].max() * self.tree.longest < 2**52:
            scores = self.directions[active_queries] @ self.tree.vectors[rows].T
        else:
            scores = (
                self.queries[active_queries].astype(object) @ self.tree.vectors[rows].T
            ).clip(_LOWEST, _HIGHEST)
        scores, candidate_indices = scores.astype(np.int64), self.tree.numbers[rows]
        self.n_scored += scores.size
        eligible = scores >= self.floors[active_queries, None]
        if excluded_ids is not None:
            eligible &= (
                self.tree.ids[candidate_indices] != excluded_ids[active_queries, None]
            )
        has_eligible = eligible.any(axis=1)
        to_update = active_queries[has_eligible]
        eligible = eligible[has_eligible]
        scores = np.hstack(
            [self.scores[to_update], np.where(eligible, scores[has_eligible], _LOWEST)]
        )
        candidate_indices = np.hstack(
            [
                self.numbers[to_update],
                np.where(eligible, candidate_indices, _NO_CANDIDATE),
            ]
        )
        top_k = np.lexsort((candidate_indices, ~scores))[:, : self.k]
        self.scores[to_update], self.numbers[to_update] = (
            np.take_along_axis(values, top_k, 1)
            for values in (scores, candidate_indices)
        )
        self.floors[to_update] = np.maximum(
            self.floors[to_update], self.scores[to_update, -1]
        )


def _search_block(
    trees: DataFrame,
    n_shards: int,
    block: pa.Table,
    n_dims: int,
    k: int,
    exclude_own_id: bool,
) -> DataFrame:
    ids = block["id"].to_numpy()
    queries = _to_matrix(block["vector"], n_dims)
    thresholds = np.full(len(ids), _LOWEST)
    top_k = None

    def search_partition(batches: Batches) -> Batches:
        local_thresholds = thresholds.copy()
        for tree in (
            pickle.loads(pickled.as_py())
            for batch in batches
            for pickled in batch["tree"]
        ):
            for start in range(0, len(ids), _QUERY_BATCH_SIZE):
                query_slice = slice(start, start + _QUERY_BATCH_SIZE)
                search = TreeSearch(
                    tree, queries[query_slice], local_thresholds[query_slice], k
                )
                query_indices, candidate_ids, scores = search.run(
                    ids[query_slice] if exclude_own_id else None
                )
                local_thresholds[query_slice] = search.floors
                yield pa.record_batch(
                    {
                        "query_id": ids[query_slice][query_indices],
                        "vec_id": candidate_ids,
                        "score": scores,
                    }
                )

    for first_shard, last_shard in _iter_shard_waves(n_shards):
        if top_k is not None:
            kth_scores = (
                top_k.filter(col("ranking") == k).select("query_id", "score").toArrow()
            )
            thresholds[ids.searchsorted(kth_scores["query_id"].to_numpy())] = (
                kth_scores["score"].to_numpy()
            )
        wave_trees = trees.filter(col("shard").between(first_shard, last_shard))
        wave_results = map_batches(
            wave_trees, search_partition, "query_id bigint, vec_id bigint, score bigint"
        )
        combined = (
            wave_results if top_k is None else wave_results.union(top_k.drop("ranking"))
        )
        top_k = checkpoint(
            top_per_group(combined, ["query_id"], [desc("score"), "vec_id"], k)
        )
    return top_k


def _iter_shard_waves(n_shards: int) -> Iterator[tuple[int, int]]:
    start, end = 0, 1
    while start < n_shards:
        yield start, end - 1
        start, end = end, end * _WAVE_GROWTH


def _select_valid_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    selected = df.select(
        column_named(vec_id).cast("long"), column_named(vector).cast("array<long>")
    )
    return selected.toDF("id", "vector").filter(
        "id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("id").agg(F.max("vector").alias("vector"))


def _hash_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("id"), lit(n_buckets))


def _to_matrix(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    lists = vectors.combine_chunks()
    matrix = np.zeros((len(lists), n_dims), np.int64)
    matrix[np.arange(n_dims) < lists.value_lengths().to_numpy()[:, None]] = (
        lists.flatten().to_numpy()
    )
    return matrix
