"""Test top-k vector search against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from blotter.llm.duckdb_sql import NEAREST_EMBEDDINGS
from blotter.llm.jobs import nearest_embeddings
from blotter.llm.vector_search import BallTree, TreeSearch, quantise, top_inner_products
from blotter.operators.bounded import create_local_df
from tests.llm.support import query_table, with_conflicting_columns
from tests.support import assert_rows

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def reference_top_k(queries, candidates, k, exclude_own=True):
    def score(left, right):
        return max(-(2**63), min(sum(a * b for a, b in zip(left, right)), 2**63 - 1))

    def rank_candidates(query_id, query):
        return sorted(
            (-score(query, vector), i)
            for i, vector in candidates
            if i != query_id or not exclude_own
        )[:k]

    return [
        (q, rank, i, -neg_score)
        for q, query in queries
        for rank, (neg_score, i) in enumerate(rank_candidates(q, query), 1)
    ]


def test_nearest_embeddings_match_sql_on_sample_data(spark, sample_dir):
    result_df = nearest_embeddings(spark, sample_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_rows(result_df, query_table(sample_dir, "embeddings", NEAREST_EMBEDDINGS))


def test_top_k_handles_ties_and_skew_across_shards_and_blocks(spark):
    values = np.random.default_rng(1).integers(-3, 4, (6000, 4)).tolist()
    rows = [
        (n - 3000, [3, 3, 3, 3] if n % 3 == 0 else vector)
        for n, vector in enumerate(values)
    ]
    queries = [*rows[::200], (9999, [0, 0, 0, 0])]
    dfs = (create_local_df(spark, data, VECTORS_SCHEMA) for data in (queries, rows))
    assert_rows(
        top_inner_products(*dfs, k=7, shard_bytes=16_000, block_bytes=600),
        reference_top_k(queries, rows, 7),
    )


def test_bounds_prune_most_of_tree_and_shared_threshold_prunes_more():
    rng = np.random.default_rng(2)
    centres = rng.integers(-1000, 1000, (32, 8))
    vectors = np.repeat(centres, 256, axis=0) + rng.integers(-9, 9, (32 * 256, 8))
    tree = BallTree(np.arange(len(vectors)), vectors, leaf_size=32)
    exact = np.sort(centres @ vectors.T)[:, ::-1]
    baseline, with_threshold = (
        TreeSearch(tree, centres, thresholds, 5)
        for thresholds in (np.full(32, -(2**63)), exact[:, 4])
    )
    assert (
        baseline.run()[2].tolist()
        == with_threshold.run()[2].tolist()
        == exact[:, :5].ravel().tolist()
    )
    assert with_threshold.n_scored < baseline.n_scored < exact.size / 2


@pytest.mark.parametrize("exclude_own", [True, False])
def test_top_k_handles_edge_case_rows(spark, exclude_own):
    valid_rows = [
        (1, [1, 2]),
        (2, [-3]),
        (3, []),
        (4, [2**53 + 1, 1, 5]),
        (5, [2**62, 2**62]),
        (6, [-(2**63), 0]),
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        (2, [-9]),
        (None, [1, 1]),
        (7, None),
        (8, [1, None]),
    ]
    vectors = with_conflicting_columns(create_local_df(spark, rows, VECTORS_SCHEMA))
    result_df = top_inner_products(vectors, vectors, exclude_own_id=exclude_own)
    assert_rows(result_df, reference_top_k(valid_rows, valid_rows, 10, exclude_own))


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = create_local_df(spark, [(1, [1])], VECTORS_SCHEMA)
    empty_df = create_local_df(spark, [], VECTORS_SCHEMA)
    assert (
        top_inner_products(vectors_df, empty_df).isEmpty()
        and top_inner_products(empty_df, vectors_df).isEmpty()
    )


def test_quantise_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.0001, 1e30], [], None, [1.0, None], [math.nan], [-math.inf]]
    quantised = (
        create_local_df(spark, zip(vectors), "v array<float>")
        .select(quantise(col("v")))
        .collect()
    )
    assert [vector for (vector,) in quantised] == [
        [512, -1, 2**63 - 1],
        [],
        None,
        None,
        None,
        None,
    ]
