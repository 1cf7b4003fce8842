"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from blotter.llm.jobs import near_duplicates
from blotter.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_spanning_edges,
)
from blotter.operators.bounded import create_local_df
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents_df,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, find_connected_components


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, 1))
        if words
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def cluster_fingerprints(fingerprints, max_distance):
    return find_connected_components(
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    )


def reference_duplicate_groups(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    clusters = {
        value: members
        for members in cluster_fingerprints({value for _, value in doc_fingerprints}, 4)
        for value in members
    }

    def get_min_doc_id(fingerprint):
        return min(
            (
                i
                for i, other in doc_fingerprints
                if other in clusters.get(fingerprint, [fingerprint]) and i is not None
            ),
            default=None,
        )

    return [
        (doc_id, fingerprint, get_min_doc_id(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    ]


def test_sample_groups_match_reference(spark, sample_dir):
    expected = reference_duplicate_groups(
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    )
    assert_rows(
        near_duplicates(spark, sample_dir),
        [
            (doc_id, f"{fingerprint:016x}", group_id)
            for doc_id, fingerprint, group_id in expected
        ],
    )


@pytest.mark.parametrize("distance", [1, 4, 7])
def test_spanning_edges_preserve_components_in_chains_and_skewed_buckets(
    spark, as_if_large, distance
):
    rng = random.Random(distance)

    def flip_bits(value, n_bits, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, n_bits))

    fingerprints = [0, 2**64 - 1, 2**63]
    for _ in range(500):
        fingerprints.append(
            flip_bits(fingerprints[-1], distance + rng.choice([0, 0, 1]))
        )
    fingerprints += [
        flip_bits(fingerprints[-1], rng.randrange(9), range(40, 64)) for _ in range(500)
    ]
    signed_fingerprints = (
        np.array(sorted(set(fingerprints)), np.uint64).view(np.int64).tolist()
    )
    edges = find_spanning_edges(
        create_local_df(spark, zip(signed_fingerprints), "fingerprint bigint"),
        distance,
        block_size=40,
    ).collect()
    assert find_connected_components(
        (a % 2**64, b % 2**64) for a, b in edges
    ) == cluster_fingerprints(set(fingerprints), distance)
    assert len(edges) < 8 * len(signed_fingerprints)


def test_spanning_edges_preserve_components_at_large_corpus_bucket_density(spark):
    rng = np.random.default_rng(1)
    fingerprints = np.unique(
        rng.integers(0, 2**30, 20_000) << 21 | rng.integers(0, 2, 20_000)
    )
    reference_edges = [
        (a, b)
        for a in fingerprints.tolist()
        for b in fingerprints[np.bitwise_count(fingerprints ^ a) <= 4].tolist()
        if a < b
    ]
    edges = find_spanning_edges(
        create_local_df(spark, zip(fingerprints.tolist()), "fingerprint bigint")
    ).collect()
    assert len(reference_edges) > 1000
    assert find_connected_components(edges) == find_connected_components(
        reference_edges
    )


def test_groups_edge_case_rows(spark):
    long_text = TextGenerator(1).text(150_000)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                long_text,
                f"{long_text} more",
                "Few WORDS",
                "few\x0bwords",
                "É",
                "few\xa0words",
            ]
        )
    ]
    rows += [(None, long_text), (None, "only without an id"), rows[3]]
    groups = near_duplicate_groups(
        with_conflicting_columns(create_local_df(spark, rows, DOCUMENTS_SCHEMA))
    ).collect()
    assert_rows(
        [
            (doc_id, fingerprint % 2**64, group_id)
            for doc_id, fingerprint, group_id in groups
        ],
        reference_duplicate_groups(rows),
    )
    assert near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text_a, text_b, text_c, text_d = (
        TextGenerator(seed).text(3000) for seed in range(4)
    )
    expected = [(1, text_a), (2, text_b), (2, text_c), (None, text_d), (7, None)]
    duplicates = [
        (None, text_a),
        (5, f"{text_a} end"),
        (2, text_b),
        (None, text_d),
        (8, ""),
        *((n, text_a) for n in range(10, 300)),
    ]
    docs_df = with_conflicting_columns(
        create_local_df(spark, duplicates + expected, DOCUMENTS_SCHEMA)
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(deduplicated_df.select("doc_id", "text"), expected)
