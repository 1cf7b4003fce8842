"""Tests for the helpers shared by all text operators."""

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm.batches import (
    SLICE_BYTES,
    accumulate,
    filter_by_text,
    slice_batches,
    to_string_list,
)
from blotter.llm.learning import BoostedTrees, fit_logistic, sigmoid
from blotter.llm.words import Words
from tests.llm.support import make_documents_df, with_conflicting_columns
from tests.support import assert_rows


@settings(deadline=None, derandomize=True)
@given(st.lists(st.text("aAbé É1-\n漢か,́😀", max_size=12), max_size=4))
def test_words_match_reference_regex_and_hashes_are_case_insensitive(texts):
    words = Words.of(texts)
    expected = [regex.findall(r"[漢か]|[aAbéÉ1́]+", text) for text in texts]
    joined = "".join(f"{text}\n" for text in texts)
    tokens = [joined[start:end] for start, end in zip(words.starts, words.ends)]
    assert tokens == [word for text_words in expected for word in text_words]
    assert words.counts().tolist() == [len(text_words) for text_words in expected]
    lowercased = [word.lower() for word in tokens]
    assert (
        len(set(zip(lowercased, words.hashes)))
        == len(set(lowercased))
        == len(set(words.hashes))
    )


def test_word_hash_is_independent_of_position_in_long_text():
    tokens = ["one", "x" * 2**20, *["two", "three", "漢"] * 10_000, "x" * 2**20]
    expected_hashes = {word: Words.of([word]).hashes[0] for word in set(tokens)}
    assert Words.of([" ".join(tokens)]).hashes.tolist() == [
        expected_hashes[word] for word in tokens
    ]


def test_slice_batches_limits_size_and_preserves_rows():
    texts = ["x" * 1000] * 2000 + [None, "y" * 3 * SLICE_BYTES, ""]
    slices = [
        chunk[0].to_pylist()
        for chunk in slice_batches(
            [pa.record_batch({"text": texts}).slice(0, n) for n in (0, 2003)]
        )
    ]
    assert [text for chunk in slices for text in chunk] == texts
    assert all(
        sum(len(text or "") for text in chunk[1:]) <= SLICE_BYTES for chunk in slices
    )


def test_accumulate_sums_array_across_partitions(spark):
    def update_counts(acc, texts):
        np.add.at(acc, (1, [int(text) for text in to_string_list(texts)]), 1)

    counts = accumulate(
        spark.range(30_000, numPartitions=5).selectExpr("string(id % 10000)"),
        (2, 10_000),
        update_counts,
    )
    assert np.array_equal(counts, [[0] * 10_000, [3] * 10_000])


def test_filter_by_text_preserves_all_columns(spark):
    docs = with_conflicting_columns(make_documents_df(spark, ["stays", None, "goes"]))
    filtered_docs = filter_by_text(
        docs, "text", lambda texts: [text != "goes" for text in to_string_list(texts)]
    )
    assert filtered_docs.dtypes == docs.dtypes
    assert_rows(filtered_docs, docs.filter("doc_id < 2").collect())


def test_logistic_regression_recovers_coefficients_and_returns_prior_for_empty_input():
    rng = np.random.default_rng(1)
    x = rng.normal(size=20_000)
    coefficients = fit_logistic(
        x, rng.random(len(x)) < sigmoid(2 * x - 1), np.zeros(2), pull=1
    )
    assert np.allclose(coefficients, [-1, 2], atol=0.1)
    assert np.array_equal(
        fit_logistic(np.zeros(0), np.zeros(0), np.array([3, 4]), pull=1), [3, 4]
    )


def test_boosted_trees_predict_feature_interaction_on_held_out_rows():
    features = np.random.default_rng(2).integers(0, 20, (3000, 4))
    labels = (features[:, 0] > 6) != (features[:, 2] > 12)
    model = BoostedTrees.fit(features[:2000], labels[:2000], n_trees=20)
    assert np.mean((model.margins(features[2000:]) > 0) == labels[2000:]) > 0.99
