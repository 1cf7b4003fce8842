"""Tests for decontamination against an exhaustive search, using copies and paraphrases of synthetic benchmark items."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from blotter.llm.decontamination import (
    MatchConfig,
    Passages,
    drop_contaminated,
    find_contamination,
    weighted_lcs,
    randomised_svd,
)
from blotter.llm.jobs import benchmark_contamination
from blotter.llm.words import Words
from blotter.operators.bounded import create_local_df
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    make_documents_df,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def collect_match_pairs(matches_df):
    return {
        (row.doc_id, match.item_id)
        for row in matches_df.collect()
        for match in row.matches
    }


def perturb_text(generator, text):
    """Apply a random substitution, deletion or insertion to about 20% of the words."""
    edits = [
        lambda word: generator.text(1),
        lambda word: "",
        lambda word: f"{word}, {generator.text(1)}",
    ]
    return " ".join(
        generator.dice.choice(edits)(word) if generator.dice.random() < 0.2 else word
        for word in text.split()
    )


def test_flags_exactly_the_contaminated_sample_documents(spark, sample_dir):
    items = read_table_rows(sample_dir, "benchmark")
    results = collect_by_id(benchmark_contamination(spark, sample_dir))
    for doc in read_table_rows(sample_dir, "documents"):
        leaked_ids = sorted(
            item["item_id"] for item in items if item["text"] in doc["text"]
        )
        assert results[doc["doc_id"]][1:] == (
            bool(leaked_ids),
            float(bool(leaked_ids)),
            ",".join(map(str, leaked_ids)),
        )
    assert any(row.contaminated for row in results.values())


@pytest.mark.parametrize("n_items", [100, 5000])
def test_paraphrase_recall_against_exhaustive_search(spark, n_items):
    generator = TextGenerator(1)
    items = [generator.text(generator.dice.randint(14, 70)) for _ in range(n_items)]
    texts = [
        f"{generator.text(n % 40)} {perturb_text(generator, items[n])} {generator.text(20)}"
        for n in range(100)
    ]
    docs_df = make_documents_df(
        spark, texts + [generator.text(200) for _ in range(300)]
    )
    pairs = collect_match_pairs(
        find_contamination(
            docs_df, create_local_df(spark, enumerate(items), ITEMS_SCHEMA)
        )
    )

    contaminated_inputs = make_documents_df(spark, texts), create_local_df(
        spark, enumerate(items[:100]), ITEMS_SCHEMA
    )
    exhaustive_pairs = collect_match_pairs(
        find_contamination(*contaminated_inputs, MatchConfig(min_cosine=-np.inf))
    )
    assert len(exhaustive_pairs) >= 90
    assert len(pairs & exhaustive_pairs) >= 0.95 * len(exhaustive_pairs)
    assert all(doc_id == item_id for doc_id, item_id in pairs)


@pytest.mark.parametrize("n_words", [8, 15])
def test_detects_short_item_with_high_document_frequency(spark, n_words):
    generator = TextGenerator(5)
    items = [generator.text(n_words)] + [generator.text(40) for _ in range(1000)]
    texts = [
        f"{generator.text(n % 40)} {items[0] * (n % 3 == 0)} {generator.text(n % 31)}"
        for n in range(900)
    ]
    pairs = collect_match_pairs(
        find_contamination(
            make_documents_df(spark, texts),
            create_local_df(spark, enumerate(items), ITEMS_SCHEMA),
        )
    )
    assert len(pairs) == 300
    assert pairs == {(n, 0) for n in range(0, 900, 3)}


def test_very_short_items_match_verbatim_unless_likely_by_chance(spark):
    generator = TextGenerator(6)
    items = [
        "Who wrote the novel Middlemarch? George Eliot",
        "Largest Jovian moon? Ganymede",
        "ba de ba",
    ]
    texts = [
        f"{generator.text(n % 40)} {items[n % 3].upper()} {generator.text(n % 7)}"
        for n in range(300)
    ]
    texts += [
        "George Eliot wrote the novel Middlemarch",
        "Who wrote the novel",
        "Middlemarch? George Eliot",
    ]
    pairs = collect_match_pairs(
        find_contamination(
            make_documents_df(spark, texts),
            create_local_df(spark, enumerate(items), ITEMS_SCHEMA),
        )
    )
    assert len(pairs) == 200
    assert pairs == {(n, n % 3) for n in range(300) if n % 3 < 2}


def test_matches_13_grams_at_any_item_offset(spark):
    generator = TextGenerator(7)
    item_words = [f"w{n}" for n in range(80)]
    ngrams = [
        " ".join(item_words[start : start + length])
        for length in (13, 12)
        for start in range(68)
    ]
    texts = [
        f"{generator.text(n % 37)} {ngram} {generator.text(n % 5)}"
        for n, ngram in enumerate(ngrams)
    ]
    pairs = collect_match_pairs(
        find_contamination(
            make_documents_df(spark, texts),
            create_local_df(spark, [(1, " ".join(item_words))], ITEMS_SCHEMA),
        )
    )
    assert len(pairs) == 68
    assert pairs == {(n, 1) for n in range(68)}


def test_low_overlap_paraphrase_matches_only_with_answer(spark):
    question = "which river flows through both northern provinces before reaching our inland sea near old harbour town"
    paraphrase = "which stream flows through two northern provinces until reaching that inland sea by old harbour"
    benchmark_df = create_local_df(
        spark, [(1, question, "Vessa")], f"{ITEMS_SCHEMA}, solution string"
    )
    reversed_question = " ".join(reversed(question.split()))
    docs_df = make_documents_df(
        spark,
        [
            f"{paraphrase}? It is the Vessa.",
            f"{paraphrase}? Nobody knows.",
            reversed_question,
            *["filler"] * 2000,
        ],
    )
    results = collect_by_id(
        find_contamination(docs_df, benchmark_df, answer="solution").where(
            "size(matches) > 0"
        )
    )
    assert list(results) == [0]
    assert (
        results[0].matches[0].answer_found
        and results[0].matches[0].overlap < MatchConfig.min_overlap
    )


def test_matches_chunked_benchmark_with_power_iteration(spark):
    generator = TextGenerator(2)
    items = [generator.text(30) for _ in range(20)] + [generator.text(900)]
    excerpt = " ".join(items[20].split()[405:460])
    docs_df = make_documents_df(
        spark,
        [f"{items[3]}. {items[4].upper()}. {items[11]}", generator.text(99), excerpt],
    )
    config = replace(MatchConfig(), bytes_per_search=5000, power_iterations=1)
    matches_df = find_contamination(
        docs_df, create_local_df(spark, enumerate(items), ITEMS_SCHEMA), config
    )
    assert collect_match_pairs(matches_df) == {(0, 3), (0, 4), (0, 11), (2, 20)}


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    generator = TextGenerator(3)
    item = generator.text(25)
    null_id_item = generator.text(25)
    benchmark_df = create_local_df(
        spark,
        [(1, item), (1, item), (None, null_id_item), (2, None), (3, ""), (4, "12 345")],
        ITEMS_SCHEMA,
    )
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (None, "no id")]
    contaminated_rows = [
        (20, f"{generator.text(150_000)} {item}"),
        (21, null_id_item),
        (21, null_id_item),
    ]
    docs_df = with_conflicting_columns(
        create_local_df(spark, clean_rows + contaminated_rows, DOCUMENTS_SCHEMA)
    )
    clean_df = drop_contaminated(docs_df, with_conflicting_columns(benchmark_df))
    assert clean_df.dtypes == docs_df.dtypes
    assert_rows(clean_df.select("doc_id", "text"), clean_rows)
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == docs_df.count()
    assert drop_contaminated(make_documents_df(spark, []), benchmark_df).isEmpty()


def test_sparse_matrix_products_match_dense():
    words = Words.of(
        [TextGenerator(4).text(n_words) for n_words in (0, 1, 16, 33, 5000)]
    )
    passages = Passages(words, pd.Index(np.unique(words.hashes)[::2]))
    dense = np.array(
        [
            np.bincount(row, minlength=passages.terms.max() + 1)
            for row in passages.rows()
        ],
        float,
    )
    dense[:, 0] = 0
    basis = (
        np.random.default_rng(1).normal(size=(dense.shape[1], 3))
        * dense.any(axis=0)[:, None]
    )
    passages.add_transposed_times(passages.times(basis), total := np.zeros(basis.shape))
    assert np.allclose(total, dense.T @ dense @ basis)


def test_randomised_svd_recovers_top_singular_values_and_vectors():
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(500, 6)) @ rng.normal(size=(6, 80)) + 0.05 * rng.normal(
        size=(500, 80)
    )
    values, vectors = randomised_svd(
        lambda basis: matrix.T @ (matrix @ basis), 80, rank=6, power_iterations=1
    )
    _, exact_values, exact_vectors = np.linalg.svd(matrix)
    assert np.allclose(values, exact_values[:6], rtol=1e-4)
    assert np.allclose(np.abs(exact_vectors[:6] @ vectors), np.eye(6), atol=1e-2)


def test_weighted_lcs_preserves_order_and_maximises_weight():
    match_matrix = np.array(list("abcbdab"))[:, None] == np.array(list("bdcaba"))
    assert weighted_lcs(match_matrix * 1.0) == 4
    assert weighted_lcs(np.array([[0, 1, 0], [0, 0, 1], [5, 0, 0]])) == 5
