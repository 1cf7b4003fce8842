"""Tests for language identification on held-out and synthetic multilingual text, and against a reference Viterbi."""

import numpy as np
import pytest

from blotter.llm.jobs import document_languages
from blotter.llm.languages import (
    viterbi_decode,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from blotter.operators.bounded import create_local_df
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    TextGenerator,
    collect_by_id,
    make_documents_df,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows

LABELLED_SCHEMA = "text string, lang string"
SYLLABLES = {
    "aa": "ba de ki lo mu",
    "bb": "str ung sch eit",
    "cc": "ра ми но ст",
    "dd": "山 川 の は",
}


def generate_phrase(language, n_words, seed=1):
    return TextGenerator(seed, SYLLABLES[language]).text(n_words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_phrase(language, 3000, seed=0), language) for language in SYLLABLES
    ]
    rows += [(None, "aa"), ("no label", None), ("123", "only digits")]
    return train_language_model(
        with_conflicting_columns(create_local_df(spark, rows, LABELLED_SCHEMA))
    )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    results = collect_by_id(document_languages(spark, sample_dir))
    docs = read_table_rows(sample_dir, "documents")
    is_correct = [
        results[doc["doc_id"]].lang_pred == doc["lang"]
        for doc in docs
        if results[doc["doc_id"]].held_out
    ]
    assert len(results) == len(docs) and all(
        0 <= row.score <= 1 for row in results.values()
    )
    assert len(is_correct) > len(docs) / 5 and np.mean(is_correct) > 0.98


def test_segments_mixed_text_at_language_boundaries(spark, model):
    segments = [
        (language, generate_phrase(language, n_words))
        for language, n_words in [("aa", 20), ("bb", 60), ("cc", 1), ("dd", 3)]
    ]
    text = "😀 " + ". ".join(segment for _, segment in segments)
    text_with_foreign_word = (
        f"{generate_phrase('aa', 20)} schung {generate_phrase('aa', 20)}"
    )
    results = collect_by_id(
        identify_languages(
            make_documents_df(spark, [text, text_with_foreign_word]), model
        )
    )
    assert [
        (span.lang, text[span.start : span.end]) for span in results[0].spans
    ] == segments
    assert results[0].lang_pred == "bb" and 0.6 < results[0].score < 0.95
    assert [span.lang for span in results[1].spans] == ["aa"]


def test_filter_keeps_mixed_known_languages_and_drops_gibberish(spark, model):
    mixed_text = " ".join(generate_phrase(language, 20) for language in SYLLABLES)
    docs_df = make_documents_df(
        spark,
        [
            mixed_text,
            "xqzv wkfp jjyx qqvwz fzxkj",
            f"{generate_phrase('aa', 30)} xqzv {generate_phrase('bb', 5)}",
        ],
    )
    assert_rows(filter_by_language(docs_df, model).select("doc_id"), [(0,), (2,)])
    assert_rows(filter_by_language(docs_df, model, ["aa"]).select("doc_id"), [(2,)])
    assert collect_by_id(identify_languages(docs_df, model))[1].score == 0


@pytest.mark.parametrize("penalty", [1, 6, 400])
def test_path_score_matches_reference_viterbi(penalty):
    bounds = np.array([0, 0, 1, 64, 64, 128, 200, 1500])
    scores = np.random.default_rng(penalty).integers(-5, 1, (3, bounds[-1]))
    first, last, language = viterbi_decode(scores, bounds, penalty)
    assert first.tolist() == [0, *(last[:-1] + 1)] and set(bounds[:-1]) <= set(first)
    path = np.repeat(language, last - first + 1)
    for start, end in zip(bounds, bounds[1:]):
        best_scores = np.zeros(3)
        for word_scores in scores.T[start:end]:
            best_scores = (
                np.maximum(best_scores, best_scores.max() - penalty) + word_scores
            )
        n_switches = np.count_nonzero(np.diff(path[start:end]))
        assert (
            scores[path[start:end], np.arange(start, end)].sum() - penalty * n_switches
            == best_scores.max()
        )


def test_handles_edge_case_rows(spark, model):
    expected_languages = {
        None: "und",
        "": "und",
        "12 + ½ 😀": "und",
        "́": "und",
        "αβγ": "aa",
        generate_phrase("bb", 150_000): "bb",
    }
    rows = [*enumerate(expected_languages), (None, "рами"), (None, "рами")]
    docs_df = with_conflicting_columns(create_local_df(spark, rows, DOCUMENTS_SCHEMA))
    predictions_df = identify_languages(docs_df, model, keep=docs_df.columns).select(
        "doc_id", "lang_pred", "score"
    )
    expected = [
        (doc_id, language, float(language == "bb"))
        for doc_id, language in enumerate(expected_languages.values())
    ]
    assert_rows(predictions_df, expected + [(None, "cc", 1.0)] * 2)
    filtered_df = filter_by_language(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_rows(filtered_df.select("doc_id"), [(5,), (None,), (None,)])
    assert_rows(filter_by_language(docs_df, model, ["bb"]).select("doc_id"), [(5,)])
    assert identify_languages(make_documents_df(spark, []), model).isEmpty()


def test_untrained_model_drops_only_texts_without_letters(spark):
    untrained_model = train_language_model(
        create_local_df(spark, [("text", None)], LABELLED_SCHEMA)
    )
    docs_df = make_documents_df(spark, ["word", "1"])
    assert_rows(
        identify_languages(docs_df, untrained_model),
        [(0, "und", 0.0, []), (1, "und", 0.0, [])],
    )
    assert_rows(filter_by_language(docs_df, untrained_model), [(0, "word")])
