"""Tests for the abuse grammar and toxicity scoring on held-out documents. All insults and threats are synthetic."""

import math
import os
import random

import numpy as np
import pytest

from blotter.llm import abuse_grammar
from blotter.llm.jobs import toxicity_scores
from blotter.llm.toxicity import (
    Lexicon,
    ToxicityModel,
    train_toxicity_model,
    score_toxicity,
)
from blotter.llm.transducers import Transducer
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

LABELLED_SCHEMA = "text string, toxic int"

WEIGHTS = {
    "What an idiot": 1,
    "You are an IDIOT!": 2,
    "you are a total idiot": 3,
    "You were kind, but he is an idiot": 1,
    "Take out the trash": 0.4,
    "You are not an idiot": 0.1,
    "You aren't an idiot": 0.1,
    "I do not think that anyone likes this idiot": 1,
    "No. You idiot.": 2,
    "She called him an idiot": 0.1,
    'The word "idiot" is rude': 0.2,
    '"Hello." You idiot': 2,
    "I will kill you": 4,
    "I'm going to hurt your family": 4,
    "Go kill yourself": 3,
    "I will never hurt you": 0.2,
    'He shouted: "I will kill you"': 0.4,
    "I will kill the old process for you": 0,
    "Smoking can kill you": 0,
}


@pytest.mark.parametrize("text", WEIGHTS)
def test_clause_weights_match_expected(text):
    (clauses,) = Lexicon().clauses(Words.of([text]))
    assert sum(weight for *_, weight in clauses) == pytest.approx(WEIGHTS[text])


def test_composed_transducer_matches_sequential_application():
    rule_names = ("INSULTS", "THREATS", "TARGETS", "NEGATIONS", "REPORTED_SPEECH")
    tape = symbols = random.Random(1).choices(abuse_grammar.SYMBOLS, k=20_000)
    weights = []
    for name in rule_names:
        tape, factors = zip(
            *Transducer.of(
                abuse_grammar.SYMBOLS, "idle", getattr(abuse_grammar, name)
            ).run(tape)
        )
        weights.append(factors)
    assert list(abuse_grammar.grammar().run(symbols)) == list(
        zip(tape, map(math.prod, zip(*weights)))
    )


def test_default_model_flags_only_direct_abuse(spark):
    results = collect_by_id(
        score_toxicity(
            make_documents_df(spark, [*WEIGHTS, "😀 Fine. Well, you idiot, go."])
        )
    )
    assert [results[n].score > 0.5 for n in range(len(WEIGHTS))] == [
        weight >= 1 for weight in WEIGHTS.values()
    ]
    assert results[len(WEIGHTS)].clauses == [(14, 23, 2.0)]


def test_recall_and_false_positive_rate_on_held_out_documents(spark):
    large_sample_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    results = collect_by_id(toxicity_scores(spark, large_sample_dir))
    assert all(
        row.predicted == (row.score >= 0.5) and 0 <= row.score <= 1
        for row in results.values()
    )
    held_out = [
        row
        for row in read_table_rows(large_sample_dir, "labels")
        if results[row["doc_id"]].held_out
    ]
    predictions_by_label = {
        label: [
            results[row["doc_id"]].predicted
            for row in held_out
            if row["toxic"] == label
        ]
        for label in (0, 1)
    }
    assert (
        np.mean(predictions_by_label[1]) > 0.9
        and np.mean(predictions_by_label[0]) < 0.01
    )


def test_learns_insults_but_not_benign_words_from_duplicated_text(spark):
    generator = TextGenerator(1)
    rows = [
        (
            f"{generator.text(40)} {'grolk ' * (n % 5 == 0)}{generator.text(40)}",
            int(n % 5 == 0),
        )
        for n in range(400)
    ]
    rows += [("the quiet harbour grolk", 1)] * 200 + [
        (None, 1),
        ("", 0),
        ("harbour", None),
        ("harbour", 7),
    ]
    model = train_toxicity_model(
        with_conflicting_columns(create_local_df(spark, rows, LABELLED_SCHEMA))
    )
    scored_df = score_toxicity(
        make_documents_df(spark, ["you grolk", "not a grolk", "the quiet harbour"]),
        model,
    )
    assert_rows(
        scored_df.selectExpr("doc_id", "score > 0.5"),
        [(0, True), (1, False), (2, False)],
    )


def test_scores_are_unchanged_when_insults_exceed_max_learned_words(spark):
    generator = TextGenerator(2)
    insults = [f"grolk{n}" for n in range(5)] + ["clown"]
    rows = [
        (f"{generator.text(20)} {insults[n % 6]} {generator.text(20)}", 1)
        for n in range(120)
    ]
    labelled_df = create_local_df(
        spark,
        rows + [(generator.text(40), 0) for _ in range(480)] + [(None, 1)],
        LABELLED_SCHEMA,
    )
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [f"you {insult}" for insult in insults] * 2 + EDGE_CASE_TEXTS
        )
    )
    bounded_results = score_toxicity(
        docs_df, train_toxicity_model(labelled_df, max_learned_words=2)
    ).collect()
    assert sum(row.score > 0.5 for row in bounded_results) == 12
    assert sorted(bounded_results) == sorted(
        score_toxicity(docs_df, train_toxicity_model(labelled_df)).collect()
    )


@pytest.mark.parametrize("rows", [[], [("you idiot", 1)], [(None, None), ("fine", 0)]])
def test_falls_back_to_default_model_without_both_classes(spark, rows):
    assert (
        train_toxicity_model(create_local_df(spark, rows, LABELLED_SCHEMA)).curve
        == ToxicityModel.curve
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "word " * 150_000 + "I will kill you")] * 2,
    ]
    docs_df = with_conflicting_columns(create_local_df(spark, rows, DOCUMENTS_SCHEMA))
    scored_df = score_toxicity(docs_df, keep=docs_df.columns).selectExpr(
        "doc_id", "size(clauses)", "score > 0.5"
    )
    assert_rows(
        scored_df, [(doc_id, int(doc_id is None), doc_id is None) for doc_id, _ in rows]
    )
    assert score_toxicity(make_documents_df(spark, [])).isEmpty()
