"""Tests for PII detection against reference regexes, held-out examples and handwritten sentences.

All names, addresses, numbers and credentials here are synthetic test data.
"""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm.jobs import personal_data
from blotter.llm.pii.candidates import (
    find_certain_spans,
    features,
    find_candidate_spans,
)
from blotter.llm.pii.detection import (
    default_detector,
    find_personal_data,
    train_detector,
    redact_personal_data,
)
from blotter.llm.pii.examples import generate_synthetic_examples
from blotter.operators.bounded import create_local_df
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.+- ()_/:=😀٣a1",
    "b.c",
    "a@b.c",
    "1.2.",
    "255",
    "256",
    "0000",
    "4111 1111",
    "1111",
    "+49",
    "DE12",
]

REDACTIONS = {
    "Write to jo.doe@example.org, or to jo [at] example [dot] org.": "Write to [EMAIL], or to [EMAIL].",
    "She can be reached on (415) 555-0132 after six.": "She can be reached on [PHONE] after six.",
    "My phone is 4155550132 now": "My phone is [PHONE] now",
    "Paid by 4111 1111 1111 1111 and 4111111111111111 5555555555554444.": "Paid by [CARD] and [CARD] [CARD].",
    "I mistyped my card number 4111 1111 1111 1112 twice": "I mistyped my card number [CARD] twice",
    "Requests came from 203.0.113.7 and 2001:db8::8a2e:7334 today": "Requests came from [IP] and [IP] today",
    "His SSN: 219-09-9999, born 1984-03-12 in Ohio": "His SSN: [SSN], born [BIRTH_DATE] in Ohio",
    "Send it to DE89 3704 0044 0532 0130 00 by Friday": "Send it to [IBAN] by Friday",
    'Set token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0" and password=hunter42!': (
        'Set token = "[SECRET]" and password=[SECRET]'
    ),
    "😀 +44 20 7946 0958 😀": "😀 [PHONE] 😀",
    'token = "0f8c4111111111111111d35406d6b34bf01abe77" here': 'token = "[SECRET]" here',
    "mail 10.1.2.3@example.org": "mail [EMAIL]",
    "Hello, my name is Priya Raman and I like tea.": "Hello, my name is [NAME] and I like tea.",
    "Ask Dr. Henrik J. Voss or Mrs Abara about it.": "Ask Dr. [NAME] or Mrs [NAME] about it.",
    "Dear Sam, we now live at 742 Juniper Hill Road in town.": "Dear [NAME], we now live at [ADDRESS] in town.",
    "Frau Müller-Lenz wohnt in der Ahornstraße 12a.": "Frau [NAME] wohnt in der [ADDRESS].",
    "Il habite 18 rue des Tilleuls, et elle Calle de Olmos 7.": "Il habite [ADDRESS], et elle [ADDRESS].",
}
NON_PII_TEXTS = [
    "Your order 4155550132 has shipped.",
    "The counter stood at 9012345678901234 by noon and at 4111111111111112 by night.",
    "The report was published 2021-03-12 and covers 1990-2020.",
    "Fixed in commit 9f8e7d6c5b4a39281706f5e4d3c2b1a09f8e7d6c of version 3.10.4211.900",
    "ISBN 978-0-30-640615-7, population 3 769 495, pi is 3.141592",
    "Note: nothing here. We met at noon. See the-long-and-winding-road-1970 for more.",
    "The customer flew over the Rocky Mountains. Our product name is Turbo Max. What a name. Nobody knew it.",
    "Licensed under the Apache License, Version 2.0, says the Wall Street Journal.",
]


def reference_pii_spans(text):
    def is_valid(kind, value):
        digits = [int(digit) for digit in reversed(value) if digit.isdigit()]
        luhn_sum = sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(digits)
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    return [
        (kind, *m.span())
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
        if is_valid(kind, m[0])
    ]


@settings(deadline=None, derandomize=True, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_certain_spans_match_reference_and_candidates_have_valid_features(text):
    assert find_certain_spans(text) == reference_pii_spans(text)
    assert all(min(features(text, span)) >= 0 for span in find_candidate_spans(text))


def test_sample_counts_and_digests_match_reference(spark, sample_dir):
    results = collect_by_id(personal_data(spark, sample_dir))
    docs = read_table_rows(sample_dir, "documents")
    assert len(results) == len(docs)
    for doc in docs:
        row, spans = results[doc["doc_id"]], reference_pii_spans(doc["text"])
        span_strings = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in span_strings
        ] == span_strings
        assert row.spans == "" or re.search("[0-9@]", doc["text"])


def test_precision_and_recall_on_held_out_examples():
    texts, ground_truth = zip(*generate_synthetic_examples(1000, seed=99))
    predicted = {
        (index, *span[:3])
        for index, spans in enumerate(default_detector().find(texts))
        for span in spans
    }
    expected = {
        (index, *span) for index, spans in enumerate(ground_truth) for span in spans
    }
    assert len(predicted & expected) > 0.95 * len(expected)
    assert len(predicted & expected) > 0.92 * len(predicted)


def test_redacts_sentences_based_on_format_and_context(spark):
    redacted = (
        redact_personal_data(make_documents_df(spark, [*REDACTIONS, *NON_PII_TEXTS]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in redacted] == [*REDACTIONS.values(), *NON_PII_TEXTS]


def test_detector_learns_from_annotated_rows(spark):
    rows = [
        (f"ticket {5550000 + n}", [dict(kind="phone", start=7, end=14)])
        for n in range(200)
    ]
    rows += [(f"call {5550000 + n}", []) for n in range(200)] + [(None, None)]
    annotated_df = create_local_df(
        spark,
        rows,
        "text string, spans array<struct<kind: string, start: int, end: int>>",
    )
    predicted = train_detector(annotated_df, max_examples=300).find(
        ["ticket 5559876", "call 5559876"]
    )
    assert [[span[:3] for span in spans] for spans in predicted] == [
        [("phone", 7, 14)],
        [],
    ]


@pytest.mark.parametrize(
    "unit", ["a", "7", "0", "a@", "+(", "a.", "a:", "=", "AB12", " Ab"]
)
def test_long_repetitive_input_avoids_quadratic_runtime(unit):
    text = unit * 200_000 + "@ .1.2.3 dot jo@example.org"
    assert ("email", len(text) - 14, len(text), True, 1.0) in default_detector().find(
        [text]
    )[0]


def test_redaction_preserves_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "word " * 200_000 + "jo@example.org")] * 2,
    ]
    docs_df = with_conflicting_columns(create_local_df(spark, rows, DOCUMENTS_SCHEMA))
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [
        (doc_id, text and text.replace("jo@example.org", "[EMAIL]"))
        for doc_id, text in rows
    ]
    assert_rows(redacted_df.select("doc_id", "text"), expected)
    counts_df = find_personal_data(docs_df, keep=docs_df.columns).selectExpr(
        "doc_id", "size(spans)"
    )
    assert_rows(counts_df, [(doc_id, int(doc_id is None)) for doc_id, _ in rows])
    assert redact_personal_data(make_documents_df(spark, [])).isEmpty()
