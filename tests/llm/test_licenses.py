"""Tests for the licence scan against a brute-force comparison of every block with every template."""

import random
import re
from fractions import Fraction

import pytest

from blotter.llm.jobs import license_notices
from blotter.llm.licenses import PHRASES, find_matching_blocks, scan_licenses
from blotter.operators.bounded import create_local_df
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_executed_plan

NOTICES = {
    "# Permission is hereby granted, free of\n# charge, to anyone obtaining a copy\n# of this software": [
        "mit"
    ],
    "LICENSED!! UNDER!! THE!! APACHE!! LICENSE": ["apache"],
    "Licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc"],
    "Tous droits réservés": ["reserved"],
    "Komm mit! Licensed under the Apache License": ["apache"],
    "All seats are reserved, and voting rights stay with the members.": [],
}


def reference_tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_phrase_matches(text):
    words = reference_tokenize(text)
    candidates = (
        (start, phrase.split(), label)
        for start in range(len(words))
        for phrase, label in PHRASES.items()
    )
    return [
        (start, label)
        for start, phrase, label in candidates
        if words[start : start + len(phrase)] == phrase
    ]


@pytest.mark.parametrize("threshold", ["0.5", "0.7", "1"])
def test_candidate_filters_keep_all_matching_blocks(spark, threshold):
    rng = random.Random(1)
    tokens = [f"w{n}" for n in range(40)]
    templates = [(f"t{n}", " ".join(rng.choices(tokens, k=n % 11))) for n in range(33)]
    texts = [
        " ".join(rng.choices(tokens, range(40), k=rng.randrange(70))) for _ in range(60)
    ]
    expected = [
        (doc_id, start, template_id, float(containment))
        for doc_id, text in enumerate(texts)
        for start in range(0, len(text.split()), 12)
        for template_id, (_, notice) in enumerate(templates)
        if (template_tokens := set(notice.split()))
        if (
            containment := Fraction(
                len(template_tokens & set(text.split()[start : start + 24])),
                len(template_tokens),
            )
        )
        >= Fraction(threshold)
    ]
    matches_df = find_matching_blocks(
        make_documents_df(spark, texts), templates, float(threshold)
    )
    assert_rows(
        matches_df.select("key.id", "block_start", "template", "containment"), expected
    )


def test_sample_scan_matches_reference_without_python_udfs(spark, sample_dir):
    result_df = license_notices(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(result_df)
    )
    results = collect_by_id(result_df)
    for doc in read_table_rows(sample_dir, "documents"):
        row = results[doc["doc_id"]]
        matches = dict(reference_phrase_matches(doc["text"]))
        offset_range = min(matches, default=None), max(matches, default=None)
        assert row[1:6] == (
            len(reference_tokenize(doc["text"])),
            len(matches),
            *offset_range,
            ",".join(sorted(set(matches.values()))),
        )
        label_by_name = {
            "MIT License": "mit",
            "Apache License": "apache",
            "CC BY-NC": "cc-by-nc",
        }
        labels = {
            *matches.values(),
            *(label for name, label in label_by_name.items() if name in doc["text"]),
        }
        assert (row.labels, row.score) == (
            ",".join(sorted(labels)),
            float(bool(labels)),
        )


def test_detects_multiline_notices_and_ignores_scattered_words(spark):
    results = (
        scan_licenses(make_documents_df(spark, NOTICES)).orderBy("doc_id").collect()
    )
    assert [row.labels for row in results] == list(NOTICES.values())
    assert 0.8 <= results[0].score < 1


def test_detects_notices_with_inserted_words(spark):
    notices = {
        "Distributed under the terms of the MIT License": ["mit"],
        "under the BSD 3-Clause License": ["bsd"],
        "under the terms and conditions of the revised BSD 3-Clause License": ["bsd"],
        "Licensed under CC BY 4.0, avec sa permission": ["cc-by"],
    }
    rows = [
        ("word " * offset + notice, labels)
        for notice, labels in notices.items()
        for offset in range(45)
    ]
    results = (
        scan_licenses(make_documents_df(spark, [text for text, _ in rows]))
        .orderBy("doc_id")
        .collect()
    )
    assert sum(row.score == 1 for row in results) == 180
    assert [row.labels for row in results] == [labels for _, labels in rows]


def test_handles_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "word " * 150_000 + "cc_BY",
        "cc by cc by",
        "écc by",
        "all rİghts reserved",
        "by cc",
    ]
    rows = [
        *enumerate(texts),
        (None, "General Public\nLicense"),
        (0, "all rights reserved"),
        (0, None),
    ]
    result_df = scan_licenses(
        with_conflicting_columns(create_local_df(spark, rows, DOCUMENTS_SCHEMA))
    )
    expected = [
        (
            doc_id,
            len(reference_tokenize(text)),
            reference_phrase_matches(text),
            sorted({label for _, label in reference_phrase_matches(text)}),
        )
        for doc_id, text in rows
    ]
    assert_rows(result_df.drop("score"), expected)
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()
    assert (
        scan_licenses(make_documents_df(spark, ["cc by"]), templates=[], phrases={})
        .first()
        .labels
        == []
    )
