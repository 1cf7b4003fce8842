"""Tests for subword encoding against SentencePiece, a reference BPE-dropout encoder and round-trip decoding."""

import os
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from blotter.llm import pieces
from blotter.llm.jobs import piece_encoding
from blotter.llm.pieces import DEFAULT_MODEL, decode, encode, load_model
from blotter.llm.words import GOLDEN_RATIO_64, mix64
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

FRAGMENTS = [
    "the",
    "ing",
    "re",
    "a",
    " ",
    "   ",
    "\n",
    "é",
    "漢",
    "😀",
    "12",
    "<s>",
    "-" * 70,
    "ab" * 40,
    ");\r",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=10).map("".join)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def reference_encode(processor, text, key, dropout):
    """Encode text with BPE by repeatedly merging the highest-scoring adjacent pair not skipped by dropout."""
    symbols = list(enumerate(processor.normalize(text)))
    while True:
        candidates = []
        for index, ((offset, left), (_, right)) in enumerate(zip(symbols, symbols[1:])):
            piece_id = processor.piece_to_id(left + right)
            if (
                piece_id > 258
                and mix64((key + offset) * GOLDEN_RATIO_64 % 2**64 ^ piece_id) / 2**64
                >= dropout
            ):
                candidates.append(
                    (-processor.get_score(piece_id), index, offset, left + right)
                )
        if not candidates:
            break
        _, index, offset, merged = min(candidates)
        symbols[index : index + 2] = [(offset, merged)]
    piece_groups = [
        [s] if processor.piece_to_id(s) else [f"<0x{byte:02X}>" for byte in s.encode()]
        for _, s in symbols
    ]
    return [processor.piece_to_id(piece) for group in piece_groups for piece in group]


def test_token_ids_match_sentencepiece_without_dropout(spark, sample_dir, library):
    texts = [row["text"] for row in read_table_rows(sample_dir, "documents")] + [
        "",
        " " * 999,
        "a" * 20_000,
        "漢字😀 ﬁ",
    ]
    encoded = collect_by_id(encode(make_documents_df(spark, texts), dropout=0))
    assert [
        encoded[doc_id].token_ids for doc_id in range(len(texts))
    ] == library.encode(texts)


@settings(deadline=None, derandomize=True, max_examples=60)
@given(
    st.lists(TEXTS, min_size=1, max_size=3),
    st.integers(0, 2**64 - 1),
    st.sampled_from([0, 0.1, 0.5, 1]),
)
def test_dropout_matches_reference_encoder(library, texts, key, dropout):
    encoded = (
        load_model()
        .encode(texts, np.full(len(texts), key, np.uint64), dropout)
        .to_pylist()
    )
    assert encoded == [reference_encode(library, text, key, dropout) for text in texts]


@settings(deadline=None, derandomize=True)
@given(st.lists(st.text(), max_size=3))
def test_arbitrary_text_round_trips(texts):
    model = load_model()
    assert model.decode(model.encode(texts, 7, 0.3)) == [
        text.encode() for text in texts
    ]


@settings(deadline=None, derandomize=True, max_examples=60)
@given(st.lists(TEXTS, max_size=4), st.integers(1, 5))
def test_token_ids_are_independent_of_window_boundaries(texts, runs_per_window):
    keys = np.arange(len(texts), dtype=np.uint64)
    expected = load_model().encode(texts, keys, 0.3)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(pieces, "_RUNS_AT_ONCE", runs_per_window)
        assert load_model().encode(texts, keys, 0.3) == expected


def test_peak_memory_per_character_is_bounded_for_long_text():
    model = load_model()
    text = "a rather long text " * 100_000
    tracemalloc.start()
    try:
        model.encode([text], 7, 0.1)
        assert tracemalloc.get_traced_memory()[1] < 40 * len(text)
    finally:
        tracemalloc.stop()


def test_sentencepiece_decodes_ids_encoded_with_dropout(spark, sample_dir, library):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    encoded = piece_encoding(spark, sample_dir).collect()
    assert {row.doc_id: library.decode(row.token_ids) for row in encoded} == texts
    assert all(row.lossless and row.n_tokens == len(row.token_ids) for row in encoded)
    assert sum(row.n_tokens for row in encoded) > 1.02 * sum(
        map(len, library.encode(list(texts.values())))
    )


def test_segmentation_depends_on_seed_and_id_but_not_partitioning(spark):
    docs_df = make_documents_df(
        spark, ["international understanding of everything " * 20] * 6
    )
    baseline = encode(docs_df, seed=1).collect()
    assert_rows(encode(docs_df.repartition(3), seed=1), baseline)
    assert (
        len(
            {
                tuple(row.token_ids)
                for row in baseline + encode(docs_df, seed=2).collect()
            }
        )
        == 12
    )


def test_edge_case_rows_round_trip(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long text " * 150_000]),
        (None, "no id"),
        (1, "again"),
        (1, "again"),
    ]
    encoded_df = encode(
        with_conflicting_columns(create_local_df(spark, rows, DOCUMENTS_SCHEMA))
    )
    assert_rows(decode(encoded_df), rows)
    assert_rows(
        encoded_df.filter("n_tokens = 0 OR NOT lossless"),
        [(0, None, 0, True), (1, [], 0, True)],
    )
    assert decode(encode(make_documents_df(spark, []))).isEmpty()


def test_flags_invalid_token_ids_and_invalid_utf8(spark):
    # The ids and the bytes are deliberately corrupt.
    corrupt_df = create_local_df(
        spark,
        [(1, [1, None, -5, 10**6, 3 + 0xE2, 2])],
        "doc_id bigint, token_ids array<int>",
    )
    assert decode(corrupt_df).first().text == "�" * 4
    assert (
        not encode(spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text"))
        .first()
        .lossless
    )
