"""Toxicity scoring based on the clauses matched by the weighted grammar in `abuse_grammar`.

Training learns additional insults (words that occur almost exclusively in toxic texts) and a logistic regression
that maps a text's clause weights to a probability. Both use all labelled rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_set,
    desc,
    explode,
    sha2,
    struct,
    unhex,
)

from blotter.functions.text import column_named
from blotter.llm.abuse_grammar import SYMBOLS, WORD_CLASSES, grammar
from blotter.llm.batches import (
    Batches,
    annotate,
    map_batches,
    slice_batches,
    to_string_list,
    temp_column_name,
)
from blotter.llm.learning import fit_logistic, sigmoid
from blotter.llm.words import Words, mix64
from blotter.operators.joins import lookup_join
from blotter.scratch import StagedDataFrame, stage

MAX_LEARNED_WORDS = 50_000

# Assumed probabilities that a word is an insult, and that a text containing an insult is toxic.
_INSULT_SHARE, _INSULT_PRECISION = 0.001, 0.97
_MIN_CONFIDENCE = 0.02
_SENTENCE_ENDS = ".!?;\n。"
_PAUSES = ",:"
_QUOTES = '"“”„«»'
_APOSTROPHES = "'’"
_SYMBOL_IDS = {name: symbol_id for symbol_id, name in enumerate(SYMBOLS)}
_SCHEMA = "score double, clauses array<struct<start: int, end: int, weight: double>>"


class Lexicon:
    """Built-in grammar words and learned insults, keyed by hash. Learned insults are weighted by confidence."""

    def __init__(self, learned: Sequence[tuple[int, float]] = ()):
        classes = {
            name: Words.of([words]).hashes.view(np.int64).tolist()
            for name, words in WORD_CLASSES.items()
        }
        entries = {
            word: (_SYMBOL_IDS[name], 1.0)
            for name, words in classes.items()
            for word in words
        }
        for word, confidence in learned:
            promoted = word in classes["SLIGHT"] and confidence > 0.5
            if promoted or word not in entries and confidence >= _MIN_CONFIDENCE:
                entries[word] = (_SYMBOL_IDS["INSULT"], confidence)
        self.words = pd.Index(list(entries))
        self.symbols, self.confidence = map(
            np.array, zip(*entries.values(), (_SYMBOL_IDS["WORD"], 1.0))
        )

    def extended(
        self, extra_insults: pa.ListArray | None, confidence_field: str
    ) -> "Lexicon":
        """Return a lexicon extended with the insults joined to a batch of texts, weighted by `confidence_field`."""
        if extra_insults is None or not len(entries := extra_insults.flatten()):
            return self
        insult_idx = np.flatnonzero(self.symbols == _SYMBOL_IDS["INSULT"])
        new_entries = zip(
            entries.field("word").to_pylist(),
            entries.field(confidence_field).to_pylist(),
        )
        return Lexicon(
            [
                *zip(self.words[insult_idx], self.confidence[insult_idx].tolist()),
                *new_entries,
            ]
        )

    def clauses(self, words: Words) -> list[list[tuple[int, int, float]]]:
        """Return the start, end and weight of each text's abusive clauses."""
        starts, ends, symbols, confidence = self._tape(words)
        steps = grammar().run(map(SYMBOLS.__getitem__, symbols.tolist()))
        weights = confidence * np.fromiter(
            (weight * (output == "ABUSE") for output, weight in steps), float
        )
        clause_ends = np.flatnonzero(
            np.isin(symbols, [_SYMBOL_IDS["BREAK"], _SYMBOL_IDS["END"]])
        )
        clause_starts = np.concatenate([[0], clause_ends + 1])[:-1]
        totals = np.add.reduceat(weights, clause_starts)
        clauses_by_text = [[] for _ in words.counts()]
        for start_idx, end_idx, total in zip(
            clause_starts[totals > 0], clause_ends[totals > 0], totals[totals > 0]
        ):
            text_idx = (
                words.text_starts.searchsorted(starts[start_idx], side="right") - 1
            )
            offset = words.text_starts[text_idx]
            clauses_by_text[text_idx].append(
                (starts[start_idx] - offset, ends[end_idx - 1] - offset, total)
            )
        return clauses_by_text

    def _tape(self, words: Words) -> list[np.ndarray]:
        """Return start, end, symbol and confidence for word and punctuation tokens in potentially abusive sentences."""
        entry_idx = self.words.get_indexer(words.hashes.view(np.int64))
        symbols = self.symbols[entry_idx]
        t_tokens = np.flatnonzero(
            (words.ends - words.starts == 1) & (words.folded[words.starts] == ord("t"))
        )
        symbols[
            t_tokens[_is_any_of(words.codes[words.starts[t_tokens] - 1], _APOSTROPHES)]
        ] = _SYMBOL_IDS["NEGATOR"]

        punct_idx = np.flatnonzero((words.folded == 0) & (words.codes != ord(" ")))
        punct_idx = punct_idx[
            _is_any_of(words.codes[punct_idx], _SENTENCE_ENDS + _PAUSES + _QUOTES)
        ]
        codes = words.codes[punct_idx]
        before_word = words.folded.take(punct_idx + 1, mode="clip") != 0
        masks = {
            "END": _is_any_of(codes, _SENTENCE_ENDS),
            "BREAK": _is_any_of(codes, _PAUSES),
            "OPEN_QUOTE": before_word,
        }
        punct_symbols = np.select(
            list(masks.values()),
            [_SYMBOL_IDS[name] for name in masks],
            _SYMBOL_IDS["CLOSE_QUOTE"],
        )

        word_tokens = (words.starts, words.ends, symbols, self.confidence[entry_idx])
        punct_tokens = (
            punct_idx,
            punct_idx + 1,
            punct_symbols,
            np.ones(len(punct_idx)),
        )
        tokens = [np.concatenate(parts) for parts in zip(word_tokens, punct_tokens)]
        sentence_ids = punct_idx[masks["END"]].searchsorted(tokens[0])
        is_offensive = np.isin(
            tokens[2],
            [_SYMBOL_IDS["INSULT"], _SYMBOL_IDS["SLIGHT"], _SYMBOL_IDS["VIOLENCE"]],
        )
        selected_idx = np.flatnonzero(np.isin(sentence_ids, sentence_ids[is_offensive]))
        sorted_idx = selected_idx[tokens[0][selected_idx].argsort()]
        return [values[sorted_idx] for values in tokens]


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and a logistic regression on a text's total clause weight and weight per word.

    The defaults need no training: about one bare insult classifies a short text as toxic. `further` is the optional
    overflow table of learned insults that did not fit in the lexicon; it is valid only in the training session.
    """

    lexicon: Lexicon = field(default_factory=Lexicon)
    curve: tuple[float, float, float] = (-3.5, 3.0, 3.0)
    further: StagedDataFrame | None = None


def train_toxicity_model(
    labelled: DataFrame,
    max_learned_words: int = MAX_LEARNED_WORDS,
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Train on all rows labelled 0 or 1. Return the default model if either class is missing.

    The `max_learned_words` highest-confidence insults are held in memory. The rest are joined from an overflow
    table, so the limit does not affect results. `labelled` is read twice, and again for that join.
    """
    rows = labelled.select(
        column_named(text).alias("text"),
        column_named(label).try_cast("int").alias("toxic"),
    )
    rows = rows.where("toxic IN (0, 1)")
    insults, overflow = _learn_insults(rows, max_learned_words)
    # Use leave-one-out confidences to avoid target leakage: each training text must be scored as if it were unseen.
    loo_fields = ("less_one_clean", "less_one_toxic")
    loo_lexicons = [
        Lexicon([(row.word, row[name]) for row in insults]) for name in loo_fields
    ]

    def extract_features(
        texts: pa.Array, labels: pa.Array, extra_insults: pa.ListArray | None = None
    ) -> np.ndarray:
        features = np.zeros((len(texts), 2))
        for value, lexicon in enumerate(loo_lexicons):
            mask = labels.to_numpy() == value
            words = Words.of(to_string_list(texts.filter(mask)))
            features[mask] = _compute_features(
                lexicon.extended(extra_insults, loo_fields[value]).clauses(words), words
            )
        return features.T

    feature_rows = _annotate(
        rows,
        overflow,
        "text",
        extract_features,
        "amount double, density double",
        ["toxic"],
        [col("toxic")],
    )
    # Both features are log-scaled, so rounding to one decimal leaves at most a few thousand bins to collect.
    bins = (
        feature_rows.groupBy(F.round("amount", 1), F.round("density", 1), "toxic")
        .count()
        .collect()
    )
    hist = np.array(sorted(bins), float).reshape(-1, 4)
    if len(set(hist[:, 2])) < 2:
        return ToxicityModel()
    coefs = fit_logistic(
        hist[:, :2],
        hist[:, 2],
        np.array(ToxicityModel.curve),
        pull=0.1,
        counts=hist[:, 3],
    )
    return ToxicityModel(
        Lexicon([(row.word, row.confidence) for row in insults]),
        tuple(coefs.tolist()),
        overflow,
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel | None = None,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's `keep` columns, toxicity score from 0 to 1, and matched clauses (code points, end exclusive).

    Null and empty texts have no clauses and score the same as any harmless text. Long texts are not truncated,
    duplicate rows get identical results, and a `keep` column with the name of an output column is overwritten.
    """
    model = model or ToxicityModel()
    lexicon, coefs = model.lexicon, model.curve

    def score_slice(texts: pa.Array, extra_insults: pa.ListArray | None = None) -> list:
        words = Words.of(to_string_list(texts))
        clauses = lexicon.extended(extra_insults, "confidence").clauses(words)
        return [
            sigmoid(
                coefs[0] + (_compute_features(clauses, words) * coefs[1:]).sum(axis=1)
            ),
            clauses,
        ]

    return _annotate(docs, model.further, text, score_slice, _SCHEMA, keep)


def _annotate(
    rows: DataFrame,
    overflow: StagedDataFrame | None,
    text: str,
    function: Callable[..., Sequence],
    schema: str,
    keep: Sequence[str],
    arguments: Sequence[Column] = (),
) -> DataFrame:
    """Call `annotate`, also passing each text's matching `overflow` rows to `function` if that table is given."""
    if overflow is None:
        return annotate(rows, text, function, schema, keep, arguments)
    key_col, matches_col = (temp_column_name(rows) + name for name in ("key", "found"))
    keyed = rows.withColumn(
        key_col, unhex(sha2(column_named(text).cast("binary"), 256))
    )
    words = annotate(keyed, text, _distinct_words, "words array<bigint>", [key_col])
    matches = lookup_join(
        words.select(key_col, explode("words").alias("word")), overflow, ["word"]
    )
    matches_by_text = matches.groupBy(key_col).agg(
        collect_set(struct(*overflow.frame.columns)).alias(matches_col)
    )
    joined = lookup_join(keyed, matches_by_text, [key_col], "left")
    return annotate(
        joined, text, function, schema, keep, [*arguments, col(matches_col)]
    )


def _distinct_words(texts: pa.Array) -> list:
    words = Words.of(to_string_list(texts))
    return [
        [
            np.unique(text_hashes)
            for text_hashes in np.split(words.hashes.view(np.int64), words.bounds[1:-1])
        ]
    ]


def _compute_features(clauses: list[list[tuple]], words: Words) -> np.ndarray:
    """Return log1p of each text's total clause weight and of its weight per 100 words, smoothed by adding 50 words."""
    weights = np.array(
        [sum(weight for *_, weight in text_clauses) for text_clauses in clauses], float
    )
    return np.log1p(np.column_stack([weights, 100 * weights / (words.counts() + 50)]))


def _learn_insults(rows: DataFrame, limit: int) -> tuple[list, StagedDataFrame | None]:
    """Estimate the probability that each word is an insult, along with leave-one-out estimates for both labels.

    Return the top `limit` words by confidence as a list, and any remaining words as an overflow table.
    """
    counts = map_batches(
        rows, _count_words, "word bigint, toxic bigint, clean bigint, contexts bigint"
    ).groupBy("word")
    counts = counts.agg(F.sum("toxic"), F.sum("clean"), bit_or("contexts")).toDF(
        "word", "toxic", "clean", "contexts"
    )
    totals = stage(counts, toxic=F.sum("toxic"), clean=F.sum("clean"))
    if not all(totals.measures.values()):
        return [], None
    base_rate = totals.measures["toxic"] / sum(totals.measures.values())
    toxic_log_ratio = np.log(_INSULT_PRECISION / base_rate)
    clean_log_ratio = np.log((1 - _INSULT_PRECISION) / (1 - base_rate))

    def build_confidence_sql(toxic: str, clean: str) -> str:
        return f"1 / (1 + exp(-({np.log(_INSULT_SHARE)}D + ({toxic}) * {toxic_log_ratio}D + ({clean}) * {clean_log_ratio}D)))"

    # Cap a word's toxic count at its number of distinct contexts, so duplicates of a toxic text count once.
    # That number is estimated from the context bitmap by linear counting.
    n_contexts_sql = (
        "if(contexts = -1, toxic, round(-64 * ln(1 - bit_count(contexts) / 64)))"
    )
    scored = totals.frame.selectExpr(
        "word", "clean", f"least(toxic, {n_contexts_sql}) AS toxic"
    ).selectExpr(
        "word",
        f"{build_confidence_sql('toxic', 'clean')} AS confidence",
        f"{build_confidence_sql('toxic', 'clean - 1')} AS less_one_clean",
        f"{build_confidence_sql('toxic - 1', 'clean')} AS less_one_toxic",
        "clean",
    )
    candidates = scored.where(
        f"if(clean > 0, less_one_clean, confidence) >= {_MIN_CONFIDENCE}"
    )
    top_insults = candidates.orderBy(desc("confidence"), "word").take(limit + 1)
    if len(top_insults) <= limit:
        return top_insults, None
    first_overflow = top_insults.pop()
    tied = (col("confidence") == first_overflow.confidence) & (
        col("word") >= first_overflow.word
    )
    return top_insults, stage(
        candidates.where((col("confidence") < first_overflow.confidence) | tied).drop(
            "clean"
        )
    )


def _count_words(batches: Batches) -> Batches:
    """For each slice, yield each word's toxic and clean document counts and a bitmap of its preceding words in toxic texts."""
    for batch in slice_batches(batches):
        words = Words.of(to_string_list(batch["text"]))
        word_ids, vocab = pd.factorize(words.hashes.view(np.int64))
        text_ids, labels = words.owners(), batch["toxic"].to_numpy()
        word_idx, text_idx = np.divmod(
            pd.unique(word_ids * len(batch) + text_ids), len(batch)
        )
        toxic, clean = (
            np.bincount(word_idx[labels[text_idx] == value], minlength=len(vocab))
            for value in (1, 0)
        )
        toxic_idx = np.flatnonzero(labels[text_ids])
        preceding = np.where(
            toxic_idx > words.bounds[text_ids[toxic_idx]],
            words.hashes[toxic_idx - 1],
            0,
        )
        contexts = np.zeros(len(vocab), np.uint64)
        np.bitwise_or.at(
            contexts,
            word_ids[toxic_idx],
            1 << (mix64(preceding + words.hashes[toxic_idx]) >> 58),
        )
        yield pa.record_batch(
            {
                "word": vocab,
                "toxic": toxic,
                "clean": clean,
                "contexts": contexts.view(np.int64),
            }
        )


def _is_any_of(codes: np.ndarray, characters: str) -> np.ndarray:
    return np.isin(codes, [ord(character) for character in characters])
