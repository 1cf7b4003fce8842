"""Language identification for mixed-language text.

Each word's Unicode script determines its candidate languages. Naive Bayes scores the candidates using word and
character trigram features, and Viterbi decoding with a language-switch penalty segments the text into spans.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from blotter.functions.text import column_named
from blotter.llm.batches import accumulate, annotate, filter_by_text, to_string_list
from blotter.llm.words import CODE_POINTS, Words, code_ranges
from blotter.operators.bounded import collect_bounded

UNDETERMINED = "und"
# Unicode scripts the model distinguishes. Letters from all other scripts share one extra category.
SCRIPTS = """Latin Greek Cyrillic Armenian Hebrew Arabic Thaana Devanagari Bengali Gurmukhi Gujarati Oriya Tamil Telugu
    Kannada Malayalam Sinhala Thai Lao Tibetan Myanmar Georgian Hangul Ethiopic Khmer Mongolian Hiragana Katakana
    Han""".split()
# Exceeds the number of ISO 639-3 codes, so a column with higher cardinality is not a language column.
MAX_LANGUAGES = 10_000

_N_SCRIPTS = len(SCRIPTS) + 2
_MIN_SCRIPT_SHARE = 0.02
_MODEL_BITS, _FEATURE_BITS = 23, 18
_SMOOTHING = 0.02
# Scores are quantised to integer multiples of this unit (in nats), so Viterbi decoding is exact and deterministic.
_UNIT = 1 / 16
_MAX_NATS_PER_WORD = 8
_LANE_WORDS = 64

_SCHEMA = "lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Languages in descending frequency order, with their script masks and hashed-feature log probabilities."""

    languages: list[str]
    writes: np.ndarray
    weights: np.ndarray


def train_language_model(
    docs: DataFrame, text: str = "text", lang: str = "lang"
) -> LanguageModel:
    """Train a Naive Bayes model on labelled texts, skipping rows with a null text or language.

    Feature hashing caps the weight table at 32 MB, regardless of corpus size and number of languages.
    """
    labelled_df = docs.select(
        column_named(text), column_named(lang).cast("string")
    ).toDF("text", "lang")
    labelled_df = labelled_df.dropna(subset="lang")
    doc_counts = collect_bounded(
        labelled_df.groupBy("lang").count(), MAX_LANGUAGES, "languages"
    )
    languages = [
        name
        for name, _ in sorted(doc_counts, key=lambda row: (-row["count"], row["lang"]))
    ]
    n_features = 2 ** min(_FEATURE_BITS, _MODEL_BITS - len(languages).bit_length())

    def count_features(acc: np.ndarray, texts: pa.Array, labels: pa.Array) -> None:
        for label in labels.unique():
            words = Words.of(to_string_list(texts.filter(pc.equal(labels, label))))
            word_ids, trigram_ids = _hash_features(words, n_features)
            script_ids = n_features + _script_table().take(words.codes).astype(np.int64)
            for features in (word_ids, trigram_ids[words.folded != 0], script_ids):
                acc[languages.index(label.as_py())] += np.bincount(
                    features, minlength=acc.shape[1]
                )

    counts = accumulate(
        labelled_df, (len(languages), n_features + _N_SCRIPTS), count_features
    )
    counts[:, n_features] = 0
    valid = counts[:, n_features:].any(axis=1)
    freqs, script_freqs = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(counts[valid], [n_features])
    )
    # Smooth towards a shared background distribution so that unseen features do not favour any language.
    background = (freqs.sum(axis=0) + 1 / n_features) / (len(freqs) + 1)
    weights = np.log((1 - _SMOOTHING) * freqs + _SMOOTHING * background).astype(
        np.float32
    )
    names = [name for name, has_letters in zip(languages, valid) if has_letters]
    return LanguageModel(names, script_freqs >= _MIN_SCRIPT_SHARE, weights)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    switch_penalty: float = 12.0,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns, lang_pred, score and spans (0-based code point offsets, end exclusive) per row.

    `lang_pred` is the language whose spans contain the most letters; ties go to the more frequent language. `score`
    is the fraction of the text's letters that are in familiar words within those spans, multiplied by the posterior
    probability of that language for those spans. A word is familiar if it is more likely under some language than
    under a random baseline. Each language switch costs `switch_penalty` nats; one word can offset at most eight.

    Null texts and texts without letters return `und` with score 0 and no spans, as do all texts if the model has
    no languages. Texts in an unsupported script get the most frequent language with score 0. Long texts are not
    truncated, duplicate rows get identical results, and output columns replace `keep` columns of the same name.
    """
    return annotate(
        docs,
        text,
        lambda texts: _identify_batch(model, texts, switch_penalty),
        _SCHEMA,
        keep,
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_share: float = 0.5,
    min_familiar: float = 0.25,
    switch_penalty: float = 12.0,
    text: str = "text",
) -> DataFrame:
    """Return, unchanged, the rows written in one or more of `languages` (default: all languages in the model).

    At least `min_familiar` of a text's letters must be in familiar words, and at least `min_share` of those must be
    in spans of the target languages. Null texts and texts without letters are always dropped. A model with no
    languages keeps all other rows.
    """
    is_target = [languages is None or name in languages for name in model.languages]

    def matches_languages(texts: pa.Array) -> Sequence[bool]:
        words = Words.of(to_string_list(texts))
        if not model.languages or not len(words):
            return [any(map(str.isalpha, text)) for text in to_string_list(texts)]
        segments = _LanguageSegmentation(model, words, switch_penalty)
        familiar_share = segments.shares.sum(axis=1)
        target_share = segments.shares[:, is_target].sum(axis=1)
        return (
            (segments.n_letters > 0)
            & (familiar_share >= min_familiar)
            & (target_share >= min_share * familiar_share)
        )

    return filter_by_text(docs, text, matches_languages)


def viterbi_decode(scores: np.ndarray, bounds: np.ndarray, penalty: int) -> np.ndarray:
    """Find the Viterbi path through integer `scores` (languages x words) for each text delimited by `bounds`.

    Returns an array with three rows: the first word, last word and language of each span, sorted by position.
    """
    is_boundary = np.zeros(scores.shape[1] + 1, bool)
    is_boundary[bounds] = True
    trellis = _viterbi_forward(scores, is_boundary[:-1], penalty)
    span_starts = np.maximum.accumulate(
        ((trellis == -penalty) | is_boundary[:-1]) * np.arange(scores.shape[1]), axis=1
    )
    spans = [np.zeros((3, 0), np.int64)]
    last = np.flatnonzero(is_boundary[1:])
    while len(last):
        language = (trellis[:, last] + scores[:, last]).argmax(axis=0)
        first = span_starts[language, last]
        spans.append(np.stack([first, last, language]))
        last = first[~is_boundary[first]] - 1
    spans = np.hstack(spans)
    return spans[:, spans[0].argsort()]


def _viterbi_forward(
    scores: np.ndarray, is_text_start: np.ndarray, penalty: int
) -> np.ndarray:
    """Run the forward pass, returning each language's best path score before each word, relative to the overall best.

    Words are split into lanes that run in lockstep. A lane is recomputed until its initial state matches the final
    state of the previous lane. Paths converge quickly from any initial state, so two passes usually suffice
    (Maleki et al., 2014).
    """
    n_languages, n_words = scores.shape
    n_lanes = n_words // _LANE_WORDS + 1
    padding = (0, n_lanes * _LANE_WORDS - n_words)
    emissions = (
        np.pad(scores, [(0, 0), padding])
        .reshape(n_languages, n_lanes, -1)
        .transpose(2, 0, 1)
    )
    is_continuation = np.pad(~is_text_start, padding).reshape(n_lanes, -1).T
    trellis = np.zeros(emissions.shape, scores.dtype)
    stale_lanes = np.arange(n_lanes)
    while len(stale_lanes):
        state = trellis[0].take(stale_lanes, axis=1)
        history = []
        for emission, same_text in zip(
            emissions.take(stale_lanes, axis=2),
            is_continuation.take(stale_lanes, axis=1),
        ):
            history.append(state * same_text)
            path_scores = history[-1] + emission
            state = np.maximum(path_scores - path_scores.max(axis=0), -penalty)
        trellis[:, :, stale_lanes] = history
        next_lanes = stale_lanes[stale_lanes + 1 < n_lanes] + 1
        boundary_state = state[:, : len(next_lanes)] * is_continuation[0, next_lanes]
        stale_lanes = next_lanes[
            (trellis[0][:, next_lanes] != boundary_state).any(axis=0)
        ]
        trellis[0][:, next_lanes] = boundary_state
    return trellis.transpose(1, 2, 0).reshape(n_languages, -1)[:, :n_words]


class _LanguageSegmentation:
    """Language spans for a batch of texts, with the fraction of letters in familiar words per text and language."""

    def __init__(self, model: LanguageModel, words: Words, switch_penalty: float):
        self.words, n_texts = words, len(words.counts())
        scripts = _script_table().take(words.codes)
        letter_counts = np.add.reduceat(scripts > 0, words.starts, dtype=np.int32)
        candidates = model.writes.take(
            np.maximum.reduceat(scripts, words.starts), axis=1
        )
        penalty = max(round(switch_penalty / _UNIT), 1)
        self.scores, is_familiar = _score_words(model, words, candidates, penalty)
        self.first, self.last, self.language = viterbi_decode(
            self.scores, words.bounds, penalty
        )
        self.owner = np.searchsorted(words.bounds, self.first, side="right") - 1

        def sum_by_language(word_values: np.ndarray) -> np.ndarray:
            totals = np.zeros((n_texts, len(model.languages)))
            np.add.at(
                totals,
                (self.owner, self.language),
                np.add.reduceat(word_values, self.first),
            )
            return totals

        self.n_letters = sum_by_language(letter_counts).sum(axis=1)
        self.winners = sum_by_language(letter_counts * candidates.any(axis=0)).argmax(
            axis=1
        )
        self.shares = (
            sum_by_language(letter_counts * is_familiar)
            / np.maximum(self.n_letters, 1)[:, None]
        )

    def confidence(self) -> np.ndarray:
        """Return the predicted language's share of each text, multiplied by its posterior probability on its spans."""
        is_top = self.language == self.winners[self.owner]
        logits = np.zeros(self.shares.shape)
        np.add.at(
            logits,
            self.owner[is_top],
            np.add.reduceat(self.scores, self.first, axis=1).T[is_top] * _UNIT,
        )
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return (self.shares * odds)[np.arange(len(odds)), self.winners] / odds.sum(
            axis=1
        )

    def spans(self, names: np.ndarray) -> pa.ListArray:
        """Return the (start, end, lang) spans of each text. Texts without letters get an empty list."""
        base = self.words.text_starts[self.owner]
        has_letters = self.n_letters[self.owner] > 0
        offsets = (
            np.stack([self.words.starts[self.first], self.words.ends[self.last]]) - base
        ).astype(np.int32)
        spans = pa.StructArray.from_arrays(
            [*offsets, names[self.language]], ["start", "end", "lang"]
        )
        list_offsets = np.searchsorted(
            self.owner[has_letters], np.arange(len(self.n_letters) + 1)
        ).astype(np.int32)
        return pa.ListArray.from_arrays(list_offsets, spans.filter(has_letters))


def _identify_batch(
    model: LanguageModel, texts: pa.Array, switch_penalty: float
) -> list:
    words = Words.of(to_string_list(texts))
    if not model.languages or not len(words):
        return [[value] * len(texts) for value in (UNDETERMINED, 0.0, [])]
    segments = _LanguageSegmentation(model, words, switch_penalty)
    names = np.array(model.languages, object)
    predictions = np.where(
        segments.n_letters > 0, names[segments.winners], UNDETERMINED
    )
    return [predictions, segments.confidence(), segments.spans(names)]


def _score_words(
    model: LanguageModel, words: Words, candidates: np.ndarray, penalty: int
) -> tuple[np.ndarray, ...]:
    """Return each word's language scores relative to its best language, and a mask of familiar words.

    Languages ruled out by the word's script are penalised by more than the cost of two switches.
    """
    word_ids, trigram_ids = _hash_features(words, model.weights.shape[1])
    # Each letter appears in three trigrams, so weight each trigram by 1/3.
    scale = (words.folded != 0) / np.float32(3)
    log_probs = np.zeros(candidates.shape, np.float32)
    for language in np.flatnonzero(candidates.any(axis=1)):
        weights = model.weights[language]
        log_probs[language] = weights.take(word_ids) + np.add.reduceat(
            weights.take(trigram_ids) * scale, words.starts
        )
    best = np.where(candidates, log_probs, log_probs.min()).max(axis=0)
    has_candidate = candidates.any(axis=0)
    scores = np.rint(np.clip(log_probs - best, -_MAX_NATS_PER_WORD, 0) / _UNIT).astype(
        np.int32
    )
    baseline = -np.log(model.weights.shape[1]) * (1 + (words.ends - words.starts) / 3)
    return np.where(
        candidates, scores, np.int32(-2 * penalty - 1) * has_candidate
    ), has_candidate & (best > baseline)


def _hash_features(words: Words, n_features: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each word and of the character trigram centred on each position."""
    padded = np.pad(words.folded, 1)
    bits = n_features.bit_length() - 1
    trigram_hashes = (
        (padded[:-2] * 0x01000193 + padded[1:-1]) * 0x01000193 + padded[2:]
    ) * 0x9E3779B1
    return (words.hashes >> 64 - bits).astype(np.int64), (
        trigram_hashes >> 32 - bits
    ).astype(np.int64)


@cache
def _script_table() -> np.ndarray:
    """Map code points to script ids: 0 for non-letters, 1 for unlisted scripts, and 2 onwards for `SCRIPTS`."""
    table = np.zeros(CODE_POINTS, np.uint8)
    for script_id, script in enumerate(["L", *SCRIPTS], 1):
        for codes in code_ranges(rf"[\p{{L}}&&\p{{{script}}}]"):
            table[codes] = script_id
    return table
