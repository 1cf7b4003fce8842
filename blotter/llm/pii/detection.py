"""PII detector training, detection and redaction."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from blotter.functions.text import column_named
from blotter.llm.batches import annotate, to_string_list
from blotter.llm.learning import FEATURE_LEVELS, BoostedTrees, fit_logistic, sigmoid
from blotter.llm.pii.candidates import (
    KINDS,
    Span,
    find_certain_spans,
    features,
    find_candidate_spans,
)
from blotter.llm.pii.examples import generate_synthetic_examples

MAX_EXAMPLES = 4_000

_CANDIDATE_BATCH_SIZE = 10_000
_SCHEMA = "spans array<struct<kind: string, start: int, end: int, certain: boolean, probability: double>>"


@dataclass(frozen=True)
class Detector:
    """A boosted-tree classifier for candidate spans, with Platt scaling and a probability threshold per kind."""

    trees: BoostedTrees
    scaling: np.ndarray
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls, examples: Iterable[tuple[str, Sequence[Span]]], precision: float = 0.97
    ) -> "Detector":
        """Train the trees, holding out every fourth text for calibration.

        Each kind gets the lowest threshold, starting at 0.25, at which its held-out candidates reach `precision`.
        """
        candidates = [
            (features(text, span), span in true_spans, span.kind, text_idx % 4 == 3)
            for text_idx, (text, true_spans) in enumerate(examples)
            for span in find_candidate_spans(text)
        ]
        if not candidates:
            raise ValueError("The examples hold nothing that looks like personal data.")
        rows, labels, kinds, held_out = map(np.array, zip(*candidates))
        trees = BoostedTrees.fit(_clip_features(rows[~held_out]), labels[~held_out])
        margins, labels, kinds = (
            trees.margins(_clip_features(rows[held_out])),
            labels[held_out],
            kinds[held_out],
        )
        scaling = fit_logistic(margins, labels, prior=np.array([0, 1]), pull=1)
        probabilities = sigmoid(scaling[0] + scaling[1] * margins)

        def select_threshold(kind: str) -> float:
            labels_by_pct = {
                pct: labels[(kinds == kind) & (probabilities >= pct / 100)]
                for pct in range(25, 100, 5)
            }
            return (
                next(
                    (
                        pct
                        for pct, y_true in labels_by_pct.items()
                        if y_true.sum() >= precision * len(y_true)
                    ),
                    95,
                )
                / 100
            )

        return cls(trees, scaling, {kind: select_threshold(kind) for kind in KINDS})

    def find(
        self, texts: Sequence[str]
    ) -> list[list[tuple[str, int, int, bool, float]]]:
        """Return each text's certain spans, plus candidates selected greedily by expected PII character count."""
        candidates_by_text = [[] for _ in texts]
        for text_idx, span, probability in self._over_threshold(texts):
            candidates_by_text[text_idx].append((span, probability))
        return [
            _select_spans(text, candidates)
            for text, candidates in zip(texts, candidates_by_text)
        ]

    def _over_threshold(
        self, texts: Sequence[str]
    ) -> Iterator[tuple[int, Span, float]]:
        candidates = (
            (text_idx, span)
            for text_idx, text in enumerate(texts)
            for span in find_candidate_spans(text)
        )
        while batch := list(islice(candidates, _CANDIDATE_BATCH_SIZE)):
            margins = self.trees.margins(
                _clip_features(
                    [features(texts[text_idx], span) for text_idx, span in batch]
                )
            )
            for (text_idx, span), probability in zip(
                batch, sigmoid(self.scaling[0] + self.scaling[1] * margins)
            ):
                if probability >= self.thresholds[span.kind]:
                    yield text_idx, span, float(probability)


@cache
def default_detector() -> Detector:
    """Return a detector trained deterministically on synthetic examples."""
    return Detector.fit(generate_synthetic_examples(MAX_EXAMPLES))


def train_detector(
    annotated: DataFrame, max_examples: int = MAX_EXAMPLES, precision: float = 0.97
) -> Detector:
    """Train on a deterministic sample of at most `max_examples` rows of text and spans (kind, start, end)."""
    sample = (
        annotated.select("text", "spans")
        .dropna()
        .orderBy(xxhash64("text"))
        .take(max_examples)
    )
    return Detector.fit(
        (
            (text, {Span(s.kind, s.start, s.end) for s in spans})
            for text, spans in sample
        ),
        precision,
    )


def find_personal_data(
    docs: DataFrame,
    detector: Detector | None = None,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns and the PII spans of each row, with spans sorted in `KINDS` order, then by start.

    A span has a kind, start and end (code points, end exclusive), a probability, and a `certain` flag for matches
    by format alone. Certain spans are always included. Another span can overlap a certain span only when that is
    a number inside a longer secret or IBAN.

    Null and empty texts have no spans, long texts are not truncated, duplicate rows get identical results, and a
    `keep` column named spans is overwritten.
    """
    detector = detector or default_detector()
    return annotate(
        docs, text, lambda texts: [detector.find(to_string_list(texts))], _SCHEMA, keep
    )


def redact_personal_data(
    docs: DataFrame, detector: Detector | None = None, text: str = "text"
) -> DataFrame:
    """Replace each span that `find_personal_data` detects with a placeholder for its kind, such as `[EMAIL]`.

    All rows and columns are preserved. Overlapping spans share one placeholder. A null text stays null.
    """
    detector = detector or default_detector()

    def redact_slice(texts: pa.Array) -> list:
        strings = to_string_list(texts)
        detections = zip(strings, detector.find(strings), texts.is_valid().to_pylist())
        return [
            [
                _redact_spans(text, spans) if not_null else None
                for text, spans, not_null in detections
            ]
        ]

    redacted = annotate(docs, text, redact_slice, f"`{text}` string", docs.columns)
    return redacted.select(*map(column_named, docs.columns))


def _clip_features(rows: Sequence[Sequence[int]]) -> np.ndarray:
    return np.minimum(rows, FEATURE_LEVELS - 1)


def _select_spans(text: str, candidates: list[tuple[Span, float]]) -> list[tuple]:
    selected = [(*span, True, 1.0) for span in find_certain_spans(text)]
    certain_mask, accepted_mask = np.zeros((2, len(text)), bool)
    for _, start, end, *_ in selected:
        certain_mask[start:end] = True
    for (kind, start, end), probability in sorted(
        candidates, key=lambda x: x[1] * (x[0].start - x[0].end)
    ):
        covered = (
            certain_mask[start:end].all()
            if kind in ("iban", "secret")
            else certain_mask[start:end].any()
        )
        if not covered and not accepted_mask[start:end].any():
            accepted_mask[start:end] = True
            selected.append((kind, start, end, False, probability))
    return sorted(selected, key=lambda span: (KINDS.index(span[0]), span[1]))


def _redact_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
