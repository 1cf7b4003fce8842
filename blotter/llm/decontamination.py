"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval.

Items and documents are split into overlapping passages, represented as TF-IDF vectors over the benchmark vocabulary.
The corpus is scanned three times with no shuffle: to count passages per term, to sketch a randomised SVD (Halko,
Martinsson and Tropp, 2011), and to search. Passages that are close to an item passage in the latent space, or share
an n-gram with it, are then verified by longest common subsequence and checked for the item's answer.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    size,
    xxhash64,
)

from blotter.functions.text import column_named
from blotter.llm.batches import accumulate, annotate, to_string_list, temp_column_name
from blotter.llm.words import GOLDEN_RATIO_64, Words

# A passage spans two strides, so any n-gram of up to STRIDE words is fully contained in some passage.
STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE

_OVERSAMPLING = 8
_TRAILING_WORDS = 5
_PASSAGE_BATCH_SIZE = 2048
_STRIDE_BATCH_SIZE = 32
_MATCH_SCHEMA = "struct<item_id: {}, cosine: double, overlap: double, answer_found: boolean, start: int, end: int>"


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark items against a corpus.

    `rank` is the dimension of the latent space. Each of `power_iterations` improves its accuracy at the cost of one
    more pass. A passage is a candidate if its projection onto an item passage (relative to that vector's norm) and
    their cosine similarity are both at least `min_cosine`. The cosine test is skipped for item passages below full
    length, where the surrounding words would dominate it. A passage that contains `run_words` consecutive words of
    an item, or all of a shorter item, is a candidate regardless of similarity.

    A candidate's *overlap* is the fraction of the item passage's IDF weight in their weighted longest common
    subsequence. A match needs an overlap of `min_overlap`, or `min_overlap_with_answer` if the item's answer appears
    nearby. Exact n-gram hits match regardless of overlap.

    An item with fewer than `min_words` words only matches verbatim, and only if its expected number of chance
    occurrences in the corpus, estimated from its summed IDF, is at most `max_chance`. Counting the occurrences of
    such items takes one more pass.

    A benchmark larger than `bytes_per_search` is searched in shards, which limits how much data is collected and
    broadcast.
    """

    rank: int = 256
    power_iterations: int = 0
    min_cosine: float = 0.35
    min_overlap: float = 0.65
    min_overlap_with_answer: float = 0.5
    min_words: int = 8
    bytes_per_search: int = 2 * 2**20
    seed: int = 0
    run_words: int = 13
    max_chance: float = 1e-9


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    answer: str | None = None,
    text_col: str = "text",
    keep_cols: Sequence[str] = ("doc_id",),
    output_col: str = "matches",
) -> DataFrame:
    """Return `keep_cols` and the array `output_col`, with the best match for each item found in the row's text.

    `benchmark` has item_id, text and an optional column named by `answer`. An item with no answer uses its last five
    words instead. Each match has item_id, cosine, overlap, answer_found, and the start and end offsets (code points)
    of the matching passage.

    Null or empty texts and empty benchmarks produce no matches. Long texts are not truncated. Duplicate documents
    get identical results, items are deduplicated, and a null item_id is passed through. If `keep_cols` includes
    `output_col`, that column is overwritten.
    """
    answer_expr = (
        (column_named(answer) if answer else lit(None)).cast("string").alias("answer")
    )
    items = benchmark.select("item_id", col("text").cast("string"), answer_expr)
    total_bytes = (
        items.select(F.sum(octet_length(concat_ws(" ", "text", "answer")))).first()[0]
        or 0
    )
    n_shards = total_bytes // config.bytes_per_search + 1
    schema = f"array<{_MATCH_SCHEMA.format(items.dtypes[0][1])}>"

    annotated = docs
    previous_matches = array().cast(schema)
    for shard in range(n_shards):
        rows = (
            items.where(pmod(xxhash64("text"), lit(n_shards)) == shard)
            .distinct()
            .collect()
        )
        index = BenchmarkIndex(
            sorted(rows, key=repr), docs.select(column_named(text_col)), config
        )
        passthrough_cols = (
            keep_cols
            if shard == n_shards - 1
            else list(dict.fromkeys([*keep_cols, text_col]))
        )
        annotated = annotate(
            annotated,
            text_col,
            index.add_matches,
            f"`{output_col}` {schema}",
            passthrough_cols,
            [previous_matches],
        )
        previous_matches = column_named(output_col)
    return annotated


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    answer: str | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Drop rows in which `find_contamination` finds a benchmark item, leaving the rest unchanged."""
    matches_col = temp_column_name(docs)
    annotated = find_contamination(
        docs, benchmark, config, answer, text_col, docs.columns, matches_col
    )
    return annotated.where(size(matches_col) == 0).drop(matches_col)


class Passages:
    """A sparse term-count matrix for a batch of texts, with one row per passage.

    A term is a word's 1-based vocabulary index. Term 0 marks out-of-vocabulary words and pads the end of each text.
    Passage `p` belongs to text `owners[p]` and consists of strides `heads[p]` and `heads[p] + 1`.
    """

    def __init__(self, words: Words, vocabulary: pd.Index):
        self.words = words
        self.terms = vocabulary.get_indexer(words.hashes) + 1
        n_strides = np.maximum(-(-words.counts() // STRIDE), 2)
        first_stride = np.cumsum(n_strides) - n_strides
        padding_before = first_stride * STRIDE - words.bounds[:-1]
        self.strides = np.zeros((n_strides.sum(), STRIDE), np.int32)
        self.strides.ravel()[
            np.arange(len(words)) + np.repeat(padding_before, words.counts())
        ] = self.terms
        self.owners = np.repeat(np.arange(len(n_strides)), n_strides - 1)
        self.heads = np.arange(len(self.owners)) + self.owners
        self.first_words = self.heads * STRIDE - padding_before[self.owners]

    def rows(self) -> np.ndarray:
        """Return the terms of each passage, in order."""
        return np.hstack([self.strides[self.heads], self.strides[self.heads + 1]])

    def around(self, passage_idx: int, margin: int) -> np.ndarray:
        """Return a passage's terms plus up to `margin` terms on each side from the same text."""
        first_word = self.first_words[passage_idx]
        text_idx = self.owners[passage_idx]
        text_start, text_end = self.words.bounds[text_idx : text_idx + 2]
        return self.terms[
            max(first_word - margin, text_start) : min(
                first_word + PASSAGE_WORDS + margin, text_end
            )
        ]

    def holding(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the last passage containing each word position."""
        return self.first_words.searchsorted(positions, side="right") - 1

    def extent(self, passage_idx: int) -> tuple[int, int]:
        """Return a passage's start and end offsets within its text."""
        first_word = self.first_words[passage_idx]
        text_idx = self.owners[passage_idx]
        last_word = min(first_word + PASSAGE_WORDS, self.words.bounds[text_idx + 1]) - 1
        text_offset = self.words.text_starts[text_idx]
        return (
            self.words.starts[first_word] - text_offset,
            self.words.ends[last_word] - text_offset,
        )

    def count_into(self, acc: np.ndarray) -> None:
        """Add each term's passage frequency to `acc`, and the total passage count to `acc[0]`."""
        rows = np.sort(self.rows(), axis=1)
        acc += np.bincount(
            rows[np.diff(rows, axis=1, prepend=0) > 0], minlength=len(acc)
        )
        acc[0] += len(rows)

    def times(self, term_vectors: np.ndarray) -> np.ndarray:
        """Multiply this matrix by a dense matrix with one row per term."""
        blocks = np.split(
            self.strides,
            range(_STRIDE_BATCH_SIZE, len(self.strides), _STRIDE_BATCH_SIZE),
        )
        stride_sums = np.vstack(
            [term_vectors.take(block.T, axis=0).sum(axis=0) for block in blocks]
        )
        return stride_sums[self.heads] + stride_sums[self.heads + 1]

    def add_transposed_times(
        self, passage_vectors: np.ndarray, acc: np.ndarray
    ) -> None:
        """Multiply this matrix's transpose by a dense matrix with one row per passage, adding the result to `acc`."""
        stride_vectors = np.zeros(
            (len(self.strides), passage_vectors.shape[1]), passage_vectors.dtype
        )
        stride_vectors[self.heads] = passage_vectors
        stride_vectors[self.heads + 1] += passage_vectors
        positions = np.flatnonzero(self.strides)
        terms = self.strides.ravel()[positions].astype(np.int64)
        strides_by_term = np.sort(terms << 32 | positions // STRIDE) & 2**32 - 1
        counts = np.bincount(terms)
        ends = np.cumsum(counts)
        # Group terms by frequency so that each group is summed in one vectorised operation.
        for count in np.unique(counts[counts > 0]):
            term_group = np.flatnonzero(counts == count)
            acc[term_group] += stride_vectors.take(
                strides_by_term[ends[term_group] - 1 - np.arange(count)[:, None]],
                axis=0,
            ).sum(axis=0)


class NgramIndex:
    """A 64-bit hash index of the `length`-word n-grams in texts selected by `text_mask`.

    Shorter texts are indexed as a single n-gram.
    """

    def __init__(self, passages: Passages, length: int, text_mask: np.ndarray):
        words = passages.words
        text_indices = passages.words.owners()
        lengths = np.minimum(words.counts(), length)[text_indices]
        starts = np.flatnonzero(
            text_mask[text_indices]
            & (np.arange(len(words)) + lengths <= words.bounds[text_indices + 1])
        )
        prefix_sums, inverses = _rolling_hash_prefixes(words)
        ngram_ids, hashes = pd.factorize(
            (prefix_sums[starts + lengths[starts]] - prefix_sums[starts])
            * inverses[starts]
        )
        self.hashes = pd.Index(hashes)
        self.lengths = np.unique(lengths[starts])
        ngram_ids, self.sources = np.unique(
            [ngram_ids, passages.holding(starts)], axis=1
        )
        self.bounds = ngram_ids.searchsorted(np.arange(len(hashes) + 1))

    def quoted_in(self, passages: Passages) -> set[tuple[int, int]]:
        """Return the (passage, source passage) index pairs that share an indexed n-gram."""
        words, pairs = passages.words, set()
        prefix_sums, inverses = _rolling_hash_prefixes(words)
        for length in self.lengths[self.lengths <= len(words)]:
            ngram_ids = self.hashes.get_indexer(
                (prefix_sums[length:] - prefix_sums[:-length])
                * inverses[: len(prefix_sums) - length]
            )
            starts = np.flatnonzero(ngram_ids >= 0)
            starts = starts[
                starts + length
                <= words.bounds[words.bounds.searchsorted(starts, side="right")]
            ]
            for passage_idx, ngram_id in zip(
                passages.holding(starts).tolist(), ngram_ids[starts]
            ):
                sources = self.sources[
                    self.bounds[ngram_id] : self.bounds[ngram_id + 1]
                ]
                pairs.update(
                    (passage_idx, source_idx) for source_idx in sources.tolist()
                )
        return pairs


class BenchmarkIndex:
    """An index of (item_id, text, answer) rows as passages in a latent space fitted to the items and the corpus."""

    def __init__(self, items: Sequence[tuple], corpus: DataFrame, config: MatchConfig):
        texts = [f"{text or ''} {answer or ''}" for _, text, answer in items]
        nonempty_indices = np.flatnonzero(Words.of(texts).counts())
        self.matching = config
        self.item_ids = [items[i][0] for i in nonempty_indices]
        if not self.item_ids:
            return
        words = Words.of([texts[i] for i in nonempty_indices])
        self.vocabulary = vocabulary = pd.Index(np.unique(words.hashes))
        item_passages = Passages(words, vocabulary)
        self.passages = item_passages.rows()
        self.owners = item_passages.owners
        self.lengths = words.counts()
        self.brief = self.lengths < config.min_words
        answer_lengths = Words.of(
            [items[i][2] or "" for i in nonempty_indices]
        ).counts()
        item_terms = np.split(item_passages.terms, words.bounds[1:-1])
        self.answers = [
            terms[-(length or _TRAILING_WORDS) :]
            for terms, length in zip(item_terms, answer_lengths)
        ]

        def aggregate_passages(
            shape: tuple,
            update_fn: Callable[[Passages, np.ndarray], None],
            transfer_dtype: type,
        ) -> list[np.ndarray]:
            update_fn(item_passages, item_totals := np.zeros(shape))
            corpus_totals = accumulate(
                corpus,
                shape,
                lambda acc, texts: update_fn(_build_passages(texts, vocabulary), acc),
                transfer_dtype,
            )
            return [item_totals, corpus_totals]

        item_counts, corpus_counts = aggregate_passages(
            (len(vocabulary) + 1,), Passages.count_into, float
        )
        total_counts = item_counts + corpus_counts
        self.idf = np.log1p(total_counts[0] / total_counts) * (
            np.arange(len(total_counts)) > 0
        )
        self.shares = self.idf[self.passages] / self.idf[self.passages].sum(
            axis=1, keepdims=True
        )
        is_distinctive = ~self.brief | self._beyond_chance(
            item_passages, corpus, item_counts, corpus_counts
        )
        self.runs = NgramIndex(item_passages, config.run_words, is_distinctive)
        # With plain IDF, frequent words would dominate the top components and make unrelated passages look similar.
        weights = self.idf[:, None] ** 2

        def multiply_gram(basis: np.ndarray) -> np.ndarray:
            """Compute A.T @ A @ basis, weighting the items and the corpus equally so the corpus does not dominate."""
            weighted_basis = (weights * basis).astype(np.float32)

            def add_product(passages: Passages, acc: np.ndarray) -> None:
                passages.add_transposed_times(passages.times(weighted_basis), acc)

            products = aggregate_passages(basis.shape, add_product, np.float32)
            return weights * (
                products[0] / item_counts[0] + products[1] / max(corpus_counts[0], 1)
            )

        _, components = randomised_svd(
            multiply_gram,
            len(weights),
            config.rank,
            config.power_iterations,
            config.seed,
        )
        self.embedding = (weights * components).astype(np.float32)
        self.latent = item_passages.times(self.embedding)

    def add_matches(self, texts: pa.Array, previous_matches: pa.ListArray) -> list:
        """Return each text's matches from previous benchmark shards, followed by its matches from this shard."""
        best_matches = [{} for _ in range(len(texts))]
        if self.item_ids:
            passages = _build_passages(texts, self.vocabulary)
            embeddings = passages.times(self.embedding)
            ngram_hits = self.runs.quoted_in(passages)
            for passage_idx, item_passage_idx in sorted(
                ngram_hits.union(self._candidates(passages, embeddings))
            ):
                if result := self._check(
                    passages,
                    passage_idx,
                    item_passage_idx,
                    (passage_idx, item_passage_idx) in ngram_hits,
                ):
                    cosine = _cosine_similarity(
                        embeddings[passage_idx], self.latent[item_passage_idx]
                    )
                    text_matches = best_matches[passages.owners[passage_idx]]
                    item_idx = self.owners[item_passage_idx]
                    match = (
                        self.item_ids[item_idx],
                        round(cosine, 3),
                        *result,
                        *passages.extent(passage_idx),
                    )
                    text_matches[item_idx] = max(
                        text_matches.get(item_idx, match),
                        match,
                        key=lambda m: (m[2], m[1]),
                    )
        return [
            [
                [*previous, *map(current.get, sorted(current))]
                for previous, current in zip(_as_tuples(previous_matches), best_matches)
            ]
        ]

    def _beyond_chance(
        self,
        item_passages: Passages,
        corpus: DataFrame,
        item_counts: np.ndarray,
        corpus_counts: np.ndarray,
    ) -> np.ndarray:
        """Flag short items that are unlikely to occur by chance. An item's own copies do not lower its terms' IDF."""
        if not self.brief.any():
            return self.brief
        ngram_index = NgramIndex(item_passages, self.matching.min_words, self.brief)
        vocabulary = self.vocabulary

        def count_copies(acc: np.ndarray, texts: pa.Array) -> None:
            passages = _build_passages(texts, vocabulary)
            for passage_idx, source_idx in ngram_index.quoted_in(passages):
                # Also count the previous passage if it is from the same text, since the two overlap.
                acc[source_idx] += 1 + (
                    passage_idx > 0
                    and passages.owners[passage_idx - 1] == passages.owners[passage_idx]
                )

        copy_counts = accumulate(corpus, (len(self.passages), 1), count_copies)
        n_passages = item_counts[0] + corpus_counts[0]
        background_counts = item_counts[self.passages] + np.maximum(
            corpus_counts[self.passages] - copy_counts, 0
        )
        surprisal = (
            np.log1p(n_passages / background_counts) + np.log(PASSAGE_WORDS)
        ) * (self.passages > 0)
        expected_copies = (
            n_passages
            * STRIDE
            * np.exp(-np.bincount(self.owners, surprisal.sum(axis=1)))
        )
        return self.brief & (expected_copies <= self.matching.max_chance)

    def _candidates(
        self, passages: Passages, embeddings: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the (passage, item passage) index pairs that pass the similarity and term overlap filters."""
        is_padded = self.passages[:, -1] == 0
        norms, item_norms = (
            np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
            for vectors in (embeddings, self.latent)
        )
        scaled_items = self.latent / item_norms[:, None] ** 2
        # Exclude short items (NaN fails the threshold), since half of a few words could match by chance.
        scaled_items[self.brief[self.owners]] = np.nan
        for row_start in range(0, len(embeddings), _PASSAGE_BATCH_SIZE):
            for col_start in range(0, len(scaled_items), _PASSAGE_BATCH_SIZE):
                projections = (
                    embeddings[row_start : row_start + _PASSAGE_BATCH_SIZE]
                    @ scaled_items[col_start : col_start + _PASSAGE_BATCH_SIZE].T
                )
                rows, cols = np.divmod(
                    np.flatnonzero(projections >= self.matching.min_cosine),
                    projections.shape[1],
                )
                cosines = (
                    projections[rows, cols]
                    * item_norms[col_start + cols]
                    / norms[row_start + rows]
                )
                candidates = np.flatnonzero(
                    (cosines >= self.matching.min_cosine) | is_padded[col_start + cols]
                )
                for batch in np.array_split(
                    candidates, len(candidates) // _PASSAGE_BATCH_SIZE + 1
                ):
                    batch = batch[
                        self._share_enough(
                            passages, row_start + rows[batch], col_start + cols[batch]
                        )
                    ]
                    yield from zip(
                        (row_start + rows[batch]).tolist(),
                        (col_start + cols[batch]).tolist(),
                    )

    def _share_enough(
        self,
        passages: Passages,
        passage_indices: np.ndarray,
        item_passage_indices: np.ndarray,
    ) -> np.ndarray:
        """Flag pairs whose bag-of-words overlap, an upper bound on their LCS overlap, meets the lower threshold."""
        context_terms = passages.strides.take(
            passages.heads[passage_indices, None] + np.arange(-1, 3),
            axis=0,
            mode="clip",
        )
        is_present = (
            self.passages[item_passage_indices, :, None]
            == context_terms.reshape(-1, 1, 4 * STRIDE)
        ).any(axis=2)
        threshold = min(
            self.matching.min_overlap, self.matching.min_overlap_with_answer
        )
        return (self.shares[item_passage_indices] * is_present).sum(axis=1).round(
            6
        ) >= threshold

    def _check(
        self,
        passages: Passages,
        passage_idx: int,
        item_passage_idx: int,
        is_ngram_hit: bool,
    ) -> tuple[float, bool] | None:
        """Return (overlap, answer_found) if the candidate pair is a match, otherwise None."""
        item_idx = self.owners[item_passage_idx]
        term_matches = self.passages[item_passage_idx, :, None] == passages.around(
            passage_idx, STRIDE
        )
        overlap = round(
            weighted_lcs(term_matches * self.shares[item_passage_idx, :, None]), 6
        )
        answer_found = _contains_phrase(
            passages.around(passage_idx, self.lengths[item_idx] + STRIDE),
            self.answers[item_idx],
        )
        threshold = (
            self.matching.min_overlap_with_answer
            if answer_found
            else self.matching.min_overlap
        )
        return (overlap, answer_found) if is_ngram_hit or overlap >= threshold else None


def weighted_lcs(weights: np.ndarray) -> float:
    """Return the weighted longest common subsequence score, where `weights[i, j]` scores aligning words i and j."""
    scores = np.zeros(weights.shape[1] + 1)
    for row in weights[weights.any(axis=1)]:
        scores[1:] = np.maximum.accumulate(np.maximum(scores[1:], scores[:-1] + row))
    return float(scores[-1])


def randomised_svd(
    multiply_gram: Callable[[np.ndarray], np.ndarray],
    n_columns: int,
    rank: int,
    power_iterations: int = 0,
    seed: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate the top singular values and right singular vectors of A, using only products with A.T @ A.

    For a random basis Omega and an orthonormal Q spanning A @ Omega, A is approximately Q @ Q.T @ A. The small matrix
    Q.T @ A can be derived from A.T @ A @ Omega alone, so A is scanned once per iteration and Q is never materialised.
    """
    sketch = np.random.default_rng(seed).standard_normal(
        (n_columns, min(rank + _OVERSAMPLING, n_columns))
    )
    for _ in range(1 + power_iterations):
        basis = np.linalg.qr(sketch).Q
        sketch = multiply_gram(basis)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    is_significant = eigenvalues > eigenvalues.max() * 1e-5
    vectors, values, _ = np.linalg.svd(
        sketch
        @ (eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])),
        full_matrices=False,
    )
    return values[:rank], vectors[:, :rank]


def _build_passages(texts: pa.Array, vocabulary: pd.Index) -> Passages:
    return Passages(Words.of(to_string_list(texts)), vocabulary)


def _rolling_hash_prefixes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return prefix sums and inverse powers for a polynomial rolling hash.

    Words `a:b` hash to `(prefix_sums[b] - prefix_sums[a]) * inverses[a]`, independent of their position.
    """
    powers, inverses = (
        np.cumprod(np.full(len(words), base, np.uint64))
        for base in (GOLDEN_RATIO_64, pow(GOLDEN_RATIO_64, -1, 2**64))
    )
    return np.insert(np.cumsum(words.hashes * powers), 0, 0), inverses


def _cosine_similarity(a: np.ndarray, b: np.ndarray) -> float:
    return float(a @ b / max(np.linalg.norm(a) * np.linalg.norm(b), 1e-18))


def _contains_phrase(terms: np.ndarray, phrase: np.ndarray) -> bool:
    return any(
        np.array_equal(terms[start : start + len(phrase)], phrase)
        for start in np.flatnonzero(terms == phrase[0])
    )


def _as_tuples(matches: pa.ListArray) -> list[list[tuple]]:
    return [
        [tuple(match.values()) for match in text_matches]
        for text_matches in matches.to_pylist()
    ]
