"""SentencePiece encoding with seeded BPE dropout (Provilkov et al., 2020), and decoding.

Text is first split into characters. A priority queue holds every adjacent pair that forms a piece, ordered by piece
rank and then by position. The top candidate is merged unless it is dropped based on a hash of the row key, position
and piece. Segmentation therefore depends only on the seed, id and text, not on which task processes the row.
"""

import heapq
import os
from collections.abc import Sequence
from functools import cache, cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64
from sentencepiece import SentencePieceProcessor

from blotter.functions.text import column_named
from blotter.llm.batches import annotate, to_bytes_list, to_string_list
from blotter.llm.words import GOLDEN_RATIO_64, to_code_points, mix64

DEFAULT_MODEL = "piece_bpe_32k.model"

_PROBE_TEXT = "  The ﬁrst  unbelievably odd tokenisation,\tin 2½ líneas\n"
_NEIGHBOUR_SLOTS = 1_048_573
_LONG_RUN = 64
_RUNS_AT_ONCE = 16_384
_PLACE_BITS = 32
_NO_CANDIDATE = 2**62
_TOMBSTONE = -1


def encode(
    docs: DataFrame,
    model_path: str | None = None,
    dropout: float = 0.1,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Tokenise each row and return the `keep` columns (default: the id), token_ids, n_tokens and lossless.

    Each candidate merge is skipped with probability `dropout`: 0 gives the standard SentencePiece segmentation and
    1 gives single characters. Use a different `seed` for each epoch. `lossless` is true if the ids round-trip to
    the original text, which fails only for invalid UTF-8.

    Null text gives null ids and 0 tokens; empty text gives an empty list. Texts are never truncated. Null ids are
    hashed like any other key, so duplicate rows get identical token ids. Output columns replace `keep` columns of
    the same name.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1.")
    model = load_model(model_path)

    def encode_batch(texts: pa.Array, keys: pa.Array) -> list:
        ids = model.encode(
            to_string_list(texts), keys.to_numpy().view(np.uint64), dropout
        )
        lossless = [
            decoded == original
            for decoded, original in zip(model.decode(ids), to_bytes_list(texts))
        ]
        return [
            pa.ListArray.from_arrays(ids.offsets, ids.values, mask=texts.is_null()),
            ids.value_lengths(),
            lossless,
        ]

    key = xxhash64(lit(seed).cast("long"), column_named(doc_id).cast("string"))
    schema = "token_ids array<int>, n_tokens int, lossless boolean"
    return annotate(
        docs, text, encode_batch, schema, [doc_id] if keep is None else keep, [key]
    )


def decode(
    encoded: DataFrame,
    model_path: str | None = None,
    token_ids: str = "token_ids",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Decode each row's token ids and return the `keep` columns and text.

    A null list decodes to null, and control pieces are omitted. Null or unknown ids, and byte pieces that
    form invalid UTF-8, decode to U+FFFD.
    """
    model = load_model(model_path)

    def decode_batch(ids: pa.ListArray) -> list:
        texts = zip(model.decode(ids), ids.is_valid().to_pylist())
        return [
            [
                text.decode(errors="replace") if is_valid else None
                for text, is_valid in texts
            ]
        ]

    return annotate(encoded, token_ids, decode_batch, "text string", keep)


@cache
def load_model(path: str | None = None) -> "PieceModel":
    """Load a model on the driver. Defaults to `DEFAULT_MODEL` in the `$TOKENIZER_DIR` directory."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    processor = SentencePieceProcessor(model_file=path)
    model = PieceModel(processor)
    if model.unknown in model.byte_ids or model.encode(
        [_PROBE_TEXT]
    ).to_pylist() != processor.encode([_PROBE_TEXT]):
        raise ValueError(
            f"{path} is not a merge-type model with byte fallback that leaves text unnormalised."
        )
    return model


class PieceModel:
    """A BPE vocabulary stored as lookup tables, which take a few megabytes regardless of corpus size.

    Pieces are stored with literal spaces. If the input contains U+2581, SentencePiece's whitespace marker, it is
    therefore treated as an unknown character and preserved through byte fallback.
    """

    def __init__(self, processor: SentencePieceProcessor):
        self.size = processor.get_piece_size()
        self.unknown = processor.unk_id()
        self.prefix = " " if processor.normalize("a") == "▁a" else ""
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        normal_pieces = [
            piece
            for piece in range(self.size)
            if not any(check(piece) for check in special_checks)
        ]
        ids = {
            processor.id_to_piece(piece).replace("▁", " "): piece
            for piece in normal_pieces
        }

        characters = {ord(text): piece for text, piece in ids.items() if len(text) == 1}
        self.character_ids = np.full(max(characters) + 2, self.unknown)
        self.character_ids[list(characters)] = list(characters.values())

        splits = [
            (text[:pos], text[pos:]) for text in ids for pos in range(1, len(text))
        ]
        merges = {
            ids[a] * self.size + ids[b]: ids[a + b]
            for a, b in splits
            if a in ids and b in ids
        }
        self.pairs = pd.Index(list(merges), dtype="int64")
        self.merged = np.array(list(merges.values()), np.int64)
        self.ranks = np.unique(
            [-processor.get_score(piece) for piece in range(self.size)],
            return_inverse=True,
        )[1]
        bigrams = {ids.get(a[-1], 0) * self.size + ids.get(b[0], 0) for a, b in splits}
        self.may_join = np.zeros(_NEIGHBOUR_SLOTS, bool)
        self.may_join[[pair % _NEIGHBOUR_SLOTS for pair in bigrams]] = True

        surfaces = {piece: text.encode() for text, piece in ids.items()}
        surfaces |= {
            piece: bytes([byte]) for byte, piece in enumerate(self.byte_ids.tolist())
        }
        surfaces[self.unknown] = "�".encode()
        self.surfaces = pa.array(
            [surfaces.get(piece, b"") for piece in range(self.size)]
        )

    @cached_property
    def merges(self) -> dict[int, int]:
        """Mapping from each pair of pieces to its merged piece, for scalar lookups."""
        return dict(zip(self.pairs.tolist(), self.merged.tolist()))

    def encode(
        self,
        texts: Sequence[str],
        keys: np.ndarray | int = 0,
        dropout: float = 0.0,
        as_start: bool = True,
    ) -> pa.ListArray:
        """Encode each text as token ids. The model's prefix space is added only if `as_start` is true."""
        codes, starts = to_code_points(
            [self.prefix + text if text and as_start else text for text in texts]
        )
        separators = starts[1:] - 1
        symbols = self.character_ids.take(codes, mode="clip")
        symbols[separators] = self.unknown
        self._merge(symbols, starts, keys - starts[:-1].astype(np.uint64), dropout)

        token_counts = (symbols != _TOMBSTONE).astype(np.int64)
        token_counts[separators] = 0
        oov_positions = np.flatnonzero((symbols == self.unknown) & (token_counts > 0))
        token_counts[oov_positions] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], codes[oov_positions], side="right"
        )
        ids = np.repeat(symbols.astype(np.int32), token_counts)
        fallback_bytes = codes[oov_positions].tobytes().decode("utf-32-le").encode()
        ids[ids == self.unknown] = self.byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        offsets = np.concatenate(
            [[0], np.cumsum(np.add.reduceat(token_counts, starts[:-1]))]
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        """Decode each list of token ids to UTF-8 bytes."""
        flat_ids = ids.flatten().fill_null(self.unknown).to_numpy()
        surfaces = self.surfaces.take(
            np.where((flat_ids >= 0) & (flat_ids < self.size), flat_ids, self.unknown)
        )
        offsets = np.concatenate(
            [[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy())]
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets.astype(np.int32), surfaces), b""
        )
        return [text.removeprefix(self.prefix.encode()) for text in joined.to_pylist()]

    def _merge(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        seed_offsets: np.ndarray,
        dropout: float,
    ) -> None:
        """Apply BPE merges in place, in batches of runs.

        Each symbol's dropout seed is derived from its position plus the seed offset of its text.

        A merge cannot span two characters that are never adjacent in any piece, so texts split into independent
        runs, usually words. Queue memory is therefore bounded by the longest run rather than by text length.
        """
        can_merge = self.may_join[
            (symbols[:-1] * self.size + symbols[1:]) % _NEIGHBOUR_SLOTS
        ]
        batch_starts = np.flatnonzero(~can_merge)[_RUNS_AT_ONCE::_RUNS_AT_ONCE] + 1
        # Each batch includes the first symbol of the next batch as the right neighbour of its last run.
        for first, last in pairwise([0, *batch_starts.tolist(), len(symbols) - 1]):
            positions = np.arange(first, last + 1, dtype=np.uint64)
            seeds = (
                np.repeat(seed_offsets, np.diff(starts.clip(first, last + 1)))
                + positions
            ) * GOLDEN_RATIO_64
            _MergeQueue(self, symbols[first : last + 1], seeds, dropout).work_off(
                can_merge[first:last]
            )


class _MergeQueue:
    """Priority queue that merges `symbols` in place. A merged symbol keeps the position of its first character.

    Short runs process their top candidates together in one vectorised step; each long run uses its own heap.
    """

    def __init__(
        self, model: PieceModel, symbols: np.ndarray, seeds: np.ndarray, dropout: float
    ):
        self.model = model
        self.symbols = symbols
        self.lots = seeds
        self.skip_below = int(dropout * 2**53)
        self.following = np.arange(1, len(symbols) + 1)
        self.preceding = np.arange(-1, len(symbols) - 1)
        self.priority = np.full(len(symbols), _NO_CANDIDATE)
        self.offered = np.zeros(len(symbols), np.int64)

    def work_off(self, can_merge: np.ndarray) -> None:
        """Drain the queue of merge candidates. `can_merge` marks symbols in the same run as the next symbol."""
        self._offer(np.flatnonzero(can_merge))
        runs = np.flatnonzero(np.diff(can_merge, prepend=False, append=False)).reshape(
            -1, 2
        )
        is_long = runs[:, 1] - runs[:, 0] > _LONG_RUN
        self._work_off_together(runs[~is_long])
        for first, last in runs[is_long].tolist():
            self._work_off_alone(slice(first, last + 1))

    def _skips(
        self, seed: np.ndarray | int, piece: np.ndarray | int
    ) -> np.ndarray | bool:
        return mix64(seed ^ piece) >> 11 < self.skip_below

    def _offer(self, left: np.ndarray) -> None:
        pairs = (
            self.symbols[left] * self.model.size + self.symbols[self.following[left]]
        )
        pair_indices = self.model.pairs.get_indexer(pairs)
        self.offered[left] = pieces = self.model.merged[pair_indices]
        self.priority[left] = np.where(
            pair_indices >= 0,
            self.model.ranks[pieces] << _PLACE_BITS | left,
            _NO_CANDIDATE,
        )

    def _work_off_together(self, runs: np.ndarray) -> None:
        while len(runs):
            top = np.minimum.reduceat(self.priority, runs.ravel())[::2]
            active = np.flatnonzero(top != _NO_CANDIDATE)
            runs = runs.take(active, axis=0)
            left = top[active] & 2**_PLACE_BITS - 1
            self.priority[left] = _NO_CANDIDATE
            left = left[
                ~self._skips(self.lots[left], self.offered[left].view(np.uint64))
            ]
            right = self.following[left]
            self.symbols[left], self.symbols[right] = self.offered[left], _TOMBSTONE
            self.priority[right] = _NO_CANDIDATE
            self.following[left] = next_pos = self.following[right]
            self.preceding[next_pos] = left
            prev_pos = self.preceding[left]
            self._offer(np.concatenate([left, prev_pos[prev_pos >= 0]]))

    def _work_off_alone(self, run: slice) -> None:
        symbols = self.symbols[run].tolist()
        seeds = self.lots[run].tolist()
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols)))
        heap = []

        def lookup_merge(left: int) -> int | None:
            if (
                left < 0
                or symbols[left] == _TOMBSTONE
                or next_pos[left] == len(symbols)
            ):
                return None
            return self.model.merges.get(
                symbols[left] * self.model.size + symbols[next_pos[left]]
            )

        def push_candidate(left: int) -> None:
            if (piece := lookup_merge(left)) is not None:
                heapq.heappush(heap, (self.model.ranks.item(piece), left, piece))

        for pos in range(len(symbols)):
            push_candidate(pos)
        while heap:
            _, left, piece = heapq.heappop(heap)
            if lookup_merge(left) == piece and not self._skips(seeds[left], piece):
                right = next_pos[left]
                symbols[left], symbols[right] = piece, _TOMBSTONE
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(left)
                push_candidate(prev_pos[left])
        self.symbols[run] = symbols
