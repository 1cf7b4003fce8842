"""Vectorised word tokenisation. Batches of texts are stored as flat arrays to avoid per-word Python overhead."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np
import regex

CODE_POINTS = 0x110000
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15

# The first four Unicode planes contain every letter and digit.
_LETTER_PLANES_END = 0x40000
_WORD_BATCH_SIZE = 8192


@dataclass(frozen=True)
class Words:
    """Tokenised texts. A word is a case-insensitive run of letters, marks and digits, or one Han or kana character.

    `codes` holds the code points of all texts, each followed by a newline. `folded` is the lowercased copy, with
    0 for non-word characters. Text `t` begins at `text_starts[t]` and contains words `bounds[t]:bounds[t + 1]`.
    """

    codes: np.ndarray
    folded: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Words":
        """Tokenise the texts and hash each word."""
        codes, text_starts = to_code_points(texts)
        folded = _case_folding_table().take(codes)
        is_word_char = folded != 0
        can_join = (
            is_word_char & ~_standalone_char_table().take(codes)
            if codes.max(initial=0) > 0x2E00
            else is_word_char
        )
        continues_word = np.concatenate(
            [[False], can_join[1:] & can_join[:-1], [False]]
        )
        starts = np.flatnonzero(is_word_char & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_char & ~continues_word[1:]) + 1
        hashes = _hash_words(folded, starts, ends)
        return cls(
            codes,
            folded,
            text_starts,
            starts,
            ends,
            hashes,
            np.searchsorted(starts, text_starts),
        )

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the newline-terminated texts, and their start offsets plus the end offset."""
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
    return codes, np.cumsum([0, *(len(text) + 1 for text in texts)])


def mix64(values: np.ndarray | int) -> np.ndarray | int:
    """Apply the SplitMix64 finaliser to an unsigned 64-bit array or scalar."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9 & 2**64 - 1
    values = (values ^ values >> 27) * 0x94D049BB133111EB & 2**64 - 1
    return values ^ values >> 31


def code_ranges(character_class: str) -> list[slice]:
    """Return the code point ranges matched by a regex class of letters or digits, such as `\\p{Greek}`."""
    return [
        slice(*match.span())
        for match in regex.finditer(f"(?V1){character_class}+", _all_characters())
    ]


def _hash_words(folded: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute each word's polynomial hash, dividing by the power at its start offset to make it position-independent."""
    hashes = np.zeros(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _WORD_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _WORD_BATCH_SIZE)
        codes = folded[starts[batch_start] : ends[batch][-1]]
        offsets = starts[batch] - starts[batch_start]
        powers, inverses = _hash_powers(max(len(codes).bit_length(), 20))
        hashes[batch] = mix64(
            np.add.reduceat(codes * powers[: len(codes)], offsets) * inverses[offsets]
        )
    return hashes


@cache
def _all_characters() -> str:
    return "".join(map(chr, range(_LETTER_PLANES_END)))


@cache
def _case_folding_table() -> np.ndarray:
    table = np.zeros(CODE_POINTS, np.uint32)
    for code_range in code_ranges(r"[\p{L}\p{M}\p{N}]"):
        table[code_range] = np.arange(code_range.start, code_range.stop)
    for code_range in code_ranges(r"[\p{Lu}\p{Lt}]"):
        table[code_range] = [
            ord(char.lower()[0]) for char in _all_characters()[code_range]
        ]
    return table


@cache
def _standalone_char_table() -> np.ndarray:
    table = np.zeros(CODE_POINTS, bool)
    for code_range in code_ranges(r"[\p{Han}\p{Hiragana}\p{Katakana}]"):
        table[code_range] = True
    return table


@lru_cache(maxsize=1)
def _hash_powers(bits: int) -> tuple[np.ndarray, ...]:
    return tuple(
        np.cumprod(np.full(2**bits, base, np.uint64))
        for base in (GOLDEN_RATIO_64, pow(GOLDEN_RATIO_64, -1, 2**64))
    )
