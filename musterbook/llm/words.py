"""Vectorized tokenization of text batches into hashed words and n-grams."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np
import regex

_GAP, _JOINS, _ALONE = 0, 1, 2
_UNSPACED_SCRIPTS = (
    r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
)
# Odd hash multipliers: the 64- and 32-bit golden ratio constants, and the SplitMix64 finalizer's.
_BASE = 0x9E3779B97F4A7C15
_BASE_32 = np.uint32(0x9E3779B1)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Alphabet(NamedTuple):
    """Regex classes for word characters (``joining``) and single-character tokens (``alone``)."""

    joining: str
    alone: str = f"[{_UNSPACED_SCRIPTS}]"


NON_BLANK = Alphabet(r"\S")
LETTERS = Alphabet(r"[\p{L}\p{M}]")
LETTERS_AND_DIGITS = Alphabet(r"[\p{L}\p{M}\p{N}]")


def with_punctuation(alphabet: Alphabet, punctuation: str) -> Alphabet:
    """Return a copy of ``alphabet`` that treats each ``punctuation`` character as its own token."""
    return alphabet._replace(alone=f"[{_UNSPACED_SCRIPTS}{regex.escape(punctuation)}]")


@cache
def members(character_class: str) -> np.ndarray:
    """Return a membership mask for ``character_class``, indexed by code point."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    is_member = np.zeros(len(code_points), bool)
    for match in regex.finditer(f"{character_class}+", characters):
        is_member[match.start() : match.end()] = True
    return is_member


@cache
def _build_char_class_table(alphabet: Alphabet) -> np.ndarray:
    class_masks = [members(alphabet.alone), members(alphabet.joining)]
    return np.select(class_masks, [np.uint8(_ALONE), np.uint8(_JOINS)], np.uint8(_GAP))


@cache
def _build_symbol_table(alphabet: Alphabet, keep_case: bool) -> np.ndarray:
    symbols = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    if not keep_case:
        uppercase = np.flatnonzero(members(r"[\p{Lu}\p{Lt}]"))
        symbols[uppercase] = [
            ord(chr(code_point).lower()[0]) for code_point in uppercase
        ]
    return (symbols + 1) * (_build_char_class_table(alphabet) != _GAP)


@lru_cache(maxsize=1)
def _compute_hash_powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first ``2 ** bits`` powers of the hash base and its inverse, mod ``2 ** 64``."""
    powers, inverse_powers = (
        np.full(1 << bits, pow(_BASE, sign, 1 << 64), np.uint64) for sign in (1, -1)
    )
    return np.cumprod(powers, out=powers), np.cumprod(
        inverse_powers, out=inverse_powers
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers."""
    bits = values.view(np.uint64)
    bits = (bits ^ (bits >> 30)) * _MIX_MULTIPLIERS[0]
    bits = (bits ^ (bits >> 27)) * _MIX_MULTIPLIERS[1]
    return (bits ^ (bits >> 31)).view(np.int64)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


class CharacterBatch:
    """Texts concatenated into one code point array, with a newline before and after each.

    ``bounds[i]`` is the offset of the newline that precedes text ``i``.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        self.points = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), "<u4"
        )
        self.bounds = np.cumsum([0, *(len(text) + 1 for text in texts)])

    def have(self, character_class: str) -> np.ndarray:
        """Return a mask of the texts that contain a character in ``character_class``."""
        return np.logical_or.reduceat(
            members(character_class).take(self.points), self.bounds[:-1]
        )

    def ngrams(
        self, alphabet: Alphabet, sizes: range, keep_case: bool = False
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text indices and 32-bit hashes of all character n-grams, for each size.

        Each run of separators between words, and each end of a text, counts as a single space.
        """
        symbols = _build_symbol_table(alphabet, keep_case).take(self.points)
        rows = np.repeat(
            np.arange(len(self.bounds) - 1, dtype=np.uint32), np.diff(self.bounds)
        )
        symbols = np.insert(symbols[:-1], self.bounds[1:], 0)
        rows = np.insert(rows, self.bounds[1:], rows[self.bounds[:-1]])
        keep_mask = np.ones(len(symbols), bool)
        keep_mask[1:] = ((symbols[1:] | symbols[:-1]) != 0) | (rows[1:] != rows[:-1])
        symbols = symbols[keep_mask]
        rows = rows[keep_mask]
        hashes = np.ones(len(symbols) + 1, np.uint32)
        for size in range(1, sizes.stop):
            hashes = (
                (hashes[:-1] ^ (hashes[:-1] >> 15)) + symbols[size - 1 :]
            ) * _BASE_32
            if size in sizes:
                end_rows = rows[size - 1 :]
                in_same_text = rows[: len(end_rows)] == end_rows
                yield end_rows[in_same_text], hashes[in_same_text]


class WordBatch:
    """The words in a batch of texts, in order, as case-insensitive 64-bit hashes.

    The words of text ``i`` are at ``bounds[i]:bounds[i + 1]``, and ``rows`` maps each word to its
    text index. In scripts written without spaces, each character is treated as a word.
    """

    def __init__(
        self, texts: Sequence[str], alphabet: Alphabet = LETTERS_AND_DIGITS
    ) -> None:
        characters = CharacterBatch(texts)
        code_points = characters.points.astype(np.intp)
        char_classes = _build_char_class_table(alphabet).take(code_points)
        is_boundary = (char_classes[1:] & char_classes[:-1]) != _JOINS
        self._before = np.flatnonzero(is_boundary & (char_classes[1:] != _GAP))
        self._last = np.flatnonzero(is_boundary & (char_classes[:-1] != _GAP))
        self._origins = characters.bounds
        powers, self._falling = _compute_hash_powers(
            max(len(code_points).bit_length(), 19)
        )
        self._sums = np.cumsum(
            _build_symbol_table(alphabet, False).take(code_points)
            * powers[: len(code_points)]
        )

        self.bounds = np.searchsorted(self._before, characters.bounds)
        self.rows = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        self.hashes = self._hashes_up_to(self._last)

    def _hashes_up_to(self, last_idx: np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[last_idx] - self._sums[self._before])
            * self._falling[self._before]
        )

    def of(self, row: int) -> slice:
        return slice(self.bounds[row], self.bounds[row + 1])

    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's start and end code point offsets, relative to its text."""
        text_offsets = self._origins[self.rows]
        return self._before - text_offsets, self._last - text_offsets

    def stems(self, length: int) -> np.ndarray:
        """Hash each word's first ``length`` characters, inverted to differ from word hashes."""
        return ~self._hashes_up_to(np.minimum(self._last, self._before + length))

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every ``size``-word n-gram within a single text."""
        num_windows = max(len(self.hashes) - size + 1, 0)
        word_hashes = self.hashes.view(np.uint64)
        hashes = word_hashes[:num_windows]
        for shift in range(1, size):
            hashes = (
                hashes * np.uint64(_BASE) + word_hashes[shift : shift + num_windows]
            )
        starts = np.flatnonzero(self.rows[:num_windows] == self.rows[size - 1 :])
        return starts, mix64(hashes[starts])
