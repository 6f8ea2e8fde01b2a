"""Vectorized tokenization of text batches, with constant-time hashing of token substrings."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa

from opsmetrics.llm.arrays import (
    lengths_to_offsets,
    mix64,
    lengths_to_parent_indices,
    find_run_starts,
)

_SPACE, _WORD, _SYMBOL = range(3)
# Base of the polynomial hash. Any odd number is invertible modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)
# The first two Unicode planes contain all cased letters, and all marks except the variation selectors.
_CASED_AND_MARKS_END = 0x20000


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Prefix each text with a space and return the concatenated code points and text offsets, spaces included."""
    strings = texts.to_pylist()
    code_points = np.frombuffer(" ".join(["", *strings]).encode("utf-32-le"), "<u4")
    return code_points, lengths_to_offsets([len(text) + 1 for text in strings])


class Tokens:
    """Word tokens for a batch of texts, optionally including runs of other non-whitespace characters.

    Attributes:
        bounds: the token offset of each text, followed by the total token count.
        texts: the index of each token's source text.
        starts, lengths: the span of each token within its text, in code points.
        is_word: whether a token consists of letters, marks and digits.
        capitals: a bitmask with 1 set if the first character is uppercase and 2 set if the last is.
    """

    def __init__(self, texts: pa.Array, with_symbols: bool = False):
        code_points, text_offsets = to_code_points(texts)
        char_class_table, lowercase_table = _build_character_tables()
        char_classes = char_class_table.take(code_points)
        lowercase = lowercase_table.take(code_points)
        run_starts = find_run_starts(char_classes)
        is_token = (
            char_classes[run_starts] != _SPACE
            if with_symbols
            else char_classes[run_starts] == _WORD
        )
        self._places = run_starts[is_token]
        self.lengths = np.diff(run_starts, append=len(code_points))[is_token]
        self.bounds = np.searchsorted(self._places, text_offsets)
        self.texts = lengths_to_parent_indices(np.diff(self.bounds))
        self.starts = self._places - text_offsets[self.texts] - 1
        self.is_word = char_classes[self._places] == _WORD
        is_upper = lowercase != code_points
        self.capitals = (
            is_upper[self._places] + 2 * is_upper[self._places + self.lengths - 1]
        )

        # Each text starts with a space, so a prefix sum exists just before every token.
        self._sums = np.cumsum(_powers(_BASE, len(code_points)) * lowercase)
        self._scales = _powers(_INVERSE_BASE, len(code_points))[self._places]

    def hashes(
        self, selection: np.ndarray | slice = slice(None), prefix: int = sys.maxsize
    ) -> np.ndarray:
        """Return 64-bit hashes of the selected tokens, lowercased and truncated to ``prefix`` characters."""
        before_start = self._places[selection] - 1
        last_index = before_start + np.minimum(self.lengths[selection], prefix)
        return mix64(
            (self._sums[last_index] - self._sums[before_start])
            * self._scales[selection]
        )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables mapping each code point to its character class and lowercase form."""
    lowercase = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    chars = lowercase.view("U1")
    char_classes = np.select(
        [np.strings.isalnum(chars), np.strings.isspace(chars)], [_WORD, _SPACE], _SYMBOL
    )
    for code_point, char in enumerate(map(chr, range(_CASED_AND_MARKS_END))):
        if char.isupper():
            lowercase[code_point] = ord(char.lower()[0])
        elif unicodedata.category(char).startswith("M"):
            char_classes[code_point] = _WORD
    return char_classes.astype(np.uint8), lowercase
