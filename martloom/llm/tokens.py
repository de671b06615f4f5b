"""Vectorized tokenization and token hashing for a chunk of texts."""

import unicodedata

import numpy as np

from martloom.llm.arrays import RollingHash, changes, sizes_to_offsets

SPACE, WORD, IDEOGRAPH, SYMBOL = range(4)


def _classify_character(character: str) -> int:
    if character.isspace():
        return SPACE
    if unicodedata.category(character)[0] not in "LMN":
        return SYMBOL
    return IDEOGRAPH if unicodedata.east_asian_width(character) == "W" else WORD


class Tokens:
    """Ordered tokens for a chunk of texts: alphanumeric runs, single ideographs, and runs of symbols.

    Each token has a ``row`` (the index of its text), a ``kind``, ``start`` and ``end`` code point offsets within
    that text, and a case-insensitive ``hash``.
    """

    def __init__(self, texts: list[bytes], symbols: bool = True):
        self.texts = [text.decode(errors="replace") for text in texts]
        self._offsets = sizes_to_offsets([len(text) + 1 for text in self.texts])
        code_points = np.frombuffer(
            "\n".join([*self.texts, " "]).encode("utf-32-le"), np.uint32
        ).astype(np.intp)

        alphabet = np.flatnonzero(np.bincount(code_points))
        kind_lookup = np.zeros(alphabet[-1] + 1, np.uint8)
        lowercase_lookup = np.zeros(alphabet[-1] + 1, np.uint64)
        kind_lookup[alphabet] = [
            _classify_character(chr(code_point)) for code_point in alphabet
        ]
        lowercase_lookup[alphabet] = [
            ord(chr(code_point).lower()[0]) + 1 for code_point in alphabet
        ]

        kinds = kind_lookup[code_points]
        boundaries = np.flatnonzero(changes(kinds) | (kinds == IDEOGRAPH))
        kinds = kinds[boundaries[:-1]]
        token_indices = np.flatnonzero((kinds != SPACE) & (symbols | (kinds != SYMBOL)))
        self._starts = boundaries[token_indices]
        self._ends = boundaries[token_indices + 1]
        self._characters = RollingHash(lowercase_lookup[code_points])

        self.kind = kinds[token_indices]
        self.row = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(self._starts, self._offsets))
        )
        self.start, self.end = (
            self._starts - self._offsets[self.row],
            self._ends - self._offsets[self.row],
        )
        self.hash = self._characters.between(self._starts, self._ends)

    def stems(self, length: int) -> np.ndarray:
        """Hash the first ``length`` characters of each token. Prefix hashes differ from full-token hashes."""
        return ~self._characters.between(
            self._starts, np.minimum(self._starts + length, self._ends)
        )

    def grams(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first token index and hash of every n-gram of ``width`` tokens within a single text."""
        hashes = RollingHash(self.hash).windows(width)
        start_indices = np.flatnonzero(self.row[: len(hashes)] == self.row[width - 1 :])
        return start_indices, hashes[start_indices]

    def first_from(self, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the index of the first token starting at or after each (row, position) pair."""
        return np.searchsorted(self._starts, self._offsets[rows] + positions)
