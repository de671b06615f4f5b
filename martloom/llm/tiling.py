"""Greedy string tiling of two token sequences.

Implements Wise, "String similarity via greedy string tiling and running Karp-Rabin matching" (1993).
The algorithm repeatedly marks the longest match of unmarked tokens, so it detects reordered passages and never
counts a token twice.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

_INITIAL_SEARCH_LENGTH = 16
_BASE, _MODULUS = 1_000_003, 2**61 - 1


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


def greedy_tiles(
    pattern: Sequence[int], text: Sequence[int | None], min_length: int
) -> list[Tile]:
    """Return tiles of at least ``min_length`` tokens, longest first, then by pattern and text position.

    ``None`` is a placeholder for a span of text that never matches.
    """
    # Tokens are marked by setting them to None.
    pattern, text = list(pattern), list(text)
    tiles: list[Tile] = []
    search_length = max(_INITIAL_SEARCH_LENGTH, min_length)
    while True:
        tiles += _mark_tiles(
            pattern,
            text,
            list(_maximal_matches(pattern, text, search_length)),
            search_length,
        )
        if search_length == min_length:
            return tiles
        search_length = max(search_length // 2, min_length)


def _rolling_hashes(tokens: list[int | None], width: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and hash of every window of ``width`` unmarked tokens."""
    outgoing_weight = pow(_BASE, width, _MODULUS)
    window_hash = 0
    run_length = 0
    for index, token in enumerate(tokens):
        if token is None:
            window_hash, run_length = 0, 0
            continue
        outgoing = tokens[index - width] if run_length >= width else 0
        window_hash = (
            window_hash * _BASE + token - outgoing * outgoing_weight
        ) % _MODULUS
        run_length = run_length + 1
        if run_length >= width:
            yield index - width + 1, window_hash


def _maximal_matches(
    pattern: list[int | None], text: list[int | None], min_length: int
) -> Iterator[Tile]:
    """Yield matches of at least ``min_length`` unmarked tokens that cannot be extended in either direction."""
    # Group start positions by preceding token so those inside a longer match can be skipped together.
    starts_by_hash = defaultdict(lambda: defaultdict(list))
    for j, window_hash in _rolling_hashes(text, min_length):
        starts_by_hash[window_hash][text[j - 1] if j else None].append(j)
    for i, window_hash in _rolling_hashes(pattern, min_length):
        for prev_token, text_starts in starts_by_hash.get(window_hash, {}).items():
            if prev_token is None or i == 0 or prev_token != pattern[i - 1]:
                matches = (
                    Tile(i, j, _common_length(pattern, i, text, j)) for j in text_starts
                )
                yield from (match for match in matches if match.length >= min_length)


def _common_length(
    pattern: list[int | None], i: int, text: list[int | None], j: int
) -> int:
    length = 0
    max_length = min(len(pattern) - i, len(text) - j)
    while (
        length < max_length
        and pattern[i + length] is not None
        and pattern[i + length] == text[j + length]
    ):
        length += 1
    return length


def _mark_tiles(
    pattern: list[int | None],
    text: list[int | None],
    matches: list[Tile],
    min_length: int,
) -> Iterator[Tile]:
    """Mark matches as tiles, longest first. Requeue the unmarked parts of any match that overlaps a tile."""
    queue = [(-length, i, j) for i, j, length in matches]
    heapq.heapify(queue)
    while queue:
        negated_length, i, j = heapq.heappop(queue)
        length = -negated_length
        unmarked = [
            pattern[i + offset] is not None and text[j + offset] is not None
            for offset in range(length)
        ]
        if all(unmarked):
            pattern[i : i + length] = text[j : j + length] = [None] * length
            yield Tile(i, j, length)
            continue
        for is_unmarked, run in groupby(range(length), unmarked.__getitem__):
            offsets = list(run)
            if is_unmarked and len(offsets) >= min_length:
                heapq.heappush(queue, (-len(offsets), i + offsets[0], j + offsets[0]))
