"""Find repeated substrings within one shard of passages using the Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array is built with the breadth-first interval expansion of Beller, Gog, Ohlebusch and
Schnattinger, "Computing the longest common prefix array based on the Burrows-Wheeler transform" (2013). It finds LCP
values in increasing order, so it can stop at the minimum repeat length.
"""

import numpy as np

from martloom.llm.arrays import changes, sizes_to_offsets, expand_ranges, runs

# Two ranks and a position share one 64-bit sort key, which limits a shard to 2 ** 21 - 1 bytes including separators.
POSITION_BITS = 21
_SYMBOL_BITS, _FIRST_DEPTH = 9, 4


def find_repeated_spans(
    passages: list[bytes], passage_counts: np.ndarray, min_length: int
) -> tuple[np.ndarray, ...]:
    """Return the passage index, start and end of each run of ``min_length``-byte windows that occur at least twice.

    ``passage_counts`` gives the number of occurrences of each passage.
    """
    sizes = np.array([len(passage) + 1 for passage in passages])
    offsets = sizes_to_offsets(sizes)
    symbols = np.frombuffer(b"\0".join([*passages, b""]), np.uint8) + np.uint16(1)
    symbols[offsets[1:] - 1] = 0
    suffix_array = build_suffix_array(symbols, min_length)
    lcp = build_lcp_array(symbols[suffix_array - 1], min_length)

    # Adjacent suffixes with an LCP of at least ``min_length`` start with the same window.
    passage_index, position = expand_ranges(np.zeros_like(sizes), sizes)
    boundaries = np.flatnonzero(lcp < min_length)
    occurrences = np.add.reduceat(
        passage_counts[passage_index[suffix_array]], boundaries[:-1]
    )
    repeated = np.empty(len(symbols), bool)
    repeated[suffix_array] = np.repeat(occurrences > 1, np.diff(boundaries))
    repeated &= position + min_length < sizes[passage_index]

    starts, ends = runs(repeated)
    starts, ends = starts[repeated[starts]], ends[repeated[starts]]
    return passage_index[starts], position[starts], position[ends - 1] + min_length


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array sorted on at least the first ``depth`` symbols, using prefix doubling on tied suffixes."""
    size = len(symbols)
    if size >> POSITION_BITS:
        raise ValueError(f"A shard of {size} symbols is too large to sort.")
    padded = np.append(symbols, np.zeros(_FIRST_DEPTH, np.int64))
    keys = np.zeros(size, np.int64)
    for step in range(_FIRST_DEPTH):
        keys = keys << _SYMBOL_BITS | padded[step : step + size]

    suffix_array = np.empty(size, np.int64)
    rank = np.zeros(size + depth, np.int64)
    rows = np.arange(size)
    suffixes = np.arange(size)
    sorted_depth = _FIRST_DEPTH
    while len(rows):
        packed = np.sort(keys << POSITION_BITS | suffixes)
        suffix_array[rows] = suffixes = packed & (2**POSITION_BITS - 1)
        if sorted_depth >= depth:
            break
        is_group_start = changes(packed >> POSITION_BITS)
        rank[suffixes] = np.maximum.accumulate(rows * is_group_start) + 1
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = rank[suffixes] << POSITION_BITS | rank[suffixes + sorted_depth]
        sorted_depth *= 2
    return suffix_array


def build_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP of each suffix with its predecessor, capped at ``limit``, followed by a sentinel 0.

    Symbol 0 terminates a passage and never matches. At each level, the queue holds the suffix array intervals for
    substrings of one length. Each is extended backward by every symbol that precedes it. If a new interval ends at
    an unvisited boundary, the suffixes on either side of that boundary first differ at the current level.
    """
    size = len(bwt)
    last_to_first = np.empty(size, np.int64)
    last_to_first[np.argsort(bwt, kind="stable")] = np.arange(size)
    run_starts, run_ends = runs(bwt)
    run_ids = np.repeat(np.arange(len(run_starts)), run_ends - run_starts)
    prev_run, next_run = _find_adjacent_occurrences(bwt[run_starts])

    counts = np.bincount(bwt)
    boundaries = np.union1d(np.arange(counts[0]), np.cumsum(counts))
    lcp = np.full(size + 1, limit, np.int32)
    lcp[boundaries] = 0
    lows, highs = boundaries[:-1], boundaries[1:]
    for level in range(1, limit):
        if not len(lows):
            break
        first_run = run_ids[lows]
        last_run = run_ids[highs - 1]
        interval, run = expand_ranges(first_run, last_run - first_run + 1)
        leftmost = np.flatnonzero(prev_run[run] < first_run[interval])
        rightmost = np.flatnonzero(next_run[run] > last_run[interval])
        # Intervals within a level are disjoint, so sorting pairs each lower bound with its upper bound.
        lows = np.sort(
            last_to_first[
                np.maximum(run_starts[run[leftmost]], lows[interval[leftmost]])
            ]
        )
        highs = (
            np.sort(
                last_to_first[
                    np.minimum(run_ends[run[rightmost]], highs[interval[rightmost]]) - 1
                ]
            )
            + 1
        )
        unvisited = lcp[highs] == limit
        lows, highs = lows[unvisited], highs[unvisited]
        lcp[highs] = level
    return lcp


def _find_adjacent_occurrences(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each symbol's previous and next occurrence, or -1 and ``len(symbols)`` if absent."""
    order = np.argsort(symbols, kind="stable")
    repeats = np.flatnonzero(~changes(symbols[order]))
    prev_index = np.full(len(symbols), -1)
    next_index = np.full(len(symbols), len(symbols))
    prev_index[order[repeats]], next_index[order[repeats - 1]] = (
        order[repeats - 1],
        order[repeats],
    )
    return prev_index, next_index
