"""NumPy and Arrow helpers for the work inside a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd 64-bit multipliers: the golden ratio, and the two of the SplitMix64 finaliser.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Where each of some adjoining stretches starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """All ``range(start, start + count)`` one after the other, as the number of the range and the value."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return (
        owners,
        np.arange(len(owners)) + (starts - sizes_to_offsets(counts)[:-1])[owners],
    )


def changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs from the one before in some column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the runs of equal rows."""
    edges = np.append(np.flatnonzero(changes(*columns)), len(columns[0]))
    return edges[:-1], edges[1:]


def slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices, each of which weighs less than ``limit`` without its last row."""
    for start, end in zip(*runs(sizes_to_offsets(weights)[:-1] // limit)):
        yield slice(int(start), int(end))


def find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys a sorted table holds, and the places of those."""
    places = np.searchsorted(table, keys)
    found = places < len(table)
    found[found] = table[places[found]] == keys[found]
    return found, places[found]


class RollingHash:
    """Karp-Rabin hashes of any stretches of a sequence of integers. Equal stretches hash alike wherever they lie."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        powers = np.cumprod(np.broadcast_to(np.uint64(_HASH_BASE), len(values)))
        np.cumsum(powers * values.astype(np.uint64, copy=False), out=self._sums[1:])
        self._inverse_powers = np.cumprod(
            np.broadcast_to(np.uint64(pow(_HASH_BASE, -1, 2**64)), len(values))
        )

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        hashes = (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        for mixer in _MIX_MULTIPLIERS:
            hashes ^= hashes >> np.uint64(31)
            hashes *= np.uint64(mixer)
        return hashes.view(np.int64)

    def windows(self, width: int) -> np.ndarray:
        """The hash of every stretch of ``width`` values, by its start."""
        return self.between(slice(max(len(self._sums) - width, 0)), slice(width, None))


def to_list_array(
    values: np.ndarray | pa.Array, owners: np.ndarray, count: int
) -> pa.ListArray:
    """One list for each of ``count`` owners, from values that are sorted by owner."""
    return pa.ListArray.from_arrays(
        np.searchsorted(owners, np.arange(count + 1)).astype(np.int32), values
    )


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The elements of a column of lists, as the row and the value of each."""
    return pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists).to_numpy(
        zero_copy_only=False
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of lists of one length, which has at least one row, as a matrix."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.Table]:
    """Re-cut batches that are sorted by an integer column, so that no value of it spans two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        values = batch[column].to_numpy()
        last_start = int(runs(values)[0][-1])
        if last_start or (held and held[-1][column][0].as_py() != values[0]):
            yield pa.Table.from_batches([*held, batch[:last_start]])
            held = []
        held.append(batch[last_start:])
    if held:
        yield pa.Table.from_batches(held)


def sum_partial_counts(
    tallies: Iterable[pa.Table], most_rows: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Add up tables of a key and a count, holding about ``most_rows`` at a time. A key can still come twice."""

    def total(tables: list[pa.Table]) -> pa.Table:
        key, count = tables[0].column_names
        sums = (
            pa.concat_tables(tables)
            .group_by(key, use_threads=False)
            .aggregate([(count, "sum")])
        )
        return sums.rename_columns([key, count])

    held: list[pa.Table] = []
    for tally in tallies:
        held.append(tally)
        if sum(map(len, held)) >= most_rows:
            held = [total(held)]
            if 2 * len(held[0]) >= most_rows:
                yield from held.pop().to_batches()
    if held:
        yield from total(held).to_batches()
