"""Bit-sliced Hamming distance search, comparing 64 fingerprints at a time.

Fingerprints are transposed into bit planes: word ``b`` of plane ``p`` holds bit ``p`` of the 64 fingerprints in block
``b``, one per lane. Each probe is compared with a block plane by plane. Distances accumulate in bit-sliced counters
with one word per counter bit, and a block is pruned as soon as all its lanes exceed the radius.
"""

from collections.abc import Iterator

import numpy as np

from martloom.llm.arrays import expand_ranges, slices

BITS = 64
_ALL_LANES = ~np.uint64(0)
_PLANES_PER_STEP = 8
_COMPARISON_BATCH_SIZE = 2**14


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit word into a row of bits, least significant first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack each row of bits into 64-bit words, least significant first."""
    return np.ascontiguousarray(np.packbits(bits, axis=1, bitorder="little")).view(
        "<u8"
    )


def find_hamming_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs ``i < j < ends[i]`` whose fingerprints differ in at most ``radius`` bits."""
    planes = pack_bits(
        unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % BITS))).T
    )
    probes = np.flatnonzero(np.arange(1, len(ends) + 1) < ends)
    first_block = (probes + 1) // BITS
    block_count = (ends[probes] - 1) // BITS - first_block + 1
    for batch in slices(block_count, _COMPARISON_BATCH_SIZE):
        probe_index, block = expand_ranges(first_block[batch], block_count[batch])
        probe = probes[batch][probe_index]
        skipped_below = np.maximum(probe + 1 - block * BITS, 0).astype(np.uint64)
        skipped_above = np.maximum((block + 1) * BITS - ends[probe], 0).astype(
            np.uint64
        )
        lanes = (_ALL_LANES << skipped_below) & (_ALL_LANES >> skipped_above)
        counter_bits = np.zeros((radius.bit_length(), len(probe)), np.uint64)
        for first_plane in range(0, BITS, _PLANES_PER_STEP):
            positions = np.arange(
                first_plane, first_plane + _PLANES_PER_STEP, dtype=np.uint64
            )[:, None]
            differences = (
                planes[positions, block]
                ^ (fingerprints[probe] >> positions & np.uint64(1)) * _ALL_LANES
            )
            lanes &= ~_carry_save_add(counter_bits, differences)
            lanes &= ~_exceeds_limit(counter_bits, radius)
            active = np.flatnonzero(lanes)
            probe = probe[active]
            block = block[active]
            lanes = lanes[active]
            counter_bits = counter_bits[:, active]
        comparison, lane = np.nonzero(unpack_bits(lanes))
        yield probe[comparison], block[comparison] * BITS + lane


def _carry_save_add(counter_bits: np.ndarray, addends: np.ndarray) -> np.ndarray:
    """Add one-bit values to the counters in place with a carry-save adder tree, and return the lanes that overflow."""
    addends = list(addends)
    for bit in counter_bits:
        carries = []
        while addends:
            first = addends.pop()
            second = addends.pop() if addends else np.uint64(0)
            partial_sum = first ^ second
            carries.append(first & second | bit & partial_sum)
            bit ^= partial_sum
        addends = carries
    return np.bitwise_or.reduce(addends)


def _exceeds_limit(counter_bits: np.ndarray, limit: int) -> np.ndarray:
    """Return a bitmask of the lanes whose counter exceeds ``limit``."""
    exceeds = np.zeros(counter_bits.shape[1], np.uint64)
    for position, bit in enumerate(counter_bits):
        exceeds = exceeds & bit if limit >> position & 1 else exceeds | bit
    return exceeds
