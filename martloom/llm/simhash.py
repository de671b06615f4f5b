"""Near-duplicate document detection with SimHash.

Fingerprints within Hamming distance ``r`` agree on at least ``k`` of any ``r + k`` bands. Each combination of ``k``
bands keys one hash table, so similar fingerprints share a bucket in at least one table (Manku, Jain and Das Sarma,
"Detecting near-duplicates for web crawling", 2007). Fingerprints are deduplicated before bucketing. Tasks run a
bit-sliced comparison within each bucket and emit a spanning forest instead of every matching pair.
"""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martloom.llm.arrays import sizes_to_offsets, expand_ranges, runs, rebatch_by_group
from martloom.llm.bit_slices import BITS, unpack_bits, find_hamming_pairs, pack_bits
from martloom.llm.scratch import materialize_to_scratch
from martloom.llm.texts import document_key, map_texts, temp_column_name
from martloom.operators.components import connected_components
from martloom.operators.joins import lookup_join

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# Larger buckets are split into slices of about this many fingerprints. Each pair of slices is compared as one tile.
SLICE_ROWS = 8192
# Target bucket size for uniformly distributed fingerprints. Determines the number of bands in each table key.
_EVEN_BUCKET_ROWS = 1024
_MAX_KEY_BANDS = 4


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of the ``text`` column: the bits set in over half of its shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Every occurrence of a shingle is counted. A text shorter
    than ``shingle_words`` is treated as a single shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1.")

    def compute_simhash(texts: list[bytes]) -> pa.Array:
        row_indices, hashes = _hash_shingles(texts, shingle_words)
        byte_to_bits = unpack_bits(np.arange(256))[:, :8].astype(np.float64)
        bit_counts = [
            np.bincount(row_indices * 256 + byte, minlength=len(texts) * 256).reshape(
                -1, 256
            )
            @ byte_to_bits
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        majority = (
            2 * np.hstack(bit_counts)
            > np.bincount(row_indices, minlength=len(texts))[:, None]
        )
        return pa.array(pack_bits(majority).view("<i8").ravel())

    return map_texts(compute_simhash, "long")


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest ID in its connected component).

    Fingerprints within Hamming distance ``max_distance`` are connected. Null and blank texts count as duplicates of
    each other. Duplicate input rows are preserved. ``component_id`` is null only if every ID in the group is null.
    """
    clustered = _with_roots(documents, shingle_words, max_distance)
    groups = lookup_join(clustered, _select_representatives(clustered), ["root"])
    return groups.select(
        F.col("key.id").alias("doc_id"),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from :func:`find_near_duplicate_groups`, choosing the smallest ID.

    Ties are broken by the text hash, then by the remaining columns cast to string.
    """
    key_col = temp_column_name()
    rank_col = temp_column_name()
    representatives = _select_representatives(
        _with_roots(documents, shingle_words, max_distance)
    ).select(F.col("leader").alias(key_col))
    # Match the representatives' key type exactly so the join needs no cast and can reuse the window's shuffle.
    keyed = documents.withColumn(
        key_col, document_key().cast(representatives.schema[key_col].dataType)
    )
    tiebreaker = F.struct(documents["*"]).dropFields("text").cast("string")
    ranked = keyed.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker))
    )
    return (
        ranked.filter(F.col(rank_col) == 1)
        .join(representatives, key_col, "left_semi")
        .drop(key_col, rank_col)
    )


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Map each non-root ``fingerprint`` to its ``root``, the smallest fingerprint in its connected component.

    ``slice_rows`` limits the work per task and does not affect the result.
    """
    if not 0 <= max_distance <= BITS - _MAX_KEY_BANDS:
        raise ValueError(
            f"max_distance must lie between 0 and {BITS - _MAX_KEY_BANDS}."
        )
    with materialize_to_scratch(
        fingerprints.select("fingerprint").distinct()
    ) as distinct:
        masks = _build_table_masks(distinct.count(), max_distance)
        buckets = [
            F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
            for mask in masks
        ]
        bucketed = distinct.withColumn("bucket", F.explode(F.array(*buckets)))
        slice_counts = bucketed.groupBy("bucket").agg(
            F.ceil(F.count("*") / slice_rows).alias("slices")
        )
        with materialize_to_scratch(
            slice_counts.filter("slices > 1")
        ) as skewed_buckets:
            edges = _link_tiles(
                _assign_tiles(bucketed.join(skewed_buckets, "bucket", "left")),
                max_distance,
            )
            # Multiple tables can produce the same edge. Deduplicating also adds a stage boundary, so no task
            # needs a second Python worker to compute connected components.
            return connected_components(edges.distinct()).withColumnRenamed(
                "node", "fingerprint"
            )


def _with_roots(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints = materialize_to_scratch(
        documents.select(
            document_key(), fingerprint(shingle_words).alias("fingerprint")
        )
    ).rows
    clustered = lookup_join(
        fingerprints, cluster_fingerprints(fingerprints, max_distance), ["fingerprint"]
    )
    return clustered.withColumn("root", F.coalesce("root", "fingerprint"))


def _select_representatives(clustered: DataFrame) -> DataFrame:
    return clustered.groupBy("root").agg(
        F.min_by("key", F.struct(F.isnull("key.id"), "key")).alias("leader")
    )


def _hash_shingles(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every shingle."""
    word_lists = [text.lower().split() for text in texts]
    buffer = b"".join(b" ".join(words) + b" " for words in word_lists if words)
    word_starts = np.append(
        0, np.flatnonzero(np.frombuffer(buffer, np.uint8) == ord(" ")) + 1
    )
    word_counts = np.array([len(words) for words in word_lists])
    widths = np.clip(word_counts, 1, width)
    row_indices, first_word = expand_ranges(
        sizes_to_offsets(word_counts)[:-1], word_counts - widths + 1
    )
    spans = map(
        slice,
        word_starts[first_word].tolist(),
        (word_starts[first_word + widths[row_indices]] - 1).tolist(),
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(buffer.__getitem__, spans), repeat(HASH_SEED)
    )
    return row_indices, np.fromiter(hashes, "<u8", len(row_indices))


def _build_table_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return the key bitmask of each hash table as a signed 64-bit integer."""
    for key_bands in range(1, _MAX_KEY_BANDS + 1):
        num_bands = max_distance + key_bands
        if num_fingerprints <= _EVEN_BUCKET_ROWS * 2 ** (BITS * key_bands / num_bands):
            break
    bands = [
        sum(1 << bit for bit in range(band, BITS, num_bands))
        for band in range(num_bands)
    ]
    return (
        np.array([sum(subset) for subset in combinations(bands, key_bands)], np.uint64)
        .view(np.int64)
        .tolist()
    )


def _assign_tiles(bucketed: DataFrame) -> DataFrame:
    """Assign fingerprints to tiles: one tile per normal bucket, or one per pair of slices in a skewed bucket."""
    num_slices = F.coalesce("slices", F.lit(1))
    slice_id = F.pmod(F.xxhash64("fingerprint"), num_slices)
    replicated = bucketed.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.greatest(num_slices - 1, F.lit(1))))
    )
    other_slice_id = F.pmod(slice_id + F.col("step"), num_slices)
    tile = F.xxhash64(
        "bucket",
        F.least(slice_id, other_slice_id),
        F.greatest(slice_id, other_slice_id),
    )
    return replicated.select(tile.alias("tile"), "fingerprint")


def _link_tiles(tiled: DataFrame, max_distance: int) -> DataFrame:
    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "tile"):
            hashes = batch["fingerprint"].to_numpy()
            starts, ends = runs(batch["tile"].to_numpy())
            root = np.arange(len(hashes))
            for left, right in find_hamming_pairs(
                hashes.view(np.uint64), np.repeat(ends, ends - starts), max_distance
            ):
                root = _union_sets(root, left, right)
            non_roots = np.flatnonzero(root != np.arange(len(hashes)))
            yield pa.record_batch(
                {"fingerprint": hashes[non_roots], "partner": hashes[root[non_roots]]}
            )

    by_tile = tiled.repartition("tile").sortWithinPartitions("tile", "fingerprint")
    return by_tile.mapInArrow(find_edges, "fingerprint long, partner long")


def _union_sets(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair (union-find). ``root`` maps each element to the smallest index in its set."""
    while (disjoint := root[left] != root[right]).any():
        left = root[left[disjoint]]
        right = root[right[disjoint]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
    return root
