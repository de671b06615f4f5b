"""Exact substring deduplication using suffix arrays over shards of the corpus.

A *window* is a byte string of the minimum match length. The corpus is partitioned to co-locate equal windows:

1. A window's *anchor* is its minimizer: the smallest hash among its substrings of a fixed shorter length. Equal
   windows have equal anchors, and adjacent windows usually do. A window with a unique anchor cannot be a repeat.
2. Each shared anchor is assigned a *bucket* (the ``home`` column), identified by one of the text blocks containing
   it. The anchors of a duplicated passage usually select the same block, so the passage is shuffled as one record.
3. Identical passages are deduplicated and counted. Tasks build the Burrows-Wheeler transform of a few buckets at a
   time and extract the repeats from it. Hashes are only used for partitioning; every repeat is verified on the bytes.
4. Passages in oversized buckets are processed recursively as a separate corpus, with longer anchors. At the last
   level the anchor covers the whole window, and each bucket holds one distinct window.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.llm.arrays import (
    RollingHash,
    changes,
    sizes_to_offsets,
    expand_ranges,
    runs,
    slices,
    rebatch_by_group,
)
from martloom.llm.burrows_wheeler import find_repeated_spans
from martloom.llm.scratch import materialize_to_scratch
from martloom.llm.texts import (
    join_results,
    document_key,
    iter_text_chunks,
    temp_column_name,
    text_bytes,
)
from martloom.operators.joins import lookup_join

MIN_LENGTH = 200
# Maximum bytes of one bucket in a suffix array. Smaller buckets share a suffix array of up to about _SHARD_BYTES.
MAX_BUCKET_BYTES = 2**20
_SHARD_BYTES = 2**18
_BLOCK_BYTES = 2**13


class _LevelConfig(NamedTuple):
    anchor_bytes: int
    block_bytes: int


def remove_repeats(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    home_bytes: int = MAX_BUCKET_BYTES,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that occurs more than once in the corpus.

    All occurrences are removed, whether across documents, within one document or overlapping. Matches never cross
    document boundaries. Adds ``removed``, the maximal removed spans as ``start`` and ``end`` byte offsets, and
    ``kept``, the remaining bytes. A span boundary may split a multi-byte character; ``make_valid_utf8`` repairs this.

    Nothing is removed from texts that are null, empty or shorter than ``min_length``. Duplicate rows count as
    repeats. ``home_bytes`` caps the bucket size to bound task memory and does not affect the result.
    """
    if not 1 <= min_length <= home_bytes <= MAX_BUCKET_BYTES:
        raise ValueError(
            f"Expected 1 <= min_length <= home_bytes <= {MAX_BUCKET_BYTES}."
        )
    levels = [_LevelConfig(max(min_length // 3, 1), _BLOCK_BYTES)]
    levels += [
        _LevelConfig(min_length - slack, 1)
        for slack in (min_length // 2, min_length // 16, 0)
    ]
    corpus = documents.select(
        document_key(), F.lit(1).cast("long").alias("copies"), text_bytes()
    )
    spans = _find_spans(corpus, min_length, home_bytes, levels)
    spans_col = temp_column_name()
    by_document = spans.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias(spans_col)
    )
    return (
        join_results(documents, materialize_to_scratch(by_document).rows)
        .withColumns(_remove_spans(F.coalesce(spans_col, F.array())))
        .drop(spans_col)
    )


def _find_spans(
    corpus: DataFrame, min_length: int, home_bytes: int, levels: Sequence[_LevelConfig]
) -> DataFrame:
    """Return ``key``, ``start`` and ``end`` for each run of repeated windows. No window belongs to two runs."""
    level, *remaining_levels = levels
    with (
        materialize_to_scratch(
            _build_anchor_runs(corpus, min_length, level)
        ) as anchor_runs,
        materialize_to_scratch(
            _extract_passages(
                corpus, _assign_buckets(anchor_runs, level), min_length, level
            )
        ) as passages,
    ):
        digest = F.unhex(F.sha2("text", 256))
        passage_counts = passages.groupBy("home", "text").agg(
            F.sum("copies").alias("copies")
        )
        with (
            materialize_to_scratch(
                passage_counts.withColumn("key", digest)
            ) as deduplicated,
            materialize_to_scratch(
                _find_oversized_buckets(deduplicated, home_bytes).filter(
                    F.lit(bool(remaining_levels))
                )
            ) as oversized_buckets,
        ):
            spans = _search_buckets(
                deduplicated.join(oversized_buckets, "home", "left_anti"), min_length
            )
            if not oversized_buckets.isEmpty():
                subcorpus = deduplicated.join(
                    oversized_buckets, "home", "left_semi"
                ).drop("home")
                spans = spans.unionByName(
                    _find_spans(subcorpus, min_length, home_bytes, remaining_levels)
                )
            occurrences = passages.select("key", "offset", digest.alias("passage"))
            joined = lookup_join(
                occurrences,
                spans.withColumnRenamed("key", "passage"),
                ["passage"],
                "inner",
            )
            return materialize_to_scratch(
                joined.selectExpr(
                    "key", "offset + start AS start", "offset + end AS end"
                )
            ).rows


def _key_field(corpus: DataFrame) -> str:
    return f"key {corpus.schema['key'].dataType.simpleString()}"


def _build_anchor_runs(
    corpus: DataFrame, min_length: int, level: _LevelConfig
) -> DataFrame:
    """Return one row per run of consecutive ``windows`` that share an ``anchor``."""
    hashes_per_window = min_length - level.anchor_bytes + 1

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_chunks(batches):
            offsets = sizes_to_offsets([len(text) for text in texts])
            hashes = RollingHash(np.frombuffer(b"".join(texts), np.uint8)).windows(
                level.anchor_bytes
            )
            anchors = _sliding_minimum(hashes, hashes_per_window)
            is_boundary = np.append(changes(anchors), True)
            is_boundary[offsets[:-1]] = is_boundary[offsets[1:] - min_length + 1] = True
            boundaries = np.flatnonzero(is_boundary)

            # Periodic text can keep one anchor indefinitely, so split runs at the longest length possible otherwise.
            run_idx, step = expand_ranges(
                np.zeros_like(boundaries[1:]),
                -(-np.diff(boundaries) // hashes_per_window),
            )
            starts = boundaries[run_idx] + step * hashes_per_window
            ends = np.minimum(starts + hashes_per_window, boundaries[run_idx + 1])
            row = np.searchsorted(offsets, starts, "right") - 1
            within_text = starts + min_length <= offsets[row + 1]
            starts = starts[within_text]
            ends = ends[within_text]
            row = row[within_text]
            is_repeated = _has_repeated_anchor(
                hashes, anchors[starts], starts, ends + hashes_per_window - 1
            )
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row),
                    "offset": (starts - offsets[row]).astype(np.int32),
                    "windows": (ends - starts).astype(np.int32),
                    "anchor": anchors[starts],
                    "recurs": is_repeated | (batch["copies"].to_numpy()[row] > 1),
                }
            )

    schema = (
        f"{_key_field(corpus)}, offset int, windows int, anchor long, recurs boolean"
    )
    return corpus.filter(F.length("text") >= min_length).mapInArrow(
        scan_batches, schema
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _has_repeated_anchor(
    hashes: np.ndarray, anchors: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return whether each run contains its anchor more than once, which it must if two of its windows are equal."""
    run_idx, positions = expand_ranges(starts, ends - starts)
    return (
        np.bincount(
            run_idx[hashes[positions] == anchors[run_idx]], minlength=len(starts)
        )
        > 1
    )


def _assign_buckets(anchor_runs: DataFrame, level: _LevelConfig) -> DataFrame:
    """Keep the runs whose anchor occurs more than once, and add the anchor's bucket ID as ``home``."""
    block_id = F.xxhash64("key", F.floor(F.col("offset") / level.block_bytes))
    anchors = anchor_runs.groupBy("anchor").agg(
        ((F.count("*") > 1) | F.some("recurs")).alias("shared"),
        F.min(block_id).alias("home"),
    )
    return lookup_join(
        anchor_runs, anchors.filter("shared").drop("shared"), ["anchor"], "inner"
    )


def _extract_passages(
    corpus: DataFrame, bucketed_runs: DataFrame, min_length: int, level: _LevelConfig
) -> DataFrame:
    """Extract the text of each run, merging consecutive runs in the same block and bucket into one passage."""

    def slice_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_chunks(batches):
            row = pc.list_parent_indices(batch["runs"]).to_numpy()
            offset, num_windows, bucket = (
                field.to_numpy() for field in batch["runs"].flatten().flatten()
            )
            skipped_windows = offset - sizes_to_offsets(num_windows)[:-1]
            first, stop = runs(
                row, bucket, offset // level.block_bytes, skipped_windows
            )
            ends = offset[stop - 1] + num_windows[stop - 1] + min_length - 1
            passages = [
                texts[i][start:end]
                for i, start, end in zip(row[first], offset[first], ends)
            ]
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row[first]),
                    "copies": batch["copies"].take(row[first]),
                    "offset": offset[first],
                    "home": bucket[first],
                    "text": pa.array(passages, pa.binary()),
                }
            )

    runs_by_key = bucketed_runs.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("offset", "windows", "home"))).alias("runs")
    )
    schema = f"{_key_field(corpus)}, copies long, offset int, home long, text binary"
    return lookup_join(corpus, runs_by_key, ["key"], "inner").mapInArrow(
        slice_passages, schema
    )


def _find_oversized_buckets(passages: DataFrame, home_bytes: int) -> DataFrame:
    sizes = passages.groupBy("home").agg(F.sum(F.length("text") + 1).alias("bytes"))
    return sizes.filter(F.col("bytes") > home_bytes).select("home")


def _search_buckets(passages: DataFrame, min_length: int) -> DataFrame:
    """Find the repeated spans in each passage.

    Buckets can safely share a shard because equal windows always belong to the same bucket.
    """

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buckets in rebatch_by_group(batches, "home"):
            bucket_starts, bucket_ends = runs(buckets["home"].to_numpy())
            sizes = np.add.reduceat(
                pc.binary_length(buckets["text"]).to_numpy() + 1, bucket_starts
            )
            for bucket_slice in slices(sizes, _SHARD_BYTES):
                shard = buckets[
                    bucket_starts[bucket_slice][0] : bucket_ends[bucket_slice][-1]
                ]
                row, start, end = find_repeated_spans(
                    shard["text"].to_pylist(), shard["copies"].to_numpy(), min_length
                )
                yield pa.record_batch(
                    {
                        "key": shard["key"].combine_chunks().take(row),
                        "start": start,
                        "end": end,
                    }
                )

    partitioned = passages.repartition("home").sortWithinPartitions("home")
    return partitioned.mapInArrow(search_batches, "key binary, start long, end long")


def _remove_spans(spans: Column) -> dict[str, Column]:
    """Build columns for the merged removed spans and the remaining bytes. Span starts and ends must both be sorted."""
    starts = F.filter(
        spans["start"], lambda start, i: (i == 0) | (start > F.get(spans, i - 1)["end"])
    )
    ends = F.filter(
        spans["end"],
        lambda end, i: F.coalesce(end < F.get(spans, i + 1)["start"], F.lit(True)),
    )

    def concat_kept_bytes(text: Column) -> Column:
        kept_starts = F.array_prepend(ends, 0)
        kept_ends = F.array_append(starts, F.length(text))
        # array_join only accepts strings; casting to string and back preserves the bytes.
        parts = F.zip_with(
            kept_starts,
            kept_ends,
            lambda low, high: text.substr(low + 1, high - low).cast("string"),
        )
        return F.array_join(parts, "").cast("binary")

    return {
        "removed": F.zip_with(
            starts,
            ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        ),
        # Bind the text as a lambda argument so it is copied out of the row once rather than once per substring.
        "kept": F.transform(F.array(text_bytes()), concat_kept_bytes)[0],
    }
