"""Detect documents contaminated with benchmark items, including reordered copies.

A *seed* is a word n-gram of the minimum tile length. A single pass over the corpus extracts the words that fall within
benchmark seeds, since no other word can be part of a tile. These extracts are joined to items on seed, and greedy
string tiling measures the item coverage of each candidate pair. Full texts are never shuffled.

Words are runs of letters and digits; case, punctuation and whitespace are ignored.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.llm.arrays import to_list_array
from martloom.llm.key_filter import KeyFilter, key_filter
from martloom.llm.scratch import materialize_to_scratch
from martloom.llm.texts import (
    join_results,
    document_key,
    iter_text_chunks,
    map_texts,
    text_bytes,
)
from martloom.llm.tiling import greedy_tiles
from martloom.llm.tokens import Tokens
from martloom.operators.joins import lookup_join

MIN_TILE_WORDS = 4
MIN_COVERAGE = 0.5

_TILE_TYPE = pa.struct(
    [(name, pa.int32()) for name in ("item_word", "words", "start", "end")]
)


def find_benchmark_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    min_tile_words: int = MIN_TILE_WORDS,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return the (``doc_id``, ``item_id``) pairs whose tiles cover at least ``min_coverage`` of the item's ``text``.

    Each row includes the word-level ``coverage`` and the ``tiles``. A tile holds its first word index in the item
    (``item_word``), its length in ``words``, and its ``start`` and ``end`` code point offsets in the document. Items
    that are null or shorter than ``min_tile_words`` never match. Duplicate rows in either input are counted once.
    """
    overlaps = _compute_overlaps(
        documents, benchmark, min_tile_words, min_coverage
    ).distinct()
    return overlaps.selectExpr(
        "key.id AS doc_id", "item.id AS item_id", "coverage", "tiles"
    )


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_tile_words: int = MIN_TILE_WORDS,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Add a ``contaminated`` flag, the match count (``n_items``), and the best match's ``item_id`` and ``coverage``.

    The best match has the highest coverage, with ties broken by the smallest ``item_id``. Clean documents get a null
    ``item_id`` and a coverage of 0.
    """
    overlaps = _compute_overlaps(documents, benchmark, min_tile_words, min_coverage)
    summary = overlaps.groupBy("key").agg(
        F.lit(True).alias("contaminated"),
        F.count_distinct("item").alias("n_items"),
        F.min_by("item.id", F.struct(-F.col("coverage"), "item.id")).alias("item_id"),
        F.max("coverage").alias("coverage"),
    )
    defaults = {"contaminated": False, "n_items": 0, "coverage": 0.0}
    return join_results(documents, summary).withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()}
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    min_tile_words: int = MIN_TILE_WORDS,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return the documents that have no match in :func:`find_benchmark_overlaps`."""
    return join_results(
        documents,
        _compute_overlaps(documents, benchmark, min_tile_words, min_coverage).select(
            "key"
        ),
        "left_anti",
    )


def _compute_overlaps(
    documents: DataFrame, benchmark: DataFrame, min_tile_words: int, min_coverage: float
) -> DataFrame:
    if min_tile_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError("Expected min_tile_words >= 1 and 0 < min_coverage <= 1.")
    with materialize_to_scratch(
        _hash_benchmark_items(benchmark, min_tile_words)
    ) as items:
        seed_filter = key_filter(items.select(F.explode("seeds")))
        with materialize_to_scratch(
            _extract_candidates(documents, seed_filter, min_tile_words)
        ) as extracts:
            pairs = _candidates(extracts, items, min_tile_words, min_coverage)
            pairs = lookup_join(pairs, items.drop("seeds"), ["item"], "inner")
            pairs = lookup_join(pairs, extracts.drop("seeds"), ["key"], "inner")
            tiled = pairs.withColumn(
                "tiles", _make_tiling_udf(min_tile_words)("words", "extract")
            )
            covered_words = F.aggregate(
                "tiles.words", F.lit(0), lambda acc, word_count: acc + word_count
            )
            scored = tiled.select(
                "key",
                "item",
                (covered_words / F.size("words")).alias("coverage"),
                "tiles",
            )
            return materialize_to_scratch(scored).rows.filter(
                F.col("coverage") >= min_coverage
            )


def _hash_benchmark_items(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return each ``item``, keyed by id and text hash, with the ordered hashes of its ``words`` and ``seeds``."""

    def tokenize_and_hash(texts: list[bytes]) -> pa.Array:
        tokens = Tokens(texts, symbols=False)
        seed_starts, seeds = tokens.grams(ngram_size)
        fields = [
            to_list_array(tokens.hash, tokens.row, len(texts)),
            to_list_array(seeds, tokens.row[seed_starts], len(texts)),
        ]
        return pa.StructArray.from_arrays(fields, ["words", "seeds"])

    item_key = F.struct(
        F.col("item_id").alias("id"), F.xxhash64("text").alias("version")
    ).alias("item")
    hashed = benchmark.select(
        item_key,
        map_texts(tokenize_and_hash, "words array<long>, seeds array<long>").alias(
            "hashes"
        ),
    )
    return hashed.select("item", "hashes.*")


def _extract_candidates(
    documents: DataFrame, seed_filter: KeyFilter, ngram_size: int
) -> DataFrame:
    """For each document with possible benchmark seeds, return those ``seeds`` and an ``extract`` of their words."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in iter_text_chunks(batches):
            tokens = Tokens(texts, symbols=False)
            seed_starts, seeds = tokens.grams(ngram_size)
            hits = seed_filter.passing(seeds)
            token_indices = np.unique(seed_starts[hits, None] + np.arange(ngram_size))
            row_indices = tokens.row[token_indices]
            fields = {
                "word": tokens.hash[token_indices],
                "place": token_indices - np.searchsorted(tokens.row, row_indices),
                "start": tokens.start[token_indices],
                "end": tokens.end[token_indices],
            }
            columns = {
                "key": chunk["key"],
                "seeds": to_list_array(
                    seeds[hits], tokens.row[seed_starts[hits]], len(texts)
                ),
                "extract": to_list_array(
                    pa.record_batch(fields).to_struct_array(), row_indices, len(texts)
                ),
            }
            yield pa.record_batch(columns).take(np.unique(row_indices))

    keyed = documents.select(document_key(), text_bytes())
    extract_type = "array<struct<word long, place long, start long, end long>>"
    return keyed.mapInArrow(
        scan_batches,
        f"key {dict(keyed.dtypes)['key']}, seeds array<long>, extract {extract_type}",
    )


def _candidates(
    extracts: DataFrame, items: DataFrame, ngram_size: int, min_coverage: float
) -> DataFrame:
    """Return the candidate (``key``, ``item``) pairs that could reach ``min_coverage``.

    A common phrase shared by many items and documents would cause a join explosion. Prefix filtering avoids this:
    each item's most frequent seeds are excluded from the join as long as their combined coverage stays below the
    threshold, because a true match must then share another seed as well.
    """
    doc_seeds = extracts.select(
        "key", F.explode(F.array_distinct("seeds")).alias("seed")
    )
    doc_frequencies = doc_seeds.groupBy("seed").agg(F.count("*").alias("spread"))
    item_seeds = items.select(
        "item",
        F.size("words").alias("size"),
        F.posexplode("seeds").alias("first", "seed"),
    )
    item_seeds = lookup_join(item_seeds, doc_frequencies, ["seed"], "inner")

    sorted_seeds = F.sort_array(
        F.collect_set(F.struct("spread", "first", "seed")), asc=False
    )
    by_item = item_seeds.groupBy("item", "size").agg(sorted_seeds.alias("seeds"))
    positions = F.flatten(
        F.transform(
            "seeds.first", lambda start: F.sequence(start, start + ngram_size - 1)
        )
    )
    # With seeds in descending document frequency, find the word position at which coverage reaches the threshold.
    cutoff = F.get(
        F.filter(
            F.array_distinct(positions),
            lambda _, rank: (rank + 1) / F.col("size") >= min_coverage,
        ),
        0,
    )
    required_seeds = F.slice(
        "seeds.seed",
        F.ceil(F.array_position(positions, cutoff) / ngram_size),
        F.size("seeds"),
    )
    join_seeds = by_item.select(
        "item", F.explode(F.array_distinct(required_seeds)).alias("seed")
    )
    return doc_seeds.join(join_seeds, "seed").select("key", "item").distinct()


def _make_tiling_udf(min_tile_words: int) -> Callable[..., Column]:
    def compute_tiles(item_words: list[int], extract: pa.StructArray) -> list[tuple]:
        words, positions, starts, ends = (
            field.to_numpy() for field in extract.flatten()
        )
        # Leave one null placeholder for each gap in the extract so that no tile can span it.
        indices = np.cumsum(np.minimum(np.diff(positions, prepend=positions[0]), 2))
        doc_words = np.full(indices[-1] + 1, None)
        doc_words[indices] = words.tolist()
        tiles = sorted(greedy_tiles(item_words, doc_words, min_tile_words))
        tile_starts = np.searchsorted(indices, [tile.text_start for tile in tiles])
        return [
            (
                tile.pattern_start,
                tile.length,
                starts[tile_start],
                ends[tile_start + tile.length - 1],
            )
            for tile, tile_start in zip(tiles, tile_starts)
        ]

    @F.arrow_udf("array<struct<item_word int, words int, start int, end int>>")
    def tile_pairs(items: pa.Array, extracts: pa.Array) -> pa.Array:
        tiles = [
            compute_tiles(item.as_py(), extract.values)
            for item, extract in zip(items, extracts)
        ]
        return pa.array(tiles, pa.list_(_TILE_TYPE))

    return tile_pairs
