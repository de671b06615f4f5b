"""Detect PII by bootstrapping from known formats to the context patterns that indicate identifiers.

Emails, IP addresses, card and phone numbers are the *seeds*. A *pattern* is an n-gram directly before or after a
mention, such as ``reach me at _``. Patterns and *instances*, the distinct identifier-like strings, form a bipartite
graph that is scored iteratively, as in Agichtein and Gravano, "Snowball" (2000): patterns by the instances they
match, and instances by the trusted patterns around them. A discovered instance adds support to its other contexts
in the next iteration, and is flagged wherever it occurs.

Patterns are penalised for every corpus occurrence without an adjacent instance, so common words are not trusted.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.llm.arrays import to_list_array, find, sum_partial_counts
from martloom.llm.key_filter import key_filter
from martloom.llm.pii_formats import FORMATS, may_contain_mentions, find_mentions
from martloom.llm.scratch import materialize_to_scratch
from martloom.llm.texts import (
    join_results,
    document_key,
    iter_text_chunks,
    temp_column_name,
    text_bytes,
)
from martloom.llm.tokens import Tokens
from martloom.operators.joins import lookup_join

DISCOVERED_KIND = "identifier"
KINDS = (*FORMATS, DISCOVERED_KIND)
MIN_CONFIDENCE = 0.6
MIN_SUPPORT = 3
MAX_ITERATIONS = 5

# (side of the mention, number of tokens) for each pattern type.
_CONTEXT_WINDOWS = (
    ("before", 1),
    ("before", 2),
    ("before", 3),
    ("after", 2),
    ("after", 3),
)
_PATTERN_KEY = ["side", "gram"]
# An unknown instance may be undiscovered PII, so it penalises a pattern less than an ordinary word does.
_UNKNOWN_WEIGHT = 0.2


class PiiResult(NamedTuple):
    # One row per document with findings: its ``key`` and its ``spans``.
    findings: DataFrame
    # The trusted patterns, for review: ``side``, ``words``, ``support`` and ``confidence``.
    patterns: DataFrame


def detect_pii(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    min_confidence: float = MIN_CONFIDENCE,
    min_support: int = MIN_SUPPORT,
    max_turns: int = MAX_ITERATIONS,
) -> PiiResult:
    """Detect PII in the documents. ``seeds`` can supply additional known identifiers in a ``value`` column.

    A pattern is trusted once it matches ``min_support`` distinct known instances and reaches ``min_confidence``,
    so duplicate documents add no support. Scoring stops when an iteration adds no pattern; ``max_turns`` caps the
    number of iterations to limit semantic drift from the seeds.
    """
    if not 0 < min_confidence < 1 or min_support < 1 or max_turns < 1:
        raise ValueError(
            "Expected 0 < min_confidence < 1, and min_support and max_turns of at least 1."
        )
    with materialize_to_scratch(_extract_mentions(documents)) as mentions:
        seed_values = mentions.filter(F.isnotnull("kind")).select("value")
        seed_values = (
            seed_values
            if seeds is None
            else seed_values.unionByName(seeds.select("value"))
        )
        seed_instances = seed_values.distinct().withColumn("trust", F.lit(1.0))
        with materialize_to_scratch(
            _build_pattern_graph(documents, mentions, min_confidence, min_support)
        ) as graph:
            patterns, instances = _bootstrap(
                graph, seed_instances, min_confidence, min_support, max_turns
            )
        pii_mentions = lookup_join(mentions, instances, ["value"], "inner")
        return PiiResult(
            materialize_to_scratch(_collect_spans(pii_mentions)).rows,
            patterns.drop("gram"),
        )


def with_pii_spans(documents: DataFrame, result: PiiResult) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start``, ``end`` (in code points, exclusive) and ``confidence`` of each finding.

    Spans are sorted by start, then in ``KINDS`` order; spans of different kinds may overlap. Null, empty and
    PII-free texts get an empty array, and duplicate rows get the same spans.
    """
    return join_results(documents, result.findings).withColumn(
        "spans", F.coalesce("spans", F.array())
    )


def redact(documents: DataFrame, result: PiiResult) -> DataFrame:
    """Replace each finding in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping findings are merged and take the kind of the first. Texts without findings, including nulls, are
    unchanged, and a pre-filter on the findings' keys lets them skip the shuffle.
    """

    @F.arrow_udf("string")
    def mask_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [
                _mask_spans(text, row_spans) if row_spans else None
                for text, row_spans in pairs
            ],
            pa.string(),
        )

    spans_col = temp_column_name()
    may_have_pii = key_filter(result.findings.select(F.xxhash64("key"))).passes(
        F.xxhash64(document_key())
    )
    # A sort-merge join puts the filter and the masking in separate stages, so no task needs two Python workers.
    joined = join_results(
        documents.filter(may_have_pii),
        result.findings.withColumnRenamed("spans", spans_col).hint("merge"),
    )
    affected_text = F.when(F.isnotnull(spans_col), text_bytes())
    redacted = joined.withColumn(
        "text", F.coalesce(mask_texts(affected_text, spans_col), "text")
    ).drop(spans_col)
    return documents.filter(~may_have_pii).union(redacted)


def _mask_spans(encoded: bytes, spans: list[dict]) -> str:
    text = encoded.decode(errors="replace")
    parts = []
    cursor = 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def _extract_mentions(documents: DataFrame) -> DataFrame:
    """Extract known-format matches and other identifier-like strings, along with their context patterns."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_chunks(batches):
            candidate_rows = [
                row for row, text in enumerate(texts) if may_contain_mentions(text)
            ]
            tokens = Tokens([texts[row] for row in candidate_rows])
            mentions = [
                (row, *mention)
                for row, text in enumerate(tokens.texts)
                for mention in find_mentions(text)
            ]
            if mentions:
                row, start, end, kind = zip(*mentions)
                yield pa.record_batch(
                    {
                        "key": batch["key"].take(np.take(candidate_rows, row)),
                        "kind": pa.array(kind, pa.string()),
                        "start": pa.array(start, pa.int32()),
                        "end": pa.array(end, pa.int32()),
                        "value": [
                            tokens.texts[i][low:high] for i, low, high, _ in mentions
                        ],
                        "patterns": _extract_context_patterns(
                            tokens, np.array(row), np.array(start), np.array(end)
                        ),
                    }
                )

    keyed = documents.select(document_key(), text_bytes())
    mention_fields = "kind string, start int, end int, value string"
    patterns_field = "patterns array<struct<side string, gram long, words string>>"
    return keyed.mapInArrow(
        scan_batches,
        f"key {dict(keyed.dtypes)['key']}, {mention_fields}, {patterns_field}",
    )


def _extract_context_patterns(
    tokens: Tokens, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    contexts = []
    for side, width in _CONTEXT_WINDOWS:
        ngram_starts, ngrams = tokens.grams(width)
        context_starts = (
            tokens.first_from(rows, starts) - width
            if side == "before"
            else tokens.first_from(rows, ends)
        )
        exists, indices = find(ngram_starts, context_starts)
        for mention_idx, first, ngram in zip(
            np.flatnonzero(exists), ngram_starts[indices], ngrams[indices]
        ):
            if tokens.row[first] == rows[mention_idx]:
                words = tokens.texts[rows[mention_idx]][
                    tokens.start[first] : tokens.end[first + width - 1]
                ]
                contexts.append(
                    (mention_idx, (side, ngram, " ".join(words.lower().split())))
                )
    contexts.sort()
    pattern_type = pa.struct(
        [("side", pa.string()), ("gram", pa.int64()), ("words", pa.string())]
    )
    patterns = pa.array([pattern for _, pattern in contexts], pattern_type)
    return to_list_array(
        patterns, np.array([mention_idx for mention_idx, _ in contexts]), len(rows)
    )


def _build_pattern_graph(
    documents: DataFrame, mentions: DataFrame, min_confidence: float, min_support: int
) -> DataFrame:
    """Build pattern-to-instance edges, each with the pattern's ``misses`` (occurrences without an instance).

    Prunes patterns that could not be trusted even if all their instances were known.
    """
    matches = mentions.select("value", F.inline("patterns"))
    edges = matches.groupBy(*_PATTERN_KEY, "value").agg(
        F.count("*").alias("uses"), F.min("words").alias("words")
    )
    patterns = edges.groupBy(*_PATTERN_KEY).agg(
        F.count("*").alias("instances"), F.sum("uses").alias("uses")
    )
    patterns = materialize_to_scratch(
        patterns.filter(F.col("instances") >= min_support)
    ).rows
    with_counts = patterns.join(
        _count_ngram_occurrences(documents, patterns.select("gram")), "gram"
    )
    with_misses = with_counts.withColumn(
        "misses", F.greatest(F.col("occurrences") - F.col("uses"), F.lit(0))
    )
    candidates = with_misses.filter(
        _pattern_confidence(F.col("instances"), F.lit(0), F.col("misses"))
        >= min_confidence
    )
    return lookup_join(
        edges, candidates.select(*_PATTERN_KEY, "misses"), _PATTERN_KEY, "inner"
    )


def _count_ngram_occurrences(documents: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Count corpus occurrences of the given n-grams. The result may include false positives from the key filter."""
    ngram_filter = key_filter(ngrams)
    widths = {width for _, width in _CONTEXT_WINDOWS}

    def count_chunk(texts: list[bytes]) -> pa.Table:
        tokens = Tokens(texts)
        hashes = np.concatenate([tokens.grams(width)[1] for width in widths])
        return pa.table(
            list(np.unique(hashes[ngram_filter.passing(hashes)], return_counts=True)),
            ["gram", "n"],
        )

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from sum_partial_counts(
            count_chunk(texts) for _, texts in iter_text_chunks(batches)
        )

    partial_counts = documents.select(text_bytes()).mapInArrow(
        count_batches, "gram long, n long"
    )
    return partial_counts.groupBy("gram").agg(F.sum("n").alias("occurrences"))


def _pattern_confidence(known: Column, unknown: Column, misses: Column) -> Column:
    return known / (known + _UNKNOWN_WEIGHT * unknown + misses + 1)


def _bootstrap(
    graph: DataFrame,
    seeds: DataFrame,
    min_confidence: float,
    min_support: int,
    max_turns: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the trusted patterns, and the ``value`` and ``trust`` of all seed and discovered instances."""
    instances, previous_count = seeds, 0
    for _ in range(max_turns):
        total_trust = F.sum("trust")
        scored = (
            lookup_join(graph, instances, ["value"])
            .groupBy(*_PATTERN_KEY)
            .agg(
                F.min("words").alias("words"),
                F.count("trust").alias("support"),
                _pattern_confidence(
                    total_trust, F.count("*") - total_trust, F.max("misses")
                ).alias("confidence"),
            )
        )
        patterns = materialize_to_scratch(
            scored.filter(
                (F.col("support") >= min_support)
                & (F.col("confidence") >= min_confidence)
            )
        ).rows
        if (trusted_count := patterns.count()) == previous_count:
            break
        # Patterns on the same side of a mention overlap, so only the two sides count as independent evidence.
        trusted_edges = lookup_join(graph, patterns, _PATTERN_KEY, "inner")
        by_side = trusted_edges.groupBy("value", "side").agg(
            F.max("confidence").alias("best")
        )
        discovered = materialize_to_scratch(
            by_side.groupBy("value").agg(
                (1 - F.product(1 - F.col("best"))).alias("trust")
            )
        ).rows
        instances = (
            seeds.unionByName(discovered)
            .groupBy("value")
            .agg(F.max("trust").alias("trust"))
        )
        previous_count = trusted_count
    return patterns, instances


def _collect_spans(pii_mentions: DataFrame) -> DataFrame:
    kind = F.coalesce("kind", F.lit(DISCOVERED_KIND))
    span = F.struct(
        kind.alias("kind"), "start", "end", F.col("trust").alias("confidence")
    )
    sortable = F.struct(
        "start", F.array_position(F.lit(list(KINDS)), kind), span.alias("span")
    )
    return pii_mentions.groupBy("key").agg(
        F.sort_array(F.collect_set(sortable))["span"].alias("spans")
    )
