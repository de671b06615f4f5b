"""Language identification using prediction by partial matching (PPM).

Each language has a static tree of byte contexts, built in one pass over its training texts. A byte is encoded in
the longest context in which it was observed, plus an escape cost for each longer context (method C of Moffat,
"Implementing the PPM data compression scheme", 1990, with exclusions). The predicted language is the one that
gives the text the shortest code length.

An n-gram (``gram``) is a context followed by one byte. It is packed into an integer, with its length in the top byte.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martloom.llm.arrays import find, sizes_to_offsets
from martloom.llm.scratch import materialize_to_scratch
from martloom.llm.texts import iter_text_chunks, map_texts, temp_column_name, text_bytes

UNDETERMINED = "und"
CONTEXT_ORDER = 4
MAX_NGRAMS = 1_000_000
MAX_LANGUAGES = 4_000
_PREDICTION_FIELDS = {"lang_pred": "string", "score": "double", "code_bits": "double"}
_LENGTH_SHIFT = 56
# Tolerance for a few rare bytes, so that they do not get a very short text rejected as an unknown language.
_SPARE_BITS = 64
# Each distinct n-gram is looked up once per chunk, so larger chunks save more lookups.
_CHUNK_BYTES = 2**20


@dataclass(frozen=True)
class ContextTree:
    """PPM model for one language, storing the cost in bits of each known n-gram and each escape."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def from_counts(cls, ngrams: np.ndarray, counts: np.ndarray) -> "ContextTree":
        """Build a tree from n-gram counts. ``ngrams`` must be sorted and include every suffix of each n-gram."""
        contexts, context_idx, escapes = np.unique(
            _drop_last_byte(ngrams), return_inverse=True, return_counts=True
        )
        weights = np.bincount(context_idx, counts) + escapes
        escape_bits = np.log2(weights / escapes)

        # PPM exclusion: after an escape, bytes seen in this context are excluded from the next shorter context.
        # The first context is the empty one, which falls back to a uniform distribution over unseen bytes.
        mask = context_idx > 0
        excluded = np.bincount(
            context_idx[mask],
            counts[np.searchsorted(ngrams, _drop_first_byte(ngrams[mask]))],
        )[1:]
        backoff_weights = weights[
            np.searchsorted(contexts, _drop_first_byte(contexts[1:]))
        ]
        escape_bits[1:] += np.log2((backoff_weights - excluded) / backoff_weights)
        unseen_bits = np.log2(max(256 - escapes[0], 1))
        ngram_bits = np.log2(weights[context_idx] / counts)
        return cls(
            np.append(0, ngrams),
            np.append(unseen_bits, ngram_bits),
            contexts,
            escape_bits,
        )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        while len(pending):
            matched, indices = find(self.grams, ngrams)
            bits[pending[matched]] += self.gram_bits[indices]
            pending = pending[~matched]
            ngrams = ngrams[~matched]
            escaped, indices = find(self.contexts, _drop_last_byte(ngrams))
            bits[pending[escaped]] += self.escape_bits[indices]
            ngrams = _drop_first_byte(ngrams)
        return bits


def fit_languages(
    labelled: DataFrame, order: int = CONTEXT_ORDER, max_grams: int = MAX_NGRAMS
) -> dict[str, ContextTree]:
    """Fit one context tree per ``lang`` from the ``text`` column, using contexts of up to ``order`` bytes.

    The trees are sent to every task, so they share a budget of ``max_grams`` n-grams, excluding unigrams. A language
    over its share has its rarest n-grams pruned. Null labels and empty texts are ignored; rows are not deduplicated.
    """
    if not 0 <= order < _LENGTH_SHIFT // 8:
        raise ValueError("order must lie between 0 and 6.")
    with materialize_to_scratch(_count_ngrams(labelled, order)) as counts:
        pruned = _prune_rare_ngrams(counts, max_grams).toArrow().sort_by("gram")
    by_lang = {
        lang: pruned.filter(pc.field("lang") == lang)
        for lang in sorted(pruned["lang"].unique().to_pylist())
    }
    return {
        lang: ContextTree.from_counts(rows["gram"].to_numpy(), rows["n"].to_numpy())
        for lang, rows in by_lang.items()
    }


def identify_languages(
    documents: DataFrame, trees: Mapping[str, ContextTree]
) -> DataFrame:
    """Add ``lang_pred``, its posterior ``score`` under a uniform prior, and the text's code length ``code_bits``.

    Ties are broken alphabetically. Texts that are null or contain no letters are labelled ``und`` with a score of 0
    and a null code length, as are all texts if ``trees`` is empty.
    """
    temp_col = temp_column_name()
    fields = {name: F.col(temp_col)[name] for name in _PREDICTION_FIELDS}
    return (
        documents.withColumn(temp_col, _predict_language(trees))
        .withColumns(fields)
        .drop(temp_col)
    )


def filter_by_language_score(
    documents: DataFrame, trees: Mapping[str, ContextTree], min_score: float = 0.5
) -> DataFrame:
    """Keep the documents whose :func:`identify_languages` score is above ``min_score``.

    The score only compares the trained languages, so it can be high even for an unseen script. Texts whose
    shortest encoding is clearly longer than their raw bytes are therefore dropped too.
    """
    prediction = _predict_language(trees)
    is_known_language = (
        prediction["code_bits"] <= 8.0 * F.octet_length("text") + _SPARE_BITS
    )
    return documents.filter((prediction["score"] > min_score) & is_known_language)


def _predict_language(trees: Mapping[str, ContextTree]) -> Column:
    result_type = (
        "struct<"
        + ", ".join(f"{name} {dtype}" for name, dtype in _PREDICTION_FIELDS.items())
        + ">"
    )
    undetermined = F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.lit(None)).cast(
        result_type
    )
    if not trees:
        return undetermined
    languages = sorted(trees)

    def predict_batch(texts: list[bytes]) -> pa.Array:
        bits = _compute_code_lengths(texts, [trees[lang] for lang in languages])
        min_bits = bits.min(axis=0)
        fields = [
            pa.array(languages).take(bits.argmin(axis=0)),
            1 / np.exp2(min_bits - bits).sum(axis=0),
            min_bits,
        ]
        return pa.StructArray.from_arrays(fields, list(_PREDICTION_FIELDS))

    prediction = map_texts(predict_batch, result_type, _CHUNK_BYTES)
    return F.when(F.col("text").rlike(r"\p{L}"), prediction).otherwise(undetermined)


def _drop_last_byte(ngrams: np.ndarray) -> np.ndarray:
    """Return each n-gram without its last byte."""
    return ((ngrams >> _LENGTH_SHIFT) - 1) << _LENGTH_SHIFT | (
        ngrams & (2**_LENGTH_SHIFT - 1)
    ) >> 8


def _drop_first_byte(ngrams: np.ndarray) -> np.ndarray:
    """Return each n-gram without its first byte."""
    length = (ngrams >> _LENGTH_SHIFT) - 1
    return length << _LENGTH_SHIFT | ngrams & ((1 << 8 * length) - 1)


def _extract_longest_ngrams(
    texts: list[bytes], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte, with up to ``order`` bytes of context, and the text offsets."""
    offsets = sizes_to_offsets([len(text) for text in texts])
    byte_windows = np.ndarray(
        offsets[-1], ">i8", b"".join([bytes(7), *texts]), strides=1
    )
    ngrams = byte_windows & (256 ** (order + 1) - 1) | (order + 1) << _LENGTH_SHIFT
    for length in range(1, order + 1):
        prefix_ends = offsets[:-1][np.diff(offsets) >= length] + length - 1
        ngrams[prefix_ends] = (
            ngrams[prefix_ends] & (256**length - 1) | length << _LENGTH_SHIFT
        )
    return ngrams, offsets


def _compute_code_lengths(texts: list[bytes], trees: list[ContextTree]) -> np.ndarray:
    """Return a matrix of code lengths in bits, with one row per tree and one column per text."""
    order = max(int(tree.grams[-1]) >> _LENGTH_SHIFT for tree in trees) - 1
    ngrams, offsets = _extract_longest_ngrams(texts, order)
    encoded = pa.array(ngrams).dictionary_encode()
    unique_ngrams, inverse = np.unique(
        encoded.dictionary.to_numpy(), return_inverse=True
    )
    inverse = inverse[encoded.indices.to_numpy()]
    bits = np.zeros((len(trees), len(texts)))
    non_empty = np.diff(offsets) > 0
    for row, tree in zip(bits, trees):
        row[non_empty] = np.add.reduceat(
            tree.code_lengths(unique_ngrams)[inverse], offsets[:-1][non_empty]
        )
    return bits


def _count_ngrams(labelled: DataFrame, order: int) -> DataFrame:
    """Count the occurrences (``n``) of each ``gram`` per ``lang``, for all n-gram lengths."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                for _, texts in iter_text_chunks(
                    [batch.filter(pc.equal(batch["lang"], lang))], _CHUNK_BYTES
                ):
                    ngrams, counts = pc.value_counts(
                        _extract_longest_ngrams(texts, order)[0]
                    ).flatten()
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(ngrams)),
                            "gram": ngrams,
                            "n": counts,
                        }
                    )

    texts = labelled.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), text_bytes()
    )
    partial_counts = texts.mapInArrow(count_batches, "lang string, gram long, n long")
    longest = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    exploded = longest.withColumn(
        "length", F.explode(F.sequence(F.lit(1), F.shiftright("gram", _LENGTH_SHIFT)))
    )
    suffix = F.expr(
        f"shiftleft(length, {_LENGTH_SHIFT}) | (gram & (shiftleft(1L, int(8 * length)) - 1))"
    )
    return exploded.groupBy("lang", suffix.alias("gram")).agg(F.sum("n").alias("n"))


def _prune_rare_ngrams(counts: DataFrame, max_grams: int) -> DataFrame:
    """Apply a power-of-two count cutoff per language. Suffixes of a kept n-gram are never rarer, so they remain too."""
    histogram = counts.groupBy("lang", F.floor(F.log2("n")).alias("magnitude")).count()
    if (num_languages := counts.select("lang").distinct().count()) > MAX_LANGUAGES:
        raise ValueError(f"{num_languages} distinct labels cannot all be languages.")
    budget_per_lang = max_grams // max(num_languages, 1)
    running_total = F.sum("count").over(
        Window.partitionBy("lang").orderBy(F.desc("magnitude"))
    )
    within_budget = histogram.withColumn("grams", running_total).filter(
        F.col("grams") <= budget_per_lang
    )
    cutoffs = within_budget.groupBy("lang").agg(F.min("magnitude").alias("least"))
    is_unigram = F.shiftright("gram", _LENGTH_SHIFT) == 1
    with_cutoff = counts.join(F.broadcast(cutoffs), "lang", "left")
    return with_cutoff.filter(
        is_unigram | (F.floor(F.log2("n")) >= F.col("least"))
    ).drop("least")
