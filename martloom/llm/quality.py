"""Score document quality with a Bradley-Terry ranking model.

A text's *strength* is a linear function of its features, and the probability that one text is preferred to another
is the logistic function of their strength difference. The weights minimise the logistic loss on the feature
differences of preference pairs. Strengths are only relative, so the quality threshold is set at a corpus quantile.
"""

import math
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martloom.llm.arrays import to_matrix, changes
from martloom.llm.logistic import logistic_loss, minimize
from martloom.llm.scratch import materialize_to_scratch
from martloom.llm.texts import map_texts
from martloom.llm.tokens import SYMBOL, Tokens

DOCUMENTS_PER_GRADE = 5_000
PAIRS_PER_DOCUMENT = 4
MAX_PAIRS = 20_000

_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".,",
    "!?",
    "'\"()-:;",
)
_NUM_STYLE_FEATURES = 6
_TOKEN_BUCKETS = 128
# The two extra byte classes are unlisted ASCII bytes and non-ASCII bytes.
NUM_FEATURES = len(_BYTE_CLASSES) + 2 + _NUM_STYLE_FEATURES + _TOKEN_BUCKETS
_L2_PENALTY = 0.01
# Quantiles are exact over binned strengths, with at most 2 * _STRONGEST * _STEPS_PER_UNIT + 1 bins.
_STEPS_PER_UNIT, _STRONGEST = 64, 512


def build_preference_pairs(
    labels: DataFrame,
    documents_per_grade: int = DOCUMENTS_PER_GRADE,
    opponents: int = PAIRS_PER_DOCUMENT,
) -> DataFrame:
    """Build pairs of a ``winner_id`` with ``quality`` 1 and a ``loser_id`` with ``quality`` 0.

    Samples up to ``documents_per_grade`` documents per class by hash. Each document in the larger sample is paired
    round-robin with up to ``opponents`` documents from the smaller one. Null labels are ignored, and the result is
    empty unless both classes are present.
    """

    def sample_class(label: int, id_col: str) -> DataFrame:
        ids = (
            labels.filter(F.col("quality") == label)
            .select(F.col("doc_id").alias(id_col))
            .dropna()
            .distinct()
        )
        order = (F.xxhash64(id_col), id_col)
        window = Window.partitionBy(F.lit(label)).orderBy(*order)
        return materialize_to_scratch(
            ids.orderBy(*order)
            .limit(documents_per_grade)
            .withColumn("seat", F.row_number().over(window))
        ).rows

    smaller, larger = sorted(
        (sample_class(1, "winner_id"), sample_class(0, "loser_id")),
        key=lambda ids: ids.count(),
    )
    exploded = larger.withColumn(
        "turn", F.explode(F.sequence(F.lit(1), F.lit(opponents)))
    )
    with_join_key = exploded.withColumn(
        "seat", (F.col("seat") + F.col("turn")) % max(smaller.count(), 1) + 1
    )
    return (
        with_join_key.join(smaller, "seat").select("winner_id", "loser_id").distinct()
    )


def fit_ranker(
    documents: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> np.ndarray:
    """Fit feature weights to preference pairs of ``winner_id`` and ``loser_id``.

    Samples up to ``max_pairs`` pairs by hash. Duplicate pairs count each time, and pairs that reference a missing
    document are ignored. With no pairs, all weights are 0 and all texts tie.
    """
    pairs = preferences.select("winner_id", "loser_id")
    with materialize_to_scratch(
        pairs.orderBy(F.xxhash64(*pairs.columns), *pairs.columns).limit(max_pairs)
    ) as sampled_pairs:
        doc_ids = sampled_pairs.select(
            F.explode(F.array(*pairs.columns)).alias("doc_id")
        )
        train_docs = documents.select("doc_id", "text").join(
            F.broadcast(doc_ids), "doc_id", "left_semi"
        )
        doc_features = train_docs.select(
            "doc_id",
            map_texts(_extract_feature_lists, "array<float>").alias("features"),
        )
        with materialize_to_scratch(
            doc_features.groupBy("doc_id").agg(F.min("features"))
        ) as features:
            pair_features = sampled_pairs.join(
                features.toDF("winner_id", "winner"), "winner_id"
            )
            pair_features = pair_features.join(
                features.toDF("loser_id", "loser"), "loser_id"
            )
            diff = F.zip_with(
                "winner", "loser", lambda winner, loser: winner - loser
            ).alias("lead")
            table = pair_features.select(*pairs.columns, diff).toArrow()
    if not len(table):
        return np.zeros(NUM_FEATURES)
    diffs = to_matrix(
        table.sort_by([(name, "ascending") for name in pairs.columns])["lead"]
    ).astype(np.float64)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, margin_grads = logistic_loss(diffs @ weights)
        return (
            loss + _L2_PENALTY * weights @ weights / 2,
            margin_grads @ diffs + _L2_PENALTY * weights,
        )

    return minimize(objective, NUM_FEATURES)


def rate(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add a ``strength`` score for each text. Identical texts tie, and null texts are scored as empty strings."""
    strength = map_texts(
        lambda texts: pa.array((extract_text_features(texts) * weights).sum(axis=1)),
        "double",
    )
    return documents.withColumn("strength", strength)


def compute_strength_quantile(scored: DataFrame, quantile: float) -> float:
    """Return the strength threshold for which the fraction of rows below it is closest to ``quantile``.

    The threshold lies midway between two non-empty bins, so ties are never split. Returns 0 for empty input.
    """
    bins, counts = _compute_histogram(scored)
    if not len(bins):
        return 0.0
    thresholds = (
        np.append(bins[0] - _STEPS_PER_UNIT, bins)
        + np.append(bins, bins[-1] + _STEPS_PER_UNIT)
    ) / 2
    cdf = np.append(0, np.cumsum(counts)) / counts.sum()
    return float(thresholds[np.abs(cdf - quantile).argmin()] / _STEPS_PER_UNIT)


def find_best_threshold_quantile(scored: DataFrame, labels: DataFrame) -> float:
    """Return the threshold quantile that misclassifies the fewest rows with a ``quality`` label.

    Ties are broken by taking the middle candidate. With no labels, returns 0, which keeps every row.
    """
    labelled = scored.select("doc_id", "strength").join(
        labels.select("doc_id", "quality").distinct(), "doc_id"
    )
    bins, positives, negatives = _compute_histogram(
        labelled.dropna(), *(F.count_if(F.col("quality") == label) for label in (1, 0))
    )
    # Entry i corresponds to a threshold with the first i bins below it.
    errors = np.append(0, np.cumsum(positives - negatives))
    candidates = np.flatnonzero(errors == errors.min())
    split_idx = candidates[len(candidates) // 2]
    if split_idx in (0, len(bins)):
        return float(split_idx > 0)
    is_below = _strength_bin() < float(bins[split_idx - 1] + bins[split_idx]) / 2
    return scored.agg(F.avg(is_below.cast("double"))).first()[0]


def quality_score(threshold: float, score_at_threshold: float = 0.5) -> Column:
    """Convert ``strength`` to the probability of being preferred to a baseline.

    The baseline is chosen so that a text with strength ``threshold`` scores ``score_at_threshold``.
    """
    baseline = threshold - math.log(score_at_threshold / (1 - score_at_threshold))
    return 1 / (1 + F.exp(baseline - F.col("strength")))


def extract_text_features(texts: list[bytes]) -> np.ndarray:
    """Return one row of byte-class, style and hashed-token features per text, with values from 0 to about 1."""
    byte_to_class = np.repeat([len(_BYTE_CLASSES), len(_BYTE_CLASSES) + 1], 128)
    for class_id, chars in enumerate(_BYTE_CLASSES):
        byte_to_class[list(chars.encode())] = class_id
    sizes = np.array([len(text) for text in texts])
    byte_rows = np.repeat(np.arange(len(texts)), sizes)
    byte_classes = byte_to_class[np.frombuffer(b"".join(texts), np.uint8)]

    def frequencies(
        rows: np.ndarray, classes: np.ndarray, num_classes: int
    ) -> np.ndarray:
        counts = np.bincount(
            rows * num_classes + classes, minlength=len(texts) * num_classes
        ).reshape(-1, num_classes)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    def mean_by_row(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values, len(texts)) / np.maximum(
            np.bincount(rows, minlength=len(texts)), 1
        )

    def duplicate_fraction(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        sorted_keys = np.sort(rows << 40 | hashes & (2**40 - 1))
        return mean_by_row(rows, ~changes(sorted_keys))

    tokens = Tokens(texts)
    is_word = tokens.kind != SYMBOL
    word_rows = tokens.row[is_word]
    word_hashes = tokens.hash[is_word]
    trigram_starts, trigram_hashes = tokens.grams(3)
    style_features = [
        np.log1p(sizes) / 16,
        mean_by_row(tokens.row, ~is_word),
        mean_by_row(
            word_rows, np.minimum((tokens.end - tokens.start)[is_word] / 16, 1)
        ),
        mean_by_row(word_rows, ~changes(word_rows, word_hashes)),
        duplicate_fraction(word_rows, word_hashes),
        duplicate_fraction(tokens.row[trigram_starts], trigram_hashes),
    ]
    byte_features = np.sqrt(
        frequencies(byte_rows, byte_classes, len(_BYTE_CLASSES) + 2)
    )
    return np.column_stack(
        [
            byte_features,
            *style_features,
            frequencies(tokens.row, tokens.hash % _TOKEN_BUCKETS, _TOKEN_BUCKETS),
        ]
    )


def _extract_feature_lists(texts: list[bytes]) -> pa.Array:
    return pa.array(list(extract_text_features(texts).astype(np.float32)))


def _strength_bin() -> Column:
    return F.round(
        F.least(F.greatest("strength", F.lit(-_STRONGEST)), F.lit(_STRONGEST))
        * _STEPS_PER_UNIT
    )


def _compute_histogram(scored: DataFrame, *counts: Column) -> list[np.ndarray]:
    """Return the non-empty strength bins in ascending order and the given counts (default: row count) per bin."""
    table = (
        scored.groupBy(_strength_bin().alias("step"))
        .agg(*counts or [F.count("*")])
        .toArrow()
        .sort_by("step")
    )
    return [column.to_numpy() for column in table.columns]
