"""Multi-label toxicity classification with a classifier chain (Read, Pfahringer, Holmes and Frank, 2009).

Each link in the chain is a logistic regression for one category. Its features are the presence of selected terms,
the text length, and the probabilities from all earlier links. Training uses out-of-fold probabilities, from models
that have not seen the row, so each link weights them according to how well they generalize to unseen text.

A *term* is a case-insensitive word, word prefix, or run of symbols.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.llm.arrays import to_list_array, flatten_list_array
from martloom.llm.logistic import logistic_loss, minimize, sigmoid
from martloom.llm.scratch import materialize_to_scratch
from martloom.llm.texts import map_texts, temp_column_name
from martloom.llm.tokens import Tokens

SAMPLE_ROWS = 30_000
MAX_TERMS = 5_000
FOLDS = 3
_STEM_LENGTHS = (4, 6, 8)
# A term is significant for a category if its G statistic exceeds this critical value (p = 0.01).
_MIN_G_STATISTIC = 6.63
_LASSO = 0.01
_LASSO_SMOOTHING = 0.01
_RIDGE = 0.02
# Regularize the weights on earlier probabilities more strongly to avoid amplifying small differences between folds.
_CHAIN_RIDGE = 0.1
_OWN_COLUMNS = 2


@dataclass(frozen=True)
class Features:
    """Text features: sparse term presence as (``rows``, ``terms``) index pairs, plus ``dense`` columns.

    The dense columns are the intercept, the scaled log token count, and the probability from each earlier link.
    """

    rows: np.ndarray
    terms: np.ndarray
    dense: np.ndarray

    @classmethod
    def of(cls, terms: pa.Array, token_counts: np.ndarray) -> "Features":
        return cls(
            *flatten_list_array(terms),
            np.column_stack([np.ones(len(terms)), np.log1p(token_counts) / 10]),
        )

    def extended(self, probabilities: np.ndarray) -> "Features":
        return Features(
            self.rows, self.terms, np.column_stack([self.dense, probabilities])
        )

    def logits(self, weights: np.ndarray) -> np.ndarray:
        """Compute the logit of each row. ``weights`` holds the dense weights followed by the term weights."""
        dense_coefs, term_coefs = np.split(weights, [self.dense.shape[1]])
        return (self.dense * dense_coefs).sum(axis=1) + np.bincount(
            self.rows, term_coefs[self.terms], len(self.dense)
        )


@dataclass(frozen=True)
class ClassifierChain:
    categories: tuple[str, ...]
    vocabulary: np.ndarray
    links: tuple[np.ndarray, ...]

    def probabilities(self, texts: list[bytes]) -> pa.StructArray:
        terms, token_counts = _known_terms(texts, self.vocabulary).flatten()
        features = Features.of(terms, token_counts.to_numpy())
        scores = []
        for weights in self.links:
            scores.append(sigmoid(features.logits(weights)))
            features = features.extended(scores[-1])
        return pa.StructArray.from_arrays(scores, self.categories)


def fit_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    sample_rows: int = SAMPLE_ROWS,
    max_terms: int = MAX_TERMS,
    num_folds: int = FOLDS,
) -> ClassifierChain:
    """Fit one classifier per category, in the given order, on ``documents`` joined to ``labels`` by ``doc_id``.

    ``labels`` has a 0/1 column per category, where null means unknown. Up to ``sample_rows`` labelled documents are
    sampled by hash. Spark selects up to ``max_terms`` terms, and only the extracted features, not the texts, are
    collected to the driver. Identical texts are deduplicated, keeping the maximum of each label. A category with no
    positive labels is never predicted.
    """
    if not categories or num_folds < 2:
        raise ValueError("A chain needs a category and at least two folds.")
    targets = [f"target_{i}" for i in range(len(categories))]
    with materialize_to_scratch(
        _sample_training_data(
            documents, labels, dict(zip(targets, categories)), sample_rows, num_folds
        )
    ) as sample:
        vocabulary, term_masks = _select_terms(sample, targets, num_folds, max_terms)
        known_terms = map_texts(
            lambda texts: _known_terms(texts, vocabulary),
            "terms array<int>, tokens long",
        )
        train_data = (
            sample.withColumn("known", known_terms)
            .select("digest", "fold", "known.*", *targets)
            .toArrow()
        )
    train_data = train_data.sort_by("digest")
    features = Features.of(train_data["terms"], train_data["tokens"].to_numpy())
    fold = train_data["fold"].to_numpy()

    links = []
    for target, fold_term_masks in zip(targets, term_masks):
        signs = pc.fill_null(pc.if_else(train_data[target], 1, -1), 0).to_numpy()
        links.append(_fit_link(features, signs, fold_term_masks[num_folds]))
        if target != targets[-1]:
            features = features.extended(
                _predict_out_of_fold(features, signs, fold, fold_term_masks[:num_folds])
            )
    return ClassifierChain(tuple(categories), vocabulary, tuple(links))


def classify(
    documents: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Add a ``<category>_score`` probability and a ``<category>`` flag (score above ``threshold``) per category.

    Each row is scored on its text alone. Null text is treated as empty.
    """
    scores_col = temp_column_name()
    schema = ", ".join(f"`{category}` double" for category in chain.categories)
    new_cols = {}
    for category in chain.categories:
        new_cols |= {
            f"{category}_score": F.col(scores_col)[category],
            category: F.col(scores_col)[category] > threshold,
        }
    return (
        documents.withColumn(scores_col, map_texts(chain.probabilities, schema))
        .withColumns(new_cols)
        .drop(scores_col)
    )


def _hash_terms(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each term occurrence, ordered by row."""
    length_mask = (tokens.end - tokens.start)[:, None] >= (0, *_STEM_LENGTHS)
    terms = np.column_stack([tokens.hash, *map(tokens.stems, _STEM_LENGTHS)])
    return np.repeat(tokens.row, length_mask.sum(axis=1)), terms[length_mask]


def _all_terms(texts: list[bytes]) -> pa.Array:
    rows, terms = _hash_terms(Tokens(texts))
    return to_list_array(terms, rows, len(texts))


def _known_terms(texts: list[bytes], vocabulary: np.ndarray) -> pa.StructArray:
    """Return each text's distinct vocabulary indices (``terms``) and token count (``tokens``)."""
    tokens = Tokens(texts)
    rows, terms = _hash_terms(tokens)
    indices = pc.index_in(terms, pa.array(vocabulary)).fill_null(-1).to_numpy()
    rows, indices = np.divmod(np.unique((rows << 32 | indices)[indices >= 0]), 2**32)
    fields = [
        to_list_array(indices.astype(np.int32), rows, len(texts)),
        np.bincount(tokens.row, minlength=len(texts)),
    ]
    return pa.StructArray.from_arrays(fields, ["terms", "tokens"])


def _sample_training_data(
    documents: DataFrame,
    labels: DataFrame,
    targets: dict[str, str],
    size: int,
    num_folds: int,
) -> DataFrame:
    renamed = labels.select(
        "doc_id",
        *(
            F.col(name).cast("boolean").alias(target)
            for target, name in targets.items()
        ),
    )
    candidates = (
        renamed.dropna(how="all", subset=list(targets))
        .distinct()
        .orderBy(F.xxhash64("doc_id"), *targets)
    )
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    labelled = texts.join(F.broadcast(candidates.limit(size)), "doc_id")
    deduplicated = labelled.groupBy("text").agg(
        *(F.max(target).alias(target) for target in targets)
    )
    return deduplicated.withColumn("digest", F.xxhash64("text")).withColumn(
        "fold", F.pmod("digest", F.lit(num_folds))
    )


def _select_terms(
    sample: DataFrame, targets: list[str], num_folds: int, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary and a mask of significant terms for each category and held-out fold.

    Fold ``num_folds`` is empty, so its mask is based on the full sample.
    """
    class_filters = [
        (F.col("fold") != held_out) & (F.col(target) == value)
        for target in targets
        for held_out in range(num_folds + 1)
        for value in (True, False)
    ]
    counts = F.array(*(F.count_if(condition) for condition in class_filters)).alias(
        "counts"
    )
    totals = sample.agg(counts).first()[0]
    doc_terms = sample.select(
        "fold",
        *targets,
        F.array_distinct(map_texts(_all_terms, "array<long>")).alias("terms"),
    )
    term_counts = (
        doc_terms.select("fold", *targets, F.explode_outer("terms").alias("term"))
        .groupBy("term")
        .agg(counts)
    )
    g_stats = [
        _g_statistic(F.col("counts")[i], F.col("counts")[i + 1], *totals[i : i + 2])
        for i in range(0, len(class_filters), 2)
    ]
    scored = term_counts.select("term", F.array(*g_stats).alias("evidence")).filter(
        F.isnotnull("term")
    )
    max_g_stat = F.array_max("evidence")
    top_terms = (
        scored.filter(max_g_stat > _MIN_G_STATISTIC)
        .orderBy(max_g_stat.desc(), "term")
        .limit(limit)
        .toArrow()
    )
    masks = (
        flatten_list_array(top_terms["evidence"])[1].reshape(
            len(top_terms), len(targets), num_folds + 1
        )
        > _MIN_G_STATISTIC
    )
    return top_terms["term"].to_numpy(), np.moveaxis(masks, 0, -1)


def _g_statistic(
    positive: Column, negative: Column, total_positive: int, total_negative: int
) -> Column:
    """Return the G statistic of a term's class counts, or 0 if its positive rate does not exceed the base rate."""
    if not (total_positive and total_negative):
        return F.lit(0.0)
    doc_fraction = (positive + negative) / (total_positive + total_negative)
    contributions = [
        F.when(
            observed > 0,
            2 * observed * F.log(F.try_divide(observed, doc_fraction * total)),
        ).otherwise(0.0)
        for observed, total in ((positive, total_positive), (negative, total_negative))
    ]
    return F.when(
        positive > doc_fraction * total_positive, contributions[0] + contributions[1]
    ).otherwise(0.0)


def _predict_out_of_fold(
    features: Features, signs: np.ndarray, fold: np.ndarray, usable: np.ndarray
) -> np.ndarray:
    """Predict each row's probability using terms selected and weights fitted on the other folds."""
    probabilities = np.zeros(len(signs))
    for held_out, term_mask in enumerate(usable):
        weights = _fit_link(features, np.where(fold == held_out, 0, signs), term_mask)
        probabilities[fold == held_out] = sigmoid(features.logits(weights))[
            fold == held_out
        ]
    return probabilities


def _fit_link(features: Features, signs: np.ndarray, usable: np.ndarray) -> np.ndarray:
    """Fit elastic-net weights to +1/-1 labels, ignoring rows labelled 0. Terms excluded by ``usable`` keep weight 0."""
    mask = usable[features.terms]
    features, num_dense = (
        Features(features.rows[mask], features.terms[mask], features.dense),
        features.dense.shape[1],
    )
    ridge = np.repeat(
        [_RIDGE, _CHAIN_RIDGE, _RIDGE],
        [_OWN_COLUMNS, num_dense - _OWN_COLUMNS, len(usable)],
    )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, logit_grad = logistic_loss(signs * features.logits(weights))
        logit_grad *= signs
        smooth_abs = np.hypot(weights[num_dense:], _LASSO_SMOOTHING)
        term_grad = (
            np.bincount(features.terms, logit_grad[features.rows], len(usable))
            + _LASSO * weights[num_dense:] / smooth_abs
        )
        total_loss = loss + _LASSO * smooth_abs.sum() + ridge @ weights**2 / 2
        return (
            total_loss,
            np.concatenate([logit_grad @ features.dense, term_grad]) + ridge * weights,
        )

    return minimize(objective, num_dense + len(usable))
