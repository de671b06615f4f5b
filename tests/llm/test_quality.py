"""Test that the ranker learns preferences and the threshold is at the requested quantile. Degraded texts are synthetic."""

import math
import shutil
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from martloom.llm import quality
from martloom.llm.jobs import document_quality
from tests.llm.support import make_corpus, random_text, read_sample_rows, table
from tests.support import rows

PAIRS = "winner_id long, loser_id long"
LABELS = "doc_id long, quality int"
RATED = "doc_id long, strength double"


def make_degraded_text(seed: int, noise_level: int) -> str:
    """Generate text in which ``noise_level`` out of every four words are uppercased and suffixed with ``!!``."""
    words = random_text(seed, 80).split()
    return " ".join(
        word.upper() + "!!" if pos % 4 < noise_level else word
        for pos, word in enumerate(words)
    )


def test_strength_difference_equals_preference_log_odds(spark):
    documents = make_corpus(spark, [make_degraded_text(0, 0), make_degraded_text(1, 4)])
    weights = quality.fit_ranker(
        documents,
        table(spark, PAIRS, [(0, 1)] * 300 + [(1, 0)] * 100 + [(0, 9), (None, 1)]),
    )
    (_, clean_strength), (_, degraded_strength) = rows(
        quality.rate(documents, weights), "doc_id", "strength"
    )
    assert clean_strength - degraded_strength == pytest.approx(math.log(3), abs=0.01)


def test_ranker_fit_on_adjacent_pairs_ranks_unseen_texts_and_scores_edge_cases(spark):
    documents = make_corpus(spark, [make_degraded_text(n, n % 5) for n in range(100)])
    weights = quality.fit_ranker(
        documents, table(spark, PAIRS, [(n, n + 1) for n in range(100) if n % 5 < 4])
    )
    unseen = [
        make_degraded_text(500 + noise_level, noise_level) for noise_level in range(5)
    ]
    rated = quality.rate(
        make_corpus(spark, [*unseen, None, "", unseen[0], random_text(0, 80_000)]),
        weights,
    )
    strengths = [strength for _, strength in rows(rated, "doc_id", "strength")]
    assert strengths[:5] == sorted(strengths[:5], reverse=True)
    assert (
        strengths[5] == strengths[6]
        and strengths[7] == strengths[0]
        and math.isfinite(strengths[8])
    )


def test_pairs_each_sampled_document_with_documents_of_opposite_label(spark):
    labels = table(
        spark,
        LABELS,
        [(doc_id, int(doc_id >= 10)) for doc_id in range(100)] + [(3, 0), (200, None)],
    )
    pairs = rows(
        quality.build_preference_pairs(labels, documents_per_grade=50, opponents=3)
    )
    assert all(winner >= 10 > loser for winner, loser in pairs)
    assert list(Counter(winner for winner, _ in pairs).values()) == [3] * 50
    assert list(Counter(loser for _, loser in pairs).values()) == [15] * 10


@pytest.mark.parametrize(
    "level, line", [(0.0, -0.5), (0.2, 1.5), (0.35, 2.5), (0.8, 6.0), (1.0, 10.5)]
)
def test_threshold_is_at_quantile_and_does_not_split_ties(spark, level, line):
    rated = table(
        spark, RATED, enumerate([0.0, 1.0, 2.0, 3.0, 3.0, 3.0, 3.0, 3.0, 9.0, 10.0])
    )
    assert quality.compute_strength_quantile(rated, level) == line


def test_quantile_includes_unlabelled_rows_and_threshold_maps_to_pass_score(spark):
    rated = table(spark, RATED, [(doc_id, float(doc_id)) for doc_id in range(10)])
    quantile = quality.find_best_threshold_quantile(
        rated, table(spark, LABELS, [(0, 0), (2, 0), (5, 1), (6, 1), (8, 0), (9, None)])
    )
    assert quantile == 0.4
    assert rated.filter("doc_id = 4").select(quality.quality_score(4.0, 0.7)).first()[
        0
    ] == pytest.approx(0.7)


def test_handles_empty_tables(spark):
    labels = table(spark, LABELS, [])
    weights = quality.fit_ranker(
        make_corpus(spark, ["text"]), quality.build_preference_pairs(labels)
    )
    rated = quality.rate(make_corpus(spark, []), weights)
    assert not weights.any() and rated.isEmpty()
    assert (
        quality.compute_strength_quantile(
            rated, quality.find_best_threshold_quantile(rated, labels)
        )
        == 0.0
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels = read_sample_rows(sample_dir, "labels")
    held_out = {
        row["doc_id"]: row["quality"]
        for row in labels
        if zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2
    }
    predictions = rows(document_quality(spark, sample_dir))
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, _, score, predicted in predictions
    )
    num_correct = sum(
        is_held_out and held_out.get(doc_id) == predicted
        for doc_id, is_held_out, _, predicted in predictions
    )
    assert num_correct >= 0.97 * len(held_out)

    flipped_labels = [
        row | {"quality": row["quality"] ^ (row["doc_id"] in held_out)}
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    shutil.copyfile(f"{sample_dir}/documents.parquet", tmp_path / "documents.parquet")
    assert rows(document_quality(spark, str(tmp_path))) == predictions
