"""Test language identification: code lengths against a byte-level PPM reference, and held-out accuracy."""

import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from martloom.llm.jobs import document_languages
from martloom.llm.language import (
    fit_languages,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.support import make_corpus, random_text, read_sample_rows, table
from tests.support import records, rows

# Two synthetic languages with overlapping alphabets.
TRAINING_SAMPLES = [
    (lang, random_text(n, 40, alphabet))
    for lang, alphabet in [("aa", "abcdé"), ("bb", "cdxyz")]
    for n in range(5)
]
TRAINING_SAMPLES += [
    ("aa", "q"),
    ("aa", None),
    ("bb", ""),
    (None, "qqqq"),
    ("cc", None),
]


def reference_code_length(text: str, training_texts: list[str], order: int) -> float:
    context_counts = defaultdict(Counter)
    for sample in map(str.encode, training_texts):
        for pos, byte in enumerate(sample):
            for length in range(min(order, pos) + 1):
                context_counts[sample[pos - length : pos]][byte] += 1
    data, bits = text.encode(), 0.0
    for pos, byte in enumerate(data):
        excluded = set()
        for length in range(min(order, pos), -1, -1):
            if counts := context_counts.get(data[pos - length : pos]):
                total = sum(
                    count for symbol, count in counts.items() if symbol not in excluded
                ) + len(counts)
                bits += math.log2(total / (counts[byte] or len(counts)))
                if byte in counts:
                    break
                excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def labelled(spark):
    return table(spark, "lang string, text string", TRAINING_SAMPLES)


@pytest.mark.parametrize("order", [0, 4, 6])
def test_code_lengths_match_reference(spark, labelled, order):
    texts = [
        "a",
        "q",
        "never seen: 語",
        random_text(9, 30, "abcdé"),
        random_text(9, 30, "cdxyz"),
        "cd dc",
        TRAINING_SAMPLES[0][1],
    ]
    for row in records(
        identify_languages(make_corpus(spark, texts), fit_languages(labelled, order))
    ):
        bits = {
            lang: reference_code_length(
                row["text"],
                [text or "" for label, text in TRAINING_SAMPLES if label == lang],
                order,
            )
            for lang in ("aa", "bb")
        }
        assert row["lang_pred"] == min(bits, key=bits.get)
        assert row["code_bits"] == pytest.approx(min(bits.values()))
        assert row["score"] == pytest.approx(
            1 / (1 + 2 ** -abs(bits["aa"] - bits["bb"]))
        )


def test_pruned_model_respects_max_grams_and_texts_without_letters_are_undetermined(
    spark, labelled
):
    trees = fit_languages(labelled, max_grams=200)
    assert sum(len(tree.grams) for tree in trees.values()) <= 200
    documents = make_corpus(
        spark,
        [
            None,
            "",
            "12 + 3!",
            random_text(7, 100_000, "abcdé"),
            (9, "xyz zyx"),
            (9, "xyz zyx"),
        ],
    )
    predictions = rows(
        identify_languages(documents.withColumn("score", F.lit("old")), trees),
        "lang_pred",
        "score",
        "key",
    )
    assert [lang for lang, _, _ in predictions] == [
        "aa",
        "bb",
        "bb",
        "und",
        "und",
        "und",
    ]
    assert predictions[3:] == [("und", 0.0, "extra")] * 3
    assert rows(filter_by_language_score(documents, trees), "doc_id") == [
        (3,),
        (9,),
        (9,),
    ]
    assert identify_languages(make_corpus(spark, []), trees).isEmpty()


def test_filters_out_unseen_script_despite_high_score(spark, labelled):
    cyrillic = random_text(0, 40, "абвгде")
    trees = fit_languages(labelled)
    documents = make_corpus(
        spark, [cyrillic, f"{random_text(1, 200, 'cdxyz')} {cyrillic[:20]}", "Xyz!"]
    )
    assert all(
        score > 0.9 for (score,) in rows(identify_languages(documents, trees), "score")
    )
    assert rows(filter_by_language_score(documents, trees), "doc_id") == [(1,), (2,)]


def test_breaks_language_ties_alphabetically(spark):
    trees = fit_languages(
        table(spark, "lang string, text string", [("zz", "same"), ("yy", "same")])
    )
    assert rows(
        identify_languages(make_corpus(spark, ["same"]), trees), "lang_pred", "score"
    ) == [("yy", 0.5)]


def test_predicts_undetermined_without_training_data(spark, labelled):
    assert rows(
        identify_languages(
            make_corpus(spark, ["abc"]), fit_languages(labelled.limit(0))
        ),
        "lang_pred",
    ) == [("und",)]


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir, "documents")
    }
    held_out = [
        row for row in records(document_languages(spark, sample_dir)) if row["held_out"]
    ]
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id in labels if zlib.crc32(b"%d" % doc_id) % 5 == 0
    }
    assert sum(
        row["lang_pred"] == labels[row["doc_id"]] for row in held_out
    ) >= 0.98 * len(held_out)
