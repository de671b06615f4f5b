"""The classifier chain learns dependent categories and generalises to unseen rows. The toxic words here are made up."""

from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from martloom.llm import toxicity
from martloom.llm.jobs import read_corpus_table, toxic_documents
from martloom.llm.logistic import minimize
from martloom.llm.toxicity import classify, fit_chain
from tests.llm.support import make_corpus, random_text, read_sample_rows, table
from tests.support import records, rows

CATEGORIES = ["insult", "threat", "toxic"]
LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"
# Low-quality sample documents are garbled prose, which can keep its toxic label after losing every toxic word.
LEARNABLE_LABEL_FILTER = "NOT (toxic = 1 AND quality = 0)"


def make_labelled_comment(seed: int) -> tuple[str, tuple[bool, bool, bool]]:
    insult, threat = seed % 3 == 0, seed % 5 == 0
    return random_text(seed, 20) + " Zorbly" * insult + " squash!" * threat, (
        insult,
        threat,
        insult or threat,
    )


@pytest.fixture(scope="module")
def chain(spark):
    labels = [
        (doc_id, *map(int, make_labelled_comment(doc_id)[1])) for doc_id in range(300)
    ]
    labels += [
        labels[0],
        (300, None, None, 1),
        (301, None, None, None),
        (None, 1, 1, 1),
        (999, 1, 1, 1),
    ]
    documents = make_corpus(
        spark, [make_labelled_comment(doc_id)[0] for doc_id in range(302)]
    )
    return fit_chain(documents, table(spark, LABELS_SCHEMA, labels), CATEGORIES)


def test_minimize_converges_on_ill_conditioned_problem():
    scales = np.array([1000.0, 1.0, 0.01])
    optimum = np.array([1.0, -2.0, 30.0])
    solution = minimize(
        lambda x: (scales @ (x - optimum) ** 2, 2 * scales * (x - optimum)), 3
    )
    assert solution == pytest.approx(optimum, abs=1e-3)


def test_predicts_all_categories_on_unseen_texts(spark, chain):
    unseen = [make_labelled_comment(seed) for seed in range(1000, 1060)]
    predictions = rows(
        classify(make_corpus(spark, [text for text, _ in unseen]), chain),
        "doc_id",
        *CATEGORIES,
    )
    assert [row[1:] for row in predictions] == [labels for _, labels in unseen]


def test_probabilities_propagate_to_later_classifiers(chain):
    insult = [make_labelled_comment(3)[0].encode()]
    ablated_weights = np.append(chain.links[0][:2], np.zeros(len(chain.vocabulary)))
    (baseline,) = chain.probabilities(insult).to_pylist()
    (ablated,) = (
        replace(chain, links=(ablated_weights, *chain.links[1:]))
        .probabilities(insult)
        .to_pylist()
    )
    assert (
        ablated["insult"] < 0.5 < baseline["insult"]
        and ablated["toxic"] < baseline["toxic"]
    )


def test_later_classifiers_train_on_out_of_fold_probabilities(spark, monkeypatch):
    # Each positive shares its only predictive token with one other row. A model learns it only if trained on both.
    texts = [
        f"{doc_id:03} " + f"x{doc_id // 2:02}" * (doc_id < 30) for doc_id in range(600)
    ]
    labels = table(
        spark,
        "doc_id long, first int, second int",
        [(n, int(n < 30), int(n < 30)) for n in range(600)],
    )
    monkeypatch.setattr(
        toxicity, "_fit_link", fit_link_spy := Mock(wraps=toxicity._fit_link)
    )
    chain = fit_chain(make_corpus(spark, texts), labels, ["first", "second"])
    features, signs, _ = fit_link_spy.call_args.args
    assert features.dense[signs > 0, -1].max() < 0.2
    assert (
        min(
            chain.probabilities([text.encode() for text in texts[:30]])
            .field("first")
            .to_pylist()
        )
        > 0.8
    )


def test_scores_edge_case_rows(spark, chain):
    texts = [
        None,
        "",
        random_text(0, 80_000),
        (7, make_labelled_comment(3)[0]),
        (7, make_labelled_comment(3)[0]),
        (None, "語"),
    ]
    predictions = rows(
        classify(make_corpus(spark, texts).withColumn("toxic", F.lit("old")), chain),
        "doc_id",
        "toxic",
        "key",
    )
    assert predictions == [
        (doc_id, doc_id == 7, "extra") for doc_id in (None, 0, 1, 2, 7, 7)
    ]
    assert classify(make_corpus(spark, []), chain).isEmpty()


def test_nothing_is_flagged_without_labels(spark):
    documents = make_corpus(spark, [make_labelled_comment(0)[0]])
    assert rows(
        classify(
            documents, fit_chain(documents, table(spark, LABELS_SCHEMA, []), CATEGORIES)
        ),
        "toxic",
    ) == [(False,)]


def test_held_out_precision_and_recall_on_sample_data(spark, data_root):
    documents, labels = (
        read_corpus_table(spark, f"{data_root}/sf0.1", name)
        for name in ("documents", "labels")
    )
    chain = fit_chain(documents, labels.filter("doc_id % 4 > 0"), ["toxic"])
    held_out_labels = labels.filter(f"doc_id % 4 = 0 AND {LEARNABLE_LABEL_FILTER}")
    held_out_df = documents.join(
        held_out_labels.selectExpr("doc_id", "toxic = 1 AS truth"), "doc_id"
    )
    outcomes = rows(classify(held_out_df, chain), "truth", "toxic")
    true_positives = outcomes.count((True, True))
    assert true_positives >= 0.9 * (true_positives + outcomes.count((True, False)))
    assert true_positives >= 0.95 * (true_positives + outcomes.count((False, True)))


def test_job_scores_every_document(spark, sample_dir):
    predictions = {
        row["doc_id"]: row["toxic"]
        for row in records(toxic_documents(spark, sample_dir))
    }
    labels = records(
        read_corpus_table(spark, sample_dir, "labels").filter(LEARNABLE_LABEL_FILTER)
    )
    assert len(predictions) == len(read_sample_rows(sample_dir, "documents"))
    assert sum(
        predictions[row["doc_id"]] == row["toxic"] for row in labels
    ) >= 0.98 * len(labels)
