"""Tests for document keys and for joining results back to their source documents."""

from pyspark.sql import functions as F

from martloom.llm.texts import join_results, document_key
from tests.llm.support import make_corpus
from tests.support import rows


def test_document_keys_do_not_collide_for_distinct_texts_with_null_ids(spark):
    documents = spark.range(400_000).selectExpr(
        "bigint(null) AS doc_id", "concat('note ', id, ' of many') AS text"
    )
    assert documents.select(document_key()).distinct().count() == 400_000


def test_join_matches_duplicate_rows_but_not_other_texts_with_same_id(spark):
    documents = make_corpus(
        spark, [(None, "a"), (None, "b"), (1, "a"), (1, "a"), (1, "b"), (1, None)]
    )
    results = (
        documents.filter("text = 'a'")
        .select(document_key(), F.upper("text").alias("value"))
        .distinct()
    )
    assert rows(join_results(documents, results, "inner"), "doc_id", "value") == [
        (None, "A"),
        (1, "A"),
        (1, "A"),
    ]
