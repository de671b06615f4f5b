"""Job entry points for the LLM operators. Each takes a session and a data directory and returns per-row results.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``), ``labels`` (``doc_id``, ``quality``, ``toxic``),
``benchmark`` (``item_id``, ``text``) and ``embeddings`` (``vec_id``, ``embedding``), each as ``NAME.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.llm import (
    decontamination,
    language,
    packing,
    pii,
    quality,
    repeats,
    simhash,
    toxicity,
)
from martloom.llm.neighbour_graph import build_graph
from martloom.llm.neighbour_search import search_to_recall
from martloom.llm.scratch import materialize_to_scratch
from martloom.llm.texts import doc_id_bucket, text_bytes

TOKENIZER_FILE = "word_bpe_49k.json"
QUALITY_PASS_SCORE = 0.7


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def get_default_tokenizer_path() -> str:
    """Return the path of the word-level vocabulary, based on the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag toxic documents using a classifier chain over two labels: spam (quality 0), then toxic."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    chain = toxicity.fit_chain(
        documents, labels.withColumn("spam", F.col("quality") == 0), ["spam", "toxic"]
    )
    return toxicity.classify(documents, chain).select(
        "doc_id", "toxic", "toxic_score", "spam_score"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a hash of those with a known format."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    documents = read_corpus_table(spark, data_dir, "documents")
    return pii.with_pii_spans(documents, pii.detect_pii(documents)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.FORMATS
        ),
        F.sha2(serialize_spans(filter_spans(*pii.FORMATS)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 200-byte substrings and return per-document removal counts and a hash of the remaining text."""
    return repeats.remove_repeats(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        F.length(text_bytes()).cast("long").alias("n_bytes"),
        (F.length(text_bytes()) - F.length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, *, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each row whose id is divisible by ``query_every``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % query_every == 0)
    return search_to_recall(build_graph(embeddings), embeddings, queries, k).found


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order, and report the match."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contamination(
        documents.select("doc_id", "text"), benchmark
    ).drop("text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 80% of documents. The rest are ``held_out`` for evaluation."""
    documents = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", doc_id_bucket(5) == 0
    )
    trees = language.fit_languages(documents.filter("NOT held_out"))
    return language.identify_languages(documents, trees).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on 75% of the labels. The rest are ``held_out``."""
    held_out = (doc_id_bucket(4) == 2).alias("held_out")
    documents = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    weights = quality.fit_ranker(documents, quality.build_preference_pairs(labels))
    rated = materialize_to_scratch(
        quality.rate(documents, weights).select("doc_id", "strength")
    ).rows
    threshold = quality.compute_strength_quantile(
        rated, quality.find_best_threshold_quantile(rated, labels)
    )
    score = quality.quality_score(threshold, QUALITY_PASS_SCORE)
    predicted = (score >= QUALITY_PASS_SCORE).cast("int")
    return rated.select(
        "doc_id", held_out, score.alias("score"), predicted.alias("predicted")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum instead of tokens."""
    documents = read_corpus_table(spark, data_dir, "documents")
    pieces = packing.tokenize_and_split(
        documents, get_default_tokenizer_path(), by_word=True
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )
