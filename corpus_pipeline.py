"""From raw documents to packed training sequences.

Each stage takes a session, the previous stage's output, and the input data directory. Its result is materialized
to the shared scratch directory, so a failure never recomputes an earlier stage.

The first stage drops null and empty texts, and the second removes duplicate rows. Run alone, the other stages keep
these rows: an empty text has no contamination or PII and is packed as its end token. Extra columns pass
through all stages but the last, and empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.llm import decontamination, language, packing, pii, simhash
from martloom.llm.jobs import get_default_tokenizer_path, read_corpus_table
from martloom.llm.scratch import materialize_to_scratch
from martloom.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the documents' labels, and drop texts that clearly match no known language."""
    return language.filter_by_language_score(docs, language.fit_languages(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain half or more of a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``."""
    redacted = pii.redact(docs, pii.detect_pii(docs))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and split the documents, then pack the pieces into training sequences."""
    pieces = packing.tokenize_and_split(
        docs, get_default_tokenizer_path(), by_word=True
    )
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("token_ids")))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii_redaction", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each intermediate table is dropped once the next is written."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_table = None
    for _, stage in STAGES:
        table = materialize_to_scratch(stage(spark, docs, sf_dir))
        if previous_table:
            previous_table.drop()
        docs, previous_table = table.rows, table
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new Parquet folder for the sequences")
    arguments = parser.parse_args()
    packing.assemble_sequences(run(build_session(), arguments.data_dir)).write.parquet(
        arguments.output_dir
    )
