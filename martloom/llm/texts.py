"""Helpers for processing document text in Arrow batches and joining the results back to the documents."""

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.llm.arrays import slices
from martloom.operators.joins import lookup_join

# Vectorized code uses tens of bytes of memory per byte of text, so Arrow batches are processed in chunks of this size.
CHUNK_BYTES = 2**18
_BYTES_PER_ROW = 64


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")


def document_key() -> Column:
    """Return a composite key of document ``id`` and text hash. The hash distinguishes null or duplicate IDs."""
    return F.struct(
        F.col("doc_id").alias("id"), F.xxhash64("text").alias("version")
    ).alias("key")


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def split_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``chunk_bytes`` bytes, or one oversized text. ``text`` must be non-null."""
    for batch in batches:
        for row_slice in slices(
            pc.binary_length(batch["text"]).to_numpy() + _BYTES_PER_ROW, chunk_bytes
        ):
            yield batch[row_slice]


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield ``(chunk, texts)`` pairs from batches with a binary ``text`` column."""
    return (
        (chunk, chunk["text"].to_pylist())
        for chunk in split_batches(batches, chunk_bytes)
    )


def map_texts(
    func: Callable[[list[bytes]], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column in an Arrow UDF, one chunk at a time."""

    @F.arrow_udf(result_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.record_batch({"text": texts})], chunk_bytes)
        return pa.concat_arrays([func(chunk_texts) for _, chunk_texts in chunks])

    return apply_in_chunks(text_bytes())


def join_results(
    documents: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``results`` back to the source documents. ``results`` must have at most one row per ``key``."""
    key_col = temp_column_name()
    keyed = documents.withColumn(key_col, document_key()).drop(
        *(name for name in results.columns if name != "key")
    )
    return lookup_join(
        keyed, results.withColumnRenamed("key", key_col), [key_col], how
    ).drop(key_col)


def doc_id_bucket(num_buckets: int) -> Column:
    """Return the CRC-32 of the ``doc_id`` string modulo ``num_buckets``, so other tools can reproduce the split."""
    return F.crc32(F.col("doc_id").cast("string")) % num_buckets
