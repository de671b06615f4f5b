"""Pack tokenised documents into training sequences, splitting only those that exceed the sequence length.

Pieces are hash-partitioned into shards, so each shard has the length distribution of the corpus. Each task packs
the piece lengths of one shard using bin completion. This leaves unused capacity in every shard, so a second pass
pools the least-filled sequences of many shards and repacks them.
"""

import struct
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martloom.llm.arrays import sizes_to_offsets
from martloom.llm.bin_completion import complete_bins
from martloom.llm.scratch import materialize_to_scratch
from martloom.llm.texts import split_batches, temp_column_name
from martloom.llm.token_ids import (
    ID_BYTES,
    WordEncoder,
    encode_texts,
    supports_word_encoding,
)

SEQUENCE_TOKENS = 2048
SHARD_PIECES = 16_384
SEARCH_STEPS_PER_PIECE = 100
_LOOSE_SEQUENCES, _POOLED_SHARDS = 64, 64
_PIECE_ORDER = ("doc_id", "piece")
_CHUNK_BYTES = 2**23


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Tokenise each text, append ``eos_id``, and split it into pieces of ``capacity`` tokens plus a remainder.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``token_ids``
    (little-endian uint32). A null or empty text yields one piece containing ``eos_id``. Rows are split
    independently, so duplicate rows produce duplicate pieces. The tokenizer file is read only on the driver.

    ``by_word`` encodes each distinct word once per task, which is many times faster. It requires a tokenizer that
    drops whitespace and never merges a word with trailing punctuation; other tokenizers raise ``ValueError``.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1.")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if by_word and not supports_word_encoding(tokenizer):
        raise ValueError("This tokenizer cannot be applied word by word.")
    eos_bytes = struct.pack("<I", eos_id)
    stride = capacity * ID_BYTES

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordEncoder(tokenizer) if by_word else partial(encode_texts, tokenizer)
        for batch in split_batches(batches, _CHUNK_BYTES):
            encoded = [ids.as_py() + eos_bytes for ids in encode(batch["text"])]
            splits = [
                (row, start)
                for row, ids in enumerate(encoded)
                for start in range(0, len(ids), stride)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take([row for row, _ in splits]),
                    "piece": pa.array(
                        [start // stride for _, start in splits], pa.int32()
                    ),
                    "token_ids": pa.array(
                        [encoded[row][start : start + stride] for row, start in splits],
                        pa.binary(),
                    ),
                }
            )

    texts = documents.select(
        "doc_id", F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
    )
    pieces = texts.mapInArrow(
        tokenize_batches,
        f"doc_id {dict(texts.dtypes)['doc_id']}, piece int, token_ids binary",
    )
    start = F.col("piece").cast("long") * capacity
    length = (F.length("token_ids") / ID_BYTES).cast("long")
    return pieces.select(
        "doc_id", "piece", start.alias("start"), length.alias("length"), "token_ids"
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    shard_pieces: int = SHARD_PIECES,
    steps_per_piece: int = SEARCH_STEPS_PER_PIECE,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence.

    Requires ``doc_id``, ``piece`` and ``length`` columns. Sequences have no gaps and at most ``capacity`` tokens.
    ``steps_per_piece`` limits the search for a tighter packing than best fit; every piece is packed regardless.
    Pieces of equal length are placed in order of ``doc_id`` and ``piece``. Raises ``ValueError`` if a length is
    null or outside the range 1 to ``capacity``.
    """
    id_col = temp_column_name()
    indexed = materialize_to_scratch(
        pieces.drop("sequence_id", "offset").withColumn(
            id_col, F.monotonically_increasing_id()
        )
    ).rows
    num_pieces, num_valid = indexed.agg(
        F.count("*"), F.count_if(F.col("length").between(1, capacity))
    ).first()
    if num_valid < num_pieces:
        raise ValueError(
            f"{num_pieces - num_valid} pieces do not have a length from 1 to {capacity}."
        )
    shard = F.pmod(F.xxhash64(id_col), F.lit(max(-(-num_pieces // shard_pieces), 1)))
    # Start with one sequence per piece.
    placements = indexed.select(
        F.col(id_col).alias("row"),
        *_PIECE_ORDER,
        "length",
        shard.alias("shard"),
        F.col(id_col).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
        F.lit(True).alias("loose"),
    )

    def repack(table: pa.Table) -> pa.Table:
        return _repack_sequences(table, capacity, steps_per_piece)

    placements = materialize_to_scratch(
        placements.groupBy("shard").applyInArrow(repack, placements.schema)
    ).rows
    pooled = placements.filter("loose").withColumn(
        "shard", F.floor(F.col("shard") / _POOLED_SHARDS)
    )
    placements = placements.filter("NOT loose").unionByName(
        pooled.groupBy("shard").applyInArrow(repack, placements.schema)
    )
    return indexed.join(
        placements.select(F.col("row").alias(id_col), "sequence_id", "offset"), id_col
    ).drop(id_col)


def _repack_sequences(table: pa.Table, capacity: int, steps_per_piece: int) -> pa.Table:
    """Repack complete sequences if that reduces their number, and flag the least-filled ones as ``loose``.

    A sequence's ID is the row ID of its first piece.
    """
    table = table.sort_by([(name, "descending") for name in _PIECE_ORDER])
    lengths = table["length"].to_pylist()
    row_ids = table["row"].to_numpy()
    sequence_ids, offsets = (
        table[name].to_numpy().copy() for name in ("sequence_id", "offset")
    )
    bins = complete_bins(lengths, capacity, steps_per_piece * len(lengths))
    if len(bins) < len(np.unique(sequence_ids)):
        indices_by_length = defaultdict(list)
        for i, length in enumerate(lengths):
            indices_by_length[length].append(i)
        for piece_lengths in bins:
            indices = [indices_by_length[length].pop() for length in piece_lengths]
            sequence_ids[indices], offsets[indices] = (
                row_ids[indices[0]],
                sizes_to_offsets(piece_lengths)[:-1],
            )

    sequence_idx = np.unique(sequence_ids, return_inverse=True)[1]
    least_filled = np.argsort(np.bincount(sequence_idx, lengths), kind="stable")[
        :_LOOSE_SEQUENCES
    ]
    updated_cols = {
        "sequence_id": sequence_ids,
        "offset": offsets,
        "loose": np.isin(sequence_idx, least_filled),
    }
    return pa.table(
        {name: updated_cols.get(name, table[name]) for name in table.column_names}
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``token_ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    ).alias("pieces")
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    ).alias("token_ids")
    grouped = packed.groupBy("sequence_id").agg(pieces)
    return grouped.select(
        "sequence_id",
        token_ids,
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
