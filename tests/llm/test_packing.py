"""Test that bin completion is optimal when its search finishes and that packing preserves every document's tokens."""

import os
import random
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martloom.llm.bin_completion import best_fit_decreasing, complete_bins
from martloom.llm.jobs import get_default_tokenizer_path, packed_sequences
from martloom.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from tests.llm.support import (
    make_corpus,
    random_text,
    read_sample_rows,
    table,
    with_clashing_columns,
)
from tests.support import records, rows

LENGTHS_SCHEMA = "doc_id long, piece int, length long"


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    @cache
    def solve(subset: frozenset) -> tuple[int, int]:
        """Return the minimum bin count for this subset of pieces and the minimum fill of the last bin."""
        candidates = []
        for last in subset:
            bins, fill = solve(subset - {last})
            fill += lengths[last]
            candidates.append(
                (bins, fill) if fill <= capacity else (bins + 1, lengths[last])
            )
        return min(candidates, default=(0, capacity))

    return solve(frozenset(range(len(lengths))))[0]


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> bytes:
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    ).tobytes()


def validate_sequences(pieces: list[dict], capacity: int) -> dict[int, int]:
    """Assert that no sequence has gaps, overlaps or overflow, and return the token count of each."""
    token_counts = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert (
            piece["offset"]
            == token_counts[piece["sequence_id"]]
            <= capacity - piece["length"]
        )
        token_counts[piece["sequence_id"]] += piece["length"]
    return token_counts


@given(
    st.lists(st.integers(1, 30) | st.integers(6, 14), max_size=10),
    st.sampled_from([30, 31]),
)
@settings(deadline=None, max_examples=200)
def test_completed_search_is_optimal(lengths, capacity):
    bins = complete_bins(lengths, capacity, 10**6)
    assert sorted(length for contents in bins for length in contents) == sorted(lengths)
    assert all(sum(contents) <= capacity for contents in bins)
    assert len(bins) == optimal_bin_count(lengths, capacity)


def test_search_beats_best_fit_and_falls_back_when_budget_is_exhausted():
    rng, lengths = random.Random(0), []
    for _ in range(500):
        pair = rng.randint(600, 760), rng.randint(600, 760)
        lengths += [*pair, 2048 - sum(pair)]
    best_fit_count = len(best_fit_decreasing(lengths, 2048))
    assert (
        len(complete_bins([5, 4, 4, 3, 2, 2], 10, 1000))
        == 2
        < len(best_fit_decreasing([5, 4, 4, 3, 2, 2], 10))
    )
    assert len(complete_bins(lengths, 2048, 0)) == best_fit_count
    bins = complete_bins(lengths, 2048, 150_000)
    assert len(bins) < best_fit_count
    assert sorted(length for contents in bins for length in contents) == sorted(lengths)


@pytest.mark.parametrize(
    "vocabulary, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_pieces_match_reference_tokens_for_edge_case_texts(spark, vocabulary, by_word):
    rng = random.Random(0)
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    fragments = [
        *"aSs'.,!? \n\t\x0b\x1c\x85 ́éΣİ語😀7<|",
        "'re",
        "<|endoftext|>",
        "word",
    ]
    texts = [
        None,
        "",
        random_text(0, 5000),
        *("".join(rng.choices(fragments, k=30)) for _ in range(400)),
    ]
    tokens_by_doc = defaultdict(bytes)
    for doc_id, piece, start, length, ids in rows(
        tokenize_and_split(
            make_corpus(spark, texts), tokenizer_path, 16, by_word=by_word
        )
    ):
        assert (start, length) == (16 * piece, len(ids) // 4) and 4 * start == len(
            tokens_by_doc[doc_id]
        )
        tokens_by_doc[doc_id] += ids
    tokenizer = Tokenizer.from_file(tokenizer_path)
    assert list(tokens_by_doc.values()) == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


def test_by_word_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError):
        tokenize_and_split(
            make_corpus(spark, []),
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
            by_word=True,
        )


def test_repacking_across_shards_recovers_unused_capacity_with_skewed_lengths(spark):
    rng = random.Random(0)
    lengths = [rng.randint(1, 60) for _ in range(2000)] + [25] * 1000
    pieces = with_clashing_columns(
        table(
            spark,
            LENGTHS_SCHEMA,
            [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
        )
    )
    packed = records(pack_pieces(pieces, 100, shard_pieces=300))
    assert sorted(piece["doc_id"] for piece in packed) == list(range(3000))
    assert len(validate_sequences(packed, 100)) == -(-sum(lengths) // 100)


def test_assembles_sequences_from_null_and_duplicate_rows(spark):
    documents = make_corpus(spark, [(1, "a b c"), (1, "a b c"), (None, None)])
    packed = pack_pieces(
        tokenize_and_split(documents, get_default_tokenizer_path(), 9), 9
    )
    (sequence,) = records(assemble_sequences(packed))
    assert (sequence["doc_ids"], sequence["offsets"]) == ([1, 1, None], [0, 4, 8])
    assert sequence["token_ids"] == 2 * reference_token_ids(
        Tokenizer.from_file(get_default_tokenizer_path()), "a b c"
    ) + bytes(4)


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert pack_pieces(
        tokenize_and_split(make_corpus(spark, []), get_default_tokenizer_path())
    ).isEmpty()
    with pytest.raises(ValueError):
        pack_pieces(table(spark, LENGTHS_SCHEMA, [(0, 0, 11)]), 10)


def test_job_matches_reference_on_sample_data(spark, tiny_dir):
    tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    expected = []
    for row in read_sample_rows(tiny_dir, "documents"):
        ids = reference_token_ids(tokenizer, row["text"])
        expected += [
            (row["doc_id"], pos // 4, zlib.crc32(ids[pos : pos + 8192]))
            for pos in range(0, len(ids), 8192)
        ]
    pieces = records(packed_sequences(spark, tiny_dir))
    assert sorted(
        (piece["doc_id"], piece["start"], piece["ids_crc32"]) for piece in pieces
    ) == sorted(expected)
    assert len(validate_sequences(pieces, 2048)) <= len(
        best_fit_decreasing([piece["length"] for piece in pieces], 2048)
    )
