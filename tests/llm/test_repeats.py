"""Repeat removal matches a brute-force count of all byte windows."""

import hashlib
import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martloom.llm.burrows_wheeler import (
    build_lcp_array,
    find_repeated_spans,
    build_suffix_array,
)
from martloom.llm.jobs import repeated_passages
from martloom.llm.repeats import remove_repeats
from tests.llm.support import make_corpus, random_text, read_sample_rows
from tests.support import records, rows

TEXT_LISTS = st.lists(
    st.lists(st.sampled_from([0, 1, 255]), max_size=40).map(bytes),
    min_size=1,
    max_size=6,
)


def windows(text: bytes, length: int) -> list[bytes]:
    return [text[start : start + length] for start in range(len(text) - length + 1)]


def remove_repeats_brute_force(
    texts: list[str | None], length: int
) -> list[tuple[list[dict], bytes]]:
    """Return the removed spans and the remaining bytes of each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(window for text in encoded for window in windows(text, length))
    results = []
    for text in encoded:
        repeat_mask = np.zeros(len(text), bool)
        for start, window in enumerate(windows(text, length)):
            if counts[window] > 1:
                repeat_mask[start : start + length] = True
        spans = [
            list(offsets)
            for is_repeat, offsets in groupby(range(len(text)), repeat_mask.__getitem__)
            if is_repeat
        ]
        removed = [{"start": offsets[0], "end": offsets[-1] + 1} for offsets in spans]
        results.append((removed, np.frombuffer(text, np.uint8)[~repeat_mask].tobytes()))
    return results


def assert_matches_brute_force(spark, texts, length, **options):
    actual = records(remove_repeats(make_corpus(spark, texts), length, **options))
    assert len(actual) == len(texts) and all(row["key"] == "extra" for row in actual)
    assert [
        (row["removed"], row["kept"]) for row in actual
    ] == remove_repeats_brute_force([row["text"] for row in actual], length)


@given(TEXT_LISTS, st.integers(1, 12))
@settings(deadline=None)
def test_suffix_and_lcp_arrays_match_brute_force_up_to_limit(passages, limit):
    symbols = np.array(
        [
            symbol
            for passage in passages
            for symbol in (*(byte + 1 for byte in passage), 0)
        ],
        np.uint16,
    )
    suffix_array = build_suffix_array(symbols, limit)
    prefixes = [
        (suffix := symbols[start:].tolist())[: min(suffix.index(0), limit)]
        for start in suffix_array
    ]
    assert prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert build_lcp_array(symbols[suffix_array - 1], limit).tolist() == [
        0,
        *expected_lcp,
        0,
    ]


@given(TEXT_LISTS, st.integers(1, 12), st.integers(1, 2))
@settings(deadline=None)
def test_repeated_spans_cover_exactly_the_repeated_windows(
    passages, length, copies_of_first
):
    copies = np.array([copies_of_first] + [1] * (len(passages) - 1))
    counts = Counter(
        window
        for text, num_copies in zip(passages, copies)
        for window in windows(text, length) * num_copies
    )
    spans = zip(*find_repeated_spans(passages, copies, length))
    assert {
        (index, offset)
        for index, start, end in spans
        for offset in range(start, end - length + 1)
    } == {
        (index, offset)
        for index, text in enumerate(passages)
        for offset, window in enumerate(windows(text, length))
        if counts[window] > 1
    }


def test_edge_case_rows_and_repeats_at_length_threshold(spark):
    shared = random_text(0, 80)[:200]
    too_short = random_text(1, 80)[:199]
    split_text = random_text(2, 80)[:240]
    texts = [
        None,
        "",
        "short",
        f"x{shared}y",
        f"z{shared}w",
        f"x{too_short}y",
        f"z{too_short}w",
        "q" * 200,
        "r" * 201,
    ]
    texts += [
        split_text,
        split_text[:120],
        split_text[120:],
        "é" + random_text(3, 50) + "ä",
        "è" + random_text(3, 50) + "ö",
        "ha " * 30_000,
    ]
    texts += [
        random_text(4, 30_000) + random_text(5, 4_000),
        random_text(5, 4_000),
        random_text(6, 60) + "|" + random_text(6, 60),
    ]
    texts += [
        (50, random_text(7, 60)),
        (50, random_text(7, 60)),
        (50, random_text(8, 60)),
        (None, random_text(9, 60) + shared),
    ]
    assert_matches_brute_force(spark, texts, 200)


def test_splitting_skewed_buckets_preserves_result(spark):
    rng = random.Random(0)
    original = random_text(0, 40)
    edits = [(rng.randrange(len(original)), rng.choice("XYZ")) for _ in range(150)]
    texts = [original[:offset] + letter + original[offset:] for offset, letter in edits]
    texts += ["".join(rng.choices("aaaaaaab", k=100)) for _ in range(20)]
    assert_matches_brute_force(spark, texts, 32, home_bytes=64)


def test_empty_corpus(spark):
    assert_matches_brute_force(spark, [], 200)


def test_rejects_length_below_one(spark):
    with pytest.raises(ValueError):
        remove_repeats(make_corpus(spark, []), 0)


def test_job_matches_brute_force_on_sample_data(spark, tiny_dir):
    documents = read_sample_rows(tiny_dir, "documents")
    sizes = [len(row["text"].encode()) for row in documents]
    assert rows(repeated_passages(spark, tiny_dir)) == sorted(
        (
            row["doc_id"],
            size,
            size - len(kept),
            len(removed),
            hashlib.sha256(kept).hexdigest(),
        )
        for row, size, (removed, kept) in zip(
            documents,
            sizes,
            remove_repeats_brute_force([row["text"] for row in documents], 200),
        )
    )
