"""Test that greedy string tiling matches a naive reference and that the seed join misses no pairs."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from martloom.llm.decontamination import (
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contamination,
)
from martloom.llm.jobs import benchmark_contamination
from martloom.llm.tiling import greedy_tiles
from tests.llm.support import make_corpus, random_text, read_sample_rows, table
from tests.support import records, rows

ITEMS_SCHEMA = "item_id long, text string"


def reference_tiles(pattern: list, text: list, min_length: int) -> list[tuple]:
    pattern, text, tiles = list(pattern), list(text), []
    while True:
        longest = (0, 0, 0)
        for pattern_start in range(len(pattern)):
            for text_start in range(len(text)):
                matches = [
                    a is not None and a == b
                    for a, b in zip(pattern[pattern_start:], text[text_start:])
                ]
                longest = max(
                    longest,
                    (pattern_start, text_start, [*matches, False].index(False)),
                    key=lambda tile: tile[2],
                )
        pattern_start, text_start, length = longest
        if length < min_length:
            return tiles
        pattern[pattern_start : pattern_start + length] = text[
            text_start : text_start + length
        ] = [None] * length
        tiles.append(longest)


@given(
    st.lists(st.sampled_from([1, 1, 1, -2]), max_size=45),
    st.lists(st.sampled_from([1] * 9 + [-2, -2, None]), max_size=60),
    st.integers(1, 5),
)
@settings(deadline=None, max_examples=200)
def test_running_karp_rabin_matches_naive_greedy_tiling(pattern, text, min_length):
    assert greedy_tiles(pattern, text, min_length) == reference_tiles(
        pattern, text, min_length
    )


def test_overlaps_match_all_pairs_tiling(spark):
    rng = random.Random(0)

    def random_words(count: int) -> list[str]:
        return ["which", "of", "these", "is"] * rng.randint(0, 1) + rng.choices(
            "abc", k=count
        )

    items = [random_words(rng.randint(1, 14)) for _ in range(25)]
    texts = [random_words(25) for _ in range(30)]
    coverages = [
        (
            doc_id,
            item_id,
            sum(length for _, _, length in reference_tiles(item, text, 4)) / len(item),
        )
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    ]
    benchmark = table(spark, ITEMS_SCHEMA, enumerate(map(" ".join, items)))
    overlaps = find_benchmark_overlaps(
        make_corpus(spark, map(" ".join, texts)), benchmark
    )
    assert rows(overlaps, "doc_id", "item_id", "coverage") == [
        row for row in coverages if row[2] >= 0.5
    ]


def test_locates_reordered_and_reformatted_item(spark):
    item = "Alpha beta gamma delta, it's one. Two three four five six."
    text = "Ünrelated: TWO three  four five six — and so — alpha beta gamma delta; it’s one"
    (overlap,) = records(
        find_benchmark_overlaps(
            make_corpus(spark, [text]), table(spark, ITEMS_SCHEMA, [(3, item)])
        )
    )
    assert overlap["coverage"] == 1.0
    assert [
        (tile["item_word"], text[tile["start"] : tile["end"]])
        for tile in overlap["tiles"]
    ] == [
        (0, "alpha beta gamma delta; it’s one"),
        (7, "TWO three  four five six"),
    ]


def test_handles_edge_case_rows_in_both_tables(spark):
    item = random_text(0, 20)
    repeated_prefix = " x ".join([" ".join(item.split()[:9])] * 50)
    items = table(
        spark,
        ITEMS_SCHEMA,
        [(2, item), (1, item), (1, item), (4, None), (5, "x"), (None, "ha " * 12)],
    )
    texts = [
        None,
        "",
        repeated_prefix,
        f"{random_text(1, 60_000)} {item}",
        "ha " * 20_000,
        (7, item),
        (7, item),
        (7, "clean"),
    ]
    documents = make_corpus(spark, texts)
    assert rows(
        flag_contamination(documents, items),
        "doc_id",
        "contaminated",
        "n_items",
        "item_id",
        "coverage",
    ) == [
        *[(doc_id, False, 0, None, 0.0) for doc_id in range(3)],
        (3, True, 2, 1, 1.0),
        (4, True, 1, None, 1.0),
        (7, False, 0, None, 0.0),
        *[(7, True, 2, 1, 1.0)] * 2,
    ]
    decontaminated = drop_contaminated(documents, items)
    assert decontaminated.columns == documents.columns
    assert rows(decontaminated, "doc_id") == [(0,), (1,), (2,), (7,)]


def test_handles_empty_tables(spark):
    assert rows(
        flag_contamination(
            make_corpus(spark, [random_text(0, 9)]), table(spark, ITEMS_SCHEMA, [])
        ),
        "contaminated",
    ) == [(False,)]
    assert flag_contamination(
        make_corpus(spark, []), table(spark, ITEMS_SCHEMA, [(0, random_text(0, 9))])
    ).isEmpty()


def test_job_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(row["text"]) for row in read_sample_rows(sample_dir, "benchmark")
    ]
    texts = {
        row["doc_id"]: normalize(row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    }
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in sorted(texts.items())
    ]
    assert (
        rows(benchmark_contamination(spark, sample_dir), "doc_id", "contaminated")
        == expected
    )
