"""SimHash fingerprints, bit-sliced Hamming distances and groups match their reference implementations."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from martloom.llm import simhash
from martloom.llm.bit_slices import find_hamming_pairs
from martloom.llm.jobs import near_duplicates
from tests.llm.support import make_corpus, random_text, read_sample_rows, table
from tests.support import get_final_plan, rows


def compute_reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def compute_reference_groups(
    fingerprints: dict[int, int], radius: int
) -> dict[int, int]:
    groups = {node: node for node in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            groups[left] != groups[right]
            and ((fingerprints[left] ^ fingerprints[right]) % 2**64).bit_count()
            <= radius
        ):
            low, high = sorted((groups[left], groups[right]))
            groups = {
                node: low if group_id == high else group_id
                for node, group_id in groups.items()
            }
    return groups


def make_clustered_fingerprints(count: int) -> np.ndarray:
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(5)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        for _ in range(count)
    ]
    return np.array([rng.choice(centres) ^ mask for mask in flip_masks], np.uint64)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 20, 33])
def test_hamming_pairs_match_brute_force_within_each_bucket(radius):
    fingerprints = make_clustered_fingerprints(300)
    bucket_ends = np.repeat([1, 64, 70, 299, 300], [1, 63, 6, 229, 1])
    actual = [
        pair
        for left, right in find_hamming_pairs(fingerprints, bucket_ends, radius)
        for pair in zip(left, right)
    ]
    pairs = [(i, j) for i in range(300) for j in range(i + 1, bucket_ends[i])]
    assert sorted(actual) == [
        pair
        for pair in pairs
        if int(fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= radius
    ]


@pytest.mark.parametrize(
    "slice_rows, even_bucket_rows", [(8192, 1024), (7, 1024), (8192, 1e-6)]
)
def test_tiling_and_wider_bucket_keys_preserve_clusters(
    spark, monkeypatch, slice_rows, even_bucket_rows
):
    monkeypatch.setattr(simhash, "_EVEN_BUCKET_ROWS", even_bucket_rows)
    fingerprints = make_clustered_fingerprints(400).view(np.int64).tolist() + [
        (1 << bits) - 1 for bits in range(0, 64, 4)
    ]
    clusters_df = simhash.cluster_fingerprints(
        table(spark, "fingerprint long", zip(fingerprints)), 4, slice_rows
    )
    expected = compute_reference_groups(dict(zip(fingerprints, fingerprints)), 4)
    assert rows(clusters_df) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_fingerprints_match_reference_on_edge_case_texts(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "ÉCOLE a b\x1cc",
        "a b c",
        "A\x0bB\x0cC\rD",
        "a b c d e",
        "ha " * 20_000,
    ]
    actual = rows(make_corpus(spark, texts).select("doc_id", simhash.fingerprint()))
    assert [value % 2**64 for _, value in actual] == [
        compute_reference_fingerprint(text) for text in texts
    ]


def test_grouping_and_deduplication_with_null_and_duplicate_ids(spark):
    text = random_text(0, 3000)
    duplicate_text = random_text(1, 50)
    unique_text = random_text(2, 50)
    pairs = [
        (5, text),
        (3, text + " more"),
        (None, text.upper()),
        (8, None),
        (7, " "),
        (9, duplicate_text),
        (9, duplicate_text),
    ]
    documents = make_corpus(spark, [*pairs, (None, unique_text)])
    groups = rows(
        simhash.find_near_duplicate_groups(documents), "doc_id", "component_id"
    )
    assert groups == [
        (None, None),
        (None, 3),
        (3, 3),
        (5, 3),
        (7, 7),
        (8, 7),
        (9, 9),
        (9, 9),
    ]
    deduplicated_df = simhash.drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert rows(deduplicated_df, "doc_id", "text") == [
        (None, unique_text),
        (3, text + " more"),
        (7, " "),
        (9, duplicate_text),
    ]


def test_deduplication_shuffles_texts_once_and_breaks_ties_on_other_columns(
    spark, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    values = [(1, "same words", source, {"from": source}) for source in "cab"]
    deduplicated_df = simhash.drop_near_duplicates(
        table(spark, "doc_id int, text string, s string, m map<string,string>", values)
    )
    assert rows(deduplicated_df, "s") == [("a",)]
    between_join_and_window = (
        get_final_plan(deduplicated_df).partition("LeftSemi")[2].partition("Window")[0]
    )
    assert between_join_and_window and "Exchange" not in between_join_and_window


def test_empty_corpus(spark):
    assert simhash.find_near_duplicate_groups(make_corpus(spark, [])).isEmpty()


def test_job_matches_reference_on_sample_data(spark, tiny_dir):
    fingerprints = {
        row["doc_id"]: compute_reference_fingerprint(row["text"])
        for row in read_sample_rows(tiny_dir, "documents")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group_id)
        for doc_id, group_id in compute_reference_groups(fingerprints, 4).items()
    ]
    assert rows(near_duplicates(spark, tiny_dir)) == sorted(expected)
