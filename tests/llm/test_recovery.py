"""Test that task retries do not change results and that scratch tables use the session's checkpoint directory."""

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa

from martloom.llm.arrays import sum_partial_counts, rebatch_by_group
from martloom.llm.packing import pack_pieces
from martloom.llm.repeats import remove_repeats
from martloom.llm.scratch import materialize_to_scratch
from tests.llm.support import make_corpus, random_text
from tests.llm.test_packing import validate_sequences
from tests.support import records, rows
from tests.test_task_failures import fail_first_task_attempt


def test_task_retry_does_not_create_false_duplicates(spark):
    texts = [random_text(0, 80), random_text(1, 80), random_text(1, 80)]
    deduplicated = remove_repeats(fail_first_task_attempt(make_corpus(spark, texts)))
    assert rows(deduplicated, "doc_id", "kept") == [
        (0, texts[0].encode()),
        (1, b""),
        (2, b""),
    ]


def test_packs_each_piece_once_after_task_retry(spark):
    pieces = spark.range(0, 40, numPartitions=2).selectExpr(
        "id AS doc_id", "0 AS piece", "5L AS length"
    )
    assert (
        list(
            validate_sequences(
                records(pack_pieces(fail_first_task_attempt(pieces), 10)), 10
            ).values()
        )
        == [10] * 20
    )


def test_scratch_table_is_written_to_checkpoint_dir_and_deleted_on_exit(spark):
    with materialize_to_scratch(spark.range(3)) as materialized:
        files = [
            Path(file.removeprefix("file://")) for file in materialized.inputFiles()
        ]
        assert all(
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and file.exists()
            for file in files
        )
    assert files and not files[0].parent.exists()


def test_rebatching_never_splits_groups():
    batches = [
        pa.record_batch({"group": values})
        for values in ([1, 1], [1], [1, 2, 3], [3], [4, 4], [5])
    ]
    tables = [
        table["group"].to_pylist() for table in rebatch_by_group(batches, "group")
    ]
    assert tables == [[1, 1, 1, 1, 2], [3, 3], [4, 4], [5]]


def test_partial_counts_sum_correctly_for_any_flush_threshold():
    rng = random.Random(0)
    key_batches = [rng.sample(range(12), 3) for _ in range(50)]
    for max_rows in (4, 30, 1000):
        totals = Counter()
        for batch in sum_partial_counts(
            (pa.table({"key": keys, "n": [1, 1, 1]}) for keys in key_batches), max_rows
        ):
            totals.update(dict(zip(*batch.to_pydict().values())))
        assert totals == Counter(key for keys in key_batches for key in keys)
