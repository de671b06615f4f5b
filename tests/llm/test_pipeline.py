"""Test that every stage of the corpus pipeline takes effect. The texts and the email address are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from martloom.llm.jobs import get_default_tokenizer_path, read_corpus_table
from martloom.llm.scratch import materialize_to_scratch
from tests.llm.support import random_text
from tests.llm.test_packing import validate_sequences, reference_token_ids
from tests.support import records

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
BENCHMARK_ITEM = random_text(0, 20)


def write_corpus(data_dir, texts: list[str | None]) -> str:
    documents = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "xx" if doc_id % 2 else None,
            "n_chars": text and len(text) or 0,
        }
        for doc_id, text in enumerate(texts)
    ]
    pq.write_table(
        pa.Table.from_pylist(documents, DOCUMENTS_SCHEMA),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [0], "text": [BENCHMARK_ITEM]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    original = random_text(1, 3000)
    pii_text = random_text(2, 30) + " me@example.com"
    data_dir = write_corpus(
        tmp_path,
        [
            None,
            "1 2 3",
            original,
            original + " more",
            f"{random_text(3, 30)} {BENCHMARK_ITEM}",
            pii_text,
        ],
    )
    docs, doc_ids_by_stage = read_corpus_table(spark, data_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_to_scratch(stage(spark, docs, data_dir)).rows
        assert docs.toArrow().schema == DOCUMENTS_SCHEMA
        doc_ids_by_stage.append(sorted(row["doc_id"] for row in records(docs)))
    assert doc_ids_by_stage == [[2, 3, 4, 5], [2, 4, 5], [2, 5], [2, 5]]
    expected_texts = {2: original, 5: random_text(2, 30) + " <EMAIL>"}
    assert all(
        (row["text"], row["n_chars"])
        == (expected_texts[row["doc_id"]], len(row["text"]))
        for row in records(docs)
    )

    pieces = sorted(
        records(corpus_pipeline.run(spark, data_dir)),
        key=lambda piece: (piece["doc_id"], piece["piece"]),
    )
    tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    expected_ids = b"".join(
        reference_token_ids(tokenizer, text) for text in expected_texts.values()
    )
    assert b"".join(piece["token_ids"] for piece in pieces) == expected_ids
    assert len(validate_sequences(pieces, 2048)) == -(-len(expected_ids) // 8192)


def test_returns_empty_output_when_first_stage_drops_all_documents(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(tmp_path, [None, "", "42"])
    ).isEmpty()
