"""Test PII detection by known formats and bootstrapped contexts. All addresses, numbers and handles are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martloom.llm.jobs import personal_data
from martloom.llm.pii import detect_pii, redact, with_pii_spans
from martloom.llm.pii_formats import find_mentions
from tests.llm.support import make_corpus, random_text, read_sample_rows, table
from tests.support import records, rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def reference_spans(text: str) -> list[tuple[int, int, str]]:
    spans = []
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.findall("[0-9]", match[0])[::-1]
            luhn_sum = sum(
                map(
                    int,
                    "".join(
                        str(int(digit) << pos % 2) for pos, digit in enumerate(digits)
                    ),
                )
            )
            valid = {
                "email": True,
                "ip": kind == "ip" and max(map(int, match[0].split("."))) <= 255,
                "card": 14 <= len(digits) <= 19 and luhn_sum % 10 == 0,
                "phone": 10 <= len(digits) <= 15,
            }
            spans += [(*match.span(), kind)] * valid[kind]
    return sorted(spans, key=lambda span: span[0])


@given(
    st.lists(
        st.sampled_from(
            [
                *"a@._+- ()é٣1",
                "a@b.c",
                "0255.",
                "256.",
                "1.2.3",
                "+1 555",
                "4111111111111111",
            ]
        )
    )
)
@settings(deadline=None, max_examples=500)
def test_known_formats_match_reference_patterns(fragments):
    text = "".join(fragments)
    assert [mention for mention in find_mentions(text) if mention[2]] == sorted(
        reference_spans(text)
    )


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "a.", "+1 ", "0" * 5000 + ".", "a@"])
def test_scans_long_repetitive_text_in_linear_time(unit):
    text = unit * (300_000 // len(unit)) + "; x@example.com"
    assert (len(text) - 13, len(text), "email") in find_mentions(text)


def test_bootstrapping_finds_identifiers_in_two_iterations_and_ignores_common_words(
    spark,
):
    texts = [
        f"{random_text(i, 3)} reach me at user{i}@example.com {random_text(-i, 3)}"
        for i in range(1, 13)
    ]
    texts += [
        f"{random_text(i, 3)} reach me at owl_{i}00 {random_text(i + 9, 3)}"
        for i in range(20, 25)
    ]
    texts += [f"{random_text(i + 20, 3)} my nick is owl_{i}00" for i in range(20, 25)]
    texts += [
        f"the box{i}@example.com and the {random_text(i, 1)} or the {random_text(i, 2)}"
        for i in range(9)
    ]
    cases = {
        "so my nick is heron_77": "so my nick is <IDENTIFIER>",
        "Ünder heron_77, no context.": "Ünder <IDENTIFIER>, no context.",
        "see the ISO-9001 norm": "see the ISO-9001 norm",
        "reach me at home": "reach me at home",
    }
    documents = make_corpus(spark, [*texts, *cases])
    detections = detect_pii(documents)
    assert [
        text
        for _, text in rows(redact(documents, detections), "doc_id", "text")[
            len(texts) :
        ]
    ] == list(cases.values())
    learned_contexts = {words for (words,) in rows(detections.patterns, "words")}
    assert {
        "reach me at",
        "my nick is",
    } <= learned_contexts and "the" not in learned_contexts
    assert ("my nick is",) not in rows(
        detect_pii(documents, max_turns=1).patterns, "words"
    )


def test_learns_context_from_seeds_but_not_from_duplicates_of_one_value(spark):
    texts = (
        [f"badge: KX-{i}00" for i in range(1, 6)]
        + ["mail a@example.com"] * 20
        + ["mail version_2"]
    )
    documents = make_corpus(spark, texts)
    seeds = table(spark, "value string", [(f"KX-{i}00",) for i in range(1, 5)])
    redacted = rows(
        redact(documents, detect_pii(documents, seeds)).select("text").distinct()
    )
    assert redacted == [
        ("badge: <IDENTIFIER>",),
        ("mail <EMAIL>",),
        ("mail version_2",),
    ]


def test_handles_edge_case_rows_and_overlapping_pii_types(spark):
    long_text = random_text(0, 80_000) + " "
    texts = [
        None,
        "",
        "😀 1.2.3.4@example.com!",
        long_text + "10.0.0.1",
        (8, "+1 555 010 9999"),
        (8, "clean"),
    ]
    documents = make_corpus(
        spark, [*texts, (None, "4111 1111 1111 1111"), (None, "4111 1111 1111 1111")]
    )
    detections = detect_pii(documents)
    annotated = records(with_pii_spans(documents, detections))
    spans = {
        row["text"]: [tuple(span.values()) for span in row["spans"]]
        for row in annotated
    }
    assert spans[None] == spans["clean"] == [] and spans[texts[2]] == [
        ("email", 2, 21, 1.0),
        ("ip", 2, 9, 1.0),
    ]
    redacted = redact(documents, detections)
    assert redacted.columns == documents.columns
    expected = [
        "<CARD>",
        "<CARD>",
        None,
        "",
        "😀 <EMAIL>!",
        long_text + "<IP>",
        "<PHONE>",
        "clean",
    ]
    assert [text for _, text in rows(redacted, "doc_id", "text")] == expected


def test_handles_empty_corpus(spark):
    assert with_pii_spans(
        make_corpus(spark, []), detect_pii(make_corpus(spark, []))
    ).isEmpty()


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    expected = []
    for row in read_sample_rows(sample_dir, "documents"):
        spans = reference_spans(row["text"])
        serialized = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        counts = [sum(span[2] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert rows(personal_data(spark, sample_dir)) == sorted(expected)


@pytest.mark.parametrize("filter_words", [1, 2**15])
def test_redaction_returns_each_row_once_regardless_of_filter_saturation(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr("martloom.llm.key_filter._MOST_WORDS", filter_words)
    clean = [None, "", "nothing", "nothing", "room 7"]
    documents = make_corpus(
        spark, [*clean, *(f"user{i}@example.com" for i in range(200))]
    )
    redacted = redact(documents, detect_pii(documents))
    assert redacted.columns == documents.columns
    assert rows(redacted, "doc_id", "text") == list(
        enumerate(clean + ["<EMAIL>"] * 200)
    )
