"""Tests for PII detection and masking. All addresses and numbers here are synthetic."""

import hashlib
import random
import re

import pytest

from barrelbook.llm.identifiers import extract_mentions, find_strict_spans
from barrelbook.llm.personal_data import (
    BootstrapConfig,
    extract,
    find_personal_data,
    mask_personal_data,
    personal_data_spans,
)
from tests.llm.corpus import documents, make_edge_case_rows, to_document_rows
from tests.support import assert_same_rows, create_dataframe, records

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_spans(text):
    for kind, pattern in PII_PATTERNS.items():
        for match in re.finditer(pattern, text or ""):
            digits = [int(char) for char in reversed(match[0]) if char.isdigit()]
            luhn_sum = sum(
                int(c)
                for i, digit in enumerate(digits)
                for c in str(digit * (1 + i % 2))
            )
            is_valid = {
                "email": True,
                "ip": kind == "ip" and max(map(int, match[0].split("."))) <= 255,
                "card": 16 <= len(digits) <= 19 and luhn_sum % 10 == 0,
                "phone": 8 <= len(digits) <= 15,
            }
            if is_valid[kind]:
                yield kind, *match.span()


def detect_learned_values(spark, texts, **options):
    detections = find_personal_data(
        documents(spark, enumerate(texts)), **options
    ).collect()
    spans = [
        (texts[row.doc_id], span)
        for row in detections
        for span in row.spans
        if span.is_learned
    ]
    return sorted((text[span.start : span.end], span.kind) for text, span in spans)


def test_strict_spans_match_reference_regexes():
    rng = random.Random(2)
    fragments = [
        *"a@.-+ (1é",
        "@x.y",
        "255",
        "256",
        "1.2.",
        "4111111111111111",
        "+4420",
        "0007",
    ]
    kinds = set()
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(14)))
        assert list(find_strict_spans(text)) == list(reference_spans(text)), text
        kinds |= {kind for kind, *_ in find_strict_spans(text)}
    assert kinds == set(PII_PATTERNS)


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "1.", "a@", "+1", "a-", "(at)"])
def test_extraction_does_not_hang_on_long_repetitive_input(unit):
    text = f"{unit * 100_000} é ann@mail.example"
    assert (len(text) - 16, len(text)) in [
        mention[:2] for mention in extract_mentions(text)
    ]


def test_bootstrapping_propagates_confidence_from_seeds_to_unseen_values(spark):
    local_numbers = [f"555-01{n:02d}" for n in range(12)]
    texts = [f"Please ring me on +44 20 7946 0{n:03d} today" for n in range(150)]
    texts += [f"Please ring me on {number} today" for number in local_numbers]
    texts += [f"Our hotline: {number}" for number in [*local_numbers, "555-0177"]]
    texts += [
        "Please ring me on 2024-03-01 today",
        "Order 123456 has shipped",
        "Also 555-0100.",
    ]
    first_pass = [
        (number, "phone")
        for number in sorted([*local_numbers, *local_numbers, "555-0100"])
    ]
    assert (
        detect_learned_values(spark, texts, bootstrap=BootstrapConfig(passes=1))
        == first_pass
    )
    assert detect_learned_values(spark, texts) == [*first_pass, ("555-0177", "phone")]


def test_learns_new_kind_from_custom_seeds_and_ignores_duplicate_evidence(spark):
    texts = [f"staff number EMP-{n:04d} joined" for n in range(8)]
    texts += ["dial +44 20 7946 0000"] * 50 + ["dial 555-0100"]
    seeds_df = create_dataframe(
        spark,
        "value string, kind string",
        [(f"EMP-{n:04d}", "staff") for n in range(6)],
    )
    learned_values = detect_learned_values(spark, texts, seeds=seeds_df)
    assert learned_values == [(f"EMP-{n:04d}", "staff") for n in range(8)]


def test_masking_changes_only_detected_spans(spark):
    masked_by_text = {
        "🛢 ann@mail.example, bob@mail.example": "🛢 [EMAIL], [EMAIL]",
        "at +10.20.30.40 or 4111 1111 1111 1111": "at [PHONE] or [CARD]",
        "4111 1111 1111 1112 and 1.2.3.256": "4111 1111 1111 1112 and 1.2.3.256",
    }
    doc_ids = (1, 1, None, 9008)
    rows = [(doc_id, text) for doc_id in doc_ids for text in masked_by_text]
    masked_df = mask_personal_data(documents(spark, rows + make_edge_case_rows()))
    assert_same_rows(
        masked_df,
        to_document_rows(
            [(i, masked_by_text[text]) for i, text in rows] + make_edge_case_rows()
        ),
    )


def test_edge_case_rows_have_no_spans(spark):
    spans_df = find_personal_data(documents(spark, make_edge_case_rows()))
    assert_same_rows(spans_df, [(doc_id, []) for doc_id, _ in make_edge_case_rows()])


def test_extract_returns_no_rows_for_empty_input(spark):
    assert [df.count() for df in extract(documents(spark, []))] == [0, 0]


def test_sample_report_lists_strict_spans_without_false_positives(spark, sample_dir):
    expected = []
    for row in records(sample_dir, "documents"):
        spans = list(reference_spans(row["text"]))
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            sum(span_kind == kind for span_kind, *_ in spans) for kind in PII_PATTERNS
        ]
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append((row["doc_id"], *counts, digest, serialized_spans, 0))
    assert_same_rows(personal_data_spans(spark, sample_dir), expected)
