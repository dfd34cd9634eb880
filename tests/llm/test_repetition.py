"""Tests for repetition metrics against a Python reference and for rules at their thresholds."""

import random
from collections import Counter

from barrelbook.llm.repetition import (
    METRICS,
    RepetitionRules,
    drop_repetitive,
    repetition_coverage,
    build_repetition_report,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_random_text,
    to_document_rows,
    split_on_whitespace,
)
from tests.support import assert_same_rows, get_physical_plan, records, to_sorted_tuples


def reference_measures(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    duplicate_lines = [line for i, line in enumerate(lines) if line in lines[:i]]
    metrics = {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_lines": len(lines),
        "n_dup_lines": len(duplicate_lines),
        "dup_line_chars": len("".join(split_on_whitespace(" ".join(duplicate_lines)))),
    }
    for n in range(2, 11):
        ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        counts, first_positions = Counter(ngrams), {
            ngram: i for i, ngram in reversed([*enumerate(ngrams)])
        }
        if n <= 4:
            duplicate_chars = [
                (count - 1) * len("".join(ngram)) for ngram, count in counts.items()
            ]
            metrics[f"top_{n}gram_chars"] = max(duplicate_chars, default=0)
            continue
        duplicate_positions = {
            i + k
            for i, ngram in enumerate(ngrams)
            if first_positions[ngram] < i
            for k in range(n)
        }
        metrics[f"dup_{n}gram_chars"] = sum(len(words[i]) for i in duplicate_positions)
        if n == 5:
            covered_positions = {
                i + k
                for i, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for k in range(5)
            }
            metrics["n_repeat_words"] = len(covered_positions)
    return [metrics[name] for name in METRICS]


def test_metrics_match_reference_without_shuffle(spark):
    rng = random.Random(1)
    fragments = ["a ", "bé ", "a\n", "#c\t", "\n", "\r\n", "<d>| "]
    rows = [
        (n, "".join(rng.choices(fragments[: 2 + n % 6], k=n))) for n in range(150)
    ] + make_edge_case_rows()
    report_df = build_repetition_report(documents(spark, rows))
    expected = [(doc_id, *reference_measures(text)) for doc_id, text in rows]
    assert_same_rows(report_df.select("doc_id", *METRICS), expected)
    assert "Exchange" not in get_physical_plan(report_df)


def test_ratio_equal_to_threshold_passes(spark):
    repeated_phrase = "a b c d e"
    rows = [
        (1, make_random_text(1, 9)),
        (2, make_random_text(2, 10)),
        (3, f"{repeated_phrase} {make_random_text(3, 40)} {repeated_phrase}"),
        (4, f"{repeated_phrase} {make_random_text(4, 39)} {repeated_phrase}"),
        (5, f"menu\n{make_random_text(5, 40)}\nmenu"),
        (6, None),
    ]
    report_df = build_repetition_report(documents(spark, rows))
    assert to_sorted_tuples(
        report_df.select("doc_id", "base_failed", "kept", "failed_rules")
    ) == [
        (1, True, False, ["n_words"]),
        (2, False, True, []),
        (3, False, True, []),
        (4, True, False, ["n_repeat_words"]),
        (5, False, False, ["n_dup_lines"]),
        (6, True, False, ["n_words"]),
    ]


def test_filter_returns_passing_rows_unchanged(spark):
    rows = [*make_edge_case_rows(), (1, "buy now " * 50)]
    filtered_df = drop_repetitive(documents(spark, rows), RepetitionRules(min_words=20))
    assert_same_rows(
        filtered_df,
        to_document_rows(
            row for row in rows[:-1] if len(split_on_whitespace(row[1])) >= 20
        ),
    )


def test_empty_input_returns_no_rows(spark):
    assert build_repetition_report(documents(spark, [])).collect() == []
    assert drop_repetitive(documents(spark, [])).collect() == []


def test_high_quality_documents_are_kept(spark, sample_dir):
    report = {
        row.doc_id: row for row in repetition_coverage(spark, sample_dir).collect()
    }
    high_quality_rows = [
        report[row["doc_id"]] for row in records(sample_dir, "labels") if row["quality"]
    ]
    eligible_rows = [row for row in high_quality_rows if row.n_words >= 10]
    assert sum(row.kept for row in eligible_rows) > 0.95 * len(eligible_rows)
