"""Quality filters based on repetition within a document.

Rolling hashes are computed for word n-grams of increasing length, from 2 to 10. An n-gram can only
repeat if its first n - 1 words do, so each pass checks only the candidates from the previous one.
No shuffle is needed. Default thresholds follow Rae et al., "Scaling Language Models" (2021).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelbook.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    make_sliced_udf,
)
from barrelbook.llm.documents import document_id, read_documents, sanitize_text
from barrelbook.llm.hashing import roll
from barrelbook.llm.words import EncodedWords, split_words

SYMBOLS = b"#*$%&|<>"
SHORT_NGRAMS = range(2, 5)
LONG_NGRAMS = range(5, 11)

COUNT_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
# Maximum allowed value of each metric, as a percentage of the document's word characters.
CHAR_LIMITS = {
    "dup_line_chars": 20,
    "top_2gram_chars": 20,
    "top_3gram_chars": 18,
    "top_4gram_chars": 16,
    "dup_5gram_chars": 15,
    "dup_6gram_chars": 14,
    "dup_7gram_chars": 13,
    "dup_8gram_chars": 12,
    "dup_9gram_chars": 11,
    "dup_10gram_chars": 10,
}
METRICS = (*COUNT_METRICS, *CHAR_LIMITS)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds a document must meet. Ratios are percentages, and limits are inclusive."""

    min_words: int = 10
    repeat_words: int = 20
    dup_lines: int = 30
    char_limits: Mapping[str, int] = field(default_factory=CHAR_LIMITS.copy)

    def broken(self, metrics: Column) -> dict[str, Column]:
        """Map each metric that has a rule to a column that is true when the rule is violated."""

        def exceeds(numerator: str, percent: int, denominator: str) -> Column:
            return 100 * metrics[numerator] > percent * metrics[denominator]

        return {
            "n_words": metrics["n_words"] < self.min_words,
            "n_repeat_words": exceeds("n_repeat_words", self.repeat_words, "n_words"),
            "n_dup_lines": exceeds("n_dup_lines", self.dup_lines, "n_lines"),
            **{
                name: exceeds(name, limit, "word_chars")
                for name, limit in self.char_limits.items()
            },
        }


def build_repetition_report(
    documents: DataFrame, rules: RepetitionRules | None = None
) -> DataFrame:
    """Return each document's metrics and rule results. Words are split on ASCII whitespace.

    * ``n_words``, ``word_chars``, ``n_symbols`` and ``n_lines`` (excluding blank lines).
    * ``n_dup_lines`` and ``dup_line_chars``: lines that duplicate an earlier line.
    * ``n_repeat_words``: words covered by any repeated 5-gram, including its first occurrence.
    * ``top_<n>gram_chars``: the highest character total of any one short n-gram, summed over its
      occurrences after the first.
    * ``dup_<n>gram_chars``: characters covered by n-grams that duplicate an earlier one.
    * ``base_failed``: true if the document has too few words or too many repeated words.
    * ``failed_rules``: the metrics that violate their rule; ``kept`` is true if there are none.

    Null and empty texts have all-zero metrics and fail as too short. Duplicate rows are preserved.
    Long texts are not truncated, other columns are ignored, and empty input gives empty output.
    """
    violations = (rules or RepetitionRules()).broken(F.col("measures"))
    failed_rules = F.array_compact(
        F.array(*[F.when(violated, name) for name, violated in violations.items()])
    )
    return documents.select(document_id(), _metrics_column().alias("measures")).select(
        "doc_id",
        *[f"measures.{name}" for name in METRICS],
        (violations["n_words"] | violations["n_repeat_words"]).alias("base_failed"),
        (F.size(failed_rules) == 0).alias("kept"),
        failed_rules.alias("failed_rules"),
    )


def drop_repetitive(
    documents: DataFrame, rules: RepetitionRules | None = None
) -> DataFrame:
    """Filter to documents that pass ``build_repetition_report``, preserving columns of any name."""
    return documents.where(
        ~F.greatest(*(rules or RepetitionRules()).broken(_metrics_column()).values())
    )


def repetition_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the default rules."""
    report = build_repetition_report(read_documents(spark, data_dir))
    leading_columns = ["doc_id", *COUNT_METRICS[:-1], "base_failed", "kept"]
    return report.select(*leading_columns, *report.drop(*leading_columns).columns)


def _metrics_column() -> Column:
    schema = ", ".join(f"{name} bigint" for name in METRICS)
    return make_sliced_udf(_measure_texts, schema)(sanitize_text())


def _measure_texts(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    row_indices = offsets_to_parent_indices(words.offsets)
    lengths = words.lengths()
    char_offsets = lengths_to_offsets(lengths)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(values)[words.offsets])

    def build_coverage_mask(starts: np.ndarray, n: int) -> np.ndarray:
        is_covered = np.zeros(len(lengths), bool)
        for shift in range(n):
            is_covered[starts + shift] = True
        return is_covered

    metrics = {"n_words": np.diff(words.offsets), "word_chars": sum_per_text(lengths)}
    for n, starts, ngram_ids, is_duplicate in _find_repeated_ngrams(words, row_indices):
        duplicate_starts = starts[is_duplicate]
        if n in SHORT_NGRAMS:
            char_counts = (
                char_offsets[duplicate_starts + n] - char_offsets[duplicate_starts]
            )
            totals = np.bincount(ngram_ids[is_duplicate], char_counts)
            metrics[f"top_{n}gram_chars"] = top_chars = np.zeros(len(texts))
            np.maximum.at(
                top_chars,
                row_indices[duplicate_starts],
                totals[ngram_ids[is_duplicate]],
            )
        else:
            metrics[f"dup_{n}gram_chars"] = sum_per_text(
                build_coverage_mask(duplicate_starts, n) * lengths
            )
        if n == LONG_NGRAMS[0]:
            metrics["n_repeat_words"] = sum_per_text(build_coverage_mask(starts, n))
    byte_metrics = np.array(
        [_compute_byte_metrics(data) for data in texts.cast(pa.binary()).to_pylist()]
    )
    (
        metrics["n_symbols"],
        metrics["n_lines"],
        metrics["n_dup_lines"],
        metrics["dup_line_chars"],
    ) = byte_metrics.T
    return pa.StructArray.from_arrays(
        [metrics[name].astype(np.int64) for name in METRICS], METRICS
    )


def _find_repeated_ngrams(
    words: EncodedWords, row_indices: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each n with its repeated n-grams' starts, ids and a mask of non-first occurrences."""
    word_hashes = words.hashes()
    starts = np.arange(len(row_indices))
    hashes = roll(row_indices.astype(np.uint64), word_hashes)
    for n in (*SHORT_NGRAMS, *LONG_NGRAMS):
        in_bounds = starts + n <= words.offsets[row_indices[starts] + 1]
        starts = starts[in_bounds]
        hashes = roll(hashes[in_bounds], word_hashes[starts + n - 1])
        # Ids are assigned in order of first appearance, so a new n-gram raises the running maximum.
        ngram_ids, _ = pd.factorize(hashes)
        is_duplicate = np.diff(np.maximum.accumulate(ngram_ids), prepend=-1) == 0
        has_repeats = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[has_repeats]
        hashes = hashes[has_repeats]
        yield n, starts, ngram_ids[has_repeats], is_duplicate[has_repeats]


def _compute_byte_metrics(data: bytes) -> tuple[int, int, int, int]:
    """Count symbols, non-blank lines, duplicate lines and word characters in duplicate lines."""
    line_counts = Counter(line for line in data.split(b"\n") if line.strip())
    dup_line_chars = sum(
        (count - 1) * len(b"".join(line.split()).decode())
        for line, count in line_counts.items()
        if count > 1
    )
    n_symbols = len(data) - len(data.translate(None, SYMBOLS))
    return (
        n_symbols,
        line_counts.total(),
        line_counts.total() - len(line_counts),
        dup_line_chars,
    )
