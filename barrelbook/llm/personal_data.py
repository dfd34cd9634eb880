"""Detect and mask personal data (PII) using rules and context patterns learned from the corpus.

Strict rules for email addresses, IP addresses, card numbers and phone numbers provide the seeds.
Each candidate identifier is linked to its surrounding words, or *patterns*, in a bipartite graph.
Confidence propagates from labelled values to their patterns, and from trusted patterns to values
that no rule matched, which in turn support more patterns (Agichtein and Gravano, "Snowball", 2000).
For example, if "call me on" is usually followed by a phone number, a local number after that
phrase is also detected, along with all its other occurrences.

The texts are scanned once. Each pass runs two joins and two aggregations over the graph.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelbook.llm.batches import map_records
from barrelbook.llm.documents import (
    ROW_KEY_SCHEMA,
    read_documents,
    row_key,
    sanitize_text,
    join_results,
    replace_text,
)
from barrelbook.llm.identifiers import (
    NON_PII_KIND,
    PII_KINDS,
    mask_spans,
    extract_mentions,
)
from barrelbook.llm.staging import Stage, staging
from barrelbook.session import reliable_checkpoint

_MENTION_SCHEMA = (
    f"{ROW_KEY_SCHEMA}, start int, end int, value string, shape string, "
    "rule_kind string, patterns array<string>"
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for pattern bootstrapping.

    A pattern's confidence for a given kind and shape is the total confidence of its distinct values
    of that kind and shape, divided by ``n_values + doubt``, where ``n_values`` counts all its
    distinct values and ``doubt`` is a smoothing term. A value inherits the confidence of its best
    pattern, so confidence decays with distance from the seeds over successive ``passes``.
    """

    passes: int = 3
    min_confidence: float = 0.6
    doubt: float = 2.0


class ExtractionResult(NamedTuple):
    """Detected ``spans`` by ``row_key`` (omitting rows with none) and the trusted ``patterns``."""

    spans: DataFrame
    patterns: DataFrame


def extract(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig | None = None,
) -> ExtractionResult:
    """Learn context patterns from the documents and extract PII spans.

    ``seeds`` can supply additional labelled examples, such as employee IDs, as ``value`` and
    ``kind`` columns. The kind ``harmless`` marks a negative example and is also used for dates.
    Seeds never suppress a span detected by a rule.
    """
    with staging(documents.sparkSession) as stage:
        texts = documents.select(row_key(), sanitize_text())
        mentions = stage(map_records(texts, _find_mentions, _MENTION_SCHEMA))
        all_seeds = mentions.select("value", F.col("rule_kind").alias("kind"))
        if seeds is not None:
            all_seeds = all_seeds.union(seeds.select("value", "kind"))
        all_seeds = all_seeds.dropna().groupBy("value").agg(F.min("kind").alias("kind"))
        edges = mentions.select(
            F.explode("patterns").alias("pattern"), "shape", "value"
        ).distinct()
        values, patterns = _propagate_labels(
            stage(edges), stage(all_seeds), bootstrap or BootstrapConfig(), stage
        )

        rule_mentions = mentions.withColumn("kind", F.col("rule_kind"))
        learned_mentions = mentions.filter("rule_kind IS NULL").join(
            values.select("value", "kind"), "value"
        )
        spans = rule_mentions.unionByName(learned_mentions).filter(
            F.col("kind") != NON_PII_KIND
        )
        span = F.struct(
            "start", "end", "kind", F.isnull("rule_kind").alias("is_learned")
        )
        spans = spans.groupBy("row_key").agg(
            F.array_sort(F.collect_set(span)).alias("spans")
        )
        return ExtractionResult(
            reliable_checkpoint(spans), reliable_checkpoint(patterns)
        )


def find_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig | None = None,
) -> DataFrame:
    """Return each document's PII ``spans``, sorted by position.

    Each span has ``start``, ``end`` (exclusive), ``kind`` and ``is_learned``, with offsets in code
    points. Spans of different kinds may overlap. Null and empty texts have no spans. Duplicate
    texts count once when learning patterns, but each gets an output row. Long texts are not
    truncated, extra columns are ignored, and empty input produces empty output.
    """
    spans = extract(documents, seeds, bootstrap).spans
    rows = documents.select(row_key()).join(spans, "row_key", "left")
    return rows.select("row_key.doc_id", F.coalesce("spans", F.array()).alias("spans"))


def mask_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig | None = None,
) -> DataFrame:
    """Replace each PII span in the documents with a tag such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's tag. Texts without spans, including nulls,
    are unchanged. Duplicate rows and all other columns are preserved regardless of column name,
    except that ``n_chars`` is updated to match the masked text.
    """
    with_spans = join_results(documents, extract(documents, seeds, bootstrap).spans)
    masked = mask_spans(
        F.when(F.isnotnull("spans"), sanitize_text("row.text")), F.col("spans")
    )
    return replace_text(with_spans, F.coalesce(masked, "row.text"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule match counts by kind, a hash of those matches, and all spans."""
    doc_spans = find_personal_data(read_documents(spark, data_dir))
    rule_spans = F.filter("spans", lambda span: ~span.is_learned)

    def count_rule_spans(kind: str) -> Column:
        return F.size(F.filter(rule_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    def format_spans(spans: Column) -> Column:
        def to_sortable_entry(span: Column) -> Column:
            text = F.concat_ws(":", span.kind, span.start, span.end).alias("text")
            return F.struct(
                F.array_position(F.lit(list(PII_KINDS)), span.kind), span.start, text
            )

        return F.array_join(
            F.array_sort(F.transform(spans, to_sortable_entry))["text"], ","
        )

    return doc_spans.select(
        "doc_id",
        *[count_rule_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS],
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(rule_spans)).cast("bigint").alias("n_learned"),
    )


def _find_mentions(rows: Iterator[tuple]) -> Iterator[tuple]:
    return ((key, *mention) for key, text in rows for mention in extract_mentions(text))


def _propagate_labels(
    edges: DataFrame, seeds: DataFrame, bootstrap: BootstrapConfig, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Propagate seed labels through the graph and return the labelled values and trusted patterns.

    Both have ``kind`` and ``confidence`` columns. Ties go to the alphabetically last kind.
    """
    if bootstrap.passes < 1:
        raise ValueError("Learning patterns takes at least one pass.")
    pattern_degrees = edges.groupBy("pattern").agg(F.count("*").alias("n_values"))
    unlabelled_edges = stage(edges.join(seeds, "value", "anti"))
    best_label = F.max(F.struct("confidence", "kind")).alias("best")
    # Round so that floating-point summation order does not decide borderline cases.
    confidence = F.round(F.col("support") / (F.col("n_values") + bootstrap.doubt), 9)
    values = seed_values = seeds.withColumn("confidence", F.lit(1.0))
    for _ in range(bootstrap.passes):
        grouped_edges = edges.join(values, "value").groupBy("pattern", "shape", "kind")
        scored = grouped_edges.agg(F.sum("confidence").alias("support")).join(
            pattern_degrees, "pattern"
        )
        scored = scored.withColumn("confidence", confidence).drop("support")
        patterns = stage(scored.filter(F.col("confidence") >= bootstrap.min_confidence))
        best_matches = (
            unlabelled_edges.join(patterns, ["pattern", "shape"])
            .groupBy("value")
            .agg(best_label)
        )
        learned_values = stage(best_matches.select("value", "best.*"))
        values = seed_values.unionByName(learned_values)
        if learned_values.isEmpty():
            break
    return values, patterns
