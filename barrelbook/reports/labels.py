"""Reports on sheet row labels: cleaning, spelling suggestions and section assignment."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelbook.functions import labels
from barrelbook.operators.cells import in_quarter_sheet, extract_row_labels
from barrelbook.operators.sections import assign_by_heads, assign_by_rules
from barrelbook.operators.spelling import join_within_edit_distance
from barrelbook.operators.wide import with_label
from barrelbook.sources.tables import read_table

# Expected label by row number. Position-based section assignment relies on this layout.
EXPECTED_LABELS = {
    6: labels.PRODUCTION,
    7: labels.CRUDE_OIL,
    8: labels.NGLS,
    9: labels.FEEDSTOCKS,
    10: labels.IMPORTS,
    13: labels.EXPORTS,
}

# A label is common if it appears in at least two files and in at least 1/N of all files.
COMMON_LABEL_DIVISOR = 10
_DIRTY_LABEL_PATTERN = r"^\z|\[|^[ \t\n\r\xA0]|[ \t\n\r\xA0]\z"


def audit_label_cleaning(cells: DataFrame) -> DataFrame:
    """Clean each distinct raw label, flagging empty results and leftover notes or whitespace."""
    return (
        extract_row_labels(cells)
        .groupBy("raw_label")
        .agg(
            labels.clean_label("raw_label").alias("clean_label"),
            F.count("*").alias("cell_count"),
            F.count_distinct("scan_id").alias("file_count"),
        )
        .withColumn("needs_review", F.col("clean_label").rlike(_DIRTY_LABEL_PATTERN))
    )


def find_misplaced_rows(
    cells: DataFrame, expected: Mapping[int, str] = EXPECTED_LABELS
) -> DataFrame:
    """Return the rows of each quarterly sheet whose label differs from the expected one."""
    is_checked = (F.col("col_no") == 1) & F.col("row_no").isin(*expected)
    entry = F.when(is_checked, F.struct("row_no", "cell_text"))
    expected_map = F.map_from_arrays(
        F.lit(list(expected)), F.lit(list(expected.values()))
    )
    found_label = labels.clean_label(F.try_element_at("found", F.col("row_no")))
    return (
        cells.filter(in_quarter_sheet())
        .groupBy("scan_id")
        .agg(F.map_from_entries(F.collect_list(entry)).alias("found"))
        .select(
            "scan_id",
            "found",
            F.explode(expected_map).alias("row_no", "expected_label"),
        )
        .select("scan_id", "row_no", "expected_label", found_label.alias("found_label"))
        .filter(~F.equal_null("expected_label", "found_label"))
    )


def suggest_spellings(cells: DataFrame, max_distance: int = 2) -> DataFrame:
    """Suggest the closest common label within ``max_distance`` edits of each rare label.

    Matching is case-insensitive. Ties are broken by highest file count, then by code point order.
    """
    row_labels = extract_row_labels(cells)
    total_files = row_labels.agg(F.count_distinct("scan_id")).scalar()
    label_counts = row_labels.groupBy("label").agg(
        F.count_distinct("scan_id").alias("file_count"), F.lower("label").alias("text")
    )
    file_count = F.col("file_count")
    is_common = (file_count >= 2) & (file_count * COMMON_LABEL_DIVISOR >= total_files)
    common_labels = label_counts.filter(is_common).toDF(
        "suggestion", "popularity", "common_text"
    )
    best_match = F.min(F.struct("distance", -F.col("popularity"), "suggestion"))
    return (
        join_within_edit_distance(
            label_counts.filter(~is_common),
            common_labels,
            "text",
            "common_text",
            max_distance,
        )
        .groupBy("label", "file_count")
        .agg(best_match.alias("best"))
        .select("label", "best.suggestion", "best.distance", "file_count")
    )


def label_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every scanned row label with its cleaned form."""
    return audit_label_cleaning(read_table(spark, data_dir, "sheet_cells"))


def sheet_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report scanned sheets that position-based section assignment would mislabel."""
    return find_misplaced_rows(read_table(spark, data_dir, "sheet_cells"))


def label_spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest common spellings for rare row labels, which exact-match filters would miss."""
    return suggest_spellings(read_table(spark, data_dir, "sheet_cells"))


def section_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a section to each wide row using the position rules for its sheet's layout."""
    labeled_rows = with_label(read_table(spark, data_dir, "wide_rows"))
    assigned = assign_by_rules(
        labeled_rows, read_table(spark, data_dir, "section_rules")
    )
    return assigned.select("sheet_id", "row_pos", "rule_id", "category", "sub_category")


def section_carry_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each scanned row's section from the header above it, regardless of layout."""
    assigned = assign_by_heads(
        extract_row_labels(read_table(spark, data_dir, "sheet_cells"))
    )
    return assigned.select("scan_id", "row_no", "head_row", "category", "sub_category")
