"""Reports that compare each of a feed's scanned files with its earlier releases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barrelbook.functions.labels import clean_label
from barrelbook.functions.quarters import configured_mark, key_of_header
from barrelbook.operators.cells import (
    cell_quantity,
    in_quarter_sheet,
    is_data_cell,
    is_header_cell,
    is_label_cell,
    extract_quarter_headers,
    extract_row_labels,
)
from barrelbook.operators.skew import skew_aware_join
from barrelbook.operators.timeline import Timeline, preceding_max, previous_row
from barrelbook.session import reliable_checkpoint
from barrelbook.sources.tables import read_table

RELEASE_ORDER = ("modified_at", "scan_id")


def replay_watermarks(
    feeds: DataFrame, files: DataFrame, cells: DataFrame
) -> DataFrame:
    """Compute the feed's watermark before each file, and whether the file advances it.

    If a feed's configured watermark cannot be parsed, none of its files are accepted.
    """
    latest_quarters = (
        extract_quarter_headers(cells)
        .groupBy("scan_id")
        .agg(
            F.max("quarter_key").alias("newest_quarter"),
            F.max_by("header_text", F.struct("quarter_key", -F.col("col_no"))).alias(
                "newest_header"
            ),
        )
    )
    feed_config = feeds.select("feed_id", "latest_quarter")
    releases = skew_aware_join(
        files, feed_config, "feed_id", spread_by=["scan_id"], how="left"
    )
    releases = releases.join(latest_quarters, "scan_id", "left")
    initial_watermark = configured_mark("latest_quarter")
    prior_watermark = F.when(
        initial_watermark.isNotNull(), F.greatest(initial_watermark, "reached")
    )
    is_accepted = F.coalesce(
        F.col("newest_quarter") > F.col("mark_before"), F.lit(False)
    )
    return (
        Timeline(files, ["feed_id"], RELEASE_ORDER)
        .annotate(releases, reached=preceding_max("newest_quarter"))
        .select(
            "scan_id",
            "feed_id",
            "newest_quarter",
            "newest_header",
            prior_watermark.alias("mark_before"),
        )
        .withColumn("accepted", is_accepted)
    )


def detect_schema_drift(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the quarters and labels added or removed between a feed's consecutive files.

    Each item is joined to both file pairs it takes part in, with the previous and the next file.
    An item present in only one file of a pair is reported as drift.
    """
    file_pairs = (
        Timeline(files, ["feed_id"], RELEASE_ORDER)
        .annotate(
            _filter_files_with_quarter_sheet(files, cells),
            before=previous_row("scan_id"),
        )
        .filter(F.isnotnull("before"))
        .select(
            F.col("scan_id").alias("later"), F.col("before.scan_id").alias("earlier")
        )
        .withColumn("scan_id", F.explode(F.array("later", "earlier")))
    )
    item = F.when(is_header_cell(), key_of_header("cell_text")).otherwise(
        clean_label("cell_text")
    )
    items = cells.filter(
        in_quarter_sheet() & (is_header_cell() | is_label_cell())
    ).select(
        "scan_id",
        F.when(is_header_cell(), "quarter").otherwise("label").alias("item_kind"),
        item.alias("item"),
    )
    is_later = F.col("scan_id") == F.col("later")
    return (
        items.filter(F.isnotnull("item"))
        .join(file_pairs, "scan_id")
        .groupBy("later", "earlier", "item_kind", "item")
        .agg(
            F.bool_or(is_later).alias("in_later"),
            F.bool_or(~is_later).alias("in_earlier"),
        )
        .filter("in_later <> in_earlier")
        .select(
            F.col("later").alias("scan_id"),
            F.col("earlier").alias("previous_scan_id"),
            "item_kind",
            "item",
            F.when(F.col("in_later"), "added").otherwise("removed").alias("drift"),
        )
    )


def find_revised_figures(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the figures that differ between each feed's two latest files.

    Rows are matched by label and occurrence number, and columns by quarter, so inserted rows and
    dropped years do not misalign the comparison. Rows and quarters in only one file are excluded.
    """
    recency_rank = F.row_number().over(
        Window.partitionBy("feed_id").orderBy(*map(F.desc, RELEASE_ORDER))
    )
    # Spark applies the limit of two files per feed within each task, before the shuffle.
    latest_files = reliable_checkpoint(
        _filter_files_with_quarter_sheet(files, cells)
        .select("scan_id", "feed_id", recency_rank.alias("age"))
        .filter("age <= 2")
    )
    cells = cells.filter(in_quarter_sheet())
    occurrence = F.row_number().over(
        Window.partitionBy("scan_id", "label").orderBy("row_no")
    )
    row_positions = _match_positions_across_files(
        extract_row_labels(cells)
        .join(latest_files, "scan_id")
        .withColumn("occurrence", occurrence),
        ["label", "occurrence"],
        "row_no",
    )
    column_positions = _match_positions_across_files(
        extract_quarter_headers(cells).join(latest_files, "scan_id"),
        ["quarter_key"],
        "col_no",
    )

    def value_at_rank(rank: int) -> Column:
        return F.max(F.when(F.col("age") == rank, F.col("value")))

    return (
        skew_aware_join(
            cells.filter(is_data_cell()), latest_files, "scan_id", ["row_no", "col_no"]
        )
        .select("feed_id", "age", "row_no", "col_no", cell_quantity().alias("value"))
        .join(row_positions, ["feed_id", "age", "row_no"])
        .join(column_positions, ["feed_id", "age", "col_no"])
        .groupBy("feed_id", "label", "occurrence", "quarter_key")
        .agg(
            value_at_rank(2).alias("old_quantity"),
            value_at_rank(1).alias("new_quantity"),
        )
        .filter(~F.equal_null("old_quantity", "new_quantity"))
    )


def _filter_files_with_quarter_sheet(files: DataFrame, cells: DataFrame) -> DataFrame:
    return files.join(
        cells.filter(in_quarter_sheet()).select("scan_id").distinct(), "scan_id"
    )


def _match_positions_across_files(
    df: DataFrame, key_cols: list[str], position_col: str
) -> DataFrame:
    """For each key present in both of a feed's files, return its first position in each file."""
    positions = [
        F.min(F.when(F.col("age") == rank, F.col(position_col))) for rank in (1, 2)
    ]
    return (
        df.groupBy("feed_id", *key_cols)
        .agg(F.array_compact(F.array(*positions)).alias("positions"))
        .filter(F.size("positions") == 2)
        .select(
            "feed_id", *key_cols, F.posexplode("positions").alias("age", position_col)
        )
        .withColumn("age", F.col("age") + 1)
    )


def release_mark_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of each feed's scanned files an incremental load would have accepted."""
    table_names = ("feeds", "scanned_files", "sheet_cells")
    return replay_watermarks(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def sheet_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the quarters and row labels added or removed between a feed's consecutive files."""
    files = read_table(spark, data_dir, "scanned_files")
    return detect_schema_drift(files, read_table(spark, data_dir, "sheet_cells"))


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the figures revised in each feed's latest file."""
    files = read_table(spark, data_dir, "scanned_files")
    return find_revised_figures(files, read_table(spark, data_dir, "sheet_cells"))
