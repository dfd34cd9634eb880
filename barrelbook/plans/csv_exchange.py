"""Publish the long table as CSV, reload CSV exports, and reconcile them with the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelbook.functions.dates import parse_processed_date
from barrelbook.functions.quantities import nan_to_null
from barrelbook.functions.quarters import is_quarter_key
from barrelbook.operators.skew import skew_aware_join
from barrelbook.operators.versions import (
    FIGURE_KEY,
    VERSION_ORDER,
    with_initial_version,
    newest,
)
from barrelbook.session import reliable_checkpoint, get_job_folder
from barrelbook.sources.publication import HEADER_LINE, PUBLISHED_NAMES, Publication
from barrelbook.sources.tables import repartition_if_small, read_table
from barrelbook.sources.versioned import Partitioning, VersionedTable

LINE_SCHEMA = ", ".join(f"{name} string" for name in PUBLISHED_NAMES)
STATUS_OK = "ok"

_EXPORT_ORDER = ("written_at", "export_id")
# Spark's CSV reader accepts unclosed quotes, so each line is validated with a regex first.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_LINE_PATTERN = (
    rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(PUBLISHED_NAMES) - 1}}}\z"
)
_DECIMAL_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def parse_exports(exports: DataFrame) -> DataFrame:
    """Parse each data line into a ``status`` and, if the status is ``ok``, typed fields.

    Empty lines and headers are skipped anywhere in a file, but count towards ``line_no``.
    """
    status = (
        F.when(F.isnull("fields"), "bad_shape")
        .when(~is_quarter_key("fields.quarter_key"), "bad_quarter")
        .when(~F.col("fields.quantity").rlike(_DECIMAL_PATTERN), "bad_quantity")
        .when(F.isnull("day"), "bad_date")
        .otherwise(STATUS_OK)
    )
    typed_columns = {
        "category": F.col("fields.category"),
        "sub_category": F.col("fields.sub_category"),
        "quarter_key": F.col("fields.quarter_key"),
        "quantity": F.col("fields.quantity").try_cast("double"),
        "file_name": F.col("fields.file_name"),
        "processed_on": F.col("day"),
    }
    is_ok = F.col("status") == STATUS_OK
    return (
        _split_lines(exports, "export_id")
        .withColumn("day", parse_processed_date("fields.processed_date"))
        .withColumn("status", status)
        .select(
            "export_id",
            "line_no",
            "status",
            *[
                F.when(is_ok, value).alias(name)
                for name, value in typed_columns.items()
            ],
            "line",
        )
    )


def _split_lines(exports: DataFrame, key: str) -> DataFrame:
    """Return one row per data ``line``, with its ``line_no`` and ``fields`` (null if malformed)."""
    lines = F.split(F.regexp_replace("csv_text", r"^\x{FEFF}", ""), r"\r?\n")
    fields = F.from_csv("line", LINE_SCHEMA, {"escape": '"'})
    return (
        exports.select(key, F.posexplode(lines).alias("offset", "line"))
        .filter(~F.col("line").isin("", HEADER_LINE))
        .withColumn("line_no", (F.col("offset") + 1).cast("long"))
        .withColumn("fields", F.when(F.col("line").rlike(_LINE_PATTERN), fields))
    )


def audit_exports(
    exports: DataFrame, balances: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return the figures that differ between each feed's latest export and its current table.

    ``finding`` is the first match among ``unpublished``, ``not_stored``, ``repeated`` and
    ``different``. A figure's published quantity comes from its first line; lines with an invalid
    key or a malformed quantity are ignored. A stored NaN is treated as null.
    """
    latest = newest(
        exports.select("feed_id", *_EXPORT_ORDER), ["feed_id"], _EXPORT_ORDER
    )
    latest = reliable_checkpoint(latest)
    latest_exports = skew_aware_join(
        exports, latest.select("export_id"), "export_id", how="semi"
    )
    is_valid_key = (F.col("sub_category") != "") & is_quarter_key()
    is_valid_quantity = F.nullif("quantity", F.lit("")).isNull() | F.col(
        "quantity"
    ).rlike(_DECIMAL_PATTERN)
    lines = (
        _split_lines(latest_exports, "feed_id")
        .select("feed_id", "line_no", "fields.*")
        .filter(is_valid_key & is_valid_quantity)
        .select(*FIGURE_KEY, "line_no", F.col("quantity").try_cast("double"))
    )
    versions = with_initial_version(balances).unionByName(
        updates, allowMissingColumns=True
    )
    versions = versions.filter(is_valid_key).select(
        *FIGURE_KEY,
        F.struct(*VERSION_ORDER).alias("version"),
        nan_to_null().alias("quantity"),
    )
    versions = skew_aware_join(
        versions, latest.select("feed_id"), "feed_id", FIGURE_KEY[1:], "semi"
    )
    finding = (
        F.when(F.col("line_count") == 0, "unpublished")
        .when(F.col("version_count") == 0, "not_stored")
        .when(F.col("line_count") > 1, "repeated")
        .when(~F.equal_null("published_quantity", "stored_quantity"), "different")
    )
    # A single aggregation over the union replaces two aggregations and two outer joins.
    return (
        lines.unionByName(versions, allowMissingColumns=True)
        .groupBy(*FIGURE_KEY)
        .agg(
            F.count("line_no").alias("line_count"),
            F.min_by("quantity", "line_no").alias("published_quantity"),
            F.max_by("quantity", "version").alias("stored_quantity"),
            F.count("version").alias("version_count"),
        )
        .withColumn("finding", finding)
        .filter(F.isnotnull("finding"))
        .select(
            *FIGURE_KEY,
            "finding",
            "line_count",
            "published_quantity",
            "stored_quantity",
        )
    )


def reload_exports(exports: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Parse the exports, then write and return the valid rows and the quarantined lines.

    Both are written in one pass: typed rows to ``kind=rows`` and raw text to ``kind=quarantine``.
    """
    is_ok = F.col("status") == STATUS_OK
    by_kind = Partitioning("kind", F.when(is_ok, "rows").otherwise("quarantine"))
    table = VersionedTable(exports.sparkSession, folder, by_kind)
    lines = parse_exports(exports).withColumn("line", F.when(~is_ok, F.col("line")))
    version = table.commit(table.draft(lines, rebalance=False))
    quarantine = table.read(version, ["quarantine"]).select(
        "export_id", "line_no", "status", "line"
    )
    return table.read(version, ["rows"]).drop("line", "kind"), quarantine


def publish_balances_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored long table as CSV, and return the rows read back from the files."""
    publication = Publication(spark, get_job_folder(spark, "publish_balances_csv"))
    publication.publish(read_table(spark, data_dir, "balances"))
    return publication.read()


def reload_published_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload every exported CSV data line, with typed fields if valid or an error status if not."""
    exports = repartition_if_small(read_table(spark, data_dir, "csv_exports"))
    valid, quarantine = reload_exports(
        exports, get_job_folder(spark, "reload_published_csv")
    )
    return valid.unionByName(quarantine.drop("line"), allowMissingColumns=True)


def audit_published_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stale, missing or duplicate figures in each feed's latest published CSV."""
    tables = [
        read_table(spark, data_dir, name) for name in ("balances", "balance_updates")
    ]
    return audit_exports(
        repartition_if_small(read_table(spark, data_dir, "csv_exports")), *tables
    )
