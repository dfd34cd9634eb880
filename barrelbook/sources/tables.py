"""Input table schemas and their batch and streaming readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barrelbook.sources.store import FileStore

INPUT_SETTING = "spark.barrelbook.input"
BATCH_BYTES_PER_CORE = 256 << 20

BALANCE_COLUMNS = (
    "feed_id",
    "category",
    "sub_category",
    "quarter_key",
    "quantity",
    "file_name",
    "processed_date",
)

_BALANCE_FIELDS = (
    "feed_id bigint, category string, sub_category string, quarter_key string, quantity double, "
    "file_name string, processed_date string"
)

# ``wide_rows`` has no fixed schema: its columns depend on the quarters in the source sheets.
SCHEMAS = {
    "feeds": (
        "feed_id bigint, page_url string, site_prefix string, search_term string, "
        "latest_quarter string, save_path string"
    ),
    "page_fetches": (
        "fetch_id bigint, feed_id bigint, fetched_at timestamp_ntz, status_code int, html string"
    ),
    "workbooks": (
        "file_id bigint, feed_id bigint, url string, file_name string, "
        "modified_at timestamp_ntz, file_bytes binary"
    ),
    "scanned_files": "scan_id bigint, feed_id bigint, file_name string, modified_at timestamp_ntz",
    "sheet_cells": (
        "scan_id bigint, sheet_name string, row_no int, col_no int, "
        "cell_text string, cell_number double"
    ),
    "balances": _BALANCE_FIELDS,
    "balance_updates": (
        f"update_id bigint, {_BALANCE_FIELDS}, published_at timestamp_ntz, loaded_at timestamp_ntz"
    ),
    "csv_exports": "export_id bigint, feed_id bigint, written_at timestamp_ntz, csv_text string",
    "section_rules": (
        "rule_id bigint, layout_name string, pos_lo int, pos_hi int, section_name string"
    ),
    "rollup_rules": "component_label string, target_label string, factor int",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a single file or a directory.

    If ``spark.barrelbook.input.<table_name>`` is set to a table or view, read that instead.
    """
    if override_table := spark.conf.get(f"{INPUT_SETTING}.{table_name}", None):
        return spark.table(override_table)
    reader = (
        spark.read.schema(SCHEMAS[table_name]) if table_name in SCHEMAS else spark.read
    )
    return reader.parquet(f"{data_dir}/{table_name}.parquet")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores ahead of expensive per-row processing.

    Spark creates one split per core even for a small file, and most contain no row group. Only a
    scan with far more splits than cores reliably uses every core, so only that skips the shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() > 2 * num_cores else df.repartition(num_cores)
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table as a Parquet file stream.

    Micro-batches are capped at a size the cluster can process in minutes, so little work is lost
    if the query stops during a backlog.
    """
    path = f"{data_dir}/{table_name}.parquet"
    reader = spark.readStream.schema(SCHEMAS[table_name]).options(
        maxBytesPerTrigger=BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        # By default, Spark ignores new files whose modification time is over a week old.
        maxFileAge="36500d",
    )
    # The file source requires a directory or glob, so match a single file with a glob.
    is_file = FileStore(spark, data_dir).is_file(f"{table_name}.parquet")
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}" if is_file else path)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)
