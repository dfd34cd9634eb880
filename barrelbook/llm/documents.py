"""Corpus table access and shared helpers for reading and updating document rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelbook.sources.tables import repartition_if_small, read_table

RANGES_PER_PARTITION = 16


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def document_id() -> Column:
    """Cast ``doc_id`` to a 64-bit integer."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        "text"
    )


ROW_KEY_SCHEMA = "row_key struct<doc_id: bigint, text_hash: bigint>"


def row_key() -> Column:
    """Build the key for joining results back to documents. Tolerates null and duplicate IDs."""
    return F.struct(document_id(), F.xxhash64("text").alias("text_hash")).alias(
        "row_key"
    )


def join_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Left join documents to results on ``row_key``.

    Document columns are nested in a ``row`` struct to avoid name collisions with result columns.
    """
    return documents.select(row_key(), F.struct("*").alias("row")).join(
        results, "row_key", "left"
    )


def replace_text(joined_df: DataFrame, text: Column) -> DataFrame:
    """Return the documents from ``join_results`` with new text, updating ``n_chars`` if present."""
    row = F.col("row").withField("text", text)
    schema = joined_df.schema["row"].dataType
    if "n_chars" in schema.names and schema["n_chars"].dataType.typeName() in (
        "long",
        "integer",
    ):
        length = F.length(text).cast(schema["n_chars"].dataType)
        unchanged = text.eqNullSafe(F.col("row.text"))
        row = row.withField(
            "n_chars", F.when(unchanged, F.col("row.n_chars")).otherwise(length)
        )
    return joined_df.select(row.alias("row")).select("row.*")


def get_range_count(spark: SparkSession) -> int:
    """Return the number of ranges to split ordered data into so that each fits in one task.

    A running total is then the sum of the preceding ranges plus a window over the current range.
    The range count scales with the number of shuffle partitions and does not affect the total.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions")) * RANGES_PER_PARTITION
