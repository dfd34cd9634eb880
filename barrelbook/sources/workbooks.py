"""Read workbooks into DataFrames, with each task parsing the files in its partition."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from barrelbook.sources.files import folder_of, list_files
from barrelbook.sources.xlsx import MAX_ROWS, SheetRow, UnreadableWorkbook, read_sheets

# Sheet names and header row position used in published workbooks.
QUARTER_SHEET = "Quarter"
ANNUAL_SHEET = "Annual"
HEADER_ROW = 5
FIRST_DATA_ROW = HEADER_ROW + 1

CELLS_PER_BLOCK = 100_000

_ROW_TYPE = pa.struct(
    {
        "row_no": pa.int32(),
        "col_nos": pa.list_(pa.int32()),
        "texts": pa.list_(pa.string()),
        "numbers": pa.list_(pa.float64()),
    }
)
_BLOCK_SCHEMA = pa.schema(
    {
        "problem": pa.string(),
        "sheet_name": pa.string(),
        "block_no": pa.int32(),
        "headers": pa.list_(pa.string()),
        "rows": pa.list_(_ROW_TYPE),
    }
)


def list_workbooks(spark: SparkSession, root_dir: str) -> DataFrame:
    """List files recursively, with their ``path`` and metadata as in the ``workbooks`` table.

    Each ``folder`` value represents one feed. A top-level directory with a numeric name uses that
    number as its feed ID. All other IDs are hashes of full paths.
    """
    folder_col = F.col("folder")
    numeric_id = folder_col.try_cast("bigint")
    feed_id = F.when(numeric_id.cast("string") == folder_col, numeric_id).otherwise(
        F.xxhash64(folder_col)
    )
    return (
        list_files(spark, root_dir)
        .withColumn("folder", folder_of("path"))
        .withColumns(
            {
                "file_id": F.xxhash64("path"),
                "feed_id": feed_id,
                "file_name": F.substring_index("path", "/", -1),
            }
        )
    )


def read_blocks(
    files_df: DataFrame,
    passthrough_columns: Sequence[str],
    sheet_name: str | None = None,
    include_rows: bool = True,
    cells_per_block: int = CELLS_PER_BLOCK,
) -> DataFrame:
    """Parse ``file_bytes`` into blocks of sheet rows, each with its ``passthrough_columns``.

    A typical sheet fits in one block. Every block includes the header values, so cells can be
    matched to their labels and quarters without a shuffle. A file that yields no sheets produces
    a single block 0 with a null ``sheet_name``, and with ``problem`` set if it is unreadable.
    """
    passthrough_columns = list(passthrough_columns)
    schema = StructType(
        [
            *files_df.select(passthrough_columns).schema,
            *from_arrow_schema(_BLOCK_SCHEMA),
        ]
    )

    def parse_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_indices, blocks, cell_count = [], [], 0
            for file_index, content in enumerate(batch["file_bytes"]):
                for block in _iter_workbook_blocks(
                    content.as_py(), sheet_name, include_rows, cells_per_block
                ):
                    file_indices.append(file_index)
                    blocks.append(block)
                    cell_count += len(block.get("headers", ()))
                    cell_count += sum(len(row.col_nos) for row in block.get("rows", ()))
                    if cell_count >= cells_per_block:
                        yield _build_record_batch(
                            batch.select(passthrough_columns).take(file_indices), blocks
                        )
                        file_indices, blocks, cell_count = [], [], 0
            if blocks:
                yield _build_record_batch(
                    batch.select(passthrough_columns).take(file_indices), blocks
                )

    return files_df.select(
        *dict.fromkeys([*passthrough_columns, "file_bytes"])
    ).mapInArrow(parse_partition, schema)


def explode_blocks_to_cells(
    blocks_df: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Explode blocks into one row per non-empty cell, with 1-based row and column numbers."""
    rows_df = blocks_df.select(*passthrough_columns, "sheet_name", F.inline("rows"))
    return rows_df.select("*", F.posexplode("col_nos").alias("place", "col_no")).select(
        *passthrough_columns,
        "sheet_name",
        "row_no",
        "col_no",
        F.get("texts", "place").alias("cell_text"),
        F.get("numbers", "place").alias("cell_number"),
    )


def find_cell_index(col_no: Column) -> Column:
    """Return a column's 0-based index in a sheet row's arrays, or -1 if it is absent.

    Only sparse rows require an array search.
    """
    is_at_expected_index = F.get("col_nos", col_no - 1) == col_no
    fallback_position = F.array_position("col_nos", col_no).cast("int")
    return F.when(is_at_expected_index, col_no).otherwise(fallback_position) - 1


def _iter_workbook_blocks(
    content: bytes, sheet_filter: str | None, include_rows: bool, cells_per_block: int
) -> Iterator[dict]:
    try:
        sheets = read_sheets(
            content, sheet_filter, MAX_ROWS if include_rows else HEADER_ROW
        )
    except UnreadableWorkbook as error:
        yield {"block_no": 0, "problem": str(error)}
        return
    if not sheets:
        yield {"block_no": 0}
    for name, rows in sheets.items():
        headers = next(
            (_texts_by_column(row) for row in rows if row.row_no == HEADER_ROW), []
        )
        for block_no, block_rows in enumerate(
            _split_into_blocks(rows if include_rows else [], cells_per_block)
        ):
            yield {
                "sheet_name": name,
                "block_no": block_no,
                "headers": headers,
                "rows": block_rows,
            }


def _texts_by_column(row: SheetRow) -> list[str | None]:
    texts = dict(zip(row.col_nos, row.texts, strict=True))
    return [texts.get(col_no) for col_no in range(1, row.col_nos[-1] + 1)]


def _split_into_blocks(
    rows: list[SheetRow], cells_per_block: int
) -> Iterator[list[SheetRow]]:
    block, cell_count = [], 0
    for row in rows:
        if block and cell_count + len(row.col_nos) > cells_per_block:
            yield block
            block, cell_count = [], 0
        block.append(row)
        cell_count += len(row.col_nos)
    yield block


def _build_record_batch(
    passthrough_batch: pa.RecordBatch, blocks: list[dict]
) -> pa.RecordBatch:
    block_batch = pa.RecordBatch.from_pylist(blocks, _BLOCK_SCHEMA)
    names = [*passthrough_batch.schema.names, *block_batch.schema.names]
    return pa.RecordBatch.from_arrays(
        [*passthrough_batch.columns, *block_batch.columns], names
    )
