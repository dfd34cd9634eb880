"""Helpers for building inputs and comparing results."""

from __future__ import annotations

import io
import math
import os
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock
from xml.sax.saxutils import escape, quoteattr

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barrelbook.operators.skew import (
    BROADCAST_BYTES_SETTING,
    SKEW_THRESHOLD_SETTING,
    TASK_ROWS_SETTING,
)
from barrelbook.sources.plain import PlainTable
from barrelbook.sources.tables import SCHEMAS
from barrelbook.sources.versioned import FEED_BUCKETS_SETTING, VersionedTable

DATA_SETS = ("sample", "awkward", "awkward as if huge", "empty")
# Force the large-scale code paths on small data: no broadcasts, skew splitting, many buckets.
LARGE_SCALE_CONF = {
    BROADCAST_BYTES_SETTING: "0",
    SKEW_THRESHOLD_SETTING: "8",
    FEED_BUCKETS_SETTING: "64",
    TASK_ROWS_SETTING: "300",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

NAN = math.nan
DEFAULT_LABELS = (
    "Indigenous production",
    "Crude oil",
    "NGLs",
    "Feedstocks",
    "Imports",
    "Crude Oil & NGLs",
    "Feedstocks",
    "Exports",
    "Crude Oil & NGLs",
    "Feedstocks",
    "Plant intake",
)


def day(offset: float) -> datetime:
    """Return the timestamp ``offset`` days after 2008-01-01."""
    return datetime(2008, 1, 1) + timedelta(days=offset)


def create_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows. ``schema`` is a DDL string or an input table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def records(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def make_balance_row(
    feed_id, sub_category, quarter_key, quantity, file_name="old.xlsx"
):
    category = sub_category.partition("_")[0]
    return (
        feed_id,
        category,
        sub_category,
        quarter_key,
        quantity,
        file_name,
        "01/02/2007",
    )


def update(
    update_id, feed_id, sub_category, quarter_key, quantity, published=0.0, loaded=None
):
    values = (
        "new",
        sub_category,
        quarter_key,
        quantity,
        f"u{update_id}.xlsx",
        "01/02/2008",
    )
    loaded_at = day(published if loaded is None else loaded)
    return (update_id, feed_id, *values, day(published), loaded_at)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in (*SCHEMAS, "wide_rows"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return conn.sql(statement).to_arrow_table()


def to_sorted_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Convert a DataFrame, Arrow table or iterable of rows to tuples in a deterministic order."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))

    def sort_key(row: tuple) -> tuple:
        non_floats = [
            repr(None if isinstance(value, float) else value) for value in row
        ]
        rounded_floats = [
            f"{value + 0.0:.7g}" if isinstance(value, float) else "" for value in row
        ]
        return non_floats, rounded_floats

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, counting duplicates and allowing float tolerance."""

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(
                left, right, rel_tol=tolerance, abs_tol=tolerance
            )
        return left == right

    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def write_file(path: Path, content: bytes, mtime: int = 0) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    os.utime(path, (mtime, mtime))


def read_files_recursively(folder: str, pattern: str = "*") -> dict[str, bytes]:
    """Return file contents under ``folder`` by relative path, excluding Hadoop checksum files."""
    paths = [path for path in Path(folder).rglob(pattern) if path.is_file()]
    return {
        str(p.relative_to(folder)): p.read_bytes() for p in paths if p.suffix != ".crc"
    }


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopping_before_commit(table_name: str, nth: int = 1):
    """Inject and expect a failure before the ``nth`` commit to a table, matched by URI suffix."""
    calls = []

    def patch_commit(table_cls: type):
        original_commit = table_cls.commit

        def commit_or_fail(table, *args, **kwargs):
            if table.uri.endswith(table_name):
                calls.append(table)
                if len(calls) == nth:
                    raise RuntimeError("stopped by the test")
            return original_commit(table, *args, **kwargs)

        return mock.patch.object(table_cls, "commit", commit_or_fail)

    with patch_commit(VersionedTable), patch_commit(PlainTable):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def make_sheet(headers: Sequence, labels: Sequence = DEFAULT_LABELS) -> list[list]:
    """Build a sheet with ``10 * r + c`` in data row ``r``, quarter column ``c`` (both 1-based)."""
    body = [
        [label, *(float(10 * r + c) for c in range(1, len(headers) + 1))]
        for r, label in enumerate(labels, 1)
    ]
    return [["Oil balance"], [], [], [], ["Column1", *headers], *body]


def xlsx(
    sheets: Mapping[str, Sequence[Sequence] | str], shared_strings: str = ""
) -> bytes:
    """Build an XLSX workbook. Each sheet is rows of values starting at A1, or raw row XML."""
    xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def build_rels_xml(targets: Mapping[str, tuple[str, str]]) -> str:
        elements = "".join(
            f'<Relationship Id="{rel_id}" Type="{rels_ns}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in targets.items()
        )
        namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{namespace}">{elements}</Relationships>'

    parts = {"xl/sharedStrings.xml": f"<sst {xmlns}>{shared_strings}</sst>"}
    targets = {"strings": ("sharedStrings", "/xl/sharedStrings.xml")}
    sheets_xml = ""
    for index, (name, rows) in enumerate(sheets.items()):
        path = f"worksheets/sheet{len(sheets) - index}.xml"
        content = rows if isinstance(rows, str) else _rows_to_xml(rows)
        parts[f"xl/{path}"] = (
            f"<worksheet {xmlns}><sheetData>{content}</sheetData></worksheet>"
        )
        targets[f"rId{index}"] = ("worksheet", path)
        sheets_xml += (
            f'<sheet name={quoteattr(name)} sheetId="{index + 1}" r:id="rId{index}"/>'
        )
    parts["xl/workbook.xml"] = (
        f'<workbook {xmlns} xmlns:r="{rels_ns}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = build_rels_xml(targets)
    parts["_rels/.rels"] = build_rels_xml(
        {"rId1": ("officeDocument", "xl/workbook.xml")}
    )
    return create_zip(parts)


def create_zip(parts: Mapping[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def _rows_to_xml(rows: Sequence[Sequence]) -> str:
    def cell_to_xml(cell_ref: str, value) -> str:
        if isinstance(value, str):
            text = escape(value, {"\r": "&#13;"})
            return f'<c r="{cell_ref}" t="inlineStr"><is><t>{text}</t></is></c>'
        return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'

    return "".join(
        f'<row r="{row_no}">'
        + "".join(
            cell_to_xml(f"{chr(ord('A') + c)}{row_no}", value)
            for c, value in enumerate(row)
        )
        + "</row>"
        for row_no, row in enumerate(rows, 1)
    )
