"""Distributed listing, reading and writing of plain files.

Spark's ``binaryFile`` source lists all files on one machine and skips empty files, and Spark has no
sink that writes one named file per row. A workbook archive has to work around all three limits.
"""

from __future__ import annotations

import hashlib
import os
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from barrelbook.session import reliable_checkpoint, get_parallelism
from barrelbook.sources.store import FileStore

BYTES_PER_BATCH = 32 << 20
ENTRIES_PER_BATCH = 10_000

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_LISTING_DDL = (
    "path string, is_folder boolean, byte_count bigint, modified_at timestamp_ntz"
)
_LISTING_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "byte_count": pa.int64(),
        "modified_at": pa.timestamp("us"),
    }
)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list files with their relative ``path``, ``byte_count`` and ``modified_at``.

    The traversal is breadth-first, with each level's folders distributed across tasks. Names that
    start with a dot are skipped.
    """
    uri = FileStore(spark, folder).uri

    def list_folders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_filesystem(uri)
        entries = (
            (
                posixpath.join(parent, e.base_name),
                e.type == FileType.Directory,
                e.size,
                e.mtime,
            )
            for batch in batches
            for parent in batch["path"].to_pylist()
            for e in _entries(filesystem, posixpath.join(root, parent))
            if not e.base_name.startswith(".")
        )
        while chunk := list(islice(entries, ENTRIES_PER_BATCH)):
            yield pa.record_batch(
                list(zip(*chunk, strict=True)), schema=_LISTING_ARROW_SCHEMA
            )

    levels = []
    folders = spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
    while True:
        levels.append(
            reliable_checkpoint(folders.mapInArrow(list_folders, _LISTING_DDL))
        )
        folders = levels[-1].filter("is_folder").select("path")
        if folders.isEmpty():
            return (
                reduce(DataFrame.union, levels)
                .filter("NOT is_folder")
                .drop("is_folder")
            )
        folders = folders.repartition(get_parallelism(spark), "path")


def _entries(filesystem: FileSystem, folder: str) -> Iterator[FileInfo]:
    """Yield a folder's direct children. Only locally mounted file systems are listed lazily."""
    if isinstance(filesystem, LocalFileSystem):
        with os.scandir(folder) as entries:
            yield from (filesystem.get_file_info(entry.path) for entry in entries)
    else:
        yield from filesystem.get_file_info(FileSelector(folder))


def read_files(listing: DataFrame, folder: str) -> DataFrame:
    """Add a ``file_bytes`` column with the content of each row's ``path`` under ``folder``."""
    uri = FileStore(listing.sparkSession, folder).uri

    def read_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_filesystem(uri)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, path in enumerate(batch["path"].to_pylist(), 1):
                contents.append(_read_bytes(filesystem, f"{root}/{path}"))
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= BYTES_PER_BATCH or end == len(batch):
                    chunk = batch.slice(end - len(contents), len(contents))
                    yield chunk.append_column(
                        "file_bytes", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    schema = StructType([*listing.schema, StructField("file_bytes", BinaryType())])
    return listing.mapInArrow(read_batches, schema)


def write_files(files: DataFrame, folder: str) -> DataFrame:
    """Write each row's ``file_bytes`` to its ``path`` under ``folder`` when an action runs.

    Nothing is written for rows with a null path. The result drops ``file_bytes`` and adds
    ``stored_path`` (set on success) and ``write_error`` (set on failure). Writes are atomic and
    idempotent, so task retries are safe. An existing file with different content is preserved, and
    the new file is written under the same name in a subfolder named after its SHA-256 digest.
    """
    uri = FileStore(files.sparkSession, folder).uri

    def write_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_filesystem(uri)
        for batch in batches:
            stored_paths = [None] * len(batch)
            errors = [None] * len(batch)
            for index, path in enumerate(batch["path"].to_pylist()):
                if path is None:
                    continue
                try:
                    stored_paths[index] = _write_and_verify(
                        filesystem, root, path, batch["file_bytes"][index].as_py()
                    )
                except (OSError, ValueError) as error:
                    errors[index] = str(error)
            yield (
                batch.drop_columns("file_bytes")
                .append_column("stored_path", pa.array(stored_paths, pa.string()))
                .append_column("write_error", pa.array(errors, pa.string()))
            )

    result_fields = [
        StructField(name, StringType()) for name in ("stored_path", "write_error")
    ]
    return files.mapInArrow(
        write_batches, StructType([*files.drop("file_bytes").schema, *result_fields])
    )


def folder_of(path_col: str) -> Column:
    """Return the parent folder of a stored file, excluding any digest subfolder."""
    return F.regexp_replace(path_col, r"((^|/)[0-9a-f]{64})?(^|/)[^/]*\z", "")


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a ``FileStore`` URI to an Arrow file system and path, for use on executors."""
    scheme, _, location = uri.partition(":")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, ':/@')}"
    )


@contextmanager
def whole_file(filesystem: FileSystem, target: str) -> Iterator[pa.NativeFile]:
    """Yield a stream for an atomic write: a temporary file is moved to ``target`` on success.

    An existing file with identical content is left untouched.
    """
    parent = posixpath.dirname(target)
    temp_path = f"{parent}/.{uuid.uuid4().hex}"
    filesystem.create_dir(parent)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    if _has_same_content(filesystem, temp_path, target):
        filesystem.delete_file(temp_path)
    else:
        filesystem.move(temp_path, target)


def _has_same_content(filesystem: FileSystem, path: str, other_path: str) -> bool:
    if len({entry.size for entry in filesystem.get_file_info([path, other_path])}) > 1:
        return False
    with filesystem.open_input_file(path) as left, filesystem.open_input_file(
        other_path
    ) as right:
        chunks = iter(lambda: left.read(1 << 20), b"")
        return all(chunk == right.read(len(chunk)) for chunk in chunks)


def _read_bytes(filesystem: FileSystem, path: str) -> bytes:
    with filesystem.open_input_stream(path, compression=None) as stream:
        return stream.read()


def _write_and_verify(
    filesystem: FileSystem, root: str, path: str, content: bytes
) -> str:
    *folders, name = path.split("/")
    if ".." in folders or name in ("", ".", ".."):
        raise ValueError(f"{path!r} does not name a file inside the folder")
    folders = [part for part in folders if part not in ("", ".")]
    for parts in (
        [*folders, name],
        [*folders, hashlib.sha256(content).hexdigest(), name],
    ):
        target = posixpath.join(root, *parts)
        if filesystem.get_file_info(target).type == FileType.NotFound:
            with whole_file(filesystem, target) as stream:
                stream.write(content)
        if _read_bytes(filesystem, target) == content:
            return "/".join(parts)
    raise OSError(f"{path!r} does not read back as it was written")
