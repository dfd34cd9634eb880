"""Output tables at a fixed path, which any tool can read without this library.

Spark's ``overwrite`` mode deletes before it writes, so an interrupted job loses data. Instead, data
is staged as a draft next to the table, and completed partitions are then renamed into place::

    <folder>/<name>/data_year=2001/part-*.orc     live data, visible to readers
    <folder>/_work/<name>/<draft>/new/*           staged, not yet committed
    <folder>/_work/<name>/<draft>/old/*           data replaced by that draft

Renames are recorded in a write-ahead log, so an interrupted commit is completed on the next access
to the table. A run deletes replaced data only if it wrote that data itself; output from earlier
runs stays in ``old`` for a retention policy to clean up. A table supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barrelbook.sources.store import PathStats, FileStore
from barrelbook.sources.tables import create_empty_df
from barrelbook.sources.versioned import PARQUET, FileFormat, Partitioning

_VISIBLE_FILES_GLOB = "[^_.]*"
# Disable Hadoop's _SUCCESS marker so that partitions contain only data files.
_NO_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}


def new_draft_name() -> str:
    """Generate a unique name for a new draft."""
    return uuid.uuid4().hex


class PlainTable:
    """A Hive-partitioned table storing one copy of each row. ``schema`` is the read schema."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: str,
        partitioning: Partitioning,
        file_format: FileFormat = PARQUET,
    ):
        self.spark = spark
        self.store = FileStore(spark, folder)
        self.name = name
        self.schema = schema
        self.partitioning = partitioning
        self.file_format = file_format
        self.uri = f"{self.store.uri}/{name}"
        self._work = f"_work/{name}"
        self._own_entries: dict[str, PathStats] = {}

    def partitions(self, draft: str | None = None) -> list[str]:
        """List the partition values of the table or of a draft."""
        names = self.store.names(self.folder_of("*", draft))
        return [name.partition("=")[2] for name in names]

    def folder_of(self, partition: str, draft: str | None = None) -> str:
        """Return the path of a table or draft partition, relative to ``store``."""
        return f"{self.root(draft)}/{self.partitioning.column}={partition}"

    def root(self, draft: str | None = None) -> str:
        """Return the root path of the table or of a draft, relative to ``store``."""
        if draft:
            return f"{self._work}/{draft}/new"
        self._finish_renames()
        return self.name

    def read(
        self, partitions: Collection[str] | None = None, draft: str | None = None
    ) -> DataFrame:
        """Read the table or a draft, optionally restricted to the given partitions."""
        root = self.root(draft)
        entries = self._entries(root, partitions)
        if not entries:
            return create_empty_df(self.spark, self.schema)
        base_path = f"{self.store.uri}/{root}"
        paths = (
            base_path
            if partitions is None
            else [f"{base_path}/{entry}" for entry in entries]
        )
        options = {"basePath": base_path, **self.file_format.read_options}
        df = self.spark.read.load(paths, self.file_format.name, self.schema, **options)
        return df.select(StructType.fromDDL(self.schema).names)

    def draft(self, df: DataFrame, rebalance: bool = True) -> str:
        """Stage ``df`` as a new draft, invisible to readers, and return the draft's name."""
        draft = new_draft_name()
        partition_col = self.partitioning.column
        self._write(
            self.partitioning.arrange(df, rebalance), self.root(draft), partition_col
        )
        return draft

    def draft_partition(self, df: DataFrame, partition: str, draft: str) -> None:
        """Stage ``df`` as a single partition of a draft, writing one file per task."""
        self._write(df.drop(self.partitioning.column), self.folder_of(partition, draft))

    def commit(self, draft: str, replacing: Collection[str] | None = None) -> None:
        """Commit a draft, overwriting only the partitions in ``replacing`` (default: all)."""
        replaced = self._entries(self.root(), replacing)
        owned = [
            name
            for name in replaced
            if self._own_entries.pop(name, None) == self._extent(name)
        ]
        staged = set(self._entries(self.root(draft)))
        newly_owned = staged - (set(self._entries(self.name)) - set(replaced))
        if not self.store.claim(
            f"{self._work}/renames.json", json.dumps([draft, replaced])
        ):
            raise OSError(f"Another writer is changing {self.uri}.")
        self._finish_renames()
        self._own_entries.update({entry: self._extent(entry) for entry in newly_owned})
        for entry in owned:
            self.store.discard(f"{self._work}/{draft}/old/{entry}")

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving other partitions untouched."""
        draft = self.draft(df)
        self.commit(draft, replacing=self.partitions(draft))

    def _write(
        self, df: DataFrame, folder: str, partition_col: str | None = None
    ) -> None:
        writer = df.write.options(
            **self.file_format.write_options, **_NO_SUCCESS_MARKER_OPTIONS
        )
        writer.save(
            f"{self.store.uri}/{folder}",
            self.file_format.name,
            partitionBy=partition_col,
        )

    def _entries(
        self, root: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        names = self.store.names(f"{root}/{_VISIBLE_FILES_GLOB}")
        return [
            n for n in names if partitions is None or n.partition("=")[2] in partitions
        ]

    def _extent(self, entry: str) -> PathStats:
        return self.store.extent(f"{self.name}/{entry}")

    def _finish_renames(self) -> None:
        """Apply pending renames from the write-ahead log. Each step is idempotent."""
        store = self.store
        log_path = f"{self._work}/renames.json"
        if not store.is_file(log_path):
            return
        draft, replaced = json.loads(store.read_text(log_path))
        staged = self._entries(self.root(draft))
        for entry in sorted({*replaced, *staged}):
            live_path = f"{self.name}/{entry}"
            staged_path, backup_path = (
                f"{self._work}/{draft}/{subdir}/{entry}" for subdir in ("new", "old")
            )
            if entry in replaced and not store.exists(backup_path):
                store.rename(live_path, backup_path)
            if entry in staged and store.exists(live_path):
                for file in self._entries(staged_path):
                    store.rename(f"{staged_path}/{file}", f"{live_path}/{file}")
            elif entry in staged:
                store.rename(staged_path, live_path)
        store.rename(log_path, f"{self._work}/{draft}/renamed.json")
