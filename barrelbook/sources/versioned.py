"""Versioned tables with atomic commits, used to store job state.

Spark's ``overwrite`` mode deletes before writing, so an interrupted job loses data. Here, each
write goes to a new directory, and a numbered manifest then lists the table's directories::

    <table>/write=w3f9.../data_year=2001/part-....parquet
    <table>/_versions/7.json

Readers use the highest version. Writers use optimistic concurrency control: when two race for a
version number, the loser takes the next one if its partitions are unchanged, and otherwise
recomputes its change. A long-running job deletes its own directories a few versions after
replacing them. Directories from earlier runs are retained; ``superseded_folders`` lists them for a
retention policy. See ``plain`` for tables consumed by external tools.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelbook.functions.columns import quoted
from barrelbook.operators.skew import estimate_task_count
from barrelbook.session import get_parallelism
from barrelbook.sources.store import FileStore
from barrelbook.sources.tables import create_empty_df

log = logging.getLogger(__name__)

FEED_BUCKETS_SETTING = "spark.barrelbook.feedBuckets"
# Many tasks can read and write one large bucket, so the count need not scale with cluster size.
DEFAULT_FEED_BUCKETS = 16
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Spark coalesces shuffle partitions into evenly sized tasks. With too few, large table partitions
# would hash to the same shuffle partition.
MIN_SHUFFLE_PARTITIONS = 64
# Number of previous versions kept readable for readers that started before the latest commit.
RETAINED_VERSIONS = 3

CommitMetadata = Mapping[str, Any]
PartitionFolders = Mapping[str, list[str]]
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


class WriteConflictError(RuntimeError):
    """Raised when a concurrent writer has modified the partitions a write depends on."""


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source with its write and read options."""

    name: str
    write_options: Mapping[str, Any] = field(default_factory=dict)
    read_options: Mapping[str, Any] = field(default_factory=dict)


PARQUET = FileFormat("parquet")
ORC = FileFormat("orc")
# This source is built into Spark, but the "avro" short name requires an extra module.
AVRO = FileFormat("org.apache.spark.sql.avro.AvroFileFormat")


@dataclass(frozen=True)
class Partitioning:
    """A partition ``column`` and its ``value`` expression (a number, date or simple string)."""

    column: str
    value: Column

    def arrange(self, df: DataFrame, rebalance: bool = True) -> DataFrame:
        """Add the partition column and optionally rebalance for writing.

        Rebalancing minimizes the file count per partition and splits large partitions across
        tasks. Disable it to avoid the shuffle when each task covers only a few partitions.
        """
        df = df.withColumn(self.column, self.value)
        num_partitions = max(get_parallelism(df.sparkSession), MIN_SHUFFLE_PARTITIONS)
        return df.hint("rebalance", num_partitions, self.column) if rebalance else df

    def spread(self, df: DataFrame, num_tasks: int) -> DataFrame:
        """Range-partition into evenly sized tasks that each cover few table partitions.

        Range partitioning samples the input, so ``df`` should be cheap to read twice.
        """
        return df.repartitionByRange(
            num_tasks, self.value, F.xxhash64(*map(quoted, df.columns))
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in ``df`` as strings."""
        values_df = df.select(self.value.alias("value")).distinct()
        partition_rows = values_df.select(F.col("value").cast("string")).collect()
        return {value or NULL_PARTITION for (value,) in partition_rows}


def get_feed_bucket_count(spark: SparkSession) -> int:
    """Return the configured number of feed buckets for new tables."""
    return int(spark.conf.get(FEED_BUCKETS_SETTING, str(DEFAULT_FEED_BUCKETS)))


def feed_bucket(num_buckets: int, feed_id_column: str = "feed_id") -> Column:
    """Return an expression that hashes a feed ID to its bucket."""
    return F.pmod(F.xxhash64(feed_id_column), F.lit(num_buckets))


@dataclass(frozen=True)
class Draft:
    """Staged, uncommitted files. ``folders`` maps partition values to their directories."""

    schema: str
    folders: PartitionFolders


@dataclass(frozen=True)
class Version:
    """A table snapshot. ``notes`` stores job progress, committed atomically with the data."""

    number: int = 0
    schema: str = ""
    folders: PartitionFolders = field(default_factory=dict)
    notes: CommitMetadata = field(default_factory=dict)


class VersionedTable:
    """A table backed by immutable directories.

    Until the first commit, reads return the initial data in ``opening``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: Partitioning | None = None,
        file_format: FileFormat = PARQUET,
        opening: DataFrame | None = None,
    ):
        self.spark = spark
        self.store = FileStore(spark, path)
        self.partitioning = partitioning
        self.file_format = file_format
        self.opening = opening
        self.fixed_notes: CommitMetadata = {}
        self._own_folders: set[str] = set()

    @property
    def uri(self) -> str:
        """The table's root URI."""
        return self.store.uri

    def current(self) -> Version:
        """Return the latest version, or version 0 before the first commit.

        Probes for manifests with an exponential search instead of listing the directory.
        """
        version_number, step = 0, 1
        while step:
            if self.store.is_file(f"_versions/{version_number + step}.json"):
                version_number = version_number + step
                step = step * 2
            else:
                step //= 2
        return self.version(version_number)

    def version(self, version_number: int) -> Version:
        """Load a version's manifest. Its data is readable while its directories are retained."""
        if version_number == 0:
            return Version()
        return Version(
            **json.loads(self.store.read_text(f"_versions/{version_number}.json"))
        )

    def read(
        self,
        snapshot: Version | Draft | None = None,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read a version (default: latest) or draft, optionally pruned to ``partitions``."""
        snapshot = snapshot or self.current()
        if not snapshot.schema:
            if self.opening is None:
                raise FileNotFoundError(
                    f"Nothing has been written to {self.store.uri} yet."
                )
            return self.opening
        selected = snapshot.folders if partitions is None else partitions
        paths = [
            f"{self.store.uri}/{name}"
            for p in selected
            for name in snapshot.folders.get(p, ())
        ]
        if not paths:
            return create_empty_df(self.spark, snapshot.schema)
        options = {"basePath": self.store.uri, **self.file_format.read_options}
        df = self.spark.read.load(
            paths, self.file_format.name, snapshot.schema, **options
        )
        return df.drop("write")

    def draft(self, df: DataFrame, rebalance: bool = True) -> Draft:
        """Stage ``df`` in a new directory without committing it."""
        write_dir = f"write=w{uuid.uuid4().hex}"
        partition_column = None
        if self.partitioning:
            df = self.partitioning.arrange(df, rebalance)
            partition_column = self.partitioning.column
        writer = df.write.options(**self.file_format.write_options)
        writer.save(
            f"{self.store.uri}/{write_dir}",
            self.file_format.name,
            partitionBy=partition_column,
        )
        folders = {"": write_dir}
        if partition_column:
            names = self.store.names(f"{write_dir}/{partition_column}=*")
            folders = {name.partition("=")[2]: f"{write_dir}/{name}" for name in names}
        self._own_folders.update(folders.values())
        return Draft(df.schema.toDDL(), {key: [name] for key, name in folders.items()})

    def draft_partition(self, df: DataFrame, partition: int) -> Draft:
        """Stage rows that all belong to one integer-valued partition, without committing them.

        Writes directly to the partition directory, avoiding the per-task sort in ``draft``.
        """
        partition_column = self.partitioning.column
        folder = f"write=w{uuid.uuid4().hex}/{partition_column}={partition}"
        writer = df.write.options(**self.file_format.write_options)
        writer.save(f"{self.store.uri}/{folder}", self.file_format.name)
        self._own_folders.add(folder)
        return Draft(
            df.withColumn(partition_column, F.lit(partition)).schema.toDDL(),
            {str(partition): [folder]},
        )

    def commit(
        self,
        draft: Draft,
        replacing: Collection[str] | None = None,
        based_on: Version | None = None,
        notes: CommitMetadata | None = None,
    ) -> Version:
        """Atomically commit a draft, overwriting the partitions in ``replacing`` (default: all).

        Raises ``WriteConflictError`` if those partitions, or any in the draft, have changed since
        ``based_on``.
        """

        def is_retained(partition: str) -> bool:
            return replacing is not None and partition not in replacing

        def get_affected_folders(version: Version) -> PartitionFolders:
            return {
                p: f
                for p, f in version.folders.items()
                if p in draft.folders or not is_retained(p)
            }

        while True:
            latest = self.current()
            if based_on is not None and get_affected_folders(
                latest
            ) != get_affected_folders(based_on):
                raise WriteConflictError(
                    f"{self.store.uri} changed after version {based_on.number}."
                )
            if any(
                latest.notes.get(key, expected) != expected
                for key, expected in self.fixed_notes.items()
            ):
                raise ValueError(
                    f"{self.store.uri} was not laid out with {self.fixed_notes}."
                )
            folders = {p: f for p, f in latest.folders.items() if is_retained(p)}
            for partition, names in draft.folders.items():
                folders[partition] = [*folders.get(partition, ()), *names]
            metadata = {**latest.notes, **self.fixed_notes, **(notes or {})}
            version = Version(latest.number + 1, draft.schema, folders, metadata)
            if self.store.claim(
                f"_versions/{version.number}.json", json.dumps(asdict(version))
            ):
                self._discard_own_folders(version.number - RETAINED_VERSIONS)
                return version

    def overwrite(
        self, df: DataFrame, notes: CommitMetadata | None = None
    ) -> DataFrame:
        """Overwrite the whole table and return the committed data."""
        return self.read(self.commit(self.draft(df), notes=notes))

    def overwrite_partitions(self, df: DataFrame) -> Version:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        draft = self.draft(df)
        return self.commit(draft, replacing=draft.folders)

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df`` and return the appended rows, read back from storage."""
        draft = self.draft(df)
        self.create()
        self.commit(draft, replacing=())
        return self.read(draft)

    def create(self) -> Version:
        """Commit the initial data in ``opening`` if the table has no commits yet."""
        base_version = self.current()
        if base_version.number or self.opening is None:
            return base_version
        try:
            return self.commit(self._draft_opening(), based_on=base_version)
        except WriteConflictError:
            return self.current()

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: MergeFunction,
        before_commit: Callable[[DataFrame], None] | None = None,
        notes: CommitMetadata | None = None,
    ) -> Version:
        """Rewrite the affected partitions with ``merge_fn(existing_df, updates_df)``.

        Finding those partitions takes an extra scan of ``updates_df``, so put expensive
        transformations in ``merge_fn``. ``before_commit`` receives the merged rows and may raise
        to abort the merge. Concurrent merges are serializable.
        """
        affected_partitions = None
        while True:
            base_version = self.current()
            if base_version.number and affected_partitions is None:
                affected_partitions = self.partitioning.partitions_of(updates_df)
                if not affected_partitions and not notes:
                    return base_version
            is_new = not base_version.number and self.opening is None
            existing_df = (
                updates_df.limit(0)
                if is_new
                else self.read(base_version, affected_partitions)
            )
            draft = self._draft_merged(
                existing_df.drop(self.partitioning.column), updates_df, merge_fn
            )
            if before_commit:
                before_commit(self.read(draft))
            try:
                return self.commit(
                    draft,
                    draft.folders if is_new else affected_partitions,
                    base_version,
                    notes,
                )
            except WriteConflictError as conflict:
                log.info("%s Merging again.", conflict)

    def superseded_folders(self) -> list[str]:
        """List directories used only by older versions, deletable once those have no readers."""
        latest = self.current().number
        superseded = set().union(
            *map(self.folders_of, range(latest))
        ) - self.folders_of(latest)
        return sorted(
            f"{self.store.uri}/{name}" for name in superseded if self.store.exists(name)
        )

    def folders_of(self, version_number: int) -> set[str]:
        """Return the directories referenced by a version, relative to ``store``."""
        return {
            name
            for names in self.version(version_number).folders.values()
            for name in names
        }

    def _draft_opening(self) -> Draft:
        """Stage the initial data.

        Each task sorts its output in a partitioned write, so large inputs are split by row count.
        """
        num_tasks = (
            estimate_task_count(self.spark, self.opening.count())
            if self.partitioning
            else 1
        )
        if num_tasks <= 1:
            return self.draft(self.opening)
        repartitioned_df = self.partitioning.spread(
            self.opening, max(num_tasks, get_parallelism(self.spark))
        )
        return self.draft(repartitioned_df, rebalance=False)

    def _draft_merged(
        self, existing_df: DataFrame, updates_df: DataFrame, merge_fn: MergeFunction
    ) -> Draft:
        return self.draft(merge_fn(existing_df, updates_df))

    def _discard_own_folders(self, version_number: int) -> None:
        """Delete directories written by this instance and superseded by ``version_number``."""
        if version_number > 1:
            for name in self._own_folders & self.folders_of(
                version_number - 1
            ) - self.folders_of(version_number):
                self._own_folders.discard(name)
                self.store.discard(name)


class FeedTable(VersionedTable):
    """A table hash-partitioned by ``feed_id``, so a load rewrites only the affected buckets.

    The bucket count comes from ``spark.barrelbook.feedBuckets`` and is fixed at the first commit.
    """

    def __init__(
        self, spark: SparkSession, path: str, opening: DataFrame | None = None
    ):
        super().__init__(spark, path, opening=opening)
        num_buckets = self.current().notes.get(
            "feed_buckets", get_feed_bucket_count(spark)
        )
        self.partitioning = Partitioning("feed_bucket", feed_bucket(num_buckets))
        self.fixed_notes = {"feed_buckets": num_buckets}
