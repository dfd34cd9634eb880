"""Publish the long-format table as CSV in which every value round-trips exactly."""

from __future__ import annotations

import logging
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from barrelbook.operators.skew import skew_aware_join
from barrelbook.sources.plain import PlainTable, new_draft_name
from barrelbook.sources.versioned import FileFormat, Partitioning, feed_bucket

log = logging.getLogger(__name__)

# Maps the long-format table's columns to their published names.
PUBLISHED_NAMES = {
    "category": "Category",
    "sub_category": "Sub_Category",
    "quarter_key": "Quarter",
    "quantity": "Quantity",
    "file_name": "FileName",
    "processed_date": "ProcessedDate",
}
HEADER_LINE = ",".join(PUBLISHED_NAMES.values())
_HEADER_NAMES = {**PUBLISHED_NAMES, "feed_id": "FeedId"}
PUBLISHED_SCHEMA = (
    "Category string, Sub_Category string, Quarter string, Quantity double, FileName string, "
    "ProcessedDate string"
)

# CSV files with quoted line breaks are not splittable across tasks, so cap their size.
ROWS_PER_FILE = 1_000_000

_SINGLE_PART = "1-of-1"
_CSV_DIALECT = {"header": True, "escape": '"', "lineSep": "\n"}
CSV = FileFormat(
    "csv",
    write_options={
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "maxRecordsPerFile": ROWS_PER_FILE,
    },
    # Nulls are written as empty fields and empty strings as "". Spark distinguishes them on read
    # only if nullValue is set to something else, so use a random sentinel that occurs in no file.
    read_options={
        **_CSV_DIALECT,
        "multiLine": True,
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    },
)


class PublicationError(RuntimeError):
    """Raised when publishing fails. The previous publication is left intact."""


class StagedPublication(NamedTuple):
    """Staged CSV files awaiting commit, and the partitions they will replace."""

    draft: str
    row_count: int
    replacing: set[str] | None = None


class Publication:
    """CSV files with headers at the fixed path ``<folder>/published``, with one copy of each row.

    ``single_file`` writes one file with that name and is allowed only for small outputs. Otherwise
    feeds are bucketed into ``parts`` partitions, which are replaced individually. The partition
    count is encoded in the folder names, and an existing publication keeps its current count.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        single_file: str | None = None,
        parts: int = 1,
    ):
        if single_file is not None:
            validate_file_name(single_file)
        schema = f"{PUBLISHED_SCHEMA}, FeedId bigint"
        self.table = PlainTable(
            spark, folder, "published", schema, _build_part_partitioning(1), CSV
        )
        existing_part_counts = [
            int(name.rpartition("-")[2]) for name in self.table.partitions()
        ]
        self.single_file = single_file
        self.parts = 1 if single_file else max(existing_part_counts, default=parts)
        self.table.partitioning = _build_part_partitioning(self.parts)

    def publish(self, balances: DataFrame) -> int:
        """Overwrite the publication with the given long-format rows and return the row count."""
        return self.release(self.prepare(balances))

    def prepare(self, balances: DataFrame) -> StagedPublication:
        """Stage long-format rows as CSV without modifying the published data."""
        output_df = balances.select(*_HEADER_NAMES).toDF(*_HEADER_NAMES.values())
        if self.single_file:
            if output_df.count() > ROWS_PER_FILE:
                raise PublicationError(f"One file holds at most {ROWS_PER_FILE} rows.")
            output_df = output_df.repartition(1)
        write_metrics = Observation()
        output_df = output_df.observe(write_metrics, F.count("*").alias("rows"))
        if self.parts == 1:
            self.table.draft_partition(
                output_df, _SINGLE_PART, draft := new_draft_name()
            )
        else:
            draft = self.table.draft(output_df)
        files = self.table.store.names(f"{self.table.folder_of('*', draft)}/*.csv")
        if not files:
            if balances.isEmpty():
                return StagedPublication(draft, 0)
            raise PublicationError(f"No CSV file was written for {self.folder()}.")
        if self.single_file:
            part_file = f"{self.table.folder_of(_SINGLE_PART, draft)}/{files[0]}"
            draft = new_draft_name()
            self.table.store.rename(
                part_file, f"{self.table.root(draft)}/{self.single_file}"
            )
        return StagedPublication(draft, write_metrics.get["rows"])

    def prepare_feeds(self, balances: DataFrame, feeds: DataFrame) -> StagedPublication:
        """Stage replacement rows for ``feeds``, reading and rewriting only their partitions."""
        feeds = feeds.select("feed_id")
        affected_partitions = self.table.partitioning.partitions_of(
            feeds.toDF("FeedId")
        )
        if not affected_partitions:
            return StagedPublication(new_draft_name(), 0, replacing=set())
        replacing = (
            affected_partitions if self.parts > 1 and self.table.partitions() else None
        )
        if self.table.store.exists(self.table.root()):
            unchanged_df = skew_aware_join(
                self.read(replacing), feeds, "feed_id", ["sub_category"], "anti"
            )
            balances = unchanged_df.unionByName(balances.select(unchanged_df.columns))
        return self.prepare(balances)._replace(replacing=replacing)

    def release(self, staged: StagedPublication) -> int:
        """Commit a staged publication and return its row count."""
        self.table.commit(staged.draft, staged.replacing)
        log.info("Published %d rows to %s.", staged.row_count, self.folder())
        return staged.row_count

    def read(self, parts: set[str] | None = None) -> DataFrame:
        """Read the published rows, restoring the long-format table's column names."""
        return (
            self.table.read(parts)
            .toDF(*_HEADER_NAMES)
            .select("feed_id", *PUBLISHED_NAMES)
        )

    def folder(self) -> str:
        """Return the URI that downstream consumers read from."""
        return self.table.uri


def validate_file_name(name: str) -> None:
    """Raise ``ValueError`` if ``name`` is a path or could be skipped by readers as hidden."""
    if not name[:1].isalnum() or "/" in name:
        raise ValueError(f"{name!r} must be a name that starts with a letter or digit.")


def _build_part_partitioning(parts: int) -> Partitioning:
    return Partitioning(
        "part", F.concat(feed_bucket(parts, "FeedId") + 1, F.lit(f"-of-{parts}"))
    )
