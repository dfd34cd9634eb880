"""Publish one CSV file per feed at a stable path for downstream tools."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelbook.functions.quantities import finite_or_null, is_missing
from barrelbook.functions.quarters import is_quarter_key
from barrelbook.operators.skew import gathered, skew_aware_join
from barrelbook.operators.versions import (
    FIGURE_KEY,
    has_valid_key,
    with_initial_version,
    upsert,
    get_latest_updates,
)
from barrelbook.session import reliable_checkpoint, get_job_folder
from barrelbook.sources.files import resolve_filesystem, list_files, whole_file
from barrelbook.sources.publication import (
    CSV,
    HEADER_LINE,
    PUBLISHED_NAMES,
    PUBLISHED_SCHEMA,
    PublicationError,
    validate_file_name,
)
from barrelbook.sources.store import FileStore
from barrelbook.sources.tables import SCHEMAS, create_empty_df, read_table

FILE_NAME = "TransformedEnergyData.csv"


class FeedFiles:
    """Per-feed files at ``<folder>/<feed id>/<file name>``. No other files are visible to readers.

    Each file is written under a hidden name and then renamed, so readers never see a partial file.
    A single file requires a single task per feed; the task streams lines instead of buffering them.
    """

    def __init__(self, spark: SparkSession, folder: str, file_name: str = FILE_NAME):
        validate_file_name(file_name)
        self.spark = spark
        self.store = FileStore(spark, folder)
        self.file_name = file_name

    def maintain(self, balances: DataFrame, updates: DataFrame) -> DataFrame:
        """Refresh every feed's file, then read the files back and return a summary of each.

        A feed without valid updates is written only if it has no file yet. Raises
        ``PublicationError`` if any feed still has no file afterwards.
        """
        stored = balances.select("feed_id", F.lit(True).alias("is_stored")).distinct()
        updated = updates.filter(has_valid_key()).select(
            "feed_id", F.lit(True).alias("has_news")
        )
        feeds = reliable_checkpoint(stored.join(updated.distinct(), "feed_id", "full"))
        # Force a sort-merge join: Spark cannot estimate the listing's size and would broadcast it.
        unpublished = feeds.join(self._published().hint("merge"), "feed_id", "anti")
        pending = feeds.filter("has_news").union(unpublished)
        baseline = skew_aware_join(
            balances, pending.select("feed_id"), "feed_id", FIGURE_KEY[1:], "semi"
        )
        current = upsert(with_initial_version(baseline), get_latest_updates(updates))
        self.write(current, most_rows=balances.count() + updates.count())

        summaries = reliable_checkpoint(
            feeds.join(_summarise_feeds(self.read()), "feed_id", "left")
        )
        if missing := summaries.filter(F.isnull("row_count")).first():
            raise PublicationError(
                f"Feed {missing.feed_id} has no file in {self.store.uri}."
            )
        action = F.when(F.isnull("is_stored"), "created").when(
            F.col("has_news"), "replaced"
        )
        return summaries.select(
            "feed_id",
            F.concat_ws("/", "feed_id", F.lit(self.file_name)).alias("address"),
            action.otherwise("kept").alias("publish_action"),
            *summaries.drop(*feeds.columns).columns,
        )

    def write(self, balances: DataFrame, most_rows: int | None = None) -> int:
        """Overwrite the file of each feed in ``balances`` if it differs, and return the feed count.

        ``most_rows`` is an upper bound on the row count, used only to choose the number of tasks.
        If it is omitted, the rows are counted first.
        """
        uri, file_name = self.store.uri, self.file_name

        def write_feeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, root = resolve_filesystem(uri)
            for feed_id, chunks in groupby(
                _group_lines_by_feed(batches), itemgetter(0)
            ):
                with whole_file(filesystem, f"{root}/{feed_id}/{file_name}") as file:
                    file.write(f"{HEADER_LINE}\n".encode())
                    for _, lines in chunks:
                        file.write("\n".join([*lines, ""]).encode())
                yield pa.record_batch({"feed_id": [feed_id]})

        line = F.to_csv(F.struct(*PUBLISHED_NAMES), dict(CSV.write_options)).alias(
            "line"
        )
        row_count = balances.count() if most_rows is None else most_rows
        by_feed = gathered(balances.select(*FIGURE_KEY, line), ["feed_id"], row_count)
        lines = by_feed.sortWithinPartitions(*FIGURE_KEY)
        return (
            lines.select("feed_id", "line")
            .mapInArrow(write_feeds, "feed_id bigint")
            .count()
        )

    def read(self) -> DataFrame:
        """Read all feed files, using the long table's column names."""
        if not self.store.exists(""):
            return create_empty_df(self.spark, SCHEMAS["balances"])
        reader = self.spark.read.options(**CSV.read_options, recursiveFileLookup=True)
        df = reader.csv(self.store.uri, PUBLISHED_SCHEMA)
        file_path = F.url_decode(
            F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
        )
        df = df.select(self._feed_of(file_path), *df.columns).toDF(
            "feed_id", *PUBLISHED_NAMES
        )
        return df.filter(F.isnotnull("feed_id"))

    def _published(self) -> DataFrame:
        if not self.store.exists(""):
            return create_empty_df(self.spark, "feed_id bigint")
        return list_files(self.spark, self.store.uri).select(
            self._feed_of(F.col("path"))
        )

    def _feed_of(self, path: Column) -> Column:
        folder, name = (
            F.try_element_at(F.split(path, "/"), F.lit(index)) for index in (-2, -1)
        )
        return F.when(name == self.file_name, folder.try_cast("bigint")).alias(
            "feed_id"
        )


def _group_lines_by_feed(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, list[str]]]:
    for batch in batches:
        runs = pc.run_end_encode(batch["feed_id"])
        for start, end in pairwise([0, *runs.run_ends.to_pylist()]):
            yield batch["feed_id"][start].as_py(), batch["line"][start:end].to_pylist()


def _summarise_feeds(df: DataFrame) -> DataFrame:
    return df.groupBy("feed_id").agg(
        F.count("*").alias("row_count"),
        F.count_if(is_missing()).alias("missing_count"),
        F.sum(finite_or_null()).alias("quantity_sum"),
        F.max(F.when(is_quarter_key(), F.col("quarter_key"))).alias("last_quarter"),
        F.count_distinct("file_name").alias("source_files"),
    )


def maintain_feed_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each feed's current figures to its own CSV file, and return a summary per file."""
    files = FeedFiles(spark, get_job_folder(spark, "maintain_feed_csv_files"))
    balances = read_table(spark, data_dir, "balances")
    return files.maintain(balances, read_table(spark, data_dir, "balance_updates"))
