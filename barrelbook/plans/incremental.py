"""Quarter-level loads: watermark-based incremental appends and range restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelbook.functions.quarters import index_of_key, is_quarter_key, key_of_index
from barrelbook.operators.skew import skew_aware_join
from barrelbook.operators.versions import (
    FIGURE_KEY,
    VERSION_ORDER,
    has_valid_key,
    newest,
    get_latest_updates,
)
from barrelbook.session import reliable_checkpoint, get_job_folder, run_concurrently
from barrelbook.sources.revised import RevisedTable, Revision
from barrelbook.sources.tables import BALANCE_COLUMNS, read_table
from barrelbook.sources.versioned import FeedTable, Version, VersionedTable

_FEED_QUARTER_KEY = ("feed_id", "quarter_key")


def compute_high_water_marks(df: DataFrame) -> DataFrame:
    """Return the latest valid quarter key for each feed as ``mark``."""
    by_feed = df.filter(is_quarter_key()).groupBy("feed_id")
    return by_feed.agg(key_of_index(F.max(index_of_key())).alias("mark"))


class IncrementalLoad:
    """Appends newer quarters to a long-format table initialized from ``balances``.

    Watermarks are persisted to avoid a full table scan on each run, along with the table version
    they describe. If a run fails before saving them, the next run recomputes them from the table.
    """

    def __init__(self, spark: SparkSession, folder: str, balances: DataFrame):
        self.figures = FeedTable(spark, f"{folder}/figures", opening=balances)
        self.marks = VersionedTable(spark, f"{folder}/marks")

    def append(self, updates: DataFrame) -> DataFrame:
        """Append rows past each feed's watermark and return them with the old and new watermarks.

        Raises ``WriteConflictError`` without appending if a concurrent run committed to the same
        feeds first.
        """
        base_version = self.figures.current()
        old_watermarks = self._marks_of(base_version)
        new_updates = skew_aware_join(
            updates, old_watermarks, "feed_id", ["update_id"], "left"
        ).filter(F.isnull("mark") | (F.col("quarter_key") > F.col("mark")))
        new_rows = get_latest_updates(new_updates).select(*BALANCE_COLUMNS)
        _, draft = run_concurrently(
            updates.sparkSession,
            self.figures.create,
            lambda: self.figures.draft(new_rows),
        )
        parent_version = self.figures.version(max(base_version.number, 1))
        self.figures.commit(draft, replacing=(), based_on=parent_version)

        appended = self.figures.read(draft).select(*BALANCE_COLUMNS)
        watermarks = (
            old_watermarks.withColumnRenamed("mark", "old_mark")
            .join(compute_high_water_marks(appended), "feed_id", "full")
            .withColumn("mark", F.coalesce("mark", "old_mark"))
        )
        watermarks = self.marks.overwrite(
            watermarks, notes={"table_version": parent_version.number + 1}
        )
        watermarks = watermarks.withColumnRenamed("mark", "new_mark")
        return skew_aware_join(
            appended, watermarks, "feed_id", ["sub_category", "quarter_key"]
        )

    def _marks_of(self, table_version: Version) -> DataFrame:
        watermark_version = self.marks.current()
        if watermark_version.notes.get("table_version") == table_version.number:
            return self.marks.read(watermark_version).select("feed_id", "mark")
        return reliable_checkpoint(
            compute_high_water_marks(self.figures.read(table_version))
        )


def restate_ranges(balances: DataFrame, updates: DataFrame, folder: str) -> DataFrame:
    """Overwrite the quarter range covered by each feed's latest release.

    Unlike an upsert, this deletes rows that are absent from the release. The table in ``folder``
    is initialized from ``balances`` and returned with ``from_release`` flagging the added rows.
    Subsequent runs write only their releases, plus a marker row for each quarter covered.
    """
    valid_updates = updates.filter(has_valid_key())
    release_ranges = reliable_checkpoint(
        valid_updates.groupBy("feed_id", F.col("published_at").alias("released_at"))
        .agg(F.min(index_of_key()).alias("first"), F.max(index_of_key()).alias("last"))
        .groupBy("feed_id")
        .agg(
            F.max("released_at").alias("released_at"),
            *[
                F.max_by(bound, "released_at").alias(bound)
                for bound in ("first", "last")
            ],
        )
    )
    updates_with_range = skew_aware_join(
        valid_updates, release_ranges, "feed_id", ["update_id"]
    )
    release_rows = get_latest_updates(
        updates_with_range.filter("published_at = released_at")
    )
    quarters = release_ranges.withColumn(
        "index", F.explode(F.sequence("first", "last"))
    )
    markers = quarters.select(
        "feed_id",
        key_of_index("index").alias("quarter_key"),
        F.col("released_at").alias("published_at"),
        F.lit(True).alias("is_marker"),
    )
    changes = reliable_checkpoint(
        release_rows.unionByName(markers, allowMissingColumns=True)
    )
    initial_rows = changes.limit(0).unionByName(balances, allowMissingColumns=True)
    table = RevisedTable(
        folder,
        initial_rows,
        Revision(_FEED_QUARTER_KEY, _deduplicate_changes, _apply_restatements),
    )
    table.apply(changes)
    from_release = F.isnotnull("published_at").alias("from_release")
    return (
        table.read()
        .filter(F.isnull("is_marker"))
        .select(*BALANCE_COLUMNS, from_release)
    )


def _deduplicate_changes(changes: DataFrame) -> DataFrame:
    return newest(changes, FIGURE_KEY, VERSION_ORDER)


def _apply_restatements(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Replace each feed's quarters with rows from the latest release that has a marker for them."""
    is_restated = F.isnotnull("published_at")
    restated = _deduplicate_changes(stored.filter(is_restated).unionByName(changes))
    markers = stored.unionByName(changes).filter("is_marker")
    latest_releases = markers.groupBy(*_FEED_QUARTER_KEY).agg(
        F.max("published_at").alias("latest")
    )
    rows = stored.filter(~is_restated).unionByName(restated)
    rows = skew_aware_join(
        rows, latest_releases, _FEED_QUARTER_KEY, ["sub_category"], "left"
    )
    return rows.filter("published_at <=> latest").drop("latest")


def incremental_quarter_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append staged quarters newer than each feed's watermark and return the new rows."""
    balances = read_table(spark, data_dir, "balances")
    loader = IncrementalLoad(
        spark, get_job_folder(spark, "incremental_quarter_load"), balances
    )
    return loader.append(read_table(spark, data_dir, "balance_updates"))


def replace_restated_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the range restated by each feed's latest release and return the updated table."""
    balances = read_table(spark, data_dir, "balances")
    updates = read_table(spark, data_dir, "balance_updates")
    return restate_ranges(
        balances, updates, get_job_folder(spark, "replace_restated_range")
    )
