"""Streaming jobs over staged updates. Final state is independent of row order and batching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barrelbook.functions.dates import format_year_month
from barrelbook.functions.labels import is_section_total
from barrelbook.functions.quantities import finite_or_null, is_missing, round_quantity
from barrelbook.functions.quarters import (
    QUARTER_NUMBERS,
    configured_mark,
    index_of_key,
    is_quarter_key,
)
from barrelbook.operators.series import SERIES_KEY, with_calendar_columns
from barrelbook.operators.validation import USUAL_CHECKS, SheetChecks
from barrelbook.operators.versions import (
    VERSION_ORDER,
    has_valid_key,
    with_initial_version,
)
from barrelbook.plans.merging import LongTable
from barrelbook.session import get_job_folder, run_concurrently
from barrelbook.sources.revised import RevisedTable, Revision
from barrelbook.sources.tables import SCHEMAS, create_empty_df, read_table, stream_table
from barrelbook.sources.versioned import FeedTable, Partitioning, VersionedTable
from barrelbook.streaming import runner

LATENESS_THRESHOLD = "INTERVAL 24 HOURS"

_DEDUP_KEY = ("update_id", "loaded_at")


def start_upsert_stream(
    updates: DataFrame, table: LongTable, every: str | None = None
) -> StreamingQuery:
    """Upsert each micro-batch into the long table. Merges are idempotent, so restarts are safe."""
    return runner.for_each_batch(
        updates, lambda batch_df, _: table.merge(batch_df), table.folder, every
    )


class ValidatedUpdateLog:
    """Deduplicate updates, routing valid rows to ``log`` and invalid rows to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        empty_df = create_empty_df(spark, SCHEMAS["balance_updates"])
        self.log = runner.StreamDeduplicator(f"{folder}/log", empty_df, *_DEDUP_KEY)
        self.quarantine = runner.StreamDeduplicator(
            f"{folder}/quarantine", empty_df, *_DEDUP_KEY
        )

    def start(self, updates: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query that logs staged updates."""
        return runner.for_each_batch(updates, self._sort_out, self.folder, every)

    def _sort_out(self, batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.log.add(batch_df.filter(has_valid_key()), batch_id),
            lambda: self.quarantine.add(batch_df.filter(~has_valid_key()), batch_id),
        )


class QuarterWatermarks:
    """Track each feed's latest quarter and the release that first published it.

    New rows and stored watermarks are ranked by the same ordering, so a watermark never regresses.
    """

    _COLUMNS = ("quarter_key", *VERSION_ORDER, "file_name")

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        initial_df = self._leading(create_empty_df(spark, SCHEMAS["balance_updates"]))
        self.table = FeedTable(spark, f"{folder}/marks", initial_df)

    def start(self, updates: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query that advances watermarks from staged updates."""

        def advance_watermarks(batch_df: DataFrame, _: int) -> None:
            self.table.merge(
                batch_df,
                lambda stored_df, new_df: self._leading(stored_df.unionByName(new_df)),
            )

        valid_df = updates.filter(is_quarter_key()).select("feed_id", *self._COLUMNS)
        return runner.for_each_batch(valid_df, advance_watermarks, self.folder, every)

    def against(self, feeds: DataFrame) -> DataFrame:
        """Compare each watermark with its feed's configured quarter and flag the newer ones."""
        configured_quarter = configured_mark("latest_quarter")
        return (
            self.table.read()
            .join(feeds, "feed_id", "left")
            .select(
                "feed_id",
                F.col("quarter_key").alias("newest_quarter"),
                F.col("published_at").alias("first_published"),
                "file_name",
                configured_quarter.alias("configured_quarter"),
                F.coalesce(
                    F.col("quarter_key") > configured_quarter, F.lit(False)
                ).alias("is_newer"),
            )
        )

    def _leading(self, df: DataFrame) -> DataFrame:
        # min() over structs requires sorting all rows, while min() over numbers does not, so
        # pre-aggregate to one row per release and quarter.
        by_release = df.groupBy("feed_id", "quarter_key", "published_at", "file_name")
        first_updates = by_release.agg(F.min("update_id").alias("update_id"))
        watermark = F.min(F.struct(-index_of_key(), *self._COLUMNS))
        return first_updates.groupBy("feed_id").agg(
            *[watermark[name].alias(name) for name in self._COLUMNS]
        )


class DailyQuality:
    """Count rows, missing quantities and late rows per feed and publication date.

    Each update is counted on first arrival, no matter how late it is.
    """

    _DAY = ("feed_id", "publish_date")
    _COUNTS = ("row_count", "missing_count", "late_count")

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        empty_df = self._tallies(create_empty_df(spark, SCHEMAS["balance_updates"]))
        by_month = Partitioning("month", format_year_month("publish_date"))
        self.counted = runner.StreamDeduplicator(
            f"{folder}/counted", empty_df, *_DEDUP_KEY
        )
        self.days = VersionedTable(
            spark, f"{folder}/days", by_month, opening=self._summed(empty_df)
        )

    def start(self, updates: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query that counts staged updates."""
        return runner.for_each_batch(
            self._tallies(updates), self._count, self.folder, every
        )

    def read(self, checks: SheetChecks = USUAL_CHECKS) -> DataFrame:
        """Return the daily counts with the first failed quality check for each day."""
        row_count = F.col("row_count")
        is_sparse = F.col("missing_count") / row_count > checks.max_missing_ratio
        verdict = checks.verdict(row_count, is_sparse, has_key=F.lit(True))
        return self.days.read().select(
            *self._DAY, *self._COUNTS, verdict.alias("verdict")
        )

    def _count(self, counts_df: DataFrame, batch_id: int) -> None:
        def merge_counts(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return self._summed(stored_df.union(new_df.select(stored_df.columns)))

        self.counted.add(
            counts_df,
            batch_id,
            lambda new_df: runner.merge_batch_idempotently(
                self.days, new_df, merge_counts, batch_id
            ),
        )

    def _summed(self, counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(*self._DAY).agg(
            *[F.sum(name).alias(name) for name in self._COUNTS]
        )

    @staticmethod
    def _tallies(updates: DataFrame) -> DataFrame:
        is_late = F.col("loaded_at") > F.col("published_at") + F.expr(
            LATENESS_THRESHOLD
        )
        return updates.select(
            *_DEDUP_KEY,
            "feed_id",
            F.col("published_at").cast("date").alias("publish_date"),
            F.lit(1).alias("row_count"),
            is_missing().cast("int").alias("missing_count"),
            is_late.cast("int").alias("late_count"),
        )


class AnnualTotals:
    """Maintain annual totals for the three sections, initialized from ``balances``.

    Each row stores the current version of a year's four quarters alongside their total. A revision
    replaces its quarter's value, so revised quantities are never double-counted.
    """

    _YEAR = (*SERIES_KEY, "data_year")
    _QUARTERS = tuple(f"q{number}" for number in QUARTER_NUMBERS)

    def __init__(self, folder: str, balances: DataFrame):
        self.folder = folder
        initial_df = self._totalled(self._in_columns(with_initial_version(balances)))
        revision = Revision(
            self._YEAR,
            self._totalled,
            lambda stored_df, new_df: self._totalled(stored_df.unionByName(new_df)),
        )
        self.table = RevisedTable(f"{folder}/totals", initial_df, revision)

    def start(self, updates: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query that applies staged updates to the totals."""
        wide_df = self._in_columns(updates)
        return runner.for_each_batch(
            wide_df, lambda batch_df, _: self.table.apply(batch_df), self.folder, every
        )

    def read(self) -> DataFrame:
        """Return each year's sum of finite quantities and the number of contributing quarters."""
        return self.table.read().select(*self._YEAR, "total", "quarter_count")

    def _in_columns(self, df: DataFrame) -> DataFrame:
        version = F.struct(*VERSION_ORDER, "quantity")
        quarter_cols = [
            F.when(F.col("quarter_no") == number, version) for number in QUARTER_NUMBERS
        ]
        section_totals = with_calendar_columns(df.filter(is_section_total()))
        return section_totals.select(*self._YEAR, *quarter_cols).toDF(
            *self._YEAR, *self._QUARTERS
        )

    def _totalled(self, df: DataFrame) -> DataFrame:
        quantities = [finite_or_null(f"{name}.quantity") for name in self._QUARTERS]
        finite_quantities = F.array_compact(F.array(*quantities))
        total = F.aggregate(
            finite_quantities, F.lit(0.0), lambda acc, quantity: acc + quantity
        )
        return (
            df.groupBy(*self._YEAR)
            .agg(*[F.max(name).alias(name) for name in self._QUARTERS])
            .withColumns(
                {
                    "total": F.when(
                        F.size(finite_quantities) > 0, round_quantity(total)
                    ),
                    "quarter_count": F.size(finite_quantities).cast("long"),
                }
            )
        )


def _stream_staged_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "balance_updates")


def stream_merge_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stream of staged updates into the long table and return the result."""
    balances = read_table(spark, data_dir, "balances")
    table = LongTable(spark, get_job_folder(spark, "stream_merge_updates"), balances)
    start_upsert_stream(
        _stream_staged_updates(spark, data_dir), table
    ).awaitTermination()
    return table.read("update_id")


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream of staged updates and return the log of valid updates."""
    update_log = ValidatedUpdateLog(
        spark, get_job_folder(spark, "stream_drop_redeliveries")
    )
    update_log.start(_stream_staged_updates(spark, data_dir)).awaitTermination()
    return update_log.log.read().drop("category", "file_name", "processed_date")


def stream_quarter_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feed's latest quarter in the update stream with its configured watermark."""
    watermarks = QuarterWatermarks(spark, get_job_folder(spark, "stream_quarter_marks"))
    watermarks.start(_stream_staged_updates(spark, data_dir)).awaitTermination()
    return watermarks.against(read_table(spark, data_dir, "feeds"))


def stream_daily_load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on the update stream, per feed and publication date."""
    quality = DailyQuality(spark, get_job_folder(spark, "stream_daily_load_quality"))
    quality.start(_stream_staged_updates(spark, data_dir)).awaitTermination()
    return quality.read()


def stream_annual_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stream of revisions and return annual production, import and export totals."""
    balances = read_table(spark, data_dir, "balances")
    totals = AnnualTotals(get_job_folder(spark, "stream_annual_totals"), balances)
    totals.start(_stream_staged_updates(spark, data_dir)).awaitTermination()
    return totals.read()
