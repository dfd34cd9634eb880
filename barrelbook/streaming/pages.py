"""Streaming jobs over page fetches: new-link alerts and fetch-to-file lineage."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barrelbook.functions.dates import format_year_month, timestamp_ntz_literal
from barrelbook.operators.pages import (
    filter_successful_pages,
    is_success,
    with_first_link,
)
from barrelbook.operators.skew import skew_aware_join
from barrelbook.operators.timeline import Timeline, preceding_max
from barrelbook.operators.versions import replace_by_key
from barrelbook.session import computed_once, get_job_folder
from barrelbook.sources.tables import (
    create_empty_df,
    repartition_if_small,
    read_table,
    stream_table,
)
from barrelbook.sources.versioned import FeedTable, Partitioning, VersionedTable
from barrelbook.streaming import runner

MAX_WAIT = timedelta(minutes=15)

_LINK_KEY = ("feed_id", "link")
_LINK_EVENT_SCHEMA = (
    "fetch_id bigint, fetched_at timestamp_ntz, feed_id bigint, link string"
)
_LINK_SCHEMA = (
    "feed_id bigint, link string, first_seen timestamp_ntz, last_seen timestamp_ntz, "
    "fetch_count bigint"
)
_LINEAGE_SCHEMA = "file_id bigint, feed_id bigint, fetch_id bigint, wait_seconds bigint, at timestamp_ntz"


class LinkMonitor:
    """Track each page's first matching link in ``links`` and append new ones to ``alerts``.

    Links are extracted from the pages before fetches are deduplicated. Every table records its
    last committed batch, so a restart neither duplicates alerts nor double-counts fetches.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        self.folder = job_dir
        self.sightings = runner.StreamDeduplicator(
            f"{job_dir}/sightings",
            create_empty_df(spark, _LINK_EVENT_SCHEMA),
            "fetch_id",
            "fetched_at",
        )
        self.links = FeedTable(
            spark, f"{job_dir}/links", opening=create_empty_df(spark, _LINK_SCHEMA)
        )
        self.alerts = VersionedTable(spark, f"{job_dir}/alerts")

    def start(
        self, fetches_df: DataFrame, feeds_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume monitoring a stream of page fetches."""
        feed_config_df = feeds_df.select("feed_id", "search_term", "site_prefix")
        process_batch = partial(self._record, feed_config_df)
        return runner.for_each_batch(
            filter_successful_pages(fetches_df), process_batch, self.folder, every
        )

    def read(self) -> DataFrame:
        """Return each feed's links with their first-seen and last-seen times and fetch counts."""
        return self.links.read().drop(self.links.partitioning.column)

    def _record(
        self, feed_config_df: DataFrame, pages_df: DataFrame, batch_no: int
    ) -> None:
        enriched_df = skew_aware_join(
            repartition_if_small(pages_df), feed_config_df, "feed_id", ["fetch_id"]
        )
        link_events_df = with_first_link(enriched_df)
        self.sightings.add(link_events_df, batch_no, partial(self._announce, batch_no))

    def _announce(self, batch_no: int, link_events_df: DataFrame) -> None:
        link_stats_df = link_events_df.filter(F.isnotnull("link")).select(
            *_LINK_KEY,
            F.col("fetched_at").alias("first_seen"),
            F.col("fetched_at").alias("last_seen"),
            F.lit(1).alias("fetch_count"),
        )
        new_links_df = (
            _summed(link_stats_df)
            .join(self.read(), list(_LINK_KEY), "anti")
            .select(*_LINK_KEY, "first_seen")
        )
        runner.append_once(self.alerts, new_links_df, batch_no)
        runner.merge_batch_idempotently(
            self.links,
            link_stats_df,
            lambda old, new: _summed(old.union(new)),
            batch_no,
        )


def _summed(link_stats_df: DataFrame) -> DataFrame:
    return link_stats_df.groupBy(*_LINK_KEY).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("fetch_count").alias("fetch_count"),
    )


class FileLineage:
    """As-of join each file to the latest preceding successful fetch within ``max_wait``.

    Both streams are appended to one event table partitioned by month. Each batch rematches only
    the files in the time buckets it affects, which also handles late-arriving fetches. Matching
    uses a running maximum over the ordered events, avoiding a many-to-many join of fetches and
    files for high-volume feeds.
    """

    def __init__(
        self, spark: SparkSession, job_dir: str, max_wait: timedelta = MAX_WAIT
    ):
        self.folder, self.longest_wait = job_dir, max_wait
        by_month = Partitioning("month", format_year_month("at"))
        self.events = VersionedTable(spark, f"{job_dir}/events", by_month)
        self.table = VersionedTable(
            spark,
            f"{job_dir}/lineage",
            by_month,
            opening=create_empty_df(spark, _LINEAGE_SCHEMA),
        )

    def start(
        self, fetches_df: DataFrame, workbooks_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume matching the workbook stream to the fetch stream."""
        successful_df = fetches_df.filter(is_success())
        fetch_events_df = successful_df.select(
            "feed_id", "fetched_at", F.lit(False), "fetch_id"
        )
        file_events_df = workbooks_df.select(
            "feed_id", "modified_at", F.lit(True), "file_id"
        )
        events_df = fetch_events_df.union(file_events_df).toDF(
            "feed_id", "at", "is_file", "id"
        )
        return runner.for_each_batch(events_df, self._trace, self.folder, every)

    def read(self) -> DataFrame:
        """Return each file with its fetch ID and delay in seconds, both null if unmatched."""
        return self.table.read().select(
            "file_id", "feed_id", "fetch_id", "wait_seconds"
        )

    def _trace(self, batch_df: DataFrame, batch_no: int) -> None:
        runner.append_once(self.events, batch_df, batch_no)
        max_wait = F.make_dt_interval(secs=F.lit(self.longest_wait.total_seconds()))
        # An event can affect files in its own time bucket and the next. Matching those files also
        # requires events from the previous bucket.
        offsets_df = batch_df.select(
            "feed_id", "at", F.explode(F.lit([-1, 0, 1])).alias("step")
        )
        shifted_df = offsets_df.withColumn("at", F.col("at") + max_wait * F.col("step"))
        buckets_df = shifted_df.groupBy("feed_id", self._slot()).agg(
            (F.max("step") >= 0).alias("is_open")
        )
        events_df = self.events.read(
            partitions=self.events.partitioning.partitions_of(shifted_df)
        )
        events_df = events_df.select("feed_id", "at", "is_file", "id", self._slot())
        timeline = Timeline(events_df, ["feed_id"], ["at", "is_file", "id"])
        affected_df = skew_aware_join(
            events_df, buckets_df, ["feed_id", "slot"], spread_by=["id"]
        )
        latest_fetch = preceding_max(F.when(~F.col("is_file"), F.struct("at", "id")))
        elapsed = F.col("at") - F.col("visit.at")
        matches_df = (
            timeline.annotate(
                timeline.gathered(affected_df).distinct(), visit=latest_fetch
            )
            .filter("is_file AND is_open")
            .select(
                F.col("id").alias("file_id"),
                "feed_id",
                F.when(elapsed <= max_wait, F.col("visit.id")).alias("fetch_id"),
                F.when(elapsed <= max_wait, elapsed.cast("long")).alias("wait_seconds"),
                "at",
            )
        )
        with computed_once(matches_df) as materialized_df:
            self.table.merge(materialized_df, replace_by_key(["file_id"]))

    def _slot(self) -> Column:
        seconds = (F.col("at") - timestamp_ntz_literal(datetime.min)).cast("long")
        return F.floor(seconds / self.longest_wait.total_seconds()).alias("slot")


def stream_new_link_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process available fetches and return each spreadsheet link listed first on a feed's page."""
    monitor = LinkMonitor(spark, get_job_folder(spark, "stream_new_link_alerts"))
    feeds_df = read_table(spark, data_dir, "feeds")
    monitor.start(
        stream_table(spark, data_dir, "page_fetches"), feeds_df
    ).awaitTermination()
    return monitor.read()


def stream_fetch_download_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each workbook in the stream to the page fetch that triggered its download."""
    lineage = FileLineage(spark, get_job_folder(spark, "stream_fetch_download_match"))
    fetches_df = stream_table(spark, data_dir, "page_fetches")
    lineage.start(
        fetches_df, stream_table(spark, data_dir, "workbooks")
    ).awaitTermination()
    return lineage.read()
