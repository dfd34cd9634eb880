"""Revision history and point-in-time snapshots of figures across releases."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelbook.functions.dates import timestamp_ntz_literal
from barrelbook.functions.quantities import is_finite, nan_to_null, round_quantity
from barrelbook.operators.series import SERIES_KEY
from barrelbook.operators.skew import reduce_groups
from barrelbook.operators.timeline import (
    Timeline,
    next_row,
    group_row_number,
    previous_row,
)
from barrelbook.operators.versions import (
    FIGURE_KEY,
    VERSION_ORDER,
    has_valid_key,
    with_initial_version,
    newest,
)
from barrelbook.session import reliable_checkpoint, get_job_folder
from barrelbook.sources.tables import read_table
from barrelbook.sources.versioned import VersionedTable


def get_latest_versions(updates: DataFrame) -> DataFrame:
    """Return the latest staged row per key, valid or not, with a count of distinct ``versions``."""
    value_cols = ["category", "quantity", "file_name"]
    latest = F.max(F.struct(*VERSION_ORDER, *value_cols)).alias("last")

    def aggregate_versions(df: DataFrame) -> DataFrame:
        return (
            df.distinct()
            .groupBy(*FIGURE_KEY)
            .agg(latest, F.count("*").alias("versions"))
        )

    return (
        reduce_groups(
            updates.select(*FIGURE_KEY, *VERSION_ORDER, *value_cols),
            FIGURE_KEY,
            aggregate_versions,
        )
        .select(*FIGURE_KEY, "last.*", "versions")
        .select(*FIGURE_KEY, "update_id", *value_cols, "published_at", "versions")
    )


def build_value_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each figure, with validity intervals by publication time.

    A release that repeats the current value does not create a new version.
    """
    valid_updates = updates.filter(has_valid_key()).select(
        *FIGURE_KEY, *VERSION_ORDER, nan_to_null().alias("quantity"), "file_name"
    )
    return reduce_groups(
        valid_updates,
        FIGURE_KEY,
        _build_history,
        partial(_build_history, is_crowded=True),
    )


def _build_history(usable: DataFrame, is_crowded: bool = False) -> DataFrame:
    timeline = Timeline(usable, FIGURE_KEY, ["published_at"], may_slice=is_crowded)
    deduplicated = newest(usable, [*FIGURE_KEY, "published_at"], ["update_id"])
    changes = timeline.annotate(deduplicated, before=previous_row("quantity")).filter(
        F.isnull("before") | ~F.equal_null("quantity", "before.quantity")
    )
    if timeline.is_sliced:
        changes = reliable_checkpoint(changes)
    versions = timeline.annotate(
        changes, version_no=group_row_number(), after=next_row("published_at")
    )
    return versions.select(
        *FIGURE_KEY,
        "version_no",
        "quantity",
        F.col("published_at").alias("valid_from"),
        F.col("after.published_at").alias("valid_to"),
        "file_name",
    )


def write_value_history(updates: DataFrame, folder: str) -> DataFrame:
    """Overwrite the history table in ``folder`` and return the stored rows."""
    return VersionedTable(updates.sparkSession, folder).overwrite(
        build_value_history(updates)
    )


def get_snapshot_as_of(
    balances: DataFrame, updates: DataFrame, as_of: datetime
) -> DataFrame:
    """Return a snapshot of the long table just before ``as_of``, with each figure's current value.

    The cutoff applies to a release's load time, not its publication time.
    """
    version = F.struct(*VERSION_ORDER, "quantity", "file_name").alias("version")

    def select_versions(df: DataFrame, is_before_cutoff: Column) -> DataFrame:
        return df.select(*FIGURE_KEY, version, is_before_cutoff.alias("was_known"))

    staged = select_versions(
        updates.filter(has_valid_key()),
        F.col("loaded_at") < timestamp_ntz_literal(as_of),
    )
    return (
        select_versions(with_initial_version(balances), F.lit(True))
        .unionByName(staged)
        .groupBy(*FIGURE_KEY)
        .agg(
            F.max(F.when(F.col("was_known"), F.col("version"))).alias("known"),
            F.max("version").alias("latest"),
        )
        .filter(F.isnotnull("known"))
        .select(
            *FIGURE_KEY,
            "known.quantity",
            "known.file_name",
            F.col("latest.quantity").alias("current_quantity"),
        )
    )


def summarize_revisions(updates: DataFrame) -> DataFrame:
    """Aggregate the change from each figure's earliest to latest staged value, per series."""
    version = F.struct(*VERSION_ORDER, "quantity")
    revision = F.col("latest.quantity") - F.col("earliest.quantity")
    absolute_revision = round_quantity(F.sum(F.abs(revision)))
    initial_absolute_total = F.sum(F.abs("earliest.quantity"))
    return (
        updates.filter(has_valid_key() & is_finite())
        .groupBy(*FIGURE_KEY)
        .agg(F.min(version).alias("earliest"), F.max(version).alias("latest"))
        .filter("earliest.update_id <> latest.update_id")
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("figure_count"),
            F.count_if(revision != 0).alias("revised_count"),
            round_quantity(F.sum(revision)).alias("net_revision"),
            absolute_revision.alias("absolute_revision"),
            F.try_divide(absolute_revision, initial_absolute_total).alias(
                "relative_revision"
            ),
        )
    )


def dedup_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the staged rows, keeping the latest version of each key."""
    return get_latest_versions(read_table(spark, data_dir, "balance_updates"))


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history of every staged figure."""
    updates = read_table(spark, data_dir, "balance_updates")
    return write_value_history(updates, get_job_folder(spark, "revision_history"))


def balances_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the long table as of the start of 2008."""
    balances = read_table(spark, data_dir, "balances")
    return get_snapshot_as_of(
        balances, read_table(spark, data_dir, "balance_updates"), datetime(2008, 1, 1)
    )


def first_estimate_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the size and direction of revisions to each series' initial estimates."""
    return summarize_revisions(read_table(spark, data_dir, "balance_updates"))
