"""Figure versioning: validate staged rows, select the latest version and upsert it."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barrelbook.functions.quarters import is_quarter_key
from barrelbook.operators.series import SERIES_KEY
from barrelbook.operators.skew import gathered, reduce_groups

FIGURE_KEY = ("feed_id", "sub_category", "quarter_key")
FIGURE_VALUE_COLUMNS = ("category", "quantity", "file_name", "processed_date")
# Releases are ordered by publication time, never by load time.
VERSION_ORDER = ("published_at", "update_id")


class DuplicateFiguresError(ValueError):
    """Raised when a table that must be unique by figure key contains duplicates."""


def has_valid_key() -> Column:
    """Check that a staged row has a non-null label and a well-formed quarter key."""
    return F.isnotnull("sub_category") & is_quarter_key()


def newest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest row for each key, as ranked by ``order``.

    Uses an aggregate rather than a window, so each task reduces a key to one row before the
    shuffle, however many rows the key has.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order)]
    latest = F.max(F.struct(*order, *value_cols)).alias("_last")
    return df.groupBy(*keys).agg(latest).select(*keys, "_last.*")


def get_latest_updates(
    updates: DataFrame,
    extra_keys: Sequence[str] = (),
    partition_by: Sequence[str] = FIGURE_KEY,
) -> DataFrame:
    """Return the latest valid update for each combination of figure key and ``extra_keys``.

    Partitioning by figure key lets ``upsert`` use the result without another shuffle. If the result
    is only written out, partition by ``SERIES_KEY``: a series' rows are similar and compress far
    better together.
    """
    valid = updates.filter(has_valid_key()).select(
        *extra_keys, *FIGURE_KEY, *VERSION_ORDER, *FIGURE_VALUE_COLUMNS
    )
    keys = [*FIGURE_KEY, *extra_keys]
    return reduce_groups(
        valid, partition_by, lambda df: newest(df, keys, VERSION_ORDER), repeatable=True
    )


def with_initial_version(balances: DataFrame) -> DataFrame:
    """Add the ``upsert`` metadata columns, with a null version that sorts before any update."""
    return balances.select(
        *FIGURE_KEY,
        F.lit(None).cast("timestamp_ntz").alias("published_at"),
        F.lit(None).cast("bigint").alias("update_id"),
        *FIGURE_VALUE_COLUMNS,
        F.lit("kept").alias("merge_action"),
    )


def upsert(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates``, which must have at most one row per figure, into ``target``.

    An update overwrites all values, even with null, unless the target row has the same or a newer
    version. Merges are therefore idempotent and order-independent.

    ``merge_action`` records how a row last changed: ``inserted``, ``updated``, or ``kept`` if it
    has never changed.
    """
    payload_cols = [*VERSION_ORDER, *FIGURE_VALUE_COLUMNS]
    joined = target.select(
        *FIGURE_KEY, F.struct(*payload_cols).alias("old"), "merge_action"
    ).join(
        updates.select(*FIGURE_KEY, F.struct(*payload_cols).alias("new")),
        list(FIGURE_KEY),
        "full",
    )
    is_newer = F.isnotnull("new") & (_version_struct("new") > _version_struct("old"))
    action = F.when(F.isnull("old"), "inserted").when(is_newer, "updated")
    return joined.select(
        *FIGURE_KEY,
        F.when(is_newer, F.col("new")).otherwise(F.col("old")).alias("row"),
        action.otherwise(F.col("merge_action")).alias("merge_action"),
    ).select(*FIGURE_KEY, "row.*", "merge_action")


def classify_upsert_outcomes(
    target: DataFrame, updates: DataFrame, batch_col: str
) -> DataFrame:
    """Return the ``outcome`` of applying each update to ``target`` in ``batch_col`` order.

    The outcome is ``inserted``, ``changed``, ``unchanged``, or ``stale`` if the same or a newer
    version was already applied. A figure has at most one update per batch, so even a whole series
    is small.
    """
    new = F.struct(*VERSION_ORDER, "quantity").alias("new")
    history = updates.select(*FIGURE_KEY, new, batch_col)
    history = history.unionByName(
        target.select(*FIGURE_KEY, new), allowMissingColumns=True
    )
    history = gathered(history, SERIES_KEY, history.count())
    preceding = (
        Window.partitionBy(*FIGURE_KEY)
        .orderBy(batch_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    outcome = (
        F.when(F.isnull("old"), "inserted")
        .when(_version_struct("new") <= _version_struct("old"), "stale")
        .when(F.equal_null("new.quantity", "old.quantity"), "unchanged")
        .otherwise("changed")
    )
    compared = history.withColumn("old", F.max("new").over(preceding)).filter(
        F.isnotnull(batch_col)
    )
    return compared.select(*FIGURE_KEY, batch_col, outcome.alias("outcome"))


def _version_struct(struct_col: str) -> Column:
    return F.struct(*[f"{struct_col}.{name}" for name in VERSION_ORDER])


def replace_by_key(keys: Sequence[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Return a merge function that upserts rows by ``keys`` without comparing versions."""
    return lambda target, updates: target.join(updates, list(keys), "anti").unionByName(
        updates
    )


def require_unique_figures(df: DataFrame) -> None:
    """Raise ``DuplicateFiguresError`` if any figure key appears more than once."""
    counts = reduce_groups(
        df.select(*FIGURE_KEY),
        SERIES_KEY,
        lambda rows: rows.groupBy(*FIGURE_KEY).count(),
    )
    duplicates = counts.filter("count > 1")
    count, example = duplicates.agg(F.count("*"), F.min(F.struct(*FIGURE_KEY))).first()
    if count:
        raise DuplicateFiguresError(
            f"{count} figures appear twice, such as {example.asDict()}."
        )
