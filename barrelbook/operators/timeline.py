"""Skew-aware window functions for groups of any size.

A standard window sorts each group in one task, which fails once a feed makes up a third of a table.
``Timeline`` splits skewed groups into ordered slices at sampled boundaries. The window is evaluated
within each slice, then over one summary row per slice, and the two results are combined. If no
group is skewed, a standard window is used.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from barrelbook.functions.columns import ColumnOrName, as_column
from barrelbook.operators.skew import sample_skewed_groups

_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation that can be evaluated per slice and then merged.

    ``scan`` is the window function over ``value``. ``summarise`` takes a slice's values and sort
    key and returns the partial aggregate that other slices need. ``combine`` merges the
    within-slice result with the cross-slice result; either may be null.
    """

    value: Column
    scan: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def group_row_number() -> WindowMeasure:
    """Return a measure for the 1-based row number within the group."""
    return WindowMeasure(
        value=F.lit(1),
        scan=lambda value, window: F.sum(value).over(_preceding_rows(window)),
        summarise=lambda value, _: F.sum(value),
        combine=lambda local, offset: F.zeroifnull(local) + F.zeroifnull(offset) + 1,
    )


def preceding_max(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the maximum non-null value in the preceding rows."""
    return WindowMeasure(
        value=as_column(value),
        scan=lambda value, window: F.max(value).over(_preceding_rows(window)),
        summarise=lambda value, _: F.max(value),
        combine=F.greatest,
    )


def group_total(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the sum over the entire group."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowMeasure(
        value=as_column(value),
        scan=lambda value, window: F.sum(value).over(
            window.rowsBetween(*unbounded_frame)
        ),
        summarise=lambda value, _: F.sum(value),
        combine=lambda slice_sum, group_sum: F.coalesce(group_sum, slice_sum),
    )


def previous_row(*columns: str) -> WindowMeasure:
    """Return a measure for the previous row's ``columns`` as a struct (null for the first row)."""
    return WindowMeasure(
        value=F.struct(*columns),
        scan=lambda value, window: F.lag(value).over(window),
        summarise=F.max_by,
        combine=F.coalesce,
    )


def next_row(*columns: str) -> WindowMeasure:
    """Return a measure for the next row's ``columns`` as a struct (null for the last row)."""
    return WindowMeasure(
        value=F.struct(*columns),
        scan=lambda value, window: F.lead(value).over(window),
        summarise=F.min_by,
        combine=F.coalesce,
    )


class Timeline:
    """A skew-aware window over ``rows``, partitioned by ``keys`` and sorted by ``order``.

    The key and order columns must not contain nulls.

    The slice boundaries are valid for any DataFrame with the same columns, so a timeline can be
    built from raw rows, which are cheap to sample, and then applied to derived data. If every group
    is known to fit in one task, set ``may_slice=False`` to skip sampling.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        may_slice: bool = True,
    ):
        self.keys, self.order = list(keys), list(order)
        sort_key = F.struct(F.xxhash64(*keys).alias("key_hash"), *order)
        sort_key_json = F.to_json(sort_key, _MICROSECOND_TIMESTAMP_OPTIONS).alias(
            "place"
        )
        sample = sample_skewed_groups(rows, keys, sort_key_json) if may_slice else []
        self.is_sliced = bool(sample)
        if self.is_sliced:
            bounds_json = F.lit(
                "[" + ",".join(sorted({row.place for row in sample})) + "]"
            )
            key_type = rows.select(sort_key).schema[0].dataType
            bounds = F.sort_array(
                F.from_json(
                    bounds_json, ArrayType(key_type), _MICROSECOND_TIMESTAMP_OPTIONS
                )
            )
            self._is_crowded = F.xxhash64(*keys).isin({row.key_hash for row in sample})
            self._slice_no = _bisect_right(bounds, len(sample), sort_key)

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Repartition like ``repartition_unless_skewed``, reusing the existing sample."""
        return rows if self.is_sliced else rows.repartition(*self.keys)

    def annotate(self, rows: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add a column for each measure. The sort key must be unique within each group."""
        if self.is_sliced:
            return self._annotate_slices(rows, measures)
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        return rows.withColumns(
            {
                name: m.combine(m.scan(m.value, window), F.lit(None))
                for name, m in measures.items()
            }
        )

    def _annotate_slices(
        self, rows: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        slice_keys = [*self.keys, "_slice"]
        within_slice = Window.partitionBy(*slice_keys).orderBy(*self.order)
        across_slices = Window.partitionBy(*self.keys).orderBy("_slice")
        order = F.struct(*self.order)
        summaries = (
            rows.filter(self._is_crowded)
            .withColumn("_slice", self._slice_no)
            .groupBy(*slice_keys)
            .agg(
                *[
                    m.summarise(m.value, order).alias(name)
                    for name, m in measures.items()
                ]
            )
        )
        cross_slice_values = summaries.withColumns(
            {name: m.scan(F.col(name), across_slices) for name, m in measures.items()}
        )
        combined = {
            name: m.combine(m.scan(m.value, within_slice), F.col(name))
            for name, m in measures.items()
        }
        sliced = rows.withColumn(
            "_slice", F.when(self._is_crowded, self._slice_no).otherwise(0)
        )
        joined = sliced.join(
            cross_slice_values.hint("shuffle_hash"), slice_keys, "left"
        )
        return joined.withColumns(combined).drop("_slice")


def _bisect_right(bounds: Column, max_bound_count: int, sort_key: Column) -> Column:
    """Count the sorted ``bounds`` less than or equal to ``sort_key``, using binary search."""
    steps = F.lit([2**power for power in reversed(range(max_bound_count.bit_length()))])

    def search(target: Column) -> Column:
        def advance(count: Column, step: Column) -> Column:
            can_advance = F.try_element_at(bounds, count + step) <= target
            return F.when(can_advance, count + step).otherwise(count)

        return F.aggregate(steps, F.lit(0), advance)

    # Wrap the sort key in an array so it is evaluated once rather than at every step.
    return F.get(F.transform(F.array(sort_key), search), 0)
