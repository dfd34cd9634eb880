"""An exact edit-distance join that avoids a cross join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_within_edit_distance(
    left: DataFrame, right: DataFrame, left_col: str, right_col: str, max_distance: int
) -> DataFrame:
    """Join rows whose strings are at most ``max_distance`` edits apart, adding ``distance``.

    Each right string is split into ``max_distance + 1`` segments, so in any match at least one
    segment is unedited and only slightly shifted (Li et al., "Pass-Join", 2011). An equi-join on
    the segments therefore finds every matching pair, returning it once per shared segment.
    """
    segment_count = max_distance + 1

    def hash_segment(text_col: str, right_length: Column, shift: Column) -> Column:
        index = F.col("_piece_no")
        start = F.floor(right_length * index / segment_count).cast("int")
        end = F.floor(right_length * (index + 1) / segment_count).cast("int")
        return F.xxhash64(
            right_length, index, F.substr(text_col, start + shift + 1, end - start)
        )

    def explode_range(df: DataFrame, name: str, first: int, last: int) -> DataFrame:
        return df.withColumn(name, F.explode(F.sequence(F.lit(first), F.lit(last))))

    segments = explode_range(right, "_piece_no", 0, max_distance).select(
        *right.columns,
        hash_segment(right_col, F.length(right_col), F.lit(0)).alias("_piece"),
    )
    probes = explode_range(left, "_piece_no", 0, max_distance)
    probes = explode_range(probes, "_longer_by", -max_distance, max_distance)
    probes = explode_range(probes, "_shift", -max_distance, max_distance)
    # Prune probes: some unedited segment is preceded by no more edits than segments.
    probes = probes.filter(
        (F.abs("_shift") <= F.col("_piece_no"))
        & (
            F.abs(F.col("_longer_by") - F.col("_shift"))
            <= max_distance - F.col("_piece_no")
        )
    )
    right_length = F.length(left_col) - F.col("_longer_by")
    join_key = hash_segment(left_col, right_length, F.col("_shift"))
    return (
        probes.select(*left.columns, join_key.alias("_piece"))
        .join(segments, "_piece")
        .withColumn("distance", F.levenshtein(left_col, right_col, max_distance))
        .filter("distance >= 0")
        .drop("_piece")
    )
