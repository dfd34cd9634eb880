"""Column profiling for a data catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelbook.functions.columns import quoted
from barrelbook.functions.quantities import nan_to_null
from barrelbook.sources.tables import read_table

# Maps each type family to its min/max output type and the source types it covers.
_TYPE_FAMILIES = {
    "integer": ("bigint", ("tinyint", "smallint", "int", "bigint")),
    "number": ("double", ("float", "double")),
    "text": ("string", ("string", "decimal", "date", "timestamp", "timestamp_ntz")),
}


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type, missing count, min/max values and min/max string lengths.

    Min and max are reported without precision loss in the column pair for their type family:
    integer, floating point, or text (including decimals, dates and timestamps). All columns are
    profiled in one pass, and each task emits a single row.
    """

    def build_profile(name: str, dtype: str) -> Column:
        value = (
            nan_to_null(quoted(name))
            if dtype in ("float", "double")
            else F.col(quoted(name))
        )
        length = F.length(value) if dtype == "string" else F.lit(None).cast("int")
        min_max_exprs = [
            (
                agg_func(value)
                if dtype.partition("(")[0] in source_types
                else F.lit(None)
            )
            .cast(output_type)
            .alias(f"{bound}_{family}")
            for family, (output_type, source_types) in _TYPE_FAMILIES.items()
            for bound, agg_func in (("least", F.min), ("greatest", F.max))
        ]
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("missing_count"),
            *min_max_exprs,
            F.min(length).alias("shortest_text"),
            F.max(length).alias("longest_text"),
        )

    profiles = F.array(*[build_profile(name, dtype) for name, dtype in df.dtypes])
    return df.agg(profiles.alias("profiles")).select(F.inline("profiles"))


def catalog_column_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the ``balances`` table for a data catalog."""
    return profile_columns(read_table(spark, data_dir, "balances"))
