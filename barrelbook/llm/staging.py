"""Stage the intermediate results of multi-step operators in shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from barrelbook.session import scratch_folder

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Stage = Callable[[DataFrame], DataFrame]


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that materializes a DataFrame as Parquet until the context exits.

    After an executor failure, only the running step has to be recomputed. Shuffle files from
    completed steps are never reused, so eager cleanup is enabled to limit disk usage to one step's
    shuffle at a time. Results needed after the context must be checkpointed or written inside it.
    """
    with scratch_folder(spark) as folder:

        def stage(df: DataFrame) -> DataFrame:
            path = f"{folder}/{uuid.uuid4().hex}"
            df.write.parquet(path, compression="zstd")
            return spark.read.schema(df.schema).parquet(path)

        previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        try:
            yield stage
        finally:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)
