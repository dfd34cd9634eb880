"""Spark session setup and helpers for shared storage, checkpointing and parallelism."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from barrelbook.sources.store import FileStore

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
OUTPUT_FOLDER_SETTING = "spark.barrelbook.outputDir"
MAX_CONCURRENT_ACTIONS = 16

RECOMMENDED_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which ``settings`` may override."""
    builder = SparkSession.builder.appName("barrelbook")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="barrelbook-"))
    return sc.getCheckpointDir()


def get_job_folder(spark: SparkSession, job_name: str) -> str:
    """Return the output folder for a job's tables.

    If ``spark.barrelbook.outputDir`` is set, every run of the job reuses one folder under it and
    resumes from the previous run. Otherwise each run gets a new folder under the shared folder.
    """
    output_dir = spark.conf.get(OUTPUT_FOLDER_SETTING, None)
    if output_dir:
        return f"{output_dir.rstrip('/')}/{job_name}"
    return f"{get_shared_folder(spark).rstrip('/')}/barrelbook/{job_name}-{uuid.uuid4().hex}"


def reliable_checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder to truncate lineage and survive executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def scratch_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager for a temporary folder under the shared folder, deleted on exit."""
    return FileStore(spark, get_shared_folder(spark)).scratch_folder()


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` as Parquet in the shared folder for reuse within the ``with`` block.

    Each action reads only the columns it needs, and executor loss does not trigger recomputation.
    """
    with scratch_folder(rows.sparkSession) as folder:
        rows.write.parquet(folder)
        yield rows.sparkSession.read.schema(rows.schema).parquet(folder)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently. Wait for all before raising the first failure."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for work that is expensive per byte, such as decompressing files.

    By default Spark sizes partitions by bytes, which would leave most cores idle. This uses the
    session's shuffle partition count, clamped to between one and four tasks per core.
    """
    cores = spark.sparkContext.defaultParallelism
    return min(
        max(int(spark.conf.get("spark.sql.shuffle.partitions")), cores), 4 * cores
    )
