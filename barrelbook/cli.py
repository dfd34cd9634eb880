"""The ``barrelbook`` command: what a scheduler or an analyst runs."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from barrelbook.catalog import get_named_queries
from barrelbook.operators.validation import (
    MAX_MISSING_RATIO,
    MIN_ROWS,
    SheetChecks,
    ValidationError,
)
from barrelbook.plans.backfill import Backfill
from barrelbook.plans.download import Downloads
from barrelbook.plans.merging import LongTable
from barrelbook.plans.refresh import refresh
from barrelbook.plans.transformation import newest_in_each_folder, transform_workbooks
from barrelbook.session import OUTPUT_FOLDER_SETTING, build_session
from barrelbook.sources.config import read_feed_config
from barrelbook.sources.publication import PublicationError
from barrelbook.sources.tables import INPUT_SETTING

log = logging.getLogger(__name__)

Options = argparse.Namespace


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if the data failed a check that stops the run."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("barrelbook").setLevel(options.log_level)
    try:
        options.command(options)
    except (ValidationError, PublicationError) as refusal:
        log.error("%s", refusal)
        return 1
    return 0


def _refresh(options: Options) -> None:
    """Download the configured feeds, land their new releases, and publish and merge them."""
    spark = _create_session(options)
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    feeds = read_feed_config(spark, options.config)
    downloads = Downloads(spark, f"{options.output}/downloads")
    downloads.fetch(feeds, now)
    settings = {
        **_get_publish_options(options),
        "long_table": LongTable(spark, f"{options.output}/long"),
    }
    print(refresh(feeds, *downloads.since(now), options.output, **settings).folder())


def _transform(options: Options) -> None:
    """Publish the newest spreadsheet of each landing folder as the long table."""
    workbooks = newest_in_each_folder(_create_session(options), options.landing)
    print(
        transform_workbooks(
            workbooks, options.output, **_get_publish_options(options)
        ).folder()
    )


def _backfill(options: Options) -> None:
    """Load every workbook of an archive that is not loaded yet into one long history."""
    backfill = Backfill(_create_session(options), options.output)
    ledger = backfill.load(options.archive, options.run_date, options.batch_bytes)
    ledger.groupBy("status").count().show()


def _run(options: Options) -> None:
    """Run a named query or job over a folder of input tables."""
    spark = _create_session(options)
    if options.output:
        spark.conf.set(OUTPUT_FOLDER_SETTING, options.output)
    if options.balances:
        table = LongTable(spark, options.balances)
        if not table.figures.base.current().number:
            raise FileNotFoundError(f"{options.balances} holds no long table.")
        table.read().createOrReplaceTempView("merged_balances")
        spark.conf.set(f"{INPUT_SETTING}.balances", "merged_balances")
    result = get_named_queries()[options.name](spark, options.data)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=60)


def _list(_: Options) -> None:
    """List the named queries and jobs."""
    for name, query in get_named_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _create_session(options: Options) -> SparkSession:
    return build_session(options.master)


def _get_publish_options(options: Options) -> dict:
    checks = SheetChecks(
        options.min_rows, options.max_missing_ratio, fail_run=options.strict
    )
    return {
        "run_date": options.run_date,
        "checks": checks,
        "single_file": options.single_file,
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "barrelbook", description="Quarterly oil balances on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one Spark is configured for"
    )
    parser.add_argument(
        "--log-level", default="INFO", choices=("INFO", "WARNING", "ERROR")
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable[[Options], None], **paths: str
    ) -> argparse.ArgumentParser:
        name = command.__name__.removeprefix("_")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for path, meaning in paths.items():
            variable = f"BARRELBOOK_{path.upper()}"
            subparser.add_argument(
                f"--{path}",
                default=os.environ.get(variable),
                required=variable not in os.environ,
                help=f"{meaning} (or set {variable})",
            )
        return subparser

    output = "folder for all that the job writes"
    refreshing = add(_refresh, config="JSON file of the feeds", output=output)
    transforming = add(
        _transform, landing="folder of downloaded spreadsheets", output=output
    )
    backfilling = add(_backfill, archive="folder of old spreadsheets", output=output)
    backfilling.add_argument(
        "--batch-bytes", type=int, help="how much a stop may have to repeat"
    )
    for subparser in (refreshing, transforming, backfilling):
        subparser.add_argument(
            "--run-date",
            type=date.fromisoformat,
            default=date.today(),
            help="default: today",
        )
    for subparser in (refreshing, transforming):
        subparser.add_argument("--min-rows", type=int, default=MIN_ROWS)
        subparser.add_argument(
            "--max-missing-ratio", type=float, default=MAX_MISSING_RATIO
        )
        subparser.add_argument(
            "--strict", action="store_true", help="stop if a sheet fails"
        )
        subparser.add_argument(
            "--single-file", metavar="NAME", help="publish one small CSV file"
        )

    running = add(_run, data="folder of the input tables")
    running.add_argument(
        "name", choices=get_named_queries(), metavar="name", help="see 'list'"
    )
    running.add_argument(
        "--balances", metavar="PATH", help="read balances from this long table"
    )
    running.add_argument(
        "--output", help="keep the job's tables here, and go on from them"
    )
    running.add_argument("--save", metavar="PATH", help="write the result as Parquet")
    add(_list)
    return parser
