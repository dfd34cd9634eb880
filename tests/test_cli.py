"""End-to-end CLI tests, from arguments to output files. The source website is mocked."""

import csv
import json
import re
from functools import partial
from pathlib import Path

import pytest

from barrelbook import cli
from barrelbook.catalog import get_named_queries
from barrelbook.plans.download import Downloads
from barrelbook.session import OUTPUT_FOLDER_SETTING
from barrelbook.sources.tables import INPUT_SETTING
from barrelbook.sources.web import Downloader, Response
from tests.support import write_file, make_sheet, xlsx

OLD_WORKBOOK = xlsx({"Quarter": make_sheet(["2023 4th quarter"])})
NEW_WORKBOOK = xlsx({"Quarter": make_sheet(["2024 1st quarter"])})


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Yield a function that runs a CLI command in the test Spark session and returns stdout."""

    def run_command(*args, status=0) -> str:
        assert cli.main(["--log-level", "WARNING", *map(str, args)]) == status
        return capsys.readouterr().out.strip()

    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    yield run_command
    spark.conf.unset(OUTPUT_FOLDER_SETTING)
    spark.conf.unset(f"{INPUT_SETTING}.balances")


def published(output_uri: str, *columns: str) -> set[tuple]:
    with Path(output_uri.removeprefix("file:"), "oil.csv").open(newline="") as file:
        return {tuple(row[name] for name in columns) for row in csv.DictReader(file)}


def test_refresh_produces_csv_and_queryable_table_from_config(
    run, monkeypatch, tmp_path
):
    responses = {
        "https://stats.example/oil": b"<h1>Crude supply</h1><a href='/files/oil.xlsx'>",
        "https://stats.example/files/oil.xlsx": NEW_WORKBOOK,
    }
    downloader = Downloader(get=lambda url, _: Response(200, responses[url]))
    monkeypatch.setattr(cli, "Downloads", partial(Downloads, downloader=downloader))
    feed = {
        "url": "https://stats.example/oil",
        "search_term": "crude",
        "save_path": "oil",
    }
    (tmp_path / "feeds.json").write_text(json.dumps(feed))
    monkeypatch.setenv("BARRELBOOK_CONFIG", str(tmp_path / "feeds.json"))

    for run_date in ("2024-06-01", "2024-06-02"):
        options = (
            "--output",
            tmp_path,
            "--run-date",
            run_date,
            "--single-file",
            "oil.csv",
        )
        output_uri = run("refresh", *options)
        assert published(output_uri, "Quarter", "ProcessedDate") == {
            ("202401", "01/06/2024")
        }
    assert (tmp_path / "landing/files/oil/oil.xlsx").read_bytes() == NEW_WORKBOOK
    input_options = ("--data", tmp_path, "--balances", tmp_path / "long")
    stdout = run("run", "crude_total_all_quarters", *input_options)
    assert re.search(r"\|\s*52.0\|\s*1\|\s*202401", stdout)


def test_transform_uses_latest_workbook_per_folder(run, tmp_path):
    landing = tmp_path / "landing"
    write_file(landing / "1/z.xlsx", OLD_WORKBOOK, 10)
    write_file(landing / "1/a.xlsx", NEW_WORKBOOK, 20)
    write_file(landing / "1/published.csv", b"not a workbook", 30)
    write_file(landing / "2/b.xlsx", NEW_WORKBOOK, 10)
    write_file(landing / f"2/{'ab' * 32}/b.xlsx", OLD_WORKBOOK, 20)
    options = (
        "--landing",
        landing,
        "--output",
        tmp_path / "out",
        "--single-file",
        "oil.csv",
    )
    assert published(run("transform", *options), "FeedId", "FileName", "Quarter") == {
        ("1", "a.xlsx", "202401"),
        ("2", "b.xlsx", "202304"),
    }
    assert run("transform", *options, "--strict", "--min-rows", 100, status=1) == ""


def test_transform_separates_same_named_folders_and_ignores_sidecar_and_lock_files(
    run, tmp_path
):
    landing = tmp_path / "landing"
    write_file(landing / "uk/2008/oil.xlsx", OLD_WORKBOOK, 10)
    write_file(landing / "uk/2008/oil.xlsx.md5", b"a checksum", 20)
    write_file(landing / "no/2008/OIL.XLSX?v=2", NEW_WORKBOOK, 10)
    write_file(landing / "no/2008/~$oil.xlsx", b"a lock", 20)
    options = (
        "--landing",
        landing,
        "--output",
        tmp_path / "out",
        "--single-file",
        "oil.csv",
    )
    output_uri = run("transform", *options)
    assert published(output_uri, "FileName") == {("oil.xlsx",), ("OIL.XLSX?v=2",)}
    assert len(published(output_uri, "FeedId")) == 2


def test_backfill_reports_file_outcomes(run, tmp_path):
    write_file(tmp_path / "archive/a.xlsx", OLD_WORKBOOK)
    write_file(tmp_path / "archive/b.xlsx", b"")
    report = run(
        "backfill", "--archive", tmp_path / "archive", "--output", tmp_path / "out"
    )
    assert "loaded" in report and "unreadable" in report


def test_job_with_output_folder_resumes_from_previous_run(
    spark, run, awkward_dir, tmp_path
):
    job_args = ("incremental_quarter_load", "--data", awkward_dir, "--output", tmp_path)
    appended_counts = []
    for name in ("first", "second"):
        run("run", *job_args, "--save", tmp_path / name)
        appended_counts.append(spark.read.parquet(str(tmp_path / name)).count())
    assert appended_counts[0] > 0 and appended_counts[1] == 0


def test_list_shows_every_query_with_description(run):
    descriptions = dict(line.split(": ", 1) for line in run("list").splitlines())
    assert list(descriptions) == list(get_named_queries()) and all(
        descriptions.values()
    )
