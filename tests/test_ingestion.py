"""Tests for downloads, the landing zone and the scheduled refresh. All sites and pages are fake."""

import hashlib
import io
import json
import urllib.error
from datetime import date
from email.message import Message
from unittest import mock

import pytest

from barrelbook.plans.download import Downloads
from barrelbook.plans.ingestion import LandingZone, ingest_new_releases
from barrelbook.plans.refresh import refresh, refresh_end_to_end
from barrelbook.sources.config import read_feed_config
from barrelbook.sources.versioned import VersionedTable
from barrelbook.sources.web import Downloader, Response, http_get
from tests import by_hand
from tests.support import (
    assert_same_rows,
    day,
    read_files_recursively,
    create_dataframe,
    stopping_before_commit,
    to_sorted_tuples,
    make_sheet,
    xlsx,
)

SITE = "https://stats.example"
PAGE = '<h1>Crude supply</h1><a href="/path/to/file.xlsx">Download</a>'
RUN_DATE = date(2024, 9, 1)
SPRING_WORKBOOK = xlsx(
    {"Quarter": make_sheet(["2023 1st quarter", "2024 2nd quarter"])}
)
AUTUMN_WORKBOOK = xlsx({"Quarter": make_sheet(["2024 3rd quarter"])})


def feed(feed_id, save_path=None):
    settings = (SITE, "crude supply", "2023 1st quarter", save_path or f"in/{feed_id}")
    return (feed_id, f"{SITE}/{feed_id}", *settings)


def make_ingestion_inputs(
    spark, workbooks, feeds=None, href="/path/to/file.xlsx", day_offset=0
):
    """Build ingestion inputs where each feed's page links to its entry in ``workbooks``."""
    page = PAGE.replace("/path/to/file.xlsx", href)
    workbook_rows = [
        (n, n, SITE + href, "a.xlsx", day(day_offset), content)
        for n, content in workbooks.items()
    ]
    return (
        create_dataframe(spark, "feeds", feeds or map(feed, workbooks)),
        create_dataframe(
            spark,
            "page_fetches",
            [(n, n, day(day_offset), 200, page) for n in workbooks],
        ),
        create_dataframe(spark, "workbooks", workbook_rows),
    )


def get_outcomes_by_feed(df):
    return dict(df.select("feed_id", "outcome").collect())


def count_rows_by_feed_and_quarter(publication):
    return to_sorted_tuples(
        publication.read().groupBy("feed_id", "quarter_key").count()
    )


def test_ingestion_outcomes_match_reference(spark, data_dir):
    expected = [
        (feed_id, outcome, link, workbook and workbook["file_id"], latest_quarter)
        for feed_id, outcome, link, workbook, latest_quarter in by_hand.reference_ingestion(
            data_dir
        )
    ]
    assert_same_rows(ingest_new_releases(spark, data_dir), expected)


def test_end_to_end_refresh_matches_reference_crude_series(spark, data_dir):
    expected = [
        (feed_id, quarter_key, quantity, workbook["file_name"])
        for feed_id, outcome, _, workbook, _ in by_hand.reference_ingestion(data_dir)
        if outcome == "landed"
        for _, sub_category, quarter_key, quantity in by_hand.QuarterSheet(
            workbook
        ).long_rows()
        if sub_category == "Indigenous production_Crude Oil & NGLs"
    ]
    assert_same_rows(refresh_end_to_end(spark, data_dir), expected)


def test_release_is_landed_unchanged_exactly_once(spark, folder):
    landing = LandingZone(spark, folder)
    inputs = make_ingestion_inputs(spark, {1: SPRING_WORKBOOK, 2: b"<html>"})
    assert get_outcomes_by_feed(landing.ingest(*inputs)) == {
        1: "landed",
        2: "unreadable",
    }
    assert get_outcomes_by_feed(landing.ingest(*inputs)) == {
        1: "not_newer",
        2: "unreadable",
    }
    assert read_files_recursively(landing.files_folder) == {
        "in/1/file.xlsx": SPRING_WORKBOOK
    }
    assert to_sorted_tuples(landing.marks.read().select("feed_id", "mark")) == [
        (1, "202402")
    ]
    assert to_sorted_tuples(landing.outcomes.read().groupBy("run_no").count()) == [
        (1, 2),
        (2, 2),
    ]


def test_reused_file_name_does_not_overwrite_existing_file(spark, folder):
    landing = LandingZone(spark, folder)
    for content in (SPRING_WORKBOOK, AUTUMN_WORKBOOK):
        landing.ingest(*make_ingestion_inputs(spark, {1: content}))
    files = read_files_recursively(landing.files_folder)
    watermarks = landing.marks.read().collect()
    assert {row.mark: files[row.path] for row in watermarks} == {
        "202402": SPRING_WORKBOOK,
        "202403": AUTUMN_WORKBOOK,
    }
    assert all(
        path.startswith("in/1/") and path.endswith("/file.xlsx") for path in files
    )


def test_landing_failure_does_not_advance_watermark_or_block_other_feeds(spark, folder):
    feeds = [feed(1, "../outside"), feed(2, "x" * 300), feed(3, "/rooted/")]
    landing = LandingZone(spark, folder)
    outcomes_df = landing.ingest(
        *make_ingestion_inputs(spark, dict.fromkeys((1, 2, 3), SPRING_WORKBOOK), feeds)
    )
    assert get_outcomes_by_feed(outcomes_df) == {
        1: "landing_failed",
        2: "landing_failed",
        3: "landed",
    }
    assert list(read_files_recursively(folder, "*.xlsx")) == ["files/rooted/file.xlsx"]
    assert to_sorted_tuples(landing.marks.read().select("feed_id")) == [(3,)]


@pytest.mark.parametrize("href", [f"/a.xlsx?signature={'0' * 300}", "/a.xlsx/"])
def test_invalid_file_name_falls_back_to_url_hash(spark, folder, href):
    landing = LandingZone(spark, folder)
    assert get_outcomes_by_feed(
        landing.ingest(*make_ingestion_inputs(spark, {1: SPRING_WORKBOOK}, href=href))
    ) == {1: "landed"}
    url_hash = hashlib.sha256((SITE + href).encode()).hexdigest()
    assert read_files_recursively(landing.files_folder) == {
        f"in/1/{url_hash}.xlsx": SPRING_WORKBOOK
    }


def test_invalid_configured_watermark_blocks_feed_despite_stored_watermark(
    spark, folder
):
    landing = LandingZone(spark, folder)
    invalid_feed = (*feed(1)[:4], "garbage", "in/1")
    landing.ingest(*make_ingestion_inputs(spark, {1: SPRING_WORKBOOK}))
    assert get_outcomes_by_feed(
        landing.ingest(
            *make_ingestion_inputs(spark, {1: AUTUMN_WORKBOOK}, [invalid_feed])
        )
    ) == {1: "not_newer"}


def test_publishing_corrected_release_preserves_files_of_other_feeds(spark, folder):
    duplicate_quarter_workbook = xlsx(
        {"Quarter": make_sheet(["2024 3rd quarter", "2024 3nd quarter"])}
    )
    refresh(
        *make_ingestion_inputs(
            spark, {1: SPRING_WORKBOOK, 2: duplicate_quarter_workbook}
        ),
        folder,
        RUN_DATE,
    )
    files_before = read_files_recursively(f"{folder}/published")
    publication = refresh(
        *make_ingestion_inputs(spark, {1: SPRING_WORKBOOK, 2: AUTUMN_WORKBOOK}),
        folder,
        RUN_DATE,
    )
    assert count_rows_by_feed_and_quarter(publication) == [
        (1, "202301", 10),
        (1, "202402", 10),
        (2, "202403", 10),
    ]
    assert (
        files_before
        and files_before.items() < read_files_recursively(f"{folder}/published").items()
    )


@pytest.mark.parametrize(
    "table", "outcomes marks validation published refused runs".split()
)
def test_interrupted_refresh_recovers_without_data_loss_or_duplicates(
    spark, folder, table
):
    inputs = make_ingestion_inputs(spark, {1: SPRING_WORKBOOK, 2: AUTUMN_WORKBOOK})
    with stopping_before_commit(table):
        refresh(*inputs, folder, RUN_DATE)
    landing = LandingZone(spark, f"{folder}/landing")
    committed_paths = {row.path for row in landing.marks.read().collect()}
    assert committed_paths <= {*read_files_recursively(landing.files_folder)}

    publication = refresh(*inputs, folder, RUN_DATE)
    assert count_rows_by_feed_and_quarter(publication) == [
        (1, "202301", 10),
        (1, "202402", 10),
        (2, "202403", 10),
    ]
    assert (
        len(read_files_recursively(landing.files_folder))
        == landing.marks.read().count()
        == 2
    )


def test_subsequent_refreshes_update_only_feeds_with_valid_new_releases(spark, folder):
    initial_workbooks = dict.fromkeys((1, 2, 3), SPRING_WORKBOOK)
    refresh(*make_ingestion_inputs(spark, initial_workbooks), folder, RUN_DATE)
    files_before = read_files_recursively(f"{folder}/published")
    refresh(*make_ingestion_inputs(spark, initial_workbooks), folder, date(2024, 9, 2))
    assert read_files_recursively(f"{folder}/published") == files_before

    duplicate_quarter_workbook = xlsx(
        {"Quarter": make_sheet(["2024 3rd quarter", "2024 3nd quarter"])}
    )
    publication = refresh(
        *make_ingestion_inputs(
            spark,
            {**initial_workbooks, 2: AUTUMN_WORKBOOK, 3: duplicate_quarter_workbook},
        ),
        folder,
        date(2024, 12, 1),
    )
    assert count_rows_by_feed_and_quarter(publication) == [
        (1, "202301", 10),
        (1, "202402", 10),
        (2, "202403", 10),
        (3, "202301", 10),
        (3, "202402", 10),
    ]
    runs_df = VersionedTable(spark, f"{folder}/runs").read().filter("run_no = 3")
    assert to_sorted_tuples(runs_df.select("feed_id", "result", "succeeded")) == [
        (1, "not_newer", True),
        (2, "published", True),
        (3, "repeated_quarter", False),
    ]


def test_download_makes_three_attempts_with_exponential_backoff():
    get = mock.Mock(side_effect=TimeoutError("slow"))
    wait = mock.Mock()
    result = Downloader(get=get, wait=wait).fetch(SITE)
    assert result == {"tries": 3, "error": "TimeoutError('slow')"}
    assert get.call_args_list == [mock.call(SITE, 10)] * 3
    assert wait.call_args_list == [mock.call(5), mock.call(10)]


def test_download_stops_retrying_after_success():
    get = mock.Mock(
        side_effect=[Response(503, None), Response(200, b"caf\xe9", "latin-1")]
    )
    result = Downloader(get=get, wait=mock.Mock()).fetch(SITE, as_text=True)
    assert result == {"tries": 2, "status_code": 200, "body": "café"}


def test_download_rejects_non_http_urls():
    result = Downloader().fetch("file:///etc/hostname")
    assert result["tries"] == 1 and "not an HTTP address" in result["error"]


def test_http_get_passes_timeout_and_percent_encodes_url():
    response = io.BytesIO(b"content")
    response.status, response.headers = 200, Message()
    http_error = urllib.error.HTTPError(SITE, 404, "Not Found", Message(), io.BytesIO())
    with mock.patch(
        "urllib.request.urlopen", side_effect=[response, http_error]
    ) as urlopen:
        assert http_get(f"{SITE}/é a%20b.xlsx?x=1", 10) == Response(200, b"content")
        urlopen.assert_called_with(f"{SITE}/%C3%A9%20a%20b.xlsx?x=1", timeout=10)
        assert http_get(SITE, 10) == Response(404, None)


def test_refresh_publishes_successful_downloads(spark, folder):
    responses = {
        f"{SITE}/1": PAGE.encode(),
        f"{SITE}/2": b"<p>Crude supply</p><a href=/gone.xls>",
        f"{SITE}/3": b"<html>Crude supply, but no files here</html>",
        f"{SITE}/4": b"<a href=/path/to/file.xlsx>",
        f"{SITE}/path/to/file.xlsx": AUTUMN_WORKBOOK,
    }
    downloader = Downloader(
        get=lambda url, _: Response(
            200 if url in responses else 404, responses.get(url)
        ),
        wait=lambda _: None,
    )
    downloads = Downloads(spark, folder, downloader)
    feeds_df = create_dataframe(spark, "feeds", map(feed, range(1, 6)))
    outcomes_df = downloads.fetch(feeds_df, day(0))
    assert to_sorted_tuples(
        outcomes_df.select("feed_id", "outcome", "page_tries", "file_tries")
    ) == [
        (1, "downloaded", 1, 1),
        (2, "download_failed", 1, 3),
        (3, "no_link", 1, None),
        (4, "no_term", 1, None),
        (5, "fetch_failed", 3, None),
    ]
    publication = refresh(feeds_df, *downloads.since(day(0)), folder, RUN_DATE)
    assert count_rows_by_feed_and_quarter(publication) == [(1, "202403", 10)]


def test_feed_config_requires_only_url_search_term_and_save_path(spark, tmp_path):
    minimal_config = {
        "url": f"{SITE}/oil?x=1",
        "search_term": "Crude",
        "excel_save_path": "/oil",
    }
    (tmp_path / "one.json").write_text(json.dumps(minimal_config, indent=2))
    (tmp_path / "bad.json").write_text(
        json.dumps([minimal_config, {"url": SITE, "save_path": "a"}])
    )
    (entry,) = read_feed_config(spark, str(tmp_path / "one.json")).collect()
    assert entry[1:] == (f"{SITE}/oil?x=1", SITE, "Crude", None, "/oil")
    with pytest.raises(Exception, match="has no search_term"):
        read_feed_config(spark, str(tmp_path / "bad.json")).collect()
