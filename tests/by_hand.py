"""Slow, pure-Python reference implementations of page and workbook processing.

They are independent of the library under test.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections import defaultdict
from functools import cache
from html.parser import HTMLParser
from xml.dom import minidom

from tests.support import records

SECTION_OF_ROW = {
    **dict.fromkeys((7, 8, 9), "Indigenous production"),
    **dict.fromkeys((11, 12), "Imports"),
    **dict.fromkeys((14, 15), "Exports"),
}


class ParsedPage(HTMLParser):
    """A page's text nodes and spreadsheet links, extracted with the standard library HTML parser."""

    def __init__(self, html: str | None):
        super().__init__()
        self.visible = []
        self.hidden = []
        self.hrefs = []
        self._continues = False
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attributes):
        self._continues = False
        href = dict(attributes).get("href") or ""
        if tag == "a" and ".xls" in href:
            self.hrefs.append(href)

    def handle_endtag(self, _):
        self._continues = False

    handle_decl = handle_pi = handle_endtag

    def handle_comment(self, text):
        self._continues = False
        self.hidden.append(text)

    def handle_data(self, text):
        nodes = self.hidden if self.cdata_elem in ("script", "style") else self.visible
        nodes.append(nodes.pop() + text if self._continues else text)
        self._continues = True

    def leading_link(self, feed: dict) -> str | None:
        has_term = count_mentions(self.visible + self.hidden, feed["search_term"])
        return to_absolute_url(self.hrefs[0], feed) if has_term and self.hrefs else None


def count_mentions(nodes: list[str], term: str) -> int:
    return sum(term.lower() in node.lower() for node in nodes)


def to_absolute_url(href: str, feed: dict) -> str:
    return href if href.startswith("http") else feed["site_prefix"] + href


def load_successful_fetches(data_dir: str) -> list[tuple[dict, dict, ParsedPage]]:
    """Return (fetch, feed, parsed page) for each distinct successful fetch of a configured feed."""
    feeds = {feed["feed_id"]: feed for feed in records(data_dir, "feeds")}
    fetches = {fetch["fetch_id"]: fetch for fetch in records(data_dir, "page_fetches")}
    return [
        (fetch, feeds[fetch["feed_id"]], ParsedPage(fetch["html"]))
        for fetch in fetches.values()
        if fetch["status_code"] == 200 and fetch["feed_id"] in feeds
    ]


@cache
def sheets_of(content: bytes) -> dict[str, dict[tuple[int, int], str | float]] | None:
    """Return each sheet's cell values keyed by (row, column), or None if the file is unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        archive.read("xl/workbook.xml")
    except (zipfile.BadZipFile, KeyError):
        return None

    def read_elements(member: str, tag: str) -> list:
        if f"xl/{member}" not in archive.namelist():
            return []
        return minidom.parseString(archive.read(f"xl/{member}")).getElementsByTagName(
            tag
        )

    def get_text(node, tag: str) -> str:
        return "".join(
            c.data for t in node.getElementsByTagName(tag) for c in t.childNodes
        )

    shared_strings = [
        get_text(item, "t") for item in read_elements("sharedStrings.xml", "si")
    ]
    relationships = read_elements("_rels/workbook.xml.rels", "Relationship")
    members = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    sheets = {}
    for sheet in read_elements("workbook.xml", "sheet"):
        cells = sheets[sheet.getAttribute("name")] = {}
        for cell in read_elements(members[sheet.getAttribute("r:id")], "c"):
            letters, row_no = re.fullmatch(
                r"([A-Z]+)(\d+)", cell.getAttribute("r")
            ).groups()
            position = int(row_no), sum(
                26**i * (ord(c) - 64) for i, c in enumerate(letters[::-1])
            )
            cell_type = cell.getAttribute("t")
            raw_value = get_text(cell, "v")
            if cell_type == "inlineStr":
                cells[position] = get_text(cell, "t")
            elif cell_type == "s":
                cells[position] = shared_strings[int(raw_value)]
            elif raw_value:
                cells[position] = raw_value if cell_type else float(raw_value)
    return sheets


def parse_quarter_header(header) -> str | None:
    pattern = r"(?ai)[\s_]*(\d{4})[\s_]+(1st|2nd|3rd|3nd|4th)"
    match = isinstance(header, str) and re.match(pattern, header)
    return f"{match[1]}0{match[2][0]}" if match else None


def clean_raw_label(label) -> str | None:
    if not isinstance(label, str):
        return None
    return re.sub(r"(?a)\s*\[note\s*\d+\]", "", label.strip(" "))


def parse_quantity(value) -> float | None:
    if isinstance(value, str):
        return float(value) if re.fullmatch(r"(?a)-?\d+(\.\d+)?", value) else None
    return value


def total(values) -> float | None:
    non_null = [value for value in values if value is not None]
    return sum(non_null) if non_null else None


class QuarterSheet:
    """A workbook's quarterly sheet, with its load status and, if loadable, its parsed values."""

    def __init__(self, workbook: dict):
        sheets = sheets_of(workbook["file_bytes"])
        cells = (sheets or {}).get("Quarter", {})
        columns = {
            c: parse_quarter_header(v)
            for (r, c), v in cells.items()
            if r == 5 and parse_quarter_header(v)
        }
        self.quarters = list(columns.values())
        failures = {
            "unreadable": sheets is None,
            "no_sheet": "Quarter" not in (sheets or {}),
            "no_quarters": not columns,
            "repeated_quarter": len(set(self.quarters)) < len(columns),
        }
        self.status = next(
            (name for name, failed in failures.items() if failed), "loaded"
        )
        self.figures = [
            (
                row_no,
                clean_raw_label(cells.get((row_no, 1))),
                key,
                parse_quantity(cells.get((row_no, col_no))),
            )
            for row_no in {r for r, _ in cells if r >= 6 and self.status == "loaded"}
            for col_no, key in columns.items()
        ]

    def ledger_entry(self) -> tuple:
        if self.status != "loaded":
            return (self.status, *[None] * 5)
        values = [figure[-1] for figure in self.figures if figure[-1] is not None]
        quarter_stats = (len(self.quarters), min(self.quarters), max(self.quarters))
        return (self.status, *quarter_stats, len(values), total(values))

    def long_rows(self) -> list[tuple]:
        rows, components = [], defaultdict(list)
        for row_no, label, key, quantity in self.figures:
            section = SECTION_OF_ROW.get(row_no)
            if row_no in (7, 8, 9) and label not in (None, "Feedstocks"):
                components[key].append(quantity)
                if label in ("Crude oil", "NGLs"):
                    continue
            if section and label is None:
                rows.append((None, section, key, quantity))
            elif section:
                rows.append((section, f"{section}_{label}", key, quantity))
            elif label is not None:
                rows.append((label, label, key, quantity))
        crude_labels = (
            "Indigenous production",
            "Indigenous production_Crude Oil & NGLs",
        )
        return rows + [
            (*crude_labels, key, total(values)) for key, values in components.items()
        ]


def get_latest_workbook(workbooks: list[dict]) -> dict | None:
    return max(
        workbooks, key=lambda wb: (wb["modified_at"], wb["file_id"]), default=None
    )


def reference_ingestion(data_dir: str) -> list[tuple]:
    """Return (feed ID, outcome, link, workbook, latest quarter) for each feed."""
    fetches = records(data_dir, "page_fetches")
    workbooks = records(data_dir, "workbooks")
    results = []
    for feed in records(data_dir, "feeds"):
        feed_fetches = [
            fetch for fetch in fetches if fetch["feed_id"] == feed["feed_id"]
        ]
        latest_fetch = max(
            feed_fetches,
            key=lambda fetch: (fetch["fetched_at"], fetch["fetch_id"]),
            default={},
        )
        page = ParsedPage(
            latest_fetch["html"] if latest_fetch.get("status_code") == 200 else None
        )
        link = page.leading_link(feed)
        join_key = (feed["feed_id"], link)
        linked_workbooks = [
            wb for wb in workbooks if link and (wb["feed_id"], wb["url"]) == join_key
        ]
        workbook = get_latest_workbook(linked_workbooks)
        latest_quarter = workbook and max(QuarterSheet(workbook).quarters, default=None)
        watermark = (
            "198401"
            if feed["latest_quarter"] is None
            else parse_quarter_header(feed["latest_quarter"])
        )
        failures = {
            "fetch_failed": latest_fetch.get("status_code") != 200,
            "no_term": not count_mentions(
                page.visible + page.hidden, feed["search_term"]
            ),
            "no_link": not link,
            "no_file": not workbook,
            "unreadable": not latest_quarter,
            "not_newer": not (
                latest_quarter and watermark and latest_quarter > watermark
            ),
        }
        outcome = next((name for name, failed in failures.items() if failed), "landed")
        results.append((feed["feed_id"], outcome, link, workbook, latest_quarter))
    return results


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]
