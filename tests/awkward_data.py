"""Generate small edge-case input tables with ties, gaps, duplicates and malformed values.

All data is synthetic, including the corrupted text and files.
"""

from __future__ import annotations

import math
import random
from datetime import timedelta

import pyarrow.parquet as pq

from tests.support import NAN, DEFAULT_LABELS, create_arrow_table, day, xlsx, create_zip

FEEDS = range(1, 25)
ORDINALS = ("1st", "2nd", "3rd", "4th")
SUB_CATEGORIES = (
    "Indigenous production",
    "Indigenous production_Crude Oil & NGLs",
    "Indigenous production_Feedstocks",
    "Imports",
    "Imports_",
    "Imports_Heavy_sour",
    "Importsxtra",
    "Exports",
    "Exports_Feedstocks",
    "exports",
    ' "Own use", \r\n備蓄 ',
    "",
)
BAD_KEYS = (
    "2000",
    "200005",
    "200100",
    " 200101",
    "200101\n",
    "2001Q1",
    "",
    "２００１01",
    "2000011",
)
EDGE_CASE_LABELS = (
    None,
    "",
    " ",
    "  Crude oil [note 1][note2] ",
    "NGLs [Note 1]",
    "CRUDE OIL",
    "Crude oyl",
    "Feedstocks [note 1, 2]",
    "Feedstoc\u212as",
    "\tImports",
    "Exports\u00a0",
    "Exports\n",
    "[note 3] Imports",
    "Condensate",
    "Crude Oil & NGLs",
    "Bunker_liftings",
    "Indigenous production_NGLs",
    "Ímpörts",
    "NG🛢s",
)
EDGE_CASE_HEADERS = (
    None,
    "",
    "2001",
    2001.0,
    "2001 5th quarter",
    "2001 21st quarter",
    "Q1 2001",
)
EDGE_CASE_VALUES = (
    None,
    "[x]",
    "12.5",
    "-3",
    "1,204.5",
    "12.",
    "7\n",
    " ",
    "",
    "1e3",
    "٣",
    0.0,
    -4.5,
)
SEARCH_TERMS = ("Crude & trade", "Bilan pétrolier", "table 7.2 (kt)")
WIDE_QUARTERS = [
    f"y{year}_{ordinal}_quarter" for year in range(1999, 2004) for ordinal in ORDINALS
]
WIDE_SCHEMA = (
    "sheet_id bigint, feed_id bigint, layout_name string, row_pos int, column1 string, "
    + ", ".join(f"{name} bigint" for name in WIDE_QUARTERS[:2])
    + "".join(
        f", {name.replace('2001_3rd', '2001_3nd')} double"
        for name in WIDE_QUARTERS[2:-1]
    )
    + ", y2003_4th_quarter_provisional string, y2003 double"
)


def write_tables(folder: str, seed: int = 7, empty: bool = False) -> None:
    """Write all input tables to ``folder``. If ``empty`` is true, write them with no rows."""
    rng = random.Random(seed)
    fetches = _make_page_fetches(rng)
    tables = {
        "feeds": _make_feeds(),
        "page_fetches": fetches,
        "workbooks": _make_workbooks(rng, fetches),
        "scanned_files": [
            (n, n % 4 or 99, "s.xlsx", day(rng.randrange(6))) for n in range(1, 41)
        ],
        "sheet_cells": _make_sheet_cells(rng),
        "wide_rows": _make_wide_rows(rng),
        "balances": _make_balances(rng),
        "balance_updates": _make_balance_updates(rng),
        "csv_exports": _make_csv_exports(rng),
        "section_rules": [
            (5, "standard", 1, 3, "Indigenous production"),
            (2, "standard", 3, 6, "Two_words"),
            (3, "standard", 9, 8, "Backwards"),
            (4, "", 0, 2**31 - 1, "Everything"),
        ],
        "rollup_rules": [
            ("Imports", "Net trade", 1),
            ("Exports", "Net trade", -1),
            ("Net trade", "Supply", 1),
            ("Indigenous production", "Supply", 1),
            ("Supply", "Use", -1),
            ("Use", "Exports", 2),
            ("exports", "exports", 1),
            ("", "exports", -1),
        ],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        table = create_arrow_table(
            WIDE_SCHEMA if name == "wide_rows" else name, [] if empty else rows
        )
        pq.write_table(table, f"{folder}/{name}.parquet", row_group_size=1000)


def _maybe_edge_case(rng: random.Random, probability: float, edge_cases, default):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _make_quantity(rng: random.Random, default: float) -> float | None:
    edge_cases = (None, NAN, math.inf, -math.inf, 0.0, -default, default * 10)
    return _maybe_edge_case(rng, 0.06, edge_cases, default)


def _make_feeds() -> list[tuple]:
    watermarks = (
        None,
        " 1999_1ST quarter [provisional]",
        None,
        "latest",
        None,
        "2001 4th quarter",
    )
    sites = {n: f"https://f{n}.example" for n in FEEDS}
    return [
        (
            n,
            f"{sites[n]}/",
            sites[n],
            SEARCH_TERMS[n % 3],
            watermarks[n % 6],
            f"in/{n % 9}",
        )
        for n in FEEDS
    ]


def _make_page(rng: random.Random, feed_id: int) -> str | None:
    term = SEARCH_TERMS[feed_id % 3]
    encoded = term.replace("&", "&amp;").replace("é", "&eacute;").replace(" ", "&#32;")
    term_matches = (
        f"<h2>{encoded.replace('(', '&lpar;')}</h2>",
        f"<p>1 < 2 {term.upper()}</p><p>{term}",
        f"<!--{term}--><style>/* {term} */</style>",
    )
    near_misses = (
        f'<p title="> {term}">',
        f"<b>{term[:3]}</b>{term[3:]}",
        f"<script>{encoded}</script>",
    )
    ignored_links = (
        '<!-- <a href="/decoy.xlsx"> -->',
        "<SCRIPT type=x>'<a href=\"/decoy.xlsx\">'</SCRIPT >",
        '<abbr href="/decoy.xlsx"><link href="/decoy.xlsx">',
        '<a title=\'href="/decoy.xlsx" >\' href="/page.XLS">',
        "<img alt='<a href=\"/decoy.xlsx\">'><a href>",
    )
    links = (
        '<a href="/a.xlsx">',
        "<A\nHREF = '/b%20é.xls?x=1&amp;copy=2'>",
        f"<a data-href=x.xls href=https://f{feed_id}.example/a.xlsx rel=x>",
    )
    parts = [
        _maybe_edge_case(rng, 0.15, near_misses, rng.choice(term_matches)),
        *rng.sample(ignored_links, 2),
        _maybe_edge_case(
            rng, 0.15, ("", "<a href=gone.xls>"), "".join(rng.choices(links, k=2))
        ),
    ]
    return _maybe_edge_case(rng, 0.05, (None, ""), "<!DOCTYPE html>" + "x".join(parts))


def _make_page_fetches(rng: random.Random) -> list[tuple]:
    rows = []
    for fetch_id in range(400):
        feed_id = _maybe_edge_case(rng, 0.35, (1, 1, 99), rng.choice(FEEDS[:-1]))
        status = _maybe_edge_case(rng, 0.25, (None, 203, 503), 200)
        fetched_at = day(30) + timedelta(minutes=5 * rng.randrange(260, 320))
        rows += [
            (fetch_id, feed_id, fetched_at, status, _make_page(rng, feed_id))
        ] * rng.choice((1, 1, 3))
    return rows


def _make_sheet(rng: random.Random, noise_rate: float) -> list[list]:
    header_formats = ("{} {} quarter", " {}_\n{}_QUARTER [provisional]")
    headers = [
        rng.choice(header_formats).format(
            year, _maybe_edge_case(rng, noise_rate / 4, ("3nd",), ordinal)
        )
        for year in rng.choice(((2000, 2001), (2001, 2002)))
        for ordinal in ORDINALS
    ]
    headers.insert(rng.randrange(9), rng.choice(EDGE_CASE_HEADERS))
    labels = DEFAULT_LABELS[: _maybe_edge_case(rng, 0.2, (0, 2, 9, 10), 11)]
    data_rows = [
        [
            _maybe_edge_case(rng, 3 * noise_rate, (*EDGE_CASE_LABELS, 5.0), label),
            *(
                _maybe_edge_case(
                    rng, noise_rate, EDGE_CASE_VALUES, rng.randrange(1, 9) * 2.5
                )
                for _ in headers
            ),
        ]
        for label in labels
    ]
    label_header = _maybe_edge_case(
        rng, 0.3, ("Category", "column1", None, "1999 4th quarter"), "Column1"
    )
    return [
        ["Oil"],
        *[[]] * _maybe_edge_case(rng, 0.07, (4,), 3),
        [label_header, *headers],
        *data_rows,
    ]


def _make_workbook_sheets(rng: random.Random) -> dict[str, list[list]]:
    name = _maybe_edge_case(rng, 0.1, ("quarter", "Quarterly"), "Quarter")
    annual_headers = ["Column1", "2000", 2001.0, "2001", 2001.5, " 2002"]
    annual_rows = [
        [label, *(rng.randrange(15, 22) * 2.5 for _ in annual_headers[1:])]
        for label in DEFAULT_LABELS
    ]
    return {
        "Annual": [*[[]] * 4, annual_headers, *annual_rows],
        name: _make_sheet(rng, rng.choice((0, 0.03, 0.15))),
    }


def _make_workbooks(rng: random.Random, fetches: list[tuple]) -> list[tuple]:
    delay_seconds = (0, 61.999999, 900, 900.000001, -1)
    rows = []
    for file_id, (_, feed_id, fetched_at, *_) in enumerate(rng.sample(fetches, 150)):
        content = xlsx(_make_workbook_sheets(rng))
        corrupt_files = (
            b"",
            b"<html>",
            content[:-30],
            create_zip({"notes.txt": "no workbook"}),
        )
        duplicate_files = [row[-1] for row in rows[-2:]]
        path = _maybe_edge_case(rng, 0.4, ("/b%20é.xls?x=1&copy=2",), "/a.xlsx")
        rows.append(
            (
                file_id,
                feed_id,
                _maybe_edge_case(
                    rng, 0.05, (None,), f"https://f{feed_id}.example{path}"
                ),
                rng.choice(("a.xlsx", '_b, "é": 1.xlsx')),
                fetched_at + timedelta(seconds=rng.choice(delay_seconds)),
                _maybe_edge_case(
                    rng, 0.15, (*corrupt_files, *duplicate_files), content
                ),
            )
        )
    return rows


def _make_sheet_cells(rng: random.Random) -> list[tuple]:
    edge_cases = ((None, None), (None, NAN), ("5", NAN), ("5", 6.0), (None, math.inf))
    cells = []
    for scan_id in range(3, 43):
        for name, rows in _make_workbook_sheets(rng).items():
            for row_no, row in enumerate(rows, 1):
                for col_no, value in enumerate(row, 1):
                    if value is not None:
                        content = (
                            (value, None) if isinstance(value, str) else (None, value)
                        )
                        content = _maybe_edge_case(rng, 0.01, edge_cases, content)
                        cells.append((scan_id, name, row_no, col_no, *content))
    return cells


def _make_wide_rows(rng: random.Random) -> list[tuple]:
    text_values = [value for value in EDGE_CASE_VALUES if not isinstance(value, float)]
    return [
        (
            sheet_id,
            sheet_id % 3,
            ("standard", "standard", "Standard", "", None)[sheet_id % 5],
            row_pos,
            _maybe_edge_case(rng, 0.3, EDGE_CASE_LABELS, label),
            *(_maybe_edge_case(rng, 0.1, (None,), rng.randrange(99)) for _ in range(2)),
            *(_make_quantity(rng, rng.randrange(999) / 4) for _ in range(17)),
            _maybe_edge_case(rng, 0.5, text_values, "8.25"),
            None,
        )
        for sheet_id in range(30)
        for row_pos, label in enumerate(DEFAULT_LABELS[: rng.choice((1, 3, 10, 11))])
    ]


def _make_balances(rng: random.Random) -> list[tuple]:
    dates = (
        "28/08/2005",
        "01/01/2006",
        "29/02/2007",
        "1/1/2009",
        "2009-01-01",
        "01/01/2010\n",
        "",
    )
    rows = []
    for feed_id in range(1, 8):
        for sub_category in SUB_CATEGORIES:
            years = range(
                rng.choice((1996, 1996, 2000, 2005)), rng.choice((2002, 2007, 2007))
            )
            keys = [
                f"{y}0{q}" for y in years if rng.random() > 0.08 for q in (1, 2, 3, 4)
            ]
            step = _maybe_edge_case(rng, 0.15, (0,), 0.25)
            for key in [*keys, *rng.sample(BAD_KEYS, 3)]:
                if rng.random() > 0.04 and (feed_id < 7 or key in BAD_KEYS):
                    category = _maybe_edge_case(rng, 0.1, (None, ""), sub_category)
                    quantity = _make_quantity(rng, step * rng.randrange(400, 440))
                    source = (
                        rng.choice(("a", "B", "é")),
                        rng.choice(dates[feed_id // 3 :]),
                    )
                    rows.append(
                        (feed_id, category, sub_category, key, quantity, *source)
                    )
    return rows


def _make_balance_updates(rng: random.Random) -> list[tuple]:
    rows = []
    for update_id in range(3000):
        record_key = (
            rng.choice((1, 2, 3, 4, 7, 8, 99)),
            _maybe_edge_case(rng, 0.03, (None,), rng.choice(SUB_CATEGORIES)),
            _maybe_edge_case(
                rng,
                0.05,
                (None, *BAD_KEYS),
                f"{rng.randint(2005, 2008)}0{rng.randint(1, 4)}",
            ),
        )
        feed_id, *key = _maybe_edge_case(
            rng, 0.3, [(1, "Imports", "200604")], record_key
        )
        quantity = _maybe_edge_case(
            rng, 0.2, (None, NAN, math.inf, 0.0), float(rng.randint(1, 3))
        )
        publish_day = 15 * rng.randrange(-4, 16)
        load_day = publish_day + rng.choice((0, 0.5, 1, 1.00001, 100))
        row = (
            update_id,
            feed_id,
            rng.choice((None, "c")),
            *key,
            quantity,
            f"u{update_id}",
            "x",
        )
        rows += [(*row, day(publish_day), day(load_day))] * _maybe_edge_case(
            rng, 0.1, (2, 5), 1
        )
    return rows


def _make_csv_exports(rng: random.Random) -> list[tuple]:
    header = "Category,Sub_Category,Quarter,Quantity,FileName,ProcessedDate"
    text_values = (
        "",
        '""',
        " a ",
        '"a, ""b"""',
        '"open',
        "#x",
        "a\\",
        '"\\"',
        "a\rb",
        "備蓄",
        "a,b",
    )
    dates = ("29/02/2007", "29/02/2008", "1/2/2008", "01/02/08", "01/01/0000")
    edge_cases_by_field = (
        text_values,
        text_values,
        ("", "2001", " 200101", '"200102"', "200105"),
        (
            "",
            '""',
            "NaN",
            "+1.5e-3",
            ".5",
            "5.",
            "1e",
            " 1",
            "1d",
            "Infinity",
            '"-2"',
            "0x10",
        ),
        text_values,
        ("", *dates, '"01/02/1500"', '"01'),
    )
    defaults = (
        "Imports",
        "Imports_Feedstocks",
        "200101",
        "1.5",
        "a.xlsx",
        "01/02/2008",
    )

    def make_line() -> str:
        fields = [
            _maybe_edge_case(rng, 0.2, cases, default)
            for cases, default in zip(edge_cases_by_field, defaults)
        ]
        return _maybe_edge_case(
            rng, 0.1, ("", " ", header, "\ufeff" + header, "a,b"), ",".join(fields)
        )

    files = ["", "\ufeff", header]
    for _ in range(12):
        lines = [rng.choice(("", "\ufeff")) + header, *(make_line() for _ in range(60))]
        files.append(
            rng.choice(("\n", "\r\n")).join(lines) + rng.choice(("", "\n", "\r"))
        )
    return [(export_id, 1, day(0), text) for export_id, text in enumerate(files)]
