"""Tests for column functions on real-world publisher values and malformed edge cases."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from barrelbook.functions import dates, labels, quantities, quarters
from tests.support import NAN, create_dataframe

HEADERS = {
    "2023 1st quarter": "202301",
    "2024 2nd quarter": "202402",
    "2023 \n3nd quarter [provisional]": "202303",
    "1998_\n_4TH_Quarter": "199804",
    "_ 2001 3rd": "200103",
    "invalid quarter": None,
    "2024": None,
    "2024 5th quarter": None,
    "2024 21st quarter": None,
    "12024 1st quarter": None,
    "2024\N{NO-BREAK SPACE}1st quarter": None,
    "２０２４ 1st quarter": None,
    "": None,
}


def apply_column_function(spark, func, inputs, data_type="string"):
    df = create_dataframe(spark, f"n int, value {data_type}", enumerate(inputs))
    return [
        result for _, result in sorted(df.select("n", func(F.col("value"))).collect())
    ]


def assert_function_results(spark, func, cases, data_type="string"):
    assert (
        dict(zip(cases, apply_column_function(spark, func, cases, data_type))) == cases
    )


def test_parses_headers_into_quarter_keys(spark):
    assert_function_results(spark, quarters.key_of_header, {**HEADERS, None: None})


def test_parses_column_names_like_headers():
    assert {name: quarters.column_name_to_key(name) for name in HEADERS} == HEADERS
    assert quarters.column_name_to_key("y2003_4th_quarter_provisional") == "200304"
    assert quarters.column_name_to_key("y2003") is None


def test_watermark_defaults_when_missing_and_is_null_when_invalid(spark):
    assert_function_results(
        spark,
        quarters.configured_mark,
        {None: "198401", "latest": None, " 2006 4th ": "200604"},
    )


def test_is_quarter_key_requires_full_match(spark):
    malformed = ("2000", "200005", "200000", " 200001", "200001\n", "2000011", "", None)
    assert_function_results(
        spark,
        quarters.is_quarter_key,
        {"200004": True, **dict.fromkeys(malformed, False)},
    )


def test_quarter_keys_and_indexes_round_trip(spark):
    keys = ["000001", "099904", "199904", "200001", "999904"]
    indexes = apply_column_function(spark, quarters.index_of_key, keys)
    assert (
        indexes
        == [0, 3999, 7999, 8000, 39999]
        == [quarters.parse_key(key) for key in keys]
    )
    assert apply_column_function(spark, quarters.key_of_index, indexes, "int") == keys


def test_parse_key_rejects_malformed_key():
    with pytest.raises(ValueError, match="not a quarter key"):
        quarters.parse_key("2001Q4")


def test_clean_label_trims_before_removing_footnote_markers(spark):
    unchanged = ("B [note 1, 2]", "D [Note 1]", "\tE\N{NO-BREAK SPACE}", None)
    cases = {
        "  Feedstocks [note 3] ": "Feedstocks",
        "A[note 1][note2]": "A",
        "[note 1] C": " C",
    }
    assert_function_results(
        spark, labels.clean_label, {**cases, **{label: label for label in unchanged}}
    )


def test_section_member_requires_exact_prefix_and_underscore(spark):
    cases = {"Imports_a_b": True, "Imports_": True, "Imports": False, "Importsx": False}
    assert_function_results(
        spark, labels.is_section_member, {**cases, "imports_a": False}
    )
    assert_function_results(
        spark, labels.product_of, {"Imports_a_b": "a_b", "Imports_": ""}
    )


def test_number_from_text_parses_only_plain_decimals(spark):
    invalid = (
        "[x]",
        "..",
        "1,204.5",
        "1e3",
        "12.",
        ".5",
        "+1",
        " 1",
        "1\n",
        "NaN",
        "",
        None,
    )
    valid = {"-12.50": -12.5, "007": 7.0}
    assert_function_results(
        spark, quantities.number_from_text, {**valid, **dict.fromkeys(invalid)}
    )


def test_finite_or_null_returns_null_for_nan_and_infinities(spark):
    values = [-1.0, NAN, math.inf, -math.inf, None]
    assert apply_column_function(
        spark, quantities.finite_or_null, values, "double"
    ) == [-1.0, *[None] * 4]


def test_parse_processed_date_requires_valid_dd_mm_yyyy(spark):
    invalid = (
        "29/02/2007",
        "1/2/2008",
        "01/02/08",
        "2008-02-01",
        "01/02/2008 ",
        "01/01/0000",
        None,
    )
    cases = {"29/02/2008": date(2008, 2, 29), **dict.fromkeys(invalid)}
    assert_function_results(spark, dates.parse_processed_date, cases)
