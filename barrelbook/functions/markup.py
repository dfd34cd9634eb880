"""Extract text nodes and links from HTML pages.

A single left-to-right regex matches each comment, script, style and tag in full, so markup embedded
in any of them is never parsed as an element. Possessive quantifiers, and letting unclosed
constructs match to the end of the page, keep matching linear and non-recursive.
"""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from barrelbook.functions.columns import ColumnOrName, as_column

# Substring that identifies workbook links and file names; also matches ".xlsx".
WORKBOOK_EXTENSION = ".xls"

_NAME_END = r"(?=[\s/>])"
_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ATTRIBUTE = rf"[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_VALUE})?+"
_TAG_END = r"(?:>|\z)"
_REST_OF_TAG = rf"(?:{_ATTRIBUTE})*+{_TAG_END}"
_TAG = rf"/?[a-z][^\s/>]*+{_REST_OF_TAG}|[!?/][^>]*+{_TAG_END}"
_HIDDEN = "|".join(
    [
        r"!--(?:-?>|(.*?)(?:--!?>|\z))",
        rf"script{_NAME_END}{_REST_OF_TAG}(.*?)(?:</script{_NAME_END}{_REST_OF_TAG}|\z)",
        rf"style{_NAME_END}{_REST_OF_TAG}(.*?)(?:</style{_NAME_END}{_REST_OF_TAG}|\z)",
    ]
)
_ANCHOR = (
    rf"a{_NAME_END}(?=(?:{_ATTRIBUTE})*+>)(?:href\s*+=\s*+({_VALUE})|{_ATTRIBUTE})*+>"
)

# Spark map lookups are linear scans, so entities for the most common characters go first.
_ENTITIES = {
    f"&{name}": html5[name] for name in sorted(html5, key=html5.get) if name[-1] == ";"
}
_LEGACY_ENTITIES = {f"&{name}": text for name, text in html5.items() if name[-1] != ";"}
_LEGACY_ENTITY_PATTERN = "|".join(sorted(_LEGACY_ENTITIES, reverse=True))
# HTML interprets numeric character references from 128 to 159 as Windows-1252.
_CP1252_CHAR_MAP = {
    chr(code): bytes([code]).decode("cp1252", "ignore") or chr(code)
    for code in range(128, 160)
}


def visible_nodes(html: ColumnOrName) -> Column:
    """Return text nodes with entities decoded, excluding comments, scripts and styles."""
    nodes = F.split(html, rf"(?is)(?:<(?:{_HIDDEN}|{_TAG}))++")
    return F.transform(F.array_remove(nodes, ""), lambda node: decode_entities(node))


def extract_hidden_nodes(html: ColumnOrName) -> Column:
    """Return the raw contents of comments, scripts and styles."""
    elements = F.regexp_extract_all(html, F.lit(rf"(?is)<(?:({_HIDDEN})|{_TAG})"), 1)
    return F.transform(
        F.array_remove(elements, ""),
        lambda element: F.regexp_replace(element, rf"(?is)^(?:{_HIDDEN})", "$1$2$3"),
    )


def count_matching_nodes(nodes: Column, term: ColumnOrName) -> Column:
    """Count the text nodes that contain ``term``, ignoring case."""
    return F.size(F.filter(nodes, lambda node: F.lower(node).contains(F.lower(term))))


def contains_term(html: ColumnOrName, term: ColumnOrName) -> Column:
    """Check whether any single visible or hidden text node contains ``term``, ignoring case."""
    has_visible_match = count_matching_nodes(visible_nodes(html), term) > 0
    has_hidden_match = count_matching_nodes(extract_hidden_nodes(html), term) > 0
    return F.coalesce(has_visible_match | has_hidden_match, F.lit(False))


def extract_workbook_hrefs(
    html: ColumnOrName, substring: str = WORKBOOK_EXTENSION
) -> Column:
    """Return the decoded anchor hrefs that contain ``substring``, in document order."""
    raw_hrefs = F.regexp_extract_all(
        html, F.lit(rf"(?is)<(?:{_ANCHOR}|{_HIDDEN}|{_TAG})"), 1
    )
    unquoted = F.transform(
        F.array_remove(raw_hrefs, ""),
        lambda value: F.regexp_replace(value, r"""(?s)^(["'])(.*)\1\z""", "$2"),
    )
    hrefs = F.transform(
        unquoted, lambda value: decode_entities(value, in_attribute=True)
    )
    return F.filter(hrefs, lambda href: href.contains(substring))


def to_absolute_url(href: ColumnOrName, site_prefix: ColumnOrName) -> Column:
    """Prepend ``site_prefix`` to the href unless the href starts with ``http``."""
    href = as_column(href)
    return F.when(href.startswith("http"), href).otherwise(F.concat(site_prefix, href))


def extract_link_file_name(link: ColumnOrName) -> Column:
    """Return everything after a link's last slash, including query string and percent escapes."""
    return F.substring_index(link, "/", -1)


def decode_entities(text: Column, in_attribute: bool = False) -> Column:
    """Decode named and numeric HTML entities.

    Legacy entities do not require a semicolon. In an attribute they are left undecoded if followed
    by a letter, digit or ``=``, which preserves query strings such as ``?a=1&copy=2``.
    """
    legacy_regex = f"^(?:{_LEGACY_ENTITY_PATTERN})" + (
        "(?![A-Za-z0-9=])" if in_attribute else ""
    )

    def decode(token: Column) -> Column:
        prefix = F.regexp_extract(token, legacy_regex, 0)
        legacy_decoded = F.concat(
            _lookup_entity(_LEGACY_ENTITIES, prefix),
            F.substr(token, F.length(prefix) + 1),
        )
        return (
            F.when(token.startswith("&#"), _decode_numeric_entity(token))
            .when(
                token.startswith("&"),
                F.coalesce(_lookup_entity(_ENTITIES, token), legacy_decoded, token),
            )
            .otherwise(token)
        )

    entity_regex = "#[0-9]++;?|#[xX][0-9A-Fa-f]++;?|[A-Za-z0-9]++[;=]?"
    tokens = F.regexp_extract_all(text, F.lit(f"[^&]++|&(?:{entity_regex})?"), 0)
    return F.when(
        text.contains("&"), F.array_join(F.transform(tokens, decode), "")
    ).otherwise(text)


def _lookup_entity(entities: dict[str, str], entity: Column) -> Column:
    return F.try_element_at(
        F.from_json(F.lit(json.dumps(entities)), "map<string,string>"), entity
    )


def _decode_numeric_entity(entity: Column) -> Column:
    decimal = F.regexp_extract(entity, r"^&#0*(\d{1,7});?\z", 1)
    hexadecimal = F.conv(F.regexp_extract(entity, r"^&#[xX]0*(\w{1,6});?\z", 1), 16, 10)
    code_point = F.coalesce(decimal.try_cast("int"), hexadecimal.try_cast("int"))
    is_valid = code_point.between(1, 0xD7FF) | code_point.between(0xE000, 0x10FFFF)
    utf32_hex = F.format_string(
        "0000FEFF%08X", F.when(is_valid, code_point).otherwise(0xFFFD)
    )
    character = F.decode(F.unhex(utf32_hex), "UTF-32")
    return F.translate(
        character, "".join(_CP1252_CHAR_MAP), "".join(_CP1252_CHAR_MAP.values())
    )
