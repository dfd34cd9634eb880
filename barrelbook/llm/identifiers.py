"""Detect and mask PII in text: rule-based matches, candidate identifiers and their context."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PII_KINDS = ("email", "ip", "card", "phone")
NON_PII_KIND = "harmless"
CONTEXT_CHARS = 64

# Strict patterns. Emails are anchored on the "@" and IP addresses on their first digit, because
# attempting a match at every position of a long word would take quadratic time.
_MAILBOX_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SHAPE_BY_KIND = {
    "email": "address",
    "ip": "number",
    "card": "number",
    "phone": "number",
}

# Candidate patterns, by shape: an email address, possibly obfuscated; six or more digits with
# optional separators; and a token of six or more characters that mixes letters and digits.
_CANDIDATE_PATTERN = re.compile(
    r"""(?<![\w.+-]) (?:
        (?P<address> [\w.+-]+ (?: @ | \ ?[(\[]at[)\]]\ ? )
                     [\w-]+ (?: (?: \. | \ ?[(\[]dot[)\]]\ ? ) [\w-]+ )* )
      | (?P<number> [+(]{0,2} [0-9] (?: [ ()./-]{0,2} [0-9] ){5,} (?!\w) )
      | (?P<code> (?=[\w-]*[0-9]) (?=[\w-]*[A-Za-z]) \w [\w-]{4,} \w )
    )""",
    re.VERBOSE,
)
_PREFILTER_PATTERN = re.compile(r"[0-9@(\[]")
_DATE = re.compile(r"(19|20)\d\d([-/.])\d\d?\2\d\d?|\d\d?([-/.])\d\d?\3(19|20)\d\d")
_CONTEXT_WORD = re.compile(r"[^\W\d_]+")

Span = tuple[str, int, int]


def find_strict_spans(text: str) -> Iterator[Span]:
    """Yield (kind, start, end) for each strict pattern's leftmost matches that pass validation."""
    cursor = 0
    for domain in _DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_MAILBOX_CHARS))
        cursor = domain.start()
        if start < domain.start():
            cursor = domain.end()
            yield "email", start, domain.end()
    for match in _IP.finditer(text):
        octets = [octet.lstrip("0") for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets):
            yield "ip", *match.span()
    for match in _CARD.finditer(text):
        if 16 <= len(digits := _extract_digits(match[0])) <= 19 and _passes_luhn(
            digits
        ):
            yield "card", *match.span()
    for match in _PHONE.finditer(text):
        if 8 <= len(_extract_digits(match[0])) <= 15:
            yield "phone", *match.span()


def extract_mentions(
    text: str,
) -> Iterator[tuple[int, int, str, str, str | None, list[str]]]:
    """Yield each identifier's start, end, value, shape, kind (if known) and context patterns."""
    if not _PREFILTER_PATTERN.search(text):
        return
    is_matched = bytearray(len(text))
    for kind, start, end in find_strict_spans(text):
        is_matched[start:end] = b"\1" * (end - start)
        yield start, end, text[start:end], _SHAPE_BY_KIND[
            kind
        ], kind, _extract_context_patterns(text, start, end)
    for match in _CANDIDATE_PATTERN.finditer(text):
        if is_matched.find(1, *match.span()) < 0:
            kind = NON_PII_KIND if _DATE.fullmatch(match[0]) else None
            yield *match.span(), match[
                0
            ], match.lastgroup, kind, _extract_context_patterns(text, *match.span())


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each run of overlapping spans with one tag. Spans must be sorted by position."""

    def mask(text: str, spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in spans:
            if span["start"] >= cursor:
                parts += text[cursor : span["start"]], f"[{span['kind'].upper()}]"
            cursor = max(cursor, span["end"])
        return "".join(parts) + text[cursor:]

    def mask_texts(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), span_lists.to_pylist(), strict=True)
        return pa.array(
            [text and mask(text, spans) for text, spans in pairs], pa.string()
        )

    return F.arrow_udf(mask_texts, "string")(text, spans)


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return a span's same-line contexts: the 1 to 3 preceding words, and one word on each side."""
    before = text[max(start - CONTEXT_CHARS, 0) : start].rpartition("\n")[2]
    after = text[end : end + CONTEXT_CHARS].partition("\n")[0]
    left = _CONTEXT_WORD.findall(before.lower())[-3:]
    right = _CONTEXT_WORD.findall(after.lower())
    patterns = [" ".join([*left[i:], "_"]) for i in range(len(left))]
    return [*patterns, f"{left[-1]} _ {right[0]}"] if left and right else patterns


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0
