"""Find maximal repeats in a small set of byte strings using an enhanced suffix array.

The sorted suffixes and the longest common prefixes (LCP) of adjacent pairs define a tree: each node
is an interval of suffixes that share a right-maximal prefix. A single stack-based scan visits the
nodes bottom-up. A node whose suffixes are not all preceded by the same byte is also left-maximal,
so it is a maximal repeat, and its interval lists all its occurrences (Abouelhoda,
Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays", 2004).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

# Sentinel for an interval's preceding byte when it differs between suffixes or one has none.
LEFT_DIVERSE = -1


class Segment(NamedTuple):
    """A byte string with its anchor at offset ``lead``, occurring ``copies`` times in the corpus."""

    lead: int
    data: bytes
    copies: int


def find_repeat_groups(
    segments: Sequence[Segment], min_length: int
) -> Iterator[tuple[bytes, set[tuple[int, int]]]]:
    """Yield each maximal repeat covering the anchor, with its (segment index, offset) occurrences."""
    # Two entries are enough for a duplicated segment to match itself.
    segment_indices = [
        i for i, segment in enumerate(segments) for _ in range(min(segment.copies, 2))
    ]
    suffixes = sorted(
        (segments[i].data[offset:], i, offset)
        for i, offset in _find_candidate_starts(segments, segment_indices)
        if len(segments[i].data) - offset >= min_length
    )
    preceding_bytes = [
        segments[i].data[offset - 1] if offset else LEFT_DIVERSE
        for _, i, offset in suffixes
    ]
    for lcp, start, end, preceding_byte in iter_lcp_intervals(
        [suffix for suffix, *_ in suffixes], preceding_bytes
    ):
        if lcp >= min_length and preceding_byte == LEFT_DIVERSE:
            yield suffixes[start][0][:lcp], {entry[1:] for entry in suffixes[start:end]}


def _find_candidate_starts(
    segments: Sequence[Segment], segment_indices: list[int]
) -> Iterator[tuple[int, int]]:
    """Yield the positions where segments diverge when compared leftwards from the anchor.

    A left-maximal repeat can only start at these positions, so only their suffixes need
    to be sorted.
    """
    reversed_prefixes = sorted(
        (segments[i].data[: segments[i].lead][::-1], i) for i in segment_indices
    )
    for lcp, start, end, _ in iter_lcp_intervals(
        [prefix for prefix, _ in reversed_prefixes],
        [LEFT_DIVERSE] * len(reversed_prefixes),
    ):
        yield from (
            (i, len(prefix) - lcp) for prefix, i in reversed_prefixes[start:end]
        )


def iter_lcp_intervals(
    strings: list[bytes], preceding_bytes: list[int]
) -> Iterator[tuple[int, int, int, int]]:
    """Yield the LCP intervals of sorted strings as (LCP length, start, end, preceding byte)."""
    lcp_array = [common_prefix(left, right) for left, right in pairwise(strings)]
    stack: list[tuple[int, int, int]] = []
    for i, (lcp, byte) in enumerate(
        zip([*lcp_array, -1], preceding_bytes, strict=False)
    ):
        start = i
        while stack and stack[-1][0] >= lcp:
            top_lcp, start, top_byte = stack.pop()
            byte = byte if byte == top_byte else LEFT_DIVERSE
            if top_lcp > lcp:
                yield top_lcp, start, i + 1, byte
        stack.append((lcp, start, byte))


def common_prefix(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    length = min(len(left), len(right))
    difference = int.from_bytes(left[:length], "big") ^ int.from_bytes(
        right[:length], "big"
    )
    return length - (difference.bit_length() + 7) // 8
