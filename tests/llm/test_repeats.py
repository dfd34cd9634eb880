"""Tests for repeated passages and maximal repeats against brute-force references."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from barrelbook.llm import repeats as repeat_search
from barrelbook.llm.maximal_repeats import find_maximal_repeats
from barrelbook.llm.repeats import (
    RepeatSearchConfig,
    find_repeated_spans,
    remove_repeats,
    repeated_passages,
)
from barrelbook.llm.suffix_array import LEFT_DIVERSE, iter_lcp_intervals
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_random_text,
    to_document_rows,
)
from tests.support import assert_same_rows, records


def reference_removals(rows, min_length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(t[pos : pos + min_length])
        for t in texts
        for pos in range(len(t) - min_length + 1)
    )
    for (doc_id, _), data in zip(rows, texts):
        removal_mask = bytearray(len(data))
        for pos in range(len(data) - min_length + 1):
            if window_counts[hash(data[pos : pos + min_length])] > 1:
                removal_mask[pos : pos + min_length] = b"x" * min_length
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", removal_mask)
        ]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def reference_maximal_repeats(texts, min_length):
    substring_positions = defaultdict(list)
    for doc_id, data in enumerate(texts):
        for start in range(len(data)):
            for end in range(start + min_length, len(data) + 1):
                substring_positions[data[start:end]].append((doc_id, start))
    for substring, positions in substring_positions.items():
        left_contexts = {
            texts[n][pos - 1 : pos] if pos else (n, pos) for n, pos in positions
        }
        right_contexts = {
            texts[n][pos + len(substring) :][:1] or (n, pos) for n, pos in positions
        }
        if len(left_contexts) > 1 and len(right_contexts) > 1:
            yield len(substring), tuple(sorted(positions))


def make_overlapping_texts(seed, count):
    """Generate texts over a small alphabet that share substrings with each other."""
    rng = random.Random(seed)
    texts = ["ab" * 20, "a" * 30]
    for _ in range(count):
        substring = rng.choice(texts)[rng.randrange(20) :][: rng.randrange(70)]
        affixes = ["".join(rng.choices("abé", k=rng.randrange(25))) for _ in range(2)]
        texts.append(substring.join(affixes))
    return texts


def test_left_diverse_lcp_intervals_match_maximal_repeats():
    for text in make_overlapping_texts(1, 60):
        data = text.encode()
        suffix_array = sorted(range(len(data)), key=lambda pos: data[pos:])
        preceding_bytes = [
            data[pos - 1] if pos else LEFT_DIVERSE for pos in suffix_array
        ]
        actual = [
            (depth, tuple(sorted((0, pos) for pos in suffix_array[start:end])))
            for depth, start, end, byte in iter_lcp_intervals(
                [data[pos:] for pos in suffix_array], preceding_bytes
            )
            if depth and byte == LEFT_DIVERSE
        ]
        assert sorted(actual) == sorted(reference_maximal_repeats([data], 1))


@pytest.mark.parametrize("crowded_segments", [2, 500])
def test_repeated_spans_match_brute_force(spark, crowded_segments):
    rows = [*enumerate(make_overlapping_texts(2, 300)), *make_edge_case_rows(300)]
    spans_df = find_repeated_spans(
        documents(spark, rows), RepeatSearchConfig(16, crowded_segments)
    )
    assert_same_rows(spans_df, reference_removals(rows, 16))


def test_repeat_must_reach_min_length_within_one_document(spark):
    letters = "".join(random.Random(3).choices("abcdefgh", k=1000))
    exact = letters[:200]
    short = letters[200:399]
    split = letters[400:600]
    long_text = make_random_text(4, 140_000)
    rows = [(1, f"<{exact}>"), (2, f"[{exact}]"), (3, f"<{short}>"), (4, f"[{short}]")]
    rows += [
        (5, split[:100]),
        (6, split[100:]),
        (7, split),
        (8, long_text + "!" + long_text[:900]),
    ]
    assert len(long_text.encode()) > 1 << 20
    assert_same_rows(
        find_repeated_spans(documents(spark, rows)), reference_removals(rows, 200)
    )


def test_removal_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    passage = make_random_text(5, 60)
    rows = [
        (1, f"first é{passage}é end"),
        (2, f"second ĩ{passage}è"),
        (3, f" {passage}\n"),
    ]
    unchanged_rows = [
        row for row in make_edge_case_rows() if row[0] not in (9006, 9007)
    ]
    expected = to_document_rows([(1, "first  end"), (2, "second "), *unchanged_rows])
    assert_same_rows(
        remove_repeats(documents(spark, rows + make_edge_case_rows())), expected
    )


def collect_repeat_groups(repeats_df):
    groups = defaultdict(list)
    for row in repeats_df.collect():
        groups[row.repeat_id, row.length, row.occurrences].append(
            (row.doc_id, row.start)
        )
    assert all(len(positions) == count for (*_, count), positions in groups.items())
    return sorted(
        (length, tuple(sorted(positions)))
        for (_, length, _), positions in groups.items()
    )


def test_long_and_nested_repeats_are_reported_in_full_with_all_occurrences(spark):
    letters = "".join(random.Random(6).choices("abcdefgh", k=3000))
    rows = [
        (0, f"<{letters}>"),
        (1, letters),
        (2, f"({letters[1000:1600]}){letters[-500:]}!"),
    ]
    rows += [(3, None), (4, ""), *[(5, letters.upper())] * 2]
    assert collect_repeat_groups(find_maximal_repeats(documents(spark, rows))) == [
        (500, ((0, 2501), (1, 2500), (2, 602))),
        (600, ((0, 1001), (1, 1000), (2, 1))),
        (3000, ((0, 1), (1, 0))),
        (3000, ((5, 0), (5, 0))),
    ]


@pytest.mark.parametrize("crowded_segments", [2, 500])
def test_maximal_repeats_match_brute_force(spark, crowded_segments):
    passage = "".join(random.Random(8).choices("cdefghij", k=120))
    # The full passage occurs twice, but each of its windows occurs more often.
    texts = [
        f"<{passage}>",
        f"[{passage}]",
        passage[:90],
        passage[30:],
        *make_overlapping_texts(9, 80),
    ]
    repeats_df = find_maximal_repeats(
        documents(spark, enumerate(texts)), RepeatSearchConfig(16, crowded_segments)
    )
    expected = sorted(reference_maximal_repeats([text.encode() for text in texts], 16))
    assert (120, ((0, 1), (1, 1))) in expected
    assert collect_repeat_groups(repeats_df) == expected


def test_repeats_without_composites_are_maximal_and_preserve_coverage(spark):
    texts = make_overlapping_texts(7, 60)
    documents_df = documents(spark, enumerate(texts))
    actual = collect_repeat_groups(
        find_maximal_repeats(
            documents_df, RepeatSearchConfig(16, 8), all_composites=False
        )
    )
    expected = set(reference_maximal_repeats([text.encode() for text in texts], 16))

    def get_covered_positions(groups):
        return {
            (n, pos + k)
            for length, positions in groups
            for n, pos in positions
            for k in range(length)
        }

    assert len(set(actual)) == len(actual) and set(actual) <= expected
    assert get_covered_positions(actual) == get_covered_positions(expected)


def test_empty_input_returns_no_repeats(spark):
    assert find_repeated_spans(documents(spark, [])).collect() == []
    assert find_maximal_repeats(documents(spark, [])).collect() == []


def test_sample_report_matches_reference(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in records(sample_dir, "documents")]
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in reference_removals(rows, 200)
    ]
    assert_same_rows(repeated_passages(spark, sample_dir), expected)


def test_frequent_passage_is_not_exploded_into_one_row_per_window(spark, monkeypatch):
    rows = [
        (
            n,
            f"{make_random_text(n, 30)} {make_random_text(100, 60)} {make_random_text(200 + n, 30)}",
        )
        for n in range(60)
    ]
    row_counts = []
    original_shared_segments = repeat_search._shared_segments

    def shared_segments_spy(*args):
        segments_df = original_shared_segments(*args)
        row_counts.append(segments_df.count())
        return segments_df

    monkeypatch.setattr(repeat_search, "_shared_segments", shared_segments_spy)
    spans_df = find_repeated_spans(documents(spark, rows), RepeatSearchConfig(200, 20))
    assert_same_rows(spans_df, reference_removals(rows, 200))
    assert 0 < sum(row_counts[1:]) < 30 * len(rows), row_counts
