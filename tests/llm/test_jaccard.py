"""Test near-duplicate clustering against a brute-force all-pairs reference."""

import random
from itertools import combinations

import pytest

from barrelbook.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    cluster_documents,
    similarity_join,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_random_text,
    to_document_rows,
    split_on_whitespace,
)
from tests.support import assert_same_rows, records, to_sorted_tuples


def reference_shingles(text, n=5):
    words = split_on_whitespace(text and text.encode().lower().decode())
    starts = range(max(len(words) - n + 1, 1) if words else 0)
    return frozenset(" ".join(words[start : start + n]) for start in starts)


def reference_edges(shingle_sets, percent=80):
    for (a, left), (b, right) in combinations(shingle_sets, 2):
        intersection_size = len(left & right)
        union_size = len(left) + len(right) - intersection_size
        if intersection_size and 100 * intersection_size >= percent * union_size:
            yield a, b, intersection_size, intersection_size / union_size


def reference_groups(rows, n=5, percent=80):
    shingle_sets = [reference_shingles(text, n) for _, text in rows]
    clusters = [{index} for index in range(len(rows))]
    for a, b, *_ in reference_edges(enumerate(shingle_sets), percent):
        merged = clusters[a] | clusters[b]
        for member in merged:
            clusters[member] = merged
    for (doc_id, _), shingles, cluster in zip(rows, shingle_sets, clusters):
        ids = [rows[member][0] for member in cluster if rows[member][0] is not None]
        yield doc_id, len(shingles), min(ids, default=None)


def make_near_duplicates(seed, count):
    """Generate chains of slightly edited copies, so many pairs fall near the similarity threshold."""
    rng = random.Random(seed)
    texts = [make_random_text(seed + n, rng.randrange(1, 90)) for n in range(12)]
    for _ in range(count):
        words = rng.choice(texts).split()
        for _ in range(rng.randrange(3)):
            start = rng.randrange(len(words) + 1)
            words[start : start + rng.randrange(3)] = rng.choices(
                "ABCÉé", k=rng.randrange(3)
            )
        texts.append(rng.choice([" ", "\n"]).join(words))
    return list(zip(rng.sample(range(8000), len(texts)), texts))


@pytest.mark.parametrize(("words", "percent"), [(5, 80), (2, 93), (1, 50)])
def test_clusters_match_all_pairs_reference(spark, words, percent):
    rows = make_near_duplicates(percent, 500) + make_edge_case_rows()
    clusters = cluster_documents(
        documents(spark, rows), SimilarityConfig(words, percent)
    )
    assert_same_rows(clusters, reference_groups(rows, words, percent))


def test_similarity_join_finds_all_edges_between_distinct_texts(spark):
    rows = sorted(make_near_duplicates(1, 300))
    canonical_ids = {}
    members = [
        (i, canonical_ids.setdefault(reference_shingles(text) or i, i))
        for i, text in rows
    ]
    result = similarity_join(documents(spark, [*rows, (9000, None)]))
    assert_same_rows(result.members, [*members, (9000, 9000)])
    assert_same_rows(
        result.pairs,
        reference_edges(
            (i, shingles) for shingles, i in canonical_ids.items() if shingles != i
        ),
    )


def test_threshold_is_inclusive_and_clustering_is_transitive(spark, as_if_huge):
    words = make_random_text(1, 200).split()
    rows = [
        (n, " ".join(words[: n_shingles + 4]))
        for n, n_shingles in enumerate([125, 100, 80, 63])
    ]
    rows += [(4, "Ab É"), (5, "aB\tÉ"), (6, "ab é"), (7, ""), (8, "")]
    clusters = cluster_documents(documents(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert [component for _, component in to_sorted_tuples(clusters)] == [
        0,
        0,
        0,
        3,
        4,
        4,
        6,
        7,
        8,
    ]


def test_keeps_one_complete_row_per_cluster(spark):
    text = make_random_text(2, 300)
    rows = [(3, text), (2, f"{text} more"), (None, text), (4, make_random_text(3, 300))]
    deduplicated_df = drop_near_duplicates(
        documents(spark, rows + make_edge_case_rows())
    )
    assert_same_rows(
        deduplicated_df,
        to_document_rows([rows[1], rows[3], *dict.fromkeys(make_edge_case_rows())]),
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_documents(documents(spark, [])).collect() == []


def test_rejects_zero_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(percent=0)


def test_sample_dataset_clusters_match_reference(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in records(sample_dir, "documents")]
    assert_same_rows(near_duplicate_groups(spark, sample_dir), reference_groups(rows))
