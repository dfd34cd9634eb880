"""Tests that sequence packing preserves every token, leaves no gaps and uses few sequences."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from barrelbook.llm import packing
from barrelbook.llm.tokens import get_vocabulary_path
from tests.llm.corpus import documents, make_edge_case_rows, make_random_text
from tests.support import assert_same_rows, create_dataframe, records


@pytest.fixture(scope="module")
def vocabulary():
    return get_vocabulary_path(packing.TOKENIZER_FILE)


def reference_chunks(rows, vocabulary, capacity):
    tokenizer = Tokenizer.from_file(vocabulary)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def count_gapless_sequences(packed_rows, capacity):
    sequence_lengths = Counter()
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return len(sequence_lengths)


def test_subset_sum_finds_largest_total_within_capacity():
    rng = random.Random(1)
    for _ in range(300):
        lengths, capacity = rng.choices(
            range(1, 30), k=rng.randrange(9)
        ), rng.randrange(60)
        sums = [
            sum(subset)
            for k in range(len(lengths) + 1)
            for subset in combinations(lengths, k)
        ]
        selected = packing.solve_subset_sum(Counter(lengths), capacity)
        assert selected <= Counter(lengths)
        assert sum(selected.elements()) == max(
            total for total in sums if total <= capacity
        )


def test_min_slack_finds_exact_fits_missed_by_best_fit_decreasing():
    patterns = list(packing.pack_min_slack({4: 6 * 10**12, 3: 12 * 10**12}, 10))
    assert patterns == [({4: 1, 3: 2}, 6 * 10**12)]


def test_sequences_contain_every_token_exactly_once(spark, vocabulary):
    rows = [
        (n, make_random_text(n, n % 40)) for n in range(200)
    ] + make_edge_case_rows()
    rows += [(300 + n, "a " * n) for n in (62, 63, 64, 127)]
    packed_df = packing.pack_pieces(
        packing.tokenize_and_split(documents(spark, rows), vocabulary, 64), 64
    )
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"), reference_chunks(rows, vocabulary, 64)
    )
    packed_rows = packed_df.orderBy("offset").collect()
    expected = defaultdict(bytes)
    count_gapless_sequences(packed_rows, 64)
    for row in packed_rows:
        expected[row.sequence_id] += row.token_ids
    sequences_df = packing.assemble_sequences(packed_df)
    assert_same_rows(sequences_df.select("sequence_id", "token_ids"), expected.items())


def test_tie_breaking_is_independent_of_partitioning(spark):
    rows = [(n % 30, 0, 3 + n % 3, f"own {n}") for n in range(300)]
    chunks_df = create_dataframe(
        spark, "doc_id bigint, piece int, length bigint, rank string", rows
    )
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "1")
    repacked_df = packing.pack_pieces(
        other_session.createDataFrame(rows[::-1], chunks_df.schema).repartition(3), 16
    )
    assert_same_rows(packing.pack_pieces(chunks_df, 16), repacked_df)


@pytest.mark.parametrize("length", [None, 0, 17])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 16"):
        packing.pack_pieces(
            create_dataframe(
                spark, "doc_id int, piece int, length int", [(1, 0, length)]
            ),
            16,
        )


def test_empty_input_returns_no_sequences(spark, vocabulary):
    assert (
        packing.pack_pieces(
            packing.tokenize_and_split(documents(spark, []), vocabulary)
        ).collect()
        == []
    )


def test_sample_packing_is_near_optimal(spark, sample_dir, vocabulary):
    rows = [(row["doc_id"], row["text"]) for row in records(sample_dir, "documents")]
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in reference_chunks(rows, vocabulary, 2048)
    ]
    packed_rows = packing.packed_pieces(spark, sample_dir).collect()
    assert_same_rows([row[:5] for row in packed_rows], expected)
    assert (
        count_gapless_sequences(packed_rows, 2048)
        <= sum(row.length for row in packed_rows) / 2048 + 2
    )
