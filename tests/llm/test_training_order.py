"""Tests for the training order permutation and lossless shard round trips."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from barrelbook.llm.tokens import get_vocabulary_path
from barrelbook.llm.training_order import (
    END_OF_TEXT,
    VOCABULARY,
    permute,
    read_layout,
    read_training_order,
    training_order_shards,
    write_training_order,
)
from barrelbook.sources.store import FileStore
from tests.llm.corpus import documents, make_edge_case_rows, make_random_text
from tests.support import (
    assert_same_rows,
    read_files_recursively,
    records,
    session_settings,
)

ROWS = [(n, make_random_text(n, n)) for n in range(60)] + make_edge_case_rows(3000)


def write(df, output_dir, key=1):
    options = {"key": key, "sequence_length": 32, "sequences_per_shard": 100}
    return write_training_order(
        df, output_dir, get_vocabulary_path(VOCABULARY), END_OF_TEXT, **options
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permute_is_bijective(size):
    assert sorted(permute(np.arange(size), size, key=-3)) == list(range(size))


def test_slot_depends_only_on_index_and_key():
    indices = np.arange(10_000)
    slots = permute(indices, 10**13, key=1)
    assert (
        list(permute(indices[::7], 10**13, key=1)) == list(slots[::7])
        and slots.max() < 10**13
    )
    for uncorrelated in (indices, np.roll(slots, 1), permute(indices, 10**13, key=2)):
        assert abs(np.corrcoef(slots, uncorrelated)[0, 1]) < 0.05
    with pytest.raises(ValueError):
        permute(indices, 9999, key=1)


def test_all_documents_round_trip_through_shards(spark, folder):
    sequences = write(documents(spark, ROWS), folder).orderBy("slot").collect()
    layout = read_layout(spark, folder)
    shards = read_files_recursively(folder, "*.bin")
    token_matrix = np.frombuffer(
        b"".join(shards[name] for name in sorted(shards)), "<u2"
    ).reshape(-1, 32)
    assert [row.slot for row in sequences] == list(range(layout.n_sequences)) and len(
        shards
    ) > 4
    for row in sequences:
        assert (
            zlib.crc32(shards[row.shard][row.byte_offset :][: layout.stride])
            == row.ids_crc32
        )

    token_stream = (
        token_matrix[permute(np.arange(len(token_matrix)), len(token_matrix), key=1)]
        .ravel()
        .tolist()
    )
    tokenizer = Tokenizer.from_file(get_vocabulary_path(VOCABULARY))
    decoded = []
    end = 0
    index_df = spark.read.parquet(f"{folder}/{layout.index}/documents").orderBy("start")
    for doc_id, start, n_tokens in index_df.collect():
        assert start == end and token_stream[start + n_tokens - 1] == END_OF_TEXT
        end += n_tokens
        decoded.append((doc_id, tokenizer.decode(token_stream[start : end - 1])))
    assert_same_rows(decoded, [(doc_id, text or "") for doc_id, text in ROWS])
    assert sum(row.n_tokens for row in sequences) == end and set(
        token_stream[end - 1 :]
    ) == {END_OF_TEXT}

    for slot in (0, 250, len(token_matrix), 10**6):
        resumed = [
            tuple(row) for row in read_training_order(spark, folder, slot).collect()
        ]
        assert resumed == list(enumerate(token_matrix.tolist()))[slot:]
    with pytest.raises(FileExistsError):
        write(documents(spark, ROWS), folder)


def test_shard_files_are_independent_of_partitioning(spark, folder):
    write(documents(spark, ROWS), f"{folder}/one")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        write(documents(spark, ROWS[::-1]).repartition(3), f"{folder}/other")
    assert read_files_recursively(f"{folder}/one", "*.bin") == read_files_recursively(
        f"{folder}/other", "*.bin"
    )


def test_interrupted_write_can_be_retried_in_same_directory(spark, folder, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileStore, "claim", raise_interrupted)
        write(documents(spark, ROWS), folder)
    sequences_df = write(documents(spark, ROWS[:50]), folder, key=2).select(
        "slot", "ids_crc32"
    )
    loaded_rows = read_training_order(spark, folder).collect()
    checksums = [(slot, zlib.crc32(np.array(ids, "<u2"))) for slot, ids in loaded_rows]
    assert_same_rows(sequences_df, checksums)


def test_empty_input_writes_no_shards(spark, folder):
    assert write(documents(spark, []), folder).collect() == []
    assert read_training_order(
        spark, folder
    ).collect() == [] and not read_files_recursively(folder, "*.bin")


def test_all_sample_tokens_are_written(spark, sample_dir):
    texts = [row["text"] for row in records(sample_dir, "documents")]
    encodings = Tokenizer.from_file(get_vocabulary_path(VOCABULARY)).encode_batch(texts)
    sequences = training_order_shards(spark, sample_dir).collect()
    assert sum(row.n_tokens for row in sequences) == sum(
        len(encoding.ids) + 1 for encoding in encodings
    )
