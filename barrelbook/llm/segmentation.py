"""N-best SentencePiece encoding and decoding of whole documents.

Pieces never cross word boundaries, so a text's lattice is the concatenation of its word lattices.
The forward pass runs once per distinct word in a batch. A text's N best paths can differ from its
best path only in the N - 1 words with the smallest margin between their two best paths, so only
those words are searched further. No shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelbook.functions.columns import ColumnOrName, as_column
from barrelbook.llm.batches import (
    split_batches,
    lengths_to_offsets,
    make_sliced_udf,
    iter_slices,
    unpack_binary,
)
from barrelbook.llm.documents import document_id, read_documents, sanitize_text
from barrelbook.llm.lattice import SCORE_UNIT, Lattice, Vocabulary
from barrelbook.llm.tokens import get_vocabulary_path
from barrelbook.llm.words import split_before_spaces

MODEL_FILE = "piece_bpe_32k.model"
N_BEST = 4
BATCH_BYTES = 4 << 20
LATTICE_BYTES = 128 << 10

_SEGMENTATION_SCHEMA = (
    "doc_id bigint, rank int, log_probability double, piece_ids array<int>"
)

Path = tuple[int, list[int]]


def encode_n_best(
    documents: DataFrame, model_file: str, n_best: int = N_BEST, verify: bool = False
) -> DataFrame:
    """Return up to ``n_best`` top-scoring encodings per document, with ``rank`` starting at 1.

    Each row has a ``log_probability`` and ``piece_ids``. With ``verify``, ``is_lossless`` reports
    whether the ids decode to the original text. Ties are broken deterministically. Null and empty
    texts have a single encoding with no ids. Duplicate rows are encoded once per occurrence.
    Long texts are not truncated, other columns are ignored, and empty input gives empty output.
    """
    if n_best < 1:
        raise ValueError("At least one segmentation must be asked for.")
    vocabulary = Vocabulary(model_file)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, limit=BATCH_BYTES):
            segmentations = _segment_texts(vocabulary, batch["text"], n_best)
            for chunk in split_batches([batch]):
                row_indices, rows = _to_record_batch(
                    chunk["doc_id"], list(islice(segmentations, len(chunk)))
                )
                if verify:
                    texts = chunk["text"].take(row_indices).cast(pa.binary())
                    decoded = vocabulary.decode(rows["piece_ids"])
                    rows = rows.append_column("is_lossless", pc.equal(decoded, texts))
                yield rows

    schema = (
        f"{_SEGMENTATION_SCHEMA}, is_lossless boolean"
        if verify
        else _SEGMENTATION_SCHEMA
    )
    return documents.select(document_id(), sanitize_text()).mapInArrow(
        encode_batches, schema
    )


def decode_pieces(piece_ids: ColumnOrName, model_file: str) -> Column:
    """Decode an array of piece ids to text, returning null for null input.

    Control ids produce no text, invalid UTF-8 becomes U+FFFD, and unknown ids raise an error.
    """
    decoded = make_sliced_udf(Vocabulary(model_file).decode, "binary")(
        as_column(piece_ids)
    )
    return F.when(F.isnotnull(piece_ids), F.make_valid_utf8(decoded.cast("string")))


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four best encodings of every document, with a round-trip check on each."""
    return encode_n_best(
        read_documents(spark, data_dir), get_vocabulary_path(MODEL_FILE), verify=True
    )


def _segment_texts(
    vocabulary: Vocabulary, texts: pa.Array, n_best: int
) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Yield the scores and piece ids of each text's N best paths."""
    prefixed = pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
    )
    words = split_before_spaces(prefixed)
    scores, margins, best_ids = _forward_pass(vocabulary, words.distinct)
    codes_by_text = [words.codes[start:end] for start, end in pairwise(words.offsets)]
    branch_positions = [
        _smallest_indices(margins[codes], n_best - 1) for codes in codes_by_text
    ]
    branch_codes = np.unique(
        np.concatenate(
            [
                codes[pos]
                for codes, pos in zip(codes_by_text, branch_positions, strict=True)
            ]
        )
    )
    word_paths = _backward_pass(vocabulary, words.distinct.take(branch_codes), n_best)
    paths_by_code = dict(zip(branch_codes, word_paths, strict=True))

    ids, id_offsets = unpack_binary(best_ids.take(words.codes), np.int32)
    for word_offset, codes, positions in zip(
        words.offsets, codes_by_text, branch_positions, strict=False
    ):
        bounds = id_offsets[word_offset : word_offset + len(codes) + 1]
        fixed_ranges = zip(
            bounds[[0, *(positions + 1)]], bounds[[*positions, -1]], strict=True
        )
        fixed_ids = [ids[start:end] for start, end in fixed_ranges]
        fixed_score = int(scores[codes].sum() - scores[codes[positions]].sum())
        beam = [(fixed_score, [fixed_ids[0]])]
        for code, trailing_ids in zip(codes[positions], fixed_ids[1:], strict=True):
            candidates = [
                (total + score, [*parts, path, trailing_ids])
                for total, parts in beam
                for score, path in paths_by_code[code]
            ]
            beam = sorted(candidates, key=lambda candidate: -candidate[0])[:n_best]
        yield [(total, np.concatenate(parts, dtype=np.int32)) for total, parts in beam]


def _forward_pass(
    vocabulary: Vocabulary, words: pa.Array
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the score, margin and piece ids of each word's best path."""
    scores, margins = np.empty((2, len(words)), np.int64)
    best_ids = [pa.array([], pa.binary())]
    for chunk in iter_slices(words, LATTICE_BYTES):
        lattice = Lattice(vocabulary, words[chunk])
        scores[chunk], margins[chunk] = lattice.scores, lattice.margins
        best_ids.append(lattice.best_ids())
    return scores, margins, pa.concat_arrays(best_ids)


def _backward_pass(
    vocabulary: Vocabulary, words: pa.Array, n_best: int
) -> Iterator[list[Path]]:
    for chunk in iter_slices(words, LATTICE_BYTES):
        lattice = Lattice(vocabulary, words[chunk])
        yield from (
            list(islice(lattice.paths(i), n_best)) for i in range(len(lattice.scores))
        )


def _smallest_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted indices of the ``k`` smallest values, preferring lower indices on ties."""
    return np.sort(np.argsort(values, kind="stable")[:k])


def _to_record_batch(
    doc_ids: pa.Array, segmentations: list[list]
) -> tuple[np.ndarray, pa.RecordBatch]:
    rows = [
        (i, rank, *path)
        for i, paths in enumerate(segmentations)
        for rank, path in enumerate(paths, 1)
    ]
    row_indices, ranks, scores, ids = zip(*rows, strict=True)
    offsets = lengths_to_offsets([len(path_ids) for path_ids in ids]).astype(np.int32)
    return np.array(row_indices), pa.record_batch(
        {
            "doc_id": doc_ids.take(np.array(row_indices)),
            "rank": np.array(ranks, np.int32),
            "log_probability": np.array(scores) * SCORE_UNIT,
            "piece_ids": pa.ListArray.from_arrays(offsets, np.concatenate(ids)),
        }
    )
