"""Tests for N-best segmentation against brute-force enumeration and for lossless decoding."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from barrelbook.llm.lattice import AS_BYTES, SCORE_UNIT, Lattice, Vocabulary
from barrelbook.llm.segmentation import (
    MODEL_FILE,
    encode_n_best,
    decode_pieces,
    piece_segmentations,
)
from barrelbook.llm.tokens import get_vocabulary_path
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import assert_same_rows, create_dataframe, records


@pytest.fixture(scope="module")
def model_file():
    return get_vocabulary_path(MODEL_FILE)


@pytest.fixture(scope="module")
def all_paths(model_file):
    """Return a function that enumerates all segmentations of a text as {piece IDs: score}."""
    model = SentencePieceProcessor(model_file=model_file)
    scores = Vocabulary(model_file).scores
    regular_ids = [i for i in range(3, model.get_piece_size()) if not model.is_byte(i)]
    id_by_piece = {model.id_to_piece(i).replace("▁", " "): i for i in regular_ids}

    def enumerate_paths(text):
        if not text:
            return {(): 0}
        prefixes = [
            (n, (id_by_piece[text[:n]],))
            for n in range(1, len(text) + 1)
            if text[:n] in id_by_piece
        ]
        prefixes = [
            (n, prefix_ids, scores[prefix_ids[0]]) for n, prefix_ids in prefixes
        ]
        if text[0] not in id_by_piece:
            byte_fallback_ids = tuple(
                model.piece_to_id(f"<0x{byte:02X}>") for byte in text[0].encode()
            )
            prefixes.append((1, byte_fallback_ids, scores[AS_BYTES]))
        return {
            prefix_ids + suffix_ids: int(prefix_score) + suffix_score
            for n, prefix_ids, prefix_score in prefixes
            for suffix_ids, suffix_score in enumerate_paths(text[n:]).items()
        }

    return enumerate_paths


def test_backward_search_yields_all_paths_by_descending_score(model_file, all_paths):
    words = [" unthinkable", "     ", " a\n🛢b", " éléphant", "x"]
    lattice = Lattice(Vocabulary(model_file), pa.array(words))
    for word_index, word in enumerate(words):
        paths = list(lattice.paths(word_index))
        scores = [score for score, _ in paths]
        assert {tuple(ids): score for score, ids in paths} == all_paths(word)
        assert scores == sorted(all_paths(word).values(), reverse=True)
        assert lattice.scores[word_index] == scores[0]
        assert len(scores) == 1 or lattice.margins[word_index] == scores[0] - scores[1]


@pytest.mark.parametrize("n_best", [1, 3, 8])
def test_n_best_document_segmentations_match_brute_force(
    spark, model_file, all_paths, n_best
):
    rng = random.Random(n_best)
    fragments = ["a ", "in ", " ", "é", "th", "\n", "🛢", "▁"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(150)
    ] + ["a a a a a"]
    segmentations = defaultdict(list)
    for row in encode_n_best(
        documents(spark, enumerate(texts)), model_file, n_best
    ).collect():
        segmentations[row.doc_id].append(
            (row.rank, round(row.log_probability / SCORE_UNIT), row.piece_ids)
        )
    for doc_id, text in enumerate(texts):
        paths = all_paths(text and f" {text}")
        top_scores = sorted(paths.values(), reverse=True)[:n_best]
        assert [entry[:2] for entry in segmentations[doc_id]] == list(
            enumerate(top_scores, 1)
        )
        assert [
            paths.pop(tuple(ids)) for *_, ids in segmentations[doc_id]
        ] == top_scores


def test_edge_case_texts_round_trip(spark, model_file):
    encoded_df = encode_n_best(
        documents(spark, make_edge_case_rows()), model_file, n_best=2, verify=True
    )
    decoded_df = encoded_df.select(
        "doc_id", "rank", decode_pieces("piece_ids", model_file), "is_lossless"
    )
    expected = [(i, 1, text or "", True) for i, text in make_edge_case_rows()]
    expected += [(i, 2, text, True) for i, text in make_edge_case_rows() if text]
    assert_same_rows(decoded_df, expected)


def test_decoding_matches_sentencepiece(spark, model_file):
    model = SentencePieceProcessor(model_file=model_file)
    text = "  Twö words\n備蓄 🛢"
    id_lists = [[1, *model.encode(text), 2], [], None, [258]]
    ids_df = create_dataframe(spark, "ids array<int>", [(ids,) for ids in id_lists])
    decoded_rows = ids_df.select(decode_pieces("ids", model_file)).collect()
    assert [decoded for (decoded,) in decoded_rows] == [text, "", None, "�"]
    for row in encode_n_best(documents(spark, [(1, text)]), model_file).collect():
        assert model.decode(row.piece_ids) == text


def test_empty_input_returns_no_segmentations(spark, model_file):
    assert encode_n_best(documents(spark, []), model_file).collect() == []


def test_sample_encoding_is_lossless(spark, sample_dir):
    top_ranked_df = (
        piece_segmentations(spark, sample_dir)
        .filter("rank = 1")
        .select("doc_id", "is_lossless")
    )
    assert_same_rows(
        top_ranked_df,
        [(row["doc_id"], True) for row in records(sample_dir, "documents")],
    )
