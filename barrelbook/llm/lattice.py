"""Build segmentation lattices over a SentencePiece vocabulary and find their n-best paths.

A forward Viterbi pass, vectorized across words, computes the best score up to every position. A*
then searches backward from the end of a word, using those scores as its heuristic. The heuristic is
exact, so complete paths are produced best first without exploring dead ends (Soong and Huang, 1991).
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from barrelbook.llm.batches import lengths_to_offsets, pack_binary, unpack_binary

WORD_BOUNDARY_MARKER = "▁"
# Scores are fixed-point multiples of this unit, so sums and tie comparisons are exact.
SCORE_UNIT = 1e-6
UNREACHABLE_SCORE = -(1 << 60)
# Sentinel piece ids: a character encoded with byte fallback, and no matching piece.
AS_BYTES, NO_PIECE = -2, -1
_CHAR_BITS = 21
_NO_CHAR = (1 << _CHAR_BITS) - 1
_BYTE_FALLBACK_PENALTY = 10.0


class Vocabulary:
    """The pieces and log probabilities of a SentencePiece model with byte fallback.

    BPE models store ranks instead of probabilities, so these are converted using Zipf's law. Text
    gets one leading space but is not otherwise normalized, so decoding is lossless.
    """

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        bytes_by_id = {
            i: bytes.fromhex(model.id_to_piece(i)[3:5]) for i in ids if model.is_byte(i)
        }
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        regular_ids = [
            i for i in ids if not any(is_special(i) for is_special in special_checks)
        ]
        pieces = {
            i: model.id_to_piece(i).replace(WORD_BOUNDARY_MARKER, " ")
            for i in regular_ids
        }
        if len(bytes_by_id) != 256 or any(
            " " in piece.lstrip(" ") for piece in pieces.values()
        ):
            raise ValueError(
                f"{model_file} lacks byte fallback, or has pieces that span words."
            )
        self.longest = max(map(len, pieces.values()))
        self.byte_ids = np.array(sorted(bytes_by_id, key=bytes_by_id.get), np.int32)
        self._spellings = pa.array(
            [bytes_by_id.get(i) or pieces.get(i, "").encode() for i in ids]
        )

        scores = np.array([model.get_score(i) for i in pieces])
        if np.all(scores == np.rint(scores)):
            ranks = np.argsort(np.argsort(-scores, kind="stable")) + 1
            scores = -np.log(ranks) - math.log((1 / ranks).sum())
        self.scores = np.full(len(ids) + 2, UNREACHABLE_SCORE)
        self.scores[list(pieces)] = np.rint(scores / SCORE_UNIT)
        self.scores[AS_BYTES] = round(
            (scores.min() - _BYTE_FALLBACK_PENALTY) / SCORE_UNIT
        )

        # Build a trie in which edge k leads to node k + 1 and the root is node 0.
        edges, piece_by_edge = {}, {}
        for piece_id, piece in pieces.items():
            node = 0
            for char in piece:
                node = edges.setdefault(node << _CHAR_BITS | ord(char), len(edges)) + 1
            piece_by_edge[node - 1] = piece_id
        self._steps = pd.Index(list(edges))
        self._piece_of_step = np.array(
            [piece_by_edge.get(k, NO_PIECE) for k in range(len(edges))]
        )

    def matches(self, chars: np.ndarray) -> np.ndarray:
        """Return piece ids, where ``[p, k]`` is the piece of length ``k + 1`` ending at ``p``."""
        piece_ids = np.full((len(chars), self.longest), NO_PIECE, np.int32)
        ends = np.arange(len(chars))
        nodes = np.zeros(len(chars), np.int64)
        for depth in range(self.longest):
            edges = self._steps.get_indexer(nodes << _CHAR_BITS | chars[ends])
            ends, edges = ends[edges >= 0], edges[edges >= 0]
            piece_ids[ends, depth] = self._piece_of_step[edges]
            ends, nodes = ends + 1, edges + 1
        piece_ids[piece_ids[:, 0] == NO_PIECE, 0] = AS_BYTES
        return piece_ids

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes and strip the leading space."""
        data, piece_offsets = unpack_binary(
            self._spellings.take(id_lists.flatten()), np.uint8
        )
        list_offsets = lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        texts = pack_binary(data, piece_offsets[list_offsets])
        stripped = pc.binary_replace_slice(texts, 0, 1, "")
        return pc.if_else(pc.starts_with(texts, " "), stripped, texts)


class Lattice:
    """The segmentation lattice for a batch of words, scored by a forward Viterbi pass.

    ``scores`` holds each word's best path score, and ``margins`` the gap to its second-best path.
    Each word has one start position, followed by one position after each character.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        self._vocabulary = vocabulary
        self._data, self._byte_offsets = unpack_binary(words, np.uint8)
        lengths = pc.utf8_length(words).to_numpy()
        chars = np.frombuffer(
            self._data.tobytes().decode().encode("utf-32-le"), np.int32
        )
        self._chars = np.insert(chars, lengths_to_offsets(lengths), _NO_CHAR)
        self._starts = lengths_to_offsets(lengths + 1)[:-1]
        self._ends = self._starts + lengths
        self._pieces = vocabulary.matches(self._chars)

        self._best, self._last_length = np.zeros((2, len(self._chars)), np.int64)
        margins = np.full(len(self._chars), -UNREACHABLE_SCORE // 2)
        piece_lengths = np.arange(1, vocabulary.longest + 1)
        positions = self._starts
        for step in range(1, lengths.max(initial=0) + 1):
            positions = positions[self._chars[positions + 1] != _NO_CHAR] + 1
            path_scores = self._best[positions[:, None] - piece_lengths[:step]]
            path_scores += vocabulary.scores[self._pieces[positions, :step]]
            best_indices = np.arange(len(positions)), path_scores.argmax(axis=1)
            best_scores = path_scores[best_indices]
            best_lengths = best_indices[1] + 1
            self._best[positions], self._last_length[positions] = (
                best_scores,
                best_lengths,
            )
            path_scores[best_indices] = UNREACHABLE_SCORE
            margins[positions] = np.minimum(
                margins[positions - best_lengths], best_scores - path_scores.max(axis=1)
            )
        self.scores, self.margins = self._best[self._ends], margins[self._ends]

    def best_ids(self) -> pa.Array:
        """Return the piece ids on each word's best path, packed as 32-bit integers."""
        last_bytes = np.zeros(len(self._chars), np.int64)
        is_first_byte = np.append((self._data & 0xC0) != 0x80, True)
        last_bytes[self._chars != _NO_CHAR] = np.flatnonzero(is_first_byte[1:])
        # Store each id at its piece's last byte, which leaves one slot per byte for byte fallback.
        ids_by_byte = np.full(len(self._data), NO_PIECE, np.int32)
        positions = self._ends
        while len(positions := positions[self._chars[positions] != _NO_CHAR]):
            ids_by_byte[last_bytes[positions]] = self._pieces[
                positions, self._last_length[positions] - 1
            ]
            positions = positions - self._last_length[positions]
        fallback_offsets = np.flatnonzero(ids_by_byte == AS_BYTES)
        while len(fallback_offsets):
            ids_by_byte[fallback_offsets] = self._vocabulary.byte_ids[
                self._data[fallback_offsets]
            ]
            fallback_offsets = fallback_offsets[~is_first_byte[fallback_offsets]] - 1
        has_id = ids_by_byte != NO_PIECE
        return pack_binary(
            ids_by_byte[has_id], lengths_to_offsets(has_id)[self._byte_offsets]
        )

    def paths(self, word_index: int) -> Iterator[tuple[int, list[int]]]:
        """Yield the score and piece ids of every segmentation of a word, best first."""
        start = int(self._starts[word_index])
        end = int(self._ends[word_index])
        scores = self._vocabulary.scores
        tiebreaker = count()
        # On equal estimates, pop the entry closest to the start so that ties do not fan out.
        heap = [(0, end, next(tiebreaker), 0, None)]
        while heap:
            _, position, _, score, suffix = heapq.heappop(heap)
            if position == start:
                yield score, list(self._ids(suffix))
                continue
            for length, piece_id in enumerate(
                self._pieces[position, : position - start].tolist(), 1
            ):
                if piece_id != NO_PIECE:
                    new_score = score + scores.item(piece_id)
                    piece_start = position - length
                    estimate = new_score + self._best.item(piece_start)
                    path = piece_id, position, suffix
                    heapq.heappush(
                        heap,
                        (-estimate, piece_start, next(tiebreaker), new_score, path),
                    )

    def _ids(self, path: tuple | None) -> Iterator[int]:
        while path:
            piece_id, end, path = path
            if piece_id == AS_BYTES:
                yield from self._vocabulary.byte_ids[
                    list(chr(self._chars[end]).encode())
                ].tolist()
            else:
                yield piece_id
