"""Tokenize a batch of texts into flat arrays so that each distinct word is processed once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from barrelbook.llm.batches import (
    lengths_to_offsets,
    pack_binary,
    find_run_offsets,
    unpack_binary,
)
from barrelbook.llm.hashing import roll

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_PACKED_SPACES = np.frombuffer(b" " * 8, np.uint64)[0]
# An odd multiplier adds no collisions and mixes every input bit into the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        vocabulary = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return hashes[self.codes]

    def lengths(self) -> np.ndarray:
        """Return the length of each word in code points."""
        return pc.utf8_length(self.distinct).to_numpy()[self.codes]


def split_words(texts: pa.Array, trim_chars: str = "") -> EncodedWords:
    """Split texts on ASCII whitespace and strip ``trim_chars`` from both ends of each word."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = (
        pc.ascii_trim(token_lists.flatten(), trim_chars)
        if trim_chars
        else token_lists.flatten()
    )
    is_word = pc.binary_length(tokens).to_numpy() > 0
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(token_lists.value_lengths().to_numpy())
    ]
    return _dictionary_encode(tokens.filter(is_word), offsets)


def hash_words(texts: pa.Array, trim_chars: str = "") -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word ``split_words`` would find, and each text's word offset.

    Words are hashed directly from the byte buffer, which is much faster than materializing them.
    """
    data, text_offsets = unpack_binary(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " "), np.uint8
    )
    data = np.append(data, np.full(8, ord(" "), np.uint8))
    starts, stops = _find_word_bounds(data, trim_chars.encode("ascii"))
    lengths = stops - starts
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def read_chunks(positions: np.ndarray, byte_counts: np.ndarray) -> np.ndarray:
        # Only a space XORs to zero, and words contain none, so different lengths never collide.
        return (uint64_view[positions] ^ _PACKED_SPACES) & _LOW_BYTE_MASKS.take(
            byte_counts, mode="clip"
        )

    hashes = read_chunks(starts, lengths)
    pending = np.flatnonzero(lengths > 8)
    for byte_offset in range(8, 64, 8):
        chunks = read_chunks(
            starts[pending] + byte_offset, lengths[pending] - byte_offset
        )
        hashes[pending] = roll(hashes[pending], chunks)
        pending = pending[lengths[pending] > byte_offset + 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : stops[i]])
    return hashes * _HASH_MULTIPLIER, np.searchsorted(starts, text_offsets)


def split_before_spaces(
    texts: pa.Array, at_sentence_marks: bool = False
) -> EncodedWords:
    """Split texts losslessly before each space that follows a visible character.

    Subword tokenizers never merge across these boundaries. Visible characters are printable ASCII
    and U+00C0 to U+07FF, which excludes whitespace of any kind.

    ``at_sentence_marks`` also splits between a letter and a period or comma, and between a single
    newline and a letter. This yields far fewer distinct segments.
    """
    data, text_offsets = unpack_binary(texts, np.uint8)

    def find_positions(char: str) -> np.ndarray:
        return np.flatnonzero(data[2:-1] == ord(char)) + 2

    def follows_visible(positions: np.ndarray) -> np.ndarray:
        prev_byte = data[positions - 1]
        lead_byte = data[positions - 2]
        return ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
            (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
        )

    def is_letter(positions: np.ndarray) -> np.ndarray:
        lower = data[positions] | 0x20
        return (lower >= ord("a")) & (lower <= ord("z"))

    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = find_positions(" ")
    is_boundary[spaces] = follows_visible(spaces)
    if at_sentence_marks:
        punctuation = np.append(find_positions("."), find_positions(","))
        newlines = find_positions("\n")
        is_boundary[punctuation] = is_letter(punctuation - 1)
        is_boundary[newlines + 1] = follows_visible(newlines) & is_letter(newlines + 1)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _dictionary_encode(
        pack_binary(data, boundaries).view(pa.string()),
        np.searchsorted(boundaries, text_offsets),
    )


def _find_word_bounds(
    data: np.ndarray, trim_chars: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop byte offsets of trimmed words. ``data`` must end with a space."""
    is_trim_char = np.zeros(len(data), bool)
    for char in trim_chars:
        is_trim_char |= data == char
    in_word = (
        (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r"))) & ~is_trim_char
    )
    # Keep a run of trim characters only if it has word characters on both sides.
    trim_positions = np.flatnonzero(is_trim_char)
    run_offsets = find_run_offsets(trim_positions - np.arange(len(trim_positions)))
    is_interior = (
        in_word[trim_positions[run_offsets[:-1]] - 1]
        & in_word[trim_positions[run_offsets[1:] - 1] + 1]
    )
    in_word[trim_positions] = is_interior.repeat(np.diff(run_offsets))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    return boundaries[::2], boundaries[1::2]


def _dictionary_encode(words: pa.Array, offsets: np.ndarray) -> EncodedWords:
    encoded = words.dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)
