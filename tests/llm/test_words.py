"""Tests that in-place word hashing is consistent with splitting text into words."""

import random

import pyarrow as pa
import pytest

from barrelbook.llm.words import hash_words, split_words


@pytest.mark.parametrize("trim", ["", ".,()"])
def test_hashes_match_if_and_only_if_words_match(trim):
    # The synthetic texts combine edge-case fragments and cover word lengths from short to long.
    fragments = [
        *"ab.,() \t\n\x0b\x0c\r\x00\x08\x0e\x1fé 字",
        "a" * 7,
        "a" * 30,
        "." * 20,
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    texts += ["a" * length + suffix for length in range(80) for suffix in "ab\x00"]
    for batch in (pa.array(texts)[1:], pa.array([""]), pa.array([" ... ", ""])):
        words, (hashes, offsets) = split_words(batch, trim), hash_words(batch, trim)
        assert offsets.tolist() == words.offsets.tolist()
        code_hash_pairs = set(zip(words.codes.tolist(), hashes.tolist(), strict=True))
        assert len(code_hash_pairs) == len(set(hashes.tolist())) == len(words.distinct)
