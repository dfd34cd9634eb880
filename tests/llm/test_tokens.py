"""Tests that word-by-word encoding produces the same token IDs as tokenizing the full text."""

import json
import pickle
import random
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from barrelbook.llm import tokens
from barrelbook.llm.tokens import TokenEncoder, get_vocabulary_path
from tests.llm.corpus import make_edge_case_rows

TEXT_FRAGMENTS = [
    *"aZ9.,'  \n\t  \u0085éΣ́備🛢",
    "'s",
    "'ll",
    " the",
    ".\nA",
    "<|endoftext|>",
]


def assert_same_ids(spark, tokenizer_path):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(5000)
    ]
    texts += [text or "" for _, text in make_edge_case_rows()]
    encoder = TokenEncoder(spark, tokenizer_path, end_id=7)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for start in range(0, len(texts), 500):
        ids, offsets = encoder.encode(pa.array(texts)[start : start + 500])
        reference_encodings = tokenizer.encode_batch(
            texts[start : start + 500], add_special_tokens=False
        )
        actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
        assert actual == [[*encoding.ids, 7] for encoding in reference_encodings]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_match_full_text_encoding_under_cache_eviction(spark, name, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 30_000)
    assert_same_ids(spark, get_vocabulary_path(name))


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    config = json.loads(Path(get_vocabulary_path("byte_bpe_50k.json")).read_text())
    config["normalizer"] = {"type": "Prepend", "prepend": "!"}
    (tmp_path / "marked.json").write_text(json.dumps(config))
    assert_same_ids(spark, str(tmp_path / "marked.json"))


def test_broadcast_can_be_unpickled_without_barrelbook_installed(spark):
    sc = spark.sparkContext
    with mock.patch.object(sc, "broadcast", wraps=sc.broadcast) as broadcast_spy:
        TokenEncoder(spark, get_vocabulary_path("byte_bpe_50k.json"), end_id=0)
    assert b"barrelbook" not in pickle.dumps(*broadcast_spy.call_args.args)
