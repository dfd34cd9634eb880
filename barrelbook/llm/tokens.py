"""Encode batches of texts as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from itertools import chain
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from barrelbook.llm.batches import (
    lengths_to_offsets,
    pack_binary,
    iter_slices,
    unpack_binary,
)
from barrelbook.llm.words import split_before_spaces

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Larger batches have a higher share of duplicate words, which need no extra tokenization.
BATCH_BYTES = 8 << 20
REMEMBERED_BYTES = 48 << 20
_TOKENIZER_CALL_BYTES = 64 << 10
_NO_WORDS = pa.array([], pa.string())
_NO_IDS = pa.array([], pa.binary())
_PROBE_TEXT = "It's one of the  two,\n in 2024: é . See example.com, e.g.\nThen\nstop."


def get_vocabulary_path(name: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], name)


class TokenEncoder:
    """Tokenizes each distinct word once, producing the same ids as tokenizing whole texts.

    The tokenizer is broadcast, so executors do not need its file. Workers reuse broadcast values
    across tasks, so the broadcast also holds a size-limited word cache. Tokenizers that depend on
    context across word boundaries fall back to encoding whole texts.
    """

    def __init__(
        self,
        spark: SparkSession,
        tokenizer_file: str,
        end_id: int,
        dtype: str | None = None,
    ):
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.end_id = end_id
        id_count = max(tokenizer.get_vocab_size(), end_id + 1)
        self.dtype = np.dtype(dtype or ("<u2" if id_count <= 1 << 16 else "<u4"))
        # Unlike a task closure, a broadcast cannot ship this package's classes to executors.
        cache = SimpleNamespace(tokenizer=tokenizer, words=_NO_WORDS, ids=_NO_IDS)
        self._memory = spark.sparkContext.broadcast(cache)
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array([_PROBE_TEXT, *(f"one {token} two" for token in added_tokens)])
        self._is_wordwise = self._by_words(probe).equals(self._by_library(probe))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with ``end_id`` after each text, and the text offsets."""
        encoded = (
            self._by_words(texts) if self._is_wordwise else self._by_library(texts)
        )
        ids, offsets = unpack_binary(encoded, self.dtype)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def _by_words(self, texts: pa.Array) -> pa.Array:
        cache = self._memory.value
        if cache.words.nbytes + cache.ids.nbytes > REMEMBERED_BYTES:
            cache.words, cache.ids = _NO_WORDS, _NO_IDS
        words = split_before_spaces(texts, at_sentence_marks=True)
        batch_codes = pc.index_in(cache.words, words.distinct).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words.distinct), -1)
        cache_indices[batch_codes[batch_codes >= 0]] = np.flatnonzero(batch_codes >= 0)
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(cache.words) + np.arange(len(cache_misses))
        new_words = words.distinct.take(cache_misses)
        cache.ids = pa.concat_arrays([cache.ids, self._by_library(new_words)])
        cache.words = pa.concat_arrays([cache.words, new_words])
        ids, word_offsets = unpack_binary(
            cache.ids.take(cache_indices[words.codes]), self.dtype
        )
        return pack_binary(ids, word_offsets[words.offsets])

    def _by_library(self, texts: pa.Array) -> pa.Array:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = self._memory.value.tokenizer
        encoded_chunks = [_NO_IDS]
        for chunk in iter_slices(texts, _TOKENIZER_CALL_BYTES):
            strings = texts[chunk].to_numpy(zero_copy_only=False).tolist()
            encodings = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
            ids = [encoding.ids for encoding in encodings]
            flat_ids = np.fromiter(chain.from_iterable(ids), self.dtype)
            encoded_chunks.append(
                pack_binary(flat_ids, lengths_to_offsets(list(map(len, ids))))
            )
        return pa.concat_arrays(encoded_chunks)
