"""Compute Kneser-Ney model weights for one pass and join them to document n-grams.

The weights are additive: a word's log probability is the unknown-word log probability, plus a lift
for each model n-gram ending in that word, plus the log backoff of each known preceding context.

Model n-grams are shuffled twice: first by last word, to aggregate counts and look up that word's
probability, then by pivot (the second-to-last word), to co-locate them with their contexts and the
document n-grams. A *skewed* word would overload its shard, so its key is salted with an adjacent
word to spread its n-grams across all shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from barrelbook.llm.batches import split_batches
from barrelbook.llm.blocks import (
    SHARD_BLOCK_SCHEMA,
    hash_to_bucket,
    coalesce_chunks,
    estimate_skew_factors,
    partition_by_shard,
    from_block,
    joined,
    map_shards,
    factorize,
    sum_by_key,
)
from barrelbook.llm.hashing import mix64, roll
from barrelbook.llm.kneser_ney import (
    NUM_HASH_RANGES,
    TEXT_SLICE_BYTES,
    LanguageModel,
    NgramPass,
    counted_ngrams,
    ngram_count_dtype,
    tokenize_and_hash,
    find_ngram_ends,
    ngram_dtype,
    suffix_counts,
    vocabulary_dtype,
    word_fields,
)

# Weights are fixed-point multiples of this unit, so sums do not depend on summation order.
WEIGHT_UNIT = 2.0**-24

# Which weights a record contributes: the lift of its final bigram, all other weights, or both.
_PAIR, _REST, _WHOLE = 1, 2, 3
_PROBABILITY_DTYPE = np.dtype([("word", "u8"), ("probability", "f8")])

Lookup = Callable[[np.ndarray], np.ndarray]


def find_skewed_words(model: LanguageModel, passes: list[NgramPass]) -> np.ndarray:
    """Return the words that would fill over half a shard (fewer than twice the shard count)."""
    dtype = vocabulary_dtype(model.order)
    threshold = model.sizes.sum() / sum(2 * ngram_pass.shards for ngram_pass in passes)

    def filter_skewed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        skewed = (
            words[words["occurrences"] > threshold]
            for words in _decode_blocks(batches, dtype)
        )
        yield pa.record_batch({"words": [joined(skewed, dtype).tobytes()]})

    rows = model.vocabulary.mapInArrow(filter_skewed, "words binary").collect()
    return np.frombuffer(b"".join(row.words for row in rows), dtype)


def compute_document_weights(
    texts: DataFrame,
    sample: DataFrame,
    model: LanguageModel,
    ngram_pass: NgramPass,
    skewed_words: np.ndarray,
) -> DataFrame:
    """Return partial sums of ``weight`` and ``n_ngrams`` per ``document`` for one pass.

    ``texts`` must have a numeric ``document`` key, a ``language`` and a ``text``. Texts without
    words produce no rows. Weights are in units of ``WEIGHT_UNIT``. Shards that are heavily skewed
    in ``sample``, a sample of the texts, are split across tasks; this does not affect the totals.
    """
    order = model.order
    vocab_dtype = vocabulary_dtype(order)
    model_dtype = _model_ngram_dtype(order)

    def score_shard(
        words: Iterator[np.ndarray],
        model_ngrams: Iterator[np.ndarray],
        query_ngrams: Iterator[np.ndarray],
    ) -> Iterator[pa.RecordBatch]:
        scorer = _build_ngram_scorer(
            joined([skewed_words, *words], vocab_dtype),
            joined(model_ngrams, model_dtype),
            order,
        )
        for ngrams in coalesce_chunks(query_ngrams):
            doc_codes, unique_idx = factorize(ngrams["document"])
            weights = np.zeros(len(unique_idx), np.int64)
            np.add.at(weights, doc_codes, scorer(ngrams))
            counts = np.bincount(
                doc_codes[ngrams["part"] != _PAIR], minlength=len(unique_idx)
            )
            columns = [ngrams["document"][unique_idx], weights, counts]
            yield pa.record_batch(columns, names=["document", "weight", "n_ngrams"])

    inputs = [
        (_shard_vocabulary(model, ngram_pass, skewed_words, vocab_dtype), vocab_dtype),
        (_shard_model_ngrams(model, ngram_pass, skewed_words), model_dtype),
        (
            _shard_query_ngrams(texts, order, ngram_pass, skewed_words),
            _query_ngram_dtype(order),
        ),
    ]
    schema = "document bigint, weight bigint, n_ngrams bigint"
    skew_factors = estimate_skew_factors(
        _shard_query_ngrams(sample, order, ngram_pass, skewed_words), ngram_pass.shards
    )
    return map_shards(inputs, ngram_pass.shards, score_shard, schema, skew_factors)


def _model_ngram_dtype(order: int) -> np.dtype:
    count_fields = [(f"count{n}", "i8") for n in range(2, order + 1)]
    return ngram_dtype(order, *count_fields, ("probability", "f8"), ("part", "u1"))


def _query_ngram_dtype(order: int) -> np.dtype:
    return ngram_dtype(order, ("document", "i8"), ("part", "u1"))


def _decode_blocks(
    batches: Iterable[pa.RecordBatch], dtype: np.dtype
) -> Iterator[np.ndarray]:
    return (from_block(block, dtype) for batch in batches for block in batch["block"])


def _find_word_indices(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the index of each hash in ``words["word"]``, or -1 if it is missing."""
    return pd.Index(words["word"].copy()).get_indexer(hashes.copy())


def _shard_vocabulary(
    model: LanguageModel,
    ngram_pass: NgramPass,
    skewed_words: np.ndarray,
    dtype: np.dtype,
) -> DataFrame:
    """Shard the vocabulary for one pass, keeping only the fields in ``dtype``.

    Skewed words are excluded because every task already has a copy of them.
    """
    vocab_dtype = vocabulary_dtype(model.order)

    def select_words(words: np.ndarray) -> np.ndarray:
        mask = ngram_pass.holds(words["word"]) & (
            _find_word_indices(words["word"], skewed_words) < 0
        )
        return words[list(dtype.names)].astype(dtype, copy=False).compress(mask)

    def partition_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in coalesce_chunks(
            map(select_words, _decode_blocks(batches, vocab_dtype))
        ):
            yield partition_by_shard(
                words, hash_to_bucket(mix64(words["word"]), ngram_pass.shards)
            )

    return model.vocabulary.mapInArrow(partition_words, SHARD_BLOCK_SCHEMA)


def _shard_model_ngrams(
    model: LanguageModel, ngram_pass: NgramPass, skewed_words: np.ndarray
) -> DataFrame:
    """Shard distinct model n-grams by pivot, with their suffix counts and last-word probability."""
    order = model.order
    dtype = ngram_count_dtype(model.order)

    def shard_by_last_word(ngrams: np.ndarray) -> np.ndarray:
        salt = ngrams["w1"] * (_find_word_indices(ngrams["w0"], skewed_words) >= 0)
        return hash_to_bucket(mix64(ngrams["w0"] + salt), ngram_pass.shards)

    def count_suffixes(
        words: Iterator[np.ndarray], partial_counts: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        skewed_probs = skewed_words[list(_PROBABILITY_DTYPE.names)].astype(
            _PROBABILITY_DTYPE
        )
        last_words = joined([skewed_probs, *words], _PROBABILITY_DTYPE)
        ngrams = sum_by_key(partial_counts, dtype, word_fields(order), ["count"])
        model_ngrams = np.empty(len(ngrams), _model_ngram_dtype(order))
        for name in word_fields(order):
            model_ngrams[name] = ngrams[name]
        model_ngrams["probability"] = last_words["probability"][
            _find_word_indices(ngrams["w0"], last_words)
        ]
        emit_bigram = np.zeros(len(model_ngrams), bool)
        for n, counts, unique_idx in suffix_counts(ngrams, order):
            model_ngrams[f"count{n}"] = counts
            if n == 2:
                emit_bigram[unique_idx] = True
        yield _partition_by_pivot(
            model_ngrams, order, ngram_pass, skewed_words, emit_bigram
        )

    words = _shard_vocabulary(
        model,
        NgramPass(range(NUM_HASH_RANGES), ngram_pass.shards),
        skewed_words,
        _PROBABILITY_DTYPE,
    )
    ngrams = counted_ngrams(model.text, order, ngram_pass, shard_by_last_word)
    return map_shards(
        [(words, _PROBABILITY_DTYPE), (ngrams, dtype)],
        ngram_pass.shards,
        count_suffixes,
        SHARD_BLOCK_SCHEMA,
    )


def _shard_query_ngrams(
    texts: DataFrame, order: int, ngram_pass: NgramPass, skewed_words: np.ndarray
) -> DataFrame:
    """Shard all n-gram occurrences for one pass by pivot, tagging each with its ``document``."""

    def extract_ngrams(batch: pa.RecordBatch) -> np.ndarray:
        words, is_predicted, lengths = tokenize_and_hash(batch, order)
        ends = find_ngram_ends(
            ngram_pass.holds(words), is_predicted & (lengths > order).repeat(lengths)
        )
        ngrams = np.empty(len(ends), _query_ngram_dtype(order))
        counts = np.diff(np.searchsorted(ends, np.cumsum(lengths)), prepend=0)
        ngrams["document"] = batch["document"].to_numpy().repeat(counts)
        for lag, name in enumerate(word_fields(order)):
            ngrams[name] = words[ends - lag]
        return ngrams

    def partition_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ngrams in coalesce_chunks(
            map(extract_ngrams, split_batches(batches, limit=TEXT_SLICE_BYTES))
        ):
            yield _partition_by_pivot(ngrams, order, ngram_pass, skewed_words)

    return texts.mapInArrow(partition_ngrams, SHARD_BLOCK_SCHEMA)


def _partition_by_pivot(
    ngrams: np.ndarray,
    order: int,
    ngram_pass: NgramPass,
    skewed_words: np.ndarray,
    emit_bigram: np.ndarray | bool = True,
) -> pa.RecordBatch:
    """Set ``part`` on each n-gram and partition them so that each context maps to one shard.

    A skewed pivot is salted with the preceding word. This scatters identical final bigrams across
    shards, so those bigrams are emitted as separate records, salted with the word after the pivot.
    """
    is_skewed = _find_word_indices(ngrams["w1"], skewed_words) >= 0
    is_split = is_skewed & (order > 2)
    ngrams["part"] = np.where(is_split, _REST, _WHOLE)
    bigrams = ngrams.compress(is_split & emit_bigram)
    bigrams["part"] = _PAIR
    for name in word_fields(order)[2:]:
        bigrams[name] = 0
    salt = np.concatenate(
        [ngrams["w2" if order > 2 else "w0"] * is_skewed, bigrams["w0"]]
    )
    records = joined([ngrams, bigrams], ngrams.dtype)
    return partition_by_shard(
        records, hash_to_bucket(mix64(records["w1"] + salt), ngram_pass.shards)
    )


def _build_ngram_scorer(
    words: np.ndarray, model_ngrams: np.ndarray, order: int
) -> Lookup:
    """Build a function mapping query n-grams to weights from a shard's words and model n-grams."""
    pivot_idx = _find_word_indices(model_ngrams["w1"], words)
    keys, counts = roll(model_ngrams["w0"], model_ngrams["w1"]), model_ngrams["count2"]
    discounted = counts - words["discounts"][pivot_idx, 0, np.minimum(counts, 3) - 1]
    discounted = discounted / words["total"][pivot_idx]
    backoff_probs = words["back_off"][pivot_idx] * model_ngrams["probability"]
    _, unique_idx = factorize(keys)
    bigram_lift = _build_weight_lookup(
        keys[unique_idx], np.log1p(discounted[unique_idx] / backoff_probs[unique_idx])
    )
    # Each predicted word is the pivot of the next n-gram, so its unigram lift is applied there. The
    # end-of-text token's lift is applied at the start-of-text token, which has the same hash.
    pivot_weight = _build_weight_lookup(
        words["word"], words["lift"], np.log(words["back_off"])
    )

    rest_idx = np.flatnonzero(model_ngrams["part"] != _PAIR)
    pivot_idx, keys, contexts = (
        pivot_idx[rest_idx],
        keys[rest_idx],
        model_ngrams["w1"][rest_idx],
    )
    lower_order_probs = (discounted + backoff_probs)[rest_idx]
    higher_order_lookups = {}
    for n, name in enumerate(word_fields(order)[2:], 3):
        first_words = model_ngrams[name][rest_idx]
        counts = model_ngrams[f"count{n}"][rest_idx]
        keys, contexts = roll(keys, first_words), roll(contexts, first_words)
        unique_idx = factorize(keys)[1] if n < order else slice(None)
        context_codes, context_idx = factorize(contexts)
        count_buckets = np.minimum(counts, 3) - 1
        discounts = words["discounts"][pivot_idx[context_idx], n - 2]
        totals = np.bincount(context_codes[unique_idx], counts[unique_idx])
        counts_of_counts = np.bincount(
            (3 * context_codes + count_buckets)[unique_idx], minlength=discounts.size
        )
        backoffs = (counts_of_counts.reshape(-1, 3) * discounts).sum(axis=1) / totals
        discounted = (counts - discounts[context_codes, count_buckets]) / totals[
            context_codes
        ]
        backoff_probs = backoffs[context_codes] * lower_order_probs
        lift = _build_weight_lookup(
            keys[unique_idx],
            np.log1p(discounted[unique_idx] / backoff_probs[unique_idx]),
        )
        higher_order_lookups[name] = lift, _build_weight_lookup(
            contexts[context_idx], np.log(backoffs)
        )
        lower_order_probs = discounted + backoff_probs

    def score_ngrams(ngrams: np.ndarray) -> np.ndarray:
        keys = roll(ngrams["w0"], ngrams["w1"])
        contexts = ngrams["w1"].copy()
        bigram_weights = bigram_lift(keys)
        rest_weights = pivot_weight(contexts)
        for name, (lift, backoff) in higher_order_lookups.items():
            keys = roll(keys, ngrams[name])
            contexts = roll(contexts, ngrams[name])
            rest_weights += lift(keys) + backoff(contexts)
        return bigram_weights * (ngrams["part"] != _REST) + rest_weights * (
            ngrams["part"] != _PAIR
        )

    return score_ngrams


def _build_weight_lookup(keys: np.ndarray, *weights: np.ndarray) -> Lookup:
    """Build a function mapping each key to the fixed-point sum of its ``weights``."""
    index = pd.Index(np.ascontiguousarray(keys))
    # Missing keys get index -1, which selects the appended zero weight.
    quantized = np.append(
        sum(np.rint(weight / WEIGHT_UNIT) for weight in weights), 0
    ).astype(np.int64)
    return lambda query_keys: quantized[index.get_indexer(query_keys)]
