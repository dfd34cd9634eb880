"""Train an interpolated modified Kneser-Ney model for each language (Chen and Goodman, 1998).

Every step is an aggregation or a join of sharded tables, so no table has to fit on one machine.

A full n-gram table is several times larger than its source text. However, an n-gram of two or more
words only interacts with n-grams that share its second-to-last word, the *pivot*. A model therefore
stores just the dictionary-encoded text and the global statistics: the discounts, and each word's
probability and back-off weight. From these, ``ngram_weights`` computes exact weights for any subset
of the pivots.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelbook.llm.batches import split_batches, lengths_to_offsets
from barrelbook.llm.blocks import (
    SHARD_BLOCK_SCHEMA,
    hash_to_bucket,
    coalesce_chunks,
    partition_by_shard,
    from_block,
    map_shards,
    factorize,
    sum_by_key,
    to_block,
)
from barrelbook.llm.documents import sanitize_text
from barrelbook.llm.hashing import mix64, roll
from barrelbook.llm.staging import staging
from barrelbook.llm.words import hash_words
from barrelbook.operators.skew import skew_aware_join, estimate_task_count
from barrelbook.session import reliable_checkpoint

PUNCTUATION = ".,;:\"'()"
# Sentinel hash for the start-of-text and end-of-text tokens. They can share a value because a start
# token is never predicted and an end token is never used as context.
BOUNDARY_TOKEN = 1
# Tokenize text in slices of this size so the working set stays in the CPU cache.
TEXT_SLICE_BYTES = 1 << 18
# Each pass rescans the encoded text.
MAX_TRAINING_PASSES = 4
# An extra pass is only worth the scan if it fills this many tasks.
_TASKS_PER_PASS = 4
# When sizing tasks, this many streamed n-grams count as one n-gram held in memory.
_STREAMED_TO_HELD_RATIO = 4
_WORDS_PER_BLOCK = 1 << 20
# The pivot hash space is split into this many equal ranges, which are grouped into passes.
NUM_HASH_RANGES = 1024
# Discounts are estimated from the number of n-grams with each of these counts.
_DISCOUNT_COUNTS = (1, 2, 3, 4)

_TOKEN_DTYPE = np.dtype([("word", "u8"), ("language", "i8"), ("is_predicted", "?")])
_DISTINCT_WORD_DTYPE = np.dtype([("word", "u8"), ("language", "i8")])
_CODE_DTYPE = np.dtype([("code", "u4"), ("is_predicted", "?")])


class LanguageModel(NamedTuple):
    """A trained model: block-encoded ``text`` and ``vocabulary``, and a ``languages`` table.

    ``sizes`` holds the n-gram count for each of the ``NUM_HASH_RANGES`` ranges, and ``languages``
    holds each language's log probability for an ``unknown`` word. All three DataFrames are
    checkpointed, so the model does not depend on its training input.
    """

    order: int
    sizes: np.ndarray
    text: DataFrame
    vocabulary: DataFrame
    languages: DataFrame


class NgramPass(NamedTuple):
    """One pass over the n-grams: the pivot hash ``ranges`` covered and the number of ``shards``."""

    ranges: range
    shards: int

    def holds(self, pivots: np.ndarray) -> np.ndarray:
        """Return a mask of the pivots that belong to this pass."""
        width = 2**64 // NUM_HASH_RANGES
        min_hash = np.uint64(self.ranges.start * width)
        max_hash = np.uint64(self.ranges.stop * width - 1)
        return (pivots >= min_hash) & (pivots <= max_hash)


def plan_passes(
    spark: SparkSession, max_passes: int, sizes: np.ndarray, num_streamed: int = 0
) -> list[NgramPass]:
    """Split a model's n-grams into roughly equal passes, sized to join ``num_streamed`` others.

    Once ``max_passes`` is reached, additional n-grams increase the shard count instead.
    """
    num_ngrams = int(sizes.sum())
    num_passes = min(
        estimate_task_count(spark, (num_ngrams + num_streamed) // _TASKS_PER_PASS + 1),
        max_passes,
    )
    num_shards = estimate_task_count(
        spark, max(num_ngrams, num_streamed // _STREAMED_TO_HELD_RATIO) // num_passes
    )
    num_shards = max(num_shards, spark.sparkContext.defaultParallelism)
    # Add one because a range that is empty in a small model still receives streamed n-grams.
    offsets = lengths_to_offsets(sizes + 1)
    boundaries = np.unique(
        np.searchsorted(offsets, offsets[-1] * np.arange(num_passes + 1) // num_passes)
    )
    return [
        NgramPass(range(*bounds), num_shards)
        for bounds in pairwise(boundaries.tolist())
    ]


def language() -> Column:
    """Hash the document's ``lang`` to a numeric id. Null is treated as a separate language."""
    return F.xxhash64("lang").alias("language")


def word_fields(order: int) -> list[str]:
    """Return the word field names: w0 is the predicted word, w1 the pivot before it, and so on."""
    return [f"w{lag}" for lag in range(order)]


def ngram_dtype(order: int, *extra_fields: tuple[str, str]) -> np.dtype:
    """Return the record dtype for n-grams, with ``extra_fields`` appended."""
    return np.dtype([*((name, "u8") for name in word_fields(order)), *extra_fields])


def ngram_count_dtype(order: int) -> np.dtype:
    """Return the dtype of the records produced by ``counted_ngrams``."""
    return ngram_dtype(order, ("language", "i8"), ("count", "i8"))


def vocabulary_dtype(order: int) -> np.dtype:
    """Return the record dtype for a model's vocabulary.

    Each word has a ``probability`` and a ``lift`` over an unknown word, plus a ``total`` and a
    ``back_off`` weight for use as context. Its language's ``discounts`` are indexed by n-gram order
    (starting at two) and by count.
    """
    stat_fields = [
        (name, "f8") for name in ("probability", "lift", "total", "back_off")
    ]
    discounts = ("discounts", "f8", (order - 1, 3))
    return np.dtype([("word", "u8"), ("occurrences", "i8"), *stat_fields, discounts])


def tokenize_and_hash(
    batch: pa.RecordBatch, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash each text's lowercased words, padded with ``order - 1`` start tokens and one end token.

    Hashes are salted with the text's ``language``. Returns the hashes, a mask of the predicted
    tokens (all but the start tokens), and each text's token count.
    """
    words, offsets = hash_words(pc.utf8_lower(batch["text"]), PUNCTUATION)
    offsets = offsets + order * np.arange(len(offsets))
    is_predicted = np.ones(offsets[-1], bool)
    is_predicted[offsets[:-1, None] + np.arange(order - 1)] = False
    is_word = is_predicted.copy()
    is_word[offsets[1:] - 1] = False
    hashes = np.full(offsets[-1], BOUNDARY_TOKEN, np.uint64)
    lengths = np.diff(offsets)
    hashes[is_word] = words
    hashes += batch["language"].to_numpy().view(np.uint64).repeat(lengths)
    return hashes, is_predicted, lengths


def find_ngram_ends(is_pivot: np.ndarray, is_predicted: np.ndarray) -> np.ndarray:
    """Return the index of the last token of each n-gram whose pivot is selected by ``is_pivot``."""
    return np.flatnonzero(is_pivot[:-1] & is_predicted[1:]) + 1


def train(corpus: DataFrame, order: int = 3) -> LanguageModel:
    """Fit a model to the ``lang`` and ``text`` of every row in ``corpus``, without pruning n-grams.

    A null or empty text contributes only an end token. Empty input gives a model with no languages.
    """
    if order < 2:
        raise ValueError("Kneser-Ney smoothing needs n-grams of at least two words.")
    spark = corpus.sparkSession
    with staging(spark) as stage:
        # Stage first to release the shuffle files, which a direct checkpoint would retain.
        text = reliable_checkpoint(
            stage(
                _dictionary_encode_texts(
                    corpus.select(language(), sanitize_text()), order
                )
            )
        )
    sizes = np.zeros(NUM_HASH_RANGES, np.int64)
    for range_id, size in (
        text.select(F.posexplode("sizes")).groupBy("pos").sum("col").collect()
    ):
        sizes[range_id] = size
    passes = plan_passes(spark, MAX_TRAINING_PASSES, sizes)
    with staging(spark) as stage:
        partial_stats = reduce(
            DataFrame.union,
            [stage(_tallies(text, order, ngram_pass)) for ngram_pass in passes],
        )
        words = stage(_aggregate_by_word(partial_stats, order, passes[0].shards))
        languages = stage(_aggregate_by_language(words, order))
        words = _smooth_vocabulary(
            skew_aware_join(words, languages, "language", ["word"]), order
        )
        vocabulary = reliable_checkpoint(_pack_vocabulary(words, order))
        unknown_log_probs = reliable_checkpoint(
            languages.select("language", F.log("floor").alias("unknown"))
        )
        return LanguageModel(order, sizes, text, vocabulary, unknown_log_probs)


def counted_ngrams(
    text: DataFrame,
    order: int,
    ngram_pass: NgramPass,
    partitioner: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Compute a map-side partial ``count`` of each n-gram in a pass, partitioned by shard."""
    fields = word_fields(order)
    dtype = ngram_count_dtype(order)

    def extract_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for blocks in zip(batch["distinct"], batch["codes"], strict=True):
                dictionary, tokens = map(
                    from_block, blocks, (_DISTINCT_WORD_DTYPE, _CODE_DTYPE)
                )
                words = dictionary["word"].copy()
                codes = tokens["code"].astype(np.intp)
                ends = find_ngram_ends(
                    ngram_pass.holds(words).take(codes), tokens["is_predicted"]
                )
                ngrams = np.empty(len(ends), dtype)
                ngrams["language"], ngrams["count"] = (
                    dictionary["language"][codes[ends]],
                    1,
                )
                for lag, name in enumerate(fields):
                    ngrams[name] = words[codes[ends - lag]]
                yield ngrams

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_chunks(extract_ngrams(batches)):
            ngrams = sum_by_key([chunk], dtype, fields, ["count"])
            yield partition_by_shard(ngrams, partitioner(ngrams))

    return text.mapInArrow(count_ngrams, SHARD_BLOCK_SCHEMA)


def suffix_counts(
    ngrams: np.ndarray, order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(n, counts, indices)`` for each suffix length n from ``order`` down to two.

    ``counts`` holds the count of each distinct n-gram's last n words, and ``indices`` selects one
    row per distinct suffix. The input must include all n-grams that end in the same two words.
    """
    indices = np.arange(len(ngrams))
    yield order, ngrams["count"], indices
    for n in range(order - 1, 1, -1):
        codes, suffix_indices = factorize(
            reduce(roll, [ngrams[name] for name in word_fields(n)])
        )
        # Lower orders use continuation counts: the number of distinct preceding words.
        yield n, np.bincount(codes[indices])[codes], suffix_indices
        indices = suffix_indices


def _dictionary_encode_texts(texts: DataFrame, order: int) -> DataFrame:
    """Encode blocks of whole texts as a dictionary of ``distinct`` words and ``codes`` into it."""

    def extract_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in split_batches(batches, limit=TEXT_SLICE_BYTES):
            hashes, is_predicted, lengths = tokenize_and_hash(batch, order)
            languages = batch["language"].to_numpy().repeat(lengths)
            yield np.rec.fromarrays([hashes, languages, is_predicted], _TOKEN_DTYPE)

    def encode_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in coalesce_chunks(extract_tokens(batches), _WORDS_PER_BLOCK):
            word_codes, unique_indices = factorize(tokens["word"])
            dictionary = to_block(
                tokens.take(unique_indices)[list(_DISTINCT_WORD_DTYPE.names)]
            )
            codes = to_block(
                np.rec.fromarrays([word_codes, tokens["is_predicted"]], _CODE_DTYPE)
            )
            pivots = tokens["word"][:-1][tokens["is_predicted"][1:]]
            sizes = np.bincount(
                hash_to_bucket(pivots, NUM_HASH_RANGES), minlength=NUM_HASH_RANGES
            )
            yield pa.record_batch(
                {"sizes": [sizes], "distinct": [dictionary], "codes": [codes]}
            )

    return texts.mapInArrow(
        encode_tokens, "sizes array<bigint>, distinct binary, codes binary"
    )


def _word_stats_dtype(order: int) -> np.dtype:
    """Return the record dtype for a word's continuation ``count`` and its statistics as a pivot.

    ``followers`` is the number of distinct bigrams it starts, and ``total`` sums their counts.
    Fields like ``seen3_1`` are counts of counts: here, how many of its trigrams have a count of 1.
    """
    seen_fields = [
        f"seen{n}_{frequency}"
        for n in range(2, order + 1)
        for frequency in _DISCOUNT_COUNTS
    ]
    sum_fields = ["count", "occurrences", "followers", "total", *seen_fields]
    return np.dtype(
        [*_DISTINCT_WORD_DTYPE.descr, *((name, "i8") for name in sum_fields)]
    )


def _tallies(text: DataFrame, order: int, ngram_pass: NgramPass) -> DataFrame:
    """Compute partial word statistics for each shard of a pass, and partition them by word."""
    dtype = ngram_count_dtype(order)

    def shard_by_last_bigram(ngrams: np.ndarray) -> np.ndarray:
        return hash_to_bucket(roll(ngrams["w0"], ngrams["w1"]), ngram_pass.shards)

    def compute_word_stats(chunks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        ngrams = sum_by_key(chunks, dtype, word_fields(order), ["count"])
        words = np.concatenate([ngrams["w0"], ngrams["w1"]])
        codes, unique_indices = factorize(words)
        predicted, pivots = codes.reshape(2, -1)
        stats = np.empty(len(unique_indices), _word_stats_dtype(order))
        stats["word"] = words[unique_indices]
        stats["language"] = ngrams["language"][unique_indices % len(ngrams)]

        def aggregate_field(
            name: str, word_codes: np.ndarray, weights: np.ndarray | None = None
        ) -> None:
            stats[name] = np.bincount(word_codes, weights, len(stats))

        aggregate_field("occurrences", pivots, ngrams["count"])
        for n, counts, suffix_indices in suffix_counts(ngrams, order):
            counts = counts[suffix_indices]
            suffix_pivots = pivots[suffix_indices]
            for frequency in _DISCOUNT_COUNTS:
                aggregate_field(
                    f"seen{n}_{frequency}", suffix_pivots[counts == frequency]
                )
            if n == 2:
                aggregate_field("count", predicted[suffix_indices])
                aggregate_field("followers", suffix_pivots)
                aggregate_field("total", suffix_pivots, counts)
        yield partition_by_shard(
            stats, hash_to_bucket(mix64(stats["word"]), ngram_pass.shards)
        )

    ngrams = counted_ngrams(text, order, ngram_pass, shard_by_last_bigram)
    return map_shards(
        [(ngrams, dtype)], ngram_pass.shards, compute_word_stats, SHARD_BLOCK_SCHEMA
    )


def _aggregate_by_word(
    partial_stats: DataFrame, order: int, num_shards: int
) -> DataFrame:
    """Sum the partial statistics into one row per word."""
    dtype = _word_stats_dtype(order)

    def merge_stats(chunks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        words = sum_by_key(
            chunks, dtype, ["word"], dtype.names[len(_DISTINCT_WORD_DTYPE) :]
        )
        yield pa.record_batch(
            {name: words[name].astype(np.int64) for name in dtype.names}
        )

    schema = ", ".join(f"{name} bigint" for name in dtype.names)
    return map_shards([(partial_stats, dtype)], num_shards, merge_stats, schema)


def _aggregate_by_language(words: DataFrame, order: int) -> DataFrame:
    """Compute each language's discounts per order, summed word counts and probability ``floor``."""
    counts_of_counts = {
        n: [F.sum(f"seen{n}_{frequency}") for frequency in _DISCOUNT_COUNTS]
        for n in range(2, order + 1)
    }
    counts_of_counts[1] = [
        F.count_if(F.col("count") == frequency) for frequency in _DISCOUNT_COUNTS
    ]
    languages = words.groupBy("language").agg(
        *(
            _estimate_discounts(counts).alias(f"discounts{n}")
            for n, counts in counts_of_counts.items()
        ),
        *(
            counts_of_counts[1][frequency - 1].alias(f"seen1_{frequency}")
            for frequency in (1, 2)
        ),
        F.count("*").alias("n_words"),
        F.sum("count").alias("all_counts"),
    )
    # Spread the discounted probability mass uniformly over the vocabulary plus one unknown word.
    floor = (
        _discount_mass(1, "n_words")
        / F.col("all_counts")
        * (1 / (F.col("n_words") + 1))
    )
    return languages.withColumn("floor", floor)


def _estimate_discounts(counts_of_counts: list[Column]) -> Column:
    """Estimate the discounts for counts of 1, 2 and 3+ from the ``counts_of_counts`` for 1 to 4.

    Falls back to half the count when the data is too sparse for a valid estimate.
    """

    def estimate_discount(count: int) -> Column:
        scale = F.try_divide(
            counts_of_counts[0], counts_of_counts[0] + 2 * counts_of_counts[1]
        )
        estimate = count - (count + 1) * scale * F.try_divide(
            counts_of_counts[count], counts_of_counts[count - 1]
        )
        return F.when((estimate > 0) & (estimate < count), estimate).otherwise(
            count / 2
        )

    return F.array(*map(estimate_discount, (1, 2, 3)))


def _discount_mass(n: int, distinct_count_col: str) -> Column:
    """Return the total discount over the distinct n-grams counted in ``distinct_count_col``."""
    n1 = F.col(f"seen{n}_1")
    n2 = F.col(f"seen{n}_2")
    discounts = F.col(f"discounts{n}")
    n3_plus = F.col(distinct_count_col) - n1 - n2
    return n1 * discounts[0] + n2 * discounts[1] + n3_plus * discounts[2]


def _smooth_vocabulary(words: DataFrame, order: int) -> DataFrame:
    """Compute the smoothed vocabulary fields from per-word and per-language statistics."""
    discounted_prob = F.expr("(count - discounts1[least(count, 3) - 1]) / all_counts")
    return words.select(
        "word",
        "occurrences",
        (discounted_prob + F.col("floor")).alias("probability"),
        F.log1p(discounted_prob / F.col("floor")).alias("lift"),
        "total",
        (_discount_mass(2, "followers") / F.col("total")).alias("back_off"),
        F.concat(*(f"discounts{n}" for n in range(2, order + 1))).alias("discounts"),
    )


def _pack_vocabulary(words: DataFrame, order: int) -> DataFrame:
    def pack_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = np.empty(len(batch), vocabulary_dtype(order))
            for name in records.dtype.names:
                values = batch[name].flatten() if name == "discounts" else batch[name]
                records[name] = values.to_numpy().reshape(records[name].shape)
            yield pa.record_batch({"block": [to_block(records)]})

    return words.mapInArrow(pack_words, "block binary")
