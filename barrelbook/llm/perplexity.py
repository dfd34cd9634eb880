"""Score documents by perplexity under a language model trained on trusted text.

The model is hash-partitioned into shards. Document n-grams are shuffled to the matching shards,
each shard computes a partial sum of weights, and those sums add up to the document's log
probability. N-grams and weights are many times larger than the text, so the join runs in multiple
passes and only per-document sums are retained from each pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelbook.llm.documents import document_id, sanitize_text
from barrelbook.llm.kneser_ney import LanguageModel, language, plan_passes, train
from barrelbook.llm.ngram_weights import (
    WEIGHT_UNIT,
    find_skewed_words,
    compute_document_weights,
)
from barrelbook.llm.quantiles import compute_exact_quantiles
from barrelbook.llm.staging import staging
from barrelbook.operators.skew import skew_aware_join
from barrelbook.session import reliable_checkpoint
from barrelbook.sources.tables import read_table

KEPT_QUANTILE = 0.9

# Each pass rescans the documents.
MAX_SCORING_PASSES = 8
# These two constants only affect how the work is partitioned, not the results.
_BYTES_PER_WORD = 6
_SAMPLE_FRACTION = 1 / 128


def sample_trusted_documents(
    documents: DataFrame, labels: DataFrame, at_most: int | None = None
) -> DataFrame:
    """Return documents labelled high-quality and non-toxic, optionally limited to ``at_most`` IDs.

    IDs are sampled by hash, in roughly equal numbers per language, so a rare language still gets
    a model regardless of how much text the other languages have.
    """
    ids = labels.filter("quality = 1 AND toxic = 0").select("doc_id").distinct()
    if at_most is not None:
        ids = reliable_checkpoint(
            documents.select("doc_id", language()).join(ids, "doc_id").distinct()
        )
        with_counts = skew_aware_join(
            ids, ids.groupBy("language").count(), "language", ["doc_id"]
        )
        # Approximate the rank within a language: a hash scaled to [0, 1] times its document count.
        rank = (F.xxhash64("doc_id") / 2.0**64 + 0.5) * F.col("count")
        ids = with_counts.orderBy(rank, "doc_id").limit(at_most).select("doc_id")
    return skew_aware_join(documents, reliable_checkpoint(ids), "doc_id", how="semi")


def compute_perplexities(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each document's ``lang`` and its ``perplexity``, including the end-of-text token.

    Perplexity is null if the text is null or has no words, or if the model has no training text
    for its language. Duplicate rows are preserved. Long texts are not truncated, extra columns are
    ignored, and empty input produces empty output.
    """
    spark = documents.sparkSession
    doc_key = F.xxhash64(language(), F.xxhash64("text"), document_id()).alias(
        "document"
    )
    texts = documents.select(doc_key, language(), sanitize_text())
    n_bytes = F.octet_length("text").alias("n_bytes")
    sampled_text = F.when(F.rand(0) < _SAMPLE_FRACTION, F.col("text")).alias("text")
    sum_exprs = [F.sum(name).alias(name) for name in ("weight", "n_ngrams")]
    with staging(spark) as stage:
        doc_metadata = stage(
            documents.select(
                doc_key, document_id(), language(), "lang", n_bytes, sampled_text
            )
        )
        sample = doc_metadata.filter("text IS NOT NULL").select(
            "document", "language", sanitize_text()
        )
        n_words = (
            doc_metadata.agg(F.sum("n_bytes")).first()[0] or 0
        ) // _BYTES_PER_WORD
        passes = plan_passes(spark, MAX_SCORING_PASSES, model.sizes, n_words)
        skewed_words, sums = find_skewed_words(model, passes), []
        for ngram_pass in passes:
            weights = compute_document_weights(
                texts, sample, model, ngram_pass, skewed_words
            )
            sums.append(stage(weights.groupBy("document").agg(*sum_exprs)))

        sums = reduce(DataFrame.union, sums).groupBy("document").agg(*sum_exprs)
        doc_metadata = skew_aware_join(
            doc_metadata, model.languages, "language", ["document"], "left"
        )
        # Duplicate rows scale both sums equally, so the mean is unaffected.
        mean_log_prob = F.col("weight") * WEIGHT_UNIT / F.col("n_ngrams") + F.col(
            "unknown"
        )
        scored = doc_metadata.join(sums, "document", "left")
        return reliable_checkpoint(
            scored.select("doc_id", "lang", F.exp(-mean_log_prob).alias("perplexity"))
        )


def flag_by_perplexity(
    documents: DataFrame, model: LanguageModel, kept_quantile: float = KEPT_QUANTILE
) -> DataFrame:
    """Return ``compute_perplexities`` output with a per-language ``threshold`` and ``kept`` flag.

    The threshold is the exact ``kept_quantile`` of the language's perplexities, so results are
    deterministic. Documents at or below it are kept. Texts without words are rejected unless their
    language has no threshold; with no basis for filtering, all documents in that language are kept.
    """
    scored = compute_perplexities(documents, model).withColumn("language", language())
    quantiles = compute_exact_quantiles(scored, "language", "perplexity", kept_quantile)
    thresholds = quantiles.withColumnRenamed("quantile", "threshold")
    with_thresholds = skew_aware_join(
        scored, thresholds, "language", ["doc_id"], "left"
    ).drop("language")
    return with_thresholds.withColumn(
        "kept", F.expr("nvl(perplexity <= threshold, threshold IS NULL)")
    )


def perplexity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a trigram model on all trusted documents and use it to score the corpus.

    The lowest-perplexity documents in each language are flagged as ``kept``.
    """
    documents = read_table(spark, data_dir, "documents")
    model = train(
        sample_trusted_documents(documents, read_table(spark, data_dir, "labels"))
    )
    return flag_by_perplexity(documents, model)
