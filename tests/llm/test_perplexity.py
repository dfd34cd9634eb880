"""Tests for perplexity against a reference model and for filtering against held-out labels."""

import math
import random
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from barrelbook.llm.kneser_ney import PUNCTUATION, train
from barrelbook.llm.perplexity import (
    compute_perplexities,
    perplexity_filter,
    flag_by_perplexity,
    sample_trusted_documents,
)
from barrelbook.operators.skew import TASK_ROWS_SETTING
from barrelbook.sources.tables import read_table
from tests.llm.corpus import documents, make_edge_case_rows, split_on_whitespace
from tests.support import assert_same_rows, records, session_settings


class ReferenceKneserNey:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for n in range(order, 0, -1):
            count_freqs = Counter(counts.values())
            for k in (1, 2, 3):
                scale = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2] or 1)
                estimate = (
                    k - (k + 1) * scale * count_freqs[k + 1] / count_freqs[k]
                    if count_freqs[k]
                    else 0
                )
                self.discounts[n, k] = estimate if 0 < estimate < k else k / 2
            for (*context, word), count in counts.items():
                self.after[tuple(context)][word] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def ngrams(self, text):
        words = [
            word
            for raw in split_on_whitespace(text)
            if (word := raw.lower().strip(PUNCTUATION))
        ]
        words = ["<start>"] * (self.order - 1) + words + ["<end>"]
        return [
            tuple(words[i : i + self.order]) for i in range(len(words) - self.order + 1)
        ]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.after[()]) + 1)
        backoff_prob = self.probability(ngram[1:])
        counts = self.after.get(ngram[:-1])
        if not counts:
            return backoff_prob
        word_discounts = {
            word: self.discounts[len(ngram), min(n, 3)] for word, n in counts.items()
        }
        discounted_count = counts.get(ngram[-1], 0) - word_discounts.get(ngram[-1], 0)
        return (discounted_count + sum(word_discounts.values()) * backoff_prob) / sum(
            counts.values()
        )

    def perplexity(self, text):
        log_probs = [math.log(self.probability(ngram)) for ngram in self.ngrams(text)]
        return (
            math.exp(-sum(log_probs) / len(log_probs)) if len(log_probs) > 1 else None
        )


def make_skewed_texts(seed, count):
    """Generate synthetic (doc_id, text) rows with Zipf-distributed word frequencies."""
    rng = random.Random(seed)
    words = [f"W{n}{', '[n % 2]}" for n in range(150)]
    weights = [1 / (n + 1) ** 1.5 for n in range(150)]
    return [
        (n, " ".join(rng.choices(words, weights, k=rng.randrange(40))))
        for n in range(count)
    ]


def make_multilingual_documents(spark, rows, languages):
    lang_col = F.get(
        F.array(*map(F.lit, languages)), F.pmod(F.length("text"), F.lit(len(languages)))
    )
    return documents(spark, rows).withColumn("lang", lang_col)


def test_reference_probabilities_sum_to_one():
    model = ReferenceKneserNey([text for _, text in make_skewed_texts(1, 100)], 3)
    for context in [
        ("w0", "w0"),
        ("<start>", "<start>"),
        ("new", "w3"),
        ("new", "new"),
    ]:
        total = sum(
            model.probability((*context, word)) for word in [*model.after[()], "new"]
        )
        assert total == pytest.approx(1)


@pytest.mark.parametrize(("order", "partitions"), [(2, "1"), (4, "8")])
def test_perplexities_match_reference(spark, order, partitions):
    trusted_df = make_multilingual_documents(
        spark, [*make_skewed_texts(2, 200), (1, None)], ["en", None]
    )
    eval_df = make_multilingual_documents(
        spark,
        make_skewed_texts(3, 40) + make_edge_case_rows(3000),
        ["en", None, "unheard"],
    )
    texts_by_lang = defaultdict(list)
    for row in trusted_df.collect():
        texts_by_lang[row.lang].append(row.text)
    models = {
        lang: ReferenceKneserNey(texts, order) for lang, texts in texts_by_lang.items()
    }
    expected = [
        (doc_id, lang, models[lang].perplexity(text) if lang in models else None)
        for doc_id, text, lang, *_ in eval_df.collect()
    ]
    with session_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        assert_same_rows(
            compute_perplexities(eval_df, train(trusted_df, order)),
            expected,
            tolerance=1e-6,
        )


def test_empty_training_set_keeps_all_documents(spark):
    model = train(documents(spark, []), order=2)
    flagged_df = flag_by_perplexity(documents(spark, make_edge_case_rows(10)), model)
    assert_same_rows(
        flagged_df,
        [(doc_id, None, None, None, True) for doc_id, _ in make_edge_case_rows(10)],
    )
    assert flag_by_perplexity(documents(spark, []), model).collect() == []


def test_trusted_sample_includes_rare_languages(spark):
    lang_expr = "CASE WHEN id < 3 THEN 'rare' WHEN id > 3 THEN 'en' END AS lang"
    corpus_df = spark.range(20_000).selectExpr("id AS doc_id", lang_expr)
    labels_df = corpus_df.selectExpr(
        "doc_id", "1 AS quality", "int(doc_id = 0) AS toxic"
    )
    lang_counts = Counter(
        row.lang
        for row in sample_trusted_documents(corpus_df, labels_df, at_most=20).collect()
    )
    assert lang_counts == {"rare": 2, None: 1, "en": 17}


def test_per_language_thresholds_reject_held_out_low_quality_documents(
    spark, sample_dir
):
    corpus_df = read_table(spark, sample_dir, "documents")
    trusted_df = sample_trusted_documents(
        corpus_df, read_table(spark, sample_dir, "labels"), at_most=150
    )
    training_ids = {row.doc_id for row in trusted_df.collect()}
    results = {
        row.doc_id: row
        for row in flag_by_perplexity(corpus_df, train(trusted_df)).collect()
    }
    kept_by_quality = defaultdict(list)
    for label in records(sample_dir, "labels"):
        if label["doc_id"] not in training_ids:
            kept_by_quality[label["quality"]].append(results[label["doc_id"]].kept)
    assert len(training_ids) == 150
    assert sum(kept_by_quality[1]) > 0.95 * len(kept_by_quality[1]) and sum(
        kept_by_quality[0]
    ) < 0.45 * len(kept_by_quality[0])
    for lang in {row.lang for row in results.values()}:
        lang_rows = [row for row in results.values() if row.lang == lang]
        assert sum(row.kept for row in lang_rows) / len(lang_rows) == pytest.approx(
            0.9, abs=0.02
        )
        assert (
            max(row.perplexity for row in lang_rows if row.kept)
            == lang_rows[0].threshold
        )


def test_filter_trains_on_all_trusted_documents(spark, tmp_path):
    # Each synthetic text has a unique word, which is out of vocabulary if training skips that text.
    rows = [(n, f"shared{n % 7} own{n}") for n in range(5000)]
    corpus_df = documents(spark, rows).select("doc_id", "text", "lang")
    corpus_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = corpus_df.selectExpr(
        "doc_id", "int(doc_id < 4800) AS quality", "0 AS toxic"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    model = ReferenceKneserNey([text for _, text in rows[:4800]], 3)
    scored_df = perplexity_filter(spark, str(tmp_path)).filter("doc_id % 100 = 0")
    expected = [(doc_id, model.perplexity(text)) for doc_id, text in rows[::100]]
    assert_same_rows(scored_df.select("doc_id", "perplexity"), expected, tolerance=1e-6)


def test_model_checkpoint_is_close_to_size_of_keys_and_weights(spark):
    # Every word in the synthetic texts is unique, so each adds three n-grams and two contexts.
    rows = [(n, " ".join(f"w{n}x{pos}" for pos in range(200))) for n in range(100)]
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_paths = set(checkpoint_dir.rglob("*"))
    model = train(documents(spark, rows))
    checkpoint_bytes = sum(
        path.stat().st_size
        for path in set(checkpoint_dir.rglob("*")) - existing_paths
        if path.is_file()
    )
    assert 0 < checkpoint_bytes < 13 * 5 * 200 * len(rows)
    assert model.languages.count() == 1


def test_batching_does_not_change_perplexities(spark):
    trusted_rows = make_skewed_texts(4, 200)
    eval_rows = make_skewed_texts(5, 40) + make_edge_case_rows(300)
    model = ReferenceKneserNey([text for _, text in trusted_rows], 3)
    with session_settings(spark, {TASK_ROWS_SETTING: "400"}):
        scored_df = compute_perplexities(
            documents(spark, eval_rows), train(documents(spark, trusted_rows))
        )
    expected = [(doc_id, model.perplexity(text)) for doc_id, text in eval_rows]
    assert_same_rows(scored_df.select("doc_id", "perplexity"), expected, tolerance=1e-6)


def test_model_checkpoint_is_smaller_than_training_text(spark):
    # Word order in the synthetic texts is random, so nearly every trigram is unique.
    rng = random.Random(6)
    words = [f"word{n}" for n in range(1000)]
    rows = [(n, " ".join(rng.choices(words, k=500))) for n in range(200)]
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_paths = set(checkpoint_dir.rglob("*"))
    model = train(documents(spark, rows))
    checkpoint_bytes = sum(
        path.stat().st_size
        for path in set(checkpoint_dir.rglob("*")) - existing_paths
        if path.is_file()
    )
    assert 0 < checkpoint_bytes < sum(len(text) for _, text in rows) / 2
    assert model.languages.count() == 1


def test_skewed_ngrams_and_duplicate_rows_do_not_change_perplexities(spark):
    # The synthetic skewed text repeats a frequent training word and an out-of-vocabulary word.
    trusted_rows = make_skewed_texts(7, 200)
    skewed_text = "w0 w0 flood " * 20
    eval_rows = 3 * make_skewed_texts(8, 30) + [(n, skewed_text) for n in range(1000)]
    model = ReferenceKneserNey([text for _, text in trusted_rows], 3)
    perplexity_by_text = {
        text: model.perplexity(text) for text in {text for _, text in eval_rows}
    }
    scored_df = compute_perplexities(
        documents(spark, eval_rows), train(documents(spark, trusted_rows))
    )
    expected = [(doc_id, perplexity_by_text[text]) for doc_id, text in eval_rows]
    assert_same_rows(scored_df.select("doc_id", "perplexity"), expected, tolerance=1e-6)
