"""Test language-model scoring against brute-force unigram counts and on held-out text."""

import math
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from socialmart.llm.maxent import fit_maxent, score_documents
from socialmart.llm.queries import language_model_scores
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_records, values

PHRASES = [generate_text(seed, 5) for seed in range(30)]


def tokenize(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def unigram_rows(training, docs) -> list[dict]:
    counts = Counter(token for _, text in training for token in tokenize(text))
    smoothed_total = counts.total() + len(counts) + 1
    return [
        {
            "doc_id": doc_id,
            "n_tokens": len(tokenize(text)),
            "n_known": sum(token in counts for token in tokenize(text)),
            "base_score": sum(
                math.log10((counts[token] + 1) / smoothed_total)
                for token in tokenize(text)
            ),
        }
        for doc_id, text in docs
    ]


def generate_phrase_text(seed: int) -> str:
    return " ".join(random.Random(seed).choices(PHRASES, k=20))


@pytest.fixture(scope="module")
def training(spark):
    return make_documents(
        spark, [(seed, generate_phrase_text(seed)) for seed in range(300)]
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_maxent(training)


def test_learns_word_order(spark, model):
    words = generate_phrase_text(1000).split()
    docs = make_documents(spark, [(1, " ".join(words)), (2, " ".join(reversed(words)))])
    scores = values(score_documents(docs, model), "doc_id", "base_score", "score")
    (_, forward_base_score, forward_score), (_, reversed_base_score, reversed_score) = (
        scores
    )
    assert forward_base_score == pytest.approx(reversed_base_score)
    assert reversed_score < forward_base_score < 2 * forward_score < 0


def test_distinct_text_probabilities_sum_to_at_most_one(spark):
    words = generate_text(1, 12).split()
    docs = make_documents(spark, enumerate(words * 300))
    distinct_docs = make_documents(spark, enumerate({"", *words}))
    scores = values(score_documents(distinct_docs, fit_maxent(docs)), "score")
    assert 0.8 < sum(10**score for (score,) in scores) <= 1


def test_training_does_not_depend_on_partitioning(training, model):
    assert np.array_equal(fit_maxent(training.repartition(3)).weights, model.weights)


def test_training_reads_each_text_once(spark, training, model):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def count_reads(text):
        read_count.add(1)
        return text

    fitted_model = fit_maxent(training.withColumn("text", count_reads("text")))
    assert read_count.value == training.count()
    assert np.array_equal(fitted_model.weights, model.weights)


def test_training_retains_only_vocabulary_checkpoint(spark, training, model):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    fitted_model = fit_maxent(training, steps=0)
    assert [
        path.name.split("-")[0]
        for path in set(checkpoint_dir.iterdir()) - existing_paths
    ] == ["vocabulary"]
    assert values(fitted_model.vocabulary) == values(model.vocabulary)


def test_counts_are_exact_for_edge_cases_and_out_of_lexicon_words(spark):
    training_rows = EDGE_CASE_ROWS[::2] + [(1, generate_text(1, 5_000))]
    model = fit_maxent(make_documents(spark, training_rows), steps=1, lexicon_words=50)
    docs = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_ROWS),
        "row",
        "word",
        "score",
        "n_tokens",
        "seed",
    )
    scored = score_documents(docs, model)
    assert_same_rows(
        collect_records(scored.drop("score")),
        unigram_rows(training_rows, EDGE_CASE_ROWS),
    )
    assert all(-math.inf < score < 0 for (score,) in values(scored, "score"))


def test_handles_empty_tables(spark, model):
    assert score_documents(make_documents(spark, []), model).collect() == []
    untrained_model = fit_maxent(make_documents(spark, []).limit(0), steps=1)
    scored = score_documents(make_documents(spark, [(1, "a b")]), untrained_model)
    assert values(scored, "n_tokens", "n_known", "base_score") == [(3, 0, 0)]


def test_sample_counts_match_reference_and_model_beats_baseline(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows(sample_dir)]
    training_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    scored = language_model_scores(spark, sample_dir)
    unigram_stats = scored.drop("held_out", "train_tokens", "score")
    assert_same_rows(collect_records(unigram_stats), unigram_rows(training_rows, rows))
    n_train_tokens = sum(len(tokenize(text)) for _, text in training_rows)
    assert values(scored.filter("NOT held_out"), "doc_id", "train_tokens") == sorted(
        (doc_id, n_train_tokens) for doc_id, _ in training_rows
    )
    assert (
        scored.filter("held_out").selectExpr("sum(score - base_score)").first()[0] > 0
    )
