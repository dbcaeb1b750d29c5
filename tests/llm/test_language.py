"""Test language identification for held-out accuracy and kernel correctness."""

import math
import zlib

import pytest

from socialmart.llm.language import (
    fit_language_classifier,
    identify_language,
    presence_kernel,
    ngram_spectrum,
)
from socialmart.llm.queries import document_languages
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_documents,
    generate_text,
    read_sample_rows,
    write_input_tables,
    with_conflicting_columns,
)
from tests.support import collect_records, values


def labelled_rows(rows_per_language: int) -> list[tuple]:
    languages = list(SYLLABLES) * rows_per_language
    return [
        (seed, generate_text(seed, 5 + seed % 90, lang), lang)
        for seed, lang in enumerate(languages)
    ]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def classifier(spark):
    invalid_rows = [(1, None, "xx"), (2, "123", "xx"), (3, "no label", None)]
    return fit_language_classifier(
        make_documents(spark, labelled_rows(60) + invalid_rows), 50, 30
    )


def test_kernel_counts_shared_ngrams_of_every_length():
    def extract_ngrams(text: str) -> set[str]:
        padded = f" {text.lower()} "
        return {
            padded[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(padded) - n + 1)
        }

    texts = ["Banana", "bandana band", "Жук 😀", "a"]
    spectra = [ngram_spectrum(text, 3) for text in texts]
    for row, left in zip(presence_kernel(spectra, spectra), map(extract_ngrams, texts)):
        expected = [
            len(left & right) / math.sqrt(len(left) * len(right))
            for right in map(extract_ngrams, texts)
        ]
        assert row == pytest.approx(expected)


def test_classifies_unseen_documents_using_full_text(spark, classifier):
    rows = [
        (1, generate_text(500, 8, "de").upper()),
        (2, generate_text(501, 8, "ru")),
        (3, "the " * 5_000 + generate_text(502, 400, "ru")),
        (4, "あいうえおかきくけこ"),
    ]
    docs = identify_language(make_documents(spark, rows), classifier)
    predictions = values(docs, "doc_id", "lang_pred", "score")
    assert [lang for _, lang, score in predictions if score > 0.5] == ["de", "ru", "ru"]
    assert predictions[3][2] < 0.1


def test_preserves_edge_case_rows(spark, classifier):
    assert classifier.languages == sorted(SYLLABLES)
    docs = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_ROWS), "score", "lang_pred"
    )
    predictions = collect_records(identify_language(docs, classifier))
    assert len(predictions) == len(EDGE_CASE_ROWS)
    for row in predictions:
        assert (row["lang_pred"] != "und") == any(map(str.isalpha, row["text"] or ""))
        assert 0 <= row["score"] <= 1
    assert identify_language(docs.limit(0), classifier).count() == 0


def test_predicts_undetermined_without_training_labels(spark):
    docs = make_documents(spark, [(1, "some words")])
    predictions = identify_language(docs, fit_language_classifier(docs))
    assert values(predictions, "lang_pred", "score") == [("und", 0)]


def test_breaks_ties_alphabetically(spark):
    docs = make_documents(spark, [(1, "same words", "b"), (2, "same words", "a")])
    predictions = identify_language(docs, fit_language_classifier(docs))
    assert values(predictions, "lang_pred") == [("a",)] * 2


def test_excludes_held_out_labels_from_training(spark, tmp_path):
    ground_truth = labelled_rows(30)
    rows = [
        (doc_id, text, "xx" if is_held_out(doc_id) else lang)
        for doc_id, text, lang in ground_truth
    ]
    predictions = document_languages(
        spark, write_input_tables(tmp_path, documents=make_documents(spark, rows))
    )
    assert values(predictions, "doc_id", "held_out", "lang_pred") == [
        (doc_id, is_held_out(doc_id), lang) for doc_id, _, lang in ground_truth
    ]


def test_held_out_accuracy_on_sample(spark, sample_dir):
    ground_truth = {row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir)}
    predictions = collect_records(
        document_languages(spark, sample_dir).filter("held_out")
    )
    assert sum(
        row["lang_pred"] == ground_truth[row["doc_id"]] for row in predictions
    ) >= 0.97 * len(predictions)
