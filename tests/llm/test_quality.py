"""Test quality metrics against a brute-force reference, plus per-group adaptive thresholds."""

import re
from collections import Counter

from socialmart.llm.quality import (
    compute_adaptive_thresholds,
    evaluate_quality,
    compute_document_metrics,
    build_quality_sketches,
)
from socialmart.llm.queries import quality_verdicts
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_records, values

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(doc_id: int | None, text: str | None) -> dict:
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(5)
    }
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def with_symbols(text: str) -> str:
    return text.replace(" ", "# ")


def test_metrics_match_brute_force_on_edge_cases(spark):
    repeat_template = "a b c d e {} a b c d e"
    repetitive_texts = [
        "a " * 5,
        "a " * 6,
        "a b " * 9,
        *(repeat_template.format(generate_text(1, n_words)) for n_words in (39, 40)),
    ]
    rows = EDGE_CASE_ROWS + list(enumerate(repetitive_texts))
    docs = with_conflicting_columns(
        make_documents(spark, rows), "words", "n_words", "kept", "key", "length"
    )
    result = evaluate_quality(docs)
    expected = [brute_force(*row) for row in rows]
    assert_same_rows(collect_records(result.select(*expected[0])), expected)
    assert result.filter("kept IS NULL OR kept AND base_failed").count() == 0


def test_outlier_thresholds_depend_on_source(spark):
    normal_rows = [(i, generate_text(i, 60), "en", "news") for i in range(150)]
    normal_rows += [
        (i, with_symbols(generate_text(i, 60)), "en", "code") for i in range(200, 240)
    ]
    normal_rows += [(i, generate_text(i, 60), None, None) for i in range(300, 340)]
    outlier_rows = [
        (1000, with_symbols(generate_text(1, 60)), "en", "news"),
        (
            1001,
            with_symbols(generate_text(2, 60)),
            "en",
            "too small to judge by itself",
        ),
        (1002, " ".join(word * 9 for word in generate_text(3, 60).split()), None, None),
        (
            1003,
            " ".join(f"{word} " * 5 for word in generate_text(4, 9).split()),
            "en",
            "news",
        ),
    ]
    result = evaluate_quality(make_documents(spark, normal_rows + outlier_rows))
    assert values(result.filter("NOT kept"), "doc_id", "failed_rules") == [
        (1000, ["symbols"]),
        (1001, ["symbols"]),
        (1002, ["word_length"]),
        (1003, ["variety"]),
    ]


def test_thresholds_are_inclusive(spark):
    docs = make_documents(
        spark, [(i, generate_text(1, 60), "en", "news") for i in range(40)]
    )
    assert evaluate_quality(docs, fence=0).filter("kept").count() == 40


def test_merged_batch_sketches_match_single_batch_thresholds(spark):
    metrics = compute_document_metrics(
        make_documents(spark, [(i, generate_text(i, 20 + i)) for i in range(90)])
    )
    first, second = (
        build_quality_sketches(metrics.filter(predicate))
        for predicate in ("doc_id < 20", "doc_id >= 20")
    )
    expected = compute_adaptive_thresholds(build_quality_sketches(metrics))
    assert collect_records(
        compute_adaptive_thresholds(first.union(second))
    ) == collect_records(expected)


def test_empty_table_returns_no_rows(spark):
    assert evaluate_quality(make_documents(spark, [])).collect() == []


def test_sample_matches_brute_force_and_quality_labels(spark, sample_dir):
    result = quality_verdicts(spark, sample_dir)
    expected = [
        brute_force(row["doc_id"], row["text"]) for row in read_sample_rows(sample_dir)
    ]
    assert_same_rows(collect_records(result.drop("kept")), expected)
    predictions = dict(values(result.filter("NOT base_failed"), "doc_id", "kept"))
    labels = [
        row
        for row in read_sample_rows(sample_dir, "labels")
        if row["doc_id"] in predictions
    ]
    assert sum(
        predictions[row["doc_id"]] == row["quality"] for row in labels
    ) >= 0.98 * len(labels)
