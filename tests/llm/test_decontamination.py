"""Test benchmark decontamination against a brute-force n-gram search."""

import hashlib
import random
import re

from socialmart.llm.decontamination import find_contamination
from socialmart.llm.queries import benchmark_overlap
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    read_sample_rows,
    write_input_tables,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    make_df,
    group_by_key,
    collect_records,
    values,
)

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force(docs, items) -> list[dict]:
    ngram_index = group_by_key(
        (words[start : start + 13], item_id)
        for item_id, text in items
        if (words := split_words(text))
        for start in range(max(len(words) - 12, 1))
    )
    lengths, rows = set(map(len, ngram_index)), []
    for doc_id, text in docs:
        words, matched_positions, matched_item_ids = split_words(text), set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids.update(
                        str(item_id) for item_id in item_ids if item_id is not None
                    )
        rows.append(
            {
                "doc_id": doc_id,
                "n_words": len(words),
                "n_hit": len(matched_positions),
                "n_items": len(matched_item_ids),
                "items_sha256": hashlib.sha256(
                    ",".join(sorted(matched_item_ids)).encode()
                ).hexdigest(),
                "contaminated": bool(matched_positions)
                and 20 * len(matched_positions) >= len(words),
            }
        )
    return rows


def assert_matches_brute_force(spark, input_dir, docs, items):
    tables = {
        "documents": make_documents(spark, docs),
        "benchmark": make_df(spark, BENCHMARK_SCHEMA, items),
    }
    result = benchmark_overlap(spark, write_input_tables(input_dir, **tables))
    assert_same_rows(collect_records(result), brute_force(docs, items))


def test_injected_passages_and_edge_cases_match_brute_force(spark, tmp_path):
    passage = generate_text(1, 30).split()
    items = [
        *[(2, " ".join(passage))] * 2,
        (10, " ".join(passage[5:25])),
        (3, "École"),
        (4, "Leading, and"),
        (5, generate_text(98, 7)),
        (None, generate_text(97, 15)),
        (6, None),
        (7, "?!"),
    ]
    docs = [
        (1, "-_\n".join(passage).upper()),
        (2, " ".join(passage[:12])),
        (3, " ".join(passage[17:]) + " " + generate_text(2, 247)),
        (4, generate_text(2, 248) + " " + " ".join(passage[:13])),
        (5, " ".join(passage[:14] + ["other"] + passage[15:])),
        *EDGE_CASE_ROWS,
    ]
    assert_matches_brute_force(spark, tmp_path, docs, items)
    assert [row["contaminated"] for row in brute_force(docs, items)[1:4]] == [
        False,
        True,
        False,
    ]


def test_small_vocabulary_with_auto_broadcast_disabled(spark, tmp_path, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(1)
    docs = [(i, " ".join(rng.choices("ab", k=rng.randint(0, 150)))) for i in range(40)]
    items = [(i, " ".join(rng.choices("ab", k=i + 7))) for i in range(20)]
    assert_matches_brute_force(spark, tmp_path, docs, items)


def test_handles_empty_tables_and_conflicting_columns(spark):
    conflicting_columns = [
        "n_hit",
        "n_words",
        "item_ids",
        "words",
        "document",
        "shingle",
        "contaminated",
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [(1, "a b c")]), *conflicting_columns
    )
    items = with_conflicting_columns(
        make_df(spark, BENCHMARK_SCHEMA, [(8, "b c")]), "words", "window", "doc_id"
    )
    columns = ["n_words", "n_hit", "item_ids", "words"]
    assert values(find_contamination(docs, items), *columns) == [(3, 2, ["8"], "clash")]
    assert values(find_contamination(docs, items.limit(0)), *columns) == [
        (3, 0, [], "clash")
    ]
    assert find_contamination(docs.limit(0), items).count() == 0


def test_sample_matches_brute_force(spark, sample_dir):
    docs = [(row["doc_id"], row["text"]) for row in read_sample_rows(sample_dir)]
    items = [
        (row["item_id"], row["text"])
        for row in read_sample_rows(sample_dir, "benchmark")
    ]
    assert_same_rows(
        collect_records(benchmark_overlap(spark, sample_dir)), brute_force(docs, items)
    )
