"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from functools import partial
from itertools import combinations

import pytest

from socialmart.llm.chosen_path import ForestConfig, find_candidate_pairs
from socialmart.llm.near_duplicates import group_near_duplicates
from socialmart.llm.queries import duplicate_groups
from socialmart.llm.shingles import partner_sizes, compute_signatures
from socialmart.workspace import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    replace_words,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.llm.test_components import brute_force_roots
from tests.support import assert_same_rows, make_df, collect_records, values


def extract_shingles(text: str | None) -> set[tuple]:
    words = tuple((text or "").encode().lower().split())
    return {
        words[start : start + 5] for start in range(max(len(words) - 4, bool(words)))
    }


def similar_pairs(docs) -> set[tuple]:
    shingle_sets = [
        (doc_id, extract_shingles(text)) for doc_id, text in docs if doc_id is not None
    ]
    return {
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingle_sets, 2)
        if 4 * min(len(left), len(right)) >= 3 * max(len(left), len(right)) > 0
        and 7 * len(left & right) >= 3 * (len(left) + len(right))
    }


def brute_force(docs) -> list[dict]:
    roots = brute_force_roots(similar_pairs(docs))
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(extract_shingles(text)),
            "component_id": roots.get(doc_id, doc_id),
            "kept": doc_id not in roots,
        }
        for doc_id, text in docs
    ]


def candidates(spark, rows, groups, forest: ForestConfig) -> set[tuple]:
    texts = make_df(spark, "id BIGINT, text STRING", rows)
    signatures = materialize(compute_signatures(texts, 5), "sets")
    compute_size_bounds = partial(partner_sizes, texts=texts, width=5, min_percent=75)
    known_groups = make_df(spark, "node BIGINT, root BIGINT", groups)
    return set(
        values(
            find_candidate_pairs(
                signatures, known_groups, 0.75, forest, compute_size_bounds
            )
        )
    )


def test_thresholds_transitive_chains_and_edge_cases_match_brute_force(spark):
    # The 34- and 33-word texts contain 30 and 29 of the 44-word text's 40 shingles, respectively.
    boundary_rows = [(2 * i, generate_text(i, 44)) for i in range(40)]
    boundary_rows += [(2 * i + 1, generate_text(i, 34 - i % 2)) for i in range(40)]
    words = generate_text(200, 500).split()
    chain_rows = [(700 - i, " ".join(words[10 * i : 10 * i + 100])) for i in range(40)]
    short_rows = [
        (800, "A b"),
        (801, "a\tB\n"),
        (802, "a b c"),
        (803, "É"),
        (804, "é"),
        (805, " "),
    ]
    rows = (
        boundary_rows
        + chain_rows
        + short_rows
        + EDGE_CASE_ROWS
        + [(9200, generate_text(96, 30)), (9201, generate_text(97, 41))]
    )
    docs = with_conflicting_columns(
        make_documents(spark, rows), "id", "size", "kept", "signature", "root"
    )
    assert_same_rows(collect_records(group_near_duplicates(docs)), brute_force(rows))


def test_handles_large_duplicate_clusters_and_shared_passage(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    original = generate_text(1, 150)
    passage = generate_text(2, 60)
    rows = [
        *[(i, original) for i in range(2000, 2300)],
        *[(i, replace_words(original, 1 + i % 6, i)) for i in range(400)],
        *[(i, f"{passage} {generate_text(i, 5 + i % 60)}") for i in range(1000, 1300)],
    ]
    constrained_config = ForestConfig(node_limit=64, max_depth=4)
    grouped = group_near_duplicates(
        make_documents(spark, rows), forest=constrained_config
    )
    assert_same_rows(collect_records(grouped), brute_force(rows))


@pytest.mark.parametrize("max_depth", [1, 3])
def test_forest_maintains_recall_with_oversized_nodes(spark, max_depth):
    rows = [(i, replace_words(generate_text(1, 200), 2 + i % 3, i)) for i in range(150)]
    candidate_pairs = candidates(
        spark, rows, [], ForestConfig(0.999, node_limit=16, max_depth=max_depth)
    )
    expected_pairs = similar_pairs(rows)
    assert len(expected_pairs) > 1000
    assert len(candidate_pairs & expected_pairs) >= 0.99 * len(expected_pairs)


def test_two_clusters_just_below_threshold_yield_fewer_candidates_than_rows(spark):
    originals = generate_text(1, 300), replace_words(generate_text(1, 300), 11, 1000)
    rows = [(i, replace_words(originals[i % 2], 1, i)) for i in range(200)]
    assert all(left_id % 2 == right_id % 2 for left_id, right_id in similar_pairs(rows))
    groups = [(i, i % 2) for i in range(2, 200)]
    assert len(candidates(spark, rows, groups, ForestConfig())) < len(rows)


def test_empty_table_returns_no_rows(spark):
    assert group_near_duplicates(make_documents(spark, [])).collect() == []


def test_sample_matches_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows(sample_dir)]
    assert_same_rows(
        collect_records(duplicate_groups(spark, sample_dir)), brute_force(rows)
    )
