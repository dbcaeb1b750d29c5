"""Tests comparing the generic operators with brute-force results, mostly on skewed data."""

import heapq
import random
import statistics
from collections import Counter
from datetime import datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from socialmart.operators.auto_type import apply_types, infer_types
from socialmart.operators.classify import count_topics
from socialmart.operators.drift import union_with_schema_drift
from socialmart.operators.graph import connected_components, page_rank
from socialmart.operators.overlap import find_top_overlaps, count_overlaps_by_tile
from socialmart.operators.profile import estimated_profile, exact_profile
from socialmart.operators.ranking import get_latest_records, assign_surrogate_keys
from socialmart.operators.running import (
    BLOCK_BITS,
    RunningAggregate,
    compute_exact_medians,
    with_running,
)
from socialmart.operators.sessions import merge_spans, aggregate_into_spans
from socialmart.sources.schemas import INPUT_SCHEMAS
from tests.support import (
    brute_force_page_rank,
    make_df,
    group_by_key,
    collect_records,
    values,
)


def test_running_aggregates_carry_across_blocks(spark):
    rng = random.Random(1)
    block_size = 2**BLOCK_BITS
    orders = {
        -block_size - 1,
        -block_size,
        -1,
        0,
        block_size - 1,
        block_size,
        *rng.sample(range(-4 * block_size, 4 * block_size), 80),
    }
    rows = [
        (rng.choice("aaab"), order, rng.choice([None, 1, 5, -2])) for order in orders
    ]
    result = with_running(
        make_df(spark, "key STRING, at BIGINT, value BIGINT", rows),
        ["key"],
        "at",
        before=RunningAggregate("sum", "value", "before"),
        after=RunningAggregate("min", "value", "after"),
        overall=RunningAggregate("max", "value", "all"),
    )
    assert result.count() == len(rows)
    for key, row_order, _, before, after, overall in values(result):
        group = [
            (order, value) for k, order, value in rows if k == key and value is not None
        ]
        assert before == sum(value for order, value in group if order < row_order)
        assert after == min(
            (value for order, value in group if order > row_order), default=None
        )
        assert overall == max(value for _, value in group)


def test_medians_are_exact(spark):
    rng = random.Random(2)
    rows = [
        (
            rng.choice([0, 0, 0, *range(20)]),
            rng.choice([-3, 0, 0, 4, 70_000, 10**12]),
            weight,
        )
        for weight in [1, 1, 2, 3] * 25
    ]
    expected = group_by_key(
        (key, value) for key, value, weight in rows for _ in range(weight)
    )
    df = make_df(spark, "key INT, value BIGINT, weight BIGINT", [*rows, (99, None, 1)])
    assert dict(
        values(compute_exact_medians(df, ["key"], "value", "median", "weight"))
    ) == {key: statistics.median(group) for key, group in expected.items()}


def test_get_latest_records_preserves_nulls(spark):
    df = make_df(
        spark, "key STRING, at INT, note STRING", [("a", 1, "old"), ("a", 2, None)]
    )
    assert values(get_latest_records(df, ["key"], "at")) == [("a", 2, None)]


def test_surrogate_keys_follow_code_point_order_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    names = ["", "😀", "Ｚ", "a", "B", *(f"Brand {n}" for n in range(300))]
    df = make_df(spark, "name STRING", [(name,) for name in names * 2])
    assert values(assign_surrogate_keys(df, "id", start=5)) == list(
        enumerate(sorted(names), 5)
    )


def test_sessions_split_only_when_gap_is_exceeded(spark):
    gap = timedelta(hours=6)
    start = datetime(2026, 1, 1, 5)
    seconds = [0, 0, 21_600, 43_201, 43_202, 200_000]
    events = make_df(
        spark,
        "key STRING, at TIMESTAMP",
        [("a", start + timedelta(seconds=s)) for s in seconds],
    )
    sessions = merge_spans(
        aggregate_into_spans(events, ["key"], "at", gap, events="count(*)"),
        ["key"],
        gap,
    )
    assert values(sessions, "session_no", "events") == [(1, 3), (2, 2), (3, 1)]


def test_nested_span_does_not_end_session(spark):
    day = [datetime(2026, 1, n) for n in range(1, 12)]
    spans = [
        ("a", day[0], day[9], 5),
        ("a", day[1], day[1], 1),
        ("a", day[10], day[10], 1),
    ]
    df = make_df(
        spark, "key STRING, started_at TIMESTAMP, ended_at TIMESTAMP, n BIGINT", spans
    )
    assert values(merge_spans(df, ["key"], timedelta(days=1))) == [
        ("a", 1, day[0], day[10], 7)
    ]


@pytest.mark.parametrize(("cyclic", "iterations"), [(True, 7), (False, 20), (True, 0)])
def test_page_rank_matches_power_iteration(spark, cyclic, iterations):
    rng = random.Random(3)
    edges = [(rng.randrange(25), rng.choice([0, rng.randrange(40)])) for _ in range(70)]
    edges = [(a, b) for a, b in edges if a < b or cyclic and a > b]
    ranks = values(
        page_rank(make_df(spark, "source INT, target INT", edges), iterations)
    )
    expected = brute_force_page_rank(set(edges), iterations)
    assert {node: score for node, _, score in ranks} == pytest.approx(
        expected, rel=1e-10
    )
    assert {node: n for node, n, _ in ranks if n} == Counter(
        target for _, target in set(edges)
    )


def test_connected_components_handle_long_chains_and_hubs(spark):
    chain = list(pairwise(range(60)))
    hub = [(1000, leaf) for leaf in range(1001, 1400)]
    edges = chain + hub + [(2001, 2000), (2000, 2001), (7777, 7777)]
    components = values(
        connected_components(make_df(spark, "source INT, target INT", edges))
    )
    members = group_by_key((component, node) for node, component in components).values()
    assert sorted(members) == [list(range(60)), list(range(1000, 1400)), [2000, 2001]]


@pytest.mark.parametrize("first_tier_reach", [2, 1000])
def test_top_overlaps_are_exact_for_any_member_frequency(spark, first_tier_reach):
    rng = random.Random(4)
    owners = [f"page {n:03}" for n in range(150)]
    frequencies = [150, 149, 130, 60, 40, *[12] * 6, *[4] * 20, *[2] * 150, *[1] * 30]
    rows = [
        (owner, f"member {n}")
        for n, frequency in enumerate(frequencies)
        for owner in rng.sample(owners if frequency > 2 else owners[:25], frequency)
    ]
    sets = {owner: set(members) for owner, members in group_by_key(rows).items()}
    expected = []
    for owner, owner_set in sets.items():
        candidates = sorted(
            (-len(owner_set & sets[other]), other) for other in sets if other != owner
        )
        for rank, (neg_overlap, other) in enumerate(candidates[:3], 1):
            expected.append(
                (
                    owner,
                    rank,
                    other,
                    -neg_overlap,
                    -neg_overlap / len(owner_set | sets[other]),
                )
            )

    memberships = make_df(spark, "owner STRING, member STRING", rows + rows[:9])
    assert values(find_top_overlaps(memberships, 3, first_tier_reach)) == sorted(
        expected
    )


def test_top_overlaps_are_exact_for_dense_memberships(spark):
    rng = random.Random(5)
    masks = [rng.getrandbits(20) for _ in range(2000)]
    rows = [
        (n, str(bit))
        for n, mask in enumerate(masks)
        for bit in range(20)
        if mask >> bit & 1
    ]
    expected = []
    for owner, owner_mask in enumerate(masks):
        candidates = (
            (-(owner_mask & mask).bit_count(), n)
            for n, mask in enumerate(masks)
            if n != owner
        )
        expected += [
            (owner, other, -neg_overlap)
            for neg_overlap, other in heapq.nsmallest(5, candidates)
        ]
    top_overlaps = find_top_overlaps(
        make_df(spark, "owner INT, member STRING", rows), 5
    )
    assert values(top_overlaps, "owner", "other", "shared") == sorted(expected)


def test_hot_member_pairs_are_distributed_across_partitions(spark):
    memberships = spark.range(2000).selectExpr(
        "id AS owner", "'bot' AS word", "1L AS mask"
    )
    partition_counts = (
        count_overlaps_by_tile(memberships, memberships, blocks=8)
        .groupBy(F.spark_partition_id())
        .count()
    )
    pair_counts = [count for _, count in partition_counts.collect()]
    assert sum(pair_counts) == 2000**2
    assert max(pair_counts) < sum(pair_counts) / 4


@pytest.mark.parametrize("size", [0, 53, 1000])
def test_first_matching_rule_applies_for_any_rule_count(spark, size):
    rng = random.Random(size)

    def random_text(length: int) -> str:
        return "".join(rng.choices("abcDE ", k=length))

    rules = [
        (n, rng.choice("xxxy"), rng.randrange(9), str(n), random_text(4))
        for n in range(size)
    ]
    texts = [random_text(rng.randrange(12)) for _ in range(300)]
    rule_sets = group_by_key(
        (rule[1], rule[3:]) for rule in sorted(rules, key=lambda rule: rule[2])
    )
    expected = Counter(
        (
            name,
            next(
                (topic for topic, word in rule_set if word.upper() in text.upper()),
                "Other",
            ),
        )
        for name, rule_set in rule_sets.items()
        for text in texts
    )
    topic_counts = count_topics(
        make_df(spark, "text STRING", zip(texts)),
        make_df(spark, INPUT_SCHEMAS["topic_rules"], rules),
        groups=[],
    )
    assert {
        (name, topic): count for name, topic, count in values(topic_counts)
    } == expected


def test_infers_narrowest_type_without_data_loss(spark):
    columns = {
        "empty": ["", None],
        "byte": ["0", "255"],
        "int16": ["-1", "32767"],
        "int32": ["32768", ""],
        "int64": ["9" * 18, "1"],
        "double": ["1", "-0.25"],
        "date": ["2028-02-29", None],
        "datetime": ["2026-03-08 02:30:00", ""],
        "text_long_id": ["7" * 19, "1"],
        "text_leading_zero": ["007", "1"],
        "text_bad_day": ["2026-02-29", "2026-02-28"],
        "text_mixed": ["2026-03-08", "2026-03-08 02:30:00"],
        "text_latin": ["rosé", " 1"],
        "unicode_text": ["1", "😍"],
    }
    df = make_df(
        spark, ", ".join(f"{name} STRING" for name in columns), zip(*columns.values())
    )
    inferred_types = dict(
        values(infer_types({"sheet": df}), "column_name", "chosen_type")
    )
    assert inferred_types == {
        name: "text" if name.startswith("text") else name for name in columns
    }

    typed_rows = collect_records(apply_types(df, inferred_types))
    assert typed_rows[1]["byte"] == 255
    for name, cells in columns.items():
        assert [row[name] not in (None, "") for row in typed_rows] == [
            bool(cell) for cell in cells
        ]


@pytest.mark.parametrize("profile", [exact_profile, estimated_profile])
def test_profiles_handle_edge_case_values(spark, profile):
    nan = float("nan")
    rows = [
        ("", 0.0, 2**60),
        ("😍é", -0.0, 2**60 + 1),
        (None, nan, None),
        ("", nan, None),
    ]
    df = make_df(
        spark, "text STRING, number DOUBLE, id BIGINT", [*rows, (" ", 3.0, None)]
    )
    result = profile({"full": df, "none": df.limit(0)})
    metrics = [
        "row_count",
        "nulls",
        "empties",
        "distinct_values",
        "max_length",
        "mean_value",
    ]
    by_column = {
        row[:2]: row[2:] for row in values(result, "sheet", "column_name", *metrics)
    }
    assert by_column["full", "text"] == (5, 1, 2, 3, 2, None)
    assert by_column["full", "number"] == (5, 0, 0, 3, None, 1.0)
    assert by_column["full", "id"][:4] == (5, 3, 0, 2)
    assert by_column["none", "text"] == (0, 0, 0, 0, None, None)


def test_union_with_schema_drift_preserves_values(spark):
    existing_df = make_df(
        spark, "id DOUBLE, stray INT", [(5000001345799310.0, 1), (0.5, 2)]
    )
    incoming_df = make_df(spark, "id BIGINT, added STRING", [(2**60 + 1, "x")])
    assert values(union_with_schema_drift(existing_df, incoming_df)) == [
        ("0.5", 2, None),
        (str(2**60 + 1), None, "x"),
        ("5000001345799310", 1, None),
    ]
