"""Tests that approximations stay within their error bounds and that mention ranks are exact."""

import math
import re
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from socialmart.plans.insights.audience import approx_audience_size, mention_rank
from socialmart.plans.insights.posts import approx_likes_quantiles
from socialmart.plans.insights.rules import approx_unmatched_terms
from socialmart.plans.sheets.profiling import approx_sheet_profile
from tests.support import (
    brute_force_page_rank,
    group_by_key,
    read_input_rows,
    run_sql_spec,
    values,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def input_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_near_count(estimate: int, exact: int):
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


def assert_near_quantile(
    estimate: float, numbers: list, quantile: float, tolerance: float
):
    assert estimate in numbers
    assert (
        sum(n < estimate for n in numbers) <= (quantile + tolerance) * len(numbers) + 1
    )
    assert (
        sum(n > estimate for n in numbers)
        <= (1 - quantile + tolerance) * len(numbers) + 1
    )


def test_approx_sheet_profile_is_within_tolerance(spark, input_dir):
    cells = run_sql_spec(input_dir, "sheet_cells")
    columns = group_by_key(
        ((cell["sheet"], cell["column_name"]), cell) for cell in cells
    )
    profile = values(approx_sheet_profile(spark, input_dir))
    assert [row[:2] for row in profile] == sorted(columns)
    for sheet, column, non_null_count, distinct_count, median in profile:
        texts = [
            cell["text"] for cell in columns[sheet, column] if cell["text"] is not None
        ]
        is_double = columns[sheet, column][0]["kind"] == "DOUBLE"
        numbers = list(filter(math.isfinite, map(float, texts))) if is_double else []
        assert non_null_count == len(texts)
        assert (distinct_count == 0) == (non_null_count == 0)
        assert_near_count(distinct_count, len(set(texts)))
        if numbers:
            assert_near_quantile(median, numbers, 0.5, 0.01)
        else:
            assert median is None


def test_approx_audience_size_is_within_tolerance(spark, input_dir):
    authors_by_scope = defaultdict(list)
    for row in run_sql_spec(input_dir, "typed_comments"):
        page, author = row["page"], row["author_username"]
        if page is not None and row["date_key"] and author not in (None, "", "unknown"):
            month = row["date_key"] // 100
            scopes = [
                ("page_month", page, month),
                ("page", page, 0),
                ("month", "", month),
            ]
            for scope in [*scopes, ("all", "", 0)]:
                authors_by_scope[scope].append((row["platform"], author))
    audiences = values(approx_audience_size(spark, input_dir))
    assert [row[:3] for row in audiences] == sorted(authors_by_scope)
    for *scope, comment_rows, commenters in audiences:
        assert comment_rows == len(authors_by_scope[tuple(scope)])
        assert_near_count(commenters, len(set(authors_by_scope[tuple(scope)])))


def test_approx_likes_quantiles_are_within_tolerance(spark, input_dir):
    posts = [
        post
        for post in run_sql_spec(input_dir, "current_posts")
        if post["likes"] is not None
    ]
    groups = group_by_key(
        ((post["platform"], post["campaign_category"]), post["likes"]) for post in posts
    )
    benchmarks = values(approx_likes_quantiles(spark, input_dir))
    assert [row[:2] for row in benchmarks] == sorted(groups)
    for platform, campaign, post_count, *quantiles, max_likes in benchmarks:
        likes = groups[platform, campaign]
        assert (post_count, max_likes) == (len(likes), max(likes))
        assert quantiles == sorted(quantiles)
        for estimate, quantile in zip(quantiles, (0.5, 0.9, 0.99)):
            assert_near_quantile(estimate, likes, quantile, 0.005)


def test_approx_unmatched_terms_match_exact_counts(spark, input_dir):
    comment_counts, term_counts = Counter(), Counter()
    for row in run_sql_spec(input_dir, "labelled_comments"):
        if row["comment_text"] and row["customer_intent"] == "General Comment":
            char_groups = groupby(row["comment_text"].lower(), str.isalpha)
            words = {"".join(chars) for is_alpha, chars in char_groups if is_alpha}
            comment_counts[row["platform"]] += 1
            term_counts.update(
                (row["platform"], word) for word in words if len(word) >= 3
            )
    assert values(approx_unmatched_terms(spark, input_dir)) == sorted(
        (platform, term, count, comment_counts[platform])
        for (platform, term), count in term_counts.items()
        if 100 * count >= comment_counts[platform]
    )


def test_mention_rank_matches_brute_force_page_rank(spark, awkward_dir):
    mentions = [
        (post["owner_username"], name)
        for post in read_input_rows(awkward_dir, "ig_posts")
        for name in (post["mentions"] or "").split(",")
    ] + [
        (comment["author_username"], handle.rstrip("."))
        for comment in read_input_rows(awkward_dir, "ig_comments")
        for handle in re.findall(r"@([A-Za-z0-9_.]*)", comment["comment_text"] or "")
    ]
    normalized = {
        tuple((name or "").lower().strip(" ") for name in mention)
        for mention in mentions
    }
    edges = {
        (src, dst)
        for src, dst in normalized
        if src != dst and not {src, dst} & {"", "unknown"}
    }
    scores = dict(values(mention_rank(spark, awkward_dir), "account", "score"))
    assert scores == pytest.approx(brute_force_page_rank(edges, 20), rel=1e-10)
