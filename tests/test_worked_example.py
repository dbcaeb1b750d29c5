"""Check jobs against hand-computed results for a small synthetic dataset covering two brands."""

import json
from datetime import date, datetime

import pytest

from socialmart.catalog import JOBS
from tests.support import append_input_files, values

FB, IG = "Facebook", "Instagram"
SALE = "Promotional Sale"
EID = "Eid Collection"
CORE = "Core Brand Campaign"
COMPLAINT = "Customer Complaint"
REPLY = "Brand Reply"
INQUIRY = "Sales Inquiry"
RESTOCK = "Restock Request"
POSITIVE = "Positive Engagement"
GENERAL = "General Comment"


def table(columns: str, *rows: tuple, **constants) -> list[dict]:
    return [dict(zip(columns.split(), row), **constants) for row in rows]


def make_payloads(columns: str, *rows: tuple, **constants) -> list[dict]:
    records = table(f"item_id run_no {columns} payload", *rows, **constants)
    return [
        {
            **record,
            "fetched_at": datetime(2026, 12, record["run_no"]),
            "payload": json.dumps(record["payload"]),
        }
        for record in records
    ]


# 5 January 2026 is a Monday, 7 February and 4 April are Saturdays.
TABLES = {
    "fb_posts": table(
        "sheet_row page post_id post_url posted_at post_text likes shares comments_count "
        "scraped_at",
        (
            1,
            "Ava",
            "10",
            "post/10",
            "2026-01-05 10:00:00",
            "Sale",
            4,
            1,
            2,
            "2026-01-06 00:00:00",
        ),
        (
            2,
            "Ava",
            "10",
            "post/10",
            "2026-01-05 10:00:00",
            "Sale",
            9,
            1,
            5,
            "2026-01-13 00:00:00",
        ),
        (3, "Ava", "11", "reel/11", "2026-02-07 10:00:00", "Eid", 2, 0, 0),
        (4, "Bo", "12", "post/12", "2026-01-05 11:00:00", "Hello", 5, 0, 0),
        (5, "Ava", "1.1E+1", "reel/11", "2025-12-31 10:00:00", "Hello", 1, 0, 0),
        (6, None),
        platform=FB,
    ),
    "ig_posts": table(
        "sheet_row page post_id posted_at caption hashtags media_type likes comments_count",
        (
            1,
            "Ava",
            "20",
            "2026-01-05 12:00:00",
            "Sale today",
            "Silk, silk, red",
            "Image",
            18,
            1,
        ),
        (2, "ava ", "21", "2026-04-04 10:00:00", "Hi", "silk", "Video", -1, None),
        platform=IG,
    ),
    "fb_comments": table(
        "sheet_row post_id comment_id_treated comment_author comment_date comment_text "
        "comment_likes scraped_at f10",
        (1, 10, "a", "Kim", "2026-01-05 11:00:00", "Late again, refund", " 7 "),
        (2, 10, "b", "Ava", "2026-01-05 11:30:00", "Inbox us", "1.2K"),
        (3, 10, "c", "Kim", "2026-03-01 09:00:00", "Restock?", "2.9"),
        (
            4,
            10,
            "d",
            None,
            "Lee",
            "2026-01-06 09:00:00",
            "Price?",
            "3",
            "2026-01-13 00:00:00",
        ),
        page="Ava",
    ),
    "ig_comments": table(
        "sheet_row post_id comment_id author_username comment_posted_at comment_text",
        (1, "20", "a", "sam", "2026-01-05 13:00:00", "Love the chocolate one"),
        (2, "99", "'e", "Unknown", "2026-01-07 13:00:00", "Nice"),
        (3, "20", "f", "sam", "2026-01-07 13:00:00", ""),
        page="Ava",
    ),
    "intent_labels": table(
        "label_id platform comment_id intent",
        (1, FB, "a", COMPLAINT),
        (2, IG, "a", COMPLAINT),
        (3, IG, "a", POSITIVE),
        (4, IG, "e", POSITIVE),
    ),
    "page_targets": table("page", ("Ava",), ("Cy",), platform=FB, page_url="u"),
    "progress_files": table(
        "file_id body",
        (
            1,
            '{"facebook_pages": {"Ava": {"posts_scraped": 5, "last_seen_post_id": "11",'
            ' "scraped_post_ids": ["9", "11"]}}}',
        ),
    ),
    "post_payloads": make_payloads(
        "",
        (1, 1, {"postId": "13", "url": "post/13"}),
        (2, 1, {"postId": "10", "likes": 9, "shares": 1, "comments": 6}),
        (3, 1, {"postId": "11"}),
        (4, 1, {"postId": "8"}),
        (5, 2, {"postId": "14"}),
        platform=FB,
        page="Ava",
    ),
    "comment_payloads": make_payloads(
        "post_url",
        (1, 1, "post/13", {"id": "g", "text": "Hi"}),
        (2, 1, "post/13", {"id": "h"}),
    ),
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    input_dir = append_input_files(tmp_path_factory.mktemp("example"), **TABLES)
    return lambda job, **options: JOBS[job](spark, input_dir, **options)


def test_audit_reports_five_violations_and_extending_calendar_resolves_one(run):
    def get_violations(**options) -> list[tuple]:
        audit_df = run("star_constraints_audit", **options)
        assert audit_df.count() == 18
        return values(
            audit_df.filter("violations > 0"), *audit_df.columns[:3], "violations"
        )

    expected = [
        ("foreign_key", "dim_comments", "post_id", 1),
        ("foreign_key", "fact_posts", "date_key", 1),
        ("not_null", "fact_posts", "post_id", 1),
        ("primary_key", "dim_comments", "comment_id", 1),
        ("primary_key", "fact_posts", "post_id", 1),
    ]
    assert get_violations() == expected
    assert get_violations(first_day=date(2025, 12, 31)) == [expected[0], *expected[2:]]


def test_monthly_trend_respects_calendar_date_range(run):
    trend_df = run(
        "monthly_trend", first_day=date(2025, 12, 1), last_day=date(2026, 2, 28)
    )
    assert values(
        trend_df.filter("brand_name <> 'Bo'"), "month_num", "rolling_3month_avg_likes"
    ) == [
        (1, (1 + 31) // 2),
        (2, (1 + 31 + 2) // 3),
        (12, 1),
    ]


def test_engagement_cube_aggregates_by_season_and_weekend(run):
    cube_df = run("calendar_engagement_cube").filter(
        "platform = 'All' AND campaign_category = 'All'"
    )
    assert values(cube_df.drop("platform", "campaign_category")) == [
        ("All", "All", 6, 3, 37, 2, 8, 37 / 6),
        ("All", "false", 4, 2, 36, 2, 8, 9),
        ("All", "true", 2, 2, 1, 0, 0, 0.5),
        ("Spring", "All", 1, 1, -1, 0, 0, -1),
        ("Spring", "true", 1, 1, -1, 0, 0, -1),
        ("Winter", "All", 5, 2, 38, 2, 8, 38 / 5),
        ("Winter", "false", 4, 2, 36, 2, 8, 9),
        ("Winter", "true", 1, 1, 2, 0, 0, 2),
    ]


def test_keyword_audit_counts_substring_and_overridden_matches(run):
    assert values(run("keyword_hit_audit").filter("hits > 0")) == [
        ("INBOX US", REPLY, 1, 1, 0, 1),
        ("LATE", COMPLAINT, 2, 1, 0, 0),
        ("LOVE", POSITIVE, 1, 1, 1, 0),
        ("NICE", POSITIVE, 1, 1, 0, 1),
        ("REFUND", COMPLAINT, 1, 1, 0, 0),
        ("RESTOCK", RESTOCK, 1, 1, 0, 1),
    ]


@pytest.mark.parametrize(("hours", "peak"), [(33 * 24, 1), (33 * 24 + 1, 2)])
def test_posts_exactly_one_interval_apart_do_not_count_as_backlog(run, hours, peak):
    assert values(run("fetch_limit_advice", posts_limit=1, interval_hours=hours)) == [
        (FB, "Ava", 2, peak, datetime(2026, 1, 5, 10), peak + 1, False, peak - 1),
        (FB, "Cy", 0, 0, None, 1, True, 0),
    ]


def test_shifted_comment_repair_realigns_columns_and_is_idempotent(
    spark, run, tmp_path
):
    repaired_df = run("shifted_comments_repaired", output_dir=str(tmp_path))
    realigned_values = (
        "Lee",
        "2026-01-06 09:00:00",
        "Price?",
        "3",
        "2026-01-13 00:00:00",
    )
    assert values(repaired_df)[2:] == [
        (3, False, "Ava", "Kim", "2026-03-01 09:00:00", "Restock?", "2.9", None)
        + (10, "c", 20260301, "kim", 2, RESTOCK, True),
        (4, True, "Ava", *realigned_values, 10, "d", 20260106, "lee", 3, INQUIRY, True),
    ]
    dim_comments_df = spark.read.parquet(str(tmp_path / "repaired" / "dim_comments"))
    assert values(dim_comments_df)[-1] == ("d", 10, 20260106, "lee", INQUIRY, 3, FB)
    rerun_df = JOBS["shifted_comments_repaired"](spark, str(tmp_path / "repaired"))
    assert values(rerun_df.filter("NOT repaired").drop("repaired")) == values(
        repaired_df.drop("repaired")
    )
