"""Tests for star schema publishing, constraints and the scheduled refresh."""

from collections import Counter
from datetime import date

import pytest

from socialmart.plans.refresh import end_to_end_refresh
from socialmart.plans.star.build import STAR_TABLES, read_star, star_build
from socialmart.plans.star.calendar import calendar_extension
from socialmart.plans.star.dimensions import build_date_dimension
from socialmart.plans.star.facts import star_dropped_rows
from socialmart.plans.star.integrity import (
    ConstraintError,
    audit_stored_star,
    star_enforced_load,
)
from socialmart.plans.star.publishing import published_star_reports, stored_star_reports
from socialmart.plans.star.reports import campaign_performance, rank_brands
from socialmart.sources.schemas import INPUT_SCHEMAS, POST_SHEETS, SHEETS, column_names
from tests.support import (
    Stopped,
    arrow_schema,
    assert_matches_spec,
    make_df,
    read_input_rows,
    append_input_files,
    run_sql_spec,
    values,
)


def test_date_dimension_covers_five_full_years(spark, empty_dir):
    dim_date = build_date_dimension(spark)
    assert dim_date.count() == 1826
    assert_matches_spec(dim_date, empty_dir, "dim_date")


def test_date_dimension_can_apply_start_season_to_all_dates(spark):
    dim_date = build_date_dimension(
        spark, date(2026, 2, 1), date(2026, 7, 1), season_of_start=True
    )
    assert values(dim_date.select("season").distinct()) == [("Winter",)]


def test_rank_brands_breaks_ties_by_name_and_rounds_half_away_from_zero(spark):
    likes = {
        "b": [1, 2],
        "a": [2, 1],
        "hidden": [-1, -2],
        "unknown": [None],
        "huge": [2**40],
    }
    facts = make_df(
        spark,
        "brand_name STRING, post_id BIGINT, likes BIGINT, shares BIGINT, comments_count BIGINT",
        [(brand, 1, n, 0, 0) for brand in likes for n in likes[brand]],
    )
    ranked = (
        rank_brands(facts, limit=4).select("brand_name", "avg_likes_per_post").collect()
    )
    assert ranked == [("huge", None), ("a", 2), ("b", 2), ("hidden", -2)]


def test_campaign_likes_fan_out_only_in_per_comment_mode(spark):
    facts = make_df(
        spark,
        "post_id BIGINT, campaign_category STRING, likes BIGINT, comments_count BIGINT",
        [(1, "Sale", 10, 3), (2, "Sale", 1, 0)],
    )
    comments = make_df(
        spark, "post_id BIGINT, customer_intent STRING", [(1, "Sales Inquiry")] * 3
    )
    for per_comment, likes in [(True, 31), (False, 11)]:
        report = campaign_performance(facts, comments, per_comment)
        assert values(report, "total_posts", "total_likes", "sales_inquiries") == [
            (2, likes, 3)
        ]


def test_empty_sheets_populate_only_date_dimension(spark, empty_dir):
    assert values(star_build(spark, empty_dir)) == [
        ("dim_brand", 0, 0, None),
        ("dim_campaign", 0, 0, None),
        ("dim_comments", 0, 0, 0),
        ("dim_date", 1826, 1826, None),
        ("fact_posts", 0, 0, 0),
    ]


def test_rebuild_overwrites_all_star_tables(spark, sample_dir, awkward_dir, tmp_path):
    for input_dir in (sample_dir, awkward_dir):
        star_build(spark, input_dir, str(tmp_path))
    for name, df in read_star(spark, str(tmp_path)).items():
        assert_matches_spec(df, awkward_dir, name)
    failures = spark.read.parquet(str(tmp_path / "conversion_failures"))
    assert_matches_spec(failures, awkward_dir, "conversion_failures")
    reports = stored_star_reports(spark, str(tmp_path))
    assert_matches_spec(reports, awkward_dir, "published_star_reports")
    with pytest.raises(ConstraintError, match="primary_key on fact_posts.post_id"):
        audit_stored_star(spark, str(tmp_path), strict=True)


def test_republishing_overwrites_catalog_tables(spark, sample_dir, awkward_dir):
    published_star_reports(spark, sample_dir, "mart")
    # Simulate an interrupted run: one table is missing from the catalog but its files remain.
    spark.sql("DROP TABLE mart.fact_posts")
    published_star_reports(spark, awkward_dir, "mart")
    for name in STAR_TABLES:
        assert_matches_spec(spark.table(f"mart.{name}"), awkward_dir, name)
    reports = stored_star_reports(spark, "mart", by_name=True)
    assert_matches_spec(reports, awkward_dir, "published_star_reports")


def test_calendar_extension_includes_older_posts_in_monthly_trend(spark, tmp_path):
    post = {
        "sheet_row": 1,
        "page": "a",
        "post_id": "1",
        "posted_at": "2025-12-30",
        "likes": 4.0,
    }
    input_dir = append_input_files(tmp_path / "in", fb_posts=[post])
    output_dir = tmp_path / "out"
    days = calendar_extension(
        spark, input_dir, str(output_dir), last_day=date(2026, 1, 1)
    )
    assert values(days, "date_key", "added", "post_rows") == [
        (20251230, True, 1),
        (20251231, True, 0),
        (20260101, False, 0),
    ]
    assert spark.read.parquet(str(output_dir / "dim_date")).count() == 3
    trend = spark.read.parquet(str(output_dir / "monthly_trend"))
    assert values(trend) == [("a", 2025, 12, "December", 1, 4, None, 4)]


def test_enforced_load_passes_audit_without_losing_rows(spark, awkward_dir, tmp_path):
    outcomes = star_enforced_load(spark, awkward_dir, str(tmp_path))
    assert len(set(values(outcomes, "table_name", "outcome"))) == 8
    audit_stored_star(spark, str(tmp_path), strict=True)
    for name in ("fact_posts", "dim_comments"):
        loaded = spark.read.parquet(str(tmp_path / name))
        rejected = spark.read.parquet(str(tmp_path / "quarantine" / name))
        assert_matches_spec(
            loaded.union(rejected.select(*loaded.columns)), awkward_dir, name
        )


def test_dropped_rows_are_quarantined_with_all_columns(spark, awkward_dir, tmp_path):
    dropped = star_dropped_rows(spark, awkward_dir, str(tmp_path))
    loaded_count = sum(
        len(run_sql_spec(awkward_dir, name)) for name in ("fact_posts", "dim_comments")
    )
    assert dropped.count() + loaded_count == sum(
        len(read_input_rows(awkward_dir, name)) for name in SHEETS
    )
    quarantined = spark.read.parquet(str(tmp_path / "quarantine" / "ig_comments"))
    assert quarantined.columns == [
        *column_names(INPUT_SCHEMAS["ig_comments"]),
        "reason",
    ]


def expected_appended_rows(input_dir: str, sheet: str) -> list[dict]:
    """Return the rows the incremental ingest SQL spec appends to a sheet, cast to its schema."""
    fetches = run_sql_spec(input_dir, "applied_fetches")
    new_item_ids = {item_id for fetch in fetches for item_id in fetch["new_items"]}
    double_columns = {
        field.name
        for field in arrow_schema(INPUT_SCHEMAS[sheet])
        if field.type == "double"
    }
    rows = []
    for row in run_sql_spec(input_dir, f"ingest_{sheet}"):
        if row.get("post_item_id", row.get("item_id")) in new_item_ids:
            row["sheet_row"] = 10**9 + len(rows)
            row["scraped_at"] = str(row["scraped_at"])
            row["comment_id_treated"] = row.get("comment_id")
            if sheet == "fb_comments" and not row["post_id"].isdigit():
                del row["post_id"]
            rows.append(
                {
                    name: float(v) if name in double_columns else v
                    for name, v in row.items()
                }
            )
    return rows


def expected_brand_summary(sheets_dir: str, new_post_counts: Counter) -> list[tuple]:
    facts = run_sql_spec(sheets_dir, "fact_posts")
    comments = run_sql_spec(sheets_dir, "dim_comments")
    summary = []
    for brand in run_sql_spec(sheets_dir, "dim_brand"):
        name, brand_id = brand["brand_name"], brand["brand_id"]
        posts = [fact for fact in facts if fact["brand_id"] == brand_id]
        likes = [post["likes"] for post in posts if post["likes"] is not None]
        ids = {post["post_id"] for post in posts} - {None}
        intents = [
            comment["customer_intent"]
            for comment in comments
            if comment["post_id"] in ids
        ]
        counts = (len(intents), intents.count("Customer Complaint"))
        total_likes = sum(likes) if likes else None
        summary.append(
            (name, brand_id, len(posts), new_post_counts[name], total_likes, *counts)
        )
    return sorted(summary)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_refresh_publishes_star_with_appended_rows(spark, request, tables, tmp_path):
    input_dir = request.getfixturevalue(tables)
    output_dir = tmp_path / "out"
    appended = {sheet: expected_appended_rows(input_dir, sheet) for sheet in SHEETS}
    sheets = {
        sheet: read_input_rows(input_dir, sheet) + appended[sheet] for sheet in SHEETS
    }
    expected_dir = append_input_files(tmp_path / "enlarged", **sheets)
    new_post_counts = Counter(
        row["page"] for sheet in POST_SHEETS for row in appended[sheet]
    )
    assert all(appended.values())

    summary = end_to_end_refresh(spark, input_dir, str(output_dir))
    assert values(summary) == expected_brand_summary(expected_dir, new_post_counts)
    for name, df in read_star(spark, str(output_dir / "star")).items():
        assert_matches_spec(df, expected_dir, name)
    for name in ("top_brands", "campaign_sentiment", "monthly_trend"):
        assert_matches_spec(
            spark.read.parquet(str(output_dir / "reports" / name)), expected_dir, name
        )
    audit = spark.read.parquet(str(output_dir / "reports" / "constraint_audit"))
    assert_matches_spec(audit, expected_dir, "star_constraints_audit")


def test_refresh_is_idempotent_after_post_ingest_crash(spark, awkward_dir, tmp_path):
    def simulate_crash(*_):
        raise Stopped

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        patch.setattr("socialmart.plans.refresh.publish_star", simulate_crash)
        end_to_end_refresh(spark, awkward_dir, str(tmp_path))

    existing_count = len(run_sql_spec(awkward_dir, "fact_posts"))
    new_count = sum(
        page["new_posts"] for page in run_sql_spec(awkward_dir, "incremental_ingest")
    )
    for appended_count in (new_count, 0):
        summary = end_to_end_refresh(spark, awkward_dir, str(tmp_path))
        totals = summary.selectExpr("sum(post_rows)", "sum(new_post_rows)")
        assert values(totals) == [(existing_count + new_count, appended_count)]
