"""Tests that curated table loads are idempotent and independent of how the input is batched."""

import pytest

from socialmart.plans.curated.current import (
    current_comments,
    upsert_comments,
    upsert_posts,
)
from socialmart.plans.curated.engagement import posts_merge_fetched
from socialmart.plans.curated.loads import (
    add_brands,
    add_to_monthly_totals,
    brand_keys_table,
    dim_brand_stable_keys,
    monthly_totals_refresh,
    monthly_totals_table,
)
from socialmart.sources.schemas import SHEETS
from socialmart.sources.tables import InputTables
from tests.support import (
    Stopped,
    assert_matches_spec,
    read_parquet_column,
    list_data_files,
    make_df,
    append_input_files,
    stop_before_commit,
    unreadable,
    values,
)


@pytest.mark.parametrize(
    ("upsert", "name"),
    [(upsert_posts, "current_posts"), (upsert_comments, "current_comments")],
)
def test_upserting_overlapping_batches_matches_spec(
    spark, awkward_dir, tmp_path, upsert, name
):
    tables = InputTables(spark, awkward_dir)

    def upsert_batch(predicate: str):
        return upsert(
            spark,
            {sheet: tables[sheet].filter(predicate) for sheet in SHEETS},
            str(tmp_path),
        )

    upsert_batch("sheet_row BETWEEN 200000 AND 400000")
    with stop_before_commit(), pytest.raises(Stopped):
        upsert_batch("true")
    upsert_batch("sheet_row > 300000")
    assert_matches_spec(upsert_batch("sheet_row < 250000"), awkward_dir, name)

    files_before = list_data_files(tmp_path)
    assert_matches_spec(upsert_batch("true"), awkward_dir, name)
    assert list_data_files(tmp_path) == files_before
    assert_matches_spec(
        spark.read.parquet(str(tmp_path / name)).drop("week"), awkward_dir, name
    )


def test_small_batch_reads_only_affected_partitions(spark, tmp_path):
    def make_comment(sheet_row: int, comment_id: str, month: int) -> dict:
        fields = dict(
            sheet_row=sheet_row, page="a", comment_id=comment_id, comment_text="text"
        )
        return {**fields, "comment_posted_at": f"2026-{month:02}-01 10:00:00"}

    out = tmp_path / "out"
    history = [make_comment(month, f"c{month}", month) for month in range(1, 10)]
    current_comments(
        spark, append_input_files(tmp_path / "first", ig_comments=history), str(out)
    )
    batch_dir = append_input_files(
        tmp_path / "second",
        ig_comments=[make_comment(20, "c2", 11), make_comment(21, "c9", 9)],
    )
    unaffected_files = [
        file
        for file in list_data_files(out)
        if {"c2", "c9"}.isdisjoint(read_parquet_column(file, "comment_id"))
    ]
    with unreadable(unaffected_files):
        result_df = current_comments(spark, batch_dir, str(out))
    assert values(result_df, "sheet_row") == [
        (row,) for row in (1, 3, 4, 5, 6, 7, 8, 20, 21)
    ]


@pytest.mark.parametrize("job", [dim_brand_stable_keys, monthly_totals_refresh])
def test_job_is_idempotent(spark, awkward_dir, tmp_path, job):
    for _ in range(2):
        assert_matches_spec(
            job(spark, awkward_dir, str(tmp_path)), awkward_dir, job.__name__
        )


def test_subsequent_merge_upserts_new_sheet_rows(spark, tmp_path):
    def merge(*rows: tuple):
        columns = ["sheet_row", "post_id", "likes", "posted_at"]
        posts = [dict(zip(columns, row), page="a") for row in rows]
        merged_df = posts_merge_fetched(
            spark, append_input_files(tmp_path / "in", fb_posts=posts), str(tmp_path)
        )
        return values(merged_df, "post_id", "likes")

    assert merge((1, "10", 1.0, "2026-01-01 10:00:00")) == [(10, 1)]
    assert merge((2, "10", 7.0, "2026-05-01 10:00:00"), (3, "11", 2.0, None)) == [
        (10, 7),
        (11, 2),
    ]


def test_merging_fetched_posts_is_idempotent(spark, awkward_dir, tmp_path):
    first_df = posts_merge_fetched(spark, awkward_dir, str(tmp_path))
    expected_rows = values(first_df.drop("action", "likes_gained"))
    files_before = list_data_files(tmp_path)
    rerun_df = posts_merge_fetched(spark, awkward_dir, str(tmp_path))
    assert values(rerun_df.drop("action", "likes_gained")) == expected_rows
    assert set(values(rerun_df, "action")) == {("kept",), ("unchanged",)}
    assert list_data_files(tmp_path) == files_before


def test_adding_brands_preserves_existing_surrogate_keys(spark, tmp_path):
    table = brand_keys_table(spark, str(tmp_path))
    for pages in (["m", "z", None], ["z", "b", "a"], ["z", "b", "a"]):
        add_brands(
            table, make_df(spark, "page STRING", [(page,) for page in pages]), load_no=1
        )
    assert values(table.read().drop("load_no")) == [
        (1, "m"),
        (2, "z"),
        (3, "a"),
        (4, "b"),
    ]


def test_load_is_idempotent_and_rewrites_only_affected_months(spark, tmp_path):
    table = monthly_totals_table(spark, str(tmp_path))
    schema = "sheet_row BIGINT, date_key INT, likes BIGINT, comments_count BIGINT"
    df = make_df(
        spark,
        schema,
        [(1, 20260105, 1, None), (2, 20260205, 2, 1), (3, 20260228, 10, 1)],
    )
    posts_df = df.selectExpr("*", "'Facebook' AS platform", "'a' AS page")
    add_to_monthly_totals(table, posts_df.filter("sheet_row < 3"), load_no=1)
    with unreadable(list_data_files(tmp_path / "monthly_totals" / "month_key=202601")):
        for predicate in ("sheet_row = 3", "sheet_row = 3", "true"):
            add_to_monthly_totals(table, posts_df.filter(predicate), load_no=2)
    assert values(table.read(), "month_key", "post_rows", "likes", "comments") == [
        (202601, 1, 1, 0),
        (202602, 2, 12, 2),
    ]
