"""Catch-up load for comments that incremental ingest skips because their post already exists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialmart.operators.frames import join_lookup, alias_columns, union_all
from socialmart.operators.ranking import get_latest_records
from socialmart.plans.ingest.flatten import (
    flatten_fb_posts,
    flatten_ig_comments,
    read_fb_comments,
)
from socialmart.plans.ingest.keys import PAGE_KEY_COLUMNS
from socialmart.plans.ingest.store import IngestStore, with_added_comments
from socialmart.plans.sheets.typed import UNQUOTED_COMMENT_ID, union_comments
from socialmart.sources.schemas import FACEBOOK
from socialmart.sources.sinks import overwrite
from socialmart.sources.tables import InputTables, Tables
from socialmart.workspace import materialize, run_concurrently

_COMMENT_KEY = ["platform", "comment_id"]
# Fallback ids are not unique, so they can't be used to check whether a comment was loaded.
_HAS_SOURCE_ID = "comment_id <> '' AND NOT contains(comment_id, '_comment_')"


def comment_catch_up(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Append landed comments that are missing from the sheets, including those on existing posts.

    Comments are deduplicated by id, keeping the latest landed version. `outcome` is 'known' if the
    comment is in a sheet, 'no_post' if it has no matching post, and otherwise 'appended' (by this
    or an earlier load). Run after `incremental_ingest` on the same directories. Comments without a
    post or a source id are written to `<output_dir>/quarantine` and retried on the next run.
    """
    tables = InputTables(spark, input_dir)
    store = IngestStore.open(spark, tables, output_dir, state_dir)
    sheet_keys = (
        _normalize_comment_ids(union_comments(tables))
        .select(*_COMMENT_KEY, *alias_columns(known="true"))
        .distinct()
    )

    def classify_and_quarantine(
        table_name: str, comments: DataFrame, *order_by: str
    ) -> DataFrame:
        candidates = materialize(_normalize_comment_ids(comments), "landed-comments")
        latest = get_latest_records(
            candidates.filter(_HAS_SOURCE_ID), _COMMENT_KEY, *order_by
        )
        outcome_expr = "if(known, 'known', nvl2(post_id, 'appended', 'no_post'))"
        classified = latest.join(sheet_keys, _COMMENT_KEY, "left").withColumn(
            "outcome", F.expr(outcome_expr)
        )
        classified = materialize(classified.drop("known"), "judged-comments")
        without_id = candidates.filter(f"NOT ({_HAS_SOURCE_ID})").withColumn(
            "outcome", F.lit("no_id")
        )
        quarantined = classified.filter("outcome = 'no_post'").unionByName(without_id)
        overwrite(quarantined, f"{store.output_dir}/quarantine/{table_name}")
        return classified

    ig_comments = flatten_ig_comments(tables["post_payloads"])
    facebook, instagram, _ = run_concurrently(
        spark,
        facebook=lambda: classify_and_quarantine(
            "fb_comments", _read_facebook_comments(tables), "item_id"
        ),
        instagram=lambda: classify_and_quarantine(
            "ig_comments", ig_comments, "post_item_id", "idx"
        ),
        unreadable=lambda: store.set_aside_unreadable(tables),
    ).values()
    _append_missing(store, fb_comments=facebook, ig_comments=instagram)

    def build_report(
        classified: DataFrame, item_id_col: str, author_col: str
    ) -> DataFrame:
        source_columns = [f"{item_id_col} AS item_id", "page", "post_id"]
        content_columns = [f"{author_col} AS author", "comment_text"]
        return classified.selectExpr(
            *_COMMENT_KEY, *source_columns, *content_columns, "outcome"
        )

    return build_report(facebook, "item_id", "comment_author").union(
        build_report(instagram, "post_item_id", "author_username")
    )


def _normalize_comment_ids(comments: DataFrame) -> DataFrame:
    return comments.withColumn("comment_id", F.expr(UNQUOTED_COMMENT_ID))


def _read_facebook_comments(tables: Tables) -> DataFrame:
    """Left-join parsed comments to the latest post per URL, preferring landed posts to sheet rows."""
    post_columns = ["post_url", "page", "post_id"]
    landed = flatten_fb_posts(tables["post_payloads"]).selectExpr(
        *post_columns, "item_id AS post_item_id"
    )
    posts = landed.unionByName(
        tables["fb_posts"].select(*post_columns, "sheet_row"), True
    )
    valid_posts = posts.filter(
        r"post_url <> '' AND page IS NOT NULL AND post_id RLIKE r'^\d+\z'"
    )
    parent_posts = get_latest_records(
        valid_posts, ["post_url"], "post_item_id", "sheet_row"
    ).drop("sheet_row")
    comments = read_fb_comments(tables["comment_payloads"]).withColumn(
        "platform", F.lit(FACEBOOK)
    )
    return join_lookup(comments, parent_posts, ["post_url"], "left")


def _append_missing(store: IngestStore, **classified: DataFrame) -> None:
    missing = {
        name: df.filter("outcome = 'appended'").join(
            _normalize_comment_ids(store.read(name)), _COMMENT_KEY, "anti"
        )
        for name, df in classified.items()
    }
    if all(df.isEmpty() for df in missing.values()):
        return
    appended = union_all(
        df.select(*PAGE_KEY_COLUMNS) for df in store.stage(missing).values()
    )
    store.commit(with_added_comments(store.pages(), appended))
