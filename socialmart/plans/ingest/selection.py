"""Identify new posts by comparing fetches with the saved state, without modifying it.

A fetch lists a page's posts newest first. Its *boundary* is the first item that matches the page's
last-seen key. New posts are those listed before the boundary whose key is not yet known.
"""

from pyspark.sql import DataFrame, SparkSession

from socialmart.operators.frames import join_lookup, alias_columns
from socialmart.operators.running import with_position
from socialmart.plans.ingest.flatten import flatten_items
from socialmart.plans.ingest.keys import (
    FETCH_KEY_COLUMNS,
    PAGE_KEY_COLUMNS,
    POST_KEY_COLUMNS,
    materialize_keyed_items,
    with_item_positions,
)
from socialmart.plans.ingest.progress import explode_saved_keys, parse_saved_pages
from socialmart.sources.tables import InputTables, Tables
from socialmart.workspace import materialize, run_concurrently


def incremental_posts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select each fetch's posts that are listed before the last-seen post and not yet known."""
    keyed_items, saved_pages = _load_keys_and_state(
        spark, InputTables(spark, input_dir)
    )
    positioned_items = with_item_positions(keyed_items).filter("post_key <> ''")
    items_with_boundary = join_lookup(
        positioned_items,
        _find_boundaries(keyed_items, saved_pages),
        FETCH_KEY_COLUMNS,
        "left",
    )
    candidate_items = items_with_boundary.filter(
        "boundary_item IS NULL OR item_id < boundary_item"
    )
    return candidate_items.join(
        explode_saved_keys(saved_pages), POST_KEY_COLUMNS, "left_anti"
    ).select(*positioned_items.columns)


def incremental_comments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return both platforms' comments for the posts that are new relative to the saved state."""
    tables = InputTables(spark, input_dir)
    payloads = tables["post_payloads"].select("item_id", "fetched_at", "payload")
    new_posts = materialize(
        incremental_posts(spark, input_dir).join(payloads, "item_id"), "posts"
    )
    raw_rows = flatten_items(new_posts, tables["comment_payloads"])

    common_columns = ["post_item_id", "int(idx) AS idx", "comment_id", "comment_text"]
    fb_comments = materialize(raw_rows["fb_comments"], "new-comments")
    indexed_fb_comments = with_position(fb_comments, ["post_item_id"], "item_id", "idx")
    comments = indexed_fb_comments.selectExpr(
        *common_columns, "comment_author AS author"
    ).unionByName(
        raw_rows["ig_comments"].selectExpr(*common_columns, "author_username AS author")
    )
    parent_posts = new_posts.withColumnRenamed("item_id", "post_item_id")
    return comments.join(parent_posts, "post_item_id").select(
        "post_item_id",
        "idx",
        *FETCH_KEY_COLUMNS,
        "post_key",
        "comment_id",
        "author",
        "comment_text",
    )


def boundary_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report whether each fetch reached its boundary, and count the unknown posts listed after it.

    A missed boundary means that posts may have been skipped. Unknown posts after a boundary are
    not selected, which happens when the last-seen post is pinned to the top of its page.
    """
    keyed_items, saved_pages = _load_keys_and_state(
        spark, InputTables(spark, input_dir)
    )
    key_stats = (
        join_lookup(
            keyed_items,
            _find_boundaries(keyed_items, saved_pages),
            FETCH_KEY_COLUMNS,
            "left",
        )
        .groupBy(*FETCH_KEY_COLUMNS, "boundary_item", "post_key")
        .agg(
            *alias_columns(
                items="count(*)",
                ahead="count_if(item_id < boundary_item)",
                first_item="min(item_id)",
            )
        )
    )
    known_keys = explode_saved_keys(saved_pages).selectExpr(
        *POST_KEY_COLUMNS, "true AS known"
    )
    fetch_stats = (
        key_stats.join(known_keys, POST_KEY_COLUMNS, "left")
        .groupBy(*FETCH_KEY_COLUMNS, "boundary_item")
        .agg(
            *alias_columns(
                fetched="sum(items)",
                ahead="int(sum(ahead))",
                hidden="count_if(post_key <> '' AND known IS NULL AND first_item > boundary_item)",
            )
        )
    )
    return fetch_stats.join(saved_pages, PAGE_KEY_COLUMNS, "left").selectExpr(
        *FETCH_KEY_COLUMNS,
        "fetched",
        "if(boundary_item IS NULL, NULL, ahead) AS boundary_pos",
        "boundary_item IS NOT NULL OR coalesce(last_seen_post_id, '') = '' AS boundary_found",
        "hidden AS hidden_posts",
    )


def _load_keys_and_state(
    spark: SparkSession, tables: Tables
) -> tuple[DataFrame, DataFrame]:
    """Materialize the keyed items and the saved page state so that each is parsed only once."""
    results = run_concurrently(
        spark,
        keys=lambda: materialize_keyed_items(tables["post_payloads"]),
        pages=lambda: materialize(
            parse_saved_pages(tables["progress_files"]), "saved-pages"
        ),
    )
    return results["keys"], results["pages"]


def _find_boundaries(keyed_items: DataFrame, saved_pages: DataFrame) -> DataFrame:
    """Return the fetches that have a boundary, with its item ID as `boundary_item`."""
    last_seen_keys = saved_pages.filter("last_seen_post_id <> ''").selectExpr(
        *PAGE_KEY_COLUMNS, "last_seen_post_id AS post_key"
    )
    matched_items = keyed_items.join(last_seen_keys, POST_KEY_COLUMNS, "left_semi")
    return matched_items.groupBy(*FETCH_KEY_COLUMNS).agg(
        *alias_columns(boundary_item="min(item_id)")
    )
