"""Resumable backfill of Facebook comments for posts that are already stored."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialmart.functions.cells import format_utc_timestamp
from socialmart.functions.json_fields import first_non_empty
from socialmart.operators.frames import join_lookup, alias_columns
from socialmart.operators.running import with_position
from socialmart.plans.ingest.flatten import UNKNOWN_AUTHOR
from socialmart.plans.ingest.store import IngestStore, with_added_comments
from socialmart.sources.json_objects import parse_valid_objects
from socialmart.sources.schemas import FACEBOOK, PAYLOAD_FIELDS
from socialmart.sources.tables import InputTables
from socialmart.workspace import materialize, run_concurrently

# Default number of stored posts to skip per page because their comments are already loaded.
DEFAULT_OFFSET = 33


def get_remaining_posts(
    sheet: DataFrame, pages: Sequence[str] | None, offset: int
) -> DataFrame:
    """Return the Facebook post sheet rows after each page's first `offset` rows."""
    filtered = sheet.filter(
        F.col("page").isNotNull() if pages is None else F.col("page").isin(*pages)
    )
    posts = filtered.selectExpr(
        "sheet_row", "page", "coalesce(post_id, '') AS post_id", "post_url"
    )
    return (
        with_position(posts, ["page"], "sheet_row", "pos")
        .filter(f"pos >= {offset}")
        .drop("pos")
    )


def build_backfill_rows(posts: DataFrame, comment_items: DataFrame) -> DataFrame:
    """Build raw comment rows, with untruncated text, from the latest run for each post URL.

    A missing comment id is derived from the post id and the comment's position. A missing date
    defaults to the fetch time.
    """
    source_date = first_non_empty("date", "timestamp", default=None)
    comments = parse_valid_objects(
        comment_items, "payload", PAYLOAD_FIELDS["fb_comment"]
    ).select(
        "item_id",
        "run_no",
        "post_url",
        *alias_columns(
            comment_id=first_non_empty("commentId", "id", default=None),
            comment_author=first_non_empty(
                "profileName", "author", default=UNKNOWN_AUTHOR
            ),
            comment_date=F.coalesce(source_date, format_utc_timestamp("fetched_at")),
            comment_text=first_non_empty("text"),
            comment_likes=first_non_empty("likesCount", default="0"),
            scraped_at="fetched_at",
        ),
    )
    latest_runs = comment_items.groupBy("post_url").agg(
        *alias_columns(run_no="max(run_no)")
    )
    latest_comments = materialize(
        join_lookup(comments, latest_runs, ["post_url", "run_no"]), "comments"
    )
    indexed = with_position(latest_comments, ["post_url"], "item_id", "idx")
    fallback_id = "concat_ws('_', nullif(post_id, ''), 'comment', idx)"
    return join_lookup(indexed, posts, ["post_url"]).withColumns(
        {
            "idx": F.expr("int(idx)"),
            "comment_id": F.expr(f"coalesce(comment_id, {fallback_id})"),
            "platform": F.lit(FACEBOOK),
            "post_item_id": F.expr("bigint(NULL)"),
        }
    )


def resume_comment_backfill(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    pages: Sequence[str] | None = None,
    offset: int = DEFAULT_OFFSET,
) -> DataFrame:
    """Backfill comments for stored Facebook posts, skipping each page's first `offset` posts.

    The state tracks which sheet rows were backfilled from which run, so a restart, even with
    different `pages` or a lower `offset`, appends and counts only the missing rows. Returns the
    comments of all selected posts, including those appended by earlier runs.
    """
    tables = InputTables(spark, input_dir)
    posts = get_remaining_posts(tables["fb_posts"], pages, offset)
    results = run_concurrently(
        spark,
        store=lambda: IngestStore.open(spark, tables, output_dir, state_dir),
        rows=lambda: materialize(
            build_backfill_rows(posts, tables["comment_payloads"]), "backfill"
        ),
    )
    _append_missing(results["store"], results["rows"])
    return results["rows"].select(
        "sheet_row",
        "idx",
        "page",
        "post_id",
        "comment_id",
        "comment_author",
        "comment_date",
        "comment_text",
        "comment_likes",
    )


def _append_missing(store: IngestStore, comments: DataFrame) -> None:
    join_keys = ["sheet_row", "run_no"]
    missing = comments.join(store.read("backfilled_posts"), join_keys, "left_anti")
    if missing.isEmpty():
        return
    staged = store.stage(
        {
            "fb_comments": missing,
            "backfilled_posts": missing.select(*join_keys).distinct(),
        }
    )
    store.commit(with_added_comments(store.pages(), staged["fb_comments"]))
