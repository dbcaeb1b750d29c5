"""Rebuild the raw Instagram comments from the latest payload of each post."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialmart.functions.json_fields import text_or_empty
from socialmart.operators.ranking import get_latest_records
from socialmart.plans.ingest.flatten import (
    select_raw_columns,
    read_ig_threads,
    unnest_ig_comments,
)
from socialmart.sources.schemas import RAW_SCHEMAS
from socialmart.sources.sinks import AppendTable
from socialmart.sources.tables import InputTables
from socialmart.workspace import materialize, scratch_folder

log = logging.getLogger(__name__)

DEFAULT_SITE = "https://ig.example"


def flatten_reloaded_comments(threads: DataFrame, site: str) -> DataFrame:
    """Flatten threads into raw rows, with a URL on `site` and each comment's own author fields."""
    comment_id = text_or_empty("string(item.id)")
    comment_url = F.format_string(
        "%s/p/%s#comment_%s", F.lit(site.rstrip("/")), "post_id", comment_id
    )
    comments = unnest_ig_comments(threads).withColumns(
        {
            "post_item_id": F.col("item_id"),
            "comment_id": comment_id,
            "comment_url": comment_url,
            "author_username": text_or_empty("item.ownerUsername"),
            "author_full_name": text_or_empty(
                "nullif(item.owner.full_name, '')", "item.owner.username"
            ),
            "author_id": text_or_empty("item.owner.id", "item.ownerUsername"),
            "author_profile_pic_url": text_or_empty("item.ownerProfilePicUrl"),
        }
    )
    return select_raw_columns(comments, "ig_comments")


def ig_comments_reload(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    post_ids: Sequence[str] | None = None,
    site: str = DEFAULT_SITE,
) -> DataFrame:
    """Overwrite the raw Instagram comments from the latest payloads of `post_ids` (default: all).

    If those posts have no comments, the table is left unchanged.
    """
    output_dir = output_dir or scratch_folder(spark, "ingest")
    table = AppendTable(spark, f"{output_dir}/ig_comments", RAW_SCHEMAS["ig_comments"])
    threads = read_ig_threads(InputTables(spark, input_dir)["post_payloads"])
    if post_ids is not None:
        threads = threads.filter(F.col("post_id").isin(*post_ids))
    latest_threads = get_latest_records(threads, ["post_id"], "item_id").filter(
        "size(comments) > 0"
    )
    latest_threads = materialize(latest_threads, "threads")

    comments = flatten_reloaded_comments(latest_threads, site)
    if latest_threads.isEmpty():
        log.warning("No comments found; the Instagram comments table is unchanged")
    else:
        # Load 0 precedes every ingest commit, so it is treated as committed regardless of state.
        comments = table.replace(comments, load_id=0)
    detail_columns = comments.drop(
        "post_item_id", "run_no", "platform", "post_id"
    ).columns
    return comments.select("post_id", *detail_columns)
