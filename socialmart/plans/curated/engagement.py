"""Post engagement counts across repeated scrapes: the latest values and their change history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialmart.functions.cells import as_id, as_time
from socialmart.operators.frames import alias_columns
from socialmart.operators.ranking import get_latest_records
from socialmart.operators.running import RunningAggregate, with_running
from socialmart.operators.upsert import merge_into, upsert_by_key
from socialmart.plans.curated.current import (
    POST_KEY,
    with_week_partition,
    get_latest_posts,
)
from socialmart.plans.ingest.flatten import flatten_fb_posts, flatten_ig_posts
from socialmart.plans.sheets.typed import union_posts
from socialmart.sources.sinks import MergedTable
from socialmart.sources.tables import InputTables
from socialmart.workspace import cached, materialize, scratch_folder

_COUNT_COLUMNS = ["likes", "shares", "comments_count"]

# `sheet_row` is the latest sheet row merged for a post, or null if the post was only fetched.
_MERGED_POSTS_SCHEMA = """
    platform STRING, post_id BIGINT, page STRING, likes BIGINT, shares BIGINT,
    comments_count BIGINT, sheet_row BIGINT, week INT"""


def parse_fetched_posts(items: DataFrame) -> DataFrame:
    """Parse landed posts and their counts for both platforms, keeping those with a numeric id."""
    facebook = flatten_fb_posts(items).drop("post_text")
    instagram = flatten_ig_posts(items).withColumn("shares", F.expr("0L"))
    posts = facebook.union(instagram.select(*facebook.columns))
    typed = posts.withColumns(
        {"post_id": as_id("post_id"), "posted_at": as_time("posted_at")}
    )
    return typed.filter("post_id IS NOT NULL")


def upsert_sheet_posts(table: MergedTable, posts: DataFrame) -> None:
    """Upsert the `posts` that are new or supersede an earlier sheet row or a fetch-only row."""
    existing = table.read().selectExpr(
        *POST_KEY, "sheet_row AS stored_row", "week AS stored_week"
    )
    newer = posts.join(existing, POST_KEY, "left").filter(
        "coalesce(sheet_row > stored_row, true)"
    )
    with cached(newer):
        changes = newer.select(*posts.columns)
        previous_partitions = newer.selectExpr("stored_week AS week")
        merge_into(table, changes, upsert_by_key(*POST_KEY), previous_partitions)


def merge_counts(table: MergedTable, fetched: DataFrame) -> DataFrame:
    """Merge one fetched row per post into `table`, and return the `action` taken for each.

    An existing post keeps its page. It also keeps its likes if the fetched count is hidden.
    """
    existing = table.read().selectExpr(*POST_KEY, "struct(*) AS old")
    merged = fetched.join(existing, POST_KEY, "left").withColumns(
        {
            "page": F.expr("coalesce(old.page, page)"),
            "sheet_row": F.col("old.sheet_row"),
            "week": F.expr("coalesce(old.week, week)"),
            "likes": F.expr("if(likes < 0, old.likes, likes)"),
        }
    )
    counts_unchanged = " AND ".join(
        f"{column} <=> old.{column}" for column in _COUNT_COLUMNS
    )
    audit_columns = alias_columns(
        action=f"""CASE WHEN old IS NULL THEN 'inserted'
                        WHEN {counts_unchanged} THEN 'unchanged' ELSE 'updated' END""",
        likes_gained="likes - old.likes",
    )
    actions = materialize(
        merged.select(*fetched.columns, *audit_columns), "merge-actions"
    )
    changes = actions.filter("action <> 'unchanged'").select(*fetched.columns)
    merge_into(table, changes, upsert_by_key(*POST_KEY))
    return actions.select(*POST_KEY, "action", "likes_gained")


def posts_merge_fetched(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert landed posts into the curated table, inserting new posts and updating existing counts.

    Every run first merges new sheet rows. Returns the table with the merge action applied to
    each post.
    """
    output_dir = output_dir or scratch_folder(spark, "curated")
    tables = InputTables(spark, input_dir)
    table = MergedTable(
        spark, f"{output_dir}/merged_posts", _MERGED_POSTS_SCHEMA, "week"
    )
    upsert_sheet_posts(
        table,
        with_week_partition(
            get_latest_posts(tables), "posted_at", _MERGED_POSTS_SCHEMA
        ),
    )

    fetched = get_latest_records(
        parse_fetched_posts(tables["post_payloads"]), POST_KEY, "run_no", "item_id"
    )
    fetched = fetched.withColumn("sheet_row", F.expr("bigint(NULL)"))
    actions = merge_counts(
        table, with_week_partition(fetched, "posted_at", _MERGED_POSTS_SCHEMA)
    )
    return (
        table.read()
        .join(actions, POST_KEY, "left")
        .selectExpr(
            *POST_KEY,
            "page",
            *_COUNT_COLUMNS,
            "coalesce(action, 'kept') AS action",
            "if(action IS NULL AND likes IS NOT NULL, 0, likes_gained) AS likes_gained",
        )
    )


def build_engagement_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of engagement counts from one snapshot per post and `second`."""
    counts = snapshots.selectExpr(
        *POST_KEY, "second", f"struct({', '.join(_COUNT_COLUMNS)}) AS counts"
    )
    with_previous = with_running(
        counts,
        POST_KEY,
        "second",
        previous=RunningAggregate("max", "struct(second, counts)", "before"),
    )
    changes = with_previous.filter("NOT counts <=> previous.counts").drop("previous")
    versions = with_running(
        changes,
        POST_KEY,
        "second",
        earlier=RunningAggregate("sum", "1", "before"),
        next_change=RunningAggregate("min", "second", "after"),
    )
    return versions.selectExpr(
        *POST_KEY,
        "int(earlier + 1) AS version_no",
        "counts.*",
        "timestamp_seconds(second) AS valid_from",
        "timestamp_seconds(next_change) AS valid_to",
    )


def post_engagement_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Turn the repeated scrapes of each post into versions of its counts, with validity periods."""
    tables = InputTables(spark, input_dir)
    snapshot_columns = [
        *POST_KEY,
        "unix_seconds(scraped_at) AS second",
        *_COUNT_COLUMNS,
    ]
    # Break ties within a second by preferring payloads over sheet rows, then the later row.
    sheet_scrapes = union_posts(tables).selectExpr(
        *snapshot_columns, "false AS landed", "sheet_row AS arrival"
    )
    landed_scrapes = parse_fetched_posts(tables["post_payloads"]).selectExpr(
        *snapshot_columns, "true", "item_id"
    )
    scrapes = sheet_scrapes.union(landed_scrapes).filter(
        "post_id IS NOT NULL AND second IS NOT NULL"
    )
    snapshots = get_latest_records(scrapes, [*POST_KEY, "second"], "landed", "arrival")
    return build_engagement_history(
        materialize(snapshots.drop("landed", "arrival"), "snapshots")
    )
