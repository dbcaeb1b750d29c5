"""The latest version of each post and comment, deduplicated from the append-only sheets.

Analyses call `get_latest_posts` and `get_latest_comments` directly. The two jobs persist the same
rows in tables partitioned by week, so that new rows rewrite only the affected partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialmart.functions.partitions import epoch_week_expr
from socialmart.operators.frames import alias_columns, union_all
from socialmart.operators.ranking import get_latest_records
from socialmart.operators.upsert import merge_idempotently
from socialmart.plans.sheets.typed import (
    UNQUOTED_COMMENT_ID,
    union_comments,
    union_posts,
)
from socialmart.sources.schemas import column_names
from socialmart.sources.sinks import MergedTable
from socialmart.sources.tables import InputTables, Tables
from socialmart.workspace import scratch_folder

POST_KEY = ["platform", "post_id"]
COMMENT_KEY = ["platform", "comment_id"]

_POSTS_SCHEMA = """
    platform STRING, post_id BIGINT, sheet_row BIGINT, page STRING, posted_at TIMESTAMP,
    date_key INT, campaign_category STRING, likes BIGINT, shares BIGINT, comments_count BIGINT,
    versions BIGINT, week INT"""
_COMMENTS_SCHEMA = """
    platform STRING, comment_id STRING, sheet_row BIGINT, page STRING, post_id BIGINT,
    commented_at TIMESTAMP, author_username STRING, comment_text STRING, customer_intent STRING,
    comment_likes INT, week INT"""


def get_valid_posts(sheets: Tables) -> DataFrame:
    """Return post rows that have a page and an id, setting negative (hidden) likes to null."""
    posts = union_posts(sheets).filter("page IS NOT NULL AND post_id IS NOT NULL")
    return posts.withColumn("likes", F.expr("if(likes < 0, NULL, likes)"))


def get_valid_comments(sheets: Tables) -> DataFrame:
    """Return comment rows with non-empty text and id, stripping apostrophes from the id."""
    comments = union_comments(sheets).withColumn(
        "comment_id", F.expr(UNQUOTED_COMMENT_ID)
    )
    return comments.filter("comment_id <> '' AND comment_text <> ''")


def get_latest_posts(sheets: Tables) -> DataFrame:
    """Return the latest sheet row for each post."""
    return get_latest_records(get_valid_posts(sheets), POST_KEY, "sheet_row")


def get_latest_comments(sheets: Tables) -> DataFrame:
    """Return the latest sheet row for each comment, ignoring rows with a null page."""
    return get_latest_records(
        get_valid_comments(sheets).filter("page IS NOT NULL"), COMMENT_KEY, "sheet_row"
    )


def with_week_partition(df: DataFrame, timestamp_col: str, schema: str) -> DataFrame:
    """Derive the `week` partition column from `timestamp_col` and select the columns in `schema`."""
    partitioned = df.withColumn(
        "week", F.expr(epoch_week_expr(f"unix_seconds({timestamp_col})"))
    )
    return partitioned.select(*column_names(schema))


def upsert_posts(spark: SparkSession, sheets: Tables, output_dir: str) -> DataFrame:
    """Upsert a batch of post sheet rows into the curated table and return the table.

    Batches may overlap and arrive out of order.
    """
    table = MergedTable(spark, f"{output_dir}/current_posts", _POSTS_SCHEMA, "week")
    posts = get_valid_posts(sheets).withColumn("versions", F.lit(1))
    merge_idempotently(
        table,
        with_week_partition(posts, "posted_at", _POSTS_SCHEMA),
        POST_KEY,
        _merge_versions,
    )
    return table.read().drop("week")


def _merge_versions(*posts: DataFrame) -> DataFrame:
    """Return the latest row for each post, with `versions` summed across all its rows."""
    value_columns = (
        column for column in column_names(_POSTS_SCHEMA) if column not in POST_KEY
    )
    agg_exprs = {column: f"max_by({column}, sheet_row)" for column in value_columns}
    return (
        union_all(posts)
        .groupBy(*POST_KEY)
        .agg(*alias_columns(**agg_exprs | {"versions": "sum(versions)"}))
    )


def upsert_comments(spark: SparkSession, sheets: Tables, output_dir: str) -> DataFrame:
    """Upsert a batch of comment sheet rows into the curated table and return the table."""
    table = MergedTable(
        spark, f"{output_dir}/current_comments", _COMMENTS_SCHEMA, "week"
    )
    comments = get_valid_comments(sheets).filter("page IS NOT NULL")
    merge_idempotently(
        table,
        with_week_partition(comments, "commented_at", _COMMENTS_SCHEMA),
        COMMENT_KEY,
        _deduplicate_comments,
    )
    return table.read().drop("week")


def _deduplicate_comments(*comments: DataFrame) -> DataFrame:
    return get_latest_records(union_all(comments), COMMENT_KEY, "sheet_row")


def current_posts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the post sheets into one table with the latest version of each post."""
    output_dir = output_dir or scratch_folder(spark, "curated")
    return upsert_posts(spark, InputTables(spark, input_dir), output_dir)


def current_comments(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the comment sheets into one table with the latest version of each comment."""
    output_dir = output_dir or scratch_folder(spark, "curated")
    return upsert_comments(spark, InputTables(spark, input_dir), output_dir)
