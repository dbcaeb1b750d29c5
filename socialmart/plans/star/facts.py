"""Build the star schema's post and comment tables, and quarantine the excluded sheet rows.

Duplicate rows and invalid keys are retained so that the constraint checks can report them.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialmart.operators.frames import union_all
from socialmart.operators.ranking import top_n_per_group
from socialmart.plans.sheets.typed import union_comments, union_posts
from socialmart.plans.star.dimensions import (
    build_brand_dimension,
    build_campaign_dimension,
)
from socialmart.sources.sinks import overwrite
from socialmart.sources.tables import InputTables, Tables
from socialmart.workspace import materialize, run_concurrently, scratch_folder

FACT_POSTS_COLUMNS = [
    "post_id",
    "brand_id",
    "campaign_id",
    "date_key",
    "likes",
    "shares",
    "comments_count",
    "platform",
]
DIM_COMMENTS_COLUMNS = [
    "comment_id",
    "post_id",
    "date_key",
    "author_username",
    "customer_intent",
    "comment_likes",
    "platform",
]

PREVIEW_ROWS = 5

# The star schema includes only comments with non-empty text and a non-null raw date.
STAR_COMMENT_FILTER = "comment_text <> '' AND date_cell IS NOT NULL"

_NO_BRAND = "CASE WHEN page IS NULL THEN 'no_brand' END"
_NO_TEXT_OR_DATE = """
    CASE WHEN comment_text IS NULL OR comment_text = '' THEN 'no_text'
         WHEN {} IS NULL THEN 'no_date' END"""
_DROP_REASONS = {
    "fb_posts": _NO_BRAND,
    "ig_posts": _NO_BRAND,
    "fb_comments": _NO_TEXT_OR_DATE.format("comment_date"),
    "ig_comments": _NO_TEXT_OR_DATE.format("comment_posted_at"),
}


def select_denormalized_facts(posts: DataFrame) -> DataFrame:
    """Select posts with a brand, keeping the natural keys `brand_name` and `campaign_category`."""
    return posts.filter("page IS NOT NULL").withColumnRenamed("page", "brand_name")


def build_post_tables(sheets: Tables) -> dict[str, DataFrame]:
    """Build the brand and campaign dimensions, and the fact table with their keys and `sheet_row`.

    Posts are cast and classified once, then materialized as a narrow source table for all three.
    The brand dimension grows with the data, so Spark decides whether to broadcast it based on its
    measured size.
    """
    source_columns = [
        column
        for column in FACT_POSTS_COLUMNS
        if column not in ("brand_id", "campaign_id")
    ]
    projected_df = union_posts(sheets).select(
        "sheet_row", "page", "campaign_category", *source_columns
    )
    posts = materialize(projected_df, "labelled-posts")
    brands = build_brand_dimension(posts)
    campaigns = build_campaign_dimension(posts)
    facts = select_denormalized_facts(posts).join(brands, "brand_name")
    facts = facts.join(F.broadcast(campaigns), "campaign_category")
    return {
        "dim_brand": brands,
        "dim_campaign": campaigns,
        "fact_posts": facts.select(*FACT_POSTS_COLUMNS, "sheet_row"),
    }


def filter_star_comments(comments: DataFrame) -> DataFrame:
    """Keep comments with non-empty text and a non-null raw date."""
    return comments.filter(STAR_COMMENT_FILTER)


def preview(df: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first `rows` rows, sorted by all columns for a deterministic result."""
    return df.orderBy(*map(F.asc_nulls_last, df.columns)).limit(rows)


def fact_posts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the post fact table, with brand, campaign and date keys and engagement counts."""
    return build_post_tables(InputTables(spark, input_dir))["fact_posts"].drop(
        "sheet_row"
    )


def dim_comments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the comment dimension, which stores each comment's intent instead of its text."""
    comments = union_comments(InputTables(spark, input_dir))
    return filter_star_comments(comments).select(*DIM_COMMENTS_COLUMNS)


def preview_fact(
    spark: SparkSession, input_dir: str, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first rows of the post fact table to spot-check a load."""
    return preview(fact_posts(spark, input_dir), rows)


def preview_comments(
    spark: SparkSession, input_dir: str, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return a deterministic sample of `dim_comments` from both platforms to spot-check a load.

    Rows are sampled by a hash of their values, since sorting by the values would put blanks first.
    """
    row_hash = F.md5(F.concat_ws("|", *DIM_COMMENTS_COLUMNS))
    comments = dim_comments(spark, input_dir).withColumn("draw", row_hash)
    interleaved_df = top_n_per_group(comments, ["platform"], "draw", rows).orderBy(
        "place", "platform"
    )
    return interleaved_df.limit(rows).select(*DIM_COMMENTS_COLUMNS)


def star_dropped_rows(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the sheet rows excluded from the star schema and quarantine the full records."""
    output_dir = output_dir or scratch_folder(spark, "dropped-rows")
    sheets = InputTables(spark, input_dir)

    def quarantine_rows(name: str) -> DataFrame:
        flagged_df = sheets[name].withColumn("reason", F.expr(_DROP_REASONS[name]))
        quarantined_df = overwrite(
            flagged_df.filter("reason IS NOT NULL"), f"{output_dir}/quarantine/{name}"
        )
        return quarantined_df.selectExpr(
            f"'{name}' AS sheet", "sheet_row", "page", "reason"
        )

    write_tasks = {name: partial(quarantine_rows, name) for name in _DROP_REASONS}
    return union_all(run_concurrently(spark, **write_tasks).values())
