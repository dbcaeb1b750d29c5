"""Conform both platforms' sheets to the common typed schema used by most downstream jobs."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from socialmart.functions.cells import (
    as_count,
    as_date_key,
    as_id,
    as_time,
    text_as_count,
)
from socialmart.operators.classify import classify
from socialmart.operators.conversions import (
    Conversion,
    convert_columns,
    count_failures,
    in_place_conversions,
)
from socialmart.operators.frames import union_all
from socialmart.plans.vocabulary import STAR_CAMPAIGNS, STAR_INTENTS
from socialmart.sources.schemas import (
    COMMENT_SHEETS,
    FACEBOOK,
    INSTAGRAM,
    POST_SHEETS,
    SHEETS,
)
from socialmart.sources.tables import InputTables, Tables

log = logging.getLogger(__name__)

COMMENT_ID_LENGTH = 100

# Input text for classifying Instagram posts.
CAPTION_AND_TAGS = "concat(coalesce(caption, ''), ' ', coalesce(hashtags, ''))"

# Facebook exposes the post type only through the URL.
POST_TYPE = """
    CASE WHEN contains(lower(post_url), 'post') THEN 'post'
         WHEN contains(lower(post_url), 'reel') THEN 'reel' END"""

# Editors prefix long IDs with an apostrophe to stop the spreadsheet from rounding them.
UNQUOTED_COMMENT_ID = r"replace(comment_id, '\'', '')"

# The scraper writes 'Unknown' when the author name is missing.
HAS_AUTHOR = "author_username NOT IN ('', 'unknown')"

_POST_CONVERSIONS = {
    **in_place_conversions(as_id, "post_id"),
    **in_place_conversions(as_time, "posted_at", "scraped_at"),
    **in_place_conversions(as_count, "likes", "comments_count"),
    "date_key": Conversion("posted_at", as_date_key),
}

CONVERSIONS = {
    "fb_posts": {**_POST_CONVERSIONS, **in_place_conversions(as_count, "shares")},
    "ig_posts": _POST_CONVERSIONS,
    "fb_comments": {
        **in_place_conversions(as_count, "post_id"),
        **in_place_conversions(as_time, "scraped_at"),
        **in_place_conversions(
            lambda column: text_as_count(column).try_cast("int"), "comment_likes"
        ),
        "commented_at": Conversion("comment_date", as_time),
        "date_key": Conversion("comment_date", as_date_key),
    },
    "ig_comments": {
        **in_place_conversions(as_id, "post_id"),
        **in_place_conversions(as_time, "scraped_at"),
        **in_place_conversions(
            lambda column: as_count(column).try_cast("int"), "comment_likes"
        ),
        "commented_at": Conversion("comment_posted_at", as_time),
        "date_key": Conversion("comment_posted_at", as_date_key),
    },
}

POST_COLUMNS = [
    "sheet_row",
    "page",
    "post_id",
    "posted_at",
    "date_key",
    "likes",
    "shares",
    "comments_count",
    "scraped_at",
]
COMMENT_COLUMNS = [
    "sheet_row",
    "page",
    "comment_id",
    "post_id",
    "commented_at",
    "date_key",
    "author_username",
    "comment_text",
    "comment_likes",
    "scraped_at",
]


def union_posts(sheets: Tables) -> DataFrame:
    """Cast and union all rows of both post sheets, adding `campaign_category`.

    The result also has `POST_COLUMNS`, `platform`, `body`, `hashtags`, `post_format` and `text`
    (the classification input). Spark prunes any columns the caller doesn't use. Supports
    streaming DataFrames.
    """
    facebook_df = _cast_sheet(
        sheets,
        "fb_posts",
        POST_COLUMNS,
        platform=f"'{FACEBOOK}'",
        body="post_text",
        text="coalesce(post_text, '')",
        hashtags="CAST(NULL AS STRING)",
        post_format=f"coalesce({POST_TYPE}, 'unknown')",
    )
    instagram_df = _cast_sheet(
        sheets,
        "ig_posts",
        POST_COLUMNS,
        platform=f"'{INSTAGRAM}'",
        shares="0L",
        body="caption",
        text=CAPTION_AND_TAGS,
        hashtags="hashtags",
        post_format="coalesce(lower(nullif(media_type, '')), 'unknown')",
    )
    return classify(
        facebook_df.unionByName(instagram_df), "text", campaign_category=STAR_CAMPAIGNS
    )


def typed_fb_comments(sheet_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Cast the Facebook comment sheet to the common schema, keeping any `passthrough_columns`."""
    return _cast_sheet(
        {"fb_comments": sheet_df},
        "fb_comments",
        [*COMMENT_COLUMNS, *passthrough_columns],
        platform=f"'{FACEBOOK}'",
        comment_id=f"left(comment_id_treated, {COMMENT_ID_LENGTH})",
        author_username="lower(comment_author)",
        comment_likes="coalesce(comment_likes, 0)",
        date_cell="comment_date",
    )


def with_intents(comments: DataFrame) -> DataFrame:
    """Add `customer_intent` to each comment using the star schema's keyword rules."""
    return classify(comments, "comment_text", customer_intent=STAR_INTENTS)


def union_comments(sheets: Tables) -> DataFrame:
    """Cast and union all rows of both comment sheets, adding `customer_intent`.

    The result also has `COMMENT_COLUMNS`, `platform` and `date_cell` (the raw date value).
    Supports streaming DataFrames.
    """
    instagram_df = _cast_sheet(
        sheets,
        "ig_comments",
        COMMENT_COLUMNS,
        platform=f"'{INSTAGRAM}'",
        comment_id=f"left(comment_id, {COMMENT_ID_LENGTH})",
        author_username="lower(author_username)",
        comment_likes="coalesce(comment_likes, 0)",
        date_cell="comment_posted_at",
    )
    return with_intents(
        typed_fb_comments(sheets["fb_comments"]).unionByName(instagram_df)
    )


def _cast_sheet(
    sheets: Tables, sheet_name: str, columns: Iterable[str], **derived_columns: str
) -> DataFrame:
    """Cast a sheet and select `columns`, extended or overridden by the SQL in `derived_columns`."""
    expressions = {column: column for column in columns} | derived_columns
    typed_df = convert_columns(sheets[sheet_name], CONVERSIONS[sheet_name])
    return typed_df.selectExpr(
        *(f"{sql} AS {column}" for column, sql in expressions.items())
    )


def count_conversion_failures(
    sheets: Tables, sheet_names: Iterable[str] = SHEETS
) -> DataFrame:
    """Count populated values and conversion failures for each typed column of the given sheets."""
    return union_all(
        count_failures(sheets[name], CONVERSIONS[name]).selectExpr(
            f"'{name}' AS sheet", "*"
        )
        for name in sheet_names
    )


def log_conversion_failures(failures: DataFrame) -> None:
    """Log a warning for each column with failures in a `count_conversion_failures` result."""
    for sheet_name, column, populated_count, failed_count in failures.filter(
        "failed > 0"
    ).collect():
        log.warning(
            "%s.%s: %d of %d filled cells did not convert",
            sheet_name,
            column,
            failed_count,
            populated_count,
        )


def typed_posts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union both post sheets into the common schema and log conversion failures."""
    sheets = InputTables(spark, input_dir)
    log_conversion_failures(count_conversion_failures(sheets, POST_SHEETS))
    return union_posts(sheets).select("platform", *POST_COLUMNS)


def typed_comments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union both comment sheets into the common schema, cleaning likes and lowercasing authors."""
    sheets = InputTables(spark, input_dir)
    log_conversion_failures(count_conversion_failures(sheets, COMMENT_SHEETS))
    return union_comments(sheets).select("platform", *COMMENT_COLUMNS)


def conversion_failures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the populated values that fail conversion in each typed column of the four sheets."""
    return count_conversion_failures(InputTables(spark, input_dir))


def campaign_star(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify every post row by campaign using the star schema's keyword rules."""
    posts = union_posts(InputTables(spark, input_dir))
    return posts.select("platform", "sheet_row", "campaign_category")


def intent_star(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify every comment row by customer intent using the star schema's keyword rules."""
    comments = union_comments(InputTables(spark, input_dir))
    return comments.select("platform", "sheet_row", "customer_intent")
