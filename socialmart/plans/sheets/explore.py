"""Exploration jobs that each cast one sheet, classify it with the extended rules and profile it.

No rows are filtered out. Each job writes its rows to `<output_dir>/<sheet>_labelled` and their
profile to `<output_dir>/<sheet>_profile`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialmart.functions.cells import as_count, as_id, as_time, text_as_count
from socialmart.operators.classify import classify
from socialmart.operators.conversions import convert_columns, in_place_conversions
from socialmart.operators.profile import estimated_profile
from socialmart.plans.sheets.typed import (
    UNQUOTED_COMMENT_ID,
    CAPTION_AND_TAGS,
    POST_TYPE,
)
from socialmart.plans.vocabulary import (
    EXPLORATION_INTENTS,
    FACEBOOK_CAMPAIGNS,
    INSTAGRAM_CAMPAIGNS,
)
from socialmart.sources.sinks import overwrite
from socialmart.sources.tables import InputTables
from socialmart.workspace import scratch_folder


def explore_fb_posts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast Facebook posts, classify them by type (post or reel) and campaign, and profile them."""
    posts = convert_columns(
        InputTables(spark, input_dir)["fb_posts"].withColumn(
            "post_type", F.expr(POST_TYPE)
        ),
        in_place_conversions(as_id, "post_id")
        | in_place_conversions(as_time, "posted_at", "scraped_at")
        | in_place_conversions(as_count, "likes", "shares", "comments_count"),
    )
    labelled_df = classify(posts, "post_text", campaign_category=FACEBOOK_CAMPAIGNS)
    return _write_profile(labelled_df, "fb_posts", output_dir)


def explore_ig_posts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast Instagram posts, classify campaigns by caption and hashtags, and profile the result."""
    posts = convert_columns(
        InputTables(spark, input_dir)["ig_posts"],
        in_place_conversions(as_id, "post_id", "owner_id")
        | in_place_conversions(as_time, "posted_at", "scraped_at")
        | in_place_conversions(
            as_count, "likes", "comments_count", "image_count", "child_posts_count"
        ),
    )
    posts_with_text = posts.withColumn(
        "combined_text", F.expr(f"upper({CAPTION_AND_TAGS})")
    )
    labelled_df = posts_with_text.withColumn(
        "campaign_category", INSTAGRAM_CAMPAIGNS.label("combined_text")
    )
    return _write_profile(labelled_df, "ig_posts", output_dir)


def explore_fb_comments(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast Facebook comments, classify intent (including spam) and profile the result."""
    comments = convert_columns(
        InputTables(spark, input_dir)["fb_comments"].drop("f10"),
        in_place_conversions(as_count, "post_id")
        | in_place_conversions(as_time, "comment_date", "scraped_at")
        | in_place_conversions(text_as_count, "comment_likes"),
    )
    labelled_df = classify(comments, "comment_text", comment_intent=EXPLORATION_INTENTS)
    return _write_profile(labelled_df, "fb_comments", output_dir)


def explore_ig_comments(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and cast Instagram comments, classify intent (including spam) and profile them."""
    sheet_df = InputTables(spark, input_dir)["ig_comments"]
    pruned_df = sheet_df.drop("comment_id_old", "comment_id_new", "f18", "f19", "f20")
    comments = convert_columns(
        pruned_df.withColumn("comment_id", F.expr(UNQUOTED_COMMENT_ID)),
        in_place_conversions(as_id, "post_id", "comment_id", "author_id")
        | in_place_conversions(as_time, "comment_posted_at", "scraped_at")
        | in_place_conversions(as_count, "comment_likes", "replies_count"),
    )
    labelled_df = classify(
        comments, "comment_text", customer_intent=EXPLORATION_INTENTS
    )
    return _write_profile(labelled_df, "ig_comments", output_dir)


def _write_profile(df: DataFrame, sheet_name: str, output_dir: str | None) -> DataFrame:
    output_dir = output_dir or scratch_folder(df.sparkSession, "exploration")
    stored_df = overwrite(df, f"{output_dir}/{sheet_name}_labelled")
    overwrite(
        estimated_profile({sheet_name: stored_df}), f"{output_dir}/{sheet_name}_profile"
    )
    return stored_df
