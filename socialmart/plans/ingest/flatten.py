"""Flattening of landed JSON payloads into rows for the four raw tables.

Every parseable item yields a row, even error items and duplicates; `inspection` flags bad records.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialmart.functions.json_fields import (
    count_or_zero,
    first_non_empty,
    flag_or_false,
    text_or_empty,
)
from socialmart.operators.frames import join_lookup, alias_columns
from socialmart.sources.json_objects import parse_objects, parse_valid_objects
from socialmart.sources.schemas import (
    FACEBOOK,
    INSTAGRAM,
    PAYLOAD_FIELDS,
    RAW_SCHEMAS,
    column_names,
)
from socialmart.sources.tables import InputTables

# Maximum text length in the raw tables, in characters.
FACEBOOK_TEXT_LENGTH = 500
INSTAGRAM_TEXT_LENGTH = 1000

UNKNOWN_AUTHOR = "Unknown"

_ITEM_COLUMNS = ["item_id", "run_no", "platform", "page"]


def flatten_fb_posts(items: DataFrame) -> DataFrame:
    """Flatten each parseable Facebook item into a raw post row."""
    facebook = items.filter(f"platform = '{FACEBOOK}'")
    return parse_valid_objects(facebook, "payload", PAYLOAD_FIELDS["fb_post"]).select(
        *_ITEM_COLUMNS,
        *alias_columns(
            post_url=first_non_empty("url"),
            post_id=first_non_empty("postId", "id"),
            posted_at=first_non_empty("time", "timestamp"),
            post_text=first_non_empty("text").substr(1, FACEBOOK_TEXT_LENGTH),
            likes=count_or_zero("item.likes"),
            shares=count_or_zero("item.shares"),
            comments_count=count_or_zero("item.comments"),
            scraped_at="fetched_at",
        ),
    )


def read_fb_comments(comment_items: DataFrame) -> DataFrame:
    """Parse Facebook comment payloads into columns, dropping unparseable items."""
    return parse_valid_objects(
        comment_items, "payload", PAYLOAD_FIELDS["fb_comment"]
    ).select(
        *comment_items.drop("payload", "fetched_at").columns,
        *alias_columns(
            comment_id=first_non_empty("commentId", "id"),
            comment_author=first_non_empty(
                "profileName", "author", default=UNKNOWN_AUTHOR
            ),
            comment_date=first_non_empty("date"),
            comment_text=first_non_empty("text").substr(1, FACEBOOK_TEXT_LENGTH),
            comment_likes=first_non_empty("likesCount", "likes", default="0"),
            scraped_at="fetched_at",
        ),
    )


def flatten_fb_comments(posts: DataFrame, comment_items: DataFrame) -> DataFrame:
    """Build raw comment rows by joining parseable comment items to raw posts on run and URL."""
    parent_posts = posts.filter("post_url <> ''").selectExpr(
        "item_id AS post_item_id", "run_no", "platform", "page", "post_id", "post_url"
    )
    # Parse only matched comments. The lookup join spreads skewed keys (giveaway posts) across tasks.
    matched = join_lookup(comment_items, parent_posts, ["run_no", "post_url"])
    return select_raw_columns(read_fb_comments(matched), "fb_comments")


def flatten_ig_posts(items: DataFrame) -> DataFrame:
    """Flatten each parseable Instagram item into a raw post row, concatenating or counting arrays."""
    instagram = items.filter(f"platform = '{INSTAGRAM}'")
    return parse_valid_objects(instagram, "payload", PAYLOAD_FIELDS["ig_post"]).select(
        *_ITEM_COLUMNS,
        *alias_columns(
            post_id=text_or_empty("item.id"),
            post_url=text_or_empty("item.url"),
            short_code=text_or_empty("item.shortCode"),
            media_type=text_or_empty("item.type"),
            caption=text_or_empty(f"left(item.caption, {INSTAGRAM_TEXT_LENGTH})"),
            hashtags=text_or_empty("array_join(item.hashtags, ', ')"),
            mentions=text_or_empty("array_join(item.mentions, ', ')"),
            posted_at=text_or_empty("item.timestamp"),
            likes=count_or_zero("item.likesCount"),
            comments_count=count_or_zero("item.commentsCount"),
            owner_name=text_or_empty("item.ownerFullName"),
            owner_username=text_or_empty("item.ownerUsername"),
            owner_id=text_or_empty("item.ownerId"),
            image_count=count_or_zero("array_size(item.images)"),
            first_image_url=text_or_empty("get(item.images, 0)"),
            comments_disabled=flag_or_false("item.isCommentsDisabled"),
            child_posts_count=count_or_zero("array_size(item.childPosts)"),
            first_comment=text_or_empty("item.firstComment"),
            scraped_at="fetched_at",
        ),
    )


def read_ig_threads(items: DataFrame) -> DataFrame:
    """Return parseable Instagram items that have an id, leaving their nested `comments` unparsed."""
    instagram = items.filter(f"platform = '{INSTAGRAM}'")
    posts = parse_valid_objects(instagram, "payload", PAYLOAD_FIELDS["ig_thread"])
    return posts.filter("item.id <> ''").select(
        *_ITEM_COLUMNS,
        *alias_columns(
            post_id="item.id",
            post_url=text_or_empty("item.url"),
            comments="item.latestComments",
            scraped_at="fetched_at",
        ),
    )


def unnest_ig_comments(threads: DataFrame) -> DataFrame:
    """Explode nested comments into rows with the parsed `item` and the columns common to all loads."""
    exploded = threads.selectExpr("*", "posexplode(comments) AS (idx, comment)").drop(
        "comments"
    )
    return parse_objects(exploded, "comment", PAYLOAD_FIELDS["ig_comment"]).withColumns(
        {
            "comment_text": text_or_empty(f"left(item.text, {INSTAGRAM_TEXT_LENGTH})"),
            "author_fbid": text_or_empty("item.owner.fbid_v2"),
            "is_verified": flag_or_false("item.owner.is_verified"),
            "is_private": flag_or_false("item.owner.is_private"),
            "comment_likes": count_or_zero("item.likesCount"),
            "replies_count": count_or_zero("item.repliesCount"),
            "comment_posted_at": text_or_empty("item.timestamp"),
        }
    )


def flatten_ig_comments(items: DataFrame) -> DataFrame:
    """Build a raw comment row for each comment nested in an Instagram post with an id and a URL.

    A comment without an id field gets a fallback id derived from its post id and position.
    """
    comments = unnest_ig_comments(read_ig_threads(items).filter("post_url <> ''"))
    fallback_id = "if(item.id IS NULL, concat(post_id, '_comment_', idx), NULL)"
    flattened = comments.withColumns(
        {
            "post_item_id": F.col("item_id"),
            "comment_id": text_or_empty(fallback_id, "string(item.id)"),
            "comment_url": text_or_empty("item.commentUrl"),
            "author_username": text_or_empty(
                "nullif(item.owner.username, '')",
                "item.ownerUsername",
                f"'{UNKNOWN_AUTHOR}'",
            ),
            "author_full_name": text_or_empty("item.owner.full_name"),
            "author_id": text_or_empty("item.owner.id", "item.ownerId"),
            "author_profile_pic_url": text_or_empty(
                "nullif(item.owner.profile_pic_url, '')", "item.ownerProfilePicUrl"
            ),
        }
    )
    return select_raw_columns(flattened, "ig_comments")


def select_raw_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Select the columns of the raw table `table_name`, in schema order."""
    return df.select(*column_names(RAW_SCHEMAS[table_name]))


def flatten_items(items: DataFrame, comment_items: DataFrame) -> dict[str, DataFrame]:
    """Flatten the post `items` and their comments into one DataFrame per raw table."""
    fb_posts = flatten_fb_posts(items)
    return {
        "fb_posts": fb_posts,
        "ig_posts": flatten_ig_posts(items),
        "fb_comments": flatten_fb_comments(fb_posts, comment_items),
        "ig_comments": flatten_ig_comments(items),
    }


def ingest_fb_posts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flatten all landed Facebook posts into raw rows."""
    return flatten_fb_posts(InputTables(spark, input_dir)["post_payloads"])


def ingest_fb_comments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flatten all landed Facebook comments into raw rows that include their post's page and id."""
    tables = InputTables(spark, input_dir)
    posts = flatten_fb_posts(tables["post_payloads"])
    return flatten_fb_comments(posts, tables["comment_payloads"]).drop("run_no")


def ingest_ig_posts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flatten all landed Instagram posts into raw rows."""
    return flatten_ig_posts(InputTables(spark, input_dir)["post_payloads"])


def ingest_ig_comments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Unnest the comments embedded in all landed Instagram posts into raw rows."""
    return flatten_ig_comments(InputTables(spark, input_dir)["post_payloads"]).drop(
        "run_no"
    )
