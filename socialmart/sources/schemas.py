"""Schema definitions for the input tables, their JSON payloads and the derived raw tables."""

FACEBOOK = "Facebook"
INSTAGRAM = "Instagram"
PLATFORMS = (FACEBOOK, INSTAGRAM)

POST_SHEETS = ("fb_posts", "ig_posts")
COMMENT_SHEETS = ("fb_comments", "ig_comments")
SHEETS = POST_SHEETS + COMMENT_SHEETS
PAYLOAD_TABLES = ("post_payloads", "comment_payloads")

INPUT_SCHEMAS = {
    "fb_posts": """
        sheet_row BIGINT, platform STRING, page STRING, post_url STRING, post_id STRING,
        posted_at STRING, post_text STRING, likes DOUBLE, shares DOUBLE, comments_count DOUBLE,
        scraped_at STRING""",
    "ig_posts": """
        sheet_row BIGINT, platform STRING, page STRING, post_id STRING, post_url STRING,
        short_code STRING, media_type STRING, caption STRING, hashtags STRING, mentions STRING,
        posted_at STRING, likes DOUBLE, comments_count DOUBLE, owner_name STRING,
        owner_username STRING, owner_id STRING, image_count DOUBLE, first_image_url STRING,
        comments_disabled BOOLEAN, child_posts_count DOUBLE, first_comment STRING,
        scraped_at STRING""",
    "fb_comments": """
        sheet_row BIGINT, platform STRING, page STRING, post_id DOUBLE, comment_id_treated STRING,
        comment_author STRING, comment_date STRING, comment_text STRING, comment_likes STRING,
        scraped_at STRING, f10 STRING""",
    "ig_comments": """
        sheet_row BIGINT, platform STRING, page STRING, post_id STRING, post_url STRING,
        comment_id STRING, comment_id_old STRING, comment_id_new STRING, comment_text STRING,
        author_username STRING, author_id STRING, author_profile_pic_url STRING,
        is_verified BOOLEAN, is_private BOOLEAN, comment_likes DOUBLE, replies_count DOUBLE,
        comment_posted_at STRING, scraped_at STRING, f18 DOUBLE, f19 DOUBLE, f20 DOUBLE""",
    "post_payloads": """
        item_id BIGINT, run_no BIGINT, platform STRING, page STRING, fetched_at TIMESTAMP,
        payload STRING""",
    "comment_payloads": """
        item_id BIGINT, run_no BIGINT, post_url STRING, fetched_at TIMESTAMP, payload STRING""",
    "progress_files": "file_id BIGINT, body STRING",
    "page_targets": "platform STRING, page STRING, page_url STRING",
    "intent_labels": "label_id BIGINT, platform STRING, comment_id STRING, intent STRING",
    "competitors": """
        company STRING, website_url STRING, linkedin_url STRING, fb_page STRING, ig_handle STRING,
        yt_channel_url STRING, tiktok_handle STRING, search_term STRING""",
    "topic_rules": "rule_id BIGINT, rule_set STRING, priority INT, topic STRING, keyword STRING",
}

# Payload fields to parse. STRING accepts any JSON value and preserves numeric precision.
# VARIANT distinguishes a missing field from an explicit null.
PAYLOAD_FIELDS = {
    "fb_post": """
        url STRING, postId STRING, id STRING, time STRING, timestamp STRING, text STRING,
        likes BIGINT, shares BIGINT, comments BIGINT""",
    "fb_comment": """
        commentId STRING, id STRING, profileName STRING, author STRING, date STRING,
        timestamp STRING, text STRING, likesCount STRING, likes STRING""",
    "ig_post": """
        id STRING, url STRING, shortCode STRING, type STRING, caption STRING,
        hashtags ARRAY<STRING>, mentions ARRAY<STRING>, timestamp STRING, likesCount BIGINT,
        commentsCount BIGINT, ownerFullName STRING, ownerUsername STRING, ownerId STRING,
        images ARRAY<STRING>, isCommentsDisabled BOOLEAN, childPosts ARRAY<STRING>,
        firstComment STRING""",
    "ig_thread": "id STRING, url STRING, latestComments ARRAY<STRING>",
    "ig_comment": """
        id VARIANT, text STRING, commentUrl STRING, timestamp STRING, ownerUsername STRING,
        ownerId STRING, ownerProfilePicUrl STRING, likesCount BIGINT, repliesCount BIGINT,
        owner STRUCT<id STRING, username STRING, full_name STRING, fbid_v2 STRING,
                     profile_pic_url STRING, is_verified BOOLEAN, is_private BOOLEAN>""",
    "post_identity": "postId STRING, id STRING, shortCode STRING, url STRING, error STRING",
    "progress_file": "facebook_pages MAP<STRING, STRING>, instagram_pages MAP<STRING, STRING>",
    "progress_record": """
        completed BOOLEAN, posts_scraped BIGINT, comments_scraped BIGINT, last_seen_post_id STRING,
        scraped_post_ids ARRAY<STRING>, last_scraped_at STRING""",
}

RAW_SCHEMAS = {
    "fb_posts": """
        item_id BIGINT, run_no BIGINT, platform STRING, page STRING, post_url STRING,
        post_id STRING, posted_at STRING, post_text STRING, likes BIGINT, shares BIGINT,
        comments_count BIGINT, scraped_at TIMESTAMP""",
    "ig_posts": """
        item_id BIGINT, run_no BIGINT, platform STRING, page STRING, post_id STRING,
        post_url STRING, short_code STRING, media_type STRING, caption STRING, hashtags STRING,
        mentions STRING, posted_at STRING, likes BIGINT, comments_count BIGINT, owner_name STRING,
        owner_username STRING, owner_id STRING, image_count INT, first_image_url STRING,
        comments_disabled BOOLEAN, child_posts_count INT, first_comment STRING,
        scraped_at TIMESTAMP""",
    "fb_comments": """
        post_item_id BIGINT, item_id BIGINT, run_no BIGINT, platform STRING, page STRING,
        post_id STRING, comment_id STRING, comment_author STRING, comment_date STRING,
        comment_text STRING, comment_likes STRING, scraped_at TIMESTAMP""",
    "ig_comments": """
        post_item_id BIGINT, idx INT, run_no BIGINT, platform STRING, page STRING, post_id STRING,
        post_url STRING, comment_id STRING, comment_url STRING, comment_text STRING,
        author_username STRING, author_full_name STRING, author_id STRING, author_fbid STRING,
        author_profile_pic_url STRING, is_verified BOOLEAN, is_private BOOLEAN,
        comment_likes BIGINT, replies_count BIGINT, comment_posted_at STRING,
        scraped_at TIMESTAMP""",
}


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema string."""
    return [column.split()[0] for column in schema.split(",")]
