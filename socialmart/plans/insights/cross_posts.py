"""Match content cross-posted to Facebook and Instagram and compare its engagement.

An Instagram caption matches a Facebook post if it has that post's text as a prefix. Posts are
grouped by message, and each is compared only with its two nearest neighbours in time on the other
platform. This avoids a quadratic join on skewed data: a million posts of one text cost no more
than a million distinct texts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialmart.operators.frames import join_lookup, alias_columns
from socialmart.operators.ranking import top_n_per_group
from socialmart.operators.running import RunningAggregate, with_running
from socialmart.plans.curated.current import get_latest_posts
from socialmart.sources.schemas import FACEBOOK
from socialmart.sources.tables import InputTables
from socialmart.workspace import materialize

_FIRST_POSTS = {
    platform: f"min(if({condition}, struct(second, post_id), NULL))"
    for platform, condition in (("fb", "on_facebook"), ("ig", "NOT on_facebook"))
}


def cross_posted_content(
    spark: SparkSession, input_dir: str, max_seconds: int = 86400
) -> DataFrame:
    """Pair each brand's Facebook and Instagram posts of the same message and compare engagement.

    Two posts are paired if they are mutual nearest neighbours in time, at most `max_seconds` apart.
    Ties are broken by the lower post ID.
    """
    posts = get_latest_posts(InputTables(spark, input_dir))
    posts = posts.filter("posted_at IS NOT NULL AND body <> ''").selectExpr(
        *("post_id", "page", "body", "campaign_category", "likes", "comments_count"),
        f"platform = '{FACEBOOK}' AS on_facebook",
        "unix_seconds(posted_at) AS second",
    )
    posts = materialize(posts, "dated-posts")
    candidate_pairs = _nearest_counterparts(_with_message_digests(posts)).filter(
        f"distance <= {max_seconds}"
    )
    # A Facebook post has one message, so its nearest match is final. A caption may match several:
    # keep its nearest pair overall, which is mutual if it is also the Facebook post's nearest.
    nearest_pairs = top_n_per_group(
        candidate_pairs, ["ig_post_id"], "distance, fb_post_id, chosen_by_fb DESC", 1
    )
    mutual_pairs = nearest_pairs.filter("chosen_by_fb")
    fb_posts = posts.filter("on_facebook").selectExpr(
        "post_id AS fb_post_id", "struct(*) AS fb"
    )
    ig_posts = posts.filter("NOT on_facebook").selectExpr(
        "post_id AS ig_post_id", "struct(*) ig"
    )
    return (
        mutual_pairs.join(ig_posts, "ig_post_id")
        .join(fb_posts, "fb_post_id")
        .selectExpr(
            *("fb.page", "fb_post_id", "ig_post_id", "fb.campaign_category"),
            "ig.second - fb.second AS lag_seconds",
            "fb.likes AS fb_likes",
            "ig.likes AS ig_likes",
            "fb.comments_count AS fb_comments_count",
            "ig.comments_count AS ig_comments_count",
            "try_divide(ig.likes, fb.likes) AS likes_ratio",
        )
    )


def _with_message_digests(posts: DataFrame) -> DataFrame:
    """Return one row per post and candidate `message` digest, scoped to the post's page.

    Each Facebook text is indexed by its longest prefix whose length is a power of two. Each caption
    probes the index with its few power-of-two prefixes to find candidate text lengths. The lookups
    carry only the post ID, so the caption text is shuffled once, regardless of its length.
    """
    fb_posts = posts.filter("on_facebook").withColumn("size", F.length("body"))
    prefix_hash_template = "xxhash64(page, left(body, shiftleft(1, {}))) AS anchor"
    max_level_expr = "length(bin(length(body))) - 1"
    prefix_index = fb_posts.selectExpr(
        prefix_hash_template.format(max_level_expr), "size"
    ).distinct()
    prefix_levels = F.expr(f"explode(sequence(0, {max_level_expr}))")
    ig_posts = posts.filter("NOT on_facebook")
    ig_prefixes = ig_posts.withColumn("level", prefix_levels).selectExpr(
        "post_id", prefix_hash_template.format("level")
    )
    ig_candidates = ig_posts.join(
        join_lookup(ig_prefixes, prefix_index, ["anchor"]), "post_id"
    )
    candidates = fb_posts.union(
        ig_candidates.filter("size <= length(body)").select(*fb_posts.columns)
    )
    digest_expr = "unhex(sha2(to_json(struct(page, left(body, size))), 256)) AS message"
    return materialize(
        candidates.selectExpr(digest_expr, "second", "on_facebook", "post_id"),
        "messages",
    )


def _nearest_counterparts(messages: DataFrame) -> DataFrame:
    """Return the pairs where one post is the other's nearest for a message, with their `distance`.

    A message posted on only one platform has no pairs, and one posted once on each platform has
    exactly one. Only repeated messages need a nearest-neighbour search by time.
    """
    summaries = messages.groupBy("message").agg(
        *alias_columns(posts="count(*)", **_FIRST_POSTS)
    )
    shared_messages = materialize(
        summaries.filter("fb IS NOT NULL AND ig IS NOT NULL"), "shared-messages"
    )
    one_to_one_pairs = shared_messages.filter("posts = 2").selectExpr(
        "fb.post_id AS fb_post_id",
        "ig.post_id AS ig_post_id",
        "abs(ig.second - fb.second) AS distance",
        "true AS chosen_by_fb",
    )
    # A Facebook post has a single message, so its ID can replace the much longer digest as the key.
    repeated_messages = shared_messages.filter("posts > 2").selectExpr(
        "message", "fb.post_id AS message_id"
    )
    reposts = materialize(
        join_lookup(messages, repeated_messages, ["message"]).drop("message"), "reposts"
    )
    # Use sort-merge joins: broadcasting would put the hash tables and all the sorts in the same tasks.
    return one_to_one_pairs.unionByName(_pair_nearest_in_time(reposts.hint("merge")))


def _pair_nearest_in_time(posts: DataFrame) -> DataFrame:
    """Pair each post with the nearest in time on the other platform with the same `message_id`."""
    neighbour_aggs = {
        f"{platform}_{frame}": RunningAggregate(agg_func, platform, frame)
        for platform in _FIRST_POSTS
        for agg_func, frame in (("max", "before"), ("min", "after"))
    }
    timeline = posts.groupBy("message_id", "second").agg(*alias_columns(**_FIRST_POSTS))
    timeline = with_running(timeline, ["message_id"], "second", **neighbour_aggs)
    candidates_expr = "if(on_facebook, array(ig_before, ig, ig_after), array(fb_before, fb, fb_after))"
    distance_lambda = (
        "other -> struct(abs(other.second - second) AS distance, other.post_id)"
    )
    nearest = F.expr(
        f"array_min(transform(array_compact({candidates_expr}), {distance_lambda}))"
    )
    posts_with_neighbours = join_lookup(posts, timeline, ["message_id", "second"])
    return posts_with_neighbours.withColumn("nearest", nearest).selectExpr(
        "if(on_facebook, post_id, nearest.post_id) AS fb_post_id",
        "if(on_facebook, nearest.post_id, post_id) AS ig_post_id",
        "nearest.distance",
        "on_facebook AS chosen_by_fb",
    )
