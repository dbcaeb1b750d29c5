"""Competitor post performance analytics, deduplicated to each post's latest version."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialmart.functions.cells import month_key_from_date_key
from socialmart.operators.frames import join_lookup, alias_columns
from socialmart.operators.ranking import top_n_per_group
from socialmart.operators.running import (
    RunningAggregate,
    compute_exact_medians,
    with_running,
)
from socialmart.operators.sessions import merge_spans, aggregate_into_spans
from socialmart.plans.curated.current import get_latest_posts
from socialmart.plans.vocabulary import CORE_CAMPAIGN
from socialmart.sources.schemas import FACEBOOK
from socialmart.sources.tables import InputTables
from socialmart.workspace import materialize

WAVE_GAP = timedelta(days=14)

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def brand_share_of_voice(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each brand's monthly share of platform engagement, rank and month-over-month change."""
    market_cols = ["platform", "month_key"]
    posts = get_latest_posts(InputTables(spark, input_dir)).filter(
        "date_key IS NOT NULL"
    )
    engagement_expr = "sum(nvl(likes, 0) + nvl(shares, 0) + nvl(comments_count, 0))"
    prev_month_expr = """
        max(engagement) OVER (PARTITION BY platform, page
                              ORDER BY month_key DIV 100 * 12 + mod(month_key, 100)
                              RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"""
    brand_totals = (
        posts.withColumn("month_key", month_key_from_date_key("date_key"))
        .groupBy(*market_cols, "page")
        .agg(*alias_columns(posts="count(*)", engagement=engagement_expr))
    )
    # Each platform-month contains every brand, so rank in blocks instead of one window partition.
    rankings = with_running(
        brand_totals.groupBy(*market_cols, "engagement").agg(
            *alias_columns(tied="count(*)")
        ),
        market_cols,
        "engagement",
        ahead=RunningAggregate("sum", "tied", "after"),
        market_total=RunningAggregate("sum", "tied * engagement", "all"),
    )
    return join_lookup(brand_totals, rankings, [*market_cols, "engagement"]).selectExpr(
        *brand_totals.columns,
        "try_divide(engagement, market_total) AS voice_share",
        "int(ahead + 1) AS voice_rank",
        f"engagement - {prev_month_expr} AS engagement_change",
    )


def top_posts_per_brand(
    spark: SparkSession, input_dir: str, limit: int = 3
) -> DataFrame:
    """Report each brand's most liked posts per platform and their lift over its median likes."""
    brand_cols = ["platform", "page"]
    posts = get_latest_posts(InputTables(spark, input_dir)).filter("likes IS NOT NULL")
    posts = materialize(
        posts.select(*brand_cols, "post_id", "campaign_category", "likes"), "posts"
    )
    top_posts = top_n_per_group(posts, brand_cols, "likes DESC, post_id", limit)
    return top_posts.join(
        compute_exact_medians(posts, brand_cols, "likes", "median_likes"), brand_cols
    ).selectExpr(
        *brand_cols,
        "place",
        "post_id",
        "campaign_category",
        "likes",
        "median_likes",
        "try_divide(likes, median_likes) AS lift",
    )


def post_format_performance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each brand's posts, reels, images, carousels and videos by volume and engagement."""
    format_stats = (
        get_latest_posts(InputTables(spark, input_dir))
        .groupBy("platform", "page", "post_format")
        .agg(
            *alias_columns(
                posts="count(*)",
                avg_likes="avg(likes)",
                avg_comments="avg(comments_count)",
                liked_posts="count(likes)",
                likes="sum(double(likes))",
            )
        )
    )
    brand_window = "(PARTITION BY platform, page)"
    brand_avg_expr = f"try_divide(sum(likes) OVER {brand_window}, sum(liked_posts) OVER {brand_window})"
    with_likes_index = format_stats.withColumn(
        "likes_index", F.expr(f"try_divide(avg_likes, {brand_avg_expr})")
    )
    return with_likes_index.drop("liked_posts", "likes")


def hashtag_performance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each Instagram hashtag's usage, average likes and the page that uses it most."""
    posts = get_latest_posts(InputTables(spark, input_dir, only=["ig_posts"]))
    hashtags_expr = "array_except(transform(split(hashtags, ','), tag -> lower(trim(tag))), array(''))"
    post_hashtags = posts.selectExpr(
        "page", "likes", f"explode({hashtags_expr}) AS hashtag"
    )
    brand_totals = post_hashtags.groupBy("hashtag", "page").agg(
        *alias_columns(
            posts="count(*)", liked_posts="count(likes)", likes="sum(double(likes))"
        )
    )
    return brand_totals.groupBy("hashtag").agg(
        *alias_columns(
            posts="sum(posts)",
            brands="count(*)",
            avg_likes="try_divide(sum(likes), sum(liked_posts))",
            top_page="min(struct(-posts, page)).page",
        )
    )


def campaign_waves(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sessionize each brand's posts per campaign into waves, using a 14-day inactivity gap."""
    campaign_cols = ["page", "campaign_category"]
    posts = get_latest_posts(InputTables(spark, input_dir)).filter(
        f"posted_at IS NOT NULL AND campaign_category <> '{CORE_CAMPAIGN}'"
    )
    spans = aggregate_into_spans(
        posts,
        campaign_cols,
        "posted_at",
        WAVE_GAP,
        posts="count(*)",
        on_facebook=f"count_if(platform = '{FACEBOOK}')",
        total_likes="coalesce(sum(likes), 0)",
    )
    return merge_spans(spans, campaign_cols, WAVE_GAP).selectExpr(
        *campaign_cols,
        "session_no AS wave_no",
        "started_at",
        "ended_at",
        "posts",
        "if(on_facebook IN (0, posts), 1, 2) AS platforms",
        "total_likes",
    )


def approx_likes_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of likes for each platform and campaign."""
    group_cols = ["platform", "campaign_category"]
    posts = get_latest_posts(InputTables(spark, input_dir)).filter("likes IS NOT NULL")
    summaries = posts.groupBy(*group_cols).agg(
        *alias_columns(
            posts="count(*)",
            at=f"approx_percentile(likes, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})",
            max_likes="max(likes)",
        )
    )
    return summaries.selectExpr(
        *group_cols,
        "posts",
        "at[0] AS p50",
        "at[1] AS p90",
        "at[2] AS p99",
        "max_likes",
    )
