"""Standard reports on the star schema.

Each report is computed from *denormalized facts*: fact rows that include `brand_name` and
`campaign_category`. For a published star schema, `denormalize_facts` joins these columns in. Facts
read directly from the sheets already have them, so they skip key generation and dimension joins.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialmart.operators.frames import alias_columns
from socialmart.plans.sheets.typed import union_posts
from socialmart.plans.star.dimensions import (
    CALENDAR_END,
    CALENDAR_START,
    build_date_dimension,
)
from socialmart.plans.star.facts import dim_comments, select_denormalized_facts
from socialmart.plans.vocabulary import (
    COMPLAINT,
    POSITIVE,
    RESTOCK_REQUEST,
    SALES_INQUIRY,
)
from socialmart.sources.tables import InputTables, Tables

TOP_BRANDS = 3

_REPORTED_INTENTS = {
    "sales_inquiries": SALES_INQUIRY,
    "restock_requests": RESTOCK_REQUEST,
    "complaints": COMPLAINT,
    "positive": POSITIVE,
}
_CUBE_DIMENSIONS = ["platform", "campaign_category", "season", "is_weekend"]


def denormalize_facts(star_tables: Tables) -> DataFrame:
    """Join facts to brands and campaigns. Only campaigns are broadcast, as brands can be large."""
    with_brand = star_tables["fact_posts"].join(star_tables["dim_brand"], "brand_id")
    return with_brand.join(F.broadcast(star_tables["dim_campaign"]), "campaign_id")


def rank_brands(facts: DataFrame, limit: int = TOP_BRANDS) -> DataFrame:
    """Return totals for the top `limit` brands by likes, breaking ties by name."""
    totals = facts.groupBy("brand_name").agg(
        *alias_columns(
            total_posts="count(post_id)",
            total_likes="sum(likes)",
            total_shares="sum(shares)",
            total_comments="sum(comments_count)",
        )
    )
    avg_expr = "try_cast(round(try_divide(CAST(total_likes AS DECIMAL(19)), total_posts)) AS INT)"
    ranked = totals.orderBy(F.desc_nulls_last("total_likes"), "brand_name").limit(limit)
    return ranked.withColumn("avg_likes_per_post", F.expr(avg_expr))


def campaign_performance(
    facts: DataFrame, comments: DataFrame, per_comment: bool
) -> DataFrame:
    """Aggregate posts, engagement and comment intents by campaign, ordered by likes descending.

    With `per_comment`, a post's likes and comment count are added once for each of its comments,
    matching the fan-out of a plain join. Both sides are pre-aggregated to one row per post and
    weighted by row count, so the fan-out is never materialized, even for skewed giveaway posts.
    """
    intent_exprs = {
        name: f"count_if(customer_intent = '{label}')"
        for name, label in _REPORTED_INTENTS.items()
    }
    comment_stats = comments.groupBy("post_id").agg(
        *alias_columns(comment_rows="count(*)", **intent_exprs)
    )
    post_stats = facts.groupBy("post_id", "campaign_category").agg(
        *alias_columns(
            fact_rows="count(*)",
            likes="sum(likes)",
            comments_count="sum(comments_count)",
        )
    )
    weight_expr = "coalesce(comment_rows, 1)" if per_comment else "1"
    agg_exprs = alias_columns(
        total_posts="count(post_id)",
        total_likes=f"sum(likes * {weight_expr})",
        total_comments=f"sum(comments_count * {weight_expr})",
        **{name: f"coalesce(sum(fact_rows * {name}), 0)" for name in intent_exprs},
    )
    report = (
        post_stats.join(comment_stats, "post_id", "left")
        .groupBy("campaign_category")
        .agg(*agg_exprs)
    )
    return report.orderBy(F.desc_nulls_last("total_likes"), "campaign_category")


def monthly_likes_trend(facts: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Return each brand's monthly totals and average likes over its last three months with posts."""
    with_date = facts.join(F.broadcast(date_dim), "date_key")
    monthly_totals = with_date.groupBy(
        "brand_name", "year", "month_num", "month_name"
    ).agg(
        *alias_columns(
            posts_count="count(post_id)",
            monthly_likes="sum(likes)",
            monthly_comments="sum(comments_count)",
        )
    )
    window_spec = "(PARTITION BY brand_name ORDER BY year, month_num ROWS 2 PRECEDING)"
    avg_expr = f"sum(monthly_likes) OVER {window_spec} DIV count(monthly_likes) OVER {window_spec}"
    trend = monthly_totals.withColumn("rolling_3month_avg_likes", F.expr(avg_expr))
    return trend.orderBy("brand_name", "year", "month_num")


def engagement_cube(facts: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Aggregate engagement by platform, campaign, season and weekend, labeling subtotals 'All'."""
    # The cube expands each input row sixteen times, so pre-aggregate by dimensions and brand.
    pre_aggregated = (
        facts.join(F.broadcast(date_dim), "date_key")
        .groupBy(*_CUBE_DIMENSIONS, "brand_name")
        .agg(
            *alias_columns(
                post_rows="count(*)",
                liked_rows="count(likes)",
                likes="sum(likes)",
                shares="sum(shares)",
                comments_count="sum(comments_count)",
            )
        )
    )
    cube = pre_aggregated.cube(*_CUBE_DIMENSIONS).agg(
        *alias_columns(
            post_rows="sum(post_rows)",
            brands="count(DISTINCT brand_name)",
            total_likes="coalesce(sum(likes), 0)",
            total_shares="coalesce(sum(shares), 0)",
            total_comments="coalesce(sum(comments_count), 0)",
            avg_likes="try_divide(sum(likes), sum(liked_rows))",
        )
    )
    return cube.fillna("All", _CUBE_DIMENSIONS)


def build_standard_reports(star_tables: Tables) -> dict[str, DataFrame]:
    """Build the three reports published on every refresh from the stored star schema."""
    facts = denormalize_facts(star_tables)
    return {
        "top_brands": rank_brands(facts),
        "campaign_sentiment": campaign_performance(
            facts, star_tables["dim_comments"], per_comment=True
        ),
        "monthly_trend": monthly_likes_trend(facts, star_tables["dim_date"]),
    }


def top_brands(
    spark: SparkSession, input_dir: str, limit: int = TOP_BRANDS
) -> DataFrame:
    """Report the brands with the most likes, with their totals and average likes per post."""
    return rank_brands(_read_sheet_facts(spark, input_dir), limit)


def campaign_sentiment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report campaign totals and intents as published, counting post metrics once per comment."""
    facts = _read_sheet_facts(spark, input_dir)
    comments = dim_comments(spark, input_dir)
    return campaign_performance(facts, comments, per_comment=True)


def campaign_sentiment_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report campaign totals and intents without join fan-out, counting post metrics once."""
    facts = _read_sheet_facts(spark, input_dir)
    comments = dim_comments(spark, input_dir)
    return campaign_performance(facts, comments, per_comment=False)


def monthly_trend(
    spark: SparkSession,
    input_dir: str,
    first_day: date = CALENDAR_START,
    last_day: date = CALENDAR_END,
) -> DataFrame:
    """Report each brand's monthly posts, likes and comments, with a rolling average of likes."""
    date_dim = build_date_dimension(spark, first_day, last_day)
    return monthly_likes_trend(_read_sheet_facts(spark, input_dir), date_dim)


def calendar_engagement_cube(
    spark: SparkSession,
    input_dir: str,
    first_day: date = CALENDAR_START,
    last_day: date = CALENDAR_END,
) -> DataFrame:
    """Report engagement by platform, campaign, season and weekend, with every subtotal."""
    date_dim = build_date_dimension(spark, first_day, last_day)
    return engagement_cube(_read_sheet_facts(spark, input_dir), date_dim)


def _read_sheet_facts(spark: SparkSession, input_dir: str) -> DataFrame:
    return select_denormalized_facts(union_posts(InputTables(spark, input_dir)))
