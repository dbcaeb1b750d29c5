"""Customer comment and brand response analytics, deduplicated to each comment's latest version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialmart.functions.cells import month_key_from_date, to_utc_date
from socialmart.operators.frames import alias_columns
from socialmart.operators.ranking import top_n_per_group
from socialmart.operators.running import (
    RunningAggregate,
    compute_exact_medians,
    with_running,
)
from socialmart.plans.curated.current import (
    POST_KEY,
    get_latest_comments,
    get_latest_posts,
)
from socialmart.plans.sheets.typed import HAS_AUTHOR
from socialmart.plans.vocabulary import (
    BRAND_REPLY,
    COMPLAINT,
    GENERAL,
    POSITIVE,
    RESTOCK_REQUEST,
    SALES_INQUIRY,
)
from socialmart.sources.tables import InputTables
from socialmart.workspace import materialize

_DAY_SECONDS = 24 * 60 * 60

_INTENT_COLUMNS = {
    "brand_replies": BRAND_REPLY,
    "complaints": COMPLAINT,
    "sales_inquiries": SALES_INQUIRY,
    "restock_requests": RESTOCK_REQUEST,
    "positive": POSITIVE,
    "general": GENERAL,
}


def comment_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each post's reported and stored comment counts to find posts to backfill."""
    tables = InputTables(spark, input_dir)
    posts = get_latest_posts(tables).selectExpr(
        *POST_KEY, "page", "comments_count AS reported"
    )
    comments = get_latest_comments(tables).filter("post_id IS NOT NULL")
    stored_counts = comments.groupBy(*POST_KEY).agg(*alias_columns(stored="count(*)"))
    status_expr = """
        CASE WHEN page IS NULL THEN 'no_post'
             WHEN reported IS NULL THEN 'unknown'
             WHEN reported <= stored THEN 'complete'
             WHEN stored = 0 THEN 'none'
             ELSE 'partial' END"""
    coverage = posts.join(stored_counts, POST_KEY, "full").fillna(0, "stored")
    return coverage.select(
        "*",
        *alias_columns(
            missing="reported - least(reported, stored)", status=status_expr
        ),
    )


def restock_demand(spark: SparkSession, input_dir: str, limit: int = 5) -> DataFrame:
    """Report each brand's top posts by number of distinct restock requesters."""
    tables = InputTables(spark, input_dir)
    is_request = f"customer_intent = '{RESTOCK_REQUEST}'"
    demand = (
        get_latest_comments(tables)
        .filter(F.col("customer_intent").isin(RESTOCK_REQUEST, SALES_INQUIRY))
        .selectExpr(
            "*",
            f"if({is_request} AND {HAS_AUTHOR}, author_username, NULL) AS requester",
        )
        .groupBy(*POST_KEY)
        .agg(
            *alias_columns(
                requesters="count(DISTINCT requester)",
                requests=f"count_if({is_request})",
                inquiries=f"count_if(NOT {is_request})",
                last_request_at=f"max(if({is_request}, commented_at, NULL))",
            )
        )
    )
    posts_with_requests = demand.filter("requests > 0").join(
        get_latest_posts(tables), POST_KEY
    )
    order_by = "requesters DESC, requests DESC, platform, post_id"
    return top_n_per_group(posts_with_requests, ["page"], order_by, limit).select(
        "page", "place", *POST_KEY, "campaign_category", *demand.drop(*POST_KEY).columns
    )


def brand_intent_monthly(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each brand's monthly comment counts by intent and its complaint rate."""
    comments = get_latest_comments(InputTables(spark, input_dir)).filter(
        "commented_at IS NOT NULL"
    )
    count_exprs = {
        name: f"count_if(customer_intent = '{intent}')"
        for name, intent in _INTENT_COLUMNS.items()
    }
    by_page_month = comments.groupBy(
        "page",
        *alias_columns(month_key=month_key_from_date(to_utc_date("commented_at"))),
    )
    return by_page_month.agg(
        *alias_columns(comments="count(*)", **count_exprs)
    ).withColumn(
        "complaint_rate", F.expr("try_divide(complaints, comments - brand_replies)")
    )


def count_requests_by_response_time(comments: DataFrame) -> DataFrame:
    """Count complaints and sales inquiries by `wait`, the seconds until their post's next reply.

    To avoid joining requests to replies, both are aggregated into a per-post timeline with at most
    a few rows per second. A running minimum then finds the earliest reply after each request.
    """
    requests_and_replies = comments.filter(
        F.col("customer_intent").isin(COMPLAINT, SALES_INQUIRY, BRAND_REPLY)
    ).filter("post_id IS NOT NULL AND commented_at IS NOT NULL")
    timeline = requests_and_replies.groupBy(
        *POST_KEY,
        "page",
        "customer_intent",
        *alias_columns(second="unix_seconds(commented_at)"),
    ).agg(*alias_columns(requests="count(*)"))
    is_reply = f"customer_intent = '{BRAND_REPLY}'"
    # Sort replies after requests within each second so that same-second replies are matched.
    with_next_reply = with_running(
        materialize(timeline, "timelines"),
        POST_KEY,
        f"2 * second + int({is_reply})",
        replied_at=RunningAggregate("min", f"if({is_reply}, second, NULL)", "after"),
    )
    return (
        with_next_reply.filter(f"NOT {is_reply}")
        .groupBy(
            "platform",
            "page",
            "customer_intent",
            *alias_columns(wait="replied_at - second"),
        )
        .agg(*alias_columns(requests="sum(requests)"))
    )


def complaint_response_time(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how often and how quickly each brand replies to complaints and sales inquiries."""
    group_cols = ["platform", "page", "customer_intent"]
    response_times = materialize(
        count_requests_by_response_time(
            get_latest_comments(InputTables(spark, input_dir))
        ),
        "waits",
    )
    counts = response_times.groupBy(*group_cols).agg(
        *alias_columns(
            requests="sum(requests)",
            answered="sum(if(wait IS NULL, 0, requests))",
            within_day=f"sum(if(wait <= {_DAY_SECONDS}, requests, 0))",
        )
    )
    medians = compute_exact_medians(
        response_times, group_cols, "wait", "median_wait_seconds", weight="requests"
    )
    return counts.join(medians, group_cols, "left")
