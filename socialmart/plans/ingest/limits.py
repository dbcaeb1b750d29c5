"""Use posting history to check whether the fetch limit is enough to reach the last-seen post."""

from pyspark.sql import DataFrame, SparkSession

from socialmart.operators.frames import join_lookup, alias_columns
from socialmart.operators.running import RunningAggregate, with_running
from socialmart.plans.curated.current import get_latest_posts
from socialmart.plans.ingest.inspection import INCREMENTAL_POSTS_LIMIT
from socialmart.plans.ingest.keys import PAGE_KEY_COLUMNS
from socialmart.sources.tables import InputTables
from socialmart.workspace import materialize


def compute_backlogs(posts: DataFrame, interval_seconds: int) -> DataFrame:
    """Compute `backlog`, a page's post count in the interval from each posting time (`start`).

    The backlog is the difference between the page's running post counts at the two ends of the
    interval. This avoids a self-join, and no page has to fit in a single task.
    """
    counts_per_second = posts.groupBy(
        *PAGE_KEY_COLUMNS, *alias_columns(start="unix_seconds(posted_at)")
    ).count()
    endpoints = materialize(counts_per_second, "posting-times").selectExpr(
        *PAGE_KEY_COLUMNS,
        "start",
        # The interval end is exclusive, so it sorts just before the posts of that second.
        f"stack(2, 2 * start, count, -1, 2 * (start + {interval_seconds}) - 1, 0L, 1) (tick, posts, sign)",
    )
    running_counts = with_running(
        endpoints,
        PAGE_KEY_COLUMNS,
        "tick",
        earlier=RunningAggregate("sum", "posts", "before"),
    )
    aggregations = alias_columns(posts="sum(posts)", backlog="sum(sign * earlier)")
    return running_counts.groupBy(*PAGE_KEY_COLUMNS, "start").agg(*aggregations)


def fetch_limit_advice(
    spark: SparkSession,
    input_dir: str,
    posts_limit: int = INCREMENTAL_POSTS_LIMIT,
    interval_hours: int = 360,
) -> DataFrame:
    """Estimate the posts limit each tracked page needs for incremental loads to miss no posts.

    The peak is the most posts that the page ever published within one interval between runs. A
    fetch needs one more to reach the last-seen post. A post is at risk if newer ones within that
    interval could have pushed it out of a fetch capped at `posts_limit`.
    """
    if interval_hours <= 0:
        raise ValueError("The interval between runs must be positive.")
    tables = InputTables(spark, input_dir)
    targets = tables["page_targets"].select(*PAGE_KEY_COLUMNS).distinct()
    posts = join_lookup(
        get_latest_posts(tables).filter("posted_at IS NOT NULL"),
        targets,
        PAGE_KEY_COLUMNS,
        "left_semi",
    )
    peaks = compute_backlogs(posts, 3600 * interval_hours).groupBy(*PAGE_KEY_COLUMNS)
    peaks = peaks.agg(
        *alias_columns(
            posts="sum(posts)",
            peak_posts="max(backlog)",
            peak_from="timestamp_seconds(min(struct(-backlog, start)).start)",
            posts_at_risk=f"sum(if(backlog > {posts_limit}, posts, 0))",
        )
    )
    return (
        targets.join(peaks, PAGE_KEY_COLUMNS, "left")
        .fillna(0)
        .selectExpr(
            *PAGE_KEY_COLUMNS,
            "posts",
            "peak_posts",
            "peak_from",
            "peak_posts + 1 AS needed_limit",
            f"peak_posts + 1 <= {posts_limit} AS limit_suffices",
            "posts_at_risk",
        )
    )
