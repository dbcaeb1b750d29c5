"""Reconcile the competitor registry with the tracked pages."""

from pyspark.sql import DataFrame, SparkSession

from socialmart.operators.frames import alias_columns
from socialmart.sources.tables import InputTables

# The registry column that holds each network's handle.
_PLATFORM_COLUMNS = {
    "website": "website_url",
    "linkedin": "linkedin_url",
    "facebook": "fb_page",
    "instagram": "ig_handle",
    "youtube": "yt_channel_url",
    "tiktok": "tiktok_handle",
}


def competitor_handles(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every competitor's handle on each network, flagging those that are already tracked."""
    tables = InputTables(spark, input_dir)
    handles = (
        tables["competitors"]
        .unpivot("company", alias_columns(**_PLATFORM_COLUMNS), "network", "handle")
        .filter("handle <> ''")
        .distinct()
        .selectExpr("*", "lower(handle) AS slug")
    )
    tracked_pages = tables["page_targets"].selectExpr(
        "lower(platform) AS network",
        "lower(try_element_at(array_remove(split(page_url, '/'), ''), -1)) AS slug",
        "true AS listed",
    )
    return handles.join(
        tracked_pages.distinct(), ["network", "slug"], "left"
    ).selectExpr("company", "network", "handle", "listed IS NOT NULL AS tracked")
