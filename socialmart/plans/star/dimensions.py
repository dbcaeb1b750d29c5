"""Date, brand and campaign dimensions of the star schema."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from socialmart.operators.ranking import assign_surrogate_keys
from socialmart.plans.sheets.typed import union_posts
from socialmart.sources.tables import InputTables

CALENDAR_START = date(2026, 1, 1)
CALENDAR_END = date(2030, 12, 31)

_SEASON = """
    CASE WHEN month({day}) IN (3, 4, 5) THEN 'Spring'
         WHEN month({day}) IN (6, 7, 8) THEN 'Summer'
         WHEN month({day}) IN (9, 10, 11) THEN 'Autumn'
         ELSE 'Winter' END"""


def build_date_dimension(
    spark: SparkSession,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
    season_of_start: bool = False,
) -> DataFrame:
    """Build the date dimension with one row per day from `start` to `end`, inclusive.

    Its size is independent of data volume, so it is safe to broadcast. `season_of_start` assigns
    the start date's season to every row, for compatibility with legacy extracts.
    """
    if end < start:
        raise ValueError(
            f"The calendar cannot end on {end}, before its start on {start}."
        )
    start_literal = f"DATE'{start.isoformat()}'"
    day_offsets = spark.range((end - start).days + 1, numPartitions=1)
    return day_offsets.selectExpr(
        f"date_add({start_literal}, int(id)) AS full_date"
    ).selectExpr(
        "int(date_format(full_date, 'yyyyMMdd')) AS date_key",
        "full_date",
        "day(full_date) AS day_num",
        "month(full_date) AS month_num",
        "date_format(full_date, 'MMMM') AS month_name",
        "quarter(full_date) AS quarter",
        "year(full_date) AS year",
        "string(weekday(full_date) >= 5) AS is_weekend",
        _SEASON.format(day=start_literal if season_of_start else "full_date")
        + " AS season",
    )


def brand_names(posts: DataFrame) -> DataFrame:
    """Select non-null pages as `brand_name`. Each distinct spelling is a separate brand."""
    return posts.filter("page IS NOT NULL").selectExpr("page AS brand_name")


def build_brand_dimension(posts: DataFrame) -> DataFrame:
    """Build the brand dimension from `posts`, with 1-based surrogate keys in name order."""
    return assign_surrogate_keys(brand_names(posts), "brand_id")


def build_campaign_dimension(posts: DataFrame) -> DataFrame:
    """Build the campaign dimension from `posts`, with 1-based surrogate keys in name order.

    There is at most one row per classification label, so keys are assigned in a single task and
    the result is safe to broadcast.
    """
    categories = posts.select("campaign_category").distinct()
    indexed_categories = categories.selectExpr(
        "posexplode(array_sort(collect_list(campaign_category)))"
    )
    return indexed_categories.selectExpr(
        "pos + 1 AS campaign_id", "col AS campaign_category"
    )


def dim_brand(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the brand dimension from the pages of both post sheets."""
    return build_brand_dimension(union_posts(InputTables(spark, input_dir)))


def dim_campaign(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the campaign dimension from the categories assigned to posts."""
    return build_campaign_dimension(union_posts(InputTables(spark, input_dir)))
