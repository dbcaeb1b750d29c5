"""Extend the date dimension to cover every date in the star schema."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialmart.operators.frames import alias_columns
from socialmart.plans.sheets.typed import union_comments, union_posts
from socialmart.plans.star.build import overwrite_all
from socialmart.plans.star.dimensions import (
    CALENDAR_END,
    CALENDAR_START,
    build_date_dimension,
)
from socialmart.plans.star.facts import select_denormalized_facts, filter_star_comments
from socialmart.plans.star.reports import monthly_likes_trend
from socialmart.sources.tables import InputTables
from socialmart.workspace import materialize, scratch_folder


def calendar_extension(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_day: date = CALENDAR_START,
    last_day: date = CALENDAR_END,
) -> DataFrame:
    """Extend the date dimension to cover all post and comment dates, and return daily activity.

    Overwrites `<output_dir>/dim_date`, so `output_dir` can point to an existing star schema. The
    monthly trend for the extended range is written to `<output_dir>/monthly_trend`.
    """
    sheets = InputTables(spark, input_dir)
    facts = select_denormalized_facts(union_posts(sheets))
    comments = filter_star_comments(union_comments(sheets))
    post_dates = facts.selectExpr("date_key", "true AS is_post")
    grouped_by_date = post_dates.union(
        comments.selectExpr("date_key", "false")
    ).groupBy("date_key")
    count_exprs = alias_columns(
        post_rows="count_if(is_post)", comment_rows="count_if(NOT is_post)"
    )
    daily_activity = materialize(grouped_by_date.agg(*count_exprs), "daily-activity")

    date_key_bounds = daily_activity.agg(F.min("date_key"), F.max("date_key")).first()
    date_bounds = [
        date.fromisoformat(f"{key:08}") for key in date_key_bounds if key is not None
    ]
    dim_date = build_date_dimension(
        spark, min([first_day, *date_bounds]), max([last_day, *date_bounds])
    )
    tables = {
        "dim_date": dim_date,
        "monthly_trend": monthly_likes_trend(facts, dim_date),
    }
    stored_tables = overwrite_all(
        spark, tables, output_dir or scratch_folder(spark, "calendar")
    )
    is_added = ~F.col("full_date").between(first_day, last_day)
    flagged_dates = stored_tables["dim_date"].withColumn("added", is_added)
    return flagged_dates.join(daily_activity, "date_key", "left").fillna(
        0, ["post_rows", "comment_rows"]
    )
