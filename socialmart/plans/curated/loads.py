"""Incrementally loaded tables: brand surrogate keys and monthly totals.

`add_brands` and `add_to_monthly_totals` each process one load. The two jobs build the tables from
the sheets' history in two loads, split by scrape time. Rerunning them after rows are appended to
the sheets adds only the new data.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from socialmart.functions.cells import month_key_from_date_key
from socialmart.operators.frames import alias_columns
from socialmart.operators.ranking import assign_surrogate_keys
from socialmart.operators.upsert import merge_into, merge_idempotently, upsert_by_key
from socialmart.plans.sheets.typed import union_posts
from socialmart.plans.star.dimensions import brand_names
from socialmart.sources.sinks import MergedTable
from socialmart.sources.tables import InputTables
from socialmart.workspace import scratch_folder

BRAND_KEYS_CUTOFF = datetime(2026, 4, 1, tzinfo=UTC)
MONTHLY_TOTALS_CUTOFF = datetime(2026, 10, 1, tzinfo=UTC)


def brand_keys_table(spark: SparkSession, output_dir: str) -> MergedTable:
    """Return the brand dimension, with stable surrogate keys and the load that added each brand."""
    schema = "brand_id INT, brand_name STRING, load_no INT"
    return MergedTable(spark, f"{output_dir}/brand_keys", schema, "load_no")


def add_brands(table: MergedTable, posts: DataFrame, load_no: int) -> None:
    """Insert new brands, assigning surrogate keys after the table's current maximum."""
    existing = table.read()
    max_brand_id = existing.agg(F.max("brand_id")).first()[0] or 0
    new_brands = brand_names(posts).distinct().join(existing, "brand_name", "left_anti")
    inserts = assign_surrogate_keys(new_brands, "brand_id", start=max_brand_id + 1)
    merge_into(
        table, inserts.withColumn("load_no", F.lit(load_no)), upsert_by_key("brand_id")
    )


def monthly_totals_table(spark: SparkSession, output_dir: str) -> MergedTable:
    """Return the table of monthly totals per page, with the first and last contributing load."""
    schema = """
        page STRING, month_key INT, post_rows BIGINT, likes BIGINT, comments BIGINT,
        first_load INT, last_load INT"""
    return MergedTable(spark, f"{output_dir}/monthly_totals", schema, "month_key")


def add_to_monthly_totals(table: MergedTable, posts: DataFrame, load_no: int) -> None:
    """Add posts to the monthly totals, skipping rows that were already processed."""
    increments = posts.filter("page IS NOT NULL AND date_key IS NOT NULL").select(
        "platform",
        "sheet_row",
        "page",
        *alias_columns(
            month_key=month_key_from_date_key("date_key"),
            post_rows="1L",
            likes="coalesce(likes, 0)",
            comments="coalesce(comments_count, 0)",
            first_load=F.lit(load_no),
            last_load=F.lit(load_no),
        ),
    )

    def merge_totals(existing: DataFrame, changes: DataFrame) -> DataFrame:
        sums = {
            column: f"sum({column})" for column in ("post_rows", "likes", "comments")
        }
        grouped = existing.union(changes.select(*existing.columns)).groupBy(
            "page", "month_key"
        )
        return grouped.agg(
            *alias_columns(
                **sums, first_load="min(first_load)", last_load="max(last_load)"
            )
        )

    merge_idempotently(table, increments, ["platform", "sheet_row"], merge_totals)


def dim_brand_stable_keys(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = BRAND_KEYS_CUTOFF,
) -> DataFrame:
    """Assign keys to brands scraped before `cutoff`, then add the rest, preserving existing keys."""
    table = brand_keys_table(spark, output_dir or scratch_folder(spark, "curated"))
    posts = union_posts(InputTables(spark, input_dir))
    add_brands(table, posts.filter(_scraped_before(cutoff)), load_no=1)
    add_brands(table, posts, load_no=2)
    return table.read().selectExpr("brand_id", "brand_name", "load_no = 2 AS is_new")


def monthly_totals_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = MONTHLY_TOTALS_CUTOFF,
) -> DataFrame:
    """Aggregate the posts scraped before `cutoff` by page and month, then merge in the rest."""
    table = monthly_totals_table(spark, output_dir or scratch_folder(spark, "curated"))
    posts = union_posts(InputTables(spark, input_dir))
    add_to_monthly_totals(table, posts.filter(_scraped_before(cutoff)), load_no=1)
    add_to_monthly_totals(table, posts.filter(~_scraped_before(cutoff)), load_no=2)
    change_type_expr = """
        CASE WHEN last_load = 1 THEN 'kept'
             WHEN first_load = 1 THEN 'updated'
             ELSE 'inserted' END"""
    return (
        table.read()
        .withColumn("change", F.expr(change_type_expr))
        .drop("first_load", "last_load")
    )


def _scraped_before(cutoff: datetime) -> Column:
    return F.coalesce(F.col("scraped_at") < cutoff, F.lit(False))
