"""Scheduled pipeline from landed payloads to a validated star schema and its reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialmart.functions.cells import format_utc_timestamp
from socialmart.operators.frames import alias_columns, union_all
from socialmart.plans.ingest.incremental import ingest_new_runs
from socialmart.plans.ingest.store import IngestStore
from socialmart.plans.star.build import overwrite_all, publish_star
from socialmart.plans.star.dimensions import (
    CALENDAR_END,
    CALENDAR_START,
    build_date_dimension,
)
from socialmart.plans.star.integrity import check_star
from socialmart.plans.star.reports import build_standard_reports
from socialmart.plans.vocabulary import COMPLAINT
from socialmart.sources.folders import Folder
from socialmart.sources.schemas import POST_SHEETS, SHEETS
from socialmart.sources.tables import InputTables, Tables
from socialmart.workspace import run_concurrently, scratch_folder


def end_to_end_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    first_run: int | None = None,
    first_day: date = CALENDAR_START,
    last_day: date = CALENDAR_END,
) -> DataFrame:
    """Ingest new data, rebuild and audit the star schema, publish reports and summarize each brand.

    The stages write to `raw`, `star` and `reports` under `output_dir`. Ingest skips committed runs
    and later stages overwrite their output, so the job is safe to rerun after a failure in any
    stage. `new_post_rows` counts the rows appended since the last successful refresh.
    Runs before `first_run` are not scanned for late-arriving items. The date dimension covers
    `first_day` to `last_day`.
    """
    output_dir = output_dir or scratch_folder(spark, "refresh")
    state_dir = state_dir or f"{output_dir}/state"
    tables = InputTables(spark, input_dir)

    store = IngestStore.open(spark, tables, f"{output_dir}/raw", state_dir)
    ingest_new_runs(spark, tables, store, first_run)
    sheets = union_ingested_rows(tables, store)
    dim_date = build_date_dimension(spark, first_day, last_day)
    star = publish_star(spark, sheets, dim_date, f"{output_dir}/star")
    run_concurrently(
        spark,
        audit=lambda: check_star(star, f"{output_dir}/reports"),
        reports=lambda: overwrite_all(
            spark, build_standard_reports(star), f"{output_dir}/reports"
        ),
    )

    checkpoint_folder = Folder(spark, f"{state_dir}/published")
    since_last_refresh = (
        f"load_id > {max(checkpoint_folder.partitions('load_id'), default=0)}"
    )
    checkpoint_folder.add_marker(f"load_id={store.last_load}")
    new_posts = (
        store.read(name).filter(since_last_refresh).select("page")
        for name in POST_SHEETS
    )
    return _brand_summary(star, union_all(new_posts))


def union_ingested_rows(sheets: Tables, store: IngestStore) -> dict[str, DataFrame]:
    """Union each sheet with its ingested rows, cast to the sheet's schema."""
    raw_tables = {
        name: store.read(name).withColumn(
            "scraped_at", format_utc_timestamp("scraped_at")
        )
        for name in SHEETS
    }
    raw_tables["fb_comments"] = raw_tables["fb_comments"].withColumns(
        {
            "comment_id_treated": F.col("comment_id"),
            "post_id": F.expr(r"if(post_id RLIKE r'^\d+\z', post_id, NULL)"),
        }
    )

    def cast_and_union(sheet_df: DataFrame, raw_df: DataFrame) -> DataFrame:
        common_cols = [
            (column, dtype)
            for column, dtype in sheet_df.dtypes
            if column in raw_df.columns
        ]
        cast_exprs = (
            f"CAST({column} AS {dtype}) AS {column}" for column, dtype in common_cols
        )
        return sheet_df.unionByName(
            raw_df.selectExpr(*cast_exprs), allowMissingColumns=True
        )

    return {name: cast_and_union(sheets[name], raw_tables[name]) for name in SHEETS}


def _brand_summary(star: Tables, new_posts: DataFrame) -> DataFrame:
    """Summarize the star schema by brand, pre-aggregating both join sides to one row per post."""
    grouped_posts = star["fact_posts"].groupBy("post_id", "brand_id")
    grouped_comments = star["dim_comments"].groupBy("post_id")
    comment_aggs = alias_columns(
        comment_rows="count(*)", complaints=f"count_if(customer_intent = '{COMPLAINT}')"
    )
    brand_totals = (
        grouped_posts.agg(*alias_columns(post_rows="count(*)", likes="sum(likes)"))
        .join(grouped_comments.agg(*comment_aggs), "post_id", "left")
        .groupBy("brand_id")
        .agg(
            *alias_columns(
                post_rows="sum(post_rows)",
                total_likes="sum(likes)",
                comment_rows="sum(comment_rows)",
                complaints="sum(complaints)",
            )
        )
    )
    new_post_counts = new_posts.groupBy(*alias_columns(brand_name="page")).agg(
        *alias_columns(new_post_rows="count(*)")
    )
    brands = (
        star["dim_brand"]
        .join(brand_totals, "brand_id")
        .join(new_post_counts, "brand_name", "left")
    )
    return brands.fillna(0, ["new_post_rows", "comment_rows", "complaints"]).select(
        "brand_name",
        "brand_id",
        "post_rows",
        "new_post_rows",
        "total_likes",
        "comment_rows",
        "complaints",
    )
