"""Build the five star schema tables from the four sheets and publish them."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from socialmart.operators.frames import union_all
from socialmart.plans.sheets.typed import (
    count_conversion_failures,
    union_comments,
    log_conversion_failures,
)
from socialmart.plans.star.dimensions import (
    CALENDAR_END,
    CALENDAR_START,
    build_date_dimension,
)
from socialmart.plans.star.facts import (
    DIM_COMMENTS_COLUMNS,
    build_post_tables,
    filter_star_comments,
)
from socialmart.sources.sinks import overwrite
from socialmart.sources.tables import InputTables, Tables
from socialmart.workspace import run_concurrently, scratch_folder

STAR_TABLES = ("dim_date", "dim_brand", "dim_campaign", "fact_posts", "dim_comments")

_LIKES_COLUMNS = {"fact_posts": "likes", "dim_comments": "comment_likes"}


def plan_star(
    sheets: Tables, dim_date: DataFrame, traced: bool = False
) -> dict[str, DataFrame]:
    """Return the five star schema DataFrames by table name, without publishing them.

    With `traced`, posts and comments keep `sheet_row` for lineage.
    """
    comments = filter_star_comments(union_comments(sheets)).select(
        *DIM_COMMENTS_COLUMNS, "sheet_row"
    )
    star_tables = {
        "dim_date": dim_date,
        **build_post_tables(sheets),
        "dim_comments": comments,
    }
    return (
        star_tables
        if traced
        else {name: df.drop("sheet_row") for name, df in star_tables.items()}
    )


def overwrite_all(
    spark: SparkSession, tables: Tables, output_dir: str
) -> dict[str, DataFrame]:
    """Overwrite each table at `<output_dir>/<name>` and return the stored tables."""
    write_tasks = {
        name: partial(overwrite, tables[name], f"{output_dir}/{name}")
        for name in tables
    }
    return run_concurrently(spark, **write_tasks)


def publish_star(
    spark: SparkSession, sheets: Tables, dim_date: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Overwrite the star schema tables and conversion failure counts in `output_dir`."""
    failures_dir = f"{output_dir}/conversion_failures"
    return run_concurrently(
        spark,
        star=lambda: overwrite_all(spark, plan_star(sheets, dim_date), output_dir),
        failures=lambda: log_conversion_failures(
            overwrite(count_conversion_failures(sheets), failures_dir)
        ),
    )["star"]


def read_star(spark: SparkSession, star_dir: str) -> dict[str, DataFrame]:
    """Read the tables of a previously published star schema."""
    return {name: spark.read.parquet(f"{star_dir}/{name}") for name in STAR_TABLES}


def compute_star_metrics(star_tables: Tables) -> DataFrame:
    """Compute each table's row count, distinct key count and, where applicable, total likes."""

    def compute_table_metrics(name: str) -> DataFrame:
        total_likes_expr = (
            f"coalesce(sum({_LIKES_COLUMNS[name]}), 0)"
            if name in _LIKES_COLUMNS
            else "NULL"
        )
        return star_tables[name].selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"count(DISTINCT {star_tables[name].columns[0]}) AS distinct_keys",
            f"bigint({total_likes_expr}) AS total_likes",
        )

    return union_all(map(compute_table_metrics, STAR_TABLES))


def star_build(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_day: date = CALENDAR_START,
    last_day: date = CALENDAR_END,
) -> DataFrame:
    """Rebuild the star schema from the sheets and return metrics for the stored tables.

    Every table is fully overwritten, so an interrupted build can be recovered by rerunning it.
    """
    output_dir = output_dir or scratch_folder(spark, "star")
    sheets = InputTables(spark, input_dir)
    dim_date = build_date_dimension(spark, first_day, last_day)
    return compute_star_metrics(publish_star(spark, sheets, dim_date, output_dir))
