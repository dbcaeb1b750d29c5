"""Publish the star schema as catalog tables and compute reports from a published star schema."""

import uuid
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialmart.functions.literals import sql_text
from socialmart.operators.frames import alias_columns, union_all
from socialmart.plans.star.build import STAR_TABLES, plan_star, read_star
from socialmart.plans.star.dimensions import (
    CALENDAR_END,
    CALENDAR_START,
    build_date_dimension,
)
from socialmart.plans.star.reports import build_standard_reports
from socialmart.sources.tables import InputTables, Tables
from socialmart.workspace import run_concurrently, scratch_folder

_PERIOD_COLUMNS = ("year", "month_num", "month_name")


def publish_tables(
    spark: SparkSession,
    star_tables: Tables,
    namespace: str,
    table_format: str = "parquet",
) -> None:
    """Overwrite the star schema tables in an existing `namespace` and verify their row counts.

    If the namespace has a location, each table gets the explicit path `<location>/<name>`, because
    Spark refuses to create a managed table over files left by an interrupted run.
    """
    location = spark.catalog.getDatabase(namespace).locationUri

    def overwrite_table(name: str) -> None:
        options = {"path": f"{location}/{name}"} if location else {}
        star_tables[name].write.saveAsTable(
            f"{namespace}.{name}", table_format, "overwrite", **options
        )
        expected_count = star_tables[name].count()
        published_count = spark.table(f"{namespace}.{name}").count()
        if expected_count != published_count:
            raise RuntimeError(
                f"{namespace}.{name} has {published_count} rows instead of {expected_count}."
            )

    run_concurrently(
        spark, **{name: partial(overwrite_table, name) for name in STAR_TABLES}
    )


def report_measures(star_tables: Tables) -> DataFrame:
    """Unpivot and union the three standard reports, with one row per report row and measure."""

    def unpivot_report(name: str, report: DataFrame) -> DataFrame:
        subject_column, *measure_columns = report.drop(*_PERIOD_COLUMNS).columns
        month_key_expr = "year * 100 + month_num" if "year" in report.columns else "0"
        id_columns = alias_columns(
            report=F.lit(name), subject=subject_column, month_key=month_key_expr
        )
        return report.unpivot(id_columns, measure_columns, "measure", "measure_value")

    return union_all(
        unpivot_report(name, report)
        for name, report in build_standard_reports(star_tables).items()
    )


def stored_star_reports(
    spark: SparkSession, input_dir: str, by_name: bool = False
) -> DataFrame:
    """Compute the three standard reports from a published star schema without reading the sheets.

    `input_dir` is the output directory of `star_build`, or a catalog namespace if `by_name` is set.
    """
    if by_name:
        return report_measures(
            {name: spark.table(f"{input_dir}.{name}") for name in STAR_TABLES}
        )
    return report_measures(read_star(spark, input_dir))


def published_star_reports(
    spark: SparkSession,
    input_dir: str,
    namespace: str | None = None,
    table_format: str = "parquet",
    first_day: date = CALENDAR_START,
    last_day: date = CALENDAR_END,
) -> DataFrame:
    """Publish the star schema as five catalog tables and compute the three reports from them.

    Creates `namespace` if it doesn't exist and fully overwrites any previously published tables.
    If `namespace` is omitted, performs a trial run in a new namespace backed by scratch storage.
    """
    if namespace:
        spark.sql("CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(?)", [namespace])
    else:
        namespace = f"star_trial_{uuid.uuid4().hex}"
        location = scratch_folder(spark, "star")
        spark.sql(f"CREATE NAMESPACE {namespace} LOCATION {sql_text(location)}")
    star_tables = plan_star(
        InputTables(spark, input_dir), build_date_dimension(spark, first_day, last_day)
    )
    publish_tables(spark, star_tables, namespace, table_format)
    return stored_star_reports(spark, namespace, by_name=True)
