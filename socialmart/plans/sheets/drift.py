"""Append newly flattened comments to sheets with schema drift from manual edits."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from socialmart.operators.drift import union_with_schema_drift
from socialmart.operators.frames import alias_columns, union_all
from socialmart.plans.ingest.flatten import flatten_items
from socialmart.sources.schemas import COMMENT_SHEETS
from socialmart.sources.sinks import overwrite
from socialmart.sources.tables import InputTables
from socialmart.workspace import run_concurrently, scratch_folder

# Maps manually renamed sheet columns to their names in the ingest schema.
_RENAMED_COLUMNS = {"comment_id_treated": "comment_id"}

# Lineage columns link a raw row to its payload and are excluded from the sheets.
_LINEAGE_COLUMNS = ("post_item_id", "item_id", "idx", "run_no")


def comments_drift_append(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append landed comments to copies of the comment sheets and report column completeness.

    Columns from both sides are preserved; `origin` shows whether a column came from the sheet,
    the new rows or both.
    """
    output_dir = output_dir or scratch_folder(spark, "merged-comments")
    tables = InputTables(spark, input_dir)
    flattened = flatten_items(tables["post_payloads"], tables["comment_payloads"])

    def append_comments(name: str) -> DataFrame:
        sheet_df = tables[name].withColumnsRenamed(_RENAMED_COLUMNS)
        incoming_df = flattened[name].drop(*_LINEAGE_COLUMNS)
        stored_df = overwrite(
            union_with_schema_drift(sheet_df, incoming_df), f"{output_dir}/{name}"
        )
        column_origins = dict.fromkeys(sheet_df.columns, "sheet") | {
            column: "both" if column in sheet_df.columns else "new"
            for column in incoming_df.columns
        }
        return _measure_completeness(name, stored_df, column_origins)

    append_tasks = {name: partial(append_comments, name) for name in COMMENT_SHEETS}
    return union_all(run_concurrently(spark, **append_tasks).values())


def _measure_completeness(
    sheet_name: str, df: DataFrame, column_origins: dict[str, str]
) -> DataFrame:
    metrics_sql = ", ".join(
        f"""struct('{column}' AS column_name, '{column_origins[column]}' AS origin, count(*) AS row_count,
                   count_if({column} {"<> ''" if dtype == "string" else "IS NOT NULL"}) AS filled)"""
        for column, dtype in df.dtypes
    )
    completeness_df = df.agg(*alias_columns(levels=f"array({metrics_sql})"))
    return completeness_df.selectExpr(f"'{sheet_name}' AS sheet", "inline(levels)")
