"""CSV export and ingestion for the four sheets, since spreadsheets are delivered as CSV."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from socialmart.operators.frames import union_all
from socialmart.sources.csv_files import read_csv, write_csv
from socialmart.sources.schemas import INPUT_SCHEMAS, SHEETS
from socialmart.sources.sinks import overwrite
from socialmart.sources.tables import InputTables, Tables
from socialmart.workspace import run_concurrently, scratch_folder

# Each sheet's ID and text columns, which are the most likely to be corrupted by CSV parsing.
_ROUND_TRIP_CHECK_COLUMNS = {
    "fb_posts": ("post_id", "post_text"),
    "ig_posts": ("post_id", "caption"),
    "fb_comments": ("comment_id_treated", "comment_text"),
    "ig_comments": ("comment_id", "comment_text"),
}


def export_sheets(spark: SparkSession, sheets: Tables, csv_dir: str) -> None:
    """Write each sheet as CSV to `<csv_dir>/<sheet>`."""
    run_concurrently(
        spark,
        **{
            name: partial(write_csv, sheets[name], f"{csv_dir}/{name}")
            for name in SHEETS
        },
    )


def load_csv_sheets(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV files in `<input_dir>/<sheet>` into Parquet input tables for downstream jobs.

    The load fails if a file's header doesn't match the sheet's schema. Returns the ID, text and
    non-null value count of every loaded row.
    """
    output_dir = output_dir or scratch_folder(spark, "loaded-sheets")

    def load_sheet(name: str) -> DataFrame:
        df = read_csv(spark, f"{input_dir}/{name}", INPUT_SCHEMAS[name])
        return _summarize_rows(name, overwrite(df, f"{output_dir}/{name}.parquet"))

    return union_all(
        run_concurrently(
            spark, **{name: partial(load_sheet, name) for name in SHEETS}
        ).values()
    )


def sheet_csv_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip the sheets through CSV and return a summary of each loaded row."""
    output_dir = output_dir or scratch_folder(spark, "csv-sheets")
    export_sheets(spark, InputTables(spark, input_dir), f"{output_dir}/csv")
    return load_csv_sheets(spark, f"{output_dir}/csv", f"{output_dir}/tables")


def _summarize_rows(sheet_name: str, df: DataFrame) -> DataFrame:
    id_column, text_column = _ROUND_TRIP_CHECK_COLUMNS[sheet_name]
    non_null_count_expr = " + ".join(
        f"int({column} IS NOT NULL)" for column in df.columns[1:]
    )
    return df.selectExpr(
        f"'{sheet_name}' AS sheet",
        "sheet_row",
        "page",
        f"{id_column} AS record_id",
        f"{text_column} AS body",
        f"{non_null_count_expr} AS filled_cells",
    )
