"""Column-level profiling of the four raw sheets, before type conversion."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from socialmart.operators.auto_type import apply_types, infer_types
from socialmart.operators.profile import estimated_profile, exact_profile
from socialmart.sources.schemas import SHEETS
from socialmart.sources.sinks import overwrite
from socialmart.sources.tables import InputTables, Tables
from socialmart.workspace import run_concurrently, scratch_folder


def sheet_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exact null, empty and distinct counts, lengths and ranges for every sheet column."""
    return exact_profile(_read_sheet_data(spark, input_dir))


def approx_sheet_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate every sheet column's distinct count and median without shuffling the raw values."""
    return estimated_profile(_read_sheet_data(spark, input_dir)).selectExpr(
        "sheet",
        "column_name",
        "row_count - nulls AS filled",
        "distinct_values AS distinct_estimate",
        "median_value AS median_estimate",
    )


def auto_type_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer the narrowest type for each string column and write the sheets cast to those types."""
    output_dir = output_dir or scratch_folder(spark, "retyped-sheets")
    tables = InputTables(spark, input_dir)
    sheets = {name: tables[name] for name in SHEETS}
    report = overwrite(infer_types(sheets), f"{output_dir}/chosen_types")
    inferred_types = report.collect()

    def write_typed_sheet(name: str) -> None:
        column_types = {
            row.column_name: row.chosen_type
            for row in inferred_types
            if row.sheet == name
        }
        overwrite(apply_types(sheets[name], column_types), f"{output_dir}/{name}")

    run_concurrently(
        spark, **{name: partial(write_typed_sheet, name) for name in SHEETS}
    )
    return report


def _read_sheet_data(spark: SparkSession, input_dir: str) -> Tables:
    tables = InputTables(spark, input_dir)
    return {name: tables[name].drop("sheet_row") for name in SHEETS}
