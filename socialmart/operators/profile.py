"""Exact and approximate column profiling with a single scan per table."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, NumericType, StringType

from socialmart.functions.literals import create_literal_df, quote_identifier
from socialmart.operators.frames import alias_columns, union_all
from socialmart.sources.tables import Tables

# 2**14 registers give a standard error of 0.8% at no more than 16 KB per HyperLogLog sketch.
SKETCH_BITS = 14

_COUNT_COLUMNS = ["row_count", "nulls", "empties", "distinct_values"]
_FINITE_NUMBER = "if(abs(number) < double('inf'), number, NULL)"


class UnpivotedCells:
    """Tables unpivoted to one row per cell, so that a single aggregation covers every column.

    `build_exprs(column, dtype)` returns the SQL expressions that represent a cell in `rows`, or
    None to skip the column. `slot` is an integer ID for the source table and column.
    """

    def __init__(
        self,
        tables: Tables,
        build_exprs: Callable[[str, DataType], Mapping[str, str] | None],
    ):
        columns, unpivoted_dfs = [], []
        for table_name, df in tables.items():
            struct_exprs = []
            for field in df.schema:
                if exprs := build_exprs(quote_identifier(field.name), field.dataType):
                    slot = len(columns)
                    fields_sql = ", ".join(
                        f"{sql} AS {alias}" for alias, sql in exprs.items()
                    )
                    struct_exprs.append(f"struct({slot} AS slot, {fields_sql})")
                    columns.append(
                        {"sheet": table_name, "column_name": field.name, "slot": slot}
                    )
            if struct_exprs:
                unpivoted_dfs.append(
                    df.selectExpr(f"inline(array({', '.join(struct_exprs)}))")
                )
        self.rows = union_all(unpivoted_dfs)
        self._columns = create_literal_df(
            self.rows.sparkSession,
            columns,
            "sheet STRING, column_name STRING, slot INT",
        )

    def by_column(self, stats_df: DataFrame, count_cols: list[str]) -> DataFrame:
        """Attach table and column names to `stats_df`, which has at most one row per slot.

        Columns with no statistics get 0 in `count_cols`.
        """
        joined_df = self._columns.join(F.broadcast(stats_df), "slot", "left")
        return joined_df.drop("slot").fillna(0, count_cols)


def exact_profile(tables: Tables) -> DataFrame:
    """Compute row, null, empty and distinct counts, string lengths and numeric range per column."""

    def build_exprs(column: str, dtype: DataType) -> dict[str, str]:
        # Compare doubles numerically so that 0.0 and -0.0 count as one distinct value.
        text_expr = "NULL" if isinstance(dtype, DoubleType) else column
        return {**_cell_metric_exprs(column, dtype), "text": f"string({text_expr})"}

    cells = UnpivotedCells(tables, build_exprs)
    counts_df = cells.rows.groupBy(*cells.rows.columns).agg(
        *alias_columns(copies="count(*)")
    )
    flagged_df = counts_df.selectExpr(
        "*", "text IS NOT NULL OR number IS NOT NULL AS filled"
    )
    return cells.by_column(
        _aggregate_profiles(flagged_df, distinct_values="count_if(filled)"),
        _COUNT_COLUMNS,
    )


def estimated_profile(tables: Tables) -> DataFrame:
    """Profile like `exact_profile`, but estimate `distinct_values` and an added `median_value`.

    Only fixed-size sketches are shuffled, not the distinct values themselves.
    """

    def build_exprs(column: str, dtype: DataType) -> dict[str, str]:
        return {
            **_cell_metric_exprs(column, dtype),
            "fingerprint": f"nvl2({column}, xxhash64({column}), NULL)",
        }

    cells = UnpivotedCells(tables, build_exprs)
    stats_df = _aggregate_profiles(
        cells.rows.selectExpr("*", "1 AS copies", "fingerprint IS NOT NULL AS filled"),
        distinct_values=f"hll_sketch_estimate(hll_sketch_agg(fingerprint, {SKETCH_BITS}))",
        median_value="approx_percentile(number, 0.5, 1000)",
    )
    return cells.by_column(stats_df, _COUNT_COLUMNS)


def _cell_metric_exprs(column: str, dtype: DataType) -> dict[str, str]:
    return {
        "characters": (
            f"length({column})" if isinstance(dtype, StringType) else "int(NULL)"
        ),
        "number": (
            f"double({column})" if isinstance(dtype, NumericType) else "double(NULL)"
        ),
    }


def _aggregate_profiles(
    cells_df: DataFrame, distinct_values: str, **extra_metrics: str
) -> DataFrame:
    """Aggregate profile metrics per slot, weighting each row by its `copies` count."""
    metrics = alias_columns(
        row_count="sum(copies)",
        nulls="sum(if(filled, 0, copies))",
        empties="sum(if(characters = 0, copies, 0))",
        distinct_values=distinct_values,
        min_length="min(characters)",
        max_length="max(characters)",
        min_value="min(number)",
        max_value="max(number)",
        mean_value="sum(number * copies) / sum(nvl2(number, copies, NULL))",
        **extra_metrics,
    )
    return (
        cells_df.withColumn("number", F.expr(_FINITE_NUMBER))
        .groupBy("slot")
        .agg(*metrics)
    )
