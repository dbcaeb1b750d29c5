"""Helpers for DataFrame projections, unions and joins."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialmart.functions.literals import quote_identifier


def alias_columns(**columns: Column | str) -> list[Column]:
    """Alias each column or SQL expression to its keyword name, for use in `select` and `agg`."""
    return [
        (
            F.expr(f"{column} AS `{name}`")
            if isinstance(column, str)
            else column.alias(name)
        )
        for name, column in columns.items()
    ]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def with_pushdown_barrier(df: DataFrame, /, **columns: Column | str) -> DataFrame:
    """Add expensive columns and block predicate pushdown for later filters on them.

    Spark pushes a filter below a projection by inlining the projected expression at every
    reference. These columns come from a generator, which such filters cannot be pushed below.
    """
    return df.select("*", F.inline(F.array(F.struct(*alias_columns(**columns)))))


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    Spark broadcasts the lookup if it is small enough, and otherwise splits skewed partitions of
    `df` across tasks. It skips this skew join optimization if the join shares its partitioning
    with an adjacent aggregation on the same keys, so the partitioning is hidden from the planner.
    """
    non_null_df = lookup_df.filter(
        " AND ".join(f"{key} IS NOT NULL" for key in join_keys)
    )
    return _hide_partitioning(
        df.join(_hide_partitioning(non_null_df, join_keys), list(join_keys), how),
        join_keys,
    )


def _hide_partitioning(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pass `keys` unchanged through a generator to hide their partitioning from the planner."""
    other_cols = (
        quote_identifier(column) for column in df.columns if column not in keys
    )
    return df.selectExpr(f"inline(array(struct({', '.join(keys)})))", *other_cols)
