"""Declarative column conversions that can be applied and audited."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StringType

from socialmart.operators.frames import alias_columns


class Conversion(NamedTuple):
    """A type conversion: `convert` reads the `source` column and returns null on failure."""

    source: str
    convert: Callable[[str], Column]


Conversions = Mapping[str, Conversion]


def in_place_conversions(
    convert: Callable[[str], Column], *columns: str
) -> dict[str, Conversion]:
    """Build conversions that apply `convert` to each of `columns` without renaming them."""
    return {column: Conversion(column, convert) for column in columns}


def convert_columns(df: DataFrame, conversions: Conversions) -> DataFrame:
    """Add or replace the columns in `conversions`, each computed from the original row."""
    return df.withColumns(
        {name: spec.convert(spec.source) for name, spec in conversions.items()}
    )


def count_failures(df: DataFrame, conversions: Conversions) -> DataFrame:
    """Count non-empty source values (`filled`) and conversion failures (`failed`) per column."""
    converted_df = convert_columns(
        df, {f"_{name}": spec for name, spec in conversions.items()}
    )
    count_exprs = []
    for name, (source, _) in conversions.items():
        is_string = isinstance(df.schema[source].dataType, StringType)
        has_value = f"{source} <> ''" if is_string else f"{source} IS NOT NULL"
        count_exprs.append(
            f"""struct('{name}' AS column_name, count_if({has_value}) AS filled,
                       count_if({has_value} AND _{name} IS NULL) AS failed)"""
        )
    return converted_df.agg(
        *alias_columns(counts=f"array({', '.join(count_exprs)})")
    ).selectExpr("inline(counts)")
