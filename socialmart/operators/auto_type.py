"""Infer and apply the narrowest type that fits every value of a string column."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from socialmart.functions.cells import CLOCK_PATTERN, DATE_PATTERN
from socialmart.functions.literals import quote_identifier
from socialmart.operators.frames import alias_columns
from socialmart.operators.profile import UnpivotedCells
from socialmart.sources.tables import Tables

# Spark type for each inferred type. A byte is unsigned, so it doesn't fit Spark's signed TINYINT.
SPARK_TYPES = {
    "empty": "STRING",
    "byte": "SMALLINT",
    "int16": "SMALLINT",
    "int32": "INT",
    "int64": "BIGINT",
    "double": "DOUBLE",
    "date": "DATE",
    "datetime": "TIMESTAMP_NTZ",
    "text": "STRING",
    "unicode_text": "STRING",
}

# Up to 18 digits and no leading zero, so that long IDs and codes such as 007 remain strings.
_INTEGER_PATTERN = r"-?(0|[1-9]\d{0,17})"

_INTEGER = 1
_DECIMAL = 2
_DATE = 4
_DATETIME = 8
_LATIN_TEXT = 16
_WIDE_TEXT = 32

# Run the cheap checks first so that free text short-circuits before the numeric regexes.
_VALUE_SHAPE_SQL = rf"""
    CASE WHEN octet_length(text) > characters
             THEN if(text RLIKE r'[^\x00-\xFF]', {_WIDE_TEXT}, {_LATIN_TEXT})
         WHEN text NOT BETWEEN '-' AND ':' THEN {_LATIN_TEXT}
         WHEN text RLIKE r'^{_INTEGER_PATTERN}(\.\d+)?\z'
             THEN if(contains(text, '.'), {_DECIMAL}, {_INTEGER})
         WHEN characters = 10 AND text RLIKE r'^{DATE_PATTERN}'
              AND try_cast(text AS DATE) IS NOT NULL THEN {_DATE}
         WHEN characters = 19 AND text RLIKE r'^{DATE_PATTERN} {CLOCK_PATTERN}'
              AND try_cast(text AS TIMESTAMP_NTZ) IS NOT NULL THEN {_DATETIME}
         ELSE {_LATIN_TEXT} END"""

_INFERRED_TYPE_SQL = f"""
    CASE WHEN filled = 0 THEN 'empty'
         WHEN shapes = {_INTEGER} THEN
             CASE WHEN lowest >= 0 AND highest < {2**8} THEN 'byte'
                  WHEN lowest >= {-(2**15)} AND highest < {2**15} THEN 'int16'
                  WHEN lowest >= {-(2**31)} AND highest < {2**31} THEN 'int32'
                  ELSE 'int64' END
         WHEN shapes <= {_INTEGER | _DECIMAL} THEN 'double'
         WHEN shapes = {_DATE} THEN 'date'
         WHEN shapes = {_DATETIME} THEN 'datetime'
         WHEN shapes < {_WIDE_TEXT} THEN 'text'
         ELSE 'unicode_text' END"""


def infer_types(tables: Tables) -> DataFrame:
    """Infer a `chosen_type` for each string column that fits all of its non-empty values."""
    cells = UnpivotedCells(
        tables,
        lambda column, dtype: {"text": column} if dtype == StringType() else None,
    )
    non_empty_df = cells.rows.filter("text <> ''").selectExpr(
        "*", "length(text) AS characters"
    )
    classified_df = non_empty_df.withColumn("shape", F.expr(_VALUE_SHAPE_SQL))
    integer_expr = f"if(shape = {_INTEGER}, try_cast(text AS BIGINT), NULL)"
    stats_df = classified_df.groupBy("slot").agg(
        *alias_columns(
            filled="count(*)",
            max_length="max(characters)",
            shapes="bit_or(shape)",
            lowest=f"min({integer_expr})",
            highest=f"max({integer_expr})",
        )
    )
    return cells.by_column(stats_df, ["filled", "max_length"]).select(
        "sheet",
        "column_name",
        *alias_columns(chosen_type=_INFERRED_TYPE_SQL),
        "filled",
        "max_length",
    )


def apply_types(df: DataFrame, inferred_types: Mapping[str, str]) -> DataFrame:
    """Cast columns to their `inferred_types`. Empty strings in cast columns become null."""
    return df.withColumns(
        {
            column: F.expr(
                f"CAST(nullif({quote_identifier(column)}, '') AS {SPARK_TYPES[type_name]})"
            )
            for column, type_name in inferred_types.items()
            if SPARK_TYPES[type_name] != "STRING"
        }
    )
