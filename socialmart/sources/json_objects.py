"""Strict parsing of a string column that should contain exactly one JSON object."""

import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The field name is random so that input data cannot spoof it.
_SENTINEL = f"_{secrets.token_hex(8)}"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_irregular",
}


def parse_objects(df: DataFrame, column: str, fields: str = "") -> DataFrame:
    """Parse `fields` from the JSON in `column` into an `item` struct and add a `readable` flag.

    `readable` is true for exactly one complete object. A type mismatch nulls only that field.
    Declare arrays and maps of objects with STRING elements and parse those individually, so
    that an invalid element does not affect the others either.
    """
    if not fields:
        return _parse(df, column, f"STRUCT<{_SENTINEL} STRING>").withColumn(
            "item", F.struct()
        )
    parsed = _parse(df, column, f"STRUCT<{fields}, {_SENTINEL} STRING>")
    return parsed.withColumn("item", F.col("item").dropFields(_SENTINEL))


def parse_valid_objects(df: DataFrame, column: str, fields: str = "") -> DataFrame:
    """Return rows where `column` is one complete JSON object, with `fields` parsed into `item`."""
    return parse_objects(df, column, fields).filter("readable").drop("readable")


def parse_valid_maps(df: DataFrame, column: str) -> DataFrame:
    """Return rows where `column` is one complete JSON object, parsed into the map `item`."""
    return _parse(df, column, "MAP<STRING, STRING>").filter("readable").drop("readable")


def find_malformed_objects(df: DataFrame, column: str) -> DataFrame:
    """Return rows where `column` is not exactly one complete JSON object."""
    return parse_objects(df, column).filter("NOT readable").drop("item", "readable")


def _parse(df: DataFrame, column: str, item_type: str) -> DataFrame:
    # from_json ignores trailing content and returns partial results for malformed input. Wrap the
    # input in an array before a sentinel: it is one complete value only if the sentinel is second.
    prefix = f'{{"{_SENTINEL}":['
    suffix = f',{{"{_SENTINEL}":"end"}}]}}'
    envelope = F.concat(F.lit(prefix), F.col(column), F.lit(suffix))
    schema = f"{_SENTINEL} ARRAY<{item_type}>, _irregular STRING"
    # Use a generator to parse once; otherwise pushed-down filters would re-evaluate from_json.
    parsed = df.select(
        "*", F.inline(F.array(F.from_json(envelope, schema, _STRICT_JSON_OPTIONS)))
    )
    # Corrupt records have either a type mismatch or invalid syntax. Only these are revalidated.
    is_valid_expr = f"""
        get({_SENTINEL}, 0) IS NOT NULL AND get({_SENTINEL}, 1)['{_SENTINEL}'] IS NOT NULL
        AND (_irregular IS NULL OR json_object_keys({column}) IS NOT NULL)"""
    return parsed.selectExpr(
        *df.columns, f"get({_SENTINEL}, 0) AS item", f"{is_valid_expr} AS readable"
    )
