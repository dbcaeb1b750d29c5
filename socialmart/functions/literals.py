"""Convert Python constants to Spark SQL literals and small DataFrames."""

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def sql_text(value: str) -> str:
    """Quote `value` as a SQL string, escaping `$` to prevent Spark's `${...}` substitution."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def quote_identifier(column: str) -> str:
    """Quote a column name with backticks so it can contain spaces or dots."""
    return "`" + column.replace("`", "``") + "`"


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame inlined in the query plan, so it needs no Python worker."""
    records_expr = f"from_json({sql_text(json.dumps(rows))}, 'ARRAY<STRUCT<{schema}>>')"
    # LIMIT gives the optimizer the row count and lets it eliminate joins with an empty table.
    return spark.sql(f"SELECT inline({records_expr}) LIMIT {len(rows)}")
