"""Handle schema drift when appending rows to an existing table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegralType, StructField

from socialmart.functions.cells import as_count
from socialmart.functions.literals import quote_identifier


def union_with_schema_drift(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Union two DataFrames by column name, preserving all columns and values.

    Missing columns are filled with null. On a type mismatch, integers are widened and all other
    types are cast to string, as Spark's coercion would round long IDs or fail on non-numeric text.
    """
    mismatched_cols = []
    for name in set(existing_df.columns) & set(new_df.columns):
        dtypes = {existing_df.schema[name].dataType, new_df.schema[name].dataType}
        if len(dtypes) > 1 and not all(
            isinstance(dtype, IntegralType) for dtype in dtypes
        ):
            mismatched_cols.append(name)

    def align_types(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: _as_text(df.schema[name]) for name in mismatched_cols}
        )

    return align_types(existing_df).unionByName(
        align_types(new_df), allowMissingColumns=True
    )


def _as_text(field: StructField) -> Column:
    """Cast a column to string, formatting whole doubles as integers so that IDs still match."""
    name = quote_identifier(field.name)
    string_col = F.col(name).cast("string")
    if not isinstance(field.dataType, DoubleType):
        return string_col
    return F.when(
        as_count(name) == F.col(name), as_count(name).cast("string")
    ).otherwise(string_col)
