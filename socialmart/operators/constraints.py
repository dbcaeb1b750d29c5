"""Validate not-null, primary key and foreign key constraints, which Parquet does not enforce.

All checks share one scan per table and one aggregation by key value. Tables are never joined, so
a skewed key, even one referenced by a third of the rows, costs no more than any other.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from socialmart.functions.literals import create_literal_df
from socialmart.operators.frames import alias_columns, union_all
from socialmart.sources.tables import Tables

_CONSTRAINTS_SCHEMA = """
    kind STRING, table_name STRING, column_name STRING, fk_name STRING, referenced_table STRING,
    referenced_column STRING, _slot INT"""


@dataclass(frozen=True)
class Constraint:
    """A single-column constraint, created with `not_null`, `primary_key` or `foreign_key`."""

    kind: str
    table_name: str
    column_name: str
    fk_name: str | None = None
    referenced_table: str | None = None
    referenced_column: str | None = None


def not_null(table: str, column: str) -> Constraint:
    """Create a constraint requiring `column` to contain no nulls."""
    return Constraint("not_null", table, column)


def primary_key(table: str, column: str) -> Constraint:
    """Create a constraint requiring the values of `column` to be unique."""
    return Constraint("primary_key", table, column)


def foreign_key(name: str, table: str, column: str, parent_table: str) -> Constraint:
    """Create a foreign key from `column` to the column of the same name in `parent_table`.

    A column can reference only one parent table.
    """
    return Constraint("foreign_key", table, column, name, parent_table, column)


def audit_constraints(tables: Tables, constraints: Sequence[Constraint]) -> DataFrame:
    """Count the `violations` of each constraint: null rows, duplicated values or orphan rows."""
    counts_df = _count_values(tables, constraints, tell_copies=False)
    violations_df = counts_df.groupBy("_slot").agg(
        *alias_columns(
            not_null="sum(row_count) FILTER (WHERE key_value IS NULL)",
            primary_key="count(key_value) FILTER (WHERE row_count > 1)",
            foreign_key="sum(row_count) FILTER (WHERE key_value IS NOT NULL AND NOT in_parent)",
        )
    )
    constraints_df = _build_constraints_df(counts_df, constraints)
    violations_expr = """
        coalesce(CASE kind WHEN 'not_null' THEN not_null WHEN 'primary_key' THEN primary_key
                           ELSE foreign_key END, 0)"""
    # Safe to broadcast: there is at most one row per constraint.
    return constraints_df.join(F.broadcast(violations_df), "_slot", "left").select(
        *constraints_df.drop("_slot").columns,
        *alias_columns(violations=violations_expr),
    )


def find_key_violations(tables: Tables, constraints: Sequence[Constraint]) -> DataFrame:
    """Return each value that violates a primary or foreign key, with the violated constraint.

    `row_count` is the number of rows with the value and `distinct_rows` is how many of them are
    distinct, which distinguishes exact duplicates from conflicting records.
    """
    counts_df = _count_values(tables, constraints, tell_copies=True).filter(
        "key_value IS NOT NULL"
    )
    return (
        counts_df.join(
            F.broadcast(_build_constraints_df(counts_df, constraints)), "_slot"
        )
        .filter(
            "kind = 'primary_key' AND row_count > 1 OR kind = 'foreign_key' AND NOT in_parent"
        )
        .drop("_slot", "in_parent")
    )


def _assign_column_slots(constraints: Sequence[Constraint]) -> list[int]:
    """Return each constraint's slot, an integer ID for its (table, column) pair."""
    columns = [
        (constraint.table_name, constraint.column_name) for constraint in constraints
    ]
    return [columns.index(column) for column in columns]


def _build_constraints_df(
    df: DataFrame, constraints: Sequence[Constraint]
) -> DataFrame:
    rows = [
        {**asdict(constraint), "_slot": slot}
        for constraint, slot in zip(constraints, _assign_column_slots(constraints))
    ]
    return create_literal_df(df.sparkSession, rows, _CONSTRAINTS_SCHEMA)


def _count_values(
    tables: Tables, constraints: Sequence[Constraint], tell_copies: bool
) -> DataFrame:
    """Count rows per constrained column and value, and flag values found in the parent table."""
    key_exprs: dict[str, set[str]] = {}
    for constraint, slot in zip(constraints, _assign_column_slots(constraints)):
        column_refs = [(constraint.table_name, constraint.column_name, False)]
        if constraint.referenced_table:
            column_refs.append(
                (constraint.referenced_table, constraint.referenced_column, True)
            )
        dtypes = (
            tables[table].schema[column].dataType for table, column, _ in column_refs
        )
        is_integer = all(isinstance(dtype, IntegralType) for dtype in dtypes)
        for table, column, is_parent in column_refs:
            # Most keys are integers, which are cheaper to shuffle than their string form.
            value_sql = (
                f"bigint({column}), ''" if is_integer else f"0L, string({column})"
            )
            key_exprs.setdefault(table, set()).add(
                f"{slot}, {value_sql}, {is_parent}, {is_integer}"
            )

    def unpivot_keys(table_name: str) -> DataFrame:
        df = tables[table_name]
        if tell_copies:
            df = df.groupBy(*df.columns).agg(*alias_columns(_copies="count(*)"))
        stack_expr = f"stack({len(key_exprs[table_name])}, {', '.join(sorted(key_exprs[table_name]))})"
        return df.selectExpr(
            f"{stack_expr} AS (_slot, _number, _text, _parent, _is_integer)",
            "_copies" if tell_copies else "1 AS _copies",
        )

    return (
        union_all(map(unpivot_keys, key_exprs))
        .groupBy("_slot", "_is_integer", "_number", "_text")
        .agg(
            *alias_columns(
                key_value="if(_is_integer, string(_number), _text)",
                row_count="sum(if(_parent, 0, _copies))",
                distinct_rows="count_if(NOT _parent)",
                in_parent="bool_or(_parent)",
            )
        )
        .drop("_is_integer", "_number", "_text")
    )
