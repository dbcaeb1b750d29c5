"""Test helpers for building inputs, checking against reference results, and simulating crashes."""

import json
import math
from collections import Counter, defaultdict
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from socialmart.sources.folders import Folder
from socialmart.sources.schemas import INPUT_SCHEMAS
from socialmart.sql_specs import spec_sql

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us"),
}


def arrow_schema(schema: str) -> pa.Schema:
    columns = (column.split() for column in schema.split(","))
    return pa.schema((name, _ARROW_TYPES[data_type]) for name, data_type in columns)


def make_df(spark, schema: str, rows) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    fields = arrow_schema(schema)
    table = pa.Table.from_pylist([dict(zip(fields.names, row)) for row in rows], fields)
    return spark.createDataFrame(table, schema)


def append_input_files(folder: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each given input table. Other missing tables are created empty."""
    for name, schema in INPUT_SCHEMAS.items():
        table_dir = folder / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            table = pa.Table.from_pylist(tables.get(name, []), arrow_schema(schema))
            # Hide the partial file from streaming readers: Spark ignores underscore-prefixed names.
            pq.write_table(table, temp_file := table_dir / "_landing")
            temp_file.rename(
                table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
            )
    return str(folder)


def read_input_rows(input_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{input_dir}/{table_name}.parquet").to_pylist()


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(input_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_sql_spec(input_dir: str, spec_name: str) -> list[dict]:
    """Run the named SQL spec against an input directory and return its rows."""
    return (
        connect_duckdb(input_dir).sql(spec_sql(spec_name)).to_arrow_table().to_pylist()
    )


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps as naive UTC datetimes."""

    def strip_tz(value):
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    return [
        {name: strip_tz(value) for name, value in row.items()}
        for row in df.toArrow().to_pylist()
    ]


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in collect_records(selected_df)), key=_sort_key
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that both results have the same columns and rows, ignoring row order.

    Doubles are compared with a tolerance, and formatting is ignored in `*_json` columns.
    """

    def normalize_row(row: dict) -> tuple:
        return tuple(
            json.dumps(json.loads(value)) if name.endswith("_json") and value else value
            for name, value in row.items()
        )

    if actual and expected:
        assert list(actual[0]) == list(expected[0])
    actual_rows, expected_rows = (
        sorted(map(normalize_row, rows), key=_sort_key) for rows in (actual, expected)
    )
    if len(actual_rows) != len(expected_rows) or not all(
        map(_rows_match, actual_rows, expected_rows)
    ):
        actual_rows = Counter(map(repr, actual_rows))
        expected_rows = Counter(map(repr, expected_rows))
        raise AssertionError(
            f"unexpected rows: {list(actual_rows - expected_rows)[:3]}\nmissing rows: {list(expected_rows - actual_rows)[:3]}"
        )


def assert_matches_spec(result_df: DataFrame, input_dir: str, spec_name: str) -> None:
    assert_same_rows(collect_records(result_df), run_sql_spec(input_dir, spec_name))


def list_data_files(folder: Path) -> set[Path]:
    """List Parquet files recursively. Spark never reuses a name, so any write changes this set."""
    return set(folder.rglob("*.parquet"))


def read_parquet_column(file: Path, column: str) -> list:
    """Return a column's values from one Parquet file, or an empty list if the column is missing."""
    table = pq.ParquetFile(file).read()
    return table[column].to_pylist() if column in table.column_names else []


@contextmanager
def unreadable(files):
    """Temporarily corrupt the given files so that any job that reads one fails."""
    contents = {file: file.read_bytes() for file in files}
    assert contents
    for file, content in contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in contents.items():
        assert file.exists(), "the file was replaced"
        file.write_bytes(content)


class Stopped(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stop_before_commit(after: int = 0):
    """Allow `after` commits, then crash between the next data write and its commit marker."""
    add_marker = Folder.add_marker
    commit_counter = count()

    def add_marker_or_crash(folder: Folder, name: str) -> None:
        if name.endswith("_COMMITTED") and next(commit_counter) >= after:
            raise Stopped
        add_marker(folder, name)

    with patch.object(Folder, "add_marker", add_marker_or_crash):
        yield


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def brute_force_page_rank(edges: set, iterations: int) -> dict:
    nodes = {node for edge in edges for node in edge}
    adjacency = group_by_key(edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = Counter()
        for node, score in scores.items():
            targets = adjacency.get(node, nodes)
            contributions.update(dict.fromkeys(targets, score / len(targets)))
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def _sort_key(row: tuple) -> list:
    return [(value is None, 0 if value is None else value) for value in row]


def _rows_match(ours: tuple, theirs: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(ours, theirs)
    )
