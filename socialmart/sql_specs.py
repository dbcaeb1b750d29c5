"""Reference SQL queries for the jobs' expected output, which the tests run on DuckDB.

Each `<name>.sql` file is stored next to the job of the same name and is written for clarity
rather than performance. A file may select from other specs, declaring them as dependencies with
`-- uses: first, second`.
"""

import re
from functools import cache
from pathlib import Path


def has_spec(name: str) -> bool:
    """Return whether a SQL spec called `name` exists."""
    return name in _files()


def spec_sql(name: str) -> str:
    """Return the spec `name` as one query over the input tables, with dependencies as CTEs."""
    ctes = ",\n".join(
        f"{spec} AS (\n{_read_sql(spec)})" for spec in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    lines = re.findall(r"^-- uses: (.+)$", _read_sql(name), re.MULTILINE)
    deps = [dep for line in lines for dep in line.split(", ")]
    return list(
        dict.fromkeys(
            [*(spec for dep in deps for spec in _resolve_dependencies(dep)), name]
        )
    )


def _read_sql(name: str) -> str:
    return _files()[name].read_text(encoding="utf-8")


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
