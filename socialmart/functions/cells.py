"""Safe casts for manually edited cells. Invalid values become null instead of raising.

Each function takes a column name or a SQL expression.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
CLOCK_PATTERN = r"\d\d:\d\d:\d\d"


def as_id(cell: str) -> Column:
    """Cast a digit string directly to BIGINT. A double would lose precision on 19-digit IDs."""
    return F.expr(
        rf"CASE WHEN {cell} RLIKE r'^\d+\z' THEN try_cast({cell} AS BIGINT) END"
    )


def as_count(cell: str) -> Column:
    """Floor a double to BIGINT if it is finite and in range."""
    return F.expr(
        f"CASE WHEN {cell} >= {-(2**63)}D AND {cell} < {2**63}D THEN floor({cell}) END"
    )


def text_as_count(cell: str) -> Column:
    """Parse a plain decimal string (`12`, ` 7 `, `-1.5`) and floor it to BIGINT."""
    return F.expr(rf"""
        CASE WHEN {cell} RLIKE r'^\s*-?\d+(\.\d+)?\s*\z' THEN try_subtract(
            try_cast(substring_index({cell}, '.', 1) AS BIGINT),
            if(contains({cell}, '-') AND {cell} RLIKE r'\.0*[1-9]', 1, 0))
        END""")


def as_time(cell: str) -> Column:
    """Parse an ISO timestamp as UTC in any session, ignoring fractional seconds and offset."""
    # Parsing a time zone per row is slow, so only append one when the session is not in UTC.
    zone_suffix = "if(current_timezone() IN ('UTC', 'Etc/UTC'), '', 'Z')"
    return F.expr(f"""
        CASE WHEN {cell} RLIKE r'^{DATE_PATTERN}[T ]{CLOCK_PATTERN}'
        THEN try_cast(concat(left({cell}, 19), {zone_suffix}) AS TIMESTAMP) END""")


def as_date_key(cell: str) -> Column:
    """Convert a string starting with a valid ISO date to an integer yyyyMMdd key."""
    return F.expr(f"""
        CASE WHEN {cell} RLIKE r'^{DATE_PATTERN}' AND try_cast(left({cell}, 10) AS DATE) IS NOT NULL
        THEN try_cast(replace(left({cell}, 10), '-', '') AS INT) END""")


def to_utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.expr(
        f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS INT))"
    )


def format_utc_timestamp(timestamp: str) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss` in UTC, regardless of the session time zone."""
    return F.expr(
        f"string(timestampadd(SECOND, unix_seconds({timestamp}), TIMESTAMP_NTZ'1970-01-01'))"
    )


def month_key_from_date_key(date_key: str) -> Column:
    """Convert a yyyyMMdd key to an integer yyyyMM key."""
    return F.expr(f"CAST({date_key} DIV 100 AS INT)")


def month_key_from_date(date_col: Column | str) -> Column:
    """Convert a date to an integer yyyyMM key."""
    return F.year(date_col) * 100 + F.month(date_col)
