"""Accessors for scraper fields that may be missing, null, blank or have alternative names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from socialmart.functions.literals import sql_text

# String representations of the JSON values that are treated as empty.
_EMPTY_VALUES_SQL = "('', '0', '0.0', '-0.0', '[]', '{}')"


def first_non_empty(*names: str, default: str | None = "") -> Column:
    """Return the first non-empty field of `item` among `names` as a string, or `default`.

    Scrapers represent missing data as null, an empty value or the number 0, but the string "0" is
    a valid value. `item` stores both zeros as strings, so in that rare case the field's original
    type is looked up in the row's `payload`.
    """
    fallback = "NULL" if default is None else sql_text(default)
    branches = []
    for index, name in enumerate(names):
        field, remaining_names = f"item.{name}", names[index + 1 :]
        skip_lookup_conditions = [
            f"{field} <=> {fallback}",
            *(f"item.{other} IS NULL" for other in remaining_names),
        ]
        branches.append(f"""
            WHEN {field} IS NOT NULL AND (
                {field} NOT IN {_EMPTY_VALUES_SQL}
                OR {field} <> '' AND NOT ({" AND ".join(skip_lookup_conditions)})
                   AND schema_of_variant(from_json(payload, '{name} VARIANT').{name}) = 'STRING')
            THEN {field}""")
    return F.expr(f"CASE {''.join(branches)} ELSE {fallback} END")


def text_or_empty(*fields: str) -> Column:
    """Return the first non-null value of `fields`, or an empty string."""
    return F.expr(f"coalesce({', '.join(fields)}, '')")


def count_or_zero(field: str) -> Column:
    """Return the numeric `field`, or 0 if it is null."""
    return F.expr(f"coalesce({field}, 0)")


def flag_or_false(field: str) -> Column:
    """Return the boolean `field`, or false if it is null."""
    return F.expr(f"coalesce({field}, false)")
