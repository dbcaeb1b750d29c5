"""Audit the star schema's constraints, list violations and enforce the constraints on load."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from socialmart.operators.constraints import (
    audit_constraints,
    foreign_key,
    not_null,
    find_key_violations,
    primary_key,
)
from socialmart.operators.frames import join_lookup, alias_columns, union_all
from socialmart.plans.star.build import overwrite_all, plan_star, read_star
from socialmart.plans.star.dimensions import (
    CALENDAR_END,
    CALENDAR_START,
    build_date_dimension,
)
from socialmart.sources.schemas import FACEBOOK
from socialmart.sources.sinks import overwrite
from socialmart.sources.tables import InputTables, Tables
from socialmart.workspace import materialize, scratch_folder

log = logging.getLogger(__name__)

POST_KEY = primary_key("fact_posts", "post_id")
COMMENT_KEY = primary_key("dim_comments", "comment_id")
POST_DATE = foreign_key("FK_Posts_Date", "fact_posts", "date_key", "dim_date")
COMMENT_POST = foreign_key("FK_Comments_Post", "dim_comments", "post_id", "fact_posts")
# Not a schema constraint, but comments outside the date dimension are excluded from date reports.
COMMENT_DATE = foreign_key("FK_Comments_Date", "dim_comments", "date_key", "dim_date")

CONSTRAINTS = [
    not_null("dim_date", "date_key"),
    not_null("dim_brand", "brand_id"),
    not_null("dim_campaign", "campaign_id"),
    not_null("fact_posts", "post_id"),
    not_null("fact_posts", "brand_id"),
    not_null("fact_posts", "campaign_id"),
    not_null("fact_posts", "date_key"),
    not_null("dim_comments", "comment_id"),
    not_null("dim_comments", "post_id"),
    primary_key("dim_date", "date_key"),
    primary_key("dim_brand", "brand_id"),
    primary_key("dim_campaign", "campaign_id"),
    POST_KEY,
    COMMENT_KEY,
    foreign_key("FK_Posts_Brand", "fact_posts", "brand_id", "dim_brand"),
    foreign_key("FK_Posts_Campaign", "fact_posts", "campaign_id", "dim_campaign"),
    POST_DATE,
    COMMENT_POST,
]

_LOADED = "outcome = 'loaded'"


class ConstraintError(RuntimeError):
    """Raised when the star schema fails a strict constraint audit."""


def check_star(star_tables: Tables, output_dir: str, strict: bool = False) -> DataFrame:
    """Audit all constraints, write the results and log whether the audit passed.

    With `strict`, any violation raises `ConstraintError` after the results are written.
    """
    audit_df = overwrite(
        audit_constraints(star_tables, CONSTRAINTS), f"{output_dir}/constraint_audit"
    )
    failed_constraints = [
        f"{row.kind} on {row.table_name}.{row.column_name} ({row.violations})"
        for row in audit_df.filter("violations > 0").collect()
    ]
    if not failed_constraints:
        log.info("Constraint audit passed: all %d constraints hold", len(CONSTRAINTS))
        return audit_df
    message = f"Constraint audit failed: {', '.join(failed_constraints)}"
    if strict:
        raise ConstraintError(message)
    log.warning(message)
    return audit_df


def star_constraints_audit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    first_day: date = CALENDAR_START,
    last_day: date = CALENDAR_END,
) -> DataFrame:
    """Count violations per constraint in an unpublished star schema built from the sheets."""
    output_dir = output_dir or scratch_folder(spark, "audit")
    star_tables = plan_star(
        InputTables(spark, input_dir), build_date_dimension(spark, first_day, last_day)
    )
    return check_star(star_tables, output_dir, strict)


def audit_stored_star(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Count violations per constraint in the published star schema at `input_dir`."""
    output_dir = output_dir or scratch_folder(spark, "audit")
    return check_star(read_star(spark, input_dir), output_dir, strict)


def key_violations(
    spark: SparkSession,
    input_dir: str,
    first_day: date = CALENDAR_START,
    last_day: date = CALENDAR_END,
) -> DataFrame:
    """List duplicate and orphaned key values in the star schema so that they can be repaired."""
    star_tables = plan_star(
        InputTables(spark, input_dir), build_date_dimension(spark, first_day, last_day)
    )
    key_constraints = [POST_KEY, COMMENT_KEY, POST_DATE, COMMENT_DATE, COMMENT_POST]
    return find_key_violations(star_tables, key_constraints).selectExpr(
        "if(kind = 'primary_key', 'duplicate', 'orphan') AS kind",
        "table_name",
        "column_name",
        "key_value",
        "row_count",
        "distinct_rows",
    )


def star_enforced_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_day: date = CALENDAR_START,
    last_day: date = CALENDAR_END,
) -> DataFrame:
    """Publish the star schema with all constraints enforced and return each row's load outcome.

    Rows with null keys, orphans and duplicates superseded by a later row are written to
    `<output_dir>/quarantine` with their `outcome`. A comment is loaded only if its post was loaded.
    """
    output_dir = output_dir or scratch_folder(spark, "enforced-star")
    dim_date = build_date_dimension(spark, first_day, last_day)
    star_tables = plan_star(InputTables(spark, input_dir), dim_date, traced=True)
    posts = _with_load_outcome(
        star_tables["fact_posts"], "post_id", "date_key", star_tables["dim_date"]
    )
    comments = _with_load_outcome(
        star_tables["dim_comments"], "comment_id", "post_id", posts.filter(_LOADED)
    )
    outcomes_by_table = {"fact_posts": posts, "dim_comments": comments}

    for name, df in outcomes_by_table.items():
        star_tables[name] = df.filter(_LOADED).drop("sheet_row", "outcome")
        star_tables[f"quarantine/{name}"] = df.filter(f"NOT {_LOADED}")
    check_star(overwrite_all(spark, star_tables, output_dir), output_dir, strict=True)
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", "platform", "sheet_row", "outcome")
        for name, df in outcomes_by_table.items()
    )


def _with_load_outcome(
    df: DataFrame, pk_column: str, fk_column: str, parent_df: DataFrame
) -> DataFrame:
    """Add each row's load `outcome` based on primary key and foreign key checks.

    `parent_df` must be unique on `fk_column`. Deduplication considers only rows with a valid
    foreign key and keeps the highest `sheet_row` per primary key, preferring Facebook on ties.
    """
    fk_checked_df = join_lookup(
        df, parent_df.selectExpr(fk_column, "true AS sound"), [fk_column], "left"
    )
    is_facebook = f"platform = '{FACEBOOK}'"
    agg_exprs = alias_columns(
        rivals="count(*)",
        last_row="max(sheet_row)",
        last_facebook_row=f"max(if({is_facebook}, sheet_row, NULL))",
    )
    duplicate_keys = (
        fk_checked_df.filter("sound")
        .groupBy(pk_column)
        .agg(*agg_exprs)
        .filter("rivals > 1")
    )
    outcome_expr = f"""
        CASE WHEN {pk_column} IS NULL OR {fk_column} IS NULL THEN 'null_key'
             WHEN sound IS NULL THEN 'orphan'
             WHEN sheet_row < last_row THEN 'duplicate'
             WHEN sheet_row = last_facebook_row AND NOT {is_facebook} THEN 'duplicate'
             ELSE 'loaded' END"""
    joined_df = fk_checked_df.join(
        materialize(duplicate_keys, "repeated-keys"), pk_column, "left"
    )
    return materialize(
        joined_df.select(*df.columns, *alias_columns(outcome=outcome_expr)), "outcomes"
    )
