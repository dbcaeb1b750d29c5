"""Parse the scraper's JSON state documents and reconcile them with the targets and sheets."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialmart.functions.json_fields import count_or_zero, flag_or_false, text_or_empty
from socialmart.operators.frames import alias_columns
from socialmart.operators.ranking import get_latest_records
from socialmart.plans.ingest.keys import (
    PAGE_KEY_COLUMNS,
    POST_KEY_COLUMNS,
    aggregate_sheet_keys,
)
from socialmart.sources.json_objects import (
    parse_objects,
    parse_valid_objects,
    find_malformed_objects,
)
from socialmart.sources.schemas import FACEBOOK, INSTAGRAM, PAYLOAD_FIELDS
from socialmart.sources.sinks import overwrite
from socialmart.sources.tables import InputTables
from socialmart.workspace import scratch_folder

log = logging.getLogger(__name__)


def parse_saved_pages(progress_files: DataFrame) -> DataFrame:
    """Return each page's latest record from the valid state files, with defaults filled in."""
    documents = parse_valid_objects(
        progress_files, "body", PAYLOAD_FIELDS["progress_file"]
    )
    records_by_platform = documents.selectExpr(
        "file_id",
        f"""stack(2, '{FACEBOOK}', item.facebook_pages, '{INSTAGRAM}', item.instagram_pages)
            AS (platform, records)""",
    )
    records = records_by_platform.selectExpr(
        "file_id", "platform", "posexplode(records) AS (position, page, record)"
    )
    latest_records = get_latest_records(
        records, PAGE_KEY_COLUMNS, "file_id", "position"
    )
    non_empty_keys_sql = (
        "filter(coalesce(item.scraped_post_ids, array()), key -> key <> '')"
    )
    return parse_objects(
        latest_records, "record", PAYLOAD_FIELDS["progress_record"]
    ).select(
        *PAGE_KEY_COLUMNS,
        "file_id",
        *alias_columns(
            completed=flag_or_false("item.completed"),
            posts_scraped=count_or_zero("item.posts_scraped"),
            comments_scraped=count_or_zero("item.comments_scraped"),
            last_seen_post_id=text_or_empty("item.last_seen_post_id"),
            scraped_post_ids=f"sort_array(array_distinct({non_empty_keys_sql}))",
            last_scraped_at="item.last_scraped_at",
        ),
    )


def explode_saved_keys(saved_pages: DataFrame) -> DataFrame:
    """Explode the known keys from `parse_saved_pages` into one row per key for joining."""
    return saved_pages.selectExpr(
        *PAGE_KEY_COLUMNS, "explode(scraped_post_ids) AS post_key"
    )


def report_unreadable_files(progress_files: DataFrame, output_dir: str) -> None:
    """Quarantine truncated or empty state files, and log a warning if there are any."""
    quarantine_path = f"{output_dir}/quarantine/progress_files"
    if malformed_count := overwrite(
        find_malformed_objects(progress_files, "body"), quarantine_path
    ).count():
        log.warning(
            "%d state files are unreadable and were ignored; see %s",
            malformed_count,
            quarantine_path,
        )


def unfinished_targets(targets: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the distinct target pages that are not marked completed in `pages`."""
    distinct_targets = targets.groupBy(*PAGE_KEY_COLUMNS).agg(
        *alias_columns(page_url="min(page_url)")
    )
    return (
        distinct_targets.join(
            pages.select(*PAGE_KEY_COLUMNS, "completed"), PAGE_KEY_COLUMNS, "left"
        )
        .filter("completed IS NOT TRUE")
        .selectExpr(
            *distinct_targets.columns,
            "if(completed IS NULL, 'new', 'unfinished') AS status",
        )
    )


def progress_rows(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the saved state documents into one row per page, quarantining malformed files."""
    progress_files = InputTables(spark, input_dir)["progress_files"]
    report_unreadable_files(
        progress_files, output_dir or scratch_folder(spark, "progress")
    )
    return parse_saved_pages(progress_files)


def pending_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the tracked pages that a restarted full load still has to process."""
    tables = InputTables(spark, input_dir)
    return unfinished_targets(
        tables["page_targets"], parse_saved_pages(tables["progress_files"])
    )


def state_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile each page's saved keys and post counter with the sheets to find discrepancies."""
    tables = InputTables(spark, input_dir)
    # A page without keys keeps one row, with a null key, to show that it has state.
    saved_keys = parse_saved_pages(tables["progress_files"]).selectExpr(
        *PAGE_KEY_COLUMNS,
        "posts_scraped - size(scraped_post_ids) AS counter_gap",
        "explode_outer(scraped_post_ids) AS post_key",
    )
    all_keys = saved_keys.join(
        aggregate_sheet_keys(tables), POST_KEY_COLUMNS, "full"
    ).withColumn("in_state", F.expr("counter_gap IS NOT NULL"))
    return all_keys.groupBy(*PAGE_KEY_COLUMNS).agg(
        *alias_columns(
            has_state="bool_or(in_state)",
            in_both="count_if(in_state AND row_count IS NOT NULL)",
            only_in_state="count_if(post_key IS NOT NULL AND row_count IS NULL)",
            only_in_sheet="count_if(NOT in_state)",
            repeated_rows="coalesce(sum(row_count - 1), 0)",
            counter_gap="max(counter_gap)",
        )
    )
