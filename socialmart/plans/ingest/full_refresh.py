"""Full load that ingests the first fetch of every tracked page exactly once."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialmart.operators.frames import alias_columns
from socialmart.plans.ingest.flatten import flatten_items
from socialmart.plans.ingest.keys import FETCH_KEY_COLUMNS, PAGE_KEY_COLUMNS
from socialmart.plans.ingest.progress import unfinished_targets
from socialmart.plans.ingest.store import (
    IngestStore,
    count_rows_per_fetch,
    with_default_pages,
)
from socialmart.sources.tables import InputTables, Tables
from socialmart.workspace import materialize, run_concurrently

log = logging.getLogger(__name__)


def full_refresh_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    fresh_start: bool = False,
) -> DataFrame:
    """Load the first fetch of every pending tracked page and mark the page as completed.

    Completed pages are skipped, so rerunning the job resumes it. The raw tables and the state are
    cleared first only if `fresh_start` is set. Returns each page's status and counters.
    """
    tables = InputTables(spark, input_dir)
    store = IngestStore.open(spark, tables, output_dir, state_dir, fresh_start)

    first_runs = (
        tables["post_payloads"]
        .groupBy(*PAGE_KEY_COLUMNS)
        .agg(*alias_columns(run_no="min(run_no)"))
    )
    unfinished = unfinished_targets(tables["page_targets"], store.pages())
    pending = unfinished.selectExpr(*PAGE_KEY_COLUMNS, "true AS loaded").join(
        first_runs, PAGE_KEY_COLUMNS, "left"
    )
    pending = materialize(pending, "pending-pages")
    runs = [run_no for (run_no,) in pending.select("run_no").distinct().collect()]
    if runs:
        _load_pages(spark, tables, store, pending, runs)

    tracked = store.pages().join(tables["page_targets"], PAGE_KEY_COLUMNS, "left_semi")
    report = tracked.join(pending, PAGE_KEY_COLUMNS, "left").selectExpr(
        *PAGE_KEY_COLUMNS,
        "if(loaded, 'loaded', 'skipped') AS status",
        "posts_scraped",
        "comments_scraped"
    )
    for platform, post_count, comment_count in compute_platform_totals(
        report
    ).collect():
        log.info("%s: %d posts and %d comments", platform, post_count, comment_count)
    return report


def compute_platform_totals(pages: DataFrame) -> DataFrame:
    """Sum the page counters by platform, with the grand total in a 'Total' row."""
    totals = pages.rollup("platform").agg(
        *alias_columns(posts="sum(posts_scraped)", comments="sum(comments_scraped)")
    )
    return totals.fillna("Total", "platform")


def _load_pages(
    spark: SparkSession,
    tables: Tables,
    store: IngestStore,
    pending: DataFrame,
    runs: list[int],
) -> None:
    items = tables["post_payloads"].join(pending, FETCH_KEY_COLUMNS, "left_semi")
    staged = run_concurrently(
        spark,
        rows=lambda: store.stage(flatten_items(items, tables["comment_payloads"])),
        unreadable=lambda: store.set_aside_unreadable(tables, runs),
    )["rows"]
    pages = with_default_pages(store.pages(), pending).join(
        pending, PAGE_KEY_COLUMNS, "left"
    )
    pages_with_counts = pages.join(
        count_rows_per_fetch(staged).drop("run_no"), PAGE_KEY_COLUMNS, "left"
    )
    state_updates = {
        "completed": F.expr("if(loaded, true, completed)"),
        "posts_scraped": F.expr("if(loaded, coalesce(posts, 0), posts_scraped)"),
        "comments_scraped": F.expr("comments_scraped + coalesce(comments, 0)"),
        # Incremental ingest still needs to be seeded with the keys of the posts loaded here.
        "seeded_from": F.expr("if(loaded, NULL, seeded_from)"),
    }
    store.commit(pages_with_counts.withColumns(state_updates))
