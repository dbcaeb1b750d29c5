"""Incremental ingest: append each tracked page's new posts and their comments, in run order.

Boundary detection depends on earlier runs only through the page's last-seen key. That key is
resolved first, on one row per fetch, and the items of many pending runs are then classified in one
batch. A month's backlog costs the same shuffles and writes as a single run.

A run's data may arrive late. A fetch that has gained items is reprocessed along with the page's
later fetches, and only the missing rows are appended. Existing rows are never deleted.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialmart.functions.cells import format_utc_timestamp
from socialmart.operators.frames import join_lookup, alias_columns
from socialmart.plans.ingest.flatten import flatten_items
from socialmart.plans.ingest.keys import (
    FETCH_KEY_COLUMNS,
    PAGE_KEY_COLUMNS,
    POST_KEY_COLUMNS,
    materialize_keyed_items,
    extract_post_keys,
    split_keyed_and_malformed_items,
)
from socialmart.plans.ingest.progress import explode_saved_keys, parse_saved_pages
from socialmart.plans.ingest.seeding import (
    plan_seed,
    seed_store,
    compute_sheet_digests,
    read_tracked_state,
)
from socialmart.plans.ingest.store import (
    INGEST_COUNTERS,
    IngestStore,
    to_page_state,
    count_rows_per_fetch,
)
from socialmart.sources.schemas import FACEBOOK, INSTAGRAM, PAYLOAD_TABLES
from socialmart.sources.tables import InputTables, Tables
from socialmart.workspace import interim_scratch, materialize, run_concurrently

log = logging.getLogger(__name__)

# Maximum runs per batch. Bounds the arrays that `resolve_fetch_boundaries` builds per page.
RUNS_PER_PASS = 32

_MAX_PAGES_IN_WARNING = 10

# Unique key columns of each raw table.
_ROW_KEYS = {
    "fb_posts": ["item_id"],
    "ig_posts": ["item_id"],
    "fb_comments": ["post_item_id", "item_id"],
    "ig_comments": ["post_item_id", "idx"],
}

_RUN_WINDOW = "PARTITION BY platform, page ORDER BY run_no"
_EARLIER_RUNS_WINDOW = f"{_RUN_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

# In both expressions, `marks` is a fetch's candidate boundaries and `seen` the prior last-seen key.
_BOUNDARY_FOUND = "(marks IS NULL OR seen = '' OR array_contains(marks.post_key, seen))"
_LAST_SEEN_KEY_AFTER = (
    f"if({_BOUNDARY_FOUND} AND marks[0].post_key <> '', marks[0].post_key, seen)"
)


class Increment(NamedTuple):
    """The fetches, keys and raw rows added by the pending runs, each with a `run_no` column."""

    fetches: DataFrame
    learned_keys: DataFrame
    raw_rows: dict[str, DataFrame]


def pending_fetches(
    payload_tables: Tables, targets: DataFrame, fetch_log: DataFrame
) -> DataFrame:
    """Return tracked fetches that are new or have gained items, plus their pages' later fetches.

    Each row has the fetch's `post_items` count and its run's `comment_items` count. `found_before`
    is whether it reached its boundary when last processed. `resume_from` is the last-seen key
    before the fetch, if the log has one.
    """
    post_items = payload_tables["post_payloads"].selectExpr(
        *FETCH_KEY_COLUMNS, "1 AS item"
    )
    log_entries = fetch_log.selectExpr(
        *FETCH_KEY_COLUMNS, "load_id", "struct(*) AS entry"
    )
    fetches = post_items.unionByName(log_entries, allowMissingColumns=True).groupBy(
        *FETCH_KEY_COLUMNS
    )
    fetches = fetches.agg(
        *alias_columns(post_items="count(item)", logged="max_by(entry, load_id)")
    )
    comment_counts = payload_tables["comment_payloads"].groupBy("run_no")
    comment_counts = comment_counts.agg(
        *alias_columns(platform=f"'{FACEBOOK}'", comment_items="count(*)")
    )
    tracked_fetches = fetches.join(targets, PAGE_KEY_COLUMNS, "left_semi").join(
        comment_counts, ["run_no", "platform"], "left"
    )
    tracked_fetches = tracked_fetches.fillna(0, "comment_items").select(
        "*",
        *alias_columns(
            left_at=f"nullif(last(logged.seen_after, true) OVER ({_EARLIER_RUNS_WINDOW}), '')",
            started_at=f"last(logged.seen_before, true) OVER ({_RUN_WINDOW} DESC)",
        ),
    )
    is_stale = """
        logged IS NULL OR left_at <> logged.seen_before
        OR post_items > logged.post_items OR comment_items > logged.comment_items"""
    flagged_fetches = tracked_fetches.withColumn(
        "pending", F.expr(f"bool_or({is_stale}) OVER ({_RUN_WINDOW})")
    )
    return flagged_fetches.filter("pending AND post_items > 0").selectExpr(
        *FETCH_KEY_COLUMNS,
        "post_items",
        "comment_items",
        "logged.boundary_found AS found_before",
        "coalesce(left_at, started_at) AS resume_from",
    )


def resolve_fetch_boundaries(keyed_items: DataFrame, pending: DataFrame) -> DataFrame:
    """Add the boundary and the before and after last-seen keys to each `pending` fetch.

    A page starts at the `resume_from` of its first fetch. Only that key and the first key of each
    fetch can be a boundary. A fetch's `marks` holds the first item with each of those keys, so its
    size is at most twice the number of runs. A fetch with no valid items has no `marks` and leaves
    the last-seen key unchanged.
    """
    first_keys = keyed_items.groupBy(*FETCH_KEY_COLUMNS).agg(
        *alias_columns(post_key="min_by(post_key, item_id)")
    )
    candidate_keys = first_keys.select(*POST_KEY_COLUMNS).union(
        pending.select(*PAGE_KEY_COLUMNS, "resume_from")
    )
    candidate_boundaries = (
        join_lookup(keyed_items, candidate_keys, POST_KEY_COLUMNS, "left_semi")
        .groupBy(*FETCH_KEY_COLUMNS, "post_key")
        .agg(*alias_columns(item_id="min(item_id)", fetched_at="max(fetched_at)"))
        .groupBy(*FETCH_KEY_COLUMNS)
        .agg(
            *alias_columns(
                marks="sort_array(collect_list(struct(item_id, post_key)))",
                fetched_at="max(fetched_at)",
            )
        )
    )
    history_columns = alias_columns(
        start=f"first(resume_from) OVER ({_RUN_WINDOW})",
        earlier=f"collect_list(marks) OVER ({_EARLIER_RUNS_WINDOW})",
    )
    return (
        pending.join(candidate_boundaries, FETCH_KEY_COLUMNS, "left")
        .select("*", *history_columns)
        .withColumn(
            "seen",
            F.expr(
                f"aggregate(earlier, start, (seen, marks) -> {_LAST_SEEN_KEY_AFTER})"
            ),
        )
        .select(
            *pending.columns,
            "fetched_at",
            *alias_columns(
                first_item="marks[0].item_id",
                boundary_item="get(filter(marks, it -> it.post_key = nullif(seen, '')), 0).item_id",
                boundary_found=_BOUNDARY_FOUND,
                seen_before="seen",
                seen_after=_LAST_SEEN_KEY_AFTER,
            ),
        )
    )


def classify_items(
    keyed_items: DataFrame, fetches: DataFrame, known_keys: DataFrame
) -> DataFrame:
    """Return the items that introduce a key, flagged with `is_new` (item) and `is_unsaved` (key).

    A key is introduced by the first run that lists it before the boundary or as the first item.
    For a key already in `known_keys`, only the run recorded there counts, if any. A `loaded` item
    stays new even if the boundary moves, so its late-arriving comments are still ingested.
    """
    candidate_items = (
        keyed_items.filter("post_key <> ''")
        .join(
            fetches.select(*FETCH_KEY_COLUMNS, "first_item", "boundary_item"),
            FETCH_KEY_COLUMNS,
        )
        .withColumn(
            "is_new",
            F.expr("loaded OR boundary_item IS NULL OR item_id < boundary_item"),
        )
        .filter("is_new OR item_id = first_item")
    )
    # Filter to the fetched keys first, so the full set of known keys is scanned but not shuffled.
    saved_keys = known_keys.join(keyed_items, POST_KEY_COLUMNS, "left_semi").selectExpr(
        *POST_KEY_COLUMNS, "run_no", "false AS is_unsaved"
    )
    runs_by_key = saved_keys.union(
        candidate_items.selectExpr(*POST_KEY_COLUMNS, "run_no", "true")
    ).groupBy(*POST_KEY_COLUMNS)
    first_seen_runs = runs_by_key.agg(
        *alias_columns(claim="min(struct(is_unsaved, run_no))")
    ).select(*POST_KEY_COLUMNS, "claim.*")
    first_seen_items = join_lookup(
        candidate_items, first_seen_runs, ["run_no", *POST_KEY_COLUMNS]
    )
    return first_seen_items.select(
        "item_id", "run_no", *POST_KEY_COLUMNS, "is_new", "is_unsaved"
    )


def plan_increment(
    payload_tables: Tables,
    keyed_items: DataFrame,
    pending: DataFrame,
    known_keys: DataFrame,
) -> Increment:
    """Compute the rows and keys to append for the `keyed_items` of the `pending` fetches."""
    fetches = materialize(resolve_fetch_boundaries(keyed_items, pending), "fetches")
    # Most fetched posts are already known, so materialize the few other payloads once for all tables.
    payloads = payload_tables["post_payloads"].select(
        "item_id", "fetched_at", "payload"
    )
    classified_items = materialize(
        classify_items(keyed_items, fetches, known_keys).join(payloads, "item_id"),
        "new-items",
    )
    return Increment(
        fetches,
        classified_items.filter("is_unsaved")
        .select("run_no", *POST_KEY_COLUMNS)
        .distinct(),
        flatten_items(
            classified_items.filter("is_new"), payload_tables["comment_payloads"]
        ),
    )


def ingest_new_runs(
    spark: SparkSession,
    tables: Tables,
    store: IngestStore,
    first_run: int | None = None,
) -> None:
    """Seed the state, then ingest all pending data for the tracked pages, committing per run.

    If `first_run` is set, items from earlier runs are filtered out before counting.
    """
    payload_tables = {name: tables[name] for name in PAYLOAD_TABLES}
    if first_run is not None:
        payload_tables = {
            name: items.filter(f"run_no >= {first_run}")
            for name, items in payload_tables.items()
        }

    def find_pending() -> tuple[DataFrame, list[int]]:
        pending = pending_fetches(
            payload_tables, tables["page_targets"], store.read("fetch_log")
        )
        pending = materialize(pending, "pending-fetches")
        return pending, sorted(
            run for (run,) in pending.select("run_no").distinct().collect()
        )

    setup_results = run_concurrently(
        spark, seed=lambda: seed_store(store, tables), work=find_pending
    )
    pending, runs = setup_results["work"]
    while runs:
        with interim_scratch():
            _apply_runs(spark, payload_tables, store, pending, runs[:RUNS_PER_PASS])
        pending, runs = find_pending() if len(runs) > RUNS_PER_PASS else (pending, [])


def _apply_runs(
    spark: SparkSession,
    payload_tables: Tables,
    store: IngestStore,
    pending: DataFrame,
    runs: Sequence[int],
) -> None:
    run_filter = F.col("run_no").isin(*runs)
    payload_tables = {
        name: items.filter(run_filter) for name, items in payload_tables.items()
    }
    keyed_items, malformed_items = split_keyed_and_malformed_items(
        payload_tables["post_payloads"]
    )
    loaded_items = (
        store.read("fb_posts")
        .filter(run_filter)
        .selectExpr("item_id", "true AS loaded")
    )
    keyed_items = keyed_items.join(loaded_items.distinct(), "item_id", "left")
    pages = store.pages()
    pending = pending.filter(run_filter).join(
        pages.select(*PAGE_KEY_COLUMNS, "last_seen_post_id"), PAGE_KEY_COLUMNS
    )
    pending = pending.withColumn(
        "resume_from", F.coalesce("resume_from", "last_seen_post_id")
    )
    increment = run_concurrently(
        spark,
        increment=lambda: plan_increment(
            payload_tables, keyed_items, pending, store.read("known_keys")
        ),
        faults=lambda: store.set_aside_unreadable(
            payload_tables | {"post_payloads": malformed_items}, runs
        ),
    )["increment"]

    missing_rows = {
        name: rows.join(
            store.read(name).filter(run_filter), _ROW_KEYS[name], "left_anti"
        )
        for name, rows in increment.raw_rows.items()
    }
    staged_tables = run_concurrently(
        spark,
        rows=lambda: store.stage_runs(
            runs, known_keys=increment.learned_keys, **missing_rows
        ),
        warning=lambda: _warn_of_missed_boundaries(increment.fetches),
    )["rows"]
    staged_tables |= store.stage_runs(
        runs, fetch_log=_with_fetch_counts(increment.fetches, staged_tables)
    )
    store.commit_runs(
        runs,
        _advance_page_state(pages, staged_tables["fetch_log"], runs),
        staged_tables,
    )


def _advance_page_state(
    pages: DataFrame, fetch_log: DataFrame, runs: Sequence[int]
) -> DataFrame:
    """Compute a snapshot of the page state after each run in `runs` from the new log entries."""
    as_of = F.explode(F.lit(list(runs))).alias("as_of")
    cumulative_deltas = (
        fetch_log.select("*", as_of)
        .filter("run_no <= as_of")
        .groupBy(*PAGE_KEY_COLUMNS, "as_of")
        .agg(
            *alias_columns(
                posts="sum(posts)",
                comments="sum(comments)",
                misses="sum(misses)",
                seen_after="max_by(seen_after, run_no)",
                fetched_at="max_by(fetched_at, run_no) FILTER (WHERE fetched_at IS NOT NULL)",
            )
        )
    )
    joined = pages.select("*", as_of).join(
        cumulative_deltas, [*PAGE_KEY_COLUMNS, "as_of"], "left"
    )
    return joined.fillna(0, ["posts", "comments", "misses"]).withColumns(
        {
            "run_no": F.col("as_of"),
            "posts_scraped": F.expr("posts_scraped + posts"),
            "comments_scraped": F.expr("comments_scraped + comments"),
            "new_posts": F.expr("new_posts + posts"),
            "new_comments": F.expr("new_comments + comments"),
            "missed_boundaries": F.expr("missed_boundaries + misses"),
            "last_seen_post_id": F.coalesce("seen_after", "last_seen_post_id"),
            "last_scraped_at": F.coalesce(
                format_utc_timestamp("fetched_at"), "last_scraped_at"
            ),
        }
    )


def _with_fetch_counts(fetches: DataFrame, raw_rows: Tables) -> DataFrame:
    """Add each fetch's `posts` and `comments` counts from `raw_rows`, and its `misses` delta."""
    fetch_counts = fetches.join(
        count_rows_per_fetch(raw_rows), FETCH_KEY_COLUMNS, "left"
    ).fillna(0, ["posts", "comments"])
    return fetch_counts.selectExpr(
        "*", "int(nvl(found_before, true)) - int(boundary_found) AS misses"
    )


def _warn_of_missed_boundaries(fetches: DataFrame) -> None:
    missed_boundaries = fetches.filter("NOT boundary_found").select(*FETCH_KEY_COLUMNS)
    if examples := missed_boundaries.orderBy(*FETCH_KEY_COLUMNS).take(
        _MAX_PAGES_IN_WARNING
    ):
        log.warning(
            "Older new posts may be missing where a fetch did not reach the last-seen post: %s. "
            "The fetch log in the state folder lists every such fetch.",
            ", ".join(
                f"{platform}/{page} in run {run_no}"
                for run_no, platform, page in examples
            ),
        )


def summarize_runs(fetch_log: DataFrame, runs: DataFrame) -> DataFrame:
    """Aggregate `fetch_log` per run, by platform and in total, including `runs` with no fetches."""
    run_platforms = runs.selectExpr(
        "run_no", f"explode(array('{FACEBOOK}', '{INSTAGRAM}')) AS platform"
    )
    totals = (
        fetch_log.unionByName(run_platforms, allowMissingColumns=True)
        .groupingSets([["run_no", "platform"], ["run_no"]], "run_no", "platform")
        .agg(
            *alias_columns(
                pages="count(page)",
                posts="coalesce(sum(posts), 0)",
                comments="coalesce(sum(comments), 0)",
                missed_boundaries="count_if(NOT boundary_found)",
            )
        )
    )
    return totals.fillna("Total", "platform")


def incremental_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    first_run: int | None = None,
) -> DataFrame:
    """Append the new posts and comments of every landed run, and return each tracked page's state.

    The job is idempotent: already ingested data is skipped, so it is safe to restart or replay.
    Posts added to the sheets since the last ingest are seeded first, and late-arriving items are
    picked up. Set `first_run` to skip the check for late-arriving items in earlier runs.
    """
    tables = InputTables(spark, input_dir)
    store = IngestStore.open(spark, tables, output_dir, state_dir)
    ingest_new_runs(spark, tables, store, first_run)
    counter_columns = [
        "known_count",
        "posts_scraped",
        "comments_scraped",
        *INGEST_COUNTERS,
    ]
    state = read_tracked_state(store, tables["page_targets"])
    return state.select(*PAGE_KEY_COLUMNS, "last_seen_post_id", *counter_columns)


def run_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize what incremental ingest would load for each landed run, as a dry run."""
    tables = InputTables(spark, input_dir)

    def build_seeded_state() -> tuple[DataFrame, DataFrame]:
        saved_pages = materialize(
            parse_saved_pages(tables["progress_files"]), "saved-pages"
        )
        known_keys = explode_saved_keys(saved_pages).withColumn(
            "run_no", F.expr("bigint(NULL)")
        )
        stored_keys = extract_post_keys(tables).withColumnRenamed("sheet_row", "place")
        pages_to_seed = compute_sheet_digests(tables, tables["page_targets"])
        seed = plan_seed(
            to_page_state(saved_pages), known_keys, stored_keys, pages_to_seed
        )
        tracked_pages = seed.pages.filter("seeded_from IS NOT NULL").selectExpr(
            *PAGE_KEY_COLUMNS,
            "last_seen_post_id AS resume_from",
            "boolean(NULL) AS found_before",
        )
        return materialize(tracked_pages, "pages"), known_keys.union(seed.learned_keys)

    (pages, known_keys), keyed_items = run_concurrently(
        spark,
        state=build_seeded_state,
        keyed=lambda: materialize_keyed_items(tables["post_payloads"]),
    ).values()
    fetches = (
        keyed_items.select(*FETCH_KEY_COLUMNS).distinct().join(pages, PAGE_KEY_COLUMNS)
    )
    increment = plan_increment(
        tables, keyed_items.withColumn("loaded", F.lit(False)), fetches, known_keys
    )
    runs = tables["post_payloads"].select("run_no").distinct()
    return summarize_runs(
        _with_fetch_counts(increment.fetches, increment.raw_rows), runs
    )
