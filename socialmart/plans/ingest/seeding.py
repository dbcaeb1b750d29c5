"""Recover from lost or stale state by seeding it with the keys of already stored posts."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialmart.operators.frames import join_lookup, alias_columns
from socialmart.plans.ingest.keys import (
    PAGE_KEY_COLUMNS,
    POST_KEY_COLUMNS,
    extract_post_keys,
)
from socialmart.plans.ingest.store import DEFAULT_PAGE_STATE, IngestStore
from socialmart.sources.schemas import POST_SHEETS
from socialmart.sources.tables import InputTables, Tables
from socialmart.workspace import materialize


class Seed(NamedTuple):
    """The state of all pages after seeding, and the keys that seeding added."""

    pages: DataFrame
    learned_keys: DataFrame


def compute_sheet_digests(sheets: Tables, targets: DataFrame) -> DataFrame:
    """Compute a `digest` of each target page's post keys and row numbers for change detection."""
    row_hashes = extract_post_keys(sheets).selectExpr(
        *PAGE_KEY_COLUMNS, "xxhash64(post_key, sheet_row) AS digest"
    )
    target_pages = targets.selectExpr(
        *PAGE_KEY_COLUMNS, "0L AS digest", "true AS listed"
    )
    hashes_by_page = target_pages.unionByName(
        row_hashes, allowMissingColumns=True
    ).groupBy(*PAGE_KEY_COLUMNS)
    digests = hashes_by_page.agg(
        *alias_columns(digest="bit_xor(digest)", listed="bool_or(listed)")
    )
    return digests.filter("listed").drop("listed")


def plan_seed(
    pages: DataFrame,
    known_keys: DataFrame,
    stored_keys: DataFrame,
    pages_to_seed: DataFrame,
) -> Seed:
    """Merge `stored_keys` into the state of `pages_to_seed` (rows from `compute_sheet_digests`).

    For a page with stored posts, `posts_scraped` is at least the number of keys that did not come
    from a fetch plus the posts added by ingest. A missing last-seen key defaults to the key of the
    page's first row.
    """
    key_occurrences = stored_keys.selectExpr(
        *POST_KEY_COLUMNS, "place", "false AS known"
    ).unionByName(
        known_keys.selectExpr(*POST_KEY_COLUMNS, "run_no", "true AS known"),
        allowMissingColumns=True,
    )
    keys = join_lookup(
        key_occurrences, pages_to_seed, PAGE_KEY_COLUMNS, "left_semi"
    ).groupBy(*POST_KEY_COLUMNS)
    keys = keys.agg(
        *alias_columns(place="min(place)", known="bool_or(known)", run_no="min(run_no)")
    )
    keys = materialize(keys, "keys")
    key_stats = keys.groupBy(*PAGE_KEY_COLUMNS).agg(
        *alias_columns(
            key_count="count_if(run_no IS NULL)", first_key="min_by(post_key, place)"
        )
    )
    merged_pages = (
        pages.join(pages_to_seed, PAGE_KEY_COLUMNS, "full")
        .fillna(DEFAULT_PAGE_STATE)
        .join(key_stats, PAGE_KEY_COLUMNS, "left")
    )
    min_posts_sql = "nvl2(first_key, key_count + new_posts, NULL)"
    seeded_pages = merged_pages.withColumns(
        {
            "completed": F.expr("completed AND digest IS NULL"),
            "posts_scraped": F.expr(f"greatest(posts_scraped, {min_posts_sql})"),
            "last_seen_post_id": F.expr(
                "coalesce(nullif(last_seen_post_id, ''), first_key, '')"
            ),
            "seeded_from": F.coalesce("digest", "seeded_from"),
        }
    )
    return Seed(
        seeded_pages.select(*pages.columns),
        keys.filter("NOT known").select(*POST_KEY_COLUMNS, "run_no"),
    )


def seed_store(store: IngestStore, tables: Tables) -> None:
    """Seed the tracked pages from the post sheets and the raw post tables, and commit the state.

    Pages whose sheet rows are unchanged since they were last seeded are skipped. If all pages are
    skipped, nothing is written.
    """
    saved_digests = store.pages().selectExpr(*PAGE_KEY_COLUMNS, "seeded_from AS digest")
    current_digests = compute_sheet_digests(tables, tables["page_targets"])
    pages_to_seed = materialize(
        current_digests.join(saved_digests, [*PAGE_KEY_COLUMNS, "digest"], "left_anti"),
        "unseeded-pages",
    )
    if pages_to_seed.isEmpty():
        return
    loaded_keys = extract_post_keys(
        {name: store.read(name) for name in POST_SHEETS}, order="item_id"
    )
    # The raw tables are a continuation of the sheets, so their rows sort after every sheet row.
    stored_keys = extract_post_keys(tables).selectExpr(
        *POST_KEY_COLUMNS, "array(0, sheet_row) AS place"
    )
    stored_keys = stored_keys.union(
        loaded_keys.selectExpr(*POST_KEY_COLUMNS, "array(1, item_id)")
    )
    seed = plan_seed(
        store.pages(), store.read("known_keys"), stored_keys, pages_to_seed
    )
    store.commit(seed.pages, known_keys=seed.learned_keys)


def read_tracked_state(store: IngestStore, targets: DataFrame) -> DataFrame:
    """Return the saved state of each target page, with its count of known keys."""
    key_counts = (
        store.read("known_keys")
        .groupBy(*PAGE_KEY_COLUMNS)
        .agg(*alias_columns(known_count="count(*)"))
    )
    tracked_pages = store.pages().join(targets, PAGE_KEY_COLUMNS, "left_semi")
    return tracked_pages.join(key_counts, PAGE_KEY_COLUMNS, "left").fillna(
        0, "known_count"
    )


def seed_progress(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Merge the keys of the stored posts into the saved state of every tracked page.

    Seeding is idempotent and leaves the state of untracked pages unchanged.
    """
    tables = InputTables(spark, input_dir)
    store = IngestStore.open(spark, tables, output_dir, state_dir)
    seed_store(store, tables)
    return read_tracked_state(store, tables["page_targets"]).select(
        *PAGE_KEY_COLUMNS,
        "completed",
        "posts_scraped",
        "comments_scraped",
        "last_seen_post_id",
        "known_count",
    )
