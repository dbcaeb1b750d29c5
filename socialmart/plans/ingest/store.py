"""Transactional storage for the raw tables and the ingest state, committed one load at a time.

A load first writes its rows to the `load_id` partition of each table and then commits the page
state under the same ID. Rows are invisible to readers until that commit, and a restarted job
overwrites the same partitions, so a failure at any point neither loses nor duplicates rows.
Each output directory is paired with one state directory and supports a single writer at a time.
"""

from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from socialmart.functions.literals import create_literal_df
from socialmart.operators.frames import alias_columns, union_all
from socialmart.plans.ingest.keys import FETCH_KEY_COLUMNS, PAGE_KEY_COLUMNS
from socialmart.plans.ingest.progress import (
    report_unreadable_files,
    explode_saved_keys,
    parse_saved_pages,
)
from socialmart.sources.folders import Folder
from socialmart.sources.json_objects import find_malformed_objects
from socialmart.sources.schemas import (
    INPUT_SCHEMAS,
    PAYLOAD_TABLES,
    POST_SHEETS,
    RAW_SCHEMAS,
)
from socialmart.sources.sinks import AppendTable, VersionedTable
from socialmart.sources.tables import Tables
from socialmart.workspace import run_concurrently, scratch_folder

# `seeded_from` is a hash of the page's sheet rows when its known post keys were last seeded, or
# null if seeding is pending. The last three columns are the page's incremental ingest counters.
PAGE_STATE_SCHEMA = """
    platform STRING, page STRING, completed BOOLEAN, posts_scraped BIGINT, comments_scraped BIGINT,
    last_seen_post_id STRING, last_scraped_at STRING, seeded_from BIGINT, new_posts BIGINT,
    new_comments BIGINT, missed_boundaries BIGINT"""

INGEST_COUNTERS = ["new_posts", "new_comments", "missed_boundaries"]

DEFAULT_PAGE_STATE = {
    "completed": False,
    "posts_scraped": 0,
    "comments_scraped": 0,
    "last_seen_post_id": "",
    **dict.fromkeys(INGEST_COUNTERS, 0),
}

# Append-only state tables, which are not rewritten on every load.
# A known key has the `run_no` that fetched it, if any. A fetch is logged each time it is evaluated,
# with the items landed so far and the resulting increments to the page's three ingest counters.
_LOG_SCHEMAS = {
    "known_keys": "platform STRING, page STRING, post_key STRING, run_no BIGINT",
    "fetch_log": """
        run_no BIGINT, platform STRING, page STRING, fetched_at TIMESTAMP, boundary_found BOOLEAN,
        seen_before STRING, seen_after STRING, post_items BIGINT, comment_items BIGINT,
        posts BIGINT, comments BIGINT, misses BIGINT""",
    "backfilled_posts": "sheet_row BIGINT, run_no BIGINT",
}


class IngestStore:
    """Store for the four raw tables under `output_dir` and the ingest state under `state_dir`.

    Without `output_dir`, output goes to a scratch directory, which makes the job a dry run.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        state_dir: str | None = None,
    ):
        self.output_dir = output_dir or scratch_folder(spark, "ingest")
        self.state_dir = state_dir or f"{self.output_dir}/state"
        self._spark = spark
        self._staged: set[str] = set()
        self._pages = VersionedTable(
            spark, f"{self.state_dir}/pages", PAGE_STATE_SCHEMA
        )
        self._tables = {
            name: AppendTable(spark, f"{base_dir}/{name}", schema)
            for base_dir, schemas in (
                (self.output_dir, RAW_SCHEMAS),
                (self.state_dir, _LOG_SCHEMAS),
            )
            for name, schema in schemas.items()
        }

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        tables: Tables,
        output_dir: str | None,
        state_dir: str | None,
        fresh_start: bool = False,
    ) -> "IngestStore":
        """Open the store, initializing a new one from any saved JSON state documents.

        `fresh_start` truncates the raw tables and the state. A marker is written first, so an
        interrupted reset is completed by the next job that opens the store.
        """
        store = cls(spark, output_dir, state_dir)
        if store.last_load is None:
            empty_df = create_literal_df(spark, [], INPUT_SCHEMAS["progress_files"])
            has_files = "progress_files" in tables
            store._import_documents(tables["progress_files"] if has_files else empty_df)
        state_folder = Folder(spark, store.state_dir)
        reset_marker = f"_fresh_start_after_{store.last_load}"
        if fresh_start:
            state_folder.add_marker(reset_marker)
        if state_folder.has(reset_marker):
            run_concurrently(
                spark, **{name: table.clear for name, table in store._tables.items()}
            )
            store.commit(store.pages().limit(0))
        return store

    @property
    def last_load(self) -> int | None:
        """The ID of the latest committed load."""
        return self._pages.latest_version()

    def pages(self) -> DataFrame:
        """Return the committed state of every page."""
        return self._pages.read()

    def read(self, name: str) -> DataFrame:
        """Return the committed rows of a raw table or state log, with their `load_id`."""
        return self._tables[name].read(through=self.last_load)

    def stage(self, rows: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write `rows` to the named tables as part of the next load and return them as stored."""
        load_id = self._next_load()
        write_tasks = {
            name: partial(self._tables[name].write, rows[name], load_id)
            for name in rows
        }
        staged_tables = run_concurrently(self._spark, **write_tasks)
        self._staged.update(staged_tables)
        return staged_tables

    def stage_runs(
        self, runs: Sequence[int], /, **rows: DataFrame
    ) -> dict[str, DataFrame]:
        """Stage each table's `rows` in a single write, assigning consecutive load IDs to `runs`."""
        first_load_id = self._next_load()

        def write_table(name: str) -> DataFrame:
            df = rows[name].withColumn("load_id", _load_id_for_run(runs, first_load_id))
            return self._tables[name].write_from(df, first_load_id)

        return run_concurrently(
            self._spark, **{name: partial(write_table, name) for name in rows}
        )

    def commit_runs(
        self,
        runs: Sequence[int],
        page_states: DataFrame,
        staged_tables: Collection[str],
    ) -> None:
        """Commit the state of all pages after each `run_no` written to `staged_tables`.

        The runs become visible one at a time, in order.
        """
        first_load_id = self._next_load()
        for name in self._tables.keys() - staged_tables:
            self._tables[name].empty_from(first_load_id)
        versioned_states = page_states.withColumn(
            "version", _load_id_for_run(runs, first_load_id)
        )
        self._pages.prepare_several(versioned_states, first_load_id)
        for load_id in range(first_load_id, first_load_id + len(runs)):
            self._pages.publish(load_id)

    def commit(self, pages: DataFrame, /, **rows: DataFrame) -> None:
        """Stage any additional `rows`, then commit the load by publishing the state of all pages.

        Stale rows that an interrupted job left under this load ID in other tables are cleared.
        """
        load_id = self._next_load()
        empty_overwrites = {
            name: table.empty()
            for name, table in self._tables.items()
            if name not in self._staged and table.has_load(load_id)
        }
        run_concurrently(
            self._spark,
            rows=lambda: self.stage(empty_overwrites | rows),
            pages=lambda: self._pages.prepare(pages, load_id),
        )
        self._pages.publish(load_id)
        self._staged.clear()

    def set_aside_unreadable(
        self, tables: Tables, runs: Collection[int] | None = None
    ) -> None:
        """Quarantine payloads of `runs` (default: all) that are not JSON objects, partitioned by run."""
        payloads = union_all(
            tables[name].selectExpr(
                f"'{name}' AS source", "item_id", "payload", "run_no"
            )
            for name in PAYLOAD_TABLES
        )
        if runs is not None:
            payloads = payloads.filter(F.col("run_no").isin(*runs))
        malformed_payloads = find_malformed_objects(payloads, "payload")
        writer = malformed_payloads.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("run_no").parquet(f"{self.output_dir}/quarantine/payloads")

    def _import_documents(self, files: DataFrame) -> None:
        pages = parse_saved_pages(files)
        run_concurrently(
            self._spark,
            state=lambda: self.commit(
                to_page_state(pages), known_keys=explode_saved_keys(pages)
            ),
            faults=lambda: report_unreadable_files(files, self.output_dir),
        )

    def _next_load(self) -> int:
        if (last_load := self.last_load) is not None:
            return last_load + 1
        # A new state must not reuse load IDs already present in existing raw tables.
        return 1 + max(
            (n for name in RAW_SCHEMAS for n in self._tables[name].loads()), default=0
        )


def _load_id_for_run(runs: Sequence[int], first_load_id: int) -> Column:
    return F.array_position(F.lit(list(runs)), F.col("run_no")) + first_load_id - 1


def to_page_state(saved_pages: DataFrame) -> DataFrame:
    """Convert pages parsed from the JSON state documents to `PAGE_STATE_SCHEMA` rows."""
    pages = saved_pages.drop("file_id", "scraped_post_ids")
    counter_exprs = (f"0L AS {name}" for name in INGEST_COUNTERS)
    return pages.selectExpr("*", "bigint(NULL) AS seeded_from", *counter_exprs)


def with_default_pages(pages: DataFrame, required_pages: DataFrame) -> DataFrame:
    """Add a default state row to `pages` for each page in `required_pages` that has none."""
    return pages.join(
        required_pages.select(*PAGE_KEY_COLUMNS).distinct(), PAGE_KEY_COLUMNS, "full"
    ).fillna(DEFAULT_PAGE_STATE)


def with_added_comments(pages: DataFrame, comments: DataFrame) -> DataFrame:
    """Increment each page's `comments_scraped` by its number of raw rows in `comments`."""
    comment_counts = comments.groupBy(*PAGE_KEY_COLUMNS).agg(
        *alias_columns(added="count(*)")
    )
    state = with_default_pages(pages, comment_counts).join(
        comment_counts, PAGE_KEY_COLUMNS, "left"
    )
    return state.withColumn(
        "comments_scraped", F.expr("comments_scraped + nvl(added, 0)")
    )


def count_rows_per_fetch(raw_tables: Tables) -> DataFrame:
    """Count the `posts` and `comments` of each fetch across the four raw tables."""
    rows = union_all(
        raw_tables[name].selectExpr(
            *FETCH_KEY_COLUMNS, f"{name in POST_SHEETS} AS is_post"
        )
        for name in RAW_SCHEMAS
    )
    return rows.groupBy(*FETCH_KEY_COLUMNS).agg(
        *alias_columns(posts="count_if(is_post)", comments="count_if(NOT is_post)")
    )
