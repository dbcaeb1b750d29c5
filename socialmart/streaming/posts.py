"""Streaming jobs that incrementally update tables from the post sheets and raw post payloads."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from socialmart.functions.partitions import hash_bucket_expr
from socialmart.operators.frames import alias_columns
from socialmart.operators.ranking import get_latest_records
from socialmart.operators.upsert import merge_into
from socialmart.plans.curated.current import POST_KEY, get_valid_posts
from socialmart.plans.ingest.flatten import (
    flatten_fb_posts,
    flatten_ig_comments,
    flatten_ig_posts,
)
from socialmart.plans.ingest.keys import (
    POST_KEY_COLUMNS,
    aggregate_sheet_keys,
    with_post_keys,
)
from socialmart.plans.ingest.progress import explode_saved_keys, parse_saved_pages
from socialmart.sources.json_objects import find_malformed_objects
from socialmart.sources.schemas import INPUT_SCHEMAS, POST_SHEETS, RAW_SCHEMAS
from socialmart.sources.sinks import AppendTable, MergedTable, PartitionedLog
from socialmart.sources.tables import InputTables
from socialmart.streaming.runner import FILES_PER_BATCH, run_stream, stream_tables
from socialmart.streaming.sightings import append_unseen, lookup_log_entries
from socialmart.workspace import cached, run_concurrently, scratch_folder

_FLATTENERS = {
    "fb_posts": flatten_fb_posts,
    "ig_posts": flatten_ig_posts,
    "ig_comments": flatten_ig_comments,
}

_KEYS_SCHEMA = "platform STRING, page STRING, post_key STRING"
_STREAMED_KEYS_SCHEMA = f"{_KEYS_SCHEMA}, item_id BIGINT"

_TOTALS_SCHEMA = """
    page STRING, posts BIGINT, total_likes BIGINT, total_shares BIGINT, total_comments BIGINT"""


def stream_incremental_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Append each incoming post with a new key exactly once, and return the ingested keys.

    No high-water mark is used, so a pinned post cannot cause new posts to be skipped. Keys from the
    saved state and the sheets are reseeded on every start, and each batch writes the next load of
    every table. Replays are idempotent because a batch is deduplicated only against earlier loads.
    """
    folder = f"{output_dir or scratch_folder(spark, 'stream')}/live_ingest"
    seeded_keys = PartitionedLog(
        spark,
        f"{folder}/seeded_keys",
        _KEYS_SCHEMA,
        hash_bucket_expr(*POST_KEY_COLUMNS),
    )
    known_keys = PartitionedLog(
        spark,
        f"{folder}/known_keys",
        _STREAMED_KEYS_SCHEMA,
        hash_bucket_expr(*POST_KEY_COLUMNS),
    )
    quarantine = AppendTable(
        spark, f"{folder}/quarantine", INPUT_SCHEMAS["post_payloads"]
    )
    raw_tables = {
        name: AppendTable(spark, f"{folder}/{name}", RAW_SCHEMAS[name])
        for name in _FLATTENERS
    }

    tables = InputTables(spark, input_dir)
    saved_keys = explode_saved_keys(parse_saved_pages(tables["progress_files"]))
    seeded_keys.write(
        saved_keys.union(aggregate_sheet_keys(tables).select(*POST_KEY_COLUMNS)),
        load_id=1,
    )

    def append_new_posts(batch: DataFrame, load_id: int) -> None:
        grouped = (
            with_post_keys(batch).filter("post_key <> ''").groupBy(*POST_KEY_COLUMNS)
        )
        with cached(grouped.agg(*alias_columns(item_id="min(item_id)"))) as batch_keys:
            unseeded_keys = batch_keys.join(
                lookup_log_entries(seeded_keys, batch_keys, POST_KEY_COLUMNS, 1),
                POST_KEY_COLUMNS,
                "left_anti",
            )
            new_keys = append_unseen(
                known_keys, unseeded_keys, POST_KEY_COLUMNS, load_id
            )
        new_payloads = batch.join(new_keys, "item_id", "left_semi")
        write_actions = {
            name: partial(raw_tables[name].write, flatten(new_payloads), load_id)
            for name, flatten in _FLATTENERS.items()
        }
        run_concurrently(spark, **write_actions)

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        malformed = find_malformed_objects(batch, "payload")
        run_concurrently(
            spark,
            posts=partial(append_new_posts, batch, batch_id + 1),
            unreadable=partial(quarantine.write, malformed, batch_id + 1),
        )

    payloads = stream_tables(spark, input_dir, ["post_payloads"], files_per_batch)[
        "post_payloads"
    ]
    run_stream(
        spark, payloads.writeStream.foreachBatch(ingest_batch), folder, poll_seconds
    )
    return known_keys.read()


def stream_brand_totals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain per-brand totals based on the latest sheet row for each post.

    A change log records each post's contribution. Each batch appends its changed posts along with
    their previous contributions, then applies the deltas to the totals.
    """
    folder = f"{output_dir or scratch_folder(spark, 'stream')}/brand_totals"
    totals = MergedTable(
        spark, f"{folder}/totals", f"{_TOTALS_SCHEMA}, bucket INT", "bucket"
    )
    change_log = PartitionedLog(
        spark,
        f"{folder}/contributions",
        f"""platform STRING, post_id BIGINT, sheet_row BIGINT, adds STRUCT<{_TOTALS_SCHEMA}>,
            replaces STRUCT<{_TOTALS_SCHEMA}>""",
        hash_bucket_expr(*POST_KEY),
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        if totals.has_version(batch_id + 1):
            return
        with cached(get_latest_records(batch, POST_KEY, "sheet_row")) as incoming:
            existing = lookup_log_entries(change_log, incoming, POST_KEY, batch_id)
            changes = change_log.write(
                _find_newer_posts(incoming, existing), batch_id + 1
            )
        merge_into(
            totals, _to_signed_deltas(changes), _apply_deltas, version=batch_id + 1
        )

    posts = get_valid_posts(
        stream_tables(spark, input_dir, POST_SHEETS, files_per_batch)
    )
    contributions = posts.selectExpr(
        *POST_KEY,
        "sheet_row",
        """struct(page, 1L AS posts, nvl(likes, 0) AS total_likes, nvl(shares, 0) AS total_shares,
                  nvl(comments_count, 0) AS total_comments) AS adds""",
    )
    run_stream(
        spark, contributions.writeStream.foreachBatch(apply_batch), folder, poll_seconds
    )
    return totals.read().drop("bucket")


def _find_newer_posts(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return new or updated posts, with any previous contribution in `replaces`."""
    latest = get_latest_records(existing, POST_KEY, "sheet_row")
    previous = latest.selectExpr(
        *POST_KEY, "sheet_row AS logged_row", "adds AS replaces"
    )
    joined = incoming.join(previous, POST_KEY, "left")
    return joined.filter("logged_row IS NULL OR sheet_row > logged_row")


def _to_signed_deltas(changes: DataFrame) -> DataFrame:
    entries = changes.selectExpr("stack(2, 1, adds, -1, replaces) AS (sign, entry)")
    deltas = entries.filter("entry IS NOT NULL").select("entry.*", "sign")
    return deltas.select("*", *alias_columns(bucket=hash_bucket_expr("page")))


def _apply_deltas(totals: DataFrame, signed: DataFrame) -> DataFrame:
    sum_exprs = {
        column: f"sum(sign * {column})"
        for column in totals.drop("page", "bucket").columns
    }
    grouped = (
        totals.selectExpr("*", "1 AS sign")
        .unionByName(signed)
        .groupBy("page", "bucket")
    )
    return grouped.agg(*alias_columns(**sum_exprs)).filter("posts > 0")
