"""Join the comment streams with the post streams, regardless of arrival order.

Either side can be months late, so a stream-stream join would keep every comment in state
indefinitely. Instead, both sides are logged to narrow Parquet tables, and each batch is joined
with only the weekly partitions of the other side's log that could contain a match.
"""

from pyspark.sql import DataFrame, SparkSession

from socialmart.functions.partitions import hash_bucket_expr, epoch_week_expr
from socialmart.operators.frames import join_lookup
from socialmart.plans.curated.current import POST_KEY, get_valid_comments
from socialmart.plans.sheets.typed import union_posts
from socialmart.sources.schemas import SHEETS
from socialmart.sources.sinks import AppendTable, PartitionedLog
from socialmart.streaming.runner import FILES_PER_BATCH, run_stream, stream_tables
from socialmart.streaming.sightings import append_unseen
from socialmart.workspace import scratch_folder

EARLY_SECONDS = 3600

# `label` is a post's campaign or a comment's intent. Posts have no `comment_id`.
_EVENTS_SCHEMA = (
    "platform STRING, post_id BIGINT, comment_id STRING, label STRING, second BIGINT"
)
_REACTIONS_SCHEMA = """
    platform STRING, post_id BIGINT, comment_id STRING, campaign_category STRING,
    customer_intent STRING, delay_seconds BIGINT"""

_IS_POST = "comment_id IS NULL"
_IS_COMMENT = "comment_id IS NOT NULL"


def stream_early_reactions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain a table of each post's first-hour comments, with their intent and its campaign."""
    folder = f"{output_dir or scratch_folder(spark, 'stream')}/early_reactions"
    event_log = PartitionedLog(
        spark, f"{folder}/events", _EVENTS_SCHEMA, epoch_week_expr("second")
    )
    match_log = PartitionedLog(
        spark, f"{folder}/matched", _REACTIONS_SCHEMA, hash_bucket_expr("comment_id")
    )
    reactions = AppendTable(spark, f"{folder}/reactions", _REACTIONS_SCHEMA)

    def match_batch(batch: DataFrame, batch_id: int) -> None:
        load_id = batch_id + 1
        matches = _log_and_match(event_log, batch, load_id)
        reactions.write(
            append_unseen(match_log, matches, matches.columns, load_id), load_id
        )

    sheets = stream_tables(spark, input_dir, SHEETS, files_per_batch)
    comments = get_valid_comments(sheets).selectExpr(
        *POST_KEY,
        "comment_id",
        "customer_intent AS label",
        "unix_seconds(commented_at) AS second",
    )
    posts = union_posts(sheets).selectExpr(
        *POST_KEY, "NULL", "campaign_category", "unix_seconds(posted_at)"
    )
    writer = comments.union(posts).writeStream.foreachBatch(match_batch)
    run_stream(spark, writer, folder, poll_seconds)
    return reactions.read().drop("load_id")


def _log_and_match(
    event_log: PartitionedLog, batch: DataFrame, load_id: int
) -> DataFrame:
    """Write a batch to the event log and return the matches involving it. Idempotent on replay."""
    incoming = event_log.write(
        batch.filter("post_id IS NOT NULL AND second IS NOT NULL"), load_id
    )
    matches = _join_early_reactions(incoming, incoming)
    if load_id > 1:
        bounds_expr = f"explode(array(second - {EARLY_SECONDS}, second + {EARLY_SECONDS})) AS second"
        existing = event_log.read(
            load_id - 1, event_log.parts_of(incoming.selectExpr(bounds_expr))
        )
        matches = matches.union(_join_early_reactions(incoming, existing)).union(
            _join_early_reactions(existing, incoming)
        )
    return matches.distinct()


def _join_early_reactions(
    post_events: DataFrame, comment_events: DataFrame
) -> DataFrame:
    """Join on post key and hour bucket to limit fan-out for posts with many timestamps."""
    hour_expr = f"floor(second / {EARLY_SECONDS})"
    posts = post_events.filter(_IS_POST).selectExpr(
        *POST_KEY,
        "label AS campaign_category",
        "second AS posted",
        f"explode(array({hour_expr}, {hour_expr} + 1)) AS hour",
    )
    comments = comment_events.filter(_IS_COMMENT).selectExpr(
        "*", f"{hour_expr} AS hour"
    )
    matches = join_lookup(comments, posts.distinct(), [*POST_KEY, "hour"]).selectExpr(
        *POST_KEY,
        "comment_id",
        "campaign_category",
        "label AS customer_intent",
        "second - posted AS delay_seconds",
    )
    return matches.filter(f"delay_seconds >= 0 AND delay_seconds < {EARLY_SECONDS}")
