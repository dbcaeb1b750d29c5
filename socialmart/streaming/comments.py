"""Streaming jobs that incrementally update tables from the comment sheets."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialmart.functions.cells import to_utc_date
from socialmart.functions.partitions import epoch_week_expr
from socialmart.operators.classify import filter_by_label
from socialmart.operators.frames import alias_columns, union_all
from socialmart.operators.sessions import merge_spans, aggregate_into_spans
from socialmart.operators.upsert import merge_into
from socialmart.plans.curated.current import COMMENT_KEY, get_valid_comments
from socialmart.plans.sheets.typed import UNQUOTED_COMMENT_ID, union_comments
from socialmart.plans.star.facts import DIM_COMMENTS_COLUMNS, filter_star_comments
from socialmart.plans.vocabulary import COMPLAINT, STAR_INTENTS
from socialmart.sources.schemas import COMMENT_SHEETS
from socialmart.sources.sinks import MergedTable, PartitionedLog
from socialmart.streaming.runner import (
    FILES_PER_BATCH,
    append_stream,
    run_stream,
    stream_tables,
)
from socialmart.streaming.sightings import append_unseen
from socialmart.workspace import cached, scratch_folder

BURST_GAP = timedelta(hours=6)
BURST_ALERT_SIZE = 3

_DAILY_KEY_COLUMNS = ["page", "comment_day", "customer_intent"]
_DAILY_COUNTS_SCHEMA = (
    "page STRING, comment_day DATE, customer_intent STRING, comments BIGINT, week INT"
)
_COMMENT_WEEK = epoch_week_expr("86400L * unix_date(comment_day)")
_COUNTED_COMMENTS_SCHEMA = """
    page STRING, comment_day DATE, customer_intent STRING, platform STRING, comment_id STRING"""

_BURST_COLUMNS = ["page", "started_at", "ended_at", "complaints"]
_BURSTS_SCHEMA = """
    page STRING, started_at TIMESTAMP, ended_at TIMESTAMP, complaints BIGINT, alert BOOLEAN,
    week INT"""
_COMPLAINTS_SCHEMA = (
    "page STRING, platform STRING, comment_id STRING, commented_at TIMESTAMP"
)


def stream_dim_comments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Filter, cast and classify incoming comments, and append them to the comment dimension."""
    output_dir = output_dir or scratch_folder(spark, "stream")
    sheets = stream_tables(spark, input_dir, COMMENT_SHEETS, files_per_batch)
    columns = dict.fromkeys(["platform", "sheet_row", *DIM_COMMENTS_COLUMNS])
    comments = filter_star_comments(union_comments(sheets)).select(*columns)
    return append_stream(comments, f"{output_dir}/live_comments", poll_seconds)


def stream_daily_intents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain daily intent counts per brand, dropping duplicates and including late data."""
    folder = f"{output_dir or scratch_folder(spark, 'stream')}/daily_intents"
    counted = PartitionedLog(
        spark, f"{folder}/counted_comments", _COUNTED_COMMENTS_SCHEMA, _COMMENT_WEEK
    )
    counts = MergedTable(spark, f"{folder}/counts", _DAILY_COUNTS_SCHEMA, "week")

    comments = (
        get_valid_comments(
            stream_tables(spark, input_dir, COMMENT_SHEETS, files_per_batch)
        )
        .filter("page IS NOT NULL AND commented_at IS NOT NULL")
        .withColumn("comment_day", to_utc_date("commented_at"))
        .select(*_DAILY_KEY_COLUMNS, *COMMENT_KEY)
    )
    writer = comments.writeStream.foreachBatch(
        partial(_merge_daily_counts, counted, counts)
    )
    run_stream(spark, writer, folder, poll_seconds)
    return counts.read().drop("week")


def _merge_daily_counts(
    counted: PartitionedLog, counts: MergedTable, batch: DataFrame, batch_id: int
) -> None:
    """Merge a batch's new comments into the counts, skipping batches already committed."""
    version = batch_id + 1
    if counts.has_version(version):
        return
    new_comments = append_unseen(counted, batch.distinct(), batch.columns, version)
    increments = new_comments.select(
        *_DAILY_KEY_COLUMNS, *alias_columns(comments="1L", week=_COMMENT_WEEK)
    )
    merge_into(counts, increments, _sum_counts, version=version)


def _sum_counts(*counts: DataFrame) -> DataFrame:
    grouped = union_all(counts).groupBy(*_DAILY_KEY_COLUMNS, "week")
    return grouped.agg(*alias_columns(comments="sum(comments)"))


def stream_complaint_bursts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain per-brand alerts for three or more complaints with gaps of at most six hours.

    A late complaint can extend a burst or merge two, so the table also stores bursts below the
    threshold, and stores each burst in every weekly partition it spans. The `alert` flag is set
    only on an alert's first row, and only those rows are returned.
    """
    folder = f"{output_dir or scratch_folder(spark, 'stream')}/complaint_bursts"
    week_expr = epoch_week_expr("unix_seconds(commented_at)")
    counted = PartitionedLog(
        spark, f"{folder}/counted_complaints", _COMPLAINTS_SCHEMA, week_expr
    )
    bursts = MergedTable(spark, f"{folder}/bursts", _BURSTS_SCHEMA, "week")

    comments = union_comments(
        stream_tables(spark, input_dir, COMMENT_SHEETS, files_per_batch)
    )
    complaints = (
        filter_by_label(comments, "comment_text", STAR_INTENTS, COMPLAINT)
        .selectExpr(
            "page", "platform", f"{UNQUOTED_COMMENT_ID} AS comment_id", "commented_at"
        )
        .dropna()
    )
    writer = complaints.writeStream.foreachBatch(
        partial(_merge_complaint_bursts, counted, bursts)
    )
    run_stream(spark, writer, folder, poll_seconds)
    return bursts.read().filter("alert").select(*_BURST_COLUMNS)


def _merge_complaint_bursts(
    counted: PartitionedLog, bursts: MergedTable, batch: DataFrame, batch_id: int
) -> None:
    """Merge a batch's new complaints into the bursts, skipping batches already committed."""
    version = batch_id + 1
    if bursts.has_version(version):
        return
    new_complaints = append_unseen(counted, batch.distinct(), batch.columns, version)
    spans = aggregate_into_spans(
        new_complaints, ["page"], "commented_at", BURST_GAP, complaints="count(*)"
    )
    with cached(spans):
        spans_by_week = _explode_by_week(spans, margin=BURST_GAP)
        if not (weeks := _collect_weeks(spans_by_week)):
            return
        merge_candidates = bursts.read(weeks).join(
            spans_by_week, ["page", "week"], "left_semi"
        )
        weeks |= _collect_weeks(_explode_by_week(merge_candidates))
        existing = bursts.read(weeks).select(*_BURST_COLUMNS).distinct()
        merged = _explode_by_week(
            merge_spans(existing.unionByName(spans), ["page"], BURST_GAP)
        )
        alert_expr = f"complaints >= {BURST_ALERT_SIZE} AND week = {epoch_week_expr('unix_seconds(started_at)')}"
        updated = merged.filter(F.col("week").isin(weeks)).withColumn(
            "alert", F.expr(alert_expr)
        )
        bursts.commit(updated, version, replaces=weeks)


def _explode_by_week(bursts: DataFrame, margin: timedelta = timedelta(0)) -> DataFrame:
    """Explode each burst into one row per `week` in its time range, padded by `margin`."""
    first_week = epoch_week_expr(f"unix_seconds(started_at) - {margin.total_seconds()}")
    last_week = epoch_week_expr(f"unix_seconds(ended_at) + {margin.total_seconds()}")
    return bursts.selectExpr(
        *_BURST_COLUMNS, f"explode(sequence({first_week}, {last_week})) AS week"
    )


def _collect_weeks(df: DataFrame) -> set[int]:
    return {week for (week,) in df.select("week").distinct().collect()}
