"""Sessionize events using an inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialmart.operators.frames import alias_columns


def aggregate_into_spans(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    /,
    **metrics: str,
) -> DataFrame:
    """Aggregate events into one span (`started_at`, `ended_at`, `metrics`) per key and time bucket.

    Buckets are `gap` wide, so all events in a bucket belong to the same session. Each key produces
    at most one row per bucket, regardless of its event count.
    """
    time_bucket = F.expr(
        f"floor(unix_seconds({time_col}) / {int(gap.total_seconds())}) AS _slot"
    )
    agg_exprs = alias_columns(
        started_at=f"min({time_col})", ended_at=f"max({time_col})", **metrics
    )
    return events.groupBy(*keys, time_bucket).agg(*agg_exprs).drop("_slot")


def merge_spans(spans: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Merge each key's spans that overlap or are at most `gap` apart, summing their metrics.

    Sessions are also spans, so stored sessions can be merged with new spans. `session_no`
    numbers each key's sessions chronologically, starting at 1.
    """
    window = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    previous_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_seconds = F.unix_seconds("started_at") - F.unix_seconds(previous_max_end)
    flagged_df = spans.withColumn(
        "_opens", F.when(idle_seconds <= gap.total_seconds(), 0).otherwise(1)
    )
    numbered_df = flagged_df.withColumn(
        "session_no", F.sum("_opens").over(window).cast("int")
    )

    agg_exprs = {
        column: f"sum({column})" for column in spans.columns if column not in keys
    }
    agg_exprs.update(started_at="min(started_at)", ended_at="max(ended_at)")
    return numbered_df.groupBy(*keys, "session_no").agg(*alias_columns(**agg_exprs))
