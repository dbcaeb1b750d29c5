"""Deduplicate a stream against a Parquet log when there are too many keys for a state store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from socialmart.sources.sinks import PartitionedLog
from socialmart.workspace import cached


def lookup_log_entries(
    log: PartitionedLog, df: DataFrame, keys: Sequence[str], max_load_id: int
) -> DataFrame:
    """Return log entries up to `max_load_id` that share a key with `df`, which should be cached.

    `keys` must determine a row's partition. The read is pruned to the partitions of `df`, and for a
    small batch the entries are filtered by key without a shuffle.
    """
    partitions = log.parts_of(df) if max_load_id else ()
    return log.read(max_load_id, partitions).join(df, list(keys), "left_semi")


def append_unseen(
    log: PartitionedLog, df: DataFrame, keys: Sequence[str], load_id: int
) -> DataFrame:
    """Append and return the rows of `df` whose key is not in an earlier load of `log`.

    `df` must be unique by `keys`. Replays are idempotent because a load is always compared with
    the same earlier loads.
    """
    if load_id == 1:
        return log.write(df, load_id)
    with cached(df):
        duplicates = lookup_log_entries(log, df, keys, load_id - 1)
        return log.write(df.join(duplicates, list(keys), "left_anti"), load_id)
