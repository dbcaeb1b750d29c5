"""Incremental merges into a partitioned table, reading and rewriting only affected partitions."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from socialmart.functions.partitions import hash_bucket_expr
from socialmart.sources.sinks import MergedTable, PartitionedLog
from socialmart.workspace import cached

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def merge_into(
    table: MergedTable,
    changes: DataFrame,
    merge_fn: MergeFunction,
    previous_partitions: DataFrame | None = None,
    version: int | None = None,
) -> None:
    """Overwrite the partitions affected by `changes` with `merge_fn(existing, changes)`.

    If a change can match an existing row in another partition, `previous_partitions` must list
    those partitions in the table's partition column. After the first commit, nothing is written
    if no partition is affected.
    """
    if table.next_version() == 1:
        table.commit(merge_fn(table.read(), changes), version)
        return
    with cached(changes):
        partitions = changes.select(table.partition_by)
        if previous_partitions is not None:
            partitions = partitions.union(
                previous_partitions.select(table.partition_by)
            )
        if affected := {
            partition for (partition,) in partitions.dropna().distinct().collect()
        }:
            table.commit(
                merge_fn(table.read(affected), changes), version, replaces=affected
            )


def merge_idempotently(
    table: MergedTable, batch: DataFrame, keys: Sequence[str], merge_fn: MergeFunction
) -> None:
    """Merge `batch` into `table`, skipping rows whose key and `sheet_row` were already processed.

    A ledger, bucketed by `keys`, records each processed row and its partition under the table's
    next version, so an entry takes effect exactly when that version is committed. A single lookup
    identifies both the new rows and the partitions that hold earlier rows with the same keys.
    """
    ledger_dtypes = batch.select(*keys, "sheet_row", table.partition_by).dtypes
    schema = ", ".join(
        dict.fromkeys(f"{name} {dtype}" for name, dtype in ledger_dtypes)
    )
    ledger = PartitionedLog(
        batch.sparkSession, f"{table.path}_ledger", schema, hash_bucket_expr(*keys)
    )
    version = table.next_version()
    if version == 1:
        ledger.write(batch, version)
        merge_into(table, batch, merge_fn)
        return
    # Filter to the batch's keys first, so a small batch scans the ledger buckets without a shuffle.
    with cached(batch):
        buckets = ledger.read(version - 1, ledger.parts_of(batch))
        processed = buckets.join(batch, list(keys), "left_semi")
        with cached(processed):
            new_rows = batch.join(processed, sorted({*keys, "sheet_row"}), "left_anti")
            if not new_rows.isEmpty():
                new_entries = ledger.write(new_rows, version)
                merge_into(
                    table,
                    new_rows,
                    merge_fn,
                    processed.join(new_entries, list(keys), "left_semi"),
                )


def upsert_by_key(*keys: str) -> MergeFunction:
    """Return a merge function that replaces rows matching on `keys` and inserts the rest."""

    def upsert(existing: DataFrame, changes: DataFrame) -> DataFrame:
        return existing.join(changes, list(keys), "left_anti").unionByName(changes)

    return upsert
