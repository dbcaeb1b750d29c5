"""Scratch space on shared storage, and helpers for computing and reusing intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from socialmart.sources.folders import Folder
from socialmart.sources.sinks import overwrite

_CLEANUP: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    A single-machine session without the setting gets a temporary folder. On a cluster such a
    folder would be invisible to the other machines, so there the setting is required.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return _temporary_folder()


@cache
def _temporary_folder() -> str:
    return tempfile.mkdtemp(prefix="socialmart-")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a uniquely named directory on shared storage.

    It is deleted when the process or the enclosing `interim_scratch` block exits.
    """
    folder = Folder(spark, f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}")
    delete_folder = folder.create_temporary()
    if cleanup := _CLEANUP.get():
        cleanup.callback(delete_folder)
    return folder.path


@contextmanager
def interim_scratch() -> Iterator[None]:
    """Delete the block's scratch directories on exit. Results must be stored elsewhere."""
    with ExitStack() as cleanup:
        cleanup.callback(_CLEANUP.reset, _CLEANUP.set(cleanup))
        yield


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to a scratch table and return that table.

    This truncates the lineage and survives executor loss. It also gives Spark accurate size
    statistics, so later joins broadcast the result only if it is actually small.
    """
    return overwrite(rows, scratch_folder(rows.sparkSession, purpose))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block.

    The cache is populated eagerly, so joins in the block are planned with accurate size statistics.
    """
    try:
        rows.persist().write.format("noop").mode("overwrite").save()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, /, **actions: Callable[[], Any]
) -> dict[str, Any]:
    """Run independent Spark actions concurrently, so that small ones don't leave the cluster idle.

    Waits for all actions to finish before raising a failure, so no write is left in progress.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
