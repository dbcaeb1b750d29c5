"""Helpers for running NumPy and Arrow code on size-limited batches inside Spark tasks."""

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BatchFunction = Callable[[pa.Array], Sequence]

_MAX_BATCH_BYTES = 2 << 20
# Spark closes a batch after the row that exceeds the limit, so leave headroom for that row.
_ARROW_BATCH_BYTES = _MAX_BATCH_BYTES - (128 << 10)
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_RESULT_COLUMN = "_computed"


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    output_ddl: str,
    make_batch_fn: Callable[[], BatchFunction],
) -> DataFrame:
    """Add or replace the columns in `output_ddl` by applying an Arrow UDF to `input_col`.

    `make_batch_fn` runs once per task and returns a function that maps an input batch to one array
    per output column. Only `input_col` is sent to Python, in batches capped by
    `limit_arrow_batch_size`.
    """
    limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_schema(schema))

    @F.arrow_udf(schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = None
        for batch in split_batches(batches):
            batch_fn = batch_fn or make_batch_fn()
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(batch_fn(batch), fields)
            ]
            yield pa.StructArray.from_arrays(arrays, fields=fields)
        # The worker is reused across tasks, and Arrow's pool would otherwise retain freed memory.
        pa.default_memory_pool().release_unused()

    # Using a generator stops Spark from duplicating the UDF call in each filter on its output.
    packed_df = df.withColumn(_RESULT_COLUMN, compute_columns(input_col)).drop(
        *schema.names
    )
    return packed_df.select("*", F.inline(F.array(_RESULT_COLUMN))).drop(_RESULT_COLUMN)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at about 2 MB, preserving any lower limit.

    Without the cap, a batch can span a whole partition, which is copied to the executor's off-heap
    buffers and again to the Python worker. The setting is not restored afterwards, because Spark
    only reads it when a plan executes.
    """
    limit = spark.conf.get(_ARROW_BATCH_BYTES_CONF).strip().lower()
    number, unit = re.match(r"(\d+)([kmgtp]?)", limit).groups()
    if int(number) * 1024 ** "bkmgtp".index(unit or "b") > _ARROW_BATCH_BYTES:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, _ARROW_BATCH_BYTES)


def split_batches[Batch: (pa.Array, pa.RecordBatch)](
    batches: Iterator[Batch],
) -> Iterator[Batch]:
    """Split batches recursively until each is at most 2 MB or contains a single row."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > _MAX_BATCH_BYTES:
            yield from split_batches(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]]
            )
        elif len(batch):
            yield batch


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than `np.unique` on integers."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values, for chaining hashes."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


class HashedWords(NamedTuple):
    """Dictionary-encoded words: distinct `hashes`, per-word `indices` and per-text word counts."""

    hashes: np.ndarray
    indices: np.ndarray
    lengths: np.ndarray


def hash_words(texts: pa.Array) -> HashedWords:
    """Split non-null texts on ASCII whitespace, lowercase A-Z and hash each word to 64 bits."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_non_empty = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_non_empty).cast(pa.binary()).dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    text_indices = pc.list_parent_indices(tokens).filter(is_non_empty).to_numpy()
    return HashedWords(
        np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        ),
        words.indices.to_numpy(),
        np.bincount(text_indices, minlength=len(texts)),
    )
