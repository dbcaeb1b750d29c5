"""Tests for Arrow batch size limits in Python tasks."""

import pytest
from pyspark.sql import functions as F

from socialmart.llm.batches import limit_arrow_batch_size, with_computed_columns
from tests.support import values

MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_splits_large_partition_into_small_batches(spark, settings):
    settings({MAX_BATCH_BYTES_CONF: "64MB"})
    df = spark.range(4000, numPartitions=1).selectExpr("rpad(id, 4000, 'x') AS text")
    result = with_computed_columns(
        df,
        F.col("text"),
        "bytes BIGINT",
        lambda: lambda batch: [[batch.get_total_buffer_size()] * len(batch)],
    )
    sizes = [size for (size,) in values(result, "bytes")]
    assert len(sizes) == 4000
    assert max(sizes) <= 2 << 20


def test_does_not_truncate_text_exceeding_batch_limit(spark):
    result = with_computed_columns(
        spark.range(5, numPartitions=1),
        F.expr("repeat('x', int(id % 2 * 5000000))"),
        "length BIGINT",
        lambda: lambda batch: [[len(text) for text in batch.to_pylist()]],
    )
    assert values(result, "id", "length") == [(i, i % 2 * 5_000_000) for i in range(5)]


@pytest.mark.parametrize("limit", ["1000", "1000b", "512k", "1MB"])
def test_preserves_lower_session_limit(spark, settings, limit):
    settings({MAX_BATCH_BYTES_CONF: limit})
    limit_arrow_batch_size(spark)
    assert spark.conf.get(MAX_BATCH_BYTES_CONF) == limit
