"""Tests for fixed-size summaries that are safe to broadcast."""

from pyspark.sql import functions as F

from socialmart.llm.bounded import select_most_frequent, apply_bloom_filter
from tests.support import make_df, values


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered = apply_bloom_filter(
        spark.range(1_000_000), spark.range(0, 1_000_000, 10), "id"
    )
    assert filtered.filter("id % 10 = 0").count() == 100_000
    assert filtered.count() < 101_000


def test_select_most_frequent_respects_size_budget(spark):
    counts = make_df(spark, "occurrences BIGINT", [(100,), (10,), (10,), (1,)])
    assert values(select_most_frequent(counts, F.lit(2), 5)) == [(100,)]
    assert values(select_most_frequent(counts, F.lit(2), 6)) == [(10,), (10,), (100,)]
    assert select_most_frequent(counts, F.lit(2), 8).count() == 4
