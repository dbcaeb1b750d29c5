"""Tests for the physical plan properties that let jobs scale to large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from socialmart.catalog import JOBS
from socialmart.operators.frames import join_lookup
from socialmart.operators.running import with_position
from tests.support import get_executed_plan


def test_join_lookup_splits_skewed_key_between_aggregations_on_join_key(
    spark, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
        }
    )
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 50 = 0, id, 1) AS key", "id"
    )
    counts = df.groupBy("key").count()
    for joined, expect_split in [
        (join_lookup(df, counts, ["key"]), True),
        (df.join(counts, "key"), False),
    ]:
        assert (
            "skew=true" in get_executed_plan(joined.groupBy("key").max("id", "count"))
        ) == expect_split


def test_with_position_distributes_large_group_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(1_000_000).selectExpr("'hot' AS key", "id")
    numbered_df = with_position(df, ["key"], "id", "pos").withColumn(
        "task", F.spark_partition_id()
    )
    task_count, mismatches = numbered_df.selectExpr(
        "count(DISTINCT task)", "count_if(pos <> id)"
    ).first()
    assert task_count >= 4
    assert mismatches == 0


def test_reports_prune_unused_columns(spark, settings, sample_dir):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(JOBS["top_brands"](spark, sample_dir))
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    columns = {
        column.split(":")[0] for schema in schemas for column in schema.split(",")
    }
    assert columns == {"page", "post_id", "likes", "shares", "comments_count"}


def test_ingest_pushes_down_filter_and_parses_payloads_once(spark, sample_dir):
    plan = get_executed_plan(JOBS["ingest_fb_posts"](spark, sample_dir))
    assert "EqualTo(platform,Facebook)" in plan
    # Other from_json calls look up a single field's type, and only for rows where it is ambiguous.
    type_lookups = len(re.findall(r"AND \(.{0,120}schemaOfVariant\(from_json\(", plan))
    assert plan.count("from_json(") - type_lookups == 1


@pytest.mark.parametrize(
    ("job", "limits"), [("brand_intent_monthly", 1), ("restock_demand", 3)]
)
def test_window_group_limits_apply_before_shuffle(spark, sample_dir, job, limits):
    plan = get_executed_plan(JOBS[job](spark, sample_dir))
    assert len(re.findall(r"WindowGroupLimit .*Partial", plan)) == limits


@pytest.mark.parametrize(
    "job",
    [
        "campaign_sentiment",
        "key_violations",
        "brand_share_of_voice",
        "complaint_response_time",
        "classify_by_rules",
        "keyword_hit_audit",
        "audience_overlap",
    ],
)
def test_plans_avoid_nested_loop_joins_and_python_udfs(spark, awkward_dir, job):
    plan = get_executed_plan(JOBS[job](spark, awkward_dir))
    assert not re.search("Cartesian|NestedLoop|Python|InPandas", plan)
