"""Tests for joining annotations back to their source rows."""

from socialmart.llm.corpus import join_annotations, document_key
from tests.support import get_executed_plan, values


def test_uses_skew_join_for_heavily_duplicated_rows(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
        }
    )
    docs = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 50 = 0, id, NULL) AS doc_id", "'same' AS text", "id AS `odd.name`"
    )
    annotations = docs.groupBy(document_key().alias("document")).count()
    annotated = join_annotations(docs, document_key(), annotations)
    assert "skew=true" in get_executed_plan(annotated)
    assert annotated.columns == [*docs.columns, "count"]
    assert values(annotated.selectExpr("doc_id IS NULL", "count").distinct()) == [
        (False, 1),
        (True, 58_800),
    ]
