"""Text classification for the comments and posts that keyword rules mislabel or do not match."""

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialmart.models.text_classifier import TextClassifier
from socialmart.operators.frames import alias_columns
from socialmart.plans.curated.current import (
    COMMENT_KEY,
    POST_KEY,
    get_latest_comments,
    get_latest_posts,
)
from socialmart.plans.insights.rules import latest_labels
from socialmart.plans.vocabulary import CORE_CAMPAIGN, STAR_CAMPAIGNS
from socialmart.sources.sinks import overwrite
from socialmart.sources.tables import InputTables
from socialmart.workspace import materialize, run_concurrently, scratch_folder

log = logging.getLogger(__name__)

# Hold out one in this many labelled examples for evaluation.
HOLDOUT_MODULUS = 5


def intent_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train an intent classifier on the manual labels and predict every comment's intent.

    The model is saved to `<output_dir>/intent_model`. The holdout accuracy of the model and of the
    keyword rule baseline is written to `<output_dir>/intent_model_accuracy`.
    """
    output_dir = output_dir or scratch_folder(spark, "models")
    tables = InputTables(spark, input_dir)
    split_sql = f"""
        CASE WHEN label_id IS NULL THEN 'unlabelled'
             WHEN mod(label_id, {HOLDOUT_MODULUS}) = 0 THEN 'test' ELSE 'train' END"""
    comments = (
        get_latest_comments(tables)
        .join(latest_labels(tables["intent_labels"]), COMMENT_KEY, "left")
        .select(
            *COMMENT_KEY,
            *alias_columns(
                split=split_sql,
                rule_intent="customer_intent",
                text="comment_text",
                label="intent",
            ),
        )
    )
    scored = _train_and_score(
        materialize(comments, "examples"),
        f"{output_dir}/intent_model",
        rule_accuracy="avg(int(rule_intent = label))",
    )
    return scored.selectExpr(
        *COMMENT_KEY, "split", "rule_intent", "predicted AS predicted_intent"
    )


def campaign_suggestions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Suggest a campaign for each post in the catch-all category, with a confidence from 0 to 1.

    The model is trained on keyword-labelled posts. Words containing a keyword are removed to avoid
    label leakage, so it must learn from text that can also appear in catch-all posts. It is saved
    to `<output_dir>/campaign_model`, alongside its holdout accuracy. The suggestion is null if the
    post has no text or the confidence is below `min_confidence`.
    """
    output_dir = output_dir or scratch_folder(spark, "models")
    keyword_pattern = "|".join(
        re.escape(keyword) for keyword, _ in STAR_CAMPAIGNS.keywords
    )
    split_sql = f"""
        CASE WHEN campaign_category = '{CORE_CAMPAIGN}' THEN 'unlabelled'
             WHEN pmod(xxhash64(post_id), {HOLDOUT_MODULUS}) = 0 THEN 'test' ELSE 'train' END"""
    posts = get_latest_posts(InputTables(spark, input_dir)).select(
        *POST_KEY,
        "page",
        *alias_columns(
            split=split_sql,
            text=F.regexp_replace(
                F.upper("text"), rf"(?<!\S)\S*?(?:{keyword_pattern})\S*", " "
            ),
            label="campaign_category",
        ),
    )
    scored = _train_and_score(
        materialize(posts, "examples"), f"{output_dir}/campaign_model"
    )
    should_suggest = F.col("text").rlike(r"\S") & (
        F.col("confidence") >= min_confidence
    )
    suggestion = F.when(should_suggest, F.col("predicted"))
    return scored.filter("split = 'unlabelled'").select(
        *POST_KEY, "page", *alias_columns(suggested_campaign=suggestion), "confidence"
    )


def _train_and_score(
    examples: DataFrame, model_dir: str, **baselines: str
) -> DataFrame:
    """Fit on the 'train' split, save the model and its 'test' accuracy, and score every row."""
    classifier = TextClassifier.train(
        examples.filter("split = 'train'").select("text", "label")
    )
    if classifier is None:
        log.warning("Nothing to learn from, so %s was not written", model_dir)
        return examples.selectExpr(
            "*", "string(NULL) AS predicted", "double(NULL) AS confidence"
        )

    scored = classifier.predict(examples)
    accuracy = scored.filter("split = 'test'").agg(
        *alias_columns(
            test_rows="count(*)",
            model_accuracy="avg(int(predicted = label))",
            **baselines,
        )
    )
    write_results = run_concurrently(
        examples.sparkSession,
        model=lambda: classifier.save(model_dir),
        accuracy=lambda: overwrite(accuracy, f"{model_dir}_accuracy").first(),
    )
    log.info("Saved %s: %s", model_dir, write_results["accuracy"].asDict())
    return scored
