"""Evaluate keyword rule accuracy and coverage, and apply analyst-defined rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialmart.functions.keywords import RuleSet, has_keyword
from socialmart.functions.literals import create_literal_df
from socialmart.operators.classify import classify, count_topics, filter_by_label
from socialmart.operators.frames import alias_columns, union_all
from socialmart.operators.ranking import get_latest_records
from socialmart.plans.curated.current import COMMENT_KEY, get_latest_comments
from socialmart.plans.sheets.typed import CAPTION_AND_TAGS, union_comments
from socialmart.plans.vocabulary import EXPLORATION_INTENTS, GENERAL, STAR_INTENTS
from socialmart.sources.tables import InputTables

# A term is frequent if it appears in at least one in this many of a platform's unmatched comments.
FREQUENCY_THRESHOLD_DIVISOR = 100

_SHEET_TEXT_EXPRS = {
    "fb_posts": "post_text",
    "ig_posts": CAPTION_AND_TAGS,
    "fb_comments": "comment_text",
    "ig_comments": "comment_text",
}

_ABSENT, _INSIDE_A_WORD, _WHOLE_WORD = 0, 1, 2


def classify_by_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply every rule set in the rules table to all posts and comments; count topics per brand."""
    tables = InputTables(spark, input_dir)
    texts = union_all(
        tables[name].selectExpr(
            f"'{name}' AS sheet", "nvl(page, '') AS page", f"{text_expr} AS text"
        )
        for name, text_expr in _SHEET_TEXT_EXPRS.items()
    )
    return count_topics(texts, tables["topic_rules"], ["sheet", "page"])


def intent_rule_sets_compared(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cross-tabulate the star schema and exploration intent labels, with an example row per pair."""
    labelled_comments = classify(
        union_comments(InputTables(spark, input_dir)),
        "comment_text",
        star_intent=STAR_INTENTS,
        explore_intent=EXPLORATION_INTENTS,
    )
    group_cols = ["platform", "star_intent", "explore_intent"]
    crosstab = labelled_comments.groupBy(*group_cols).agg(
        *alias_columns(comments="count(*)", example_row="min(sheet_row)")
    )
    share_expr = "comments / sum(comments) OVER (PARTITION BY platform, star_intent)"
    return crosstab.select(
        *group_cols, "comments", *alias_columns(star_share=share_expr), "example_row"
    )


def audit_keywords(df: DataFrame, text_col: str, rules: RuleSet) -> DataFrame:
    """Count the total, whole-word, overridden and sole matches of each keyword in `rules`."""
    match_states_sql = ", ".join(
        f"""CASE WHEN NOT {has_keyword("upper_text", keyword)} THEN {_ABSENT}Y
                 WHEN {has_keyword("upper_text", keyword, whole_word=True)} THEN {_WHOLE_WORD}Y
                 ELSE {_INSIDE_A_WORD}Y END""" for keyword, _ in rules.keywords
    )
    # Match combinations have low cardinality, so aggregate them before exploding by keyword.
    combination_counts = (
        df.filter(f"{text_col} IS NOT NULL")
        .select(*alias_columns(upper_text=f"upper({text_col})"))
        .groupBy(
            *alias_columns(
                states=f"array({match_states_sql})", given=rules.label("upper_text")
            )
        )
        .agg(*alias_columns(rows="count(*)"))
    )
    matches = combination_counts.selectExpr(
        "given",
        "rows",
        f"size(array_remove(states, {_ABSENT}Y)) = 1 AS alone",
        # With a plain posexplode, Spark infers a filter that recomputes the match states.
        "posexplode_outer(states) AS (position, state)",
    ).filter(f"state <> {_ABSENT}")
    keywords = create_literal_df(
        df.sparkSession,
        [
            {"position": position, "keyword": keyword, "label": label}
            for position, (keyword, label) in enumerate(rules.keywords)
        ],
        "position INT, keyword STRING, label STRING",
    )
    conditions = {
        "hits": f"state <> {_ABSENT}",
        "whole_word_hits": f"state = {_WHOLE_WORD}",
        "overridden": "given <> label",
        "sole_hits": "alone",
    }
    agg_exprs = {
        name: f"sum(if({condition}, rows, 0))" for name, condition in conditions.items()
    }
    return (
        keywords.join(matches, "position", "left")
        .groupBy("keyword", "label")
        .agg(*alias_columns(**agg_exprs))
    )


def keyword_hit_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Audit each intent keyword's matches, including partial-word and overridden matches."""
    comments = union_comments(InputTables(spark, input_dir))
    audit = audit_keywords(comments, "comment_text", STAR_INTENTS)
    return audit.withColumnRenamed("label", "customer_intent")


def latest_labels(labels: DataFrame) -> DataFrame:
    """Return each comment's latest manual label with a non-null `intent`."""
    return get_latest_records(
        labels.filter("intent IS NOT NULL"), COMMENT_KEY, "label_id"
    )


def intent_rules_accuracy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate the keyword rules against manual labels, with precision and recall per intent."""
    tables = InputTables(spark, input_dir)
    labelled_comments = get_latest_comments(tables).join(
        latest_labels(tables["intent_labels"]), COMMENT_KEY
    )
    unpivoted_labels = labelled_comments.selectExpr(
        "stack(2, intent, true, customer_intent, false) AS (intent, by_hand)",
        "intent = customer_intent AS agree",
    )
    counts = unpivoted_labels.groupBy("intent").agg(
        *alias_columns(
            reviewed="count_if(by_hand)",
            predicted="count_if(NOT by_hand)",
            agreed="count_if(by_hand AND agree)",
        )
    )
    return counts.selectExpr(
        "*",
        "try_divide(agreed, predicted) AS rule_precision",
        "try_divide(agreed, reviewed) AS rule_recall",
    )


def approx_unmatched_terms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find candidate keywords: frequent terms in comments that match no rule.

    Map-side aggregation before the shuffle makes exact counting cheap enough, so `estimate`
    is the exact count.
    """
    comments = union_comments(InputTables(spark, input_dir)).filter(
        "comment_text <> ''"
    )
    unmatched_comments = filter_by_label(
        comments, "comment_text", STAR_INTENTS, GENERAL
    )
    # Add an empty sentinel term to every comment so that the same pass also counts the comments.
    terms_expr = r"array_union(regexp_extract_all(lower(comment_text), r'\p{L}{3,}', 0), array(''))"
    comment_terms = unmatched_comments.selectExpr(
        "platform", f"explode({terms_expr}) AS term"
    )
    term_counts = comment_terms.groupBy("platform", "term").agg(
        *alias_columns(estimate="count(*)")
    )
    platform_totals = term_counts.groupBy("platform").agg(
        *alias_columns(comments="max(estimate)")
    )
    return term_counts.join(F.broadcast(platform_totals), "platform").filter(
        f"if(term = '', 0, estimate) * {FREQUENCY_THRESHOLD_DIVISOR} >= comments"
    )
