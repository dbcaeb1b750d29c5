"""Classify text using ordered keyword rules defined in code or in a table."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialmart.functions.keywords import RuleSet
from socialmart.operators.frames import with_pushdown_barrier, alias_columns

NO_TOPIC = "Other"


def classify(
    df: DataFrame, text_expr: str, whole_word: bool = False, **rule_sets: RuleSet
) -> DataFrame:
    """Add one column per rule set, containing the label it assigns to `text_expr`."""
    upper_df = df.withColumn("_upper", F.expr(f"upper({text_expr})"))
    label_cols = {
        name: rules.label("_upper", whole_word) for name, rules in rule_sets.items()
    }
    return upper_df.withColumns(label_cols).drop("_upper")


def filter_by_label(
    df: DataFrame, text_expr: str, rules: RuleSet, label: str
) -> DataFrame:
    """Keep rows whose text is classified as `label`. Cheaper than filtering after `classify`."""
    upper_df = with_pushdown_barrier(df, _upper=f"upper({text_expr})")
    return upper_df.filter(rules.label("_upper") == label).drop("_upper")


def count_topics(
    texts: DataFrame, rules_df: DataFrame, groups: Sequence[str]
) -> DataFrame:
    """Classify `text` with each rule set and count rows per rule set, group and topic.

    `rules_df` has one keyword per row (rule_set, priority, rule_id, topic, keyword). The matching
    rule with the lowest priority value, then the lowest ID, applies. Matching is case-insensitive,
    blank keywords never match, and rows with no match in a rule set are counted as `NO_TOPIC`.

    Rules are maintained by hand and don't grow with the data. Each rule set compiles to one CASE
    expression, so rows are labelled during the scan and only the counts are shuffled.
    """
    rule_sets = defaultdict(list)
    rule_rows = rules_df.withColumn("keyword", F.upper("keyword")).collect()
    for rule in sorted(rule_rows, key=lambda rule: (rule.priority, rule.rule_id)):
        rule_sets[rule.rule_set].append(
            (rule.topic, [rule.keyword] if rule.keyword else [])
        )
    topic_cols = [
        RuleSet(rules, NO_TOPIC).label("_upper") for rules in rule_sets.values()
    ]
    upper_df = with_pushdown_barrier(texts, _upper="upper(coalesce(text, ''))")
    # The lambda excludes this step from whole-stage codegen. Only outside it can Spark split a
    # CASE with thousands of branches into methods that are small enough to compile.
    topic_labels = F.zip_with(
        F.lit(list(rule_sets)).cast("ARRAY<STRING>"),
        F.array(topic_cols).cast("ARRAY<STRING>"),
        lambda name, topic: F.struct(*alias_columns(rule_set=name, topic=topic)),
    )
    labelled_df = upper_df.withColumn("_verdicts", topic_labels).select(
        *groups, F.inline("_verdicts")
    )
    return labelled_df.groupBy("rule_set", *groups, "topic").agg(
        *alias_columns(row_count="count(*)")
    )
