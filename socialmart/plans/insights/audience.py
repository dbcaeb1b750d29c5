"""Audience analytics: size, overlap, retention, influential accounts and spam rings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialmart.functions.cells import (
    month_key_from_date_key,
    month_key_from_date,
    to_utc_date,
)
from socialmart.operators.classify import filter_by_label
from socialmart.operators.frames import join_lookup, alias_columns
from socialmart.operators.graph import connected_components, page_rank
from socialmart.operators.overlap import find_top_overlaps
from socialmart.operators.profile import SKETCH_BITS
from socialmart.plans.curated.current import get_latest_comments
from socialmart.plans.sheets.typed import HAS_AUTHOR, union_comments
from socialmart.plans.vocabulary import BRAND_REPLY, EXPLORATION_INTENTS, SPAM
from socialmart.sources.sinks import overwrite
from socialmart.sources.tables import InputTables, Tables
from socialmart.workspace import materialize, scratch_folder

# The same username on different platforms is treated as separate accounts.
_ACCOUNT_KEY = "concat(platform, ':', author_username)"


def customer_comments(sheets: Tables) -> DataFrame:
    """Return the latest version of each comment with a known author, excluding brand replies."""
    return get_latest_comments(sheets).filter(
        f"customer_intent <> '{BRAND_REPLY}' AND {HAS_AUTHOR}"
    )


def audience_overlap(spark: SparkSession, input_dir: str, limit: int = 5) -> DataFrame:
    """Report, for each brand, the competitors with the highest commenter overlap."""
    comments = customer_comments(InputTables(spark, input_dir))
    audiences = comments.select(*alias_columns(owner="page", member=_ACCOUNT_KEY))
    top_overlaps = find_top_overlaps(audiences, limit)
    return top_overlaps.toDF("page", "place", "rival", "shared_authors", "jaccard")


def commenter_retention(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report retention for each brand's monthly cohorts of first-time commenters."""
    cohort_cols = ["platform", "page", "cohort_month"]
    # The set holds one entry per month, regardless of how many comments an author has.
    active_months = F.collect_set(month_key_from_date(to_utc_date("commented_at")))
    comments = customer_comments(InputTables(spark, input_dir))
    authors = comments.groupBy("platform", "page", "author_username").agg(
        *alias_columns(months=active_months)
    )
    author_months = authors.select(
        "*", *alias_columns(cohort_month="array_min(months)", month="explode(months)")
    )
    month_offset_expr = "int(12 * (month DIV 100 - cohort_month DIV 100) + month % 100 - cohort_month % 100)"
    active_counts = author_months.groupBy(
        *cohort_cols, *alias_columns(months_later=month_offset_expr)
    ).count()
    # Every member is active in the cohort's first month, so the maximum count is the cohort size.
    size_expr = f"max(count) OVER (PARTITION BY {', '.join(cohort_cols)})"
    return active_counts.select(
        *cohort_cols,
        "months_later",
        *alias_columns(
            cohort_size=size_expr,
            active_authors="count",
            retention=f"count / {size_expr}",
        ),
    )


def build_audience_sketches(sheets: Tables) -> DataFrame:
    """Count `comment_rows` and build a mergeable HLL sketch of `commenters` per page and month."""
    comments = union_comments(sheets).filter(
        f"page IS NOT NULL AND date_key IS NOT NULL AND {HAS_AUTHOR}"
    )
    return comments.groupBy(
        "page", *alias_columns(month_key=month_key_from_date_key("date_key"))
    ).agg(
        *alias_columns(
            comment_rows="count(*)",
            commenters=f"hll_sketch_agg(xxhash64(platform, author_username), {SKETCH_BITS})",
        )
    )


def estimate_audiences(sketches: DataFrame) -> DataFrame:
    """Estimate distinct commenters in any subset of `sketches` by page-month, page, month and overall."""
    totals = sketches.cube("page", "month_key").agg(
        *alias_columns(
            comment_rows="sum(comment_rows)",
            commenters="hll_sketch_estimate(hll_union_agg(commenters))",
        )
    )
    scope_expr = "nvl2(page, nvl2(month_key, 'page_month', 'page'), nvl2(month_key, 'month', 'all'))"
    return totals.select(*alias_columns(scope=scope_expr), "*").fillna(
        {"page": "", "month_key": 0}
    )


def approx_audience_size(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct commenters by brand and month, saving the HLL sketches for reuse."""
    output_dir = output_dir or scratch_folder(spark, "audience")
    sketches = build_audience_sketches(InputTables(spark, input_dir))
    return estimate_audiences(overwrite(sketches, f"{output_dir}/audience_sketches"))


def build_mention_edges(sheets: Tables) -> DataFrame:
    """Build the Instagram mention graph's edges from post mention lists and comment `@handle`s."""
    post_mentions = sheets["ig_posts"].selectExpr(
        "owner_username AS source", "explode(split(mentions, ',')) AS target"
    )
    # The pattern ends on a word character so that a sentence's trailing period is not captured.
    comment_mentions = (
        sheets["ig_comments"]
        .filter("contains(comment_text, '@')")
        .selectExpr(
            "author_username",
            r"explode(regexp_extract_all(comment_text, r'@([\w.]*\w)'))",
        )
    )
    edges = post_mentions.union(comment_mentions).select(
        *alias_columns(source="lower(trim(source))", target="lower(trim(target))")
    )
    return edges.filter(
        "source <> target AND source NOT IN ('', 'unknown') AND target NOT IN ('', 'unknown')"
    )


def mention_rank(
    spark: SparkSession, input_dir: str, iterations: int = 20
) -> DataFrame:
    """Rank Instagram accounts by their PageRank in the mention graph."""
    edges = build_mention_edges(InputTables(spark, input_dir))
    return page_rank(edges, iterations).toDF("account", "mentioned_by", "score")


def spam_rings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group spam accounts into rings: connected components of accounts that post the same text."""
    comments = union_comments(InputTables(spark, input_dir))
    spam_comments = filter_by_label(
        comments, "comment_text", EXPLORATION_INTENTS, SPAM
    ).filter(HAS_AUTHOR)
    account_texts = spam_comments.groupBy(
        "platform",
        "author_username",
        *alias_columns(node=_ACCOUNT_KEY, advert="lower(comment_text)"),
    )
    account_texts = materialize(
        account_texts.agg(*alias_columns(spam_rows="count(*)")), "spam"
    )

    # Linking each text's accounts to one hub gives the same components as linking every pair.
    text_key_cols = ["platform", "advert"]
    hub_nodes = account_texts.groupBy(*text_key_cols).agg(
        *alias_columns(target="min(node)")
    )
    components = connected_components(
        join_lookup(account_texts, hub_nodes, text_key_cols).selectExpr(
            "node AS source", "target"
        )
    )
    accounts = (
        account_texts.groupBy("node", "platform", "author_username")
        .agg(*alias_columns(spam_rows="sum(spam_rows)"))
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    rings = accounts.groupBy("component").agg(
        *alias_columns(ring_id="min(author_username)", ring_size="count(*)")
    )
    return join_lookup(accounts, rings, ["component"]).select(
        "platform", "author_username", "ring_id", "ring_size", "spam_rows"
    )
