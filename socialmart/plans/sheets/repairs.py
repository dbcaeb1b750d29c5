"""Detect data quality issues caused by manual sheet edits and repair them where possible."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialmart.functions.cells import as_id
from socialmart.operators.frames import join_lookup, alias_columns, union_all
from socialmart.plans.curated.engagement import parse_fetched_posts
from socialmart.plans.sheets.typed import typed_fb_comments, union_posts, with_intents
from socialmart.plans.star.facts import (
    DIM_COMMENTS_COLUMNS,
    STAR_COMMENT_FILTER,
    filter_star_comments,
)
from socialmart.sources.schemas import PLATFORMS, POST_SHEETS
from socialmart.sources.sinks import overwrite
from socialmart.sources.tables import InputTables
from socialmart.workspace import scratch_folder

# Facebook comment columns whose values can shift right, and the extra column they overflow into.
_SHIFTED_COLUMNS = [
    "comment_author",
    "comment_date",
    "comment_text",
    "comment_likes",
    "scraped_at",
]
_OVERFLOW_COLUMN = "f10"


def repair_shifted_comments(sheet_df: DataFrame) -> DataFrame:
    """Realign right-shifted Facebook comment values and flag the affected rows as `repaired`."""
    is_shifted = F.coalesce(F.col(_OVERFLOW_COLUMN) != "", F.lit(False))
    next_columns = [
        *map(F.col, _SHIFTED_COLUMNS[1:]),
        F.col(_OVERFLOW_COLUMN),
        F.lit(None),
    ]
    realigned_columns = {
        name: F.when(is_shifted, next_column).otherwise(F.col(name))
        for name, next_column in zip(
            [*_SHIFTED_COLUMNS, _OVERFLOW_COLUMN], next_columns
        )
    }
    return sheet_df.withColumns({**realigned_columns, "repaired": is_shifted})


def shifted_comments_repaired(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair right-shifted Facebook comments and report each row's star schema values.

    Writes the repaired sheet to `<output_dir>/repaired/fb_comments.parquet` and the derived star
    schema rows to `<output_dir>/repaired/dim_comments`. Both are fully overwritten.
    """
    repaired_dir = f"{output_dir or scratch_folder(spark, 'repairs')}/repaired"
    if repaired_dir == input_dir.rstrip("/"):
        raise ValueError(
            "The repaired sheet would replace its input; choose another output_dir."
        )
    repaired_df = repair_shifted_comments(InputTables(spark, input_dir)["fb_comments"])
    stored_df = overwrite(
        repaired_df.drop("repaired"), f"{repaired_dir}/fb_comments.parquet"
    )
    star_comments = filter_star_comments(with_intents(typed_fb_comments(stored_df)))
    overwrite(
        star_comments.select(*DIM_COMMENTS_COLUMNS), f"{repaired_dir}/dim_comments"
    )

    with_raw_values_df = repaired_df.withColumn(
        "cells", F.struct("repaired", "page", *_SHIFTED_COLUMNS)
    )
    return with_intents(typed_fb_comments(with_raw_values_df, "cells")).selectExpr(
        *(
            "sheet_row",
            "cells.*",
            "post_id",
            "comment_id",
            "date_key",
            "author_username",
        ),
        "comment_likes AS star_likes",
        "customer_intent",
        f"coalesce({STAR_COMMENT_FILTER}, false) AS in_star",
    )


def brand_name_variants(spark: SparkSession, input_dir: str) -> DataFrame:
    """List page names that differ from the canonical brand name only by case or surrounding spaces.

    The star schema matches names exactly, so each variant becomes a separate brand. The canonical
    name is the spelling with the most post rows, with ties broken by name in ascending order.
    """
    posts = union_posts(InputTables(spark, input_dir)).filter("page IS NOT NULL")
    name_counts = posts.groupBy("page").agg(
        *alias_columns(post_rows="count(*)", folded="lower(trim(page))")
    )
    canonical_name_expr = (
        "first(page) OVER (PARTITION BY folded ORDER BY post_rows DESC, page)"
    )
    variants = name_counts.select(
        "page", *alias_columns(usual_name=canonical_name_expr), "post_rows"
    )
    return variants.filter("page <> usual_name")


def recoverable_post_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """List post rows with a missing or malformed ID, and recover the ID by platform and URL.

    Candidate IDs come from other sheet rows and the landed payloads. `post_id` stays null unless
    there is exactly one distinct candidate.
    """
    tables = InputTables(spark, input_dir)
    join_keys = ["platform", "post_url"]
    sheet_posts = union_all(
        tables[name].selectExpr(
            f"'{platform}' AS platform", "sheet_row", "post_url", "post_id AS stored_id"
        )
        for name, platform in zip(POST_SHEETS, PLATFORMS)
    ).withColumn("post_id", as_id("stored_id"))

    candidate_ids = union_all(
        posts.select(*join_keys, "post_id").filter("post_url <> ''")
        for posts in (sheet_posts, parse_fetched_posts(tables["post_payloads"]))
    )
    id_lookup = candidate_ids.groupBy(*join_keys).agg(
        *alias_columns(post_id="if(min(post_id) = max(post_id), min(post_id), NULL)")
    )
    posts_without_id = sheet_posts.filter(F.isnull("post_id")).drop("post_id")
    return join_lookup(posts_without_id, id_lookup, join_keys, "left").select(
        *sheet_posts.columns
    )
