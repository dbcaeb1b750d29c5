"""Derive post deduplication keys from payloads and stored rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from socialmart.functions.json_fields import first_non_empty
from socialmart.operators.frames import alias_columns
from socialmart.operators.running import with_position
from socialmart.sources.json_objects import parse_objects, parse_valid_objects
from socialmart.sources.schemas import FACEBOOK, INSTAGRAM, PAYLOAD_FIELDS, PLATFORMS
from socialmart.sources.tables import InputTables, Tables
from socialmart.workspace import materialize

PAGE_KEY_COLUMNS = ["platform", "page"]
# A fetch is the list of items that one scraper run returned for one page.
FETCH_KEY_COLUMNS = ["run_no", *PAGE_KEY_COLUMNS]
POST_KEY_COLUMNS = [*PAGE_KEY_COLUMNS, "post_key"]


def payload_post_key() -> Column:
    """Return a parsed post's key: its ID, falling back to its short code or URL, else ''."""
    facebook_key = first_non_empty("postId", "id", "url")
    instagram_key = first_non_empty("id", "shortCode", "url")
    return F.when(F.col("platform") == FACEBOOK, facebook_key).otherwise(instagram_key)


def with_post_keys(items: DataFrame) -> DataFrame:
    """Return valid post items from supported platforms, replacing the payload with `post_key`."""
    supported_items = items.filter(F.col("platform").isin(*PLATFORMS))
    posts = parse_valid_objects(
        supported_items, "payload", PAYLOAD_FIELDS["post_identity"]
    )
    return posts.select(
        "item_id",
        *FETCH_KEY_COLUMNS,
        "fetched_at",
        *alias_columns(post_key=payload_post_key()),
    )


def materialize_keyed_items(items: DataFrame) -> DataFrame:
    """Materialize `with_post_keys` so that downstream steps do not reparse the JSON."""
    return materialize(with_post_keys(items), "post-keys")


def split_keyed_and_malformed_items(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse once and return the `with_post_keys` rows and the malformed items with their payloads."""
    parsed_items = parse_objects(
        items, "payload", PAYLOAD_FIELDS["post_identity"]
    ).select(
        *("item_id", *FETCH_KEY_COLUMNS, "fetched_at", "readable"),
        *alias_columns(
            post_key=payload_post_key(), payload="if(readable, NULL, payload)"
        ),
    )
    parsed_items = materialize(parsed_items, "post-keys")
    keyed_items = parsed_items.filter(
        F.col("readable") & F.col("platform").isin(*PLATFORMS)
    )
    return keyed_items.drop("readable", "payload"), parsed_items.filter("NOT readable")


def with_item_positions(keyed_items: DataFrame) -> DataFrame:
    """Add `pos`, each item's zero-based position within its fetch, in scraper order."""
    positioned_items = with_position(keyed_items, FETCH_KEY_COLUMNS, "item_id", "pos")
    return positioned_items.selectExpr(
        "item_id", *FETCH_KEY_COLUMNS, "int(pos) AS pos", "post_key"
    )


def extract_post_keys(post_tables: Tables, order: str = "sheet_row") -> DataFrame:
    """Select the page, key and `order` from both post tables, dropping rows with no page or key."""

    def select_keys(table_name: str, platform: str, *key_columns: str) -> DataFrame:
        candidates_sql = ", ".join(f"nullif({column}, '')" for column in key_columns)
        platform_posts = post_tables[table_name].filter(
            f"platform = '{platform}' AND page IS NOT NULL"
        )
        return platform_posts.selectExpr(
            *PAGE_KEY_COLUMNS, f"coalesce({candidates_sql}) AS post_key", order
        )

    all_keys = select_keys("fb_posts", FACEBOOK, "post_id", "post_url").unionByName(
        select_keys("ig_posts", INSTAGRAM, "post_id", "short_code", "post_url")
    )
    return all_keys.filter("post_key IS NOT NULL")


def aggregate_sheet_keys(sheets: Tables) -> DataFrame:
    """Return each page's distinct keys in both post sheets, with `first_row` and `row_count`."""
    grouped_keys = extract_post_keys(sheets).groupBy(*POST_KEY_COLUMNS)
    return grouped_keys.agg(
        *alias_columns(first_row="min(sheet_row)", row_count="count(*)")
    )


def post_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the stable key and position within its fetch of every valid fetched post."""
    return with_item_positions(
        materialize_keyed_items(InputTables(spark, input_dir)["post_payloads"])
    )


def existing_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the post keys that already exist in the sheets for each page."""
    return aggregate_sheet_keys(InputTables(spark, input_dir))
