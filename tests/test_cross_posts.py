"""Tests for cross-post matching with duplicate messages and edge cases. All posts are synthetic."""

import random
import re
from unittest.mock import patch

from socialmart.plans.insights import cross_posts
from socialmart.plans.insights.cross_posts import cross_posted_content
from tests.support import (
    assert_matches_spec,
    get_executed_plan,
    append_input_files,
    values,
)


def sheet(*posts: tuple) -> list[dict]:
    """Build Facebook or Instagram post sheet rows from (post_id, page, hour, text) tuples."""
    return [
        {
            "sheet_row": sheet_row,
            "post_id": None if post_id is None else str(post_id),
            "page": page,
            "posted_at": None if hour is None else f"2026-01-01 {hour:02}:00:00",
            **dict.fromkeys(["post_text", "caption"], text),
        }
        for sheet_row, (post_id, page, hour, text) in enumerate(posts)
    ]


def test_nested_prefixes_and_ties_match_brute_force_spec(spark, tmp_path):
    rng = random.Random(1)

    def generate_posts() -> list[dict]:
        return [
            {
                "sheet_row": sheet_row,
                "page": rng.choice("aaab"),
                "post_id": str(post_id),
                "posted_at": f"2026-01-{rng.randint(1, 30):02} {rng.choice([10, 22])}:00:00",
                **dict.fromkeys(
                    ["post_text", "caption"], "x😀 xX  xyz"[: rng.randrange(11)]
                ),
            }
            for sheet_row, post_id in enumerate(rng.sample(range(300), 200))
        ]

    input_dir = append_input_files(
        tmp_path, fb_posts=generate_posts(), ig_posts=generate_posts()
    )
    pairs_df = cross_posted_content(spark, input_dir)
    assert pairs_df.count() > 50
    assert_matches_spec(pairs_df, input_dir, "cross_posted_content")


def test_skips_null_or_empty_values_and_deduplicates_post_ids(spark, tmp_path):
    incomplete = [
        (None, "a", 1, "No id"),
        (2, None, 1, "No page"),
        (3, "a", None, "No time"),
        (4, "a", 1, None),
        (5, "a", 1, ""),
    ]
    facebook = sheet(
        *incomplete, (6, "a", 1, "Draft"), (6, "a", 1, "Final"), *[(7, "", 1, " ")] * 2
    )
    instagram = sheet(
        *incomplete,
        (8, "a", 1, "Draft"),
        (7, "a", 2, "Final!"),
        *[(6, "", 3, "  ")] * 2,
    )
    pairs_df = cross_posted_content(
        spark, append_input_files(tmp_path, fb_posts=facebook, ig_posts=instagram)
    )
    assert values(pairs_df, "fb_post_id", "ig_post_id", "lag_seconds") == [
        (6, 7, 3600),
        (7, 6, 7200),
    ]


def test_empty_input_returns_no_pairs(spark, empty_dir):
    assert values(cross_posted_content(spark, empty_dir)) == []


def test_prefix_lookup_does_not_shuffle_captions(spark, settings, awkward_dir, capsys):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with patch.object(
        cross_posts, "materialize", wraps=cross_posts.materialize
    ) as materialize_spy:
        cross_posted_content(spark, awkward_dir)
    for call in materialize_spy.call_args_list:
        call.args[0].explain("formatted")
    exchanges = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    lookup_exchanges = [columns for columns in exchanges if "anchor#" in columns]
    assert lookup_exchanges
    assert not any("body#" in columns for columns in lookup_exchanges)


def test_caption_matching_multiple_messages_pairs_only_with_nearest_post(
    spark, tmp_path
):
    facebook = sheet(
        *[(1, "a", 1, "Sale"), (2, "a", 5, "Sale now")],
        *[(3, "b", 1, "Sale now"), (4, "b", 5, "Sale")],
        *[(5, "c", 5, "Sale now"), (6, "c", 3, "Sale"), (7, "c", 9, "Sale")],
    )
    instagram = sheet(
        (11, "a", 4, "Sale now on"),
        # Post 13 is post 3's only candidate, but its best match is post 4, which pairs with
        # post 12 because ties go to the lower ID.
        *[(12, "b", 4, "Sale soon"), (13, "b", 4, "Sale now on")],
        (14, "c", 4, "Sale now on"),
    )
    pairs_df = cross_posted_content(
        spark, append_input_files(tmp_path, fb_posts=facebook, ig_posts=instagram)
    )
    assert values(pairs_df, "fb_post_id", "ig_post_id") == [(2, 11), (4, 12), (5, 14)]


def test_nearest_time_search_only_covers_duplicate_cross_platform_messages(
    spark, tmp_path
):
    facebook = sheet(
        *[(1, "a", 1, "Once"), (2, "a", 1, "Late")],
        *[(3, "a", 2, "Unshared"), (4, "a", 3, "Unshared"), (5, "a", 4, "Unshared")],
        *[(6, "a", 5, "Twice"), (7, "a", 8, "Twice")],
    )
    instagram = sheet((11, "a", 2, "Once"), (12, "a", 3, "Late"), (13, "a", 7, "Twice"))
    input_dir = append_input_files(tmp_path, fb_posts=facebook, ig_posts=instagram)
    with patch.object(
        cross_posts, "with_running", wraps=cross_posts.with_running
    ) as search_spy:
        pairs_df = cross_posted_content(spark, input_dir, max_seconds=3600)
    assert values(pairs_df, "fb_post_id", "ig_post_id") == [(1, 11), (7, 13)]
    assert search_spy.call_args.args[0].count() == 3
    assert "BroadcastHashJoin [message_id" not in get_executed_plan(pairs_df)


def test_candidates_are_shuffled_once_per_post_id_column(spark, settings, awkward_dir):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_executed_plan(cross_posted_content(spark, awkward_dir))
    # The other two shuffles come from joining each platform's counts.
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((\w*post_id|on_facebook)#", plan
    )
    assert sorted(shuffle_keys) == ["fb_post_id"] * 2 + ["ig_post_id"] * 2
