"""Tests for model performance against baselines, train/test isolation and model persistence."""

import math
from collections import Counter

import numpy as np
import pytest

from socialmart.catalog import JOBS, JOB_GROUPS
from socialmart.models.clustering import brand_segments, general_comment_topics
from socialmart.models.labelling import campaign_suggestions, intent_model
from socialmart.models.likes import LikesModel, likes_model, with_features
from socialmart.models.text_classifier import TextClassifier
from socialmart.plans.curated.current import get_latest_posts
from socialmart.plans.vocabulary import CORE_CAMPAIGN, STAR_CAMPAIGNS
from socialmart.sources.tables import InputTables
from tests.support import (
    make_df,
    group_by_key,
    read_input_rows,
    append_input_files,
    collect_records,
    run_sql_spec,
    values,
)


def make_posts(*rows: dict) -> list[dict]:
    return [
        {"sheet_row": n, "post_id": str(n), "page": "a", **row}
        for n, row in enumerate(rows)
    ]


def make_comments(*texts: str) -> list[dict]:
    return [
        {"sheet_row": n, "page": "a", "comment_id": str(n), "comment_text": text}
        for n, text in enumerate(texts)
    ]


def test_intent_model_outperforms_rule_baseline(spark, sample_dir, tmp_path):
    label_rows = sorted(
        read_input_rows(sample_dir, "intent_labels"), key=lambda row: row["label_id"]
    )
    labels = {
        (row["platform"], row["comment_id"]): row for row in label_rows if row["intent"]
    }
    rows = collect_records(intent_model(spark, sample_dir, str(tmp_path)))
    assert len(rows) == len(run_sql_spec(sample_dir, "current_comments"))

    counts = Counter()
    for row in rows:
        label = labels.get((row["platform"], row["comment_id"]))
        split = (
            "unlabelled"
            if label is None
            else "train" if label["label_id"] % 5 else "test"
        )
        assert row["split"] == split
        if split == "test":
            counts["all"] += 1
            counts["rule"] += row["rule_intent"] == label["intent"]
            counts["predicted"] += row["predicted_intent"] == label["intent"]
    assert (counts["predicted"] - counts["rule"]) / counts["all"] >= 0.2

    report = spark.read.parquet(str(tmp_path / "intent_model_accuracy")).first()
    assert report.model_accuracy == pytest.approx(counts["predicted"] / counts["all"])
    assert report.rule_accuracy == pytest.approx(counts["rule"] / counts["all"])
    loaded_model = TextClassifier.load(str(tmp_path / "intent_model"))
    unseen_df = make_df(spark, "text STRING", [("bring back the teal one",)])
    assert values(loaded_model.predict(unseen_df), "predicted") == [
        ("Restock Request",)
    ]


def test_intent_model_excludes_held_out_labels_from_training(spark, tmp_path):
    labels = [
        {
            "label_id": label_id,
            "platform": "Instagram",
            "comment_id": str(n),
            "intent": intent,
        }
        for n, (label_id, intent) in enumerate([(1, "Taught"), (5, "Held out")])
    ]
    input_dir = append_input_files(
        tmp_path, ig_comments=make_comments("one", "two", " "), intent_labels=labels
    )
    assert set(values(intent_model(spark, input_dir), "predicted_intent")) == {
        ("Taught",)
    }


def test_likes_model_outperforms_mean_baseline(spark, sample_dir, tmp_path):
    posts = run_sql_spec(sample_dir, "current_posts")
    valid_posts = [
        post for post in posts if post["likes"] is not None and post["posted_at"]
    ]
    y_train = [
        math.log1p(p["likes"])
        for p in valid_posts
        if str(p["posted_at"]) < "2026-09-01"
    ]
    result = likes_model(spark, sample_dir, str(tmp_path))
    actual, predicted = np.array(values(result, "actual", "predicted")).T
    assert len(actual) == len(valid_posts) - len(y_train)
    assert np.linalg.norm(actual - predicted) <= 0.75 * np.linalg.norm(
        actual - np.mean(y_train)
    )

    loaded_model = LikesModel.load(spark, str(tmp_path / "likes_model"))
    rescored = loaded_model.predict(
        with_features(get_latest_posts(InputTables(spark, sample_dir)))
    )
    assert set(values(result)) <= set(values(rescored, *result.columns))


def test_likes_model_uses_global_mean_for_unseen_page(spark, tmp_path):
    rows = make_posts(
        {"posted_at": "2026-01-01 10:00:00", "likes": 9.0},
        {"posted_at": "2026-09-01 00:00:00", "likes": 5000.0, "page": "new"},
    )
    result = likes_model(spark, append_input_files(tmp_path, fb_posts=rows))
    [(page, predicted)] = values(result, "page", "predicted")
    assert (page, predicted) == ("new", pytest.approx(math.log(10)))


def test_brand_segments_have_low_within_cluster_variance(spark, sample_dir):
    posts = run_sql_spec(sample_dir, "current_posts")
    campaigns = group_by_key(
        (post["page"], post["campaign_category"]) for post in posts
    )
    campaign_shares = {
        page: [
            categories.count(label) / len(categories) for label in STAR_CAMPAIGNS.labels
        ]
        for page, categories in campaigns.items()
        if len(categories) >= 10
    }
    pages, post_counts, segments, distances = zip(
        *values(brand_segments(spark, sample_dir))
    )
    assert dict(zip(pages, post_counts)) == {
        page: len(campaigns[page]) for page in campaign_shares
    }
    assert set(segments) == {0, 1, 2, 3}

    vectors, segments = np.array([campaign_shares[page] for page in pages]), np.array(
        segments
    )
    centroids = np.array([vectors[segments == n].mean(axis=0) for n in range(4)])
    centroid_distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[range(len(pages)), segments], abs=1e-9
    )
    assert np.mean(centroid_distances.argmin(axis=1) == segments) >= 0.9
    assert (
        np.square(distances).sum()
        <= 0.7 * np.square(vectors - vectors.mean(axis=0)).sum()
    )


def test_brands_with_same_campaign_mix_share_segment(spark, tmp_path):
    texts = {
        "a": ["sale"] * 10,
        "b": ["sale"] * 20,
        "c": ["eid"] * 10,
        "small": ["lawn"] * 9,
    }
    rows = make_posts(
        *({"page": page, "post_text": text} for page in texts for text in texts[page])
    )
    a, b, c = values(brand_segments(spark, append_input_files(tmp_path, fb_posts=rows)))
    assert a[2] == b[2] != c[2]
    assert a[3] == b[3] == c[3] == 0


def test_four_campaign_mixes_yield_four_segments_even_if_two_are_similar(
    spark, tmp_path
):
    texts = {f"sale {n}": ["sale"] * 10 for n in range(60)}
    texts |= {f"eid {n}": ["eid"] * 10 for n in range(60)}
    texts |= {
        "mostly sale": ["sale"] * 8 + ["lawn"] * 2,
        "nearly eid": ["eid"] * 400 + ["lawn"],
    }
    rows = make_posts(
        *({"page": page, "post_text": text} for page in texts for text in texts[page])
    )
    segments = (
        brand_segments(spark, append_input_files(tmp_path, fb_posts=rows))
        .groupBy("segment")
        .count()
    )
    assert values(segments, "count") == [(1,), (1,), (60,), (60,)]


def test_predictions_are_null_without_training_data(spark, tmp_path):
    held_out_post = {"posted_at": "2026-10-01 10:00:00", "likes": 9.0}
    input_dir = append_input_files(
        tmp_path,
        fb_posts=make_posts(held_out_post),
        ig_comments=make_comments("unlabelled"),
    )
    assert values(likes_model(spark, input_dir), "predicted") == [(None,)]
    assert values(intent_model(spark, input_dir), "predicted_intent") == [(None,)]


def test_campaign_suggestions_use_non_keyword_terms(spark, tmp_path):
    texts = (
        ["Cosy shawls for winter"] * 9
        + ["Prices slashed, wholesale"] * 9
        + ["So cosy", None]
    )
    input_dir = append_input_files(
        tmp_path, fb_posts=make_posts(*({"post_text": text} for text in texts))
    )
    cosy_row, blank_row = values(campaign_suggestions(spark, input_dir))
    assert cosy_row[3] == "Winter Collection"
    assert blank_row[3] is None
    assert blank_row[4] < 0.8 < cosy_row[4]


def test_campaign_suggestions_outperform_majority_class_baseline(
    spark, sample_dir, tmp_path
):
    counts = Counter(
        post["campaign_category"] for post in run_sql_spec(sample_dir, "current_posts")
    )
    suggestions = campaign_suggestions(spark, sample_dir, str(tmp_path))
    assert suggestions.count() == counts.pop(CORE_CAMPAIGN)
    report = spark.read.parquet(str(tmp_path / "campaign_model_accuracy")).first()
    assert report.model_accuracy >= max(counts.values()) / counts.total() + 0.3


def test_topics_separate_themes_and_count_every_comment(spark, tmp_path):
    texts = ["count me in, giveaway"] * 6 + ["size chart please"] * 4
    texts += ["which size chart", "👍", "scam"]
    topics = general_comment_topics(
        spark, append_input_files(tmp_path, ig_comments=make_comments(*texts)), topics=2
    )
    assert values(topics, "comments", "top_terms", "example") == [
        (1, "", "👍"),
        (5, "chart, size, please", "size chart please"),
        (6, "count, giveaway", "count me in, giveaway"),
    ]


def test_detects_rare_topic(spark, tmp_path):
    common = [
        "count me in giveaway",
        "size chart needed",
        "store opening hours",
        "thin fabric",
    ]
    suffixes = ["", "please", "today", "thanks", "friends"]
    texts = [f"{theme} {suffix}" for theme in common for suffix in suffixes] * 250
    texts += [f"wheelchair ramp entrance {suffix}" for suffix in suffixes]
    topics = general_comment_topics(
        spark, append_input_files(tmp_path, ig_comments=make_comments(*texts)), topics=8
    )
    rare_topics = topics.filter("contains(top_terms, 'wheelchair')")
    assert values(rare_topics.selectExpr("sum(comments)")) == [(len(suffixes),)]


@pytest.mark.parametrize("job", [job.__name__ for job in JOB_GROUPS["Models"]])
def test_models_accept_empty_tables(spark, empty_dir, job):
    assert JOBS[job](spark, empty_dir).collect() == []
