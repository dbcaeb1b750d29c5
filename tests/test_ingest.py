"""Tests for the ingest jobs' output tables and state, focusing on crash recovery and reruns."""

import json
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from socialmart.plans.ingest.backfill import resume_comment_backfill
from socialmart.plans.ingest.catch_up import comment_catch_up
from socialmart.plans.ingest.full_refresh import (
    full_refresh_ingest,
    compute_platform_totals,
)
from socialmart.plans.ingest.incremental import incremental_ingest
from socialmart.plans.ingest.reload import ig_comments_reload
from socialmart.plans.ingest.seeding import seed_progress
from socialmart.plans.ingest.store import IngestStore
from socialmart.plans.refresh import end_to_end_refresh
from socialmart.sources.schemas import (
    INPUT_SCHEMAS,
    PAYLOAD_TABLES,
    POST_SHEETS,
    SHEETS,
)
from tests.support import (
    Stopped,
    list_data_files,
    group_by_key,
    read_input_rows,
    append_input_files,
    run_sql_spec,
    stop_before_commit,
    values,
)


def make_item(item_id: int, run_no: int, payload: dict | str, **columns) -> dict:
    return {
        "item_id": item_id,
        "run_no": run_no,
        "fetched_at": datetime(2026, 12, run_no),
        "payload": payload if isinstance(payload, str) else json.dumps(payload),
        **columns,
    }


def make_facebook_fetch(run_no: int, *keys: str) -> list[dict]:
    page = {"platform": "Facebook", "page": "Alpha"}
    return [
        make_item(100 * run_no + n, run_no, {"postId": key, "url": key}, **page)
        for n, key in enumerate(keys)
    ]


def make_instagram_post(item_id: int, post_id: str, *comments: str) -> dict:
    embedded_comments = [{"id": comment, "text": comment} for comment in comments]
    post = {"id": post_id, "url": "u", "latestComments": embedded_comments}
    return make_item(item_id, 1, post, platform="Instagram", page="Alpha")


@pytest.fixture
def landed(tmp_path) -> str:
    """Write inputs for one brand on both platforms. The truncated payload and state file are synthetic."""
    state = {
        "facebook_pages": {
            "Alpha": {
                "comments_scraped": 5,
                "last_seen_post_id": "2",
                "scraped_post_ids": ["2"],
            },
            "Untracked": {"completed": True, "posts_scraped": 9},
        }
    }
    return append_input_files(
        tmp_path / "in",
        page_targets=[
            {"platform": platform, "page": "Alpha", "page_url": "u"}
            for platform in ("Facebook", "Facebook", "Instagram")
        ],
        progress_files=[
            {"file_id": 1, "body": json.dumps(state)},
            {"file_id": 2, "body": '{"fa'},
        ],
        fb_posts=[
            dict(
                sheet_row=n,
                platform="Facebook",
                page="Alpha",
                post_id=key,
                post_url=key,
            )
            for n, key in enumerate(["1", "2"])
        ],
        post_payloads=[
            *make_facebook_fetch(1, "3", "2", "1"),
            *make_facebook_fetch(2, "5", "4", "4"),
            make_instagram_post(150, "70", "a", "b"),
            make_item(160, 1, '{"id": "7', platform="Instagram", page="Alpha"),
        ],
        comment_payloads=[
            make_item(n, run_no, {"text": f"on {key}"}, post_url=key)
            for n, (run_no, key) in enumerate([(1, "1"), (1, "2"), (1, "3"), (2, "4")])
        ],
    )


def read_stored_column(spark, base_dir, table: str, column: str) -> list:
    """Return a stored table's sorted column values, read directly from its Parquet files."""
    return [
        value for (value,) in values(spark.read.parquet(f"{base_dir}/{table}"), column)
    ]


EXPECTED_AFTER_BOTH_RUNS = [
    ("Facebook", "Alpha", "3", 5, 6, 8, 4, 3, 1),
    ("Instagram", "Alpha", "70", 1, 1, 2, 1, 2, 0),
]


def test_incremental_ingest_appends_new_posts_once(spark, landed, tmp_path, caplog):
    out = tmp_path / "out"
    state_dir = tmp_path / "state"
    assert (
        values(incremental_ingest(spark, landed, str(out), str(state_dir)))
        == EXPECTED_AFTER_BOTH_RUNS
    )
    assert read_stored_column(spark, out, "fb_posts", "post_id") == ["3", "4", "4", "5"]
    assert read_stored_column(spark, out, "fb_comments", "comment_text") == [
        "on 3",
        "on 4",
        "on 4",
    ]
    assert read_stored_column(spark, out, "ig_comments", "comment_id") == ["a", "b"]
    assert read_stored_column(spark, out, "quarantine/payloads", "payload") == [
        '{"id": "7'
    ]
    assert "did not reach the last-seen post: Facebook/Alpha in run 2." in caplog.text
    assert "1 state files are unreadable" in caplog.text
    pages_df = IngestStore(spark, str(out), str(state_dir)).pages()
    assert values(
        pages_df.filter("platform = 'Facebook'"), "page", "completed", "last_scraped_at"
    ) == [
        ("Alpha", False, "2026-12-02 00:00:00"),
        ("Untracked", True, None),
    ]

    files_before = list_data_files(tmp_path)
    assert (
        values(incremental_ingest(spark, landed, str(out), str(state_dir)))
        == EXPECTED_AFTER_BOTH_RUNS
    )
    assert list_data_files(tmp_path) == files_before

    append_input_files(
        tmp_path / "in", post_payloads=make_facebook_fetch(3, "6", "5", "3", "0")
    )
    incremental_ingest(spark, landed, str(out), str(state_dir))
    assert read_stored_column(spark, out, "fb_posts", "post_id") == [
        "3",
        "4",
        "4",
        "5",
        "6",
    ]


def test_incremental_ingest_recovers_from_crash_before_each_commit(
    spark, landed, tmp_path
):
    out = str(tmp_path / "out")
    for commits_allowed in (0, 1, 1, 1):
        with stop_before_commit(after=commits_allowed), pytest.raises(Stopped):
            incremental_ingest(spark, landed, out)
    assert values(incremental_ingest(spark, landed, out)) == EXPECTED_AFTER_BOTH_RUNS
    assert read_stored_column(spark, out, "fb_posts", "post_id") == ["3", "4", "4", "5"]
    assert read_stored_column(spark, out, "ig_comments", "comment_id") == ["a", "b"]


def test_multi_pass_backlog_produces_same_state(spark, landed, monkeypatch):
    monkeypatch.setattr("socialmart.plans.ingest.incremental.RUNS_PER_PASS", 1)
    assert values(incremental_ingest(spark, landed)) == EXPECTED_AFTER_BOTH_RUNS


def make_sheet_post(sheet_row: int, key: str) -> dict:
    return dict(
        sheet_row=sheet_row,
        platform="Facebook",
        page="Alpha",
        post_id=key,
        post_url=key,
    )


@pytest.mark.parametrize(
    ("job", "raw"), [(incremental_ingest, "."), (end_to_end_refresh, "raw")]
)
def test_late_items_and_appended_sheet_rows_match_single_run(spark, tmp_path, job, raw):
    latest_item, *older_items = make_facebook_fetch(1, "3", "2", "1")
    target = {"platform": "Facebook", "page": "Alpha", "page_url": "u"}
    batches = [
        dict(
            page_targets=[target],
            fb_posts=[make_sheet_post(1, "1")],
            post_payloads=[latest_item],
        ),
        dict(post_payloads=older_items),
        dict(
            comment_payloads=[
                make_item(1, 1, {"text": "late", "date": "now"}, post_url="3")
            ]
        ),
        dict(
            fb_posts=[make_sheet_post(2, "4")],
            post_payloads=make_facebook_fetch(2, "5", "4", "3"),
        ),
    ]
    for batch in batches:
        batched_df = job(
            spark,
            append_input_files(tmp_path / "in", **batch),
            str(tmp_path / "portions"),
        )
    single_run_df = job(spark, str(tmp_path / "in"), str(tmp_path / "unbroken"))
    assert values(batched_df.drop("new_post_rows")) == values(
        single_run_df.drop("new_post_rows")
    )

    def read_tables(dir_name: str) -> list:
        store = IngestStore(
            spark, str(tmp_path / dir_name / raw), str(tmp_path / dir_name / "state")
        )
        tables = [store.pages(), *map(store.read, [*SHEETS, "known_keys"])]
        return [values(table.drop("load_id")) for table in tables]

    assert read_tables("portions") == read_tables("unbroken")
    assert read_stored_column(
        spark, tmp_path / "portions" / raw, "fb_posts", "post_id"
    ) == ["2", "3", "5"]
    assert read_stored_column(
        spark, tmp_path / "portions" / raw, "fb_comments", "comment_text"
    ) == ["late"]


def test_incremental_ingest_handles_late_arriving_items_in_every_run(
    spark, sample_dir, tmp_path
):
    rows = {name: read_input_rows(sample_dir, name) for name in INPUT_SCHEMAS}
    early_rows = {name: [] for name in PAYLOAD_TABLES}
    late_rows = defaultdict(list)
    item_counts = Counter()
    for name in PAYLOAD_TABLES:
        for row in sorted(rows[name], key=lambda row: row["item_id"]):
            fetch_key = tuple(map(row.get, ["run_no", "platform", "page", "post_url"]))
            item_counts[fetch_key] += 1
            (early_rows if item_counts[fetch_key] <= 2 else late_rows)[name].append(row)
    out = str(tmp_path / "out")
    incremental_ingest(
        spark, append_input_files(tmp_path / "in", **rows | early_rows), out
    )
    with stop_before_commit(after=1), pytest.raises(Stopped):
        incremental_ingest(spark, append_input_files(tmp_path / "in", **late_rows), out)
    result_df = incremental_ingest(spark, str(tmp_path / "in"), out)
    state_cols = ["platform", "page", "last_seen_post_id", "missed_boundaries"]
    expected = run_sql_spec(sample_dir, "incremental_ingest")
    assert values(result_df, *state_cols) == sorted(
        tuple(map(page.get, state_cols)) for page in expected
    )

    # A run processed while an earlier run is incomplete can load a post that the earlier run would
    # have loaded, or that a pinned post would have masked. Such rows are retained, but no post
    # is missing and none is loaded from more than one run.
    store = IngestStore(spark, out)
    loaded_ids = [
        item_id
        for name in POST_SHEETS
        for (item_id,) in values(store.read(name), "item_id")
    ]
    assert len(loaded_ids) == len(set(loaded_ids))
    items = {row["item_id"]: row for row in run_sql_spec(sample_dir, "post_keys")}
    post_key_by_item = {
        item_id: (item["platform"], item["page"], item["post_key"])
        for item_id, item in items.items()
    }
    runs_by_post = group_by_key(
        (post_key_by_item[item_id], items[item_id]["run_no"]) for item_id in loaded_ids
    )
    fetches = run_sql_spec(sample_dir, "applied_fetches")
    assert {
        post_key_by_item[item_id] for fetch in fetches for item_id in fetch["new_items"]
    } <= set(runs_by_post)
    assert all(len(set(run_numbers)) == 1 for run_numbers in runs_by_post.values())
    parent_ids = [
        row["post_item_id"] for row in run_sql_spec(sample_dir, "ingest_fb_comments")
    ]
    expected_parent_ids = sorted(
        parent_id for parent_id in parent_ids if parent_id in loaded_ids
    )
    assert (
        read_stored_column(spark, out, "fb_comments", "post_item_id")
        == expected_parent_ids
    )


def test_catch_up_appends_each_missing_comment_once(spark, landed, tmp_path):
    def append_comment_payloads(*comments: tuple) -> None:
        items = [
            make_item(n, 1, {"id": key, "text": key}, post_url=url)
            for n, key, url in comments
        ]
        append_input_files(tmp_path / "in", comment_payloads=items)

    def run_catch_up() -> list:
        return values(comment_catch_up(spark, landed, out), "comment_id", "outcome")

    out = str(tmp_path / "out")
    append_comment_payloads(
        (10, "new post", "3"), (11, "old post", "1"), (12, "unknown post", "8")
    )
    incremental_ingest(spark, landed, out)
    with stop_before_commit(), pytest.raises(Stopped):
        run_catch_up()
    appended = [(key, "appended") for key in ("a", "b", "new post", "old post")]
    assert run_catch_up() == run_catch_up() == [*appended, ("unknown post", "no_post")]
    assert read_stored_column(spark, out, "quarantine/fb_comments", "outcome") == [
        "no_id"
    ] * 4 + ["no_post"]

    append_input_files(tmp_path / "in", fb_posts=[make_sheet_post(8, "8")])
    append_comment_payloads((13, "old post", "1"))
    assert run_catch_up() == [*appended, ("unknown post", "appended")]
    comment_ids = [
        key
        for key in read_stored_column(spark, out, "fb_comments", "comment_id")
        if key
    ]
    assert comment_ids == ["new post", "old post", "unknown post"]
    assert read_stored_column(spark, out, "ig_comments", "comment_id") == ["a", "b"]


def test_recovers_lost_state_from_raw_tables(spark, landed, tmp_path):
    out = str(tmp_path / "out")
    full_refresh_ingest(spark, landed, out, str(tmp_path / "lost"))
    incremental_ingest(spark, landed, out, str(tmp_path / "new"))
    assert read_stored_column(spark, out, "fb_posts", "post_id") == [
        "1",
        "2",
        "3",
        "4",
        "4",
        "5",
    ]
    assert read_stored_column(spark, out, "ig_posts", "post_id") == ["70"]


def test_full_refresh_resumes_after_crash_and_skips_completed_pages(
    spark, landed, tmp_path
):
    out = str(tmp_path / "out")
    with stop_before_commit(after=1), pytest.raises(Stopped):
        full_refresh_ingest(spark, landed, out)
    for status in ("loaded", "skipped"):
        report_df = full_refresh_ingest(spark, landed, out)
        assert values(report_df) == [
            ("Facebook", "Alpha", status, 3, 8),
            ("Instagram", "Alpha", status, 1, 2),
        ]
        assert read_stored_column(spark, out, "fb_posts", "post_id") == ["1", "2", "3"]
    assert ("Total", 4, 10) in values(compute_platform_totals(report_df))


def test_next_run_completes_interrupted_fresh_start(spark, landed, tmp_path):
    out = str(tmp_path / "out")
    resume_comment_backfill(spark, landed, out, offset=0)
    with stop_before_commit(), pytest.raises(Stopped):
        full_refresh_ingest(spark, landed, out, fresh_start=True)
    assert ("Facebook", "Alpha", "loaded", 3, 3) in values(
        full_refresh_ingest(spark, landed, out)
    )
    assert read_stored_column(spark, out, "fb_comments", "comment_text") == [
        "on 1",
        "on 2",
        "on 3",
    ]


def test_uncommitted_rows_are_not_committed_by_another_job(spark, landed, tmp_path):
    out = str(tmp_path / "out")
    with stop_before_commit(after=1), pytest.raises(Stopped):
        full_refresh_ingest(spark, landed, out)
    resume_comment_backfill(spark, landed, out, offset=0)
    assert read_stored_column(spark, out, "fb_posts", "post_id") == []


def test_backfill_appends_and_counts_each_post_once(spark, landed, tmp_path):
    out = str(tmp_path / "out")
    assert resume_comment_backfill(
        spark, landed, out, pages=["Other"], offset=0
    ).isEmpty()
    with stop_before_commit(), pytest.raises(Stopped):
        resume_comment_backfill(spark, landed, out, offset=1)
    for offset in (1, 1, 0):
        resume_comment_backfill(spark, landed, out, pages=["Alpha"], offset=offset)
    assert read_stored_column(spark, out, "fb_comments", "comment_id") == [
        "1_comment_0",
        "2_comment_0",
    ]
    assert ("Alpha", 7) in values(
        IngestStore(spark, out).pages(), "page", "comments_scraped"
    )


def test_seed_progress_is_idempotent(spark, landed, tmp_path):
    out = str(tmp_path / "out")
    for _ in range(2):
        assert values(seed_progress(spark, landed, out)) == [
            ("Facebook", "Alpha", False, 2, 5, "2", 2),
            ("Instagram", "Alpha", False, 0, 0, "", 0),
        ]
    assert ("Untracked", 9) in values(
        IngestStore(spark, out).pages(), "page", "posts_scraped"
    )


def test_reload_overwrites_table_unless_there_are_no_comments(spark, tmp_path):
    posts = [
        make_instagram_post(1, "70", "old"),
        make_instagram_post(2, "70", "new"),
        make_instagram_post(3, "71"),
    ]
    input_dir = append_input_files(
        tmp_path / "in", post_payloads=[*posts, make_instagram_post(4, "72", "other")]
    )
    out = str(tmp_path / "out")
    ig_comments_reload(spark, input_dir, out)
    assert read_stored_column(spark, out, "ig_comments", "comment_id") == [
        "new",
        "other",
    ]
    ig_comments_reload(
        spark, input_dir, out, post_ids=["70"], site="https://site.example/"
    )
    assert ig_comments_reload(spark, input_dir, out, post_ids=["71"]).isEmpty()
    [comment_url] = read_stored_column(spark, out, "ig_comments", "comment_url")
    assert comment_url == "https://site.example/p/70#comment_new"
