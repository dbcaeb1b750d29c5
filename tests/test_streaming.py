"""Streaming results match batch results regardless of arrival order, batch size and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pytest

from socialmart.catalog import JOBS
from socialmart.sources.schemas import (
    COMMENT_SHEETS,
    INPUT_SCHEMAS,
    POST_SHEETS,
    SHEETS,
)
from socialmart.sources.sinks import MergedTable
from socialmart.streaming.comments import stream_complaint_bursts
from socialmart.streaming.posts import stream_brand_totals
from tests.support import (
    assert_matches_spec,
    read_parquet_column,
    list_data_files,
    read_input_rows,
    append_input_files,
    run_sql_spec,
    unreadable,
    values,
)


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the batch was written."""
    [commits_dir] = output_dir.glob("*_checkpoint/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.glob("[0-9]*") if path.name.isdigit()
    )
    for path in [
        *commits_dir.glob(f"{last_batch_id}*"),
        *commits_dir.glob(f".{last_batch_id}.*"),
    ]:
        path.unlink()


def run_with_crash_and_restart(
    spark, job: str, source_dir: str, streamed: tuple, work_dir: Path
):
    """Run the job on half of the streamed rows, simulate a crash, append the rest and restart."""
    rows = {name: read_input_rows(source_dir, name) for name in INPUT_SCHEMAS}
    for name in streamed:
        random.Random(name).shuffle(rows[name])
    input_dir = append_input_files(
        work_dir / "in", **rows | {name: rows[name][::2] for name in streamed}
    )
    JOBS[job](spark, input_dir, str(work_dir / "out"), files_per_batch=1)
    delete_last_commit(work_dir / "out")
    append_input_files(work_dir / "in", **{name: rows[name][1::2] for name in streamed})
    return JOBS[job](spark, input_dir, str(work_dir / "out"), files_per_batch=1)


@pytest.mark.parametrize(
    ("job", "streamed"),
    [
        ("stream_dim_comments", COMMENT_SHEETS),
        ("stream_daily_intents", COMMENT_SHEETS),
        ("stream_complaint_bursts", COMMENT_SHEETS),
        ("stream_brand_totals", POST_SHEETS),
        ("stream_early_reactions", SHEETS),
    ],
)
def test_restarted_stream_matches_batch_result(
    spark, awkward_dir, tmp_path, job, streamed
):
    result_df = run_with_crash_and_restart(spark, job, awkward_dir, streamed, tmp_path)
    assert_matches_spec(result_df, awkward_dir, job)


def test_incremental_ingest_appends_posts_and_comments_exactly_once(
    spark, awkward_dir, tmp_path
):
    job = "stream_incremental_ingest"
    keys = values(
        run_with_crash_and_restart(
            spark, job, awkward_dir, ("post_payloads",), tmp_path
        )
    )
    expected = sorted(tuple(row.values())[:3] for row in run_sql_spec(awkward_dir, job))
    assert [key[:3] for key in keys] == expected

    def read_column(table: str, column: str) -> list:
        df = spark.read.parquet(str(tmp_path / "out" / "live_ingest" / table))
        return [value for (value,) in values(df, column)]

    item_ids = sorted(key[3] for key in keys)
    assert (
        sorted(read_column("fb_posts", "item_id") + read_column("ig_posts", "item_id"))
        == item_ids
    )
    parent_ids = sorted(
        row["post_item_id"] for row in run_sql_spec(awkward_dir, "ingest_ig_comments")
    )
    assert read_column("ig_comments", "post_item_id") == [
        item_id for item_id in parent_ids if item_id in item_ids
    ]
    parsed_ids = {row["item_id"] for row in run_sql_spec(awkward_dir, "post_objects")}
    input_ids = {
        row["item_id"] for row in read_input_rows(awkward_dir, "post_payloads")
    }
    assert read_column("quarantine", "item_id") == sorted(input_ids - parsed_ids)


def test_late_complaint_merges_bursts_across_month_boundary(spark, tmp_path):
    def ingest_complaints(*timestamps: str):
        rows = [
            dict(
                sheet_row=1,
                page="a",
                comment_id=ts,
                comment_text="scam",
                comment_posted_at=ts,
            )
            for ts in timestamps
        ]
        input_dir = append_input_files(tmp_path / "in", ig_comments=rows)
        return stream_complaint_bursts(spark, input_dir, str(tmp_path / "out"))

    initial_df = ingest_complaints(
        "2026-01-31 20:00:00", *(f"2026-02-01 08:00:0{n}" for n in range(3))
    )
    assert values(initial_df, "complaints") == [(3,)]
    [(_, started_at, _, complaint_count)] = values(
        ingest_complaints("2026-02-01 02:00:00")
    )
    assert (str(started_at), complaint_count) == ("2026-01-31 20:00:00", 5)


def make_monthly_rows(months, row_offset: int) -> dict[str, list[dict]]:
    """Build one post, three early complaints and a payload per month, with the month as page name."""
    tables = {"ig_posts": [], "ig_comments": [], "post_payloads": []}
    for month in months:
        page = {"platform": "Instagram", "page": str(month)}
        date_hour = f"2026-{month:02}-10 12"
        post = {**page, "sheet_row": row_offset + 10 * month, "post_id": str(month)}
        tables["ig_posts"].append(
            {**post, "posted_at": f"{date_hour}:00:00", "likes": 1.0 + row_offset}
        )
        for n in (1, 2, row_offset + 3):
            comment = {
                "sheet_row": post["sheet_row"] + n,
                "comment_id": f"{month}-{min(n, 3)}",
            }
            content = {
                "comment_text": "scam",
                "comment_posted_at": f"{date_hour}:{n % 60:02}:00",
            }
            tables["ig_comments"].append({**post, **comment, **content})
        metadata = {
            "item_id": post["sheet_row"],
            "run_no": 1,
            "fetched_at": datetime(2026, 12, 1),
        }
        tables["post_payloads"].append(
            {**page, **metadata, "payload": f'{{"id": "new {month}"}}'}
        )
    return tables


@pytest.mark.parametrize(
    "job",
    [
        "stream_daily_intents",
        "stream_complaint_bursts",
        "stream_brand_totals",
        "stream_early_reactions",
        "stream_incremental_ingest",
    ],
)
def test_batch_with_late_data_reads_only_affected_partitions(spark, tmp_path, job):
    def read_months(file: Path) -> set[int]:
        post_ids = filter(str.isdigit, map(str, read_parquet_column(file, "post_id")))
        return set(map(int, [*read_parquet_column(file, "page"), *post_ids]))

    input_dir = append_input_files(
        tmp_path / "in", **make_monthly_rows(range(1, 10), 0)
    )
    output_dir = tmp_path / "out"
    JOBS[job](spark, input_dir, str(output_dir))
    append_input_files(tmp_path / "in", **make_monthly_rows([1, 9], 1000))
    data_files = [
        file for file in list_data_files(output_dir) if "seeded_keys" not in file.parts
    ]
    with unreadable(
        file for file in data_files if read_months(file).isdisjoint([1, 9])
    ):
        result_df = JOBS[job](spark, input_dir, str(output_dir))
    assert_matches_spec(result_df, input_dir, job)


def test_polling_stream_processes_new_files_until_stopped(spark, tmp_path):
    def append_post(sheet_row: int, page: str) -> str:
        post = {
            "sheet_row": sheet_row,
            "page": page,
            "post_id": "1",
            "likes": 10.0 * sheet_row,
        }
        return append_input_files(tmp_path / "in", fb_posts=[post])

    def wait_for_totals(version: int) -> None:
        deadline = time.monotonic() + 120
        while not totals_table.has_version(version):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    input_dir = append_post(1, "first")
    output_dir = str(tmp_path / "out")
    totals_table = MergedTable(
        spark, f"{output_dir}/brand_totals/totals", "page STRING", "bucket"
    )
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(
            stream_brand_totals, spark, input_dir, output_dir, poll_seconds=1
        )
        try:
            wait_for_totals(version=1)
            append_post(2, "moved")
            wait_for_totals(version=2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert values(future.result()) == [("moved", 1, 20, 0, 0)]
