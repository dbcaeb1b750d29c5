"""Tests for the command-line interface."""

from datetime import UTC, date, datetime
from pathlib import Path

from socialmart.catalog import JOBS
from socialmart.cli import build_parser, main
from tests.support import values


def test_runs_job_with_options_and_writes_result(spark, sample_dir, tmp_path):
    main(
        ["top_brands", sample_dir, "--limit", "2", "--result", str(tmp_path / "result")]
    )
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert values(result_df) == values(JOBS["top_brands"](spark, sample_dir, limit=2))


def test_option_types_match_job_parameter_types():
    parse = build_parser().parse_args
    args = parse(
        ["resume_comment_backfill", "in", "--pages", "A b", "C", "--offset", "0"]
    )
    assert (args.pages, args.offset, args.output_dir) == (["A b", "C"], 0, None)
    assert parse(["full_refresh_ingest", "in", "--fresh-start"]).fresh_start is True
    assert parse(["full_refresh_ingest", "in"]).fresh_start is False
    assert parse(["star_build", "in", "--first-day", "2025-10-01"]).first_day == date(
        2025, 10, 1
    )
    cutoff = parse(["likes_model", "in", "--cutoff", "2026-05-01"]).cutoff
    assert cutoff == datetime(2026, 5, 1, tzinfo=UTC)


def test_help_and_readme_list_every_job():
    help_text = build_parser().format_help()
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        job for job in JOBS if job not in help_text or f"`{job}`" not in readme
    ] == []
