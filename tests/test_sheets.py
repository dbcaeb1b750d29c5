"""Tests for the side outputs and logs of the type conversion and exploration jobs."""

import pytest

from socialmart.catalog import JOBS
from socialmart.plans.sheets.csv_load import sheet_csv_load
from socialmart.plans.sheets.profiling import auto_type_report
from socialmart.plans.sheets.typed import typed_posts
from socialmart.sources.schemas import SHEETS
from tests.support import read_input_rows, append_input_files, collect_records, values


def test_failed_conversions_are_logged_without_failing_job(spark, tmp_path, caplog):
    ids = ["7000000000000000001", "7.00000E+18", "", None]
    rows = [{"sheet_row": n, "post_id": post_id} for n, post_id in enumerate(ids)]
    posts = typed_posts(spark, append_input_files(tmp_path, ig_posts=rows))
    assert values(posts, "post_id") == [
        (7000000000000000001,),
        (None,),
        (None,),
        (None,),
    ]
    assert "ig_posts.post_id: 1 of 2 filled cells did not convert" in caplog.text


@pytest.mark.parametrize("sheet", SHEETS)
def test_exploration_profiles_every_output_column(spark, awkward_dir, tmp_path, sheet):
    rows = collect_records(JOBS[f"explore_{sheet}"](spark, awkward_dir, str(tmp_path)))
    profile = spark.read.parquet(str(tmp_path / f"{sheet}_profile"))
    null_counts = {
        column: sum(row[column] is None for row in rows) for column in rows[0]
    }
    assert dict(values(profile, "column_name", "nulls")) == null_counts


def non_empty_cells(rows: list[dict]) -> dict:
    return {
        (row["sheet_row"], column): repr(cell)
        for row in rows
        for column, cell in row.items()
        if cell not in (None, "")
    }


def test_auto_typing_preserves_non_empty_cells(spark, awkward_dir, tmp_path):
    auto_type_report(spark, awkward_dir, str(tmp_path))
    typed_sheets = {
        sheet: spark.read.parquet(str(tmp_path / sheet)) for sheet in SHEETS
    }
    assert ("f10", "date") in typed_sheets["fb_comments"].dtypes
    for sheet, df in typed_sheets.items():
        raw_rows = read_input_rows(awkward_dir, sheet)
        assert (
            non_empty_cells(collect_records(df)).keys()
            == non_empty_cells(raw_rows).keys()
        )


def test_csv_round_trip_preserves_non_empty_cells(spark, awkward_dir, tmp_path):
    sheet_csv_load(spark, awkward_dir, str(tmp_path))
    for sheet in SHEETS:
        loaded = read_input_rows(str(tmp_path / "tables"), sheet)
        assert non_empty_cells(loaded) == non_empty_cells(
            read_input_rows(awkward_dir, sheet)
        )
