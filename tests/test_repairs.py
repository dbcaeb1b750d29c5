"""Tests comparing the repair of column-shifted Facebook comments with a row-by-row reference."""

import pytest

from socialmart.plans.sheets.repairs import shifted_comments_repaired
from tests.support import assert_matches_spec, read_input_rows, append_input_files

SHIFTED_COLUMNS = [
    "comment_author",
    "comment_date",
    "comment_text",
    "comment_likes",
    "scraped_at",
    "f10",
]


def repair_shifted_row(row: dict) -> dict:
    return (
        row | dict(zip(SHIFTED_COLUMNS, [*map(row.get, SHIFTED_COLUMNS[1:]), None]))
        if row["f10"]
        else row
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_writes_repaired_sheet_and_star_rows(spark, request, tables, tmp_path):
    input_dir = request.getfixturevalue(tables)
    output_dir = tmp_path / "out"
    raw_rows = read_input_rows(input_dir, "fb_comments")
    expected_rows = [repair_shifted_row(row) for row in raw_rows]
    expected_dir = append_input_files(tmp_path / "mended", fb_comments=expected_rows)

    report = shifted_comments_repaired(spark, input_dir, str(output_dir))
    assert (
        report.filter("repaired").count()
        == sum(bool(row["f10"]) for row in raw_rows)
        > 0
    )
    stored_rows = read_input_rows(f"{output_dir}/repaired", "fb_comments")
    # Compare by repr because some values are NaN.
    assert sorted(map(repr, stored_rows)) == sorted(map(repr, expected_rows))
    dim_comments = spark.read.parquet(f"{output_dir}/repaired/dim_comments")
    assert_matches_spec(dim_comments, expected_dir, "dim_comments")
    reported = report.filter("in_star").withColumn(
        "comment_likes", report["star_likes"]
    )
    columns = dim_comments.drop("platform").columns
    assert reported.count() == dim_comments.count()
    assert reported.select(columns).exceptAll(dim_comments.select(columns)).isEmpty()
