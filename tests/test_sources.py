"""Tests for sinks, CSV and JSON file I/O, and scratch directories."""

import json
import os
from pathlib import Path
from types import SimpleNamespace

import pytest

from socialmart.operators.upsert import merge_into, upsert_by_key
from socialmart.plans.ingest.progress import pending_pages
from socialmart.plans.ingest.scraper_files import load_scraper_files
from socialmart.plans.ingest.targets import competitor_handles
from socialmart.sources.csv_files import read_csv, write_csv
from socialmart.sources.folders import Folder
from socialmart.sources.sinks import (
    AppendTable,
    MergedTable,
    PartitionedLog,
    VersionedTable,
)
from socialmart.workspace import (
    interim_scratch,
    run_concurrently,
    scratch_folder,
    shared_folder,
)
from tests.support import (
    Stopped,
    list_data_files,
    make_df,
    stop_before_commit,
    unreadable,
    values,
)

MONTHLY_SCHEMA = "key STRING, month_key INT"


def test_rewriting_load_overwrites_only_that_load(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), "key STRING")
    assert values(table.read()) == []
    for key, load_id in [("a", 1), ("half done", 2), ("b", 2)]:
        table.write(make_df(spark, "key STRING", [(key,)]), load_id)
    assert values(table.read()) == [("a", 1), ("b", 2)]
    assert values(table.read(through=1)) == [("a", 1)]


def test_lists_only_matching_child_partitions_in_numeric_order(spark, tmp_path):
    table_dir = tmp_path / "load_id=7" / "a table"
    for name in ("load_id=10", "load_id=9", "_temporary", "old_load_id=3"):
        (table_dir / name).mkdir(parents=True)
    assert Folder(spark, str(table_dir)).partitions("load_id") == [9, 10]


def test_version_without_commit_marker_is_ignored(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), MONTHLY_SCHEMA)
    for version, key in [(1, "a"), (2, "half done")]:
        table.prepare(make_df(spark, MONTHLY_SCHEMA, [(key, 1)]), version)
        table.publish(1)
    assert values(table.read()) == [("a", 1)]

    table.prepare(make_df(spark, MONTHLY_SCHEMA, [("b", 2)]), 2)
    table.publish(2)
    assert values(table.read()) == [("b", 2)]
    with pytest.raises(ValueError, match="already past"):
        table.prepare(table.read(), version=2)


def test_merge_is_visible_once_commit_marker_exists(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path / "table"), MONTHLY_SCHEMA, "month_key")
    table.commit(make_df(spark, MONTHLY_SCHEMA, [("a", 1)]))
    with stop_before_commit(), pytest.raises(Stopped):
        table.commit(
            make_df(spark, MONTHLY_SCHEMA, [("half done", 1), ("half done", 3)])
        )
    assert values(table.read()) == [("a", 1)]

    with stop_before_commit(), pytest.raises(Stopped):
        table.commit(make_df(spark, MONTHLY_SCHEMA, [("b", 2)]))
    (tmp_path / "table_journal" / "version=2" / "_COMMITTED").touch()
    assert values(table.read()) == [("a", 1), ("b", 2)]
    with pytest.raises(ValueError, match="already past"):
        table.commit(table.read(), version=2)


def test_merge_can_move_last_row_out_of_partition(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path / "table"), MONTHLY_SCHEMA, "month_key")
    table.commit(make_df(spark, MONTHLY_SCHEMA, [("moves", 1), ("stays", 2)]))
    updates_df, previous_df = (
        make_df(spark, MONTHLY_SCHEMA, [("moves", month)]) for month in (3, 1)
    )
    with unreadable(list_data_files(tmp_path / "table" / "month_key=2")):
        merge_into(table, updates_df, upsert_by_key("key"), previous_df)
    assert values(table.read()) == [("moves", 3), ("stays", 2)]
    assert values(spark.read.parquet(table.path)) == values(table.read())
    assert not list_data_files(tmp_path / "table_journal")


def test_log_compaction_limits_files_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("socialmart.sources.sinks._LOADS_PER_MERGE", 2)
    log = PartitionedLog(spark, str(tmp_path), "key INT", "key % 2")
    for load_id in (1, 2, 3, 4, 4, 5, 6):
        assert values(log.write(make_df(spark, "key INT", [(load_id,)]), load_id)) == [
            (load_id,)
        ]
    assert values(log.read()) == [(key,) for key in range(1, 7)]
    assert values(log.read(through=3, parts=[1, 7])) == [(1,), (3,)]
    assert len(log.read(parts=[0]).inputFiles()) == 2


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        "a,b",
        '"',
        '""',
        "\\",
        '\\"',
        "a\r\nb",
        "a\rb",
        "\n",
        " x ",
        "'12",
        "#",
        "😍",
        "null",
    ]
    texts += ["a\x00b", '"\x00,\x00', "\t", "\ufeffa", "a\u2028b"]
    numbers = [5000001345799310.0, float("inf"), float("-inf"), 0.1, None]
    rows = [(text, n, numbers[n % 5], text) for n, text in enumerate(texts)]
    schema = "first STRING, n INT, number DOUBLE, last STRING"
    write_csv(make_df(spark, schema, [*rows, ("", 99, None, None)]), str(tmp_path))
    assert values(read_csv(spark, str(tmp_path), schema)) == [
        *sorted(rows),
        (None, 99, None, None),
    ]


def test_read_csv_handles_crlf_line_endings(spark, tmp_path):
    (tmp_path / "export.csv").write_bytes(b'page,likes\r\n"two\nlines",3\r\n')
    assert values(read_csv(spark, str(tmp_path), "page STRING, likes INT")) == [
        ("two\nlines", 3)
    ]


def test_read_csv_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "export.csv").write_text("post_id,page\n1,Alpha\n")
    with pytest.raises(Exception, match="(?i)header|FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), "page STRING, post_id STRING").collect()


def test_scratch_folders_are_created_in_checkpoint_dir(spark):
    folder = Path(scratch_folder(spark, "test"))
    assert folder.is_dir()
    assert folder.parent == Path(spark.conf.get("spark.checkpoint.dir"))


def test_interim_scratch_removes_only_folders_created_in_scope(spark):
    existing_dir = scratch_folder(spark, "test")
    with interim_scratch():
        [interim_dir] = run_concurrently(
            spark, folder=lambda: scratch_folder(spark, "test")
        ).values()
        assert Path(interim_dir).is_dir()
    assert Path(existing_dir).is_dir() and not Path(interim_dir).exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_loads_scraper_files_into_input_tables(spark, tmp_path):
    (tmp_path / "state").mkdir()
    for name, mtime, completed in [("newer", 2000, True), ("older", 1000, False)]:
        path = tmp_path / "state" / f"{name}.json"
        state = {"facebook_pages": {"Alpha": {"completed": completed}}}
        path.write_text(json.dumps(state, indent=2))
        os.utime(path, (mtime, mtime))
    entries = [
        {"name": "Alpha", "url": "https://site.example/alpha", "ig_handle": "alpha"}
    ]
    for name in ("facebook_pages", "instagram_pages", "competitors"):
        (tmp_path / f"{name}.json").write_text(json.dumps(entries, indent=2))

    tables_dir = str(tmp_path / "tables")
    load_scraper_files(spark, str(tmp_path), tables_dir)
    assert values(pending_pages(spark, tables_dir), "platform", "page") == [
        ("Instagram", "Alpha")
    ]
    assert values(competitor_handles(spark, tables_dir)) == [
        ("Alpha", "instagram", "alpha", True)
    ]
