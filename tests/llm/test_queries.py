"""Test the corpus jobs against their SQL specs and through the CLI."""

import duckdb
import pytest

from socialmart.cli import main
from socialmart.llm.queries import CORPUS_JOBS
from socialmart.sql_specs import has_spec, spec_sql
from tests.llm.corpora import make_documents, write_input_tables
from tests.support import assert_same_rows, collect_records, values


@pytest.mark.parametrize("job", [job for job in CORPUS_JOBS if has_spec(job.__name__)])
def test_job_matches_sql_spec(spark, sample_dir, job):
    conn = duckdb.connect()
    for name in ("documents", "benchmark"):
        conn.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
    expected = conn.sql(spec_sql(job.__name__)).to_arrow_table().to_pylist()
    assert_same_rows(collect_records(job(spark, sample_dir)), expected)


def test_cli_runs_job_with_options(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path, documents=make_documents(spark, [(1, "a b c")])
    )
    argv = [
        "document_token_counts",
        input_dir,
        "--limit",
        "2",
        "--result",
        f"{tmp_path}/out",
    ]
    main(argv, {"Training data": CORPUS_JOBS})
    assert values(spark.read.parquet(f"{tmp_path}/out")) == [(1, 5, 3, True)]
