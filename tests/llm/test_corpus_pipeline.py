"""Test the corpus pipeline on synthetic cases. The email address used here is fictional."""

from sentencepiece import SentencePieceProcessor

from corpus_pipeline import STAGES, run
from socialmart.llm.corpus import resolve_tokenizer_path
from socialmart.llm.queries import PIECE_MODEL
from socialmart.workspace import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    replace_words,
    generate_text,
    write_input_tables,
    with_conflicting_columns,
)
from tests.support import make_df, values

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"
PASSAGE = generate_text(500, 30)
CLEAN_DOCS = [
    (i, generate_text(i, 20 + 2 * i, lang), lang)
    for i, lang in enumerate(["en", "de"] * 30)
]


def test_pipeline_applies_every_stage(spark, tmp_path):
    pii_template = generate_text(501, 50) + " {} " + generate_text(502, 50)
    dirty_rows = [
        (100, "12 34 !!", "en"),
        (101, "あいうえおかきくけこ", None),
        (102, CLEAN_DOCS[50][1].upper(), "en"),
        (103, replace_words(CLEAN_DOCS[58][1], 1, 1), "en"),
        (104, f"{generate_text(503, 60)} {PASSAGE}", "en"),
        (105, pii_template.format("jo@example.com"), None),
        CLEAN_DOCS[0],
    ]
    docs = make_documents(spark, CLEAN_DOCS + dirty_rows)
    benchmark = make_df(spark, BENCHMARK_SCHEMA, [(1, PASSAGE)])
    result = run(
        spark, write_input_tables(tmp_path, documents=docs, benchmark=benchmark)
    )
    encode = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(PIECE_MODEL))
    ).encode
    assert values(result, "doc_id", "token_ids", "lang", "round_trips") == [
        (doc_id, encode(text), lang, True)
        for doc_id, text, lang in [
            *CLEAN_DOCS,
            (105, pii_template.format("<EMAIL>"), None),
        ]
    ]


def test_stages_handle_edge_cases_and_preserve_extra_columns(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path, benchmark=make_df(spark, BENCHMARK_SCHEMA, [(1, PASSAGE)])
    )
    extra_columns = [
        "score",
        "kept",
        "contaminated",
        "spans",
        "rest",
        "repeat",
        "n_tokens",
    ]
    rows = CLEAN_DOCS + EDGE_CASE_ROWS + [(200, "to jo@example.com")]
    docs = with_conflicting_columns(make_documents(spark, rows), *extra_columns)
    results = {
        name: materialize(stage(spark, docs, input_dir), name) for name, stage in STAGES
    }

    assert results.pop("sentencepiece").count() == len(rows)
    for result in results.values():
        assert result.dtypes == docs.dtypes
        assert values(result.filter("doc_id < 60")) == values(
            docs.filter("doc_id < 60")
        )
    assert results["language_id"].filter("coalesce(trim(text), '') = ''").isEmpty()
    assert results["near_dedup"].count() == len(rows) - 1
    assert values(results["decontamination"]) == values(docs)
    redacted = results["pii_redaction"].exceptAll(docs)
    assert values(redacted, "text", "n_chars") == [("to <EMAIL>", 10)]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path,
        documents=make_documents(spark, []),
        benchmark=make_df(spark, BENCHMARK_SCHEMA, []),
    )
    assert run(spark, input_dir).collect() == []
