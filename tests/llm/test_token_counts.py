"""Test token counts against reference tokenizers on the full text, plus cache reuse across runs."""

import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from socialmart.llm.corpus import resolve_tokenizer_path
from socialmart.llm.queries import document_token_counts
from socialmart.llm.token_counts import count_tokens
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import list_data_files, values

BYTE_BPE_PATH = resolve_tokenizer_path("byte_bpe_50k.json")


def make_reference_counter(path):
    if path.suffix == ".model":
        model = SentencePieceProcessor(model_file=str(path))
        return lambda text: len(model.encode(text))
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counts_match_reference_tokenizer(spark, name):
    rng = random.Random(1)
    reference_counter = make_reference_counter(resolve_tokenizer_path(name))
    fragments = [
        *"  \n\n\t\r\xa0\x1c\x85\u3000\u180e\u200b'sé7.",
        "the",
        "<|endoftext|>",
    ]
    rows = EDGE_CASE_ROWS + [
        (i, "".join(rng.choices(fragments, k=i % 12))) for i in range(3_000)
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "digest", "n_tokens", "n_bytes"
    )
    counts = values(
        count_tokens(docs, resolve_tokenizer_path(name)), "text", "n_bytes", "n_tokens"
    )
    assert len(counts) == len(rows)
    for text, n_bytes, n_tokens in counts:
        assert (n_bytes, n_tokens) == (
            len((text or "").encode()),
            reference_counter(text or ""),
        )


def test_only_distinct_misses_are_added_to_the_cache(spark, tmp_path):
    def count_with_cache(texts, tokenizer_path=BYTE_BPE_PATH):
        counts = count_tokens(
            make_documents(spark, enumerate(texts)), tokenizer_path, str(tmp_path)
        )
        return [n_tokens for _, n_tokens in values(counts, "doc_id", "n_tokens")]

    assert count_with_cache(["a b", "a b", None, ""]) == [2, 2, 0, 0]
    assert spark.read.parquet(str(tmp_path)).count() == 2
    assert count_with_cache(["a b", "a  b"]) == [2, 3]
    assert spark.read.parquet(str(tmp_path)).count() == 3
    cache_files = list_data_files(tmp_path)
    assert count_with_cache(["a  b"]) == [3]
    assert list_data_files(tmp_path) == cache_files

    for file in cache_files:
        file.with_name(f"again-{file.name}").write_bytes(file.read_bytes())
    assert count_with_cache(["a  b"]) == [3]
    assert count_with_cache(["a  b"], resolve_tokenizer_path("word_bpe_49k.json")) == [
        2
    ]


def test_empty_table_returns_no_rows(spark):
    assert count_tokens(make_documents(spark, []), BYTE_BPE_PATH).collect() == []


def test_sample_matches_reference_tokenizer(spark, sample_dir):
    reference_counter = make_reference_counter(BYTE_BPE_PATH)
    expected = [
        (
            row["doc_id"],
            len(row["text"].encode()),
            n_tokens := reference_counter(row["text"]),
            n_tokens > 1024,
        )
        for row in read_sample_rows(sample_dir)
    ]
    assert values(document_token_counts(spark, sample_dir)) == sorted(expected)
