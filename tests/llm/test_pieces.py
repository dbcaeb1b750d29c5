"""Test encoding via the chunk lookup table against SentencePiece run on the full text."""

import hashlib
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from socialmart.llm.corpus import resolve_tokenizer_path
from socialmart.llm.pieces import _encode, decode_pieces, encode_pieces
from socialmart.llm.queries import PIECE_MODEL, piece_round_trip
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_records, values

MODEL = resolve_tokenizer_path(PIECE_MODEL)
# An Arrow memory pool must outlive every buffer allocated from it.
COUNTING_POOL = pa.proxy_memory_pool(pa.default_memory_pool())


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(MODEL))


@pytest.mark.parametrize("table_bytes", [0, 2_000, 1 << 20])
def test_encoding_and_decoding_match_sentencepiece_at_any_table_size(
    spark, library, table_bytes
):
    rng = random.Random(1)
    fragments = [
        " ",
        " ",
        " " * 17,
        "▁",
        "\n",
        "\r",
        "\t",
        "the",
        "é",
        "😀",
        "{",
        "\u2580",
    ]
    random_rows = [(i, "".join(rng.choices(fragments, k=i % 12))) for i in range(600)]
    docs = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_ROWS + random_rows),
        "token_ids",
        "decoded",
        "chunk",
    )
    encoded = collect_records(
        encode_pieces(docs, MODEL, decode=True, table_bytes=table_bytes)
    )
    assert len(encoded) == len(EDGE_CASE_ROWS + random_rows)
    for row in encoded:
        ids = library.encode(row["text"] or "")
        assert (row["token_ids"], row["decoded"]) == (ids, library.decode(ids))


def test_batch_encoding_does_not_copy_lookup_table(library):
    words = [f"w{i}" for i in range(100_000)]
    ids = pa.array(library.encode(words), pa.list_(pa.int32()))
    table = pa.table({"chunk": [f"▁{word}" for word in words], "ids": ids})
    texts = ["w7 unlisted w99999 w7", ""]
    original_pool = pa.default_memory_pool()
    pa.set_memory_pool(COUNTING_POOL)
    try:
        encoded = _encode(library, table, pa.array(texts)).to_pylist()
    finally:
        pa.set_memory_pool(original_pool)
    assert encoded == library.encode(texts)
    assert COUNTING_POOL.max_memory() < table.nbytes / 10


def test_token_ids_decode_to_original_text(spark):
    docs = make_documents(spark, [(1, "  two\n\nlines 😀 "), (2, "")])
    decoded = decode_pieces(encode_pieces(docs, MODEL), MODEL)
    assert values(decoded, "doc_id", "decoded") == values(docs, "doc_id", "text")
    null_token_ids = spark.sql(
        "SELECT explode(array(NULL, array(int(NULL)))) AS token_ids"
    )
    assert values(decode_pieces(null_token_ids, MODEL), "decoded") == [("",), ("",)]


def test_handles_empty_table_and_null_text(spark):
    assert encode_pieces(make_documents(spark, []), MODEL).collect() == []
    assert values(
        encode_pieces(make_documents(spark, [(1, None)]), MODEL), "token_ids"
    ) == [([],)]


def test_sample_matches_sentencepiece(spark, sample_dir, library):
    def compute_count_and_digests(text: str) -> tuple:
        ids = library.encode(text)
        results = ",".join(map(str, ids)), library.decode(ids)
        return len(ids), *(
            hashlib.sha256(result.encode()).hexdigest() for result in results
        )

    expected = [
        (row["doc_id"], *compute_count_and_digests(row["text"]))
        for row in read_sample_rows(sample_dir)
    ]
    assert values(piece_round_trip(spark, sample_dir)) == sorted(expected)
