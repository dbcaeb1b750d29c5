"""SentencePiece encoding, backed by a broadcast lookup table of chunks, and decoding.

A chunk is a word with its leading whitespace markers. As long as no piece crosses a word boundary,
a text's token ids are the concatenated ids of its chunks. Spark counts chunks across the corpus and
encodes the repeated ones once, up to a fixed size budget. Tasks then look up each text's chunks in
that table. A chunk missing from the table is encoded once per batch that contains it, which is
cheaper than shuffling every word.
"""

from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from socialmart.llm.batches import (
    BatchFunction,
    lengths_to_offsets,
    limit_arrow_batch_size,
    split_batches,
    with_computed_columns,
)
from socialmart.llm.bounded import select_most_frequent
from socialmart.llm.corpus import sanitize_text
from socialmart.operators.frames import alias_columns
from socialmart.workspace import materialize

_WORD_START_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


def encode_pieces(
    docs: DataFrame,
    model_path: str | Path,
    decode: bool = False,
    table_bytes: int = 32 << 20,
) -> DataFrame:
    """Add a `token_ids` column encoding each document's full `text`, without BOS or EOS ids.

    If `decode` is set, the ids are also decoded into a `decoded` column in the same pass. The
    broadcast chunk table is limited to `table_bytes`, and its size does not affect the ids. Models
    whose pieces can cross word boundaries are rejected.

    Null or empty texts produce no ids. Every row is returned, including duplicates. Existing
    columns with the same names as the output columns are replaced.
    """
    sc = docs.sparkSession.sparkContext
    load_model = _make_model_loader(docs, model_path)
    _require_word_pieces(load_model())
    table_broadcast = sc.broadcast(
        _build_chunk_table(docs, load_model, table_bytes).toArrow().combine_chunks()
    )

    def make_encoder() -> BatchFunction:
        model = load_model()

        def encode_batch(texts: pa.Array) -> list:
            ids = _encode(model, table_broadcast.value, texts)
            return [ids, _decode(model, ids)] if decode else [ids]

        return encode_batch

    schema = (
        "token_ids ARRAY<INT>, decoded STRING" if decode else "token_ids ARRAY<INT>"
    )
    return with_computed_columns(docs, sanitize_text(), schema, make_encoder)


def decode_pieces(df: DataFrame, model_path: str | Path) -> DataFrame:
    """Decode `token_ids` into `decoded`, treating null arrays as empty and skipping null ids."""
    load_model = _make_model_loader(df, model_path)

    def make_decoder() -> BatchFunction:
        model = load_model()
        return lambda ids: [_decode(model, ids)]

    ids = F.coalesce(F.array_compact("token_ids"), F.array())
    return with_computed_columns(df, ids, "decoded STRING", make_decoder)


def _make_model_loader(
    df: DataFrame, path: str | Path
) -> Callable[[], SentencePieceProcessor]:
    """Broadcast the model and return a loader that works on executors without the model file."""
    model_broadcast = df.sparkSession.sparkContext.broadcast(Path(path).read_bytes())
    return lambda: SentencePieceProcessor(model_proto=model_broadcast.value)


def _require_word_pieces(model: SentencePieceProcessor) -> None:
    pieces = model.id_to_piece(list(range(model.vocab_size())))
    spans_words = any(
        _WORD_START_MARKER in piece.lstrip(_WORD_START_MARKER) for piece in pieces
    )
    if (
        spans_words
        or model.normalize("a b") != f"{_WORD_START_MARKER}a{_WORD_START_MARKER}b"
    ):
        raise ValueError(
            "The model must mark every word's start and keep pieces within words."
        )


def _build_chunk_table(
    docs: DataFrame, load_model: Callable[[], SentencePieceProcessor], max_bytes: int
) -> DataFrame:
    """Build a lookup table of token `ids` for the most frequent repeated chunks in the corpus."""

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model()
        for batch in split_batches(batches):
            counts = _split_into_chunks(model, batch[0]).flatten().value_counts()
            yield pa.record_batch(counts.flatten(), ["chunk", "occurrences"])

    def make_encoder() -> BatchFunction:
        model = load_model()
        return lambda chunks: [_encode_chunks(model, chunks)]

    limit_arrow_batch_size(docs.sparkSession)
    counts = docs.select(sanitize_text()).mapInArrow(
        count_chunks, "chunk STRING, occurrences BIGINT"
    )
    counts = counts.groupBy("chunk").agg(*alias_columns(occurrences="sum(occurrences)"))
    repeated_chunks = materialize(counts.filter("occurrences > 1"), "chunk-counts")
    # Each entry takes two offsets plus, in the worst case, one four-byte id per chunk byte.
    top_chunks = select_most_frequent(
        repeated_chunks, 8 + 5 * F.octet_length("chunk").cast("long"), max_bytes
    )
    return with_computed_columns(
        top_chunks.select("chunk"), F.col("chunk"), "ids ARRAY<INT>", make_encoder
    )


def _split_into_chunks(model: SentencePieceProcessor, texts: pa.Array) -> pa.ListArray:
    """Normalize each text with the model and split it before every run of word-start markers."""
    normalized = [model.normalize(text).encode() for text in texts.to_pylist()]
    content = b"".join(normalized)
    text_starts = lengths_to_offsets([len(text) for text in normalized])
    data, (first, second, third) = (
        np.frombuffer(content, np.uint8),
        _WORD_START_MARKER.encode(),
    )
    marker_offsets = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[marker_offsets] = True
    is_boundary[marker_offsets + 3] = False
    is_boundary[text_starts] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(content)
    )
    return pa.ListArray.from_arrays(np.searchsorted(offsets, text_starts), chunks)


def _encode_chunks(model: SentencePieceProcessor, chunks: pa.Array) -> pa.ListArray:
    # Strip the leading marker: the model adds it back, unless the rest of the chunk is empty.
    words = [chunk[1:].replace(_WORD_START_MARKER, " ") for chunk in chunks.to_pylist()]
    marker_only_ids = [model.piece_to_id(_WORD_START_MARKER)]
    encoded = model.encode(words, num_threads=1) if words else []
    return pa.array([ids or marker_only_ids for ids in encoded], pa.list_(pa.int32()))


def _encode(
    model: SentencePieceProcessor, chunk_table: pa.Table, texts: pa.Array
) -> pa.ListArray:
    chunks = _split_into_chunks(model, texts)
    dict_encoded = chunks.flatten().dictionary_encode()
    # Hash and copy only the entries that this batch needs, rather than the whole table.
    hits = chunk_table.filter(pc.is_in(chunk_table["chunk"], dict_encoded.dictionary))
    lookup_indices = (
        pc.index_in(dict_encoded.dictionary, hits["chunk"])
        .fill_null(-1)
        .to_numpy()
        .copy()
    )
    misses = np.flatnonzero(lookup_indices < 0)
    lookup_indices[misses] = len(hits) + np.arange(len(misses))
    miss_ids = _encode_chunks(model, dict_encoded.dictionary.take(misses))
    lookup_ids = pa.concat_arrays([*hits["ids"].cast(miss_ids.type).chunks, miss_ids])
    ids_per_chunk = lookup_ids.take(lookup_indices[dict_encoded.indices.to_numpy()])
    return pa.ListArray.from_arrays(
        ids_per_chunk.offsets.take(chunks.offsets), ids_per_chunk.values
    )


def _decode(model: SentencePieceProcessor, ids: pa.ListArray) -> list[str]:
    return [model.decode(row.tolist()) for row in ids.to_numpy(zero_copy_only=False)]
