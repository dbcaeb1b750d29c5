"""Token counting with a cache keyed by content digest, to avoid re-encoding the same text.

The cache is a Parquet table of `digest` and `n_tokens`, partitioned by tokenizer version. It is
append-only, and duplicate entries from retried or concurrent runs are harmless.
"""

import hashlib
import json
import re
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialmart.llm.batches import BatchFunction, with_computed_columns
from socialmart.llm.bounded import apply_bloom_filter
from socialmart.llm.corpus import join_annotations, sanitize_text
from socialmart.operators.frames import join_lookup
from socialmart.sources.folders import Folder
from socialmart.workspace import materialize, scratch_folder

# Byte-level tokenizers never merge across the end of a word and the space or line break after it.
_WORD_END = re.compile(r"(?<=\S)(?=[ \n])")
_WORD_CACHE_SIZE = 1 << 18
_MAX_CACHED_WORD_LENGTH = 64


def count_tokens(
    docs: DataFrame, tokenizer_path: str | Path, cache_dir: str | None = None
) -> DataFrame:
    """Add `n_bytes` and `n_tokens` for each document's full `text`.

    The tokenizer is a `.json` file from the tokenizers library or a SentencePiece `.model`. No
    special tokens are added and nothing is truncated. Each distinct text missing from `cache_dir`
    is encoded once and its count is cached. Without `cache_dir`, an empty temporary cache is used.

    Normalization does not affect tokenization: null is treated as empty text with zero tokens, and
    invalid UTF-8 bytes become U+FFFD. All rows are returned, including duplicates, and the added
    columns replace any input columns with the same names.
    """
    spark = docs.sparkSession
    path = Path(tokenizer_path)
    if path.suffix not in (".json", ".model"):
        raise ValueError(f"{path} is neither a .json nor a .model tokenizer.")
    tokenizer_bytes = path.read_bytes()
    is_json = path.suffix == ".json"
    library = tokenizers if is_json else sentencepiece
    version = hashlib.sha256(
        library.__version__.encode() + b"\0" + tokenizer_bytes
    ).hexdigest()
    cache_path = (
        f"{cache_dir or scratch_folder(spark, 'token-cache')}/tokenizer={version}"
    )
    Folder(spark, cache_path).add_subfolder(".")
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer_bytes)

    def make_batch_fn() -> BatchFunction:
        count = (
            _make_json_tokenizer_counter(tokenizer_bc.value)
            if is_json
            else _make_sentencepiece_counter(tokenizer_bc.value)
        )
        return lambda texts: [[count(text) for text in texts.to_pylist()]]

    digest = F.unhex(F.sha2(sanitize_text(), 256))
    texts = docs.select(digest.alias("digest"), sanitize_text().alias("text"))
    digests = materialize(texts.select("digest").distinct(), "text-digests")
    cached_counts = _read_cache(spark, cache_path)
    cache_misses = materialize(
        digests.join(cached_counts, "digest", "left_anti"), "cache-misses"
    )
    if not cache_misses.isEmpty():
        # Deduplicate before the join, within each partition first, so duplicates cannot cause skew.
        deduplicated = apply_bloom_filter(texts, cache_misses, "digest").dropDuplicates(
            ["digest"]
        )
        uncached_texts = deduplicated.join(cache_misses, "digest", "left_semi")
        new_counts = with_computed_columns(
            uncached_texts, F.col("text"), "n_tokens BIGINT", make_batch_fn
        )
        new_counts.select("digest", "n_tokens").write.mode("append").parquet(cache_path)

    counts = join_lookup(
        _read_cache(spark, cache_path), digests, ["digest"]
    ).dropDuplicates(["digest"])
    with_byte_counts = docs.withColumn(
        "n_bytes", F.octet_length(sanitize_text()).cast("long")
    )
    return join_annotations(
        with_byte_counts, digest, materialize(counts, "token-counts")
    )


def _read_cache(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("digest BINARY, n_tokens BIGINT").parquet(path)


def _make_sentencepiece_counter(tokenizer_bytes: bytes) -> Callable[[str], int]:
    model = sentencepiece.SentencePieceProcessor(model_proto=tokenizer_bytes)
    return lambda text: len(model.encode(text))


def _make_json_tokenizer_counter(tokenizer_bytes: bytes) -> Callable[[str], int]:
    tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer_bytes)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count(text: str) -> int:
        return len(tokenizer.encode(text, add_special_tokens=False))

    count_cached = lru_cache(_WORD_CACHE_SIZE)(count)

    def count_by_word(text: str) -> int:
        words = _WORD_END.split(text)
        return sum(
            [
                (count if len(word) > _MAX_CACHED_WORD_LENGTH else count_cached)(word)
                for word in words
            ]
        )

    return (
        count_by_word
        if _encodes_words_independently(json.loads(tokenizer_bytes))
        else count
    )


def _encodes_words_independently(config: dict) -> bool:
    """Check whether token counts are additive over words, which allows caching them per word."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["rstrip"] or re.search(r"\s", token["content"])
            for token in added_tokens
        )
    )
