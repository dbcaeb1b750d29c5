"""MinHash signatures of word shingle sets, and exact Jaccard verification of candidate pairs."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialmart.llm.batches import (
    BatchFunction,
    hash_words,
    mix_hashes,
    lengths_to_offsets,
    sorted_distinct,
    with_computed_columns,
)
from socialmart.llm.bounded import apply_bloom_filter
from socialmart.operators.frames import join_lookup, alias_columns
from socialmart.workspace import materialize

SIGNATURE_LENGTH = 128
PARITY_WORDS = 32

_SHINGLE_BATCH_SIZE = 1024
_COLLECT_TEXTS_SQL = "collect_set(text) FILTER (WHERE id = {})"


def compute_signatures(texts: DataFrame, width: int) -> DataFrame:
    """Replace `text` with its shingle set's `size`, 128-bit `digest`, `signature` and `parity`.

    Each shingle flips one bit of the parity bitmap, so the Hamming distance between two bitmaps is
    a lower bound on the size of the sets' symmetric difference.
    """

    def make_batch_fn() -> BatchFunction:
        seeds = mix_hashes(
            mix_hashes(np.arange(1, SIGNATURE_LENGTH + 1, dtype=np.uint64))
        )
        multipliers = seeds.astype(np.uint32) | 1

        def compute_batch_signatures(batch: pa.Array) -> list[list]:
            shingle_sets = build_shingle_sets(batch, width)
            digests = [
                xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
            ]
            signatures = [
                _minhash_signature(shingles, multipliers) for shingles in shingle_sets
            ]
            return [
                list(map(len, shingle_sets)),
                digests,
                signatures,
                list(map(_parity_bitmap, shingle_sets)),
            ]

        return compute_batch_signatures

    schema = "size BIGINT, digest BINARY, signature ARRAY<INT>, parity ARRAY<BIGINT>"
    return with_computed_columns(texts, F.col("text"), schema, make_batch_fn).drop(
        "text"
    )


def confirm_pairs(
    pairs: DataFrame, texts: DataFrame, width: int, min_percent: int
) -> DataFrame:
    """Return the (`low`, `high`) ID pairs whose exact Jaccard similarity meets `min_percent`."""
    endpoints = pairs.distinct().selectExpr("*", "explode(array(low, high)) AS id")
    pair_texts = join_lookup(
        endpoints, apply_bloom_filter(texts, endpoints, "id"), ["id"]
    ).groupBy("low", "high")
    pair_texts = pair_texts.agg(
        *alias_columns(
            **{
                f"{side}_texts": _COLLECT_TEXTS_SQL.format(side)
                for side in ("low", "high")
            }
        )
    )
    pair_texts = pair_texts.selectExpr(
        "*", "explode(low_texts) AS one", "explode(high_texts) AS other"
    )

    def compare_batch(batch: pa.StructArray) -> list[list[bool]]:
        shingle_sets = (build_shingle_sets(side, width) for side in batch.flatten())
        return [
            [
                _are_similar(left, right, min_percent)
                for left, right in zip(*shingle_sets)
            ]
        ]

    compared = with_computed_columns(
        pair_texts, F.struct("one", "other"), "similar BOOLEAN", lambda: compare_batch
    )
    return compared.filter("similar").select("low", "high")


def partner_sizes(
    members: DataFrame, texts: DataFrame, width: int, min_percent: int
) -> DataFrame:
    """Compute `reach`, an upper bound on a match's shingle count, for each `id` in `members`.

    A match is a similar member with a different `root`. Only shingles that occur under multiple
    roots can be shared with a match, so counting them gives a guaranteed bound on every overlap
    without generating pairs. Members that cannot have any match are dropped.
    """
    member_texts = apply_bloom_filter(texts, members, "id").join(
        members.select("id", "root"), "id"
    )
    shingle_sets = with_computed_columns(
        member_texts,
        F.col("text"),
        "shingles ARRAY<BIGINT>",
        lambda: lambda batch: [
            [hashes.view(np.int64) for hashes in build_shingle_sets(batch, width)]
        ],
    )
    shingle_sets = materialize(shingle_sets.drop("text"), "contested-sets")
    shingles = shingle_sets.selectExpr(
        "id", "root", "size(shingles) size", "explode(shingles) shingle"
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        *alias_columns(is_common="min(root) < max(root)")
    )
    shared_by_id = join_lookup(
        shingles, shingle_flags.filter("is_common"), ["shingle"], "left_semi"
    ).groupBy("id")
    max_size_sql = f"count(*) * {100 + min_percent} DIV {min_percent} - min(size)"
    size_bounds = shared_by_id.agg(*alias_columns(size="min(size)", reach=max_size_sql))
    return size_bounds.filter(f"100 * reach >= {min_percent} * size").drop("size")


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with at least one but fewer than `width` words yields a single shingle.
    """
    words = hash_words(texts)
    # Zero-pad each text so that shingles never span two texts and short texts fill one shingle.
    pad_positions = np.repeat(lengths_to_offsets(words.lengths)[1:], width)
    padded = np.insert(words.hashes[words.indices], pad_positions, 0)
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        hashes = mix_hashes(hashes + padded[offset : offset + len(hashes)])
    counts = np.maximum(words.lengths - width + 1, np.minimum(words.lengths, 1))
    starts = lengths_to_offsets(words.lengths + width)
    return [
        sorted_distinct(hashes[start : start + count])
        for start, count in zip(starts, counts)
    ]


def _minhash_signature(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the set's minimum hash under each permutation (a multiplication modulo 2^32)."""
    values = shingles.astype(np.uint32) | 1
    signature = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
    for start, stop in pairwise(
        [*range(0, len(values), _SHINGLE_BATCH_SIZE), len(values)]
    ):
        signature = np.minimum(
            signature, np.multiply.outer(multipliers, values[start:stop]).min(axis=1)
        )
    return signature.view(np.int32)


def _parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    num_bits = 64 * PARITY_WORDS
    bucket_counts = np.bincount(
        (shingles.view(np.int64) >> 32) % num_bits, minlength=num_bits
    )
    return np.packbits(bucket_counts & 1).view(np.int64)


def _are_similar(left: np.ndarray, right: np.ndarray, min_percent: int) -> bool:
    merged = np.sort(np.concatenate([left, right]), kind="stable")
    intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
    return 100 * intersection_size >= min_percent * (len(merged) - intersection_size)
