"""A hashed maximum-entropy language model with a class-factored softmax.

A word's probability is P(class) * P(slot | class) * P(word | slot). The most frequent words get
dedicated slots, and all others share slots in proportion to their add-one smoothed counts, so the
whole vocabulary is covered. Both softmaxes use unigram counts as priors and add the weights of
n-gram and skip-gram features of the history, hashed into one table (Mikolov et al., ASRU 2011).

Training runs synchronous gradient steps, each on a different shard of the documents. Tasks count
how often each feature is active for the observed word and for a word sampled from the model. The
difference is an unbiased gradient estimate. Because it is a sum of integers, it does not depend on
corpus partitioning or task retries. The training texts are tokenized once and written partitioned
by shard (the `portion` column), so each step reads only its own partition.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialmart.llm.batches import (
    BatchFunction,
    HashedWords,
    hash_words,
    mix_hashes,
    lengths_to_offsets,
    split_batches,
    with_computed_columns,
)
from socialmart.llm.bounded import select_most_frequent
from socialmart.llm.corpus import sanitize_text
from socialmart.operators.frames import join_lookup, alias_columns
from socialmart.sources.sinks import overwrite
from socialmart.workspace import interim_scratch, materialize, scratch_folder

# History offsets for each feature template: a bigram, a trigram and two skip-bigrams.
_FEATURE_TEMPLATES = ((1,), (1, 2), (2,), (3,))
# Number of classes, and number of slots per class.
_SOFTMAX_WIDTH = 64
_SHARED_SLOTS = 1024
_DEDICATED_SLOTS = _SOFTMAX_WIDTH * _SOFTMAX_WIDTH - _SHARED_SLOTS
_END_OF_TEXT = np.uint64(1)

_LEARNING_RATE = 0.4
_DAMPING = 8.0
_MAX_WEIGHT = 8.0
# Quantization step for the broadcast int16 weights. Summing one weight per template can't overflow.
_WEIGHT_UNIT = np.float32(0.001)
# Small enough that intermediate arrays leave room for the weights in a core's cache.
_TOKEN_BATCH_SIZE = 2048
_SOFTMAX_BATCH_SIZE = 512
_HUGE_PAGE_BYTES = 2 << 20
_BATCHES_PER_AGGREGATION = 8
_GRADIENT_BLOCKS = 64


class Lexicon(NamedTuple):
    """The frequent `words` as sorted hashes, their `counts` and `slots`, and each slot's `mass`."""

    words: np.ndarray
    counts: np.ndarray
    slots: np.ndarray
    mass: np.ndarray


class _ChoiceBatch(NamedTuple):
    """Inputs and targets of one softmax level (class or slot) for a batch of tokens.

    Attributes:
        stretch: Slice of the token array that this batch covers.
        rows: Weight row index for each template and token.
        softmax: Row index into the `_build_priors` matrix for each token.
        taken: Observed class, or slot within the class, for each token.
    """

    stretch: slice
    rows: np.ndarray
    softmax: np.ndarray
    taken: np.ndarray


@dataclass(frozen=True)
class MaxEntModel:
    """A fitted model. The full `vocabulary` (`word`, `occurrences`) remains a DataFrame."""

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    lexicon: Lexicon
    weights: np.ndarray


def fit_maxent(
    docs: DataFrame, steps: int = 4, hash_bits: int = 15, lexicon_words: int = 1 << 19
) -> MaxEntModel:
    """Fit a model on the full `text` of every document, in one epoch of `steps` gradient steps.

    Texts are split on ASCII whitespace, ASCII-lowercased and hashed to 64-bit tokens, followed by
    one end-of-text token. Null texts are treated as empty, and rows are not deduplicated. The
    broadcast model holds 2^`hash_bits` weight rows and at most `lexicon_words` counts. All token
    hashes are stored in a scratch table until fitting completes.
    """
    vocabulary_path = scratch_folder(docs.sparkSession, "vocabulary")
    with interim_scratch():
        tokenized = _materialize_tokens(docs, max(steps, 1))
        counts = tokenized.select("tokens").mapInArrow(
            _count_tokens, "word BIGINT, occurrences BIGINT"
        )
        counts = counts.groupBy("word").agg(
            *alias_columns(occurrences="sum(occurrences)")
        )
        vocabulary = overwrite(counts, vocabulary_path)
        lexicon = _build_lexicon(vocabulary, lexicon_words)
        weights = _train_weights(tokenized, _prune_lexicon(lexicon), steps, hash_bits)
    n_tokens, n_distinct = vocabulary.selectExpr(
        "coalesce(sum(occurrences), 0)", "count(*)"
    ).first()
    return MaxEntModel(vocabulary, n_tokens, n_distinct, lexicon, weights)


def score_documents(docs: DataFrame, model: MaxEntModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each document.

    `score` is the log10 probability of the full text under the model, and `base_score` is the same
    under an add-one smoothed unigram baseline. Counts for words outside the lexicon come from a
    join with the vocabulary.

    A null or empty text consists of just the end-of-text token. Out-of-vocabulary words have a
    count of 0, as do all words if the model was fitted on no rows. Every row is returned regardless
    of its `doc_id`. Other input columns are ignored.
    """
    model_broadcast = _broadcast_model(docs, model.lexicon, model.weights)

    def make_scorer() -> BatchFunction:
        lexicon, weights = _load_broadcast_model(model_broadcast)
        return lambda texts: _score_batch(texts, lexicon, weights)

    schema = "n_tokens BIGINT, log_counts DOUBLE, log_rest DOUBLE, rare ARRAY<BIGINT>"
    scored = with_computed_columns(
        docs.select("doc_id", "text"), sanitize_text(), schema, make_scorer
    )
    scored = scored.drop("text").withColumn("row", F.monotonically_increasing_id())
    scored = materialize(scored, "partial-scores")

    rare_counts = join_lookup(
        scored.selectExpr("row", "explode(rare) AS word"), model.vocabulary, ["word"]
    )
    rare_counts = rare_counts.groupBy("row").agg(
        *alias_columns(known="count(*)", logs="sum(log10(occurrences + 1))")
    )
    total_mass = model.train_tokens + model.distinct_tokens + 1
    return scored.join(rare_counts, "row", "left").selectExpr(
        "doc_id",
        "n_tokens",
        "n_tokens - size(rare) + coalesce(known, 0) AS n_known",
        f"log_counts + coalesce(logs, 0) - n_tokens * log10({total_mass}) AS base_score",
        "log_counts + coalesce(logs, 0) + log_rest AS score",
    )


def _train_weights(
    texts: DataFrame, lexicon: Lexicon, steps: int, hash_bits: int
) -> np.ndarray:
    weights = np.zeros((1 << hash_bits, _SOFTMAX_WIDTH), np.float32)
    curvature = np.full_like(weights, _DAMPING)
    for step in range(steps):
        model_broadcast = _broadcast_model(texts, lexicon, weights)
        shard = texts.filter(F.col("portion") == step)
        observed, sampled = _count_features(shard, model_broadcast, weights.shape)
        curvature += (observed + sampled) / 2
        weights = (weights + _LEARNING_RATE * (observed - sampled) / curvature).clip(
            -_MAX_WEIGHT, _MAX_WEIGHT
        )
        model_broadcast.destroy()
    return weights


def _broadcast_model(
    docs: DataFrame, lexicon: Lexicon, weights: np.ndarray
) -> Broadcast:
    """Broadcast a model, quantized to int16 because fetching weight rows dominates task time."""
    quantized = np.rint(weights / _WEIGHT_UNIT).astype(np.int16)
    return docs.sparkSession.sparkContext.broadcast((tuple(lexicon), quantized))


def _load_broadcast_model(model_broadcast: Broadcast) -> tuple[Lexicon, np.ndarray]:
    """Load a broadcast model, aligning its weights to span the fewest cache lines and pages."""
    lexicon, weights = model_broadcast.value
    buffer = np.empty(weights.nbytes + _HUGE_PAGE_BYTES, np.uint8)
    aligned = np.ndarray(
        weights.shape, weights.dtype, buffer, -buffer.ctypes.data % _HUGE_PAGE_BYTES
    )
    aligned[:] = weights
    return Lexicon(*lexicon), aligned


def _tokenize(texts: pa.Array) -> HashedWords:
    words = hash_words(texts)
    indices = np.insert(
        words.indices, lengths_to_offsets(words.lengths)[1:], len(words.hashes)
    )
    return HashedWords(
        np.append(words.hashes, _END_OF_TEXT), indices, words.lengths + 1
    )


def _materialize_tokens(docs: DataFrame, n_shards: int) -> DataFrame:
    """Materialize each text's random `seed` and hashed `tokens`, partitioned by `portion`."""
    seeded = docs.select("text", F.xxhash64("doc_id").alias("seed"))
    tokenized = with_computed_columns(
        seeded, sanitize_text(), "tokens BINARY", lambda: _serialize_tokens
    )
    tokenized = tokenized.select(
        "seed", "tokens", F.pmod("seed", F.lit(n_shards)).alias("portion")
    )
    tokens_path = scratch_folder(docs.sparkSession, "tokens")
    tokenized.write.mode("overwrite").partitionBy("portion").parquet(tokens_path)
    return docs.sparkSession.read.schema(tokenized.schema).parquet(tokens_path)


def _serialize_tokens(texts: pa.Array) -> list[pa.Array]:
    tokens = _tokenize(texts)
    hashes = tokens.hashes.take(tokens.indices)
    buffers = map(
        pa.py_buffer, (lengths_to_offsets(tokens.lengths) * hashes.itemsize, hashes)
    )
    return [pa.Array.from_buffers(pa.large_binary(), len(texts), [None, *buffers])]


def _deserialize_tokens(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token hashes and the number of tokens in each text."""
    hashes = np.frombuffer(b"".join(tokens.to_numpy(zero_copy_only=False)), np.uint64)
    return hashes, pc.binary_length(tokens).to_numpy() // hashes.itemsize


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = (
        _deserialize_tokens(batch["tokens"])[0] for batch in split_batches(batches)
    )
    for hash_arrays in batched(hashes, _BATCHES_PER_AGGREGATION):
        words, counts = np.unique(np.concatenate(hash_arrays), return_counts=True)
        yield pa.record_batch({"word": words.view(np.int64), "occurrences": counts})


def _build_lexicon(vocabulary: DataFrame, max_words: int) -> Lexicon:
    top_words = select_most_frequent(vocabulary, F.lit(1), max_words).toArrow()
    top_words = top_words.sort_by(
        [("occurrences", "descending"), ("word", "ascending")]
    )
    words = top_words["word"].to_numpy()
    counts = top_words["occurrences"].to_numpy()
    slots = _DEDICATED_SLOTS + words % _SHARED_SLOTS

    # Reserve a mass of one in each shared slot for out-of-vocabulary words.
    mass = np.concatenate([np.zeros(_DEDICATED_SLOTS), np.ones(_SHARED_SLOTS)])
    by_bucket = vocabulary.groupBy(F.pmod("word", F.lit(_SHARED_SLOTS)))
    for bucket, total in by_bucket.agg(F.expr("sum(occurrences + 1)")).collect():
        mass[_DEDICATED_SLOTS + bucket] += total
    dedicated = np.arange(min(len(words), _DEDICATED_SLOTS))
    np.subtract.at(mass, slots[dedicated], counts[dedicated] + 1)
    slots[dedicated], mass[dedicated] = dedicated, counts[dedicated] + 1
    order = np.argsort(words)
    return Lexicon(words[order], counts[order], slots[order].astype(np.int16), mass)


def _prune_lexicon(lexicon: Lexicon) -> Lexicon:
    """Keep only words with a dedicated slot. Shared slots can be derived from the word hash."""
    is_dedicated = lexicon.slots < _DEDICATED_SLOTS
    return Lexicon(
        lexicon.words[is_dedicated],
        lexicon.counts[is_dedicated],
        lexicon.slots[is_dedicated],
        lexicon.mass,
    )


def _lookup_slots(hashes: np.ndarray, lexicon: Lexicon) -> np.ndarray:
    words = hashes.view(np.int64)
    pruned = _prune_lexicon(lexicon)
    dedicated_slots = pc.take(pruned.slots, pc.index_in(words, pa.array(pruned.words)))
    return pc.coalesce(
        dedicated_slots, _DEDICATED_SLOTS + words % _SHARED_SLOTS
    ).to_numpy()


def _lookup_counts(hashes: np.ndarray, lexicon: Lexicon) -> np.ndarray:
    """Return each word's count, or 0 if it is not in the lexicon."""
    words = hashes.view(np.int64)
    counts = np.zeros_like(words)
    if len(lexicon.words):
        order = np.argsort(words)
        indices = np.searchsorted(lexicon.words, words[order]) % len(lexicon.words)
        in_lexicon = lexicon.words[indices] == words[order]
        counts[order[in_lexicon]] = lexicon.counts[indices[in_lexicon]]
    return counts


def _token_positions(lengths: np.ndarray) -> np.ndarray:
    text_starts = np.repeat(lengths_to_offsets(lengths)[:-1], lengths)
    return np.arange(len(text_starts)) - text_starts


def _build_priors(lexicon: Lexicon) -> np.ndarray:
    """Build the prior matrix: one row of slot masses per class, then a row of class masses."""
    slot_masses = lexicon.mass.astype(np.float32).reshape(
        _SOFTMAX_WIDTH, _SOFTMAX_WIDTH
    )
    return np.vstack([slot_masses, slot_masses.sum(axis=1)])


def _iter_choice_batches(
    hashes: np.ndarray, positions: np.ndarray, slots: np.ndarray, hash_mask: int
) -> Iterator[_ChoiceBatch]:
    """Yield the class-level and then the slot-level choices for each batch of tokens."""
    lags = {lag for template in _FEATURE_TEMPLATES for lag in template}
    history = {lag: np.roll(hashes, lag) * (positions >= lag) for lag in lags}

    for start in range(0, len(hashes), _TOKEN_BATCH_SIZE):
        token_slice = slice(start, start + _TOKEN_BATCH_SIZE)
        classes, slots_in_class = np.divmod(slots[token_slice], _SOFTMAX_WIDTH)
        features = np.empty((len(_FEATURE_TEMPLATES), len(classes)), np.uint64)
        for i, template in enumerate(_FEATURE_TEMPLATES):
            features[i] = i + 1
            for lag in template:
                features[i] = mix_hashes(features[i] + history[lag][token_slice])
        slot_features = mix_hashes(features + classes.view(np.uint64))
        class_prior_rows = np.full_like(classes, _SOFTMAX_WIDTH)
        yield _ChoiceBatch(
            token_slice, features.view(np.int64) & hash_mask, class_prior_rows, classes
        )
        yield _ChoiceBatch(
            token_slice,
            slot_features.view(np.int64) & hash_mask,
            classes,
            slots_in_class,
        )


def _iter_unnormalized_probs(
    choices: _ChoiceBatch, priors: np.ndarray, weights: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the slice and unnormalized probabilities of each sub-batch of `choices`."""
    for start in range(0, len(choices.taken), _SOFTMAX_BATCH_SIZE):
        batch_slice = slice(start, start + _SOFTMAX_BATCH_SIZE)
        quantized_logits = weights.take(choices.rows[0, batch_slice], axis=0)
        for template_rows in choices.rows[1:, batch_slice]:
            quantized_logits += weights.take(template_rows, axis=0)
        probs = quantized_logits.astype(np.float32)
        probs *= _WEIGHT_UNIT
        np.exp(probs, out=probs)
        probs *= priors.take(choices.softmax[batch_slice], axis=0)
        yield batch_slice, probs


def _score_batch(texts: pa.Array, lexicon: Lexicon, weights: np.ndarray) -> list:
    """Compute partial scores for each text.

    Returns the token count, the summed log counts of in-lexicon words, the sum of all other log
    factors, and the hashes of words outside the lexicon.
    """
    tokens = _tokenize(texts)
    priors = _build_priors(lexicon)
    word_arrays = (
        tokens.hashes,
        _lookup_slots(tokens.hashes, lexicon),
        _lookup_counts(tokens.hashes, lexicon),
    )
    hashes, slots, counts = (array.take(tokens.indices) for array in word_arrays)
    prob_factors = 1 / lexicon.mass[slots]
    for choices in _iter_choice_batches(
        hashes, _token_positions(tokens.lengths), slots, len(weights) - 1
    ):
        for batch_slice, probs in _iter_unnormalized_probs(choices, priors, weights):
            target_probs = probs.take(
                np.arange(0, probs.size, _SOFTMAX_WIDTH) + choices.taken[batch_slice]
            )
            prob_factors[choices.stretch][batch_slice] *= target_probs / np.einsum(
                "ij->i", probs
            )
    starts = lengths_to_offsets(tokens.lengths)[:-1]
    is_rare = counts == 0
    rare_words = pa.ListArray.from_arrays(
        lengths_to_offsets(np.add.reduceat(is_rare, starts, dtype=np.int64)),
        hashes[is_rare].view(np.int64),
    )
    log_counts, log_rest = (
        np.add.reduceat(np.log10(x), starts) for x in (counts + 1, prob_factors)
    )
    return [tokens.lengths, log_counts, log_rest, rare_words]


def _count_features(
    texts: DataFrame, model_broadcast: Broadcast, shape: tuple[int, int]
) -> np.ndarray:
    """Return the observed and sampled feature counts over `texts` for each weight."""
    n_weights = shape[0] * shape[1]

    def compress_blocks(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
        payloads = [
            pa.compress(block, "zstd", asbytes=True) for block in blocks.values()
        ]
        columns = [pa.array(list(blocks), pa.int32()), pa.array(payloads, pa.binary())]
        return pa.record_batch(columns, ["block", "counts"])

    def decompress_block(payload: bytes, dtype: type) -> np.ndarray:
        n_bytes = 2 * n_weights // _GRADIENT_BLOCKS * np.dtype(dtype).itemsize
        return np.frombuffer(pa.decompress(payload, n_bytes, "zstd"), dtype)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, weights = _load_broadcast_model(model_broadcast)
        totals = np.zeros((2, n_weights), np.uint32)
        for batch in split_batches(batches):
            for total, indices in zip(
                totals, _active_feature_indices(batch, lexicon, weights)
            ):
                # Sort for sequential memory access, avoiding a cache miss per index.
                indices.sort()
                np.add.at(total, indices, np.uint32(1))
        yield compress_blocks(dict(enumerate(totals.reshape(_GRADIENT_BLOCKS, -1))))

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(np.int64)
        for batch in batches:
            for block_id, payload in zip(batch["block"].to_pylist(), batch["counts"]):
                totals[block_id] += decompress_block(payload.as_py(), np.uint32)
        yield compress_blocks(
            {block_id: total.astype(np.float32) for block_id, total in totals.items()}
        )

    schema = "block INT, counts BINARY"
    blocks = (
        texts.mapInArrow(count_partition, schema)
        .repartition("block")
        .mapInArrow(merge_counts, schema)
    )
    counts = np.zeros((2, *shape), np.float32)
    for block_id, payload in blocks.collect():
        counts.reshape(_GRADIENT_BLOCKS, -1)[block_id] = decompress_block(
            payload, np.float32
        )
    return counts


def _active_feature_indices(
    texts: pa.RecordBatch, lexicon: Lexicon, weights: np.ndarray
) -> list[np.ndarray]:
    """Return flat indices into `weights` for the observed features and for the sampled features."""
    hashes, lengths = _deserialize_tokens(texts["tokens"])
    positions = _token_positions(lengths)
    priors = _build_priors(lexicon)
    is_trained = weights.any()
    random_bits = mix_hashes(
        (np.repeat(texts["seed"].to_numpy(), lengths) + positions).view(np.uint64)
    )
    cumulative_priors = priors.cumsum(axis=1)
    index_dtype = np.min_scalar_type(weights.size)
    feature_indices = [], []
    for choices in _iter_choice_batches(
        hashes, positions, _lookup_slots(hashes, lexicon), len(weights) - 1
    ):
        if is_trained:
            cumulative = _cumulative_unnormalized_probs(choices, priors, weights)
        else:
            cumulative = cumulative_priors.take(choices.softmax, axis=0).T
        random_bits[choices.stretch] = mix_hashes(random_bits[choices.stretch])
        sampled = _sample_categorical(cumulative, random_bits[choices.stretch])
        row_starts = choices.rows.astype(index_dtype) * _SOFTMAX_WIDTH
        for index_arrays, choice in zip(feature_indices, (choices.taken, sampled)):
            index_arrays.append((row_starts + choice.astype(index_dtype)).ravel())
    return [np.concatenate(index_arrays) for index_arrays in feature_indices]


def _cumulative_unnormalized_probs(
    choices: _ChoiceBatch, priors: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return cumulative unnormalized probabilities, with one column per token.

    Vectorized row additions are several times faster than `cumsum`, which adds element by element.
    """
    # Pad the rows, since a power-of-two stride would cause cache conflict misses.
    n_tokens = len(choices.taken)
    cumulative = np.empty((_SOFTMAX_WIDTH, n_tokens + 16), np.float32)[:, :n_tokens]
    for batch_slice, probs in _iter_unnormalized_probs(choices, priors, weights):
        cumulative[:, batch_slice] = probs.T
    for previous_row, row in pairwise(cumulative):
        row += previous_row
    return cumulative


def _sample_categorical(cumulative: np.ndarray, random_bits: np.ndarray) -> np.ndarray:
    """Sample one category per column of `cumulative` by inverse CDF, given 64 random bits each."""
    uniform = (random_bits >> np.uint64(40)).astype(np.float32) / (1 << 24)
    return (
        (cumulative <= uniform * cumulative[-1])
        .view(np.uint8)
        .sum(axis=0, dtype=np.uint8)
    )
