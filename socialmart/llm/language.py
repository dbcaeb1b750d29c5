"""Language identification by kernel ridge regression on a string kernel.

The blended-spectrum presence kernel counts the character n-grams, up to a maximum length, that two
texts share, normalised so that self-similarity is 1. The Nystrom approximation restricts each
language's one-vs-rest regression to a weighted sum of kernel values against a set of landmark
texts. Because the kernel is an inner product of presence vectors, the landmarks and their weights
reduce to a single matrix, so scoring a batch of texts takes one sparse matrix product.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialmart.llm.batches import (
    BatchFunction,
    lengths_to_offsets,
    sorted_distinct,
    with_computed_columns,
)
from socialmart.llm.bounded import apply_bloom_filter
from socialmart.llm.corpus import sanitize_text
from socialmart.operators.frames import join_lookup
from socialmart.operators.ranking import top_n_per_group
from socialmart.workspace import materialize

UNDETERMINED = "und"

_BUCKET_BITS = 20
_FITTING_TASKS = 8
_OVERSAMPLING_MARGIN = 30


@dataclass(frozen=True)
class LanguageClassifier:
    """Per-language `weights` for the landmarks' hashed `ngrams` (at most 2^20 features)."""

    languages: list[str]
    ngrams: np.ndarray
    weights: np.ndarray
    longest_ngram: int


def fit_language_classifier(
    labelled: DataFrame,
    rows_per_language: int = 1000,
    max_landmarks: int = 256,
    longest_ngram: int = 4,
    reg_param: float = 0.01,
) -> LanguageClassifier:
    """Fit a classifier on `text` and `lang`, with up to `rows_per_language` texts per language.

    Texts are deduplicated and sampled by hash, so the sample is independent of row order. Landmarks
    are selected round-robin across languages. Rows with a null language or no letters are ignored.
    Only the landmarks and a fixed number of landmark-by-landmark partial sums are collected to the
    driver.
    """
    sample = _sample_per_language(labelled, rows_per_language).repartition(
        _FITTING_TASKS
    )
    sample = with_computed_columns(
        sample,
        F.col("text"),
        "spectrum ARRAY<INT>",
        lambda: lambda texts: [
            [ngram_spectrum(text, longest_ngram) for text in texts.to_pylist()]
        ],
    )
    sample = materialize(sample.select("lang", "place", "spectrum"), "language-sample")
    languages = sorted(
        lang for (lang,) in sample.filter("place = 1").select("lang").collect()
    )
    if not languages:
        return LanguageClassifier(
            [], np.zeros(0, np.int32), np.zeros((0, 0)), longest_ngram
        )

    landmark_table = sample.orderBy("place", "lang").limit(max_landmarks).toArrow()
    landmarks = [spectrum.values.to_numpy() for spectrum in landmark_table["spectrum"]]
    gram, moments = np.hsplit(
        _build_normal_equations(sample, landmarks, languages), [len(landmarks)]
    )
    penalty = reg_param * presence_kernel(landmarks, landmarks)
    dual_coefficients = np.linalg.lstsq(gram + penalty, moments, rcond=1e-12)[0]

    ngrams = sorted_distinct(np.concatenate(landmarks))
    weights = np.zeros((len(ngrams), len(languages)))
    for landmark, coefficients in zip(landmarks, dual_coefficients):
        weights[np.searchsorted(ngrams, landmark)] += coefficients / np.sqrt(
            len(landmark)
        )
    return LanguageClassifier(
        languages, ngrams, weights.astype(np.float32), longest_ngram
    )


def identify_language(docs: DataFrame, classifier: LanguageClassifier) -> DataFrame:
    """Predict each document's language from its full `text`, adding `lang_pred` and `score`.

    The score is the regression output for the predicted language, clipped to [0, 1]. Text that is
    null or has no letters is labelled `und` with score 0, as is all text if the classifier has no
    languages. Ties resolve to the language that sorts first. All rows are preserved, including
    duplicates, and existing columns with the same names as the output columns are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (classifier.ngrams, classifier.weights)
    )
    labels = np.array([*classifier.languages, UNDETERMINED])
    longest_ngram = classifier.longest_ngram

    def make_predict_fn() -> BatchFunction:
        ngrams, weights = broadcast_model.value
        weights = np.pad(weights, [(0, 1), (0, 0)])
        bucket_to_row = np.full(1 << _BUCKET_BITS, len(ngrams), np.int32)
        bucket_to_row[ngrams] = np.arange(len(ngrams))

        def predict(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            texts = batch.to_pylist()
            label_indices = np.full(len(texts), -1)
            scores = np.zeros(len(texts))
            valid_indices = [
                i for i, text in enumerate(texts) if any(map(str.isalpha, text))
            ]
            if valid_indices and weights.size:
                spectra = [
                    ngram_spectrum(texts[i], longest_ngram) for i in valid_indices
                ]
                sizes = np.array([len(spectrum) for spectrum in spectra])
                ngram_weights = weights.take(
                    bucket_to_row.take(np.concatenate(spectra)), axis=0
                )
                outputs = (
                    np.add.reduceat(ngram_weights, lengths_to_offsets(sizes)[:-1])
                    / np.sqrt(sizes)[:, None]
                )
                label_indices[valid_indices], scores[valid_indices] = outputs.argmax(
                    axis=1
                ), outputs.max(axis=1)
            return labels[label_indices], scores.clip(0, 1)

        return predict

    return with_computed_columns(
        docs, sanitize_text(), "lang_pred STRING, score DOUBLE", make_predict_fn
    )


def ngram_spectrum(text: str, longest_ngram: int) -> np.ndarray:
    """Return the distinct hashed character n-grams of the lowercased, space-padded text."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    hashes = np.ones(len(code_points) + 1, np.uint32)
    ngrams = []
    for offset in range(longest_ngram):
        prefix_hashes = hashes[:-1]
        hashes = (
            (prefix_hashes ^ (prefix_hashes >> 15)) + code_points[offset:]
        ) * np.uint32(0x9E3779B1)
        ngrams.append(hashes)
    return sorted_distinct(np.concatenate(ngrams) >> (32 - _BUCKET_BITS)).view(np.int32)


def presence_kernel(
    spectra: Sequence[np.ndarray], landmarks: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the normalised number of n-grams that each spectrum shares with each landmark."""
    sizes = np.array([len(landmark) for landmark in landmarks])
    ngrams = np.concatenate(landmarks).astype(np.intp)
    offsets = lengths_to_offsets(sizes)[:-1]
    kernel = np.zeros((len(spectra), len(landmarks)))
    for row, spectrum in zip(kernel, spectra):
        presence_mask = np.zeros(1 << _BUCKET_BITS, bool)
        presence_mask[spectrum] = True
        overlap_counts = np.add.reduceat(
            presence_mask.take(ngrams), offsets, dtype=np.int32
        )
        row[:] = overlap_counts / np.sqrt(sizes * len(spectrum))
    return kernel


def _sample_per_language(labelled: DataFrame, sample_size: int) -> DataFrame:
    """Return the `sample_size` texts with the lowest hashes per language, ranked in `place`."""
    valid_texts = labelled.select("lang", sanitize_text().alias("text"))
    valid_texts = valid_texts.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    valid_texts = valid_texts.withColumn("draw", F.xxhash64("text"))
    hashes = materialize(valid_texts.select("lang", "draw").distinct(), "text-hashes")
    # Hashes are uniform, so prefilter each language to a small multiple of `sample_size` to sort.
    with_counts = join_lookup(hashes, hashes.groupBy("lang").count(), ["lang"])
    candidates = with_counts.filter(
        f"(draw / power(2, 64) + 0.5) * count <= {2 * sample_size + _OVERSAMPLING_MARGIN}"
    )
    sampled_hashes = materialize(
        top_n_per_group(candidates, ["lang"], "draw", sample_size), "language-draws"
    )
    sampled_texts = join_lookup(
        apply_bloom_filter(valid_texts, sampled_hashes, "draw"),
        sampled_hashes,
        ["lang", "draw"],
    )
    return sampled_texts.dropDuplicates(["lang", "place"])


def _build_normal_equations(
    sample: DataFrame, landmarks: list[np.ndarray], languages: list[str]
) -> np.ndarray:
    """Return [K'K | K'Y], where K is the sample-by-landmark kernel and Y the one-hot labels."""
    broadcast_landmarks = sample.sparkSession.sparkContext.broadcast(landmarks)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(
            (
                len(broadcast_landmarks.value),
                len(broadcast_landmarks.value) + len(languages),
            )
        )
        for batch in batches:
            spectra = [spectrum.values.to_numpy() for spectrum in batch["spectrum"]]
            kernel = presence_kernel(spectra, broadcast_landmarks.value)
            labels = np.equal.outer(batch["lang"].to_pylist(), languages)
            total += kernel.T @ np.hstack([kernel, labels])
        yield pa.record_batch({"total": [total.tobytes()]})

    partial_sums = (
        sample.coalesce(_FITTING_TASKS)
        .mapInArrow(aggregate_partition, "total BINARY")
        .collect()
    )
    broadcast_landmarks.destroy()
    return sum(np.frombuffer(row.total) for row in partial_sums).reshape(
        len(landmarks), -1
    )
