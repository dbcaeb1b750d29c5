"""Corpus table readers and column expressions shared by the operators."""

import os
import string
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from socialmart.operators.frames import join_lookup

_JOIN_KEY = "_attached_by"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read all columns of the Parquet table `name` in `input_dir`."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str) -> Path:
    """Resolve a tokenizer file against `$TOKENIZER_DIR`, leaving absolute paths unchanged."""
    return Path(os.environ.get("TOKENIZER_DIR", "."), name)


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_ngrams(words_col: str, width: int) -> Column:
    """Build an array of n-gram structs, one starting at each element of `words_col`.

    Fields are named 0 to `width` - 1 and are null-padded past the end of the array. Exploding the
    structs has a constant cost per word, regardless of document length.
    """
    return F.arrays_zip(
        *(F.slice(words_col, start + 1, F.size(words_col)) for start in range(width))
    )


def ngram_text(ngram_col: str, width: int) -> Column:
    """Join the first `width` words of a `word_ngrams` struct with spaces; null if it has fewer."""
    parts = [
        part
        for index in range(width)
        for part in (F.lit(" "), F.col(ngram_col)[str(index)])
    ]
    return F.concat(*parts[1:])


def document_key() -> Column:
    """Build a composite key from `doc_id` and the text hash.

    The key distinguishes documents with null or reused IDs. Duplicate rows share the same key.
    """
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def join_annotations(
    df: DataFrame, key: Column, annotations_df: DataFrame
) -> DataFrame:
    """Left join `annotations_df` to `df`, matching its first column against `key`.

    Annotations replace existing columns of the same name. Skewed keys are split across tasks.
    """
    annotation_key, *annotation_cols = annotations_df.columns
    keyed_df = df.withColumn(_JOIN_KEY, key).drop(*annotation_cols)
    annotations_df = annotations_df.withColumnRenamed(annotation_key, _JOIN_KEY)
    return join_lookup(keyed_df, annotations_df, [_JOIN_KEY], "left").drop(_JOIN_KEY)


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` modulo `num_folds` is `fold`; false for null IDs."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)
