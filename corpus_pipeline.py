"""Corpus pipeline: language ID, near-deduplication, decontamination, PII redaction, tokenization.

Each stage takes `(spark, docs, sf_dir)`, processes the previous stage's full output, and is written
as Parquet to shared storage. All stages but the last preserve their input columns, including extra
columns with any name. Empty input produces empty output, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from socialmart.llm.corpus import read_table, resolve_tokenizer_path
from socialmart.llm.decontamination import find_contamination
from socialmart.llm.language import (
    UNDETERMINED,
    fit_language_classifier,
    identify_language,
)
from socialmart.llm.near_duplicates import group_near_duplicates
from socialmart.llm.personal_data import find_personal_data, redact_text
from socialmart.llm.pieces import encode_pieces
from socialmart.llm.queries import PIECE_MODEL
from socialmart.sources.sinks import overwrite
from socialmart.workspace import interim_scratch, scratch_folder

# A single word in a known language scores about 0.3; text in an unknown script scores below 0.1.
MIN_LANGUAGE_SCORE = 0.15


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents classified as one of the languages learned from the `lang` labels.

    Null texts and texts with no letters are dropped. Unlabeled documents are classified like any
    other. If no document has a label, no language is learned and the result is empty.
    """
    classified_df = identify_language(
        _pack_columns(docs), fit_language_classifier(docs)
    )
    known_df = classified_df.filter(
        f"lang_pred <> '{UNDETERMINED}' AND score >= {MIN_LANGUAGE_SCORE}"
    )
    return _unpack_columns(known_df, docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate group.

    Rows with the same ID and text are deduplicated to one. Texts with no words and rows with a
    null ID are never treated as near duplicates.
    """
    scratch_dir = scratch_folder(spark, "copies")
    with interim_scratch():
        duplicate_ids = overwrite(
            group_near_duplicates(docs).filter("NOT kept").select("doc_id"), scratch_dir
        )
    canonical_df = _pack_columns(docs).join(duplicate_ids, "doc_id", "left_anti")
    tiebreaker = F.col("rest").cast("string")
    dedup_window = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy(tiebreaker)
    ranked_df = canonical_df.withColumn("repeat", F.row_number().over(dedup_window))
    return _unpack_columns(ranked_df.filter("repeat = 1"), docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the text overlaps passages in the `benchmark` table.

    Each row is evaluated on its own text. Rows with null or empty text are kept.
    """
    flagged_df = find_contamination(
        _pack_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_columns(flagged_df.filter("NOT contaminated"), docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as `<EMAIL>` and update `n_chars` to match.

    No rows are dropped. Rows with no PII or with null text are unchanged.
    """
    redacted_df = find_personal_data(_pack_columns(docs)).withColumn(
        "text", redact_text()
    )
    n_chars = F.when(F.size("spans") > 0, F.length("text")).otherwise(
        F.col("rest.n_chars")
    )
    return _unpack_columns(
        redacted_df.withColumn("rest", F.col("rest").withField("n_chars", n_chars)),
        docs,
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document.

    Returns `doc_id`, `lang`, `source`, `token_ids`, `n_tokens` and `round_trips`, which is true if
    the IDs decode to the exact input text. Null text is treated as empty and yields no tokens.
    """
    return encode_pieces(
        docs, resolve_tokenizer_path(PIECE_MODEL), decode=True
    ).selectExpr(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "decoded = coalesce(text, '') AS round_trips",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii_redaction", redact_personal_data),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = scratch_folder(spark, name)
        with interim_scratch():
            docs = overwrite(stage(spark, docs, sf_dir), stage_dir)
    return docs


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Select the ID and text, packing non-text columns into `rest` to avoid name collisions."""
    return docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("rest"))


def _unpack_columns(packed_df: DataFrame, original_df: DataFrame) -> DataFrame:
    return packed_df.select(
        [
            name if name == "text" else F.col("rest")[name].alias(name)
            for name in original_df.columns
        ]
    )
