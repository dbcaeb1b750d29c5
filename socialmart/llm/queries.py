"""Jobs that run each corpus operator on an input directory, with one compact row per input row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from socialmart.functions.literals import create_literal_df
from socialmart.llm.corpus import in_fold, read_table, resolve_tokenizer_path
from socialmart.llm.decontamination import find_contamination
from socialmart.llm.extraction import extract_main_text
from socialmart.llm.language import fit_language_classifier, identify_language
from socialmart.llm.maxent import fit_maxent, score_documents
from socialmart.llm.near_duplicates import group_near_duplicates
from socialmart.llm.personal_data import (
    DISCOVERED_KIND,
    SEED_REGEXES,
    find_personal_data,
)
from socialmart.llm.pieces import encode_pieces
from socialmart.llm.quality import evaluate_quality
from socialmart.llm.token_counts import count_tokens
from socialmart.llm.url_filter import extract_declared_links, filter_urls
from socialmart.operators.frames import alias_columns

PIECE_MODEL = "piece_bpe_32k.model"

# The crawl's URL policy.
URL_RULES = [
    {"host": "org", "path": "/", "verdict": "allow"},
    {"host": "example.org", "path": "/es/", "verdict": "block"},
    {"host": "example.org", "path": "/en/1", "verdict": "block"},
    {"host": "com", "path": "/fr/", "verdict": "allow"},
    {"host": "com", "path": "/de/", "verdict": "block"},
]


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = extract_main_text(read_table(spark, input_dir, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict every document's language, holding out a fifth of them to measure accuracy."""
    docs = read_table(spark, input_dir, "documents").withColumn(
        "held_out", in_fold(0, 5)
    )
    classifier = fit_language_classifier(docs.filter("NOT held_out"))
    return identify_language(docs, classifier).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and hash the matched item IDs."""
    docs, benchmark = (
        read_table(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def piece_round_trip(
    spark: SparkSession, input_dir: str, model: str = PIECE_MODEL
) -> DataFrame:
    """Round-trip every document through SentencePiece, and hash the token IDs and decoded text."""
    docs = read_table(spark, input_dir, "documents")
    return encode_pieces(docs, resolve_tokenizer_path(model), decode=True).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS ARRAY<STRING>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group near-duplicate documents and keep the first of each group."""
    return group_near_duplicates(read_table(spark, input_dir, "documents"))


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document with a language model trained on six of seven folds."""
    docs = read_table(spark, input_dir, "documents")
    held_out = in_fold(2, 7)
    model = fit_maxent(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check each document's quality metrics against the thresholds for its language and source."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = evaluate_quality(read_table(spark, input_dir, "documents"))
    return evaluated.select("doc_id", *metric_cols, "base_failed", "kept")


def personal_data_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest of the seed regex matches."""
    annotated = find_personal_data(read_table(spark, input_dir, "documents"))
    counts = {
        f"n_{kind}": F.size(_format_spans(kind)).cast("long") for kind in SEED_REGEXES
    }
    seed_spans = [_format_spans(kind) for kind in SEED_REGEXES]
    return annotated.select(
        "doc_id",
        *alias_columns(**counts),
        F.sha2(F.concat_ws(",", *seed_spans), 256).alias("base_sha256"),
        F.concat_ws(",", *seed_spans, _format_spans(DISCOVERED_KIND)).alias("spans"),
    )


def document_token_counts(
    spark: SparkSession,
    input_dir: str,
    tokenizer: str = "byte_bpe_50k.json",
    cache_dir: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length `limit`."""
    docs = read_table(spark, input_dir, "documents")
    with_counts = count_tokens(docs, resolve_tokenizer_path(tokenizer), cache_dir)
    return with_counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {limit} AS over_limit"
    )


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allow or block every page according to the URL policy, propagating blocks to aliases."""
    pages = read_table(spark, input_dir, "pages")
    rules = create_literal_df(
        spark, URL_RULES, "host STRING, path STRING, verdict STRING"
    )
    evaluated = filter_urls(pages, rules, extract_declared_links(pages))
    return evaluated.select(
        "page_id", "host", "path", "rule", "verdict", "blocked_alias"
    )


def _format_spans(kind: str) -> Column:
    matches = F.filter("spans", lambda span: span["kind"] == kind)
    return F.transform(
        matches, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )


CORPUS_JOBS = [
    page_texts,
    document_languages,
    benchmark_overlap,
    piece_round_trip,
    duplicate_groups,
    language_model_scores,
    quality_verdicts,
    personal_data_spans,
    document_token_counts,
    url_verdicts,
]
