"""Quality filters with adaptive thresholds per language and source, using native DataFrame APIs.

Metrics are computed per document and aggregated into KLL quantile sketches by language and source.
The quartiles of each sketch define that group's outlier fences. Unlike a fixed percentile cutoff,
these fences drop nothing from a group that has no outliers.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialmart.llm.corpus import sanitize_text
from socialmart.operators.frames import (
    with_pushdown_barrier,
    join_lookup,
    alias_columns,
)
from socialmart.workspace import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_WORDS = 5
_MIN_WORDS = 10
_MAX_REPEAT_PERCENT = 20
_SKETCH_SIZE = 2048


class _Rule(NamedTuple):
    """A metric expression, a minimum IQR for low-variance groups, and which bounds to enforce."""

    measure: str
    least_spread: float
    too_low: bool = False
    too_high: bool = True


_RULES = {
    "length": _Rule("ln(n_words)", 1.0, too_low=True, too_high=False),
    "word_length": _Rule("try_divide(word_chars, n_words)", 0.75, too_low=True),
    "symbols": _Rule("try_divide(n_symbols, n_words)", 0.04),
    # Smooth the denominator so that one duplicate line does not make a short text an outlier.
    "duplicate_lines": _Rule("n_dup_lines / (n_lines + 3)", 0.1),
    # Unlike the plain type-token ratio, the log ratio barely decreases with document length.
    "variety": _Rule(
        "try_divide(ln(n_distinct), ln(n_words))", 0.06, too_low=True, too_high=False
    ),
    "repetition": _Rule("try_divide(n_repeat_words, n_words)", 0.06),
}


def evaluate_quality(
    docs: DataFrame, fence: float = 3.0, min_group_size: int = 30
) -> DataFrame:
    """Return one row per document with its metrics, `base_failed`, `failed_rules` and `kept`.

    A document fails the base checks if it has fewer than ten words or over 20% of its words are in
    repeated n-grams. The remaining documents determine the thresholds for their `lang` and
    `source`: `fence` times the interquartile range (IQR) below Q1 or above Q3. Groups smaller than
    `min_group_size` fall back to the language-level thresholds.

    Null or empty text has no words and fails. A null language or source forms its own group.
    Thresholds are inclusive. Every row is returned and counted, regardless of its `doc_id`.
    Other input columns are ignored.
    """
    metrics = materialize(compute_document_metrics(docs), "quality-measures")
    sketches = materialize(build_quality_sketches(metrics), "quality-sketches")
    thresholds = materialize(
        compute_adaptive_thresholds(sketches, fence, min_group_size),
        "quality-thresholds",
    )
    return apply_thresholds(metrics, thresholds)


def compute_document_metrics(docs: DataFrame) -> DataFrame:
    """Return each document's `doc_id`, `lang` and `source`, with metrics over its full text."""
    texts = docs.select("doc_id", "lang", "source", sanitize_text().alias("text"))
    tokenized = with_pushdown_barrier(
        texts,
        words=F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0),
        lines=F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD_PATTERN)),
        n_symbols=F.regexp_count("text", F.lit(_SYMBOL_PATTERN)).cast("long"),
    )
    counts = _with_repeated_starts(tokenized).selectExpr(
        "doc_id",
        "lang",
        "source",
        "bigint(size(words)) AS n_words",
        "bigint(size(array_distinct(words))) AS n_distinct",
        "bigint(length(concat_ws('', words))) AS word_chars",
        "n_symbols",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        f"""aggregate(
            transform(starts, (start, at) -> least(start - get(starts, at - 1), {_WINDOW_WORDS})),
            0L,
            (total, words) -> total + words
        ) AS n_repeat_words""",
    )
    base_failed_sql = f"n_words < {_MIN_WORDS} OR 100 * n_repeat_words > {_MAX_REPEAT_PERCENT} * n_words"
    return counts.withColumn("base_failed", F.expr(base_failed_sql))


def build_quality_sketches(metrics: DataFrame) -> DataFrame:
    """Aggregate a `documents` count and one KLL sketch per rule, by `lang` and `source`.

    Sketches from multiple batches can be stored and unioned before computing thresholds.
    """
    sketch_aggs = {
        name: F.kll_sketch_agg_double(F.expr(rule.measure), _SKETCH_SIZE)
        for name, rule in _RULES.items()
    }
    grouped = metrics.filter("NOT base_failed").groupBy("lang", "source")
    return grouped.agg(*alias_columns(documents="count(*)", **sketch_aggs))


def compute_adaptive_thresholds(
    sketches: DataFrame, fence: float = 3.0, min_group_size: int = 30
) -> DataFrame:
    """Return each rule's `low` and `high` threshold for every `lang` and `source` with sketches."""
    by_source = _compute_fences(sketches, ["lang", "source"], fence).withColumn(
        "key", F.struct("lang")
    )
    by_language = _compute_fences(sketches, ["lang"], fence)
    by_language = by_language.selectExpr("struct(lang) AS key", "fences AS fallback")
    thresholds = join_lookup(by_source, by_language, ["key"]).selectExpr(
        "lang",
        "source",
        f"if(documents >= {min_group_size}, fences, fallback) AS fences",
    )
    return thresholds.select("lang", "source", "fences.*")


def apply_thresholds(metrics: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add `failed_rules` and `kept` to document metrics. Groups without thresholds fail no rule."""
    join_key = F.struct("lang", "source").alias("key")
    fences = thresholds.select(join_key, *_RULES)
    joined = join_lookup(metrics.select("*", join_key), fences, ["key"], "left")
    failures = [
        F.expr(
            f"if({rule.measure} NOT BETWEEN {name}.low AND {name}.high, '{name}', NULL)"
        )
        for name, rule in _RULES.items()
    ]
    failed_rules = F.array_compact(F.array(failures))
    evaluated = joined.select(
        *metrics.columns, *alias_columns(failed_rules=failed_rules)
    )
    return evaluated.withColumn(
        "kept", F.expr("NOT base_failed AND size(failed_rules) = 0")
    )


def _with_repeated_starts(tokenized: DataFrame) -> DataFrame:
    """Add `starts`, the ascending start positions of the repeated n-grams in `words`.

    Sorting makes duplicate n-grams adjacent. The sort is skipped if all n-gram hashes are distinct.
    """
    ngram_sql = ", ".join(f"words[at + {offset}]" for offset in range(_WINDOW_WORDS))
    positions_sql = f"sequence(0, size(words) - {_WINDOW_WORDS})"
    sorted_ngrams_sql = f"""CASE
        WHEN size(words) <= {_WINDOW_WORDS} THEN array()
        WHEN size(array_distinct(transform({positions_sql}, at -> xxhash64({ngram_sql}))))
            > size(words) - {_WINDOW_WORDS} THEN array()
        ELSE sort_array(
            transform({positions_sql}, at -> struct(concat_ws(' ', {ngram_sql}) AS text, at AS start))
        )
    END"""
    repeated_sql = """filter(
        windows,
        (it, at) -> it.text IN (get(windows, at - 1).text, get(windows, at + 1).text)
    )"""
    with_ngrams = with_pushdown_barrier(tokenized, windows=sorted_ngrams_sql)
    return with_pushdown_barrier(
        with_ngrams, starts=f"sort_array({repeated_sql}.start)"
    )


def _compute_fences(
    sketches: DataFrame, group_keys: list[str], fence: float
) -> DataFrame:
    merge_aggs = {name: F.kll_merge_agg_double(name, _SKETCH_SIZE) for name in _RULES}
    merged = sketches.groupBy(*group_keys).agg(
        *alias_columns(documents="sum(documents)", **merge_aggs)
    )
    fences = []
    for name, rule in _RULES.items():
        q1, q3 = (
            F.kll_sketch_get_quantile_double(name, F.lit(rank)) for rank in (0.25, 0.75)
        )
        margin = fence * F.greatest(q3 - q1, F.lit(rule.least_spread))
        low = q1 - margin if rule.too_low else F.lit(float("-inf"))
        high = q3 + margin if rule.too_high else F.lit(float("inf"))
        fences.append(F.struct(*alias_columns(low=low, high=high)).alias(name))
    return merged.select(*group_keys, "documents", F.struct(*fences).alias("fences"))
