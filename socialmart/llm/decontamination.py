"""Detect benchmark contamination with a prefix-filtered set join in native DataFrame operations.

Each window of a benchmark item is represented as a set of word shingles. A document that contains
the window contains all of its shingles, so with shingles ordered by corpus frequency, the prefix
filter only needs to join on the rarest one. That shingle's position determines the candidate start
position. Out-of-bounds candidates are dropped, and the rest are verified by exact word match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialmart.llm.bounded import apply_bloom_filter
from socialmart.llm.corpus import (
    ascii_lower,
    join_annotations,
    document_key,
    ngram_text,
    sanitize_text,
    word_ngrams,
)
from socialmart.operators.frames import (
    with_pushdown_barrier,
    join_lookup,
    alias_columns,
)
from socialmart.workspace import materialize

# Word characters are ASCII letters, ASCII digits and all non-ASCII characters.
_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 13,
    shingle_size: int = 4,
    min_percent: int = 5,
) -> DataFrame:
    """Annotate each document with the overlap of its `text` and `benchmark` (`item_id`, `text`).

    A window is `window_size` consecutive words of an item, or the entire item if it is shorter.
    Matching is ASCII case-insensitive. Adds `n_words`, `n_hit` (words covered by any matching
    window), `item_ids` (matching items, sorted as strings) and `contaminated` (true if at least
    one word and at least `min_percent` percent of all words match).

    Null or empty text in either table has no words. Items with a null id count towards `n_hit` but
    are omitted from `item_ids`, and duplicate items are listed once. All rows are preserved and
    evaluated on their own full text, even if `doc_id` is null or duplicated. Existing columns with
    the same names as the output columns are overwritten.
    """
    windows = materialize(
        _build_benchmark_windows(benchmark, window_size, shingle_size),
        "benchmark-windows",
    )
    distinct_windows = windows.drop("item_id").dropDuplicates(["window"])
    window_shingles = distinct_windows.selectExpr(
        "window", "length", "width", "posexplode(shingles) (offset, shingle)"
    )
    window_shingles = materialize(window_shingles, "benchmark-shingles")
    shingle_matches = materialize(
        _find_shingle_matches(docs, window_shingles), "shingle-sightings"
    )
    window_matches = materialize(
        _find_window_matches(shingle_matches, window_shingles), "window-occurrences"
    )

    annotated = docs.withColumn(
        "n_words", F.regexp_count(sanitize_text(), F.lit(_WORD_PATTERN)).cast("long")
    )
    annotated = join_annotations(
        annotated, document_key(), _aggregate_hits(window_matches, windows)
    ).fillna({"n_hit": 0})
    return annotated.withColumns(
        {
            "item_ids": F.coalesce("item_ids", F.array()),
            "contaminated": F.expr(
                f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words"
            ),
        }
    )


def _tokenize() -> Column:
    return F.regexp_extract_all(ascii_lower(sanitize_text()), F.lit(_WORD_PATTERN), 0)


def _build_benchmark_windows(
    benchmark: DataFrame, window_size: int, shingle_size: int
) -> DataFrame:
    """Return each item's windows, with their `length` in words and `shingles` of `width` words."""
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    items = with_pushdown_barrier(items, words=_tokenize()).select(
        "item_id",
        *alias_columns(length=f"least(size(words), {window_size})"),
        F.explode(word_ngrams("words", window_size)).alias("run"),
    )
    words = F.array_compact(
        F.array(*(F.col("run")[str(i)] for i in range(window_size)))
    )
    windows = with_pushdown_barrier(
        items, words=words, width=f"least(length, {shingle_size})"
    )
    return windows.filter("size(words) = length").selectExpr(
        "item_id",
        "unhex(sha2(array_join(words, ' '), 256)) AS window",
        "length",
        "width",
        "transform(sequence(1, length - width + 1), at -> array_join(slice(words, at, width), ' '))"
        " AS shingles",
    )


def _find_shingle_matches(docs: DataFrame, window_shingles: DataFrame) -> DataFrame:
    """Return every `position` at which a benchmark shingle occurs in a document."""
    widths = [
        row.width for row in window_shingles.select("width").distinct().collect()
    ] or [1]
    tokenized = with_pushdown_barrier(
        docs.select("doc_id", "text"), document=document_key(), words=_tokenize()
    )
    ngrams = tokenized.select(
        "document",
        F.size("words").alias("n_words"),
        F.posexplode(word_ngrams("words", max(widths))).alias("position", "run"),
    )
    shingle = F.explode(F.array(*(ngram_text("run", width) for width in widths))).alias(
        "shingle"
    )
    doc_shingles = ngrams.select("document", "n_words", "position", shingle)
    shingle_lookup = window_shingles.select("shingle").distinct()
    return join_lookup(
        apply_bloom_filter(doc_shingles, window_shingles, "shingle"),
        shingle_lookup,
        ["shingle"],
    ).distinct()


def _find_window_matches(
    shingle_matches: DataFrame, window_shingles: DataFrame
) -> DataFrame:
    """Return the `start` and `length` of every occurrence of a `window` in a `document`."""
    frequencies = shingle_matches.groupBy("shingle").agg(
        *alias_columns(frequency="count(*)")
    )
    with_frequency = join_lookup(
        window_shingles, frequencies, ["shingle"], "left"
    ).fillna({"frequency": 0})
    # Consecutive non-overlapping shingles, plus the last shingle, cover every word of a window.
    cover_condition = "offset % width = 0 OR offset = length - width"
    prefixes = with_frequency.groupBy("window", "length").agg(
        *alias_columns(
            rarest="min(struct(frequency, shingle, offset))",
            cover=f"collect_list(struct(offset, shingle)) FILTER (WHERE {cover_condition})",
        )
    )
    prefixes = prefixes.select("window", "length", "cover", "rarest.*").filter(
        "frequency > 0"
    )

    candidates = join_lookup(shingle_matches, prefixes, ["shingle"])
    candidates = candidates.withColumn("start", F.expr("position - offset"))
    candidates = candidates.filter(
        "length <= n_words AND start BETWEEN 0 AND n_words - length"
    )
    required_shingles = candidates.selectExpr(
        "document", "window", "start", "length", "size(cover) AS parts", "inline(cover)"
    ).withColumn("position", F.expr("start + offset"))
    verified_shingles = required_shingles.join(
        shingle_matches, ["document", "position", "shingle"], "left_semi"
    )
    match_counts = verified_shingles.groupBy(
        "document", "window", "start", "length", "parts"
    ).count()
    return match_counts.filter("count = parts").drop("count", "parts")


def _aggregate_hits(window_matches: DataFrame, windows: DataFrame) -> DataFrame:
    """Compute `n_hit` and `item_ids` for each `document` with at least one matching window."""
    covered_words_expr = """
        aggregate(
            sort_array(collect_set(struct(start, start + length AS stop))),
            struct(0L AS words, 0 AS reached),
            (so_far, it) -> struct(
                so_far.words + greatest(it.stop - greatest(it.start, so_far.reached), 0) AS words,
                greatest(it.stop, so_far.reached) AS reached
            )
        ).words"""
    hit_counts = window_matches.groupBy("document").agg(
        *alias_columns(n_hit=covered_words_expr)
    )
    matched_items = join_lookup(
        window_matches.select("document", "window").distinct(),
        windows.select("window", "item_id").distinct(),
        ["window"],
    )
    matched_items = matched_items.groupBy("document").agg(
        *alias_columns(item_ids="sort_array(collect_set(item_id))")
    )
    return hit_counts.join(matched_items, "document")
