"""Personal data (PII) detection by bootstrapping context patterns, in plain DataFrame operations.

Email addresses, IP addresses, card numbers and phone numbers matched by regex are the seeds. Their
surrounding words form context patterns. A pattern is trusted when most of its occurrences in the
corpus are adjacent to known entities. Other candidate identifiers in that context then become known
entities, which can promote further patterns. For example, "reach me on" can reveal a handle that no
seed regex matches.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from socialmart.llm.bounded import apply_bloom_filter
from socialmart.llm.corpus import (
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

DISCOVERED_KIND = "identifier"

# Seed regexes by kind. Possessive quantifiers and lookbehinds don't change the matches, but keep
# matching linear and avoid stack overflows on very long runs of digits or letters.
SEED_REGEXES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Candidate identifiers: obfuscated email addresses, digit groups, or tokens containing a digit, an
# at sign or an underscore.
_CANDIDATE_REGEX = (
    r"(?<![\p{L}\w@.%+-])(?:"
    + "|".join(
        [
            r"[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
            r"[+(]?[0-9]++(?:[ ().-]{1,2}[0-9]++)++(?![\p{L}\w@])",
            r"(?=[\p{L}.%+-]*+[0-9@_])[@+]?[\p{L}\w]++(?:[@.%+-]++[\p{L}\w]++)*+",
        ]
    )
    + ")"
)
_PREFILTER_REGEX = r"[0-9@_\[(]"
_MIN_CANDIDATE_LENGTH = 6
_CONTEXT_WORD_REGEX = r"\p{L}+"
_CONTEXT_CHARS = 64
_BLOCK_CHARS = 256
# Confidence decays by this factor with each hop from the seeds.
_DECAY = 0.9


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for accepting patterns and identifiers during bootstrapping.

    A pattern requires at least `min_support` distinct known entities and a confidence of at least
    `min_confidence`. An identifier requires at least `min_share` of its mentions to occur in a single
    trusted pattern, so a date that follows "call me on" once is not flagged across the corpus.
    """

    iterations: int = 3
    min_support: int = 3
    min_confidence: float = 0.5
    min_share: float = 0.2


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Add a `spans` column locating the personal data in each document's full `text`.

    A span has a `start` and an exclusive `end`, both in code points, and a `kind`: email, ip, card,
    phone, or identifier for entities discovered by patterns. Spans are sorted by start. Seed spans
    of different kinds may overlap, but a discovered span never overlaps a seed.

    Null or empty texts have no spans. Every row is returned with the spans of its own text, even if
    its `doc_id` is null or duplicated. An existing `spans` column is replaced.
    """
    mentions = materialize(_extract_mentions(docs), "mentions")
    candidates = mentions.filter(F.col("kind") == DISCOVERED_KIND)
    known_instances = _bootstrap_instances(
        candidates, _build_pattern_graph(docs, candidates, config), config
    )
    discovered = join_lookup(
        candidates.filter("NOT is_seed"),
        known_instances.select("instance"),
        ["instance"],
    )
    pii_mentions = mentions.filter(F.col("kind") != DISCOVERED_KIND).unionByName(
        discovered
    )
    spans = pii_mentions.groupBy("document").agg(
        *alias_columns(spans="sort_array(collect_list(struct(start, end, kind)))")
    )
    return join_annotations(docs, document_key(), spans).withColumn(
        "spans", F.coalesce("spans", F.array())
    )


def redact_text() -> Column:
    """Return `text` with each of its `spans` replaced by a placeholder such as `<EMAIL>`.

    Null texts stay null. Overlapping spans are merged and use the kind of the first. Runtime is
    linear in the text length, regardless of the number of spans.
    """
    # With the ends sorted independently, each unredacted segment runs from an end to the next start.
    segment_starts = F.array_prepend(F.sort_array("spans.end"), 0)

    def redact_blocks(blocks: Column) -> Column:
        def render_segment(start: Column, index: Column) -> Column:
            span = F.get("spans", index)
            stop = F.coalesce(span["start"], F.size(blocks) * _BLOCK_CHARS)
            placeholder = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            return F.when(
                start <= stop,
                F.concat_ws(
                    "", _substring_from_blocks(blocks, start, stop), placeholder
                ),
            )

        return F.array_join(F.transform(segment_starts, render_segment), "")

    blocks = F.regexp_extract_all(
        sanitize_text(), F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0
    )
    redacted = F.transform(F.array(blocks), redact_blocks)[0]
    return F.when(F.size("spans") > 0, redacted).otherwise(F.col("text"))


def _substring_from_blocks(blocks: Column, start: Column, stop: Column) -> Column:
    """Extract a substring from fixed-size `blocks` without scanning from the start of the text."""
    first, last = (
        F.floor(offset / _BLOCK_CHARS).cast("int") for offset in (start, stop)
    )
    joined_blocks = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
    return F.substr(joined_blocks, start % _BLOCK_CHARS + 1, stop - start)


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract valid seeds and candidates with their offsets and surrounding context words."""
    matches = _find_regex_matches(docs)
    matches = matches.groupBy(matches.columns).agg(*alias_columns(copies="count(*)"))
    matches = matches.repartition("document")
    match_window = Window.partitionBy("document", "kind").orderBy("number")
    end = F.sum(F.col("skipped") + F.length("value")).over(match_window)
    with_offsets = matches.withColumn("end", end).withColumn(
        "start", F.col("end") - F.length("value")
    )
    is_valid = F.length("value") >= _MIN_CANDIDATE_LENGTH
    for kind, validator in _SEED_VALIDATORS.items():
        is_valid = F.when(F.col("kind") == kind, validator(F.col("value"))).otherwise(
            is_valid
        )

    # With seeds sorted by their start and candidates by their last character, a candidate overlaps
    # a seed if and only if a seed sorted at or before it ends after the candidate's start.
    is_candidate = F.col("kind") == DISCOVERED_KIND
    sort_key = F.when(is_candidate, F.col("end") - 1).otherwise(F.col("start"))
    max_seed_end = F.max(F.when(~is_candidate, F.col("end")).otherwise(0))
    is_seed = max_seed_end.over(
        Window.partitionBy("document").orderBy(sort_key)
    ) > F.col("start")
    return with_offsets.filter(is_valid).select(
        *("document", "copies", "kind", "start", "end", "before", "after"),
        *alias_columns(instance="lower(value)", is_seed=is_seed),
    )


def _find_regex_matches(docs: DataFrame) -> DataFrame:
    """Return each regex's numbered matches, with the characters `skipped` since the previous match."""
    texts = docs.select(document_key().alias("document"), sanitize_text().alias("text"))
    match_structs = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.regexp_extract_all("text", F.lit(regex), 0).alias("found"),
            F.split("text", regex).alias("gaps"),
        )
        for kind, regex in {**SEED_REGEXES, DISCOVERED_KIND: _CANDIDATE_REGEX}.items()
    ]
    regex_results = texts.filter(F.col("text").rlike(_PREFILTER_REGEX))
    regex_results = regex_results.select("document", F.inline(F.array(match_structs)))
    match_details_sql = f"""transform(found, (value, number) -> struct(
        value AS value,
        number AS number,
        length(gaps[number]) AS skipped,
        right(gaps[number], {_CONTEXT_CHARS}) AS before,
        left(gaps[number + 1], {_CONTEXT_CHARS}) AS after
    ))"""
    matches = regex_results.selectExpr(
        "document", "kind", f"inline({match_details_sql})"
    )
    return matches.withColumns(
        {
            "before": F.slice(F.reverse(_extract_context_words(F.col("before"))), 1, 2),
            "after": F.slice(_extract_context_words(F.col("after")), 1, 2),
        }
    )


def _extract_context_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_CONTEXT_WORD_REGEX), 0)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.when(F.length(_extract_digits(value)).between(16, 19), checksum % 10 == 0)


_SEED_VALIDATORS: dict[str, Callable[[Column], Column]] = {
    "email": lambda value: F.lit(True),
    "ip": _is_ip,
    "card": _is_card,
    "phone": lambda value: F.length(_extract_digits(value)).between(8, 15),
}


def _build_pattern_graph(
    docs: DataFrame, candidates: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Build (`pattern`, `instance`) edges with `mentions` counts and total pattern `occurrences`.

    A pattern is the unigram or bigram before a mention, or the bigram after it. Patterns that could
    not meet the thresholds even if all their instances were known are pruned.
    """
    contexts = candidates.selectExpr(
        "instance",
        "copies",
        """stack(
            3,
            'before', get(before, 0),
            'before', concat(get(before, 1), ' ', get(before, 0)),
            'after', concat(get(after, 0), ' ', get(after, 1))
        ) AS (side, phrase)""",
    ).filter("phrase IS NOT NULL")
    edges = contexts.groupBy("side", "phrase", "instance").agg(
        *alias_columns(mentions="sum(copies)")
    )
    pattern_aggs = alias_columns(support="count(*)", filled="sum(mentions)")
    patterns = edges.groupBy("side", "phrase").agg(*pattern_aggs)
    patterns = materialize(
        patterns.filter(F.col("support") >= config.min_support), "patterns"
    )

    texts = with_pushdown_barrier(
        docs.select("text"), words=_extract_context_words(sanitize_text())
    )
    ngrams = texts.select(F.explode(word_ngrams("words", 2)).alias("run"))
    phrases = F.explode(F.array(ngram_text("run", 1), ngram_text("run", 2))).alias(
        "phrase"
    )
    filtered_phrases = apply_bloom_filter(ngrams.select(phrases), patterns, "phrase")
    occurrences = filtered_phrases.groupBy("phrase").agg(
        *alias_columns(occurrences="count(*)")
    )
    patterns = patterns.join(occurrences, "phrase").selectExpr(
        "side", "phrase", "filled", "greatest(occurrences, filled) AS occurrences"
    )
    eligible_patterns = patterns.filter(
        F.col("filled") >= config.min_confidence * F.col("occurrences")
    )
    graph = join_lookup(edges, eligible_patterns, ["side", "phrase"]).selectExpr(
        "concat(side, ':', phrase) AS pattern", "instance", "mentions", "occurrences"
    )
    return materialize(graph, "pattern-graph")


def _bootstrap_instances(
    candidates: DataFrame, graph: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return the `confidence` of each `instance` that is a seed or matches a trusted pattern."""
    instances = candidates.groupBy("instance").agg(
        *alias_columns(everywhere="sum(copies)", is_seed="bool_or(is_seed)")
    )
    instances = materialize(instances, "instances")
    known_instances = seeds = instances.filter("is_seed").selectExpr(
        "instance", "1D AS confidence"
    )
    if graph.isEmpty():
        return known_instances
    candidate_edges = join_lookup(graph, instances.filter("NOT is_seed"), ["instance"])
    candidate_edges = candidate_edges.filter(
        F.col("mentions") >= config.min_share * F.col("everywhere")
    )
    for _ in range(config.iterations):
        patterns = join_lookup(graph, known_instances, ["instance"]).groupBy("pattern")
        patterns = patterns.agg(
            *alias_columns(
                support="count(*)",
                score="sum(confidence * mentions) / (max(occurrences) + 1)",
            )
        )
        trusted_patterns = patterns.filter(
            f"support >= {config.min_support} AND score >= {config.min_confidence}"
        )
        edges_by_instance = join_lookup(
            candidate_edges, trusted_patterns, ["pattern"]
        ).groupBy("instance")
        discovered = edges_by_instance.agg(
            *alias_columns(confidence=_DECAY * F.max("score"))
        )
        known_instances = seeds.unionByName(materialize(discovered, "discovered"))
    return known_instances
