"""URL allow and block rules, with blocks propagated to a page's aliases.

Redirects and canonical links connect URLs that serve the same content. If a rule blocks one URL in
a connected component, the others are blocked too, except those that a rule explicitly allows.
"""

import re
from collections.abc import Iterator
from contextlib import suppress
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialmart.llm.batches import split_batches
from socialmart.llm.bounded import apply_bloom_filter
from socialmart.llm.components import find_component_roots
from socialmart.llm.corpus import ascii_lower, join_annotations, sanitize_text
from socialmart.llm.dom import LenientParser
from socialmart.operators.frames import join_lookup, alias_columns
from socialmart.workspace import materialize

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
_TRACKING_PARAMETER = r"(?<=[?&])(?:utm_[a-z]+|fbclid|gclid)=[^&]*&?"
_REFRESH_TARGET = re.compile(
    r"""\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]+)""", re.IGNORECASE
)


def filter_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `blocked_alias` for each page's `url`.

    `rules` has a `host`, a `path` and a `verdict` (allow or block). A rule matches its host and all
    subdomains by path prefix. The longest match takes precedence, and ties resolve to allow. A page
    with no matching rule is blocked if `links` (`source` and `target` URLs) connect it to a blocked
    URL, which is reported in `blocked_alias`. URLs also count as connected if they differ only in
    scheme, user info, default port, `www.`, fragment or tracking parameters.

    A URL that is null or has no `://` has an empty host and path, no aliases, and is allowed. Rules
    with a null host or verdict are ignored, and a null path matches every path. All rows are
    returned, including duplicates, and the added columns replace input columns with the same names.
    """
    edges = links.select(
        *(_normalize_url(F.col(name)).alias(name) for name in ("source", "target"))
    )
    edges = materialize(edges, "alias-links")
    components = find_component_roots(edges).toDF("address", "component")

    # Evaluate link targets too, as a page may redirect to a blocked site that was not crawled.
    url_variants = F.array(sanitize_text("url"), _normalize_url(F.col("url")))
    urls = pages.select(F.explode(url_variants).alias("url"))
    urls = (
        urls.union(edges.selectExpr("explode(array(source, target))"))
        .dropna()
        .distinct()
    )
    urls = materialize(urls.withColumn("address", _normalize_url(F.col("url"))), "urls")
    evaluated = urls.join(_match_best_rules(urls, rules), "url", "left")
    evaluated = join_lookup(evaluated, components, ["address"], "left")
    evaluated = evaluated.withColumn("component", F.coalesce("component", "address"))
    evaluated = materialize(evaluated, "rulings")

    blocked_components = (
        evaluated.filter("verdict = 'block'")
        .groupBy("component")
        .agg(*alias_columns(alias="min(url)"))
    )
    verdicts = join_lookup(evaluated, blocked_components, ["component"], "left").select(
        "url",
        *alias_columns(
            host=_extract_host(F.col("url")), path=_extract_path(F.col("url"))
        ),
        "rule",
        *alias_columns(blocked_alias="if(verdict IS NULL, alias, NULL)"),
        *alias_columns(
            verdict="coalesce(verdict, if(alias IS NULL, 'allow', 'block'))"
        ),
    )
    return join_annotations(pages, sanitize_text("url"), verdicts)


def extract_declared_links(pages: DataFrame) -> DataFrame:
    """Extract the `source` and `target` URL of each canonical link and meta refresh in `html`.

    Relative targets are resolved, and unparseable ones are skipped. The result can be unioned with
    redirects logged by a crawler.
    """
    candidates = pages.select(
        sanitize_text("url").alias("url"), sanitize_text("html").alias("html")
    )
    candidates = candidates.filter(F.col("html").rlike("(?i)canonical|http-equiv"))
    return candidates.mapInArrow(_parse_links, "source STRING, target STRING")


def _extract_host(url: Column) -> Column:
    return ascii_lower(F.regexp_extract(url, _URL_PARTS, 1))


def _extract_path(url: Column) -> Column:
    return F.regexp_extract(url, _URL_PARTS, 2)


def _normalize_url(url: Column) -> Column:
    """Return the normalized form of a URL, or null if it has no host."""
    host = F.regexp_replace(
        _extract_host(url), r"^(?:[^@]*+@)?(?:www\.)?|\.?(?::80|:443)?$", ""
    )
    path = F.coalesce(F.nullif(_extract_path(url), F.lit("")), F.lit("/"))
    query = F.regexp_replace(
        F.regexp_extract(url, _URL_PARTS, 3), _TRACKING_PARAMETER, ""
    )
    query = F.regexp_replace(query, "[?&]$", "")
    return F.concat(F.lit("https://"), F.nullif(host, F.lit("")), path, query)


def _match_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching `rule` and its `verdict` for each `url` that has a match."""
    rules = rules.filter("host IS NOT NULL AND verdict IN ('allow', 'block')").select(
        "verdict",
        *alias_columns(domain=ascii_lower(F.col("host")), prefix="coalesce(path, '')"),
    )
    max_labels = rules.select(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    domains = F.array(
        [F.substring_index("host", ".", -count) for count in range(1, max_labels + 1)]
    )
    url_parts = urls.select(
        "url",
        *alias_columns(
            host=_extract_host(F.col("url")), path=_extract_path(F.col("url"))
        ),
    )
    url_parts = url_parts.select(
        "url", "path", F.explode(F.array_distinct(domains)).alias("domain")
    )
    matches = join_lookup(
        apply_bloom_filter(url_parts, rules, "domain"), rules, ["domain"]
    )
    matches = matches.filter("startswith(path, prefix)").selectExpr(
        "*", "domain || prefix AS rule"
    )
    best_match_sql = "max(struct(length(rule), verdict = 'allow', rule, verdict))"
    return (
        matches.groupBy("url")
        .agg(*alias_columns(best=best_match_sql))
        .select("url", "best.rule", "best.verdict")
    )


class _LinkParser(LenientParser):
    def __init__(self):
        super().__init__()
        self.base = ""
        self.targets: list[str] = []

    def handle_starttag(self, tag: str, attributes: list) -> None:
        values = {name: value or "" for name, value in attributes}
        if tag == "base":
            self.base = self.base or values.get("href", "")
        elif tag == "link" and "canonical" in values.get("rel", "").lower().split():
            self.targets.append(values.get("href", ""))
        elif tag == "meta" and values.get("http-equiv", "").lower() == "refresh":
            if redirect := _REFRESH_TARGET.match(values.get("content", "")):
                self.targets.append(redirect[1])


def _parse_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"source": pa.string(), "target": pa.string()})
    for batch in split_batches(batches):
        links = []
        for page in batch.to_pylist():
            parser = _LinkParser()
            parser.read(page["html"])
            for target in filter(None, map(str.strip, parser.targets)):
                with suppress(ValueError):
                    resolved = urljoin(urljoin(page["url"], parser.base), target)
                    links.append({"source": page["url"], "target": resolved})
        yield pa.RecordBatch.from_pylist(links, schema)
