"""Test URL rules and block propagation via redirects and canonical links. All sites are fictional."""

from socialmart.llm.queries import url_verdicts
from socialmart.llm.url_filter import extract_declared_links, filter_urls
from tests.llm.corpora import write_input_tables, with_conflicting_columns
from tests.support import make_df, values

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
RULES_SCHEMA = "host STRING, path STRING, verdict STRING"
LINKS_SCHEMA = "source STRING, target STRING"


def canonical_link_html(url: str) -> str:
    return f'<head><LINK href="{url}" rel="Canonical"></head>'


def refresh(url: str) -> str:
    return f"<meta http-equiv=refresh content=\"0; URL='{url}'\">"


def run_url_filter(spark, input_dir, pages):
    pages_df = make_df(
        spark, PAGES_SCHEMA, [(page_id, *page) for page_id, page in enumerate(pages)]
    )
    return url_verdicts(spark, write_input_tables(input_dir, pages=pages_df))


def test_longest_matching_rule_takes_precedence(spark, tmp_path):
    expected = {
        "https://A.Example.ORG/es/X?y#z": (
            "a.example.org",
            "/es/X",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/123": (
            "example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "x://com/de/a://b\nc": ("com", "/de/a://b\nc", "com/de/", "block"),
        "http://É.com/fr/#/de/": ("É.com", "/fr/", "com/fr/", "allow"),
        "http://"
        + "a." * 20_000
        + "net/de/": ("a." * 20_000 + "net", "/de/", None, "allow"),
        "example.com/de/": ("", "", None, "allow"),
        "file:///de/": ("", "/de/", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result = run_url_filter(spark, tmp_path, [(url, None) for url in expected])
    assert [row[1:5] for row in values(result)] == list(expected.values())


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(
    spark, tmp_path, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    expected = [
        (
            "https://example.com/de/1",
            canonical_link_html("https://a.example.net/x"),
            "block",
        ),
        ("http://www.a.example.net/x?utm_source=feed#top", "", "block"),
        ("https://a.example.net/old/y", refresh("../x"), "block"),
        (
            "https://example.org/en/5",
            canonical_link_html("//a.example.net/old/y"),
            "allow",
        ),
        (
            "https://b.example.net/",
            refresh("https://uncrawled.example.com/de/2"),
            "block",
        ),
        ("https://user@example.com:443/de/3", None, "block"),
        (
            "https://a.example.net/x?page=2",
            canonical_link_html("https://example.org/fine"),
            "allow",
        ),
        (
            "https://c.example.net/",
            f"<!-- {canonical_link_html('https://example.com/de/1')} -->",
            "allow",
        ),
        ("https://d.example.net/", canonical_link_html("http://[broken"), "allow"),
        (None, canonical_link_html("https://example.com/de/1"), "allow"),
    ]
    result = run_url_filter(spark, tmp_path, [row[:2] for row in expected])
    assert [verdict for _, verdict in values(result, "page_id", "verdict")] == [
        verdict for *_, verdict in expected
    ]
    assert values(result.filter("page_id = 2"), "blocked_alias") == [
        ("https://example.com/de/1",)
    ]


def test_handles_logged_redirects_rule_ties_and_edge_cases(spark):
    rows = [(1, "http://a.test/", None)] * 2 + [(None, "http://tie.test/", None)]
    pages = with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, rows),
        "host",
        "verdict",
        "rule",
        "address",
        "source",
    )
    rule_rows = [
        ("BAD.test", None, "block"),
        (None, "/", "block"),
        ("a.test", "/", None),
    ]
    rules = make_df(
        spark,
        RULES_SCHEMA,
        rule_rows + [("tie.test", "/", verdict) for verdict in ("block", "allow")],
    )
    links = make_df(
        spark,
        LINKS_SCHEMA,
        [("http://a.test", "http://bad.test/"), (None, "http://a.test/")],
    )
    assert values(filter_urls(pages, rules, links), "page_id", "rule", "verdict") == [
        (1, None, "block"),
        (1, None, "block"),
        (None, "tie.test/", "allow"),
    ]
    assert (
        values(filter_urls(pages, rules.limit(0), links), "verdict") == [("allow",)] * 3
    )
    assert (
        filter_urls(
            pages.limit(0), rules, extract_declared_links(pages.limit(0))
        ).collect()
        == []
    )
