"""Test URL filtering. All URLs and pages are synthetic."""

from urllib.parse import urldefrag, urljoin

import pytest
from pyspark.sql import functions as F

from linemill.llm import urls
from linemill.llm.queries import URL_RULES
from linemill.llm.url_filter import ALLOW, BLOCK, Rule, classify_pages, build_rule_table
from tests.helpers import to_multiset, frame

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_canonical_link_html(href):
    return f'<html><head><link rel="canonical" href="{href}"></head></html>'


def collect_page_verdicts(spark, pages, rules=URL_RULES, redirects=None):
    rows = [(n, url, html) for n, (url, html) in enumerate(pages)]
    redirects_df = redirects and frame(spark, redirects, "url string, location string")
    return sorted(
        classify_pages(
            frame(spark, rows, PAGES_SCHEMA),
            build_rule_table(spark, rules),
            redirects_df,
        ).collect()
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://A.Example.COM/en/X?q=1#f": (
            "a.example.com",
            "/en/X",
            "example.com/en/",
            BLOCK,
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", ALLOW),
        "http://example.com?to=/en/": ("example.com", "", None, ALLOW),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, ALLOW),
        "ftp://net/fr/a://b/": ("net", "/fr/a://b/", "net/fr/", BLOCK),
        "http://É.net/es": ("É.net", "/es", None, ALLOW),
        "example.net/es/": ("", "", None, ALLOW),
        "://": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    actual = collect_page_verdicts(spark, [(url, None) for url in cases])
    assert [(row.host, row.path, row.rule, row.verdict) for row in actual] == list(
        cases.values()
    )


def test_allow_rule_wins_ties_and_invalid_rules_are_rejected(spark):
    rules = [Rule(BLOCK, "a.org", "/"), Rule(ALLOW, "A.org", "/")]
    assert (
        collect_page_verdicts(spark, [("http://a.org/x", "")], rules)[0].verdict
        == ALLOW
    )
    with pytest.raises(ValueError, match="verdict"):
        collect_page_verdicts(spark, [], [Rule("maybe", "a.org", "/")])


def test_block_propagates_to_aliases_unless_one_is_allowed(spark):
    meta_refresh = "<META content='0; URL=../1#top' HTTP-EQUIV=Refresh>"
    cases = {
        ("http://a.org/1", make_canonical_link_html("https://uncrawled.net/es/x")): (
            BLOCK,
            "net/es/",
        ),
        ("http://a.org/deep/2", meta_refresh): (BLOCK, "net/es/"),
        ("http://A.org/1#part", None): (BLOCK, "net/es/"),
        ("http://chain.org/0", ""): (BLOCK, "net/fr/"),
        ("http://b.org/1", make_canonical_link_html("http://shop.com/")): (
            ALLOW,
            "com/",
        ),
        ("http://b.net/fr/", make_canonical_link_html("http://shop.com")): (
            BLOCK,
            None,
        ),
        (
            "http://c.org/1",
            f"<!-- {make_canonical_link_html('http://x.net/es/')} -->",
        ): (ALLOW, None),
        (
            "http://c.org/2",
            f"<script>s='{make_canonical_link_html('http://x.net/es/')}'</script>",
        ): (ALLOW, None),
        ("http://c.org/3", '<link rel="stylesheet" href="http://x.net/es/">'): (
            ALLOW,
            None,
        ),
        ("http://c.org/4", make_canonical_link_html("/3")): (ALLOW, None),
        (None, make_canonical_link_html("http://x.net/es/")): (ALLOW, None),
    }
    redirect_chain = [(f"http://chain.org/{n}", str(n + 1)) for n in range(20)]
    redirect_chain += [
        ("http://chain.org/20", "//end.net/fr/"),
        ("http://chain.org/9", "3"),
        (None, None),
    ]
    actual = collect_page_verdicts(spark, cases, redirects=redirect_chain)
    assert [(row.verdict, row.alias_rule) for row in actual] == list(cases.values())


def test_handles_skewed_canonical_url_and_duplicate_urls(spark, as_if_large):
    html = make_canonical_link_html("//hub.net/es/")
    rows = [(n % 50 or None, f"http://a.org/{n % 90}", html) for n in range(99)]
    result = classify_pages(
        frame(spark, rows, PAGES_SCHEMA), build_rule_table(spark, URL_RULES)
    )
    assert to_multiset(result.select("page_id", "url", "verdict")) == to_multiset(
        (*row[:2], BLOCK) for row in rows
    )


def test_url_resolution_matches_urljoin(spark):
    base_url = "http://a.org/b/c/d?q"
    relative_references = (
        "g ./g g/ /g //h.org/g ?y g?y#s #s . .. ../g ../../../g g/../h"
    )
    references = [*relative_references.split(), "https://x.org/y"]
    references_df = frame(
        spark, [(reference,) for reference in references], "reference string"
    )
    resolved_df = references_df.select(
        "*", urls.resolve_url(F.lit(base_url), F.col("reference")).alias("url")
    )
    assert dict(
        resolved_df.select("reference", urls.normalise_url(F.col("url"))).collect()
    ) == {
        reference: urldefrag(urljoin(base_url, reference)).url
        for reference in references
    }
