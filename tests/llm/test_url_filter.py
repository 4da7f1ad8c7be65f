"""Test URL filter verdicts against reference rule matching and link traversal. All URLs and pages are synthetic."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from idlemast.llm import queries
from idlemast.llm.queries import URL_RULES
from idlemast.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_urls,
    normalize_url,
    extract_alias_links,
)
from idlemast.operators import keyed
from tests.comparing import assert_rows_equal, rows_of
from tests.llm.corpora import table, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
LINK_SCHEMA = "source string, target string"


def reference_rule_match(url: str | None, rules=URL_RULES) -> tuple:
    """Return the URL's host and path, the longest matching rule, and that rule's verdict."""
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (re.sub("[A-Z]", lambda match: match[0].lower(), parts[1]), parts[2])
        if parts
        else ("", "")
    )
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    best_rule = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return (
        host,
        path,
        best_rule and best_rule.host + best_rule.path,
        best_rule and best_rule.verdict,
    )


def canonical(target: str) -> str:
    return f'<link rel="canonical" href="{target}">'


def test_query_returns_verdict_for_each_page(spark, sample_tables):
    pages = rows_of(
        spark.read.parquet(f"{sample_tables}/pages.parquet").select("page_id", "url")
    )
    expected = [
        (page_id, *reference_rule_match(url)[:3], reference_rule_match(url)[3] or ALLOW)
        for page_id, url in pages
    ]
    assert_rows_equal(
        queries.url_verdicts(spark, sample_tables).drop("blocked_by", "alias_group"),
        expected,
    )


def test_query_follows_canonical_links_and_redirects(spark, tmp_path):
    pages = [
        (
            1,
            "http://short.example/x",
            "<meta http-equiv=refresh content='0; url=//old.example/a'>",
        ),
        (
            2,
            "https://OLD.example/a?utm_source=feed#top",
            canonical("https://casino.net/a"),
        ),
        (3, "https://example.org/fr/a", canonical("https://casino.net/a")),
        (4, "https://mirror.example/a", canonical("https://example.org/fr/a")),
        (5, "https://clean.example/a?page=2", canonical("/a")),
    ]
    table(spark, pages, PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    blocked_url = "https://casino.net/a"
    expected = [
        (1, BLOCK, blocked_url, blocked_url),
        (2, BLOCK, blocked_url, blocked_url),
        (3, ALLOW, None, blocked_url),
    ]
    expected += [
        (4, BLOCK, blocked_url, blocked_url),
        (5, ALLOW, None, "https://clean.example/a"),
    ]
    assert_rows_equal(
        queries.url_verdicts(spark, tmp_path).drop("host", "path", "rule"), expected
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [keyed.MAX_BROADCAST_BYTES, -1], ids=["small", "large"]
)
def test_blocks_propagate_through_chains_cycles_and_hub(
    spark, many_tasks, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(keyed, "SLICE_ROWS", 20)
    rng = random.Random(0)
    prefixes = rng.choices(
        ["a.example/", "b.example/", "spam.net/", "example.net/en/"],
        [20, 20, 1, 3],
        k=700,
    )
    urls = [f"https://{prefix}{i}" for i, prefix in enumerate(prefixes)]
    links = [
        *zip(urls[:150], urls[1:151]),
        *[(url, urls[200]) for url in urls[200:400]],
    ]
    links += [tuple(rng.choices(urls[400:], k=2)) for _ in range(130)] * 2 + [
        (None, urls[0]),
        (urls[699], "mailto:x"),
    ]
    neighbors = defaultdict(set)
    for source, target in links[:-2]:
        neighbors[source].add(target)
        neighbors[target].add(source)

    def compute_expected_row(url: str) -> tuple:
        aliases, frontier = set(), {url}
        while frontier:
            aliases |= frontier
            frontier = set().union(*[neighbors[node] for node in frontier]) - aliases
        blocked_by = min(
            (alias for alias in aliases if "spam.net" in alias), default=None
        )
        rule_verdict = reference_rule_match(url)[3]
        return (
            url,
            rule_verdict or (BLOCK if blocked_by else ALLOW),
            None if rule_verdict else blocked_by,
            min(aliases),
        )

    crawled_urls = urls[::2] + [urls[200]] * 100
    pages_df = table(spark, enumerate(crawled_urls), "page_id bigint, url string")
    result_df = filter_urls(pages_df, URL_RULES, table(spark, links, LINK_SCHEMA))
    assert_rows_equal(
        result_df.select("url", "verdict", "blocked_by", "alias_group"),
        map(compute_expected_row, crawled_urls),
    )


def test_alias_link_extraction_matches_browser_behavior(spark):
    expected = {
        "<LINK HREF='../b?x=1&amp;copy=2&copy=3' REL='alternate Canonical'>": [
            "http://a.example/b?x=1&copy=2&copy=3"
        ],
        canonical("first") + canonical("second"): ["http://a.example/dir/first"],
        "<base href=//cdn.example/top/>" + canonical("b"): ["http://cdn.example/top/b"],
        """<meta content="3;URL='/new'" http-equiv="Refresh">""": [
            "http://a.example/new"
        ],
        "<p>filler</p>" * 200_000
        + '<link title="a>b" rel=canonical href=/late>': ["http://a.example/late"],
        "<meta http-equiv=refresh content='600; url=/logout'>": [],
        "<meta http-equiv=refresh content=5>": [],
        f"<!-- {canonical('/a')} --><script>'{canonical('/b')}'</script><a rel=canonical href=/c>": [],
        canonical("http://[broken") + "<link rel=canonical": [],
        "<link a='" * 50_000 + "canonical": [],
        None: [],
    }
    pages = [
        (None, f"http://a.example/dir/page?{i}", html)
        for i, html in enumerate(expected)
    ]
    links_df = extract_alias_links(
        table(spark, [*pages, (1, None, canonical("/a"))], PAGE_SCHEMA)
    ).drop("kind")
    assert_rows_equal(
        links_df, [(url, target) for _, url, html in pages for target in expected[html]]
    )


def test_normalizes_url_variants(spark):
    expected = {
        "HTTP://ann:word@Site.Example.:80?utm_medium=a&b=1&&gclid=2#c": "https://site.example/?b=1",
        "https://site.example:8080/A/": "https://site.example:8080/A/",
        "https://[::1]:443/a?": "https://[::1]/a",
        **dict.fromkeys(["ftp://site.example/", "http:///a", "", None]),
    }
    urls_df = table(spark, [(url,) for url in expected], "url string")
    assert_rows_equal(
        urls_df.select("url", normalize_url(F.col("url"))), expected.items()
    )


def test_handles_edge_case_urls_duplicates_and_conflicting_columns(spark):
    blocked_variants = ["http://a.net", "http://a.net:80/x", "https://ann@a.net./x"]
    urls = [
        None,
        "",
        "a.net/",
        "://net/",
        "x://Ä.NET/?q=://org/fr/",
        "http://example.net/en",
        "http://subnet/",
    ]
    urls += [
        "http://myexample.net/en/",
        "http://a.EXAMPLE.net/en/#/",
        "http://a.org/fr/" + "x" * 2_000_000,
        *blocked_variants,
    ]
    pages_df = with_conflicting_columns(
        table(spark, [(None, url, None) for url in urls * 2], PAGE_SCHEMA),
        "HOST",
        "address",
        "page",
    )
    result_df = filter_urls(pages_df, URL_RULES).select(
        "host", "path", "rule", "verdict", "address", "page"
    )
    fallback = {url: BLOCK if url in blocked_variants else ALLOW for url in urls}
    expected = [
        (
            *reference_rule_match(url)[:3],
            reference_rule_match(url)[3] or fallback[url],
            "mine",
            "mine",
        )
        for url in urls
    ]
    assert_rows_equal(result_df, expected * 2)


def test_allow_takes_precedence_among_rules_of_equal_length(spark):
    rules = [
        UrlRule(BLOCK, "A.b.example", "/"),
        UrlRule(ALLOW, "b.example", "/x/"),
        UrlRule(BLOCK, "b.example", "/x/"),
    ]
    pages_df = table(
        spark,
        [(1, "http://a.b.example/x/", ""), (2, "http://a.b.example/y/", "")],
        PAGE_SCHEMA,
    )
    assert_rows_equal(
        filter_urls(pages_df, rules).select("rule", "verdict"),
        [("b.example/x/", ALLOW), ("a.b.example/", BLOCK)],
    )


def test_accepts_empty_inputs_and_rejects_invalid_rule(spark):
    assert filter_urls(table(spark, [], PAGE_SCHEMA), URL_RULES).count() == 0
    pages_df = table(spark, [(1, "http://a.net/", canonical("/b"))], PAGE_SCHEMA)
    assert_rows_equal(
        filter_urls(pages_df, []).select("rule", "verdict"), [(None, ALLOW)]
    )
    with pytest.raises(ValueError):
        filter_urls(pages_df, [UrlRule("maybe", "net")])
