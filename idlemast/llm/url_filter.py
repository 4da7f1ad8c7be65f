"""URL filtering with block and allow rules, where blocks propagate to a URL's aliases.

A blocked site can also be reached through link shorteners, old domains and mirrors. Redirects and canonical links
indicate that two URLs serve the same page, so the connected components of the link graph form alias groups, and one
blocked member blocks its whole group. A URL that a rule explicitly allows stays allowed regardless of its aliases.
Allow rules do not propagate, since any page could then evade a block by declaring an allowed URL as canonical.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import suppress
from html import unescape
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from idlemast.operators.graph import connected_components
from idlemast.operators.keyed import lookup_join
from idlemast.workspace import materialize

ALLOW, BLOCK = "allow", "block"

# Fields are ordered by precedence, so the rule whose struct compares greater takes priority.
_RULE_SCHEMA = "struct<length: int, allows: boolean, host_length: int, path: string, rule: string, verdict: string>"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HTTP_URL_PATTERN = r"(?is)\A\s*https?://(?:[^/?#]*@)?([^/?#]*?)\.?(?::(?:80|443)?)?(?=[/?#]|\z)([^?#]*)\??([^#]*)"
# Query parameters that only identify the traffic source and never affect page content.
_TRACKING_PARAM_PATTERN = r"(?i)\A((utm_\w+|gclid|fbclid|msclkid)(=|\z)|\z)"
# Comments and raw-text elements are matched only to skip them. No branch can fail once entered, so matching is linear.
_LINK_TAG_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|title|textarea)(?![\w-]).*?(?:</\1|\z)"
    r"""|<((?:link|meta|base)[\s/](?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+)"""
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
# Require the semicolon on character references in attributes, so that ``&copy=1`` remains a query parameter.
_CHAR_REF_PATTERN = re.compile(r"&#?\w{1,32};")
_META_REFRESH_PATTERN = re.compile(
    r"""\s*(\d{1,9})[\d.]*+\s*[;,\s]\s*(?:url\s*=\s*)?["']?([^"']+)""", re.IGNORECASE
)


class UrlRule(NamedTuple):
    """An ``allow`` or ``block`` rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], links: DataFrame | None = None
) -> DataFrame:
    """Annotate each page with the ``host`` and ``path`` of its ``url``, the matching ``rule`` and a ``verdict``.

    The longest matching rule applies; ties prefer allow rules, then the longer host. If no rule matches, ``rule`` is
    null and the rule matching the normalized URL (see ``normalize_url``) applies. Failing that, the page is blocked if
    any alias is blocked, and allowed otherwise. For a page with no ``rule``, ``blocked_by`` is the URL that caused the
    block, or the lexicographically smallest if there are several. ``alias_group`` is the smallest URL in its group.

    ``links`` has the URL columns ``source`` and ``target``, and defaults to what ``extract_alias_links`` finds in
    ``html``. Union it with the crawl's HTTP redirects. It may contain duplicates, cycles and URLs not in ``pages``.

    A URL that is null or lacks ``://`` has an empty host and path and no aliases, and is allowed. URLs are compared
    without truncation. Duplicate rows are preserved, and empty input yields empty output. The six output columns
    overwrite existing columns of the same name, and all others are preserved.
    """
    aliases = materialize(
        find_alias_groups(extract_alias_links(pages) if links is None else links, rules)
    )
    df = pages.select(
        F.struct("*").alias("page"), "url", normalize_url(F.col("url")).alias("address")
    )
    df = df.withColumn(
        "spread", F.xxhash64(F.col("page").dropFields("html").cast("string"))
    )
    df = _with_matching_rule(
        _with_matching_rule(df, "url", rules, "own"), "address", rules, "normal"
    )
    blocked_by_sql = "CASE normal.verdict WHEN 'block' THEN address WHEN 'allow' THEN NULL ELSE blocked_by END"
    output_cols = {
        "host": _host("url"),
        "path": _path("url"),
        "rule": F.col("own.rule"),
        "verdict": F.expr(
            f"coalesce(own.verdict, if({blocked_by_sql} IS NULL, '{ALLOW}', '{BLOCK}'))"
        ),
        "blocked_by": F.expr(f"if(own IS NULL, {blocked_by_sql}, NULL)"),
        "alias_group": F.coalesce("alias_group", "address"),
    }
    page = F.col("page")
    for name, value in output_cols.items():
        page = page.withField(name, value)
    return (
        lookup_join(df, aliases, ["address"], ["spread"])
        .select(page.alias("page"))
        .select("page.*")
    )


def find_alias_groups(links: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Map each linked ``address`` to its ``alias_group``, the smallest URL in its connected component.

    ``blocked_by`` is the group's smallest blocked URL, or null if none. Links with a non-HTTP(S) endpoint are ignored.
    """
    normalized_links = links.select(
        *[normalize_url(F.col(name)).alias(name) for name in ("source", "target")]
    )
    edges = materialize(normalized_links.where("source <> target").distinct())
    # Use materialized ids rather than hashes, since a hash collision would merge two groups.
    addresses = edges.selectExpr("explode(array(source, target)) AS address").distinct()
    nodes = materialize(addresses.withColumn("node", F.monotonically_increasing_id()))
    edges = lookup_join(edges, nodes.toDF("source", "a"), ["source"], ["target"])
    edges = lookup_join(edges, nodes.toDF("target", "b"), ["target"], ["source"])
    components = connected_components(
        edges.select("a", "b", F.xxhash64(_host("target")).alias("tile"))
    )

    members = _with_matching_rule(
        nodes.join(components, "node").withColumn("spread", F.col("node")),
        "address",
        rules,
        "fit",
    )
    members = materialize(
        members.selectExpr(
            "address", "component", f"fit.verdict = '{BLOCK}' AS blocked"
        )
    )
    group_aggs = F.min("address").alias("alias_group"), F.expr(
        "min(if(blocked, address, NULL)) AS blocked_by"
    )
    groups = materialize(members.groupBy("component").agg(*group_aggs))
    return lookup_join(members, groups, ["component"], ["address"]).select(
        "address", "alias_group", "blocked_by"
    )


def extract_alias_links(pages: DataFrame, max_delay: int = 10) -> DataFrame:
    """Extract canonical links and meta refresh redirects as ``source``, ``target`` and ``kind`` rows.

    Only a page's first ``canonical`` link is used. Its first meta refresh counts as a ``redirect`` if the delay is at
    most ``max_delay`` seconds. The entire ``html`` is searched, except for comments and scripts. Relative targets are
    resolved. Only candidate tags are sent from the JVM to Python. Rows with a null URL or null HTML yield no links.
    """
    link_type = pa.struct([("target", pa.string()), ("kind", pa.string())])

    @F.arrow_udf("array<struct<target: string, kind: string>>")
    def parse_links_udf(urls: pa.Array, tags: pa.Array) -> pa.Array:
        links = [
            list(_parse_alias_links(url, page_tags, max_delay))
            for url, page_tags in zip(urls.tolist(), tags.tolist())
        ]
        return pa.array(links, pa.list_(link_type))

    html = F.make_valid_utf8("html")
    keyword_pattern = "(?i)canonical|refresh"
    tags = F.filter(
        F.regexp_extract_all(html, F.lit(_LINK_TAG_PATTERN), 2),
        lambda tag: tag.rlike(rf"{keyword_pattern}|\Abase"),
    )
    candidate_pages = pages.where(
        F.col("url").isNotNull() & F.col("html").rlike(keyword_pattern)
    )
    return candidate_pages.select(
        F.col("url").alias("source"),
        F.inline(parse_links_udf(F.make_valid_utf8("url"), tags)),
    )


def normalize_url(url: Column) -> Column:
    """Normalize a URL so that equivalent forms compare equal. Return null for anything but an HTTP(S) URL.

    The scheme becomes ``https``, the host is lowercased and an empty path becomes ``/``. The host's trailing dot, user
    info, default ports, tracking parameters and the fragment are removed.
    """
    host, path, query = (
        F.regexp_extract(url, _HTTP_URL_PATTERN, group) for group in (1, 2, 3)
    )
    clean_query = F.array_join(
        F.filter(
            F.split(query, "&"), lambda param: ~param.rlike(_TRACKING_PARAM_PATTERN)
        ),
        "&",
    )
    base_url = F.concat(
        F.lit("https://"), _ascii_lower(host), F.when(path == "", "/").otherwise(path)
    )
    return F.when(
        host != "", F.concat_ws("?", base_url, F.nullif(clean_query, F.lit("")))
    )


def _with_matching_rule(
    df: DataFrame, url_col: str, rules: Sequence[UrlRule], output_col: str
) -> DataFrame:
    """Add the best matching rule as the struct ``output_col``, with one lookup join per distinct host label count."""
    rules_by_label_count = defaultdict(lambda: defaultdict(list))
    for verdict, host, path in rules:
        if verdict not in (ALLOW, BLOCK) or not host:
            raise ValueError(
                f"A rule needs a host, and {ALLOW} or {BLOCK}: {verdict} {host}{path}"
            )
        host = host.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
        precedence = (len(host + path), verdict == ALLOW, len(host))
        rules_by_label_count[host.count(".") + 1][host].append(
            (*precedence, path, host + path, verdict)
        )

    schema = to_arrow_schema(
        StructType.fromDDL(f"_domain string, _rules array<{_RULE_SCHEMA}>")
    )
    df = df.withColumns(
        {
            output_col: F.lit(None).cast(_RULE_SCHEMA),
            "_host": _host(url_col),
            "_path": _path(url_col),
        }
    )
    best_rule = F.expr(
        f"greatest({output_col}, array_max(filter(_rules, rule -> startswith(_path, rule.path))))"
    )
    for label_count, rules_by_host in sorted(rules_by_label_count.items()):
        rules_df = df.sparkSession.createDataFrame(
            pa.table([[*rules_by_host], [*rules_by_host.values()]], schema=schema)
        )
        df = df.withColumn("_domain", F.substring_index("_host", ".", -label_count))
        df = (
            lookup_join(df, rules_df, ["_domain"], ["spread"])
            .withColumn(output_col, best_rule)
            .drop("_domain", "_rules")
        )
    return df.drop("_host", "_path")


def _host(url_col: str) -> Column:
    return _ascii_lower(
        F.regexp_extract(F.coalesce(url_col, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def _path(url_col: str) -> Column:
    return F.regexp_extract(F.coalesce(url_col, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _parse_alias_links(
    url: str, tags: list[str], max_delay: int
) -> Iterator[tuple[str, str]]:
    first_by_kind = {}
    for tag in tags:
        (tag_name, *_), *attr_matches = _ATTRIBUTE_PATTERN.findall(tag)
        raw_attrs = {
            name.lower(): "".join(value) for name, *value in reversed(attr_matches)
        }
        attrs = {
            name: _CHAR_REF_PATTERN.sub(lambda match: unescape(match[0]), value).strip()
            for name, value in raw_attrs.items()
        }
        tag_name = tag_name.lower()
        if tag_name == "base" and "href" in attrs:
            first_by_kind.setdefault("base", attrs["href"])
        elif tag_name == "link" and "canonical" in attrs.get("rel", "").lower().split():
            first_by_kind.setdefault("canonical", attrs.get("href"))
        elif tag_name == "meta" and attrs.get("http-equiv", "").lower() == "refresh":
            refresh = _META_REFRESH_PATTERN.match(attrs.get("content", ""))
            first_by_kind.setdefault(
                "redirect",
                (
                    refresh[2].strip()
                    if refresh and int(refresh[1]) <= max_delay
                    else None
                ),
            )
    base_href = first_by_kind.pop("base", "")
    for kind, target in first_by_kind.items():
        # Skip URLs that can't be resolved because of a malformed host.
        with suppress(ValueError):
            if target:
                yield urljoin(urljoin(url, base_href), target), kind
