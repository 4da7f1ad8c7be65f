"""Tests for main text extraction. The pages are synthetic, and some are intentionally malformed."""

import html
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from idlemast.llm import queries
from idlemast.llm.page_outline import Outline
from idlemast.llm.style_tree import extract_main_text, build_site_style_tree
from idlemast.operators import keyed
from tests.comparing import assert_rows_equal, records_of
from tests.llm.corpora import generate_text, table, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
COPYRIGHT_NOTICE = (
    "Everything on this site belongs to its makers and may not be used without their leave. "
    * 3
)


def make_non_semantic_page(page_id: int) -> tuple[str, str]:
    """Return a page and its article text. Only repetition across pages distinguishes the boilerplate."""
    rng = random.Random(page_id)
    title = generate_text(rng, 4)
    item = generate_text(rng, 3)
    paragraphs = [generate_text(rng, 15) for _ in range(1 + page_id % 3)]
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    page = f"""
        <div><div>Welcome to the finest site of them all, dear reader</div><div>No. {page_id}</div></div>
        <div id="story-{page_id}"><h1>{title}</h1><h2>Summary</h2>{body}<div>Tell a friend</div><ul><li>{item}</ul></div>
        <div>{COPYRIGHT_NOTICE}</div> Made by hand
    """
    return page, "\n".join([title, "Summary", *paragraphs, item])


def extract_page_texts(spark, rows: list[tuple]) -> dict[int, str]:
    return {
        row["page_id"]: row["text"]
        for row in records_of(extract_main_text(table(spark, rows, PAGE_SCHEMA)))
    }


def test_removes_boilerplate_using_entropy_only(spark, many_tasks, monkeypatch):
    monkeypatch.setattr(keyed, "SLICE_ROWS", 5)
    urls = ["http://example.org/a", "HTTPS://ann@Example.org:8080?q=//other"]
    rows = [
        (page_id, urls[page_id % 2], make_non_semantic_page(page_id)[0])
        for page_id in range(24)
    ]
    texts = extract_page_texts(
        spark, [*rows, (99, "http://alone.example.org/", make_non_semantic_page(99)[0])]
    )
    assert COPYRIGHT_NOTICE.strip() in texts.pop(99)
    assert texts == {
        page_id: make_non_semantic_page(page_id)[1] for page_id in range(24)
    }


def test_removes_boilerplate_shared_across_small_hosts(spark, many_tasks, monkeypatch):
    monkeypatch.setattr(keyed, "SLICE_ROWS", 2)
    rng = random.Random(0)
    ads = [generate_text(rng, 12) for _ in range(6)]
    rows = []
    expected = {}
    for page_id in range(36):
        host = f"site{page_id // 3}.example.org"
        article = generate_text(rng, 40)
        page = f"<div>{ads[page_id % 6]}</div><div><p>{article}</p></div><div>{host}: {ads[-page_id % 6]}</div>"
        rows.append((page_id, f"http://{host}/{page_id}", page))
        expected[page_id] = article
    assert extract_page_texts(spark, rows) == expected


def test_keeps_article_text_shared_across_hosts(spark):
    rng = random.Random(0)
    shared_article = generate_text(rng, 40)
    rows = []
    expected = {}
    for page_id in range(12):
        article = generate_text(rng, 40)
        page, expected[page_id] = [
            (
                f"<div>A reprint</div><div>{shared_article}</div>",
                f"A reprint\n{shared_article}",
            ),
            (
                f"<div>{article}<div class=quote>Well begun is half done</div></div>",
                f"{article}\nWell begun is half done",
            ),
            (
                f"<article><div>Introduction</div><div>{article}</div></article>",
                f"Introduction\n{article}",
            ),
        ][page_id % 3]
        rows.append((page_id, f"http://site{page_id}.example.org", page))
    assert extract_page_texts(spark, rows) == expected


def test_style_tree_computes_presentation_and_content_entropy(spark):
    pages = [
        f"<div>same</div><main>{f'<p>text {i}</p>' * (1 + i % 2)}</main>"
        for i in range(6)
    ]
    tree_df = build_site_style_tree(
        table(spark, [(1, "http://example.org", page) for page in pages], PAGE_SCHEMA)
    )
    nodes = {node["label"]: node for node in records_of(tree_df)}
    assert (
        nodes["div"]["parent_node"]
        == nodes["main"]["parent_node"]
        == nodes["body"]["node"]
    )
    metrics = ("pages", "styles", "presentation", "content")
    assert [nodes["div"][name] for name in metrics] == pytest.approx(
        [6, 1, 0, 1 - math.log(6, 8) ** 0.5]
    )
    assert [nodes["main"][name] for name in metrics] == pytest.approx(
        [6, 2, math.log(2, 8), 1]
    )


def test_keeps_article_duplicated_on_every_page_of_host(spark):
    template = "<div class=ad>Buy {}</div><article><h1>Title</h1><div><p>The same story.</p></div></article><p>Imprint"
    rows = [
        (page_id, "http://example.org", template.format(page_id))
        for page_id in range(50)
    ]
    assert set(extract_page_texts(spark, rows).values()) == {"Title\nThe same story."}


def test_single_page_host_uses_markup_heuristics(spark):
    expected = {
        "<header>Site</header><nav>Home</nav><p>Story</p><aside>More</aside><footer>End</footer>": "Story",
        "<p>Story</p><div id=comments><article>Nice!</article></div><div class='cookieNotice'>Agree</div>": "Story",
        "<article><header><h1>Title</h1></header><p>Story <span class=ad>Buy</span>on": "Title\nStory on",
        "<div class='page has-sidebar'><p>Story</p><form>Name <input></form><p hidden>Unseen</div>": "Story",
        "<form><nav>Home</nav><article><h1>Title</h1><p>Story<div class=ad>Buy</div></article>Imprint": "Title\nStory",
        "<div class=sidebar-left><article class=tag-social><header><h1>Title</h1></header><p>Story": "Title\nStory",
        "<p>Story</p><div class=related><article><h1>Teaser</h1></article></div>": "Story",
        "<aside><article><h1>Teaser</h1></article></aside><div id=comments><article>Nice!</article></div>": "",
        "<div hidden><article><h1>Unseen</h1></article></div>": "",
        "<form><main><p>Story</p></main></form>": "Story",
        "<div><a href=/>Home</a> <a href=/b>Blog</a></div><div>A <a href='x>y'>linked</a> tale</div>": "A linked tale",
        "<title>T</title><script>a='</p><p>x'</script><STYLE>p{}</STYLE><!-- <p>no --><P>Story": "Story",
        "<p> a&amp;b&nbsp;&lt;p&gt; &#x1F600;\n\t&am ": "a&b <p> 😀 &am",
        "<p><b>bo</b>ld<br>x < y<p><b>open<p></p>z": "bold x < y\nopen\nz",
        "<p>One</p></div></b><table><tr><td>a<td>b<tr><td>c</table><svg/><hr>Two<script>never": "One\na\nb\nc\nTwo",
        f"a&#{'9' * 5000};b": "a\ufffdb",
        "<nav>Only a menu</nav>": "",
        "\ufeffplain text": "plain text",
    }
    rows = [
        (page_id, f"http://host{page_id}.example.org", page)
        for page_id, page in enumerate(expected)
    ]
    assert extract_page_texts(spark, rows) == dict(enumerate(expected.values()))


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = "\n".join(f"line {i}" for i in range(30_000))
    expected = {
        None: "",
        "": "",
        "<div>" * 3000 + "deep": "deep",
        "ok<a b='" * 20_000: "ok",
        "<p>x": "x",
    }
    expected[long_text.replace("line", "<p>line")] = long_text
    rows = [
        (None, url, page) for page in expected for url in (None, "no host", "no host")
    ]
    result_df = extract_main_text(
        with_conflicting_columns(
            table(spark, rows, PAGE_SCHEMA), "text", "layout", "page", "kept"
        )
    )
    assert "html" not in result_df.columns
    assert_rows_equal(
        result_df.select("url", "text", "layout"),
        [(url, expected[page], "mine") for _, url, page in rows],
    )
    assert extract_main_text(table(spark, [], PAGE_SCHEMA)).count() == 0


@pytest.mark.parametrize("pages_per_host", [1, 50])
def test_keeps_article_text_despite_boilerplate_keywords_forms_and_links(
    spark, pages_per_host
):
    cases = {
        '<div class="content-sidebar-wrap"><div><p>{0}</div><div class=sidebar-primary>{1}</div></div>': "{0}",
        '<div>My site</div><article class="post category-social"><p>{0}</article>': "{0}",
        "<form><nav>Home</nav><div><p>{0}<form>{1}</form></div></form>": "{0}",
        '<article><p>{0}</p><section id="social-impact"><p>{1}</section><p class="social-share">{1}': "{0}\n{1}",
        '<article><p>{0} at <span class="share-price">42 dollars</span> today.</article>': "{0} at 42 dollars today.",
        "<article><p>{0}</p><div>See <a href=/more>{1}</a></div></article><div><a href=/>{1}</a></div>": "{0}\nSee {1}",
        '<main><article><p>{1}</article><div class="comments-area"><p>{1} {1}</div></main>': "{1}",
    }
    rng, rows, expected = random.Random(0), [], {}
    for host_id, (html_template, text_template) in (
        list(enumerate(cases.items())) * pages_per_host
    ):
        parts = generate_text(rng, 40), generate_text(rng, 12)
        expected[len(rows)] = text_template.format(*parts)
        rows.append(
            (
                len(rows),
                f"http://host{host_id}.example.org/{len(rows)}",
                html_template.format(*parts),
            )
        )
    assert extract_page_texts(spark, rows) == expected


def test_style_tree_matches_in_memory_reference(spark, sample_tables):
    pages_df = spark.read.parquet(f"{sample_tables}/pages.parquet")
    style_counts = defaultdict(Counter)
    text_counts = defaultdict(Counter)
    for page in records_of(pages_df):
        outline = Outline(page["url"].split("/")[2], page["html"])
        for container in outline.containers:
            style_counts[container.key][tuple(container.children)] += 1
        for container_index, text in {block[:2] for block in outline.blocks}:
            text_counts[outline.containers[container_index].key][text] += 1

    def compute_metrics(node: int) -> tuple:
        page_count = style_counts[node].total()
        chars = sum(len(text) * freq for text, freq in text_counts[node].items())
        presentation = -sum(
            freq / page_count * math.log(freq / page_count, page_count + 2)
            for freq in style_counts[node].values()
        )
        shared_chars = sum(
            len(text) * freq * math.log(freq, page_count + 2) ** 0.5
            for text, freq in text_counts[node].items()
        )
        return (
            page_count,
            len(style_counts[node]),
            presentation,
            1 - shared_chars / chars if chars else 0,
            chars / page_count,
        )

    tree_df = build_site_style_tree(pages_df).select(
        "node", "pages", "styles", "presentation", "content", "chars_per_page"
    )
    actual = {node: values for node, *values in map(dict.values, records_of(tree_df))}
    assert actual == {
        node: pytest.approx(compute_metrics(node), abs=1e-8) for node in style_counts
    }


def expected_article_text(page: dict) -> str:
    article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
    blocks = [
        re.sub("<[^>]*>", "", block) for block in re.split("</?(?:p|h1)>", article)
    ]
    return "\n".join(
        filter(None, [" ".join(html.unescape(block).split()) for block in blocks])
    )


def test_query_returns_article_text_for_each_page(spark, sample_tables):
    pages = records_of(spark.read.parquet(f"{sample_tables}/pages.parquet"))
    expected = [
        (
            page["page_id"],
            page["url"],
            expected_article_text(page),
            len(expected_article_text(page)),
        )
        for page in pages
    ]
    assert_rows_equal(queries.main_texts(spark, sample_tables), expected)


def test_query_extracts_articles_by_entropy_without_semantic_markup(
    spark, sample_tables, tmp_path
):
    pages = records_of(spark.read.parquet(f"{sample_tables}/pages.parquet"))
    container_tag_pattern = re.compile(
        r"<(/?)(article|nav|footer|header|aside|div|section)\b[^>]*>"
    )
    rows = [
        (
            page["page_id"],
            page["url"],
            container_tag_pattern.sub(r"<\1div>", page["html"]),
        )
        for page in pages
    ]
    table(spark, rows, PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    texts = {
        row["page_id"]: row["text"]
        for row in records_of(queries.main_texts(spark, tmp_path))
    }
    assert sum(
        texts[page["page_id"]] == expected_article_text(page) for page in pages
    ) > 0.9 * len(pages)
