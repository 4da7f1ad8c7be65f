"""Main-text extraction using a site style tree (SST).

The pages of each host are merged into a tree in which a node represents the containers at one DOM position.
Template boilerplate has the same structure and text on every page, while real content varies. A node's importance
is therefore derived from two entropies: that of its presentation styles, and that of its text distribution across
pages. Low-importance subtrees are pruned from each page. On a small host a rotating ad may never repeat, so text
that also appears in the same kind of container on other hosts is down-weighted as well.

The tree is a DataFrame with one row per node, built by aggregation, so no task has to hold an entire host in memory.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from idlemast.llm.page_outline import HINTED, Outline, stable_hash
from idlemast.operators.keyed import join_summary
from idlemast.workspace import materialize

# Pseudo-count added to a node's page count when normalizing entropies, since two matching pages are weak evidence.
_SMOOTHING_PAGES = 2
# Each additional style of a node shifts this fraction of the remaining weight from content to presentation.
_PRESENTATION_WEIGHT = 0.1
# Weight of text outside the article, on pages whose markup identifies one.
_OUTSIDE_ARTICLE_WEIGHT = 0.25

_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
_SKELETON_SCHEMA = """
    layout bigint,
    nodes array<struct<
        node: bigint, parent: int, label: string, style: bigint, weight: double, prior: double, opens_article: boolean
    >>,
    features array<struct<node: bigint, feature: bigint, chars: bigint, unlinked_chars: double>>
"""
_CONTENT_SCHEMA = "layout bigint, blocks array<struct<container: int, text: string>>"


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Replace ``html`` with ``text``, which holds the page's important blocks in document order, one per line.

    A subtree is pruned if its importance is below ``threshold`` times that of the page's main node. The cutoff is
    relative so that a host of duplicate pages keeps its articles. Markup heuristics cover cases that entropy cannot,
    such as reader comments and single-page hosts. Elements that a tag or an exact class name marks as navigation,
    ads, comments or similar have zero importance. Text outside a marked article is down-weighted, as are links, forms
    and partial name matches such as ``sidebar-wrap``; see ``compute_keep_mask``.

    Null or empty HTML yields empty text, and long pages are not truncated. A page whose ``url`` is null or has no host
    is treated as its own site. Duplicate rows are each counted and preserved, and empty input yields empty output.
    All other columns are preserved, except that an existing ``text`` column is overwritten.
    """
    skeletons = _extract_skeletons(pages)
    totals = _aggregate_totals(skeletons)
    layout_nodes = (
        skeletons.select("layout", F.posexplode("nodes").alias("place", "entry"))
        .groupBy(
            "layout",
            "place",
            "entry.node",
            "entry.parent",
            "entry.weight",
            "entry.prior",
            "entry.opens_article",
        )
        .agg(F.count("*").alias("layout_pages"))
    )
    metric_cols = (
        "styles",
        "presentation",
        "content",
        "unlinked",
        "originality",
        "chars_per_page",
    )
    tree = _merge_skeletons(skeletons, totals.features).select(
        "node", "pages", *metric_cols
    )
    node_struct = F.struct(
        "place", "parent", "weight", "prior", "opens_article", *metric_cols
    )

    @F.arrow_udf("array<boolean>")
    def keep_mask_udf(layouts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_keep_mask(layout.as_py(), threshold) for layout in layouts],
            pa.list_(pa.bool_()),
        )

    # Pages with the same containers share a layout and therefore a keep mask. A layout is no larger than one page.
    keep_masks = (
        join_summary(layout_nodes, tree, "node", "pages", totals.nodes, F.col("layout"))
        .groupBy("layout", "layout_pages")
        .agg(F.sort_array(F.collect_list(node_struct)).alias("nodes"))
        .select("layout", "layout_pages", keep_mask_udf("nodes").alias("kept"))
    )
    page = F.struct("*").dropFields("html").alias("page")
    contents = pages.select(
        page,
        F.xxhash64("url", "html").alias("spread"),
        _map_page_outlines(_build_content_row, _CONTENT_SCHEMA),
    )
    text = F.expr(
        r"array_join(filter(blocks, block -> kept[block.container]).text, '\n')"
    )
    joined = join_summary(
        contents, keep_masks, "layout", "layout_pages", totals.pages, F.col("spread")
    )
    return joined.select(F.col("page").withField("text", text).alias("page")).select(
        "page.*"
    )


def build_site_style_tree(pages: DataFrame) -> DataFrame:
    """Build the style trees of all hosts: one row per ``node`` with ``host``, ``parent_node``, ``label`` and metrics.

    ``pages`` is the number of pages containing the node, and ``styles`` is its number of distinct child sequences.
    ``presentation`` is the entropy of those styles, from 0 to 1. Each of the node's own text blocks also has an entropy
    across pages, and ``content`` is 1 minus the length-weighted mean of their square roots. The square root makes
    rotating text, such as ads, score almost like static text. ``originality`` is the length-weighted mean of 1 over the
    number of hosts that show a block under the same label, after removing each site's own name. ``chars_per_page`` is
    the mean text length per page, and ``unlinked`` is the fraction of that text outside links.
    """
    skeletons = _extract_skeletons(pages)
    return _merge_skeletons(skeletons, _aggregate_totals(skeletons).features)


def compute_keep_mask(nodes: Sequence[dict], threshold: float) -> list[bool]:
    """Return whether to keep each node's own text, given one layout's nodes with parents before children.

    The main node is the one with the highest length-weighted text importance, and no subtree containing it is pruned.
    Prior and link penalties apply when selecting it. They are then waived for the main node, its ancestors and its
    article, within which only forms keep their prior.

    A subtree's composite importance is the size-weighted mean importance of its own text and its children, boosted by
    its presentation entropy. Outside the article, importance is scaled down by originality relative to the main node.
    """
    sizes = [node["chars_per_page"] for node in nodes]
    initial_scores = _compute_text_importances(
        nodes, _apply_priors(nodes, [node["prior"] for node in nodes]), article=set()
    )
    main_idx = max(range(len(nodes)), key=lambda i: initial_scores[i] * sizes[i])
    main_path = [main_idx]
    while nodes[main_path[-1]]["parent"] is not None:
        main_path.append(nodes[main_path[-1]]["parent"])
    article = {next((i for i in main_path if nodes[i]["opens_article"]), main_idx)}
    priors = []
    for i, node in enumerate(nodes):
        # The body (index 0) spans the whole page, so its children don't join the article even if it is the main node.
        if node["parent"] and node["parent"] in article:
            article.add(i)
        priors.append(
            1.0
            if i in main_path or (i in article and node["prior"] == HINTED)
            else node["prior"]
        )

    weights = _apply_priors(nodes, priors)
    text_scores = _compute_text_importances(nodes, weights, article)
    weighted_sums = [
        importance * chars for importance, chars in zip(text_scores, sizes)
    ]
    for i in set(range(len(nodes))) - article:
        weighted_sums[i] *= min(
            nodes[i]["originality"] / nodes[main_idx]["originality"], 1
        )
    cutoff = threshold * text_scores[main_idx]
    subtree_scores = [0.0] * len(nodes)
    for i in reversed(range(1, len(nodes))):
        mean = weighted_sums[i] / sizes[i] if sizes[i] else 0.0
        subtree_scores[i] = (
            _add_presentation_importance(nodes[i], weights[i], mean) if mean else 0.0
        )
        if subtree_scores[i]:
            weighted_sums[nodes[i]["parent"]] += subtree_scores[i] * sizes[i]
            sizes[nodes[i]["parent"]] += sizes[i]
    keep_subtree = [True]
    for i in range(1, len(nodes)):
        keep_subtree.append(
            keep_subtree[nodes[i]["parent"]]
            and (i in main_path or subtree_scores[i] >= cutoff)
        )
    return [
        keep_subtree[i] and node["weight"] > 0 and text_scores[i] >= cutoff
        for i, node in enumerate(nodes)
    ]


def _apply_priors(nodes: Sequence[dict], priors: Sequence[float]) -> list[float]:
    """Multiply each node's weight by the minimum prior on its path from the root."""
    min_priors = [1.0]
    for node, prior in zip(nodes[1:], priors[1:]):
        min_priors.append(min(min_priors[node["parent"]], prior))
    return [node["weight"] * prior for node, prior in zip(nodes, min_priors)]


def _compute_text_importances(
    nodes: Sequence[dict], weights: Sequence[float], article: set[int]
) -> list[float]:
    """Compute the importance of each node's own text. Link text outside ``article`` is treated as boilerplate."""
    return [
        _add_presentation_importance(
            node,
            weight,
            weight * node["content"] * (1 if i in article else node["unlinked"]),
        )
        for i, (node, weight) in enumerate(zip(nodes, weights))
    ]


def _add_presentation_importance(
    node: dict, weight: float, content_score: float
) -> float:
    presentation_share = 1 - (1 - _PRESENTATION_WEIGHT) ** node["styles"]
    return (
        content_score
        + max(weight - content_score, 0) * presentation_share * node["presentation"]
    )


def _host() -> Column:
    return F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_PATTERN, 1))


def _map_page_outlines(
    build_row: Callable[[Outline], tuple], schema_ddl: str
) -> Column:
    """Apply ``build_row`` to each page's outline and expand the result into the columns of ``schema_ddl``."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def parse_pages_udf(hosts: pa.Array, documents: pa.Array) -> pa.Array:
        htmls = (document.as_py() or "" for document in documents)
        outlines = (
            Outline(host or f"/{html}", html)
            for host, html in zip(hosts.tolist(), htmls)
        )
        return pa.array(list(map(build_row, outlines)), arrow_type)

    return F.inline(
        F.array(parse_pages_udf(F.make_valid_utf8(_host()), F.make_valid_utf8("html")))
    )


def _extract_skeletons(pages: DataFrame) -> DataFrame:
    """Materialize each page's structure without its text. Re-parsing later is cheaper than storing the text."""
    return materialize(
        pages.select(
            _host().alias("host"),
            _map_page_outlines(_build_skeleton_row, _SKELETON_SCHEMA),
        )
    )


def _aggregate_totals(skeletons: DataFrame) -> Row:
    size_aggs = [
        F.expr(f"coalesce(sum(size({name})), 0) AS {name}")
        for name in ("nodes", "features")
    ]
    return skeletons.agg(F.count("*").alias("pages"), *size_aggs).first()


def _merge_skeletons(skeletons: DataFrame, total_features: int) -> DataFrame:
    key_cols = ("host", "node", "parent_node", "label")
    style_stats = (
        skeletons.selectExpr(
            "host",
            "inline(transform(nodes, it -> struct(it, get(nodes, it.parent).node AS up)))",
        )
        .groupBy(
            "host", "it.node", F.col("up").alias("parent_node"), "it.label", "it.style"
        )
        .count()
        .groupBy(*key_cols)
        .agg(
            F.sum("count").alias("pages"),
            F.count("*").alias("styles"),
            F.expr("sum(count * ln(count)) AS alike"),
        )
    )
    features = skeletons.select("host", F.inline("features"))
    cross_host_features = (
        features.groupBy("feature")
        .agg(F.count_distinct("host").alias("hosts"))
        .where("hosts > 1")
    )
    feature_stats = features.groupBy("node", "feature").agg(
        F.count("*").alias("holders"),
        F.sum("chars").alias("chars"),
        F.sum("unlinked_chars").alias("unlinked"),
    )
    text_stats = (
        join_summary(
            feature_stats,
            cross_host_features,
            "feature",
            "hosts",
            total_features,
            F.col("node"),
        )
        .groupBy("node")
        .agg(
            F.sum("chars").alias("chars"),
            F.sum("unlinked").alias("unlinked"),
            F.expr("sum(chars * sqrt(ln(holders))) AS shared"),
            F.expr("sum(chars / coalesce(hosts, 1)) AS original"),
        )
    )
    return style_stats.join(text_stats, "node", "left").selectExpr(
        *key_cols,
        "pages",
        "styles",
        f"round(greatest(ln(pages) - alike / pages, 0) / ln(pages + {_SMOOTHING_PAGES}), 9) AS presentation",
        f"round(coalesce((chars - shared / sqrt(ln(pages + {_SMOOTHING_PAGES}))) / chars, 0), 9) AS content",
        "round(coalesce(unlinked / chars, 0), 9) AS unlinked",
        "greatest(round(coalesce(original / chars, 1), 9), 1e-9) AS originality",
        "coalesce(chars, 0) / pages AS chars_per_page",
    )


def _compute_markup_weights(outline: Outline) -> list[float]:
    """Compute a weight from 0 to 1 for each container, based on markup alone."""
    has_article = any(
        c.is_article and c.has_text and not c.is_aside for c in outline.containers
    )
    outside_weight = _OUTSIDE_ARTICLE_WEIGHT if has_article else 1.0
    return [
        0.0 if c.is_aside else 1.0 if c.is_article else outside_weight
        for c in outline.containers
    ]


def _hash_layout(outline: Outline, weights: list[float]) -> int:
    return stable_hash(f"{[c.key for c in outline.containers]} {weights}")


def _build_skeleton_row(outline: Outline) -> tuple:
    weights = _compute_markup_weights(outline)
    styles = [stable_hash(" ".join(c.children)) for c in outline.containers]
    nodes = [
        (c.key, c.parent, c.label, style, weight, c.prior, c.opens_article)
        for c, style, weight in zip(outline.containers, styles, weights)
    ]
    # Deduplicate so that repeated text counts only once per page and container.
    features = {}
    for container_idx, text, unlinked_share in outline.blocks:
        container = outline.containers[container_idx]
        feature = stable_hash(f"{container.label} {text.replace(outline.site, '')}")
        features[container.key, feature] = (len(text), len(text) * unlinked_share)
    return (
        _hash_layout(outline, weights),
        nodes,
        [key + sizes for key, sizes in features.items()],
    )


def _build_content_row(outline: Outline) -> tuple:
    return _hash_layout(outline, _compute_markup_weights(outline)), [
        (block.container, block.text) for block in outline.blocks
    ]
