"""Parse a page's HTML into a tree of layout containers and their text blocks."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

import xxhash

# Every alternative succeeds once started, consuming to the end of the page if needed, so malformed HTML takes linear time.
_HTML_TOKEN_PATTERN = re.compile(
    r"""
      ([^<]++)
    | <(script|style|title|textarea|noscript|iframe)(?![\w-])[^>]*+(?<!/)>.*?(?:</\2\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+)>?
    | <!--.*?(?:-->|\Z) | <[!?][^>]*+>?
    | (<)
    """,
    re.VERBOSE | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
# Numeric references this long are not valid code points, and Python refuses to parse integers with thousands of digits.
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LAYOUT_MODIFIER_PATTERN = re.compile(r"(?<![a-z])(?:has|with|without|no)[-_]\S*")

# HTML element categories.
_CONTAINER_TAGS = {
    "article",
    "aside",
    "center",
    "details",
    "dialog",
    "div",
    "fieldset",
    "footer",
    "form",
    "header",
}
_CONTAINER_TAGS |= {"main", "menu", "nav", "section"}
_WRAPPER_TAGS = {"article", "div", "form", "section"}
_COLLECTION_TAGS = {"dl", "ol", "table", "td", "th", "ul"}
_BLOCK_TAGS = {
    "address",
    "blockquote",
    "caption",
    "dd",
    "dt",
    "figcaption",
    "figure",
    "h1",
    "h2",
    "h3",
    "h4",
    "h5",
    "h6",
}
_BLOCK_TAGS |= (
    {"hr", "li", "p", "pre", "summary", "tr"} | _CONTAINER_TAGS | _COLLECTION_TAGS
)
_VOID_AND_ROOT_TAGS = {
    "area",
    "base",
    "body",
    "br",
    "col",
    "embed",
    "head",
    "hr",
    "html",
    "img",
    "input",
    "link",
    "meta",
}
_VOID_AND_ROOT_TAGS |= {"param", "source", "track", "wbr"}
_IMPLICITLY_CLOSED_BY = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th", "tr"),
    "th": ("td", "th", "tr"),
}

# Tags and class, id or role keywords that mark an element as boilerplate rather than main content.
_BOILERPLATE_TAGS = {
    "aside",
    "button",
    "dialog",
    "footer",
    "header",
    "menu",
    "nav",
    "select",
    "svg",
    "template",
}
_BOILERPLATE_KEYWORDS = {
    *(
        "ad",
        "ads",
        "advert",
        "advertisement",
        "banner",
        "promo",
        "sponsor",
        "sponsored",
    ),
    *("breadcrumb", "breadcrumbs", "menu", "nav", "navbar", "navigation", "pagination"),
    *(
        "complementary",
        "contentinfo",
        "footer",
        "header",
        "masthead",
        "related",
        "share",
        "sidebar",
        "social",
    ),
    *(
        "alert",
        "consent",
        "cookie",
        "cookies",
        "modal",
        "newsletter",
        "notice",
        "popup",
        "subscribe",
    ),
    *("comment", "comments", "replies", "reply"),
}
# Content priors for containers whose name only partly matches these keywords, and for forms, which may wrap a whole page.
HINTED, FORM = 0.25, 0.125


@dataclass
class Container:
    """A layout element. Containers at the same DOM path on a site's pages share the same ``key``.

    ``is_aside`` marks boilerplate: the tag or an entire class, id or role name identifies it as such, or it is nested
    in another boilerplate container. Weaker signals lower ``prior`` instead.
    """

    key: int
    parent: int | None
    label: str
    is_aside: bool = False
    is_article: bool = False
    opens_article: bool = False
    prior: float = 1.0
    has_text: bool = False
    children: list[str] = field(default_factory=list)


class Block(NamedTuple):
    """A paragraph, heading or table cell, with its container index, text, and fraction of text outside links."""

    container: int
    text: str
    unlinked_share: float


class Outline:
    """A parsed page: its ``containers``, with parents before children, and its ``blocks`` in document order.

    Character references are decoded and whitespace is collapsed. Unclosed and unmatched tags are tolerated at any depth.
    If all text would be classified as boilerplate, the wrappers around an article with a title are treated as content.
    """

    def __init__(self, site: str, html: str) -> None:
        self.site = site
        self._parse(html, wrappers=set())
        if self._title_place and all(
            self.containers[block.container].is_aside for block in self.blocks
        ):
            self._parse(
                html,
                wrappers={
                    container.key for container in self._enclosing(self._title_place)
                },
            )

    def _enclosing(self, container_index: int | None) -> Iterator[Container]:
        while container_index is not None:
            yield self.containers[container_index]
            container_index = self.containers[container_index].parent

    def _parse(self, html: str, wrappers: set[int]) -> None:
        self._wrappers, self._title_place = wrappers, None
        self.containers = [Container(stable_hash(self.site), None, "body")]
        self.blocks: list[Block] = []
        self._open: list[tuple[str, int | None]] = [("body", 0)]
        self._open_tags, self._siblings = Counter(), Counter()
        self._pieces, self._holder, self._linked_chars = [], 0, 0
        for (
            text,
            _,
            closing_slash,
            tag,
            attributes,
            literal_lt,
        ) in _HTML_TOKEN_PATTERN.findall(html.removeprefix("\ufeff")):
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            elif text or literal_lt:
                self._text(text or literal_lt)
        self._end_block()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end("p")
            if tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1][0], ()):
                self._end(self._open[-1][0])
        elif tag == "br":
            self._text(" ")
        if tag in _VOID_AND_ROOT_TAGS or attributes[-2:] in ("/", " /", '"/', "'/"):
            return
        container_index = self._open[-1][1]
        if container_index is not None:
            container_index = self._enter(container_index, tag, attributes)
        self._open.append((tag, container_index))
        self._open_tags[tag] += 1

    def _enter(self, parent_index: int, tag: str, attributes: str) -> int | None:
        """Return the container index for an element's content: a new container, the parent, or None for inline boilerplate."""
        parent = self.containers[parent_index]
        name_tokens, boilerplate_hints, is_hidden = (
            _parse_element_hints(attributes) if attributes else (set(), set(), False)
        )
        boilerplate_hints |= {tag} & _BOILERPLATE_TAGS
        if parent.is_article:
            boilerplate_hints.discard("header")
            if tag == "h1":
                self._title_place = self._title_place or parent_index
        is_boilerplate = is_hidden or bool(boilerplate_hints)
        if tag not in _BLOCK_TAGS:
            return None if is_boilerplate else parent_index
        label = ".".join([tag, *sorted(name_tokens)])
        parent.children.append(label)
        in_text_flow = parent.has_text and not name_tokens
        prior = (
            FORM
            if tag == "form"
            else 1.0 if name_tokens.isdisjoint(_BOILERPLATE_KEYWORDS) else HINTED
        )
        if not (
            is_boilerplate
            or prior < 1
            or tag in _CONTAINER_TAGS
            or (tag in _COLLECTION_TAGS and not in_text_flow)
        ):
            return parent_index
        self._siblings[parent_index, label] += 1
        key = stable_hash(f"{parent.key} {label} {self._siblings[parent_index, label]}")
        if key in self._wrappers and tag in _WRAPPER_TAGS:
            is_boilerplate = is_hidden
        is_boilerplate = (
            is_hidden if tag == "main" else is_boilerplate or parent.is_aside
        )
        opens_article = tag in ("article", "main")
        self.containers.append(
            Container(
                key,
                parent_index,
                label,
                is_boilerplate,
                parent.is_article or opens_article,
                opens_article,
                prior,
            )
        )
        return len(self.containers) - 1

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        while self._open_tags.get(tag):
            if tag not in _BLOCK_TAGS and self._open[-1][0] in _BLOCK_TAGS:
                return
            closed_tag, _ = self._open.pop()
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _text(self, raw: str) -> None:
        if self._open[-1][1] is not None:
            self._pieces.append(
                text := (
                    unescape(_OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", raw))
                    if "&" in raw
                    else raw
                )
            )
            self._holder = self._open[-1][1]
            if self._open_tags.get("a") and not self._open_tags.get("h1"):
                self._linked_chars += len(text.strip())

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(
                        self._holder, text, max(1 - self._linked_chars / len(text), 0.0)
                    )
                )
                self.containers[self._holder].has_text = True
            self._pieces, self._linked_chars = [], 0


def stable_hash(text: str) -> int:
    """Return a signed 64-bit hash that is deterministic across processes."""
    return xxhash.xxh3_64_intdigest(text.encode()) - 2**63


def _parse_element_hints(attributes: str) -> tuple[set[str], set[str], bool]:
    """Return all class, id and role tokens, the tokens of names made only of boilerplate keywords, and a hidden flag."""
    token_sets, is_hidden = [], False
    for name, *value in _ATTRIBUTE_PATTERN.findall(attributes):
        name, value = name.lower(), "".join(value)
        if name in ("class", "id", "role"):
            token_sets += [
                {*map(str.lower, _NAME_PART_PATTERN.findall(item))}
                for item in _LAYOUT_MODIFIER_PATTERN.sub("", value).split()
            ]
        elif name == "hidden" or (
            name == "style" and "display:none" in value.lower().replace(" ", "")
        ):
            is_hidden = True
    return (
        set().union(*token_sets),
        set().union(*filter(_BOILERPLATE_KEYWORDS.issuperset, token_sets)),
        is_hidden,
    )
