"""Split an HTML page into text blocks, each annotated with its markup context.

The scanner tolerates the same malformed markup as browsers, such as unclosed elements, and runs
in linear time on any input.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Block-level elements, which delimit text blocks.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav"
    " ol p pre section summary table tbody td tfoot th thead tr ul".split()
)

# Void elements, and elements implicitly closed by a sibling with the same tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
SIBLING_TAGS = frozenset("a dd dt li option td th tr".split())

# Elements that never contain article text.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg template"
    " video".split()
)

# Class, id and role keywords that mark non-editorial content and page chrome.
NON_CONTENT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts comment comments consent cookie"
    " cookies disqus gdpr newsletter promo replies sponsor sponsored".split()
)
PAGE_CHROME_WORDS = frozenset(
    "banner breadcrumb breadcrumbs contentinfo footer login masthead menu modal nav navbar"
    " navigation pager pagination popup sidebar signup subscribe toolbar topbar widget".split()
)

# These mark boilerplate only among filler words: "related-posts" matches, "related-work" does not.
AMBIGUOUS_WORDS = frozenset(
    "alert complementary copyright dialog disclaimer foot notice recommended related reply respond"
    " share sharing social".split()
)
CONTENT_WORDS = frozenset("article content entry main post story".split())
FILLER_WORDS = CONTENT_WORDS | frozenset(
    "area articles bar block body bottom box buttons container icons item items left links list"
    " media page posts reader right section site slot stories text tools top unit user wrap"
    " wrapper".split()
)

# Certainty levels for an element containing the article, from weakest to strongest.
NAMED, MAIN, ARTICLE = 1, 2, 3

# Certainty levels for boilerplate: possibly just a wrapper, explicitly marked, or never content.
SUSPECTED, DECLARED, CERTAIN = 1, 2, 3

_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])"
    r".*?(?:</(?P=raw)\b[^>]*+>?|\Z)"
    r"|<(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)"
    r"""(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|<[!?/][^>]*+>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# A class such as "has-sidebar" describes the surrounding layout, not the element itself.
_LAYOUT_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Python refuses to parse integers with thousands of digits, which are invalid code points anyway.
_OVERSIZED_CHAR_REF = re.compile(r"&#0*+\d{8,}+;?")
_ZERO_PADDED_CHAR_REF = re.compile(r"&#0+(?=\d)")


class ArticleCandidate(NamedTuple):
    """An element that may contain the article, with its certainty level and start offset."""

    certainty: int
    start: int


@dataclass(frozen=True, eq=False, repr=False)
class BoilerplateElement:
    """An element flagged as boilerplate, linked to its nearest flagged ancestor."""

    certainty: int
    outer: BoilerplateElement | None


class ElementContext(NamedTuple):
    """An open element and the state it inherits from its ancestors."""

    tag: str = ""
    block_tag: str = ""
    furniture: BoilerplateElement | None = None
    is_link: bool = False
    region: ArticleCandidate | None = None

    @property
    def doubt(self) -> int:
        return self.furniture.certainty if self.furniture else 0


@dataclass
class Block:
    text: str
    link_chars: int
    context: ElementContext


def split_blocks(page: str) -> list[Block]:
    """Return the non-empty blocks in order, with entities decoded and whitespace collapsed."""
    scanner, position = _Scanner(), 0
    for markup in _MARKUP.finditer(page):
        if markup.start() > position:
            scanner.add_text(page[position : markup.start()])
        position = markup.end()
        if not markup["tag"]:
            continue
        if markup["closing"]:
            scanner.close(markup["tag"].lower())
        else:
            scanner.open(markup["tag"].lower(), markup["attributes"], position)
    scanner.add_text(page[position:])
    scanner.end_block()
    return scanner.blocks


class _Scanner:
    def __init__(self):
        self.blocks: list[Block] = []
        self._stack = [ElementContext()]
        self._open: Counter[str] = Counter()
        self._pieces: list[tuple[str, ElementContext]] = []
        self._after_break = False

    def add_text(self, raw: str) -> None:
        if "&#" in raw:
            raw = _ZERO_PADDED_CHAR_REF.sub("&#", _OVERSIZED_CHAR_REF.sub("�", raw))
        self._pieces.append((unescape(raw), self._stack[-1]))
        self._after_break = self._after_break and raw.isspace()

    def open(self, tag: str, attributes: str, position: int) -> None:
        if tag == "br":
            # A single <br> is whitespace; two in a row end the paragraph.
            self.end_block() if self._after_break else self.add_text(" ")
            self._after_break = True
        elif tag in BLOCK_TAGS:
            self.close("p")
        if tag in SIBLING_TAGS and tag in (
            self._stack[-1].tag,
            self._stack[-1].block_tag,
        ):
            self.close(tag)
        if tag not in VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            self._stack.append(
                _build_child_context(self._stack[-1], tag, attributes, position)
            )
            self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        if self._open[tag]:
            while (closed_tag := self._stack.pop().tag) != tag:
                self._open[closed_tag] -= 1
            self._open[tag] -= 1

    def end_block(self) -> None:
        if not self._pieces:
            return
        pieces, self._pieces = self._pieces, []
        # Drop inline buttons and hidden text. A class name alone never removes inline text.
        content = [piece for piece in pieces if piece[1].doubt < CERTAIN]
        if any(text.strip() for text, _ in content):
            pieces = content
        text = " ".join("".join(text for text, _ in pieces).split())
        if text:
            link_chars = sum(
                len(" ".join(text.split())) for text, ctx in pieces if ctx.is_link
            )
            contexts = (ctx for text, ctx in pieces if text.strip())
            self.blocks.append(
                Block(text, link_chars, min(contexts, key=lambda ctx: ctx.doubt))
            )


def _build_child_context(
    parent: ElementContext, tag: str, attribute_text: str, position: int
) -> ElementContext:
    attributes, words, boilerplate_level = {}, frozenset(), 0
    if attribute_text and tag not in ("html", "body"):
        matches = _ATTRIBUTE.findall(attribute_text)
        attributes = {name.lower(): "".join(value) for name, *value in matches}
        names = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
        words, boilerplate_level = _classify_element_names(names)

    if tag == "article":
        article_level = ARTICLE
    elif tag == "main" or attributes.get("role") == "main":
        article_level = MAIN
    else:
        article_level = NAMED if tag in BLOCK_TAGS and words & CONTENT_WORDS else 0
    parent_article_level = parent.region.certainty if parent.region else 0
    is_header = tag == "header" or "header" in words
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
        attributes.get("style", "")
    )
    # Treat a nested <article> as a user comment.
    is_comment = article_level == parent_article_level == ARTICLE
    if tag in BOILERPLATE_TAGS or is_hidden:
        boilerplate_level = CERTAIN
    elif is_comment or (is_header and not article_level and not parent_article_level):
        boilerplate_level = DECLARED
    elif tag == "form":
        boilerplate_level = max(boilerplate_level, SUSPECTED)
    boilerplate = (
        BoilerplateElement(max(boilerplate_level, parent.doubt), parent.furniture)
        if boilerplate_level
        else parent.furniture
    )
    # Classes like "story-text" often repeat across an article, so treat them all as one region.
    region = ArticleCandidate(article_level, position if article_level > NAMED else 0)
    return ElementContext(
        tag,
        tag if tag in BLOCK_TAGS else parent.block_tag,
        None if article_level == MAIN else boilerplate,
        parent.is_link or (tag == "a" and "href" in attributes),
        region if article_level > parent_article_level else parent.region,
    )


def _classify_element_names(names: str) -> tuple[frozenset[str], int]:
    """Return the words in an element's classes, id and role, and their boilerplate level."""
    all_words, boilerplate_level = set(), 0
    for name in _LAYOUT_CLASS.sub("", names).split():
        words = {word.lower() for word in _NAME_WORD.findall(name)}
        all_known = (
            not words
            - NON_CONTENT_WORDS
            - PAGE_CHROME_WORDS
            - AMBIGUOUS_WORDS
            - FILLER_WORDS
        )
        if all_known and (words & NON_CONTENT_WORDS or words & AMBIGUOUS_WORDS):
            boilerplate_level = DECLARED
        elif words & NON_CONTENT_WORDS or words & PAGE_CHROME_WORDS:
            boilerplate_level = max(boilerplate_level, SUSPECTED)
        all_words |= words
    return frozenset(all_words), boilerplate_level
