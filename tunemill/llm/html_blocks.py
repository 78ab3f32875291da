"""Split an HTML page into text blocks in a single linear-time pass that tolerates malformed markup."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from enum import IntEnum
from typing import NamedTuple

# HTML tag groups. Block tags end a text block, containers group blocks, void tags have no content, non-rendered tags
# have content that is not displayed, list and table tags are implicitly closed by a sibling, and FURNITURE tags hold
# boilerplate rather than article content.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article aside body center dialog div footer form header html main menu nav section td".split()
)
BLOCK_TAGS = HEADING_TAGS | CONTAINER_TAGS | frozenset("""
    address blockquote caption dd details dl dt fieldset figcaption figure hr li ol p pre summary table th tr ul
    """.split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
NON_RENDERED_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
LIST_AND_TABLE_TAGS = frozenset("dd dt li td th tr".split())
FURNITURE = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg template video".split()
)

# Keywords and patterns in a class, id or role that sites use to mark boilerplate or the article itself.
BOILERPLATE_WORDS = frozenset("""
    ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment commentlist
    comments complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr masthead menu modal
    nav navbar navigation newsletter notice pager pagination popup promo related replies reply respond search share
    sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget
    """.split())
# Boilerplate keywords that also appear on elements wrapping the article, e.g. content-sidebar-wrap.
LAYOUT_WORDS = frozenset("menu nav navbar sidebar widget".split())
HIDDEN_CLASS_NAMES = frozenset("screen-reader-text sr-only visually-hidden".split())
ARTICLE_NAME_PATTERN = re.compile(
    r"(?:article|entry|post|story)[-_]*(?:body|content|text)?"
)
MAIN_NAME_PATTERN = re.compile(r"main|(?:main[-_]*)?content")
# A name such as has-sidebar or tag-cookies describes the page, not the element.
MODIFIER_NAME_PATTERN = re.compile(
    r"(?:^|[-_])(?:and|category|has|no|tag|with|without)[-_]"
)
# On an article, a name such as comments-open is a state flag, not a boilerplate marker.
STATE_NAME_PATTERN = re.compile(r"[-_](?:closed|disabled|enabled|open)$")

# Headings of comment sections and related-article lists, in English, German, French and Spanish.
TRAILER_HEADING_PATTERN = re.compile(
    r"(?:(?:[0-9]++|no|one|reader) )?(?:comments?|kommentare?|commentaires?|comentarios?)(?: \([0-9]++\))? ?:?"
    r"|(?:[0-9]++|one) (?:repl(?:y|ies)|responses?)|(?:leave|add|post) a (?:comment|reply)"
    r"|related (?:articles|posts|stories)|ähnliche beiträge|articles similaires|artículos relacionados",
    re.IGNORECASE,
)

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in NON_RENDERED_TAGS
}
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*+:\s*+none|visibility\s*+:\s*+hidden")
# Used to truncate long decimal character references: eight digits already exceed the Unicode range, and Python
# refuses to parse integers with thousands of digits.
_DECIMAL_REFERENCE_PATTERN = re.compile(r"&#(?=[0-9]{9})0*+([0-9]{0,8}+)[0-9]*+")


class Region(IntEnum):
    """The page region of a block, inferred from markup. Higher values are more likely to contain the article.

    FURNITURE is boilerplate. LAYOUT is boilerplate that may turn out to wrap a marked article.
    """

    FURNITURE = 0
    LAYOUT = 1
    FORM = 2
    ARTICLE_HEADER = 3
    UNMARKED = 4
    MAIN = 5
    ARTICLE = 6


class Block(NamedTuple):
    """A text block with its link density (the fraction of text in links) and ``container`` id, where 0 is the page.

    ``article`` is the id of the outermost enclosing marked article, or 0. ``is_wrapped`` is true inside LAYOUT.
    """

    text: str
    link_density: float
    is_heading: bool
    region: Region
    container: int
    article: int
    is_wrapped: bool


class _Element(NamedTuple):
    """An open element. The depths are the stack indices of the innermost block element and container."""

    tag: str = ""
    n_blocks_before: int = 0
    block_depth: int = 0
    container_depth: int = 0
    container: int = 0
    article: int = 0
    region: Region = Region.UNMARKED
    is_wrapped: bool = False
    in_code: bool = False


def _is_self_closing(attributes: str) -> bool:
    """Return whether a tag ends in a slash that is not part of an unquoted attribute value."""
    return attributes.endswith("/") and attributes[-2:-1].strip() in ("", '"', "'")


def _tokenize_html(page: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield (preceding text, tag, is end tag, attributes) per tag. The tag is empty for comments and end of input."""
    position = 0
    while match := _MARKUP_PATTERN.search(page, position):
        tag = (match[2] or "").lower()
        is_end_tag = bool(match[1])
        attributes = match[3] or ""
        yield page[position : match.start()], tag, is_end_tag, attributes
        position = match.end()
        if (
            tag in NON_RENDERED_TAGS
            and not is_end_tag
            and not _is_self_closing(attributes)
        ):
            position = _END_TAG_PATTERNS[tag].search(page, position).start()
    yield page[position:], "", False, ""


def _is_main(tag: str, attributes: dict[str, str]) -> bool:
    return tag == "main" or attributes.get("role") == "main"


def _classify_region(tag: str, attributes: dict[str, str], parent: _Element) -> Region:
    if parent.in_code or tag in ("html", "body"):
        return parent.region
    if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    ):
        return Region.FURNITURE
    if _is_main(tag, attributes):
        return max(parent.region, Region.MAIN)
    # Treat nav as LAYOUT rather than FURNITURE, because an unclosed nav contains the rest of the page.
    if parent.region is Region.FURNITURE or (tag in FURNITURE and tag != "nav"):
        return Region.FURNITURE

    # Ignore heading ids: they are generated from the heading text and can contain any keyword.
    keys = ["class", "role", "itemprop"] + ["id"] * (
        tag in BLOCK_TAGS and tag not in HEADING_TAGS
    )
    names = [
        name
        for key in keys
        for name in attributes.get(key, "").split()
        if not MODIFIER_NAME_PATTERN.search(name)
    ]
    is_article = tag == "article" or (
        tag in CONTAINER_TAGS
        and any(ARTICLE_NAME_PATTERN.fullmatch(name.lower()) for name in names)
    )
    names = [
        name for name in names if not (is_article and STATE_NAME_PATTERN.search(name))
    ]
    words = {
        word.lower()
        for name in names
        for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)
    }
    boilerplate_matches = words & BOILERPLATE_WORDS
    if (
        not boilerplate_matches <= LAYOUT_WORDS
        or "sidebar" in names
        or not HIDDEN_CLASS_NAMES.isdisjoint(names)
    ):
        return Region.FURNITURE
    if boilerplate_matches or tag == "nav" or attributes.get("aria-hidden") == "true":
        return Region.LAYOUT
    if tag == "header" or "header" in words:
        return (
            Region.LAYOUT
            if parent.region in (Region.UNMARKED, Region.LAYOUT)
            else Region.ARTICLE_HEADER
        )
    # Some sites wrap their whole page in a form, so an article inside a form still counts.
    if is_article:
        return Region.ARTICLE
    if tag in CONTAINER_TAGS and any(
        MAIN_NAME_PATTERN.fullmatch(name.lower()) for name in names
    ):
        return max(parent.region, Region.MAIN)
    return min(parent.region, Region.FORM) if tag == "form" else parent.region


class _BlockParser:
    """Incremental parser that tracks the stack of open elements, the current block's text and the completed blocks."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._open = [_Element()]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._n_linked = self._n_containers = 0
        # Links do not nest: any <a> start or end tag closes the previous link.
        self._link_depth = 0

    def add_text(self, raw_text: str) -> None:
        text = (
            html.unescape(_DECIMAL_REFERENCE_PATTERN.sub(r"&#0\1", raw_text))
            if "&" in raw_text
            else raw_text
        )
        self._pieces.append(text)
        if self._link_depth:
            self._n_linked += sum(map(len, text.split()))

    def end_block(self) -> None:
        if words := "".join(self._pieces).split():
            text, element = " ".join(words), self._open[-1]
            is_heading = self._open[element.block_depth].tag in HEADING_TAGS
            link_density = self._n_linked / (len(text) - len(words) + 1)
            if is_heading and TRAILER_HEADING_PATTERN.fullmatch(text):
                element = self._start_trailer(element)
            context = (
                element.region,
                element.container,
                element.article,
                element.is_wrapped,
            )
            self.blocks.append(Block(text, link_density, is_heading, *context))
        self._pieces, self._n_linked = [], 0

    def _start_trailer(self, heading: _Element) -> _Element:
        """Reclassify an unmarked container starting with this heading as boilerplate, unless it is the page title."""
        depth = heading.container_depth
        is_unmarked = (
            depth > 0 and self._open[depth].region is self._open[depth - 1].region
        )
        is_first = self._open[depth].n_blocks_before == len(self.blocks) > 0
        if is_unmarked and is_first and not self._depths["h1"]:
            self._open[depth:] = [
                element._replace(region=Region.FURNITURE)
                for element in self._open[depth:]
            ]
        return self._open[-1]

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            depth = self._open[-1].block_depth
            if self._open[depth].tag == "p" or (
                self._open[depth].tag == tag and tag in LIST_AND_TABLE_TAGS
            ):
                self._close_from(depth)
        if tag == "br":
            self._pieces.append(" ")
        if tag in VOID_TAGS or _is_self_closing(raw_attributes):
            return

        parent, depth = self._open[-1], len(self._open)
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        # Treat a nested <article> as a reader comment on the outer one.
        region = (
            Region.FURNITURE
            if tag == "article" and self._depths[tag]
            else _classify_region(tag, attributes, parent)
        )
        if region is not parent.region:
            self.end_block()
        is_container = tag in CONTAINER_TAGS and tag not in ("html", "body")
        self._n_containers += is_container
        self._depths[tag].append(depth)
        if tag == "a":
            self._link_depth = depth if "href" in attributes else 0
        self._open.append(
            _Element(
                tag,
                n_blocks_before=len(self.blocks),
                block_depth=depth if tag in BLOCK_TAGS else parent.block_depth,
                container_depth=depth if is_container else parent.container_depth,
                container=self._n_containers if is_container else parent.container,
                article=parent.article
                or (self._n_containers if region is Region.ARTICLE else 0),
                region=region,
                is_wrapped=region is Region.LAYOUT
                or (parent.is_wrapped and not _is_main(tag, attributes)),
                in_code=parent.in_code or tag in ("pre", "code"),
            )
        )

    def close(self, tag: str) -> None:
        """Close the innermost matching element and its descendants. An inline end tag does not close a block."""
        depths = self._depths[tag]
        if tag in BLOCK_TAGS:
            self.end_block()
        if tag == "a":
            self._link_depth = 0
        if depths and (
            tag in BLOCK_TAGS
            or tag in FURNITURE
            or depths[-1] > self._open[-1].block_depth
        ):
            self._close_from(depths[-1])

    def _close_from(self, depth: int) -> None:
        if self._open[-1].region is not self._open[depth - 1].region:
            self.end_block()
        if self._link_depth >= depth:
            self._link_depth = 0
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()


def parse_blocks(page: str) -> list[Block]:
    """Return the non-empty blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    for text, tag, is_end_tag, attributes in _tokenize_html(
        page.removeprefix("\N{BYTE ORDER MARK}")
    ):
        if text:
            parser.add_text(text)
        if is_end_tag:
            parser.close(tag)
        elif tag:
            parser.open(tag, attributes)
    parser.end_block()
    return parser.blocks
