"""Split an HTML page into text blocks, each annotated with context from its ancestor elements."""

from __future__ import annotations

import re
import sys
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Tag categories: block-level, void (no end tag), hidden (no visible prose) and boilerplate.
_BLOCK_TAGS = frozenset("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul
    """.split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "button iframe noscript object script select style svg template textarea title".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Container tags group blocks; prose tags hold body text.
_CONTAINER_TAGS = frozenset("article center div main section td".split())
_PROSE_TAGS = _HEADING_TAGS | {"blockquote", "dd", "dt", "li", "p", "pre"}

# Keywords in a class, id or role attribute that mark an element as boilerplate or article content.
_BOILERPLATE_KEYWORDS = frozenset("""
    ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright disclaimer footer gdpr header masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies reply share sharing sidebar signup social
    sponsor sponsored subscribe toolbar widget
    """.split())
_ARTICLE_KEYWORDS = frozenset(
    "article articlebody content entry main post story".split()
)
_STATE_PREFIXES = ("has-", "with-", "no-", "is-", "tag-", "category-")

# Ids are often title slugs, so these only count in an id made up entirely of boilerplate and layout keywords.
_AMBIGUOUS_KEYWORDS = frozenset(
    "alert consent copyright notice related reply share sharing social sponsor".split()
)
_LAYOUT_KEYWORDS = frozenset(
    "articles bar block box buttons container icons links list posts stories wrapper".split()
)


@dataclass(eq=False)
class Container:
    """The page root or a container element, spanning blocks ``[first, end)``, with its nearest enclosing ``article``."""

    tag: str
    parent: Container | None
    first: int
    end: int = sys.maxsize

    def __post_init__(self) -> None:
        self.article = (
            self if self.tag == "article" else self.parent and self.parent.article
        )


class ElementContext(NamedTuple):
    """Context that text inherits from its ancestor elements. ``furniture`` is the number of boilerplate ancestors."""

    tag: str
    box: Container
    prose: bool = False
    hidden: bool = False
    furniture: int = 0
    link: bool = False
    heading: str = ""
    named_article: bool = False


class Block(NamedTuple):
    text: str
    link_density: float
    place: ElementContext


class _BlockParser(HTMLParser):
    """Parser that splits a page into text blocks. An end tag also closes any unclosed descendants."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open = [ElementContext("", Container("", None, 0))]
        self._depths = Counter()
        self._parts: list[str] = []
        self._place: ElementContext | None = None
        self._linked, self._after_break = 0, False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self.end_block()
        if tag == "br":
            self._parts.append(" ")
            self._after_break = True
        if tag in _VOID_TAGS:
            return
        if tag in _BLOCK_TAGS:
            self.handle_endtag("p")
        if tag == "a" or (
            tag in ("li", "dd", "dt", "td", "th") and self._open[-1].tag == tag
        ):
            self.handle_endtag(tag)
        self._open.append(
            _build_child_context(self._open[-1], tag, dict(attrs), len(self.blocks))
        )
        self._depths[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        while self._depths[tag]:
            closed = self._open.pop()
            self._depths[closed.tag] -= 1
            if closed.tag in _CONTAINER_TAGS:
                closed.box.end = len(self.blocks)
            if closed.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        context = self._open[-1]
        if context.hidden:
            return
        self._parts.append(data)
        if not data.isspace():
            self._place, self._after_break = self._place or context, False
            self._linked += _count_letters(data) if context.link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, as browsers do; the base class raises on unknown sections."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if self._place and (text := " ".join("".join(self._parts).split())):
            self.blocks.append(
                Block(
                    text,
                    self._linked and self._linked / _count_letters(text),
                    self._place,
                )
            )
        self._parts, self._place, self._linked = [], None, 0


def _count_letters(text: str) -> int:
    """Count alphanumeric characters only, so that menu separators don't dilute link density."""
    return sum(map(str.isalnum, text))


def _extract_attribute_keywords(
    tag: str, attributes: dict[str, str | None]
) -> set[str]:
    """Return the keywords in an element's class, role, itemprop and id attributes."""

    def tokenize_attributes(*keys: str) -> set[str]:
        names = " ".join(attributes.get(key) or "" for key in keys).lower().split()
        return {
            word
            for name in names
            if not name.startswith(_STATE_PREFIXES)
            for word in re.findall("[a-z]+", name)
        }

    id_keywords = set() if tag in _HEADING_TAGS else tokenize_attributes("id")
    is_title_slug = not id_keywords <= _BOILERPLATE_KEYWORDS | _LAYOUT_KEYWORDS
    return tokenize_attributes("class", "role", "itemprop") | (
        id_keywords - _AMBIGUOUS_KEYWORDS if is_title_slug else id_keywords
    )


def _build_child_context(
    parent: ElementContext,
    tag: str,
    attributes: dict[str, str | None],
    block_index: int,
) -> ElementContext:
    is_hidden, keywords = tag in _HIDDEN_TAGS, set()
    if attributes.keys() - {"href"} and tag not in ("html", "body"):
        style = (attributes.get("style") or "").replace(" ", "").lower()
        keywords = _extract_attribute_keywords(tag, attributes)
        is_hidden |= (
            "hidden" in attributes
            or "display:none" in style
            or attributes.get("aria-hidden") == "true"
        )
    markers = keywords & _BOILERPLATE_KEYWORDS | {tag} & _BOILERPLATE_TAGS
    # A header inside an article holds its title, so it is not boilerplate.
    is_boilerplate = bool(
        markers - {"header"}
        if parent.box.article or parent.box.tag == "main"
        else markers
    )
    return ElementContext(
        tag,
        (
            Container(tag, parent.box, block_index)
            if tag in _CONTAINER_TAGS
            else parent.box
        ),
        tag in _PROSE_TAGS or (parent.prose and tag not in _CONTAINER_TAGS),
        parent.hidden or is_hidden or (is_boilerplate and tag not in _BLOCK_TAGS),
        # Reset the boilerplate depth at <main>, since a form or layout element may wrap the whole page.
        0 if tag == "main" else parent.furniture + is_boilerplate,
        parent.link or (tag == "a" and "href" in attributes),
        tag if tag in _HEADING_TAGS else parent.heading,
        parent.named_article or bool((keywords | {tag}) & _ARTICLE_KEYWORDS),
    )


def split_blocks(html: str) -> list[Block]:
    """Return a page's visible text blocks in document order. Malformed HTML is parsed on a best-effort basis."""
    parser = _BlockParser()
    # Replace numeric character references long enough to hit Python's int conversion digit limit.
    parser.feed(re.sub(r"&#\d{4000,};?", "\ufffd", html))
    parser.close()
    parser.end_block()
    return parser.blocks
