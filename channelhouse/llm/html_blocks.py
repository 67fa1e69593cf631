"""Parse a web page into a flat list of text blocks."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

# Block-level elements, void elements (no end tag), and elements that render no body text.
_BLOCK_TAGS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol"
    " p pre search section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
_IMPLICITLY_CLOSED_TAGS = set("a dd dt li option td th tr".split())
# Tag names and class, id or role keywords that commonly identify page sections.
_BOILERPLATE_NAMES = set(
    "ad ads advert adverts advertisement alert aside banner breadcrumb breadcrumbs byline comment"
    " comments complementary consent contentinfo cookie cookies copyright dialog discussion foot"
    " footer form header masthead menu modal nav navbar navigation newsletter notice pagination"
    " popup promo related replies reply search share side sidebar signup social sponsor sponsored"
    " subscribe tags toolbar topbar widget".split()
)
_MAIN_NAMES = {"content", "main"}
_ARTICLE_NAMES = {"article", "entry", "post", "story"}
# Skip classes such as "has-sidebar", which describe an element's context rather than the element.
_NAME_PATTERN = re.compile(r"\b(?:has|no|with|tag|category)-\S+|([A-Z]?[a-z]+)")


class Region(IntEnum):
    """A block's page region, inferred from markup and ordered from least to most article-like."""

    FURNITURE = 0
    BESIDE_ARTICLE = 1
    UNMARKED = 2
    MAIN_COLUMN = 3
    ARTICLE = 4


class TextBlock(NamedTuple):
    text: str
    words: int
    link_words: int
    heading: int
    region: int


@dataclass
class _Part:
    """A page section identified by its markup, with statistics about its content."""

    parent: "_Part | None"
    region: Region
    words: int = 0
    has_headline: bool = False


class _Element(NamedTuple):
    tag: str
    part: _Part
    hidden: bool


def text_blocks(html: str) -> list[TextBlock]:
    """Return the visible text between block-level tags in page order, with whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    _propagate_regions(parser.parts)
    return [TextBlock(*block, part.region) for *block, part in parser.blocks]


def _propagate_regions(parts: list[_Part]) -> None:
    """Propagate regions down the tree. ``parts`` must list the page first, parents before children.

    A part with the headline and most of the text is not boilerplate, regardless of its markup: it
    may be a form wrapping the whole page. An article with no headline and little of the text is
    treated as a teaser or comment rather than the main article.
    """
    page, *descendants = parts
    for part in reversed(descendants):
        part.parent.words += part.words
        part.parent.has_headline |= part.has_headline
    for part in descendants:
        parent_region = part.parent.region
        has_most_words = 2 * part.words > page.words
        is_wrapper = (
            part.region == Region.FURNITURE and part.has_headline and has_most_words
        )
        is_minor = not part.has_headline and 4 * part.words < page.words
        if parent_region == Region.FURNITURE or is_wrapper:
            part.region = parent_region
        elif part.region != Region.FURNITURE:
            part.region = parent_region if is_minor else max(parent_region, part.region)
    best_region = max(part.region for part in parts)
    for part in parts:
        if Region.UNMARKED <= part.region < best_region:
            part.region = Region.BESIDE_ARTICLE


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks = []
        self.parts = [_Part(None, Region.UNMARKED)]
        self._open = [_Element("", self.parts[0], False)]
        self._n_open = Counter()
        self._pieces, self._link_words, self._part = [], 0, self.parts[0]

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS:
            self.handle_endtag("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self.handle_endtag(tag)
        if tag == "br":
            self._pieces.append(" ")
        if tag in _VOID_TAGS:
            return
        _, part, hidden = self._open[-1]
        attributes = dict(attrs)
        if (
            tag in _BLOCK_TAGS
            and (region := _infer_region(tag, attributes, part)) is not None
        ):
            self.parts.append(part := _Part(part, region))
        part.has_headline |= tag == "h1"
        self._open.append(_Element(tag, part, hidden or _is_hidden(tag, attributes)))
        self._n_open[tag] += 1

    def handle_endtag(self, tag):
        if tag in _BLOCK_TAGS:
            self.end_block()
        while self._n_open[tag]:
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data):
        element = self._open[-1]
        if element.hidden:
            return
        self._pieces.append(data)
        if self._n_open["a"]:
            self._link_words += len(data.split())
        if not data.isspace():
            self._part = element.part

    def parse_marked_section(self, i, report=1):
        """Skip ``<![...>`` as a comment, as browsers do. The standard parser may raise on it."""
        return self.parse_bogus_comment(i, report)

    def end_block(self):
        if words := "".join(self._pieces).split():
            is_heading = any(self._n_open[f"h{level}"] for level in range(1, 7))
            link_words = min(self._link_words, len(words))
            self._part.words += 0 if is_heading else len(words) - link_words
            self.blocks.append(
                (" ".join(words), len(words), link_words, int(is_heading), self._part)
            )
        self._pieces, self._link_words = [], 0


def _infer_region(
    tag: str, attributes: dict[str, str | None], parent: _Part
) -> Region | None:
    names = {tag}
    if attributes and tag not in ("body", "main"):
        labels = " ".join(attributes.get(key) or "" for key in ("class", "id", "role"))
        names.update(map(str.lower, _NAME_PATTERN.findall(labels)))
    if parent.region > Region.UNMARKED:
        names.discard("header")
    if names & _BOILERPLATE_NAMES:
        return Region.FURNITURE
    if names & _ARTICLE_NAMES:
        return Region.ARTICLE
    return Region.MAIN_COLUMN if names & _MAIN_NAMES else None


def _is_hidden(tag: str, attributes: dict[str, str | None]) -> bool:
    style = (attributes.get("style") or "").replace(" ", "")
    return tag in _HIDDEN_TAGS or "hidden" in attributes or "display:none" in style
