"""Split an HTML page into text blocks, dropping anything its markup identifies as boilerplate."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple


def _names(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Element categories, as defined by the HTML standard.
_VOID_TAGS = _names(
    "area base br col embed hr img input link meta param source track wbr"
)
_HEAD_TAGS = _names("base link meta noscript script style template title")
_PROSE_TAGS = _names(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th"
)
_BLOCK_TAGS = _PROSE_TAGS | _names(
    "address article aside body center details dialog div dl fieldset figure footer form header hgroup hr main menu "
    "nav ol section summary table tbody tfoot thead tr ul"
)
# End tags can be omitted: any block start closes a paragraph, and these elements close when the next one starts.
_IMPLIED_END_TAGS = {
    "li": _names("li"),
    **dict.fromkeys(["dd", "dt"], _names("dd dt")),
    **dict.fromkeys(["td", "th"], _names("td th tr")),
    "tr": _names("tr"),
}

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = _names(
    "aside audio button canvas dialog footer form head header iframe menu nav noscript object script select style "
    "svg template textarea title video"
)
_BOILERPLATE_ROLES = _names(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search"
)
_BOILERPLATE_WORDS = _names(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply "
    "share sidebar social sponsor sponsored subscribe"
)
_SECONDARY_CONTENT_WORDS = _names("comment comments related")
_TELLING_TAGS = _BOILERPLATE_TAGS | _names("article main")
_TELLING_ATTRIBUTES = _names("class hidden id role")
# Classes on these elements describe the whole page, and modifiers like "has-sidebar" describe another element or a topic.
_CONTAINER_TAGS = _names("body html main")
_MODIFIER_PATTERN = re.compile(r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S*")
# Numeric references this long can exceed Python's integer parsing limit and are not valid code points.
_OVERLONG_REFERENCE_PATTERN = re.compile("&#[0-9]{600,};?")
_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")

_OUTSIDE, _MAIN, _ARTICLE = range(3)


class Block(NamedTuple):
    """A text block. ``certain`` is true when the markup explicitly identifies it as article prose."""

    text: str
    certain: bool


class _Element(NamedTuple):
    tag: str
    hidden: bool = False
    suspect: bool = False
    region: int = _OUTSIDE
    prose: bool = False
    link: bool = False


def _build_child_element(
    parent: _Element, tag: str, attributes: dict[str, str | None]
) -> _Element:
    """Derive an element's state from its parent, tag and attributes.

    Explicit boilerplate hides all descendants. A partial name match, like "sidebar-layout", is
    overridden by a nested article.
    """
    is_prose = tag in _PROSE_TAGS or parent.prose
    is_link = (tag == "a" and "href" in attributes) or (
        parent.link and tag not in _BLOCK_TAGS
    )
    if tag not in _TELLING_TAGS and _TELLING_ATTRIBUTES.isdisjoint(attributes):
        return _Element(
            tag, parent.hidden, parent.suspect, parent.region, is_prose, is_link
        )

    role, names = attributes.get("role"), []
    if tag not in _CONTAINER_TAGS:
        labels = _MODIFIER_PATTERN.sub(
            "", f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
        ).split()
        names = [
            list(map(str.lower, words))
            for words in map(_WORD_PATTERN.findall, labels)
            if words
        ]
    region = (
        _ARTICLE
        if "article" in (tag, role)
        else _MAIN if "main" in (tag, role) else _OUTSIDE
    )
    # Keep an article's own header, since it contains the title.
    allowed = {"header"} if max(region, parent.region) == _ARTICLE else set()
    explicit_markers = (
        _BOILERPLATE_TAGS & {tag}
        | _BOILERPLATE_ROLES & {role}
        | _BOILERPLATE_WORDS & {words[-1] for words in names}
    )
    keywords = _BOILERPLATE_WORDS & {word for words in names for word in words}
    return _Element(
        tag,
        parent.hidden
        or "hidden" in attributes
        or bool(explicit_markers - allowed or keywords & _SECONDARY_CONTENT_WORDS),
        bool(keywords - allowed) or (parent.suspect and region <= parent.region),
        max(region, parent.region),
        is_prose and not region,
        is_link,
    )


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[tuple[int, Block]] = []
        self._open = [_Element("")]
        self._open_counts = Counter()
        self._pieces: list[tuple[str, _Element]] = []

    def end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        if fragments and (
            text := " ".join("".join(data for data, _ in fragments).split())
        ):
            _, last_element = fragments[-1]
            certain = last_element.prose and last_element.region != _OUTSIDE
            if certain or {
                element.link
                for data, element in fragments
                if any(map(str.isalnum, data))
            } != {True}:
                self.blocks.append((last_element.region, Block(text, certain)))

    def _close_innermost(self) -> str:
        tag = self._open.pop().tag
        self._open_counts[tag] -= 1
        return tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._open_counts["button"]:
            self.handle_endtag("p")
        while tag in _IMPLIED_END_TAGS.get(open_tag := self._open[-1].tag, ()) or (
            open_tag == "head" and tag not in _HEAD_TAGS
        ):
            self._close_innermost()
        if tag == "br":
            self.handle_data(" ")
        elif tag not in _VOID_TAGS:
            self._open.append(_build_child_element(self._open[-1], tag, dict(attrs)))
            self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if self._open_counts[tag]:
            while self._close_innermost() != tag:
                pass

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not (element.hidden or element.suspect):
            self._pieces.append((data, element))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class can raise on it."""
        return self.parse_bogus_comment(i, report)


def extract_text_blocks(html: str) -> list[Block]:
    """Return the page's text blocks in order, with character references decoded and whitespace collapsed.

    If the page has an article region, or failing that a main region, only its blocks are returned.
    Link-only blocks are dropped as navigation unless they are article prose. Unclosed and unmatched
    tags are tolerated, and line breaks are treated as whitespace.
    """
    parser = _BlockParser()
    parser.feed(_OVERLONG_REFERENCE_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    parser.end_block()
    content_region = max((region for region, _ in parser.blocks), default=_OUTSIDE)
    return [block for region, block in parser.blocks if region == content_region]
