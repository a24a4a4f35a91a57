"""Parse HTML, including malformed markup, into block elements and text blocks."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Inline tags don't split a text block. Void tags have no end tag.
_INLINE_TAGS = set(
    "a abbr b bdi bdo big br button cite code data del dfn em font i img input ins kbd label mark nobr picture q s "
    "samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = {"html", "head", "body"}
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# Open elements that each start tag implicitly closes. Any block-level tag closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

# Tags and class, id or role keywords that mark an element as boilerplate rather than main content.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer header menu nav object select video".split()
)
_BOILERPLATE_KEYWORDS = set(
    "ad adbox ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright disclaimer discussion foot footer gdpr header "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo recommended related replies "
    "reply responses share sidebar social sponsor sponsored subscribe toolbar topbar widget".split()
)

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(?i:(script|style|title|textarea|noscript|template|iframe|svg)(?=[\s/>])(?:[^>]*/>|.*?(?:</\1\s*>|\Z)))
        |(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
        |[!?/][^>]*+>?)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_GENERATED_NAME = re.compile(
    r"(?<![a-zA-Z0-9])(?=[a-zA-Z]*+[0-9]++[a-zA-Z])[a-zA-Z0-9]+"
)
# Names such as has-sidebar or tag-cookies describe related content, not the element itself.
_QUALIFIER = re.compile(r"(?<![a-zA-Z])(?:has|with|without|no|tag|category)[-_A-Z]\S*")
_SERIAL_NUMBER = re.compile(r"[-_][0-9]+|[0-9]{3,}")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False)
class Element:
    """A block-level element.

    ``path`` is a hash of its DOM path (tags and names from the root), which identifies its role in the page.
    ``is_furniture`` flags boilerplate.
    """

    tag: str
    path: int
    parent: "Element | None"
    position: int
    is_furniture: bool = False

    def lineage(self) -> Iterator["Element"]:
        """Yield this element, then its ancestors up to the root."""
        element = self
        while element:
            yield element
            element = element.parent


class TextBlock(NamedTuple):
    """A block of text. ``token`` hashes the text and its DOM path; ``prose`` counts its non-link characters."""

    element: Element
    text: str
    token: int
    position: int
    prose: int


class Page(NamedTuple):
    """A parsed page: its elements (root first) and text blocks, both in document order."""

    elements: list[Element]
    blocks: list[TextBlock]


def token_hash(text: str, path: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(), path) >> 1


def _parse_attributes(tag: str, raw_attrs: str) -> tuple[str, bool]:
    """Return the element's name, stripped of page-specific numbers, and whether it is hidden or boilerplate."""
    if not raw_attrs:
        return "", False
    attrs = {
        name.lower(): "".join(values) for name, *values in _ATTRIBUTE.findall(raw_attrs)
    }
    names = [
        *attrs.get("class", "").split(),
        *attrs.get("id", "").split(),
        *attrs.get("role", "").split(),
    ]
    words = set(
        map(
            str.lower,
            _NAME_WORD.findall(
                _GENERATED_NAME.sub("", _QUALIFIER.sub("", " ".join(names)))
            ),
        )
    )
    if tag in HEADING_TAGS:
        words.discard("header")
    is_hidden = "hidden" in attrs or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    return (
        _SERIAL_NUMBER.sub("", names[0]) if names else ""
    ), is_hidden or not _BOILERPLATE_KEYWORDS.isdisjoint(words)


class _PageParser:
    """Builds a ``Page`` from tag and text events. A single ``<br>`` becomes a space; an empty line ends the block."""

    def __init__(self):
        self.current = Element("", 0, None, 0)
        self.page = Page([self.current], [])
        self._open = Counter()
        self._parts: list[str] = []
        self._linked = 0
        self._in_link = False
        self._line_is_empty = True
        self._muted_tag, self._muted_depth = "", 0

    def _position(self) -> int:
        return len(self.page.elements) + len(self.page.blocks)

    def text(self, text: str) -> None:
        if not self._muted_depth:
            self._parts.append(unescape(text))
            self._linked += len(self._parts[-1].strip()) if self._in_link else 0
            self._line_is_empty &= not text.strip()

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            token = token_hash(text, self.current.path)
            prose_length = max(len(text) - self._linked, 0)
            self.page.blocks.append(
                TextBlock(self.current, text, token, self._position(), prose_length)
            )
            self._in_link = False
        self._parts, self._linked, self._muted_depth = [], 0, 0

    def inline(self, tag: str, is_end: bool, attributes: str) -> None:
        if self._muted_depth:
            self._muted_depth += (-1 if is_end else 1) * (tag == self._muted_tag)
        elif tag == "br" and self._line_is_empty:
            self.end_block()
        elif tag == "br":
            self._parts.append(" ")
            self._line_is_empty = True
        elif tag == "a":
            self._in_link = not is_end and "href" in attributes.lower()
        elif (
            not is_end
            and tag not in _VOID_TAGS
            and (tag in _BOILERPLATE_TAGS or _parse_attributes(tag, attributes)[1])
        ):
            self._muted_tag, self._muted_depth = tag, 1

    def _pop(self) -> str:
        tag, self.current = self.current.tag, self.current.parent
        self._open[tag] -= 1
        return tag

    def open(self, tag: str, attributes: str) -> None:
        self.end_block()
        while self.current.tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
            self._pop()
        if tag not in _VOID_TAGS:
            name, has_boilerplate_attrs = _parse_attributes(tag, attributes)
            is_comment = tag == "article" and self._open[tag] > 0
            is_boilerplate = (
                has_boilerplate_attrs
                or is_comment
                or tag in _BOILERPLATE_TAGS
                or tag == "form"
            )
            path = token_hash(f"<{tag} {name}", self.current.path)
            self.current = Element(
                tag, path, self.current, self._position(), is_boilerplate
            )
            self.page.elements.append(self.current)
            self._open[tag] += 1

    def close(self, tag: str) -> None:
        self.end_block()
        if tag in HEADING_TAGS and self.current.tag in HEADING_TAGS:
            tag = self.current.tag
        while self._open[tag] and self._pop() != tag:
            pass


def _propagate_boilerplate_flags(page: Page) -> None:
    """Propagate boilerplate flags to descendants, except from article wrappers and to headings in article headers."""
    prose_lengths = Counter()
    article_containers = set()
    for block in page.blocks:
        prose_lengths[block.element] += block.prose
    for element in reversed(page.elements):
        prose_lengths[element.parent] += prose_lengths[element]
        if element.tag in ("main", "h1") or element in article_containers:
            article_containers |= {element, element.parent}
    article_headers, in_article = set(), set()
    for element in page.elements[1:]:
        parent = element.parent
        has_most_prose = 2 * prose_lengths[element] > prose_lengths[page.elements[0]]
        is_wrapper = (
            has_most_prose
            and element in article_containers
            and element.tag not in _BOILERPLATE_TAGS
        )
        if element.tag in ("article", "main") or parent in in_article:
            in_article.add(element)
        if (
            parent in article_headers
            or element in article_containers
            and parent in in_article
            and not parent.is_furniture
        ):
            article_headers.add(element)
        is_headline = element.tag == "h1" and element in article_headers
        in_section_header = (
            parent.tag == "header"
            and parent.parent in in_article
            and not parent.parent.is_furniture
        )
        inherits_flag = parent.is_furniture and not (
            in_section_header and element.tag in HEADING_TAGS
        )
        element.is_furniture = (
            inherits_flag or element.is_furniture and not is_wrapper
        ) and not is_headline


def parse_page(html: str) -> Page:
    """Parse an HTML page in linear time, skipping comments, scripts and styles and decoding character references."""
    parser = _PageParser()
    leading_text, *parts = _MARKUP.split(html)
    parser.text(leading_text)
    for slash, tag, attributes, text in zip(
        parts[1::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if tag and (tag := tag.lower()) not in _DOCUMENT_TAGS:
            if tag in _INLINE_TAGS:
                parser.inline(tag, bool(slash), attributes)
            elif slash:
                parser.close(tag)
            else:
                parser.open(tag, attributes)
        if text:
            parser.text(text)
    parser.end_block()
    _propagate_boilerplate_flags(parser.page)
    return parser.page
