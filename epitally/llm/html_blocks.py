"""Parse HTML into leaf blocks: runs of visible text with their enclosing elements."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Block-level elements, void elements, and elements whose content is not rendered as text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTROLS = frozenset("button input select textarea".split())

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Modifier classes such as "has-sidebar" or "tag-cookies" describe a property of an element, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False, repr=False)
class Element:
    """A block-level element, numbered in document order. ``names`` holds the words in its class, id and role.

    ``ancestors`` holds its own tag and those of its ancestors. Character counts include all descendants, and
    ``prose_chars`` excludes links and headings. ``heading_words`` holds the words of its leading heading, if any.
    """

    number: int = 0
    parent: "Element | None" = None
    tag: str = "body"
    names: frozenset[str] = frozenset()
    ancestors: frozenset[str] = frozenset()
    heading_words: frozenset[str] = frozenset()
    has_controls: bool = False
    chars: int = 0
    link_chars: int = 0
    prose_chars: int = 0


class Block(NamedTuple):
    """Text with character references decoded and whitespace collapsed, plus its link density (``link_share``)."""

    text: str
    link_share: float
    element: Element


class Page(NamedTuple):
    """A page's blocks and elements in document order. The first element is the page root."""

    blocks: list[Block]
    elements: list[Element]


def parse_page(html: str | None) -> Page:
    """Parse HTML into blocks and elements, recovering from unclosed and unmatched tags much as a browser does."""
    parser = _BlockParser()
    parser.feed((html or "").removeprefix("\ufeff"))
    parser.close()
    for element in parser.elements[:0:-1]:
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
        element.parent.prose_chars += element.prose_chars
    return Page(parser.blocks, parser.elements)


def extract_leaf_blocks(html: str | None) -> list[Block]:
    """Return only the blocks from ``parse_page``."""
    return parse_page(html).blocks


class _OpenTag(NamedTuple):
    """Parser state inside an open ``tag``. ``holder`` is the tag of the innermost block-level or hidden element."""

    tag: str
    holder: str
    element: Element
    is_link: bool = False
    is_unseen: bool = False


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.elements = [Element()]
        self._open = [_OpenTag("", "body", self.elements[0])]
        self._open_counts: Counter[str] = Counter()
        self._n_with_text = 0
        self._pieces: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                container_tag := self._open[-1].holder
            ) == "p" or container_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(container_tag)
        elif tag in _CONTROLS and not self._open[-1].is_unseen:
            self._open[-1].element.has_controls = True
        if tag == "br":
            self.handle_data(" ")
        elif tag not in _VOID_TAGS:
            self._open.append(self._inside(tag, dict(attrs)))
            self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if self._open_counts[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        current_tag = self._open[-1]
        if not current_tag.is_unseen:
            self._pieces.append(data)
            self._linked += len(data.strip()) if current_tag.is_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse marked sections as comments, as browsers do. Some ``HTMLParser`` versions raise on unknown ones."""
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        super().close()
        while self._open[-1].is_unseen:
            self._open.pop()
        self._end_block()

    def _inside(self, tag: str, attributes: dict[str, str | None]) -> _OpenTag:
        _, container_tag, element, is_link, is_hidden = self._open[-1]
        if (
            tag in _NON_TEXT_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        ):
            return _OpenTag(tag, tag, element, is_link, True)
        if tag not in _BLOCK_TAGS or tag in ("html", "body"):
            return _OpenTag(
                tag,
                container_tag,
                element,
                is_link or (tag == "a" and "href" in attributes),
                is_hidden,
            )
        raw_names = (
            " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
            if attributes
            else ""
        )
        names = _split_name_words(_MODIFIER_CLASS_PATTERN.sub("", raw_names))
        self.elements.append(
            Element(len(self.elements), element, tag, names, element.ancestors | {tag})
        )
        return _OpenTag(tag, tag, self.elements[-1], is_link, is_hidden)

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_block()
            closed_tag = self._open.pop().tag
            self._open_counts[closed_tag] -= 1

    def _end_block(self) -> None:
        """Flush buffered text as a block. Blocks inside a hidden element do not split the surrounding text."""
        if self._pieces and not self._open[-1].is_unseen:
            if text := " ".join("".join(self._pieces).split()):
                self._add_block(
                    text, min(self._linked, len(text)), self._open[-1].element
                )
            self._pieces, self._linked = [], 0

    def _add_block(self, text: str, link_chars: int, element: Element) -> None:
        self.blocks.append(Block(text, link_chars / len(text), element))
        element.chars += len(text)
        element.link_chars += link_chars
        if element.tag in _HEADINGS:
            words = _split_name_words(text)
            for new_element in self.elements[self._n_with_text :]:
                new_element.heading_words = words
        else:
            element.prose_chars += len(text) - link_chars
        self._n_with_text = len(self.elements)


def _split_name_words(text: str) -> frozenset[str]:
    return frozenset(map(str.lower, _NAME_WORD_PATTERN.findall(text)))
