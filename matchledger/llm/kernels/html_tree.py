"""A lenient HTML parser that collects block elements and their text for content extraction."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | [!?][^>]*+>?
           | (/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Truncate to eight digits, already beyond the Unicode range: int() rejects thousands of digits.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_ADVERT_CLASS = re.compile(r"\b(?:ads?|advert\w*|sponsor\w*)\b", re.IGNORECASE)

# Tag categories recognized by the parser; all other tags are treated as inline.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup hr li main menu nav ol p pre section summary"
    " table tbody td tfoot th thead tr ul".split()
)
_CONTENTLESS_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
_NON_PROSE_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Any block start tag closes an open paragraph or heading; some also close other open elements.
_TEXT_BLOCK_TAGS = HEADINGS | {"p"}
_IMPLIED_END_TAGS = {
    "li": _TEXT_BLOCK_TAGS | {"li"},
    "dt": _TEXT_BLOCK_TAGS | {"dt", "dd"},
    "dd": _TEXT_BLOCK_TAGS | {"dt", "dd"},
    "td": _TEXT_BLOCK_TAGS | {"td", "th"},
    "th": _TEXT_BLOCK_TAGS | {"td", "th"},
    "tr": _TEXT_BLOCK_TAGS | {"td", "th", "tr"},
}


@dataclass(slots=True)
class Element:
    """A block element. `parent` is an index into the element list, or -1 for the root."""

    tag: str
    parent: int
    attributes: dict[str, str] = field(default_factory=dict)
    n_links: int = 0


@dataclass(slots=True)
class Block:
    """Contiguous text between block tags, with the number of characters inside links."""

    element: int
    text: str
    link_chars: int


@dataclass(slots=True)
class _OpenElement:
    tag: str
    element: int
    in_link: bool = False
    is_muted: bool = False


class HtmlTree:
    """A page's block `elements` (parents first) and visible text `blocks` (in document order).

    Parsing takes linear time and never fails: missing end tags are implied, unmatched ones ignored.
    """

    def __init__(self, html: str):
        self.elements = [Element("body", -1)]
        self.blocks: list[Block] = []
        self._stack = [_OpenElement("body", 0)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._texts: list[str] = []
        self._link_chars = 0
        pos = 0
        while markup := _MARKUP.search(html, pos):
            self._add_text(html[pos : markup.start()])
            pos = markup.end()
            is_end_tag, tag, raw_attributes = markup.groups("")
            tag = tag.lower()
            if is_end_tag:
                self._end(tag)
            elif tag in _RAW_TEXT_ENDS and not raw_attributes.endswith("/"):
                pos = _RAW_TEXT_ENDS[tag].search(html, pos).end()
            elif tag:
                self._start(tag, raw_attributes)
        self._add_text(html[pos:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if text and not self._stack[-1].is_muted:
            self._texts.append(unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text)))
            self._link_chars += len(self._texts[-1].strip()) * self._stack[-1].in_link

    def _end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                link_chars = min(self._link_chars, len(text))
                self.blocks.append(Block(self._stack[-1].element, text, link_chars))
            self._texts, self._link_chars = [], 0

    def _start(self, tag: str, raw_attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_implied_by(tag)
        elif tag == "br":
            self._add_text(" ")
        if tag in _CONTENTLESS_TAGS or (
            not is_block and tag != "a" and raw_attributes.endswith("/")
        ):
            return
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attributes)
        }
        parent = self._stack[-1]
        element_index = len(self.elements) if is_block else parent.element
        if is_block:
            self.elements.append(Element(tag, parent.element, attributes))
        is_link = tag == "a" and "href" in attributes
        self.elements[element_index].n_links += is_link
        skip_text = (
            parent.is_muted
            or tag in _NON_PROSE_TAGS
            or _is_hidden_or_inline_ad(attributes, is_block)
        )
        self._depths[tag].append(len(self._stack))
        self._stack.append(
            _OpenElement(tag, element_index, parent.in_link or is_link, skip_text)
        )

    def _end_implied_by(self, tag: str) -> None:
        self._end_block()
        tags_to_close = _IMPLIED_END_TAGS.get(tag, _TEXT_BLOCK_TAGS)
        while (
            current_tag := self.elements[self._stack[-1].element].tag
        ) in tags_to_close:
            self._end(current_tag)

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if depths := self._depths.get(tag):
            depth = depths[-1]
            open_element = self._stack[depth]
            # Closing a formatting tag, such as <b>, doesn't close blocks opened inside it.
            is_formatting = not (
                tag in _BLOCK_TAGS or open_element.in_link or open_element.is_muted
            )
            if open_element.element != self._stack[-1].element:
                if is_formatting:
                    return
                self._end_block()
            while len(self._stack) > depth:
                self._depths[self._stack.pop().tag].pop()


def _is_hidden_or_inline_ad(attributes: dict[str, str], is_block: bool) -> bool:
    """Return whether an element is hidden or is an inline ad."""
    return bool(attributes) and bool(
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDING_STYLE.search(attributes.get("style", ""))
        or (not is_block and _ADVERT_CLASS.search(attributes.get("class", "")))
    )
