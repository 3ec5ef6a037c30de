"""Parse HTML into text blocks, dropping content that the markup identifies as boilerplate."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# Element categories, based on the HTML standard.
_RAW_TEXT = "script style title textarea xmp iframe noembed noframes noscript".split()
_VOID = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav"
    " ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form menu nav object search select svg template"
    " video".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_CLOSED_BY = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Keywords that flag a class, id or role as boilerplate, unless it has a modifier ("has-sidebar").
_BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb"
    " breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog footer"
    " masthead menu modal nav navbar navigation newsletter notice pagination popup promo related"
    " replies respond share sharing sidebar social sponsor sponsored subscribe toolbar"
    " widget".split()
)
_MODIFIER_WORDS = {"has", "with", "without", "no"}

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"""|!--.*?(?:-->|\Z)|[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL,
)
_RAW_TEXT_ENDS = {
    name: re.compile(rf"</{name}\b[^>]*>|\Z", re.IGNORECASE) for name in _RAW_TEXT
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")

# Maximum number of ancestors recorded per block, outermost first.
_MAX_DEPTH = 32

# Landmark ids for a block's location. Each article gets a unique id of IN_ARTICLE or higher.
OUTSIDE, IN_MAIN, IN_ARTICLE = 0, 1, 2


class Block(NamedTuple):
    """A text block with its tag, ancestor element ids, landmark and link density."""

    text: str
    tag: str
    ancestors: tuple[int, ...]
    landmark: int
    link_share: float


@dataclass(slots=True)
class _Element:
    tag: str
    block_tag: str
    ancestors: tuple[int, ...]
    landmark: int
    is_furniture: bool


def parse_blocks(page: str) -> list[Block]:
    """Return text blocks in document order, with entities decoded and whitespace collapsed.

    Parses in a single pass and tolerates malformed input.
    """
    parser, position = _BlockParser(), 0
    while markup := _MARKUP.search(page, position):
        parser.text(page[position : markup.start()])
        position = markup.end()
        is_end_tag, tag, raw_attrs = markup.groups("")
        tag = tag.lower()
        if is_end_tag:
            parser.end(tag)
        elif tag in _RAW_TEXT_ENDS and not raw_attrs.endswith("/"):
            position = _RAW_TEXT_ENDS[tag].search(page, position).end()
        elif tag:
            parser.start(tag, raw_attrs)
    parser.text(page[position:])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    """Tracks the stack of open elements and buffers the text of the current block."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._stack = [_Element("", "", (), OUTSIDE, False)]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked = self._elements = 0

    def text(self, text: str) -> None:
        if text and not self._stack[-1].is_furniture:
            self._parts.append(_unescape_html(text))
            self._linked += len(text.strip()) if self._open["a"] else 0

    def start(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCKS:
            self.end_block()
            while (open_tag := self._stack[-1].block_tag) in (
                "p",
                *_CLOSED_BY.get(tag, ()),
            ):
                self.end(open_tag)
        if (
            tag in _VOID
            or raw_attrs.endswith("/")
            and tag not in _BLOCKS
            and tag != "a"
        ):
            self.text(" " * (tag == "br"))
            return
        parent, is_block = self._stack[-1], tag in _BLOCKS
        attrs = _parse_attributes(raw_attrs)
        landmarks = {"article": IN_ARTICLE + self._elements, "main": IN_MAIN}
        landmark = landmarks.get(attrs.get("role", tag), OUTSIDE)
        # The main element is never boilerplate, even inside a boilerplate wrapper such as a form.
        is_boilerplate = landmark != IN_MAIN and (
            parent.is_furniture
            or tag in _BOILERPLATE_TAGS
            or (tag == "header" and parent.landmark == OUTSIDE)
            or (
                bool(attrs)
                and tag not in ("html", "body")
                and _has_boilerplate_attributes(attrs)
            )
        )
        self._elements += 1
        new_ids = (
            (self._elements,) if is_block and len(parent.ancestors) < _MAX_DEPTH else ()
        )
        block_tag = tag if is_block else parent.block_tag
        landmark = max(landmark, parent.landmark)
        self._stack.append(
            _Element(
                tag, block_tag, parent.ancestors + new_ids, landmark, is_boilerplate
            )
        )
        self._open[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _BLOCKS and (self._open[tag] or tag == "p"):
            self.end_block()
        # An inline end tag cannot close elements outside its enclosing block.
        while self._open[tag] and (
            tag in _BLOCKS or self._stack[-1].tag not in _BLOCKS
        ):
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            element = self._stack[-1]
            link_density = self._linked / len(text)
            self.blocks.append(
                Block(
                    text,
                    element.block_tag,
                    element.ancestors,
                    element.landmark,
                    link_density,
                )
            )
        self._parts, self._linked = [], 0


def _unescape_html(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # Raised for decimal references with thousands of digits, which are not valid code points.
        return html.unescape(re.sub(r"&#\d{100,};?", "�", text))


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(raw_attrs)
    }


def _has_boilerplate_attributes(attrs: dict[str, str]) -> bool:
    if "hidden" in attrs or attrs.get("aria-hidden") == "true":
        return True
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role")).split()
    for name in names:
        words = {word.lower() for word in _NAME_WORD.findall(name)}
        if words & _BOILERPLATE_WORDS and not words & _MODIFIER_WORDS:
            return True
    return bool(_HIDING_STYLE.search(attrs.get("style", "")))
