"""A lenient HTML parser that extracts text blocks and their enclosing elements."""

import html
import re
from dataclasses import dataclass, field

import xxhash

# Standard HTML elements, grouped by how they affect text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = set(
    "script style title textarea noscript template iframe svg select".split()
)
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby"
    " s samp small span strike strong sub sup time tt u var wbr".split()
)
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Open elements that a start tag implicitly closes. Any block-level tag also closes <p> and <head>.
_AUTO_CLOSED_TAGS = {"p", "head"}
_TAGS_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
} | dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS)

# Boilerplate is detected by tag, by ARIA role, or by class and id.
_BOILERPLATE_TAGS = {
    "nav",
    "aside",
    "header",
    "footer",
    "form",
    "button",
    "dialog",
    "menu",
}
_BOILERPLATE_ROLES = set(
    "navigation banner contentinfo complementary search form dialog alertdialog alert menu".split()
)
_BOILERPLATE_NAME = re.compile(
    r"(?!(?:has|with|no|tag|category)[-_])(?:.*[-_])?"
    r"(?:ads?|advert\w*|sponsor\w*|promo|banner|cookies?|consent|notice|popup|modal|newsletter"
    r"|subscribe|comments?|nav|navbar|navigation|menu|breadcrumbs?|pagination|sidebar|widget"
    r"|related|share|social|footer|masthead)(?:[-_].*)?|(?:site-|page-)?header"
)

# Every branch also matches at the end of the input, so a truncated page is parsed in linear time.
_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*(?:>|\Z))",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}


@dataclass(slots=True)
class Element:
    """A subtree spanning the text blocks ``[first, end)``. Its hash excludes HTML attributes."""

    tag: str
    first: int
    furniture: bool = False
    hidden: bool = False
    end: int = 0
    hash: int = 0
    parts: list[str] = field(default_factory=list)


class Page:
    """A parsed page: text ``blocks`` in document order and non-empty ``elements`` in post-order.

    Character references are decoded and whitespace within a block is collapsed. Scripts, styles
    and comments are skipped. Missing end tags are inferred, and unmatched ones are ignored.
    """

    def __init__(self, source: str):
        self.blocks: list[str] = []
        self.elements: list[Element] = []
        self._open = [Element("", 0)]
        self._open_count: dict[str, int] = {}
        self._text: list[str] = []

        position = 0
        while match := _MARKUP.search(source, position):
            if match.start() > position:
                self._text.append(html.unescape(source[position : match.start()]))
            position = match.end()
            closing, tag, attributes = match.groups()
            if not tag or (tag := tag.lower()) in _INLINE_TAGS:
                continue
            if tag in _VOID_TAGS:
                self._text.append(" ")
            elif closing:
                self._end_tag(tag)
            elif tag not in _RAW_TEXT_TAGS:
                self._start_tag(tag, attributes)
            elif not attributes.endswith("/"):
                position = _RAW_TEXT_END[tag].search(source, position).end()
        self._text.append(html.unescape(source[position:]))
        self._end_block()
        while self._open:
            self._close()

    def _start_tag(self, tag: str, attributes: str) -> None:
        self._end_block()
        tags_to_close = _TAGS_CLOSED_BY.get(tag, ())
        while (
            innermost := self._open[-1].tag
        ) in _AUTO_CLOSED_TAGS or innermost in tags_to_close:
            self._close()
        element = Element(tag, len(self.blocks), tag in _BOILERPLATE_TAGS)
        if tag == "header" and self._open_count.get("article"):
            element.furniture = False
        if attributes:
            _read_attributes(element, attributes.lower())
        self._open.append(element)
        self._open_count[tag] = self._open_count.get(tag, 0) + 1

    def _end_tag(self, tag: str) -> None:
        self._end_block()
        if self._open_count.get(tag):
            while self._close() != tag:
                pass

    def _end_block(self) -> None:
        if self._text:
            if block := " ".join("".join(self._text).split()):
                self.blocks.append(block)
                self._open[-1].parts.append(block)
            self._text.clear()

    def _close(self) -> str:
        element = self._open.pop()
        self._open_count[element.tag] = self._open_count.get(element.tag, 1) - 1
        if element.parts:
            element.end = len(self.blocks)
            content = "\n".join([element.tag, *element.parts]).encode(errors="replace")
            element.hash = xxhash.xxh3_64_intdigest(content) - (1 << 63)
            self.elements.append(element)
            if self._open:
                self._open[-1].parts.append(f"\t{element.hash}")
        return element.tag


def _read_attributes(element: Element, source: str) -> None:
    attrs = {
        name: "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE.findall(source)
    }
    names = f"{attrs.get('class', '')} {attrs.get('id', '')}".split()
    if attrs.get("role") in _BOILERPLATE_ROLES or any(
        map(_BOILERPLATE_NAME.fullmatch, names)
    ):
        element.furniture = element.tag not in ("html", "body")
    style = attrs.get("style", "").replace(" ", "")
    element.hidden = "hidden" in attrs or "display:none" in style
