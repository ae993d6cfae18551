"""A lenient HTML parser that keeps only what text extraction needs: the text and its enclosing elements."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import xxhash

# Marks block boundaries between text runs. This character is stripped from the input markup.
BLOCK_SEPARATOR = "\0"

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Element categories from the HTML standard.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open tags it implicitly closes and the scope boundaries that stop the search for them.
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _BLOCK_TAGS),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the page's text runs from ``start`` (inclusive) to ``stop`` (exclusive).

    ``digest`` is a hash of the tags and text of the whole subtree. Attributes are excluded because a navigation menu
    marks a different entry as active on each page.
    """

    tag: str
    attributes: str
    start: int
    stop: int = 0
    digest: int = 0
    own_chars: int = 0
    chars: int = 0
    children: list["Element"] = field(default_factory=list)

    @property
    def is_block(self) -> bool:
        return self.tag in _BLOCK_TAGS


class Page:
    """A parsed page: its decoded text runs and its elements in post-order (children before parents).

    Comments, scripts, styles and the title are dropped. Missing end tags are inferred and unmatched ones are ignored.
    """

    def __init__(self, markup: str):
        self.runs: list[str] = []
        self.elements: list[Element] = []
        self._open: list[tuple[Element, list[str]]] = [(Element("body", "", 0), [])]
        self._open_tags: Counter[str] = Counter()

        leading_text, *parts = _MARKUP_PATTERN.split(
            markup.replace(BLOCK_SEPARATOR, "").removeprefix("\N{BYTE ORDER MARK}")
        )
        self._add_text(leading_text)
        for closing, tag, attributes, text in zip(
            parts[1::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        while self._open:
            self._close()

    @property
    def root(self) -> Element:
        return self.elements[-1]

    def _add_text(self, text: str) -> None:
        text = html.unescape(text)
        self.runs.append(text)
        if stripped := text.strip():
            element, content = self._open[-1]
            element.own_chars += len(stripped)
            content.append(stripped)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            if self._open_tags.get("p"):
                self._end("p")
            self.runs.append(BLOCK_SEPARATOR)
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, boundary_tags = _IMPLIED_END_TAGS[tag]
            for element, _ in reversed(self._open):
                if element.tag in tags_to_close:
                    self._end(element.tag)
                if element.tag in tags_to_close or element.tag in boundary_tags:
                    break
        if tag not in _VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            self._open.append((Element(tag, attributes, len(self.runs)), [tag]))
            self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if self._open_tags.get(tag):
            while self._close().tag != tag:
                pass
        elif tag in ("p", "br"):
            self.runs.append(BLOCK_SEPARATOR)

    def _close(self) -> Element:
        element, content = self._open.pop()
        self._open_tags[element.tag] -= 1
        element.stop = len(self.runs)
        element.chars += element.own_chars
        element.digest = (
            xxhash.xxh3_64_intdigest(BLOCK_SEPARATOR.join(content).encode()) >> 1
        )
        self.elements.append(element)
        if element.is_block:
            self.runs.append(BLOCK_SEPARATOR)
        if self._open:
            parent, parent_content = self._open[-1]
            parent.children.append(element)
            parent.chars += element.chars
            parent_content.append(hex(element.digest))
        return element
