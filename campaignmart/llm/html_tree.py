"""Parse possibly malformed HTML into a tree of displayed content in a single pass.

Omitted start and end tags are inferred roughly as in the HTML standard. Content that is not displayed is excluded.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from campaignmart.llm.html_styles import StyleSheet

# Deeper elements are flattened into their ancestor at this depth, which bounds the cost of malicious pages.
MAX_DEPTH = 128

# Element categories, from the parsing and rendering sections of the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
CELLS = frozenset({"td", "th"})
ROW_GROUPS = frozenset({"tbody", "tfoot", "thead"})
TABLE_PARTS = CELLS | ROW_GROUPS | {"caption", "tr"}
PREFORMATTED = frozenset("listing plaintext pre textarea xmp".split())
PARAGRAPHS = (
    HEADINGS
    | LISTS
    | frozenset("blockquote dl figure hr listing p plaintext pre table xmp".split())
)
BLOCKS = PARAGRAPHS | frozenset(
    "address article aside center dd details dialog div dt fieldset figcaption footer form header hgroup legend li "
    "main nav search section summary".split()
)
VOID = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
RAW_TEXT = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
UNDISPLAYED = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title "
    "video".split()
)
SCOPES = CELLS | {"button", "caption", "object", "table", "template"}

# For each start tag, the open elements it implicitly closes and the scope boundaries that stop the search.
_ITEM_SCOPES = (SCOPES | BLOCKS) - {"address", "div", "p"}
_IMPLIED_ENDS = {
    "a": ({"a"}, SCOPES | BLOCKS),
    "li": ({"li"}, _ITEM_SCOPES),
    "option": ({"option"}, {"datalist", "select"}),
    "optgroup": ({"optgroup", "option"}, {"select"}),
    "tr": (CELLS | {"caption", "tr"}, {"table"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _ITEM_SCOPES)),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(HEADINGS, (HEADINGS, SCOPES | BLOCKS)),
    **dict.fromkeys(CELLS, (CELLS | {"caption"}, {"table"})),
    **dict.fromkeys((*ROW_GROUPS, "caption"), (TABLE_PARTS, {"table"})),
}

_MARKUP = re.compile(
    r"""<(?: (?P<slash>/?) (?P<tag>[a-zA-Z][^\s/>]*+) (?P<attributes>(?: [^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?
           | !-- (?: -?> | .*?(?:--!?>|\Z) )
           | [!?/] [^>]*+ >? )""",
    re.VERBOSE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE | re.ASCII)
    for tag in RAW_TEXT
}
_LONG_NUMERIC_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Element:
    """An HTML element with its text nodes and displayed child elements in document order."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)
    is_block: bool = False
    is_visible: bool = True
    keeps_spaces: bool = False


def build_tree(html: str) -> Element:
    """Parse a page and return the root element. Malformed input never raises an error."""
    html = (
        html.replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
        .removeprefix("\N{BYTE ORDER MARK}")
    )
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            builder.text(_unescape(html[position : markup.start()]))
        position = markup.end()
        slash, tag, attributes = markup.groups()
        if slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag := tag.lower(), attributes)
            if (tag in RAW_TEXT or tag == "plaintext") and builder.is_inside(tag):
                end = (
                    _RAW_TEXT_ENDS[tag].search(html, position).start()
                    if tag in RAW_TEXT
                    else len(html)
                )
                builder.text(
                    _unescape(html[position:end])
                    if tag == "textarea"
                    else html[position:end]
                )
                position = end
    builder.text(_unescape(html[position:]))
    return builder.root


def _unescape(text: str) -> str:
    """Decode character references.

    Decimal references are truncated to eight digits, already out of range, since thousands of digits would raise.
    """
    return unescape(_LONG_NUMERIC_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


class _TreeBuilder:
    """Builds the element tree using a stack of open elements."""

    def __init__(self):
        self.root = Element("")
        self._open = [self.root]
        self._open_tags = Counter()
        self._styles = StyleSheet()

    def is_inside(self, tag: str) -> bool:
        return self._open[-1].tag == tag

    def text(self, text: str) -> None:
        parent = self._open[-1]
        if parent.tag == "style" and parent.attributes.get("media", "all") in (
            "all",
            "screen",
        ):
            self._styles.add(text)
        elif text and parent.is_visible and not _is_collapsed(parent):
            parent.children.append(text)

    def start(self, tag: str, source: str = "") -> None:
        # head and colgroup can be skipped: their valid children are never displayed, and anything else closes them.
        if tag in ("head", "colgroup") or (
            tag in TABLE_PARTS and not self._open_tags["table"]
        ):
            return
        if tag in BLOCKS:
            self._close({"p"}, SCOPES)
        if tag in _IMPLIED_ENDS:
            while self._close(*_IMPLIED_ENDS[tag]):
                pass
        if tag in TABLE_PARTS:
            while self._open[-1].tag not in ("table", "tr", *ROW_GROUPS, "template"):
                self._pop_to(len(self._open) - 1)
            if tag in CELLS and self._open[-1].tag != "tr":
                self.start("tr")
        element = self._insert(tag, source)
        is_foreign = (
            tag in ("math", "svg") or self._open_tags["svg"] or self._open_tags["math"]
        )
        if tag not in VOID and not (is_foreign and source.endswith("/")):
            self._open.append(element)
            self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag in ("body", "html"):
            return
        if self._open[-1].tag == tag:
            self._pop_to(len(self._open) - 1)
        elif tag == "table" or tag in TABLE_PARTS:
            self._close({tag}, {"table"})
        elif tag in UNDISPLAYED or tag in SCOPES:
            self._close({tag}, ())
        elif tag in BLOCKS:
            scopes = SCOPES | LISTS if tag == "li" else SCOPES
            if (
                not self._close(HEADINGS if tag in HEADINGS else {tag}, scopes)
                and tag == "p"
            ):
                self._insert(tag, "")
        elif tag == "br":
            self._insert(tag, "")
        else:
            self._end_inline(tag)

    def _insert(self, tag: str, source: str) -> Element:
        """Create an element, and add it to the tree if it is displayed."""
        parent = self._open[-1]
        attributes = {
            name.lower(): "".join(value)
            for name, *value in reversed(_ATTRIBUTE.findall(source))
        }
        # Ignore styles on body and html: pages that hide the whole body reveal it again with a script.
        style = (
            {} if tag in ("body", "html") else self._styles.style_of(tag, attributes)
        )
        display = style.get("display")
        visibility = style.get("visibility")
        white_space = style.get("white-space")
        element = Element(
            tag,
            attributes,
            is_block=(
                display in ("block", "flex", "grid", "list-item", "table")
                if display
                else tag in BLOCKS
            ),
            is_visible=visibility == "visible"
            or (parent.is_visible and visibility not in ("collapse", "hidden")),
            keeps_spaces=(
                white_space.startswith("pre")
                if white_space
                else parent.keeps_spaces or tag in PREFORMATTED
            ),
        )
        is_hidden = "hidden" in attributes or (
            tag == "dialog" and "open" not in attributes
        )
        if tag in UNDISPLAYED or (display == "none" if display else is_hidden):
            return element
        if _is_collapsed(parent) and tag != "summary":
            return element
        if len(self._open) <= MAX_DEPTH or tag in VOID:
            parent.children.append(element)
        else:
            element.children = parent.children
            self._separate(element)
        return element

    def _end_inline(self, tag: str) -> None:
        """Close an inline element. Blocks opened inside it stay open."""
        if index := self._find({tag}, SCOPES):
            if any(element.tag in BLOCKS for element in self._open[index:]):
                self._open_tags[self._open.pop(index).tag] -= 1
            else:
                self._pop_to(index)

    def _close(self, tags, scopes) -> bool:
        if index := self._find(tags, scopes):
            self._pop_to(index)
        return bool(index)

    def _find(self, tags, scopes) -> int:
        """Return the stack index of the innermost open element matching ``tags``, or 0 if none is in scope."""
        if any(map(self._open_tags.get, tags)):
            for index in range(
                len(self._open) - 1, max(len(self._open) - MAX_DEPTH, 0), -1
            ):
                if self._open[index].tag in tags:
                    return index
                if self._open[index].tag in scopes:
                    break
        return 0

    def _pop_to(self, index: int) -> None:
        while len(self._open) > index:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if len(self._open) > MAX_DEPTH:
                self._separate(element)

    @staticmethod
    def _separate(flattened: Element) -> None:
        if flattened.is_block or flattened.tag in CELLS:
            flattened.children.append(Element("div", is_block=True))


def _is_collapsed(element: Element) -> bool:
    return element.tag == "details" and "open" not in element.attributes
