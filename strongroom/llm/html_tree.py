"""Parse HTML into a tree of visible content, inferring omitted tags.

Implements the parts of the HTML standard that determine text placement: implied start and end tags,
scopes, raw text, and misplaced content in tables. Inline elements only propagate their style, and
hidden content is discarded during parsing, so the tree contains only boxes that affect layout.
"""

import re
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass, field
from html import unescape

from strongroom.llm.html_styles import StyleSheet, affects_text

# Tag names grouped by their role in parsing and default rendering.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
PREFORMATTED = frozenset("listing plaintext pre textarea xmp".split())
CELLS = frozenset("td th".split())
ROW_GROUPS = frozenset("tbody tfoot thead".split())
TABLE_PARTS = CELLS | ROW_GROUPS | {"caption", "tr"}
PARAGRAPH_CLOSING_TAGS = (HEADINGS | LISTS | PREFORMATTED - {"textarea"}) | frozenset(
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr li main nav p search section summary table""".split()
)
BOX_TAGS = (
    PARAGRAPH_CLOSING_TAGS
    | TABLE_PARTS
    | {"legend", "optgroup", "option", "select", "textarea"}
)
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
NON_RENDERED_TAGS = RAW_TEXT - {"textarea", "xmp"} | frozenset(
    "audio canvas datalist defs desc metadata rp template video".split()
)
SCOPE_BOUNDARY_TAGS = CELLS | {"caption", "object", "table", "template"}
IGNORED = frozenset("body colgroup frameset head html".split())
# ``display`` values that make any element start a new line.
BLOCK_DISPLAYS = frozenset(
    "block flex flow-root grid list-item table table-row".split()
)

# Boxes nested deeper than this still break lines, but add no more indentation or alignment.
MAX_DEPTH = 100

_MARKUP = re.compile(
    r"""<(?:
        (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
        | !--(?:-?>|.*?(?:--!?>|\Z))
        | [!?/][^>]*+>?
    )""",
    re.VERBOSE | re.DOTALL | re.ASCII | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_UNSTYLED = NON_RENDERED_TAGS | VOID - BOX_TAGS
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]", re.ASCII | re.IGNORECASE) for tag in RAW_TEXT
}
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*", re.ASCII)


@dataclass
class Box:
    """An element that starts a new line. Children are boxes, inline text and ``Verbatim`` text.

    Resolved CSS values are stored in ``attributes`` under ``style:NAME`` keys.
    """

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list = field(default_factory=list)


class Verbatim(str):
    """Text whose spaces and line breaks are preserved."""


@dataclass
class _OpenElement:
    tag: str
    children: list
    depth: int
    is_visible: bool
    is_verbatim: bool


def parse(html: str) -> Box:
    """Parse any string into a box tree, with a second pass only if a style sheet follows content."""
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    first_pass = _build_tree(html, _TreeBuilder())
    if not first_pass.has_late_sheet:
        return first_pass.root
    return _build_tree(html, _TreeBuilder(StyleSheet(first_pass.sheets))).root


def _build_tree(html: str, builder: "_TreeBuilder") -> "_TreeBuilder":
    pos = 0
    while markup := _MARKUP.search(html, pos):
        if markup.start() > pos:
            builder.text(_decode_entities(html[pos : markup.start()]))
        pos = markup.end()
        slash, tag, raw_attributes = markup.groups()
        if not tag or (tag := tag.lower()) in IGNORED:
            continue
        if slash:
            builder.end(tag)
            continue
        builder.start(tag, raw_attributes)
        if tag in PREFORMATTED and html.startswith("\n", pos):
            pos += 1
        if (tag in RAW_TEXT or tag == "plaintext") and builder.is_open(tag):
            end_tag = tag in RAW_TEXT and _RAW_TEXT_END_PATTERNS[tag].search(html, pos)
            raw_text = html[pos : end_tag.start() if end_tag else None]
            builder.text(_decode_entities(raw_text) if tag == "textarea" else raw_text)
            if tag == "style":
                builder.add_sheet(
                    raw_text, _parse_attributes(raw_attributes).get("media", "")
                )
            pos += len(raw_text)
    builder.text(_decode_entities(html[pos:]))
    return builder


def _decode_entities(text: str) -> str:
    """Decode character references, truncating decimal ones to eight digits (still out of range)."""
    return unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first value of any duplicate."""
    matches = reversed(_ATTRIBUTE.findall(raw_attributes))
    return {
        name.lower(): double or single or unquoted
        for name, double, single, unquoted in matches
    }


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    if tag in NON_RENDERED_TAGS:
        return True
    if display := attributes.get("style:display"):
        return display == "none"
    return "hidden" in attributes or tag == "dialog" and "open" not in attributes


class _TreeBuilder:
    """Build the box tree using a stack of open elements, indexed by tag to avoid linear scans."""

    def __init__(self, styles: StyleSheet | None = None):
        """If ``styles`` is omitted, use the style sheets that precede the first styled element."""
        self.root = Box("body")
        self.sheets: list[str] = []
        self._styles, self.has_late_sheet = styles, False
        self._stack = [_OpenElement("body", self.root.children, 0, True, False)]
        self._places: dict[str, list[int]] = defaultdict(list)
        self._boxes = [0]

    def is_open(self, tag: str) -> bool:
        return bool(self._places[tag])

    def add_sheet(self, sheet: str, media: str) -> None:
        if affects_text(sheet) and not self.is_open("template"):
            is_unconditional = media.strip().lower() in ("", "all", "screen")
            self.sheets.append(sheet if is_unconditional else f"@media {{{sheet}}}")
            self.has_late_sheet |= self._styles is not None

    def text(self, text: str) -> None:
        current = self._stack[-1]
        if current.is_visible and text:
            current.children.append(Verbatim(text) if current.is_verbatim else text)

    def start(self, tag: str, raw_attributes: str) -> None:
        if tag in TABLE_PARTS:
            if not self._prepare_table_for(tag):
                return
        elif tag in BOX_TAGS:
            self._end_implied_by(tag)
        elif tag in ("a", "rp", "rt"):
            self._close_within(("a",) if tag == "a" else ("rp", "rt"), self._boxes[-1])
        self._push(tag, _parse_attributes(raw_attributes) if raw_attributes else {})
        if tag == "br":
            self._stack[-1].children.append(Verbatim("\n"))
        if (
            tag in VOID
            or raw_attributes.endswith("/")
            and self._innermost(("math", "svg"))
        ):
            self._close_from(len(self._stack) - 1)

    def end(self, tag: str) -> None:
        if self._stack[-1].tag == tag:
            self._close_from(len(self._stack) - 1)
        elif tag == "br":
            self.start(tag, "")
        elif tag == "template":
            self._close_within((tag,), 0)
        elif tag in TABLE_PARTS or tag == "table":
            self._close_within((tag,), self._innermost(("table", "template")))
        elif tag in BOX_TAGS or tag in NON_RENDERED_TAGS or tag in ("button", "object"):
            boundary_tags = (
                SCOPE_BOUNDARY_TAGS | LISTS if tag == "li" else SCOPE_BOUNDARY_TAGS
            )
            tags_to_close = HEADINGS if tag in HEADINGS else (tag,)
            was_closed = self._close_within(
                tags_to_close, self._innermost(boundary_tags)
            )
            if tag == "p" and not was_closed:
                self._stack[-1].children.append(Box("p"))
        else:
            self._close_within((tag,), self._boxes[-1])

    def _end_implied_by(self, tag: str) -> None:
        if tag == "li" and self._places["li"]:
            self._close_within(("li",), self._innermost(SCOPE_BOUNDARY_TAGS | LISTS))
        elif tag in ("dd", "dt"):
            self._close_within(
                ("dd", "dt"), self._innermost(SCOPE_BOUNDARY_TAGS | {"dl"})
            )
        elif tag in ("optgroup", "option"):
            for tag_to_close in dict.fromkeys(("option", tag)):
                self._close_within(
                    (tag_to_close,), self._innermost(("datalist", "select"))
                )
        elif tag == "table":
            self._close_within(("table",), self._innermost(SCOPE_BOUNDARY_TAGS))
        if tag in PARAGRAPH_CLOSING_TAGS and self._places["p"]:
            self._close_within(
                ("p",), self._innermost(SCOPE_BOUNDARY_TAGS | {"button"})
            )
        if tag in HEADINGS and self._stack[-1].tag in HEADINGS:
            self._close_from(len(self._stack) - 1)

    def _prepare_table_for(self, tag: str) -> bool:
        """Close preceding table parts and open implied parents. Return False outside a table."""
        parent_index = self._innermost(("table", "template"))
        if not parent_index:
            return False
        if tag in CELLS or tag == "tr":
            parent_tags = ROW_GROUPS if tag == "tr" else ROW_GROUPS | {"tr"}
            parent_index = max(parent_index, self._innermost(parent_tags))
        self._close_from(parent_index + 1)
        if (tag in CELLS or tag == "tr") and self._stack[-1].tag == "table":
            self._push("tbody", {})
        if tag in CELLS and self._stack[-1].tag != "tr":
            self._push("tr", {})
        return True

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        if tag not in _UNSTYLED:
            self._styles = self._styles or StyleSheet(self.sheets)
            for name, keyword in self._styles.style_of(tag, attributes).items():
                attributes[f"style:{name}"] = keyword
        parent = self._stack[-1]
        node = _OpenElement(
            tag, parent.children, parent.depth, parent.is_visible, parent.is_verbatim
        )
        if visibility := attributes.get("style:visibility"):
            node.is_visible = (
                visibility == "visible" or visibility == "inherit" and node.is_visible
            )
        if white_space := attributes.get(
            "style:white-space", "pre" if tag in PREFORMATTED else ""
        ):
            node.is_verbatim = white_space.startswith(("pre", "break-spaces"))
        if _is_hidden(tag, attributes):
            node.children = []
        if tag in BOX_TAGS:
            self._boxes.append(len(self._stack))
        if tag in BOX_TAGS or attributes.get("style:display") in BLOCK_DISPLAYS:
            node.depth += 1
            box = Box(tag, attributes) if node.depth <= MAX_DEPTH else Box("div")
            node.children.append(box)
            node.children = box.children if node.depth <= MAX_DEPTH else node.children
        self._places[tag].append(len(self._stack))
        self._stack.append(node)

    def _innermost(self, tags: Collection[str]) -> int:
        return max(
            (indices[-1] for tag in tags if (indices := self._places[tag])), default=0
        )

    def _close_within(self, tags: Collection[str], scope_index: int) -> bool:
        """Close the innermost matching element, unless it is outside the one at ``scope_index``."""
        index = self._innermost(tags)
        if is_in_scope := index >= max(scope_index, 1):
            self._close_from(index)
        return is_in_scope

    def _close_from(self, index: int) -> None:
        while len(self._stack) > index:
            node = self._stack.pop()
            self._places[node.tag].pop()
            if node.tag in BOX_TAGS:
                self._boxes.pop()
            if node.depth > max(MAX_DEPTH, self._stack[-1].depth):
                node.children.append(Box("div"))
