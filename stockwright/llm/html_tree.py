"""Parse HTML into a tree of visible elements, inferring omitted optional tags."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Element categories of the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
PARAGRAPH_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset("blockquote dl figure hr listing p pre table xmp".split())
)
BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    """address article aside caption center dd details dialog div dt fieldset figcaption footer form
    header hgroup legend li main nav search section summary""".split()
)
CELL_TAGS = frozenset("td th".split())
ROW_GROUP_TAGS = frozenset("tbody tfoot thead".split())
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "tr"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_NON_RENDERED_TAGS = (_RAW_TEXT_TAGS - {"textarea", "xmp"}) | frozenset(
    "audio canvas datalist defs desc metadata rp template video".split()
)
# These tags are only wrappers. Head content is never rendered, regardless of where it appears.
_STRUCTURAL_TAGS = frozenset("body colgroup head html".split())
_SCOPE_TAGS = frozenset("button caption object table td template th".split())
_TABLE_SCOPE_TAGS = frozenset("table template".split())

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _SCOPE_TAGS | LIST_TAGS),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, _SCOPE_TAGS | {"ruby"})),
    **dict.fromkeys(("optgroup", "option"), ({"option"}, _SCOPE_TAGS)),
    "a": ({"a"}, _SCOPE_TAGS | BLOCK_TAGS),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, _SCOPE_TAGS | BLOCK_TAGS)),
}
# Table part -> allowed parents. Starting a part closes every element open inside its parent.
_TABLE_PARENTS = {
    **dict.fromkeys(CELL_TAGS, _TABLE_SCOPE_TAGS | ROW_GROUP_TAGS | {"tr"}),
    "tr": _TABLE_SCOPE_TAGS | ROW_GROUP_TAGS,
    **dict.fromkeys(ROW_GROUP_TAGS | {"caption"}, _TABLE_SCOPE_TAGS),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
       |(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
       |[!?/][^>]*>?)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
# As in browsers, elements nested beyond this depth become siblings. Their text is preserved.
_MAX_DEPTH = 128


@dataclass(slots=True)
class Element:
    """An HTML element. Descendants can override ``visible=False``, but not ``displayed=False``."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    displayed: bool = True
    visible: bool = True
    children: list[Element | str] = field(default_factory=list)


def parse_visible_tree(html: str) -> Element:
    """Return the root of the visible element tree, based on tags, attributes and inline styles."""
    builder, position = _TreeBuilder(), 0
    html = html.replace("\r\n", "\n").replace("\0", "").removeprefix("\ufeff")
    while markup := _MARKUP_PATTERN.search(html, position):
        builder.add_text(_decode_charrefs(html[position : markup.start()]))
        position = markup.end()
        is_end_tag, tag, attributes = markup.groups()
        if is_end_tag:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag := tag.lower(), attributes)
            if tag in _RAW_TEXT_TAGS and builder.current.tag == tag:
                raw_text = html[
                    position : _RAW_TEXT_END_PATTERNS[tag]
                    .search(html, position)
                    .start()
                ]
                builder.add_text(
                    _decode_charrefs(raw_text) if tag == "textarea" else raw_text
                )
                position += len(raw_text)
    builder.add_text(_decode_charrefs(html[position:]))
    return builder.root


def parse_inline_style(attributes: dict[str, str]) -> dict[str, str]:
    declarations = (
        part.partition(":") for part in attributes.get("style", "").lower().split(";")
    )
    return {
        name.strip(): value.partition("!")[0].strip() for name, _, value in declarations
    }


class _TreeBuilder:
    """Build a tree using a stack of open elements.

    Non-displayed elements are pushed onto the stack but never attached to a parent.
    """

    def __init__(self) -> None:
        self.root = self.current = Element("div")
        self._stack, self._open = [self.root], Counter()

    def add_text(self, text: str) -> None:
        if text and self.current.visible and _is_child_displayed(self.current, "#text"):
            self.current.children.append(text)

    def start(self, tag: str, markup: str = "") -> None:
        if tag in _STRUCTURAL_TAGS or (
            tag in _TABLE_PART_TAGS and not self._open["table"]
        ):
            return
        self._imply_tags(tag)
        attributes = {
            n.lower(): a or b or c
            for n, a, b, c in _ATTRIBUTE_PATTERN.findall(markup)[::-1]
        }
        element = _create_child(self.current, tag, attributes)
        if len(self._stack) >= _MAX_DEPTH:
            self._pop_to(_MAX_DEPTH - 1)
        if element.displayed:
            self.current.children.append(element)
        in_xml = tag in ("math", "svg") or self._open["math"] or self._open["svg"]
        if tag not in _VOID_TAGS and not (in_xml and markup.endswith("/")):
            self._stack.append(element)
            self._open[tag] += 1
            self.current = element

    def end(self, tag: str) -> None:
        if tag == "br" or (tag == "p" and not self._open["p"]):
            self.start(tag)
        if tag in HEADING_TAGS:
            self._close(HEADING_TAGS, _SCOPE_TAGS)
        elif not self._open[tag]:
            return
        elif tag == "template":
            self._close({tag}, ())
        elif tag == "table" or tag in _TABLE_PART_TAGS:
            self._close({tag}, _TABLE_SCOPE_TAGS)
        else:
            self._close({tag}, _SCOPE_TAGS | LIST_TAGS if tag == "li" else _SCOPE_TAGS)

    def _imply_tags(self, tag: str) -> None:
        if tag in _TABLE_PART_TAGS:
            while len(self._stack) > 1 and self.current.tag not in _TABLE_PARENTS[tag]:
                self._pop_to(len(self._stack) - 1)
            if tag in CELL_TAGS and self.current.tag != "tr":
                self.start("tr")
            return
        if tag in BLOCK_TAGS and self._open["p"]:
            self._close({"p"}, _SCOPE_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])

    def _close(self, tags, boundary_tags) -> None:
        """Close the innermost open element in ``tags``, without crossing any ``boundary_tags``."""
        for depth in range(len(self._stack) - 1, 0, -1):
            if self._stack[depth].tag in tags:
                self._pop_to(depth)
                return
            if self._stack[depth].tag in boundary_tags:
                return

    def _pop_to(self, depth: int) -> None:
        while len(self._stack) > depth:
            self._open[self._stack.pop().tag] -= 1
        self.current = self._stack[-1]


def _create_child(parent: Element, tag: str, attributes: dict[str, str]) -> Element:
    style = parse_inline_style(attributes) if "style" in attributes else {}
    is_display_none = (
        tag in _NON_RENDERED_TAGS
        or "hidden" in attributes
        or style.get("display") == "none"
        or (tag == "dialog" and "open" not in attributes)
    )
    visibility = style.get("visibility")
    visible = (
        visibility == "visible"
        or parent.visible
        and visibility not in ("hidden", "collapse")
    )
    return Element(
        tag,
        attributes,
        _is_child_displayed(parent, tag) and not is_display_none,
        visible,
    )


def _is_child_displayed(parent: Element, tag: str) -> bool:
    is_collapsed = parent.tag == "details" and "open" not in parent.attributes
    return parent.displayed and (tag == "summary" or not is_collapsed)


def _decode_charrefs(text: str) -> str:
    """Decode HTML character references.

    Decimal references are truncated to eight significant digits, which is already outside the
    Unicode range, because Python rejects very long integer strings.
    """
    return (
        unescape(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", text)) if "&" in text else text
    )
