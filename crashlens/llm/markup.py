"""Reading HTML into nested tokens, leniently, as browsers do.

``read_page`` turns a page into elements whose children are other elements or
strings.  Scripts, styles, comments and the page's title are left out.  Missing
and misplaced end tags are put right, and every other string of the page is kept.
"""

from __future__ import annotations

import html
import re

#: Elements that start a line of their own; all others stand inside a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p page pre search section select "
    "summary table tbody td tfoot th thead tr ul".split()
)
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Open elements beyond this depth are closed at once, so what they contain moves up and isn't lost.
MAX_DEPTH = 100

# A start tag ends the last open element of the first set, unless one of the second set lies between.
_CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
_CLOSES_PARAGRAPH = ({"p"}, {"td", "th", "table", "button", "object"})

# No alternative can fail once it has begun, so the time is linear in the page's length.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+(?:"|\Z)|=\s*+'[^']*+(?:'|\Z)|=)*+"""
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|title|textarea|iframe|noembed|noframes|xmp)(?=[\s/>]){_ATTRIBUTES}>?.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)


class Element:
    """An element: its tag, the words of its class, id and role, and what it contains."""

    __slots__ = ("children", "names", "tag")

    def __init__(self, tag: str, names: str = "") -> None:
        self.tag, self.names, self.children = tag, names, []


def _close(stack: list[Element], tags: set[str], unless: set[str]) -> None:
    for at in range(len(stack) - 1, 0, -1):
        if stack[at].tag in tags:
            del stack[at:]
        elif stack[at].tag not in unless:
            continue
        return


def _close_named(stack: list[Element], tag: str) -> None:
    """Apply an end tag; one of an element inside a line never closes a block."""
    for at in range(len(stack) - 1, 0, -1):
        if stack[at].tag == tag:
            del stack[at:]
            return
        if tag not in BLOCKS and stack[at].tag in BLOCKS:
            return


def read_page(page: str) -> Element:
    """The page's elements under one root; an empty page gives an empty root."""
    root = Element("page")
    stack = [root]
    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            stack[-1].children.append(html.unescape(page[at : token.start()]))
        at = token.end()
        if token[3] is None:
            continue
        tag = token[3].lower()
        if token[2]:
            _close_named(stack, tag)
            continue
        if tag in _CLOSES:
            _close(stack, *_CLOSES[tag])
        elif tag in BLOCKS:
            _close(stack, *_CLOSES_PARAGRAPH)
        names = " ".join(filter(None, (name for found in _NAMES.findall(token[4]) for name in found))) if "=" in token[4] else ""
        element = Element(tag, names.lower())
        stack[-1].children.append(element)
        if tag not in VOID and len(stack) < MAX_DEPTH:
            stack.append(element)
    if at < len(page):
        stack[-1].children.append(html.unescape(page[at:]))
    return root
