"""Lenient HTML parser that produces an element tree and text blocks."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

# Standard HTML tags, grouped by layout and closing rules.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PARAGRAPH_TAGS = HEADING_TAGS | {
    "p",
    "pre",
    "li",
    "dt",
    "dd",
    "caption",
    "figcaption",
    "summary",
}
BLOCK_TAGS = PARAGRAPH_TAGS | set(
    """address article aside blockquote body center details dialog div dl fieldset figure footer
    form header hgroup hr main menu nav ol section table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
MENU_TAGS = {"header", "menu", "nav"}
NON_TEXT_TAGS = {"script", "style", "title", "textarea", "noscript", "iframe"}
CLOSED_BY_START_OF = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "p": BLOCK_TAGS,
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS | {"p"}),
}

# Every alternative can match to the end of a truncated page, so input is never rescanned.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?"""
    r"""|<(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element, possibly unclosed. `block` is the nearest block element, itself included."""

    tag: str
    attributes: str
    parent: Element | None
    block: Element | None = None
    in_link: bool = False
    has_end_tag: bool = False


TextRun = tuple[Element, str]


def parse_page(page: str) -> tuple[list[Element], list[list[TextRun]]]:
    """Parse a page into elements (parents first) and blocks of decoded text runs in page order."""
    root = Element("", "", None)
    root.block = root
    elements, blocks, current, open_tags = [root], [[]], root, Counter()

    def close_element(tag: str, is_end_tag: bool = False) -> None:
        nonlocal current
        while open_tags[tag]:
            closed, current = current, current.parent
            open_tags[closed.tag] -= 1
            if closed.tag == tag:
                closed.has_end_tag = is_end_tag
                return

    is_after_break = False
    for text, is_end_tag, tag, attributes in _tokenize_html(page):
        if text:
            blocks[-1].append(
                (current, html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)))
            )
            is_after_break = is_after_break and text.isspace()
        # A single <br> counts as whitespace; two in a row start a new paragraph.
        if blocks[-1] and (tag in BLOCK_TAGS or (tag == "br" and is_after_break)):
            blocks.append([])
        is_after_break = tag == "br"
        if is_after_break:
            blocks[-1].append((current, " "))
        elif is_end_tag:
            # An unmatched inline end tag must not close the enclosing block.
            if tag in BLOCK_TAGS or current is not current.block:
                close_element(tag, is_end_tag=True)
        elif tag:
            while tag in CLOSED_BY_START_OF.get(current.block.tag, ()):
                close_element(current.block.tag)
            if tag not in VOID_TAGS and not re.search(
                r"""(?:^|["'\s])/\Z""", attributes[-2:]
            ):
                is_link = tag == "a" and "href" in attributes.lower()
                current = Element(
                    tag, attributes, current, None, is_link or current.in_link
                )
                current.block = current if tag in BLOCK_TAGS else current.parent.block
                elements.append(current)
                open_tags[tag] += 1
    _close_open_menus(elements)
    return elements, blocks


def _close_open_menus(elements: list[Element]) -> None:
    """Reparent <article> and <main> elements out of unclosed menus and headers."""
    menu_parents = {}
    for element in elements[1:]:
        if element.tag in ("article", "main"):
            element.parent = menu_parents.get(element.parent, element.parent)
        is_menu_list = element.parent in menu_parents and element.tag in (
            "ul",
            "ol",
            "li",
        )
        if not element.has_end_tag and (element.tag in MENU_TAGS or is_menu_list):
            menu_parents[element] = menu_parents.get(element.parent, element.parent)


def _tokenize_html(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield (text, is_end_tag, tag, attributes) for each text span and the tag that follows it."""
    pos = 0
    while markup := _MARKUP.search(page, pos):
        text = page[pos : markup.start()]
        pos = markup.end()
        is_end_tag = bool(markup[1])
        tag = (markup[2] or "").lower()
        if tag in NON_TEXT_TAGS and not is_end_tag and not markup[3].endswith("/"):
            end_match = re.compile(rf"</{tag}\b", re.IGNORECASE).search(page, pos)
            pos = end_match.start() if end_match else len(page)
            tag = ""
        yield text, is_end_tag, tag, markup[3] or ""
    yield page[pos:], False, "", ""
