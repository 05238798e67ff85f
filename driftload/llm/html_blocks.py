"""Splits a page into its blocks of text, each with the tags and class names around it."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

#: Elements that start a new block of text; all others are part of the text around them.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table tbody "
    "td tfoot th thead title tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that end when one of the same kind starts, unless a list or table between them is still open.
_SIBLINGS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "option": {"select"}}
#: Parts that never hold readable text: plain characters up to the closing tag of the same name.
_RAW = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.I) for name in ("script", "style", "noscript", "iframe", "textarea")}
#: Parts that never hold readable text but hold elements, also of their own kind.
_HIDDEN = frozenset(("svg", "template"))
#: Inside these parts of an svg any element may stand; elsewhere in it, those of the next set show that it was never closed.
_SVG_NOTES = frozenset(("foreignobject", "desc", "title"))
_NOT_IN_SVG = BLOCK_TAGS - {"title"} | frozenset("b br code em i img small span strong sub sup u".split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)(?:(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>|[^>]*>)|<[!?][^>]*>""",
    re.S | re.I,
)
#: The same without regard to quotes.
_PLAIN_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>[^>]*)>|<[!?][^>]*>", re.S | re.I
)
#: After so many tags whose quotes are never closed, a page's quotes mean nothing.
MAX_UNCLOSED = 16
#: Of more open elements than this, the outermost ones are forgotten.
MAX_DEPTH = 100
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_LABEL = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    path: tuple[str, ...]  # tag names, and class, id and role words with a dot before them, from the outside in
    text: str  # white space runs are one space
    linked: float  # share of the text inside links


def _labels(name: str, attributes: str) -> tuple[str, ...]:
    found = (value for groups in _NAMES.findall(attributes) for value in groups)
    return (name, *(f".{word.lower()}" for value in found for word in _LABEL.findall(value)))


def page_blocks(page: str) -> list[Block]:
    """The blocks in page order; unclosed, crossed and stray tags are accepted.

    The time grows with the length of the page, however untidy it is.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    hidden: list[str] = []
    unclosed: set[str] = set()
    linked = at = links = broken = 0
    last = page.rfind(">") + 1  # no tag ends behind it
    markup = _MARKUP

    def close_block() -> None:
        nonlocal linked
        if parts:
            if text := " ".join(html.unescape("".join(parts)).split()):
                path = tuple(label for _, labels in stack for label in labels)
                blocks.append(Block(path, text, min(1.0, linked / len(text))))
            parts.clear()
        linked = 0

    def close(name: str) -> None:
        while stack.pop()[0] != name:
            pass

    def add(text: str) -> None:
        nonlocal linked
        if text and not hidden:
            parts.append(text)
            linked += len(text) * (links > 0)

    def raw_end(name: str, empty: bool) -> int:
        """Where the raw part that starts at ``at`` ends; without a closing tag, a self-closed one is empty."""
        if empty and (name in unclosed or hidden[-1:] == ["svg"]):
            return at
        if end := _RAW[name].search(page, at, last):
            return end.end()
        unclosed.add(name)
        return at if empty else len(page)

    def hide(name: str, closing: bool, empty: bool) -> None:
        """Keep ``hidden`` the open elements from the outermost hidden one inwards."""
        in_svg = hidden[-1:] == ["svg"]
        if in_svg and name in _NOT_IN_SVG:
            while hidden[-1:] == ["svg"]:
                hidden.pop()
        elif closing:
            if name in hidden:
                while hidden.pop() != name:
                    pass
        elif not empty and (name in _HIDDEN or in_svg and name in _SVG_NOTES):
            hidden.append(name)

    while tag := markup.search(page, at, last):
        add(page[at : tag.start()])
        at = tag.end()
        if not tag["name"]:
            if at == last and page.startswith("<!--", tag.start()) and not tag[0][4:].endswith("-->"):
                at = len(page)
            continue
        if tag["attributes"] is None:
            broken += 1
            if broken == MAX_UNCLOSED:
                markup = _PLAIN_MARKUP
        name = tag["name"].lower()
        if name in _RAW and not tag["close"]:
            at = raw_end(name, page[at - 2] == "/")
            continue
        if hidden or name in _HIDDEN:
            hide(name, bool(tag["close"]), page[at - 2] == "/")
            if hidden:
                continue
        if name == "br":
            parts.append(" ")
        if name == "a":
            links = int(not tag["close"])
        if name not in BLOCK_TAGS:
            continue
        close_block()
        links = 0
        if tag["close"]:
            if any(name == open_name for open_name, _ in stack):
                close(name)
            continue
        if any(open_name == "p" for open_name, _ in stack[-1:]):
            stack.pop()
        if name in _SIBLINGS:
            for open_name, _ in reversed(stack):
                if open_name == name:
                    close(name)
                if open_name == name or open_name in _SIBLINGS[name]:
                    break
        if name not in VOID_TAGS:
            stack.append((name, _labels(name, tag["attributes"] or "")))
            del stack[:-MAX_DEPTH]
    add(page[at:].partition("<!--")[0])
    close_block()
    return blocks
