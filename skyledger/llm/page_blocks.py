"""Splits HTML pages into their text blocks, each with the elements that enclose it."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
_LOOSE_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*)>")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORD = re.compile("[a-z]+")

# Elements whose content is never page text.
_HIDDEN = {t: re.compile(f"</{t}[^>]*>", re.I) for t in (
    "script", "style", "title", "textarea", "noscript", "template", "svg", "select", "iframe")}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
           "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u",
           "var", "wbr"}


@dataclass(frozen=True)
class Block:
    """One run of text, its share inside links, and the names of all enclosing elements."""

    text: str
    link_share: float
    tag: str
    names: frozenset


def _own_names(tag: str, attributes: str) -> frozenset:
    words = {w for m in _NAMES.finditer(attributes) for w in _WORD.findall(m[1].lower())}
    return frozenset({f"<{tag}>"} | words)


def page_blocks(page: str) -> list[Block]:
    """Leaf text blocks in page order, references decoded and white space made single."""
    blocks, parts, linked = [], [], 0
    stack: list[tuple[str, frozenset]] = [("", frozenset())]

    def close() -> None:
        nonlocal parts, linked
        text = " ".join("".join(parts).split())
        if text:
            tag = next((t for t, _ in reversed(stack) if t not in _INLINE), "")
            blocks.append(Block(text, min(1.0, linked / len(text)), tag, stack[-1][1]))
        parts, linked = [], 0

    at, end = 0, len(page)
    while at < end:
        mark = page.find("<", at)
        mark = end if mark < 0 else mark
        if mark > at:
            text = html.unescape(page[at:mark])
            parts.append(text)
            if any(t == "a" for t, _ in stack[-3:]):
                linked += len(text)
            at = mark
            continue
        if page.startswith("<!--", at):
            stop = page.find("-->", at + 4)
            at = end if stop < 0 else stop + 3
            continue
        if page.startswith(("<!", "<?"), at):
            stop = page.find(">", at)
            at = end if stop < 0 else stop + 1
            continue
        tag = _TAG.match(page, at) or _LOOSE_TAG.match(page, at)
        if not tag:
            parts.append("<")
            at += 1
            continue
        at, name = tag.end(), tag[2].lower()
        if name not in _INLINE:
            if name == "br":
                parts.append("\n")
            else:
                close()
        if tag[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if depth:
                del stack[depth:]
        elif name in _HIDDEN:
            stop = _HIDDEN[name].search(page, at)
            at = stop.end() if stop else end
        elif name not in _VOID and not tag[3].endswith("/"):
            if name in ("p", "li", "td", "tr", "dd", "dt", "option") and any(t == name for t, _ in stack[-3:]):
                del stack[next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name):]
            stack.append((name, stack[-1][1] | _own_names(name, tag[3])))
    close()
    return blocks
