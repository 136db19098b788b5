"""Web pages as trees of blocks, with the figures by which main text can be told from the rest.

Nodes are elements that stand on lines of their own, and the text blocks between their edges. Inline
elements only mark parts of a block. Broken markup is read as browsers do in common cases: open
paragraphs, list items and table cells end where the next one begins, and closing tags without an open element are ignored.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape

import numpy as np

#: Words in class, id and role attributes, by what they tell about an element.
NAMES = {
    "main": "content article post entry story body text main prose blog news",
    "menu": "nav menu navbar navigation breadcrumb breadcrumbs tabs pager pagination",
    "header": "header masthead topbar logo brand branding head",
    "footer": "footer colophon copyright legal contentinfo foot bottom",
    "side": "sidebar aside widget rail secondary complementary side",
    "notice": "cookie cookies consent gdpr notice alert popup modal overlay paywall disclaimer announcement",
    "advert": "ad ads advert advertisement adverts sponsor sponsored promo promotion banner",
    "form": "form search login signup subscribe subscription newsletter register contact",
    "comments": "comment comments commentlist respond reply replies disqus discussion reviews feedback",
    "share": "share sharing social follow like tweet toolbar",
    "related": "related recommended recommendations recent popular trending also tags teaser",
    "hidden": "hidden invisible",
}
#: Elements in groups that are told apart.
KINDS = {
    "article": "article main", "section": "section body", "box": "div center", "paragraph": "p pre blockquote",
    "heading": "h1 h2 h3 h4 h5 h6 hgroup", "list": "ul ol dl menu", "item": "li dt dd", "table": "table caption thead tbody tfoot tr",
    "cell": "td th", "nav": "nav", "header": "header", "footer": "footer address", "aside": "aside dialog",
    "form": "form fieldset legend button select option optgroup textarea label datalist output search", "figure": "figure figcaption details summary",
    "other": "html hr noscript iframe object video audio canvas noframes frameset",
}
_KIND = {tag: n for n, tags in enumerate(KINDS.values()) for tag in tags.split()}
_FLAG = {word: 1 << n for n, words in enumerate(NAMES.values()) for word in words.split()}
_HIDDEN = _FLAG["hidden"]
_LEAF = len(KINDS)

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_UNREAD = set("script style title textarea iframe noembed noframes xmp template svg math".split())
#: What an opening tag ends, and where the search for it stops.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
    "tbody": ({"thead", "tbody"}, {"table"}), "tfoot": ({"thead", "tbody"}, {"table"}), "option": ({"option"}, {"select"}),
}
_TAG = re.compile(r"""<(?:(!--)|([!?]|/(?![a-zA-Z]))|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>?)""")
_NAMED = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_UNSHOWN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@lru_cache(maxsize=10_000)
def _flags(attributes: str) -> int:
    """What the names in an element's attributes tell about it."""
    flags = _HIDDEN if _UNSHOWN.search(attributes) else 0
    for value in _NAMED.findall(attributes):
        for word in _WORD.findall(value):
            flags |= _FLAG.get(word.lower(), 0)
    return flags


class Page:
    """The nodes of one page in page order; ``texts`` has the text of leaves and None for elements."""

    def __init__(self, html: str):
        self.kind, self.parent, self.end = [_LEAF - 1], [-1], [0]
        self.flags, self.around, self.within = [0], [0], [0]
        self.texts: list[str | None] = [None]
        self.linked, self.tags, self.depth = [0], [0], [0]
        self._open, self._count = [("", 0)], {}
        self._pieces: list[str] = []
        self._link_chars, self._link_from = 0, 0
        self._read(html)
        self._text_ends()
        self._close(0)

    def _add(self, kind: int, flags: int, text: str | None, linked: int = 0) -> int:
        parent = self._open[-1][1]
        self.kind.append(kind)
        self.parent.append(parent)
        self.end.append(len(self.kind))
        self.flags.append(flags)
        self.around.append(self.around[parent] | self.flags[parent])
        self.within.append(self.within[parent] | 1 << self.kind[parent])
        self.texts.append(text)
        self.linked.append(linked)
        self.tags.append(1)
        self.depth.append(len(self._open))
        return len(self.kind) - 1

    def _text_ends(self) -> None:
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            if text:
                self._add(_LEAF, 0, text, min(self._link_chars, len(text)))
            self._pieces, self._link_chars = [], 0

    def _close(self, depth: int) -> None:
        """End all open elements from ``depth`` on."""
        for tag, node in self._open[depth:]:
            self.end[node] = len(self.kind)
            self._count[tag] = self._count.get(tag, 1) - 1
        del self._open[depth:]
        if self._link_from > depth:
            self._link_from = 0

    def _close_last(self, tags: set[str], until: set[str] = frozenset()) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth][0] in tags:
                return self._close(depth)
            if self._open[depth][0] in until:
                return None
        return None

    def _starts(self, tag: str, attributes: str) -> None:
        self._text_ends()
        if self._open[-1][0] == "p":
            self._close(len(self._open) - 1)
        if tag in _ENDS and any(self._count.get(t) for t in _ENDS[tag][0]):
            self._close_last(*_ENDS[tag])
        node = self._add(_KIND[tag], _flags(attributes) if attributes.strip() else 0, None)
        if tag not in _VOID:
            self._open.append((tag, node))
            self._count[tag] = self._count.get(tag, 0) + 1

    def _read(self, html: str) -> None:
        at = 0
        while at < len(html):
            found = _TAG.search(html, at)
            text = html[at:found.start() if found else len(html)]
            if text:
                text = unescape(text) if "&" in text else text
                self._pieces.append(text)
                if self._link_from:
                    self._link_chars += len(text)
            if not found:
                return
            comment, other, closing, tag, attributes = found.groups()
            at = found.end()
            if comment or other:
                close = html.find("-->" if comment else ">", at - 2 if comment else at)
                at = len(html) if close < 0 else close + (3 if comment else 1)
                continue
            if html[at - 1] != ">":  # a quote that never ends, or the end of the page
                at = html.find(">", at) + 1 or len(html)
            tag = tag.lower()
            if tag in _UNREAD and not closing:
                if not attributes.endswith("/"):
                    close = re.compile(f"</{tag}(?=[\\s/>])[^>]*>?", re.I).search(html, at)
                    at = close.end() if close else len(html)
            elif tag == "a":
                self._link_from = 0 if closing else len(self._open)
            elif tag not in _KIND:
                self.tags[self._open[-1][1]] += 1
                if tag in ("br", "img"):
                    self._pieces.append(" ")
            elif not closing:
                self._starts(tag, attributes)
            else:
                self._text_ends()
                if self._count.get(tag):
                    self._close_last({tag})


def _siblings(parent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each node the siblings before it, all its siblings and itself, and the one before and after it (or itself)."""
    order = np.argsort(parent, kind="stable")
    sorted_parent = parent[order]
    first = np.searchsorted(sorted_parent, sorted_parent)
    after_last = np.searchsorted(sorted_parent, sorted_parent, "right")
    place = np.arange(len(parent))
    columns = np.stack([place - first, after_last - first, order[np.maximum(place - 1, first)], order[np.minimum(place + 1, after_last - 1)]])
    found = np.empty_like(columns)
    found[:, order] = columns
    return tuple(found)


def node_features(pages: list[Page]) -> np.ndarray:
    """One row a node of all pages: text, links and density of its subtree, its place among others, its element and names."""
    joined = lambda name: np.array([v for page in pages for v in getattr(page, name)], np.int64)
    size = [len(page.texts) for page in pages]
    first = np.repeat(np.cumsum(size) - size, size)
    texts = [t or "" for page in pages for t in page.texts]
    own = np.array([[len(t), t.count(" ") + 1 if t else 0, t.count(".") + t.count("!") + t.count("?"), t.count(","), bool(t), "©" in t]
                    for t in texts], float)
    own = np.column_stack([own, joined("linked"), joined("tags")])
    node, end = np.arange(len(texts)), joined("end") + first
    above = joined("parent") + first
    parent = np.maximum(above, first)
    sums = np.concatenate([np.zeros((1, own.shape[1])), np.cumsum(own, axis=0)])
    chars, words, stops, commas, blocks, marks, linked, tags = (sums[end] - sums[node]).T
    total = np.maximum(chars[first], 1)
    depth = np.concatenate([page.depth for page in pages])
    index, siblings, before, after = _siblings(np.where(above < first, -1 - first, parent))
    bits = lambda name, width: (joined(name)[:, None] >> np.arange(width)) & 1
    return np.column_stack([
        np.log1p(chars), linked / np.maximum(chars, 1), chars / np.maximum(words, 1), stops / np.maximum(words, 1),
        commas / np.maximum(words, 1), np.log1p(blocks), chars / np.maximum(tags, 1), chars / np.maximum(blocks, 1), marks,
        chars / total, chars / np.maximum(chars[parent], 1), (sums[node, 0] - sums[first, 0]) / total, depth, np.log1p(siblings),
        index / siblings, np.log1p(chars[before]), np.log1p(chars[after]), joined("kind")[:, None] == np.arange(_LEAF + 1),
        bits("flags", len(NAMES)), bits("around", len(NAMES)), bits("within", len(KINDS))])
