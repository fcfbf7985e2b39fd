"""Block structure of a web page as flat lists, with the features of every node."""

from __future__ import annotations

import re
import zlib
from html.parser import HTMLParser

import numpy as np

HIDDEN = {"head", "script", "style", "template", "noscript", "svg", "iframe", "object"}
#: Tags that can stand in a head, without and with content; anything else ends it, as its end tag may be left out.
HEAD_TAGS = {"html", "head", "base", "basefont", "bgsound", "link", "meta"}
HEAD_ELEMENTS = {"title", "noframes", "noscript", "script", "style", "template"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
    "label", "mark", "q", "ruby", "rb", "rp", "rt", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
}
#: A tag ends an open element of these kinds directly around it; every other block ends an open paragraph.
ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
        "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
TOKENS = 128
NUMBERS = 10
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NAMES = ("class", "id", "role", "itemprop", "aria-label")


class PageTree(HTMLParser):
    """Nodes of a page in page order: block elements, and the runs of text in them.

    ``marked`` holds the nodes inside elements with the attribute ``mark``,
    which training pages use to tell the answer.
    """

    def __init__(self, html: str, mark: str | None = None):
        super().__init__(convert_charrefs=True)
        self.mark = mark
        self.tag, self.parent, self.tokens, self.marked = ["#page"], [-1], [frozenset()], [False]
        self.text: list[list[str]] = [[]]
        self.linked = [0]
        self._open, self._run, self._links = [0], None, 0
        self._hidden: list[str] = []  # the open hidden element, and in a head the open element in it
        self.feed(html)
        self.close()

    def _add(self, tag: str, tokens: frozenset, marked: bool) -> int:
        parent = self._open[-1]
        self.tag.append(tag)
        self.parent.append(parent)
        self.tokens.append(tokens)
        self.marked.append(marked if tag != "#text" else self.marked[parent])
        self.text.append([])
        self.linked.append(0)
        return len(self.tag) - 1

    def handle_starttag(self, tag, attrs):
        if self._hidden == ["head"] and tag in HEAD_ELEMENTS:
            self._hidden.append(tag)
        elif self._hidden == ["head"] and tag not in HEAD_TAGS or self._hidden[:1] == ["head"] and tag == "body":
            self._hidden = []
        if self._hidden:
            return
        if tag in HIDDEN:
            self._hidden = [tag]
        elif tag in VOID:
            if tag == "hr":
                self._run = None
            elif self._run:
                self.text[self._run].append(" ")
        elif tag in INLINE:
            self._links += tag == "a"
        else:
            ends = ENDS.get(tag, {"p"})
            while self.tag[self._open[-1]] in ends:
                self._open.pop()
            words = {tag} | {w.lower() for name, value in attrs if name in _NAMES and value for w in _WORD.findall(value)}
            names = {name: value for name, value in attrs}
            marked = self.marked[self._open[-1]] if self.mark not in names else names[self.mark] == "1"
            self._open.append(self._add(tag, frozenset(zlib.crc32(w.encode()) % TOKENS for w in words), marked))
            self._run, self._links = None, 0

    def handle_startendtag(self, tag, attrs):
        if tag in HIDDEN:
            return  # an empty element hides nothing
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if self._hidden:
            if tag in self._hidden:
                del self._hidden[self._hidden.index(tag):]
        elif tag == "a":
            self._links = max(0, self._links - 1)
        elif tag not in INLINE and tag not in VOID:
            for i in range(len(self._open) - 1, 0, -1):
                if self.tag[self._open[i]] == tag:
                    del self._open[i:]
                    break
            self._run, self._links = None, 0

    def handle_data(self, data):
        if self._hidden == ["head"] and data.strip():
            self._hidden = []
        if self._hidden or self._run is None and not data.strip():
            return
        if self._run is None:
            self._run = self._add("#text", frozenset(), False)
        self.text[self._run].append(data)
        if self._links:
            self.linked[self._run] += len(data)

    def blocks(self) -> list[str]:
        """Text of every node with white space turned into single spaces; empty for elements."""
        return [" ".join("".join(parts).split()) for parts in self.text]

    def features(self, blocks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers (text density, links, depth, siblings) and attribute tokens (own and of ancestors) of every node."""
        n = len(self.tag)
        parent = self.parent
        chars, links = list(map(len, blocks)), self.linked.copy()
        stops = [b.count(".") + b.count(",") for b in blocks]
        nodes, children, depth, place = [1] * n, [0] * n, [0] * n, [0] * n
        alike: dict[tuple[int, str], int] = {}
        for i in range(1, n):
            p = parent[i]
            depth[i], place[i] = depth[p] + 1, children[p]
            children[p] += 1
            alike[p, self.tag[i]] = alike.get((p, self.tag[i]), 0) + 1
        for i in range(n - 1, 0, -1):
            for total in (chars, links, stops, nodes):
                total[parent[i]] += total[i]
        up = [0, *parent[1:]]
        c, around = np.array(chars, float), np.array(chars, float)[up]
        siblings = np.array(children, float)[up]
        numbers = np.column_stack([
            np.log1p(c), c / max(1, chars[0]), np.array(links) / np.maximum(c, 1), np.log1p(c / np.array(nodes)),
            np.array(stops) / np.maximum(c, 1), depth, siblings, np.array(place) / np.maximum(siblings, 1),
            [alike.get((p, t), 1) for p, t in zip(parent, self.tag)], c * siblings / np.maximum(around, 1)])
        tokens = np.zeros((n, 2 * TOKENS), bool)
        for i in range(1, n):
            tokens[i, TOKENS:] = tokens[parent[i], :TOKENS] | tokens[parent[i], TOKENS:]
            tokens[i, list(self.tokens[i])] = True
        return numbers, tokens
