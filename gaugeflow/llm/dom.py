"""A small DOM: the block elements of a page, their text blocks and their features."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr "
    "math mi mn mo ms mtext mspace mrow mfrac msqrt mroot mstyle merror mpadded mphantom msub msup msubsup munder mover "
    "munderover mmultiscripts mprescripts mtable mtr mtd semantics annotation annotation-xml".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head title script style noscript template svg iframe object select textarea button".split())
#: Sources of a formula, which browsers don't show beside it.
_NOTES = frozenset({"annotation", "annotation-xml"})
#: Start tags that can stand in a head; any other one ends it, as text does.
_IN_HEAD = frozenset("head title base link meta script style noscript template".split())
#: A start tag ends the open elements listed for it, up to the nearest list, table or section.
_ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
    "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "body": {"head"},
}
_SCOPES = frozenset("ul ol dl table select html".split())

TAG_GROUPS = (
    {"nav", "menu"}, {"header"}, {"footer"}, {"aside"}, {"form", "fieldset", "dialog"}, {"article", "main"}, {"section"},
    {"h1", "h2", "h3", "h4", "h5", "h6"}, {"p", "blockquote", "pre"}, {"ul", "ol", "dl"}, {"li", "dt", "dd"},
    {"table", "tbody", "tr", "td", "th"}, {"body", "html"},
)
_PARTS = TAG_GROUPS[7] | TAG_GROUPS[8]
#: Words found in class, id and role attributes, by what they tend to mark.
TOKEN_GROUPS = (
    {"content", "article", "post", "entry", "story", "main", "text", "body", "prose"},
    {"nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "pagination", "pager", "toc", "tabs"},
    {"header", "masthead", "footer", "copyright", "legal", "banner", "top", "bottom", "contentinfo", "topbar"},
    {"sidebar", "aside", "widget", "related", "recommended", "complementary", "more", "tags", "rail", "popular"},
    {"ad", "ads", "advert", "advertisement", "sponsor", "sponsored", "promo", "promotion", "adsense"},
    {"comment", "comments", "reply", "replies", "respond", "discussion", "disqus", "responses"},
    {"cookie", "cookies", "consent", "notice", "alert", "popup", "modal", "gdpr", "overlay", "warning"},
    {"form", "login", "signup", "subscribe", "newsletter", "search", "share", "social", "contact"},
)
_GROUP_OF = {t: i for i, group in enumerate(TOKEN_GROUPS) for t in group}
_TAG_OF = {t: i for i, group in enumerate(TAG_GROUPS) for t in group}
_FIGURES = 14
_OWN = len(TAG_GROUPS) + len(TOKEN_GROUPS)
N_FEATURES = _FIGURES + 2 * _OWN


class Page(HTMLParser):
    """Block elements in page order, with parents first, and the text blocks they hold.

    Missing end tags are taken as browsers take them for paragraphs, list items
    and table cells, and for the head. White space in a block counts as one space.
    Text outside any block element is a paragraph of its own.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.marks, self.labels = ["html"], [0], [frozenset()], [""]
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters in links
        self._open, self._hidden, self._links = [0], [False], 0
        self._text: list[str] = []
        self._linked = 0
        self._noted = False
        self.feed(html)
        self.close()
        self._flush()

    def _flush(self) -> None:
        if self._text:
            text = " ".join("".join(self._text).split())
            if text:
                node = self._open[-1] or self._add("p", frozenset(), "")
                self.blocks.append((node, text, min(self._linked, len(text))))
            self._text, self._linked = [], 0

    def _add(self, tag: str, marks: frozenset[int], label: str) -> int:
        self.parents.append(self._open[-1])
        self.tags.append(tag)
        self.marks.append(marks)
        self.labels.append(label)
        return len(self.tags) - 1

    def _end_head(self) -> None:
        if self.tags[self._open[-1]] == "head":
            self._end({"head"})

    def _end(self, tags: set[str] | frozenset[str], scopes: frozenset[str] = frozenset()) -> None:
        """Close the innermost open element with one of the tags, and all in it."""
        for i in range(len(self._open) - 1, 0, -1):
            tag = self.tags[self._open[i]]
            if tag in tags:
                del self._open[i:], self._hidden[i:]
                self._links = 0
                return
            if tag in scopes:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _IN_HEAD:
            self._end_head()
        self._noted = self._noted or tag in _NOTES
        if tag == "a":
            self._links += 1
        if tag == "br":
            self._text.append(" ")
        if tag in INLINE or tag in VOID and tag != "hr":
            return
        self._flush()
        self._noted = False
        self._end({"p"}, frozenset({"td", "th", "li"} | _SCOPES))
        if tag in _ENDS:
            self._end(_ENDS[tag], _SCOPES - {tag})
        if tag in VOID or tag == "html":
            return
        found = dict(attrs)
        words = re.findall(r"[a-z]+", " ".join(found.get(k) or "" for k in ("class", "id", "role")).lower())
        marks = frozenset(_GROUP_OF[w] for w in words if w in _GROUP_OF)
        self._open.append(self._add(tag, marks, found.get("data-label") or ""))
        self._hidden.append(self._hidden[-1] or tag in HIDDEN)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._links = max(0, self._links - 1)
        if tag in _NOTES or tag == "math":
            self._noted = False
        if tag not in INLINE and tag not in VOID:
            self._flush()
            self._noted = False
            self._end({tag})

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if not self._hidden[-1] and not self._noted:
            self._text.append(data)
            if self._links:
                self._linked += len(data)

    def features(self) -> np.ndarray:
        """One row per element: subtree density, depth, siblings, and the tag and attribute words of it and of all above it."""
        n = len(self.tags)
        parents = np.array(self.parents)
        sums = np.zeros((n, 4))  # characters, linked characters, blocks, sentence marks
        for node, text, linked in self.blocks:
            sums[node] += len(text), linked, 1, text.count(".") + text.count(",")
        depth = np.zeros(n)
        siblings, place = np.zeros(n), np.zeros(n)
        for i in range(1, n):
            depth[i] = depth[parents[i]] + 1
            place[i] = siblings[parents[i]]
            siblings[parents[i]] += 1
        bare = sums[:, 0].copy()  # characters in no element within this one
        near = bare.copy()  # and those in the paragraphs and headings right below it
        for i in range(1, n):
            if self.tags[i] in _PARTS:
                near[parents[i]] += bare[i]
        for i in range(n - 1, 0, -1):
            sums[parents[i]] += sums[i]
        chars, linked, blocks, marks = sums.T
        some = np.maximum(chars, 1)
        rows = np.zeros((n, N_FEATURES))
        rows[:, :_FIGURES] = np.column_stack(
            [depth, np.log1p(chars), chars / some[0], linked / some, np.log1p(blocks), chars / np.maximum(blocks, 1),
             marks / some, siblings[parents], place / np.maximum(siblings[parents], 1), chars / some[parents], siblings,
             np.log1p(bare), bare / some, near / some]
        )
        own = rows[:, _FIGURES : _FIGURES + _OWN]
        for i, (tag, groups) in enumerate(zip(self.tags, self.marks, strict=True)):
            if tag in _TAG_OF:
                own[i, _TAG_OF[tag]] = 1
            for g in groups:
                own[i, len(TAG_GROUPS) + g] = 1
        above = rows[:, _FIGURES + _OWN :]
        for i in range(1, n):
            above[i] = np.maximum(above[parents[i]], own[parents[i]])
        return rows
