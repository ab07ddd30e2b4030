"""The main text of web pages by composite text density.

Each element's density is its number of characters per tag, adjusted for
links: many links, or much of the text in links, lower it.  The element whose
children's densities have the largest sum holds the main text.  If it stands in
an article element, the whole article is the main text, with the articles beside it
that aren't mostly links.  Otherwise, elements
and loose text beside it on the way up to the body belong to it if little of their
text is in links, however short they are.
Elements that are menus, notices, adverts, forms or comments by their tag,
role or class are left out before anything is counted.  A form or a class name
such as ``has-sidebar`` may also belong to a wrapper around the article, so those
that hold the largest part of the page's text outside links are kept.

Defined results for unusual rows: a null or empty page, and one without main
text, give an empty text; markup may be broken or cut off anywhere; repeated
rows are extracted each; an empty table gives an empty result.  Other columns
are passed through untouched.
"""

from __future__ import annotations

import re
from html import unescape
from math import e, log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|title|noscript|template|iframe|svg|annotation(?:-xml)?)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)(?=>)|[^>]*)>?|<[!?/][^>]*>?",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.IGNORECASE)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set(
    "a abbr acronym b bdi bdo big cite code data dfn del em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr "
    # formulas, whose parts are read as one run of text
    "math semantics mrow mi mn mo ms mtext mspace mfrac msqrt mroot mstyle mpadded mfenced menclose msub msup msubsup munder mover munderover".split()
)
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that an unclosed one inside them doesn't reach beyond.
_HOLDERS = set("html body table ul ol dl div section article main blockquote td th aside nav header footer form figure".split())
_LEFT_OUT = set("head nav header footer aside button select dialog menu object audio video canvas".split())
_ROLES = set("navigation banner contentinfo complementary search form dialog alertdialog alert menu menubar toolbar".split())
#: Parts of class names and ids that tell what an element is for.
_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices popup modal overlay "
    "newsletter subscribe subscription signup login share sharing social comment comments commentlist disqus respond replies sidebar widget menu nav navbar "
    "navigation breadcrumb breadcrumbs pagination pager footer header masthead related recommended toolbar search".split()
)
#: Those of readers' comments, which may be longer than the article.
_COMMENTS = set("comment comments commentlist disqus respond replies".split())
#: How much more text counts in an article or main element, and how much less in comments, when the largest part is sought.
_IN_ARTICLE, _IN_COMMENTS = 10, 0.05
#: The largest share of linked text in a block that belongs to the main text beside it.
_LINKED = 1 / 3
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _is_left_out(tag: str, attributes: str) -> bool:
    if tag in _LEFT_OUT:
        return True
    if not attributes or tag in ("html", "body", "main", "article"):
        return False
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "role" and value.lower() in _ROLES:
            return True
        if name == "style" and "display:none" in value.replace(" ", "").lower():
            return True
    return False


def _names(tag: str, attributes: str) -> set[str]:
    """What a form or the class and id of an element say that it is for, if that is not the main text."""
    found = {"form"} if tag == "form" else set()
    if attributes and tag not in ("html", "body", "main", "article"):
        for name, *values in _ATTRIBUTE.findall(attributes):
            if name.lower() in ("class", "id"):
                found.update(p for part in _PARTS.findall("".join(values)) if (p := part.lower()) in _NAMES)
    return found


class _Page:
    """The elements of a page in order, each with the number of its parent, and their text."""

    def __init__(self, html: str):
        self.tags, self.parents, self.texts = ["body"], [0], []
        self.characters, self.linked, self.count, self.links = [0], [0], [0], [0]
        self.in_link, self.in_article = [False], [False]  # whether a link, or an article or main element, is open there
        self.named = {}  # elements that may have to be left out, with their names
        open_, hidden, at = [0], [], 0  # hidden: tags open inside a left-out element, itself included
        for m in _MARKUP.finditer(html):
            if not hidden and m.start() > at:
                self._add_text(open_, html[at : m.start()])
            at, tag = m.end(), (m["tag"] or "").lower()
            if not tag or tag in ("html", "body"):
                continue
            if hidden:
                if m["close"] and tag in hidden:
                    del hidden[len(hidden) - 1 - hidden[::-1].index(tag) :]
                elif m["close"] and tag in _HOLDERS and any(self.tags[i] == tag for i in open_[1:]):
                    hidden = []  # the element was never closed, but what it stands in is
                    self._close(open_, tag)
                elif not m["close"] and tag not in _VOID:
                    hidden.append(tag)
                continue
            if tag not in _INLINE:
                self.texts.append((open_[-1], " "))
            if m["close"]:
                self._close(open_, tag)
            elif tag in _VOID:
                self.count[open_[-1]] += 1
            else:
                if tag not in _INLINE:
                    self._close_implied(open_, tag)
                elif tag == "a":
                    self._close(open_, tag)
                # An article's own header holds its heading.
                if _is_left_out(tag, m["attributes"]) and not (tag == "header" and self.in_article[open_[-1]]):
                    hidden = [tag]
                    continue
                self.tags.append(tag)
                self.parents.append(open_[-1])
                for counts in (self.characters, self.linked, self.links):
                    counts.append(0)
                self.count.append(1)
                self.links[-1] = int(tag == "a")
                # An anchor with a name only is a place to jump to.
                self.in_link.append(self.in_link[open_[-1]] or tag == "a" and ("href" in m["attributes"].lower() or not m["attributes"].strip()))
                self.in_article.append(self.in_article[open_[-1]] or tag in ("article", "main"))
                open_.append(len(self.tags) - 1)
                if names := _names(tag, m["attributes"]):
                    self.named[open_[-1]] = names
        if not hidden:
            self._add_text(open_, html[at:])
        if self.named:
            self._leave_out_named()

    def _leave_out_named(self) -> None:
        """Empty the named elements, except those around the largest part of the text.

        A part is what stands in a named element, or in none, but not in another named one inside it.
        """
        part, in_comments, sizes = [0], [False], {0: self.characters[0] - self.linked[0]}
        for i in range(1, len(self.tags)):
            above = self.parents[i]
            part.append(i if i in self.named else part[above])
            in_comments.append(in_comments[above] or not _COMMENTS.isdisjoint(self.named.get(i, ())))
            size = (self.characters[i] - self.linked[i]) * (_IN_ARTICLE if self.in_article[i] else 1) * (_IN_COMMENTS if in_comments[i] else 1)
            sizes[part[i]] = sizes.get(part[i], 0) + size
        at, kept = max(sizes, key=sizes.__getitem__), set()
        while at:
            kept.add(at)
            at = self.parents[at]
        dropped = [False] * len(self.tags)
        for i in range(1, len(self.tags)):
            dropped[i] = dropped[self.parents[i]] or i in self.named and i not in kept
            if dropped[i]:
                self.characters[i] = self.linked[i] = self.count[i] = self.links[i] = 0
        self.texts = [(i, text) for i, text in self.texts if not dropped[i]]

    def _add_text(self, open_: list[int], text: str) -> None:
        text = unescape(text)
        self.texts.append((open_[-1], text))
        size = len(text.strip())
        self.characters[open_[-1]] += size
        if self.in_link[open_[-1]]:
            self.linked[open_[-1]] += size

    def _close(self, open_: list[int], tag: str) -> None:
        for place in range(len(open_) - 1, 0, -1):
            if self.tags[open_[place]] == tag:
                del open_[place:]
                return
            if tag in _INLINE and self.tags[open_[place]] in _HOLDERS:
                return

    def _close_implied(self, open_: list[int], tag: str) -> None:
        ends = _CLOSED_BY.get(tag, {"p"})
        for place in range(len(open_) - 1, 0, -1):
            name = self.tags[open_[place]]
            if name in ends:
                del open_[place:]
                return
            if name in _HOLDERS - ends:
                return

    def densities(self) -> list[float]:
        """Composite text density of each element."""
        for i in range(len(self.tags) - 1, 0, -1):
            for counts in (self.characters, self.linked, self.count, self.links):
                counts[self.parents[i]] += counts[i]
        share = self.linked[0] / max(1, self.characters[0])
        found = []
        for c, lc, t, lt in zip(self.characters, self.linked, self.count, self.links, strict=True):
            t, lc, lt = max(1, t), max(1, lc), max(1, lt)
            base = log(c / max(1, c - lc) * lc + share * c + e)
            found.append(c / t * log(max(1.0, c / lc * t / lt)) / log(base) if c else 0.0)
        return found


def main_text(html: str | None) -> str:
    """The main text of a page: blocks in page order, white space inside and between them as one space."""
    page = _Page(html or "")
    dense = page.densities()
    sums = [0.0] * len(dense)
    for i in range(1, len(dense)):
        sums[page.parents[i]] += dense[i]
    top = max(range(len(sums)), key=sums.__getitem__)
    way = [top]
    while way[-1]:
        way.append(page.parents[way[-1]])
    article = next((i for i in reversed(way) if page.tags[i] in ("article", "main")), None)
    chosen = [False] * len(dense)
    chosen[top if article is None else article] = True
    if article is not None:  # those beside it are parts of the page's text too, unless they are lists of links
        for i in range(1, len(dense)):
            if page.tags[i] == "article" and page.parents[i] == page.parents[article] and page.linked[i] <= _LINKED * page.characters[i]:
                chosen[i] = True
    on_way = set(way)
    loose = {} if article is not None else {i: [page.characters[i], page.linked[i]] for i in way[1:]}  # text on the way outside blocks
    for i in range(1, len(dense)):
        if page.parents[i] in loose and (i in on_way or page.tags[i] not in _INLINE):
            loose[page.parents[i]][0] -= page.characters[i]
            loose[page.parents[i]][1] -= page.linked[i]
    kept = {i for i, (characters, linked) in loose.items() if linked <= _LINKED * characters}
    for i in range(1, len(dense)):
        above = page.parents[i]
        if above in loose and i not in on_way:
            chosen[i] = above in kept if page.tags[i] in _INLINE else page.linked[i] <= _LINKED * page.characters[i]
        chosen[i] = chosen[i] or chosen[above]
    return " ".join("".join(text if chosen[i] or i in kept else " " for i, text in page.texts).split())


def with_main_text(pages: DataFrame, html: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text of column ``html`` as the string column ``name``."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)

    return pages.withColumn(name, extract(F.col(html)))
