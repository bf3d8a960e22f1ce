"""Main text of web pages by tag-path ratios.

A page is cut into blocks of text, each under the path of tags from the
root to it. Every path gets the characters and the punctuation its blocks
hold per block, links not counted. The two ratios are fused, smoothed
with those of the enclosing paths, and paths under a share of the page's
mean are dropped: menus and notices are many short blocks without
sentences, an article is the opposite. Text that the page itself marks as an
article counts for more.

The paths that stay show where the article is: in the innermost element that
holds nearly all of their text. Everything in it belongs to the article, short
cells and list items included. Elements that never hold the article (forms,
navigation, reader comments and the like) are left out before.

A page is read from start to end once, and sums are kept per element and path,
so time and memory grow with the length of the page whatever it holds.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_ATTRIBUTES = re.compile(r"""[^>"']*+(?:"[^"]*+"[^>"']*+|'[^']*+'[^>"']*+)*+""")
_MARKUP = re.compile(r"<(?:(?P<comment>!--)|[!?]|(?P<close>/?)(?P<tag>[a-z][^\s/>]*+))", re.I)
#: Elements whose content is no markup, up to their own end tag.
_RAW = frozenset("script style noscript template svg iframe textarea select title object canvas audio video".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var wbr img".split())
#: Elements without article text.
_OUTSIDE = frozenset("nav aside footer form button menu dialog head".split())
#: Reader comments, which may be longer than the article.
_REPLIES = "comment|comments|disqus|replies"
_PARTS = (rf"(?:{_REPLIES}|ad|ads|advert|adverts|advertisement|advertising|banner|breadcrumb|breadcrumbs|complementary|consent|"
          "contentinfo|cookie|cookies|footer|gdpr|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo|promoted|"
          "related|search|share|sharing|sidebar|signup|social|sponsor|sponsored|subscribe|toolbar|widget)")
_BEFORE = "(?:article|blog|bottom|entry|global|left|main|mobile|page|post|primary|right|secondary|site|sticky|sub|top|user)"
_AFTER = ("(?:area|articles?|bar|block|body|bottom|box|buttons?|col|column|container|content|form|group|header|icons?|inner|items?|left|"
          "links?|list|main|message|overlay|panel|posts?|primary|right|row|secondary|section|slot|stories|text|thread|title|top|unit|"
          "wrap|wrapper|[0-9]+)")
#: Classes, ids and roles that mark such elements. Whole names count:
#: "has-sidebar" and "no-comments" tell of the layout around the article.
_MARKED = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"(?:[^"]*\s)?|'(?:[^']*\s)?|)"""
    rf"""(?P<name>(?:{_BEFORE}[-_]+)*{_PARTS}(?:[-_]+(?:{_PARTS}|{_AFTER}))*(?:--[\w-]*)?)(?![^\s"'>/])""", re.I)
_REPLY = re.compile(rf"(?<![a-z])(?:{_REPLIES})(?![a-z])", re.I)
_ARTICLE = frozenset(("article", "main"))
_SENTENCE = re.compile(r"[.,;:!?。、，]")
#: Elements that may enclose a whole article.
_CONTAINERS = frozenset("article main section div body html td center".split())
#: Least share of the page's mean for a path.
_KEEP = 0.4
#: How much more text counts that the page marks as an article.
_MARKED_WEIGHT = 20
#: Share of the text and of the blocks on kept paths that the article's element holds.
_MOST = 0.8


class _Element:
    """An element, and what the blocks in it add up to."""

    def __init__(self, tag: str, parent: _Element | None, path: int, outside: bool, name: str | None) -> None:
        self.tag, self.parent, self.path, self.outside, self.named = tag, parent, path, outside, name is not None
        self.replies = bool(parent and parent.replies or name and _REPLY.search(name))
        marked = tag in _ARTICLE and not outside and not self.replies
        # The innermost article or main element that this one is in, if any.
        self.marked = tag if marked else parent.marked if parent else ""
        self.articles, self.main = int(marked and tag == "article"), marked and tag == "main"
        self.plain = self.weight = self.blocks = 0
        self.cut = self.inside = False


class _Page:
    """The elements, tag paths and text blocks of a page, in page order."""

    def __init__(self, html: str) -> None:
        self.paths: dict[tuple[int, str], int] = {}
        self.enclosing = [0]  # path above each path; 0 is the page itself
        self.elements = [_Element("", None, 0, False, None)]
        self.blocks: list[tuple[_Element, str, int]] = []  # where, text, characters inside links
        self._read(html)

    def _element(self, tag: str, parent: _Element, attributes: str) -> _Element:
        path = self.paths.setdefault((parent.path, tag), len(self.enclosing))
        if path == len(self.enclosing):
            self.enclosing.append(parent.path)
        outside = parent.outside or tag in _OUTSIDE or tag == "header" and not parent.marked
        mark = None if outside or tag in ("html", "body") else _MARKED.search(attributes)
        self.elements.append(_Element(tag, parent, path, outside, mark and mark["name"]))
        return self.elements[-1]

    def _read(self, html: str) -> None:
        stack, open_tags = [self.elements[0]], Counter()
        pieces: list[str] = []
        linked, at, in_link, quotes = 0, 0, False, True
        last = html.rfind(">")  # no tag ends after it

        def add(text: str) -> None:
            nonlocal linked
            if text and not stack[-1].outside:
                pieces.append(text)
                linked += len(text) if in_link else 0

        def close_block() -> None:
            nonlocal linked
            text = " ".join(unescape("".join(pieces)).split())
            if text:
                self.blocks.append((stack[-1], text, min(linked, len(text))))
            pieces.clear()
            linked = 0

        def close(tag: str) -> None:
            while open_tags[tag]:
                gone = stack.pop().tag
                open_tags[gone] -= 1
                if gone == tag:
                    return

        while found := _MARKUP.search(html, at):
            if found.end() > last and not found["comment"]:
                comment = html.find("<!--", found.end())
                html = html[:comment] if comment >= 0 else html
                break
            add(html[at:found.start()])
            if found["comment"]:
                end = html.find("-->", found.end())
                at = end + 3 if end >= 0 else len(html)
                continue
            end = _ATTRIBUTES.match(html, found.end()).end() if quotes and found["tag"] else -1
            if end < 0 or not html.startswith(">", end):
                # A quote without a partner; from here on quotes mean nothing.
                quotes = quotes and end < 0
                end = html.find(">", found.end())
            attributes, at = html[found.end():end], end + 1
            if found["tag"] is None:
                continue
            tag = found["tag"].lower()
            if tag in _RAW and not found["close"]:
                own_end = re.compile(rf"</{tag}\b", re.I).search(html, at)
                at = own_end and html.find(">", own_end.end()) + 1 or len(html)
                continue
            if tag == "a":
                in_link = not found["close"]
            if tag in _INLINE and not open_tags[tag] and (found["close"] or not _MARKED.search(attributes)):
                continue
            close_block()
            if found["close"]:
                close(tag)
            elif tag not in _VOID:
                top = stack[-1].tag
                if top == "p" or top == tag and tag in ("li", "dt", "dd", "tr", "td", "option"):
                    close(top)  # its end tag may be left out
                if not attributes.endswith("/") or tag not in _INLINE:
                    stack.append(self._element(tag, stack[-1], attributes))
                    open_tags[tag] += 1
        add(html[at:])
        close_block()

    def cut_named(self) -> None:
        """Drop blocks in elements whose name says that they hold no article
        text. A name is wrong, and its element stays, if it holds the main
        element, the page's only article or most of the text that is neither
        link nor reader comment."""
        for element, text, linked in self.blocks:
            element.plain += 0 if element.replies else len(text) - linked
        for e in reversed(self.elements[1:]):
            e.parent.plain += e.plain
            e.parent.articles += e.articles
            e.parent.main |= e.main
        page = self.elements[0]
        for e in self.elements[1:]:
            holds_article = page.articles == 1 and e.articles or 2 * e.plain > page.plain
            e.cut = e.parent.cut or e.named and not e.main and (e.replies or not holds_article)
        self.blocks = [b for b in self.blocks if not b[0].cut]

    def kept_paths(self) -> list[bool]:
        """Whether each tag path has the ratios of an article."""
        sums = [[0, 0, 0] for _ in self.enclosing]  # blocks, plain characters, punctuation
        for element, text, linked in self.blocks:
            total = sums[element.path]
            total[0] += 1
            total[1] += (len(text) - linked) * (_MARKED_WEIGHT if element.marked else 1)
            total[2] += 0 if linked >= len(text) else len(_SENTENCE.findall(text))
        for path in range(len(sums) - 1, 0, -1):
            above = sums[self.enclosing[path]]
            for i, value in enumerate(sums[path]):
                above[i] += value
        fused = [chars / max(1, n) * (1 + marks / max(1, n)) for n, chars, marks in sums]
        up = self.enclosing
        return [f > 0 and (f + fused[up[p]] + fused[up[up[p]]]) / 3 >= _KEEP * fused[0] for p, f in enumerate(fused)]

    def article(self) -> str:
        """The text of the innermost element that holds most of what is on
        kept paths. Blocks of links alone count only inside a marked article."""
        kept = self.kept_paths()
        for element, text, linked in self.blocks:
            if kept[element.path]:
                weight = _MARKED_WEIGHT if element.marked else 1
                element.weight += (len(text) - linked) * weight
                element.blocks += weight
        for e in reversed(self.elements[1:]):
            e.parent.weight += e.weight
            e.parent.blocks += e.blocks
        page = best = self.elements[0]
        for e in self.elements:  # elements with most of the text enclose each other, the inner ones later
            if e.tag in _CONTAINERS and e.weight >= _MOST * page.weight and e.blocks >= _MOST * page.blocks:
                best = e
        for e in self.elements:
            e.inside = e is best or e.parent is not None and e.parent.inside
        links = ("article",) if page.articles else _ARTICLE
        return " ".join(text for element, text, linked in self.blocks
                        if element.inside and (linked < len(text) or element.marked in links))


def main_text(html: str | None) -> str:
    """The article of one page; empty if it has none.

    Character references are decoded, white space inside a block becomes
    one space, and blocks follow in page order with one space between.
    """
    page = _Page(html or "")
    page.cut_named()
    return page.article()


def extract_main_text(html: Column) -> Column:
    """``main_text`` of a column of pages; NULL and empty pages have none."""
    @F.pandas_udf("string")
    def run(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return run(F.coalesce(html, F.lit("")))
