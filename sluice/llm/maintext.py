"""The main text of web pages, by the distribution of text over their lines.

Markup is stripped so that every block (a paragraph, a heading, a list item)
becomes one line.  A line weighs as much as it has text outside of links.
Menus, forms, notices and other parts that the markup names as not being the
article weigh nothing, and if a page marks its article, nothing else weighs
anything.  The weights are summed over a sliding window of lines: the text
surges where the sum rises over a threshold and dives where it falls back
below.  What lies between is the main text.

Surge and dive would cut the short lines off an article's ends, so both move
out to the ends of the elements that hold its long lines; short lines of other
elements, such as an unmarked menu beside the article, go.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lines in a window, and the code points from which their sum counts as a surge.
WINDOW = 3
SURGE = 80

#: Elements whose content is no text, or is not shown.
UNSEEN = "script|style|title|template|noscript|textarea|select|button|iframe|object|svg|math|datalist"
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({UNSEEN})(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^<>"']|"[^"<]*+"|'[^'<]*+'|["'])*+)>|<[!?][^>]*+>""", re.I | re.S)
#: Elements that start and end a line.
BLOCKS = set("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th
    thead tr ul""".split())
#: Blocks that lay out a page; the lines of all others belong to the one around them.
CONTAINERS = set("article aside body center details div main section td".split())
#: Blocks that hold no other blocks, so that one ends where the next block starts.
LEAVES = set("p h1 h2 h3 h4 h5 h6 dt".split())
#: Elements beside the article, and words of class names and ids that tell the same of any block.
BESIDE = set("nav aside footer form menu dialog".split())
BESIDE_NAMES = set("""ad ads advert adverts advertisement advertisements advertising banner breadcrumb breadcrumbs comment
    comments consent cookie cookies disqus discussion footer gdpr login masthead menu modal nav navbar navigation newsletter
    notice notices pager pagination popup promo promoted promotion recommended related replies reply respond share sharing
    sidebar signup skyscraper social sponsor sponsored subscribe subscription toolbar widget widgets""".split())
#: Words that tell so outside of the article only, unless another word says that it is the article's.
TOP_NAMES, ARTICLE_NAMES = {"header", "topbar", "copyright"}, {"article", "content", "entry", "post", "story"}
#: Words of names that tell what else a page holds: "with-sidebar", "comments-open".
STATES = {"has", "with", "no", "without", "open", "layout"}
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none""", re.I)


def is_beside(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is something else than the article, by its name or its class, id or role."""
    if tag in BESIDE or (tag == "header" and not in_article):
        return True
    if tag not in BLOCKS or tag in ("html", "body", "main") or not attributes:
        return False
    names = [{w.lower() for w in WORD.findall(name)} for value in NAMES.findall(attributes) for name in value.split()]
    words = set().union(*(name for name in names if name.isdisjoint(STATES)))
    if not in_article and words.isdisjoint(ARTICLE_NAMES) and not words.isdisjoint(TOP_NAMES):
        return True
    return not words.isdisjoint(BESIDE_NAMES) or bool(HIDDEN.search(attributes))


def page_lines(page: str) -> list[tuple[str, int, int, str]]:
    """The lines of a page: text, its length outside of links, its innermost container's number, and the article or main around it."""
    lines, text, linked, at = [], [], 0, 0
    stack: list[tuple[str, int, bool, str]] = [("", 0, False, "")]  # tag, container, beside, article or main
    opened: dict[str, int] = defaultdict(int)
    containers, in_link = 0, False

    def end_line() -> None:
        nonlocal linked
        words = " ".join(unescape("".join(text)).split())
        if words:
            lines.append((words, max(len(words) - linked, 0), stack[-1][1], stack[-1][3]))
        text.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        if piece and not stack[-1][2]:
            text.append(piece)
            linked += len(piece) if in_link else 0

    for mark in MARKUP.finditer(page):
        add(page[at:mark.start()])
        at = mark.end()
        closing, tag, attributes = mark[2], (mark[3] or "").lower(), mark[4] or ""
        if tag == "a":
            in_link = not closing
        elif tag == "br":
            add(" ")
        elif tag in BLOCKS:
            end_line()
            if closing:
                if opened[tag]:
                    while opened[tag] and stack[-1][0] != tag:
                        opened[stack.pop()[0]] -= 1
                    opened[stack.pop()[0]] -= 1
                    in_link = False
            elif tag != "hr":
                if stack[-1][0] in LEAVES:
                    opened[stack.pop()[0]] -= 1
                _, container, beside, region = stack[-1]
                if tag in CONTAINERS:
                    containers += 1
                    container = containers
                if tag == "article" or (tag == "main" and region != "article"):
                    region = tag
                opened[tag] += 1
                stack.append((tag, container, beside or is_beside(tag, attributes, region == "article"), region))
    add(page[at:])
    end_line()
    return lines


def main_text(page: str | None) -> str:
    """The main text of one page, its blocks joined by line feeds."""
    lines = page_lines(page or "")
    regions = {region for *_, region in lines}
    inside = next((r for r in ("article", "main") if r in regions), None)
    if inside:
        lines = [(text, len(text), 0, region) for text, _, _, region in lines if region == inside]
    weights = np.array([weight for _, weight, _, _ in lines], np.int64)
    if not weights.any():
        return ""
    sums = np.convolve(weights, np.ones(WINDOW, np.int64))[WINDOW // 2:][:len(lines)]
    surge = min(SURGE, int(sums.max()) // 2 + 1)
    between = np.convolve(sums >= surge, np.ones(WINDOW, np.int64))[WINDOW // 2:][:len(lines)] > 0
    held: dict[int, int] = defaultdict(int)
    for (_, weight, container, _), is_between in zip(lines, between):
        held[container] += weight * int(is_between)
    least = min(surge, max(held.values()))
    kept = [i for i, (_, _, container, _) in enumerate(lines) if held[container] >= least]
    own = [i for i in kept if weights[i]]  # lists of links at either end are not the article's
    return "\n".join(lines[i][0] for i in kept if own[0] <= i <= own[-1])


def extract(html: Column) -> Column:
    """The main text of a page.

    Whole pages are read.  A null or empty page, or one without text outside
    of menus and the like, has an empty text.
    """

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return texts(html)


def main_texts(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text, in place of the markup and of any other column of that name.

    Repeated rows are extracted each for itself.
    """
    return pages.select(*(pages[c] for c in pages.columns if c not in (html, "text")), extract(pages[html]).alias("text"))
