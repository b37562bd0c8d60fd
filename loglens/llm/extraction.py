"""Extract a page's main text from the distribution of text over its blocks.

Markup is stripped into one line per block.  A line weighs its length; link text
weighs less, and articles and the page's heading weigh more.  Summed over a
sliding window of lines, the weights surge over a threshold where running text
begins and dive below it where it ends; the text between such points is a
passage.  The page's main text is its heaviest passage and those that belong
with it.

Elements marked as navigation, notices and the like weigh nothing, unless their
mark is but a class word and they hold most of the page's running text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import add_columns

#: Lines summed at a time; running text goes on over fewer lines than these below the threshold.
WINDOW = 3
#: Running text weighs so much a window, or this share of the heaviest window if that is less.
RUNNING = 150
RUNNING_SHARE = 0.25
LINK_WEIGHT = 0.2
#: Of text in an article, or in the main element of a page without articles, and of first-level headings.
MAIN_WEIGHT = 8
#: A passage elsewhere belongs to the text from this share of the heaviest on.
MIN_SHARE = 0.25

#: Comments, declarations, elements whose content is no text, and other tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|select|textarea|button|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/a-z][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
CONTAINERS = frozenset("article body div main section td".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
MAIN = frozenset(["article", "main"])
#: Elements that hold no main text, and one that does only inside the main element.
ASIDE = frozenset("head nav footer aside form dialog menu".split())
HEADER = "header"
#: Words of a class, id or role that mark an element as no main text.
ASIDE_WORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies copyright discussion disqus footer login menu modal nav navbar navigation"
    " newsletter notice notices pagination popup promo promoted related replies search share sharing sidebar signup social"
    " sponsor sponsored subscribe toolbar widget".split()
)
HEADER_WORDS = frozenset("header masthead".split())
NAMED = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)


def _is_aside(tag: str, attributes: str, in_main: bool) -> bool:
    if tag in ASIDE or tag == HEADER and not in_main:
        return True
    if tag in MAIN or tag in ("body", "html") or "=" not in attributes:
        return False
    names = {w for found in NAMED.findall(attributes) for w in re.split(r"[^a-z0-9]+", "".join(found).lower())}
    return not names.isdisjoint(ASIDE_WORDS) or not in_main and not names.isdisjoint(HEADER_WORDS)


class Line(NamedTuple):
    text: str
    #: The share of the text outside links.
    plain: float
    heading: bool
    #: The innermost main element (0: none) and its tag, the innermost container and mark.
    main: int
    main_tag: str
    container: int
    mark: int


class Mark(NamedTuple):
    """An element marked as no main text; the first of a page stands for none."""

    parent: int
    #: Whether the mark may be wrong about an element that holds the page's text.
    weak: bool


@dataclass
class _Open:
    """A marked element not yet closed, with what was open around it."""

    tag: str
    number: int
    weak: bool
    containers: int
    mains: int
    depth: int = 1


def lines_of(html: str) -> tuple[list[Line], list[Mark]]:
    """The page's blocks in order, and its marked elements."""
    lines: list[Line] = []
    marks = [Mark(0, False)]
    parts: list[str] = []
    containers = [0]
    mains = [(0, "")]
    asides: list[_Open] = []
    opened = at = linked = 0
    in_link = heading = False

    def end_line() -> None:
        nonlocal linked
        raw = "".join(parts)
        text = " ".join(unescape(raw).split())
        if text:
            mark = asides[-1].number if asides else 0
            lines.append(Line(text, 1 - linked / len(raw), heading, *mains[-1], containers[-1], mark))
        parts.clear()
        linked = 0

    def leave() -> None:
        aside = asides.pop()
        del containers[aside.containers :], mains[aside.mains :]

    for tag in MARKUP.finditer(html):
        parts.append(html[at : tag.start()])
        linked += in_link * len(parts[-1])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        closing = bool(tag[2])
        if name not in INLINE:
            end_line()
            heading = name == "h1" and not closing
        if name in VOID:
            continue
        if name == "a":
            in_link = not closing
        # An unclosed paragraph ends where the next one or a container begins or ends.
        if asides and asides[-1].tag == "p" and name in CONTAINERS:
            leave()
        if asides:
            aside = asides[-1]
            if name == aside.tag:
                aside.depth += 1 if not closing and name not in ("p", "li") else -1
            elif aside.tag == "head" and name == "body":
                aside.depth = 0
            if not aside.depth:
                if name in INLINE:
                    end_line()
                leave()
                if closing:
                    continue
            elif not aside.weak:
                continue
        if closing:
            # The page itself is never closed, nor is what lies around a marked element from inside.
            if name in CONTAINERS and len(containers) > (asides[-1].containers if asides else 1):
                containers.pop()
            if name in MAIN and len(mains) > (asides[-1].mains if asides else 1):
                mains.pop()
            continue
        if name not in MAIN and not tag[4].endswith("/") and _is_aside(name, tag[4], len(mains) > 1):
            if name in INLINE:
                end_line()
            weak = name == "form" or name not in ASIDE and name != HEADER
            marks.append(Mark(asides[-1].number if asides else 0, weak))
            asides.append(_Open(name, len(marks) - 1, weak, len(containers), len(mains)))
        if name in CONTAINERS:
            opened += 1
            containers.append(opened)
        if name in MAIN:
            mains.append((opened, name))
    parts.append(html[at:])
    linked += in_link * len(parts[-1])
    end_line()
    return lines, marks


def _unmarked(lines: list[Line], marks: list[Mark], weights: list[float]) -> list[bool]:
    """Whether each line lies in no marked element, but for those that hold most of the running text."""
    held = [0.0] * len(marks)
    for line, weight in zip(lines, weights, strict=True):
        held[line.mark] += weight
    for at in range(len(marks) - 1, 0, -1):
        held[marks[at].parent] += held[at]
    free = [True]
    for mark, weight in zip(marks[1:], held[1:], strict=True):
        free.append(free[mark.parent] and mark.weak and weight >= RUNNING and weight > held[0] / 2)
    return [free[line.mark] for line in lines]


def _window_sums(lines: list[Line], weights: list[float]) -> list[float]:
    """The heaviest window around each line that stays in the line's container."""
    sums: list[float] = []
    for _, run in groupby(zip(lines, weights, strict=True), key=lambda item: item[0].container):
        inside = [weight for _, weight in run]
        windows = np.convolve(inside, np.ones(WINDOW))
        sums += [float(windows[at : at + WINDOW].max()) for at in range(len(inside))]
    return sums


def main_text(html: str | None) -> str:
    """The main text of a page; empty for null, empty and text-free pages."""
    every, marks = lines_of(html or "")
    main_tag = "article" if any(line.main_tag == "article" for line in every) else "main"
    heavy = [
        len(line.text)
        * (LINK_WEIGHT + (1 - LINK_WEIGHT) * line.plain)
        * (MAIN_WEIGHT if line.heading or line.main_tag == main_tag else 1)
        for line in every
    ]
    unmarked = _unmarked(every, marks, heavy)
    # Marked lines between others end a passage.
    places = [at for at, free in enumerate(unmarked) if free]
    if not places:
        return ""
    lines, weights = [every[at] for at in places], [heavy[at] for at in places]
    sums = _window_sums(lines, weights)
    threshold = min(RUNNING, RUNNING_SHARE * max(sums))
    running = [at for at, total in enumerate(sums) if total >= threshold]
    passages = [[running[0]]]
    for before, at in pairwise(running):
        if places[at] - places[before] == at - before <= WINDOW and lines[at].main == lines[before].main:
            passages[-1] += range(before + 1, at + 1)
        else:
            passages.append([at])
    sizes = [sum(weights[at] for at in passage) for passage in passages]
    largest = passages[sizes.index(max(sizes))]
    in_main = lines[largest[0]].main_tag == main_tag
    chosen = {
        at
        for passage, size in zip(passages, sizes, strict=True)
        if size >= MIN_SHARE * max(sizes) or in_main and lines[passage[0]].main_tag == main_tag
        for at in passage
    }
    # What lies in the same container as the heaviest passage goes on with it, but for menus beside it;
    # so does an article's text that is no menu.
    near = {lines[at].container for at in largest if sums[at] >= threshold}
    chosen |= {at for at, line in enumerate(lines) if line.container in near and (in_main or line.plain >= 0.5)}
    if in_main:
        chosen |= {at for at, line in enumerate(lines) if line.main_tag == main_tag and line.plain >= 0.5}
    return " ".join(lines[at].text for at in sorted(chosen))


def main_text_column(html: Column) -> Column:
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text)

    return extract.asNondeterministic()(html)


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add the main text of every page.

    Malformed, truncated, null and empty pages give what text they hold, or
    the empty string.  An input column named ``text_col`` is replaced; other
    columns and repeated rows stay.
    """
    return add_columns(pages, {text_col: main_text_column(pages[html_col])})
