"""The main text of web pages, by the distribution of their line blocks.

Markup is stripped to one line per block of text, and the lengths of sliding windows
of lines form a curve, in which the text of links does not count: it surges where the
main text begins and dives where it ends. A line is main text if the windows on both
sides of it are full, as between long paragraphs, or if it is a paragraph or headline
itself. So menus and footers go whatever their elements are called.

Markup helps where it says more. An article is kept whole, and stretches of text beside
it only if they are not small. Elements that never hold main text (menus, footers,
forms, adverts, reader comments) leave empty lines. An element that is merely named
like one of these, but holds the article or most of the text, is read like any other.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import with_fields

WINDOW = 3
# A window with this many characters is full.
SURGE = 80
# Beside an article, a stretch with less than this share of the largest stretch's text is
# not main text.
LEAST_SHARE = 0.2

_SKIP = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|title|select|textarea|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)", re.S | re.I)
_TAG = re.compile(r"""<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^<>])*+)>|<[!?][^>]*>""")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

PROSE = frozenset("p blockquote pre h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
ARTICLE = frozenset("article main".split())
SIDE = frozenset("nav footer aside form button dialog menu".split())
# Words in class, id and role attributes of elements without main text.
SIDE_NAMES = frozenset(
    "ad ads advert advertisement sponsored promo banner cookie cookies consent notice alert popup modal newsletter subscribe signup login "
    "nav navbar navigation menu breadcrumb breadcrumbs header footer sidebar aside widget related recommended share sharing social "
    "comment comments disqus replies complementary contentinfo search pagination copyright".split()
)
# An element with just this name is what the name says, however much text it has.
OTHER_TEXT = frozenset("ad ads advert advertisement sponsored cookie cookies consent comment comments disqus replies".split())
# has-sidebar and the like tell what stands beside or in an element, not what it is.
LAYOUT_PREFIXES = frozenset("has with no without".split())
# An article-header holds a headline, a site-header does not.
TEXT_NAMES = frozenset("article entry post story content page".split())


def _names(attributes: str) -> list[str]:
    return [name for m in _NAMES.finditer(attributes) for name in "".join(m.groups("")).lower().split()]


def _named_side(attributes: str, in_article: bool) -> bool:
    for name in _names(attributes):
        words = [w for w in re.split(r"[^a-z]+", name) if w]
        if not words or words[0] in LAYOUT_PREFIXES:
            continue
        side = SIDE_NAMES.intersection(words)
        if side - {"header"} or side and not in_article and TEXT_NAMES.isdisjoint(words):
            return True
    return False


def _is_side(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in SIDE or (tag == "header" and not in_article):
        return True
    if tag in ARTICLE or tag in ("body", "html") or not attributes:
        return False
    return _named_side(attributes, in_article)


@dataclass(slots=True, eq=False)
class _Element:
    tag: str = ""
    at: int = -1
    attributes: str = ""
    article: _Element | None = None  # the innermost one around it
    outer: _Element | None = None  # the innermost one around it that is named so, else the page
    named: bool = False  # like a side element
    size: int = 0  # text outside of menus, footers and the like
    plain: int = 0  # text outside of elements named like side elements as well
    largest: int = 0  # text of the largest article in it


def _wrappers(page: str, tags: list[re.Match[str]]) -> set[int]:
    """Where elements start that are named like side elements but hold main text:
    an article that is not small beside the page's other text, or most of the text
    of the article around them or, without an article, of the page."""
    root = _Element()
    stack, named, at = [root], [], 0

    def close() -> None:
        element, parent = stack.pop(), stack[-1]
        if element.tag in SIDE or element.tag == "header" and not element.article:
            return
        parent.size += element.size
        parent.plain += 0 if element.named else element.plain
        own = element.size if element.tag in ARTICLE and not _named_side(element.attributes, True) else 0
        parent.largest = max(parent.largest, element.largest, own)

    for m in tags:
        n = len(page[at : m.start()].strip())
        stack[-1].size += n
        stack[-1].plain += n
        at = m.end()
        tag = (m[2] or "").lower()
        if tag in VOID or tag in ("", *INLINE) and tag not in ("span", "a", "small"):
            continue
        if m[1]:
            if any(e.tag == tag for e in stack):
                while stack[-1].tag != tag:
                    close()
                close()
            continue
        parent = stack[-1]
        article = parent if parent.tag in ARTICLE else parent.article
        outer = parent if parent.named or parent is root else parent.outer
        is_named = tag not in SIDE and tag != "header" and _is_side(tag, m[3], article is not None)
        if is_named or tag not in ("p", "li", "span", "a", "small"):
            stack.append(_Element(tag, m.start(), m[3], article, outer, is_named))
            named += stack[-1:] * is_named
    n = len(page[at:].strip())
    stack[-1].size += n
    stack[-1].plain += n
    while len(stack) > 1:
        close()

    for e in named:  # from the outside in: the most such text around or in it
        e.plain = max(e.plain, e.outer.plain)

    def holds_main_text(e: _Element) -> bool:
        if e.largest and e.largest >= LEAST_SHARE * max(root.largest, e.outer.plain):
            return True
        beside = 0 if e.article else root.largest
        most = 2 * e.size > (e.article or root).size and beside < LEAST_SHARE * e.size
        return most and OTHER_TEXT.isdisjoint(_names(e.attributes))

    return {e.at for e in named if holds_main_text(e)}


class Line(NamedTuple):
    text: str = ""
    in_article: bool = False
    element: str = ""  # that it is the text of
    linked: int = 0  # length of its links

    @property
    def unlinked(self) -> int:
        return max(0, len(self.text) - self.linked)


def text_lines(page: str) -> list[Line]:
    """One line per block, and empty ones where other things than main text stood."""
    lines, parts = [], []
    element, in_link, linked = "", False, 0
    stack: list[tuple[str, bool]] = []  # open containers, and whether each is a side element
    side = articles = at = 0

    def close_line() -> None:
        nonlocal linked
        line = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if line:
            lines.append(Line(line, articles > 0, element, linked))
        linked = 0

    page = _SKIP.sub(" ", page)
    tags = list(_TAG.finditer(page))
    wrappers = _wrappers(page, tags)

    def is_side_here(m: re.Match[str], tag: str) -> bool:
        return m.start() not in wrappers and _is_side(tag, m[3], articles > 0)

    for m in tags:
        if not side:
            parts.append(page[at : m.start()])
            linked += len(parts[-1]) * in_link
        at = m.end()
        tag = (m[2] or "").lower()
        if tag == "a":
            in_link = not m[1]
        if tag in ("", *INLINE):
            if tag == "br":
                parts.append(" ")
            if tag not in ("span", "a", "small"):
                continue
            if not m[1] and not is_side_here(m, tag) or m[1] and not any(t == tag and s for t, s in stack):
                continue
        if not side:
            close_line()
        if tag not in ("", *INLINE, *VOID):
            element = "" if m[1] else tag
        if tag in VOID or tag in ("p", "li") and not is_side_here(m, tag) and not side:
            continue
        if not m[1]:
            is_side = is_side_here(m, tag)
            stack.append((tag, is_side))
            side += is_side
            if tag in ARTICLE and not side:
                lines += [Line()] * WINDOW * (not articles)
                articles += 1
            elif is_side and side == 1:
                lines.append(Line(in_article=articles > 0))
        elif any(t == tag for t, _ in stack):
            while True:
                name, was_side = stack.pop()
                side -= was_side
                if name in ARTICLE and not side and not was_side:
                    articles = max(0, articles - 1)
                    lines += [Line()] * WINDOW * (not articles)
                if name == tag:
                    break
    if not side:
        parts.append(page[at:])
        close_line()
    return lines


def _is_text(lines: list[Line]) -> list[bool]:
    """Which lines the curve, or their own element, tells to be main text."""
    sizes = [len(line.text) if line.in_article else line.unlinked for line in lines]
    sums = [0, *accumulate(sizes)]
    window = lambda a, b: sums[min(b, len(sizes))] - sums[max(a, 0)] >= SURGE
    return [
        bool(line.text)
        and (
            line.in_article
            or window(i - WINDOW + 1, i + 1) and window(i, i + WINDOW)
            or line.element in PROSE and 2 * line.unlinked > len(line.text)
        )
        for i, line in enumerate(lines)
    ]


def main_text(page: str | None) -> str:
    """The kept blocks joined by line ends; empty for null or a page without text.

    A page without any text that stands out is kept as it is."""
    lines = text_lines(page or "")
    is_text = _is_text(lines)
    if not any(is_text):
        is_text = [bool(line.text) for line in lines]
    stretches, start = [], None
    for i in range(len(lines) + 1):
        if start is None and i < len(lines) and is_text[i]:
            start = i
        elif start is not None and not any(is_text[i : i + WINDOW]):
            stretches.append([line for line, kept in zip(lines[start:i], is_text[start:i]) if kept])
            start = None
    if any(line.in_article for line in lines):
        totals = [sum(len(line.text) for line in s) for s in stretches]
        belongs = lambda s: s[0].in_article or any(line.element == "h1" for line in s)
        stretches = [s for s, total in zip(stretches, totals) if belongs(s) or total >= LEAST_SHARE * max(totals)]
    return "\n".join(line.text for s in stretches for line in s)


def extract_text(pages: DataFrame, page: str = "html") -> DataFrame:
    """``pages`` with its html replaced by ``text``, the main text.

    A null or empty page has the empty text. Other columns and repeated rows are
    kept; a column already named ``text`` is replaced."""
    others = [c for c in pages.columns if c not in (page, "text")]
    names = [f"c{i}" for i in range(len(others))]
    rows = pages.select(*[F.col(c).alias(n) for c, n in zip(others, names)], F.col(page).alias("_page"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(p.as_py()) for p in batch.column("_page")], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.select(names).columns, texts], [*names, "text"])

    done = rows.mapInArrow(run, with_fields(rows.drop("_page").schema, "text string"))
    return done.select(*[F.col(n).alias(c) for n, c in zip(names, others)], "text")
