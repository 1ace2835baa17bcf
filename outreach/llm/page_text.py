"""The main text of web pages, found by how text lengths are distributed over the page.

Markup and the parts that never belong to an article (menus, scripts, forms, adverts and the like)
are stripped first. What is left is a list of lines: one for each block of text, and an empty one
for each border between the page's sections. Text lengths are summed over a window that slides
over the lines. The sum surges where an article begins and dives to nothing where it ends; the
text between those points is kept whole, short lines included.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from html import unescape

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField

from outreach.llm.texts import annotate
from outreach.sources.tables import read_table

WINDOW_LINES = 3
#: Characters in a window that make a surge; on a page of less text, its fullest window does.
SURGE_CHARS = 80

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/<>]*)(?P<attributes>(?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z][^<>]*>?|<[!?/][^>]*>", re.S | re.I)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=/]|$)|display\s*:\s*none""", re.I)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Parts of names that speak of something else than the element's own content, such as "has-sidebar".
_ABOUT_OTHERS = re.compile(r"\b(?:has|with|no|without|category|tag)[-_][\w-]+", re.I)

_SECTIONS = frozenset("body div section table ul ol dl form main article aside nav header footer fieldset".split())
_BLOCKS = _SECTIONS | frozenset(
    "address blockquote caption center dd details dialog dt figcaption figure h1 h2 h3 h4 h5 h6 hr html legend li p pre "
    "summary tbody td tfoot th thead tr".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ASIDE = frozenset("nav header footer aside form dialog noscript template svg iframe select button textarea".split())
_ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertisements advertising sponsor sponsored promo banner cookie cookies consent "
    "gdpr notice notices alert popup modal overlay newsletter subscribe signup login sidebar menu nav navbar navigation "
    "breadcrumb breadcrumbs pagination pager footer masthead toolbar topbar comment comments commentlist disqus respond "
    "reply replies share sharing social related recommended search contentinfo complementary dialog".split())
_OWN_HEADER = frozenset("post entry article content section".split())
#: Names that tell a comment or teaser from an article, though it stands in an article element.
_NO_ARTICLE = frozenset("comment comments reply teaser related ad advert sponsored".split())
_AS_NAMED = frozenset("html body main h1 h2 h3 h4 h5 h6".split())


class _Page:
    """Lines of one page, with the open elements that decide whether a line counts."""

    def __init__(self):
        self.lines: list[tuple[str, int, tuple[int, ...], int]] = []
        self.parts: list[str] = []
        self.plain = 0
        self.links = 0
        self.levels: dict[str, int] = {}
        #: Elements beside the text, as (tag, level, number), outermost first.
        self.aside: list[tuple[str, int, int]] = []
        self.revealed: list[bool] = []
        self.forms: list[int] = []
        self.article = (0, 0)
        self.articles = 0

    def text(self, part: str) -> None:
        if self.aside and self.aside[-1][0] not in _BLOCKS:
            return
        part = unescape(part) if "&" in part else part
        self.parts.append(part)
        if not self.links:
            self.plain += len(part.strip())

    def end_line(self) -> None:
        if self.parts:
            line = " ".join("".join(self.parts).split())
            if line:
                self.lines.append((line, min(self.plain, len(line)), tuple(a[2] for a in self.aside), self.article[1]))
            self.parts, self.plain = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCKS:
            self.end_line()
            if self.aside and self.aside[-1][0] == "p":
                self.aside.pop()
        if tag in _SECTIONS:
            self.lines.append(("", 0, (), self.article[1]))
        if tag in _EMPTY:
            if tag == "br":
                self.parts.append(" ")
            return
        level = self.levels[tag] = self.levels.get(tag, 0) + 1
        if tag == "a":
            self.links = level
        beside, named = self._beside(tag, attributes)
        if beside:
            self.aside.append((tag, level, len(self.revealed)))
            # A header within an article holds its headline.
            self.revealed.append(tag == "header" and self.article[0] > 0)
            if tag == "form":
                self.forms.append(self.aside[-1][2])
        elif tag == "main" or tag == "article" and not named:
            # What holds the article is no side element, whatever its name: a form around the page, say.
            for outer, _, number in self.aside:
                self.revealed[number] |= tag == "main" or outer in ("form", "div", "section")
            if tag == "article" and not self.article[0]:
                self.articles += 1
                self.article = (level, self.articles)

    @staticmethod
    def _beside(tag: str, attributes: str) -> tuple[bool, bool]:
        """Whether an element stands beside the text, and whether that follows from its names."""
        if tag in _ASIDE:
            return True, False
        if not attributes or tag in _AS_NAMED:
            return False, False
        if _HIDDEN.search(attributes):
            return True, True
        names = {part.lower() for match in _NAMED.findall(attributes)
                 for part in _NAME_PARTS.findall(_ABOUT_OTHERS.sub(" ", "".join(match)))}
        if tag == "article":
            named = bool(names & _NO_ARTICLE) and "post" not in names
        else:
            named = bool(names & _ASIDE_NAMES) or "header" in names and not names & _OWN_HEADER
        return named, named

    def close(self, tag: str) -> None:
        if tag in _BLOCKS:
            self.end_line()
        if tag in _SECTIONS:
            self.lines.append(("", 0, (), self.article[1]))
        level = self.levels.get(tag, 0)
        if not level:
            return
        self.levels[tag] = level - 1
        if tag == "a":
            self.links = level - 1
        for at, (name, opened, _) in enumerate(self.aside):
            if name == tag and opened >= level or name == "p" and tag in _BLOCKS:
                del self.aside[at:]
                break
        if tag == "article" and self.article[0] >= level:
            self.article = (0, 0)


    def reveal_wrapping_forms(self) -> None:
        """Count a form that holds more text than there is beside it as part of the page."""
        outside, inside = 0, dict.fromkeys(self.forms, 0)
        for _, length, beside, _ in self.lines:
            hidden = [number for number in beside if not self.revealed[number]]
            if not hidden:
                outside += length
            elif len(hidden) == 1 and hidden[0] in inside:
                inside[hidden[0]] += length
        for form, length in inside.items():
            self.revealed[form] |= length > outside


def read_lines(html: str) -> list[tuple[str, int]]:
    """The lines of a page with the length that counts for each, side elements left out.

    Text in links counts for nothing, unless the page marks its article: then every line of the
    article counts whole, nothing else does, and only other articles stand apart from it.
    """
    page, at = _Page(), 0
    for found in _MARKUP.finditer(html):
        if found.start() > at:
            page.text(html[at:found.start()])
        at = found.end()
        name = found["name"]
        if name:
            name = name.lower()
            if found["end"]:
                page.close(name)
            else:
                page.open(name, found["attributes"])
    page.text(html[at:])
    page.end_line()
    page.reveal_wrapping_forms()
    shown = [line for line in page.lines if all(page.revealed[number] for number in line[2])]
    if not any(text and article for text, _, _, article in shown):
        return [(text, length) for text, length, *_ in shown]
    lines, before = [], 0
    for text, _, _, article in shown:
        if text and article:
            lines += [("", 0)] * (WINDOW_LINES if before not in (0, article) else 0)
            lines.append((text, len(text)))
            before = article
    return lines


def surges(lengths: Sequence[int], window: int = WINDOW_LINES, surge: int = SURGE_CHARS) -> list[tuple[int, int]]:
    """Ranges of lines from a surge of text to its dive, each from its first counting line to its last.

    A range ends where a whole window is empty. It is kept if some window in it holds `surge`
    characters, or as many as the fullest window of the page.
    """
    sums = [sum(lengths[i:i + window]) for i in range(len(lengths))]
    least = min(surge, max(sums, default=0))
    kept, first, last, fullest = [], -1, -1, 0
    for at, total in enumerate([*sums, 0]):
        if total:
            fullest = max(fullest, total)
            if lengths[at]:
                first, last = at if first < 0 else first, at
        elif first >= 0:
            if fullest >= least:
                kept.append((first, last + 1))
            first, fullest = -1, 0
    return kept


def main_text(html: str | None) -> str:
    """The text of a page's article, one line for each block; empty if there is none."""
    lines = read_lines(html or "")
    return "\n".join(text for first, end in surges([length for _, length in lines])
                     for text, _ in lines[first:end] if text)


def extract_text(pages: DataFrame, html: str = "html", keep: Sequence[str] = ("page_id", "url")) -> DataFrame:
    """The columns `keep`, then `text` and `n_chars`, for every page, in one pass without a shuffle.

    NULL and empty pages, and pages without an article, give an empty text. Pages cut off in the
    middle give what they hold. Repeated rows each give the same text. Kept columns named like the
    two new ones give way to them.
    """
    def start():
        def compute(pages: list[bytes | None]) -> tuple[list[str], list[int]]:
            texts = [main_text(page.decode("utf-8", "replace") if page else None) for page in pages]
            return texts, [len(t) for t in texts]
        return compute
    return annotate(pages, html, [StructField("text", StringType()), StructField("n_chars", LongType())], start, keep)


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, base, "pages"))
