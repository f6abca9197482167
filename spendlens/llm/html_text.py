"""Main text of web pages by text density.

The standard library's streaming parser turns a page into lines, one for each
block of text. Each line has a ratio of characters to tags. The ratios are
smoothed with a Gaussian, and lines above one standard deviation are the dense
cores of the content. The region then grows to the section that encloses the
cores, so that short paragraphs between long ones stay. Forms and sections whose
class, id or role names them as surroundings are left out, unless they hold the
article itself. Where such a word is only part of another name, as in
"related-work", the density of the section's text decides.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from itertools import takewhile

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from spendlens.llm.corpus import read_corpus

SECTIONS = {"article", "aside", "blockquote", "body", "details", "dialog", "div", "footer", "form", "header", "main", "menu",
            "nav", "ol", "section", "table", "ul"}
BLOCKS = SECTIONS | {"address", "caption", "dd", "dl", "dt", "fieldset", "figcaption", "figure", "h1", "h2", "h3", "h4", "h5",
                     "h6", "head", "hr", "html", "li", "p", "pre", "summary", "tr"}
SPACES = {"br", "td", "th", "option"}
SILENT = {"button", "canvas", "iframe", "noscript", "object", "script", "select", "style", "svg", "template", "textarea", "title"}
AROUND = {"aside", "dialog", "footer", "menu", "nav"}
#: Parts of a text, never all of it.
PARTS = {"blockquote", "ol", "table", "ul"}
#: Characters from which a line counts as running text.
SENTENCE = 40
#: Words in class, id or role that mark what surrounds an article.
MARKS = {"ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
         "consent", "cookie", "cookies", "disqus", "footer", "masthead", "menu", "nav", "navbar", "navigation", "newsletter",
         "notice", "notices", "popup", "promo", "related", "replies", "share", "sidebar", "social", "sponsor", "sponsored",
         "subscribe"}
#: Words that say nothing about a section's content when they stand beside a mark.
PLAIN_PARTS = {"area", "article", "articles", "aside", "bar", "block", "body", "bottom", "box", "button", "buttons", "card", "cards",
               "container", "content", "element", "form", "global", "group", "head", "header", "icons", "inner", "item", "items",
               "layout", "left", "link", "links", "list", "main", "module", "outer", "page", "panel", "post", "posts", "primary",
               "reader", "right", "row", "secondary", "section", "site", "slot", "stories", "story", "text", "thread", "title", "tools",
               "top", "unit", "user", "widget", "wrap", "wrapper", "zone"}
#: A button or list of choices that was never closed ends where one of these begins.
NEVER_INSIDE = {"article", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "main", "ol", "p", "section", "table", "ul"}


def mark_of(value: str) -> str | None:
    """What a class, id or role says: "surrounding", "perhaps" where a mark is part of another name, or None."""
    found = None
    for name in value.lower().split():
        words = {w for w in re.split(r"[\W_\d]+", name) if w}
        if words & MARKS:
            if words <= MARKS | PLAIN_PARTS:
                return "surrounding"
            found = "perhaps"
    return found


class PageLines(HTMLParser):
    """Collects (text, tags, path of open sections, is surrounding, is a headline) per block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, tuple[int, ...], bool, bool]] = []
        self.open: list[tuple[str, int, bool]] = []
        self.parts: list[str] = []
        self.silent: str | None = None
        self.depth = self.tags = self.count = 0
        self.articles: set[int] = set()
        self.marked: set[int] = set()
        self.perhaps: set[int] = set()
        self.holders: set[int] = set()
        self.parts_of_text: set[int] = set()
        self.headline = False

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            around = any(a for _, _, a in self.open)
            self.lines.append((text, self.tags, tuple(n for _, n, _ in self.open), around, self.headline))
            self.tags = 0
        self.parts = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.silent in ("button", "select") and tag in NEVER_INSIDE:
            self.silent = None
        if self.silent:
            self.depth += tag == self.silent
            return
        self.tags += 1
        if tag in SILENT:
            self.silent, self.depth = tag, 1
        elif tag in BLOCKS:
            self.end_line()
            self.headline = tag == "h1"
            if tag in SECTIONS:
                self.count += 1
                inside = any(t in ("article", "main") for t, _, _ in self.open)
                marks = {mark_of(v) for k, v in attrs if k in ("class", "id", "role") and v}
                around = tag in AROUND or tag == "header" and not inside
                self.open.append((tag, self.count, around))
                if tag == "form" or "surrounding" in marks:
                    self.marked.add(self.count)
                elif "perhaps" in marks:
                    self.perhaps.add(self.count)
                if tag in PARTS:
                    self.parts_of_text.add(self.count)
                if tag in ("article", "main"):
                    self.articles.add(self.count)
                    self.holders.update(n for _, n, _ in self.open)
        elif tag in SPACES:
            self.parts.append(" ")

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in SILENT - {"script", "style", "title", "textarea"}:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            self.depth -= tag == self.silent
            self.silent = self.silent if self.depth else None
            return
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
            self.headline = False
            at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
            if at is not None:
                del self.open[at:]

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.parts.append(data)


def smoothed(lines: list[tuple[str, int, tuple[int, ...], bool, bool]]) -> np.ndarray:
    """Characters per tag of each line, smoothed over its neighbours; 0 for surroundings."""
    density = np.array([0.0 if around else len(text) / max(1, tags) for text, tags, _, around, _ in lines])
    kernel = np.exp(-0.5 * np.arange(-2, 3) ** 2)
    return np.convolve(np.pad(density, 2, mode="edge"), kernel / kernel.sum(), mode="valid")


def section_weights(lines: list[tuple[str, int, tuple[int, ...], bool, bool]]) -> dict[int, int]:
    """Characters of the lines in each section."""
    weight: dict[int, int] = {}
    for text, _, path, _, _ in lines:
        for section in path:
            weight[section] = weight.get(section, 0) + len(text)
    return weight


def dense_lines(lines: list[tuple[str, int, tuple[int, ...], bool, bool]]) -> list[tuple[str, int, tuple[int, ...], bool, bool]]:
    smooth = smoothed(lines)
    cores = [line for line, d in zip(lines, smooth, strict=True) if d >= smooth.std() and not line[3]]
    return cores or [line for line in lines if not line[3]]


def dense_sections(lines: list[tuple[str, int, tuple[int, ...], bool, bool]]) -> set[int]:
    """Sections with a line as dense as running text: the cores' lower bound, or one sentence to three tags."""
    bound = min(smoothed(lines).std(), SENTENCE / 3)
    return {section for text, tags, path, _, _ in lines if len(text) / max(1, tags) >= bound for section in path}


def main_text(html: str | None) -> str:
    """The article's blocks, one per line; empty for null, empty and textless pages."""
    page = PageLines()
    page.feed(html or "")
    page.close()
    page.end_line()
    lines = page.lines
    if all(line[3] for line in lines):
        return ""
    if page.perhaps:
        page.marked |= page.perhaps - dense_sections(lines)
    if page.marked:
        cores = dense_lines(lines)
        half, weight = sum(len(c[0]) for c in cores) / 2, section_weights(cores)
        left_out = {s for s in page.marked - page.holders if page.articles or weight.get(s, 0) <= half}
        lines = [(*line[:3], line[3] or not left_out.isdisjoint(line[2]), line[4]) for line in lines]
        if all(line[3] for line in lines):
            return ""
    cores = dense_lines(lines)
    weight = section_weights(cores)
    total = sum(len(c[0]) for c in cores)
    # Sections are numbered as they open: the last that holds nearly all cores is the innermost.
    region = max((s for s, w in weight.items() if w >= 0.9 * total), default=0)
    # An article element around the region is the whole article.
    path = next((c[2] for c in cores if region in c[2]), ())
    region = next((s for s in path if s in page.articles and s <= region), 0)
    if not region:
        # Without one, all sentences outside the surroundings stay, and what stands around a long quotation, list or table.
        sentences = [line for line in lines if not line[3] and len(line[0]) >= SENTENCE]
        shared = set.intersection(*(set(line[2]) for line in cores + sentences))
        region = max(takewhile(lambda s: s not in page.parts_of_text, sorted(shared)), default=0)
    first = next((i for i, line in enumerate(lines) if region in line[2] and not line[3]), 0)
    return "\n".join(line[0] for i, line in enumerate(lines)
                     if not line[3] and (not region or region in line[2] or line[4] and i < first))


@F.pandas_udf(StringType())
def main_text_of(pages: pd.Series) -> pd.Series:
    return pages.map(main_text, na_action=None)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text and its length for every page."""
    pages = read_corpus(spark, base_dir, "pages")
    return pages.select("page_id", "url", main_text_of("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
