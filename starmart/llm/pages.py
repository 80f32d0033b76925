"""The main text of web pages.

A page is read as a stream of parser events, which fill lines: one for each block of text, such as
a paragraph, heading or list item.  Menus, adverts and the like are left out by their tags and by
the words of their class, id and role.  The other lines are judged by their text-to-tag ratio:
characters outside links for each tag.  Ratios are smoothed over neighbouring lines.  A part of the
page that holds a line above the page's threshold is content, short lines included.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from starmart.sources.tables import read_table

#: Elements whose text never belongs to the main text.
LEFT_OUT = frozenset("nav header footer aside form script style noscript template iframe svg button select textarea dialog head title menu".split())
#: Words of a class, id or role that mark menus, headers, footers, sidebars, notices, adverts and comments.
MARKS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disclaimer footer form header login masthead menu nav navbar navigation newsletter "
    "notice pagination popup promo related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Elements that start a new line of text.
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr "
    "html li main ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Blocks that hold a part of the page; of those, the ones that say it is the main one.
PARTS, MAIN_PARTS = frozenset("article body div main section td".split()), frozenset(("article", "main"))
#: Elements without an end.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that such a start tag closes if they are still open.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
#: Lines on both sides whose ratios count, and how fast their weight falls.  A line's own ratio makes up
#: over half of its smoothed one, so the line with the highest ratio always reaches the threshold.
REACH, WIDTH = 2, 0.75


class Lines(HTMLParser):
    """Collects (text, characters outside links, tags, part, whether in a main part) for each line."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, int, bool]] = []
        self.open: list[tuple[str, bool, int, bool]] = []
        self.count: dict[str, int] = {}
        self.parts = self.left_out = self.links = 0
        self._start_line()

    def _start_line(self) -> None:
        self.pieces: list[str] = []
        self.plain = self.tags = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            part, main = (self.open[-1][2:] if self.open else (0, False))
            self.lines.append((text, self.plain, self.tags + 1, part, main))
        self._start_line()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in BLOCKS or tag in LEFT_OUT:
            self.end_line()
        if tag == "br":
            self.pieces.append(" ")
        if tag in VOID:
            return
        for other in CLOSES.get(tag, ()):
            if self.open and self.open[-1][0] == other:
                self._close(other)
        part, main = self.open[-1][2:] if self.open else (0, False)
        if tag in PARTS and not main:
            self.parts += 1
            part, main = self.parts, tag in MAIN_PARTS
        words = {w for name, value in attrs if name in ("class", "id", "role") for w in re.split("[^a-z]+", (value or "").lower())}
        marked = tag in LEFT_OUT or (tag not in ("html", "body") and not words.isdisjoint(MARKS))
        self.open.append((tag, marked, part, main))
        self.count[tag] = self.count.get(tag, 0) + 1
        self.left_out += marked
        self.links += tag == "a"

    def _close(self, tag: str) -> None:
        """Closes the innermost open element of this name and all elements inside it."""
        while self.count.get(tag):
            name, marked, _, _ = self.open.pop()
            self.count[name] -= 1
            self.left_out -= marked
            self.links -= name == "a"
            if name == tag:
                return

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS or tag in LEFT_OUT:
            self.end_line()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self.left_out:
            self.pieces.append(data)
            if not self.links:
                self.plain += len(data)


def _finished(html: str) -> str:
    """A page without what never ends, which the parser would look for again and again.

    A comment without an end counts as empty, and a tag without an end as the end of the page.
    """
    closed = html.rfind("-->") + 1
    html = html[:closed] + html[closed:].replace("<!--", "<!---->")
    unfinished = re.compile("<[A-Za-z/!?]").search(html, html.rfind(">") + 1)
    return html[:unfinished.start()] if unfinished else html


def main_text(html: str | None) -> str:
    """The main text of a page, one line for each block; empty if there is none."""
    parser = Lines()
    parser.feed(_finished(html or ""))
    parser.close()
    parser.end_line()
    lines = parser.lines
    if any(main for *_, main in lines):
        lines = [line for line in lines if line[4]]
    if not lines:
        return ""
    ratios = np.array([plain / tags for _, plain, tags, _, _ in lines])
    weights = np.exp(-0.5 * (np.arange(-REACH, REACH + 1) / WIDTH) ** 2)
    smooth = np.convolve(np.pad(ratios, REACH, mode="edge"), weights / weights.sum(), mode="valid")
    high = np.minimum(ratios, smooth) >= smooth.std()
    content = {part for (_, _, _, part, _), reached in zip(lines, high) if reached}
    return "\n".join(line[0] for line in lines if line[3] in content)


def with_main_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """Adds the main text of each page; a null page has an empty one.  All other columns stay."""
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text)

    return pages.withColumn(into, F.pandas_udf(extract, "string")(F.coalesce(F.col(html), F.lit(""))))


def main_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    return with_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))
