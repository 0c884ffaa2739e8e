"""Main text of web pages, by text-to-tag ratio over a stream of parser events.

The standard library's parser reports tags and text as it reads; they are
folded into lines, one for each block element.  A line's ratio is its text
outside links over its tags.  The ratios of a page, in order, are smoothed with
a Gaussian and split by their standard deviation; lines above it are content.
A content line selects the region it stands in, so short headings and last
lines of an article stay with it.  Regions that the markup itself names as
menus, headers, footers, sidebars, notices, adverts, forms or comments, and
hidden ones, never count as content.  Where a page has an article or main
element with content, only these are regions.

Defined results for odd rows: a NULL or empty page, or one without text, gives
an empty text; a page that breaks off keeps what was read; repeated rows give
repeated results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tillwright.workers import run_in_workers

run_in_workers(__name__)

# Elements whose text is never part of an article.
_LEFT_OUT = frozenset(
    "head title script style noscript template svg math canvas iframe object audio video nav aside footer menu form "
    "button select textarea dialog".split()
)
# Words in class, id or role that mark such regions.
_MARKS = frozenset(
    "ad ads advert advertisement adverts advertising banner sponsor sponsored promo promotion sidebar complementary "
    "widget nav navbar navigation menu breadcrumb breadcrumbs toc pagination pager footer contentinfo cookie cookies "
    "consent gdpr notice alert popup modal overlay dialog newsletter subscribe signup login search share sharing "
    "social related recommended comment comments commentlist respond reply replies disqus".split()
)
# Elements that start a line of their own.
_BLOCKS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd tr caption blockquote pre figcaption address summary hr "
    "ul ol dl table thead tbody tfoot figure details hgroup".split()
)
# Elements that hold lines: the regions to choose from.
_REGIONS = frozenset("html body div section article main header center".split())
_SPACES = frozenset("br td th".split())
# Elements within a line; a marked one leaves out its own text and no other.
_INLINE = frozenset("a abbr b cite code em font i kbd label mark q s small span strong sub sup time u".split())
# Elements whose end tag may be left out before the next of their kind.
_ENDED_BY_NEXT = frozenset("li dt dd tr td th".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_GAUSSIAN = np.exp(-0.5 * np.arange(-2, 3) ** 2)


def _is_marked(tag: str, attrs: dict[str, str | None], in_article: bool) -> bool:
    if tag in _LEFT_OUT or (tag == "header" and not in_article):
        return True
    if not attrs:
        return False
    if tag in ("html", "body", "article", "main") and "comment" not in (attrs.get("class") or ""):
        return False
    if "hidden" in attrs or attrs.get("aria-hidden") == "true" or _HIDDEN.search(attrs.get("style") or ""):
        return True
    names = " ".join(attrs.get(key) or "" for key in ("class", "id", "role"))
    found = set(re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower()))
    return bool(found & _MARKS) or (not in_article and "header" in found)


class _Lines(HTMLParser):
    """Folds parser events into lines: text, characters outside links, tags, region and whether it may be content."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, int, bool]] = []
        self.articles: set[int] = set()
        self._open: list[tuple[str, int, bool]] = [("html", 0, False)]
        self._regions = self._links = 0
        # How many elements were open when a marked inline one began; 0 outside such elements.
        self._muted = 0
        self._paragraph = self._muted_in_paragraph = False
        self._clear()

    def _clear(self) -> None:
        self._text, self._plain, self._tags, self._place = [], 0, 0, (0, False)

    def end_line(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.lines.append((text, self._plain, self._tags, *self._place))
            self._clear()

    def _close(self, place: int) -> None:
        """Close the open elements from ``place`` on."""
        del self._open[place:]
        if place <= self._muted:
            self._muted = 0

    def handle_starttag(self, tag, attrs):
        block = tag in _BLOCKS or tag in _REGIONS
        if block and self._muted and self._muted_in_paragraph:
            # The next block ends a paragraph and what was left open in it.
            self._close(self._muted)
        last = self._open[-1][0]
        if (last == "p" and block) or (last == tag and tag in _ENDED_BY_NEXT):
            self.end_line()
            self._close(len(self._open) - 1)
        self._paragraph = tag == "p" or (self._paragraph and not block)
        _, region, left_out = self._open[-1]
        in_article = region in self.articles
        marked = tag not in _VOID and _is_marked(tag, dict(attrs), in_article)
        if block or (marked and tag not in _INLINE):
            self.end_line()
        self._tags += 1
        if tag in _SPACES:
            self._text.append(" ")
        self._links += tag == "a"
        if tag in _VOID or not (marked or tag in _REGIONS):
            if tag not in _VOID and any(name == tag for name, _, _ in self._open):
                self._open.append((tag, region, left_out))
            return
        if tag in _REGIONS and not in_article:
            self._regions += 1
            region = self._regions
            if tag in ("article", "main") and not (marked or left_out):
                self.articles.add(region)
        if tag in _INLINE and not self._muted:
            self._muted, self._muted_in_paragraph = len(self._open), self._paragraph
        self._open.append((tag, region, left_out or marked))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in _VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self._tags += 1
        self._paragraph &= tag != "p"
        self._links = max(0, self._links - (tag == "a"))
        if tag in _BLOCKS or tag in _REGIONS:
            self.end_line()
        if tag in ("td", "th"):
            self._text.append(" ")
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0] == tag:
                if self._open[i][2] != self._open[i - 1][2] and not self._muted:
                    self.end_line()
                self._close(i)
                break

    def handle_data(self, data):
        if self._muted:
            return
        if data.strip() and not any(map(str.strip, self._text)):
            _, region, left_out = self._open[-1]
            self._place = (region, not left_out)
        self._text.append(data)
        if not self._links:
            self._plain += len(data.strip())


def main_text(html: str | None) -> str:
    """The main text of one page, its blocks separated by an empty line."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    lines = parser.lines
    if not any(line[4] for line in lines):
        return ""
    ratio = np.array([plain / max(1, tags) if usable else 0.0 for _, plain, tags, _, usable in lines])
    weight = np.convolve(np.ones(len(ratio)), _GAUSSIAN)[2:-2]
    smooth = np.convolve(ratio, _GAUSSIAN)[2:-2] / weight
    usable = np.array([line[4] for line in lines])
    content = usable & (smooth >= smooth.std()) & (ratio > 0)
    if not content.any():
        content = usable & (ratio == ratio[usable].max())
    chosen = {lines[i][3] for i in np.flatnonzero(content)}
    chosen = chosen & parser.articles or chosen
    return "\n\n".join(text for text, _, _, region, fit in lines if fit and region in chosen)


def _extracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [main_text(html) for html in batch["html"]]
        yield batch[["page_id", "url"]].assign(text=texts, n_chars=[len(text) for text in texts])


def with_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` for each row of ``pages(page_id, url, html)``."""
    return pages.select("page_id", "url", "html").mapInPandas(
        _extracted, "page_id bigint, url string, text string, n_chars bigint"
    )


def main_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page in ``pages``."""
    return with_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
