"""Stored listing pages of the odds site.

Match links need an HTML parser (a match row is an element with nested
anchors), so they are extracted with the standard library's ``html.parser``
inside ``mapInPandas``: each task parses its own pages and emits rows, and
only the five columns the parser needs cross into Python. Page counts need it
too; expected and missing pages are plain column expressions and joins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from longshot import schemas
from longshot.operators.merge import latest_per_key

# Class token of a match row on listing pages.
MATCH_ROW_CLASS = "hover:bg-[#f9e9cc]"
SITE = "https://www.oddsarchive.example"

# Elements that never have an end tag.
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose content is text, whatever it looks like.
TEXT_TAGS = frozenset("iframe noembed noframes noscript plaintext script style textarea title xmp".split())

# Tags written plainly: lower case, values in double quotes, common references.
ATTRIBUTE = r' +([a-z][a-z0-9-]*)="([^"<&]*(?:&(?:amp|lt|gt|quot|#[0-9]+);[^"<&]*)*)"'
PLAIN_ATTRIBUTES = re.compile(ATTRIBUTE)
PLAIN_TAG = re.compile(r"<(?:/([a-z][a-z0-9]*)>|([a-z][a-z0-9]*)((?:%s)*) *(/?)>|!DOCTYPE [a-z]+>)"
                       % ATTRIBUTE.replace("([", "(?:["))


def read_tags(parser: HTMLParser, html: str) -> None:
    """Hand all tags of a page to ``parser``.

    Where every ``<`` begins a plainly written tag, one pattern finds them all
    in a fraction of the time; the parser itself reads any other page.
    """
    tags = PLAIN_TAG.findall(html)
    if len(tags) != html.count("<") or any(
            opened in TEXT_TAGS and following[0] != opened
            for (_, opened, _, _), following in zip(tags, [*tags[1:], ("",)])):
        parser.feed(html)
        parser.close()
        return
    for closed, opened, attributes, single in tags:
        if closed:
            parser.handle_endtag(closed)
        elif opened:
            attrs = [(name, unescape(value)) for name, value in PLAIN_ATTRIBUTES.findall(attributes)]
            (parser.handle_startendtag if single else parser.handle_starttag)(opened, attrs)


class MatchRowParser(HTMLParser):
    """Collects, per match row in document order, the first anchor's href
    (None when it has none) and the non-empty anchor titles."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, dict | None]] = []
        self.rows: list[dict] = []

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        row = None
        if MATCH_ROW_CLASS in (a.get("class") or "").split():
            row = {"first_seen": False, "href": None, "titles": []}
            self.rows.append(row)
        if tag == "a":
            for _, open_row in self.stack:
                if open_row is not None:
                    self._anchor(open_row, a)
        if tag not in VOID_TAGS:
            self.stack.append((tag, row))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and self.stack and self.stack[-1][0] == tag:
            self.stack.pop()

    @staticmethod
    def _anchor(row: dict, attrs: dict) -> None:
        if not row["first_seen"]:
            row["first_seen"] = True
            row["href"] = attrs.get("href")
        title = attrs.get("title")
        if title:
            row["titles"].append(title)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                del self.stack[i:]
                return


def match_rows(html: str) -> list[tuple[str, str | None, str | None]]:
    """(href, home title, away title) per match row that has a linked
    first anchor, in document order."""
    parser = MatchRowParser()
    read_tags(parser, html or "")
    out = []
    for row in parser.rows:
        if row["first_seen"] and row["href"] is not None:
            titles = row["titles"] + [None, None]
            out.append((row["href"], titles[0], titles[1]))
    return out


def _links_of_pages(base: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for comp, season, fetched, page, html in zip(pdf["competition"], pdf["season"],
                                                         pdf["fetched_at"], pdf["page"], pdf["html"]):
                for href, home, away in match_rows(html):
                    rows.append((comp, season, base + href, home, away, fetched, page))
            yield pd.DataFrame(rows, columns=schemas.MATCH_LINKS.fieldNames())
    return run


def extract_match_links(listing: DataFrame, base: str = SITE) -> DataFrame:
    """One row per match row on every stored page, repeats included."""
    pages = listing.select("competition", "season", "fetched_at", "page", "html")
    return pages.mapInPandas(_links_of_pages(base), schemas.MATCH_LINKS)


def latest_links(links: DataFrame) -> DataFrame:
    """One link per match URL: latest fetch, then lowest page."""
    ranked = links.withColumn("__page_rank", -F.col("page"))
    best = latest_per_key(ranked, ["url"], ["fetched_at", "__page_rank"])
    return best.drop("__page_rank")


class PagingParser(HTMLParser):
    """Collects the page numbers of ``a.pagination-link`` elements."""

    def __init__(self):
        super().__init__()
        self.pages: list[int] = []

    def handle_starttag(self, tag, attrs):
        attrs = dict(attrs)
        number = (attrs.get("data-number") or "").strip()
        if tag == "a" and "pagination-link" in (attrs.get("class") or "").split() and re.fullmatch("[+-]?[0-9]+", number):
            self.pages.append(int(number))


@F.pandas_udf(T.IntegerType())
def _page_count(pages: pd.Series) -> pd.Series:
    """Largest page number that a page links to, 1 when there is none."""
    def count(html: str | None) -> int:
        parser = PagingParser()
        read_tags(parser, html or "")
        return max((n for n in parser.pages if n < 2**31), default=1)

    return pages.map(count)


def page_counts(listing: DataFrame) -> DataFrame:
    """Pages announced by each stored page, one row per (url, fetched_at)."""
    return (listing.dropDuplicates(["url", "fetched_at"])
            .select("competition", "season", "url", "fetched_at", _page_count("html").alias("pages")))


def listing_base(url: str | Column) -> Column:
    u = F.col(url) if isinstance(url, str) else url
    return F.regexp_replace(u, "#.*$", "")


def expected_pages(listing: DataFrame) -> DataFrame:
    """Every page of every listing, expanded from the page count of its
    latest page-1 fetch (ties take the larger count); ``set_at`` is that
    fetch's time."""
    counts = (listing.where(F.col("page") == 1)
              .select("competition", "season", listing_base("url").alias("base_url"), "fetched_at",
                      _page_count("html").alias("pages")))
    latest = counts.groupBy("competition", "season", "base_url").agg(
        F.max(F.struct("fetched_at", "pages")).alias("w"))
    pages = latest.where(F.col("w.pages") >= 1).select(
        "competition", "season", "base_url", F.col("w.fetched_at").alias("set_at"),
                          F.explode(F.sequence(F.lit(1), F.col("w.pages"))).alias("page"))
    url = F.when(F.col("page") == 1, F.col("base_url")).otherwise(
        F.concat(F.col("base_url"), F.lit("#/page/"), F.col("page").cast("string"), F.lit("/")))
    return pages.select("competition", "season", "base_url", "page", url.alias("url"), "set_at")


def missing_pages(listing: DataFrame) -> DataFrame:
    """Expected pages with no stored fetch at or after the page-1 fetch that
    announced them."""
    expected = expected_pages(listing)
    stored = listing.select(F.col("url").alias("__url"), F.col("fetched_at").alias("__at"))
    cond = (expected["url"] == stored["__url"]) & (stored["__at"] >= expected["set_at"])
    return expected.join(stored, cond, "left_anti")
