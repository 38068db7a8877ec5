"""Main text of web pages, found with a style tree per site.

The element trees of all pages of a host are merged: a node of the style tree
is a path of tags and classes.  A node matters if its pages differ, in how the
element is built (presentation) and in what it says (content); both are
entropies over the pages.  Branches of low importance are the site's template
and are removed from each page.

What HTML itself names as page furniture (nav, footer, aside, forms, elements
whose class says advert, menu, comments and so on) has no importance, however
much it varies.  Where a page marks its article, the text is taken from there:
only names that are never part of an article remove any of it, and the style
tree judges only elements whose names leave it open.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.url_filter import host_of
from vitrine.llm.words import text_slices

#: A branch is judged as template when it stands on this many of the host's
#: different pages.
LEAST_PAGES = 8
LEAST_IMPORTANCE = 0.25
CONTENT_WEIGHT = 0.9
SALTS = 64

# Elements without content, and those that stand inside a line of text.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
             "span strike strong sub sup time tt u var wbr".split())
FURNITURE = set("head nav footer aside form button select dialog menu iframe object svg canvas audio video map".split())
FURNITURE_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer header login masthead menu modal nav navbar navigation newsletter notice notification pagination popup "
    "promo promoted related share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# Inside an article, other names can stand for its own parts: an entry header,
# share prices, related work.  There the style tree decides.
CLEAR_NAMES = set("ad ads advert adverts advertisement breadcrumb breadcrumbs comment comments disqus navbar newsletter "
                  "pagination sidebar".split())
# Names of parts that a <main> without an article can have, too.
MAIN_NAMES = FURNITURE_NAMES - {"header", "related", "share"}
FURNITURE_ROLES = set("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Where a block stands: somewhere on the page, in its <main>, in an <article>.
PAGE, MAIN, ARTICLE = range(3)
#: The names that make an element furniture there.
FURNITURE_IN = {PAGE: FURNITURE_NAMES, MAIN: MAIN_NAMES, ARTICLE: CLEAR_NAMES}
# A new block closes an open paragraph; list items, cells and rows close their like.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"},
          **dict.fromkeys(("thead", "tbody", "tfoot"), {"thead", "tbody", "tfoot", "tr", "td", "th"})}

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)", re.S | re.I)
ATTRIBUTE = re.compile(r"([^\s/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")

FEATURES = "host string, path long, page long, style long, content long"


class Page:
    """Text blocks of a page in order, each with the style-tree path it stands
    under, and the sequence of child tags of each path."""

    def __init__(self, source: str):
        self.blocks: list[tuple[int, int, bool, str]] = []  # path, place, whether its names leave it open, text
        self.styles: dict[int, list[str]] = {}
        # Tag, path, whether the element itself is furniture, place, names that leave it open.
        self._open: list[tuple[str, int, bool, int, bool]] = [("", 0, False, PAGE, False)]
        self._removed = 0  # open elements that are furniture
        self._text: list[str] = []
        at = 0
        for token in TOKEN.finditer(source):
            if token.start() > at:
                self._say(source[at:token.start()])
            at = token.end()
            tag = (token[3] or "").lower()
            if not tag:
                continue
            if tag == "br":
                self._text.append(" ")
            if token[2]:
                self._end(tag)
            else:
                self._start(tag, token[4])
        self._say(source[at:])
        self._flush()

    def _say(self, text: str) -> None:
        if not self._removed:
            self._text.append(text)

    def _flush(self) -> None:
        if self._text:
            _, path, _, place, doubtful = self._open[-1]
            text = " ".join(html.unescape("".join(self._text)).split())
            if text:
                self.blocks.append((path, place, doubtful, text))
            self._text = []

    def _start(self, tag: str, attributes: str) -> None:
        named = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in ATTRIBUTE.finditer(attributes)}
        words = set(re.split(r"[\s_-]+", f"{named.get('class', '')} {named.get('id', '')}"))
        inline = tag in INLINE
        if not inline:
            self._flush()
            self._close_implied(CLOSES.get(tag, set()) | {"p"})
        _, parent, _, place, doubtful = self._open[-1]
        remark = tag == "article" and ("comment" in named.get("class", "").split() or (place == ARTICLE and words & CLEAR_NAMES))
        place = max(place, {"main": MAIN, "article": ARTICLE}.get(tag, PAGE))
        named_so = tag not in ("body", "html", "main", "article")
        furniture = (tag in FURNITURE or "hidden" in named or (tag == "header" and place == PAGE) or bool(remark)
                     or named.get("role") in FURNITURE_ROLES or (named_so and bool(words & FURNITURE_IN[place])))
        doubtful = doubtful or (named_so and bool(words & FURNITURE_NAMES))
        if inline:
            # Its text is part of the line it stands in.  Only the ends of removed text need to be known.
            if tag not in VOID and (furniture or self._removed):
                self._open.append((tag, parent, furniture, place, doubtful))
                self._removed += furniture
            return
        seen = self.styles.setdefault(parent, [])
        if not seen or seen[-1] != tag:
            seen.append(tag)
        if tag not in VOID:
            name = f"{tag} {named.get('class', '')}"
            self._open.append((tag, _code(f"{parent} {name}"), furniture, place, doubtful))
            self._removed += furniture

    def _close(self, first: int, after: int | None = None) -> None:
        self._removed -= sum(furniture for _, _, furniture, *_ in self._open[first:after])
        del self._open[first:after]

    def _close_implied(self, like: set[str]) -> None:
        """Close the open elements that end where a block begins."""
        for k in range(len(self._open) - 1, 0, -1):
            tag = self._open[k][0]
            if tag in like:
                self._close(k)
            elif tag not in INLINE:
                break

    def _end(self, tag: str) -> None:
        for k in range(len(self._open) - 1, 0, -1):
            if self._open[k][0] == tag:
                if tag in INLINE:
                    self._close(k, k + 1)  # Blocks that begin inside it may outlast it.
                else:
                    self._flush()
                    self._close(k)
                return
        if tag not in INLINE:
            self._flush()

    def text(self, template: set[int]) -> str:
        """Blocks outside the template, from the article or else the <main> if the
        page has one.  There only blocks in doubt can be template."""
        best = max((place for _, place, *_ in self.blocks), default=PAGE)
        return "\n".join(text for path, place, doubtful, text in self.blocks
                         if place == best and not (path in template and (doubtful or place == PAGE)))


def _code(text: str) -> int:
    """63-bit digest of a text, the same in every process."""
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little") >> 1


def style_tree(pages: DataFrame) -> DataFrame:
    """Importance of every judged node: host, path, pages and importance."""
    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "html"):
            rows = []
            for host, source in zip(part.column("host").to_pylist(), part.column("html").to_pylist()):
                page = Page(source or "")
                number = _code("\n".join(t for *_, t in page.blocks))
                said: dict[int, list[str]] = {}
                for path, _, _, text in page.blocks:
                    said.setdefault(path, []).append(text)
                rows += [(host, path, number, _code(" ".join(page.styles.get(path, ()))), _code("\n".join(texts)))
                         for path, texts in said.items()]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.string()] + [pa.int64()] * 4)],
                                             ["host", "path", "page", "style", "content"])

    # Copies of a page count once: a page that a site repeats is no template.
    nodes = pages.select("host", "html").mapInArrow(parse, FEATURES).distinct()
    both = nodes.select("host", "path", F.explode(F.array(
        F.struct(F.lit(0).alias("kind"), F.col("style").alias("value")),
        F.struct(F.lit(1).alias("kind"), F.col("content").alias("value")))).alias("v"))
    alike = both.groupBy("host", "path", "v.kind", "v.value").agg(F.count(F.lit(1)).alias("n"))
    # Entropy over pages, as a share of its maximum: 0 if all agree, 1 if none do.
    entropy = (alike.groupBy("host", "path", "kind")
               .agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("nlogn"))
               .withColumn("entropy", 1 - F.col("nlogn") / (F.col("pages") * F.log(F.greatest("pages", F.lit(2))))))
    weight = F.when(F.col("kind") == 1, CONTENT_WEIGHT).otherwise(1 - CONTENT_WEIGHT)
    return entropy.groupBy("host", "path").agg(F.max("pages").alias("pages"), F.sum(weight * F.col("entropy")).alias("importance"))


def templates(pages: DataFrame) -> DataFrame:
    """The style-tree paths that belong to the template of their host."""
    low = (F.col("importance") < LEAST_IMPORTANCE) & (F.col("pages") >= LEAST_PAGES)
    return style_tree(pages).where(low).select("host", "path")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars (code points).

    ``pages`` needs page_id, url and html; other columns are ignored.  Each
    block is one line, with its white space turned into single spaces.  A page
    without html, or without main text, has an empty text; pages without a
    host form one site; repeated rows are extracted each; an empty table gives
    no rows."""
    pages = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        site, template = None, set()
        for part in text_slices(batches, "html"):
            at, texts = [], []
            for k, (host, path, source) in enumerate(zip(*(part.column(c).to_pylist() for c in ("host", "path", "html")))):
                if host != site:
                    site, template = host, set()
                if path is None:
                    at.append(k)
                    texts.append(Page(source or "").text(template))
                else:
                    template.add(path)
            rows = pa.array(at, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id").take(rows), part.column("url").take(rows), pa.array(texts, pa.string()),
                 pa.array(np.fromiter(map(len, texts), np.int64, len(texts)))], ["page_id", "url", "text", "n_chars"])

    # One host may own a third of all pages: its template is repeated, its pages
    # are dealt out.  A task reads a host's template before its pages, so no page
    # carries a list that grows with the host.
    known = templates(pages).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = pages.withColumn("salt", F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)).cast("int"))
    return (salted.withColumn("page_id", F.col("page_id").cast("long")).unionByName(known, allowMissingColumns=True)
            .repartition("host", "salt").sortWithinPartitions("host", F.col("path").isNull())
            .mapInArrow(extract, "page_id long, url string, text string, n_chars long"))
