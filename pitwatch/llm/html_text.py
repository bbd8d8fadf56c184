"""The main text of web pages.

A page is read as lines, its text blocks. Every page is compared with the page of
the same host whose address is nearest and whose lines differ: lines that both have
in the same order belong to the site, not to the page, and are deleted.

Markup settles what it names. Lines inside menus, headers, forms, adverts and the
like are never text. Where a page marks its article, lines outside it are not text
either, and its headings, paragraphs, lists and tables are, even if another article
repeats them.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructType

from pitwatch.llm.common import materialize, text_key
from pitwatch.llm.url_rules import host_of, path_of

#: Elements whose content is never the page's text.
DROPPED = frozenset("""aside audio button canvas datalist dialog embed fieldset footer form head iframe input label legend
    map menu meter nav noscript object option picture progress script select style svg template textarea title video""".split())
#: Words that mark content around the text if a class, id or role ends in them.
AROUND = frozenset("""ad ads adsense advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments
    consent cookie cookies disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notices
    notification pagination pager popup promo promotion related replies reply search share sharing sidebar signup social sponsor
    sponsored subscribe subscription toolbar widget complementary contentinfo alert""".split())
#: Those of them that mark what readers wrote.
REPLIES = frozenset("comment comments disqus replies reply".split())
#: First words of names that tell what a page's layout has; they mark nothing.
LAYOUT = frozenset("has hide no show with without".split())
#: Words that say where or how such content stands; they may follow the word that marks it.
PLACED = frozenset("""area bar block bottom box center column container content fixed form group inner item items left link links list panel
    right row section slot sticky thread top unit wrap wrapper zone""".split())
#: Elements that hold the text. They are dropped for their class only inside another, as a reader's comment.
ARTICLE = frozenset(("article", "main"))
KEPT = frozenset(("html", "body"))
#: Elements in an article that hold what its author wrote.
WRITTEN = frozenset("blockquote dd dl dt figcaption h1 h2 h3 h4 h5 h6 li ol p pre table ul".split())
#: Elements that do not end a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr output q rp rt ruby s samp small
    span strike strong sub sup time tt u var wbr""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open paragraph of their own kind, or any of these, when they begin.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}}
_NAMES = re.compile(r"[a-z]+")
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")


def is_named(names: str, marks: frozenset[str]) -> bool:
    """Whether one of the ``names`` in a class, id or role is that of something in ``marks``.

    The last word decides, as in "user-comments"; "share-price" is a price.
    """
    for name in names.split():
        words = _NAMES.findall(_CAMEL.sub(" ", name).lower())
        while len(words) > 1 and words[-1] in PLACED:
            words.pop()
        if words and words[0] not in LAYOUT and words[-1] in marks:
            return True
    return False


class BlockReader(HTMLParser):
    """Collects (text, is in an article, is written by its author) for each block outside dropped elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, bool, bool]] = []
        self.held: list[str] = []
        self.open: list[tuple[str, bool, bool, bool]] = []  # name; whether content is dropped, in an article, written by its author

    def end_block(self) -> None:
        if text := " ".join("".join(self.held).split()):
            self.blocks.append((text, *(self.open[-1][2:] if self.open else (False, False))))
        self.held = []

    def _shut(self, at: int) -> None:
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
            closes = CLOSES.get(tag, {"p"})
            for at in range(len(self.open) - 1, -1, -1):
                name = self.open[at][0]
                if name in closes:
                    self._shut(at)
                    break
                if name not in INLINE:
                    break
        if tag in VOID:
            return
        _, dropped, inside, written = self.open[-1] if self.open else ("", False, False, False)
        outermost = tag in ARTICLE and not inside
        inside = inside or tag in ARTICLE
        if not dropped and not outermost and tag not in KEPT:
            marked = any(is_named(v, REPLIES if tag in ARTICLE else AROUND) for k, v in attrs if k in ("class", "id", "role") and v)
            hidden = any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
            dropped = tag in DROPPED or hidden or marked or tag == "header" and not inside
        self.open.append((tag, dropped, inside, written or inside and tag in WRITTEN))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self._shut(at)
                return
            if tag in INLINE and self.open[at][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.held.append(data)


def page_lines(html: str | None) -> list[tuple[str, bool | None]]:
    """A page's lines, each with whether markup makes it text; None leaves that to the comparison with other pages."""
    reader = BlockReader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    if not any(inside for _, inside, _ in reader.blocks):
        return [(text, None) for text, _, _ in reader.blocks]
    return [(text, (written or None) if inside else False) for text, inside, written in reader.blocks]


def page_blocks(html: str | None) -> tuple[list[str], bool]:
    """A page's lines that can be text and whether they are its marked article; a null or empty page has none."""
    lines = page_lines(html)
    return [text for text, is_text in lines if is_text is not False], any(is_text is not None for _, is_text in lines)


def common_lines(a: list[int], b: list[int]) -> list[int]:
    """The places in ``a`` of a longest common subsequence with ``b``.

    Rows of the usual table are kept as the bits of one integer each: a zero bit
    ``i`` in row ``j`` means that taking ``a[i]`` makes the subsequence longer.
    """
    where: dict[int, int] = {}
    for i, x in enumerate(a):
        where[x] = where.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    rows = [full]
    for x in b:
        row = rows[-1]
        hit = row & where.get(x, 0)
        rows.append((row + hit | row - hit) & full)
    found, i, j = [], len(a), len(b)
    while i and j:
        if rows[j] >> i - 1 & 1:
            i -= 1
        elif not rows[j - 1] >> i - 1 & 1:
            j -= 1
        else:
            i, j = i - 1, j - 1
            found.append(i)
    return found[::-1]


@F.pandas_udf(StructType().add("lines", ArrayType(LongType())).add("is_text", ArrayType(BooleanType())))
def _line_hashes(html: pd.Series) -> pd.DataFrame:
    rows = [page_lines(x) for x in html]
    return pd.DataFrame({"lines": [[xxhash.xxh3_64_intdigest(b.encode("utf-8", "replace")) - (1 << 63) for b, _ in t] for t in rows],
                         "is_text": [[x for _, x in t] for t in rows]})


@F.pandas_udf(ArrayType(IntegerType()))
def _shared_lines(lines: pd.Series, is_text: pd.Series, near: pd.Series, other: pd.Series) -> pd.Series:
    def shared(own: list[int], is_text: list[bool | None], *pages: list[int] | None) -> list[int]:
        undecided = {i for i, x in enumerate(is_text) if x is None}
        for page in pages if undecided else ():
            if page is not None:
                found = set(common_lines(list(own), list(page)))
                if any(i not in found for i, x in enumerate(is_text) if x is None or x):  # else it has the same text, which says nothing about the site
                    return sorted(found & undecided)
        return []

    return pd.Series([shared(*x) for x in zip(lines, is_text, near, other)], dtype=object)


@F.pandas_udf(StringType())
def _text(html: pd.Series, deleted: pd.Series) -> pd.Series:
    def text(page: str | None, gone: list[int] | None) -> str:
        gone = set() if gone is None else set(gone)
        return " ".join(b for i, (b, is_text) in enumerate(page_lines(page)) if is_text is not False and i not in gone)

    return pd.Series([text(*x) for x in zip(html, deleted)], dtype=object)


def with_neighbours(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Add ``before`` and ``after``: the neighbours' (keys, value) in the order of ``keys``.

    The order is global, yet no task sees it whole: rows are dealt by ranges, each
    range has its own window, and the ranges' first and last rows, one of each for a
    range, are passed on to the ranges beside them.
    """
    dealt = materialize(rows.repartitionByRange(*keys).withColumn("part", F.spark_partition_id()), "ordered")
    row, order = F.struct(*keys, value), [F.col(k) for k in keys]
    inside = Window.partitionBy("part").orderBy(*order)
    parts = dealt.groupBy("part").agg(F.min_by(row, F.struct(*keys)).alias("first"), F.max_by(row, F.struct(*keys)).alias("last"))
    across = Window.orderBy("part")  # one row for each range
    parts = parts.select("part", F.lag("last").over(across).alias("from_before"), F.lead("first").over(across).alias("from_after"))
    return (dealt.withColumns({"before": F.lag(row).over(inside), "after": F.lead(row).over(inside)})
            .join(F.broadcast(parts), "part", "left")
            .withColumns({"before": F.coalesce("before", "from_before"), "after": F.coalesce("after", "from_after")})
            .drop("part", "from_before", "from_after"))


def site_lines(pages: DataFrame) -> DataFrame:
    """page_key and the numbers of the lines to delete, for pages that share lines with a neighbour.

    Every page with lines is compared. Copies under several addresses of a host are compared
    once, by the first of them, so a page's neighbours always differ from it. Of the two in path
    order, the one with the longer common path comes first; a page that holds all of a page's
    text says nothing about the site and is passed over.
    """
    lines = pages.select(text_key(F.col("url"), F.col("html")).alias("page_key"), host_of(F.col("url")).alias("host"),
                         path_of(F.col("url")).alias("path"), _line_hashes("html").alias("read"))
    read = materialize(lines, "page-lines").where("size(read.lines) > 0").withColumn("lines_key", text_key(F.col("read")))
    different = read.groupBy("host", "lines_key").agg(F.min("path").alias("path"), F.first("read").alias("read"))
    near = with_neighbours(different, ["host", "path", "lines_key"], "read")
    split = lambda path: F.split(path, "/")
    common = lambda other: F.size(F.filter(F.arrays_zip(split("path").alias("a"), split(other["path"]).alias("b")),
                                           lambda x: x["a"] == x["b"]))
    same = lambda other: F.when(other["host"] == F.col("host"), other["read"]["lines"])
    before, after = F.col("before"), F.col("after")
    first = F.coalesce(common(before), F.lit(-1)) >= F.coalesce(common(after), F.lit(-1))
    deleted = _shared_lines("read.lines", "read.is_text", F.when(first, same(before)).otherwise(same(after)),
                            F.when(first, same(after)).otherwise(same(before)))
    found = materialize(near.select("host", "lines_key", deleted.alias("deleted")).where("size(deleted) > 0"), "shared-lines")
    return read.select("page_key", "host", "lines_key").join(found, ["host", "lines_key"]).select("page_key", "deleted")


def main_texts(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars for every row of ``pages`` (page_id, url, html).

    Character references are decoded, white space becomes single spaces, blocks are
    joined in page order. Null and empty pages, and pages of nothing but markup,
    have an empty text. Repeated rows stay; other columns are ignored.
    """
    pages = pages.select("page_id", "url", "html")
    deleted = materialize(site_lines(pages).groupBy("page_key").agg(F.first("deleted").alias("deleted")), "site-lines")
    found = pages.join(deleted, text_key(pages["url"], pages["html"]) == deleted["page_key"], "left")
    return found.select("page_id", "url", _text("html", "deleted").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of ``folder``."""
    return main_texts(spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet"))
