"""Main text of web pages.

A streaming parser turns a page into blocks: the text between block-level
tags, with the tags met on the way. Blocks inside menus, page headers,
footers, sidebars, notices, adverts, forms, scripts and comments count as
boilerplate. Forms and class names are only a guess, since a form or a
"has-sidebar" layout can wrap a whole page: such a mark doesn't count for an
element around the page's article, or around most of its dense text.

The ratio of text to tags, smoothed over neighbouring blocks with a
Gaussian, separates dense text from the rest; the smallest container that
holds all dense blocks is the content region, and all its blocks that aren't
boilerplate are the main text, so short paragraphs stay. Where no <article>
or <main> says what belongs to the text, running text beside the region
stays too, and only lists of links are left out.

Defined cases: a null or empty page, and one with menus, page headers,
footers, sidebars and scripts alone, has an empty text; tags that are never
closed end with their parent.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.session import ship_package

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr img".split())
BOILERPLATE_TAGS = frozenset("head script style noscript template nav footer aside button select textarea iframe "
                             "object svg canvas dialog".split())
#: Words of a class, id or role that mark an element as boilerplate, as a <form> is too.
BOILERPLATE_WORDS = frozenset("""
    ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies disqus footer form header login masthead menu modal nav navbar navigation
    newsletter notice popup promo promotion related search share sharing sidebar signup social sponsor sponsored
    subscribe widget""".split())
CONTAINERS = frozenset("article main section div td body".split())
CONTENT = frozenset(("article", "main"))
#: Width of the smoothing, in blocks.
WIDTH = 1.0
#: The mark of an element that is boilerplate whatever it holds; other marks are numbered from 1.
CERTAIN = 0
_WORDS = re.compile(r"[a-z]+")


class Block(NamedTuple):
    """Text between block-level tags: tags met on the way, containers and marked elements around it, characters in links."""
    text: str
    tags: int
    path: tuple[int, ...]
    marks: tuple[int, ...]
    linked: int


def named_boilerplate(attrs: list[tuple[str, str | None]]) -> bool:
    return any(not BOILERPLATE_WORDS.isdisjoint(_WORDS.findall(value.lower()))
               for name, value in attrs if value and name in ("class", "id", "role"))


class PageReader(HTMLParser):
    """Collects the blocks of a page, and the marked elements around each <article> and <main>."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.names: list[str] = []
        self.content: dict[int, tuple[int, ...]] = {}
        self._open: list[tuple[str, tuple[int, ...], tuple[int, ...]]] = []
        self._text: list[str] = []
        self._tags = 1
        self._marks = self._links = self._linked = 0

    def _close_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            _, marks, path = self._open[-1] if self._open else ("", (), ())
            self.blocks.append(Block(text, self._tags, path, marks, self._linked))
            self._tags = 1
        self._text.clear()
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._close_block()
        self._tags += 1
        if tag in VOID:
            return
        _, marks, path = self._open[-1] if self._open else ("", (), ())
        if tag in ("body", "main"):
            marks = ()
        elif CERTAIN not in marks:
            around = marks
            if tag in BOILERPLATE_TAGS or tag == "header" and not any(self.names[i] == "article" for i in path):
                marks = (*marks, CERTAIN)
            elif tag == "form" or tag not in ("html", "article") and named_boilerplate(attrs):
                self._marks += 1
                marks = (*marks, self._marks)
            if marks != around and tag in INLINE:
                self._close_block()
        if tag in CONTAINERS:
            path = (*path, len(self.names))
            if tag in CONTENT and CERTAIN not in marks and not (marks and named_boilerplate(attrs)):
                self.content[len(self.names)] = marks
            self.names.append(tag)
        self._links += tag == "a"
        self._open.append((tag, marks, path))

    def handle_endtag(self, tag: str) -> None:
        for k in range(len(self._open) - 1, -1, -1):
            if self._open[k][0] == tag:
                if tag not in INLINE or self._open[k][1] != (self._open[k - 1][1] if k else ()):
                    self._close_block()
                self._links -= sum(x[0] == "a" for x in self._open[k:])
                del self._open[k:]
                break
        else:
            if tag not in INLINE:
                self._close_block()
        self._tags += 1

    def handle_data(self, data: str) -> None:
        self._text.append(data)
        if self._links:
            self._linked += len(data)

    def finish(self) -> None:
        self.close()
        self._close_block()


def dense_blocks(ratios: np.ndarray, width: float = WIDTH) -> np.ndarray:
    """True for blocks whose smoothed ratio lies in the upper of the two clusters that a threshold makes."""
    reach = np.arange(-3, 4)
    kernel = np.exp(-0.5 * (reach / width) ** 2)
    smooth = np.convolve(ratios, kernel / kernel.sum())[3:3 + len(ratios)]
    limit = smooth.mean()
    for _ in range(20):
        upper, lower = smooth[smooth >= limit], smooth[smooth < limit]
        if not len(lower):
            break
        after = (upper.mean() + lower.mean()) / 2
        if after == limit:
            break
        limit = after
    return smooth >= limit


def wrapping_marks(reader: PageReader) -> tuple[int, ...]:
    """The marks of elements that hold the page's content, and so aren't boilerplate."""
    if not all(reader.content.values()):
        return ()
    sizes: Counter[tuple[int, ...]] = Counter()
    if reader.content:
        # Comments and teasers can be articles as well; the page's own has the fewest marked elements around it.
        for block in reader.blocks:
            sizes.update({reader.content[i]: len(block.text) for i in block.path if i in reader.content})
        if sizes:
            marks = min(sizes, key=lambda m: (len(m), -sizes[m]))
            plain = sum(len(b.text) for b in reader.blocks if not b.marks)
            if list(reader.content.values()).count(marks) == 1 or sizes[marks] > plain:
                return marks
        return ()
    dense = dense_blocks(np.array([0.0 if CERTAIN in b.marks else len(b.text) / b.tags for b in reader.blocks]))
    for block, chosen in zip(reader.blocks, dense):
        if chosen:
            sizes[block.marks] += len(block.text)
    marks, most = sizes.most_common(1)[0]
    return marks if 2 * most > sizes.total() and CERTAIN not in marks else ()


def main_text(html: str) -> str:
    """The main text of one page."""
    reader = PageReader()
    reader.feed(html)
    reader.finish()
    if not reader.blocks:
        return ""
    wrapping = wrapping_marks(reader)
    junk = [not set(b.marks).issubset(wrapping) for b in reader.blocks]
    if all(junk):
        return ""
    dense = dense_blocks(np.array([0.0 if bad else len(b.text) / b.tags for b, bad in zip(reader.blocks, junk)]))
    paths = [b.path for b, bad, chosen in zip(reader.blocks, junk, dense) if chosen and not bad]
    region = None
    for same in zip(*paths):
        if len(set(same)) > 1 or region is not None and reader.names[region] in CONTENT:
            break
        region = same[0]
    free = region is None or reader.names[region] not in CONTENT

    def belongs(block: Block) -> bool:
        return (region is None or region in block.path or any(i in reader.content for i in block.path)
                or free and 2 * block.linked < len(block.text))

    return " ".join(b.text for b, bad in zip(reader.blocks, junk) if not bad and belongs(b))


def extract(pages: DataFrame, html: str = "html") -> DataFrame:
    """Replaces the column of pages by their main text."""
    ship_package(pages.sparkSession)
    kept = [f for f in pages.schema.fields if f.name != html]
    names = [f.name for f in kept]

    def run(batches):
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                texts = [main_text(x or "") for x in part.column(html).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.select(names).columns, pa.array(texts, pa.string())], [*names, "text"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return pages.mapInArrow(run, f"{schema}, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract(pages).withColumn("n_chars", F.length("text").cast("long"))
