"""Main text of web pages, by wrappers inferred from the pages of each host.

A host's wrapper (see :mod:`quiver.llm.wrappers`) tells which texts of its pages
belong together.  A slot whose texts come again on many distinct pages belongs to the
template, as does a text that most pages have in a slot.  The rest is content,
even where some of it repeats.  Tasks
align their own pages first, so a host with a third of all pages sends one wrapper for
each batch of them.

The main text of a page is its article.  Where a page marks none, or one that is short
beside the rest, it is the content outside menus, adverts and the like.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from functools import lru_cache, reduce
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.llm import wrappers as wrappers_of
from quiver.llm.words import add_columns, small_batches
from quiver.session import fresh_folder, written
from quiver.sources.tables import read_table

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea)\b.*?(?:</\1\s*>|\Z)"""
                    r"""|<(/?)([a-z][a-z0-9]*)((?:[^>"']|"[^"]*"|'[^']*')*+>|[^>]*(?:>|\Z))|<[!?][^>]*(?:>|\Z)""", re.S | re.I)
MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# opening one of these ends an open one of the same kind
ENDS_ITSELF = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
ARTICLE = {"article", "main"}
APART = set("head title nav aside footer form button select menu dialog".split())
APART_WORDS = set("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies footer "
                  "menu nav navigation newsletter notice popup promo related share sidebar social sponsored "
                  "subscribe widget".split())
# whose class names say nothing about the text inside
WHOLE = {"html", "body", "main", "article"}
# an element around one of these holds the page's own text, whatever its class
OWN = {"main", "article", "h1"}
# distinct pages of a host on which a text must be to count as part of the template
TEMPLATE_PAGES = 5
# a text is template if so many of its slot's texts are on that many pages, or itself on so many of the slot's pages
TEMPLATE_SHARE = 0.75
# an article is passed over for the rest of the page when that has so many times its text
LARGER = 2


class Block(NamedTuple):
    """A text block: its token (see :mod:`quiver.llm.wrappers`), text, and ``article``, ``apart`` or ``page``."""

    token: str
    text: str
    part: str


class Element:
    """An open element; ``apart`` says that its class, id or role names a menu, an advert or the like."""

    def __init__(self, tag: str, words: set[str]):
        self.tag, self.apart = tag, tag not in WHOLE and not APART_WORDS.isdisjoint(words)
        self.label = ".".join([tag, *sorted(words)])


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order.

    Inline markup does not end a block.  Character references are decoded, and
    white space is one space.  What an element's class says is not believed if
    the element holds the article or main heading, or all text that is left.
    """
    found, open_tags, text, at = [], [], [], 0

    def close_block() -> None:
        words = " ".join("".join(text).split())
        if words:
            found.append((tuple(open_tags), words))
        text.clear()

    for m in MARKUP.finditer(page):
        text.append(html.unescape(page[at:m.start()]))
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if name == "br":
            text.append(" ")
            continue
        marks = " ".join(a or b or c for a, b, c in MARKS.findall(m[4])).lower() if "=" in m[4] else ""
        words = set(re.findall("[a-z]+", marks))
        names = [element.tag for element in open_tags]
        if name in INLINE and APART_WORDS.isdisjoint(words) and (not m[2] or name not in names):
            continue
        close_block()
        if m[2]:
            if name in names:
                del open_tags[len(names) - 1 - names[::-1].index(name):]
        elif name not in EMPTY:
            if name in ENDS_ITSELF and name in names[-3:]:
                del open_tags[len(names) - 1 - names[::-1].index(name):]
            if name in OWN:
                for element in open_tags:
                    element.apart = False
            open_tags.append(Element(name, words))
    text.append(html.unescape(page[at:]))
    close_block()

    def part(elements: tuple[Element, ...], believed: bool = True) -> str:
        tags = {element.tag for element in elements}
        if tags & APART or believed and any(element.apart for element in elements):
            return "apart"
        return "article" if tags & ARTICLE else "apart" if "header" in tags else "page"

    parts = [part(elements) for elements, _ in found]
    if all(p == "apart" for p in parts):
        parts = [part(elements, believed=False) for elements, _ in found]
    done, before = [], ()
    for (elements, words), p in zip(found, parts):
        new = sum(element not in before for element in elements)
        done.append(Block(f"{'/'.join(element.label for element in elements)}+{new}", words, p))
        before = elements
    return done


def _mark(text: str) -> int:
    return zlib.crc32(text.encode("utf-8", "replace"))


def _slots(wrapper: str, found: list[Block]) -> list[int]:
    """The slot of its host's wrapper that each block fills."""
    return wrappers_of.slots(_wrapper(wrapper), tuple(block.token for block in found))


def _columns(batch, *names: str) -> list[list]:
    return [batch.column(batch.schema.get_field_index(name)).to_pylist() for name in names]


def _wrappers(batches):
    """For each batch and host: the wrapper of its pages."""
    for batch in small_batches(batches, "html", 8_000_000):
        streams: dict[str, set] = {}
        for host, page in zip(*_columns(batch, "host", "html")):
            streams.setdefault(host, set()).add(tuple(block.token for block in blocks(page or "")))
        wrappers = [reduce(wrappers_of.merge, map(wrappers_of.fold, sorted(pages))) for pages in streams.values()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(streams), pa.string()), pa.array(map(json.dumps, wrappers), pa.string())], names=["host", "wrapper"])


def _merged(parts: pd.DataFrame) -> pd.DataFrame:
    """The wrapper of a host from those of all its batches."""
    wrapper = reduce(wrappers_of.merge, map(_read, sorted(set(parts["wrapper"]))))
    return pd.DataFrame({"site": parts["host"].iloc[:1], "wrapper": [json.dumps(wrapper)]})


def _read(wrapper: str) -> list[wrappers_of.Group]:
    return [wrappers_of.Group(tuple(tokens), optional, repeated) for tokens, optional, repeated in json.loads(wrapper)]


@lru_cache(maxsize=100)
def _wrapper(text: str) -> tuple[wrappers_of.Group, ...]:
    return tuple(_read(text))


def _filled(batches):
    """The texts in each slot: ``(host, slot, text, page)`` with hashes of the text and the page."""
    for batch in small_batches(batches, "html", 8_000_000):
        rows = set()
        for host, page, wrapper in zip(*_columns(batch, "host", "html", "wrapper")):
            found = blocks(page or "")
            marks = [_mark(block.text) for block in found]
            # copies of a page count once
            own = zlib.crc32(repr(marks).encode())
            rows.update((host, slot, mark, own) for slot, mark, block in zip(
                _slots(wrapper, found), marks, found) if block.part == "page" and slot >= 0)
        if rows:
            host, *numbers = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(host), *[pa.array(n, pa.int64()) for n in numbers]],
                                             names=["host", "slot", "text", "page"])


def site_wrappers(pages: DataFrame) -> DataFrame:
    """``(site, wrapper, template)`` of each host in ``pages(host, html)``: its wrapper and the texts of its template by slot."""
    spark = pages.sparkSession
    path = fresh_folder(spark, "wrappers")
    pages.mapInArrow(_wrappers, "host string, wrapper string").groupBy("host").applyInPandas(
        _merged, "site string, wrapper string").write.parquet(path)
    # the written table's size tells Spark whether it can be broadcast
    wrappers = spark.read.parquet(path)
    filled = written(pages.join(wrappers, F.col("host") == F.col("site")).select("host", "html", "wrapper").mapInArrow(
        _filled, "host string, slot bigint, text bigint, page bigint").distinct(), "filled-slots")
    texts = filled.groupBy("host", "slot", "text").agg(F.count("*").alias("pages"))
    again = F.col("pages") >= TEMPLATE_PAGES
    slots = texts.groupBy("host", "slot").agg((F.sum(F.when(again, F.col("pages")).otherwise(0)) / F.sum("pages")).alias("share")).join(
        filled.select("host", "slot", "page").distinct().groupBy("host", "slot").agg(F.count("*").alias("all")), ["host", "slot"])
    constant = (F.col("share") >= TEMPLATE_SHARE) | (F.col("pages") >= TEMPLATE_SHARE * F.col("all"))
    template = texts.where(again).join(slots, ["host", "slot"]).where(constant).groupBy("host").agg(
        F.collect_list(F.struct("slot", "text")).alias("template"))
    return written(wrappers.join(template, F.col("site") == F.col("host"), "left").select("site", "wrapper", "template"), "site-wrappers")


def _chosen(found: list[Block], template: set[tuple[int, int]], places: list[int]) -> list[str]:
    """The main text among a page's blocks."""
    article = [block.text for block in found if block.part == "article"]
    rest = [block.text for block, slot in zip(found, places) if block.part == "page" and (slot, _mark(block.text)) not in template]
    return rest if sum(map(len, rest)) > LARGER * sum(map(len, article)) else article


def main_text(pages: DataFrame) -> DataFrame:
    """``pages(url, html)`` with ``text``: the blocks of main text, one on a line.

    Null and empty pages and pages without main text get an empty text.  Pages
    without a host in their address share a wrapper.  Repeated rows are treated
    alike; an input column ``text`` is replaced.
    """
    given = [c for c in pages.columns if c != "text"]
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    rows = pages.select(F.struct(*given).alias("row"), host.alias("host"), "html")
    sites = site_wrappers(rows.select("host", "html"))

    def extract(batch):
        texts = []
        for page, wrapper, template in zip(*_columns(batch, "html", "wrapper", "template")):
            found = blocks(page or "")
            places = _slots(wrapper, found) if template else [-1] * len(found)
            texts.append("\n".join(_chosen(found, {(t["slot"], t["text"]) for t in template or ()}, places)))
        return [pa.array(texts, pa.string())]

    found = add_columns(rows.join(sites, F.col("host") == F.col("site")), "text string", extract, "html")
    return found.select(*[F.col("row")[c].alias(c) for c in given], "text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of the ``pages`` table."""
    return main_text(read_table(spark, folder, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))
