"""Main text of web pages, with page differencing against the nearest URL.

Markup settles most lines: menus, headers, footers, sidebars, notices, adverts, forms
and reader comments are left out by element, role and class, and what stands inside
an article element is its text, also where only the class or id of a wrapper around it
("no-sidebar") would leave it out.  For pages without such an element, the rest is told
from the site's template by comparing pages: pages of a host are sorted by URL path,
each is paired with the nearest page before or after it that is no copy of it, whichever
path has the longer common beginning, the lines of both are aligned by longest common
subsequence, and shared lines are deleted.

Pages are sorted with a range partitioning on host and path, so a large host spreads
over many tasks.  Each partition is also given the last two different pages before it and
the first two after it, so the result does not depend on where partitions end.

Results: white space inside a block becomes one space and blocks are joined by one
newline; a null or empty page gives an empty text; pages without a host are paired
among themselves; a page with no other pages than copies keeps all its lines; an empty table gives an empty table.
"""

from __future__ import annotations

import os.path
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from sparkrec.llm.frames import carried, restored

#: Elements without text of their own to keep.
NOT_TEXT = set("script style noscript template svg math head title iframe object canvas audio video select option "
               "button textarea nav footer aside form menu dialog".split())
#: Elements that start and end a block.
BLOCKS = set("address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form "
             "h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table tbody tfoot thead tr ul".split())
EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
NOT_TEXT_ROLES = set("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar".split())
#: Words in a class or id that mark a part as no article text.
NOT_TEXT_NAMES = set("ad ads adv advert adverts advertisement sponsor sponsored promo promotion sidebar menu nav navbar "
                     "navigation breadcrumb breadcrumbs pagination pager footer masthead toolbar comment comments reply "
                     "replies disqus cookie cookies consent gdpr notice notification alert newsletter subscribe signup "
                     "popup modal overlay share sharing social related recommended widget skip".split())
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class PageLines(HTMLParser):
    """Collects the lines of a page, those inside an article element apart.

    What only a class or id hides is ``_unsure``: an article or main element in it shows
    again, unless an article around it holds it, as with reader comments."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.article: list[str] = []
        self.other: list[str] = []
        self._open: list[tuple[str, bool, bool, bool]] = []
        self._text: list[str] = []
        self._hidden = self._inside = self._unsure = False

    def flush(self) -> None:
        line = " ".join("".join(self._text).split())
        self._text.clear()
        if line:
            (self.article if self._inside else self.other).append(line)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS and not self._hidden:
            self.flush()
        if tag in EMPTY:
            if tag == "br" and not self._hidden:
                self._text.append(" ")
            return
        self._open.append((tag, self._hidden, self._inside, self._unsure))
        if (not self._hidden or self._unsure) and tag not in ("html", "body"):
            named = dict(attrs)
            words = _NAME.findall(f"{named.get('class') or ''} {named.get('id') or ''}") if attrs else ()
            ruled_out = (tag in NOT_TEXT or tag == "header" and not self._inside or (named.get("role") or "") in NOT_TEXT_ROLES
                         or "hidden" in named)
            by_name = any(w.lower() in NOT_TEXT_NAMES for w in words)
            if ruled_out or by_name:
                self._hidden, self._unsure = True, not ruled_out
            elif tag in ("article", "main") and not (self._hidden and any(t[0] == "article" for t in self._open[:-1])):
                if self._hidden:
                    self.flush()
                self._hidden, self._unsure, self._inside = False, False, True

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS and not self._hidden:
            self.flush()
        for at in range(len(self._open) - 1, -1, -1):
            if self._open[at][0] == tag:
                _, self._hidden, self._inside, self._unsure = self._open[at]
                del self._open[at:]
                break

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._text.append(data)


def page_lines(html: str) -> tuple[list[str], list[str]]:
    """Lines inside article elements, and all other lines not ruled out by markup."""
    page = PageLines()
    page.feed(html)
    page.close()
    page.flush()
    return page.article, page.other


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Places in ``a`` of a longest common subsequence of ``a`` and ``b``."""
    places: dict[str, list[int]] = {}
    for j in range(len(b) - 1, -1, -1):
        places.setdefault(b[j], []).append(j)
    ends: list[int] = []
    chain: list[tuple[int, tuple | None]] = []
    for i, line in enumerate(a):
        for j in places.get(line, ()):
            k = bisect_left(ends, j)
            node = (i, chain[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                chain.append(node)
            else:
                ends[k], chain[k] = j, node
    out, node = set(), chain[-1] if chain else None
    while node:
        out.add(node[0])
        node = node[1]
    return out


def two_last(pages: Iterable[tuple]) -> list[tuple]:
    """The last page (host, path, lines) and before it the last one that is no copy of it."""
    differs = last = None
    for page in pages:
        if last and (last[0], last[2]) != (page[0], page[2]):
            differs = last
        last = page
    return [p for p in (differs, last) if p]


def two_first(pages: Iterable[tuple]) -> list[tuple]:
    """The first page (host, path, lines) and the first after it that is no copy of it."""
    first = None
    for page in pages:
        if first and (first[0], first[2]) != (page[0], page[2]):
            return [first, page]
        first = first or page
    return [first] if first else []


def surroundings(edges: dict[int, tuple[list[tuple], list[tuple]]]) -> dict[int, tuple[list[tuple], list[tuple]]]:
    """Pages before and after each partition, from every partition's own first and last pages."""
    before, after, near = {}, {}, []
    for part in sorted(edges):
        before[part] = near
        near = two_last(near + edges[part][1])
    near = []
    for part in sorted(edges, reverse=True):
        after[part] = near
        near = two_first(edges[part][0] + near)
    return {part: (before[part], after[part]) for part in edges}


def _texts(pages: Iterator[tuple]) -> Iterator[tuple]:
    """(row, text, shared lines) for pages (row, host, path, article, other) in order of host and path;
    those without a row are only compared with.

    A page without an article waits until a page with other lines follows, so that its
    own copies never serve as the template."""
    def result(row, host, path, article, other, *near):
        near = [p for p in near if p and p[0] == host]
        partner = max(near, key=lambda p: len(os.path.commonprefix([p[1], path])), default=None)
        shared = shared_lines(other, partner[2]) if partner else set()
        lines = article or [x for i, x in enumerate(other) if i not in shared]
        return row, "\n".join(lines), len(shared)

    last = differs = held = None
    waiting: list[tuple] = []
    for row, host, path, article, other in pages:
        if last and (last[0], last[2]) == (host, other):
            other = last[2]
        page = host, path, other
        if held:
            yield result(*held, page)
        if last and (last[0], last[2]) != (host, other):
            yield from (result(*w, differs, page) for w in waiting)
            waiting, differs = [], last
        held = (row, host, path, article, other, last) if row and article else None
        if row and not article:
            waiting.append((row, host, path, article, other))
        last = page
    if held:
        yield result(*held)
    yield from (result(*w, differs) for w in waiting)


def extract_text(df: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``df`` without ``html_col``, plus ``text``, ``n_chars`` and ``n_shared``, the lines outside
    article elements that the nearest page has too."""
    url = F.coalesce(df[url_col], F.lit(""))
    rows = carried(df.withColumn("_url_host", F.regexp_extract(url, r"^[^/]*//([^/?#]*)", 1))
                     .withColumn("_url_path", F.regexp_extract(url, r"^(?:[^/]*//[^/?#]*)?([^?#]*)", 1)), id_col, html_col, "string")
    rows = rows.select("_id", "_rest", "_text", F.col("_rest._url_host").alias("_host"), F.col("_rest._url_path").alias("_path"))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["_host", "_path", "_id"]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            article, other = zip(*(page_lines(t.as_py() or "") for t in b["_text"])) if b.num_rows else ((), ())
            lines = pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays(
                [*(b[c] for c in kept), pa.array(article, lines), pa.array(other, lines)], [*kept, "_article", "_other"])

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, last = None, [], []
        for b in batches:
            pages = list(zip(*(b[c].to_pylist() for c in ("_host", "_path", "_other"))))
            if pages:
                part, first, last = b["_part"][0].as_py(), two_first(first + pages), two_last(last + pages)
        rows = [(part, at_end, *p) for at_end, found in ((False, first), (True, last)) for p in found]
        yield pa.RecordBatch.from_pylist([dict(zip(edge.names, r)) for r in rows], edge)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest_type = pa.null()

        def pages() -> Iterator[tuple]:
            nonlocal rest_type
            after = None
            for b in batches:
                rest_type = b["_rest"].type
                if b.num_rows and after is None:
                    before, after = near[b["_part"][0].as_py()]
                    yield from ((None, host, path, [], other) for host, path, other in before)
                for i in range(b.num_rows):
                    yield ((b["_id"][i].as_py(), b["_rest"][i]), *(b[c][i].as_py() for c in ("_host", "_path", "_article", "_other")))
            yield from ((None, host, path, [], other) for host, path, other in after or ())

        def batch(done: list[tuple]) -> pa.RecordBatch:
            keys, texts, shared = zip(*done)
            return pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in keys], pa.int64()), pa.array([k[1].as_py() for k in keys], rest_type),
                 pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64()), pa.array(shared, pa.int32())],
                ["_id", "_rest", "text", "n_chars", "n_shared"])

        done: list[tuple] = []
        for row in _texts(pages()):
            done.append(row)
            if len(done) == 1000:
                yield batch(done)
                done = []
        if done:
            yield batch(done)

    schema = StructType([rows.schema["_id"], rows.schema["_rest"], StructField("text", StringType()),
                         StructField("n_chars", LongType()), StructField("n_shared", IntegerType())])
    kept = ["_id", "_rest", "_host", "_path", "_part"]
    lines = ArrayType(StringType())
    sorted_rows = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumn("_part", F.spark_partition_id())
    parsed = sorted_rows.mapInArrow(parse, StructType([*(sorted_rows.schema[c] for c in kept), StructField("_article", lines),
                                                       StructField("_other", lines)])).persist()
    edge = pa.schema([("part", pa.int32()), ("at_end", pa.bool_()), ("host", pa.string()), ("path", pa.string()), ("other", pa.list_(pa.string()))])
    edges: dict[int, tuple[list[tuple], list[tuple]]] = {}
    for r in parsed.select("_part", "_host", "_path", "_other").mapInArrow(
            ends, "part int, at_end boolean, host string, path string, other array<string>").collect():
        edges.setdefault(r["part"], ([], []))[r["at_end"]].append((r["host"], r["path"], r["other"]))
    near = surroundings(edges)
    out = parsed.mapInArrow(extract, schema)
    return restored(out, id_col).drop("_url_host", "_url_path")
