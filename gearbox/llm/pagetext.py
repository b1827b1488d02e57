"""Main text of web pages.

Each page is compared with the page whose URL path is nearest on the same host: text lines of
the two are aligned by their longest common subsequence, and lines that both share are the
site's and go.  Where a page has an ``article`` or ``main`` element, the text is what stands in
there, and paragraphs, headings and the like stay in it even if shared, since articles quote one
another; a site's own lines seldom stand in such elements.  In either case parts whose element
or class names them as menus, adverts, forms, comments and so on are left out.  What holds an
``article`` or ``main`` is never such a part, save comments and related pages that are marked
up as articles of their own after the first one.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gearbox.llm.common import read, stored

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|template|textarea|noscript|svg|iframe|title)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][a-z0-9-]*)(?P<rest>(?:\s(?:[^>\"']|\"[^\"]*\"|'[^']*')*|/)?)>|<[/!?a-z][^>]*(?:>|\Z)", re.I | re.S)
BLOCKS = frozenset("""address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6
 head header hr html li main menu nav ol option p pre section select summary table tbody tfoot thead tr ul""".split())
SPACES = frozenset(("br", "td", "th", "wbr"))
VOID = frozenset(("br", "hr", "img", "input", "link", "meta", "wbr", "source", "area", "base", "col", "embed", "track"))
ASIDE = frozenset(("nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "head"))
NAMED = re.compile(r"(?:^|[\s_-])(?<!with[_-])(?<!has[_-])(?<!no[_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|popup|modal|sidebar|menu|nav|navbar|navigation"
                   r"|breadcrumbs?|footer|masthead|comments?|disqus|replies|newsletter|subscribe|share|social|related|login|search)(?:$|[\s_-])", re.I)
OTHERS = re.compile(r"(?:^|\s)(?:comments?|disqus|replies|related)(?:$|[\s_-])", re.I)
CORE = frozenset(("article", "main"))
PROSE = frozenset("blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre table tbody tfoot thead tr".split())
HOLDERS = frozenset(("div", "section", "ul", "ol", "dl", "table"))
LABELS = re.compile(r"\s(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
SPACE = re.compile(r"\s+")


def core_holders(tags: Sequence[re.Match]) -> set[int]:
    """Places in ``tags`` of the elements that are or hold an ``article`` or ``main``."""
    found: set[int] = set()
    opened: list[tuple[str, int]] = []
    where: dict[str, int] = {}
    for i, tag in enumerate(tags):
        name = (tag["name"] or "").lower()
        if not name or name in VOID:
            continue
        if not tag["end"]:
            opened.append((name, i))
            where[name] = where.get(name, 0) + 1
            if name in CORE:
                # Whatever is open holds it; the elements below one found before are known.
                for _, at in reversed(opened):
                    if at in found:
                        break
                    found.add(at)
        elif where.get(name):
            while True:
                last, _ = opened.pop()
                where[last] -= 1
                if last == name:
                    break
    return found


def page_lines(html: str) -> tuple[list[str], list[int]]:
    """The page's text blocks in order, without those marked as beside the text, and where each
    stands: 0 outside any ``article`` or ``main`` element, 1 loose in one, 2 in a paragraph,
    heading or the like in one."""
    lines: list[str] = []
    inside: list[int] = []
    parts: list[str] = []
    skipped, skip_depth, core_depth, at, prose = "", 0, 0, 0, False

    def close() -> None:
        text = SPACE.sub(" ", unescape("".join(parts))).strip()
        if text:
            lines.append(text)
            inside.append(1 + prose if core_depth else 0)
        parts.clear()

    tags = list(TAG.finditer(html))
    holders, articles = core_holders(tags), 0
    for place, tag in enumerate(tags):
        if not skipped:
            parts.append(html[at:tag.start()])
        at = tag.end()
        name, ends = (tag["name"] or "").lower(), tag["end"] == "/"
        if skipped:
            if name == skipped:
                skip_depth += -1 if ends else 1
                skipped = skipped if skip_depth else ""
            elif name in ("article", "main", "body", "html") and ends:
                skipped = ""  # an element left open ends with what holds it
            else:
                continue
            if skipped or name not in ("article", "main"):
                continue
        if name in SPACES:
            parts.append(" ")
        elif name in BLOCKS:
            close()
            prose = name in PROSE and not ends
        if ends:
            core_depth -= name in ("article", "main") and core_depth > 0
        elif name and name not in VOID:
            # Inside an article the id of a heading or other text is a link target, not a kind.
            named = [x for kind, *values in LABELS.findall(tag["rest"] or "") for x in values
                     if x and (kind.lower() != "id" or not core_depth or name in HOLDERS)]
            if place in holders:
                beside = articles and name not in CORE and any(map(OTHERS.search, named))
            else:
                beside = name in ASIDE or name == "header" and not core_depth or name not in ("html", "body") and any(map(NAMED.search, named))
            articles += name == "article"
            if beside:
                close()
                skipped, skip_depth = name, 1
            else:
                core_depth += name in ("article", "main")
    if not skipped:
        parts.append(html[at:])
    close()
    return lines, inside


def shared_places(own: Sequence[int], other: Sequence[int]) -> list[int]:
    """Places of ``own`` in a longest common subsequence of the two."""
    where: dict[int, list[int]] = {}
    for j, value in enumerate(other):
        where.setdefault(value, []).append(j)
    tails: list[int] = []
    nodes: list[tuple] = []
    for i, value in enumerate(own):
        for j in reversed(where.get(value, ())):
            k = bisect_left(tails, j)
            node = (i, nodes[k - 1] if k else None)
            if k == len(tails):
                tails.append(j)
                nodes.append(node)
            else:
                tails[k], nodes[k] = j, node
    found, node = [], nodes[-1] if nodes else None
    while node:
        found.append(node[0])
        node = node[1]
    return found[::-1]


def site_places(own: Sequence[int], inside: Sequence[int], other: Sequence[int]) -> list[int]:
    """Places of the lines that a page shares with its neighbour and that are the site's.

    In an article only loose lines are.  Two articles with a paragraph in common may be versions
    of one text, which tell nothing about the site, and no article consists of the site's lines.
    """
    places = shared_places(own, other)
    if not any(inside):
        return places
    loose = [i for i in places if inside[i] == 1]
    copied = any(inside[i] == 2 for i in places)
    return [] if copied or len(loose) == sum(map(bool, inside)) else loose


def line_hashes(html: Column) -> Column:
    """A hash of each line of the page, and where it stands as in ``page_lines``."""

    @F.arrow_udf("struct<lines array<bigint>, inside array<tinyint>>")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("lines", pa.list_(pa.int64())), ("inside", pa.list_(pa.int8()))])
        for batch in batches:
            pages = [page_lines(h.as_py() or "") for h in batch]
            yield pa.array([{"lines": [xxhash.xxh3_64_intdigest(x) >> 1 for x in lines], "inside": inside} for lines, inside in pages], kind)

    return hashed(html)


def main_text(html: Column, shared: Column) -> Column:
    """The page's text, one block a line.  ``shared`` has the places of lines to leave out.
    Empty for NULL and for pages without text."""

    @F.arrow_udf("string")
    def extracted(pages: pa.Array, shared: pa.Array) -> pa.Array:
        texts = []
        for html, places in zip(pages, shared):
            lines, inside = page_lines(html.as_py() or "")
            drop = set(places.as_py() or ())
            marked = any(inside)
            texts.append("\n".join(x for i, (x, core) in enumerate(zip(lines, inside)) if (core or not marked) and i not in drop))
        return pa.array(texts, pa.string())

    return extracted(html, shared)


def with_neighbours(df: DataFrame, order: str, value: str) -> DataFrame:
    """``df`` with ``before`` and ``after``: ``value`` of the rows next to each in ``order``.

    Sorted in ranges, one a task; the rows at the ends of a range are also sent to the
    ranges beside it, so the result doesn't depend on where the ranges part.
    """
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = stored(df.repartitionByRange(ranges, order).withColumn("_range", F.spark_partition_id()), "ranges")
    held = [r[0] for r in placed.select("_range").distinct().orderBy("_range").collect()]
    beside = [(a, b, up) for low, high in zip(held, held[1:]) for a, b, up in ((low, high, True), (high, low, False))]
    ends = placed.groupBy("_range").agg(F.min(order).alias("low"), F.max(order).alias("high"))
    sent = ends.join(df.sparkSession.createDataFrame(beside, "_range int, _to int, up boolean"), "_range").select(
        "_range", F.when(F.col("up"), F.col("high")).otherwise(F.col("low")).alias(order), "_to")
    guests = placed.join(F.broadcast(sent), ["_range", order]).drop("_range").withColumnRenamed("_to", "_range")
    rows = placed.withColumn("_guest", F.lit(False)).unionByName(guests.withColumn("_guest", F.lit(True)))
    w = Window.partitionBy("_range").orderBy(order)
    return rows.withColumn("before", F.lag(value).over(w)).withColumn("after", F.lead(value).over(w)).where("not _guest").drop("_guest", "_range")


def site_lines(pages: DataFrame) -> DataFrame:
    """``_row, shared``: the places of the site's lines in each page, which it shares with the page
    nearest by URL path on its host."""
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    path = F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    marks = pages.select(F.struct(host.alias("host"), path.alias("path"), F.col("_row")).alias("at"), line_hashes(F.col("html")).alias("own"))
    marks = marks.groupBy("at").agg(F.min("own").alias("own")).withColumn("page", F.struct("at.host", "at.path", "own.lines"))
    near = with_neighbours(marks, "at", "page").where("size(own.lines) > 0 and at.host <> ''")

    @F.arrow_udf("array<int>")
    def shared(host: pa.Array, path: pa.Array, own: pa.Array, inside: pa.Array, before: pa.Array, after: pa.Array) -> pa.Array:
        found = []
        for h, p, lines, core, *beside in zip(*(x.to_pylist() for x in (host, path, own, inside, before, after))):
            same = [x for x in beside if x and x["host"] == h and x["lines"] != lines]  # a copy tells nothing
            alike = lambda x: next((i for i, (a, b) in enumerate(zip(p, x["path"])) if a != b), min(len(p), len(x["path"])))
            found.append(site_places(lines, core, max(same, key=alike)["lines"]) if same else [])
        return pa.array(found, pa.list_(pa.int32()))

    places = shared(F.col("at.host"), F.col("at.path"), F.col("own.lines"), F.col("own.inside"), F.col("before"), F.col("after"))
    return near.select("at._row", places.alias("shared")).where("size(shared) > 0")


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``pages`` (``page_id, url, html``)."""
    rows = pages.select("page_id", "url", "html", F.xxhash64("page_id", "url", "html").alias("_row"))
    # Written first, so that its true size decides how it is joined and pages needn't move.
    found = rows.join(stored(site_lines(rows), "site-lines"), "_row", "left").select("page_id", "url", main_text(F.col("html"), F.col("shared")).alias("text"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_text(read(spark, base_dir, "pages"))
