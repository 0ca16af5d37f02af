"""Main text of web pages, by comparing each page with its nearest neighbour on the same host.

Paths are sorted within their host, so pages of one template lie side by side. The
text lines of two neighbours are aligned by their longest common subsequence,
and what both share outside a declared article is template text and goes.
Elements that never hold main text (menus, forms, scripts, comments and so on)
are left out first. A declared article is main text even where another page
repeats it, so a syndicated story is kept on every page that carries it.
"""

from __future__ import annotations

import re
from collections.abc import Hashable, Iterator, Sequence
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kg_audit.llm.corpus import read, store

LEFT_OUT = frozenset(
    "nav header footer aside form script style noscript template iframe object svg button select textarea head dialog menu".split()
)
RAW_TEXT = re.compile(r"<(script|style|textarea|noscript|iframe|title)\b[^>]*+(?:>.*?(?:</\1\s*+>|\Z)|\Z)", re.S | re.I)
COMMENT = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)", re.S)
# A quote without a partner is a character like any other, and no attempt is taken back, so time stays in proportion.
TAG = re.compile(r"""<(/?)([a-zA-Z][a-zA-Z0-9-]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>""")
ATTRIBUTE = re.compile(r"""([^\s=>"'/]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
# Whole classes, roles or ids of parts that are no main text; "has-sidebar" tells of a page's layout and is none.
SIDE_PART = re.compile(
    r"(?:(?:site|page|main|post|blog|entry|global|top|bottom|left|right|primary|secondary)[-_])?"
    r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|sidebar|side|footer|header|"
    r"breadcrumbs?|cookies?|notice|consent|popup|modal|newsletter|subscribe|share|social|related|comments?|replies|respond|"
    r"complementary|contentinfo|navigation|search)"
    r"(?:[-_](?:area|bar|block|box|container|form|links|list|menu|posts|section|widget|wrapper))?",
    re.I,
)
UNSEEN = re.compile(r"display\s*:\s*none", re.I)
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
MAIN = frozenset(("article", "main"))
# Opening one of these ends an open paragraph, unless the paragraph lies outside the table cell or object around it.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr li main menu nav ol p pre search section summary table ul".split()
)
PARAGRAPH_EDGE = frozenset("button caption html object table td template th".split())
ITEMS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd")}  # the items that a new one ends

Block = tuple[str, bool]  # text, and whether a declared article holds it


def is_side_part(attributes: str, in_article: bool = False) -> bool:
    """Whether an element's attributes hide it or name it as a part that is no main text.

    In an article, what is named a header is the article's own and stays.
    """
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").strip()
        if name in ("class", "id", "role"):
            found = any(SIDE_PART.fullmatch(v) and not (in_article and v.lower().endswith("header")) for v in value.split())
        elif name == "hidden":
            found = value.lower() != "false"
        else:
            found = name == "aria-hidden" and value.lower() == "true" or name == "style" and bool(UNSEEN.search(value))
        if found:
            return True
    return False


class OpenTags:
    """The elements that are open at a place of a page, with the ones that decide what ends next within easy reach."""

    def __init__(self) -> None:
        self.names: list[str] = []
        self.at: dict[str, list[int]] = {}  # how deep the open elements of a name are
        self.walls: list[int] = []  # elements that a list item's end does not reach through
        self.paragraphs: list[int] = []  # paragraphs, and elements that their end does not reach through

    def open(self, name: str) -> None:
        depth = len(self.names)
        self.names.append(name)
        self.at.setdefault(name, []).append(depth)
        if name not in INLINE and name not in ("address", "div", "p"):
            self.walls.append(depth)
        if name == "p" or name in PARAGRAPH_EDGE:
            self.paragraphs.append(depth)

    def close(self, depth: int) -> None:
        """Ends everything from ``depth`` on."""
        while len(self.names) > depth:
            self.at[self.names.pop()].pop()
        for kept in (self.walls, self.paragraphs):
            while kept and kept[-1] >= depth:
                kept.pop()

    def left_by(self, name: str, closing: bool) -> int:
        """How many elements stay open at a tag; an opening one can end a list item or paragraph without end tag."""
        left = len(self.names)
        if closing:
            return self.at[name][-1] if self.at.get(name) else left
        if name in ITEMS and self.walls and self.names[self.walls[-1]] in ITEMS[name]:
            left = self.walls[-1]
        if name in ENDS_PARAGRAPH:
            inner = next((depth for depth in reversed(self.paragraphs) if depth < left), None)
            if inner is not None and self.names[inner] == "p":
                return inner
        return 0 if name == "body" and self.names[-1:] == ["head"] else left


def nesting(tags: list[re.Match], end: int) -> tuple[list[int], set[int]]:
    """How many elements stay open at each tag, and which tags open an element around the page's longest article."""
    tree, places, depths = OpenTags(), [], []
    outer: dict[int, int] = {}  # the tag of the element around each one
    longest, article = (False, 0), None
    for n, tag in enumerate([*tags, None]):
        name = tag[2].lower() if tag else ""
        depth = tree.left_by(name, bool(tag[1])) if tag else 0
        for i in range(len(places) - 1, depth - 1, -1):
            if tree.names[i] in MAIN:
                size = tree.names[i] == "article", (tag.start() if tag else end) - tags[places[i]].end()
                if size > longest:
                    longest, article = size, places[i]
        tree.close(depth)
        del places[depth:]
        depths.append(depth)
        if tag and not tag[1] and name not in VOID:
            if places:
                outer[n] = places[-1]
            tree.open(name)
            places.append(n)
    around = set()
    while article in outer:
        article = outer[article]
        around.add(article)
    return depths[:-1], around


def text_blocks(html: str | None) -> list[Block]:
    """The visible text blocks of a page, in order, without parts that never hold main text.

    An element around the page's longest article is never left out, whatever its name.
    """
    html = COMMENT.sub("", RAW_TEXT.sub(" ", html or ""))
    blocks: list[Block] = []
    held: list[str] = []
    cut = main = None  # how many elements were open where a left-out part or an article began

    def end_block() -> None:
        if text := " ".join(unescape("".join(held)).split()):
            blocks.append((text, main is not None))
        held.clear()

    at = 0
    tags = list(TAG.finditer(html, 0, html.rfind(">") + 1))
    depths, around = nesting(tags, len(html))
    for n, (tag, depth) in enumerate(zip(tags, depths)):
        if cut is None:
            held.append(html[at : tag.start()])
        at = tag.end()
        closing, name, attributes = tag[1], tag[2].lower(), tag[3]
        if name == "br":
            held.append(" ")
        if name not in INLINE:
            end_block()
        if cut is not None and depth <= cut:
            cut = None
        if main is not None and depth <= main:
            end_block()
            main = None
        if closing or name in VOID:
            continue
        # Inside an article, a header is the article's own.
        side = (name in LEFT_OUT and not (name == "header" and main is not None)) or bool(
            attributes and name not in MAIN | {"html", "body"} and is_side_part(attributes, main is not None)
        )
        if cut is None and side and n not in around:
            end_block()
            cut = depth
        elif main is None and cut is None and name in MAIN:
            main = depth
    if cut is None:
        held.append(html[at:])
    end_block()
    return blocks


def shared_lines(one: Sequence[Hashable], two: Sequence[Hashable]) -> set[int]:
    """Positions in ``one`` of a longest common subsequence with ``two``.

    Equal ends are matched directly. For the rest, one integer per line of
    ``one`` holds a row of the alignment table, a bit per line of ``two``.
    """
    start = 0
    while start < min(len(one), len(two)) and one[start] == two[start]:
        start += 1
    tail = 0
    while tail < min(len(one), len(two)) - start and one[-1 - tail] == two[-1 - tail]:
        tail += 1
    shared = {*range(start), *range(len(one) - tail, len(one))}
    a, b = one[start : len(one) - tail], two[start : len(two) - tail]
    both = {*a} & {*b}
    kept = [start + i for i, line in enumerate(a) if line in both]
    a, b = [one[i] for i in kept], [line for line in b if line in both]
    places: dict[Hashable, int] = {}
    for j, line in enumerate(b):
        places[line] = places.get(line, 0) | 1 << j
    full = (1 << len(b)) - 1
    rows = [full]  # a 0 bit at j: the subsequence grows by one at line j of b
    for line in a:
        match = rows[-1] & places.get(line, 0)
        rows.append((rows[-1] + match | rows[-1] - match) & full)
    i, j = len(a), len(b) - 1
    while i and j >= 0:
        if rows[i] >> j & 1:
            j -= 1
        elif not rows[i - 1] >> j & 1:
            i -= 1
        else:
            i, j = i - 1, j - 1
            shared.add(kept[i])
    return shared


def outline(blocks: list[Block]) -> list[int]:
    """A signed 64-bit hash of every line outside the page's article."""
    return [xxh64_intdigest(text.encode("utf-8", "replace")) - (1 << 63) for text, declared in blocks if not declared]


def main_text(blocks: list[Block], neighbour: list[int]) -> str:
    """The page's blocks without those outside its article that are in the neighbour's ``outline`` too."""
    outside = [i for i, (_, declared) in enumerate(blocks) if not declared]
    left_out = {outside[i] for i in shared_lines(outline(blocks), neighbour)}
    return "\n\n".join(text for i, (text, _) in enumerate(blocks) if i not in left_out)


def _outlines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.drop(columns="html").assign(lines=[outline(text_blocks(html)) for html in batch["html"]])


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        neighbours = ([] if lines is None else lines.tolist() for lines in batch["lines"])
        texts = [main_text(text_blocks(html), lines) for html, lines in zip(batch["html"], neighbours)]
        yield batch[["page_id", "url"]].assign(text=texts).astype({"page_id": "Int64"})


def _first_difference(one: Column, two: Column) -> Column:
    """The place of the first letter in which two different texts differ."""
    return F.array_position(F.zip_with(F.split(one, ""), F.split(two, ""), lambda a, b: a.eqNullSafe(b)), False)


def nearest_outlines(outlines: DataFrame) -> DataFrame:
    """(host, path, lines): for each path, the outline of the path beside it on the host that begins most alike.

    ``outlines (host, path, page_id, lines)`` has a row per page; of pages with one path, that
    with the smallest id stands for it. Paths are stored in sorted ranges; the first and last of
    each range meet those of the ranges beside it, so the result doesn't depend on where ranges end.
    """
    one_each = outlines.groupBy("host", "path").agg(F.min(F.struct("page_id", "lines"))["lines"].alias("lines"))
    ranges = one_each.repartitionByRange("host", "path").withColumn("part", F.spark_partition_id())
    ranges = store(ranges, "page-outlines")
    this = F.struct("host", "path", "lines")
    parts = Window.orderBy("part")  # one row per range
    edges = ranges.groupBy("part").agg(F.min(this).alias("first"), F.max(this).alias("last"))
    edges = edges.select("part", F.lag("last").over(parts).alias("earlier"), F.lead("first").over(parts).alias("later"))
    order = Window.partitionBy("part").orderBy("host", "path")
    beside = ranges.select("part", "host", "path", F.lag(this).over(order).alias("before"), F.lead(this).over(order).alias("after"))
    beside = beside.join(edges, "part")

    def on_host(inside: str, outside: str) -> Column:
        other = F.coalesce(inside, outside)
        return F.when(other["host"] == F.col("host"), other)

    found = beside.select("host", "path", on_host("before", "earlier").alias("before"), on_host("after", "later").alias("after"))
    later_is_nearer = _first_difference(F.col("path"), F.col("after.path")) > _first_difference(F.col("path"), F.col("before.path"))
    nearest = F.when(later_is_nearer, F.col("after")).otherwise(F.coalesce("before", "after"))
    return found.select("host", "path", nearest["lines"].alias("lines"))


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every row of ``pages``.

    Pages are read twice: first for the hashes of their lines, which are small enough to
    be sorted by host and path and handed to the page beside, then for their text. Pages
    with equal URLs are compared with another path, not with each other. A null or empty
    page has an empty text. Pages of a host with a single path keep all their blocks.
    """
    address = F.regexp_replace(F.coalesce("url", F.lit("")), "^[a-zA-Z]+://", "")
    placed = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        "url",
        "html",
        F.lower(F.substring_index(address, "/", 1)).alias("host"),
        F.regexp_replace(address, "^[^/]*", "").alias("path"),
    )
    outlines = placed.select("host", "path", "page_id", "html").mapInPandas(
        _outlines, "host string, path string, page_id long, lines array<long>"
    )
    compared = placed.join(nearest_outlines(outlines), ["host", "path"], "left")
    return compared.select("page_id", "url", "html", "lines").mapInPandas(_extract, "page_id long, url string, text string")


def pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    return extract_text(read(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
