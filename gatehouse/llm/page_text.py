"""Main text of web pages by differencing each page with its nearest neighbour.

A page is read as lines: the texts of its blocks. Pages of one host are ordered
by URL path and each is paired with the neighbour whose path is most like its
own. The longest common subsequence of their lines is what the site puts on
every page, and is deleted.

Two things a difference cannot tell are decided by the page's own marks. Lines
inside an ``article`` or ``main`` element stay even if the neighbour has them,
since sites publish the same passage twice; and menus, adverts or comments
that differ from page to page go by the element or class they stand in.
"""

from __future__ import annotations

import html as entities
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from urllib.parse import urlsplit

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.columns import slices
from gatehouse.operators.ordering import with_position
from gatehouse.sources.tables import read_table

#: Elements whose content is never text.
_RAW = "script|style|noscript|template|title|svg|iframe|object|textarea"
#: Elements beside the article.
_BESIDE = frozenset("nav footer aside menu dialog select button".split())
#: Class names, ids and roles of such elements; a name may also join several of these words.
_BESIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies disqus footer form header menu nav navbar navigation newsletter notice popup promo related search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that say nothing of their own in such a name, as in ``site-footer`` or ``comment-list``.
_NEUTRAL = frozenset("area bar block bottom box container global inner left links list main page panel primary right secondary section site top wrap wrapper".split())
#: Names of elements whose articles are not the page's own.
_OTHERS = frozenset("comment comments disqus related".split())
#: Names that hide a part of a line too.
_ADS = frozenset("ad ads advert advertisement promo sponsor sponsored".split())
#: Elements that end an open one of the named kinds, up to the element that holds them all.
_ENDS = {
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("tr", "table"))),
    "tr": (("tr",), ("table",)),
}
#: Elements that can stand inside a paragraph without ending it, beside those that do not end a line.
_IN_PARAGRAPH = frozenset("area audio br button canvas embed img input link map meta meter output param picture progress select source track video".split())
#: Elements that do not end a line.
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW})\b[^>]*+>.*?(?:</\1\s*+>|\Z)|<(/?)([a-z][a-z0-9:-]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[a-z/!?][^>]*+(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

_MAIN = re.compile(r"""\brole\s*=\s*["']?main\b""", re.I)

INSIDE, OPEN, BESIDE, HELD = 0, 1, 2, 3


def _names(attributes: str) -> set[str]:
    """The words of the class names, ids and roles that mark an element as beside the article."""
    found: set[str] = set()
    for values in _NAMES.findall(attributes) if attributes else ():
        for name in "".join(values).lower().split():
            words = set(re.split(r"[^a-z]+", name)) - {""}
            if words <= _BESIDE_NAMES | _NEUTRAL:
                found |= words & _BESIDE_NAMES
    return found


def page_lines(html: str | None) -> list[tuple[str, int]]:
    """The non-empty lines of a page in order, each ``INSIDE`` an article, ``BESIDE`` it, or ``OPEN``.

    An article inside a form or an element named like a sidebar is the page's
    own if the page has no other and less text elsewhere. Elements without an end tag end as in HTML.
    """
    lines: list[tuple[str, int]] = []
    parts: list[str] = []
    # Open elements, each with the state around it and whether an article found there may be the page's own.
    stack: list[tuple[str, int, bool]] = []
    state, own = OPEN, True
    # An advert inside a line: its tag, how many of this tag are open in it, and how many elements are around it.
    hidden: tuple[str, int, int] | None = None

    def end_line() -> None:
        if parts:
            if text := " ".join(entities.unescape("".join(parts)).split()):
                lines.append((text, state))
            parts.clear()

    def close(depth: int) -> None:
        """End all elements beyond the first ``depth``."""
        nonlocal state, own, hidden
        if depth < len(stack):
            _, state, own = stack[depth]
            del stack[depth:]
            if hidden and depth < hidden[2]:
                hidden = None

    at, source = 0, html or ""
    for m in _MARKUP.finditer(source):
        if m.start() > at and not hidden:
            parts.append(source[at : m.start()])
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag in _INLINE:
            if hidden and tag == hidden[0]:
                n = hidden[1] + (-1 if m[2] else 1)
                hidden = (tag, n, hidden[2]) if n else None
            elif not hidden and not m[2] and m[4] and not _ADS.isdisjoint(_names(m[4])):
                hidden = (tag, 1, len(stack))
            continue
        end_line()
        if m[2]:
            close(next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), len(stack)))
            continue
        if stack and stack[-1][0] == "p" and tag not in _IN_PARAGRAPH:
            close(len(stack) - 1)
        if tag in _ENDS:
            ended, holders = _ENDS[tag]
            i = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] in ended or stack[i][0] in holders), -1)
            if i >= 0 and stack[i][0] in ended:
                close(i)
        if tag in _VOID or m[4].endswith("/"):
            continue
        stack.append((tag, state, own))
        names = _names(m[4])
        if state != OPEN:
            # The header of an article holds its headline.
            names.discard("header")
        if tag in ("article", "main") or _MAIN.search(m[4]):
            if state == OPEN:
                state = INSIDE
            elif state == BESIDE and own:
                state = HELD
        elif tag in _BESIDE or not _OTHERS.isdisjoint(names):
            state, own = BESIDE, False
        elif state != BESIDE and tag not in ("html", "body") and (tag == "form" or tag == "header" and state == OPEN or names):
            state, own = BESIDE, state == OPEN
    if at < len(source) and not hidden:
        parts.append(source[at:])
    end_line()
    size = Counter[int]()
    for text, s in lines:
        size[s] += len(text)
    held = INSIDE if not size[INSIDE] and size[HELD] > size[OPEN] else BESIDE
    return [(text, held if s == HELD else s) for text, s in lines]


def common_lines(a: Sequence[int], b: Sequence[int]) -> list[int]:
    """Positions in ``a`` of the longest common subsequence with ``b``.

    Copies of a line are numbered and the k-th of ``a`` can only meet the k-th
    of ``b``, so the work grows with the lines and not with their square.
    """
    places: dict[tuple[int, int], int] = {}
    seen: dict[int, int] = defaultdict(int)
    for j, x in enumerate(b):
        places[x, seen[x]] = j
        seen[x] += 1
    seen.clear()
    tops: list[int] = []
    ends: list[int] = []
    back: dict[int, int] = {}
    for i, x in enumerate(a):
        j = places.get((x, seen[x]))
        seen[x] += 1
        if j is None:
            continue
        k = bisect_left(tops, j)
        tops[k : k + 1], ends[k : k + 1] = [j], [i]
        back[i] = ends[k - 1] if k else -1
    out, i = [], ends[-1] if ends else -1
    while i >= 0:
        out.append(i)
        i = back[i]
    return out[::-1]


def _closest(path: str, before: str | None, after: str | None) -> bool:
    """Whether the page before shares at least as long a path beginning as the page after."""

    def shared(other: str | None) -> int:
        return -1 if other is None else next((k for k, (x, y) in enumerate(zip(path, other)) if x != y), min(len(path), len(other)))

    return shared(before) >= shared(after)


def _read_lines(pages: DataFrame) -> DataFrame:
    """``(k, host, path, lines, open)``: hashes of a page's lines and the positions of the open ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for k, url, html in zip(*(c.to_pylist() for c in part.columns)):
                lines = page_lines(html)
                try:
                    at = urlsplit(url or "")
                    host, path = at.netloc.lower(), f"{at.path}?{at.query}"
                except ValueError:
                    host, path = "", url
                hashes = [xxhash.xxh64_intdigest(t.encode("utf-8", "replace")) - (1 << 63) for t, _ in lines]
                inside = any(s == INSIDE for _, s in lines)
                rows.append((k, host, path, hashes, [] if inside else [i for i, (_, s) in enumerate(lines) if s == OPEN]))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["k", "host", "path", "lines", "open"])

    kinds = [pa.int64(), pa.string(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32())]
    return pages.mapInArrow(run, "k long, host string, path string, lines array<long>, open array<int>")


def _site_lines(pages: DataFrame) -> DataFrame:
    """``(k, gone)``: positions of a page's open lines that its nearest neighbour has too; only pages with any."""
    # Copies of a page would delete each other whole, so each counts once; what it loses, all its copies lose.
    first = F.min(F.struct("path", "k")).alias("first")
    copies = _read_lines(pages).groupBy("host", "lines").agg(first, F.collect_set("k").alias("ks"), F.array_distinct(F.flatten(F.collect_set("open"))).alias("open"))
    read = copies.select("host", "lines", "first.path", "first.k", "ks", "open")
    placed = with_position(read, [F.col("host"), F.col("path"), F.col("k")], "place")
    near = placed.select("place", "host", "path", "lines")
    before = near.select((F.col("place") + 1).alias("place"), F.struct("host", "path", "lines").alias("before"))
    after = near.select((F.col("place") - 1).alias("place"), F.struct("host", "path", "lines").alias("after"))
    joined = placed.join(before, "place", "left").join(after, "place", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for ks, host, path, lines, undecided, a, b in zip(*(c.to_pylist() for c in part.columns)):
                a, b = (x if x and x["host"] == host else None for x in (a, b))
                if other := a if _closest(path, a and a["path"], b and b["path"]) else b:
                    if gone := sorted(set(common_lines(lines, other["lines"])) & set(undecided)):
                        rows.append((ks, gone))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.list_(pa.int64()), pa.list_(pa.int32())))], ["ks", "gone"])

    found = joined.select("ks", "host", "path", "lines", "open", "before", "after").mapInArrow(run, "ks array<long>, gone array<int>")
    return found.select(F.explode("ks").alias("k"), "gone")


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page, to every row.

    Lines are joined by one space; character references are decoded. A NULL or
    empty page has an empty text. A page without a URL belongs to the host
    without a name. A page that is alone on its host has nothing to be compared
    with and keeps its open lines. Repeated rows get the same text. A column
    ``text`` of ``pages`` is replaced.
    """
    key = F.xxhash64(url_col, html_col)
    gone = _site_lines(pages.select(key.alias("k"), F.col(url_col).alias("url"), F.col(html_col).alias("html")))
    # Only pages that lose open lines come back here, so the pages themselves seldom move.
    gone = gone.dropDuplicates(["k"]).withColumnsRenamed({"k": "__gone_k", "gone": "__gone"})
    joined = pages.drop("text").withColumn("__k", key).join(gone, F.col("__k") == F.col("__gone_k"), "left")

    @F.arrow_udf("string")
    def text(htmls: pa.Array, dropped: pa.Array) -> pa.Array:
        out = []
        for html, gone in zip(htmls, dropped):
            lines, gone = page_lines(html.as_py()), set(gone.as_py() or ())
            wanted = INSIDE if any(s == INSIDE for _, s in lines) else OPEN
            out.append(" ".join(t for i, (t, s) in enumerate(lines) if s == wanted and (s == INSIDE or i not in gone)))
        return pa.array(out, pa.string())

    return joined.withColumn("text", text(F.col(html_col), F.col("__gone"))).drop("__k", "__gone_k", "__gone")


def page_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every stored web page and its length in characters."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
