"""Main text of web pages by comparing each page with its neighbours on the site.

Pages of a host are put in order of their URL path, and each is paired with the
pages whose paths are nearest. Text lines are aligned by their longest common
subsequence; lines that a page shares with two others are the site's template
and are deleted. One page alone could be a version of the same text, so where a
host has no third page only short lines go. Pages with equal lines in a row
count as one, so a page is never compared with its own copies.

Markup narrows this down. Text in menus, headers, footers, adverts and the like
goes even if it is unique. Where a page has an article element, that is its main
text. A sentence may well stand in several articles, so a shared line goes from
an article only if it is short and the other pages have it outside theirs.

Pages are dealt into short runs of that order. A run also gets the page before
and after it, so every page meets its true neighbours in one shuffle.
"""

from __future__ import annotations

import html as html_entities
import re
from bisect import bisect_right
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

RUN_PAGES, MOST_RUNS = 24, 50_000
SHORT_LINE_WORDS = 10
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|head|title|iframe|object|select)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>|[^>]*(?:>|\Z))", re.S | re.I)
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
             "small span strike strong sub sup time tt u var wbr br".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BESIDE = set("nav footer aside form button menu dialog".split())
#: Class names and ids of what isn't main text. "has-sidebar" and the like describe what is around them.
WITHIN_NAME = r"(?:^|\s)(?!(?:has|no|with|without)[_-])(?:\S*[_-])?(?:%s)(?:$|[\s_-])"
BESIDE_NAMES = re.compile(WITHIN_NAME % (
    r"ads?|advert\w*|banner|breadcrumbs?|cookies?|footer|header|masthead|menu|nav\w*|newsletter|notice|popup|promo\w*|related|"
    r"share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget"), re.I)
HEADER_NAMES = re.compile(WITHIN_NAME % "header", re.I)
COMMENT_NAMES = re.compile(WITHIN_NAME % "comments?|disqus|replies|respond", re.I)
NAMED = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
ARTICLE, OPEN, ASIDE = 2, 1, 0


def beside_by_name(names: list[str], in_article: bool) -> bool:
    """Whether an element's class, id or role says that it isn't main text; an article may have a header."""
    return any(BESIDE_NAMES.search(n) and not (in_article and HEADER_NAMES.search(n)) for n in names)


def text_lines(page: str) -> tuple[list[str], list[int]]:
    """The text of each block of a page, and whether it lies in an article, aside or in the open.

    Character references are decoded and white space becomes single spaces.
    Elements left open end with the element around them. An element that only
    its name puts aside counts as open if it holds an article or, on a page
    without one, most of the text.
    """
    lines, places, within, words = [], [], [], []
    stack: list[tuple[str, int, tuple[int, ...]]] = []  # open block elements, with the place of the text around them
    place, doubted, named_aside, opened = OPEN, (), 0, set()

    def end_line() -> None:
        line = " ".join("".join(words).split())
        words.clear()
        if line:
            lines.append(line)
            places.append(place)
            within.append(doubted)

    at = 0
    for tag in MARKUP.finditer(page):
        if at < tag.start():
            words.append(html_entities.unescape(page[at:tag.start()]))
        at = tag.end()
        name = (tag[3] or "").lower()
        if name == "br":
            words.append(" ")
        names = ["".join(n) for n in NAMED.findall(tag[4])] if tag[4] and not tag[2] and name not in ("body", "html") else []
        article = name in ("article", "main")
        beside = (name in BESIDE or name == "header" and place != ARTICLE
                  or bool(names) and any(COMMENT_NAMES.search(n) for n in names))
        doubtful = bool(names) and not beside and not article and beside_by_name(names, place == ARTICLE)
        if (not name or name in VOID and name != "hr"
                or name in INLINE and not beside and not doubtful and not any(n == name for n, _, _ in stack)):
            if not tag[3] and tag[1]:
                end_line()
            continue
        end_line()
        if tag[2]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == name:
                    _, place, doubted = stack[i]
                    del stack[i:]
                    break
        elif name not in VOID and name not in ("p", "li") or beside or doubtful:
            stack.append((name, place, doubted))
            if beside or place == ASIDE:
                place = ASIDE
            elif article:
                place = ARTICLE
                opened.update(doubted)
            elif doubtful:
                named_aside += 1
                doubted += (named_aside,)
    words.append(html_entities.unescape(page[at:]))
    end_line()
    if ARTICLE not in places:
        held: dict[int, int] = {}
        for line, around in zip(lines, within):
            for element in around:
                held[element] = held.get(element, 0) + len(line)
        opened.update(e for e, size in held.items() if 2 * size > sum(map(len, lines)))
    return lines, [place if opened.issuperset(around) else ASIDE for place, around in zip(places, within)]


def common_lines(a: list[str], b: list[str]) -> list[int]:
    """Positions in ``a`` of a longest common subsequence of both.

    The table of the alignment is kept as one row of bits for each line of
    ``b``; long pages are halved, so memory stays bounded.
    """
    same = 0
    while same < min(len(a), len(b)) and a[same] == b[same]:
        same += 1
    found, a, b = list(range(same)), a[same:], b[same:]
    shared = set(a) & set(b)
    place = [i for i, line in enumerate(a) if line in shared]
    a, b = [a[i] for i in place], [line for line in b if line in shared]
    if not a or not b:
        return found
    if len(a) * len(b) > 1 << 28 and len(a) > 1:
        middle = len(a) // 2
        ahead = _lengths(a[:middle], b)
        behind = _lengths(a[middle:][::-1], b[::-1])[::-1]
        cut = int((ahead + behind).argmax())
        inner = common_lines(a[:middle], b[:cut]) + [middle + i for i in common_lines(a[middle:], b[cut:])]
    else:
        rows, inner, i = _rows(a, b), [], len(a) - 1
        for j in range(len(b) - 1, -1, -1):
            # A cleared bit i in row j: the alignment with b[:j + 1] grows at a[i].
            while i >= 0 and rows[j + 1] >> i & 1:
                i -= 1
            if i >= 0 and rows[j] >> i & 1:
                inner.append(i)
                i -= 1
        inner.reverse()
    return found + [same + place[i] for i in inner]


def _rows(a: list[str], b: list[str]) -> list[int]:
    """After each line of ``b``, a cleared bit wherever the common length grows along ``a``."""
    full, at = (1 << len(a)) - 1, {}
    for i, line in enumerate(a):
        at[line] = at.get(line, 0) | 1 << i
    rows = [full]
    for line in b:
        row, hits = rows[-1], rows[-1] & at.get(line, 0)
        rows.append((row + hits | row - hits) & full)
    return rows


def _lengths(a: list[str], b: list[str]) -> np.ndarray:
    """The common length of ``a`` with each beginning of ``b``, the empty one first."""
    full, at = (1 << len(a)) - 1, {}
    for i, line in enumerate(a):
        at[line] = at.get(line, 0) | 1 << i
    row, lengths = full, [0]
    for line in b:
        hits = row & at.get(line, 0)
        row = (row + hits | row - hits) & full
        lengths.append(len(a) - row.bit_count())
    return np.array(lengths)


def template(lines: list[str], others: list[list[str]]) -> set[int]:
    """Positions of the lines that the nearest page and the next one share, or the only other one if they are short."""
    if not others:
        return set()
    shared = set(common_lines(lines, others[0]))
    if len(others) > 1:
        return shared & set(common_lines(lines, others[1]))
    return {i for i in shared if short(lines[i])}


def short(line: str) -> bool:
    return line.count(" ") < SHORT_LINE_WORDS


def main_text(lines: list[str], places: list[int], others: list[tuple[list[str], list[int]]]) -> str:
    """The lines of a page that are its own text, one a line.

    ``others`` has the lines and places of other pages, the nearest first.
    """
    shared = template(lines, [other for other, _ in others])
    if ARTICLE not in places:
        return "\n".join(line for i, line in enumerate(lines) if places[i] == OPEN and i not in shared)
    told = {line for other in others for line, place in zip(*other) if place == ARTICLE}
    return "\n".join(line for i, line in enumerate(lines) if places[i] == ARTICLE
                     and (i not in shared or line in told or not short(line)))


def _runs(cuts: list[tuple[str, str]]):
    """The run of a page's place in the order, and the runs beside it that need it too."""
    last, first = [c[0] for c in cuts], [c[1] for c in cuts]

    @F.pandas_udf(ArrayType(IntegerType()))
    def runs(order):
        import pandas as pd

        def of(key: str) -> list[int]:
            run = bisect_right(first, key)
            return [run] + [run - 1] * (run > 0 and first[run - 1] == key) + [run + 1] * (run < len(last) and last[run] == key)
        return pd.Series(list(map(of, order)))

    return runs


@dataclass
class Version:
    """Pages of a host with equal lines, one after the other in the order of paths."""

    site: tuple[int, str]
    path: str
    lines: list[str]
    places: list[int]
    pages: list[tuple[int | None, str | None]] = field(default_factory=list)


def _versions(batches: Iterator[pa.RecordBatch]) -> Iterator[Version]:
    """The rows of sorted batches; only those that are a run's own are listed in ``pages``."""
    version = None
    for batch in batches:
        for row in batch.to_pylist():
            lines, places = text_lines(row["html"] or "")
            site = row["run"], row["host"]
            if version is None or version.site != site or version.lines != lines or version.places != places:
                if version:
                    yield version
                version = Version(site, row["path"], lines, places)
            if row["own"]:
                version.pages.append((row["page_id"], row["url"]))
    if version:
        yield version


def _nearest(version: Version, others: list[Version]) -> list[tuple[list[str], list[int]]]:
    """The lines and places of the two pages on the host whose paths share the longest beginning."""
    beside = [o for o in others if o is not version and o.site == version.site and o.lines != version.lines]
    return [(o.lines, o.places) for o in sorted(beside, key=lambda o: -len(commonprefix([o.path, version.path])))[:2]]


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    around: deque[Version | None] = deque([None] * 5, 5)
    out: list[tuple] = []

    def batch():
        columns = list(zip(*out)) or [[]] * 3
        out.clear()
        return pa.record_batch([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()),
                                pa.array(columns[2], pa.string())], names=["page_id", "url", "text"])

    for version in chain(_versions(batches), [None, None]):
        around.append(version)
        middle = around[2]
        if middle and middle.pages:
            text = main_text(middle.lines, middle.places, _nearest(middle, [v for v in around if v]))
            for page_id, url in middle.pages:
                out.append((page_id, url, text))
                if len(out) >= 500:
                    yield batch()
    yield batch()


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``page_id, url, html``.

    ``text`` has one line a block, in page order; it is empty for a null or
    empty html and for pages without text of their own. Pages without a URL
    are compared with each other. Repeated rows each give their own.
    """
    address = F.coalesce("url", F.lit(""))
    parts = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?(?://)?([^/?#]*)([^?#]*)"
    pages = pages.select("page_id", "url", "html", F.lower(F.regexp_extract(address, parts, 1)).alias("host"),
                         F.regexp_extract(address, parts, 2).alias("path"))
    order = F.concat_ws("\0", "host", "path", F.lpad(F.coalesce(F.col("page_id").cast("string"), F.lit("")), 20, "0"),
                        F.hex(F.xxhash64("url")))
    every = max(RUN_PAGES, pages.count() // MOST_RUNS)

    def cut(batches):
        before = None
        for batch in batches:
            found = []
            for key, chosen in zip(batch["order"].to_pylist(), batch["chosen"].to_pylist()):
                if chosen and before is not None and before != key:
                    found.append((before, key))
                before = key
            yield pa.record_batch({"last": pa.array([f[0] for f in found], pa.string()),
                                   "first": pa.array([f[1] for f in found], pa.string())})

    keys = pages.select(order.alias("order")).withColumn("chosen", F.pmod(F.xxhash64("order"), F.lit(every)) == 0)
    cuts = (keys.repartitionByRange("order").sortWithinPartitions("order")
            .mapInArrow(cut, "last STRING, first STRING").collect())  # about MOST_RUNS rows at most
    runs = _runs(sorted(tuple(c) for c in cuts))
    dealt = (pages.withColumn("order", order).withColumn("runs", runs("order"))
             .select("*", F.posexplode("runs").alias("beside", "run"))
             .select("page_id", "url", "html", "host", "path", "run", "order", (F.col("beside") == 0).alias("own")))
    return (dealt.repartition("run").sortWithinPartitions("run", "order").drop("order")
            .mapInArrow(_extract, "page_id BIGINT, url STRING, text STRING"))
