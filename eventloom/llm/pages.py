"""Main text of web pages by differencing each page with its nearest neighbour.

Pages of a host are put in order of their URL paths. A page's text lines are aligned with
those of the neighbour whose path is most alike, by longest common subsequence, and the
lines they share are deleted: what a site repeats from page to page is its frame. Markup
narrows this down: elements that are frame by their nature go even where no neighbour
repeats them, and what a page marks as its article stays, since articles also quote the
same licence or passage, and copies of a page share everything.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from html.parser import HTMLParser
from itertools import chain
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..shipping import ship_package
from ..sources.tables import read_table

# Marked: frame by class or id, unless an article is found inside. Hinted: the same, if the page has an article elsewhere.
FRAME, OPEN, ARTICLE, MARKED, HINTED = range(5)
FRAME_TAGS = frozenset(
    "head title nav footer aside form script style noscript template iframe object svg canvas button select "
    "textarea dialog menu".split())
# Class and id words of what a page adds around its article: always frame.
EXTRA_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion comment comments disqus respond "
    "reply replies".split())
# Words that frame often has, but articles too: inside an article, neighbours decide.
HINT_WORDS = frozenset(
    "banner cookie cookies consent gdpr notice alert popup modal overlay sidebar menu nav navbar navigation breadcrumb "
    "breadcrumbs footer share sharing social related recommended newsletter subscribe signup login search pagination "
    "skip hidden".split())
FRAME_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu".split())
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ORDER = "host", "path", "page_id", "url", "html"
SAMPLED = 40  # keys for each range of pages
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())  # end where the next one, or any block, begins


class _Lines(HTMLParser):
    """Collects a page's blocks of text, each with the zone it stands in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[int, str]] = []
        self.text: list[str] = []
        self.frame: list[str] = []  # the open element that is frame, and those of its name within
        self.marked: list[str] = []  # likewise for one that only its class or id marks
        self.marked_from = 0  # its first line
        self.extra = False  # whether its words leave no doubt
        self.marked_articles = 0  # open articles that belong to it
        self.article_seen = False
        self.articles = 0

    def _end_block(self) -> None:
        line = " ".join("".join(self.text).split())
        if line:
            if self.frame:
                zone = FRAME
            elif self.marked:
                zone = MARKED if self.extra else OPEN if self.articles else HINTED
            else:
                zone = ARTICLE if self.articles else OPEN
            self.lines.append((zone, line))
        self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE_TAGS:
            self._end_block()
            if self.frame and self.frame[0] in SELF_CLOSING:
                self.frame = []
            if self.marked and self.marked[0] in SELF_CLOSING:
                self.marked = []
        if tag in VOID_TAGS:
            return
        if self.frame:
            if tag == self.frame[0]:
                self.frame.append(tag)
            return
        attrs = dict(attrs)
        words = re.findall(r"[a-z]+", f"{attrs.get('class') or ''} {attrs.get('id') or ''}".lower())
        extra = not EXTRA_WORDS.isdisjoint(words)
        named = extra or not HINT_WORDS.isdisjoint(words)
        if self._is_frame(tag, attrs):
            self._end_block()
            self.frame = [tag]
        elif tag in ("article", "main"):
            # The page's own article shows that what surrounds it is a wrapper; later ones may be comments or teasers.
            if self.marked and not named and (tag == "main" or not self.article_seen):
                self.lines[self.marked_from:] = [
                    (OPEN if zone in (MARKED, HINTED) else zone, line) for zone, line in self.lines[self.marked_from:]]
                self.marked = []
            if self.marked:
                self.marked_articles += 1
            else:
                self.articles += 1
                self.article_seen = True
        elif self.marked and (self.extra or not extra):
            if tag == self.marked[0]:
                self.marked.append(tag)
        elif named and tag not in ("html", "body"):
            self._end_block()
            self.marked, self.marked_from, self.marked_articles, self.extra = [tag], len(self.lines), 0, extra

    def _is_frame(self, tag: str, attrs: dict[str, str | None]) -> bool:
        """Whether an element is frame by its nature, whatever it holds."""
        if tag in ("html", "body", "article", "main"):
            return False
        return (tag in FRAME_TAGS or tag == "header" and not self.articles or "hidden" in attrs
                or (attrs.get("role") or "").lower() in FRAME_ROLES)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE_TAGS or tag in self.frame[:1] or tag in self.marked[:1]:
            self._end_block()
        if self.frame:
            if tag == self.frame[0]:
                self.frame.pop()
                return
            if tag not in ("article", "main", "body"):
                return
            self.frame = []
        if self.marked:
            if tag == self.marked[0]:
                self.marked.pop()
            elif tag in ("article", "main") and self.marked_articles:
                self.marked_articles -= 1
            elif tag == "body" or tag in ("article", "main") and self.articles:
                self.marked = []
        if not self.marked and tag in ("article", "main"):
            self.articles = max(0, self.articles - 1)

    def handle_data(self, data: str) -> None:
        self.text.append(data)

    def close(self) -> None:
        super().close()
        self._end_block()
        hinted = FRAME if self.article_seen else OPEN
        self.lines = [({MARKED: FRAME, HINTED: hinted}.get(zone, zone), line) for zone, line in self.lines]


UNSEEN = re.compile(r"<(script|style)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)", re.S | re.I)
TAG_START = re.compile(r"<[A-Za-z/!?]")


def page_lines(html: str | None) -> list[tuple[int, str]]:
    """The text blocks of a page in order, white space reduced, each after its zone.

    Scripts, styles and comments go first, and so does a tag that the page's end cuts off: the
    parser would look for the end of each unclosed one again and again.
    """
    html = UNSEEN.sub(lambda m: "<script></script>" if m[1] else "", html or "")
    last = html.rfind(">") + 1
    parser = _Lines()
    parser.feed(html[:last] + TAG_START.split(html[last:], maxsplit=1)[0])
    parser.close()
    return parser.lines


def shared_lines(lines: list[str], other: list[str]) -> set[int]:
    """Positions in ``lines`` that a longest common subsequence with ``other`` holds."""
    start, end = 0, 0
    while start < min(len(lines), len(other)) and lines[start] == other[start]:
        start += 1
    while end < min(len(lines), len(other)) - start and lines[-1 - end] == other[-1 - end]:
        end += 1
    places = defaultdict(list)
    for j in range(len(other) - end - 1, start - 1, -1):
        places[other[j]].append(j)
    # An increasing run of places in the other page is a common subsequence; the longest one is kept.
    tails: list[int] = []
    steps: list[tuple[int, tuple | None]] = []
    for i in range(start, len(lines) - end):
        for j in places.get(lines[i], ()):
            k = bisect_left(tails, j)
            step = (i, steps[k - 1] if k else None)
            tails[k:k + 1], steps[k:k + 1] = [j], [step]
    found = {*range(start), *range(len(lines) - end, len(lines))}
    step = steps[-1] if steps else None
    while step:
        found.add(step[0])
        step = step[1]
    return found


def main_text(lines: list[tuple[int, str]], neighbour: list[tuple[int, str]] | None) -> str:
    """The lines that are not frame, nor shared with the neighbour outside an article.

    A neighbour that repeats every open line is a copy of the page, not a witness of its frame.
    """
    repeated: set[int] = set()
    if neighbour:
        repeated = shared_lines([t for _, t in lines], [t for _, t in neighbour])
        if all(i in repeated for i, (zone, _) in enumerate(lines) if zone != FRAME):
            repeated = set()
    return " ".join(t for i, (zone, t) in enumerate(lines) if zone == ARTICLE or zone == OPEN and i not in repeated)


def _extract(rows: Iterable[dict]) -> Iterator[dict]:
    """Rows come in order of range, host and path; only three pages are held at a time."""
    before = current = None
    for row in chain(rows, [None]):
        after = row and row | {"lines": page_lines(row["html"])}
        if current and not current["beside"]:
            near = [p for p in (before, after) if p and p["host"] is not None
                    and (p["host"], p["range"]) == (current["host"], current["range"])]
            best = max(near, key=lambda p: len(commonprefix([p["path"], current["path"]])), default=None)
            yield {"page_id": current["page_id"], "url": current["url"],
                   "text": main_text(current["lines"], best and best["lines"])}
        before, current = current, after


def with_neighbours(pages: DataFrame) -> DataFrame:
    """``pages`` cut into ranges of their order, each with the pages next to it (``beside``) from the ranges around.

    So a large host is shared out, and results do not depend on where the cuts are. Cuts come
    from a sample of keys of bounded size.
    """
    key = F.struct(*ORDER[:3])
    ranges = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    one_in = pages.count() // (SAMPLED * ranges) + 1
    sample = sorted(pages.filter(F.pmod(F.xxhash64("page_id", "url"), F.lit(one_in)) == 0).select(*ORDER[:3]).collect(),
                    key=lambda r: [(v is not None, v) for v in r])
    cuts = sample[SAMPLED::SAMPLED]
    types = [pages.schema[c].dataType for c in ORDER[:3]]
    before = [F.struct(*(F.lit(v).cast(t).alias(c) for v, t, c in zip(cut, types, ORDER))) <= key for cut in cuts]
    pages = pages.select(reduce(lambda a, b: a + b, (b.cast("int") for b in before), F.lit(0)).alias("range"), *ORDER)
    edges = pages.groupBy("range").agg(F.min(F.struct(*ORDER)).alias("first"), F.max(F.struct(*ORDER)).alias("last"))
    order = Window.orderBy("range")  # two pages for each range
    around = edges.select("range", F.array(F.lag("last").over(order), F.lead("first").over(order)).alias("pages"))
    beside = around.select("range", F.explode("pages").alias("page"))
    return pages.withColumn("beside", F.lit(False)).unionByName(
        beside.filter("page IS NOT NULL").select("range", "page.*", F.lit(True).alias("beside")))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every row of ``pages (page_id, url, html)``.

    Null or empty pages have an empty text. Pages without a host in their URL have no
    neighbour. Other columns are ignored; no rows give no rows.
    """
    ship_package(pages.sparkSession)
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for s in range(0, b.num_rows, 200) for r in b.slice(s, 200).to_pylist())
        held = []
        for row in _extract(rows):
            held.append(row)
            if len(held) == 500:
                yield pa.RecordBatch.from_pylist(held, schema)
                held = []
        yield pa.RecordBatch.from_pylist(held, schema)

    part = lambda group: F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://([^/?#]+)([^?#]*)", group)
    placed = pages.select("page_id", "url", "html", F.nullif(F.lower(part(1)), F.lit("")).alias("host"),
                          F.coalesce(part(2), F.lit("")).alias("path"))
    ordered = with_neighbours(placed).repartition("range").sortWithinPartitions("range", *ORDER)
    return ordered.mapInArrow(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    return extract_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
