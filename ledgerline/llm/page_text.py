"""Main text of web pages, by comparing each page with its nearest neighbour.

Pages are ordered by host and URL path, so that pages of one section lie side by side, and each is
compared with the neighbour that shares the longer start of its path. The longest common subsequence
of their text lines is what the two share. A neighbour that has nearly the whole page is a copy and
says nothing; the one on the other side is taken then. Over a host, these comparisons show what the site puts around its pages: lines that many
pages share, and elements (paths of tags and classes) whose lines are shared nearly always, so that the
others go too. They are deleted from all pages of the host.

Markup helps where neighbours say nothing, because adverts and reader comments differ from page to
page: menus, page headers and footers, sidebars, notices, adverts, forms and reader comments go, and in a
marked article only those elements are deleted, not single lines that other pages have too. If a page marks
an article, text outside it goes.

Comparisons work on digests of lines. Pages are dealt to tasks by ranges of (host, path), so a host
with very many pages is spread over many tasks. Each range also gets the last page before it and the
first page after it to compare with, so texts don't depend on where ranges end. What is learned of a
host is short: only lines and elements on a tenth of its pages or more.

Defined results: null or empty html gives an empty text; null and unparsable URLs sort as
text; repeated rows keep their rows, and an empty table gives an empty result; extra
columns are not carried.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterator, Sequence
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import read, stored

FRAME, FORM, OPEN, ARTICLE = range(4)

VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
FRAME_TAGS = frozenset("""head title script style template noscript iframe object svg canvas nav footer
    aside button select textarea menu dialog""".split())
BLOCK_TAGS = frozenset("""html body div section article main header footer nav aside form h1 h2 h3 h4 h5 h6 p
    ul ol li dl dt dd table caption thead tbody tfoot tr td th blockquote pre figure figcaption address hr
    details summary fieldset""".split())
#: Words of a class or id that name a part of the site and not of the article.
FRAME_WORDS = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner
    sidebar comment comments disqus cookie cookies consent notice popup modal newsletter subscribe share sharing
    social related breadcrumb breadcrumbs menu nav navbar navigation footer masthead widget""".split())
#: Words that say nothing by themselves. A name with any other word, such as share-price, is the article's own.
PLAIN_WORDS = frozenset("""area bar block box bottom button buttons center column container content count form group
    header icon icons inner item items js left link links list main outer page panel post posts primary right row
    secondary section site slot small text thread title top unit wrap wrapper""".split())
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: A neighbour is a copy if no more than this share of a page's text is not in it.
COPY_SHARE = 0.1
#: Share of a host's pages on which a line or element is shared to count as the site's.
COMMON_SHARE = 0.1
#: An element is the site's if this share of its lines is shared, on a host with so many pages compared.
FRAME_SHARE, LEAST_PAGES = 0.9, 5
_BLANKS = re.compile(r"\s+")


def names_frame(names: str) -> bool:
    """Whether one of the names in a class or id attribute stands for a part of the site."""
    words = [{word.lower() for word in _WORDS.findall(name)} for name in names.split()]
    return any(found & FRAME_WORDS and found <= FRAME_WORDS | PLAIN_WORDS for found in words)


class _Lines(HTMLParser):
    """Collects the text blocks of a page with what markup says about them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        #: Tag, zone and path of the open elements.
        self.open: list[tuple[str, int, str]] = []
        self.counts: Counter = Counter()
        self.parts: list[str] = []
        self.kind, self.path = OPEN, ""
        self.lines: list[tuple[str, int, str]] = []

    def _zone(self) -> int:
        return self.open[-1][1] if self.open else OPEN

    def _end_block(self) -> None:
        if self.parts and (line := _BLANKS.sub(" ", "".join(self.parts)).strip()):
            self.lines.append((line, self.kind, self.path))
        self.parts = []

    def _close(self, tag: str) -> None:
        while self.open:
            closed = self.open.pop()[0]
            self.counts[closed] -= 1
            if closed == tag:
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            if self.counts["p"]:
                self._close("p")
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID_TAGS:
            return
        zone = self._zone()
        named = any(v and k in ("class", "id") and names_frame(v) for k, v in attrs)
        if tag in FRAME_TAGS or (tag == "header" and zone != ARTICLE) or (named and tag not in ("html", "body")):
            zone = FRAME
        elif tag in ("article", "main") and zone in (OPEN, FORM):
            zone = ARTICLE
        elif tag == "form":
            zone = min(zone, FORM)
        path = self.open[-1][2] if self.open else ""
        if tag in BLOCK_TAGS:
            path += f"/{tag}.{' '.join(v for k, v in attrs if k == 'class' and v)}"
        self.open.append((tag, zone, path))
        self.counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        if self.counts[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if (zone := self._zone()) != FRAME:
            self.kind, self.path = zone, self.open[-1][2] if self.open else ""
            self.parts.append(data)


def page_lines(html: str | None) -> list[tuple[str, int, str]]:
    """Text blocks outside the site's marked frame, white space made single: text, zone, path of elements."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser._end_block()
    sizes = Counter()
    for line, kind, _ in parser.lines:
        sizes[kind] += len(line)
    # A form around most of a page is how some web frameworks write every page.
    lowest = FORM if sizes[FORM] > sizes[OPEN] + sizes[ARTICLE] else OPEN
    return [(line, max(kind, OPEN), path) for line, kind, path in parser.lines if kind >= lowest]


def shared_lines(own: Sequence[Hashable], other: Sequence[Hashable]) -> set[int]:
    """Positions in `own` of a longest common subsequence with `other`.

    A row of the usual table of lengths is kept as the bits of one number: a bit is 0 where the
    length goes up. So a line can pair with any of its copies, and many copies cost no more.
    """
    places: defaultdict[Hashable, int] = defaultdict(int)
    for at, line in enumerate(other):
        places[line] |= 1 << at
    shared = [at for at, line in enumerate(own) if line in places]
    full = (1 << len(other)) - 1
    rows = [full]
    for at in shared:
        row = rows[-1]
        paired = row & places[own[at]]
        rows.append((row + paired | row - paired) & full)
    chosen, end = set(), len(other)
    for k in range(len(shared), 0, -1):
        # Up to the last place where the length goes up; if it doesn't without this line, the line is chosen.
        end = (~rows[k] & (1 << end) - 1).bit_length()
        if end and rows[k - 1] >> end - 1 & 1:
            chosen.add(shared[k - 1])
            end -= 1
    return chosen


def digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(errors="replace"), digest_size=8).digest(), signed=True)


def line_digests(pages: pd.Series) -> pd.DataFrame:
    """Digests of the lines of each page and of their paths, and the lengths of the lines."""
    found = [page_lines(html) for html in pages]
    return pd.DataFrame({"lines": [[digest(line) for line, *_ in lines] for lines in found],
                         "paths": [[digest(path) for *_, path in lines] for lines in found],
                         "sizes": [[len(line) for line, *_ in lines] for lines in found]})


def article(pages: pd.Series, frame_lines: pd.Series, frame_paths: pd.Series) -> pd.Series:
    """The lines of each page that aren't its site's."""
    texts = []
    for html, lines, paths in zip(pages, frame_lines, frame_paths, strict=True):
        lines, paths = (set(() if known is None else known) for known in (lines, paths))
        own = [row for row in page_lines(html) if not paths or digest(row[2]) not in paths]
        wanted = max((kind for _, kind, _ in own), default=OPEN)
        texts.append("\n\n".join(line for line, kind, _ in own if kind == wanted and (
            kind == ARTICLE or digest(line) not in lines)))
    return pd.Series(texts, dtype=object)


def _path_in_common(page: tuple, other: tuple | None) -> int:
    """Characters that two paths of one host begin with alike; -1 on different hosts."""
    return -1 if other is None or other[0] != page[0] else len(os.path.commonprefix([page[1], other[1]]))


def _evidence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Streams pages in order, holding each back until its follower is known, and counts what they share.

    Rows: `host`, `what` (page, line or path), its `digest`, the number of pages (for paths: of lines), and
    of those `shared`. Pages of other ranges are only compared with.
    """
    before = held = None

    def compared(following: tuple | None, counts: Counter) -> None:
        host, _, lines, paths, sizes, _ = held
        beside = sorted((before, following), key=lambda page: -_path_in_common(held, page))
        for nearest in beside:
            if _path_in_common(held, nearest) < 0:
                return
            alike = shared_lines(lines, nearest[2])
            if sum(sizes) - sum(sizes[at] for at in alike) > COPY_SHARE * sum(sizes):
                break
        else:
            return
        counts[host, "page", 0, 0] += 1
        for line in {lines[at] for at in alike}:
            counts[host, "line", line, 1] += 1
        for at, path in enumerate(paths):
            counts[host, "path", path, int(at in alike)] += 1

    def rows(counts: Counter) -> pd.DataFrame:
        return pd.DataFrame([(*key[:3], n, n * key[3]) for key, n in counts.items()],
                            columns=["host", "what", "digest", "number", "shared"])

    for batch in batches:
        counts = Counter()
        for host, path, lines, paths, sizes, own in batch.itertuples(index=False, name=None):
            page = (host, path, *(known.tolist() for known in (lines, paths, sizes)), own)
            if held is not None and held[5]:
                compared(page, counts)
            before, held = held, page
        yield rows(counts)
    counts = Counter()
    if held is not None and held[5]:
        compared(None, counts)
    yield rows(counts)


def _in_ranges(pages: DataFrame) -> DataFrame:
    """Pages in order of `place`, dealt to tasks by ranges of it. The pages next to a range are
    in it too, with `own` false."""
    count = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = stored(pages.repartitionByRange(count, "place").withColumn("part", F.spark_partition_id()), "page-lines")
    row = F.struct("place", "found")
    ends = dealt.groupBy("part").agg(F.min(row).alias("first"), F.max(row).alias("last"))
    # One row a range: the range before and after each, leaving out empty ones.
    order = Window.orderBy("part")
    around = ends.select("*", F.lag("part").over(order).alias("before"), F.lead("part").over(order).alias("after"))
    beside = around.select(F.explode(F.array(
        F.struct(F.col("before").alias("part"), F.col("first").alias("row")),
        F.struct(F.col("after").alias("part"), F.col("last").alias("row")))).alias("end")).where(
        "end.part is not null").select("end.row.*", "end.part", F.lit(False).alias("own"))
    return (dealt.withColumn("own", F.lit(True)).unionByName(beside)
            .repartitionById(count, "part").sortWithinPartitions("place", "own"))


def site_frames(pages: DataFrame) -> DataFrame:
    """`host`, and the digests of `frame_lines` and `frame_paths` that its pages share; `pages` have `place` and `html`."""
    digests = F.pandas_udf(line_digests, "struct<lines: array<long>, paths: array<long>, sizes: array<long>>")
    # Finding the ranges reads the rows twice, so pages are parsed before.
    ordered = _in_ranges(stored(pages.select("place", digests("html").alias("found")), "line-digests"))
    counted = stored(ordered.select("place.host", "place.path", "found.*", "own").mapInPandas(
        _evidence, "host string, what string, digest long, number long, shared long").groupBy("host", "what", "digest").agg(
        F.sum("number").alias("number"), F.sum("shared").alias("shared")), "shared-lines")
    compared = counted.where("what = 'page'").select("host", F.col("number").alias("pages"))
    known = counted.where("what <> 'page'").join(compared, "host").where(F.col("shared") >= COMMON_SHARE * F.col("pages"))
    always = (F.col("what") == "path") & (F.col("shared") >= FRAME_SHARE * F.col("number")) & (F.col("pages") >= LEAST_PAGES)
    return known.groupBy("host").agg(
        F.collect_list(F.when(F.col("what") == "line", F.col("digest"))).alias("frame_lines"),
        F.collect_list(F.when(always, F.col("digest"))).alias("frame_paths"))


def main_text(pages: DataFrame) -> DataFrame:
    """`page_id`, `url`, `text`, `n_chars` of every page."""
    address = F.regexp_replace(F.coalesce("url", F.lit("")), "^[A-Za-z][A-Za-z0-9+.-]*://|[?#].*$", "")
    host = F.substring_index(address, "/", 1).alias("host")
    placed = pages.select(F.struct(
        host, F.regexp_replace(address, "^[^/]*", "").alias("path"),
        F.col("page_id").cast("string").alias("page_id"), F.xxhash64("url", "html").alias("content")).alias("place"), "html")
    texts = pages.select("page_id", "url", "html", host).join(site_frames(placed), "host", "left").select(
        "page_id", "url", F.pandas_udf(article, "string")("html", "frame_lines", "frame_paths").alias("text"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_text(read(spark, data_dir, "pages").select("page_id", "url", "html"))
