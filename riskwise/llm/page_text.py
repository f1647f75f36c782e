"""Main text of web pages, by the difference to the page with the nearest URL.

Pages are put in order of host and path, where neighbours share most of their
template.  The text lines of each page and its neighbour are aligned by their
longest common subsequence, and lines that both have are deleted.  An article
with more text than is left around it is the main text, and gets its deleted
lines back: near URLs may show copies of one, or end in the same licence.
Otherwise the lines left are the main text.  Marked-up menus, adverts and the
like go in any case.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskwise.llm.common import small_batches, written

#: Elements whose text is never part of an article.
ASIDE = set("head title nav footer aside form script style noscript template iframe svg button select textarea "
            "dialog menu object canvas".split())
#: Names in class, id or role that mark such text, alone or with words that only say where or how it stands.
MARKS = set("ad ads advert advertisement sponsored banner cookie cookies consent notice alert menu nav navbar navigation "
            "breadcrumb breadcrumbs header footer sidebar comment comments disqus related share social newsletter "
            "subscribe popup modal promo contentinfo complementary search".split())
PLACES = set("site page main global top bottom left right inner outer wrap wrapper container box bar area section block "
             "widget widgets list links link button buttons icons slot unit panel item items row text message policy gdpr "
             "user reader".split())
#: Marks that hold for an article as well: a comment or an advert may be one.
ARTICLE_MARKS = set("ad ads advert advertisement sponsored promo comment comments".split())
BLOCKS = set("address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer "
             "form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead "
             "tr ul".split())
EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
#: What may stand in a head; anything else ends it.
IN_HEAD = set("base link meta title script style noscript template".split())
_CELLS, _ROWS = {"td", "th", "caption", "colgroup"}, {"td", "th", "caption", "colgroup", "tr"}
_SECTIONS = _ROWS | {"thead", "tbody", "tfoot"}
_RUBY = {"rb", "rp", "rt", "rtc"}
_ITEM_EDGES = (BLOCKS | ASIDE) - {"address", "div", "p"}
#: Per start tag, the open elements that it ends where their end tag is left out, and those beyond which it ends none.
IMPLIED_ENDS = {
    "li": ({"li"}, _ITEM_EDGES), "dt": ({"dt", "dd"}, _ITEM_EDGES), "dd": ({"dt", "dd"}, _ITEM_EDGES),
    "td": (_CELLS, {"table"}), "th": (_CELLS, {"table"}), "tr": (_ROWS, {"table"}),
    "thead": (_SECTIONS, {"table"}), "tbody": (_SECTIONS, {"table"}), "tfoot": (_SECTIONS, {"table"}),
    "option": ({"option"}, {"select", "datalist"}), "optgroup": ({"option", "optgroup"}, {"select"}),
    **{tag: (_RUBY, {"ruby"}) for tag in _RUBY}, "body": ({"head"}, set()),
}
ENDS_PARAGRAPH = BLOCKS - _SECTIONS - {"body", "html"} | {"dialog", "dir", "hgroup", "menu", "search"}
_PARAGRAPH_EDGES = {"table", "td", "th", "caption", "button", "object", "template"}
_WORDS = re.compile(r"[a-z0-9]+")


def _marked(names: str, tag: str, article: bool) -> bool:
    """Whether one of an element's names marks it as no part of the text.

    Every word of the name must be a mark or a place, so that neither
    ``entry-header`` nor ``search-algorithms`` is one.
    """
    if tag in ("article", "main"):
        return not ARTICLE_MARKS.isdisjoint(names.split())
    marks = MARKS - {"header"} if article else MARKS
    return any(words <= MARKS | PLACES and words & marks for words in (set(_WORDS.findall(n)) for n in names.split()))


class _Lines(HTMLParser):
    """Collects ``(text, in_article)`` per block, without marked boilerplate."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, bool]] = []
        self.text: list[str] = []
        self.open: list[tuple[str, bool, bool]] = [("", False, False)]

    def end_block(self) -> None:
        line = " ".join("".join(self.text).split())
        if line:
            self.lines.append((line, self.open[-1][2]))
        self.text = []

    def end_implied(self, ended: set[str], edges: set[str]) -> None:
        """End the outermost open element of ``ended`` that no element of ``edges`` holds apart."""
        outer = None
        for at in range(len(self.open) - 1, 0, -1):
            name = self.open[at][0]
            if name in ended:
                outer = at
            elif name in edges:
                break
        if outer:
            self.end_block()
            del self.open[outer:]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.open[-1][0] == "head" and tag not in IN_HEAD:
            self.open.pop()
        if tag in ENDS_PARAGRAPH:
            self.end_implied({"p"}, _PARAGRAPH_EDGES)
        if tag in IMPLIED_ENDS:
            self.end_implied(*IMPLIED_ENDS[tag])
        if tag in BLOCKS:
            self.end_block()
        elif tag == "br":
            self.text.append(" ")
        if tag in EMPTY:
            return
        _, hidden, article = self.open[-1]
        if not hidden:
            names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
            hidden = (tag in ASIDE or (tag == "header" and not article) or any(k == "hidden" for k, _ in attrs)
                      or tag not in ("html", "body") and _marked(names, tag, article))
        self.open.append((tag, hidden, article or tag in ("article", "main")))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in EMPTY:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                break
            if self.open[at][0] in BLOCKS and tag not in BLOCKS | ASIDE:
                break

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self.open.pop()
        if not self.open[-1][1]:
            self.text.append(data)


def _blocks(html: str | None) -> list[tuple[str, bool]]:
    """Text blocks of a page in order, each with whether it stands in an article."""
    page = _Lines()
    page.feed(html or "")
    page.close()
    page.end_block()
    return page.lines


def line_names(lines: list[tuple[str, bool]]) -> np.ndarray:
    """A 64-bit name for the text of each line, so that pages are compared without moving their texts."""
    return pd.util.hash_array(np.array([x for x, _ in lines], object), categorize=False).view(np.int64)


def text_lines(html: str | None, near: np.ndarray | None = None) -> list[tuple[str, bool]]:
    """Text blocks of a page in order, each with whether an article holds it.

    Lines that the neighbouring page has too, by its line names ``near``, are
    deleted.  Articles with less text than is left of the rest of the page are
    teasers beside the main text and count as none; others get their deleted
    lines back.  Where the neighbour has every line, nothing tells the template
    from the text, and no line is deleted.
    """
    lines = _blocks(html)
    gone = set() if near is None else shared_lines(line_names(lines).tolist(), near.tolist())
    if len(gone) == len(lines):
        gone = set()
    inside = sum(len(x) if article else -len(x) for i, (x, article) in enumerate(lines) if article or i not in gone) > 0
    return [(x, article and inside) for i, (x, article) in enumerate(lines) if i not in gone or article and inside]


#: Bits that aligning two pages may keep; longer ones are aligned in halves.
ALIGNED_BITS = 1 << 27


def _bits(places: Iterable[int]) -> int:
    return sum(1 << i for i in places)


def _states(one: list, two: list) -> Iterator[int]:
    """After each line of ``two``: bit i is 0 where line i of ``one`` makes the common subsequence longer."""
    full, places = (1 << len(one)) - 1, {}
    for i, line in enumerate(one):
        places.setdefault(line, []).append(i)
    # a line's bits are as long as the page, so only those of frequent lines are kept
    frequent = {line: _bits(at) for line, at in places.items() if len(at) > 64}
    state = full
    yield state
    for line in two:
        met = state & (frequent.get(line) or _bits(places.get(line, ())))
        state = (state + met | state - met) & full
        yield state


def _common(one: list, two: list) -> np.ndarray:
    """Lengths of the longest common subsequences of every start of ``one`` with ``two``."""
    last = deque(_states(one, two), maxlen=1)[0]
    bits = np.unpackbits(np.frombuffer(last.to_bytes(len(one) // 8 + 1, "little"), np.uint8), bitorder="little")
    return np.append(0, np.cumsum(1 - bits[:len(one)].astype(np.int64)))


def shared_lines(one: list, two: list) -> set[int]:
    """Places in ``one`` that the longest common subsequence with ``two`` aligns."""
    if len(two) > 1 and len(one) * len(two) > ALIGNED_BITS:
        half = len(two) // 2
        cut = int(np.argmax(_common(one, two[:half]) + _common(one[::-1], two[half:][::-1])[::-1]))
        return shared_lines(one[:cut], two[:half]) | {cut + i for i in shared_lines(one[cut:], two[half:])}
    rows = list(_states(one, two))
    found, i, j = set(), len(one), len(two)
    while i and j:
        if rows[j] >> (i - 1) & 1:
            i -= 1
        elif not rows[j - 1] >> (i - 1) & 1:
            j -= 1
        else:
            i, j = i - 1, j - 1
            found.add(i)
    return found


def main_text(lines: list[tuple[str, bool]]) -> str:
    """Lines of the article, or all on pages without one."""
    article = any(inside for _, inside in lines)
    return "\n".join(x for x, inside in lines if inside or not article)


def _neighbours(urls: DataFrame) -> DataFrame:
    """``url, partner, version``: of the URLs before and after each on its host, the one nearer by path.

    A copy is taken only where the other is one too or missing.
    ``urls``: ``host, path, url, version``, every URL once.  Ranges of URLs are
    walked side by side; only their first and last ones are then paired here.
    """
    names = ["host", "path", "url", "version", "common", "next_url", "next_version"]

    def pair(one: tuple, two: tuple) -> tuple:
        return *one, len(commonprefix([one[1], two[1]])), two[2], two[3]

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False, name=None):
                if last is None:
                    out.append((*row, 0, None, 0))
                elif last[0] == row[0]:
                    out.append(pair(last, row))
                last = row
            yield pd.DataFrame(out, columns=names)
        if last:
            yield pd.DataFrame([(*last, 0, None, 0)], columns=names)

    order = ["host", "path", "url"]
    schema = "host string, path string, url string, version long, common int, next_url string, next_version long"
    pairs = written(urls.select(*order, "version").repartitionByRange(*order).sortWithinPartitions(*order)
                    .mapInPandas(walk, schema))
    ends = sorted(tuple(r)[:4] for r in pairs.filter("next_url IS NULL").collect())
    across = [pair(a, b) for a, b in zip(ends[1::2], ends[2::2]) if a[0] == b[0]]
    pairs = pairs.filter("next_url IS NOT NULL").union(urls.sparkSession.createDataFrame(across, schema))
    both = (pairs.selectExpr("url", "struct(version != next_version AS differs, common, false AS before, next_url AS partner, "
                                     "next_version AS version) AS near")
            .union(pairs.selectExpr("next_url", "struct(version != next_version, common, true, url, version)")))
    return both.groupBy("url").agg(F.max("near").alias("near")).select("url", "near.partner", "near.version")


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page.

    The partner of a page is the nearest different URL of its host in the whole
    table, before or after it: one with other lines rather than a copy, then the
    one whose path has the longer common start, then the one before.  If the
    partner was fetched several times, one version is taken by a hash of its
    lines.  A page alone on its host is compared with none, nor is one with a
    NULL URL.  NULL pages have no text.
    """
    def outline(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small_batches(batches):
            yield pd.DataFrame({"url": batch["url"], "near": [line_names(_blocks(html)) for html in batch["html"]]})

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small_batches(batches):
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"],
                                "text": [main_text(text_lines(html, near)) for html, near in zip(batch["html"], batch["near"])]})

    outlines = written(pages.filter("url IS NOT NULL").select("url", "html").mapInPandas(outline, "url string, near array<long>")
                       .withColumn("version", F.xxhash64("near")))
    urls = (outlines.groupBy("url").agg(F.min("version").alias("version"))
            .withColumn("host", F.lower(F.regexp_extract("url", "^[a-zA-Z]+://([^/?#]*)", 1)))
            .withColumn("path", F.regexp_extract("url", "^(?:[a-zA-Z]+://[^/?#]*)?([^?#]*)", 1)))
    partners = outlines.withColumnRenamed("url", "partner").dropDuplicates(["partner", "version"])
    near = _neighbours(urls).join(partners, ["partner", "version"]).select("url", "near")
    rows = pages.select("page_id", "url", "html")
    # pages without a URL stay out of the join, where they would all meet in one task
    both = (rows.filter("url IS NOT NULL").join(near.hint("shuffle_hash"), "url", "left").select("page_id", "url", "html", "near")
            .union(rows.filter("url IS NULL").withColumn("near", F.lit(None).cast("array<long>"))))
    return (both.mapInPandas(extract, "page_id long, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))
