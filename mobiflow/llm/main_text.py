"""Main text of web pages, found by the ratio of text to tags.

The page is read as a stream of parser events, which cuts it into lines of
text, one per block. Each line's text-to-tag ratio is smoothed with its
neighbours' by a Gaussian, and a threshold splits the lines of a page into two
clusters. The regions that hold lines of the upper cluster are the content:
short paragraphs between long ones stay. Elements that are marked as something
other than content are left out from the start.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiflow.llm.words import text_slices

# Elements that never hold main text, and names in class, id or role that say so.
ASIDE_TAGS = frozenset(
    "head script style noscript template nav header footer aside form button select textarea iframe object svg canvas "
    "dialog menu".split()
)
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disclaimer footer header masthead menu modal nav navbar navigation newsletter notice popup promo related "
    "share sharing sidebar social sponsor sponsored subscribe widget contentinfo complementary search".split()
)
# Last words of such names that only tell of a container, as in "share-buttons" or "comment-list".
CONTAINER_WORDS = frozenset(
    "area bar block bottom box button buttons container content form group icons inner item items left link links list panel posts "
    "right section signup slot stories text top unit wrap wrapper".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var wbr".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE_TAGS = frozenset(("article", "main"))
REGION_TAGS = frozenset(("article", "main", "section", "div", "td", "body"))
_CELLS = frozenset("td th tr tbody thead tfoot".split())
_BLOCKS = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 "
    "h5 h6 header hgroup hr main menu nav ol p pre search section summary table ul li dt dd".split()
)
# Elements whose end tag may be left out: the start tags that end them, and the elements inside that keep such tags to themselves.
OPEN_ENDED = {
    "p": (_BLOCKS | _CELLS, frozenset(("button", "object"))),
    "li": (_CELLS | {"li"}, frozenset(("ul", "ol", "menu", "dir", "table"))),
    "dt": (_CELLS | {"dt", "dd"}, frozenset(("dl", "table"))),
    "dd": (_CELLS | {"dt", "dd"}, frozenset(("dl", "table"))),
    "td": (_CELLS, frozenset(("table",))),
    "th": (_CELLS, frozenset(("table",))),
}
_NAME = re.compile(r"[a-z]+")
_SMOOTHING = np.exp(-0.5 * np.arange(-2, 3) ** 2)


def names_aside(value: str) -> bool:
    """Whether one of the names in a class, id or role says that an element is not content.

    The last word of a name tells what the element is: "site-footer" is a footer,
    "share-prices" are prices.
    """
    for name in value.lower().split():
        words = _NAME.findall(name)
        while len(words) > 1 and words[-1] in CONTAINER_WORDS:
            words.pop()
        if words and words[-1] in ASIDE_NAMES:
            return True
    return False


class _Lines(HTMLParser):
    """Collects (region, text, tags) for each block outside marked elements.

    Articles inside a marked element belong to it. Where that element is never
    closed, ``lost`` has their numbers; a second reading that gets them as
    ``freed`` ends the element there.
    """

    def __init__(self, freed: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.lost: set[int] = set()
        self._freed = freed
        self._seen = 0
        self._hidden: set[int] = set()
        self.lines: list[tuple[int, str, int]] = []
        self.articles: set[int] = set()
        self._regions: list[tuple[str, int]] = [("", 0)]
        self._count = 0
        self._text: list[str] = []
        self._tags = 1
        self._aside = ""
        self._depth = 0
        # Elements opened inside a marked one whose end tag may be left out.
        self._inside: list[str] = []

    def _end_line(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.lines.append((self._regions[-1][1], text, self._tags))
        self._text, self._tags = [], 1

    def _ends_aside(self, tag: str) -> bool:
        """Whether an end tag ends the marked element, whose own end tag may be left out."""
        if tag in self._inside:
            while self._inside.pop() != tag:
                pass
            return False
        if tag == self._aside:
            return True
        # Otherwise it is that of an element around it, or a stray one.
        return tag not in INLINE_TAGS | VOID_TAGS | {"p"} and (tag not in REGION_TAGS or any(tag == name for name, _ in self._regions))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._seen += tag in ARTICLE_TAGS
        if self._aside in OPEN_ENDED:
            enders, keepers = OPEN_ENDED[self._aside]
            if tag in enders and keepers.isdisjoint(self._inside):
                self._aside = ""
            elif tag not in VOID_TAGS:
                self._inside.append(tag)
        if self._aside:
            if tag == self._aside:
                self._depth += 1
            if tag not in ARTICLE_TAGS or self._regions[-1][1] in self.articles:
                return
            if self._seen not in self._freed:
                self._hidden.add(self._seen)
                return
            self._aside = ""
        if tag in INLINE_TAGS:
            self._tags += 1
        elif tag == "br":
            self._text.append(" ")
            self._tags += 1
        else:
            self._end_line()
        if tag in VOID_TAGS:
            return
        marked = tag in ASIDE_TAGS
        if not marked and attrs and tag not in ("html", "body", "article", "main"):
            for name, value in attrs:
                if value and name in ("class", "id", "role") and names_aside(value):
                    marked = True
        if marked:
            self._end_line()
            self._aside, self._depth, self._inside, self._hidden = tag, 1, [], set()
        elif tag in REGION_TAGS:
            self._count += 1
            # Everything below an article belongs to it.
            region = self._regions[-1][1] if self._regions[-1][1] in self.articles else self._count
            self._regions.append((tag, region))
            if tag in ARTICLE_TAGS:
                self.articles.add(region)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS or not self._aside:
            self.handle_starttag(tag, attrs)
            if tag not in VOID_TAGS:
                self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self._aside in OPEN_ENDED:
            if not self._ends_aside(tag):
                return
            own, self._aside = tag == self._aside, ""
            if own:
                return
        if self._aside:
            if tag == self._aside:
                self._depth -= 1
            if not self._depth:
                self._aside = ""
            elif tag == "body":
                self.lost |= self._hidden
                self._aside = ""
            return
        if tag in INLINE_TAGS:
            return
        self._end_line()
        if tag in REGION_TAGS:
            for at in range(len(self._regions) - 1, 0, -1):
                if self._regions[at][0] == tag:
                    del self._regions[at:]
                    break

    def handle_data(self, data: str) -> None:
        if not self._aside:
            self._text.append(data)

    def close(self) -> None:
        super().close()
        if self._aside:
            self.lost |= self._hidden
        self._end_line()


def _upper_cluster(ratios: np.ndarray) -> np.ndarray:
    """Lines whose smoothed ratio is nearer to the upper of two cluster means."""
    weight = np.convolve(np.ones(len(ratios)), _SMOOTHING, "same" if len(ratios) >= 5 else "full")
    smooth = np.convolve(ratios, _SMOOTHING, "same" if len(ratios) >= 5 else "full") / weight
    smooth = smooth if len(ratios) >= 5 else smooth[2:-2]
    limit = smooth.mean()
    for _ in range(20):
        upper = smooth >= limit
        if upper.all():
            return upper
        new = (smooth[upper].mean() + smooth[~upper].mean()) / 2
        if new == limit:
            break
        limit = new
    return smooth >= limit


def _read(html: str, freed: frozenset[int] = frozenset()) -> _Lines:
    page = _Lines(freed)
    page.feed(html)
    page.close()
    return page


def main_text(html: str | None) -> str:
    """Content of one page: its blocks in order, joined by one blank."""
    if not html:
        return ""
    page = _read(html)
    if page.lost:
        page = _read(html, frozenset(page.lost))
    if not page.lines:
        return ""
    chosen = _upper_cluster(np.array([len(text) / tags for _, text, tags in page.lines]))
    regions = {line[0] for line, upper in zip(page.lines, chosen, strict=True) if upper}
    regions = regions & page.articles or regions
    return " ".join(text for region, text, _ in page.lines if region in regions)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in text_slices(batch.column("html")):
            part = batch.slice(start, stop - start)
            texts = [main_text(x) for x in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"]
            )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page.

    Takes ``page_id``, ``url`` and ``html`` and ignores other columns. Returns
    one row per page with ``page_id``, ``url`` and ``text``, which is empty for
    a null or empty page and for one without content.
    """
    kinds = dict(pages.dtypes)
    return pages.select("page_id", "url", F.col("html").cast("string").alias("html")).mapInArrow(
        _extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string"
    )
