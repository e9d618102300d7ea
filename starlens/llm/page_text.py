"""Main text of web pages by tag-path ratios.

Text nodes that share the path of tags from the root are one kind of content:
article paragraphs hold much text and punctuation per block, menus and notices
little. The two ratios of a path are fused into its score, and every block of
the page whose path reaches a share of the page's mean score is kept, in page order. Short blocks
such as list items also pass by the mean score of the text they stand in, and
headings by that of the text they head.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.batches import bound_text_batches, map_frames
from starlens.sources.tables import table_path

# Markup: comments, elements whose content is no HTML, declarations, tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|iframe|noscript|template|svg|math)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<[!?][^>]*+>"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>",
    re.S | re.I)
ATTRIBUTE = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q rp rt "
                   "ruby s samp small span strike strong sub sup time tt u var wbr".split())
CONTAINERS = frozenset("article main section div body td html".split())
# Elements that divide a page; other blocks (lists, tables) continue the text around them.
LAYOUT = CONTAINERS - {"td"}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# An opening tag of the second group ends an open element of the first.
ENDS_BEFORE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
               "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 "
                           "header hr main nav ol p pre section table ul".split())

# Tags and names that the surroundings of an article usually have.
OUTSIDE = frozenset("nav footer aside form button select dialog menu head".split())
OUTSIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|cookies?|disqus|footer|"
    r"menu|nav|navbar|navigation|newsletter|notice|popup|promo|promoted|related|replies|share|sharing|"
    r"sidebar|social|sponsored|subscribe|toolbar|complementary|contentinfo|search)(?:$|[\s_-])", re.I)
PUNCTUATION = re.compile(r"[.,;:!?¡¿。，]")

# A path is content from this share of the page's mean score.
THRESHOLD = 0.4

# A part named like surroundings is opened when it holds so many times the text
# of the rest of the page, which counts as a short sentence at least.
MISNAMED = 3
SHORT_TEXT = 50


class _Page:
    """Text nodes of one page, each with the elements that contain it."""

    def __init__(self, source: str):
        self.parent, self.tag = [-1], ["#page"]
        self.path, self.outside = [""], [False]
        # The outermost part named like a page's surroundings, the block, the divider and the
        # article around each element (0: none), and whether it is in a link.
        self.block, self.layout, self.article, self.link = [0], [0], [0], [False]
        self.nodes: list[tuple[int, str]] = []
        self._stack = [0]
        at = 0
        for m in MARKUP.finditer(source):
            self._text(source[at:m.start()])
            at = m.end()
            if m["tag"]:
                self._tag(m["tag"].lower(), bool(m["end"]), m["attributes"])
        self._text(source[at:])
        self._drop_surroundings()

    def _text(self, text: str) -> None:
        if text:
            self.nodes.append((self._stack[-1], html.unescape(text)))

    def _close(self, tags: set[str] | frozenset[str], within: frozenset[str] = frozenset()) -> None:
        for depth in range(len(self._stack) - 1, 0, -1):
            tag = self.tag[self._stack[depth]]
            if tag in tags:
                del self._stack[depth:]
                return
            if tag in within:
                return

    def _tag(self, tag: str, end: bool, attributes: str) -> None:
        if tag not in INLINE:
            self._text(" ")
        if end:
            self._close({tag})
            return
        if tag in ENDS_PARAGRAPH:
            self._close({"p"}, CONTAINERS)
        if tag in ENDS_BEFORE:
            self._close(ENDS_BEFORE[tag], frozenset({"ul", "ol", "dl", "table", "select"}))
        if tag in VOID:
            return
        up = self._stack[-1]
        names = " ".join(v.strip("\"'") for _, v in ATTRIBUTE.findall(attributes))
        outside = tag in OUTSIDE or (tag == "header" and not self._inside("article")) \
            or (bool(names) and tag not in ("html", "body", "main") and bool(OUTSIDE_NAMES.search(names)))
        self.parent.append(up)
        self.tag.append(tag)
        own, inline = len(self.tag) - 1, tag in INLINE
        self.path.append(self.path[up] if inline else f"{self.path[up]}/{tag}" + (f".{names}" if names else ""))
        self.block.append(self.block[up] if inline else own)
        self.layout.append(own if tag in LAYOUT else self.layout[up])
        self.article.append(own if tag == "article" else self.article[up])
        self.link.append(self.link[up] or tag == "a")
        self.outside.append(outside)
        self._stack.append(own)

    def _inside(self, tag: str) -> bool:
        return any(self.tag[e] == tag for e in self._stack)

    def _drop_surroundings(self) -> None:
        """Drops the text of parts that are named like a page's surroundings.

        Names can mislead: a wrapper may be called "has-sidebar", or a form may
        hold the whole page. While the rest has no article, a part that holds
        far more text than the rest is opened, and only the parts named so
        inside it are dropped.
        """
        while True:
            hidden = [0]
            for own in range(1, len(self.tag)):
                hidden.append(hidden[self.parent[own]] or (own if self.outside[own] else 0))
            sizes: dict[int, int] = {0: 0}
            article = False
            for element, text in self.nodes:
                size = len(text.strip())
                if size and not self.link[element]:
                    sizes[hidden[element]] = sizes.get(hidden[element], 0) + size
                    article = article or (not hidden[element] and self.article[element] > 0)
            rest = sizes.pop(0)
            largest = max(sizes, key=sizes.get, default=0)
            if article or not largest or sizes[largest] < MISNAMED * max(rest, SHORT_TEXT):
                break
            self.outside[largest] = False
        self.nodes = [node for node in self.nodes if not hidden[node[0]]]


def path_scores(page: _Page) -> tuple[dict[str, float], set[str]]:
    """The score of each path, the geometric mean of its text and punctuation
    per block, and the paths that hold mostly links. Link text scores nothing."""
    totals: dict[str, list[int]] = {}
    last = -1
    for element, text in page.nodes:
        size = len(text.strip())
        if size:
            own = totals.setdefault(page.path[element], [0, 0, 0, 0])
            if page.link[element]:
                own[3] += size
            else:
                own[0] += size
                own[1] += len(PUNCTUATION.findall(text))
            own[2] += page.block[element] != last
            last = page.block[element]
    scores = {path: math.sqrt(chars / blocks * (1 + marks / blocks))
              for path, (chars, marks, blocks, _) in totals.items()}
    return scores, {path for path, (chars, _, _, linked) in totals.items() if linked > chars}


def _content(page: _Page) -> list[bool]:
    """Whether each text node of the page belongs to its main text."""
    scores, links = path_scores(page)
    # Text and score times text: of the page, and of each divider and article.
    sums: dict[int, list[float]] = {-1: [0, 0]}
    for element, text in page.nodes:
        size = len(text.strip())
        if size and not page.link[element]:
            for part in {-1, page.layout[element], page.article[element] or page.layout[element]}:
                own = sums.setdefault(part, [0, 0])
                own[0] += size
                own[1] += size * scores[page.path[element]]
    mean = {part: total / size if size else 0.0 for part, (size, total) in sums.items()}
    floor = THRESHOLD * mean[-1]

    kept, below = [], False
    for element, text in reversed(page.nodes):
        if not text.strip():
            kept.append(True)
            continue
        path, article, layout = page.path[element], page.article[element], page.layout[element]
        score = scores[path]
        if path not in links:
            score = max(score, mean.get(article or layout, 0.0))
        elif article:
            score = max(score, mean.get(layout, 0.0))
        content = score >= floor
        if page.tag[page.block[element]] in HEADINGS:
            content = content or below
        else:
            below = content
        kept.append(content)
    return kept[::-1]


def main_text(source: str | None) -> str:
    """The main text of an HTML page as plain text; empty where there is none."""
    page = _Page(source or "")
    return " ".join("".join(text if content else " " for (_, text), content
                            in zip(page.nodes, _content(page))).split())


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of ``pages``.

    A page without text of its own, or with null or empty HTML, has an empty text.
    Repeated rows are extracted each; other columns are ignored.
    """
    bound_text_batches(pages.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            text = pd.Series([main_text(x) for x in pdf["html"]], dtype=object)
            yield pd.DataFrame({"page_id": pdf["page_id"], "url": pdf["url"], "text": text,
                                "n_chars": [len(t) for t in text]})
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html"))
    return map_frames(rows, run, "page_id long, url string, text string, n_chars long")


def extract_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored page."""
    return extract_pages(spark.read.parquet(table_path(data_dir, "pages")))
