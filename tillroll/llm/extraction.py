"""Main text of web pages by a site style tree.

All pages of one host are merged into a tree of element paths, menus, adverts and
footers included.  A path whose text and layout hardly change from page to page is
part of the site's frame, measured by entropy over the host's pages.  So is one
beside the main branch that adds next to nothing to it.  Branches of such low
importance are removed from each page.

Pages also declare menus, adverts, forms, comments and the like by tags and names, and
some mark their main element.  Declared parts go as well, and a marked element
keeps all its paths.

Pages are parsed in parallel.  Only hashes are gathered per host, counted by
Spark before they meet, so a host with a third of all pages is no hot spot.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Paths below this importance are removed.
MIN_IMPORTANCE = 0.3
# Paths beside the main branch are fully important from this share of the richest path's new text.
FULL_SHARE = 0.25
# Weight of a path's text against its layout.
CONTENT_WEIGHT = 0.9
# Removed paths up to which their table is sent to every executor: some 100 MB.
MAX_BROADCAST_PATHS = 1_000_000

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Elements whose text a page does not show, or only inside a control.
SILENT = frozenset("button canvas datalist head iframe noscript object script select style svg template textarea title".split())
# Elements that declare something beside the main text, as a header does outside the main element.
BESIDE = frozenset("aside dialog footer form menu nav".split())
# Class names, ids and roles by which pages declare the same.
DECLARED = re.compile(
    r"^(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|side-?bar|widgets?|cookies?|cookie-\w+|consent|notices?|alert|pop-?up|modal|newsletter|"
    r"subscribe|subscription|share|sharing|social|related|recommended|bread-?crumbs?|menu|nav|navbar|navigation|pagination|pager|"
    r"comments?|comment-\w+|comments-\w+|respond|repl(?:y|ies)|disqus\w*|footer|site-footer|header|site-header|masthead|toolbar|"
    r"log-?in|sign-?up|search|complementary|contentinfo)$", re.I
)
MAIN = frozenset(("article", "main"))
# Elements whose names say nothing about their text.
UNNAMED = MAIN | {"html", "body"}
# A declared element with this share of a page's text wraps the page; with a main element in it, the second.
WRAPPER_SHARE, MAIN_WRAPPER_SHARE = 0.9, 0.5
# A new element of the first kind ends an open element of the second.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


class Block(NamedTuple):
    """Text of one element; ``beside`` numbers the outermost element that declares it not to be main text, or is 0."""

    path: str
    layout: str
    text: str
    main: bool
    beside: int


class _Page(HTMLParser):
    """Collects the blocks of a page in order; elements numbered in ``wrappers`` declare nothing."""

    def __init__(self, wrappers: set[int]):
        super().__init__(convert_charrefs=True)
        self.wrappers, self.count = wrappers, 0
        self.open: list[tuple[str, str, int, bool]] = []  # tag, path so far, beside, silent
        self.blocks: list[Block] = []
        self.text: list[str] = []
        self.inline: list[str] = []

    def flush(self):
        text = " ".join("".join(self.text).split())
        if text:
            path = next((p for t, p, _, _ in reversed(self.open) if t in BLOCKS), "")
            self.blocks.append(Block(path, " ".join(self.inline), text, any(o[0] in MAIN for o in self.open), self.open[-1][2] if self.open else 0))
        self.text, self.inline = [], []

    def close_to(self, at: int):
        if any(t in BLOCKS for t, _, _, _ in self.open[at:]) or self.open[at][2] != (self.open[at - 1][2] if at else 0):
            self.flush()
        del self.open[at:]

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.flush()
            ends = _ENDS.get(tag, set()) | {"p"}
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] in ends:
                    self.close_to(i)
                    break
                if self.open[i][0] in BLOCKS:
                    break
        elif tag == "br":
            self.text.append(" ")
        else:
            self.inline.append(tag)
        if tag in VOID:
            return
        self.count += 1
        _, path, beside, silent = self.open[-1] if self.open else ("", "", 0, False)
        names = sorted(w for k, v in attrs if k in ("class", "id", "role") for w in (v or "").split())
        if not beside and self.count not in self.wrappers:
            header = tag == "header" and not any(o[0] in MAIN for o in self.open)
            if tag in BESIDE or header or tag not in UNNAMED and any(DECLARED.match(n) for n in names):
                beside = self.count
                self.flush()
        self.open.append((tag, f"{path}/{'.'.join([tag, *names])}" if tag in BLOCKS else path, beside, silent or tag in SILENT))

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self.close_to(i)
                break
            if self.open[i][0] in BLOCKS and tag not in BLOCKS:
                break  # an inline end tag does not close a block

    def handle_data(self, data):
        if not (self.open and self.open[-1][3]):
            self.text.append(data)


def page_blocks(html: str | None) -> list[Block]:
    """All blocks of a page.  An element that wraps the page, whatever it declares, has no say about its text."""
    wrappers: set[int] = set()
    while True:
        page = _Page(wrappers)
        page.feed(html or "")
        page.close()
        page.flush()
        chars = Counter()
        for block in page.blocks:
            chars[block.beside] += len(block.text)
        most = max((n for n in chars if n), key=chars.__getitem__, default=0)
        if not most or any(block.main and not block.beside for block in page.blocks):
            return page.blocks
        holds_main = any(block.main and block.beside == most for block in page.blocks)
        if chars[most] < (MAIN_WRAPPER_SHARE if holds_main else WRAPPER_SHARE) * chars.total():
            return page.blocks
        wrappers.add(most)


def main_blocks(html: str | None, removed: set[str], trust_names: bool) -> list[str]:
    """The texts of a page's blocks that are left without the ``removed`` paths and, if names are trusted, without declared parts."""
    blocks = page_blocks(html)
    if trust_names:
        blocks = [block for block in blocks if not block.beside]
        if any(block.main for block in blocks):
            return [block.text for block in blocks if block.main]
    return [block.text for block in blocks if block.path not in removed]


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def host_of(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1)), F.lit(""))


def path_importance(pages: DataFrame) -> DataFrame:
    """(host, path, pages, chars, importance) of each element path of each host.

    A path's importance is 1 if nothing repeats and 0 if all pages show the same
    there.  ``chars`` is what a page has there on average.  Pages with equal text count as one.
    """

    def describe(batches):
        for batch in batches:
            rows = []
            for host, html in zip(batch["host"], batch["html"]):
                blocks = page_blocks(html)
                page = _hash("\n".join(block.text for block in blocks))
                by_path: dict[str, list[Block]] = {}
                for block in blocks:
                    by_path.setdefault(block.path, []).append(block)
                for path, own in by_path.items():
                    layout, text = (sep.join(block[i] for block in own) for sep, i in (("|", 1), ("\n", 2)))
                    rows.append((host, path, page, zlib.crc32(layout.encode()), _hash(text), len(text)))
            yield pd.DataFrame(rows, columns=["host", "path", "page", "layout", "content", "chars"])

    seen = pages.select(host_of(F.col("url")).alias("host"), "html").mapInPandas(
        describe, "host string, path string, page long, layout long, content long, chars long"
    ).distinct().checkpoint()
    key = ["host", "path"]
    totals = seen.groupBy(key).agg(F.count(F.lit(1)).alias("pages"), F.avg("chars").alias("chars"))
    content = seen.groupBy(*key, "content").agg(F.count(F.lit(1)).alias("n")).groupBy(key).agg(F.avg(F.log("n")).alias("same"))
    layouts = seen.groupBy(*key, "layout").agg(F.count(F.lit(1)).alias("n")).groupBy(key).agg(
        (F.log(F.sum("n")) - F.sum(F.col("n") * F.log("n")) / F.sum("n")).alias("varied")
    )
    most = F.log(F.greatest("pages", F.lit(2)))
    importance = CONTENT_WEIGHT * (1 - F.col("same") / most) + (1 - CONTENT_WEIGHT) * F.least(F.col("varied") / most, F.lit(1.0))
    return totals.join(content, key).join(layouts, key).select(
        *key, "pages", "chars", F.when(F.col("pages") == 1, 1.0).otherwise(importance).alias("importance")
    )


def frame_paths(pages: DataFrame) -> DataFrame:
    """(host, paths): the element paths that belong to a host's frame.

    The parent of the path with the most new text is the main branch.  Paths beside
    it count the less, the less new text they have; headings may be short.  A host
    whose longest path is itself unimportant consists of copies of a page, which
    say nothing about its frame, so it has none.
    """
    new_text = F.col("chars") * F.col("importance")
    judged = path_importance(pages)
    hosts = judged.groupBy("host").agg(
        F.max_by("importance", "chars").alias("main"), F.max(new_text).alias("most"), F.max_by("path", new_text).alias("richest")
    ).where(F.col("main") >= MIN_IMPORTANCE)
    branch = F.regexp_replace("richest", "[^/]*$", "")
    inside = F.startswith("path", branch) | F.regexp_extract("path", r"([^/.]*)[^/]*$", 1).isin(*HEADINGS)
    share = F.when(inside, 1.0).otherwise(F.least(new_text / (FULL_SHARE * F.col("most")), F.lit(1.0)))
    low = judged.join(hosts, "host").where(F.col("importance") * share < MIN_IMPORTANCE)
    return low.groupBy("host").agg(F.collect_list("path").alias("paths"))


def main_text(pages: DataFrame, trust_names: bool = True) -> DataFrame:
    """(page_id, url, text) with the main text of every row of ``pages`` (page_id, url, html).

    Blocks are separated by an empty line; white space within one becomes a
    single space.  A page without main text, or with NULL html, has an empty text.
    Pages without a readable url count as one host, repeated rows stay, and other
    columns are ignored.  Without ``trust_names``, the style tree alone decides.
    """
    frames = frame_paths(pages).select(F.col("host").alias("_host"), F.col("paths").alias("_paths")).checkpoint()
    if (frames.agg(F.sum(F.size("_paths"))).first()[0] or 0) <= MAX_BROADCAST_PATHS:
        frames = F.broadcast(frames)

    @F.pandas_udf("string")
    def extract(html: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([
            "\n\n".join(main_blocks(page, set() if removed is None else set(removed), trust_names)) for page, removed in zip(html, paths)
        ], dtype=object)

    joined = pages.select("page_id", "url", "html").join(frames, host_of(F.col("url")) == F.col("_host"), "left")
    return joined.select("page_id", "url", extract("html", "_paths").alias("text"))
