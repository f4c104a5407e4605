"""Main text of web pages from the ratio of text to tags.

The parser's events are read once.  They give the page's blocks of text, the
tags before each block, and the elements around it.  Blocks with much text per
tag, after smoothing over their neighbours, mark where the article is.  The
article or main element around nearly all of that text is the article, or else
the smallest element that holds all of it.  All its blocks are returned, short
ones included, but for menus, adverts, comments and the like inside it.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impressa.llm.tables import load

#: Elements whose text never belongs to an article.
SILENT = set("head title script style noscript template svg math nav footer aside form button select textarea "
             "input iframe object canvas audio video dialog menu".split())
#: Elements that may hold an article.
HOLDERS = set("body main article section div td".split())
#: Elements that stand within a line of text.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
             "small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Words in an element's class, id or role that mark it as something beside the article.
BESIDE = set("ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
             "complementary consent contentinfo cookie cookies dialog disqus footer gdpr login menu modal nav navbar "
             "navigation newsletter notice notices pagination paywall popup promo promoted promotion recommended "
             "related replies search share sharing sidebar signup skip social sponsor sponsored subscribe "
             "subscription toolbar widget".split())
#: The same, but part of the article when inside it.
ABOVE = {"header", "masthead", "topbar"}
#: Names of reader comments that a part of an article may also have.
OPINIONS = {"discussion", "discussions", "reactions", "respond", "responses"}
#: Words that only say what kind of element it is.
STRUCTURE = set("area article articles bar block bottom box button buttons container content form group inner item "
                "items latest left link links list main more outer page post posts reader right section slot stories "
                "thread top unit user users wrap wrapper".split())
#: Elements that often carry a name made from their own heading or text.
TEXTUAL = set("blockquote dd dl dt figure h1 h2 h3 h4 h5 h6 li p pre section table tr".split())
SMOOTHING = 1.0
HELD = 0.8
#: Words that begin a name which tells of something elsewhere on the page, as in no-sidebar or has-comments.
TELLING = {"no", "has", "with", "without"}
_NAMES = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _names(attrs: list[tuple[str, str | None]]) -> list[set[str]]:
    """Words of each of an element's class, id and role names, but for names that tell of another element."""
    parts = [[w.lower() for w in _NAMES.findall(name)] for k, v in attrs if k in ("class", "id", "role") and v
             for name in v.split()]
    return [set(words) for words in parts if words and words[0] not in TELLING]


def _named_beside(tag: str, names: list[set[str]], inside: bool) -> bool:
    """Whether a name marks the element as something beside the article.

    Inside an article, and on elements of running text, a name may come from a
    heading, such as related-work.  It then counts only if nothing in it speaks of
    a subject.
    """
    if inside or tag in TEXTUAL:
        return any(words & BESIDE and words <= BESIDE | STRUCTURE for words in names)
    return any(words & (BESIDE | OPINIONS) for words in names)


class _Blocks(HTMLParser):
    """Collects ``blocks``: text, tags before it, holders around it, whether it lies beside the article, and the
    elements around it whose names say so.

    ``around`` has those of these elements that hold an article or main element, and ``whole`` all article and main
    elements.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Element, number of its holder, beside the article, number if its name says so.
        self.open: list[tuple[str, int, bool, int]] = []
        self.blocks: list[tuple[str, int, tuple[int, ...], bool, tuple[int, ...]]] = []
        self.around: set[int] = set()
        self.whole: dict[int, str] = {}
        self.text: list[str] = []
        self.tags = self.count = 0
        self.holders: tuple[int, ...] = ()
        self.articles = 0

    def finish_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            beside = any(b for _, _, b, _ in self.open)
            self.blocks.append((text, self.tags, self.holders, beside, tuple(n for *_, n in self.open if n)))
            self.tags = 0
        self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE:
            self.finish_block()
        if tag in VOID:
            return
        names = _names(attrs)
        beside = (tag in SILENT or any(k == "hidden" for k, _ in attrs)
                  or not self.articles and (tag == "header" or any(words & ABOVE for words in names)))
        named = _named_beside(tag, names, self.articles > 0)
        if tag in ("article", "main") and not named:
            self.around.update(n for *_, n in self.open if n)
        if tag in ("body", "html", "article", "main"):
            beside = named = False
        if tag in HOLDERS or beside or named or tag not in INLINE and tag != "p":
            if beside or named:
                self.finish_block()
            self.count += 1
            if tag in ("article", "main"):
                self.whole[self.count] = tag
            self.open.append((tag, self.count if tag in HOLDERS else 0, beside, self.count if named else 0))
            self.articles += tag == "article"
            self.holders = tuple(h for _, h, _, _ in self.open if h)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.finish_block()
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                self.finish_block()
                self.articles -= sum(name == "article" for name, *_ in self.open[k:])
                del self.open[k:]
                self.holders = tuple(h for _, h, _, _ in self.open if h)
                break
            if self.open[k][0] in ("article", "main", "body") and tag not in ("body", "html"):
                break  # a stray end tag closes nothing outside

    def handle_data(self, data: str) -> None:
        self.text.append(data)


def _beside(parser: _Blocks) -> list[bool]:
    """Whether each block lies beside the article.

    A name does not count if its element holds an article or main element and
    at least as much text as lies outside all such names, or, on a page without
    those elements, nearly all text.
    """
    kept, total, held = 0, 0, dict.fromkeys(parser.around, 0)
    for text, _, _, beside, named in parser.blocks:
        if not beside:
            total += len(text)
            kept += 0 if named else len(text)
            for n in named:
                held[n] = held.get(n, 0) + len(text)
    void = {n for n, size in held.items()
            if (size >= kept if n in parser.around else not parser.whole and size >= HELD * total)}
    return [beside or not void.issuperset(named) for *_, beside, named in parser.blocks]


def main_text(html: str | None) -> str:
    """The article's blocks, one per line; empty if the page has no text of its own."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.finish_block()
    if not parser.blocks:
        return ""
    blocks = [(text, tags, holders, beside)
              for (text, tags, holders, _, _), beside in zip(parser.blocks, _beside(parser))]
    ratio = np.array([0.0 if beside else len(text) / (1 + tags) for text, tags, _, beside in blocks])
    reach = np.arange(-3, 4)
    bell = np.exp(-reach ** 2 / (2 * SMOOTHING ** 2))
    smooth = np.convolve(np.pad(ratio, 3, mode="edge"), bell / bell.sum(), mode="valid")
    dense = (smooth >= min(smooth.mean(), smooth.std())) & (ratio > 0)
    held: dict[int, int] = {}
    for (text, _, holders, _), chosen in zip(blocks, dense):
        for holder in holders if chosen else ():
            held[holder] = held.get(holder, 0) + len(text)
    total = sum(len(b[0]) for b, chosen in zip(blocks, dense) if chosen)
    # Holders are numbered from the outside in.
    enough = [h for h, n in held.items() if n >= HELD * total]
    article = min((h for h in enough if parser.whole.get(h) == "article"), default=None)
    if article is None:
        article = min((h for h in enough if h in parser.whole), default=None)
    if article is None:
        article = max((h for h in enough if held[h] == total), default=None)
    return "\n".join(text for text, _, holders, beside in blocks
                     if not beside and (article is None or article in holders))


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text``: the main text of the whole page.

    Null and empty pages, and pages with nothing but menus and the like, give an
    empty text.  A column named ``text`` is replaced.
    """

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None)

    return pages.withColumn("text", extracted(F.coalesce(F.col(html), F.lit(""))))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``."""
    pages = extract_main_text(load(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
