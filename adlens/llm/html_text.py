"""Main text of web pages by tag-path ratios.

Blocks of text that do the same job on a page share their path of tags from the root.
Paragraphs of an article are long and hold punctuation; menu entries are short and hold
none.  So length and punctuation are summed per path, divided by its number of blocks,
multiplied, and smoothed over neighbouring blocks, which lifts the headings and short
lines of an article.  Blocks above a share of the best value show where the article
stands: in the deepest element that holds nearly all of their text.

Elements whose tag, role or class names another purpose (menus, adverts, comments)
take no part, however long their text is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.common import text_slices

# Share of the best value from which a block counts as content, and share of the
# content's text from which an element is taken to hold the article.
CONTENT_SHARE, ARTICLE_SHARE = 0.1, 0.85

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base col embed hr input link meta param source track".split())
# Elements without text of the article, and roles that say the same.
ASIDE_TAGS = frozenset("aside button canvas datalist dialog footer form frameset head iframe math menu nav noframes noscript object "
                       "option script select style svg template textarea".split())
ASIDE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
# Words in class names and ids of such elements.
ASIDE_NAMES = frozenset("ad ads adslot advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie "
                        "cookies disqus dropdown footer gdpr login masthead menu modal nav navbar navigation newsletter notice "
                        "notification pager pagination popup promo promotion recommended related replies respond search share "
                        "sharing sidebar signup social sponsor sponsored subscribe subscription teaser toolbar widget".split())
# Classes such as "has-sidebar" say what lies in an element, not what it is.
_ABOUT_CONTENT = frozenset(("has", "no", "with", "without"))
_NAME_PART = re.compile(r"[a-z]+|[A-Z]+(?![a-z])|[A-Z][a-z]*")
_MARKS = re.compile(r"[.,;:!?…。，、；：！？]")
_NEVER_ASIDE = frozenset(("html", "body", "main"))
_ARTICLES = frozenset(("article", "main"))
# An opening tag ends an open element of these kinds that has no end tag of its own.
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


class PageBlocks(HTMLParser):
    """Blocks of text of a page, outside elements that serve another purpose.

    ``blocks`` holds (element, text, characters outside links, punctuation marks).  For
    each element, ``parents`` has the element around it, ``paths`` a number for its path
    of tags, and ``tags`` its tag; parents come before their children.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, str, int, int]] = []
        self.parents, self.paths, self.tags = [0], [0], [""]
        self._numbers: dict[tuple[int, str], int] = {}
        self._open, self._open_tags = [0], Counter()
        self._aside = 0  # the depth at which an element of another purpose began
        self._parts: list[str] = []
        self._linked, self._in_link = 0, False
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            self.blocks.append((self._open[-1], text, max(0, len(text) - self._linked), len(_MARKS.findall(text))))
        self._parts.clear()
        self._linked, self._in_link = 0, False

    def _pop(self) -> str:
        tag = self.tags[self._open.pop()]
        self._open_tags[tag] -= 1
        if len(self._open) <= self._aside:
            self._aside = 0
        return tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self._in_link = tag == "a" or (self._in_link and tag != "a")
            if tag == "br":
                self._parts.append(" ")
            return
        self._end_block()
        if tag in VOID:
            return
        while self.tags[self._open[-1]] in _ENDED_BY.get(tag, ()) or self.tags[self._open[-1]] == "p":
            self._pop()
        parent = self._open[-1]
        self.parents.append(parent)
        self.tags.append(tag)
        kind = f"{tag}.{next((v or '' for k, v in attrs if k == 'class'), '')}"
        self.paths.append(self._numbers.setdefault((self.paths[parent], kind), len(self._numbers) + 1))
        if not self._aside and self._serves_another_purpose(tag, dict(attrs)):
            self._aside = len(self._open)
        self._open.append(len(self.parents) - 1)
        self._open_tags[tag] += 1

    def _serves_another_purpose(self, tag: str, attrs: dict[str, str | None]) -> bool:
        if tag in ASIDE_TAGS or attrs.get("role") in ASIDE_ROLES or "hidden" in attrs:
            return True
        in_article = any(self._open_tags[t] for t in _ARTICLES)
        if tag == "header" and not in_article:
            return True
        for name in f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split():
            parts = [p.lower() for p in _NAME_PART.findall(name)]
            if tag not in _NEVER_ASIDE and parts and parts[0] not in _ABOUT_CONTENT and (
                    not ASIDE_NAMES.isdisjoint(parts) or ("header" in parts and not in_article and tag != "article")):
                return True
        return False

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            if tag == "a":
                self._in_link = False
            return
        self._end_block()
        if self._open_tags[tag] > 0:
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._aside:
            self._parts.append(data)
            if self._in_link:
                self._linked += len(data.strip())


def block_values(page: PageBlocks) -> np.ndarray:
    """The smoothed product of length and punctuation ratios of each block's tag path."""
    paths = np.array([page.paths[element] for element, *_ in page.blocks])
    _, path, size = np.unique(paths, return_inverse=True, return_counts=True)
    length, marks = (np.bincount(path, [b[i] for b in page.blocks]) / size for i in (2, 3))
    value = (length * (1 + marks))[path]
    around = np.pad(value, 1, mode="edge")
    return (around[:-2] + 2 * value + around[2:]) / 4


def main_text(html: str) -> str:
    """The article of a page: blocks in page order, one a line, each with single spaces."""
    page = PageBlocks(html)
    if not page.blocks:
        return ""
    value = block_values(page)
    content = value >= CONTENT_SHARE * value.max()
    # Text of the content blocks in each element, then down to the one that holds nearly all of it.
    held = [0] * len(page.parents)
    for (element, text, *_), chosen in zip(page.blocks, content, strict=True):
        held[element] += len(text) * bool(chosen)
    for element in range(len(held) - 1, 0, -1):
        held[page.parents[element]] += held[element]
    article = 0
    for element in range(1, len(held)):
        if page.parents[element] == article and held[element] >= ARTICLE_SHARE * held[0] and page.tags[article] not in _ARTICLES:
            article = element
    whole = page.tags[article] in _ARTICLES
    inside = [False] * len(held)
    inside[article] = True
    for element in range(article + 1, len(held)):
        inside[element] = inside[page.parents[element]]
    # A known article stays whole but for lists of links; elsewhere only content does.
    return "\n".join(text for (element, text, own, _), chosen in zip(page.blocks, content, strict=True)
                     if inside[element] and (chosen or (whole and 2 * own >= len(text))))


def extract_text(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The main text of every page: the columns ``keep``, ``text`` and ``n_chars`` (its code points).

    Headings, paragraphs, lists and tables of the article stay; menus, page headers,
    footers, sidebars, notices, adverts, forms, scripts and reader comments go.  A page
    without such text, and NULL html, give an empty text.  Rows are taken one by one, so
    repeated rows stay.
    """
    source = pages.select(F.struct(*keep).alias("kept"), F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for kept, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([kept, pa.array([main_text(t.decode()) for t in texts], pa.string())], ["kept", "text"])

    texts = source.mapInArrow(run, f"kept {source.schema['kept'].dataType.simpleString()}, text string")
    return texts.select("kept.*", "text", F.char_length("text").cast("long").alias("n_chars"))
