"""The main text of a web page by tag-path ratios.

Text blocks of one page that share a root-to-leaf tag path play the same
role. Each path gets its mean text length and mean punctuation, without link
text. Both are smoothed along the page, multiplied, and compared with a
threshold; the paths above it hold content. The smallest section around
them is the article, and all its blocks are kept but those in menus,
adverts, comments and other boxes marked as such. A marked element that
holds the article itself is layout, not a box.
"""

from __future__ import annotations

import re
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textloom.llm.batches import annotate
from textloom.session import table

TOKEN = re.compile(
    r"""([^<]+)
      | <!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|template|iframe|svg|annotation|object|select)\b[^<>]*>.*?(?:</\2\s*>|\Z)
      | <(/?)([a-z][^\s/>]*)((?:[^<>"']++|"[^"]*"|'[^']*')*+)>
      | </?[a-z!?][^<>]*>
      | (<)""",
    re.S | re.I | re.X,
)
ATTRIBUTE = re.compile(r"""([^\s"'=<>/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
UNSEEN = re.compile(r"display\s*:\s*none", re.I)
PUNCTUATION = re.compile(r"[.,;:!?…。、，；：！？।؟]")

VOID = frozenset("area base br col embed img input link meta param source track wbr".split())
INLINE = frozenset(
    """a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup td th time tt u var wbr
    math mfrac mi mn mo mover mpadded mroot mrow ms mspace msqrt mstyle msub msubsup msup mtext munder munderover semantics""".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Start tags that end an open element of the same kind, and what they can't reach beyond.
SIBLINGS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
SECTIONS = frozenset("html body div main article section center table tbody tr td".split())
ARTICLES = frozenset(("article", "main"))
BOXES = frozenset("nav footer aside button dialog menu fieldset head".split())
# Words of class, id and role attributes that mark what isn't the article.
BOX_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination
    popup promo promotion recommended related reply replies respond search share sharing sidebar signup social sponsor sponsored
    subscribe toolbar widget""".split()
)
# Further words of ids that name a place of the page. Other ids are often made from titles.
PLACE_WORDS = frozenset("block bottom box container header left main page primary right secondary section site top wrapper".split())
# Words of boxes that mark texts by or about others, which can be longer than the article.
OTHERS_WORDS = frozenset("comment comments disqus recommended related replies reply respond".split())
SMOOTHING = np.array([0.25, 0.5, 0.25])
THRESHOLD = 0.2
SECTION_SHARE = 0.85
# What an element is by its tag and attributes. The last two can turn out to be layout around the article.
PLAIN, BOX, MARKED, OTHERS = range(4)


def _kind(tag: str, attributes: str, in_article: bool) -> int:
    if tag in BOXES or tag == "header" and not in_article:
        return BOX
    if tag in ("html", "body", "main"):
        return PLAIN
    named = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
    if "hidden" in named or UNSEEN.search(named.get("style", "")):
        return BOX
    kind = MARKED if tag == "form" else PLAIN
    for attribute in ("class", "role", "id"):
        for name in named.get(attribute, "").split():
            words = [w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)]
            if attribute == "id" and (tag in HEADINGS or not BOX_WORDS | PLACE_WORDS >= set(words)):
                continue
            if words and words[0] not in ("has", "with", "no") and (BOX_WORDS.intersection(words) or "header" in words and not in_article):
                kind = max(kind, OTHERS if OTHERS_WORDS.intersection(words) else MARKED)
    return kind


class _Page:
    """Elements of a page (``parent``, ``tag``, ``path``, ``kind``) and its text blocks (``texts`` in elements ``homes``).

    ``box`` tells if an element is in a box by tag or hidden, ``marked`` is the nearest marked element around it, or 0.
    """

    def __init__(self, html: str):
        self.parent, self.tag, self.path, self.kind = [-1], ["html"], [0], [PLAIN]
        self.paths: dict[tuple[int, str], int] = {}
        self.box, self.marked = [False], [0]
        self.in_link, self.in_article = [False], [False]
        self.texts: list[str] = []
        self.homes: list[int] = []
        self.linked: list[int] = []
        self.open = [0]
        self.run: list[str] = []
        self.run_linked = 0
        for m in TOKEN.finditer(html):
            text, _, end, tag, attributes, sign = m.groups()
            if text or sign:
                self.run.append(text or sign)
                if self.in_link[self.open[-1]]:
                    self.run_linked += len(text or sign)
            elif tag:
                tag = tag.lower()
                if tag not in INLINE:
                    self.end_block()
                elif tag in ("br", "td", "th"):
                    self.run.append(" ")
                if end:
                    self.close({tag}, set() if tag not in INLINE else SECTIONS)
                elif tag not in VOID and tag != "hr":
                    self.start(tag, attributes)
        self.end_block()

    def end_block(self) -> None:
        if not self.run:
            return
        text = " ".join(unescape("".join(self.run)).split())
        if text:
            home = next(e for e in reversed(self.open) if self.tag[e] not in INLINE or self.box[e] or self.marked[e])
            self.texts.append(text)
            self.homes.append(home)
            self.linked.append(min(self.run_linked, len(text)))
        self.run, self.run_linked = [], 0

    def close(self, tags: set[str], beyond: set[str] | frozenset[str]) -> None:
        """End the nearest open element of ``tags``, unless one of ``beyond`` stands between."""
        for i in range(len(self.open) - 1, 0, -1):
            tag = self.tag[self.open[i]]
            if tag in tags:
                del self.open[i:]
                return
            if tag in beyond:
                return

    def start(self, tag: str, attributes: str) -> None:
        if tag in ("html", "body") and tag in (self.tag[e] for e in self.open[1:]):
            return
        if tag in SIBLINGS:
            self.close(*SIBLINGS[tag])
        elif tag not in INLINE:
            self.close({"p"}, SECTIONS | {"li", "blockquote"})
        up = self.open[-1]
        new = len(self.tag)
        kind = _kind(tag, attributes, self.in_article[up]) if tag not in INLINE or attributes else PLAIN
        self.open.append(new)
        self.parent.append(up)
        self.tag.append(tag)
        # A path is a number, given to each path above it and tag.
        self.path.append(self.path[up] if tag in INLINE else self.paths.setdefault((self.path[up], tag), len(self.paths) + 1))
        self.kind.append(kind)
        self.box.append(self.box[up] or kind == BOX)
        self.marked.append(new if kind > BOX else self.marked[up])
        self.in_link.append(self.in_link[up] or tag == "a")
        self.in_article.append(self.in_article[up] or tag in ARTICLES)


def content_paths(paths: list[int], sizes: list[int], marks: list[int]) -> set[int]:
    """Paths whose smoothed, fused ratio of text and punctuation is above the threshold."""
    number = {p: k for k, p in enumerate(dict.fromkeys(paths))}
    of = np.array([number[p] for p in paths])
    n = np.bincount(of)
    fused = np.ones(len(paths))
    for values in (sizes, marks):
        ratio = (np.bincount(of, weights=values) / n)[of]
        fused *= np.convolve(np.concatenate([ratio[:1], ratio, ratio[-1:]]), SMOOTHING, mode="valid")
    mean = np.bincount(of, weights=np.sqrt(fused)) / n
    least = THRESHOLD * mean.max()
    return {p for p, k in number.items() if mean[k] > 0 and mean[k] >= least}


def _content(page: _Page, blocks: list[int]) -> list[int]:
    """For each block, its length without link text if its path holds content or it is in an ``article`` or ``main``, else 0."""
    paths = [page.path[page.homes[i]] for i in blocks]
    sizes = [len(page.texts[i]) - page.linked[i] for i in blocks]
    chosen = content_paths(paths, sizes, [len(PUNCTUATION.findall(page.texts[i])) for i in blocks])
    return [size if path in chosen or page.in_article[page.homes[i]] else 0 for i, path, size in zip(blocks, paths, sizes)]


def _layout(page: _Page) -> set[int]:
    """Marked elements that aren't boxes, as they hold the article: ``main``, the only ``article``, or most of the content.

    The content in a marked element is weighed against that outside all of them, and against other marked elements.
    """
    blocks = [i for i, home in enumerate(page.homes) if not page.box[home]]
    if not any(page.marked[page.homes[i]] for i in blocks):
        return {0}
    articles = [e for e, tag in enumerate(page.tag) if tag in ARTICLES and not page.box[e] and page.marked[e] != e]
    found = {page.marked[e] for e in articles if page.tag[e] == "main" or len(articles) == 1 and page.kind[page.marked[e]] != OTHERS}
    if all(page.marked[e] for e in articles):
        own: dict[int, int] = {}
        for i, size in zip(blocks, _content(page, blocks)):
            e = page.marked[page.homes[i]]
            own[e] = own.get(e, 0) + size
        most = max(own, key=lambda e: (own[e], -e))
        if own[most] * (1 - SECTION_SHARE if page.kind[most] == OTHERS else 1) > own.get(0, 0):
            found.add(most)
    for e in list(found):
        e = page.marked[page.parent[e]] if e > 0 else 0
        while e > 0 and e not in found:
            found.add(e)
            e = page.marked[page.parent[e]]
    return found | {0}


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by an empty line; empty if there is none."""
    page = _Page(html or "")
    layout = _layout(page)
    blocks = [i for i, home in enumerate(page.homes) if not page.box[home] and page.marked[home] in layout]
    if not blocks:
        return ""
    sizes = _content(page, blocks)
    section = 0
    if any(sizes):
        # An article element with nearly all content, or else the smallest section that leaves no content and no heading outside.
        content, headings = [0] * len(page.parent), [0] * len(page.parent)
        for i, size in zip(blocks, sizes):
            content[page.homes[i]] += size
            headings[page.homes[i]] += page.tag[page.homes[i]] in HEADINGS
        for e in range(len(page.parent) - 1, 0, -1):  # parents come first
            content[page.parent[e]] += content[e]
            headings[page.parent[e]] += headings[e]
        section = min((e for e, tag in enumerate(page.tag) if tag in ARTICLES and content[e] >= SECTION_SHARE * content[0]), default=0)
        if not section:
            for e in range(1, len(page.parent)):
                if page.parent[e] == section and page.tag[e] in SECTIONS and content[e] == content[0] and (page.tag[e] == "body" or headings[e] == headings[section]):
                    section = e
        within = {section}
        for e in range(section + 1, len(page.parent)):  # parents come first
            if page.parent[e] in within:
                within.add(e)
        blocks = [i for i in blocks if page.homes[i] in within]
    if page.tag[section] in ("html", "body"):
        # Without a section of the article's own, a list item or line that is all link is a menu entry.
        blocks = [i for i in blocks if page.linked[i] < len(page.texts[i]) or PUNCTUATION.search(page.texts[i]) or page.tag[page.homes[i]] in HEADINGS]
    return "\n\n".join(page.texts[i] for i in blocks)


def extract_main_text(pages: DataFrame, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """``row`` (the columns of ``pages``, or those in ``keep``) and ``text``, the main text of each page.

    Null, empty and text-free pages give an empty text. Plain text without
    any tag is one block. Pages are read alone, so repeated rows get equal
    results. Time grows with a page's length, however deep or broken it is.
    """

    def run(rows: pa.StructArray) -> list[pa.Array]:
        return [pa.array([main_text(h) for h in rows.field(html).to_pylist()], pa.string())]

    return annotate(pages, run, T.StructType([T.StructField("text", T.StringType())]), keep)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text and its length of every web page."""
    texts = extract_main_text(table(spark, data_dir, "pages"), keep=["page_id", "url"])
    return texts.select("row.page_id", "row.url", "text", F.char_length("text").cast("long").alias("n_chars"))
