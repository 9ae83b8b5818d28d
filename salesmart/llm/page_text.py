"""Main text of web pages, with a style tree for each site.

The pages of a host are merged into one tree: a branch is a path of elements with their
classes. Over all pages of the host, the entropy of a branch's layout and that of its text
tell how important it is. Menus, notices and slogans hardly change from page to page; the
article does. Branches of low importance are cut from every page, except for articles in
them, as are elements whose name or class says that they are not content. Pages with the
same article are one piece of evidence.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.lineage import stored
from salesmart.llm.urls import host_of
from salesmart.llm.words import with_id

#: A branch is judged when at least so many pages of its host have it, with different articles.
MIN_PAGES = 10
#: A branch goes if its entropy is under this part of that of the host's whole pages.
MIN_IMPORTANCE = 0.2

#: Elements whose content is never text of the page.
SILENT = "script|style|noscript|template|svg|math|iframe|object|canvas|audio|video|select|textarea|button|title|head"
#: The rest of a tag. Quotes count only where a value begins; elsewhere they are plain characters.
REST = r"(?:=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>\"'][^\s>]*+)|[^>])*+"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:svg|math)(?:\s[^>]*)?/>|<({SILENT})(?=[\s/>]){REST}>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)({REST})(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"([^\s=/>]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))")
#: Words in a class, id or role that mark what is not content.
NOT_CONTENT = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|promoted|related|replies|share|sharing|sidebar|social|sponsored|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Inside an article only these elements go by name, and only if a whole name says so.
CONTAINERS = frozenset("div section aside ul ol".split())
#: Names of articles that readers wrote.
READERS = frozenset("comment comments reply replies".split())
BOILERPLATE = frozenset("nav aside footer form dialog menu".split())
ARTICLE = frozenset("article main".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split())
#: Elements that hold running text; they are part of their branch and never cut by themselves.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th tr tbody thead caption blockquote pre figcaption br hr body html".split())


@dataclass
class Node:
    """An open element: its branch, and whether its text counts."""

    tag: str
    path: str
    silent: bool
    article: bool
    cut: bool = False


@dataclass
class Page:
    """Text blocks in order, those of articles, and what each branch holds."""

    blocks: list[str] = field(default_factory=list)
    in_article: list[bool] = field(default_factory=list)
    content: dict[str, int] = field(default_factory=dict)
    layout: dict[str, int] = field(default_factory=dict)


def _names(attributes: str) -> str:
    """Classes, id and role of an element."""
    if "=" not in attributes:
        return ""
    return " ".join(a or b or c for name, a, b, c in ATTRIBUTE.findall(attributes) if name.lower() in ("class", "id", "role"))


def _is_no_content(tag: str, names: str, in_article: bool) -> bool:
    """Whether the element's names say that it is not content."""
    if tag in ("body", "html") or not names:
        return False
    if tag in ARTICLE:
        return not READERS.isdisjoint(names.lower().split())
    if in_article:
        return tag in CONTAINERS and any(NOT_CONTENT.fullmatch(name) for name in names.split())
    return NOT_CONTENT.search(names) is not None


def read_page(html: str, cut: frozenset[str] = frozenset()) -> Page:
    """Walk through a page once, leaving out boilerplate elements and the branches in ``cut``."""
    page, open_, words = Page(), [Node("", "", False, False)], []

    def close_block() -> None:
        text = " ".join(unescape("".join(words)).split())
        words.clear()
        if text:
            page.blocks.append(text)
            page.in_article.append(open_[-1].article)

    def add(text: str) -> None:
        node = open_[-1]
        if node.silent or node.cut or not text:
            return
        words.append(text)
        if not text.isspace():
            code, path = text.strip().encode(), node.path
            while True:
                page.content[path] = zlib.crc32(code, page.content.get(path, 0))
                if not path:
                    break
                path = path.rpartition("/")[0]

    at = 0
    for token in TOKEN.finditer(html):
        add(html[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            words.append(" ")
            continue
        if tag not in INLINE:
            close_block()
        if token[2]:
            depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i].tag == tag), 0)
            if depth:
                del open_[depth:]
            continue
        if tag not in INLINE:
            # A new block ends an open paragraph, and inline elements left open in it.
            while open_[-1].tag in INLINE or open_[-1].tag == "p":
                open_.pop()
        parent = open_[-1]
        page.layout[parent.path] = zlib.crc32(tag.encode(), page.layout.get(parent.path, 0))
        if tag in VOID or token[4].endswith("/") and tag not in ARTICLE:
            continue
        names = _names(token[4])
        branch = tag not in INLINE and tag not in TEXT_BLOCKS
        path = f"{parent.path}/{tag}.{re.sub(r'[0-9/]+', '0', names)}" if branch else parent.path
        article = parent.article or tag in ARTICLE
        named = _is_no_content(tag, names, parent.article)
        silent = parent.silent or tag in BOILERPLATE or tag == "header" and not article or named
        open_.append(Node(tag, path, silent, article, not article and (parent.cut or branch and path in cut)))
    add(html[at:])
    close_block()
    return page


def main_text(html: str | None, cut: frozenset[str] = frozenset()) -> str:
    """Blocks of the page's articles, or of the whole page if it has none, with an empty line between."""
    return _main_blocks(read_page(html or "", cut))


def _main_blocks(page: Page) -> str:
    only = any(page.in_article)
    return "\n\n".join(text for text, inside in zip(page.blocks, page.in_article, strict=True) if inside or not only)


def _branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html"), strict=True):
            page = read_page(html.as_py() or "")
            article = int.from_bytes(blake2b(_main_blocks(page).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)
            rows += [(host, article, path, code, page.layout.get(path, 0)) for path, code in page.content.items()]
        columns = list(zip(*rows, strict=True)) or [[], [], [], [], []]
        types = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["host", "article", "path", "content", "layout"])


def unimportant_branches(pages: DataFrame) -> DataFrame:
    """Branches to cut, from rows (host, html): rows (host, cut), cut being a list of paths."""
    found = pages.mapInArrow(_branches, "host string, article long, path string, content long, layout long")
    once = found.groupBy("host", "article", "path").agg(F.min(F.struct("content", "layout")).alias("codes"))
    seen = once.select("host", "path", "codes.*").checkpoint()

    def entropy(column: str) -> DataFrame:
        """Entropy over the different articles whose pages have the branch, as a part of the most that is possible."""
        values = seen.groupBy("host", "path", column).agg(F.count("*").alias("n"))
        sums = values.groupBy("host", "path").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("nlogn"))
        part = 1 - F.col("nlogn") / (F.col("pages") * F.log("pages"))
        return sums.filter(F.col("pages") >= MIN_PAGES).select("host", "path", part.alias(column))

    tree = entropy("content").join(entropy("layout"), ["host", "path"]).withColumn("importance", F.greatest("content", "layout")).checkpoint()
    whole = tree.filter("path = ''").select("host", F.col("importance").alias("usual"))
    low = tree.filter("path != ''").join(whole, "host").filter(F.col("importance") < F.col("usual") * MIN_IMPORTANCE)
    return low.groupBy("host").agg(F.sort_array(F.collect_list("path")).alias("cut"))


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Main text of every page.

    Returns per input row: the id, the url, ``text`` (blocks with an empty line between,
    empty if there are none or the html is null) and ``n_chars``, its code points. Pages
    without a host in their url are judged together. Articles themselves are never cut.
    Needs a checkpoint folder.
    """
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), host_of(F.col(url_column)).alias("host"), F.col(html_column).alias("html"))
    # Stored first: by its size Spark sends the table to every task or, if it is large, splits hosts of very many pages.
    cut = stored(unimportant_branches(rows.select("host", "html")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), frozenset(paths or ())) for html, paths in zip(batch.column("html"), batch.column("cut").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["id", "url", "text", "n_chars"]
            )

    joined = rows.join(cut, "host", "left").select("id", "url", "html", "cut")
    schema = with_id(rows, "url string, text string, n_chars long")
    return joined.mapInArrow(run, schema).withColumnRenamed("id", id_column).withColumnRenamed("url", url_column)
