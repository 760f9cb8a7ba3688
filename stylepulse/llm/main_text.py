"""The main text of web pages, found where the pages of a host agree that it is.

Each page is read into blocks of text, each with the path of the containers around it. A
container's path names tags and classes, without numbers, so that pages made from one template
share it. On its own, a page votes for the innermost container that holds most of its prose,
not counting menus, adverts and the like. Votes are added up per host, and every page is
then read again: its text is what stands in the path with the most votes among those that the
page has. A short article below a long discussion is so found where the host's other pages have theirs.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from stylepulse.llm.corpus import checkpointed, read
from stylepulse.llm.url_filter import split_url

#: Shorter blocks say nothing about where the article is, unless they are headings or links.
PROSE_CHARS = 80
#: Hosts keep this many paths; a page that has none of them uses its own best one.
PATHS_PER_HOST = 50
#: The hosts' paths are sent to all tasks up to this many characters, and joined by host beyond.
BROADCAST_CHARS = 20_000_000

#: What follows a tag's name, up to its end: only a quote after an equals sign hides one.
_MORE = r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+"
_TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg|math|object|select)\b{_MORE}>.*?(?:</(?P=raw)\b[^>]*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<more>{_MORE})>|<[!?/][^>]*(?:>|\Z)|<[a-z][^<>]*\Z",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"([a-z-]+)\s*(?:=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.IGNORECASE)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Tags without an end.
_VOID = frozenset("area base br col embed hr img input link meta param source track".split())
#: Blocks that end where another of their kind starts, and what bounds them.
_SIBLINGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}), "option": ({"option"}, {"select"}),
}
#: Tags that open a block of their own and end an open paragraph.
_ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINERS = frozenset("html body article main section div td center blockquote".split())

#: Elements that never belong to an article.
_OUTSIDE_TAGS = frozenset("head nav footer aside form button dialog".split())
_OUTSIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar toolbar".split())
#: Classes and ids, or their first or last parts, of menus, adverts, notices, reader comments and other side matter.
_OUTSIDE_NAMES = re.compile(
    r"(?:^|\s)(?!(?:has|with|no|without)[-_])(?:[a-z0-9]+[-_]+)*?"
    r"(?:ads?|advert(?:s|isements?|ising)?|adsbygoogle|banners?|sponsor(?:s|ed)?|promos?|promotions?|menus?|nav|navbar|navigation|breadcrumbs?|pagination|pager"
    r"|footer|sidebars?|aside|cookies?|consent|gdpr|notices?|alerts?|popup|modal|overlay|newsletter|subscribe|subscription|signup|login|paywall"
    r"|comments?|disqus|respond|replies|discussion|share|sharing|social|related|recommended|recommendations|masthead|toolbar|search)"
    r"(?:[-_]+(?:box|bar|list|area|section|container|wrapper|wrap|block|inner|outer|content|links?|items?|left|right|top|bottom|slot|unit|form|message|thread|[0-9]+))*(?=\s|$)"
)
#: Readers' comments can be articles of their own; other names on an article tell its subject.
_COMMENT_NAMES = re.compile(r"(?:^|\s)(?:comment|reply)(?=[\s_-]|$)")
_HEADER_NAMES = re.compile(r"(?:^|\s)(?:(?:site|page|global|main|top)[-_]?)?header(?=\s|$)")
#: The end of a path that is an article.
_ARTICLE = re.compile(r">(?:article[^>]*|[^>]*[.](?:[a-z]+[-_])*(?:article|post|entry|story)(?:[-_](?:body|content|text|main))?(?:[.][^>]*)?)$")
_ARTICLE_NAMES = re.compile(r"(?:^|[\s_-])(?:article|post|entry|story|content)(?=[\s_-]|$)")


class Block(NamedTuple):
    """A piece of text between block tags."""

    path: str
    text: str
    linked: int
    outside: bool
    heading: str


class _Open(NamedTuple):
    """An element around the text at hand."""

    tag: str
    path: str
    outside: bool
    article: bool


def _opened(tag: str, more: str, parent: _Open) -> _Open:
    values = {name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(more)} if "=" in more or "hidden" in more else {}
    classes = unescape(values.get("class", "")).lower()
    names = f"{classes} {values.get('id', '').lower()}"
    outside = parent.outside or tag in _OUTSIDE_TAGS or "hidden" in values or values.get("role", "").lower() in _OUTSIDE_ROLES
    if not outside and names != " " and tag not in ("html", "body", "main"):
        outside = bool((_COMMENT_NAMES if tag == "article" else _OUTSIDE_NAMES).search(names))
    if not outside and not parent.article:
        outside = tag == "header" or tag != "body" and bool(_HEADER_NAMES.search(names))
    path = parent.path
    if tag in _CONTAINERS:
        general = sorted({re.sub(r"\d+", "#", name) for name in classes.split()}) if tag not in ("html", "body") else []
        path = f"{path}>{'.'.join([tag, *general])}"
    return _Open(tag, path, outside, parent.article or tag in ("article", "main") or bool(_ARTICLE_NAMES.search(classes)) and tag != "body")


def _closed(around: list[_Open], tags: set[str] | frozenset[str], bounds: set[str] | frozenset[str]) -> None:
    """Leave the innermost element of ``tags``, unless one of ``bounds`` lies within it."""
    for place in range(len(around) - 1, 0, -1):
        if around[place].tag in tags:
            del around[place:]
            return
        if around[place].tag in bounds:
            return


def blocks(html: str) -> Iterator[Block]:
    """The texts of a page in order, with white space turned into single spaces and character references decoded."""
    around = [_Open("", "", False, False)]
    pieces: list[str] = []
    linked, in_link, last = 0, False, 0

    def text() -> Iterator[Block]:
        joined = " ".join(unescape("".join(pieces)).split())
        if joined:
            yield Block(around[-1].path, joined, min(linked, len(joined)), around[-1].outside, around[-1].tag if around[-1].tag in _HEADINGS else "")

    for token in _TOKEN.finditer(html):
        piece = html[last : token.start()]
        last = token.end()
        if piece:
            pieces.append(piece)
            linked += len(piece) if in_link else 0
        tag = (token["tag"] or "").lower()
        if tag == "a":
            in_link = not token["end"]
        if not tag or tag in _INLINE:
            continue
        yield from text()
        pieces, linked = [], 0
        if token["end"]:
            _closed(around, {tag}, frozenset() if tag in _CONTAINERS else _CONTAINERS)
        elif tag not in _VOID:
            if tag in _ENDS_PARAGRAPH:
                _closed(around, {"p"}, _ENDS_PARAGRAPH - {"p"})
            if tag in _SIBLINGS:
                _closed(around, *_SIBLINGS[tag])
            if tag == "body":
                del around[2 if len(around) > 1 and around[1].tag == "html" else 1 :]
            around.append(_opened(tag, token["more"], around[-1]))
    pieces.append(html[last:])
    yield from text()


def _within(path: str, container: str) -> bool:
    return path == container or path.startswith(f"{container}>")


def best_container(found: list[Block]) -> tuple[str, float] | None:
    """The container that the page's prose points to, and its share of that prose.

    The way leads from the page inwards, always to the part with more than half of the prose,
    and ends at an article or where the main heading would be left behind.
    """
    prose: Counter[str] = Counter()
    titles: Counter[str] = Counter()
    parts: dict[str, set[str]] = defaultdict(set)
    for block in found:
        if block.outside:
            continue
        size = len(block.text)
        worth = size - 2 * block.linked if block.heading or size >= PROSE_CHARS else -block.linked
        path = block.path
        while path:
            prose[path] += worth
            titles[path] += block.heading == "h1"
            outer = path.rpartition(">")[0]
            parts[outer].add(path)
            path = outer
    whole = sum(max(prose[part], 0) for part in parts[""])
    path, inside, heads = "", whole, 0
    while parts[path]:
        part = max(parts[path], key=lambda part: (prose[part], part))
        if 2 * prose[part] <= inside or titles[part] < heads and not _ARTICLE.search(part):
            break
        path, inside, heads = part, prose[part], titles[part]
        if _ARTICLE.search(path):
            break
    return (path, inside / whole) if path else None


def text_within(found: list[Block], paths: list[str]) -> str:
    """The article's text: that of the first of ``paths`` which the page has text in, or of its own best container."""
    inside = [block for block in found if not block.outside]
    own = best_container(found)
    for path in [*paths, *([own[0]] if own else []), ""]:
        texts = [block.text for block in inside if not path or _within(block.path, path)]
        if texts:
            return " ".join(texts)
    return ""


def _votes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        best = ((host, best_container(list(blocks(html)))) for host, html in zip(frame["host"], frame["html"]))
        rows = pd.DataFrame([(host, *found) for host, found in best if found], columns=["host", "path", "votes"])
        yield rows.groupby(["host", "path"], as_index=False).agg({"votes": "sum"})


def host_paths(pages: DataFrame) -> DataFrame:
    """``host`` and its ``paths``, those with the most votes first, from pages with ``host`` and ``html``."""
    votes = pages.where("html is not null").select("host", "html").mapInPandas(_votes, "host string, path string, votes double")
    # Rounding makes the order of additions irrelevant.
    added = votes.groupBy("host", "path").agg(F.round(F.sum("votes"), 6).alias("votes"))
    place = F.row_number().over(Window.partitionBy("host").orderBy(F.desc("votes"), F.desc(F.length("path")), "path"))
    ranked = added.withColumn("place", place).where(F.col("place") <= PATHS_PER_HOST)
    return ranked.groupBy("host").agg(F.array_sort(F.collect_list(F.struct("place", "path")))["path"].alias("paths"))


def extract(pages: DataFrame, *, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``page_id``, ``url`` and the ``text`` of the article of every row of ``pages``.

    Blocks are joined by one space. Null and empty pages have an empty text, pages without a host
    vote among themselves, long pages are read whole, repeated rows stay, and a table without rows gives none.
    """
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), split_url(F.col(url))[0].alias("host"), F.col(html).alias("html"))
    chosen = checkpointed(host_paths(rows))
    size = chosen.agg(F.sum(F.length(F.array_join("paths", "")) + F.length("host"))).first()[0] or 0
    known = rows.join(F.broadcast(chosen) if size <= BROADCAST_CHARS else chosen, "host", "left")

    @F.pandas_udf("string")
    def article(page: pd.Series, paths: pd.Series) -> pd.Series:
        known = (([] if of_host is None else list(of_host)) for of_host in paths)
        return pd.Series([text_within(list(blocks(source or "")), of_host) for source, of_host in zip(page, known)], dtype=object)

    return known.select("page_id", "url", article("html", "paths").alias("text"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract(read(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
