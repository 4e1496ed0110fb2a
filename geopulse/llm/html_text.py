"""Main text of web pages by consensus of the pages of a host.

Pages of one host share a layout. Each page scores its containers by the prose
they hold, and votes for the generalised path (tags and classes, without
numbers) of the best ones. The votes are counted per host, and every page is then read
again at the path that won. A page that lacks the winning path uses the best
container of its own.

Menus, forms and notices are set aside by their tags and by words in their
classes. Such words also name the layout around an article, so they do not count
on an element that holds an article or the page's title.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript template svg iframe".split())
#: Elements that never hold the main text.
ASIDE = frozenset("nav footer aside button select dialog menu head".split()) | RAW
#: Words in class, id or role that mark menus, notices, adverts and comments.
ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|popup|modal|overlay|newsletter|subscribe"
    r"|nav\w*|menu|breadcrumbs?|sidebar|side-?bar|footer|site-?header|masthead|complementary|contentinfo|search|login|share|social"
    r"|related|recommended|comments?|commentlist|disqus|replies|respond)(?:$|[\s_-])",
    re.IGNORECASE,
)
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hgroup hr html"
    " li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
CONTAINERS = frozenset("article body div form main section td".split())
#: Elements that show that the main text is around or inside them.
LANDMARKS = frozenset(("article", "main", "h1"))
#: How strongly an element is set aside: not at all, unless it holds a landmark, or always.
KEPT, DOUBTFUL, DROPPED = range(3)
#: Share of a container's prose that an inner one must hold to stand for it.
NEARLY_ALL = 0.9
#: Keys over which the pages of one host are dealt.
HOST_PARTS = 32
#: A start tag of the second kind ends an open element of the first.
ENDED_BY = {
    "p": BLOCKS - {"body", "html", "td", "th", "tr", "tbody", "thead", "tfoot", "caption", "li", "dd", "dt", "summary", "figcaption"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "tbody", "tfoot"},
    "td": {"td", "th", "tr", "tbody", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "tfoot"},
    "option": {"option"},
}
#: Elements beyond which a start or end tag does not reach.
SCOPES = frozenset("html body article main section div table td th ul ol dl blockquote".split())

#: For each start tag, the open elements that it ends.
ENDS = {tag: [open_tag for open_tag, enders in ENDED_BY.items() if tag in enders] for tag in {t for e in ENDED_BY.values() for t in e}}
NO_SCOPE: frozenset[str] = frozenset()

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>", re.DOTALL)
_NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_SPACE = re.compile(r"\s+")


class Piece(NamedTuple):
    """Text between two tags: its block, and the open containers around it (outermost first)."""

    text: str
    block: int
    around: tuple[int, ...]


class Page(NamedTuple):
    pieces: list[Piece]
    paths: list[str]


class Element(NamedTuple):
    """An open element with its path and number."""

    tag: str
    path: str
    number: int


@lru_cache(maxsize=4096)
def step(tag: str, attributes: str) -> tuple[str, int]:
    """Generalised name of an element, and how strongly it is set aside from the main text."""
    named = {k.lower(): a or b or c for k, a, b, c in _NAMED.findall(attributes)} if "=" in attributes else {}
    doubtful = tag == "form" or any(ASIDE_WORDS.search(value) for value in named.values())
    classes = sorted({re.sub(r"\d+", "", name) for name in named.get("class", "").split()} - {""})
    return ".".join([tag, *classes]), DROPPED if tag in ASIDE else DOUBTFUL if doubtful else KEPT


def read_page(source: str) -> Page:
    """Text pieces of a page outside everything set aside, with their containers.

    Unclosed elements end where the next block or their parent ends.
    """
    # Each element by number: its parent's number, path, whether it is a container, and how strongly it is set aside.
    parents, paths, containers, asides = [-1], [""], [False], [KEPT]
    found: list[tuple[str, int, int]] = []
    stack = [Element("", "", 0)]
    block, at = 0, 0

    def take(text: str) -> None:
        if text:
            found.append((text, block, stack[-1].number))

    def close(tag: str, scopes: frozenset[str]) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag == tag:
                del stack[i:]
                return
            if stack[i].tag in scopes:
                return

    def pardon() -> None:
        """A landmark opens here: what is around it, up to an article or main, is no menu or notice."""
        for element in reversed(stack):
            if asides[element.number] == DOUBTFUL:
                asides[element.number] = KEPT
            elif element.tag in ("article", "main"):
                return

    position = _MARKUP.search(source)
    while position:
        take(source[at : position.start()])
        at = position.end()
        closing, tag = position[1], (position[2] or "").lower()
        if tag in BLOCKS:
            block += 1
        if not tag:
            pass
        elif closing:
            close(tag, NO_SCOPE if tag in SCOPES else SCOPES)
        elif tag in VOID:
            take(" ")
        else:
            for open_tag in ENDS.get(tag, ()):
                close(open_tag, SCOPES)
            name, aside = step(tag, position[3])
            if tag == "header" and not any(element.tag in ("article", "main") for element in stack):
                aside = DROPPED
            if tag in ("html", "body"):
                aside = KEPT
            if tag in LANDMARKS and aside == KEPT:
                pardon()
            if tag in RAW:
                end = re.compile(f"</{tag}\\s*>", re.IGNORECASE).search(source, at)
                at = end.end() if end else len(source)
            elif not position[3].endswith("/"):
                path = f"{stack[-1].path}>{name}"
                parents.append(stack[-1].number)
                paths.append(path)
                containers.append(tag in CONTAINERS)
                asides.append(aside)
                stack.append(Element(tag, path, len(paths) - 1))
        position = _MARKUP.search(source, at)
    take(source[at:])

    # Containers around each element, or None if it or something around it is set aside.
    around: list[tuple[int, ...] | None] = [()]
    for number in range(1, len(paths)):
        outer = around[parents[number]]
        around.append(None if outer is None or asides[number] else (*outer, number) if containers[number] else outer)
    inside = [(text, block, around[number]) for text, block, number in found]
    kept = [path if containers[number] and around[number] is not None else "" for number, path in enumerate(paths)]
    return Page([Piece(text, block, numbers) for text, block, numbers in inside if numbers is not None], kept)


def _is_article(path: str) -> bool:
    return path.rpartition(">")[2].partition(".")[0] in ("article", "main")


def container_scores(page: Page) -> dict[str, int]:
    """Characters of prose of the container paths that may hold the main text.

    Where a page has an ``article`` or ``main``, the outermost ones count, with all
    they hold. Otherwise it is the smallest container with nearly all of the
    page's prose, or a larger one if that has text of its own, such as a title.
    """
    totals: dict[int, int] = {}
    own: dict[int, int] = {}
    scores: dict[str, int] = {}
    for piece in page.pieces:
        length = len(piece.text.strip())
        if not length or not piece.around:
            continue
        article = next((page.paths[number] for number in piece.around if _is_article(page.paths[number])), None)
        if article:
            scores[article] = scores.get(article, 0) + length
        own[piece.around[-1]] = own.get(piece.around[-1], 0) + length
        for number in piece.around:
            totals[number] = totals.get(number, 0) + length
    if scores or not totals:
        return scores
    best, held = None, sum(own.values())
    # Containers are numbered from the outside to the inside, so each one is met after those around it.
    for number in sorted(totals):
        if totals[number] >= NEARLY_ALL * held and (best is None or not own.get(best) or page.paths[best].endswith(">body")):
            best, held = number, totals[number]
    return {page.paths[best]: held} if best is not None else {}


def main_text(page: Page, path: str | None) -> str:
    """Blocks of the containers at ``path``, or at the page's own best path if it has none there."""
    if path not in page.paths:
        scores = container_scores(page)
        path = min(scores, key=lambda p: (-scores[p], p)) if scores else None
    wanted = {i for i, other in enumerate(page.paths) if other == path}
    blocks: dict[int, list[str]] = {}
    for piece in page.pieces:
        if path is None or wanted.intersection(piece.around):
            blocks.setdefault(piece.block, []).append(piece.text)
    texts = (_SPACE.sub(" ", html.unescape("".join(parts))).strip() for parts in blocks.values())
    return "\n\n".join(text for text in texts if text)


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counted: dict[tuple[str, str], int] = {}
        for host, source in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            scores = container_scores(read_page(source or ""))
            if scores:
                best = max(scores.values())
                for path, score in scores.items():
                    if score * 2 > best:
                        counted[host, path] = counted.get((host, path), 0) + 1
        rows = [(host, path, votes) for (host, path), votes in counted.items()]
        columns = list(zip(*rows, strict=True)) or [[], [], []]
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.int64())], ["host", "path", "votes"]
        )


def host_of(url: str) -> Column:
    """Host of a URL in lower case, without user and port; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def host_paths(pages: DataFrame, url: str = "url", source: str = "html") -> DataFrame:
    """The container path with the most votes for each host; the first in text order wins a tie."""
    votes = pages.select(host_of(url).alias("host"), F.col(source)).mapInArrow(_votes, "host string, path string, votes bigint")
    counted = votes.groupBy("host", "path").agg(F.sum("votes").alias("votes"))
    return counted.groupBy("host").agg(F.min_by("path", F.struct(-F.col("votes"), "path")).alias("path"))


def page_texts(pages: DataFrame, page_id: str = "page_id", url: str = "url", source: str = "html") -> DataFrame:
    """page_id, url and main ``text`` of every row of ``pages``.

    The text is empty where a page has none or is null. Pages without a host
    share one consensus. White space inside a block becomes one space; blocks are joined by
    an empty line.
    """

    @F.arrow_udf("string")
    def extract(sources: pa.Array, paths: pa.Array) -> pa.Array:
        rows = zip(sources.to_pylist(), paths.to_pylist(), strict=True)
        return pa.array([main_text(read_page(content or ""), path) for content, path in rows], pa.string())

    part = F.pmod(F.xxhash64(page_id, url), F.lit(HOST_PARTS)).alias("part")
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(source).alias("html"), host_of(url).alias("host"), part)
    # Each host's one path is repeated for all parts, so that the pages of a large host go to many tasks.
    paths = host_paths(pages, url, source).select("host", "path", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(HOST_PARTS - 1).cast("bigint"))).alias("part"))
    with_path = rows.join(paths, ["host", "part"], "left")
    return with_path.select("page_id", "url", extract("html", "path").alias("text"))
