"""Main text of web pages by consensus of each host's pages.

What is marked as menu, advert, comment and the like is removed first. Every page then scores its
containers by how much of the page's running text they hold and how few lines of links. The scores are
votes for the container's path (tags and classes, numbers left out), summed per host in Spark; each
page is then extracted by its host's winning path.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.batches import bound_batches
from ledgerlake.llm.linking import look_up_by_share

#: Elements whose content is never text, skipped as a whole.
_OPAQUE = "script|style|noscript|template|iframe|object|svg|canvas|select|textarea|title"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_OPAQUE})\b(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>|<[!?][^>]*+>",
    re.I | re.S,
)
_ATTRIBUTE = re.compile(r"""([a-z-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements that begin a line of their own.
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A new element of the first kind ends an open one of the second.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SCOPES = frozenset("ul ol dl table article section div body td th menu".split())
#: Elements that can hold an article's headings and paragraphs side by side; only these are voted for.
_CONTAINERS = frozenset("html body main article section div td center details".split())
#: Elements, roles and words of class or id that mark what isn't the article.
_ASIDE_TAGS = frozenset("head nav header footer aside form menu button dialog label fieldset".split())
_ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu menubar form".split())
_ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising adsense banner breadcrumb breadcrumbs comment comments commentlist disqus "
    "consent cookie cookies footer gdpr header masthead menu menus modal nav navbar navigation newsletter notice notices overlay "
    "pagination popup promo promoted promotion related reply replies respond share sharing sidebar signup social sponsor sponsored "
    "subscribe subscription toolbar widget widgets".split()
)
_WHOLE = frozenset("html body main article".split())
#: Scores are whole numbers, so that sums over a host's pages are exact: a heading in a very long article still counts.
UNITS = 10**8
_NOT_WORD = re.compile(r"[^a-z]+")
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")


@dataclass(slots=True)
class _Element:
    tag: str
    path: int  # a hash of the path's steps: deep pages would hold long ones
    depth: int
    aside: bool
    parent: _Element | None
    text: int = 0
    links: int = 0


@dataclass(slots=True)
class _Page:
    elements: list[_Element]  # each after its parent
    blocks: list[tuple[_Element, str]] = field(default_factory=list)


def _is_aside(tag: str, attributes: str) -> bool:
    if tag in _ASIDE_TAGS or re.search(r"(?:^|\s)hidden(?:\s|=|/|$)", _ATTRIBUTE.sub(_hidden_alone, attributes), re.I):
        return True
    given = _attributes(attributes)
    if given.get("aria-hidden") == "true" or given.get("role", "").lower() in _ASIDE_ROLES:
        return True
    if re.search(r"display\s*:\s*none", given.get("style", ""), re.I):
        return True
    named = _CAMEL.sub(" ", f"{given.get('class', '')} {given.get('id', '')}").lower()
    return tag not in _WHOLE and not _ASIDE_WORDS.isdisjoint(_NOT_WORD.split(named))


def _hidden_alone(attribute: re.Match) -> str:
    return " hidden " if attribute[1].lower() == "hidden" else " "


def _attributes(text: str) -> dict[str, str]:
    return {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(text)}


def _read(page: str) -> _Page:
    """The page's elements and its blocks of text, each with the element that holds it; without what is marked as no article."""
    here = _Element("", 0, 0, False, None)
    found = _Page([here])
    open_tags: Counter[str] = Counter()
    line: list[str] = []
    linked = 0  # characters of the line inside links
    in_link = False
    muted, inner = "", []  # the removed inline element that is open, and the elements open inside it

    def add(text: str) -> None:
        nonlocal linked
        if text and not muted and not here.aside:
            line.append(text)
            linked += len(text) if in_link else 0

    def end_line() -> None:
        nonlocal linked
        if line and (text := " ".join(entities.unescape("".join(line)).split())):
            found.blocks.append((here, text))
            if 2 * linked > sum(map(len, line)):
                here.links += len(text)
            else:
                here.text += len(text)
        line.clear()
        linked = 0

    def close(upto: _Element) -> None:
        """End the open elements up to and with ``upto``."""
        nonlocal here
        while True:
            ended, here = here, here.parent
            open_tags[ended.tag] -= 1
            if ended is upto:
                return

    position = 0
    for mark in _MARKUP.finditer(page):
        add(page[position : mark.start()])
        position = mark.end()
        tag = (mark[3] or "").lower()
        if not tag:
            continue
        ends, block = bool(mark[2]), tag in _BLOCKS
        if muted:
            if tag in _EMPTY or not (block or tag == muted):
                continue
            if not ends:
                inner.append(tag)
                continue
            if tag in inner:
                while inner.pop() != tag:
                    pass
                continue
            if tag != muted and not open_tags[tag]:
                continue
            muted = ""
            inner.clear()
            if not block:
                continue
        if not block:
            if tag == "br":
                add(" ")
            elif tag == "a":
                in_link = not ends
            if not ends and tag not in _EMPTY and not here.aside and (mark[4] or tag in _ASIDE_TAGS) and _is_aside(tag, mark[4]):
                muted = tag
            continue
        if ends:
            if open_tags[tag]:
                end_line()
                opened = here
                while opened.tag != tag:
                    opened = opened.parent
                close(opened)
            continue
        end_line()
        if tag in _EMPTY:
            continue
        if here.tag == "p":
            close(here)
        if tag in _ENDS:
            opened = here
            while opened.parent and opened.tag not in _SCOPES and opened.tag not in _ENDS[tag]:
                opened = opened.parent
            if opened.tag in _ENDS[tag]:
                close(opened)
        classes = sorted(re.sub(r"\d+", "#", _attributes(mark[4]).get("class", "")).split())[:3] if mark[4] else ()
        path = xxhash.xxh64_intdigest(".".join((tag, *classes)).encode("utf-8", "replace"), seed=here.path)
        here = _Element(tag, path, here.depth + 1, here.aside or _is_aside(tag, mark[4]), here)
        open_tags[tag] += 1
        found.elements.append(here)
    add(page[position:])
    end_line()
    for element in reversed(found.elements[1:]):
        element.parent.text += element.text
        element.parent.links += element.links
    return found


def _scores(page: _Page) -> dict[int, tuple[int, int]]:
    """Per container path its score in units of 1 / ``UNITS``, and its depth, by which the innermost of equal ones wins.

    The score is the share of the page's running text in it times the share of running text in all it holds.
    """
    total = page.elements[0].text
    held: dict[int, list[int]] = {}
    for element in page.elements:
        if element.text and element.tag in _CONTAINERS:
            sums = held.setdefault(element.path, [0, 0, element.depth])
            sums[0] += element.text
            sums[1] += element.text + element.links
    return {path: (UNITS * text * text // (total * every), depth) for path, (text, every, depth) in held.items()}


def _text(page: _Page, path: int | None) -> str:
    """The blocks inside the elements of ``path``; if these hold less than half of what the page's own best ones do, of those."""
    scores = _scores(page)
    best = max(scores, key=scores.get, default=0)
    chosen = path if path in scores and 2 * scores[path][0] >= scores[best][0] else best
    inside: set[int] = set()
    for element in page.elements:
        if element.path == chosen or id(element.parent) in inside:
            inside.add(id(element))
    return "\n".join(text for element, text in page.blocks if id(element) in inside)


def _signed(path: int) -> int:
    return path - (1 << 64) if path >> 63 else path


def _vote(pages: pa.Array) -> pa.Array:
    votes = []
    for page in pages.to_pylist():
        scores = _scores(_read(page or ""))
        least = max(scores.values(), default=(0, 0))[0] / 2
        votes.append([{"path": _signed(p), "score": s, "depth": d} for p, (s, d) in scores.items() if s >= least])
    return pa.array(votes, pa.list_(pa.struct({"path": pa.int64(), "score": pa.int64(), "depth": pa.int64()})))


def _extract(pages: pa.Array, paths: pa.Array) -> pa.Array:
    chosen = (None if path is None else path % (1 << 64) for path in paths.to_pylist())
    return pa.array([_text(_read(page or ""), path) for page, path in zip(pages.to_pylist(), chosen, strict=True)], pa.string())


def main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``key``, ``url`` and ``text`` of every page: the article's blocks in order, joined by line ends.

    A page without running text, or a null one, has an empty text. Pages whose address has no host
    vote together. Repeated rows each vote and each give a row; other columns are ignored.
    """
    bound_batches(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rows = pages.select(F.col(key).alias("_key"), F.col(url).alias("_url"), F.col(html).alias("_html"), host.alias("_host"))
    votes = F.arrow_udf(_vote, "array<struct<path:long,score:long,depth:long>>")("_html")
    votes = rows.select("_host", F.posexplode_outer(votes).alias("_place", "_vote"))
    first = F.coalesce(F.col("_place"), F.lit(0)) == 0
    sums = votes.groupBy("_host", "_vote.path", "_vote.depth").agg(F.sum("_vote.score").alias("score"), F.count_if(first).alias("_pages"))
    winners = sums.groupBy("_host").agg(F.max(F.struct("score", "depth", "path")).alias("_best"), F.sum("_pages").alias("_pages"))
    winners = winners.select("_host", F.col("_best.path").alias("_path"), "_pages").checkpoint()
    text = F.arrow_udf(_extract, "string")("_html", "_path")
    joined = look_up_by_share(rows, winners, ["_host"], F.xxhash64("_key", "_url", "_html"), "_pages")
    return joined.select(F.col("_key").alias(key), F.col("_url").alias(url), text.alias("text"))
