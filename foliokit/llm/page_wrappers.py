"""Main text of web pages by wrappers inferred from pages of the same host.

A page is read as a stream of text blocks, each named by the elements around it.
The wrapper of a host is a regular expression without unions over such names,
and the streams of all its pages are aligned into it: a block that only some
pages have becomes optional, blocks that can come again after each other become
one repeated group, and a block whose text differs between pages becomes a slot.

What the alignment needs is which block follows which, how often and with what
text.  These are sums, so that pages are aligned where they are read, in any
order, and a hot host is no more work for one task than a small one.  Every name
stands at one place of the expression; a page is therefore matched by looking
its blocks up.  Its main text is what fills the slots of the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from os.path import commonprefix
from typing import NamedTuple
from zlib import crc32

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliokit.llm.storage import free_name, join_small, saved

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|svg|iframe|title)\b.*?(?:</\1\s*>|\Z)"
    r"""|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)([^>]*)(?:>|\Z)""",
    re.S | re.I)
_NAMES = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements that stand inside a line of text, and those without an end.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr br img".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open one of the same kind.
CLOSING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}
#: Elements and words in names that mark what is no part of an article, and
#: words that may stand beside them in such a name.
ASIDE = frozenset("head nav header footer aside form button dialog menu".split())
ASIDE_NAMES = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie "
                        "cookies consent disqus footer login menu modal nav navbar navigation newsletter notice notices "
                        "pagination popup promo related replies respond share sharing sidebar social sponsor sponsored "
                        "subscribe toolbar widget".split())
BESIDE_NAMES = frozenset("area bar block bottom box button buttons container content form inner item left links list main "
                         "page posts right section site text top wrap wrapper".split())
ARTICLE_NAMES = frozenset("main article articlebody post-content entry-content article-body article-content".split())
#: Elements without a meaning of their own, told apart by what comes first in them.
PLAIN = frozenset("div section td center".split())

#: Pages of a host that must agree on a text before it counts as part of the template.
MIN_PAGES = 5
#: An element marked as the article is believed if it has this share of the text.
MARKED_SHARE = 0.1
#: Characters of text that a main heading counts for.
HEADING_CHARS = 200
#: Elements deeper than this are named by the last one above.
MAX_DEPTH = 64
#: Places that a task holds before it passes them on.
HELD_PLACES = 200_000


class Block(NamedTuple):
    """Text of a page between two structural tags: its path, and its characters inside links."""

    path: str
    text: str
    linked: int


class Place(NamedTuple):
    """A block after a certain other one, over all pages of a host.

    `firsts` counts pages on which it is the first block of its path; `low` and
    `high` are the least and greatest checksum of its text on a page.
    """

    before: str
    path: str
    pages: int
    firsts: int
    chars: int
    linked: int
    low: int
    high: int


PLACE = "before string, path string, pages long, firsts long, chars long, linked long, low long, high long"


def _is_aside(name: str) -> bool:
    """Whether a class or id names something beside the article: `share-buttons`, but not `social-history`."""
    words = {x for x in re.split(r"[-_:\d]+", name) if x}
    return not words.isdisjoint(ASIDE_NAMES) and words <= ASIDE_NAMES | BESIDE_NAMES


def _element(name: str, attributes: str, in_article: bool) -> str:
    """Name of an element: ! marks what is aside, * what is an article.

    Ids and words with digits are left out, as they may be those of one page.
    The header of an article is part of it.
    """
    found = [(m[1].lower() == "class", w) for m in _NAMES.finditer(attributes)
             for w in (m[2] or m[3] or m[4] or "").lower().split()]
    article = name in ("article", "main") or any(w in ARTICLE_NAMES for _, w in found)
    aside = name in ASIDE and not (name == "header" and in_article) or not article and any(_is_aside(w) for _, w in found)
    own = next((w for is_class, w in found if is_class and not re.search(r"\d", w)), "")
    return ("!" if aside else "*" if article else "") + f"{name}.{own}".rstrip(".").replace("/", "|")


def blocks(html: str | None) -> list[Block]:
    """The text blocks of a page in order, with white space made even."""
    found: list[Block] = []
    stack: list[tuple[str, str]] = []  # names and paths of the open elements
    text: list[str] = []
    linked = 0
    in_link = False

    def path(first: str) -> str:
        """Path of the innermost element, whose first content this is if it has none yet."""
        if not stack:
            return ""
        name, own = stack[-1]
        if own.endswith(">"):
            stack[-1] = name, own + first
        return stack[-1][1]

    def end() -> None:
        nonlocal linked
        line = " ".join(unescape("".join(text)).split())
        if line:
            found.append(Block(path("text"), line, min(linked, len(line))))
        text.clear()
        linked = 0

    at, html = 0, html or ""
    for m in _MARKUP.finditer(html):
        text.append(html[at : m.start()])
        if in_link:
            linked += m.start() - at
        at = m.end()
        name = (m[3] or m[6] or "").lower()
        if name in INLINE or not name:
            text.append(" " if name in ("br", "img") else "")
            in_link = not (m[2] or m[5]) if name == "a" else in_link
            continue
        end()
        if m[2] or m[5]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                del stack[depth:]
        elif name not in VOID:
            if stack and stack[-1][0] == "p" or stack and stack[-1][0] in CLOSING.get(name, ()):
                stack.pop()
            above = path(name)
            if len(stack) < MAX_DEPTH:
                own = _element(name, m[4] or m[7] or "", "*" in above)
                above += f"/{own}>" if own in PLAIN else f"/{own}"
            stack.append((name, above))
    text.append(html[at:])
    end()
    return found


def _places(page: list[Block]) -> dict[tuple[str, str], Place]:
    """The places of one page."""
    out: dict[tuple[str, str], Place] = {}
    seen: set[str] = set()
    before = ""
    for path, text, linked in page:
        old = out.get((before, path)) or Place(before, path, 1, int(path not in seen), 0, 0, 0, 0)
        checksum = crc32(text.encode("utf-8", "replace"), old.low)
        out[before, path] = old._replace(chars=old.chars + len(text), linked=old.linked + linked, low=checksum, high=checksum)
        seen.add(path)
        before = path
    return out


def _aligned(a: Place | None, b: Place) -> Place:
    """What is known of a place from the pages of both."""
    return b if a is None else Place(a.before, a.path, *(x + y for x, y in zip(a[2:6], b[2:6], strict=True)),
                                     min(a.low, b.low), max(a.high, b.high))


def groups(places: list[Place]) -> list[list[str]]:
    """Paths in page order, those that can come again after each other in one group."""
    after: dict[str, list[str]] = {"": []}
    back: dict[str, list[str]] = {"": []}
    for x in sorted(places):
        for edges, start, stop in ((after, x.before, x.path), (back, x.path, x.before)):
            edges.setdefault(start, []).append(stop)
            edges.setdefault(stop, [])

    def reached(start: str, edges: dict[str, list[str]], seen: set[str]) -> list[str]:
        """What can be reached from `start`, each after all that follows it."""
        out, open_ = [], [(start, iter(edges[start]))]
        seen.add(start)
        while open_:
            step = next((x for x in open_[-1][1] if x not in seen), None)
            if step is None:
                out.append(open_.pop()[0])
            else:
                seen.add(step)
                open_.append((step, iter(edges[step])))
        return out

    order = reached("", after, set())[::-1]
    seen = {""}
    rank = {path: i for i, path in enumerate(order)}
    return [sorted(reached(path, back, seen), key=rank.__getitem__) for path in order if path not in seen]


def pattern(places: list[Place]) -> str:
    """The wrapper as a regular expression over block paths, for people to read."""
    pages = sum(x.pages for x in places if not x.before)
    firsts: dict[str, int] = {}
    for x in places:
        firsts[x.path] = firsts.get(x.path, 0) + x.firsts
    again = {x.path for x in places if x.before == x.path}
    out = []
    for group in groups(places):
        parts = " ".join(path + "?" * (len(group) > 1 and firsts[path] < pages) for path in group)
        repeated = len(group) > 1 or group[0] in again
        optional = max(firsts[path] for path in group) < pages
        out.append(f"({parts}){'*' if optional else '+'}" if repeated else parts + "?" * optional)
    return " ".join(out)


def _inside(path: str, container: str) -> bool:
    return f"{path}/".startswith(f"{container}/")


def _key(before: str, path: str) -> str:
    return f"{before} {path}"


def article(places: list[Place]) -> tuple[str, list[str]]:
    """The element of a wrapper that holds the article, and the places in it that are template.

    Template is a text that all pages with this place share (at least
    `MIN_PAGES`), unless they share their heading too and so are copies, and a
    group that is mostly links.  The article is the innermost element with the
    main heading and most of the text in slots, or without such a heading the
    innermost with all of it.  An element marked as the article is taken whole
    if it has a fair share of that text.
    """
    own = [x for x in places if "!" not in x.path]
    is_heading = lambda x: x.path.rpartition("/")[2].split(".")[0] == "h1"
    fixed = {x for x in own if x.low == x.high and x.pages >= MIN_PAGES}
    slots = [x for x in own if x not in fixed]
    marked = [x for x in slots if "*" in x.path]
    is_marked = sum(x.chars for x in marked) > MARKED_SHARE * sum(x.chars for x in slots)
    if is_marked:
        slots = marked
    else:
        for group in map(set, groups(places)):
            links = {x for x in slots if x.path in group}
            if 2 * sum(x.linked for x in links) > sum(x.chars for x in links):
                fixed |= links
        slots = [x for x in slots if x not in fixed]
    if not slots or any(is_heading(x) for x in fixed) and not any(is_heading(x) for x in slots):
        fixed, slots = set(), [x for x in own if "*" in x.path] or own
        is_marked = "*" in slots[0].path if slots else False
    around = lambda x: x.path if x.path.endswith(">text") else x.path.rpartition("/")[0]
    container = "/".join(commonprefix([around(x).split("/") for x in slots]))
    if not is_marked and any(map(is_heading, slots)):
        mass: dict[str, int] = {}
        titled = set()
        for x in slots:
            steps = around(x).split("/")
            for depth in range(1, len(steps) + 1):
                element = "/".join(steps[:depth])
                mass[element] = mass.get(element, 0) + x.chars + HEADING_CHARS * x.pages * is_heading(x)
                if is_heading(x):
                    titled.add(element)
        total = max(mass.values())
        container = max((x for x in titled if 2 * mass[x] > total), key=lambda x: (x.count("/"), x), default=container)
    template = set() if is_marked else fixed
    return container, sorted(_key(x.before, x.path) for x in template if _inside(x.path, container))


def _extract(html: str | None, container: str, template: list[str]) -> str:
    """Text in the article's slots; a page without the article's element is read by its own wrapper."""
    page = blocks(html)
    own = _filled(page, container, template)
    if page and (not own or "*" not in container and any("*" in x.path and "!" not in x.path for x in page)):
        own = _filled(page, *article(list(_places(page).values())))
    return "\n\n".join(own)


def _filled(page: list[Block], container: str, template: list[str]) -> list[str]:
    left_out = set(template)
    before = ["", *(x.path for x in page)]
    return [x.text for x, last in zip(page, before, strict=False)
            if "!" not in x.path and _inside(x.path, container) and _key(last, x.path) not in left_out]


def host(url: Column) -> Column:
    """Host of an address in lower case, empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def _read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The places of each host in what a task reads."""
    held: dict[tuple[str, str, str], Place] = {}
    passed_on = lambda: pd.DataFrame([(key[0], *x) for key, x in held.items()], columns=["host", *Place._fields])
    for frame in frames:
        for name, html in zip(frame["host"], frame["html"], strict=True):
            for key, place in _places(blocks(html)).items():
                held[name, *key] = _aligned(held.get((name, *key)), place)
            if len(held) > HELD_PLACES:
                yield passed_on()
                held.clear()
    yield passed_on()


def infer(pages: DataFrame) -> DataFrame:
    """Per host of `pages` (`url`, `html`) its wrapper: `pattern`, and the article's `container` and `template`."""
    read = pages.select(host(F.col("url")).alias("host"), "html").mapInPandas(_read, f"host string, {PLACE}")
    places = read.groupBy("host", "before", "path").agg(
        *(F.sum(x).alias(x) for x in ("pages", "firsts", "chars", "linked")), F.min("low").alias("low"), F.max("high").alias("high"))

    @F.pandas_udf("pattern string, container string, template array<string>")
    def wrapper(found: pd.Series) -> pd.DataFrame:
        hosts = [sorted(Place(**x) for x in places) for places in found]
        return pd.DataFrame([(pattern(x), *article(x)) for x in hosts], columns=["pattern", "container", "template"])

    hosts = places.groupBy("host").agg(F.collect_list(F.struct(*Place._fields)).alias("places"))
    return saved(hosts.select("host", wrapper("places").alias("x")).select("host", "x.*"), "page-wrappers")


def main_text(pages: DataFrame, text: str = "text") -> DataFrame:
    """Add the main text of each page as `text`, its blocks joined by empty lines.

    It is empty for a page without one, and for null and empty pages.  Pages
    without a host are taken as those of one host.
    """
    name = free_name(pages, "wrapper")
    wrappers = infer(pages).select(F.struct("host", "container", "template").alias(name))

    @F.pandas_udf("string")
    def extracted(html: pd.Series, container: pd.Series, template: pd.Series) -> pd.Series:
        return pd.Series([_extract(*x) for x in zip(html, container, template, strict=True)], dtype=object)

    joined = join_small(pages, wrappers, host(pages["url"]) == F.col(name).host, "left")
    return joined.withColumn(text, extracted("html", F.coalesce(F.col(name).container, F.lit("")), F.coalesce(
        F.col(name).template, F.array().cast("array<string>")))).drop(name)
