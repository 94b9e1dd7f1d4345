"""Main text of web pages by wrappers that are inferred for each host.

A host's pages mostly come from one template.  Its wrapper is a regular
expression without alternatives: fixed strings, text slots, and groups that are
optional or repeated, nested as the tags are.  It is inferred by aligning page
after page with what the earlier ones gave:

* two strings that differ become a text slot;
* tags that only one side has become an optional group;
* tags that come again become a repeated group with all that lies between.

Tasks infer a wrapper from their own pages of each host.  These are then aligned
with each other in two steps, so no task gets a host's pages, only a bounded
number of wrappers.  The finished wrapper, which has seen every page, tells which
part of the template holds the article.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.common import stored, unpacked
from crashlens.llm.markup import BLOCKS, Element, read_page

#: Wrappers that a task keeps before it hands them on.
HOSTS_AT_ONCE = 2000
#: Groups that a host's wrappers are dealt into for the first of the two steps.
MERGE_PARTS = 256

_OUTSIDE_TAGS = frozenset("aside button canvas datalist dialog footer form head input menu nav noscript object search select svg template".split())
_OUTSIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus footer "
    "login masthead menu modal nav navbar navigation newsletter notice pagination popup promo related reply respond search share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_ARTICLE_NAMES = frozenset(["article", "articlebody", "article-body", "article-content", "entry-content", "post-body", "post-content"])
_FRAME = frozenset(["page", "html", "body", "article", "main"])
_CONTAINERS = frozenset(["div", "section", "table", "td", "ul", "ol"])
_TEXT = "#"


def _outside(name: str) -> bool:
    first, *others = name.replace("_", "-").split("-")
    return first in _OUTSIDE_NAMES or (first not in ("has", "no", "with") and bool(others) and others[-1] in _OUTSIDE_NAMES)


def _kind(element: Element) -> str:
    """What a token is aligned by: the tag of a block or link, and ``!`` outside articles, ``*`` for articles, ``^`` for headers.

    Containers are also told apart by their first name, reduced to one of 64 numbers,
    so that a wrapper stays small where names are made up for each page.
    """
    tag = element.tag if element.tag in BLOCKS or element.tag == "a" else "inline"
    names = element.names.split()
    if tag in _CONTAINERS and names:
        tag += f"-{zlib.crc32(names[0].encode('utf-8', 'replace')) % 64}"
    if element.tag in _OUTSIDE_TAGS or (element.tag not in _FRAME and any(map(_outside, names))):
        return tag + "!"
    if element.tag == "article" or not _ARTICLE_NAMES.isdisjoint(names):
        return tag + "*"
    return tag + "^" if element.tag == "header" or "header" in names else tag


class Part:
    """A token of a wrapper: how often it was seen, what it contains, and for text its length and its string while all agree."""

    __slots__ = ("chars", "fixed", "groups", "seen")

    def __init__(self, seen: int = 1, chars: int = 0, fixed: int | None = None, groups: list[dict[str, Part]] | None = None) -> None:
        self.seen, self.chars, self.fixed, self.groups = seen, chars, fixed, groups or []

    def align(self, other: Part) -> None:
        self.seen += other.seen
        self.chars += other.chars
        self.fixed = self.fixed if self.fixed == other.fixed else None
        self.groups = _align(self.groups, other.groups)

    def packed(self) -> list:
        return [self.seen, self.chars, self.fixed, [{k: p.packed() for k, p in g.items()} for g in self.groups]]

    @staticmethod
    def unpacked(packed: list) -> Part:
        seen, chars, fixed, groups = packed
        return Part(seen, chars, fixed, [{k: Part.unpacked(p) for k, p in g.items()} for g in groups])


def _join(group: dict[str, Part], other: dict[str, Part]) -> None:
    for kind, part in other.items():
        if kind in group:
            group[kind].align(part)
        else:
            group[kind] = part


def _fold(groups: list[dict[str, Part]]) -> list[dict[str, Part]]:
    """Make one group of everything from a token's first place to its last, so that each kind has one place."""
    last = {kind: at for at, group in enumerate(groups) for kind in group}
    folded: list[dict[str, Part]] = []
    end = -1
    for at, group in enumerate(groups):
        if at <= end:
            _join(folded[-1], group)
        else:
            folded.append(group)
        end = max(end, *(last[kind] for kind in group))
    return folded


def _align(left: list[dict[str, Part]], right: list[dict[str, Part]]) -> list[dict[str, Part]]:
    """Align two sequences of groups; what only one has stays between its neighbours."""
    place = {kind: at for at, group in enumerate(left) for kind in group}
    merged: list[dict[str, Part]] = []
    at = 0
    for group in right:
        match = min((place[kind] for kind in group if kind in place), default=-1)
        if match >= at:
            merged += left[at:match]
            _join(left[match], group)
            group, at = left[match], match + 1
        merged.append(group)
    return _fold([*merged, *left[at:]])


def _part(element: Element) -> Part:
    groups = []
    for child in element.children:
        if isinstance(child, Element):
            groups.append({_kind(child): _part(child)})
        elif bare := " ".join(child.split()):
            groups.append({_TEXT: Part(1, len(bare), zlib.crc32(bare.encode("utf-8", "replace")))})
    return Part(groups=_fold(groups))


def infer(pages: list[str]) -> Part:
    """The wrapper of some pages of one host."""
    wrapper = _part(read_page(pages[0]))
    for page in pages[1:]:
        wrapper.align(_part(read_page(page)))
    return wrapper


def _tag(path: str) -> str:
    return path.rsplit("/", 1)[-1].split("-")[0].rstrip("*^")


def _paths(part: Part, path: str, link: bool, found: dict[str, tuple[int, int, int]]) -> tuple[int, int, int]:
    """Characters in all text, in slots outside links, and in links, for each path outside the parts that are never article."""
    all_text = slots = links = 0
    for group in part.groups:
        for kind, inner in group.items():
            if kind == _TEXT:
                counts = (inner.chars, 0 if link or inner.fixed is not None else inner.chars, inner.chars if link else 0)
            elif kind.endswith("!"):
                continue
            else:
                counts = _paths(inner, f"{path}/{kind}", link or kind.rstrip("*^") == "a", found)
            all_text, slots, links = all_text + counts[0], slots + counts[1], links + counts[2]
    found[path] = (all_text, slots, links)
    return found[path]


def reading_plan(wrapper: Part) -> dict[str, list[str]]:
    """Where a host's articles are: ``from`` lists places to try in turn, ``skip`` parts of the last of them to leave out.

    Marked articles come first, then a marked main part.  The last place is the innermost
    part with nine tenths of the text that varies and isn't linked; menus (lists
    that are mostly links) and strings that all pages share are left out there.
    """
    found: dict[str, tuple[int, int, int]] = {}
    _paths(wrapper, "", False, found)
    marked = lambda test: sorted(p for p in found if found[p][0] and test(p.rsplit("/", 1)[-1]) and not any(test(k) for k in p.split("/")[:-1]))
    articles, mains = marked(lambda k: k.endswith("*")), marked(lambda k: k == "main")
    at, part = "", wrapper
    while True:
        inner = [(f"{at}/{k}", p) for g in part.groups for k, p in g.items() if f"{at}/{k}" in found]
        heavy = [x for x in inner if found[x[0]][1] * 10 >= found[at][1] * 9 > 0]
        if not heavy or _tag(heavy[0][0]) in ("p", "ul", "ol", "table", "inline", "a") or any(p.endswith(("/h1", "^")) for p, _ in inner):
            break
        at, part = heavy[0]
    skip = [p for p, (n, _, links) in found.items() if p.startswith(f"{at}/") and _tag(p) in _CONTAINERS and links * 3 > n * 2]
    if wrapper.seen > 2 and found[at][1]:
        skip += [p for p, (n, slots, links) in found.items() if p.startswith(f"{at}/") and n and not slots and not links]
    return {"from": [" ".join(x) for x in (articles, mains) if x] + [at], "skip": sorted(set(skip))}


def article(page: str, plan: dict[str, list[str]]) -> str:
    """The page's article: a line for each block that has text, white space in it reduced to single spaces.

    It is read from the first of the plan's places that the page has, or from all of a page that has none.
    """
    root = read_page(page)
    for number, places in enumerate([*plan["from"], ""]):
        marked = number < len(plan["from"]) - 1
        reader = _Reader(set(places.split(" ")), set() if marked else set(plan["skip"]), marked)
        reader.read(root, "", not places)
        if reader.found or not places:
            break
    return "\n".join(line for line in (" ".join("".join(parts).split()) for parts in reader.lines) if line)


class _Reader:
    """Collects the lines inside some places, without page headers unless the places are marked as articles."""

    def __init__(self, places: set[str], skip: set[str], marked: bool) -> None:
        self.places, self.skip, self.marked = places, skip, marked
        self.found = False
        self.lines: list[list[str]] = [[]]

    def read(self, element: Element, path: str, inside: bool) -> None:
        for child in element.children:
            if not isinstance(child, Element):
                if inside:
                    self.lines[-1].append(child)
                continue
            kind = _kind(child)
            here = f"{path}/{kind}"
            if kind.endswith("!") or here in self.skip or (kind.endswith("^") and not self.marked):
                continue
            starts = here in self.places
            self.found |= starts
            if child.tag in BLOCKS:
                self.lines.append([])
            elif child.tag == "br":
                self.lines[-1].append(" ")
            self.read(child, here, inside or starts)
            if child.tag in BLOCKS:
                self.lines.append([])


def _infer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    wrappers: dict[str, Part] = {}

    def packed() -> pa.RecordBatch:
        rows = [json.dumps(w.packed()) for w in wrappers.values()]
        return pa.RecordBatch.from_arrays([pa.array(wrappers, pa.string()), pa.array(rows, pa.string())], names=["host", "wrapper"])

    for batch in batches:
        for host, page in zip(batch.column(0), batch.column(1), strict=True):
            part = _part(read_page(page.as_py()))
            if (known := wrappers.get(host.as_py())) is not None:
                known.align(part)
            else:
                wrappers[host.as_py()] = part
        if len(wrappers) > HOSTS_AT_ONCE:
            yield packed()
            wrappers.clear()
    yield packed()


def _merged(wrappers: pd.Series) -> Part:
    first, *others = sorted(wrappers)
    wrapper = Part.unpacked(json.loads(first))
    for other in others:
        wrapper.align(Part.unpacked(json.loads(other)))
    return wrapper


def _merge(rows: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"host": rows["host"][:1], "wrapper": [json.dumps(_merged(rows["wrapper"]).packed())]})


def _finish(rows: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"host": rows["host"][:1], "plan": [json.dumps(reading_plan(_merged(rows["wrapper"])))]})


def extract_articles(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """Add the main text of each page as ``text``, and its code points as ``n_chars``.

    The article is kept whole, without menus, headers, footers, sidebars, notices,
    adverts, forms, scripts, styles and comments.  Each block is one line.  A null
    or empty page has an empty text.  Pages without a host form one host of their
    own.  Repeated rows get equal texts, an empty table gives an empty one, and own
    columns named ``text`` or ``n_chars`` are replaced.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url).cast("string"), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    page = F.coalesce(F.col(html).cast("string"), F.lit(""))
    inferred = pages.select(host.alias("host"), page.alias("page")).mapInArrow(_infer_batches, "host string, wrapper string")
    part = F.pmod(F.xxhash64("wrapper"), F.lit(MERGE_PARTS))
    once = inferred.groupBy("host", part.alias("part")).applyInPandas(_merge, "host string, wrapper string")
    plans = stored(once.groupBy("host").applyInPandas(_finish, "host string, plan string"), "wrappers")

    rows = pages.select(F.struct("*").alias("doc"), page.alias("page"), host.alias("host")).join(plans, "host", "left").select("doc", "page", "plan")
    schema = T.StructType([rows.schema["doc"], *T.StructType.fromDDL("article string").fields])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, dict] = {}
        for batch in batches:
            texts = []
            for content, plan in zip(batch.column(1), batch.column(2), strict=True):
                plan = plan.as_py()
                if plan not in known:
                    known = {**known, plan: json.loads(plan)} if len(known) < HOSTS_AT_ONCE else {plan: json.loads(plan)}
                texts.append(article(content.as_py(), known[plan]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc", "article"])

    return unpacked(rows.mapInArrow(read, schema), F.col("article").alias("text"), F.length("article").cast("long").alias("n_chars"))
