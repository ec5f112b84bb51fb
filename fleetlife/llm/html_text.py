"""The main text of web pages: the contiguous stretch of a page that scores best.

A page is read as a row of words and tags.  What stands around a word (the
element and its class) decides how much it speaks for or against the main
text; the weights are log-odds learned from pages whose markup names their
article.  One pass over the row finds the stretch with the highest sum.
Elements that are never part of an article are left out of it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|svg|textarea|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>"
    r"|<[!?][^>]*>", re.S | re.I)
_NAMED = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
#: Tags inside a line of text; all others end a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: Elements that are never part of an article's text.
OUTSIDE = frozenset("nav aside footer form head title menu dialog button select option".split())
#: Words in a class, id or role that say the same.
OUTSIDE_NAMES = frozenset("ad ads adsbygoogle advert advertisement advertising advertorial banner breadcrumb breadcrumbs comment comments cookie "
                          "cookies disqus footer gdpr menu nav navigation newsletter notice popup promo promoted promotion related share sharing "
                          "sidebar social sponsor sponsored subscribe subscription taboola outbrain".split())
#: Words that may stand beside those in a compound ("site-footer", "share-buttons") without changing what it says.
BESIDE = frozenset("area article articles bar block bottom box button buttons card consent container content feed form global google icons inline "
                   "inner item items left link links list main mobile native outer overlay page policy post posts primary reader readers "
                   "reply replies respond right secondary section signup site slot sticky stories thread threads top unit user users widget "
                   "wrap wrapper".split())
ARTICLE = frozenset(("article", "main"))
#: Elements whose names tell of the page as a whole.
_WHOLE = ARTICLE | {"html", "body"}
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_LEAF = frozenset("p li h1 h2 h3 h4 h5 h6 dt dd td th tr option".split())


class _Element(NamedTuple):
    name: str
    kind: str
    parent: int
    named_outside: bool
    article: int  # the innermost article or main element around it, or itself


def names_outside(names: str) -> bool:
    """Whether a class, id or role in ``names`` is a word of OUTSIDE_NAMES, alone or in a known compound."""
    for name in names.split():
        parts = set(re.findall(r"[^\W\d_]+", name))
        if not parts.isdisjoint(OUTSIDE_NAMES) and parts <= OUTSIDE_NAMES | BESIDE:
            return True
    return False


def _names(attributes: str | None) -> str:
    """All classes, ids and roles of a tag."""
    return " ".join("".join(x) for x in _NAMED.findall(attributes)).lower() if attributes else ""


def blocks(html: str | None) -> list[tuple[str, str, bool, bool, bool]]:
    """The page's blocks in order: kind, text, inside any article, inside the longest, inside something outside it.

    The kind is the innermost element with its first class word.  White space
    inside a block becomes one space.  Tags that separate blocks come as blocks
    without text.  What holds the page's longest article is never outside it.
    """
    html = html or ""
    elements = [_Element("", "", 0, False, 0)]
    stack = [0]
    found: list[tuple[int, str, str]] = []  # element, kind, text
    words: Counter[int] = Counter()  # by article
    held: list[str] = []
    # Inside a line, an element named as outside the article: its name, how many of that name are open, and where it began.
    hushed, depth, began = "", 0, 0
    at = 0

    def flush() -> None:
        text = " ".join(unescape("".join(held)).split())
        held.clear()
        if text:
            found.append((stack[-1], elements[stack[-1]].kind, text))
            words[elements[stack[-1]].article] += text.count(" ") + 1

    for m in _MARKUP.finditer(html):
        if m.start() > at and not hushed:
            held.append(html[at:m.start()])
        at = m.end()
        if m[3] is None:
            continue
        name = m[3].lower()
        if name in INLINE:
            if name == "br":
                held.append(" ")
            elif hushed:
                if name == hushed:
                    depth += -1 if m[2] else 1
                    hushed = hushed if depth else ""
            elif m[4] and not m[2] and name not in _VOID and names_outside(_names(m[4])):
                hushed, depth, began = name, 1, len(stack)
            continue
        flush()
        if m[2]:
            if any(name == elements[e].name for e in stack):
                while elements[stack.pop()].name != name:
                    pass
                if len(stack) < began:  # it was never closed, but what it stood in is
                    hushed = ""
        elif name not in _VOID:
            # An open paragraph or item ends where the next block starts.
            while (top := elements[stack[-1]].name) in _LEAF and name in _LEAF and not (name in ("td", "th") and top == "tr"):
                stack.pop()
            names = _names(m[4])
            first = re.search(r"[a-z]+", names)
            elements.append(_Element(name, f"{name}.{first[0]}" if first else name, stack[-1], name not in _WHOLE and names_outside(names),
                                     len(elements) if name in ARTICLE else elements[stack[-1]].article))
            stack.append(len(elements) - 1)
        found.append((stack[-1], f"/{name}" if m[2] else f"<{name}", ""))
    if at < len(html) and not hushed:
        held.append(html[at:])
    flush()

    around = set()
    e = longest = max((a for a in words if a), key=words.__getitem__, default=0)
    while e:
        around.add(e)
        e = elements[e].parent
    places = [(False, False, False)]
    for i, e in enumerate(elements[1:], 1):
        article, inside, outside = places[e.parent]
        # A header above the article is the site's; one inside it holds the headline.
        apart = e.named_outside or e.name in OUTSIDE or e.name == "header" and not article
        places.append((article or e.name in ARTICLE, inside or i == longest, outside or apart and i not in around))
    return [(kind, text, *places[e]) for e, kind, text in found]


def _keys(kind: str, article: bool) -> tuple[str, ...]:
    """Under which names a block's weight is learned and looked up, the closest first."""
    return (f"{kind} in article", kind) if article else (kind,)


def learn_weights(pages: DataFrame, *, max_labelled: int = 5_000, seed: int = 3) -> dict[str, float]:
    """Log-odds of standing in the main text, by kind of block and tag.

    A page's longest article or main element labels what is main text; other
    articles, such as teasers, are not.  Counts words and tags of at most
    ``max_labelled`` such pages, chosen by a seeded hash.  Without any, the weights
    are empty, and every word counts for and every tag against the main text.
    """
    chosen = (pages.where(F.col("html").rlike("(?i)<(article|main)[ >]")).select("page_id")
              .orderBy(F.xxhash64("page_id", F.lit(seed)), "page_id").limit(max_labelled))
    # Only ids are sorted and sent, at most max_labelled of them; the pages stay where they are.
    labelled = pages.select("page_id", "html").join(F.broadcast(chosen), "page_id", "left_semi")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, outside = Counter(), Counter()
        for batch in batches:
            for html in batch.column(1):
                for kind, text, article, main, other in blocks(html.as_py()):
                    if not other:  # menus and the like are left out anyway and must not speak against lists elsewhere
                        for key in _keys(kind, article):
                            (inside if main else outside)[key] += text.count(" ") + 1
        kinds = sorted({*inside, *outside})
        yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.string()), *(pa.array([c[k] for k in kinds], pa.int64()) for c in (inside, outside))],
                                         ["kind", "inside", "outside"])

    rows = labelled.mapInArrow(count, "kind string, inside long, outside long").groupBy("kind").agg(
        F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).collect()  # the kinds of max_labelled pages
    return {r["kind"]: math.log((r["inside"] + 1) / (r["outside"] + 1)) for r in rows}


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous stretch with the highest sum; empty if none is above 0."""
    best, span, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, span = total, (start, i + 1)
    return span


def main_text(html: str | None, weights: dict[str, float]) -> str:
    """The main text, one line per block; empty for a page without any.

    The weights only choose the stretch: all of it is kept but what stands in
    elements outside the article.
    """
    found = blocks(html)
    scores = []
    for kind, text, article, _, outside in found:
        # What no labelled page has shown: words speak for the main text, and tags against it, though less within an article.
        unseen = 1.0 if text else -0.1 if article else -1.0
        weight = next((weights[key] for key in _keys(kind, article) if key in weights), unseen)
        if not text:
            scores.append(0.0 if outside else max(-1.0, min(weight, -0.1)))
        elif outside:  # left out in any case, so within an article it must not part what is around it
            scores.append(0.0 if article else -1.0 * (text.count(" ") + 1))
        else:
            scores.append(max(weight, -1.0) * (text.count(" ") + 1))
    a, b = best_stretch(scores)
    return "\n".join(text for _, text, *_, outside in found[a:b] if text and not outside)


def extract(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Per page: page_id, url, text and n_chars (code points); null html gives an empty text.

    Repeated rows each come back, an empty table gives no rows, and other columns are not read.
    """
    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 200):
                some = batch.slice(i, 200)
                own = [main_text(html.as_py(), weights) for html in some.column(2)]
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), some.column(1), pa.array(own, pa.string()), pa.array([len(x) for x in own], pa.int64())],
                    ["page_id", "url", "text", "n_chars"])
    return pages.select("page_id", "url", "html").mapInArrow(texts, "page_id long, url string, text string, n_chars long")
