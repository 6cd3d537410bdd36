"""Main text of web pages as a maximum-scoring run of tokens.

A page is a row of tokens: words score one point, tags cost points. The
contiguous run with the highest sum is the content. What each tag costs is
learnt from pages that mark their content themselves with an ``article`` element.
The element that holds the best run gives the whole text, its short parts too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.tables import utf8

TRAINING_PAGES = 400
PASSES = 8
LONGEST = 100_000     # characters of a page that teaches

# What isn't closed goes on to the end of the page, as in browsers, so every character is read once.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|svg|iframe|title)\b[^>]*(?:>.*?(?:</\1\s*>|\Z)|\Z)"
    r"|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:=\s*(?:\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))|[^>])*+)(?:>|\Z)", re.S | re.I)
# Elements that are never part of an article's text, even inside it.
ASIDE = frozenset(("nav", "aside", "footer", "form", "button", "select", "menu", "dialog"))
# Words in a class, id or role that mark such a part.
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|footer|masthead|cookies?|consent|notice|promo\w*|sponsor\w*|sidebar|menu|nav\w*"
    r"|breadcrumbs?|comments?|replies|respond|share|sharing|social|related|newsletter|popup|modal)(?:$|[\s_-])", re.I)
NAMES = re.compile(r"(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = frozenset((
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"))
# Elements that hold blocks of text; a page's content is the whole of one of them.
HOLDERS = frozenset(("article", "main", "section", "div", "td", "center", "body"))
# Their ids name what the text is about, such as "related-work".
TITLED = frozenset(("section", "h1", "h2", "h3", "h4", "h5", "h6"))
EMPTY = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "wbr"))


def is_aside(name: str, attributes: str) -> bool:
    """Whether an element looks like no content by its name, class, id or role."""
    if name in ASIDE:
        return True
    return name not in ("html", "body", "article", "main") and any(
        ASIDE_NAMES.search(a or b or c) for kind, a, b, c in NAMES.findall(attributes)
        if name not in TITLED or kind.lower() != "id")


def asides(page: list[tuple[str, str]], marked: list[tuple[int, int, str]]) -> list[tuple[int, int]]:
    """Which of the ``marked`` elements (start, end, name) are no content, in order, without those inside others.

    The content is the longest article, else the longest ``main``, else the page.
    What holds it, or more than half of its words, is a wrapper, whatever its name.
    """
    own = [(a, b) for a, b, name in marked if name in ("article", "main")]
    if len(own) == len(marked):
        return []
    words = [0, *accumulate(0 if tag else len(text.split()) for tag, text in page)]
    low, high = 0, len(page)
    for kind in ("main", "article"):
        held = [(words[b] - words[a], -a, b) for a, b, name in marked if name == kind]
        if held:
            _, low, high = max(held)
            low = -low
    out: list[tuple[int, int]] = []
    for a, b, name in sorted(marked, key=lambda x: (x[0], -x[1])):
        if name in ("article", "main") or out and a < out[-1][1]:
            continue
        if name == "header" and any(x <= a and b <= y for x, y in own):
            continue                                # an article's own head, not the site's
        most = low <= a and b <= high and 2 * (words[b] - words[a]) > words[high] - words[low]
        holds = a < low and high <= b
        if not holds and not (most and (name == "form" or name not in ASIDE)):
            out.append((a, b))
    return out


def tokens(html: str) -> list[tuple[str, str]]:
    """(tag, text) pairs of a page: a tag has no text, a text no tag.

    Scripts, styles, comments and parts that are no content by their element or
    name become one pair each.
    """
    out: list[tuple[str, str]] = []
    inside: list[str] = []                          # open elements
    places: list[int] = []                          # and where they start, or -1 if that doesn't matter
    marked: list[tuple[int, int, str]] = []
    start = 0

    def close(i: int, end: int) -> str:
        name, place = inside.pop(i), places.pop(i)
        if place >= 0:
            marked.append((place, end, name))
        return name

    for m in TOKEN.finditer(html):
        if m.start() > start:
            out.append(("", html[start:m.start()]))
        start = m.end()
        name = (m[3] or "").lower()
        if not name:
            out.append(("skip" if m[1] else "comment", ""))
            continue
        if m[2]:
            if name in inside:
                while close(-1, len(out) + (inside[-1] == name)) != name:
                    pass
            out.append(("/" + name, ""))
            continue
        if name not in EMPTY and not m[4].endswith("/"):
            if name == "p" and "p" in inside:       # a paragraph ends where the next one starts
                close(len(inside) - 1 - inside[::-1].index("p"), len(out))
            inside.append(name)
            places.append(len(out) if name in ("article", "main", "header") or is_aside(name, m[4]) else -1)
        out.append((name, ""))
    if start < len(html):
        out.append(("", html[start:]))
    while inside:
        close(-1, len(out))
    for a, b in reversed(asides(out, marked)):
        out[a:b] = [("skip", "")]
    return out


def best_run(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous run with the greatest positive sum, the longest if tied."""
    best = total = 0.0
    first = found = end = 0
    for i, value in enumerate(scores):
        if total < 0:
            total, first = 0.0, i
        total += value
        if total > best or total == best > 0 and i + 1 - first > end - found:
            best, found, end = total, first, i + 1
    return found, end


def scores(page: list[tuple[str, str]], costs: dict[str, float]) -> list[float]:
    return [len(text.split()) if not tag else -costs.get(tag, 1.0) for tag, text in page]


def content_scores(page: list[tuple[str, str]], costs: dict[str, float]) -> list[float]:
    """The scores, with words counted only inside ``article`` elements, or else ``main`` ones, if the page has any."""
    values, tags = scores(page, costs), {tag for tag, _ in page}
    for kind in ("article", "main"):
        if kind in tags:
            depth = 0
            for i, (tag, _) in enumerate(page):
                depth += (tag == kind) - (tag == "/" + kind and depth > 0)
                if not tag and not depth:
                    values[i] = 0
            break
    return values


def holder(page: list[tuple[str, str]], start: int, end: int) -> tuple[int, int]:
    """What lies in the element that holds a run: its innermost article, else ``main``, else the innermost holder."""
    texts = [i for i in range(start, end) if not page[i][0] and page[i][1].strip()]
    if not texts:
        return start, end
    around, inside = [], []
    for i, (tag, _) in enumerate([*page, ("/", "")]):
        if tag in HOLDERS:
            inside.append((i, tag))
        elif tag == "/" or tag[1:] in HOLDERS and any(name == tag[1:] for _, name in inside):
            name = None
            while inside and name != tag[1:]:
                first, name = inside.pop()
                if first < texts[0] and texts[-1] < i:
                    around.append((first + 1, i, name))
    for kind in ("article", "main"):
        for a, b, name in around:
            if name == kind:
                return a, b
    return around[0][:2] if around else (0, len(page))


def learn_costs(pages: list[str], passes: int = PASSES) -> dict[str, float]:
    """What each tag costs, so that the best run of every page is its article.

    Pages without exactly one article element teach nothing. Where the best run
    of a page is wrong, tags it holds too many of get dearer and tags it misses
    cheaper, by the words that it is off.
    """
    taught = []
    for html in pages:
        page = tokens(html)
        opened, closed = ([i for i, (tag, _) in enumerate(page) if tag == t] for t in ("article", "/article"))
        if len(opened) == len(closed) == 1:
            taught.append((page, opened[0] + 1, closed[0]))
    costs: dict[str, float] = {}
    for _ in range(passes):
        wrong = 0
        for page, start, end in taught:
            values = scores(page, costs)
            a, b = best_run(values)
            text = lambda x, y: [t for _, t in page[x:y] if t.strip()]
            if text(a, b) == text(start, end):
                continue
            wrong += 1
            change = Counter(tag for tag, _ in page[a:b] if tag)
            change.subtract(tag for tag, _ in page[start:end] if tag)
            off = abs(sum(values[a:b]) - sum(values[start:end])) + 1
            scale = off / (sum(n * n for n in change.values()) or 1)
            for tag, n in change.items():
                if n:
                    costs[tag] = max(0.0, costs.get(tag, 1.0) + scale * n)
        if not wrong:
            break
    # The article's own tags stand where content ends: no advert's words may outweigh them.
    seen = max((sum(len(t.split()) for _, t in page) for page, _, _ in taught), default=0)
    return costs | {tag: max(costs.get(tag, 1.0), seen, 1000.0) for tag in ("article", "/article")}


def main_text(html: str, costs: dict[str, float]) -> str:
    """The blocks of the element around the best run, one per line, white space within a block made one space."""
    page = tokens(html)
    start, end = holder(page, *best_run(content_scores(page, costs)))
    blocks, parts = [], []
    for tag, text in [*page[start:end], ("/end", "")]:
        if not tag:
            parts.append(text)
        elif tag.lstrip("/") == "br":
            parts.append(" ")
        elif tag.lstrip("/") not in INLINE and tag not in ("comment", "skip"):
            if block := " ".join(unescape("".join(parts)).split()):
                blocks.append(block)
            parts = []
    return "\n".join(blocks)


def extract_pages(pages: DataFrame, size: int = TRAINING_PAGES) -> DataFrame:
    """The main text of every page.

    Returns ``page_id``, ``url``, ``text`` (empty if the page has none) and ``n_chars``,
    one row per row of ``pages``. A null page counts as empty. The tags' costs are
    learnt from ``size`` pages with an article and fewer than ``LONGEST`` characters, drawn by a hash of their id.
    """
    page_id, html = F.col("page_id").cast("bigint").alias("page_id"), F.col("html").cast("string").alias("html")
    taught = pages.where(F.col("html").contains("<article") & (F.length("html") < LONGEST)).select(F.xxhash64("page_id").alias("h"), html)
    # The smallest hashes are found first; only their pages are then fetched.
    last = taught.select("h").orderBy("h").limit(size).agg(F.max("h")).first()[0]
    drawn = [] if last is None else taught.where(F.col("h") <= last).orderBy("h", "html").limit(size).collect()
    costs = learn_costs([r.html for r in drawn])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.decode("utf-8", "replace"), costs) for h in utf8(batch["html"])]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return (pages.select(page_id, F.col("url").cast("string").alias("url"), html)
            .mapInArrow(run, "page_id bigint, url string, text string, n_chars bigint"))
