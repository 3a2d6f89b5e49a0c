"""Main text of web pages by wrappers: union-free expressions inferred from all pages of the same host.

A wrapper has one part for each place, which is a path of block elements such as `body div.post p`. The content of an
element is a group of its parts in any order, each of which may be missing or repeated; so wrappers of single pages
merge by counting, in any order. Text that most pages have at a place belongs to the template; all other text fills
the place's slot.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillroll.llm.url_filter import url_host
from tillroll.sources.tables import stored

#: Text belongs to a template if more than half of a host's pages with its place have it, and at least so many.
TEMPLATE_PAGES = 3

#: Elements whose content is never text of the page.
RAW = ("script", "style", "noscript", "template", "textarea", "svg", "iframe", "object")
#: Elements that hold navigation, forms or notes beside the text.
ASIDE = ("head", "nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select")
#: Classes, ids and roles that mark the same.
ASIDE_WORDS = (
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie",
    "cookies", "disqus", "footer", "header", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo",
    "related", "share", "sharing", "sidebar", "social", "sponsored", "subscribe", "toolbar",
)
#: Of names with hyphens, the first and the last part count too, as in `comment-list`, but not these: `entry-header` holds a title.
WHOLE_NAMES = ("header", "banner")
#: A first part that says whether something else is there, as in `with-sidebar`.
SAYS_WHETHER = ("no", "not", "with", "without", "has", "is", "hide", "show")
#: Elements within a line of text; all others begin and end a block.
INLINE = (
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
    "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
)
#: Elements without content.
VOID = ("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr")
#: Elements that an opening tag closes, if they are the innermost ones.
CLOSED_BY = {
    "p": ("p",), "li": ("li",), "option": ("option",), "dt": ("dt", "dd"), "dd": ("dt", "dd"),
    "tr": ("td", "th", "tr"), "td": ("td", "th"), "th": ("td", "th"),
}
#: Elements that hold the page's text whatever their classes say.
NEVER_ASIDE = ("html", "body", "main", "article")

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>" + "|".join(RAW) + r")\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-zA-Z][\w:-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
    re.S | re.I,
)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_INLINE, _VOID, _ASIDE_WORDS = {*INLINE}, {*VOID}, {*ASIDE_WORDS}
_HEADING = re.compile("h[1-6]")
#: Elements that are a piece of running text, not a place that holds it.
_PIECES = {*CLOSED_BY, "h1", "h2", "h3", "h4", "h5", "h6", "pre"}


def html_tokens(html: str) -> Iterator[tuple[str, str]]:
    """(kind, value): `open` and `close` with a tag and its marks, as in `div.ad`, and `text` as written."""
    end = 0
    for found in _TOKEN.finditer(html):
        if found.start() > end:
            yield "text", html[end : found.start()]
        end = found.end()
        if name := (found["name"] or "").lower():
            marks = " ".join("".join(x) for x in _MARKS.findall(found["rest"])) if "=" in found["rest"] else ""
            yield ("close" if found["close"] else "open"), ".".join([name, *marks.split()])
    if end < len(html):
        yield "text", html[end:]


@lru_cache(maxsize=1 << 16)
def _place(parent: int, label: str) -> int:
    """Number of the place of an element; marks with digits are often a single page's and do not count."""
    name, *marks = label.split(".")
    return xxh3_64_intdigest(" ".join([str(parent), name, *(x for x in marks if not re.search(r"\d", x))]).encode()) >> 1


@lru_cache(maxsize=1 << 16)
def _aside(label: str) -> str:
    """`tag` or `mark` for an element beside the text, by what shows it; else empty."""
    name, *marks = label.lower().split(".")
    if name in NEVER_ASIDE:
        return ""
    for parts in (re.split("[-_]+", x) for x in marks):
        if len(parts) > 1 and parts[0] not in SAYS_WHETHER:
            marks = [*marks, *(x for x in (parts[0], parts[-1]) if x not in WHOLE_NAMES)]
    # Some sites wrap the whole page in a form, so its tag proves no more than a class does.
    return "tag" if name in ASIDE and name != "form" else "mark" if name == "form" or not _ASIDE_WORDS.isdisjoint(marks) else ""


class Element(NamedTuple):
    name: str
    place: int
    parent: int
    aside: str


class Page(NamedTuple):
    """Block elements, each after its parent, and the texts right within them as (element, text)."""

    elements: list[Element]
    texts: list[tuple[int, str]]


def read_page(html: str) -> Page:
    """All block elements and texts of a page; white space within a text counts as one space."""
    elements, texts = [Element("", 0, 0, "")], []
    inner, pieces = [0], []
    hidden: list[str] = []  # open inline elements beside the text, such as a link to share it
    hidden_depth = 0

    def end_text() -> None:
        if pieces and (text := " ".join("".join(pieces).split())):
            texts.append((inner[-1], text))
        pieces.clear()

    for kind, value in html_tokens(html):
        if kind == "text":
            if not hidden:
                pieces.append(unescape(value))
            continue
        name = value.split(".")[0]
        if name in _INLINE:
            if name in _VOID:
                continue
            if kind == "open" and (name == hidden[0] if hidden else _aside(value)):
                hidden_depth = hidden_depth if hidden else len(inner)
                hidden.append(name)
            elif kind == "close" and hidden and name == hidden[0]:
                hidden.pop()
            continue
        end_text()
        if name in _VOID:
            continue
        if kind == "close":
            at = next((k for k in range(len(inner) - 1, 0, -1) if elements[inner[k]].name == name), None)
            if at is not None:
                del inner[at:]
        else:
            while elements[inner[-1]].name in CLOSED_BY.get(name, ()):
                inner.pop()
        if len(inner) < hidden_depth:
            hidden.clear()
        if kind == "open":
            parent = inner[-1]
            inner.append(len(elements))
            elements.append(Element(name, _place(elements[parent].place, value), parent, _aside(value)))
    end_text()
    return Page(elements, texts)


def _text_number(text: str) -> int:
    return (xxh3_64_intdigest(text.encode("utf-8", "replace")) >> 1) or 1


def page_parts(html: str) -> list[tuple[int, int, int, int, int]]:
    """A page's own wrapper: (place, text, page, chars, copies), once for each place that holds text and each text there.

    `text` is 0 for the place itself. Pages with the same three longest texts are versions of one page and have
    the same `page`. `copies` says how often the place is repeated within one element.
    """
    elements, texts = read_page(html)
    version = _text_number("\n".join(sorted({x for _, x in texts}, key=lambda x: (-len(x), x))[:3]))
    chars: Counter[tuple[int, int]] = Counter()
    full = set()
    for k, text in texts:
        place = elements[k].place
        chars[place, 0] += len(text)
        chars[place, _text_number(text)] += len(text)
        while k not in full:
            full.add(k)
            k = elements[k].parent
    copies: dict[int, int] = {}
    for (_, place), n in Counter((elements[k].parent, elements[k].place) for k in full).items():
        copies[place] = max(n, copies.get(place, 0))
    return [(place, 0, version, chars.pop((place, 0), 0), n) for place, n in copies.items()] + [(*x, version, n, 0) for x, n in chars.items()]


class Slot(NamedTuple):
    """A place of a wrapper: characters that pages have there on average, template texts left out, and those texts."""

    chars: float
    repeated: bool
    template: frozenset[int]


def _held(elements: list[Element], weights: list[tuple[int, float]]) -> list[float]:
    """What each element holds of `weights`, given as (element, weight), with all that is in it."""
    held = [0.0] * len(elements)
    for k, weight in weights:
        held[k] += weight
    for k in range(len(elements) - 1, 0, -1):
        held[elements[k].parent] += held[k]
    return held


def _beside(elements: list[Element], texts: list[tuple[int, float]]) -> list[bool]:
    """Whether each element is beside the page's text. Classes do not count where nearly all text blocks would go."""
    held, right_below = _held(elements, texts), Counter()
    for k, weight in texts:
        right_below[k] += weight
    beside = [False] * len(elements)
    for k, x in enumerate(elements[1:], 1):
        holds_page = 10 * held[k] > 9 * held[0] and 2 * right_below[k] < held[k]
        beside[k] = beside[x.parent] or x.aside == "tag" or (x.aside == "mark" and not holds_page)
    return beside


def _main_element(elements: list[Element], held: list[float], wrapper: dict[int, Slot]) -> int:
    """The element that holds the main text, going down from the whole page to where most text is.

    It ends at an `article`, and where an element has a heading or repeated parts, as going on would lose text.
    """
    inner: dict[int, list[int]] = {}
    for k, x in enumerate(elements[1:], 1):
        if held[k]:
            inner.setdefault(x.parent, []).append(k)
    at = 0
    while elements[at].name != "article" and (parts := inner.get(at)):
        best = max(parts, key=lambda k: held[k])
        name, place = elements[best][:2]
        repeated = sum(elements[k].place == place for k in parts) > 1 or (place in wrapper and wrapper[place].repeated)
        if repeated or name in _PIECES or 3 * held[best] < 2 * held[at] or any(_HEADING.fullmatch(elements[k].name) for k in parts):
            break
        at = best
    return at


def extract_text(html: str, wrapper: dict[int, Slot] | None = None) -> str:
    """The main text of a page, found by matching it to its host's wrapper.

    How much text its places usually hold, texts of the template left out, decides which element is taken, so that
    all pages of a template agree. All that stands in this element is the page's, such as headings that every page
    has. If only the whole page holds the text, template texts before and after the others are left out.
    """
    (elements, texts), wrapper = read_page(html), wrapper or {}
    slots = [wrapper.get(elements[k].place) for k, _ in texts]
    fixed = [x is not None and _text_number(text) in x.template for x, (_, text) in zip(slots, texts)]
    found: Counter[int] = Counter()
    for (k, text), is_fixed in zip(texts, fixed):
        found[elements[k].place] += 0 if is_fixed else len(text)
    weights = [
        (k, len(text) * (1.0 if is_fixed or slot is None else slot.chars / found[elements[k].place]))
        for (k, text), slot, is_fixed in zip(texts, slots, fixed)
    ]
    beside = _beside(elements, weights)
    if all(is_fixed or beside[k] for (k, _), is_fixed in zip(texts, fixed)):
        fixed = [False] * len(texts)
    held = _held(elements, [x for x, is_fixed in zip(weights, fixed) if not is_fixed and not beside[x[0]]])
    main = _main_element(elements, held, wrapper)
    # A header within the text's element is part of it; a page's own header is not.
    with_headers = elements[main].name not in ("", "html", "body")
    # Articles within it that hold the lesser part of its text are others, such as teasers.
    others = {k for k, x in enumerate(elements) if k > main and x.name == "article"}
    if 2 * _held(elements, [(k, held[k]) for k in others if not _inside(elements, k, others)])[main] >= held[main]:
        others = set()
    within = [k == main for k in range(len(elements))]
    for k, x in enumerate(elements[1:], 1):
        if within[x.parent]:
            # What a header holds is beside the text only for being there, so with headers an element's own marks count.
            in_header = with_headers and (x.name == "header" or not x.aside)
            within[k] = k not in others and (in_header or not beside[k])
    chosen = [n for n, (k, _) in enumerate(texts) if within[k]]
    own = [n for n in chosen if not fixed[n]]
    if not with_headers and own:
        chosen = [n for n in chosen if own[0] <= n <= own[-1]]
    return " ".join(texts[n][1] for n in chosen)


def _inside(elements: list[Element], k: int, others: set[int]) -> bool:
    while k := elements[k].parent:
        if k in others:
            return True
    return False


def _part_batches(batches):
    names = ["host", "place", "text", "page", "chars", "copies"]
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            made = [(host, *x) for host, html in zip(part.column("host").to_pylist(), part.column("html").to_pylist()) for x in page_parts(html)]
            columns = list(zip(*made)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), *(pa.array(x, pa.int64()) for x in columns[1:])], names)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """(host, slots): each host's wrapper from all its pages; places of one page alone are left to that page."""
    parts = pages.where("html is not null").select("host", "html").mapInArrow(_part_batches, "host string, place long, text long, page long, chars long, copies long")
    versions = parts.groupBy("host", "place", "text", "page").agg(F.max("chars").alias("chars"), F.max("copies").alias("copies"))
    counts = versions.groupBy("host", "place", "text").agg(F.count("*").alias("pages"), F.sum("chars").alias("chars"), F.max("copies").alias("copies"))
    counts = stored(counts.where(F.col("pages") >= F.when(F.col("text") == 0, 2).otherwise(TEMPLATE_PAGES)), "wrapper_parts")
    places = counts.where("text = 0").drop("text")
    repeated_texts = counts.where("text != 0").select("host", "place", "text", F.col("pages").alias("text_pages"), F.col("chars").alias("text_chars"))
    template = repeated_texts.join(places, ["host", "place"]).where("2 * text_pages > pages")
    template = template.groupBy("host", "place").agg(F.collect_list("text").alias("template"), F.sum("text_chars").alias("template_chars"))
    slots = places.join(template, ["host", "place"], "left").select(
        "host",
        F.struct(
            "place",
            ((F.col("chars") - F.coalesce("template_chars", F.lit(0))) / F.col("pages")).alias("chars"),
            (F.col("copies") > 1).alias("repeated"),
            F.coalesce("template", F.array().cast("array<bigint>")).alias("template"),
        ).alias("slot"),
    )
    return slots.groupBy("host").agg(F.collect_list("slot").alias("slots"))


def _extract_batches(batches, text: str):
    host, wrapper = None, {}
    for batch in batches:
        found = []
        for k, (name, html) in enumerate(zip(batch.column("host").to_pylist(), batch.column("html").to_pylist())):
            if name != host:
                slots = batch.column("slots")[k].as_py() or []
                host, wrapper = name, {x["place"]: Slot(x["chars"], x["repeated"], frozenset(x["template"])) for x in slots}
            found.append(extract_text(html or "", wrapper))
        yield pa.RecordBatch.from_arrays([*batch.select(["page_id", "url"]).columns, pa.array(found, pa.string())], ["page_id", "url", text])


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url and the main `text` of every page, without menus, headers, footers, adverts, forms or comments.

    A null or empty page has an empty text. Pages without a host share one wrapper. Only page_id, url and
    html are read, each page whole.
    """
    columns = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", url_host(F.col("url")).alias("host"))
    wrappers = stored(infer_wrappers(columns), "wrappers")
    joined = columns.join(wrappers, "host", "left").select("page_id", "url", "html", "host", "slots")
    return joined.mapInArrow(partial(_extract_batches, text="text"), "page_id long, url string, text string")
