"""The main text of web pages, found by how text is spread over their lines.

Markup is stripped into lines, one for each block of the page.  Text lengths
are summed over a sliding window of lines; where the sums surge, main text
begins, and where they dive, it ends.  Lines of menus, notices and the like
are left out of the windows; many in a row end the text only if what follows
stands outside the element that holds the text so far.  Inside article and main
elements text is expected, so there the windows dive only where none of their
lines has text of its own, as in a list of links.  These elements weigh against
text outside, but do not decide alone: a story may stand in a plain element
beside articles that only announce others.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tablewright.llm.storage import slices
from tablewright.sources.tables import read_table

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"'<>]+)\s*(?:=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")

#: Elements whose content is no markup.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "menu",
    "nav", "ol", "option", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
#: Elements that hold no main text.
ASIDE = {"head", "nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "svg", "canvas", "object", "audio", "video"}
#: Words in a class, id or role that mark such parts, unless the part wraps the page's text.
ASIDE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
    "consent", "contentinfo", "cookie", "cookies", "discussion", "footer", "masthead", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "pager", "pagination", "popup", "promo", "related", "replies", "reply", "share", "sidebar", "social",
    "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
#: Names of parts that may hold articles or much text and still are no main text.
TALK = {"comment", "comments", "discussion", "related", "replies", "reply"}
#: Words that turn such a name into a property of the page, as in "comments-open".
STATES = {"closed", "count", "enabled", "has", "no", "off", "on", "open", "with", "without"}
#: A start tag of the first kind ends an open element of the second.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

#: Lines in a window, and the text it must hold to count as main text.
WINDOW_LINES = 3
SURGE_CHARS = 100
#: Where an article holds that much, a window outside must hold so many times as much.
ARTICLE_WEIGHT = 3


def is_aside(tag: str, attributes: str, in_article: bool) -> tuple[bool, bool]:
    """Whether an element and all in it is no main text, and whether its name says so, which a wrapper's name may do wrongly."""
    if tag in ASIDE or (tag == "header" and not in_article):
        return True, False
    if not attributes or tag in ("html", "body"):
        return False, False
    named = False
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "style" and re.search(r"display\s*:\s*none", value)):
            return True, False
        if name in ("class", "id", "role"):
            for word in value.split():
                parts = {word} if tag in ("article", "main") else set(re.split(r"[^a-z0-9]+", word))
                if not TALK.isdisjoint(parts) and STATES.isdisjoint(parts):
                    return True, False
            # An article is often named after the layout around it, as in "no-sidebar".
            named = named or not ASIDE_WORDS.isdisjoint(value.split() if tag in ("article", "main") else re.split(r"[^a-z0-9]+", value))
    return False, named


@dataclass
class Box:
    """An element named like a menu or an advert, and what it holds; lengths are without links."""

    around: int
    lines: int = 0
    chars: int = 0
    article_chars: int = 0
    longest_article: int = 0


def wrappers(boxes: list[Box]) -> list[bool]:
    """Which boxes wrap the page's text and are no menu or advert; the first box is the page itself."""
    for box in reversed(boxes[1:]):
        outer = boxes[box.around]
        outer.lines += box.lines
        outer.chars += box.chars
        outer.article_chars += box.article_chars
        outer.longest_article = max(outer.longest_article, box.longest_article)
    page, out = boxes[0], [True]
    for box in boxes[1:]:
        alone = box.article_chars == page.article_chars
        article = box.longest_article > (0 if alone else SURGE_CHARS)
        most = 2 * box.chars > page.chars and box.lines >= WINDOW_LINES and (alone or box.article_chars == box.chars)
        out.append(out[box.around] and (article or most))
    return out


class Line(NamedTuple):
    """A block of a page."""

    text: str
    #: Whether it can be main text.
    usable: bool
    #: Number of the innermost article or main element that holds it; 0 if none does.
    article: int
    #: Length of its text in links.
    linked: int
    #: Open elements at its end, and the fewest since the line before.
    depth: int
    lowest: int


def page_lines(page: str) -> tuple[list[Line], list[str]]:
    """The page's blocks in order, and the tags of its article and main elements."""
    lines: list[Line] = []
    articles = [""]
    parts: list[str] = []
    linked = lowest = 0
    boxes, places, inside = [Box(0)], [0], []  # the box of each article and of each line
    open_: list[tuple[str, bool, int, int]] = []  # element, no main text, numbers of the article and the box
    aside, article, box = False, 0, 0

    def end_line() -> None:
        nonlocal linked, lowest
        text = " ".join("".join(parts).split())
        if text:
            lines.append(Line(text, not aside, article, linked, len(open_), lowest))
            inside.append(box)
            lowest = len(open_)
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            text = html.unescape(text)
            parts.append(text)
            if any(element[0] == "a" for element in open_[-4:]):
                linked += len(text.strip())

    def close(at: int) -> None:
        nonlocal aside, article, box, lowest
        del open_[at:]
        lowest = min(lowest, at)
        aside, article, box = open_[-1][1:] if open_ else (False, 0, 0)

    at, end = 0, len(page)
    while at < end:
        found = TOKEN.search(page, at)
        if not found:
            add(page[at:])
            break
        add(page[at:found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            if tag in BLOCKS:
                end_line()
            for k in range(len(open_) - 1, -1, -1):
                if open_[k][0] == tag:
                    close(k)
                    break
            continue
        if tag in RAW:
            closing = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = closing.end() if closing else end
            continue
        if tag in BLOCKS:
            end_line()
            for k in range(len(open_) - 1, -1, -1):
                if open_[k][0] == "p" or open_[k][0] in ENDS.get(tag, ()):
                    close(k)
                    break
                if open_[k][0] in BLOCKS:
                    break
        elif tag == "br":
            parts.append(" ")
        if tag not in VOID:
            if not aside:
                aside, named = is_aside(tag, found[3], article > 0)
                if named:
                    boxes.append(Box(box))
                    box = len(boxes) - 1
            if tag in ("article", "main"):
                article = len(articles)
                articles.append(tag)
                places.append(box)
            open_.append((tag, aside, article, box))
    end_line()
    if len(boxes) == 1:
        return lines, articles
    held = [0] * len(articles)
    for line, k in zip(lines, inside):
        if line.usable:
            own = len(line.text) - min(line.linked, len(line.text))
            boxes[k].lines += 1
            boxes[k].chars += own
            if line.article:
                boxes[k].article_chars += own
                held[line.article] += own
    for chars, k in zip(held, places):
        boxes[k].longest_article = max(boxes[k].longest_article, chars)
    wraps = wrappers(boxes)
    return [line if wraps[k] else line._replace(usable=False) for line, k in zip(lines, inside)], articles


def main_text(page: str | None) -> str:
    """The main text of a page, its blocks joined by line breaks; empty if there is none."""
    lines, articles = page_lines(page) if page else ([], [""])
    lengths = [len(line.text) if line.usable and 2 * line.linked <= len(line.text) else 0 for line in lines]
    # A window stays within one article, or outside all of them.
    sums, places, heads = [0] * len(lines), [[] for _ in articles], {}
    for k, line in enumerate(lines):
        if line.usable:
            heads.setdefault(line.article, k)
        if lengths[k]:
            places[line.article].append(k)
    for own in places:
        for at, k in enumerate(own):
            sums[k] = sum(lengths[j] for j in own[at:at + WINDOW_LINES])
    # Lines of an article that lie in a window without any text: the text dives there.
    sunk, members = set(), [[] for _ in articles]
    for k, line in enumerate(lines):
        if line.usable:
            members[line.article].append(k)
    for own in members[1:]:
        for at in range(len(own) - WINDOW_LINES + 1):
            if not any(lengths[k] for k in own[at:at + WINDOW_LINES]):
                sunk.update(own[at:at + WINDOW_LINES])
    surging = {lines[k].article for k, held in enumerate(sums) if held > SURGE_CHARS}
    # Beside a story that stands in no article of its own, short articles headed by a link announce other pages.
    teasers = set()
    if any(articles[number] != "article" for number in surging):
        teasers = {number for number, k in heads.items() if not lengths[k] and articles[number] == "article"} - surging
    surge = SURGE_CHARS * (ARTICLE_WEIGHT if surging - {0} else 1)
    kept: list[str] = []
    inside, gap, depth, lowest = False, 0, 0, 0
    for k, (line, length, held) in enumerate(zip(lines, lengths, sums)):
        lowest = min(lowest, line.lowest)
        if line.article or not length:
            if line.usable and line.article and line.article not in teasers and k not in sunk:
                kept.append(line.text)
            gap += 1
            continue
        # Text begins where a window holds enough of it and ends at a gap, unless the element that holds it goes on.
        inside = inside and (gap < WINDOW_LINES or lowest >= depth)
        if held > surge:
            depth = min(depth, lowest) if inside else line.depth - 1
            inside = True
        if inside:
            kept.append(line.text)
            gap, lowest = 0, line.depth
        else:
            gap += 1
    if not kept:
        kept = [line.text for line, length in zip(lines, lengths) if length]
    return "\n".join(kept)


def extract_text(pages: DataFrame, source: str = "html", text: str = "text") -> DataFrame:
    """Add the column ``text`` with the main text of the page in ``source`` and ``n_chars``, its length.

    A null page and one without main text get an empty text.  All other
    columns but ``source`` stay; columns already named so are replaced.
    """
    keep = [f for f in pages.schema.fields if f.name not in (source, text, "n_chars")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, source):
            texts = [main_text(page) for page in part.column(len(keep)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], names=[*part.schema.names[:-1], text, "n_chars"])

    schema = StructType([*keep, StructField(text, StringType()), StructField("n_chars", LongType())])
    return pages.select(*[F.col(f"`{f.name}`") for f in keep], source).mapInArrow(run, schema)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """``page_id``, ``url``, main text and its length for every stored page."""
    return extract_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
