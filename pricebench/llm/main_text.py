"""Main text of web pages by line-block distribution.

Markup is stripped so that every block element gives one line of text, and the
text lengths of a few neighbouring lines are summed at each line. The sum
surges where the article begins and dives where it ends; of all stretches
between a surge and a dive the one with most text shows which parts of the page
hold the article, and all text of these parts is kept, with the short lines
(heading, byline, date) right before it. Lines of elements that never hold
article text (menus, forms, notices, ...) and the text of links outside an
article element count as empty. Where the page marks its article,
the surge and dive points move to the edges of that element, so short headings
and closing lines are kept too.

Defined cases: a null or empty page, or one without text, gives an empty text;
unclosed elements end where HTML implies it, else with their article or the page; a page cut inside a tag loses that tag
only; equal pages give equal texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property
from html import unescape
from typing import NamedTuple

from pyspark.sql import Column

from pricebench.llm.batches import text_function

WINDOW = 3
SURGE = 80

#: In a tag, a quote opens a value only behind an equals sign.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*)(?:>|\Z)", re.DOTALL
)
ATTRIBUTE = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
#: Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe"}
#: Elements that never hold article text.
CHROME = {"head", "nav", "footer", "aside", "form", "button", "select", "template", "svg", "dialog", "menu", "object"}
#: Names in class, id or role that mark such parts in other elements: one of the
#: first words, alone or with words that only say where or what kind of box it is.
#: So "cookie-banner" is one, but "has-sidebar", "no-comments" and "related-work" are not.
CHROME_WORD = (
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|menu|nav|navbar|navigation|"
    r"breadcrumbs?|sidebar|footer|comments?|replies|respond|disqus|share|sharing|social|related|recommend\w*|"
    r"newsletter|subscribe|signup|login|search|widget|toolbar|masthead|complementary|contentinfo)"
)
BOX_WORD = (
    r"(?:site|page|main|top|bottom|left|right|primary|secondary|global|box|block|bar|list|item|section|container|"
    r"wrapper|wrap|area|inner|outer|panel|slot|unit|form|links?|buttons?|icons?|posts?|articles?|stories|content|"
    r"header|title|text|media|overlay|message|thread|google|js|\d+)"
)
CHROME_NAME = re.compile(rf"(?:{BOX_WORD}[-_]+)*{CHROME_WORD}(?:[-_]+(?:{BOX_WORD}|{CHROME_WORD}))*[-_]*")
#: Elements whose id only serves as the target of links.
TARGETS = {"a", "h1", "h2", "h3", "h4", "h5", "h6"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
    "var", "wbr",
}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
ARTICLE = {"article", "main"}
#: Elements whose end tag may be missing: the tags that end them, and the elements that they end with.
CELLS = {"td", "th", "tr", "tbody", "thead", "tfoot"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "center", "dd", "details", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "li", "main",
    "menu", "nav", "ol", "p", "pre", "section", "table", "ul", *CELLS,
}
OPTIONAL_END = {
    "p": (BLOCKS, BLOCKS),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), (CELLS, {"table"})),
    "tr": (CELLS - {"td", "th"}, {"table"}),
}


#: Elements that divide a page into parts, and those whose lines of links are menus.
PARTS = {"body", "center", "div", "form", "section", "td"}
LISTS = {"dl", "ol", "ul"}
#: How many open parts an end tag is compared with, so stray ones cost little.
NESTED = 64


class Block(NamedTuple):
    """One line of text. ``length`` is what counts of it; ``article`` is 0 outside any; ``part`` is
    the same for neighbouring parts of one kind, and empty for the page itself."""

    text: str
    length: int
    article: int
    part: tuple
    tag: str
    listed: bool


def _is_chrome(name: str, attributes: str, inside: bool) -> bool:
    if name in CHROME or name == "header" and not inside:
        return True
    if name in ARTICLE and not inside or name in {"html", "body"} or not attributes:
        return False
    return any(
        CHROME_NAME.fullmatch(word)
        for kind, *values in ATTRIBUTE.findall(attributes)
        if kind.lower() != "id" or name not in TARGETS
        for word in "".join(values).lower().split()
    )


def _behind_raw(html: str, name: str, at: int) -> int:
    end = re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.IGNORECASE).search(html, at)
    return end.end() if end else len(html)


def _tags(html: str, at: int, end: int) -> Iterator[re.Match]:
    """The tags from ``at`` up to ``end``, without what only looks like tags in scripts and the like."""
    while token := TOKEN.search(html, at, end):
        at = token.end()
        if token[2]:
            yield token
            if not token[1] and token[2].lower() in RAW and not token[3].endswith("/"):
                at = _behind_raw(html, token[2].lower(), at)


class Ends:
    """Where the elements of a page end: with their end tag, with the article around them, or
    where HTML implies their end. All elements of a kind are settled in one pass over the page."""

    def __init__(self, html: str):
        self.html = html
        self.known: dict[str, dict[int, int]] = {}

    @cached_property
    def tags(self) -> list[tuple[str, bool, int, int]]:
        return [(tag[2].lower(), bool(tag[1]), *tag.span()) for tag in _tags(self.html, 0, len(self.html))]

    def behind(self, name: str, start: int) -> int:
        """The place behind the element ``name`` whose start tag is at ``start``."""
        kind = name if name in OPTIONAL_END or name in ARTICLE else ""
        if kind not in self.known:
            self.known[kind] = self._implied(name) if name in OPTIONAL_END else self._matched(kind)
        return self.known[kind].get(start, len(self.html))

    def _matched(self, kind: str) -> dict[int, int]:
        """Ends of articles of one kind, or of all elements that need an end tag."""
        ends: dict[int, int] = {}
        opened: dict[str, list[int]] = {}
        levels: list[list[int]] = [[]]
        for name, ending, start, end in self.tags:
            if name in ARTICLE and name != kind:
                _change_level(levels, ending, start, ends)
            elif name == kind or not kind and name not in OPTIONAL_END:
                if not ending:
                    opened.setdefault(name, []).append(start)
                    levels[-1].append(start)
                elif opened.get(name):
                    ends.setdefault(opened[name].pop(), end)
        return ends

    def _implied(self, kind: str) -> dict[int, int]:
        """Ends of the elements of one kind whose end tag may be missing."""
        followers, around = OPTIONAL_END[kind]
        ends: dict[int, int] = {}
        levels: list[list[int]] = [[]]
        for name, ending, start, end in self.tags:
            if name == kind or name in followers and (not ending or name in CELLS):
                for place in levels[-1]:
                    ends[place] = end if name == kind and ending else start
                levels[-1] = [start] if name == kind and not ending else []
            elif name in around or name in ARTICLE:
                _change_level(levels, ending, start, ends)
        return ends


def _change_level(levels: list[list[int]], ending: bool, place: int, ends: dict[int, int]) -> None:
    """Enters an element that holds others in, or leaves it, which ends what is still open there."""
    if not ending:
        levels.append([])
        return
    for start in levels.pop():
        ends.setdefault(start, place)
    if not levels:
        levels.append([])


def _longest_article(html: str, ends: Ends, name: str, at: int, end: int) -> tuple[int, int]:
    """Length of text and place of the longest article in a skipped element; in a form, which
    may span the whole page, a main heading begins one too."""
    best, last = (0, 0), at
    for token in _tags(html, at, end):
        other = token[2].lower()
        if token.start() < last or token[1] or other not in ARTICLE and (name, other) != ("form", "h1"):
            continue
        last = min(end, ends.behind(other, token.start())) if other in ARTICLE else end
        size, before = 0, token.end()
        for tag in _tags(html, before, last):
            size += len(html[before : tag.start()].strip())
            before = tag.end() if tag[1] or tag[2].lower() not in RAW else _behind_raw(html, tag[2].lower(), tag.end())
        best = max(best, (size + len(html[before:last].strip()), token.start()))
    return best


def blocks(html: str, kept: int = -1) -> tuple[list[Block], tuple[int, int]]:
    """All blocks in page order; a skipped element is one without text. Also the length and place of the longest article in a skipped element; none that holds the place ``kept`` is skipped."""
    out: list[Block] = []
    ends = Ends(html)
    opened: list[tuple[str, int, tuple]] = [("", 0, ())]
    tag, lists, numbers = "", 0, 0
    hidden = (0, 0)
    parts: list[str] = []
    linked = depth = articles = at = in_link = 0

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            length = len(text) if depth else max(0, len(text) - linked)
            out.append(Block(text, length, articles if depth else 0, opened[-1][2], tag, lists > 0))
        parts.clear()
        linked = 0

    while at < len(html):
        token = TOKEN.search(html, at)
        text = unescape(html[at : token.start() if token else len(html)])
        parts.append(text)
        linked += len(text) * bool(in_link)
        if not token:
            break
        at = token.end()
        ending, name, attributes = token[1], (token[2] or "").lower(), token[3] or ""
        if not name:
            continue
        if name not in INLINE:
            close()
            tag = "" if ending else name
        if name in LISTS:
            lists = max(0, lists + (-1 if ending else 1))
        elif name in PARTS and ending and any(name == other for other, *_ in opened[: -NESTED - 1 : -1]):
            while opened.pop()[0] != name:
                pass
        if name == "br":
            parts.append(" ")
        elif name == "a":
            in_link = not ending
        elif name in ARTICLE:
            if ending:
                depth = max(0, depth - 1)
            elif not _is_chrome(name, attributes, bool(depth)):
                articles += not depth
                depth += 1
        if ending or name in EMPTY or attributes.endswith("/"):
            continue
        if name in RAW:
            at = _behind_raw(html, name, at)
        elif _is_chrome(name, attributes, bool(depth)):
            end = ends.behind(name, token.start())
            if not at <= kept < end:
                if not depth:
                    hidden = max(hidden, _longest_article(html, ends, name, at, end))
                at = end
                lists -= name in LISTS
                out.append(Block("", 0, 0, opened[-1][2], "", False))
                continue
        if name in PARTS:
            numbers += 1
            names = "" if name == "section" else attributes
            part = (opened[-1][1], name, names) if name in {"div", "section"} else (numbers,)
            opened.append((name, numbers, () if name == "body" else part))
    close()
    return out, hidden


def main_text(html: str | None) -> str:
    """The article text of one page, one line for each block."""
    lines, (size, place) = blocks(html or "")
    text = _article_text(lines)
    # A skipped element with a longer article than the rest of the page has was not beside the article but around it.
    return max(text, _article_text(blocks(html, place)[0]), key=len) if size > len(text) else text


def _article_text(lines: list[Block]) -> str:
    lengths = [line.length for line in lines]
    sums = [sum(lengths[k : k + WINDOW]) for k in range(len(lines))]
    surge = min(SURGE, max(sums, default=0))
    if not surge:
        return ""
    stretches, start = [], None
    for k, total in enumerate([*sums, 0]):
        if start is None and total >= surge:
            start = k
        elif start is not None and not total:
            stretches.append((sum(lengths[start:k]), -start, k))
            start = None
    _, first, last = max(stretches)
    weight: dict[int, int] = {}
    parts: dict[tuple, int] = {}
    for line in lines[-first:last]:
        weight[line.article] = weight.get(line.article, 0) + line.length
        parts[line.part] = parts.get(line.part, 0) + line.length
    marked = max((a for a in weight if a), key=weight.get, default=0)
    if marked:
        return "\n".join(line.text for line in lines if line.article == marked and line.text)
    least = min(surge, max(parts.values()))
    return "\n".join(lines[k].text for k in _in_parts(lines, {p for p, n in parts.items() if n >= least}, stretches))


def _in_parts(lines: list[Block], parts: set[tuple], stretches: list[tuple[int, int, int]]) -> list[int]:
    """The lines of an article that fills ``parts`` of the page."""
    counted = {k for k, line in enumerate(lines) if line.length and line.part in parts}
    for _, start, end in stretches:
        if any(k in counted for k in range(-start, end)):
            counted.update(k for k in range(-start, end) if lines[k].length)
    first, last = min(counted), max(counted)
    # Paragraphs made only of links belong to the text, but around a text without a part of its own they are menus.
    links = {
        k
        for k, line in enumerate(lines)
        if line.text and line.part in parts and line.tag == "p" and not line.listed and (line.part or first < k < last)
    }
    # Back over short lines up to the heading; menus end the way, and only a heading is taken from behind a gap.
    begin, gap = first, False
    for k in range(first - 1, -1, -1) if lines[first].tag != "h1" else ():
        line = lines[k]
        if line.text and not line.length and (line.listed or k and lines[k - 1].text and not lines[k - 1].length):
            break
        gap |= not line.text
        if line.tag == "h1" or line.text and not gap:
            begin = k
        if line.tag == "h1":
            break
    return sorted(counted | links | {k for k in range(begin, first) if lines[k].text})


def extract_main_text(html: Column) -> Column:
    """The main text of a column of pages; never null."""
    return text_function("text string", lambda: lambda page: (main_text(page),))(html)["text"]
