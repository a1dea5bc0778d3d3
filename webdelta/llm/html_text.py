"""Main text of web pages by the distribution of text over lines.

Markup is stripped into lines, one per block element.  Every line has a
weight: its text length without link text, and zero inside menus, adverts,
forms, comments and the like.  Weights are summed over a sliding window of
lines.  Where the sum surges the main text begins, where it dives to zero the
text ends; the lines between are kept.  If the page marks its article, any
text there counts as a surge, so short paragraphs stay; on other pages a
window needs ``SURGE_CHARS`` characters, and where none has as many, the
strongest stretch of more than one word is the text.

Class names count as page furniture only as a whole: ``has-sidebar`` or
``entry-header`` say nothing.  What surrounds an article's first main heading
belongs to the article, whatever its name, and an article inside furniture is
the text if the page has no other and no more text elsewhere.

A null or empty page gives an empty text.  Unclosed elements end with their
parent, and a tag cut off at the end of the page is dropped.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW_LINES = 3
SURGE_CHARS = 80

# Elements whose content is never shown as text.
HIDDEN = "script|style|noscript|template|title|svg|iframe|object|select|textarea|canvas|audio|video"
# Elements that begin a new line of text.
BLOCKS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre "
    "section summary table tbody td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = frozenset(("article", "main"))
BOILERPLATE = frozenset("nav aside footer form menu dialog button".split())
# Elements that hold other blocks; a single paragraph, heading or quotation is text, whatever its name.
NAMED = frozenset("div section ul ol dl table header details figure center span".split())
# Whole names in class, id or role attributes of such elements that mark page furniture.
FURNITURE = re.compile(
    r"(?<!\S)(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|sidebar|side-bar|nav|navbar|navigation|menu|"
    r"breadcrumbs?|footer|header|masthead|cookies?|consent|notice|popup|modal|newsletter|subscribe|"
    r"comments?|commentlist|respond|disqus|share|sharing|social|related|pagination|pager|widget|search|"
    r"complementary|contentinfo|hidden|"
    r"ads?[_-](?:banner|box|container|slot|unit|wrapper)|(?:site|page|global|main|top)[_-](?:footer|nav|navigation|menu)|"
    r"site[_-]header|cookie[_-](?:banner|bar|consent|notice)|comments?[_-](?:area|form|list|section)|disqus_thread|"
    r"(?:share|social|sharing)[_-](?:bar|buttons|icons|links|share)|related[_-](?:articles|content|links|posts|stories)|"
    r"newsletter[_-](?:form|signup)|search[_-](?:bar|box|form)|nav[_-](?:bar|links|menu)|(?:left|right)[_-]sidebar|"
    r"sidebar[_-](?:left|right)|skip[_-]link|screen-reader-text)(?!\S)", re.I)

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b[^>]*/>"  # of the hidden elements, only drawings can close themselves
    rf"|<(?P<hidden>{HIDDEN})\b[^>]*(?:>.*?(?:</(?P=hidden)\s*>|\Z)|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][\w:-]*)(?P<attributes>(?:[^<>\"']|\"[^\"<>]*\"|'[^'<>]*'|[\"'])*+)(?:>|\Z|(?=<))"
    r"|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


class _Element:
    """An open element: ``furniture`` tells of the element itself, ``article`` is the outermost one around it."""

    __slots__ = ("tag", "parent", "furniture", "article", "link", "titled", "inside")

    def __init__(self, tag: str, parent: _Element | None, furniture: bool = False):
        self.tag, self.parent, self.furniture = tag, parent, furniture
        self.article = (parent and parent.article) or (self if tag in CONTAINERS else None)
        self.link = tag == "a" or (parent is not None and parent.link)
        self.titled = self.inside = False


def _opened(tag: str, attributes: str, parent: _Element) -> _Element:
    furniture = tag in BOILERPLATE or (tag == "header" and not parent.article)
    if not furniture and attributes and tag in NAMED:
        furniture = any(FURNITURE.search(a or b or c) for a, b, c in ATTRIBUTE.findall(attributes))
    element = _Element(tag, parent, furniture)
    if tag == "h1" and element.article and not element.article.titled:
        element.article.titled = True
        around = element
        while around is not element.article:
            around.furniture = False
            around = around.parent
    return element


def _placed(lines: list[tuple[str, int, _Element]], elements: list[_Element]) -> list[tuple[str, int, bool, bool]]:
    """Tell of each line whether it is page furniture and whether it lies in an article of the page."""
    for element in elements:  # parents come first; an article's surroundings do not count for what it holds
        within = element.parent is not None and element.article is not element and element.parent.inside
        element.inside = element.furniture or within
    sizes: Counter[_Element] = Counter()
    elsewhere = 0
    for text, plain, element in lines:
        if not element.inside and element.article:
            sizes[element.article] += len(text)
        elif not element.inside:
            elsewhere += plain
    articles = {article for article in sizes if not article.parent.inside}
    if sizes and not articles:
        longest, size = sizes.most_common(1)[0]
        articles = {longest} if size >= elsewhere else set()
    return [(text, plain, element.inside or (element.article is not None and element.article not in articles),
             element.article in articles) for text, plain, element in lines]


def page_lines(page: str) -> list[tuple[str, int, bool, bool]]:
    """Lines of a page as (text, characters outside links, in page furniture, in the marked article)."""
    lines: list[tuple[str, int, _Element]] = []
    stack = [_Element("", None)]
    elements = stack[:]
    pieces: list[str] = []
    plain = 0

    def end_line() -> None:
        nonlocal plain
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            lines.append((text, plain, stack[-1]))
        pieces.clear()
        plain = 0

    def take(text: str) -> None:
        nonlocal plain
        if text:
            pieces.append(text)
            plain += 0 if stack[-1].link else len(text.strip())

    at = 0
    for token in TOKEN.finditer(page):
        take(page[at:token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        element = None if token["close"] else _opened(tag, token["attributes"], stack[-1])
        if tag in BLOCKS or (element and element.furniture):
            end_line()
        if element:
            if tag == "p" and stack[-1].tag == "p":
                stack.pop()
            if tag not in VOID:
                stack.append(element)
                elements.append(element)
        else:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                if any(open_element.furniture for open_element in stack[depth:]):
                    end_line()
                del stack[depth:]
    take(page[at:])
    end_line()
    return _placed(lines, elements)


def main_text(page: str | None, window: int = WINDOW_LINES, surge: int = SURGE_CHARS) -> str:
    """The article of one page: kept lines in page order, joined by one space."""
    lines = page_lines(page or "")
    marked = any(main and not furniture for _, _, furniture, main in lines)
    weights = [0 if furniture or (marked and not main) else (len(text) if main else plain)
               for text, plain, furniture, main in lines]
    least = 1 if marked else surge
    kept: list[str] = []
    strongest, most = "", 0
    begin = 0
    while begin < len(lines):
        if not weights[begin]:
            begin += 1
            continue
        end, total, peak = begin, sum(weights[begin:begin + window]), 0
        while total:  # until the dive: a whole window without text
            peak = max(peak, total)
            total += (weights[end + window] if end + window < len(lines) else 0) - weights[end]
            end += 1
        text = " ".join(lines[i][0] for i in range(begin, end) if not lines[i][2] and (lines[i][3] or not marked))
        if peak >= least:
            kept.append(text)
        elif peak > most and " " in text:
            strongest, most = text, peak
        begin = end
    return " ".join(kept) or strongest


@F.pandas_udf(T.StringType())
def extract_main_text(pages: pd.Series) -> pd.Series:
    return pd.Series([main_text(page) for page in pages], dtype=object)
