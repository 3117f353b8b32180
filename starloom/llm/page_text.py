"""The main text of web pages by the distribution of text over lines.

A page's markup is stripped to lines, one for each block element. Lines inside
menus, headers, footers, sidebars, forms, adverts, notices, comments and the like keep their place
but count as empty. The lengths of the lines are summed over a sliding window: the
text surges where the sum leaves zero for a window that is long enough, and dives where it falls back to
zero. What lies between is a stretch of text, kept whole with its short lines.

The heaviest stretch is kept, and others that come near it. An advert amid the text of one element parts no stretch.
A null or empty page, or one without text, gives an empty string.
"""

from __future__ import annotations

import html as references
import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.rows import map_rows

#: Lines that are summed together.
WINDOW = 3
#: A stretch is kept beside the heaviest one if it has this share of its text.
NEAR_HEAVIEST = 0.3

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|iframe|select|title)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-zA-Z][^>]*+(?:>|\Z)", re.S | re.I)
_BLOCKS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ASIDE = frozenset("nav header footer aside form menu button dialog head".split())
_ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header|masthead|menu|modal|nav|navbar|"
    r"navigation|newsletter|notice|pagination|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)"
    r"(?:$|[\s_-])", re.I)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_ARTICLE = frozenset(["article", "main"])
#: Elements that may hold several blocks of text; body and html hold the whole page.
_BOXES = frozenset("article details dialog div fieldset main section td th".split())
#: What an element may hold: the main element, an article or headline, or parts of a page's frame.
_MAIN, _HEADLINE, _FRAME = 1, 2, 4


class _Tree:
    """Numbered elements of a page, each with its parent; 0 stands for the page itself."""

    def __init__(self) -> None:
        self.parents, self.holds = [0], [0]

    def add(self, parent: int) -> int:
        self.parents.append(parent)
        self.holds.append(0)
        return len(self.parents) - 1

    def upwards(self) -> Iterator[tuple[int, int]]:
        """Every element and its parent, after all that it holds."""
        return ((at, self.parents[at]) for at in range(len(self.parents) - 1, 0, -1))


class _Open(NamedTuple):
    name: str
    aside: bool  # in side matter by its tag
    article: bool
    named: int  # the innermost element named like side matter
    box: int  # the innermost element that may hold several blocks of text


def page_lines(page: str) -> list[str]:
    """A page's text by block element.

    Lines of side matter are empty. Those in the midst of a box's text are left out, so that they do not part it.
    """
    lines: list[tuple[str, _Open]] = []
    held: list[str] = []
    outside = _Open("", False, False, 0, 0)
    open_tags: list[_Open] = []
    named, boxes = _Tree(), _Tree()
    at = 0

    def end_line() -> None:
        text = " ".join(references.unescape("".join(held)).split())
        held.clear()
        if text:
            lines.append((text, open_tags[-1] if open_tags else outside))

    for token in _TOKEN.finditer(page):
        held.append(page[at:token.start()])
        at = token.end()
        closing, name, attributes = token[2], (token[3] or "").lower(), token[4]
        if name not in _BLOCKS and name not in _ASIDE:
            if name and name not in _VOID and not closing and attributes and _is_aside(attributes):
                end_line()
                around = open_tags[-1] if open_tags else outside
                open_tags.append(around._replace(name=name, named=named.add(around.named)))
            elif closing and any(tag.name == name for tag in open_tags):
                end_line()
                _close(open_tags, name)
            continue
        end_line()
        if closing:
            _close(open_tags, name)
        elif name not in _VOID:
            if name == "p" and open_tags and open_tags[-1].name == "p":
                open_tags.pop()
            around = open_tags[-1] if open_tags else outside
            is_article, is_named = name in _ARTICLE, bool(attributes) and _is_aside(attributes)
            if not around.aside:
                named.holds[around.named] |= _landmark(name, is_named, around.article)
            # a page's own header and footer are side matter, an article's header holds its headline
            aside = around.aside or (name in _ASIDE and not (name == "header" and around.article))
            by_name = is_named and not is_article and name not in ("body", "html")
            open_tags.append(_Open(name, aside, around.article or is_article,
                                   named.add(around.named) if by_name else around.named,
                                   boxes.add(around.box) if name in _BOXES else around.box))
            if by_name and around.article:
                named.holds[-1] |= _FRAME
    held.append(page[at:])
    end_line()
    aside_names = _side_matter(named, lines)
    return _without_gaps([("" if tag.aside or aside_names[tag.named] else text, tag) for text, tag in lines], boxes)


def _landmark(name: str, is_named: bool, in_article: bool) -> int:
    """What an element says about those around it. Articles within an article are mostly comments."""
    if name == "h1" or name in _ARTICLE and not is_named and not in_article:
        return _MAIN if name == "main" else _HEADLINE
    return _FRAME if name in ("nav", "header", "footer", "aside") else 0


def _side_matter(named: _Tree, lines: list[tuple[str, _Open]]) -> list[bool]:
    """Which of the elements named like side matter are that.

    A wrapper may be named after the sidebar beside the article ("has-sidebar"). One that holds the main element,
    or the article or headline with most of the text, is none. Where that leaves no text, so is one that
    holds most of it and a page's frame, or lies in the article.
    """
    own = [0] * len(named.parents)
    for text, tag in lines:
        if not tag.aside:
            own[tag.named] += len(text)
    for at, parent in named.upwards():
        named.holds[parent] |= named.holds[at]
    for signs in (_MAIN | _HEADLINE, _FRAME):
        sums = [size if not at or named.holds[at] & signs else 0 for at, size in enumerate(own)]
        for at, parent in named.upwards():
            sums[parent] += sums[at]
        if sums[0]:
            break
    aside = [False]
    for at in range(1, len(own)):
        wraps = named.holds[at] & signs and (named.holds[at] & _MAIN or 2 * sums[at] > sums[0])
        aside.append(aside[named.parents[at]] or not wraps)
    return aside


def _without_gaps(lines: list[tuple[str, _Open]], boxes: _Tree) -> list[str]:
    """Texts of the lines, less empty ones between texts of one box."""
    last = list(range(len(boxes.parents)))  # the last box within each
    for at, parent in boxes.upwards():
        last[parent] = max(last[parent], last[at])
    kept: list[str] = []
    before, texts = None, 0  # the box of the latest text, and the number of lines up to it
    for text, tag in lines:
        if text:
            outer, inner = sorted((tag.box if before is None else before, tag.box))
            if before is not None and (outer == inner or outer and inner <= last[outer]):
                del kept[texts:]
            before, texts = tag.box, len(kept) + 1
        kept.append(text)
    return kept


def _is_aside(attributes: str) -> bool:
    return any(_ASIDE_NAMES.search(" ".join(filter(None, found))) for found in _NAMED.findall(attributes))


def _close(open_tags: list[_Open], name: str) -> None:
    """Close the innermost element of a name and all that was left open in it."""
    for at in range(len(open_tags) - 1, -1, -1):
        if open_tags[at].name == name:
            del open_tags[at:]
            return


def stretches(lengths: list[int]) -> list[tuple[int, int]]:
    """Where text surges and dives: ranges of lines between windows without text."""
    found, begin = [], None
    padded = lengths + [0] * WINDOW
    for at in range(len(lengths) + 1):
        total = sum(padded[at:at + WINDOW])
        if begin is None and at < len(lengths) and lengths[at]:
            begin = at
        elif begin is not None and not total:
            found.append((begin, at))
            begin = None
    return found


def main_text(page: str | None) -> str:
    """The text between a page's surge and dive points, its blocks joined by one space."""
    lines = page_lines(page or "")
    lengths = [len(line) for line in lines]
    found = [(sum(lengths[a:b]), a, b) for a, b in stretches(lengths)]
    least = NEAR_HEAVIEST * max((weight for weight, _, _ in found), default=0)
    return " ".join(line for weight, a, b in found if weight >= least for line in lines[a:b] if line)


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points of text) for every page."""
    def start():
        def row(values: tuple) -> Iterator[tuple]:
            page_id, url, page = values
            text = main_text(page)
            yield page_id, url, text, len(text)
        return row

    return map_rows(pages.select("page_id", F.col("url").cast("string"), "html"),
                    "page_id long, url string, text string, n_chars long", start)
