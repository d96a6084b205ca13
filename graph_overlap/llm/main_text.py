"""The main text of web pages by tree scoring.

A page becomes a tree of its block elements. Every paragraph gives points for
its length and commas to the elements around it, fewer the further away, and
an element's points are discounted by the share of its text inside links. The
best element is the article's container; siblings that score well or hold
plain paragraphs belong to it, and so does what stands between them. Menus,
comments and hidden parts never count. Forms and parts that are only named like
a sidebar or a notice don't either, unless they hold most of the page's text.

Defined results for odd input: a null, empty or textless page has an empty
text; markup cut off at the end of a page is left out; elements never closed
end with their parent.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements whose content is never text of the page.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "math", "object", "select", "canvas"}
#: Elements around the article: menus, page headers, footers, sidebars.
AROUND = {"head", "nav", "footer", "aside", "menu", "dialog", "button"}
#: Elements that hold what readers fill in, or a whole page.
FORMS = {"form", "fieldset"}
#: Elements that hold the article as a whole.
WHOLE = {"article", "main"}
#: Elements that begin and end a block of text.
BLOCKS = {
    "address", "article", "blockquote", "body", "center", "dd", "details", "div", "dl", "dt", "figcaption", "figure",
    "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "html", "li", "main", "ol", "p", "pre", "section",
    "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul", "hr", *AROUND, *FORMS,
}
#: What an opening element closes when it is still open, up to the nearest of the second set.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
#: Words in class names, ids and roles of parts that are not the article.
OTHER_PARTS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter"
    " notice notices pagination popup promo promotion related respond search share sharing sidebar signup social"
    " sponsor sponsored subscribe toolbar widget".split()
)
#: Those that name what readers wrote.
COMMENTS = {"comment", "comments", "disqus", "respond"}
#: Words that turn such a name into a remark on the layout, as in ``no-sidebar``.
LAYOUT = {"no", "has", "with", "without"}

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""")
_PLAIN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*+)>")
_ATTRIBUTE = re.compile(r"""([^\s"'=<>/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class _Element:
    __slots__ = ("tag", "parent", "out", "doubtful", "whole", "points", "chars", "linked", "menu", "kept")

    def __init__(self, tag: str, parent: _Element | None, out: bool, doubtful: bool = False):
        self.tag, self.parent, self.out, self.doubtful, self.menu = tag, parent, out, doubtful, False
        self.whole = tag in WHOLE or (parent is not None and parent.whole)
        self.points, self.chars, self.linked, self.kept = 0.0, 0, 0, False

    def score(self) -> float:
        return self.points * (1 - self.linked / self.chars) if self.chars else 0.0

    def lineage(self) -> Iterator[_Element]:
        element = self
        while element:
            yield element
            element = element.parent


def _named_parts(attributes: str) -> tuple[bool, set[str]]:
    """Whether an element is hidden, and the words for other parts in its class names, ID and role."""
    hidden, parts = False, set()
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        hidden |= name == "hidden" or (name == "aria-hidden" and value.lower() == "true")
        hidden |= name == "style" and "display:none" in "".join(value.lower().split())
        for each in value.split() if name in ("class", "id", "role") else ():
            words = {w.lower() for w in _WORDS.findall(each)}
            if not words & LAYOUT:
                parts |= words & OTHER_PARTS
    return hidden, parts


def _parse(page: str) -> tuple[list[_Element], list[tuple[_Element, str, int]]]:
    """The page's elements, parents first, and its blocks of text outside other parts.

    A block is ``(element, text, characters in links)``; blocks are in page order.
    """
    current, blocks = _Element("html", None, False), []
    elements, still_open = [current], Counter()
    pieces: list[str] = []
    at, links, linked, tags = 0, 0, 0, _TAG

    def take(text: str) -> None:
        nonlocal linked
        if text and not current.out:
            text = html.unescape(text) if "&" in text else text
            pieces.append(text)
            if links:
                linked += len(text)

    def end_block() -> None:
        nonlocal linked
        if pieces:
            if text := " ".join("".join(pieces).split()):
                blocks.append((current, text, min(linked, len(text))))
            pieces.clear()
        linked = 0

    def close(names: set[str], within: set[str]) -> None:
        nonlocal current
        if not any(still_open[name] for name in names):
            return
        for element in current.lineage():
            if element.tag in names and element.parent:
                end_block()
                for ended in current.lineage():
                    still_open[ended.tag] -= 1
                    if ended is element:
                        break
                current = element.parent
                return
            if element.tag in within:
                return

    while (begin := page.find("<", at)) >= 0:
        take(page[at:begin])
        follows = page[begin + 1 : begin + 2]
        if follows in ("!", "?"):
            comment = page.startswith("<!--", begin)
            end = page.find("-->" if comment else ">", begin + 2)
            at = len(page) if end < 0 else end + (3 if comment else 1)
            continue
        if not (follows.isalpha() or follows == "/"):
            take("<")
            at = begin + 1
            continue
        tag = tags.match(page, begin)
        if not tag and tags is _TAG:
            tags = _PLAIN_TAG  # a quote that never ends: from here on quotes mean nothing
            tag = tags.match(page, begin)
        if not tag:
            end = page.find(">", begin)
            at = len(page) if end < 0 else end + 1
            continue
        at = tag.end()
        closing, name, attributes = tag[1], tag[2].lower(), tag[3]
        if name in RAW:
            if not closing and not attributes.endswith("/"):
                end = re.compile(f"</{re.escape(name)}[\\s/>]", re.I).search(page, at)
                at = end.start() if end else len(page)
        elif name == "a":
            links = 0 if closing else 1
        elif name in ("br", "img", "td", "th") and name not in BLOCKS:
            take(" ")
        elif name in BLOCKS:
            if closing:
                close({name}, set())
                continue
            if name == "body":
                continue
            close({"p"}, {"table", "td", "th", "button"})
            if name in CLOSES:
                close(*CLOSES[name])
            end_block()
            if name == "hr":
                continue
            hidden, parts = _named_parts(attributes) if attributes and name != "html" else (False, set())
            out = current.out or hidden or name in AROUND or (name == "header" and not current.whole)
            out = out or (name not in WHOLE and bool(parts & COMMENTS))
            current = _Element(name, current, out, doubtful=name in FORMS or bool(parts))
            elements.append(current)
            still_open[name] += 1
    take(page[at:])
    end_block()
    return elements, blocks


def _weigh(elements: list[_Element], blocks: list[tuple[_Element, str, int]]) -> None:
    """Give every element its points, and the characters in it and in its links."""
    for element in elements:
        element.points, element.chars, element.linked = 0.0, 0, 0
    for element, text, linked in blocks:
        element.chars += len(text)
        element.linked += linked
        if len(text) >= 25:
            points = 1 + text.count(",") + min(len(text) / 100, 3)
            # A paragraph's points go to the elements around it, text standing in a container to that one too.
            around = islice(element.lineage(), element.tag == "p", None)
            for share, above in zip((1, 1 / 2, 1 / 6, 1 / 9, 1 / 12), around):
                above.points += points * share
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.linked += element.linked


def _without_doubtful(elements: list[_Element], blocks: list[tuple[_Element, str, int]]) -> list[tuple[_Element, str, int]]:
    """The blocks outside doubtful parts; one that holds most of the text, and any article or main part, is none."""
    wholes = [e for e in elements if e.tag in WHOLE and e.chars and not e.doubtful]
    for element in elements:
        if element.doubtful and 2 * element.chars > elements[0].chars:
            element.doubtful = not all(element in whole.lineage() for whole in wholes)
        element.out = element.doubtful or (element.parent is not None and element.parent.out)
    return [block for block in blocks if not block[0].out]


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in page order, joined by one space."""
    elements, blocks = _parse(page or "")
    _weigh(elements, blocks)
    if any(element.doubtful for element in elements):
        blocks = _without_doubtful(elements, blocks)
        _weigh(elements, blocks)
    if not blocks:
        return ""

    best = max(elements, key=_Element.score)
    best = next((e for e in best.lineage() if e.tag in WHOLE), best)
    enough = max(10, 0.2 * best.score())
    for element in elements:
        few_links = element.linked < 0.25 * element.chars
        joins = element.score() >= enough or (element.tag == "p" and few_links and element.chars > 80)
        inside = element.parent is not None and element.parent.kept
        element.kept = element is best or inside or (element.parent is best.parent and joins)
        lists_links = element.tag in ("ul", "ol") and not element.whole and element.linked > 0.66 * element.chars
        element.menu = lists_links or (element.parent is not None and element.parent.menu)

    def belongs(element: _Element) -> bool:
        """Whether text between two parts of the article is of the article, too."""
        branch = next(e for e in element.lineage() if e is best.parent or e.parent is best.parent)
        return element.kept or branch is best.parent or 2 * branch.linked <= branch.chars

    sure = [i for i, (element, *_) in enumerate(blocks) if element.kept and not element.menu]
    between = blocks[sure[0] : sure[-1] + 1] if sure else []
    return " ".join(text for element, text, _ in between if belongs(element))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages(page_id, url, html)``; other columns are ignored."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch["html"]]
            sizes = pa.array(map(len, texts), pa.int64())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()), sizes], ["page_id", "url", "text", "n_chars"])

    columns = pages.selectExpr("CAST(page_id AS long) AS page_id", "url", "html")
    return columns.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
