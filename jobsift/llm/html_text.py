"""The main text of web pages, found by how text is distributed over their lines.

Markup is stripped to one line of text per block, in page order. In an article the lines
around each line hold much text; in menus, link lists and notices they hold little. Summed
over a sliding window, the text of a page therefore surges where the article begins and
dives where it ends, and everything in between is kept, short paragraphs included. Short
lines at either end, such as a title or a byline, belong to the article as far as no link
list or left-out block stands between.

Blocks that the markup itself names as something else (navigation, adverts, forms,
comments and the like) are left out, unless they turn out to hold the article. Inside an ``article`` or ``main``
element any text at all keeps the article going, because the page has said where it is.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW = 3
#: The text in a window that tells an article from the rest, or this share of the page's fullest window if that is less.
SURGE = 90
SURGE_SHARE = 1 / 3

#: Elements whose text is never part of an article.
NOT_TEXT = {"script", "style", "noscript", "template", "head", "title", "svg", "math", "iframe", "object", "canvas", "audio", "video",
            "nav", "aside", "footer", "menu", "button", "select", "textarea", "input", "label", "dialog"}
#: Elements that begin and end a line.
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt",
          "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "legend", "li",
          "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "tfoot", "thead", "tr", "ul"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
MAIN = {"article", "main"}
#: Words of which a class or id consists, or a role, that mark an element as something other than the article.
ASIDE_WORDS = set("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar sidebar aside widget
    footer masthead cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe signup login
    comment comments respond reply replies disqus share sharing social related recommended recommendations""".split())
#: Words that may stand beside those in one name, as in "site-footer".
PLACE_WORDS = set("""site page main global top bottom left right header primary secondary area block box section list bar links
    container wrapper wrap inner content item items post posts article articles button buttons form text""".split())
ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "alertdialog", "form", "menu", "menubar"}
#: Start tags that end an open paragraph or list item whose end tag is missing.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
SPACE = re.compile(r"\s+")


def names_aside(name: str) -> bool:
    """Whether a whole class name or id means something other than the article; "has-sidebar" does not."""
    words = {w.lower() for w in WORDS.findall(name)}
    return not words.isdisjoint(ASIDE_WORDS) and words <= ASIDE_WORDS | PLACE_WORDS


class Lines(HTMLParser):
    """Collects the text of every line of a page, with its links and place.

    Text in elements that are named as something else is collected too, under the number
    of the innermost such element, until the whole page shows which of them hold the article.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parts: list[tuple[list[tuple[str, int, int]], bool]] = []  # per line: (text, length if linked, aside), and if in the main element
        self.open: list[tuple[str, bool, int]] = []  # element, whether its text is left out, and the aside around it
        self.text: list[tuple[str, int, int]] = []
        self.links = self.hidden = self.main = 0
        self.aside, self.around = 0, [0]  # the current aside, 0 for none, and the aside around each

    def end_line(self) -> None:
        if self.text:
            self.parts.append((self.text, self.main > 0))
            self.text = []

    def shown(self) -> list[bool]:
        """For each aside whether its text counts: if it holds most of the text around it and no article stands outside."""
        size, in_main = [0] * len(self.around), [0] * len(self.around)
        for parts, inside in self.parts:
            for text, linked, aside in parts:
                n = 0 if linked else len(text.strip())
                size[aside] += n
                in_main[aside] += n * inside
        own_main = list(in_main)
        for aside in range(len(size) - 1, 0, -1):
            size[self.around[aside]] += size[aside]
            in_main[self.around[aside]] += in_main[aside]
        shown, found = [True], own_main[0] > 0
        for aside in range(1, len(size)):
            outer = self.around[aside]
            most = 2 * size[aside] > size[outer] if in_main[aside] else size[aside] >= SURGE and 5 * size[aside] > 4 * size[outer]
            shown.append(shown[outer] and most and not found)
            found = found or shown[aside] and own_main[aside] > 0
        return shown

    def lines(self) -> list[tuple[str, int, bool, bool]]:
        """Each line's text, length of its links, if it is in the main element, and if a left-out block stands before it."""
        shown, out, gap = self.shown(), [], False
        for parts, inside in self.parts:
            seen = [part for part in parts if shown[part[2]]]
            text = SPACE.sub(" ", "".join(part[0] for part in seen)).strip()
            if text:
                out.append((text, sum(part[1] for part in seen), inside, gap))
                gap = False
            elif not parts or any(part[0].strip() for part in parts):
                gap = True
        return out

    def other(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        """Whether the element holds nothing that a reader of the article sees."""
        return tag in NOT_TEXT or tag == "header" and not self.main or tag not in ("html", "body") and tag not in MAIN and any(
            name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display\s*:\s*none", value or "")
            for name, value in attrs)

    def named_aside(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        """Whether the element is named as something other than the article."""
        if tag in MAIN or tag in ("html", "body"):
            return False
        return tag == "form" or any(
            name == "role" and (value or "").lower() in ASIDE_ROLES or name in ("class", "id") and any(map(names_aside, (value or "").split()))
            for name, value in attrs)

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.end_line()
            if self.open and self.open[-1][0] == "p":
                self.close_last()
        while self.open and self.open[-1][0] in ENDS.get(tag, ()):
            self.close_last()
        if tag in VOID or tag == "td" or tag == "th":
            self.text.append((" ", 0, self.aside))
        if tag in VOID:
            return
        hides = self.other(tag, attrs)
        if hides and tag in BLOCKS:
            self.parts.append(([], False))
        self.open.append((tag, hides, self.aside))
        if not hides and not self.hidden and self.named_aside(tag, attrs):
            self.around.append(self.aside)
            self.aside = len(self.around) - 1
        self.hidden += hides
        self.main += tag in MAIN
        self.links += tag == "a"

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        self.handle_endtag(tag)

    def close_last(self) -> None:
        tag, hides, aside = self.open.pop()
        if tag in BLOCKS:
            self.end_line()
        self.aside = aside
        self.hidden -= hides
        self.main -= tag in MAIN
        self.links -= tag == "a"

    def handle_endtag(self, tag):
        if any(tag == name for name, _, _ in reversed(self.open)):
            while self.open[-1][0] != tag:
                self.close_last()
            self.close_last()

    def handle_data(self, data):
        if not self.hidden:
            self.text.append((data, len(data.strip()) if self.links else 0, self.aside))


def main_text(html: str | None) -> str:
    """The article's lines joined by line breaks; empty for a null or empty page or one without an article."""
    page = Lines()
    page.feed(html or "")
    page.close()
    page.end_line()
    lines = page.lines()
    if any(line[2] for line in lines):
        lines, surge = [line for line in lines if line[2]], 1
    else:
        surge = SURGE
    own = [max(0, len(text) - linked) for text, linked, _, _ in lines]
    around = [sum(own[max(0, i - WINDOW // 2):i + WINDOW // 2 + 1]) for i in range(len(own))]
    if not any(around):
        return "\n".join(line[0] for line in lines if line[2])
    dense = [i for i, size in enumerate(around) if size >= min(surge, SURGE_SHARE * max(around))]
    first, last = dense[0], dense[-1]
    while first < last and not own[first]:  # the window reaches past the article's own ends
        first += 1
    while last > first and not own[last]:
        last -= 1
    plain = [2 * n > len(line[0]) for n, line in zip(own, lines)]
    while first > 0 and plain[first - 1] and not lines[first][3]:
        first -= 1
    while last + 1 < len(lines) and plain[last + 1] and not lines[last + 1][3]:
        last += 1
    return "\n".join(line[0] for line in lines[first:last + 1])


def article_text(html: Column | str) -> Column:
    """The main text of each page as a column."""

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(h) for h in pages], dtype=object)

    return extracted(html)
