"""Extract the main text of web pages: the article without menus, adverts, forms, scripts and reader comments.

Method: composite text density.  Every element of a page gets its characters per
tag, lowered by its share of link text.  The element whose children have the
largest sum of densities holds the article's core; elements elsewhere count as
text, too, if they are at least as dense as the thinnest one between that core
and the page's body.  Parts that the page itself names as something else (by tag,
role, class or id) are left out first, and a core inside an ``article`` element
stands for that whole element.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup"
    " time tt u var wbr".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
IN_HEAD = frozenset("base link meta noscript script style template title".split())
# Open elements that a start tag ends, and those that may lie between.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
BETWEEN = INLINE | HEADINGS | {"p", "td", "th"}
# Elements nested deeper become siblings, as in browsers.
MAX_DEPTH = 512

# Elements that never hold an article.
NEVER = frozenset(
    "aside audio button canvas dialog footer head iframe menu nav noscript object script select style svg template textarea video".split()
)
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split())
# Words of a class or id that name other parts of a page.
OTHER_PARTS = frozenset(
    "ad ads advert advertisement advertisements advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " disqus footer menu modal nav navbar navigation newsletter notice notices popup promo promotion related replies respond share sharing"
    " sidebar social sponsor sponsored subscribe".split()
)
HEADER, OF_ARTICLE = frozenset({"header", "masthead"}), frozenset("article content entry post story".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Link share of a page with hardly any links; the density formula has no value for none.
LEAST_LINK_SHARE = 0.05


def _part(tag: str, attrs: dict[str, str | None]) -> str:
    """What a page says of an element: ``hidden``, ``header``, ``other`` (not the article) or nothing."""
    if "hidden" in attrs or attrs.get("aria-hidden") == "true" or "display:none" in (attrs.get("style") or "").replace(" ", ""):
        return "hidden"
    words = {word.lower() for word in _NAME_WORD.findall(f"{attrs.get('class') or ''} {attrs.get('id') or ''}")}
    if tag == "form" or tag not in INLINE and (attrs.get("role") in ROLES or words & OTHER_PARTS):
        return "other"
    return "header" if (tag == "header" or words & HEADER) and not words & OF_ARTICLE else ""


class Page(HTMLParser):
    """The elements of a page in page order, each with its parent, and its texts, each with its element and block."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.parts = ["html"], [0], [""]
        self.texts: list[tuple[int, int, str]] = []
        self.open, self.block = [0], 0
        self.feed(html)
        self.close()

    def _end(self, names: set[str], between: frozenset[str] | None) -> None:
        """Close the innermost open element of these names, if only elements of ``between`` (None: any) are open within it."""
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in names:
                del self.open[depth:]
                return
            if between is not None and tag not in between:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end({"head"}, IN_HEAD)
        if tag not in INLINE:
            self.block += 1
            self._end({"p"}, INLINE)
            if tag in ENDS:
                self._end(ENDS[tag], BETWEEN)
        elif tag == "br":
            self.texts.append((self.open[-1], self.block, " "))
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.parts.append(_part(tag, dict(attrs)))
        if tag not in VOID and len(self.open) < MAX_DEPTH:
            self.open.append(len(self.tags) - 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # in HTML, "/>" ends nothing

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.block += 1
        if tag not in ("html", "body"):  # what follows them still belongs to the page
            self._end({tag}, INLINE if tag in INLINE else None)

    def handle_data(self, data: str) -> None:
        if not data.isspace():
            self._end({"head"}, frozenset())
        self.texts.append((self.open[-1], self.block, data))


def _left_out(page: Page) -> list[bool]:
    """For every element: whether it lies in a part of the page that is not the article."""
    tags, parents, parts, n = page.tags, page.parents, page.parts, len(page.tags)
    out, within = [False] * n, [False] * n
    for i in range(1, n):
        within[i] = within[parents[i]] or tags[i] == "article"
        # An article within an article is a reader's comment on it.
        out[i] = out[parents[i]] or tags[i] in NEVER or parts[i] == "hidden" or tags[i] == "article" and within[parents[i]]
    # Names mislead where a form, or a box "with-sidebar", holds the whole page: whatever holds the article's start stays.
    free = [i for i in range(n) if not out[i] and parts[i] != "other"]
    start = next((i for tag in ("article", "main", "h1") for i in free if tags[i] == tag), 0)
    titled = tags[start] == "h1"
    holds = {0}
    while start:
        holds.add(start)
        start = parents[start]
    for i in range(1, n):
        named = parts[i] == "other" and i not in holds or parts[i] == "header" and not within[i] and (titled or i not in holds)
        out[i] = out[i] or out[parents[i]] or named and tags[i] != "body"
    return out


def _choose(page: Page, out: list[bool]) -> list[bool]:
    """For every element: whether a piece of the article begins there, by the density of text; menus found on the way are left ``out``."""
    tags, parents, n = page.tags, page.parents, len(page.tags)
    own = [0] * n
    for i, _, text in page.texts:
        if not out[i]:
            own[i] += len(text) - text.count(" ")
    chars, below, link_chars, links = own[:], [0] * n, [0] * n, [0] * n
    for i in range(n - 1, 0, -1):  # children come after their parents
        if not out[i]:
            if tags[i] == "a":
                link_chars[i], links[i] = chars[i], links[i] + 1
            for values, more in ((chars, chars[i]), (below, below[i] + 1), (link_chars, link_chars[i]), (links, links[i])):
                values[parents[i]] += more
    share = max(link_chars[0] / max(chars[0], 1), LEAST_LINK_SHARE)

    def density(c: int, tags: int, linked: int, links: int) -> float:
        if not c:
            return 0.0
        tags, base = max(tags, 1), math.log(c / max(c - linked, 1) * linked + share * c + math.e)
        return c / tags * math.log(c * tags / (max(linked, 1) * max(links, 1)), base)

    dense = list(map(density, chars, below, link_chars, links))
    sums = [density(c, 1, 0, 0) for c in own]
    for i in range(n - 1, 0, -1):
        sums[parents[i]] += dense[i]
    best = list(range(n))  # of each element: the one within it that has the largest sum
    for i in range(n - 1, 0, -1):
        if sums[best[i]] > sums[best[parents[i]]]:
            best[parents[i]] = best[i]

    chosen = [False] * n
    found = [i for i in range(n) if not out[i] and chars[i]]
    if articles := [i for i in found if tags[i] == "article"]:
        chosen[max(articles, key=lambda i: sums[best[i]])] = True
        return chosen
    root = next((i for i in found if tags[i] == "main"), 0)
    i = best[root]
    least = dense[i]
    while i != root:
        i = parents[i]
        least = min(least, dense[i])
    within = {root}
    for i in found:
        if i == root or parents[i] in within:
            within.add(i)
            chosen[best[i]] |= dense[i] >= least
            # Links with nothing but separators between them are a menu.
            out[i] = tags[i] not in INLINE and links[i] > 1 and chars[i] - link_chars[i] <= links[i]
    holds = chosen[:]
    for i in range(n - 1, 0, -1):
        holds[parents[i]] |= holds[i]
    for i in found:  # headings are short, but belong to the text that lies beside them
        chosen[i] |= tags[i] in HEADINGS and holds[parents[i]]
    return chosen


def main_text(html: str | None) -> str:
    """The main text of one page, a line per block; white space within a block is one space."""
    page = Page(html or "")
    out = _left_out(page)
    chosen = _choose(page, out)
    for i in range(1, len(chosen)):
        chosen[i] |= chosen[page.parents[i]]
        out[i] |= out[page.parents[i]]
    blocks: dict[int, list[str]] = {}
    for i, block, text in page.texts:
        if chosen[i] and not out[i]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(texts).split()) for texts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Pages with ``text``, their main text, and ``n_chars``, its code points; both replace columns of these names.

    A null or empty page, and one without any article, has an empty text.
    """
    extract = arrow_udf(lambda pages: pa.array(map(main_text, pages.to_pylist()), pa.string()), "string")
    return pages.withColumn("text", extract(html)).withColumn("n_chars", F.char_length("text").cast("long"))
