"""Main text of HTML pages, by the ratio of text to tags along the page.

A streaming parser turns the page into lines, one per block element. Menus, adverts,
forms, reader comments and other page furniture are left out by element, role and
class. Each remaining line has a ratio of text length to tags; the ratios are smoothed
with a Gaussian, and lines above the page's own threshold mark where the content is.
The regions around these lines are kept whole, so short paragraphs stay. Where no element
names the article, the ratios alone tell it from menus, notices and footers.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import free_name

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that may hold a region of content.
CONTAINERS = {"html", "body", "article", "main", "section", "div", "td", "th", "center"}
# Elements that start and end a line of text.
BLOCKS = CONTAINERS | {
    "address", "blockquote", "caption", "dd", "details", "dl", "dt", "figcaption", "figure", "h1", "h2", "h3", "h4",
    "h5", "h6", "hr", "li", "ol", "p", "pre", "summary", "table", "tbody", "tfoot", "thead", "tr", "ul",
}
# Elements that never hold article text, except a form around the whole page.
FURNITURE = {
    "head", "title", "nav", "footer", "aside", "form", "script", "style", "noscript", "template", "button", "select",
    "textarea", "iframe", "object", "svg", "canvas", "audio", "video", "dialog", "menu",
}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alertdialog", "alert", "menu", "menubar"}
# Words in a class or id that name page furniture.
NOISE = {
    "ad", "ads", "adv", "advert", "adverts", "advertisement", "advertising", "adsense", "banner", "breadcrumb",
    "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies", "disqus", "footer", "gdpr", "header",
    "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "notification",
    "overlay", "pager", "pagination", "popup", "promo", "promoted", "promotion", "recommended", "related", "replies",
    "reply", "respond", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "sponsors",
    "subscribe", "teaser", "toolbar", "widget",
}
CONTENT = {"article", "body", "content", "entry", "main", "post", "story", "text"}
COMMENTS = {"comment", "comments", "disqus", "replies", "reply", "respond"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

OPENING = re.compile(r"<[A-Za-z/!?]")

SIGMA = 1.0
# The content of a page without an article element is the smallest element with this share of the dense text.
MOST = 0.9


@dataclass
class Line:
    """One block's text with what the choice of regions needs."""

    text: str
    tags: int
    linked: int
    region: int
    heading: bool

    @property
    def ratio(self) -> float:
        return len(self.text) / max(1, self.tags)

    @property
    def is_links(self) -> bool:
        return 2 * self.linked > len(self.text)


@dataclass
class Region:
    """A container: article, main, or another element with text directly in its blocks."""

    kind: str
    parent: int = 0
    lines: list[int] = field(default_factory=list)


@dataclass
class Form:
    """What a form holds, and its place on the stack of open elements."""

    depth: int
    entry: tuple[str, bool, int]
    size: int = 0
    article: bool = False


class PageLines(HTMLParser):
    """Collects a page's lines and regions from the parser's events.

    ``containers`` numbers the forms that are read like any other container; None reads all so.
    """

    def __init__(self, containers: set[int] | None = None) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.regions: list[Region] = [Region("body")]
        self.stack: list[tuple[str, bool, int]] = [("", False, 0)]  # element, is furniture, region
        self.open: Counter[str] = Counter()
        self.parts: list[str] = []
        self.tags = self.linked = 0
        self.containers = containers
        self.forms: list[Form] = []
        self.around: list[Form] = []  # open forms; closed ones leave when next looked at

    def forms_around(self) -> list[Form]:
        while self.around and self.stack[self.around[-1].depth : self.around[-1].depth + 1] != [self.around[-1].entry]:
            self.around.pop()
        return self.around

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            region = self.stack[-1][2]
            self.regions[region].lines.append(len(self.lines))
            self.lines.append(Line(text, self.tags, self.linked, region, any(self.open[h] for h in HEADINGS)))
            for form in self.forms_around():
                form.size += len(text)
        self.parts, self.tags, self.linked = [], 0, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS or tag in FURNITURE or tag == "header":
            self.flush()
        self.tags += 1
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        if tag in BLOCKS:  # the head and a paragraph end where the next block starts, a list item at the next item
            self.close_to("head")
            self.close_within("p")
        if tag == "li":
            self.close_within("li")
        _, dropped, region = self.stack[-1]
        kind = self.regions[region].kind
        if tag == "form" and (self.containers is None or len(self.forms) in self.containers):
            dropped = dropped or is_hidden(dict(attrs))
        else:
            dropped = dropped or is_furniture(tag, dict(attrs), kind in ("article", "main"))
        if not dropped and tag in ("article", "main"):
            for form in self.forms_around():
                form.article = True
        if not dropped and (tag in CONTAINERS or tag == "form") and kind != "article" and (kind != "main" or tag == "article"):
            self.regions.append(Region(tag, region))
            region = len(self.regions) - 1
        if dropped and not self.stack[-1][1]:
            self.flush()
        self.stack.append((tag, dropped, region))
        if tag == "form":
            self.forms_around().append(Form(len(self.stack) - 1, self.stack[-1]))
            self.forms.append(self.around[-1])
        self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in BLOCKS:  # "<p/>" opens a paragraph; "<path/>" closes itself
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        dropped = self.stack[-1][1]
        if (tag in BLOCKS or tag in FURNITURE or tag == "header") and not dropped:
            self.flush()
        self.tags += 1
        if tag in BLOCKS - {"p", "li"} or tag in FURNITURE or tag == "header":
            self.close_to(tag)
        else:
            self.close_within(tag)
        if dropped and not self.stack[-1][1]:
            self.parts, self.tags, self.linked = [], 0, 0

    def close_to(self, tag: str) -> None:
        """Close the innermost open ``tag`` and all that is open inside it."""
        if self.open[tag]:
            name = ""
            while name != tag:
                name, _, _ = self.stack.pop()
                self.open[name] -= 1

    def close_within(self, tag: str) -> None:
        """As :meth:`close_to`, if no list, container or furniture lies between."""
        if self.open[tag]:
            for name, _, _ in reversed(self.stack):
                if name == tag:
                    self.close_to(tag)
                    return
                if name in CONTAINERS or name in FURNITURE or name in ("", "header", "ul", "ol", "table"):
                    return

    def handle_data(self, data: str) -> None:
        if not self.stack[-1][1]:
            self.parts.append(data)
            if self.open["a"]:
                self.linked += len(data)


def is_hidden(attrs: dict[str, str | None]) -> bool:
    return "hidden" in attrs or (attrs.get("aria-hidden") or "").lower() == "true"


def words_of(names: str) -> set[str]:
    return {w.lower() for w in WORD.findall(names)}


def names_comments(words: set[str]) -> bool:
    """Whether a class or id of these words names reader comments, as ``comment-body`` does and ``comments-open`` does not."""
    return bool(words & COMMENTS) and words <= COMMENTS | CONTENT


def is_furniture(tag: str, attrs: dict[str, str | None], in_article: bool) -> bool:
    """Whether an element is page furniture by its name, role, class or id.

    Ids of headings and sections are often made from their titles, so a word in them says
    nothing. Inside an article, and for sections, a name counts only if all its words do.
    """
    if tag in FURNITURE or (tag == "header" and not in_article):
        return True
    if is_hidden(attrs) or (attrs.get("role") or "").lower() in ROLES:
        return True
    if tag in ("html", "body"):
        return False
    classes, own_id = attrs.get("class") or "", attrs.get("id") or ""
    section = tag == "section" or "section" in classes.split()
    if tag in HEADINGS or (section and in_article):
        own_id = ""
    names = [words_of(n) for n in f"{classes} {own_id}".split()]
    words = set().union(*names)
    if tag in ("article", "main", "header") or (words & CONTENT and not in_article):
        return any(map(names_comments, names)) if tag in ("article", "main") else bool(words & COMMENTS)
    if in_article:
        return any(map(names_comments, names)) or (not words & CONTENT and any(n and n <= NOISE for n in names))
    if section:
        return bool(words_of(classes) & NOISE) or bool(own_id and words_of(own_id) <= NOISE)
    return bool(words & NOISE)


def smooth(ratios: list[float], sigma: float = SIGMA) -> list[float]:
    """``ratios`` convolved with a Gaussian cut at three sigma; weights at the ends are renormalised."""
    reach = math.ceil(3 * sigma)
    weights = [math.exp(-(d * d) / (2 * sigma * sigma)) for d in range(-reach, reach + 1)]
    out = []
    for i in range(len(ratios)):
        lo, hi = max(0, i - reach), min(len(ratios), i + reach + 1)
        near = weights[lo - i + reach : hi - i + reach]
        out.append(sum(w * r for w, r in zip(near, ratios[lo:hi], strict=True)) / sum(near))
    return out


def without_open_end(html: str) -> str:
    """``html`` without a tag or comment that the page's end cuts off; the parser would try it anew from every ``<``."""
    opened = OPENING.search(html, html.rfind(">") + 1)
    return html[: opened.start()] if opened else html


def read_page(html: str) -> PageLines:
    """A page's lines, without the forms that hold neither an article nor most of the text."""
    html = without_open_end(html)

    def read(containers: set[int] | None) -> PageLines:
        page = PageLines(containers)
        page.feed(html)
        page.close()
        page.flush()
        return page

    page = read(None)
    total = sum(len(x.text) for x in page.lines)
    containers = {i for i, form in enumerate(page.forms) if form.article or 2 * form.size > total}
    return page if len(containers) == len(page.forms) else read(containers)


def dense_regions(page: PageLines, ratios: list[float], threshold: float) -> set[int]:
    """The regions with the content of a page whose elements do not name it.

    A line is dense if its own ratio and the smoothed one reach the threshold. Regions with dense
    lines count, if they lie in the smallest element that holds most of the dense text. Between
    elements used as dense paragraphs, short ones count too, and so does a heading right before.
    """
    lines, regions = page.lines, page.regions
    dense = [0] * len(regions)
    for line, smoothed in zip(lines, ratios, strict=True):
        if min(line.ratio, smoothed) >= threshold and not line.is_links:
            dense[line.region] += len(line.text)
    within = dense.copy()
    for i in range(len(regions) - 1, 0, -1):  # elements come after those around them
        within[regions[i].parent] += within[i]
    root = 0
    for i in range(1, len(regions)):
        if regions[i].parent == root and within[i] >= MOST * within[0]:
            root = i
    inside, outer, paragraphs = {root}, {r.parent for r in regions}, defaultdict(list)
    for i in range(root + 1, len(regions)):
        if regions[i].parent in inside:
            inside.add(i)
            if len(regions[i].lines) == 1 and i not in outer:
                paragraphs[regions[i].parent].append(i)
    kept = {i for i in inside if dense[i]}
    for row in paragraphs.values():
        if full := [at for at, i in enumerate(row) if dense[i]]:
            kept.update(row[full[0] : full[-1] + 1])
    first = next((at for at, line in enumerate(lines) if line.region in kept), 0)
    if first and lines[first - 1].heading and not lines[first].heading:
        kept.add(lines[first - 1].region)
    return kept


def main_text(html: str | None) -> str:
    """The blocks of a page's main text, joined by an empty line; empty for null or no text."""
    if not html:
        return ""
    page = read_page(html)
    lines, regions = page.lines, page.regions
    if not lines:
        return ""
    ratios = smooth([x.ratio for x in lines])
    mean = sum(ratios) / len(ratios)
    threshold = min(math.sqrt(sum((r - mean) ** 2 for r in ratios) / len(ratios)), max(ratios))
    chosen = {x.region for x, r in zip(lines, ratios, strict=True) if r >= threshold}
    for kind in ("article", "main"):
        if best := {k for k in chosen if regions[k].kind == kind}:
            chosen = best
            break
    else:  # lines that are mostly links are menus
        chosen = dense_regions(page, ratios, threshold) or chosen
        return "\n\n".join(x.text for x in lines if x.region in chosen and not x.is_links)
    return "\n\n".join(x.text for x in lines if x.region in chosen)


def extract_main_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of column ``html`` in column ``into``.

    Every row returns, with all other columns. A null or empty page, or one without
    text, gives an empty string. A column that already has the name ``into`` is replaced.
    """

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text, na_action=None)

    made = free_name(pages, "_main_text")
    out = pages.withColumn(made, extract(F.col(html)))
    return out.drop(into).withColumnRenamed(made, into)
