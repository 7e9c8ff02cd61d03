"""The main text of web pages, found by the ratio of text to tags.

The standard library's parser streams a page as events. They make lines, one per block element,
each with its text and its number of tags. Parts that are never article text (menus, forms,
adverts, comments and the like) are left out by their element, role or class. The ratio of text
to tags is smoothed over neighbouring lines with a Gaussian, a threshold between the low and the
high ratios separates the lines, and the high ones mark the regions that are the article.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
LEFT_OUT = set(
    "annotation annotation-xml aside audio button canvas datalist dialog fieldset footer form iframe menu nav noscript object option"
    " script select style svg template textarea title video".split()
)
LEFT_OUT_ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
CONTAINERS = {"article", "main"}
PARENTS = {"article", "body", "div", "main", "section", "td"}
# of several articles, those with less than this share of the longest one's text are teasers
TEASER = 1 / 3
# start tags that end an open element although its end tag is missing: the elements they end, and
# those that shield what stands outside them
CELLS, ROW_GROUPS = {"td", "th"}, {"tbody", "tfoot", "thead"}
ENDS = {tag: ({"p"}, CELLS | {"button", "caption", "object"}) for tag in BLOCKS - CELLS - ROW_GROUPS - {"tr", "caption", "body"}}
ENDS |= {tag: (CELLS, {"table"}) for tag in CELLS} | {tag: (ROW_GROUPS, {"table"}) for tag in ROW_GROUPS} | {"tr": ({"tr"}, {"table"})}
ENDS |= {"li": ({"li"}, {"menu", "ol", "ul"})} | {tag: ({"dd", "dt"}, {"dl"}) for tag in ("dd", "dt")}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# whole class names and ids that tell what a part is for; as a part of a longer name, such as
# has-sidebar or side-effects, the same words say nothing
PURPOSES = re.compile(
    r"(?<!\S)(?:ads?|advert(?:s|isements?|ising)?|ad-(?:banner|container|slot|unit)|sponsor(?:s|ed)?|promos?|banner|side(?:bar)?|menu|nav(?:bar|igation)?"
    r"|footer|header|masthead|cookies?|consent|gdpr|cookie-(?:banner|consent|notice)|popup|modal|overlay|comments?|comment-(?:form|list)|respond"
    r"|replies|disqus|shar(?:e|ing)|share-(?:buttons|links)|social|related|related-(?:articles|links|posts)|recommend(?:ed|ations)|newsletter"
    r"|subscribe|breadcrumbs?|pagination|pager|login|signup|search|widget|toolbar)(?!\S)",
    re.IGNORECASE,
)
SMOOTHING = np.exp(-0.5 * (np.arange(-2, 3) / 1.0) ** 2)


class Lines(HTMLParser):
    """Collects a page's lines: text, number of tags, characters in links, the outermost ``article``
    and the ``main`` element around it (0 for none) and the nearest larger element around it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, int, int, int]] = []
        self.open: list[tuple[str, bool]] = []
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # where each kind of element stands in ``open``
        self.by_name: set[int] = set()  # places in ``open`` of elements left out by their class or id alone
        self.article_seen = False
        self.hidden = self.links = self.link_chars = self.tags = 0
        self.containers, self.parents, self.seen = [("", 0)], [0], 0
        self.text: list[str] = []

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            article, main = (next((i for name, i in self.containers if name == tag), 0) for tag in ("article", "main"))
            self.lines.append((text, self.tags, self.link_chars, article, main, self.parents[-1]))
        self.text, self.tags, self.link_chars = [], 0, 0

    def left_out(self, tag: str, attrs: dict[str, str | None]) -> bool:
        if tag in LEFT_OUT and tag != "form" or tag == "header" and len(self.containers) == 1:
            return True
        if tag in ("html", "body", "main"):
            return False
        hidden = "hidden" in attrs or "display:none" in (attrs.get("style") or "").replace(" ", "").lower()
        return hidden or (attrs.get("role") or "").lower() in LEFT_OUT_ROLES

    def named_as_extra(self, tag: str, attrs: dict[str, str | None]) -> bool:
        """Whether the class or id tells that the element is no part of an article. Headings have
        ids made from their text, and only an article inside another one can be a comment."""
        if tag == "form":
            return True
        if tag in ("html", "body", "main", "header") or tag in HEADINGS or tag == "article" and len(self.containers) == 1:
            return False
        return PURPOSES.search(f"{attrs.get('class') or ''} {attrs.get('id') or ''}") is not None

    def show(self, places: set[int]) -> None:
        """Elements around the page's first article are no extras, whatever their names, and a form
        around a headline holds the page, not fields to fill in."""
        for i in places:
            self.open[i] = (self.open[i][0], False)
        self.hidden -= len(places)
        self.by_name -= places

    def end_open(self, tag: str) -> None:
        """End the elements whose end tag may be missing before this start tag."""
        ended, shields = ENDS.get(tag, ((), ()))
        last = max((self.places[name][-1] for name in ended if self.places[name]), default=-1)
        if last > max((self.places[name][-1] for name in shields if self.places[name]), default=-1):
            self.handle_endtag(self.open[last][0])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.end_open(tag)
        if tag in CONTAINERS and not self.article_seen:
            self.show(set(self.by_name))
            self.article_seen = self.hidden == 0
        elif tag == "h1":
            self.show({i for i in self.by_name if self.open[i][0] == "form"})
        if tag in BLOCKS and not self.hidden:
            self.end_line()
        self.tags += 1
        if tag == "br" or tag in ("td", "th"):
            self.text.append(" ")
        if tag in VOID:
            return
        hides = self.left_out(tag, dict(attrs))
        if not hides and self.named_as_extra(tag, dict(attrs)):
            hides = True
            self.by_name.add(len(self.open))
        self.places[tag].append(len(self.open))
        self.open.append((tag, hides))
        self.hidden += hides
        self.links += tag == "a"
        if tag in PARENTS:
            self.seen += 1
            self.parents.append(self.seen)
        if tag in CONTAINERS:
            self.containers.append((tag, self.seen))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS and not self.hidden:
            self.end_line()
        if not self.places[tag]:
            return
        while True:
            name, hides = self.open.pop()
            self.places[name].pop()
            self.by_name.discard(len(self.open))
            self.hidden -= hides
            self.links -= name == "a"
            if name in PARENTS:
                self.parents.pop()
            if name in CONTAINERS:
                self.containers.pop()
            if name == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)
            self.link_chars += len(data) if self.links else 0


def page_lines(html: str) -> list[tuple[str, int, int, int, int, int]]:
    parser = Lines()
    try:
        parser.feed(html)
        parser.close()
    except AssertionError:  # the parser refuses some malformed declarations
        parser = Lines()
        parser.feed(html.replace("<![", "&lt;!["))
        parser.close()
    parser.end_line()
    return parser.lines


def threshold(values: np.ndarray) -> float:
    """The middle between the means of the low and the high values, when both groups are settled."""
    low, high = float(values.min()), float(values.max())
    for _ in range(20):
        middle = (low + high) / 2
        above = values > middle
        if above.all() or not above.any():
            break
        low, high = float(values[~above].mean()), float(values[above].mean())
    return (low + high) / 2


def main_text(html: str | None) -> str:
    """The article of a page, its blocks joined by an empty line; empty if there is none.

    Where there are ``article`` or ``main`` elements, the one with most text in chosen lines is the
    text, with all its lines, also short ones. An article comes with what else its ``main`` holds, such
    as the headline, but without much shorter articles, which are teasers. Elsewhere the text goes
    from the first chosen line to the last, with the other lines of the elements around them. Lines
    that are mostly links neither start nor end it, and stay only where they share an element with
    chosen ones.
    """
    lines = page_lines(html or "")
    if not lines:
        return ""
    ratio = np.log1p([(len(text) - links) / max(tags, 1) for text, tags, links, *_ in lines])
    weight = np.convolve(np.ones(len(ratio)), SMOOTHING, "full")[2:-2]
    smooth = np.convolve(ratio, SMOOTHING, "full")[2:-2] / weight
    chosen = smooth >= threshold(smooth)
    chars = np.array([len(x[0]) for x in lines])
    article, main, parents = (np.array([x[i] for x in lines]) for i in (3, 4, 5))
    if (article + main).any():
        own = np.where(article > 0, article, main)
        sizes = np.bincount(own, weights=chars * (own > 0))
        longest = int(np.bincount(own, weights=(chars * chosen + 1e-6 * chars) * (own > 0)).argmax())
        around = main[own == longest][0]
        stays = (own == longest) | (around > 0) & (main == around) & ((article == 0) | (sizes[own] >= TEASER * sizes[longest]))
        kept = [x[0] for x, stay in zip(lines, stays, strict=True) if stay]
    else:
        prose = np.array([links * 2 <= len(text) for text, _, links, *_ in lines])
        around = np.isin(parents, parents[chosen & prose])
        region = np.flatnonzero((chosen | around) & prose)
        if not len(region):
            return ""
        first, last = region[[0, -1]]
        kept = [x[0] for x, stays in zip(lines[first : last + 1], (prose | around)[first : last + 1], strict=True) if stays]
    return "\n\n".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points of the text) of every page.

    Needs page_id, url and html; NULL or empty html gives an empty text. Repeated rows are repeated in
    the result, and other columns are left out.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column(2)]
            n_chars = pa.array([len(t) for t in texts], pa.int64())
            yield pa.record_batch([*batch.columns[:2], pa.array(texts, pa.string()), n_chars], names=["page_id", "url", "text", "n_chars"])

    columns = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return columns.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
