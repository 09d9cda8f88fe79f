"""Extract the main text of web pages.

A page is read as parser events and cut into lines at its block elements. Lines with much
text and few tags are content: their ratios are smoothed with a Gaussian and compared with a
threshold. The article or main element around the strongest run of such lines is the article;
without one, it is the smallest element around all runs. All its lines count, short ones too,
except those in menus, notices, controls and the like.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame

from shelfscope.llm.documents import each, map_texts

# Elements that never hold main text.
SKIPPED = frozenset("head script style noscript template nav header footer aside button select textarea dialog "
                    "svg canvas iframe object video audio menu".split())
# Elements that hold other blocks, in which an article can be.
CONTAINERS = frozenset("html body main article section div table tbody tr td ul ol dl blockquote figure details "
                       "form".split())
# Further elements that begin a line of their own.
BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre th thead tfoot caption figcaption summary address hr title".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

# Words in an element's class, id or role that mark it as something beside the article, unless it holds the article.
ASIDE = re.compile(r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsored|promo|banner|cookies?|consent|notice|popup|"
                   r"modal|nav|navigation|navbar|menu|breadcrumbs?|sidebar|side|widget|related|share|social|footer|"
                   r"comments?|replies|disqus|newsletter|subscribe|login|search|complementary|contentinfo)(?:$|[\s_-])",
                   re.I)
# Where a name in capitals and small letters, like ``commentList``, has its next word.
CAPITAL = re.compile(r"(?<=[a-z])(?=[A-Z])")
ARTICLE = frozenset(("article", "main"))

SMOOTHING = 2.0  # standard deviation of the Gaussian, in lines


@dataclass
class Line:
    path: tuple[int, ...]  # the containers around it, outermost first
    skipped: bool
    parts: list[str] = field(default_factory=list)
    tags: int = 1


class PageLines(HTMLParser):
    """Collects the lines of a page while it is read."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]  # name, number, whether it is skipped
        self.articles: set[int] = set()
        self.mains: set[int] = set()
        self.marked: set[int] = set()  # as something beside the article
        self.count = 0
        self.lines: list[Line] = []
        self._break()

    def _break(self) -> None:
        self.lines.append(Line(tuple(number for _, number, _ in self.open), self.open[-1][2]))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.lines[-1].tags += 1
        # an article's own header holds its title
        skipped = tag in SKIPPED and not (tag == "header" and any(name in ARTICLE for name, _, _ in self.open))
        if tag in VOID:
            if tag == "br":
                self.lines[-1].parts.append(" ")
            elif tag == "hr":
                self._break()
            return
        if self.open[-1][0] in ("p", tag) and tag in BLOCKS and self.open[-1][0] in BLOCKS:
            self.open.pop()  # a paragraph or list item needs no end tag
        marks = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        hidden = any(name == "hidden" for name, _ in attrs)
        aside = tag == "form" or tag not in ("html", "body") and ASIDE.search(CAPITAL.sub("-", marks)) is not None
        if skipped or tag in CONTAINERS or tag == "header" or tag in BLOCKS and (aside or hidden):
            self.count += 1
            self.open.append((tag, self.count, self.open[-1][2] or skipped or hidden))
            if aside:
                self.marked.add(self.count)
            if tag in ARTICLE:
                self.articles.add(self.count)
            if tag == "main":
                self.mains.add(self.count)
            self._break()
        elif tag in BLOCKS:
            self._break()

    def handle_endtag(self, tag: str) -> None:
        self.lines[-1].tags += 1
        if tag in CONTAINERS or tag in SKIPPED:
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at][0] == tag:
                    del self.open[at:]
                    self._break()
                    return
        elif tag in BLOCKS:
            if self.open[-1][0] == tag:
                self.open.pop()
            self._break()

    def handle_data(self, data: str) -> None:
        self.lines[-1].parts.append(data)


def skip_asides(page: PageLines, texts: list[str]) -> None:
    """Skip the lines of elements marked as something beside the article.

    A mark like ``with-sidebar`` may stand on the article's own wrapper. So it doesn't count on an element that holds
    a main element, or the first or the longest article; on a page without these, on one that holds half of the text.
    Articles with a mark of their own are mostly comments, and only looked at if there are no others.
    """
    sizes: Counter[int] = Counter()
    for line, text in zip(page.lines, texts):
        if text and not line.skipped:
            sizes.update(dict.fromkeys(line.path, len(text)))
    articles = sorted(n for n in page.articles if sizes[n])
    articles = [n for n in articles if n not in page.marked] or articles
    if articles:
        wanted = {articles[0], max(articles, key=sizes.get), *page.mains.intersection(articles)}
        holders = {n for line in page.lines for at, last in enumerate(line.path) if last in wanted
                   for n in line.path[:at]}
    else:
        holders = {n for n in page.marked if 2 * sizes[n] >= sizes[0]}
    asides = page.marked - page.articles - holders
    for line in page.lines:
        line.skipped = line.skipped or not asides.isdisjoint(line.path)


def content_runs(ratios: np.ndarray) -> tuple[np.ndarray, float]:
    """Numbers the runs of lines whose smoothed text-to-tag ratio reaches the threshold (0: none), and the threshold.

    The threshold is the standard deviation of the smoothed ratios.
    """
    reach = int(3 * SMOOTHING)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING) ** 2)
    smooth = np.convolve(np.pad(ratios, reach, mode="edge"), weights / weights.sum(), mode="valid")
    threshold = min(smooth.std(), smooth.max())
    content = smooth >= threshold
    return np.cumsum(np.diff(content, prepend=False) & content) * content, threshold


def extract_text(html: str | None) -> str:
    """The main text: a line for each block, white space within a block as one space."""
    if not html:
        return ""
    page = PageLines()
    page.feed(html)
    page.close()
    texts = [" ".join("".join(line.parts).split()) for line in page.lines]
    if page.marked:
        skip_asides(page, texts)
    rows = [i for i, text in enumerate(texts) if text and not page.lines[i].skipped]
    if not rows:
        return ""
    sizes = np.array([len(texts[i]) for i in rows], float)
    ratios = sizes / np.array([page.lines[i].tags for i in rows])
    runs, threshold = content_runs(ratios)
    # the strongest run lies in the article; smoothing may have drawn weaker lines beside it into the run
    strongest = runs == np.bincount(runs, sizes * (runs > 0)).argmax()
    strongest &= ratios >= min(threshold, ratios[strongest].max())
    paths = [page.lines[i].path for i in rows]
    main = {next((n for n in paths[at] if n in page.articles), None) for at in np.nonzero(strongest)[0]}
    if len(main) == 1 and None not in main:
        around = main.pop()
    else:  # short lines like a list or code may part the text into several runs
        first, *others = (paths[at] for at in np.nonzero(strongest | (runs > 0) & (ratios >= threshold))[0])
        around = max(set(first).intersection(*others))  # inner elements have higher numbers
    return "\n".join(texts[i] for i in rows if around in page.lines[i].path)


def extract_pages(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url"), html_column: str = "html") -> DataFrame:
    """``text`` (empty if there is none, as for null or empty html) and ``n_chars`` of every page, beside the ``keep`` columns."""
    def extract(html):
        text = extract_text(html)
        return text, len(text)

    return map_texts(pages, keep, [html_column], "text string, n_chars long", lambda: each(extract))
