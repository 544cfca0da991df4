"""Extract the main text of HTML pages by composite text density."""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt "
    "s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that never hold an article's text.
DROPPED = set(
    "script style noscript template head title nav footer aside button select textarea input iframe "
    "object svg canvas audio video dialog menu map".split()
)
DROPPED_ROLES = set("navigation banner contentinfo complementary search alert dialog form menu".split())
#: Words in class or id that name what surrounds an article, or a wrapper that also holds the article.
DROPPED_NAMES = set(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar "
    "menu nav navbar navigation breadcrumb breadcrumbs masthead topbar toolbar footer cookie cookies consent "
    "gdpr notice popup modal overlay newsletter subscribe signup login search share sharing social related "
    "recommended widget pagination pager comment comments commentlist disqus reply replies respond".split()
)
#: Words that say nothing of what an element holds, so that "ad-box" names an advert.
BOX_NAMES = set(
    "area bar block bottom box btn button col column container content fixed form group inner item items left "
    "link links list main outer panel right section site sticky text title top unit widget wrap wrapper".split()
)
COMMENT_NAMES = {"comment", "comments", "reply"}
#: Readers may write more than the author, so these rarely name a wrapper.
READER_NAMES = COMMENT_NAMES | {"commentlist", "disqus", "replies", "respond"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
WHOLE_PAGE = {"html", "body", "main"}
#: A start tag that closes an open element of these names, as browsers do.
CLOSES = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "option": {"option"},
}
SCOPES = {"table", "ul", "ol", "dl", "article", "body", "html", "main", "section", "div", "blockquote"}


class _Page(HTMLParser):
    """The elements of a page in order, as parallel lists, and the text runs between them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tag, self.parent, self.last, self.dropped = ["#page"], [0], [0], [False]
        self.in_article = [False]
        self.named: dict[int, float] = {}  # surroundings, unless they hold more than this share of the text
        self.runs: list[tuple[int, str | None]] = []  # (element, text), None where a block begins or ends
        self.open = [0]

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.runs.append((self.open[-1], None))
            if tag not in VOID:
                self._close_implied(tag)
        node = len(self.tag)
        self.tag.append(tag)
        self.parent.append(self.open[-1])
        self.last.append(node)
        self.in_article.append(self.in_article[self.open[-1]] or tag == "article")
        self.dropped.append(self.dropped[self.open[-1]] or self._surrounds(tag, attrs))
        names = self._names(tag, attrs)
        if tag == "form" or names:
            self.named[node] = 0.9 if names & READER_NAMES else 0.5
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # browsers ignore the slash

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.runs.append((self.open[-1], None))
        for depth in range(len(self.open) - 1, 0, -1):
            if self.tag[self.open[depth]] == tag:
                self._close_to(depth)
                return
            if tag in INLINE and self.tag[self.open[depth]] not in INLINE:
                return

    def handle_data(self, data):
        self.runs.append((self.open[-1], data))

    def end(self) -> None:
        self.close()
        self._close_to(1)
        self.last[0] = len(self.tag) - 1
        self._drop_named()

    def _drop_named(self) -> None:
        """Drop what is named as surroundings, but not the wrappers of the article."""
        if not self.named:
            return
        chars = [0] * len(self.tag)
        for node, text in self.runs:
            if text and not self.dropped[node]:
                chars[node] += len("".join(text.split()))
        for node in range(len(self.tag) - 1, 0, -1):
            chars[self.parent[node]] += chars[node]
        core = 0
        for tag in ("article", "main"):
            marked = [n for n, t in enumerate(self.tag) if t == tag and chars[n] and n not in self.named]
            if marked:
                core = max(marked, key=chars.__getitem__)
                break
        for node, share in self.named.items():
            around = node <= core <= self.last[node]
            inside = core <= node <= self.last[core]
            if not around and not (inside and chars[node] > share * chars[core]):
                self.dropped[node : self.last[node] + 1] = [True] * (self.last[node] + 1 - node)

    def _close_implied(self, tag):
        closed = CLOSES.get(tag, set()) | {"p"}
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.tag[self.open[depth]]
            if name in closed:
                self._close_to(depth)
                return
            if name in SCOPES:
                return

    def _close_to(self, depth):
        for node in self.open[depth:]:
            self.last[node] = len(self.tag) - 1
        del self.open[depth:]

    def _surrounds(self, tag, attrs) -> bool:
        if tag in DROPPED:
            return True
        if tag == "header":
            return not self.in_article[-1]
        if tag in WHOLE_PAGE or not attrs:
            return False
        given = dict(attrs)
        return "hidden" in given or (given.get("role") or "").lower() in DROPPED_ROLES

    def _names(self, tag, attrs) -> set[str]:
        """The words in class and id that name surroundings.

        A name such as "related-work" says what the text is about, so a name
        counts only if all its words are known.  Headings are never judged by it,
        and within an article, where ids often repeat a heading, only classes
        and comments are.
        """
        if tag in WHOLE_PAGE or tag in HEADINGS or not attrs:
            return set()
        given = dict(attrs)
        found = set()
        for key in ("class", "id"):
            known = COMMENT_NAMES if tag == "article" else DROPPED_NAMES
            if key == "id" and self.in_article[-1]:
                known = known & READER_NAMES
            for name in (given.get(key) or "").lower().split():
                words = set(re.findall("[a-z]+", name))
                if words <= known | BOX_NAMES:
                    found |= words & known
        return found


def main_text(html: str | None) -> str:
    """The article of a page as one line of text; empty for a null, empty or textless page.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments are left out, but not a form or an element named like
    them that wraps the article or most of the text.  Every other element gets a
    density: its characters per tag, lowered by the share that stands in links.  The element
    whose children's densities sum highest holds the article.  Elements outside
    it are kept too if they are at least as dense as the least dense element
    from the article up to the body, and so are headings right before kept text.
    """
    if not html:
        return ""
    page = _Page()
    page.feed(re.sub(r"<!\[[^>]*>", "", html) if "<![" in html else html)
    page.end()
    kept = _article(page)
    blocks, block = [], []
    for node, text in page.runs:
        if text is None:
            blocks.append("".join(block))
            block = []
        elif kept[node] and not page.dropped[node]:
            block.append(text)
    blocks.append("".join(block))
    return " ".join(" ".join(blocks).split())


def _article(page: _Page) -> list[bool]:
    """For each element, whether its text belongs to the article."""
    count = len(page.tag)
    chars, tags, link_chars, link_tags = ([0] * count for _ in range(4))
    for node, text in page.runs:
        if text and not page.dropped[node]:
            chars[node] += len("".join(text.split()))
    for node in range(count - 1, 0, -1):  # children come after their parents
        if page.dropped[node]:
            continue
        if page.tag[node] == "a":
            link_chars[node], link_tags[node] = chars[node], tags[node] + 1
        up = page.parent[node]
        chars[up] += chars[node]
        tags[up] += tags[node] + 1
        link_chars[up] += link_chars[node]
        link_tags[up] += link_tags[node]

    body = next((n for n in range(count) if page.tag[n] == "body"), 0)
    share = link_chars[body] / max(1, chars[body])

    def density(node: int) -> float:
        c, t, lc, lt = chars[node], max(1, tags[node]), link_chars[node], link_tags[node]
        if not c:
            return 0.0
        base = math.log(c * lc / max(1, c - lc) + share * c + math.e)
        return c / t * math.log(max(1.0, c / max(1, lc) * t / max(1, lt))) / math.log(max(math.e, base))

    densities = [0.0 if page.dropped[n] else density(n) for n in range(count)]
    sums = [0.0] * count
    for node in range(1, count):
        sums[page.parent[node]] += densities[node]
    best = max(range(body, count), key=lambda n: (sums[n], densities[n]))

    path = [best]
    while path[-1] not in (0, body):
        path.append(page.parent[path[-1]])
    threshold = min((densities[n] for n in path[:-1]), default=0.0)
    # An enclosing element is the article if more dense text stands beside the part found.
    on_path = set(path)
    beside = {page.parent[n] for n in range(1, count) if densities[n] >= threshold and n not in on_path}
    for node in path[1:-1]:
        if page.tag[node] in ("article", "main") or node in beside:
            best = node

    kept = [best <= n <= page.last[best] for n in range(count)]
    threshold = min(densities[n] for n in path)
    for node in range(body + 1, count):
        if not kept[node] and node not in on_path and densities[node] >= max(threshold, 1.0):
            kept[node : page.last[node] + 1] = [True] * (page.last[node] + 1 - node)
    for node in range(count - 1, body, -1):
        after = page.last[node] + 1
        while after < count and page.dropped[after]:
            after = page.last[after] + 1
        if page.tag[node] in HEADINGS and after < count and kept[after]:
            kept[node : page.last[node] + 1] = [True] * (page.last[node] + 1 - node)
    return kept


def extract_text(html: Column) -> Column:
    """``main_text`` of a column of pages."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None)

    return extract(html)
