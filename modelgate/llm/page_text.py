"""Main text of web pages by paths that the pages of a host agree on.

Every page names the container that holds its article with all nested parts, as
a path of tags and classes without digits. The pages of a host vote, and each page is
then extracted from the containers at the winning path. A page whose own best
container is elsewhere still follows its host; one that has no such container
uses its own.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelgate.llm.tables import written
from modelgate.llm.url_filter import url_part

BROADCAST_HOSTS = 200_000   # about 20 MB of host paths

# Attributes as HTML reads them: a quote only opens a value right after "=". Elsewhere it is plain text.
_ATTRIBUTES = r"""((?:[^>=]|=\s*(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*)?)*+)"""
_TOKEN = re.compile(rf"<!--(?:-?>|.*?(?:--!?>|\Z))|<![^>]*>|<\?[^>]*>|<(/?)([a-z][a-z0-9:-]*){_ATTRIBUTES}(?:>|\Z)", re.I | re.S)
_VALUE = re.compile(r"""(?:^|[\s"'/])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Elements that are left out with all they hold, without ending a block.
_SKIPPED = {"script", "style", "title", "textarea", "iframe", "noscript", "template", "svg", "select", "button"}
_CODE = {"script", "style"}     # these run to the end of the page if nothing closes them
_ASIDE_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
# Words in a class, id or role that mark what is not the article, whatever stands beside them.
_ASIDE_WORDS = {
    "ad", "ads", "advert", "advertisement", "advertising", "breadcrumb", "breadcrumbs", "complementary", "consent",
    "contentinfo", "cookie", "cookies", "disqus", "footer", "nav", "navbar", "navigation", "newsletter", "popup",
    "sidebar", "signup", "sponsored", "subscribe", "widget"}
# Words that also name subjects of articles: they count only beside words for parts of a page.
_ASIDE_SUBJECTS = {
    "banner", "comment", "comments", "header", "menu", "notice", "promo", "promotion", "related", "search", "share",
    "sharing", "social", "sponsor"}
_PART_WORDS = {
    "area", "bar", "block", "bottom", "box", "buttons", "container", "form", "icons", "inner", "item", "items", "left", "links",
    "list", "outer", "page", "panel", "post", "posts", "reader", "right", "section", "site", "thread", "top", "user", "wrap",
    "wrapper"}
# Words that say how the container is laid out ("no-sidebar"), not what it is.
_LAYOUT_WORDS = {"has", "hide", "no", "not", "with", "without"}
_NEVER_ASIDE = {"body", "main", "article"}
_CONTAINERS = {"body", "main", "article", "section", "div", "td", "center"} | _ASIDE_TAGS
_BLOCKS = _CONTAINERS | {
    "address", "blockquote", "caption", "dd", "details", "dl", "dt", "fieldset", "figcaption", "figure", "h1", "h2",
    "h3", "h4", "h5", "h6", "head", "hgroup", "hr", "html", "li", "ol", "p", "pre", "summary", "table", "tbody", "tfoot",
    "th", "thead", "tr", "ul"}
_SPACE = re.compile(r"\s+")


def _names_aside(name: str) -> bool:
    words = set(re.split(r"[^a-z]+", name)) - {""}
    if words & _LAYOUT_WORDS:
        return False
    return bool(words & _ASIDE_WORDS or words & _ASIDE_SUBJECTS and words <= _ASIDE_SUBJECTS | _PART_WORDS)


class Page:
    """Text blocks of a page in order, and the containers around them.

    ``paths`` holds the parent and the last step of each path of containers; equal paths are
    one entry, so a page takes memory in proportion to its length however deep it is nested.
    ``blocks`` holds the path and text of each block.

    Menus, headers, footers, forms, adverts, comments and the like are left out
    with all they contain, unless one holds the main heading and most of the text. White space,
    also from line breaks and inline tags, never ends a block; unclosed tags do no harm.
    """

    def __init__(self, page: str):
        self.paths: list[tuple[int, str]] = [(-1, "")]
        self._ids: dict[tuple[int, str], int] = {}
        self._asides: list[list] = [[0, 0, False]]      # parent, text inside, whether it holds the main heading
        found = self._read(page)
        total = sum(len(text) for *_, text in found)
        for aside, _, text in found:
            self._asides[aside][1] += len(text)
        for parent, amount, heading in reversed(self._asides[1:]):
            self._asides[parent][1] += amount
            self._asides[parent][2] |= heading
        left_out = [False]
        for parent, amount, heading in self._asides[1:]:
            left_out.append(left_out[parent] or not (heading and 2 * amount >= total))
        self.blocks = [(path, text) for aside, path, text in found if not left_out[aside]]

    def _path(self, parent: int, tag: str, classes: str) -> int:
        step = re.sub(r"\d+|/", "", ".".join([tag, *sorted(classes.split())]))
        if (parent, step) not in self._ids:
            self._ids[parent, step] = len(self.paths)
            self.paths.append((parent, step))
        return self._ids[parent, step]

    def _read(self, page: str) -> list[tuple[int, int, str]]:
        """All blocks with the aside and the path they are in."""
        found, text, at = [], [], 0
        around: list[tuple[str, int, int]] = [("", 0, 0)]       # tag, path, aside
        open_tags: Counter[str] = Counter()
        unclosed = set()

        def end_block():
            joined = _SPACE.sub(" ", html.unescape("".join(text))).strip()
            text.clear()
            if joined:
                found.append((around[-1][2], around[-1][1], joined))

        while token := _TOKEN.search(page, at):
            text.append(page[at:token.start()])
            at = token.end()
            closes, tag = token[1], (token[2] or "").lower()
            if tag in _SKIPPED and not closes and tag not in unclosed:
                end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
                if end:
                    at = end.end()
                elif tag in _CODE:
                    at = len(page)
                else:
                    unclosed.add(tag)       # nothing closes it from here on, so its content is text
            elif tag == "br":
                text.append(" ")
            elif tag in _BLOCKS:
                end_block()
                if tag in ("h1", "main"):
                    self._asides[around[-1][2]][2] = True
                if tag in _CONTAINERS and closes and open_tags[tag]:
                    while (last := around.pop())[0] != tag:
                        open_tags[last[0]] -= 1
                    open_tags[tag] -= 1
                elif tag in _CONTAINERS and not closes:
                    if tag == "td" and around[-1][0] == "td":       # its end tag may be left out
                        around.pop()
                        open_tags[tag] -= 1
                    names = {m[0].lower(): (m[1] or m[2] or m[3]).lower() for m in _VALUE.findall(token[3])}
                    _, path, aside = around[-1]
                    if tag in _ASIDE_TAGS or tag not in _NEVER_ASIDE and any(
                            map(_names_aside, " ".join(names.values()).split())):
                        self._asides.append([aside, 0, False])
                        aside = len(self._asides) - 1
                    around.append((tag, self._path(path, tag, names.get("class", "")), aside))
                    open_tags[tag] += 1
        text.append(page[at:])
        end_block()
        return found

    def steps(self, path: int) -> list[str]:
        """Steps of a path from the top of the page down."""
        found = []
        while path:
            path, step = self.paths[path]
            found.append(step)
        return found[::-1]

    def text_below(self, path: str) -> list[str]:
        """Blocks in the containers at ``path`` and below."""
        wanted = path.split("/")[1:]
        reached = [0]           # steps of the wanted path that lead to each path, or -1 beside it
        for parent, step in self.paths[1:]:
            depth = reached[parent]
            reached.append(depth if depth == len(wanted) else depth + 1 if depth >= 0 and step == wanted[depth] else -1)
        return [text for own, text in self.blocks if reached[own] == len(wanted)]


def best_path(page: Page) -> tuple[str | None, int]:
    """The container of the page's article, and how much text it holds with all below it.

    That is the outermost ``article``, else ``main``, with at least half of the
    text. On pages without one it is the container at the top of the page that
    holds nearly all text, or the whole page if text also stands beside it
    directly. So titles and introductions outside the longest part are kept.
    """
    if not page.blocks:
        return None, 0
    amount = [0] * len(page.paths)
    for path, text in page.blocks:
        amount[path] += len(text)
    direct = {path for path, _ in page.blocks}
    for path in range(len(page.paths) - 1, 0, -1):      # a path comes after its parent
        amount[page.paths[path][0]] += amount[path]
    tags = [step.partition(".")[0] for _, step in page.paths]
    largest = lambda paths, otherwise: max(paths, key=lambda p: (amount[p], -p), default=otherwise)
    named = lambda path: ("".join(f"/{step}" for step in page.steps(path)), amount[path])
    for tag in ("article", "main"):
        inside = [False] * len(tags)
        for path, (parent, _) in enumerate(page.paths[1:], 1):
            inside[path] = inside[parent] or tags[parent] == tag
        path = largest((p for p, t in enumerate(tags) if t == tag and not inside[p]), None)
        if path is not None and 2 * amount[path] >= amount[0]:
            return named(path)
    top = largest((p for p, t in enumerate(tags) if t == "body"), 0)
    path = largest((p for p, (parent, _) in enumerate(page.paths) if parent == top), top)
    if direct & {0, top} or 10 * amount[path] < 9 * amount[0]:
        path = top if amount[top] == amount[0] else 0
    return named(path)


def text_at(page: Page, path: str | None) -> str:
    """All blocks in the containers at ``path`` and below; of the page's best one if there are none."""
    chosen = page.text_below(path) if path is not None else []
    return "\n\n".join(chosen or page.text_below(best_path(page)[0] or ""))


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: ``page_id, url, text``.

    Blocks are in page order, joined by an empty line. Null and empty pages, and
    pages without running text, have an empty text. Pages without a host vote
    together. Repeated rows keep a row each; other columns are ignored.
    """
    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                          url_part(F.col(url_col), 1).alias("host"))

    def vote(batches):
        for batch in batches:
            best = [best_path(Page(page or "")) for page in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["host"], pa.array([p for p, _ in best], pa.string()), pa.array([n for _, n in best], pa.int64())],
                ["host", "path", "amount"])

    votes = (source.select("html", "host").mapInArrow(vote, "host string, path string, amount long")
             .filter("path is not null").groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("amount").alias("amount")))
    order = Window.partitionBy("host").orderBy(F.desc("n"), F.desc("amount"), "path")
    winners = written(votes.withColumn("place", F.row_number().over(order)).filter("place = 1").select("host", "path"),
                      "host_paths")
    if winners.count() <= BROADCAST_HOSTS:
        winners = F.broadcast(winners)

    def extract(batches):
        for batch in batches:
            texts = [text_at(Page(page or ""), path)
                     for page, path in zip(batch["html"].to_pylist(), batch["path"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["url"], pa.array(texts, pa.string())],
                                             ["id", "url", "text"])

    id_type = source.schema["id"].dataType.simpleString()
    return (source.join(winners, "host", "left").select("id", "url", "html", "path")
            .mapInArrow(extract, f"id {id_type}, url string, text string")
            .withColumnsRenamed({"id": id_col, "url": url_col}))
