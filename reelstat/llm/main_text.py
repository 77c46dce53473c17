"""Main text of web pages by host consensus.

Pages of one host share a template.  Every page votes for the generalised
tag-class path of the container at the core of its article, and reports what
its other containers hold.  Spark counts this per host: the path with most
votes is where the host keeps its articles, and containers that say the same on
most pages, or hold mostly links, are part of the template.  The text of each
page is then taken around its host's winning path.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.operators.persist import new_run_dir, sized, write_table

#: Share of a page's text from which a container is at the core of the article.
MAIN_SHARE = 0.6
#: Pages of a host from which its repeated containers count as its template.
TEMPLATE_PAGES = 3
#: Characters outside links from which a box named like a list of links is prose.
PROSE_CHARS = 200

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CONTAINERS = frozenset("html body main article section div table tbody tr td center".split())
_TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre blockquote figure figcaption address th thead tfoot caption hr".split())
_NEVER_TEXT = frozenset(
    "head title script style noscript template svg math canvas nav header footer aside button select textarea iframe object audio video dialog menu".split()
)
_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu menubar".split())
_IN_HEAD = frozenset("title meta link style script noscript template base".split())
#: Elements that can be boxes beside the article; a paragraph or caption is text whatever its class says.
_BOXES = frozenset("div section table tbody tr td center ul ol dl".split())
# Parts of class names and ids that mark what isn't the article, unless they name its wrapper.
_LINK_WORDS = frozenset("related recommended share sharing social nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar".split())
_ASIDE_WORDS = _LINK_WORDS | frozenset(
    "header masthead footer sidebar aside widget ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice "
    "alert popup modal overlay comment comments respond reply replies disqus newsletter subscribe signup login search form".split()
)
# Discussions can be longer than the article they follow.
_REPLY_WORDS = frozenset("comment comments respond reply replies disqus".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_WHOLE_PAGE = frozenset(("html", "body", "main", "article"))
_NAME_PARTS = re.compile(r"[a-z]+")
_DIGITS = re.compile(r"\d+")


def path_id(path: str) -> int:
    """The number that stands for a path such as '/html/body/div.post'."""
    own = 0
    for label in path.split("/")[1:]:
        own = _step(own, label)
    return own


def _step(outer: int, label: str) -> int:
    return xxhash.xxh3_64_intdigest(label, seed=outer) >> 1


class _Element:
    """An open element; text sums reach outer elements when the page is complete."""

    __slots__ = ("outer", "tag", "path", "depth", "skipped", "words", "aside", "in_article", "in_main", "n_chars", "n_linked", "has_main", "has_article", "kept")

    def __init__(self, outer: _Element | None, tag: str, skipped: bool = False, words: frozenset = frozenset(), aside: bool = False):
        self.outer, self.tag, self.skipped, self.words, self.aside = outer, tag, skipped, words, aside
        self.path, self.depth = (outer.path, outer.depth) if outer else (0, 0)
        self.in_article = tag == "article" or bool(outer and outer.in_article)
        self.in_main = tag == "main" or bool(outer and outer.in_main)
        self.n_chars = self.n_linked = 0
        self.has_main = self.has_article = False
        self.kept = True


class _Block:
    __slots__ = ("element", "text", "heading", "n_linked")

    def __init__(self, element: _Element, text: str, heading: bool, n_linked: int):
        self.element, self.text, self.heading, self.n_linked = element, text, heading, n_linked


class _Page(HTMLParser):
    """Reads a page into elements and text blocks."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [_Element(None, "")]
        self.blocks: list[_Block] = []
        #: Per container path: the path around it and its tag.
        self.paths: dict[int, tuple[int, str]] = {}
        self._open = [self.elements[0]]
        self._tags: Counter = Counter()
        self._text: list[str] = []
        self._heading = False
        self._links = self._linked = 0

    def _push(self, element: _Element) -> None:
        self.elements.append(element)
        self._open.append(element)
        self._tags[element.tag] += 1

    def _pop_to(self, tag: str) -> None:
        while self._tags[tag]:
            inner = self._open.pop()
            self._tags[inner.tag] -= 1
            if inner.tag == tag:
                return

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            inner = self._open[-1]
            self.blocks.append(_Block(inner, text, self._heading, self._linked))
            inner.n_chars += len(text)
            inner.n_linked += self._linked
        self._text, self._heading, self._linked = [], False, 0

    def _end_head(self, tag: str) -> None:
        """Closes a head without end tag before what can't stand in it."""
        if tag == "body" or self._open[-1].tag == "head" and tag not in _IN_HEAD:
            self._pop_to("head")

    def handle_starttag(self, tag, attrs):
        self._end_head(tag)
        if tag in _VOID:
            if tag == "br":
                self._text.append(" ")
            elif tag == "hr":
                self._end_block()
            return
        if tag == "a":
            self._links += 1
        block = tag in _CONTAINERS or tag in _TEXT_BLOCKS
        if block and self._open[-1].tag == "p":
            self._end_block()
            self._pop_to("p")
        outer = self._open[-1]
        if outer.skipped:
            self._push(_Element(outer, tag, skipped=True))
            return
        names = {k: (v or "").lower() for k, v in attrs if k in ("class", "id", "role", "hidden")}
        never = tag in _NEVER_TEXT and not (tag == "header" and outer.in_article)
        skip = never or "hidden" in names or names.get("role") in _ROLES
        words = frozenset(_NAME_PARTS.findall(f"{names.get('class', '')} {names.get('id', '')}")) & _ASIDE_WORDS if names else frozenset()
        aside = tag == "form" or tag in _BOXES and bool(words)
        if block or aside or tag in _NEVER_TEXT:
            self._end_block()
        element = _Element(outer, tag, skip, words, aside and tag not in _WHOLE_PAGE)
        if tag in _HEADINGS:
            self._heading = True
        element.has_main, element.has_article = tag == "main", tag == "article" and not words
        if tag in _CONTAINERS and not skip:
            label = ".".join([tag, *sorted(_DIGITS.sub("#", names.get("class", "")).split())])
            element.path, element.depth = _step(outer.path, label), outer.depth + 1
            self.paths[element.path] = (outer.path, tag)
        # Inline elements only matter where an unclosed box has to be told from what it holds.
        if skip or aside or tag in _CONTAINERS or tag == "header" or outer.aside or outer.tag not in _CONTAINERS and outer.tag:
            self._push(element)

    def handle_endtag(self, tag):
        if tag == "a":
            self._links = max(0, self._links - 1)
        if self._tags[tag]:
            if not self._open[-1].skipped and (tag in _CONTAINERS or tag in _TEXT_BLOCKS or tag in ("form", "header")):
                self._end_block()
            self._pop_to(tag)
        elif tag in _TEXT_BLOCKS and not self._open[-1].skipped:
            self._end_block()

    def handle_data(self, data):
        if self._open[-1].tag == "head" and data.strip():
            self._pop_to("head")
        if not self._open[-1].skipped:
            self._text.append(data)
            if self._links:
                self._linked += len(data.strip())

    def close(self):
        super().close()
        self._end_block()
        for element in reversed(self.elements[1:]):
            outer = element.outer
            outer.n_chars += element.n_chars
            outer.n_linked += element.n_linked
            outer.has_main |= element.has_main
            outer.has_article |= element.has_article

    def article_blocks(self) -> list[_Block]:
        """The blocks outside boxes that look like no part of the article, and in those that turn out to wrap it."""
        free_chars, free_article, free_main, in_article = 0, False, False, 0
        for element in self.elements[1:]:
            element.kept = element.outer.kept and not element.aside
        for block in self.blocks:
            element = block.element
            in_article += len(block.text) * (element.in_article or element.in_main)
            if element.kept:
                free_chars += len(block.text)
                free_article |= element.in_article
                free_main |= element.in_article or element.in_main
        total = self.elements[0].n_chars

        def wraps(box: _Element) -> bool:
            if box.has_main or box.has_article and not free_article:
                return True
            if box.words and box.words <= _LINK_WORDS and box.in_article and box.n_chars - box.n_linked >= PROSE_CHARS:
                return True
            inside = box.in_article or box.in_main
            if free_main and not inside:
                return False
            return free_chars == 0 if box.words & _REPLY_WORDS else 2 * box.n_chars > (in_article if inside else total)

        for element in self.elements[1:]:
            element.kept = element.outer.kept and (not element.aside or wraps(element))
        return [block for block in self.blocks if block.element.kept]


class _Sums:
    """Per container path the text that ``blocks`` hold in and below it, and their headings."""

    def __init__(self, page: _Page, blocks: list[_Block]):
        self.held: dict[int, int] = defaultdict(int)
        self.headings: dict[int, int] = defaultdict(int)
        self.own: dict[int, int] = defaultdict(int)
        self.depths = {element.path: element.depth for element in page.elements}
        for block in blocks:
            self.own[block.element.path] += len(block.text)
            self.headings[block.element.path] += block.heading
        self.held.update(self.own)
        for path in sorted(page.paths, key=self.depths.__getitem__, reverse=True):
            outer = page.paths[path][0]
            self.held[outer] += self.held[path]
            self.headings[outer] += self.headings[path]

    def core(self) -> int | None:
        """The deepest container with ``MAIN_SHARE`` of the text."""
        total = self.held[0]
        found = [path for path, n in self.held.items() if path and n and n >= MAIN_SHARE * total]
        return max(found, key=lambda path: (self.depths[path], self.held[path], path), default=None)


def _around(page: _Page, sums: _Sums, core: int) -> int:
    """The container that holds the whole article around ``core``.

    That is the article or main element, unless headings or loose text lie
    beside it; elsewhere it is the container that holds all text.
    """
    chain, path = [], core
    while path:
        chain.append(path)
        path = page.paths[path][0]
    tags = [page.paths[path][1] for path in chain]
    marked = next((len(tags) - 1 - tags[::-1].index(tag) for tag in ("article", "main") if tag in tags), None)
    at = marked or 0
    for outer in range(at + 1, len(chain)):
        beside = sums.held[chain[outer]] > sums.held[chain[at]]
        if beside and (marked is None or sums.own[chain[outer]] or sums.headings[chain[outer]] > sums.headings[chain[at]]):
            at = outer
    return chain[at]


def _read(html: str) -> _Page:
    page = _Page()
    page.feed(html)
    page.close()
    return page


def _marked(page: _Page, paths: set[int]) -> set[int]:
    """``paths`` and all container paths of the page below them."""
    found = set(paths)
    for element in page.elements[1:]:
        if element.outer.path in found:
            found.add(element.path)
    return found


def page_text(html: str, core: int | None, template: list[int] | None = None) -> str:
    """The article's blocks joined by line feeds.

    ``core`` is the host's winning path and ``template`` lists the paths of
    its repeated containers.  A page that holds more of its text elsewhere has
    another template and uses its own core.
    """
    page = _read(html)
    blocks = page.article_blocks()
    if template:
        articles = _marked(page, {core})
        dropped = _marked(page, set(template) - articles) - articles
        blocks = [block for block in blocks if block.element.path not in dropped] or blocks
    sums = _Sums(page, blocks)
    own = sums.core()
    if own is None:
        return "\n".join(block.text for block in blocks)
    if core not in page.paths or 2 * sums.held[core] < sums.held[own]:
        core = own
    inside = _marked(page, {_around(page, sums, core)})
    return "\n".join(block.text for block in blocks if block.element.path in inside)


_REPORT = "host string, core boolean, path long, content long, n_chars long, n_linked long"


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per page its core, and per container what it holds itself."""
    for batch in batches:
        rows = []
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html")):
            page = _read(html.as_py() or "")
            blocks = page.article_blocks()
            core = _Sums(page, blocks).core()
            if core is not None:
                rows.append((host, True, core, 0, 0, 0))
            own: dict[int, list[_Block]] = defaultdict(list)
            for block in blocks:
                own[block.element.path].append(block)
            for path, parts in own.items():
                content = xxhash.xxh3_64_intdigest("\n".join(part.text for part in parts)) >> 1
                rows.append((host, False, path, content, sum(len(part.text) for part in parts), sum(part.n_linked for part in parts)))
        columns = list(zip(*rows)) or [()] * 6
        kinds = [pa.string(), pa.bool_(), *[pa.int64()] * 4]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["host", "core", "path", "content", "n_chars", "n_linked"])


def host_templates(pages: DataFrame) -> DataFrame:
    """Per host: core, the path that most pages vote for, and template, the paths that repeat themselves or hold mostly links."""
    report = write_table(pages.select("host", "html").filter("host != ''").mapInArrow(_report, _REPORT), new_run_dir(pages.sparkSession, "report"))
    votes = report.filter("core").groupBy("host", "path").agg(F.count("*").alias("votes"))
    cores = votes.groupBy("host").agg(F.min(F.struct(-F.col("votes"), "path")).alias("first")).select("host", F.col("first.path").alias("core"))
    texts = report.filter("not core").groupBy("host", "path", "content").agg(F.count("*").alias("n"), F.sum("n_chars").alias("chars"), F.sum("n_linked").alias("linked"))
    held = texts.groupBy("host", "path").agg(F.sum("n").alias("n"), F.count("*").alias("texts"), F.sum("chars").alias("chars"), F.sum("linked").alias("linked"))
    repeated = held.filter((F.col("n") >= TEMPLATE_PAGES) & ((2 * F.col("texts") <= F.col("n")) | (2 * F.col("linked") > F.col("chars"))))
    return cores.join(repeated.groupBy("host").agg(F.collect_list("path").alias("template")), "host", "left")


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(batch.column("html"), batch.column("core"), batch.column("template"))
        texts = [page_text(html.as_py() or "", core.as_py(), template.as_py()) for html, core, template in rows]
        columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text, n_chars (code points).

    ``pages`` has page_id, url and html; further columns are ignored.  A null
    or empty page has an empty text, and repeated rows give repeated results.
    Pages whose url names no host are judged on their own.
    """
    host = F.regexp_extract(F.lower(F.coalesce(F.col("url").cast("string"), F.lit(""))), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"), host.alias("host")
    )
    hosts = write_table(host_templates(pages), new_run_dir(pages.sparkSession, "hosts"))
    texts = pages.join(sized(hosts), "host", "left").select("page_id", "url", "html", "core", "template")
    return texts.mapInArrow(_extract, "page_id long, url string, text string").withColumn("n_chars", F.char_length("text").cast("long"))
