"""Main text of web pages, without what surrounds it.

The pages of a host are merged into one tree of styles: its nodes are the paths of elements, with how
many pages have them and how much their make-up and content differ from page to page. A node that always
looks and reads alike, such as a notice or a menu, has a low importance, and its branch is removed from
every page, within articles, too. Markup that names its purpose is taken at its word: an article itself is kept,
and menus, footers or adverts go, also on hosts with too few pages to compare.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Pages of a host that must have a node before its importance counts, and the importance it then needs.
LEAST_PAGES, LEAST_IMPORTANCE = 4, 0.3
#: Parts that the pages of every host are dealt into, so that no task gets all pages of a large one.
HOST_PARTS = 64

#: Elements without content, elements whose content is not text, and elements that are never main text.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title noscript template iframe".split())
ASIDE = RAW | set("head nav header footer aside form button select dialog menu svg math object audio video canvas".split())
#: Elements inside a line of text. All others begin and end a block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that an opening tag closes if they are open: a paragraph before any block, items before the next one.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table", "tr"}, "th": {"table", "tr"}, "option": {"select"}}
#: Words in a class, id or role that name something beside the main text, words that may stand beside them in such a name, and those that name the main text.
BESIDE = set("""ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent gdpr notice
 sidebar menu navbar nav navigation breadcrumb breadcrumbs header masthead footer comment comments reply replies disqus respond share sharing social
 related recommended newsletter subscribe signup popup modal overlay widget toolbar pagination pager complementary contentinfo search skip""".split())
MAIN_ROLES = {"main", "article"}
NEUTRAL = set("""site page main global top bottom left right upper lower primary secondary mobile desktop box block area section container wrapper wrap inner outer
 row column col bar list item items link links icon icons button buttons post posts article articles form field text title label google js id""".split())
HEADING = re.compile(r"h[1-6]\b")

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S)
NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def _names_other_part(name: str) -> bool:
    """Whether a whole name, such as sidebar-left but not related-work, says that an element is beside the main text."""
    words = set(re.findall("[a-z]+", name))
    return bool(words & BESIDE) and words <= BESIDE | NEUTRAL


class Place(NamedTuple):
    """Where a block stands: `aside` in an element that is never main text, `beside` in elements (by number) whose names say so."""

    aside: bool = False
    beside: tuple[int, ...] = ()
    main: tuple[int, ...] | None = None  # `beside` of the innermost article or main element, if any
    article: bool = False  # in an article, not just in a main element
    root: int = 0  # length of the path to the innermost article or main element


class Page:
    """The blocks of text of a page, in order, each with the elements it stands in."""

    def __init__(self, html: str | None):
        self.blocks: list[tuple[str, tuple[str, ...], Place]] = []  # text, path, place
        self.open: list[tuple[str, str, Place]] = []  # tag, name in paths, place
        self.named = 0  # elements so far whose names say that they are beside the main text
        self.text: list[str] = []
        self._read(html or "")

    def _read(self, html: str) -> None:
        at, end = 0, len(html)
        while at < end:
            found = TOKEN.search(html, at)
            if not found:
                break
            self.text.append(html[at : found.start()])
            at = found.end()
            if found[2]:
                tag = found[2].lower()
                if found[1]:
                    self._close(tag)
                else:
                    self._open(tag, found[3])
                    if tag in RAW:
                        close = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
                        at = close.end() if close else end
                        self._close(tag)
        if at < end:
            rest = html[at:]
            cut = re.search(r"<[/a-zA-Z][^>]*\Z", rest)  # a tag that the end of the page cuts short
            self.text.append(rest[: cut.start()] if cut else rest)
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join(unescape("".join(self.text)).split())
        self.text = []
        if text:
            path = tuple(name for tag, name, _ in self.open if tag not in INLINE)
            self.blocks.append((text, path, self.open[-1][2] if self.open else Place()))

    def _open(self, tag: str, attributes: str) -> None:
        if tag not in INLINE:
            self._end_block()
            self._close_implied({"p"}, set())
        if tag in CLOSES:
            self._close_implied(CLOSES[tag], SCOPES[tag])
        if tag == "br":
            self.text.append(" ")
        if tag in VOID or attributes.endswith("/") and tag in ("path", "circle", "rect"):
            return
        given = {name.lower(): (a or b or c).lower() for name, a, b, c in NAMED.findall(attributes)} if "=" in attributes else {}
        beside = any(_names_other_part(name) for name in " ".join(given.values()).split())
        place = self.open[-1][2] if self.open else Place()
        main = tag in MAIN_ROLES or given.get("role") in MAIN_ROLES
        if tag in ASIDE:
            place = place._replace(aside=True)
        elif beside and not main and tag not in ("html", "body"):
            self.named += 1
            place = place._replace(beside=(*place.beside, self.named))
        if main:
            place = place._replace(main=place.beside, article=place.article or "article" in (tag, given.get("role")),
                                   root=sum(one[0] not in INLINE for one in self.open) + (tag not in INLINE))
        name = f"{tag}.{given.get('class', '')}#{re.sub('[0-9]+', '0', given.get('id', ''))}" if given else tag
        self.open.append((tag, name, place))

    def _close_implied(self, tags: set[str], within: set[str]) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            tag = self.open[i][0]
            if tag in tags:
                self._end_block()
                del self.open[i:]
                return
            if tag in within or not within and tag not in INLINE:
                return

    def _close(self, tag: str) -> None:
        if any(one[0] == tag for one in self.open):
            if tag not in INLINE:
                self._end_block()
            while self.open and self.open.pop()[0] != tag:
                pass
        elif tag in ("p", "br"):
            self._end_block() if tag == "p" else self.text.append(" ")

    def _around_main(self) -> set[int]:
        """The elements named as beside the main text that hold the page's main article all the same.

        An article within comments or beside another text is not the main one. So this needs a page without an article elsewhere,
        and an article longer than all text elsewhere.
        """
        elsewhere, articles = 0, {}
        for text, _, place in self.blocks:
            if place.aside:
                continue
            if not place.beside:
                if place.article:
                    return set()
                elsewhere += len(text)
            elif place.main == place.beside:
                articles[place.main] = articles.get(place.main, 0) + len(text)
        around = min(articles, key=lambda one: (len(one), -articles[one]), default=())
        return set(around) if articles.get(around, 0) > elsewhere else set()

    def main_text(self, unimportant: set[int]) -> str:
        """The blocks of the page's articles or, without any, of the whole page, but for branches of low importance.

        An article stays even if the host's pages are all alike. Then the tree cannot tell its parts apart either, and they stay, too.
        """
        around = self._around_main()
        own = [b for b in self.blocks if not b[2].aside and around.issuperset(b[2].beside)]
        if any(b[2].main is not None for b in own):
            own = [b for b in own if b[2].main is not None]
        if unimportant:
            # Articles of a host may share their subheadings, such as "Ingredients", and need them all the same.
            low = lambda path, n: not HEADING.match(path[n - 1]) and _node(path[:n]) in unimportant
            own = [b for b in own if b[2].root and low(b[1], b[2].root) or not any(low(b[1], n) for n in range(b[2].root + 1, len(b[1]) + 1))]
        return "\n".join(b[0] for b in own)

    def nodes(self) -> dict[int, tuple[int, int]]:
        """For each path of elements on the page, hashes of its make-up and of its content."""
        style: dict[tuple, list[str]] = {}
        content: dict[tuple, list[str]] = {}
        for text, path, _ in self.blocks:
            for n in range(1, len(path) + 1):
                below = path[n] if n < len(path) else "text"
                parts = style.setdefault(path[:n], [])
                if not parts or parts[-1] != below:
                    parts.append(below)
                content.setdefault(path[:n], []).append(text)
        return {_node(path): (_hash("\n".join(style[path])), _hash("\n".join(content[path]))) for path in style}


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) >> 1


def _node(path: tuple[str, ...]) -> int:
    return _hash(" > ".join(path))


def unimportant_nodes(pages: DataFrame) -> DataFrame:
    """(host, nodes): the nodes of low importance in each host's tree of styles.

    The importance of a node is the entropy of its make-up or of its content over the host's pages, whichever is larger,
    from 0 (the same on all pages) to 1 (different on each). `pages` has the columns host and html.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(host, node, part, value) for host, html in zip(batch.column("host").to_pylist(), batch.column("html"), strict=True)
                    for node, values in Page(html.as_py()).nodes().items() for part, value in enumerate(values)]
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int32(), pa.int64()), strict=True)], ["host", "node", "part", "value"])

    seen = pages.select("host", "html").where("host is not null").mapInArrow(run, "host string, node long, part int, value long")
    counts = seen.groupBy("host", "node", "part", "value").agg(F.count(F.lit(1)).alias("n"))
    total, n_log_n = F.sum("n"), F.sum(F.col("n") * F.log("n"))
    entropy = counts.groupBy("host", "node", "part").agg(total.alias("pages"), (1 - n_log_n / (total * F.log(total))).alias("entropy"))
    low = entropy.where(F.col("pages") >= LEAST_PAGES).groupBy("host", "node").agg(F.max("entropy").alias("importance")).where(F.col("importance") < LEAST_IMPORTANCE)
    return low.groupBy("host").agg(F.collect_list("node").alias("nodes"))


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of each page of `pages` (page_id, url, html).

    Character references are decoded, white space within a block becomes one space, and blocks are joined by newlines.
    A page without html or main text has an empty text; one without a url is judged by its own markup alone. Repeated
    rows give repeated rows; other columns are ignored.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))
    hosted = pages.select(F.col("page_id").cast("long"), "url", "html", F.when(host != "", host).alias("host"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [Page(html.as_py()).main_text(set(nodes.as_py() or ())) for html, nodes in zip(batch.column("html"), batch.column("nodes"), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    part = F.pmod(F.xxhash64("page_id", "html"), F.lit(HOST_PARTS)).cast("int").alias("part")
    nodes = unimportant_nodes(hosted).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
    joined = hosted.select("*", part).join(nodes, ["host", "part"], "left").select("page_id", "url", "html", "nodes")
    return joined.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page of the pages table."""
    return main_text(spark.read.parquet(f"{folder}/pages.parquet"))
