"""Main text of web pages, found with a style tree for each site.

The pages of one host are laid over each other: nodes with the same path of
elements and classes merge.  A node matters as far as its text and its layout
differ from page to page, measured by their entropy, unless its element or
class already says what it is; what repeats within articles is found like
anything else.  Branches that matter little are cut from every
page of the host, but never with the article of a page in them.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotline.plans.storage import materialize

#: Elements within a block of text, those of formulas among them.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var "
    "math menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle "
    "msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
#: Elements without content; those that aren't listed break nothing.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as text of the page.
HIDDEN = frozenset("head title script style noscript template svg annotation annotation-xml iframe object select textarea button audio video canvas".split())
#: Elements of the head that aren't void; any other one ends it, as its end tag may be missing.
HEAD = frozenset("head title style script noscript template".split())
#: An open element of the first kind ends where one of the second kind begins.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}, "option": {"option"}}

CONTENT = frozenset({"article", "main"})
FURNITURE = frozenset({"nav", "footer", "header", "aside", "form", "menu", "dialog"})
#: Words in a class or id that name furniture.
FURNITURE_CLASS = re.compile(
    r"(?:^|[^a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|footer|login|masthead|menu|modal|nav|navbar|navigation"
    r"|newsletter|notices?|popup|promo\w*|related|replies|search|share|sharing|social|sponsor\w*|subscribe|toolbar|widgets?)(?![a-z])"
    r"|(?:^| )sidebar(?: |$)"
)
#: Classes that tell which furniture a layout has; they stand at the wrapper of the whole page.
LAYOUT_CLASS = re.compile(r"(?:^|(?<= ))(?:has|no|with|without)[-_][^ ]*")

#: Nodes whose importance is below this are cut; it lies between 0 and 1.
LEAST_IMPORTANCE = 0.3
#: Elements below this depth belong to the node there, as browsers have it too.
DEEPEST = 500
#: Characters of path lists up to which these are broadcast; beyond, they are joined by shuffling.
BROADCAST_CHARACTERS = 20_000_000

HEADING = re.compile("/h[1-6](?:[.][^/]*)?(?:/|$)")
#: The outermost element of content that a path leads into.
_CONTENT_NODE = re.compile("(.*?/(?:article|main)(?:[.][^/]*)?)(?:/|$)", re.S)


class _Page(HTMLParser):
    """Splits a page into blocks of text, each with the path of its node."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[str] = []
        self.breaks: list[bool] = []
        self.paths = [""]
        self.hidden = 0
        self.parts: list[str] = []
        self.blocks: list[tuple[str, str]] = []
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((self.paths[-1], text))
        self.parts.clear()

    def _shut(self, at: int) -> None:
        if any(self.breaks[at:]):
            self._end_block()
        self.hidden -= sum(tag in HIDDEN for tag in self.open[at:])
        del self.open[at:], self.breaks[at:], self.paths[at + 1 :]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if "head" in self.open and (tag == "body" or self.open[-1] == "head" and tag not in HEAD | VOID):
            self._shut(self.open.index("head"))
        if tag in INLINE:
            return
        if tag in VOID:
            if tag == "hr" and not self.hidden:
                self._end_block()
            if tag != "wbr" and not self.hidden:
                self.parts.append(" ")
            return
        breaks = not self.hidden and (tag == "head" or tag not in HIDDEN)  # what isn't shown parts no text
        if breaks:
            self._end_block()
            last = self.open[-1] if self.open else ""
            if last == "p" or tag in ENDED_BY.get(last, ()):
                self._shut(len(self.open) - 1)
        path = self.paths[-1]
        if breaks and len(self.open) < DEEPEST:
            style = " ".join(value.lower() for name, value in attrs if value and name in ("class", "id", "role"))
            path += f"/{tag}" + (f".{re.sub('[0-9]+', '0', style).replace('/', '-')}" if style else "")
        self.open.append(tag)
        self.breaks.append(breaks)
        self.paths.append(path)
        self.hidden += tag in HIDDEN

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE and tag in self.open:
            self._shut(len(self.open) - 1 - self.open[::-1].index(tag))

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)


def node_kind(path: str) -> str:
    """What element and class say about the last node of a path: content, furniture or nothing."""
    above, _, node = path.rpartition("/")
    tag, _, style = node.partition(".")
    if tag in CONTENT or tag in ("html", "body"):
        return "content"
    in_content = any(step.partition(".")[0] in CONTENT for step in above.split("/"))
    heads_content = in_content and "header" in (tag, style)
    if not heads_content and (tag in FURNITURE or FURNITURE_CLASS.search(LAYOUT_CLASS.sub("", style))):
        return "furniture"
    return ""


def _above(nodes: set[str]) -> set[str]:
    return {path[:at] for path in nodes for at in range(1, len(path)) if path[at] == "/"}


def _holders(paths: set[str]) -> set[str]:
    """The nodes of a page that hold content and so can't be cut.

    Forms and nodes with a class of furniture count if they hold all content of
    the page: then they are wrappers, and no list of other articles.  In a page
    without an article, a form that holds the main heading is one too.
    """
    content = {match[1] for match in map(_CONTENT_NODE.match, paths) if match}
    marked = bool(content)
    content = content or {path for path in paths if re.search("/h1(?:[.][^/]*)?$", path)}

    def holds(path: str) -> bool:
        if node_kind(path) != "furniture":
            return marked
        tag = path.rpartition("/")[2].partition(".")[0]
        return (tag == "form" or marked and tag not in FURNITURE) and all(node.startswith(f"{path}/") for node in content)

    return set(filter(holds, _above(content)))


def style_nodes(html: str) -> Iterator[tuple[str, str, int, int]]:
    """For the style tree: path, kind, fingerprint of the text and of the layout of each node of a page."""
    nodes: dict[str, list[int]] = {}
    for path, text in _Page(html).blocks:
        encoded, below = text.encode(), b""
        while path:
            content, layout = nodes.setdefault(path, [0, 0])
            nodes[path] = [zlib.crc32(encoded, content), zlib.crc32(below, layout)]
            path, _, step = path.rpartition("/")
            below = step.encode()
    for path, (content, layout) in nodes.items():
        yield path, node_kind(path), content, layout


def page_blocks(html: str, cut: frozenset[str]) -> list[str]:
    """Texts of the blocks of a page that don't lie below one of the paths in ``cut``.

    Wrappers of the page's content stay, and so do headings, which many articles share, unless they lie in furniture.
    """
    blocks = _Page(html).blocks
    holders = _holders({path for path, _ in blocks})

    def is_lost(path: str) -> bool:
        is_heading = HEADING.search(path)
        while path:
            if path in cut and path not in holders and (not is_heading or node_kind(path) == "furniture"):
                return True
            path = path.rpartition("/")[0]
        return False

    lost = {path: is_lost(path) for path in {path for path, _ in blocks}}
    return [text for path, text in blocks if not lost[path]]


def _host() -> Column:
    return F.lower(F.coalesce(F.regexp_extract("url", "^[^/]*//(?:[^/@]*@)?([^/:?#]+)", 1), F.lit("")))


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["host", "page", "path", "kind", "content", "layout"]
    types = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64()]
    for batch in batches:
        rows = []
        for host, html in zip(*(column.to_pylist() for column in batch.columns)):
            nodes = list(style_nodes(html or ""))
            page = xxhash.xxh3_64_intdigest(repr(nodes).encode()) >> 1
            rows += [(host, page, *node) for node in nodes]
        columns = zip(*rows) if rows else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, types)], names=names)


def style_tree(pages: DataFrame) -> DataFrame:
    """Importance of every node of every host: host, path, kind, pages, importance.

    The importance is the larger of the entropies of the node's texts and of
    its layouts over the pages, relative to the largest possible entropy.  Pages
    of a host with equal texts and layout count once.  One imagined page that differs from all
    others is counted in, so a few equal pages are weak evidence and each further one adds to it.
    """
    nodes = pages.select(_host().alias("host"), "html").mapInArrow(_nodes, "host string, page long, path string, kind string, content long, layout long")
    node = ["host", "path", "kind"]
    both = nodes.distinct().groupBy(*node, "content", "layout").agg(F.count("*").alias("n"))
    seen = F.sum("n").alias("n")
    stacked = both.groupBy(*node, F.lit("content").alias("of"), F.col("content").alias("value")).agg(seen).unionByName(
        both.groupBy(*node, F.lit("layout").alias("of"), F.col("layout").alias("value")).agg(seen)
    )
    # With n pages of which n_i share a value, the entropy is log(n) - sum(n_i log(n_i)) / n.
    entropy = stacked.groupBy(*node, "of").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("s"))
    relative = 1 - F.col("s") / ((F.col("pages") + 1) * F.log(F.col("pages") + 1))
    return entropy.groupBy(*node).agg(F.max("pages").alias("pages"), F.max(relative).alias("importance"))


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    ``pages`` needs page_id, url and html; other columns are ignored.  Returns
    page_id, url, text (blocks in page order, separated by an empty line) and
    n_chars, one row per input row.  A null or empty page has an empty text;
    pages without a url form one site.
    """
    tree = style_tree(pages)
    unimportant = (F.col("kind") == "") & (F.col("importance") < LEAST_IMPORTANCE)
    cuts = materialize(tree.where((F.col("kind") == "furniture") | unimportant).groupBy("host").agg(F.collect_set("path").alias("cut")), "page_furniture")
    size = cuts.agg(F.sum(F.length("host") + F.length(F.array_join("cut", "")))).first()[0]
    if (size or 0) <= BROADCAST_CHARACTERS:
        cuts = F.broadcast(cuts)

    @F.arrow_udf("string")
    def text_of(html: pa.Array, cut: pa.Array) -> pa.Array:
        found = zip(html.to_pylist(), cut.to_pylist())
        return pa.array(["\n\n".join(page_blocks(page or "", frozenset(paths or ()))) for page, paths in found], pa.string())

    sited = pages.select("page_id", "url", "html", _host().alias("host")).join(cuts, "host", "left")
    texts = sited.select("page_id", "url", text_of.asNondeterministic()("html", "cut").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
