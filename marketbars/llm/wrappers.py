"""The main text of web pages, found by a wrapper learned for each template of a host.

Pages of one host are filled into one or more templates, told apart by their tree of
containers. A few pages of each template are aligned by simple tree matching: nodes that agree are the template, and those whose text differs
are its slots. The wrapper is the path to the deepest node that holds all the varying text,
with the template's texts beside that path. In every page of the template only those are
left out, so a headline or a section that stands beside the path is kept.

Parts that say what they are by tag or role (menus, footers, dialogs...) are left out
wherever they stand. A class or id, a form and a header only hint at it: an element that
holds the page's article stays, whatever its name.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.stages import stored
from marketbars.llm.urls import host_and_path
from marketbars.session import Workspace

# Pages aligned for each template: an even number.
SAMPLE_PAGES = 4

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end a block of text where they start and end.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td "
    "tfoot th thead title tr ul".split()
)
# Elements that may hold a whole text; others stay with their neighbours.
CONTAINERS = frozenset("html body main article section div table tbody tr td".split())
# Start tags that end an open element of these kinds.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "tr": {"tr", "td", "th"},
    "td": {"td", "th"}, "th": {"td", "th"}, "tbody": {"thead", "tbody", "tr", "td", "th"}, "body": {"head"},
}
# Elements that mark where a page's text is, by their place in what `_settle` counts.
MARKS = {"main": 2, "article": 3, "h1": 4}
# What an end of the kinds above must not reach beyond.
SCOPES = frozenset("ul ol menu dl table select article section div body html".split())
# Elements without reading text.
UNREAD = frozenset(
    "head script style noscript template nav footer aside button select textarea iframe object svg canvas audio video "
    "dialog search menu".split()
)
UNREAD_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
# Words in a class or id that name such a part.
UNREAD_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar aside nav navbar "
    "navigation menu breadcrumb breadcrumbs masthead footer cookie cookies consent gdpr notice alert popup modal newsletter "
    "subscribe subscription signup login share sharing social related recommended comment comments commentlist disqus respond "
    "reply replies pagination pager toolbar".split()
)
# Of these, the ones that name what readers wrote, which may be longer than the article.
COMMENT_NAMES = frozenset("comment comments commentlist disqus respond reply replies".split())
# Words beside them that say nothing about the subject; next to others, as in related-work,
# the name counts only for an element that consists of links.
PLAIN_NAMES = frozenset(
    "area bar block box button buttons card cards container content element footer form global group header holder inner items left "
    "link links list main message modal module outer page panel posts primary right row secondary section site slot text title top "
    "unit widget wrap wrapper articles stories thread js".split()
)
# has-sidebar and comments-open tell how a page is set, not what an element is.
SETTINGS = frozenset("has no with without open opened closed enabled disabled allowed".split())
# A header names the site, unless it belongs to one of these: then it holds the title.
TITLED = frozenset("article entry post story content".split())
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SPACE = re.compile(r"\s+")
_NUMBER = re.compile(r"\d+")
# The contents of elements nested deeper than this lie beside one another.
MAX_DEPTH = 200
_CONTAINER_TAG = re.compile(rf"<(/?)({'|'.join(sorted(CONTAINERS))})(?![\w:-])([^>]*)", re.IGNORECASE)
_ID_OR_CLASS = re.compile(r"""(?<![\w-])(?:id|class)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
# A tag that the end of a cut-off page left open.
_CUT_TAG = re.compile(r"<[A-Za-z/!?][^<>]*\Z")


@dataclass
class Node:
    tag: str
    label: str = ""  # tag with class and id
    unread: bool = False
    hint: str = ""  # why it may be unread too
    parts: list[Node | str] = field(default_factory=list)

    def nodes(self) -> list[Node]:
        return [x for x in self.parts if isinstance(x, Node)]


def _is_unread(tag: str, attributes: dict[str, str | None]) -> bool:
    """Whether the tag or its attributes say that an element isn't for reading here."""
    if tag in UNREAD or "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    if (attributes.get("role") or "").lower() in UNREAD_ROLES:
        return True
    return tag not in ("html", "body", "article", "main") and "display:none" in (attributes.get("style") or "").replace(" ", "").lower()


@lru_cache(maxsize=50_000)
def _hint(tag: str, names: str, in_article: bool) -> str:
    """How an element, by its tag and the names in class and id, hints that it isn't part of the text: `comments`, `name`, `topic` (a name
    that may also be the text's subject) or not at all."""
    if tag == "form" or tag == "header" and not in_article:
        return "name"
    if tag in ("html", "body", "article", "main"):
        return ""
    found = set()
    for name in names.split():
        # sideBar is read as sidebar too, and adBox as ad and box.
        for words in ({*re.split("[^a-z]+", name.lower())} - {""}, {*map(str.lower, _NAME.findall(name))}):
            if not words.isdisjoint(SETTINGS):
                break
            if not words.isdisjoint(UNREAD_NAMES):
                plain = words <= UNREAD_NAMES | PLAIN_NAMES
                found.add("topic" if not plain else "name" if words.isdisjoint(COMMENT_NAMES) else "comments")
            elif "header" in words and words.isdisjoint(TITLED) and not in_article:
                found.add("name")
    return next((x for x in ("comments", "name", "topic") if x in found), "")


def _settle(nodes: list[tuple[Node, Node]]) -> None:
    """Decide which elements with a hint are left out, by what they hold.

    `nodes` has every element with its parent, in page order. An element stays if it holds
    the page's main part, its only article or only headline, or, where no headline or
    article lies elsewhere, most of the text outside links. With a `topic` hint it also
    stays unless most of its text is links.
    """
    # Of each element: letters, those in links, and how many main parts, articles and headlines.
    held: dict[int, list[int]] = defaultdict(lambda: [0] * 5)
    for node, parent in reversed(nodes):
        if node.unread:
            continue
        mine, outer = held[id(node)], held[id(parent)]
        for part in node.parts:
            if isinstance(part, str):
                mine[0] += len(part.strip())
        if node.tag == "a":
            mine[1] = mine[0]
        elif node.tag in MARKS:
            mine[MARKS[node.tag]] += 1
        for at, n in enumerate(mine):
            if n:
                outer[at] += n
    page = held[id(nodes[0][1])] if nodes else []
    for node, _ in nodes:
        if not node.hint or node.unread:
            continue
        letters, linked, *marks = held[id(node)]
        is_page = marks[0] > 0 or marks[1] == page[3] == 1 or marks[2] == page[4] == 1
        is_most = node.hint != "comments" and marks == page[2:] and 2 * (letters - linked) > page[0] - page[1]
        node.unread = not is_page and not is_most and (node.hint != "topic" or 2 * linked > letters)


class _TreeBuilder(HTMLParser):
    """A tree from markup that may lack end tags, as browsers build it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("")
        self.open = [self.root]
        self.made: list[tuple[Node, Node]] = []  # every element with its parent
        # Where the open elements of each tag are in `open`, so that no search depends on the depth.
        self.places: dict[str, list[int]] = defaultdict(list)

    def _add(self, part: Node | str) -> None:
        self.open[min(len(self.open), MAX_DEPTH) - 1].parts.append(part)

    def _in_deep_unread(self) -> bool:
        return len(self.open) > MAX_DEPTH and bool(self.open[-1].unread or self.open[-1].hint)

    def _close(self, tags: set[str], scopes: frozenset[str]) -> None:
        """End the innermost open element of these kinds, with all inside it."""
        at = max((self.places[x][-1] for x in tags if self.places[x]), default=0)
        if not at or at < len(self.open) - 1 and any(self.places[x] and self.places[x][-1] > at for x in scopes):
            return
        closed = self.open[at:]
        del self.open[at:]
        for node in closed:
            self.places[node.tag].pop()
        if at >= MAX_DEPTH and any(x.tag in BLOCKS for x in closed):
            self._add(Node("div"))  # parts the block's text from what follows

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self._close({"p"}, SCOPES)
        if tag in CLOSES:
            self._close(CLOSES[tag], SCOPES - CLOSES[tag])
        attributes = dict(attrs)
        label = _NUMBER.sub("0", " ".join(x for x in (tag, attributes.get("id"), attributes.get("class")) if x))
        names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
        hint = _hint(tag, names, bool(self.places["article"] or self.places["main"]))
        node = Node(tag, label, _is_unread(tag, attributes) or self._in_deep_unread(), hint)
        self.made.append((node, self.open[min(len(self.open), MAX_DEPTH) - 1]))
        self._add(node)
        if tag not in VOID:
            self.places[tag].append(len(self.open))
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag not in VOID:
            self._close({tag}, frozenset() if tag in BLOCKS else BLOCKS)

    def handle_data(self, data):
        if not self._in_deep_unread():
            self._add(data)


def parsed(html: str | None) -> Node:
    builder = _TreeBuilder()
    builder.feed(_CUT_TAG.sub("", html or ""))
    builder.close()
    _settle(builder.made)
    return builder.root


def template_key(html: str | None) -> int:
    """A hash of the page's tree of containers, with equal ones inside the same parent taken once.

    Only tags are read, which is much faster than building the tree.
    """
    open_tags, found = [("", 0)], set()
    for end, tag, attributes in _CONTAINER_TAG.findall(html or ""):
        tag = tag.lower()
        if end:
            at = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == tag), None)
            if at:
                del open_tags[at:]
            continue
        names = _NUMBER.sub("0", " ".join(x.strip("\"'") for x in _ID_OR_CLASS.findall(attributes)))
        path = zlib.crc32(f"/{tag} {names}".encode("utf-8", "replace"), open_tags[-1][1])
        found.add(path)
        if len(open_tags) < MAX_DEPTH:
            open_tags.append((tag, path))
    return zlib.crc32(repr(sorted(found)).encode()) << 16 | len(found) & 0xFFFF


def blocks(node: Node) -> list[str]:
    """The reading text inside a node: one string for each block, white space as single spaces."""
    found, line = [], []

    def end() -> None:
        text = _SPACE.sub(" ", "".join(line)).strip()
        if text:
            found.append(text)
        line.clear()

    steps: list[Node | str | None] = [None, *reversed(node.parts)]
    while steps:
        part = steps.pop()
        if part is None:
            end()
        elif isinstance(part, str):
            line.append(part)
        elif part.tag == "br":
            line.append(" ")
        elif not part.unread:
            block = part.tag in BLOCKS
            if block:
                end()
                steps.append(None)
            steps.extend(reversed(part.parts))
    return found


@dataclass
class Shape:
    """A node reduced to what alignment compares: its label, its own text, and its children,
    with children of one label taken together."""

    label: str
    text: str
    children: list[Shape]

    @property
    def size(self) -> int:
        return len(self.text) + sum(x.size for x in self.children)


def shape(nodes: list[Node]) -> Shape:
    """The shape of nodes that have the same label."""
    groups: dict[str, list[Node]] = {}
    for node in nodes:
        for child in node.nodes():
            if not child.unread:
                groups.setdefault(child.label, []).append(child)
    text = " ".join(x.strip() for node in nodes for x in node.parts if isinstance(x, str) and x.strip())
    return Shape(nodes[0].label, text, [shape(x) for x in groups.values()])


def aligned(one: Shape, other: Shape) -> tuple[int, list[tuple[Shape, Shape]]]:
    """Simple tree matching: the most pairs of nodes with equal labels that keep order and parents."""
    if one.label != other.label:
        return 0, []
    rows, columns = len(one.children), len(other.children)
    best: list[list[tuple[int, list]]] = [[(0, [])] * (columns + 1) for _ in range(rows + 1)]
    for i in range(1, rows + 1):
        for j in range(1, columns + 1):
            size, pairs = aligned(one.children[i - 1], other.children[j - 1])
            before = best[i - 1][j - 1]
            both = (before[0] + size, before[1] + pairs) if size else (0, [])
            best[i][j] = max(best[i - 1][j], best[i][j - 1], both, key=lambda x: x[0])
    size, pairs = best[rows][columns]
    return size + 1, [(one, other), *pairs]


def _content_path(node: Shape, varying: set[int]) -> list[str]:
    """Labels down to the deepest node that holds all the varying text."""

    def varies(x: Shape) -> bool:
        return id(x) in varying or any(map(varies, x.children))

    path = []
    while id(node) not in varying:
        inner = [x for x in node.children if varies(x)]
        if len(inner) != 1 or inner[0].label.split(" ")[0] not in CONTAINERS:
            break
        node = inner[0]
        path.append(node.label)
    return path


def _pieces(node: Node, label: str) -> list[Node]:
    """A node's parts in order: those with the label, and what stands between them in nodes without one."""
    found = [Node("")]
    for part in node.parts:
        if isinstance(part, Node) and part.label == label and not part.unread:
            found += [part, Node("")]
        else:
            found[-1].parts.append(part)
    return found


def wrapper(pages: list[str]) -> list[list[str]]:
    """The way to the content node of pages filled into one template.

    Every step is a label, followed by the template's texts beside the nodes that have it.
    """
    trees = [parsed(html) for html in dict.fromkeys(pages)]
    shapes = [shape([tree]) for tree in trees]
    first = shapes[0]
    varying: set[int] = set()
    for other in shapes[1:]:
        pairs = aligned(first, other)[1]
        met = {id(x) for pair in pairs for x in pair}
        for mine, theirs in pairs:
            # What only one of the pages has varies too.
            if mine.text != theirs.text or any(x.size for x in (*mine.children, *theirs.children) if id(x) not in met):
                varying.add(id(mine))
    if not varying:  # a single page, or pages that differ in nothing that is read
        steps = [first]
        while steps:
            at = steps.pop()
            if at.text:
                varying.add(id(at))
            steps += at.children
    way, nodes = [], [trees[0]]
    for label in _content_path(first, varying) if varying else []:
        pieces = [x for node in nodes for x in _pieces(node, label)]
        way.append([label, *dict.fromkeys(text for x in pieces if x.label != label for text in blocks(x))])
        nodes = [x for x in pieces if x.label == label]
    return way


def _content(node: Node, way: list[list[str]]) -> list[str]:
    """The blocks inside a node, without the template's texts beside the way."""
    if not way:
        return blocks(node)
    label, *template = way[0]
    found = []
    for piece in _pieces(node, label):
        found += _content(piece, way[1:]) if piece.label == label else [x for x in blocks(piece) if x not in template]
    return found


def main_text(html: str | None, way: list[list[str]]) -> str:
    """The text of a page without its template's, or all its reading text if that leaves none."""
    root = parsed(html)
    return "\n".join(_content(root, way) or blocks(root))


def _sampled(pages: DataFrame, *keys: str) -> DataFrame:
    """(keys, sample): up to `SAMPLE_PAGES` different pages for the keys, and two at least where there are two.

    Pages are dealt by hash into piles, and those with the least and greatest hash of a
    pile are taken. Every task reduces its rows first, so keys with very many pages send few.
    """
    ranked = pages.select(*keys, "html", F.xxhash64("html").alias("hash"))
    piles = ranked.groupBy(*keys, F.pmod("hash", F.lit(SAMPLE_PAGES // 2)).alias("pile"))
    ends = piles.agg(F.array(F.min_by("html", "hash"), F.max_by("html", "hash")).alias("ends"))
    return ends.groupBy(*keys).agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("ends")))).alias("sample"))


def extract_text(pages: DataFrame) -> DataFrame:
    """Extract the main text of every page (page_id, url, html).

    Returns page_id, url, text (blocks joined by line feeds; empty if there is none, or
    the html is null) and n_chars. Pages without a host count as one host's. A wrapper is
    learned for every template of a host; a page that is alone in its template has the
    wrapper of all the host's templates.
    """
    workspace = Workspace(pages.sparkSession, "page-text")

    @F.pandas_udf("long")
    def template(html: pd.Series) -> pd.Series:
        return pd.Series([template_key(x) for x in html], dtype="int64")

    @F.pandas_udf("array<array<string>>")
    def learn(samples: pd.Series) -> pd.Series:
        return pd.Series([wrapper(list(sample)) for sample in samples])

    @F.pandas_udf("string")
    def extract(html: pd.Series, way: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, [] if w is None else list(w)) for h, w in zip(html, way)], dtype=object)

    host = host_and_path(F.col("url"))[0].alias("host")
    rows = pages.where("page_id is not null").select("page_id", "url", "html", host, template("html").alias("template"))
    samples = stored(_sampled(rows.where("html is not null"), "host", "template"), workspace, "samples")
    alone = F.size("sample") == 1
    shared = samples.where(~alone).select("host", "template", learn("sample").alias("way"))
    of_host = _sampled(samples.select("host", F.explode("sample").alias("html")), "host").select("host", learn("sample").alias("way"))
    others = samples.where(alone).select("host", "template").join(of_host, "host")
    wrappers = stored(shared.unionByName(others), workspace, "wrappers")
    text = extract("html", "way").alias("text")
    found = rows.join(wrappers, ["host", "template"], "left").select("page_id", "url", text)
    return found.withColumn("n_chars", F.length("text").cast("long"))
