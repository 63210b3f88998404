"""Main text of web pages by wrapper induction.

Pages of one host share a template. A text that most of them have at the same place belongs
to it; what varies there is content. The places of such texts form one tree per host, with which
the element tree of each page is aligned by simple tree matching. Repeated siblings are one place,
whose texts are judged one by one. The text of a page is what the template doesn't
have, outside of elements that are page furniture by their tag, class or role.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.llm.common import store
from chalkline.llm.hosts import url_host

# Different pages that a text must be on to count as template, and their share of those with text at its place.
# Reports that fewer pages of a host carry are content, as are those of a host with few pages.
LEAST_PAGES, PLACE_SHARE = 5, 0.5
# Least share of all pages of the host. It bounds the host's tree, however many pages there are.
HOST_SHARE = 0.01
# Hosts whose trees a task holds.
HELD_HOSTS = 2000
# Elements below this level are part of the place above them.
DEEPEST = 100
# Stands for the page as a whole among its places, and for all texts of a place.
PAGE, ANY = "*", 0

FURNITURE = set("nav header footer aside form noscript template button select textarea svg iframe object dialog menu canvas "
                "audio video option datalist".split())
# Names that are as common for content, such as header or related, aren't here: what the host's pages share decides on those.
FURNITURE_NAMES = set("ad ads advert adverts advertisement banner sponsor sponsored promo cookie cookies consent gdpr "
                      "sidebar menu nav navbar navigation breadcrumb breadcrumbs footer masthead comment comments replies "
                      "disqus newsletter subscribe signup share sharing recommended popup modal toolbar pagination".split())
COMMENTS = {"comment", "comments"}
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
FURNITURE_ROLES = set("navigation banner contentinfo complementary search dialog alert form menu menubar toolbar".split())
MAIN = {"article", "main"}
BLOCKS = MAIN | FURNITURE | set(
    "html body div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr td th blockquote pre section figure "
    "figcaption address details summary fieldset center hgroup".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag ends these elements if they are open, not looking beyond the second set.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
}
_ATTRIBUTES = r"""(?:[^>"']++|"[^"]*"|'[^']*')*+"""
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|title)\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    rf"|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES}|[^>]*)>", re.S | re.I)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


@dataclass
class Node:
    """A place in an element tree. Siblings with the same label are one place."""

    label: str
    children: list[Node] = field(default_factory=list)
    digests: set[int] = field(default_factory=set)  # of the template's texts here


def _label(tag: str, attributes: str, main: bool) -> tuple[str, bool]:
    """Tag and class names of an element, and whether it is page furniture; ``main``: it is inside of the main element.

    Ids are often made from titles, so only a whole id counts, and in the main element only that of comments.
    There, class names too count only as a whole.
    """
    classes, ids, roles = [], set(), set()
    for m in _NAMES.finditer(attributes) if attributes else ():
        value = (m[2] or m[3] or m[4] or "").lower()
        if m[1].lower() == "role":
            roles.update(value.split())
        elif m[1].lower() == "id":
            ids.add(value.strip())
        else:
            classes += value.split()
    words = re.findall(r"[a-z]+", " ".join(classes))
    if tag in HEADINGS:
        ids = set()
    if tag in {"html", "body"}:
        named = False
    elif tag in MAIN:
        named = not COMMENTS.isdisjoint(ids.union(classes))
    else:
        named = not FURNITURE_NAMES.isdisjoint(classes if main else words) or not (COMMENTS if main else FURNITURE_NAMES).isdisjoint(ids)
    furniture = tag in FURNITURE and not (main and tag == "header") or bool(roles & FURNITURE_ROLES) or named
    return ".".join([tag, *words]), furniture


def read_page(source: str) -> tuple[Node, list[tuple[Node, str]]]:
    """Element tree of a page and its blocks of text in order, page furniture left out.

    Where the page has an article or main element, only text inside it counts.
    """
    root = Node("")
    # Open elements: tag, place, is furniture, is inside of the main element.
    stack = [("", root, False, False)]
    blocks: list[tuple[Node, str, bool]] = []
    parts: list[str] = []

    def end_block() -> None:
        if parts:
            if text := " ".join("".join(parts).split()):
                blocks.append((stack[-1][1], text, stack[-1][3]))
            parts.clear()

    opened: Counter[str] = Counter()

    def close(at: int) -> None:
        closed = [x[0] for x in stack[at:]]
        if not BLOCKS.isdisjoint(closed):
            end_block()
        opened.subtract(closed)
        del stack[at:]

    def find(tags: set[str], beyond: set[str]) -> int:
        if not any(opened[t] for t in tags):  # keeps the work in proportion to the page, however deep it is
            return 0
        for k in range(len(stack) - 1, 0, -1):
            if stack[k][0] in tags:
                return k
            if stack[k][0] in beyond:
                return 0
        return 0

    at = 0
    for m in [*_MARKUP.finditer(source), None]:
        piece = source[at:m.start() if m else len(source)]
        if piece and not stack[-1][2]:
            parts.append(html.unescape(piece) if "&" in piece else piece)
        if m is None:
            break
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if m[2]:
            if k := find({tag}, {"table"} if tag != "table" and tag in BLOCKS else set() if tag in BLOCKS else BLOCKS):
                close(k)
            continue
        if tag in EMPTY:
            if tag == "br":
                parts.append(" ")
            elif tag == "hr":
                end_block()
            continue
        if tag in BLOCKS:
            if tag in ENDS and (k := find(*ENDS[tag])):
                close(k)
            elif k := find({"p"}, {"table", "td", "th", "button", "object"}):
                close(k)
            end_block()
        _, place, furniture, main = stack[-1]
        label, own = _label(tag, m[4], main)
        if tag in BLOCKS and not furniture and not own and len(stack) <= DEEPEST:
            below = next((c for c in place.children if c.label == label), None)
            if below is None:
                place.children.append(below := Node(label))
            place = below
        opened[tag] += 1
        stack.append((tag, place, furniture or own, main or tag in MAIN))
    end_block()
    inside = any(b[2] for b in blocks)
    found = [(n, t) for n, t, main in blocks if main or not inside]
    return root, found


def match(a: Node, b: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Simple tree matching: the largest order-keeping match of two trees with equal roots, with its pairs of nodes."""
    if a.label != b.label:
        return 0, []
    size = [[(0, [])] * (len(b.children) + 1) for _ in range(len(a.children) + 1)]
    for i, x in enumerate(a.children, 1):
        for j, y in enumerate(b.children, 1):
            best = max(size[i - 1][j], size[i][j - 1], key=lambda s: s[0])
            if x.label == y.label:
                n, pairs = match(x, y)
                if size[i - 1][j - 1][0] + n > best[0]:
                    best = (size[i - 1][j - 1][0] + n, size[i - 1][j - 1][1] + pairs)
            size[i][j] = best
    n, pairs = size[-1][-1]
    return n + 1, [(a, b), *pairs]


def merge(into: Node, other: Node) -> None:
    """Align ``other`` with a host's tree and add what it has: texts of matched places are united, the rest inserted."""
    partner = {id(b): a for a, b in match(into, other)[1]}

    def add(b: Node) -> None:
        a = partner[id(b)]
        a.digests |= b.digests
        after = 0
        for c in b.children:
            if id(c) in partner:
                add(c)
                after = a.children.index(partner[id(c)]) + 1
            else:
                a.children.insert(after, c)
                after += 1

    add(other)


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def observe(source: str) -> tuple[int, list[tuple[str, int, float]]]:
    """Digest of a page's text, and its places: path, digest of each text there, and how far down the page it is.

    The first place is PAGE. Each place has the digest ANY as well. Text outside of all elements has an empty path.
    """
    root, blocks = read_page(source)
    paths = {id(root): ""}
    todo = [root]
    while todo:
        n = todo.pop()
        for c in n.children:
            paths[id(c)] = f"{paths[id(n)]}/{c.label}"
            todo.append(c)
    places: dict[tuple[str, int], float] = {(PAGE, ANY): 0.0}
    for k, (n, t) in enumerate(blocks):
        places.setdefault((paths[id(n)], ANY), k / len(blocks))
        places.setdefault((paths[id(n)], _digest(t)), k / len(blocks))
    return _digest("\n".join(t for _, t in blocks)), [(*place, at) for place, at in places.items()]


def _observe_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        seen = [observe(x) for x in batch.html]
        yield pd.DataFrame({"host": batch.host.tolist(), "page": pd.Series([p for p, _ in seen], dtype="int64"), "places": [
            [{"place": a, "digest": b, "at": c} for a, b, c in places] for _, places in seen]})


def host_wrappers(pages: DataFrame) -> DataFrame:
    """host and tree: the places and digests of the texts that belong to the template of each host, in order.

    Texts are counted per host and place in all tasks, and only those of the template are brought together.
    """
    seen = pages.where(F.col("html").isNotNull()).select(url_host(F.col("url")).alias("host"), "html")
    observed = seen.mapInPandas(_observe_pages, "host string, page long, places array<struct<place string, digest long, at double>>")
    texts = observed.dropDuplicates(["host", "page"]).select("host", F.inline("places"))
    texts = store(texts.groupBy("host", "place", "digest").agg(F.count("*").alias("n"), F.avg("at").alias("at")), "place-texts")
    frequent = texts.where((F.col("n") >= LEAST_PAGES) & (F.col("digest") != ANY))
    of_place = texts.where(F.col("digest") == ANY).select("host", "place", F.col("n").alias("of_place"))
    of_host = texts.where(F.col("place") == PAGE).select("host", F.col("n").alias("of_host"))
    template = frequent.join(of_host, "host").where(F.col("n") >= HOST_SHARE * F.col("of_host"))
    template = template.join(of_place, ["host", "place"]).where(F.col("n") > PLACE_SHARE * F.col("of_place"))
    return template.groupBy("host").agg(F.to_json(F.sort_array(F.collect_list(F.struct("at", "place", "digest")))).alias("tree"))


def wrapper_tree(template: str) -> Node:
    """The tree of a host's template."""
    root = Node("")
    for text in reversed(json.loads(template)):  # what is new goes before its siblings
        top = below = Node("")
        for label in text["place"].split("/")[1:]:
            below.children.append(child := Node(label))
            below = child
        below.digests.add(text["digest"])
        merge(root, top)
    return root


def main_text(source: str | None, wrapper: Node | None) -> str:
    """A page's content: the blocks whose text the host's template doesn't have at their place."""
    if not source:
        return ""
    root, blocks = read_page(source)
    template = {id(b): a.digests for a, b in match(wrapper, root)[1] if a.digests} if wrapper is not None else {}
    return "\n".join(t for n, t in blocks if id(n) not in template or _digest(t) not in template[id(n)])


def extract(pages: DataFrame) -> DataFrame:
    """Per row: page_id, url, text and n_chars.

    White space within a block becomes one space and blocks are joined by line breaks. A null or
    empty html gives an empty text. Pages without a host share one tree. Repeated pages count
    once when texts are compared. An empty table gives an empty one.
    """
    wrappers = store(host_wrappers(pages), "wrappers")
    rows = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host")).join(wrappers, "host", "left")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, Node] = {}
        for batch in batches:
            texts = []
            for source, tree in zip(batch.html, batch.tree, strict=True):
                if tree is not None and tree not in known:
                    if len(known) > HELD_HOSTS:
                        known.clear()
                    known[tree] = wrapper_tree(tree)
                texts.append(main_text(source, known.get(tree)))
            yield pd.DataFrame({"page_id": batch.page_id, "url": batch.url.tolist(), "text": texts})

    found = rows.select("page_id", "url", "html", "tree").mapInPandas(read, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every crawled page."""
    return extract(spark.read.parquet(f"{root.rstrip('/')}/pages.parquet"))
