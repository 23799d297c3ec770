"""Main text of web pages: page templates are induced by aligning the pages of each host.

A page is parsed into a small tree in which equal sibling elements share a node. The most
frequent tree of a host is its reference; the other trees of the host are matched to it by
simple tree matching, so that nodes of all its pages fall into common slots. A slot that holds
the same text on every page is template; slots that vary are content. Copies of one page count
once, as all their text is the same. Elements that say what they are (navigation, footers, forms,
adverts, comments) are left out from the start, and where a page marks its article, the text
outside it is too.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.llm.staging import Staged
from starmetrics.sources.tables import read_table

DEEPEST = 30            # levels of the tree; text further down counts to the last level
SAME_ON = 5             # different pages from which equal text makes a slot template

# Elements whose text stands apart from the text around them.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol optgroup option p pre
search section summary table tbody td tfoot th thead title tr ul""".split())
# Elements that are never part of an article's text.
ASIDE = frozenset("""nav aside footer form menu dialog head title script style noscript template iframe object
button select option textarea svg canvas audio video search""".split())
RAW = ("script", "style", "textarea", "title", "noscript", "iframe", "template", "svg")
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# An opening tag that ends an open element of the same kind.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Words in class, id or role that name a part outside the article.
PARTS = re.compile(r"""(?:class|id|role)\s*=\s*["']?[^"'>]*?(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|
cookies?|consent|notice|popup|modal|newsletter|subscribe|sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|
comments?|disqus|replies|related|recommended|share|sharing|social|login|signup|contentinfo|complementary|search
)(?![a-z])""".replace("\n", ""), re.I)
HEADER = re.compile(r"""(?:class|id|role)\s*=\s*["']?[^"'>]*?(?<![a-z])(?:header|masthead|topbar)(?![a-z])""", re.I)
# No try at a tag reads past the next "<", so broken markup costs no more than whole markup.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:"[^"<]*"|'[^'<]*'|[^<>])*+)>""", re.S)
_RAW_END = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?", re.I) for name in RAW}


def parse(page: str) -> tuple[list[tuple[int, str]], list[tuple[int, str, bool]]]:
    """The page's tree, as ``(parent, element)`` nodes, and its text blocks in page order, as
    ``(node, text, inside an article)``, without those parts that are never content."""
    nodes, known = [(-1, "")], {}
    blocks: list[tuple[int, str, bool]] = []
    # Open elements: name, node, left out, inside an article.
    stack = [("", 0, False, False)]
    text: list[str] = []

    def flush() -> None:
        if text:
            _, node, out, article = stack[-1]
            if not out:
                joined = " ".join(html.unescape("".join(text)).split())
                if joined:
                    blocks.append((node, joined, article))
            text.clear()

    at, end = 0, len(page)
    while at < end:
        tag = _TAG.search(page, at)
        if not tag:
            text.append(page[at:])
            break
        text.append(page[at:tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in _RAW_END and not tag[1]:
            stop = _RAW_END[name].search(page, at)
            at = stop.end() if stop else end
            if name in BLOCKS:
                flush()
            continue
        if name not in BLOCKS:
            if name == "br" or name == "img":
                text.append(" ")
            if name not in ASIDE:
                continue
        flush()
        if name in VOID:
            continue
        if tag[1]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == name:
                    del stack[k:]
                    break
                # A stray end tag doesn't close the article or the parts around it.
                if name == "p" or stack[k][0] in ("article", "main", "body"):
                    break
            continue
        while len(stack) > 1 and stack[-1][0] in CLOSES.get(name, ()) or stack[-1][0] == "p" and name in BLOCKS:
            stack.pop()
        _, parent, out, article = stack[-1]
        if len(stack) <= DEEPEST:
            node = known.get((parent, name))
            if node is None:
                node = known[parent, name] = len(nodes)
                nodes.append((parent, name))
        else:
            node = parent
        if not out:
            out = (name in ASIDE or name == "header" and not article or bool(tag[3]) and (
                bool(PARTS.search(tag[3])) or not article and bool(HEADER.search(tag[3]))))
            if name in ("article", "main", "body", "html"):
                out = False
        stack.append((name, node, out, article or name in ("article", "main")))
    flush()
    return nodes, blocks


def match_trees(a: list[tuple[int, str]], b: list[tuple[int, str]]) -> dict[int, int]:
    """Simple tree matching: the largest mapping of nodes of ``a`` to nodes of ``b`` that keeps
    names, parents and the order of siblings."""
    def children(nodes: list[tuple[int, str]]) -> list[list[int]]:
        out: list[list[int]] = [[] for _ in nodes]
        for i, (parent, _) in enumerate(nodes):
            if parent >= 0:
                out[parent].append(i)
        return out

    below_a, below_b = children(a), children(b)
    sizes: dict[tuple[int, int], tuple[int, list[tuple[int, int]]]] = {}

    def match(i: int, j: int) -> int:
        if a[i][1] != b[j][1]:
            return 0
        if (i, j) not in sizes:
            x, y = below_a[i], below_b[j]
            best = [[0] * (len(y) + 1) for _ in range(len(x) + 1)]
            for p in range(1, len(x) + 1):
                for q in range(1, len(y) + 1):
                    best[p][q] = max(best[p - 1][q], best[p][q - 1], best[p - 1][q - 1] + match(x[p - 1], y[q - 1]))
            pairs, p, q = [], len(x), len(y)
            while p and q:
                if best[p][q] == best[p - 1][q]:
                    p -= 1
                elif best[p][q] == best[p][q - 1]:
                    q -= 1
                else:
                    p, q = p - 1, q - 1
                    pairs.append((x[p], y[q]))
            sizes[i, j] = (1 + best[-1][-1], pairs)
        return sizes[i, j][0]

    match(0, 0)
    mapping, todo = {}, [(0, 0)] if a[0][1] == b[0][1] else []
    while todo:
        i, j = todo.pop()
        mapping[i] = j
        todo += sizes[i, j][1]
    return mapping


def _host(url: str | None) -> str:
    try:
        return (urlsplit(url or "").hostname or "").removeprefix("www.")
    except ValueError:
        return ""


def _shape(nodes: list[tuple[int, str]]) -> str:
    return ";".join(f"{parent}:{name}" for parent, name in nodes)


def _nodes(shape: str) -> list[tuple[int, str]]:
    return [(int(p), name) for p, _, name in (x.partition(":") for x in shape.split(";"))]


def main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """The article of every page as ``(page_id, url, text)``: blocks in page order, a line each,
    with white space inside a block as one space and character references decoded.

    Null and empty pages have an empty text. Pages without a valid address have no host to
    compare with, so their text is what the elements themselves tell. Repeated rows stay. A
    host with a large share of all pages is only counted, never gathered in one place.
    """
    staged = Staged(pages.sparkSession, "pages")
    types = dict(pages.dtypes)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks_type = pa.list_(pa.struct([("node", pa.int32()), ("text", pa.string())]))
        slots_type = pa.list_(pa.struct([("node", pa.int32()), ("hash", pa.int64())]))
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                part = batch.slice(low, 1000)
                hosts, shapes, texts, slots = [], [], [], []
                for address, source in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                    nodes, found = parse(source or "")
                    if any(article for _, _, article in found):
                        found = [x for x in found if x[2]]
                    by_node: dict[int, list[str]] = {}
                    for node, text, _ in found:
                        by_node.setdefault(node, []).append(text)
                    hosts.append(_host(address))
                    shapes.append(_shape(nodes))
                    texts.append([{"node": n, "text": t} for n, t, _ in found])
                    slots.append([{"node": n, "hash": xxhash.xxh64_intdigest("\n".join(t)) - (1 << 63)}
                                  for n, t in by_node.items()])
                yield pa.record_batch([part.column(0), part.column(1), pa.array(hosts, pa.string()),
                                       pa.array(shapes, pa.string()), pa.array(texts, blocks_type),
                                       pa.array(slots, slots_type)],
                                      ["page_id", "url", "host", "shape", "blocks", "slots"])

    parsed = staged.save(
        pages.select(F.col(page_id), F.col(url), F.col(page)).mapInArrow(
            read, f"page_id {types[page_id]}, url string, host string, shape string, "
                  "blocks array<struct<node: int, text: string>>, slots array<struct<node: int, hash: bigint>>"),
        "parsed")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = []
            for shape, reference in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                nodes = _nodes(shape)
                mapping = match_trees(nodes, _nodes(reference))
                # A node without a counterpart is a slot of its own, named by its path.
                paths: list[str] = []
                for i, (parent, name) in enumerate(nodes):
                    own = str(mapping[i]) if i in mapping else f"{paths[parent] if parent >= 0 else ''}/{name}"
                    paths.append(own)
                slots.append(paths)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(slots, pa.list_(pa.string()))],
                                  ["host", "shape", "slot_of"])

    shapes = parsed.where("host <> ''").groupBy("host", "shape").count()
    references = shapes.groupBy("host").agg(F.max_by("shape", F.struct("count", "shape")).alias("reference"))
    aligned = staged.save(shapes.join(references, "host").select("host", "shape", "reference").mapInArrow(
        align, "host string, shape string, slot_of array<string>"), "aligned")
    # One page of those with equal text: copies of an article don't make its text a template.
    different = (parsed.where("host <> ''")
                 .groupBy("host", F.expr("xxhash64(transform(slots, s -> s.hash))").alias("content"))
                 .agg(F.min(F.struct("shape", "slots")).alias("page")))
    constant = (different.select("host", "page.shape", F.explode("page.slots").alias("s"))
                .groupBy("host", "shape", "s.node")
                .agg(F.count("*").alias("pages"), F.min("s.hash").alias("low"), F.max("s.hash").alias("high"))
                .join(aligned, ["host", "shape"])
                .groupBy("host", F.expr("slot_of[node]").alias("slot"))
                .agg(F.sum("pages").alias("pages"), F.min("low").alias("low"), F.max("high").alias("high"))
                .where(f"pages >= {SAME_ON} and low = high")
                .groupBy("host").agg(F.collect_set("slot").alias("constant")))
    # Written first, so that its size is known: a small template goes to the pages, which then stay put.
    template = staged.save(aligned.join(constant, "host").select(
        "host", "shape", F.expr("filter(sequence(0, size(slot_of) - 1), i -> array_contains(constant, slot_of[i]))")
        .alias("template")), "template")
    kept = "filter(blocks, b -> template is null or not array_contains(template, b.node))"
    return parsed.join(template, ["host", "shape"], "left").select(
        "page_id", "url", F.expr(f"array_join(transform({kept}, b -> b.text), '\\n')").alias("text"))


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return main_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
