"""Documents whose sets of word shingles overlap: an exact Jaccard join by adaptive prefixes.

Each document is the set of its distinct five-word shingles. Two sets of sizes m and n with
Jaccard similarity t or more must share a token among the first ``n - ceil(t n) + 1`` of
each, when all sets are sorted by one global order; and ``k`` tokens when both prefixes are
``k - 1`` longer. Every document gets the length that makes its estimated cost least: long
prefixes for those with frequent tokens, which must then share more tokens with a partner
before the sets are compared.

What keeps the work near-linear, without leaving any link out:

* equal sets are one node from the start;
* the order puts rare tokens first (frequency by hash bucket, a table of fixed size);
* a first pass compares each node with one hub only, the node where its prefix tokens come
  earliest, which joins most of a large family of copies;
* the number of prefix tokens that a node shares with anyone bounds its overlap with any
  partner, so most nodes are out before pairs are formed;
* the second pass forms pairs between different groups only, and refuses those whose sets surely
  differ too much: each set has 512 bits that say which hash ranges hold an odd number of its
  tokens, and two sets differ in at least as many tokens as bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmetrics.llm.staging import Staged, connected_groups
from starmetrics.llm.textscan import blocks, find_words, mix, windows
from starmetrics.sources.tables import read_table

BUCKETS = 1 << 20           # entries of the frequency table: 4 MB, whatever the corpus holds
EXTRA_MATCHES = (1, 2, 3, 4, 6, 8)
PARITY_LONGS = 8


def _shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for block in blocks(column):
        words = find_words(block)
        every = windows(words.hash, size)
        ends = np.cumsum(words.counts)
        for end, count in zip(ends.tolist(), words.counts.tolist()):
            if count >= size:
                yield np.unique(every[end - count:end - size + 1])
            elif count:
                yield windows(words.hash[end - count:end], count)
            else:
                yield np.empty(0, np.uint64)


def _node(s: np.ndarray) -> int | None:
    """A 64-bit name of a set, by its members."""
    return int(mix(mix(s).sum(keepdims=True) + np.uint64(len(s))).view(np.int64)[0]) if len(s) else None


def _parity(s: np.ndarray) -> np.ndarray:
    """For each of equal ranges of hashes, a bit that says whether it holds an odd number of members."""
    shift = np.uint64(64 - (64 * PARITY_LONGS).bit_length() + 1)
    return np.packbits(np.bincount((s >> shift).astype(np.int64), minlength=64 * PARITY_LONGS) % 2 == 1).view(np.int64)


def _bucket_counts(docs: DataFrame, text: str, size: int) -> np.ndarray:
    """How many shingles of the corpus fall into each hash bucket."""
    parts = 64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for block in blocks(batch.column(0)):
                every = windows(find_words(block).hash, size)
                total += np.bincount((every % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
        yield pa.record_batch([pa.array(range(parts), pa.int32()),
                               pa.array([x.astype(np.uint32).tobytes() for x in np.split(total, parts)], pa.binary())],
                              ["part", "counts"])

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS // parts, np.int64)
        for batch in batches:
            for x in batch.column(1):
                total += np.frombuffer(x.as_buffer(), np.uint32)
        yield pa.record_batch([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()], pa.binary())],
                              ["part", "counts"])

    rows = (docs.select(text).mapInArrow(count, "part int, counts binary")
            .groupBy("part").applyInArrow(add, "part int, counts binary").collect())
    return np.concatenate([np.frombuffer(r.counts, np.int64) for r in sorted(rows, key=lambda r: r.part)]
                          or [np.zeros(BUCKETS, np.int64)])


def _matches(cost: np.ndarray, base: int, n: int, percent: int) -> int:
    """How many tokens a partner must share, from the estimated candidates of each token.

    Each further token brings its own candidates, while fewer of all candidates remain to be
    compared. Partners of about equal size meet in ``even`` tokens, which are counted here.
    """
    total = np.cumsum(cost)
    even = n - -(-2 * percent * n // (100 + percent)) + 1
    if not total[even - 1]:
        return 1
    options = [k for k in EXTRA_MATCHES if base + k - 1 <= n] or [1]
    return min(options, key=lambda k: total[even + k - 2] * (1 + 4 / k))


def _prefixes(docs: DataFrame, doc_id: str, text: str, size: int, percent: int) -> DataFrame:
    """Per document: node (a hash of its whole set), set size, tokens to share, prefix and parity bits."""
    counts = _bucket_counts(docs, text, size)
    usual = counts.mean() + 3 * np.sqrt(counts.mean())
    shared = docs.sparkSession.sparkContext.broadcast(np.maximum(counts - usual, 0).astype(np.float32))

    def prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        excess = shared.value
        for batch in batches:
            nodes, sizes, matches, prefixes, parities = [], [], [], [], []
            for s in _shingle_sets(batch.column(1), size):
                n = len(s)
                nodes.append(_node(s))
                sizes.append(n)
                parities.append(_parity(s))
                if not n:
                    matches.append(0)
                    prefixes.append(b"")
                    continue
                cost = excess[(s % np.uint64(BUCKETS)).astype(np.int64)]
                order = np.argsort(cost, kind="stable")
                base = n - -(-percent * n // 100) + 1
                k = _matches(cost[order], base, n, percent)
                matches.append(k)
                prefixes.append(s[order[:base + k - 1]].tobytes())
            yield pa.record_batch([batch.column(0), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
                                   pa.array(matches, pa.int32()), pa.array(prefixes, pa.binary()),
                                   pa.array(parities, pa.list_(pa.int64()))],
                                  ["doc_id", "node", "n", "k", "prefix", "parity"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), text).mapInArrow(
        prefix, "doc_id long, node long, n long, k int, prefix binary, parity array<long>")


def _postings(nodes: DataFrame, extra: str = "") -> DataFrame:
    """A row for each node and token of its prefix, with the token's place."""
    names = [c for c in nodes.columns if c != "prefix"]

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                lists = [np.frombuffer(x.as_buffer(), np.int64) for x in part.column("prefix")]
                rows = pa.array(np.repeat(np.arange(len(lists)), [len(x) for x in lists]))
                place = np.concatenate([np.arange(len(x), dtype=np.int32) for x in lists])
                yield pa.record_batch([pa.array(np.concatenate(lists)), pa.array(place),
                                       *(part.column(c).take(rows) for c in names)], ["token", "place", *names])

    kinds = dict(nodes.dtypes)
    return nodes.mapInArrow(spread, ", ".join(["token long", "place int", *(f"{c} {kinds[c]}" for c in names)]))


def _linked(docs: DataFrame, ids: DataFrame, pairs: DataFrame, doc_id: str, text: str, size: int,
            percent: int) -> DataFrame:
    """Those of the node pairs ``(a, b)`` whose whole sets are similar enough.

    ``ids`` names one document of each node; only documents of the pairs are made into sets.
    """
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found = list(_shingle_sets(part.column(1), size))
                # Another document may have the same id: only the text that made the node counts.
                same = [_node(s) == node for s, node in zip(found, part.column(0).to_pylist())]
                yield pa.record_batch([part.column(0), pa.array([s.tobytes() for s in found], pa.binary())],
                                      ["node", "tokens"]).filter(pa.array(same, pa.bool_()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                both = np.concatenate([np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y)])
                both.sort(kind="stable")
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(ids, "node")
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    tokens = texts.join(wanted, "doc_id").select("node", "text").mapInArrow(sets, "node long, tokens binary")
    return (pairs.join(tokens.toDF("b", "tokens_b"), "b").join(tokens.toDF("a", "tokens_a"), "a")
            .select("a", "b", "tokens_a", "tokens_b").mapInArrow(compare, "a long, b long").distinct())


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5,
                          percent: int = 80) -> DataFrame:
    """Groups of documents connected by links, a link being a Jaccard similarity of at least
    ``percent`` / 100 between two sets of distinct ``size``-word shingles.

    Words are what white space (space, tab to carriage return) separates, with A-Z in lower
    case. A text of fewer words is one shingle. Returns one row per input row: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest doc_id of the group), ``set_id`` (a hash
    of the set, the same for equal sets; null when empty). Null and blank texts have an empty
    set and are linked with nothing. Rows without a doc_id are returned with null groups and
    link nothing. Repeated rows stay, with equal results; other columns play no part.
    """
    staged = Staged(docs.sparkSession, "near-duplicates")
    rows = staged.save(_prefixes(docs, doc_id, text, size, percent), "rows")
    known = rows.where("doc_id is not null and node is not null")
    ids = known.groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    # One row of a node gives the prefix; equal rows of one doc_id fall together by first().
    nodes = staged.save(
        known.join(ids, ["node", "doc_id"]).groupBy("node", "n", "k", "prefix").count().drop("count"), "nodes")

    # How many prefix tokens each node shares with anyone, and through which hubs: the node where a
    # token comes earliest. A prefix ends ``rest`` tokens before its set does. Where the earlier of
    # two prefixes ends, only that set's rest can still be common, so partners must share at least
    # ``needed`` tokens within their prefixes.
    needed = (f"greatest(least(k, {{0}}k), ({percent} * (n + {{0}}n) + {99 + percent}) div {100 + percent}"
              f" - greatest(({percent} * n + 99) div 100 - k, ({percent} * {{0}}n + 99) div 100 - {{0}}k))")
    token = Window.partitionBy("token")
    hubs = staged.save(
        _postings(nodes)
        .select("node", "n", "k", F.count("*").over(token).alias("holders"), F.min("k").over(token).alias("least_k"),
                F.min(F.struct("place", "n", "node", "k")).over(token).alias("hub"))
        .where("holders > 1")
        .groupBy("node", "n", "k", F.col("hub.node").alias("hub"), F.col("hub.n").alias("hub_n"),
                 F.col("hub.k").alias("hub_k"))
        .agg(F.count("*").alias("common"), F.min("least_k").alias("least_k")), "hubs")
    shared = hubs.groupBy("node").agg(F.sum("common").alias("shared"), F.min("least_k").alias("least_k"))
    best = (hubs.join(shared, "node")
            .where(f"node <> hub and shared >= {needed.format('hub_')}")
            .where(f"100 * least(n, hub_n) >= {percent} * greatest(n, hub_n)")
            .groupBy("node").agg(F.max_by("hub", F.struct("common", "hub")).alias("hub")))
    tries = staged.save(best.select(F.col("node").alias("a"), F.col("hub").alias("b")), "hub-pairs")
    first = staged.save(_linked(docs, ids, tries, doc_id, text, size, percent), "hub-links")
    groups = connected_groups(staged, first, "hub-groups")

    # The rest: partners in different groups that share enough. A partner may ask for fewer common
    # tokens than the node itself, so the least that any holder of its tokens asks for decides.
    postings = (_postings(nodes.join(shared.where("shared >= least_k").drop("least_k"), "node")
                          .join(groups, "node", "left").withColumn("root", F.coalesce("root", "node")))
                .withColumn("mixed", F.min("root").over(token) != F.max("root").over(token))
                .where("mixed").drop("mixed"))
    parity = known.groupBy("node").agg(F.first("parity").alias("parity")).select(
        "node", *(F.col("parity")[i].alias(f"bits{i}") for i in range(PARITY_LONGS)))
    postings = staged.save(postings.join(parity, "node"), "postings").repartition("token")    # both sides share it
    other = postings.toDF(*(c if c == "token" else f"other_{c}" for c in postings.columns))
    # The first k common tokens of partners come early in both: what follows a later token is too
    # little for the overlap they need.
    overlap = f"({percent} * (n + other_n) + {99 + percent}) div {100 + percent}"
    early = f"place < n - {overlap} + least(k, other_k) and other_place < other_n - {overlap} + least(k, other_k)"
    differing = " + ".join(f"bit_count(bits{i} ^ other_bits{i})" for i in range(PARITY_LONGS))
    pairs = (postings.join(other, "token")
             .where("root <> other_root and (n < other_n or n = other_n and node < other_node)")
             .where(f"100 * n >= {percent} * other_n")
             .where(f"least(shared, other_shared) >= {needed.format('other_')}")
             .where(early)
             .where(f"{differing} <= n + other_n - 2 * ({overlap})")
             .groupBy(F.col("node").alias("a"), F.col("other_node").alias("b"), F.least("k", "other_k").alias("k"))
             .agg(F.count("*").alias("common")).where("common >= k").select("a", "b"))
    pairs = staged.save(pairs, "pairs")
    links = first.union(_linked(docs, ids, pairs, doc_id, text, size, percent))
    groups = connected_groups(staged, links, "groups")

    node_groups = ids.join(groups, "node", "left").select("node", "doc_id", F.coalesce("root", "node").alias("root"))
    smallest = node_groups.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = node_groups.join(smallest, "root").select("node", "component_id")
    return (rows.join(named, "node", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
                    F.col("node").alias("set_id")))


def keep_one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the smallest id, and with
    unchanged columns. Of repeated rows one stays. Texts without words, and rows without an id,
    are in no group and all stay."""
    groups = near_duplicate_groups(docs, doc_id, text)
    kept = (groups.where("doc_id = component_id and set_id is not null").groupBy("component_id")
            .agg(F.min("set_id").alias("set_id")))
    columns = [F.col(f"`{c}`") for c in docs.columns]
    place = docs.columns.index(text)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [_node(s) for s in _shingle_sets(batch.column(1).field(place), 5)]
            yield pa.record_batch([*batch.columns, pa.array(sets, pa.int64())], ["component_id", "doc", "set_id"])

    rows = docs.select(F.col(doc_id).cast("long").alias("component_id"), F.struct(*columns).alias("doc"))
    rows = rows.mapInArrow(name, f"component_id long, doc {rows.schema['doc'].dataType.simpleString()}, set_id long")
    single = rows.where("component_id is null or set_id is null").select("doc.*")
    # Only a repeated id can name several rows here; a first() of each keeps one of them.
    chosen = (rows.join(kept, ["component_id", "set_id"])
              .groupBy("component_id", "set_id").agg(F.first("doc").alias("doc")).select("doc.*"))
    return chosen.union(single)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
