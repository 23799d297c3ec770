"""Find and remove passages of benchmark items in training texts.

A passage is ten consecutive words of an item (or all words of a shorter one). Each batch of a
training partition gets an FM-index of its words, in which all passages are looked up exactly;
occurrences are located and merged into spans. Words that no benchmark passage has can't be
part of a match, so the index leaves them out, along with runs too short for any passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.llm.staging import Staged
from starmetrics.llm.textscan import BY_LETTER, blocks, find_words
from starmetrics.llm.word_index import WordIndex
from starmetrics.sources.tables import read_table

WINDOW = 10
PHRASE_BYTES = 16 << 20      # benchmark text that is sent to the executors at once


@dataclass
class Phrases:
    """Distinct passages: vocabulary by word hash, a row of symbols each, and their items."""

    vocabulary: np.ndarray
    symbols: np.ndarray
    lengths: np.ndarray
    item_of: np.ndarray      # pairs (passage, item), sorted by passage
    items: list[int | None]

    @classmethod
    def of(cls, rows: list[tuple[int | None, str | None]], window: int = WINDOW) -> Phrases:
        seen: dict[tuple[int, ...], int] = {}
        pairs = set()
        items = sorted({i for i, _ in rows if i is not None})
        number = {item: k for k, item in enumerate(items)}
        for block in blocks(pa.array([t for _, t in rows], pa.string())):
            words = find_words(block, BY_LETTER)
            ends = np.cumsum(words.counts)
            for k, (end, count) in enumerate(zip(ends.tolist(), words.counts.tolist())):
                own = words.hash[end - count:end].tolist()
                for start in range(max(1, count - window + 1) if count else 0):
                    passage = seen.setdefault(tuple(own[start:start + window]), len(seen))
                    pairs.add((passage, number.get(rows[block.first + k][0], -1)))
        vocabulary = np.unique(np.array([w for p in seen for w in p], np.uint64))
        lengths = np.array([len(p) for p in seen], np.int64)
        symbols = np.zeros((len(seen), window), np.int64)
        for row, p in zip(symbols, seen):
            row[:len(p)] = np.searchsorted(vocabulary, np.array(p, np.uint64)) + 1
        return cls(vocabulary, symbols, lengths, np.array(sorted(pairs), np.int64).reshape(-1, 2), items)


@dataclass
class Hits:
    """What a batch of texts holds: words and hit words per text, items, and spans of bytes."""

    n_words: np.ndarray
    n_hit: np.ndarray
    items: list[list[int]]
    spans: list[list[tuple[int, int]]]


def find_passages(column: pa.Array, phrases: Phrases) -> Hits:
    """Look all passages up in an index of the whole batch."""
    n = len(column)
    counts = np.zeros(n, np.int64)
    runs, shortest = [], int(phrases.lengths.min(initial=WINDOW))
    likely = np.zeros(1 << 16, bool)
    likely[(phrases.vocabulary & np.uint64(0xFFFF)).astype(np.int64)] = True
    for block in blocks(column):
        words = find_words(block, BY_LETTER)
        counts[block.first:block.first + block.n] = words.counts
        at = np.flatnonzero(likely[(words.hash & np.uint64(0xFFFF)).astype(np.int64)])
        symbol = np.searchsorted(phrases.vocabulary, words.hash[at])
        known = phrases.vocabulary[np.minimum(symbol, len(phrases.vocabulary) - 1)] == words.hash[at] \
            if len(phrases.vocabulary) else np.zeros(len(at), bool)
        at, symbol = at[known], symbol[known] + 1
        if not len(at):
            continue
        text = words.doc[at]
        new = np.concatenate([[True], (np.diff(at) != 1) | (np.diff(text) != 0)])
        run = np.cumsum(new) - 1
        long = np.bincount(run)[run] >= shortest
        at, symbol, text, run = at[long], symbol[long], text[long], run[long]
        if len(at):
            new = np.concatenate([[True], np.diff(run) != 0])
            origin = block.starts[text]
            runs.append((new, symbol, text + block.first, words.start[at] - origin, words.end[at] - origin))
    hits = Hits(counts, np.zeros(n, np.int64), [[] for _ in range(n)], [[] for _ in range(n)])
    if not runs:
        return hits
    new, symbol, text, start, end = (np.concatenate(x) for x in zip(*runs))
    place = np.arange(len(symbol)) + np.cumsum(new)     # a separator before each run
    sequence = np.zeros(int(place[-1]) + 2, np.int64)
    sequence[place] = symbol
    word_at = np.zeros(len(sequence), np.int64)
    word_at[place] = np.arange(len(symbol))

    index = WordIndex(sequence, len(phrases.vocabulary))
    low, high = index.search(phrases.symbols, phrases.lengths)
    size = high - low
    passage = np.repeat(np.arange(len(size)), size)
    rows = np.arange(len(passage)) - np.repeat(np.cumsum(size) - size, size) + low[passage]
    found = word_at[index.locate(rows)]

    cover = np.zeros(len(symbol) + 1, np.int64)
    np.add.at(cover, found, 1)
    np.add.at(cover, found + phrases.lengths[passage], -1)
    hit = np.cumsum(cover[:-1]) > 0
    hits.n_hit += np.bincount(text[hit], minlength=n)
    at = np.flatnonzero(hit)
    if len(at):
        first = np.concatenate([[True], (np.diff(at) != 1) | new[at[1:]]])
        last = np.concatenate([first[1:], [True]])
        for t, a, b in zip(text[at[first]].tolist(), start[at[first]].tolist(), end[at[last]].tolist()):
            hits.spans[t].append((a, b))
    own = np.unique(text[found] * len(size) + passage)
    edges = np.searchsorted(phrases.item_of[:, 0], np.arange(len(size) + 1))
    for t, p in zip((own // len(size)).tolist(), (own % len(size)).tolist()):
        hits.items[t].extend(phrases.item_of[edges[p]:edges[p + 1], 1].tolist())
    hits.items = [sorted({phrases.items[i] for i in x if i >= 0}) for x in hits.items]
    return hits


def _parts(benchmark: DataFrame, item_id: str, text: str) -> Iterator[DataFrame]:
    """The benchmark in parts of bounded size; one part unless it is unusually large."""
    items = benchmark.select(F.col(item_id).cast("long"), F.col(text)).toDF("item", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = size // PHRASE_BYTES + 1
    for part in range(count):
        yield items.where(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == part)


def _merge(a: list[tuple[int, int]], b: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, stop in sorted([*a, *b]):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged


def _cut(text: str | None, spans: list[tuple[int, int]]) -> str | None:
    if not spans:
        return text
    data, kept, at = text.encode(), [], 0
    for start, stop in spans:
        kept.append(data[at:start])
        at = stop
    return b"".join([*kept, data[at:]]).decode()


SPANS = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))


def contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                  cut: bool = False) -> DataFrame:
    """Which benchmark items each document holds passages of, and where.

    Returns one row per document: ``doc`` (its other columns), ``n_words``, ``n_hit`` (words
    inside passages), ``items`` (ids, ascending) and ``spans`` (merged, in bytes); with ``cut``
    also ``text`` without these spans. Null texts have no words. Repeated items count once; an
    item without an id marks words but isn't listed. A benchmark too large to send at once is
    searched for in parts, whose spans are merged.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    rows = docs.select(F.struct(*others).alias("doc"), F.col(text).alias("text"))
    doc = rows.schema["doc"].dataType.simpleString()
    found = (f"doc {doc}, n_words long, n_hit long, items array<long>, "
             "spans array<struct<start: int, stop: int>>")
    parts, staged = list(_parts(benchmark, item_id, text="text")), Staged(docs.sparkSession, "passages")
    for k, part in enumerate(parts):
        sent = docs.sparkSession.sparkContext.broadcast(Phrases.of([tuple(r) for r in part.collect()]))
        last = k == len(parts) - 1

        def search(batches: Iterator[pa.RecordBatch], sent=sent, last=last) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column("text")
                hits = find_passages(texts, sent.value)
                if "spans" in batch.schema.names:     # of earlier parts of the benchmark
                    earlier = zip(batch.column("spans").to_pylist(), batch.column("items").to_pylist())
                    for i, (spans, items) in enumerate(earlier):
                        hits.items[i] = sorted({*hits.items[i], *items})
                        if spans:
                            hits.spans[i] = _merge(hits.spans[i], [(s["start"], s["stop"]) for s in spans])
                            data = texts[i].as_buffer().to_pybytes()
                            inside = pa.array([data[a:b] for a, b in hits.spans[i]], pa.binary()).cast(pa.string())
                            hits.n_hit[i] = sum(int(find_words(x, BY_LETTER).counts.sum()) for x in blocks(inside))
                columns = {"doc": batch.column("doc"), "n_words": pa.array(hits.n_words), "n_hit": pa.array(hits.n_hit),
                           "items": pa.array(hits.items, pa.list_(pa.int64())),
                           "spans": pa.array([[{"start": a, "stop": b} for a, b in x] for x in hits.spans], SPANS)}
                if not last:
                    columns["text"] = texts
                elif cut:
                    hit = [i for i, x in enumerate(hits.spans) if x]
                    if hit:
                        new = texts.to_pylist()
                        for i in hit:
                            new[i] = _cut(new[i], hits.spans[i])
                        texts = pa.array(new, texts.type)
                    columns["text"] = texts
                yield pa.record_batch(columns)

        rows = rows.mapInArrow(search, found + (", text string" if cut or not last else ""))
        if not last:
            rows = staged.save(rows, f"part-{k}")
    return rows


def remove_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with all benchmark passages cut out of the text; no row goes. A column
    ``n_chars``, if there is one, gets the new length of texts that changed."""
    clean = contamination(docs, benchmark, text, cut=True)
    columns = [F.col("text").alias(c) if c == text else F.col(f"doc.`{c}`") for c in docs.columns]
    if "n_chars" in docs.columns:
        length = F.when(F.col("n_hit") > 0, F.length("text")).otherwise(F.col("doc.n_chars"))
        columns[docs.columns.index("n_chars")] = length.cast(docs.schema["n_chars"].dataType).alias("n_chars")
    return clean.select(*columns)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit words and benchmark items of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort(F.col("items").cast("array<string>"))), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
