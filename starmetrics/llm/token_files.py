"""Token ids of a corpus as ORC files, in ascending order of document ids.

ORC packs runs of integers tightly, cuts files into stripes that tasks read in parallel, and
keeps row indexes and Bloom filters on the document id, so that a reader after a few documents
skips nearly all stripes.

Byte-level encoding never joins characters across a single space between words. So distinct
words are encoded once, and the documents put together from them, which gives the same ids as
encoding each document whole.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmetrics.llm.staging import Staged
from starmetrics.llm.textscan import SPACE_BYTES, Block, blocks, running_sum, span_hashes
from starmetrics.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SLICE_BYTES = 3 << 20
MOST_IDS = 12_000_000    # of the words that a worker remembers, before it starts anew
ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(16 << 20),
    "compression": "zstd",
}
_SPACE = np.zeros(256, bool)
_SPACE[list(SPACE_BYTES)] = True


@dataclass
class WordTable:
    """The ids of words that this Python worker has met, by hash. It outlives tasks, so a word is
    encoded again only after the table was full and started anew."""

    tokenizer: Tokenizer
    id_bytes: np.ndarray        # how many bytes each id stands for (byte-level: one character a byte)
    special: list[bytes]        # texts that the tokenizer takes for one id, whatever is around them
    hashes: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))      # ascending
    starts: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    counts: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.empty(0, np.int32))

    @classmethod
    @lru_cache(maxsize=2)
    def of(cls, path: str) -> "WordTable":
        os.environ["TOKENIZERS_PARALLELISM"] = "false"      # one core a task
        tokenizer = Tokenizer.from_file(path)
        size = np.zeros(tokenizer.get_vocab_size(), np.int64)
        for piece, i in tokenizer.get_vocab().items():
            size[i] = len(piece)
        return cls(tokenizer, size, [t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()])

    def _encode(self, raw: bytes, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
        """Ids of the words in some order, that order, and how many each word has."""
        # Words with a space in front can stand in a row: encode many at once, cut the ids by bytes.
        plain = (end - begin > 1) & (data[begin] == 0x20) & ~_SPACE[data[end - 1]]
        plain[plain] = ~_SPACE[data[begin[plain] + 1]]
        if any(s in raw for s in self.special):
            plain &= [not any(s in raw[a:b] for s in self.special) for a, b in zip(begin.tolist(), end.tolist())]
        counts, ids = np.zeros(len(begin), np.int64), []
        spaced, others = np.flatnonzero(plain), np.flatnonzero(~plain)
        for low in range(0, len(spaced), 2000):
            some = spaced[low:low + 2000]
            size = end[some] - begin[some]
            stops = np.cumsum(size)
            row = data[np.repeat(begin[some] - stops + size, size) + np.arange(stops[-1])].tobytes()
            encoded = np.array(self.tokenizer.encode(row.decode(), add_special_tokens=False).ids)
            counts[some] = np.diff(np.searchsorted(np.cumsum(self.id_bytes[encoded]), stops, "right"), prepend=0)
            ids.append(encoded)
        words = [raw[a:b].decode() for a, b in zip(begin[others].tolist(), end[others].tolist())]
        for i, encoded in zip(others, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            counts[i] = len(encoded.ids)
            ids.append(np.array(encoded.ids, np.int64))
        return np.concatenate([*ids, np.empty(0, np.int64)]).astype(np.int32), np.concatenate([spaced, others]), counts

    def find(self, hashes: np.ndarray, raw: bytes, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The place in the table of each of the distinct words of a block, given by hash, begin and end."""
        if len(self.ids) > MOST_IDS:
            self.hashes, self.starts, self.counts, self.ids = self.hashes[:0], self.starts[:0], self.counts[:0], self.ids[:0]
        at = np.minimum(np.searchsorted(self.hashes, hashes), max(len(self.hashes) - 1, 0))
        new = np.flatnonzero(self.hashes[at] != hashes) if len(self.hashes) else np.arange(len(hashes))
        if len(new):
            ids, order, counts = self._encode(raw, data, begin[new], end[new])
            starts = np.empty(len(new), np.int64)
            starts[order] = len(self.ids) + np.cumsum(counts[order]) - counts[order]
            place = np.searchsorted(self.hashes, hashes[new])      # both are ascending
            self.hashes, self.starts, self.counts = (np.insert(old, place, add) for old, add in (
                (self.hashes, hashes[new]), (self.starts, starts), (self.counts, counts)))
            self.ids = np.concatenate([self.ids, ids])
            at = np.searchsorted(self.hashes, hashes)
        return at


def encode_block(block: Block, path: str, end_id: int | None = END_ID) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the block's texts in a row, and how many each text has."""
    table, data = WordTable.of(path), block.data
    space = _SPACE[data]
    # A word starts at a space between two other characters, or where its text starts.
    cut = np.zeros(len(data), bool)
    cut[1:-1] = (data[1:-1] == 0x20) & ~space[:-2] & ~space[2:]
    texts = block.starts[:-1][np.diff(block.starts) > 0]
    inner = texts[texts > 0]
    cut[inner - 1] = False        # the space would end its text, not start a word
    cut[texts] = True
    begin = np.flatnonzero(cut)
    end = np.append(begin[1:], len(data))
    hashes, first, word = np.unique(span_hashes(running_sum(data), begin, end), return_index=True, return_inverse=True)
    at = table.find(hashes, data.tobytes(), data, begin[first], end[first])[word]

    size = table.counts[at]
    owner = np.searchsorted(block.starts, begin, "right") - 1
    extra = end_id is not None
    per_text = np.bincount(owner, size, minlength=block.n).astype(np.int64) + extra
    out = np.full(int(per_text.sum()), end_id or 0, np.int32)
    place = np.cumsum(size) - size + owner * extra
    run = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
    out[np.repeat(place, size) + run] = table.ids[np.repeat(table.starts[at], size) + run]
    return out, per_text


def write_token_files(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text",
                      tokenizer_file: str | None = None, end_id: int | None = END_ID) -> None:
    """Write ``(doc_id, part, place, ids)`` as ORC: ids of each document, with ``end_id`` last.

    Files hold ascending ranges of doc_ids (nulls first), each in order; ``part`` and ``place``
    give the order over all files. Null texts count as empty; repeated rows are all written.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = 0
        for batch in batches:
            for block in blocks(batch.column(2), SLICE_BYTES):
                ids, counts = encode_block(block, file, end_id)
                rows = batch.slice(block.first, block.n)
                yield pa.record_batch(
                    [rows.column(0), rows.column(1), pa.array(np.arange(place, place + block.n)),
                     pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)),
                                              pa.array(ids))], ["doc_id", "part", "place", "ids"])
                place += block.n

    # Equal ids stay in one part; the text settles their order.
    (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .select("doc_id", F.spark_partition_id().alias("part"), "text")
     .mapInArrow(encode, "doc_id long, part int, place long, ids array<int>")
     .write.options(**ORC_OPTIONS).orc(path))


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: where its ids start in the whole sequence, their count and crc32."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            offsets = ids.offsets.to_numpy()
            raw = memoryview(np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False), "<u4")).cast("B")
            crc = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            yield pa.record_batch([batch.column(0), batch.column(1), batch.column(2), pa.array(np.diff(offsets).astype(np.int64)),
                                   pa.array(crc, pa.int64())], ["doc_id", "part", "place", "n_tokens", "ids_crc32"])

    rows = spark.read.schema("doc_id long, part int, place long, ids array<int>").orc(path).mapInArrow(
        check, "doc_id long, part int, place long, n_tokens long, ids_crc32 long")
    rows = Staged(spark, "token-index").save(rows, "rows")
    # One number a file gives where each file starts; within a file a running sum does.
    files = rows.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    before = files.withColumn("before", F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).drop("tokens")
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("place")) - F.col("n_tokens")
    return (rows.withColumn("within", within).join(F.broadcast(before), "part")
            .select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents to ORC files and read back each one's place, length and checksum."""
    path = f"{Staged(spark, 'tokens').root}/ids"
    write_token_files(read_table(spark, tables_dir, "documents"), path)
    return token_index(spark, path)
