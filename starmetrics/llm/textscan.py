"""Vectorised scanning of text columns: words, their hashes and windows of words.

An Arrow string column is one long run of UTF-8 bytes, so words of thousands of
documents are found and hashed with a few numpy passes. Texts are worked on in
blocks of about a megabyte, which bounds the memory of a task whatever the batch
size; a single longer text forms a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = np.uint64(0xD1342543DE82EF95)

# White space of a word pattern [^\x20\x09-\x0D]+ .
SPACE_BYTES = bytes([0x20, *range(0x09, 0x0E)])


def word_table(separators: bytes) -> np.ndarray:
    """For each byte, whether it belongs to a word."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


BY_SPACE = word_table(SPACE_BYTES)
# Words of ASCII letters, digits and any non-ASCII character.
BY_LETTER = word_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_LOWER_VALUE = _BYTE_VALUE.copy()
_LOWER_VALUE[65:91] = _BYTE_VALUE[97:123]

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for name, factor in (("up", _ODD), ("down", _ODD_INVERSE)):
            table = np.full(size, factor, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


@dataclass
class Block:
    """Some consecutive texts of a batch: their bytes, and where each begins."""

    first: int           # row of the batch that the first text has
    data: np.ndarray     # uint8
    starts: np.ndarray   # n + 1 byte offsets

    @property
    def n(self) -> int:
        return len(self.starts) - 1


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column (null counts as empty) into blocks of about ``limit`` bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Block(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


@dataclass
class Words:
    """The words of a block: byte span, text number within the block, and 64-bit hash."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    counts: np.ndarray   # words of each text
    hash: np.ndarray


def _spans(member: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs of member bytes that stay inside one text."""
    inner = starts[1:-1]
    inner = inner[(inner > 0) & (inner < len(member))]
    before = np.zeros(len(member), bool)
    before[1:] = member[:-1]
    before[inner] = False
    after = np.zeros(len(member), bool)
    after[:-1] = member[1:]
    after[inner - 1] = False
    return np.flatnonzero(member & ~before), np.flatnonzero(member & ~after) + 1


def running_sum(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """Sums over the bytes of a block, from which ``span_hashes`` takes the hash of any part."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_VALUE if lower else _BYTE_VALUE)[data] * _power_tables(len(data) + 1)[0][:len(data)],
              out=total[1:])
    return total


def span_hashes(total: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span."""
    return mix((total[end] - total[start]) * _power_tables(len(total))[1][start] + (end - start).astype(np.uint64))


def find_words(block: Block, table: np.ndarray = BY_SPACE, lower: bool = True,
               total: np.ndarray | None = None) -> Words:
    """Words of every text of the block; ``lower`` hashes A-Z as a-z. ``total``: the block's
    ``running_sum``, where it is known."""
    if not len(block.data):
        none = np.empty(0, np.int64)
        return Words(none, none, none, np.zeros(block.n, np.int64), np.empty(0, np.uint64))
    start, end = _spans(table[block.data], block.starts)
    edges = np.searchsorted(start, block.starts)
    counts = np.diff(edges)
    return Words(start, end, np.repeat(np.arange(block.n), counts), counts,
                 span_hashes(running_sum(block.data, lower) if total is None else total, start, end))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive values (across text borders too)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * _STEP + hashes[k:k + n]
    return mix(total)
