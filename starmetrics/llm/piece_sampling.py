"""SentencePiece segmentations of whole texts: several distinct samples a text, and decoding.

A text is a path through a lattice of vocabulary pieces. Each path's probability comes from its
pieces' ranks in the model file (frequency falls with rank). The ``k`` segmentations with the
largest log probability plus Gumbel noise are ``k`` samples without replacement. A best-first
search finds them without listing the lattice: exact sums over the rest of the lattice give the
noise of a whole set of paths at once, so the search opens only sets that hold a sample. It
takes the set with the largest value, draws its best path, and splits what is left of the set
into one set for each piece at which another path may turn off.

Pieces never reach across the start of a word (nor across 64 bytes of a longer one), so a slice of the batch shares one small lattice
of its distinct words. All noise is derived from the row's key: the same row gets the same
samples on any cluster.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.llm.textscan import Block, blocks, mix, running_sum, span_hashes
from starmetrics.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
SLICE_BYTES = 2 << 20
DRAWN_BYTES = 1 << 20     # of a slice, for which paths are drawn at once
LONGEST = 64        # bytes of a word in the lattice; pieces don't reach across its parts
EVEN = 6.0          # per byte: keeps the sums over such a word within a float's range
LOW_BITS = np.uint64(0xFFFFF)
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Vocabulary:
    """Pieces by the hash of their bytes, with log weights; byte pieces; the bytes of every id."""

    hashes: np.ndarray
    ids: np.ndarray
    weights: np.ndarray
    lengths: list[int]
    slots: np.ndarray           # by the low bits of a hash: where such hashes begin, or -1
    slot_size: int              # most hashes with the same low bits
    byte_ids: np.ndarray
    piece_bytes: np.ndarray     # of bytes objects

    @classmethod
    @lru_cache(maxsize=2)
    def load(cls, model_file: str) -> Vocabulary:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.vocab_size()
        byte_ids, piece_bytes, ids, ranks = np.zeros(256, np.int64), [b""] * size, [], []
        for i in range(size):
            if model.is_byte(i):
                value = int(model.id_to_piece(i)[3:5], 16)
                byte_ids[value], piece_bytes[i] = i, bytes([value])
            elif not model.is_control(i) and not model.is_unknown(i):
                piece_bytes[i] = model.id_to_piece(i).replace("▁", " ").encode()
                ids.append(i)
                ranks.append(min(-model.get_score(i), size))
        texts = [piece_bytes[i] for i in ids]
        data = np.frombuffer(b"".join(texts), np.uint8)
        ends = np.cumsum([len(t) for t in texts])
        starts = ends - [len(t) for t in texts]
        hashes = span_hashes(running_sum(data), starts, ends)
        low = (hashes & LOW_BITS).astype(np.int64)
        order = np.argsort(low, kind="stable")
        weights = -np.log(np.array(ranks) + 10.0)
        weights -= np.log(np.exp(weights).sum())
        used, first, counts = np.unique(low[order], return_index=True, return_counts=True)
        slots = np.full(int(LOW_BITS) + 1, -1, np.int32)
        slots[used] = first
        return cls(hashes[order], np.array(ids)[order], weights[order], sorted({len(t) for t in texts}), slots,
                   int(counts.max(initial=0)), byte_ids, np.array(piece_bytes, object))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes belong to pieces, and to which ones."""
        found = self.slots[(hashes & LOW_BITS).astype(np.int64)]
        at = np.flatnonzero(found >= 0)
        hashes, found = hashes[at], found[at]
        same = self.hashes[found] == hashes
        for _ in range(1, self.slot_size):
            other = np.flatnonzero(~same)
            place = np.minimum(found[other] + 1, len(self.hashes) - 1)
            found[other], same[other] = place, self.hashes[place] == hashes[other]
        return at[same], found[same]


class Lattice:
    """All pieces that fit anywhere in some distinct words, with the chance of each next piece.

    ``data`` holds the words with a byte between each two, which marks their ends.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, vocabulary: Vocabulary):
        n = len(data)
        total = running_sum(data)
        place = np.arange(n, dtype=np.int32)
        self.word_end = np.repeat(ends.astype(np.int32), np.diff(np.append(starts, n)))
        matches = []
        whole = np.zeros(n, bool)       # a character that is a piece by itself starts here
        width = np.select([data < 0x80, data < 0xC0, data < 0xE0, data < 0xF0], [1, 0, 2, 3], 4)
        left = (self.word_end - place).astype(np.int16)
        for length in reversed(vocabulary.lengths):         # long pieces first: they are likelier
            at = place[left >= length]
            same, found = vocabulary.find(span_hashes(total, at, at + length))
            at = at[same]
            whole[at[width[at] == length]] = True
            matches.append((at, length, found))
        # Bytes stand in for characters without a piece.
        alone = np.flatnonzero(~whole[np.maximum.accumulate(np.where(width > 0, place, 0))] & (place < self.word_end))
        matches.append((alone, 1, None))
        del total, whole, width

        degree = np.zeros(n, np.int32)
        for at, *_ in matches:
            degree[at] += 1
        self.first = np.concatenate([[0], np.cumsum(degree)])
        self.begin = np.repeat(place, degree)
        self.stop, self.piece = np.empty_like(self.begin), np.empty_like(self.begin)
        chance, slot = np.empty(len(self.begin)), self.first[:-1].copy()
        while matches:
            at, length, found = matches.pop(0)
            edge = slot[at]
            self.stop[edge] = at + length
            self.piece[edge] = vocabulary.byte_ids[data[at]] if found is None else vocabulary.ids[found]
            log = vocabulary.weights.min() if found is None else vocabulary.weights[found]
            chance[edge] = np.exp(log + EVEN * length)
            slot[at] += 1
        del slot

        # Sums over all ways to finish a word, from its end backwards; all words in step.
        order = np.argsort(left, kind="stable")
        order = order[degree[order] > 0]
        steps = np.searchsorted(left[order], np.arange(1, int(left.max(initial=0)) + 2)).tolist()
        rest = np.ones(n)
        for a, b in zip(steps[:-1], steps[1:]):
            if a < b:
                rows, size = order[a:b], degree[order[a:b]]
                at = np.cumsum(size) - size
                edge = np.repeat(self.first[rows] - at, size) + np.arange(int(size.sum()))
                way = chance[edge] * rest[self.stop[edge]]
                rest[rows] = np.add.reduceat(way, at)
                chance[edge] = way / np.repeat(rest[rows], size)
        sums = np.zeros(len(chance) + 1)
        np.cumsum(chance, out=sums[1:])
        self.chance = np.log(chance, out=chance)
        self.upto = sums[1:] - np.repeat(sums[self.first[:-1]], degree)
        self.upto[self.first[1:][np.diff(self.first) > 0] - 1] = 2.0      # the last piece takes the rest

    def draw(self, place: np.ndarray, noise: np.ndarray) -> np.ndarray:
        """A piece (edge) from each place, by its chance."""
        edge = self.first[place]
        todo = np.flatnonzero(noise > self.upto[edge])
        while len(todo):
            edge[todo] += 1
            todo = todo[noise[todo] > self.upto[edge[todo]]]
        return edge


def _uniform(seed: np.ndarray, counter: np.ndarray | int) -> np.ndarray:
    bits = mix(seed + np.asarray(counter).astype(np.uint64) * _STEP)
    return ((bits >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


@dataclass
class Sample:
    """One segmentation of a text."""

    ids: np.ndarray
    log_prob: float
    perturbed: float
    inclusion: float


@dataclass
class _Set:
    """Paths that follow ``path`` up to a turn and there avoid some edges, and their best value."""

    value: float
    path: int
    turn: int
    avoided: tuple[int, ...]


def _below(mass: np.ndarray, limit: np.ndarray, noise: np.ndarray) -> np.ndarray:
    """Gumbel values of sets of the given log masses, given that they are below ``limit``."""
    with np.errstate(divide="ignore", over="ignore", invalid="ignore"):
        return np.where(np.isneginf(mass), -np.inf, mass - np.log(np.exp(mass - limit) - np.log(noise)))


def sample_block(block: Block, seeds: np.ndarray, vocabulary: Vocabulary, k: int) -> list[list[Sample]]:
    """Up to ``k`` distinct segmentations of each text of the block, best value first."""
    n = block.n
    # The model puts a space before each text; words begin at a space that follows another byte.
    lengths = np.diff(block.starts)
    data = np.insert(block.data, block.starts[:-1][lengths > 0], 0x20)
    starts = block.starts + np.concatenate([[0], np.cumsum(lengths > 0)])
    head = data == 0x20
    head[1:] &= data[:-1] != 0x20
    head[starts[:-1][lengths > 0]] = True
    begin = np.flatnonzero(head)
    size = np.diff(np.append(begin, len(data)))
    if size.max(initial=0) > LONGEST:
        for long in np.flatnonzero(size > LONGEST).tolist():
            at, stop = int(begin[long]) + LONGEST, int(begin[long] + size[long])
            while at < stop:
                while data[at] & 0xC0 == 0x80:      # not inside a character
                    at -= 1
                head[at] = True
                at += LONGEST
        begin = np.flatnonzero(head)
    end = np.append(begin[1:], len(data))
    text = np.searchsorted(starts, begin, "right") - 1
    first_word = np.searchsorted(begin, starts)

    _, first, word = np.unique(span_hashes(running_sum(data), begin, end), return_index=True, return_inverse=True)
    sizes = end[first] - begin[first]
    origin = np.cumsum(sizes + 1) - sizes - 1
    words = np.zeros(int((sizes + 1).sum()), np.uint8)
    run = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    words[np.repeat(origin, sizes) + run] = data[np.repeat(begin[first], sizes) + run]
    lattice = Lattice(words, origin, origin + sizes, vocabulary)
    shift = begin - origin[word]           # from a place in the lattice to one in the block

    ends_word = lattice.stop == lattice.word_end[lattice.begin]
    single = np.diff(lattice.first) == 1

    def follow(at: np.ndarray, occurrence: np.ndarray, round_: int) -> tuple[np.ndarray, np.ndarray]:
        """Draw each word to its end from the given places: edges in order, and how many a word."""
        edges, owner, step, steps = [], [], [], 0
        active = np.arange(len(at))
        at = at.copy()
        while len(active):
            where = at[active]
            own = occurrence[active]
            offset = where + shift[own] - starts[text[own]]
            edge = lattice.draw(where, _uniform(seeds[text[own]], offset * 64 + round_))
            edges.append(edge)
            owner.append(active)
            step.append(np.full(len(active), steps))
            at[active] = lattice.stop[edge]
            active = active[~ends_word[edge]]
            steps += 1
        if not edges:
            return np.empty(0, np.int64), np.zeros(len(at), np.int64)
        edges, owner, step = (np.concatenate(x) for x in (edges, owner, step))
        counts = np.bincount(owner, minlength=len(at))
        out = np.empty(len(edges), np.int64)
        out[(np.cumsum(counts) - counts)[owner] + step] = edges
        return out, counts

    first_word, word_place = first_word.tolist(), origin[word]
    paths: list[list[np.ndarray]] = [[] for _ in range(n)]
    found: list[list[tuple[float, float]]] = [[] for _ in range(n)]
    root = -np.log(-np.log(_uniform(seeds, 1 << 40)))
    open_ = [[_Set(g, -1, 0, ())] for g in root.tolist()]
    # The lattice serves the whole block; paths are drawn for a part of its texts at a time.
    parts_ = np.split(np.arange(n), np.flatnonzero(np.diff(starts[:-1] // DRAWN_BYTES)) + 1)
    for members, round_ in ((part.tolist(), r) for part in parts_ for r in range(k)):
        # Take the best set of each text; words after its turn are drawn for all these texts together.
        texts = [i for i in members if open_[i]]
        if not texts:
            continue
        pick = _uniform(seeds, (2 << 40) + round_).tolist()
        taken, fixed, begins, turned, turn_mass = [], [], [], [], []
        for i in texts:
            best = open_[i].pop(0)
            taken.append(best)
            head_, word_, inside, avoided, mass = np.empty(0, np.int64), first_word[i], -1, (), 0.0
            if best.path >= 0:
                path = paths[i][best.path]
                where = int(lattice.begin[path[best.turn]])
                low, high = int(lattice.first[where]), int(lattice.first[where + 1])
                chance = [0.0 if low + e in best.avoided else math.exp(c)
                          for e, c in enumerate(lattice.chance[low:high].tolist())]
                u, edge = pick[i] * sum(chance), -1
                for e, c in enumerate(chance):
                    if c:
                        edge, u = low + e, u - c
                        if u < 0:
                            break
                head_ = np.append(path[:best.turn], edge)
                avoided = (*best.avoided, edge)
                mass = sum(c for e, c in enumerate(chance) if low + e != edge)
                # Which word the turn is in: as many words as ends were passed before it.
                word_ += int(np.count_nonzero(ends_word[path[:best.turn]])) if best.turn else 0
                inside = int(lattice.stop[edge])
                if ends_word[edge]:
                    inside, word_ = -1, word_ + 1
            fixed.append(head_)
            turned.append(avoided)
            turn_mass.append(mass)
            begins.append((word_, inside))
        spans = np.array([(w, first_word[i + 1]) for i, (w, _) in zip(texts, begins)], np.int64)
        sizes = spans[:, 1] - spans[:, 0]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        occurrence = np.arange(bounds[-1]) + np.repeat(spans[:, 0] - bounds[:-1], sizes)
        at = word_place[occurrence]
        for low, (_, inside) in zip(bounds.tolist(), begins):
            if inside >= 0:
                at[low] = inside
        drawn, counts = follow(at, occurrence, round_)
        cut = np.concatenate([[0], np.cumsum(counts)])[bounds].tolist()
        parts = [x for f, a, b in zip(fixed, cut[:-1], cut[1:]) for x in (f, drawn[a:b])]
        flat = np.concatenate(parts)
        sizes = np.array([len(a) + len(b) for a, b in zip(parts[::2], parts[1::2])])
        ends_ = np.cumsum(sizes)
        starts_ = ends_ - sizes

        # What is left of each set: paths that turn off at one of the pieces from the turn on.
        chance = lattice.chance[flat]
        total = np.concatenate([[0.0], np.cumsum(chance)])
        owner = np.repeat(np.arange(len(texts)), sizes)
        with np.errstate(divide="ignore"):
            other = np.log(np.maximum(-np.expm1(chance), 0.0))
            other[single[lattice.begin[flat]]] = -np.inf       # no other way, whatever rounding leaves
            turns = np.array([t.turn for t in taken])
            some = np.flatnonzero(np.array([t.path for t in taken]) >= 0)
            other[(starts_ + turns)[some]] = np.log(np.array(turn_mass)[some])
        mass = total[:-1] - total[starts_][owner] + other
        place = np.arange(len(flat)) - starts_[owner]
        mass[place < turns[owner]] = -np.inf
        noise = _uniform(seeds[np.array(texts)][owner], place * 64 + (3 << 40) + round_)
        value = _below(mass, np.array([t.value for t in taken])[owner], noise)
        for i, a, b, best, log in zip(texts, starts_.tolist(), ends_.tolist(), taken,
                                      (total[ends_] - total[starts_]).tolist()):
            paths[i].append(flat[a:b])
            found[i].append((log, best.value))
        filled = np.flatnonzero(sizes > 0)
        for _ in range(k - round_ if len(filled) else 0):      # no more sets than samples still to come
            top = np.maximum.reduceat(value, starts_[filled])
            spot = np.flatnonzero(value == np.repeat(top, sizes[filled]))
            spot = spot[value[spot] > -np.inf]
            for t, j, v in zip(spot.tolist(), owner[spot].tolist(), value[spot].tolist()):
                turn = t - int(starts_[j])
                same = turned[j] and turn == taken[j].turn
                open_[texts[j]].append(_Set(v, len(paths[texts[j]]) - 1, turn, turned[j] if same else (int(flat[t]),)))
            value[spot] = -np.inf
        for i in texts:
            paths[i][-1] = paths[i][-1].astype(np.int32)       # a copy, which lets go of the others' edges
            open_[i].sort(key=lambda s: -s.value)

    out = []
    for i in range(n):
        limit = open_[i][0].value if open_[i] else -math.inf
        out.append([Sample(lattice.piece[path], log_prob, value,
                           1.0 if limit == -math.inf else -math.expm1(-math.exp(min(log_prob - limit, 700.0))))
                    for path, (log_prob, value) in zip(paths[i], found[i])])
    return out


def decoded_bytes(ids: np.ndarray, vocabulary: Vocabulary) -> bytes:
    return b"".join(vocabulary.piece_bytes[ids].tolist())[1:]


def decode(ids: np.ndarray, vocabulary: Vocabulary) -> str:
    """The text of a segmentation, without the space that the model put before it."""
    return decoded_bytes(ids, vocabulary).decode()


def sampled_pieces(docs: DataFrame, key: str = "doc_id", text: str = "text", k: int = 2,
                   model_file: str | None = None) -> DataFrame:
    """Up to ``k`` distinct segmentations of every text, drawn without replacement.

    Returns a row per sample: ``doc_id`` (the key), ``sample`` (from 1, by falling perturbed
    log probability), ``ids``, ``n_pieces``, ``log_prob``, ``perturbed``, ``inclusion`` (the
    chance of being among the samples, given the value of the best path left out) and
    ``decoded`` (whether the ids decode to the text). Null and empty texts have one sample
    without pieces. Texts with fewer than ``k`` segmentations have fewer rows. Repeated rows
    get equal samples. The model file must be readable on the executors.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary.load(model_file)
        for batch in batches:
            keys, texts = batch.column(0), batch.column(1)
            seeds = mix(batch.column(2).to_numpy(zero_copy_only=False).view(np.uint64))
            for block in blocks(texts, SLICE_BYTES):
                samples = sample_block(block, seeds[block.first:block.first + block.n], vocabulary, k)
                flat = [(i, j, s) for i, x in enumerate(samples) for j, s in enumerate(x)]
                data, starts = block.data.tobytes(), block.starts.tolist()
                ids = [s.ids for _, _, s in flat]
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                yield pa.record_batch({
                    "doc_id": keys.take(pa.array([block.first + i for i, _, _ in flat], pa.int64())),
                    "sample": pa.array([j + 1 for _, j, _ in flat], pa.int32()),
                    "ids": pa.ListArray.from_arrays(pa.array(offsets), pa.array(
                        np.concatenate([*ids, np.empty(0, np.int64)]).astype(np.int32))),
                    "n_pieces": pa.array([len(x) for x in ids], pa.int64()),
                    "log_prob": pa.array([s.log_prob for _, _, s in flat], pa.float64()),
                    "perturbed": pa.array([s.perturbed for _, _, s in flat], pa.float64()),
                    "inclusion": pa.array([s.inclusion for _, _, s in flat], pa.float64()),
                    "decoded": pa.array([decoded_bytes(s.ids, vocabulary) == data[starts[i]:starts[i + 1]]
                                         for i, _, s in flat], pa.bool_()),
                })

    kind = dict(docs.dtypes)[key]
    return docs.select(F.col(key), F.col(text), F.xxhash64(key)).mapInArrow(
        segment, f"doc_id {kind}, sample int, ids array<int>, n_pieces long, log_prob double, perturbed double, "
                 "inclusion double, decoded boolean")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two sampled segmentations of every document."""
    return sampled_pieces(read_table(spark, tables_dir, "documents"))
