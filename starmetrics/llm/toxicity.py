"""Toxicity scores from a support vector machine with a string kernel.

The kernel compares words by the runs of four letters that they share, in order but not always
side by side: each run counts by ``DECAY`` to the power of its length, so an insult with a
letter put in, left out or masked stays close to the plain one. The space before a word counts
as its first letter. Accents are ignored, and letters written apart (``l i k e t h i s``) form
one word.

Labels say only that a text holds an insult, not where. So its sentences get its label, and the
machine learns to tell the words that stand mostly in toxic sentences from all others, by their
similarity to some landmark words (Nystroem's method). As the kernel is a sum over runs of
letters, the fitted machine is a table with a weight for each run, so scoring needs one look-up
for each run of a text.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starmetrics.llm.staging import Staged, hashed_sample
from starmetrics.llm.textscan import blocks
from starmetrics.sources.tables import read_table

SAMPLE = 8_000         # labelled documents that the machine is fitted on
WORDS = 8_000          # words of either kind among its examples, at most
LANDMARKS = 300
THRESHOLD = 0.5
MARKED = 6.0           # standard deviations by which a word is more common in toxic texts
LONGEST = 40           # letters of a word that the machine learns from; longer ones are only scored
HOLD = 1e-5            # how strongly the machine's weights are held towards zero

DECAY = 0.7
REACH = 6              # letters from the first to the last of a run, at most
BLOCK = 1 << 16        # bytes scored at a time

SPACE, OTHER, _SKIP = 0, 27, 255
# Places of the second, third and fourth letter of a run after its first.
RUNS = [(a, b, c) for c in range(3, REACH + 1) for a, b in combinations(range(1, c), 2)]
CODES = 1 << 20


def _symbols() -> np.ndarray:
    """A number from 0 to 27 for each byte of UTF-8. The first byte of a longer character is
    skipped and its others count by the Latin letter that they stand for after the first byte
    of accented letters."""
    table = np.full(256, OTHER, np.uint8)
    table[[32, *range(9, 14)]] = SPACE
    for lower in range(97, 123):
        table[[lower, lower - 32]] = lower - 96
    for byte in range(0x80, 0xC0):
        plain = unicodedata.normalize("NFD", chr(byte + 0x40))[0].lower()
        table[byte] = ord(plain) - 96 if "a" <= plain <= "z" else 1 + byte % 26
    table[0xC0:] = _SKIP
    return table


_SYMBOL = _symbols()


@dataclass
class Letters:
    """The words of some texts as numbered letters, each with the space before it."""

    symbols: np.ndarray     # with REACH spaces at the end
    words: np.ndarray       # where each word's space is
    texts: np.ndarray       # the text of each word
    sizes: np.ndarray       # letters of each word
    room: np.ndarray        # steps from each place to the next space, REACH at most

    @classmethod
    def of(cls, data: np.ndarray, starts: np.ndarray) -> "Letters":
        symbols = _SYMBOL[data]
        kept = symbols != _SKIP
        starts = np.concatenate([[0], np.cumsum(kept)])[starts]
        symbols = np.insert(symbols[kept], starts[:-1], SPACE)
        starts = starts + np.arange(len(starts))
        single = np.zeros(len(symbols), bool)
        space = symbols == SPACE
        single[1:-1] = ~space[1:-1] & space[:-2] & space[2:]
        if len(symbols) > 2 and space[-2]:
            single[-1] = not space[-1]
        joined = np.zeros(len(symbols), bool)
        joined[1:-1] = space[1:-1] & single[:-2] & single[2:]
        joined[starts[:-1]] = False
        symbols[joined] = OTHER
        space = np.flatnonzero(symbols == SPACE)
        sizes = np.diff(np.append(space, len(symbols))) - 1
        place = np.arange(len(symbols))
        after = np.append(space, len(symbols))[np.searchsorted(space, place, "right")]
        worded = sizes > 0
        return cls(np.append(symbols, np.zeros(REACH, np.uint8)).astype(np.int32), space[worded],
                   np.searchsorted(starts, space[worded], "right") - 1, sizes[worded],
                   np.minimum(after - place, REACH).astype(np.int8))

    def runs(self) -> Iterator[tuple[int, np.ndarray]]:
        """For each distance from first to last letter, the codes of all runs that start at
        each place (of places without room for them, too)."""
        x, n = self.symbols, len(self.room)
        heads = {a: (x[:n] << 15) | (x[a:a + n] << 10) for a in range(1, REACH - 1)}
        tails = {d: (x[:len(x) - d] << 5) | x[d:] for d in range(1, REACH - 1)}
        for a, b, c in RUNS:
            yield c, heads[a] | tails[c - b][b:b + n]


# What each run counts, by the places from its first letter to its last.
_COUNTS = {c: DECAY ** (c + 1) for _, _, c in RUNS}


def _norm(sizes: np.ndarray) -> np.ndarray:
    """The length of a word's vector of runs, if none of them repeats."""
    sizes = np.maximum(sizes, 4)
    return np.sqrt(sum(_COUNTS[c] ** 2 * np.maximum(sizes + 1 - c, 0) for _, _, c in RUNS))


def word_scores(letters: Letters, table: np.ndarray) -> np.ndarray:
    """For each word, the table's weights of its runs, added up and divided by the word's norm."""
    if not len(letters.words):
        return np.empty(0)
    total, same, part = np.zeros((3, len(letters.room)), np.float32)
    now = RUNS[0][2]
    for c, codes in letters.runs():
        if c != now:
            total += same * (letters.room >= now) * np.float32(_COUNTS[now])
            same[:], now = 0, c
        same += np.take(table, codes, out=part, mode="clip")
    total += same * (letters.room >= now) * np.float32(_COUNTS[now])
    return np.add.reduceat(total.astype(np.float64), letters.words) / _norm(letters.sizes)


def _runs_of(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs of each word in turn: the word's number, the run's code and what it counts."""
    data = [w.encode() for w in words]
    letters = Letters.of(np.frombuffer(b"".join(data), np.uint8),
                         np.concatenate([[0], np.cumsum([len(d) for d in data])]).astype(np.int64))
    if not len(letters.words):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    word = np.maximum(np.searchsorted(letters.words, np.arange(len(letters.room)), "right") - 1, 0)
    norm = _norm(letters.sizes)
    found = []
    for c, codes in letters.runs():
        whole = np.flatnonzero(letters.room >= c)
        found.append((word[whole], codes[whole], _COUNTS[c] / norm[word[whole]]))
    word, code, count = (np.concatenate(f) for f in zip(*found))
    keep = np.ones(len(code), bool)
    for shift in (15, 10, 5, 0):
        keep &= (code >> shift) & 31 != OTHER
    order = np.flatnonzero(keep)[np.argsort(word[keep], kind="stable")]
    return letters.texts[word[order]], code[order], count[order]


def kernel(words: list[str], landmarks: list[str], step: int = 500) -> np.ndarray:
    """How similar each word is to each landmark."""
    which, code, count = _runs_of(landmarks)
    known, at = np.unique(code, return_inverse=True)
    columns = np.zeros((len(known), len(landmarks)), np.float32)
    np.add.at(columns, (at, which), count)
    place = np.full(CODES, -1)
    place[known] = np.arange(len(known))
    word, code, count = _runs_of(words)
    shared = place[code] >= 0
    word, at, count = word[shared], place[code[shared]], count[shared]
    similar = np.zeros((len(words), len(landmarks)))
    for first in range(0, len(words), step):
        part = slice(*np.searchsorted(word, [first, first + step]))
        cell = (word[part] - first) * len(known) + at[part]
        runs = np.bincount(cell, count[part], step * len(known)).reshape(step, len(known)).astype(np.float32)
        similar[first:first + step] = (runs @ columns)[:len(words) - first]
    return similar


def kernel_table(words: list[str], weights: np.ndarray) -> np.ndarray:
    """The weight of each run of letters in a weighted sum of words."""
    word, code, count = _runs_of(words)
    return np.bincount(code, weights[word] * count, CODES).astype(np.float32)


def fit_machine(words: list[str], toxic: np.ndarray, weights: np.ndarray, landmarks: int = LANDMARKS,
                rounds: int = 500) -> tuple[np.ndarray, float]:
    """A table and an offset that part toxic words from others with a wide margin.

    Landmarks are spread evenly over the words of both kinds. Squared hinge loss, each kind
    weighing half of it.
    """
    picked = []
    for kind in (True, False):
        at = np.flatnonzero(toxic == kind)
        picked += [words[i] for i in at[np.linspace(0, len(at) - 1, min(len(at), landmarks // 2)).astype(int)]]
    values, turn = np.linalg.eigh(kernel(picked, picked))
    root = turn / np.sqrt(np.maximum(values, 1e-3 * max(values.max(), 1e-9)))
    x = np.column_stack([kernel(words, picked) @ root, np.ones(len(words))])
    sign = np.where(toxic, 1.0, -1.0)
    each = np.where(toxic, weights / weights[toxic].sum(), weights / weights[~toxic].sum()) / 2
    step = 1 / (2 * np.linalg.eigvalsh((x * each[:, None]).T @ x).max() + HOLD)
    w = before = np.zeros(x.shape[1])
    for k in range(rounds):    # gradient steps with Nesterov's momentum
        ahead = w + k / (k + 3) * (w - before)
        short = np.maximum(1 - sign * (x @ ahead), 0)
        before, w = w, ahead + step * (2 * x.T @ (each * sign * short) - HOLD * ahead)
    return kernel_table(picked, root @ w[:-1]), float(w[-1])


@dataclass
class ToxicityModel:
    table: np.ndarray
    offset: float
    weights: np.ndarray     # of the measures of a text

    def measures(self, column: pa.Array) -> np.ndarray:
        """For each text: its highest word score, what its words have above zero in all and for
        each word, and a constant."""
        found = []
        for block in blocks(column, BLOCK):
            n, letters = block.n, Letters.of(block.data, block.starts)
            scores = word_scores(letters, self.table) + self.offset
            most = np.full(n, -2.0)
            np.maximum.at(most, letters.texts, scores)
            above = np.bincount(letters.texts, np.clip(scores, 0, 2), n)
            count = np.bincount(letters.texts, minlength=n)
            found.append(np.column_stack([np.clip(most, -2, 2), np.log1p(above),
                                          np.log1p(100 * above / np.maximum(count, 1)), np.ones(n)]))
        return np.concatenate([*found, np.empty((0, 4))])

    def scores(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.measures(column) @ self.weights, -500, 500)))

def _logistic(x: np.ndarray, label: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Logistic regression by Newton's steps, lightly held towards zero."""
    w, hold = np.zeros(x.shape[1]), np.append(np.full(x.shape[1] - 1, 1e-3 * len(x)), 1e-3)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(hold), x.T @ (label - p) - hold * w)
    return w


def _marked_words(sentences: DataFrame) -> list[Row]:
    """Words that stand mostly in toxic sentences, and far more often than chance allows, and
    common and random others, with the number of sentences that have them."""
    words = (sentences.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word"))
             .where(f"length(word) between 3 and {LONGEST}")
             .groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("toxic").alias("n")))
    share = sentences.agg(F.avg("toxic")).first()[0] or 0.0
    expected = F.col("n") * share
    words = words.withColumn("excess", (F.col("bad") - expected) / F.sqrt(expected * (1 - share) + 1e-9))
    mostly = F.col("bad") >= F.col("n") * ((1 + share) / 2)
    marked, others = words.where(mostly & (F.col("excess") >= MARKED)), words.where(f"excess < {MARKED / 3}")
    return [row for frame, order, most in ((marked, F.desc("excess"), WORDS), (others, F.desc("n"), WORDS // 2),
                                           (others, F.xxhash64("word"), WORDS // 2))
            for row in frame.orderBy(order, "word").limit(most)
            .select("word", (F.col("excess") >= MARKED).alias("toxic"), "n").collect()]


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit to about ``sample`` labelled documents, picked by a hash of their id.

    Spark counts the words of their sentences; only ``WORDS`` words of a kind and three numbers
    a document reach the driver. If the labels are all alike, or no word stands out,
    every text scores the share of toxic documents.
    """
    labels = labels.where("toxic is not null").selectExpr("doc_id", "cast(toxic as int) toxic")
    staged = Staged(docs.sparkSession, "toxicity")
    texts = staged.save(
        docs.select("doc_id", "text").where("text is not null").join(hashed_sample(labels, "doc_id", sample), "doc_id"),
        "texts")
    # A sentence that also stands in a harmless text is harmless; copies count once.
    sentences = staged.save(texts.select("toxic", F.explode(F.split("text", r"[.!?\n]+\s*")).alias("text"))
                            .groupBy("text").agg(F.min("toxic").alias("toxic")), "sentences")
    model = ToxicityModel(np.zeros(CODES, np.float32), 0.0, np.zeros(4))
    examples = _marked_words(sentences)
    toxic = np.array([e.toxic for e in examples], bool)
    if toxic.any() and not toxic.all():
        model.table, model.offset = fit_machine([e.word for e in examples], toxic,
                                                np.sqrt([float(e.n) for e in examples]))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = model.measures(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), *(pa.array(x[:, k]) for k in range(3))],
                                             ["toxic", "most", "above", "dense"])

    measured = np.array(sorted(texts.mapInArrow(rows, "toxic int, most double, above double, dense double").collect()))
    if len(measured):
        model.weights = _logistic(np.column_stack([measured[:, 1:], np.ones(len(measured))]), measured[:, 0])
    return model


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` (doc_id, text) with a score between 0 and 1; null texts score as empty ones."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(batch.column("text")))],
                                             ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id long, score double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of every document, learned from the labels of four fifths of them.

    Null and empty texts get the score of a text without words, and repeated rows equal scores.
    A document without an id is never held out, and never learned from.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return (toxicity_scores(docs, model)
            .select("doc_id", held_out.alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))
