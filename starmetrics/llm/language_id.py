"""Language identification by a small bidirectional recurrent network over bytes.

The network reads the bytes of a word in both directions with gated recurrent units and gives
each byte a probability for every language. A document's probabilities are the mean over all
its bytes. The state starts anew at each word (and after 32 bytes of a longer one), so equal
words get equal outputs and each batch runs its distinct words only.

Training is plain numpy: cross-entropy at every byte, backpropagated through time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.llm.textscan import BY_LETTER, blocks, find_words
from starmetrics.sources.tables import read_table

HIDDEN = 12
LONGEST = 32            # bytes that are read before the state starts anew
SAMPLE = 1500           # training documents of each language
SLICE_BYTES = 4 << 20
BATCH = 8192            # words run at once

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.float32(0.5) * (np.tanh(np.float32(0.5) * x) + np.float32(1))


@dataclass
class Reader:
    """One direction: input weights by byte (gates z, r and candidate), and recurrent weights."""

    byte: np.ndarray        # 256 x 3h
    gates: np.ndarray       # h x 2h
    candidate: np.ndarray   # h x h

    def run(self, words: np.ndarray, live: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each byte; ``words`` and ``live`` are steps x words."""
        h = self.candidate.shape[0]
        state = np.zeros((words.shape[1], h), np.float32)
        states, saved = np.empty((*words.shape, h), np.float32), []
        for t in range(len(words)):
            x = self.byte[words[t]]
            gate = _sigmoid(x[:, :2 * h] + state @ self.gates)
            z, r = gate[:, :h], gate[:, h:]
            new = np.tanh(x[:, 2 * h:] + (r * state) @ self.candidate)
            saved.append((state, z, r, new))
            state = np.where(live[t][:, None], state + z * (new - state), state)
            states[t] = state
        return states, saved

    def back(self, words: np.ndarray, live: np.ndarray, saved: list, grad: np.ndarray) -> list[np.ndarray]:
        """Gradients of the weights, given those of the states."""
        h = self.candidate.shape[0]
        d_byte, d_gates, d_candidate = (np.zeros_like(w) for w in (self.byte, self.gates, self.candidate))
        carried = np.zeros_like(grad[0])
        for t in reversed(range(len(words))):
            state, z, r, new = saved[t]
            total = grad[t] + carried
            own = total * live[t][:, None]
            d_new = own * z * (1 - new * new)
            d_z = own * (new - state) * z * (1 - z)
            through = d_new @ self.candidate.T
            d_r = through * state * r * (1 - r)
            gate = np.concatenate([d_z, d_r], 1)
            d_candidate += (r * state).T @ d_new
            d_gates += state.T @ gate
            np.add.at(d_byte, words[t], np.concatenate([gate, d_new], 1))
            carried = total - own + own * (1 - z) + through * r + gate @ self.gates.T
        return [d_byte, d_gates, d_candidate]


def _pad(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of words as a matrix steps x words, and where it holds bytes."""
    step = np.arange(int(size.max(initial=1)))[:, None]
    live = step < size
    return np.where(live, data[np.minimum(start + step, len(data) - 1)], 0), live


@dataclass
class Network:
    """Both readers and the output weights; ``languages`` in the order of the outputs."""

    languages: list[str]
    forward: Reader
    backward: Reader
    out: np.ndarray         # 2h + 1 x languages

    @classmethod
    def start(cls, languages: list[str], hidden: int = HIDDEN) -> Network:
        rng = np.random.default_rng(11)
        draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
        readers = [Reader(draw(256, 3 * hidden), draw(hidden, 2 * hidden), draw(hidden, hidden)) for _ in range(2)]
        return cls(languages, *readers, draw(2 * hidden + 1, len(languages)))

    def run(self, words: np.ndarray, live: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
        """Probabilities of each byte (steps x words x languages), and what training needs."""
        # Backwards, each word's unused steps come first and leave the state at zero.
        ahead, saved = self.forward.run(words, live)
        behind, saved_back = self.backward.run(words[::-1], live[::-1])
        states = np.concatenate([ahead, behind[::-1], np.ones((*words.shape, 1), np.float32)], 2)
        score = states @ self.out
        p = np.exp(score - score.max(2, keepdims=True))
        return p / p.sum(2, keepdims=True), states, [saved, saved_back]

    def word_sums(self, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Sums of the byte probabilities of each word (words x languages)."""
        sums = np.empty((len(start), len(self.languages)))
        order = np.argsort(size, kind="stable")      # words of like length run together
        for low in range(0, len(order), BATCH):
            some = order[low:low + BATCH]
            words, live = _pad(data, start[some], size[some])
            sums[some] = (self.run(words, live)[0] * live[:, :, None]).sum(0)
        return sums

    def pooled(self, column: pa.Array) -> np.ndarray:
        """Mean probabilities of each text; zeros where a text has no letter."""
        found = []
        for block in blocks(column, SLICE_BYTES):
            words = find_words(block, BY_LETTER)
            size = words.end - words.start
            parts = -(-size // LONGEST)
            if parts.max(initial=1) > 1:
                # Long words are read in parts, each with a hash of its own.
                word = np.repeat(np.arange(len(size)), parts)
                part = np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts)
                start = words.start[word] + part * LONGEST
                size = np.minimum(words.end[word] - start, LONGEST)
                own, doc = words.hash[word] + part.astype(np.uint64), words.doc[word]
            else:
                start, own, doc = words.start, words.hash, words.doc
            lettered = np.concatenate([[0], np.cumsum(_LETTER[block.data])])
            some = lettered[start + size] > lettered[start]
            start, size, own, doc = start[some], size[some], own[some], doc[some]
            _, first, word = np.unique(own, return_index=True, return_inverse=True)
            data = np.where((block.data >= 65) & (block.data < 91), block.data + 32, block.data)
            sums = self.word_sums(data, start[first], size[first])[word]
            weight = np.bincount(doc, size, minlength=block.n)
            total = np.stack([np.bincount(doc, s, minlength=block.n) for s in sums.T], 1)
            found.append(total / np.maximum(weight, 1)[:, None])
        return np.concatenate([*found, np.empty((0, len(self.languages)))])


def train(texts: list[str], labels: list[str], steps: int = 500, words_a_step: int = 256) -> Network | None:
    """Fit a network to words of labelled texts, equally many of each language (None: no labels)."""
    languages = sorted(set(labels))
    if not languages:
        return None
    network = Network.start(languages)
    samples = []
    for language in languages:
        block = next(blocks(pa.array([" ".join(t for t, k in zip(texts, labels) if k == language)]), 1 << 40))
        words = find_words(block, BY_LETTER)
        data = np.where((block.data >= 65) & (block.data < 91), block.data + 32, block.data)
        samples.append((data, words.start, np.minimum(words.end - words.start, LONGEST)))
    rng = np.random.default_rng(5)
    weights = [network.forward.byte, network.forward.gates, network.forward.candidate,
               network.backward.byte, network.backward.gates, network.backward.candidate, network.out]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    share = max(1, words_a_step // len(languages))
    for step in range(1, steps + 1):
        rows, sizes, target = [], [], []
        for k, (data, start, size) in enumerate(samples):
            if len(start):
                pick = rng.integers(len(start), size=share)
                matrix, _ = _pad(data, start[pick], size[pick])
                rows.append(np.pad(matrix, ((0, LONGEST - len(matrix)), (0, 0))))
                sizes.append(size[pick])
                target += [k] * share
        if not rows:
            break
        size = np.concatenate(sizes)
        words = np.concatenate(rows, 1)[:size.max()]
        live = np.arange(len(words))[:, None] < size
        p, states, (saved, saved_back) = network.run(words, live)
        p[:, np.arange(len(target)), target] -= 1
        error = (p * live[:, :, None] / live.sum()).astype(np.float32)
        grads = error @ network.out.T
        h = network.forward.candidate.shape[0]
        gradients = [*network.forward.back(words, live, saved, grads[:, :, :h]),
                     *network.backward.back(words[::-1], live[::-1], saved_back, grads[::-1, :, h:2 * h]),
                     np.einsum("twi,twj->ij", states, error)]
        rate = 0.02 * (1 - step / (steps + 1)) + 1e-4
        for w, g, m, v in zip(weights, gradients, mean, square):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * m / (1 - 0.9 ** step) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return network


def train_on(docs: DataFrame, text: str = "text", lang: str = "lang", sample: int = SAMPLE) -> Network | None:
    """Train on about ``sample`` documents of each language, picked by a hash of their text."""
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(text).alias("text"),
                                                                                 F.col(lang).alias("lang"))
    counts = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    rows = []
    for language, count in sorted(counts.items()):
        part = known.where((F.col("lang") == language) & F.expr("length(text) < 20000")
                           & (F.pmod(F.xxhash64("text"), F.lit(max(1, count // sample))) == 0))
        rows += part.limit(sample).collect()
    rows.sort()
    return train([r.text for r in rows], [r.lang for r in rows])


def with_language(docs: DataFrame, network: Network | None, text: str = "text") -> DataFrame:
    """Rows ``(doc, lang_pred, score)``: ``doc`` holds the other columns, ``score`` the pooled
    probability. Texts without a letter, null ones too, get ``und`` and 0; without a trained
    network all do."""
    sent = docs.sparkSession.sparkContext.broadcast(network)
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    lettered = F.when(F.col(text).rlike(r"\p{L}"), F.col(text))
    rows = docs.select(F.struct(*others).alias("doc"), lettered.alias("text"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = sent.value.pooled(batch.column("text")) if sent.value else np.zeros((batch.num_rows, 1))
            names = sent.value.languages if sent.value else ["und"]
            best = p.argmax(1) if p.size else np.empty(0, int)
            score = p[np.arange(len(p)), best] if p.size else np.empty(0)
            yield pa.record_batch([batch.column("doc"), pa.array([names[b] if s > 0 else "und" for b, s in zip(best, score)],
                                                                pa.string()), pa.array(np.minimum(score, 1.0))],
                                  ["doc", "lang_pred", "score"])

    return rows.mapInArrow(predict, f"doc {rows.schema['doc'].dataType.simpleString()}, lang_pred string, score double")


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    network = train_on(docs.where(~held_out))
    found = with_language(docs.select("doc_id", held_out.alias("held_out"), "text"), network)
    return found.select("doc.*", "lang_pred", "score")
