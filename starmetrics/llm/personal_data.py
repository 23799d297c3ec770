"""Find and redact personal data: patterns first, then a skip-chain conditional random field.

The patterns for e-mail addresses, IP addresses, card numbers and phone numbers give spans that
always stand. People repeat such data in other forms, which no pattern catches: a phone number
without its prefix, a card number grouped in another way. The field therefore labels all tokens
with a digit or an at sign. Neighbouring tokens share potentials. Tokens with the same digits or
letters, however far apart, share a node that stands for what they have in common, and loopy message
passing carries labels through it. Where a pattern found one of them, the node has that label, so
every repetition gets the same evidence, however many there are.

The field learns from the patterns' own labels on a bounded sample of documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.llm.staging import hashed_sample
from starmetrics.llm.textscan import blocks
from starmetrics.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
SAMPLE_DOCS = 20_000   # documents that are looked through to fit the field
SURE = 0.9             # belief from which a token counts as personal data

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can't begin inside a run of digits whose first digit failed, hence the look-behind.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TOKEN = re.compile(r"[^\s]*[0-9@][^\s]*")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_EDGES = " \t\r\n.,;:!?\"'()[]{}<>"
_MARKED = np.zeros(256, bool)
_MARKED[[*b"0123456789@"]] = True

Span = tuple[int, int, int]      # kind, start, end (code points)


def _luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(reversed(digits)):
        n = int(d) * (1 + k % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """The patterns' spans, by kind and start: leftmost, without overlaps within a kind."""
    found: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            end = match.end()
            found.append((0, start, end))
        at = text.find("@", max(at + 1, end))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((1, *m.span()))
    for kind, pattern, least, most in ((2, _CARD, 16, 19), (3, _PHONE, 8, 15)):
        for m in pattern.finditer(text):
            digits = _NOT_DIGIT.sub("", m[0])
            if least <= len(digits) <= most and (kind == 3 or _luhn(digits)):
                found.append((kind, *m.span()))
    return found


@dataclass
class Tokens:
    """Tokens with a digit or at sign: spans, features, known labels (0: none), and edges."""

    spans: list[tuple[int, int]]
    features: np.ndarray
    labels: np.ndarray
    chain: np.ndarray       # i: tokens i and i + 1 stand side by side
    skip: np.ndarray        # pairs of a token and the node of a key that it shares with others


def _keys(token: str) -> list[str]:
    """What a token has in common with the same data written differently."""
    digits = _NOT_DIGIT.sub("", token)
    keys = [token.strip(_EDGES).lower()]
    if len(digits) >= 7:
        keys.append(digits[-7:])
    if "@" in token:
        keys.append(token.split("@")[0].lower())
    return keys


def _shared_nodes(keys: list[list[str]]) -> np.ndarray:
    """Pairs of a token and a node, a node for each key of several tokens. A key whose tokens all
    share another key too adds nothing and has no node."""
    holders: dict[str, dict[int, None]] = {}
    for i, names in enumerate(keys):
        for key in names:
            holders.setdefault(key, {})[i] = None
    pairs, nodes = [], 0
    for key, tokens in holders.items():
        others = (k for k in keys[next(iter(tokens))] if k != key)
        if len(tokens) > 1 and not any(
                tokens.keys() <= holders[k].keys() and (len(tokens) < len(holders[k]) or k < key) for k in others):
            pairs += [(i, nodes) for i in tokens]
            nodes += 1
    return np.array(pairs, np.int64).reshape(-1, 2)


def tokens_of(text: str, known: list[Span]) -> Tokens:
    spans, features, keys = [], [], []
    for m in _TOKEN.finditer(text):
        token = m[0].strip(_EDGES) or m[0]
        start = m.start() + m[0].find(token)
        n, digits = len(token), _NOT_DIGIT.sub("", token)
        letters = sum(c.isalpha() for c in token)
        features.append((1, "@" in token, "@" in token and "." in token.split("@")[-1], token.count(".") == 3,
                         token.count(".") in (1, 2), "-" in token, m[0][0] == "+", m[0][0] == "(", letters > 0,
                         letters > len(digits), len(digits) < 3, 3 <= len(digits) < 5, len(digits) == 7,
                         8 <= len(digits) < 16, 16 <= len(digits) < 20,
                         16 <= len(digits) < 20 and not letters and _luhn(digits), len(digits) >= 20, n > 24))
        keys.append(_keys(token))
        spans.append((start, start + n))
    starts, ends = (np.array([s[k] for s in spans], np.int64) for k in (0, 1))
    labels = np.zeros(len(spans), np.int64)
    for kind, start, end in known:
        labels[(starts < end) & (ends > start) if len(known) < 50 else
               slice(np.searchsorted(ends, start, "right"), np.searchsorted(starts, end))] = kind + 1
    chain = np.flatnonzero(starts[1:] - ends[:-1] <= 3) if len(spans) else np.empty(0, np.int64)
    return Tokens(spans, np.array(features, float).reshape(len(spans), -1), labels, chain, _shared_nodes(keys))


def _label_counts(skip: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How many tokens of each shared node have each label."""
    counts = np.zeros((skip[:, 1].max(initial=-1) + 1, y.shape[1]))
    np.add.at(counts, skip[:, 1], y[skip[:, 0]])
    return counts


@dataclass
class Field:
    """Log potentials: of features and labels, of side-by-side labels, of a token and its shared node."""

    unary: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def fit_field(texts: list[str], rounds: int = 300, rate: float = 0.5) -> Field:
    """Fit by pseudo-likelihood: each token's label given its features, its neighbours' labels and
    those that the other tokens give its shared nodes.

    Repeated data is rare in any one document, so the skip potentials start from the belief
    that equal tokens share their label, and move with the evidence.
    """
    size = len(KINDS) + 1
    docs = [tokens_of(t, pattern_spans(t)) for t in texts]
    docs = [d for d in docs if d.spans]
    field = Field(np.zeros((docs[0].features.shape[1] if docs else 18, size)), np.zeros((size, size)),
                  3.0 * np.eye(size))
    if not docs:
        field.unary[0, 0] = 10.0      # nothing to learn from: label nothing
        return field
    first = np.cumsum([0] + [len(d.spans) for d in docs])
    x, labels = np.concatenate([d.features for d in docs]), np.concatenate([d.labels for d in docs])
    chain = np.concatenate([d.chain + f for d, f in zip(docs, first)])
    nodes = np.cumsum([0] + [d.skip[:, 1].max(initial=-1) + 1 for d in docs])
    skip = np.concatenate([d.skip + [f, n] for d, f, n in zip(docs, first, nodes)])
    y = np.eye(size)[labels]
    left, right, far = np.zeros_like(y), np.zeros_like(y), np.zeros_like(y)
    left[chain + 1], right[chain] = y[chain], y[chain + 1]
    others = (_label_counts(skip, y)[skip[:, 1]] - y[skip[:, 0]] > 0).astype(float)
    others[others[:, 1:].any(1), 0] = 0
    np.add.at(far, skip[:, 0], others / others.sum(1, keepdims=True))
    prior = field.skip.copy()
    for _ in range(rounds):
        score = x @ field.unary + left @ field.chain + right @ field.chain.T + far @ field.skip
        p = np.exp(score - score.max(1, keepdims=True))
        error = (y - p / p.sum(1, keepdims=True)) / len(y)
        field.unary += rate * (x.T @ error - 1e-4 * field.unary) * 4
        field.chain += rate * (left.T @ error + error.T @ right - 1e-3 * field.chain)
        step = far.T @ error
        field.skip += rate * ((step + step.T) / 2 - 1e-2 * (field.skip - prior))
    return field


def beliefs(field: Field, tokens: Tokens) -> np.ndarray:
    """Each token's label probabilities, by loopy message passing until nothing changes; known
    labels are held, also by the nodes that their tokens share with others."""
    unary = tokens.features @ field.unary
    known = tokens.labels > 0
    unary[known] = -60.0
    unary[known, tokens.labels[known]] = 0.0
    found = _label_counts(tokens.skip, np.eye(unary.shape[1])[tokens.labels])
    found[:, 0] = 0
    size = len(unary)
    unary = np.concatenate([unary, np.where(found.any(1, keepdims=True) & (found == 0), -60.0, 0.0)])
    source = np.concatenate([tokens.chain, tokens.skip[:, 0]])
    target = np.concatenate([tokens.chain + 1, tokens.skip[:, 1] + size])
    edge = np.concatenate([np.repeat(field.chain[None], len(tokens.chain), 0),
                           np.repeat(field.skip[None], len(tokens.skip), 0)])
    half = len(source)
    source, target = np.concatenate([source, target]), np.concatenate([target, source])
    edge = np.concatenate([edge, edge.transpose(0, 2, 1)])
    back = np.concatenate([np.arange(half, 2 * half), np.arange(half)])
    message = np.zeros((2 * half, unary.shape[1]))
    total = unary.copy()
    step, least, since = 0.5, np.inf, 0
    while half:
        score = (total[source] - message[back])[:, :, None] + edge
        top = score.max(1)
        new = top + np.log(np.exp(score - top[:, None]).sum(1))
        change = new - new.max(1, keepdims=True) - message
        message, total = message + step * change, unary.copy()
        np.add.at(total, target, message)
        largest = step * np.abs(change).max()
        if largest < 1e-4:
            break
        # Messages that swing to and fro get shorter steps, until they rest.
        since += 1
        if largest < least / 2:
            least, since = largest, 0
        elif since == 50:
            step, since = step / 2, 0
    total = total[:size]
    p = np.exp(total - total.max(1, keepdims=True))
    return p / p.sum(1, keepdims=True)


def find_spans(text: str, field: Field) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and those that the field adds outside them."""
    base = pattern_spans(text)
    tokens = tokens_of(text, base)
    added: list[Span] = []
    open_ = np.flatnonzero(tokens.labels == 0)
    if len(open_):
        belief = beliefs(field, tokens)[open_]
        label = belief.argmax(1)
        for i, kind, sure in zip(open_.tolist(), label.tolist(), (belief.max(1) >= SURE).tolist()):
            if kind and sure:
                start, end = tokens.spans[i]
                if added and added[-1][0] == kind - 1 and i and added[-1][2] == tokens.spans[i - 1][1] \
                        and start - added[-1][2] <= 3:
                    start = added.pop()[1]
                added.append((kind - 1, start, end))
    return base, added


def fit_on(docs: DataFrame, text: str = "text", sample: int = SAMPLE_DOCS) -> Field:
    """A field fitted on those of about ``sample`` documents that hold digits or at signs."""
    rows = (hashed_sample(docs.select(F.col(text).alias("text")), "text", sample)
            .where("text rlike '[0-9@]' and length(text) < 20000").distinct().collect())
    return fit_field(sorted(r.text for r in rows))


def personal_data(docs: DataFrame, text: str = "text", field: Field | None = None,
                  redact: bool = False) -> DataFrame:
    """Spans of personal data in every text.

    Returns one row per document: ``doc`` (its other columns), ``base`` and ``added`` (arrays of
    kind, start and end in code points) and, with ``redact``, ``text`` with each span replaced
    by its kind in angle brackets. Null and empty texts have no spans.
    """
    field = field or fit_on(docs, text)
    sent = docs.sparkSession.sparkContext.broadcast(field)
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    rows = docs.select(F.struct(*others).alias("doc"), F.col(text).alias("text"))
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            base: list[list[Span]] = [[] for _ in range(len(texts))]
            added = [[] for _ in range(len(texts))]
            changed = {}
            for block in blocks(texts):
                marked = np.searchsorted(block.starts, np.flatnonzero(_MARKED[block.data]), "right") - 1
                for i in (np.unique(marked) + block.first).tolist():
                    value = texts[i].as_py()
                    base[i], added[i] = find_spans(value, sent.value)
                    if redact and (base[i] or added[i]):
                        changed[i] = _redacted(value, base[i] + added[i])
            columns = {"doc": batch.column("doc")}
            for name, found in (("base", base), ("added", added)):
                columns[name] = pa.array([[{"kind": KINDS[k], "start": a, "stop": b} for k, a, b in x] for x in found],
                                         spans)
            if redact:
                if changed:
                    at = np.zeros(len(texts), bool)
                    at[list(changed)] = True
                    texts = texts.to_pylist()
                    for i, value in changed.items():
                        texts[i] = value
                    texts = pa.array(texts, pa.string())
                columns["text"] = texts
            yield pa.record_batch(columns)

    kind = "array<struct<kind: string, start: int, stop: int>>"
    return rows.mapInArrow(search, f"doc {rows.schema['doc'].dataType.simpleString()}, base {kind}, added {kind}"
                           + (", text string" if redact else ""))


def _redacted(text: str, spans: list[Span]) -> str:
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data replaced by its kind; no row goes. A column ``n_chars``, if
    there is one, gets the new length of texts that changed."""
    clean = personal_data(docs, text, redact=True)
    columns = [F.col("text").alias(c) if c == text else F.col(f"doc.`{c}`") for c in docs.columns]
    if "n_chars" in docs.columns:
        length = F.when(F.size("base") + F.size("added") > 0, F.length("text")).otherwise(F.col("doc.n_chars"))
        columns[docs.columns.index("n_chars")] = length.cast(docs.schema["n_chars"].dataType).alias("n_chars")
    return clean.select(*columns)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and spans of personal data in every document."""
    found = personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def joined(column: str) -> str:
        names = ", ".join(repr(k) for k in KINDS)
        placed = (f"transform({column}, s -> named_struct('place', array_position(array({names}), s.kind),"
                  " 'start', s.start, 'stop', s.stop, 'kind', s.kind))")
        return f"array_join(transform(sort_array({placed}), s -> concat(s.kind, ':', s.start, ':', s.stop)), ',')"

    return found.select(
        "doc.doc_id", *(F.expr(f"cast(size(filter(base, s -> s.kind = '{k}')) as bigint) as n_{k}") for k in KINDS),
        F.expr(f"sha2({joined('base')}, 256) as base_sha256"), F.expr(f"{joined('concat(base, added)')} as spans"),
        F.size("added").cast("long").alias("n_added"))
