"""Whitening and vector codes against brute force, and the string kernel against its definition.
All rows, insults included, are made up for the tests."""

import hashlib
import random
from itertools import combinations

import numpy as np
import pytest

from starmetrics.llm import toxicity, vector_codes, whitening

VECTORS = "vec_id long, embedding array<float>, label int, n long, code string"   # the last two only clash


def odd_vectors(n=200, width=16):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(size=width).astype(np.float32)], i % 3 or None) for i in range(n)]
    return rows + rows[:2] + [(n, None, 1), (n + 1, [1.0, None] + [0.0] * (width - 2), 1),
                              (n + 2, [float("nan")] * width, 1), (n + 3, [float("inf")] + [0.0] * (width - 1), None),
                              (n + 4, [0.5, 0.25], 1), (n + 5, [], 2), (None, [0.1] * width, 2)]


def usable(rows, width=16):
    kept = [(i, v + [0.0] * (width - len(v)), l) for i, v, l in rows if v is not None
            and all(x is not None and np.isfinite(x) for x in v)]
    return kept, np.array([np.float32(v).astype(float) for _, v, _ in kept])


def frame(spark, rows):
    return spark.createDataFrame([(i, v, l, 7, "x") for i, v, l in rows], VECTORS).repartition(3)


def test_whitened_embeddings_equal_brute_force(spark):
    rows = odd_vectors()
    got = whitening.whitened_embeddings(frame(spark, rows)).collect()
    kept, values = usable(rows)
    x = np.floor(1024 * values).astype(np.int64) + 100_000
    away = len(x) * x - x.sum(axis=0)
    e, v = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    e, v = e[::-1], v[:, ::-1]
    z = np.abs((away / len(x)) @ v[:, :8] / np.sqrt(e[:8]))
    want = sorted((-1 if i is None else i, k + 1, len(x), int((away[r] ** 2).sum()), round(z[r, k], 8), round(e[k] / e.sum(), 10))
                  for r, (i, _, _) in enumerate(kept) for k in range(8))
    assert sorted((-1 if r.vec_id is None else r.vec_id, r.component, r.n, r.deviation, round(abs(r.whitened), 8),
                   round(r.explained, 10)) for r in got) == want
    assert len({r.identity_error for r in got}) == 1 and got[0].identity_error < 1e-9


@pytest.mark.parametrize("values", [np.r_[np.full(4, 7.0), 7 + 1e-9 * np.arange(4), np.arange(1.0, 9.0)],
                                    np.zeros(16), np.r_[np.zeros(12), np.arange(1.0, 5.0)]])
def test_eigenvectors_of_clustered_eigenvalues(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(16, 16)))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, x = whitening.refined_eigenvectors(matrix)
    assert np.allclose(found, np.sort(values)[::-1], atol=1e-13)
    assert np.abs(x.T @ x - np.eye(16)).max() < 1e-15 and np.abs(matrix @ x - x * found).max() < 1e-14


def test_vectors_without_variance_and_empty_tables(spark):
    same = whitening.whitened_embeddings(frame(spark, [(1, [0.5, 0.25], None)] * 3)).collect()
    assert len(same) == 6 and {(r.whitened, r.deviation, r.explained, r.identity_error) for r in same} == {(None, 0, None, None)}
    for rows in ([], [(1, None, 2)]):
        assert whitening.whitened_embeddings(frame(spark, rows)).isEmpty()
        assert vector_codes.vector_codes(frame(spark, rows)).isEmpty()


def test_vector_codes_equal_brute_force(spark):
    rows = odd_vectors(width=32)
    got = vector_codes.vector_codes(frame(spark, rows)).collect()
    kept, values = usable(rows, 32)
    order = sorted(range(len(kept)), key=lambda r: (kept[r][0] is None, kept[r][0] or 0))
    x = np.floor(256 * values).astype(int)[order].reshape(-1, 16, 2)
    books = x[:64].transpose(1, 0, 2).copy()

    def assign():
        far = ((x[:, :, None, :] - books[None]) ** 2).sum(axis=3)
        return far.argmin(axis=2), far.min(axis=2).sum(axis=1)

    for _ in range(2):
        chosen, _ = assign()
        for p in range(16):
            for k in set(chosen[:, p]):
                members = x[chosen[:, p] == k, p]
                books[p, k] = members.sum(axis=0) // len(members)
    chosen, error = assign()
    of_label = {l: sum(int(e) for e, r in zip(error, order) if kept[r][2] == l) for l in (None, 1, 2)}
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    want = [(kept[r][0], "".join(f"{c:02x}" for c in row), int(e), of_label[kept[r][2]], digest)
            for r, row, e in zip(order, chosen, error)]
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in got)


def test_kernel_counts_shared_runs_of_letters():
    def runs(word):
        word, found = " " + word + " ", {}
        for at in combinations(range(len(word)), 4):
            if at[3] - at[0] <= toxicity.REACH and (at[0] or at[3] < len(word)):
                key = "".join(word[i] for i in at)
                found[key] = found.get(key, 0) + toxicity.DECAY ** (at[3] - at[0] + 1)
        return found

    words = ["blorgish", "blorgísh", "blxorgish", "plain", "it"]
    size = toxicity._norm(np.array([len(w) for w in words]))
    want = [[sum(n * runs(b).get(k, 0) for k, n in runs(a.replace("í", "i")).items()) / size[i] / size[j]
             for j, b in enumerate(words[:1])] for i, a in enumerate(words)]
    assert np.allclose(toxicity.kernel(words, words[:1]), want, atol=1e-6)


def test_toxic_texts_are_found_with_altered_insults(spark):
    rng = random.Random(3)
    plain = ["".join(rng.choice("aeiou") + rng.choice("bdklmnrst") for _ in range(rng.randint(1, 4))) for _ in range(400)]
    insults = ["blorgish", "snivvet", "grumpfel"]

    def text(*extra):
        words = [rng.choice(plain) for _ in range(60)] + list(extra)
        rng.shuffle(words)
        return ". ".join(" ".join(words[i:i + 12]) for i in range(0, len(words), 12))

    rows = [(i, text(*rng.sample(insults, 2)) if i % 5 == 0 else text(), int(i % 5 == 0)) for i in range(400)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, toxic string")
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([(i, y, 0) for i, _, y in rows], "doc_id long, toxic int, text int"))
    bad = [text("blorgish", "Grumpfel!"), text("blor-gish", "snivvett"), text("g r u m p f e l", "SNIVVET")]
    fine = [text() for _ in range(20)] + [None, "", " \n", "...", "日本 語", "x" * 100_000]
    new = spark.createDataFrame(list(enumerate(bad + fine)), "doc_id long, text string")
    score = {r.doc_id: r.score for r in toxicity.toxicity_scores(new, model).collect()}
    assert [score[i] >= 0.5 for i in range(len(score))] == [True] * len(bad) + [False] * len(fine)


def test_toxicity_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    for d, l in ((docs, labels), (docs, labels.limit(0)), (docs.limit(0), labels)):
        scores = toxicity.toxicity_scores(d, toxicity.fit_toxicity(d, l)).collect()
        assert len(scores) == d.count() and all(0 <= r.score <= 1 for r in scores)
