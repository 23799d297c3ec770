"""Quality scores learned from preferences: which of two documents is the better one.

Every labelled pair of a good and a bad document is a preference. A linear score of the text's
measures is fitted by logistic loss to the pairs' differences (Bradley-Terry), so it learns the
order of documents whatever their shares are. The score's quantile at the labelled share of bad
documents then becomes the threshold between good and bad.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.llm.quality_rules import with_measures
from starmetrics.llm.staging import Staged, hashed_sample
from starmetrics.sources.tables import read_table

SAMPLE = 20_000        # labelled documents that the ranking is fitted on
PAIRS = 200_000        # preference pairs drawn from them
THRESHOLD = 0.3        # score at the quantile that parts good from bad

# Measures as shares that level off, so that no extreme text outweighs the rest.
FEATURES = {
    "symbols": "least(n_symbols / greatest(word_chars, 1), 0.1) * 10",
    "repeated_runs": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "echoes": "least(n_echoes / greatest(n_words, 1), 0.25) * 4",
    "capitals": "least(n_upper / greatest(word_chars, 1), 0.5) * 2",
    "sentence_ends": "least(n_stops / greatest(n_words, 1), 1.5)",
    "no_sentences": "cast(n_stops < 0.02 * n_words as double)",
    "markup": "least(n_bars / greatest(word_chars, 1), 0.05) * 20",
    "digits": "least(n_digits / greatest(word_chars, 1), 0.5)",
    "long_words": "least(word_chars / greatest(n_words, 1), 20) / 20",
    "short": "1 / (1 + n_words / 10)",
}


@dataclass
class Ranking:
    weights: list[float]
    threshold: float
    scale: float

    def score(self) -> Column:
        """The score between 0 and 1 of a row with the measures of a text."""
        raw = sum((F.expr(f"cast({e} as double)") * w for e, w in zip(FEATURES.values(), self.weights)), F.lit(0.0))
        base = float(np.log(THRESHOLD / (1 - THRESHOLD)))
        return 1 / (1 + F.exp(F.greatest(-((raw - self.threshold) / self.scale + base), F.lit(-700.0))))


def fit_ranking(features: np.ndarray, good: np.ndarray, pairs: int = PAIRS, rounds: int = 500) -> Ranking:
    """Fit weights to pairs of a good and a bad row, each row being drawn about equally often.

    Without both kinds of labels there is nothing to rank: all weights are then zero.
    """
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    width = features.shape[1] if features.ndim == 2 else len(FEATURES)
    if not len(better) or not len(worse):
        return Ranking([0.0] * width, 0.0, 1.0)
    rng = np.random.default_rng(7)
    n = max(min(pairs, len(better) * len(worse)), len(better), len(worse))
    difference = (features[rng.permutation(np.resize(better, n))] - features[rng.permutation(np.resize(worse, n))])
    weights, momentum = np.zeros(width), np.zeros(width)
    for _ in range(rounds):
        wrong = 1 / (1 + np.exp(np.clip(difference @ weights, -50, 50)))
        momentum = 0.9 * momentum + difference.T @ wrong / n - 1e-3 * weights
        weights += momentum
    score = features @ weights
    share = len(worse) / len(good)
    low, high = np.quantile(score, [max(0.0, share - 0.01), min(1.0, share + 0.01)])
    return Ranking(weights.tolist(), float((low + high) / 2), float(max(score.std(), 1e-9)) / 4)


def ranking_from_labels(measured: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Ranking:
    """Fit to about ``sample`` labelled rows, picked by a hash of their id."""
    labels = labels.where("quality is not null").select("doc_id", "quality")
    rows = (measured.join(hashed_sample(labels, "doc_id", sample), "doc_id")
            .selectExpr("quality", *(f"cast({e} as double) as {n}" for n, e in FEATURES.items()))
            .collect())
    rows.sort()
    features = np.array([r[1:] for r in rows], float).reshape(-1, len(FEATURES))
    return fit_ranking(features, np.array([r[0] == 1 for r in rows], bool))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of every document, from the labels of four fifths of them.

    Null and empty texts get the score of a text without words; repeated rows equal scores.
    A document without an id is never held out.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    measured = Staged(spark, "ranking").save(
        with_measures(docs, whole=False).select("doc.*", "*").drop("doc"), "measures")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    ranking = ranking_from_labels(measured.where(~held_out), read_table(spark, tables_dir, "labels"))
    return (measured.select("doc_id", held_out.alias("held_out"), ranking.score().alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
