"""Quality filtering by weak supervision: rules vote, and their accuracies are estimated.

Each rule votes for a text, against it, or abstains. A model with one class of good texts and
one class of bad texts for each rule (texts full of symbols seldom repeat themselves) is
fitted by expectation maximisation to the votes of the whole corpus, which needs no labels.
It gives the accuracy of each rule within each class: a rule that often votes against texts
that all others find good loses weight. A text is kept when the posterior probability of good
quality reaches a threshold.

The fit needs only how often each pattern of votes occurs. There are at most 3 ** rules
patterns whatever the corpus size, so this small table is all that the driver sees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.llm.measures import NAMES, measure
from starmetrics.llm.staging import Staged
from starmetrics.sources.tables import read_table

# Rule: (SQL condition of a vote against the text, condition of a vote for it), else it abstains.
RULES = {
    "length": ("n_words < 5", "n_words >= 60"),
    "symbols": ("n_symbols > 0.05 * word_chars", "n_symbols < 0.01 * word_chars"),
    "repeated_runs": ("n_repeat_words > 0.3 * n_words", "n_repeat_words <= 0.1 * n_words"),
    "repeated_lines": ("n_dup_lines > 0.3 * n_lines", "n_dup_lines <= 0.1 * n_lines and n_lines > 1"),
    "echoes": ("n_echoes > 0.2 * n_words", "n_echoes < 0.05 * n_words"),
    "capitals": ("n_upper > 0.4 * word_chars", "n_upper < 0.1 * word_chars"),
    "sentence_ends": ("n_stops > 1.2 * n_words", "n_stops between 0.02 * n_words and 0.4 * n_words"),
    "markup": ("n_bars > 0.04 * word_chars", "n_bars < 0.01 * word_chars"),
}


def with_measures(docs: DataFrame, text: str = "text", whole: bool = True) -> DataFrame:
    """Rows ``(doc struct, one long per measure)``; ``whole`` keeps the text inside the struct."""
    kept = docs.columns if whole else [c for c in docs.columns if c != text]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("doc"), F.col(text).alias("text"))
    if whole:
        rows = rows.drop("text")
    place = kept.index(text) if whole else -1

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc = batch.column(0)
            texts = doc.field(place) if whole else batch.column(1)
            found = measure(texts)
            yield pa.record_batch([doc, *(pa.array(found[n]) for n in NAMES)], ["doc", *NAMES])

    return rows.mapInArrow(add, f"doc {rows.schema['doc'].dataType.simpleString()}, "
                           + ", ".join(f"{n} long" for n in NAMES))


def votes(rules: dict[str, tuple[str, str]] = RULES) -> list[Column]:
    """One column per rule: -1, 0 or 1."""
    return [F.expr(f"case when {against} then -1 when {for_} then 1 else 0 end").alias(f"vote_{name}")
            for name, (against, for_) in rules.items()]


def fit_rules(patterns: dict[tuple[int, ...], int], rounds: int = 300) -> dict[tuple[int, ...], float]:
    """Each vote pattern's probability of good quality, given how often each pattern occurs.

    Expectation maximisation over a good class and one bad class per rule, in which that rule
    always votes against. All other chances of a wrong vote are estimated; abstentions count
    as missing. It starts with a doubt about each text that some rule votes against, and holds
    a rule for slightly more reliable than the votes alone say, which settles ties.
    """
    votes_ = np.array(list(patterns), dtype=np.int8).reshape(len(patterns), -1)
    count = np.array(list(patterns.values()), dtype=float)
    against, for_ = votes_ < 0, votes_ > 0
    n_rules = votes_.shape[1]
    possible = np.column_stack([np.ones(len(votes_), bool), against])
    member = np.column_stack([0.95 * 0.3 ** against.sum(1), against * 0.5 + 1e-9])
    for _ in range(rounds):
        member = member * possible / (member * possible).sum(1, keepdims=True)
        weight = member * count[:, None]
        mass = weight.sum(0)
        wrong = (weight.T @ against + 0.01) / (weight.T @ (against | for_) * 1.05 + 1)
        wrong[1:][np.eye(n_rules, dtype=bool)] = 1 - 1e-9
        log = (np.log(mass + 1e-3) + against @ np.log(wrong).T + for_ @ np.log1p(-wrong).T)
        member = np.exp(log - log.max(1, keepdims=True))
    member = member * possible / (member * possible).sum(1, keepdims=True)
    return dict(zip(patterns, member[:, 0].tolist()))


def with_quality(measured: DataFrame, corpus: DataFrame | None = None) -> DataFrame:
    """``measured`` rows with their votes and ``quality``, their probability of being good, by
    rules fitted to ``corpus`` (the measures of a corpus that holds these rows; default: themselves)."""
    names = [f"vote_{name}" for name in RULES]
    code = sum((F.col(n) + 1) * 3 ** i for i, n in enumerate(names))
    voted = measured.select("*", *votes())
    counts = (corpus or measured).select(*votes()).groupBy(*names).count().collect()
    fitted = fit_rules({tuple(r[n] for n in names): r["count"] for r in counts}) if counts else {}
    table = measured.sparkSession.createDataFrame(
        [(sum((v + 1) * 3 ** i for i, v in enumerate(p)), q) for p, q in fitted.items()], "pattern int, quality double")
    return voted.withColumn("pattern", code.cast("int")).join(F.broadcast(table), "pattern").drop("pattern")


def keep_good_documents(docs: DataFrame, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text the fitted rules find good, with unchanged columns.

    Texts of under 20 words (null and empty ones too), or with over 30 % of their words in
    repeated runs, go. The corpus is read twice: to fit the rules and to apply them.
    """
    judged = with_quality(with_measures(docs, text), with_measures(docs, text, whole=False))
    return judged.where(~_failed()).where(F.col("quality") >= threshold).select("doc.*")


def _failed() -> Column:
    return F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")


def quality_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measures, votes, posterior quality and whether it is kept.

    Repeated rows are judged alike; null texts count as empty and fail.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    measured = Staged(spark, "quality").save(with_measures(docs, whole=False), "measures")
    return (with_quality(measured)
            .select("doc.doc_id", *NAMES[:5], _failed().alias("base_failed"), "quality",
                    *(f"vote_{name}" for name in RULES))
            .withColumn("kept", F.expr("not base_failed and quality >= 0.5")))
