"""Value rules over a table: any number of them in one scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broken_rules(df: DataFrame, rules: dict[str, str], column: str = "broken_rules") -> DataFrame:
    """``df`` with the names of all rules that each row breaks.

    ``rules`` maps a name to an SQL condition that is true for bad rows; a condition that is
    null breaks nothing.
    """
    names = F.array(*[F.when(F.expr(condition), F.lit(name)) for name, condition in rules.items()])
    return df.withColumn(column, F.filter(names, lambda name: name.isNotNull()))


def count_violations(checked: DataFrame, rules: dict[str, str], column: str = "broken_rules") -> DataFrame:
    """One row per rule with its ``violations`` among rows of ``broken_rules``, 0 if none.

    All counts come from one aggregation, so the table is read once whatever the number of rules.
    """
    counts = checked.agg(*[F.count_if(F.array_contains(column, name)).alias(name) for name in rules])
    return counts.select(F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(f"`{n}`").alias("violations"))
                                             for n in rules])).alias("r")).select("r.rule", "r.violations")
