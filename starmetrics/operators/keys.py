"""Key checks for a star schema: null and duplicate primary keys, orphan
foreign keys, and checks of an incremental feed before loading.

Each check is an aggregation or a join that Spark distributes; all foreign
keys of one child table are checked in a single scan of it (one left join per
parent on its distinct keys), not one anti join and scan per key.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """One row: ``null_rows`` (null keys) and ``duplicated_values`` (distinct
    non-null keys on more than one row)."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_rows"),
        F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).cast("bigint").alias("duplicated_values"))


def _with_orphan_flags(child: DataFrame, links: list[tuple[str, DataFrame, str, str]]) -> tuple[DataFrame, dict[str, Column]]:
    """The child's keys, and for each label whether a row's key lacks its parent.

    Parents are reduced to their distinct keys first, so duplicate parent keys
    cannot multiply rows.
    """
    rows = child.select(*sorted({c for c, _, _, _ in links}))
    flags = {}
    for i, (col, parent, pcol, label) in enumerate(links):
        keys = parent.select(F.col(pcol).alias(f"_k{i}")).distinct().withColumn(f"_hit{i}", F.lit(True))
        rows = rows.join(keys, on=rows[col] == keys[f"_k{i}"], how="left").drop(f"_k{i}")
        flags[label] = F.col(col).isNotNull() & F.col(f"_hit{i}").isNull()
    return rows, flags


def orphan_counts(child: DataFrame, links: list[tuple[str, DataFrame, str, str]]) -> DataFrame:
    """Count child rows whose non-null foreign key has no parent, for several keys at once.

    ``links`` is a list of (child column, parent frame, parent column, label).
    Returns one row with one bigint column per label.
    """
    rows, flags = _with_orphan_flags(child, links)
    return rows.agg(*[F.count_if(flag).cast("bigint").alias(label) for label, flag in flags.items()])


def orphan_rows(child: DataFrame, links: list[tuple[str, DataFrame, str, str]]) -> DataFrame:
    """One row: ``orphan_rows`` = child rows with at least one foreign key that has no parent."""
    rows, flags = _with_orphan_flags(child, links)
    return rows.agg(F.count_if(reduce(or_, flags.values())).cast("bigint").alias("orphan_rows"))


def version_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """One row comparing two versions of a table by key: keys ``added``, ``removed`` and
    ``changed`` (in any other column; null equals null). Null keys are left out.

    One aggregation over both versions: rows are compared by hashes of their other columns,
    so a repeated key needs no task of its own.
    """
    others = [c for c in before.columns if c != key]

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(key, F.xxhash64(*others).alias(name)) if others else df.select(key, F.lit(0).alias(name))

    both = side(before, "old").unionByName(side(after, "new"), allowMissingColumns=True).where(F.col(key).isNotNull())
    ends = both.groupBy(key).agg(*[f(c).alias(f"{c}_{f.__name__}") for c in ("old", "new") for f in (F.min, F.max)])
    present = F.col("old_min").isNotNull() & F.col("new_min").isNotNull()
    return ends.agg(F.count_if(F.col("old_min").isNull()).alias("added"),
                    F.count_if(F.col("new_min").isNull()).alias("removed"),
                    F.count_if(present & ((F.col("old_min") != F.col("new_min"))
                                          | (F.col("old_max") != F.col("new_max")))).alias("changed"))


def exact_repeats(df: DataFrame) -> DataFrame:
    """One row: ``repeats`` = rows that copy an earlier row (k copies count k - 1).

    Rows are grouped by 128 bits of hashes over their values and over which of them are null,
    so a task holds few bytes for each row, however wide it is. Nested values are compared whole.
    """
    nested = [F.col(f"`{c}`") for c, kind in df.dtypes if kind.startswith(("array", "struct", "map"))]
    plain = [F.col(f"`{c}`") for c, kind in df.dtypes if not kind.startswith(("array", "struct", "map"))]
    nulls = F.concat(F.lit(""), *[F.when(c.isNull(), "1").otherwise("0") for c in plain])
    rows = df.select(F.xxhash64(nulls, *plain).alias("_a"), F.xxhash64(F.lit("second"), *plain, nulls).alias("_b"), *nested)
    per_row = rows.groupBy(*[F.col(f"`{c}`") for c in rows.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("repeats"))


def value_violations(df: DataFrame, col: str, allowed: list | None = None, low=None, high=None,
                     key: str | None = None) -> DataFrame:
    """Rows whose ``col`` is outside ``allowed`` or outside ``[low, high]``
    (inclusive; either bound optional). Nulls are violations. Returns ``key``
    (when given), the column and the reason."""
    reasons = []
    if allowed is not None:
        reasons.append(F.when(~F.coalesce(F.col(col).isin(list(allowed)), F.lit(False)), F.lit("not_allowed")))
    if low is not None or high is not None:
        out_of_range = F.col(col).isNull()
        if low is not None:
            out_of_range = out_of_range | (F.col(col) < low)
        if high is not None:
            out_of_range = out_of_range | (F.col(col) > high)
        reasons.append(F.when(out_of_range, F.lit("out_of_range")))
    if not reasons:
        raise ValueError("give allowed values or a range")
    reason = F.coalesce(*reasons) if len(reasons) > 1 else reasons[0]
    cols = ([key] if key else []) + [col]
    return df.select(*cols, reason.alias("reason")).filter(F.col("reason").isNotNull())
