"""Window operators over aggregated rows: ranks, bins, lags, rolling means,
peer comparisons and top-k per group.

Un-partitioned windows run in a single task, so these operators are meant for
aggregated results (one row per provider, facility or month), not fact rows;
each accepts ``partition_by`` to rank within groups in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols) -> list[Column]:
    if isinstance(cols, (str, Column)):
        cols = [cols]
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _window(order, partition_by=()):
    w = Window.orderBy(*_cols(order))
    if partition_by:
        w = Window.partitionBy(*_cols(partition_by)).orderBy(*_cols(order))
    return w


def percentile_rank(df: DataFrame, order, name: str = "pctile", partition_by=()) -> DataFrame:
    """``(rank - 1) / (n - 1)``; ties share a value; 0 for a single row."""
    return df.withColumn(name, F.percent_rank().over(_window(order, partition_by)))


def quantile_bin(df: DataFrame, order, n: int = 4, name: str = "quantile", partition_by=()) -> DataFrame:
    """Cut ordered rows into ``n`` buckets whose sizes differ by at most one,
    earlier buckets larger. Put a unique key last in ``order`` for a
    deterministic result when values tie."""
    return df.withColumn(name, F.ntile(n).over(_window(order, partition_by)))


def spread_ranks(df: DataFrame, value: str, ties: list[str], parts: int = 200) -> DataFrame:
    """``df`` with each row's place over the whole table, for tables that one task can't sort.

    Adds ``rank`` (1 for the smallest ``value``, equal values share it), ``place`` (1, 2, ...,
    equal values ordered by ``ties``) and ``rows`` (of the table).

    Approximate quantiles cut the values into about ``parts`` ranges, which are sorted
    separately; the number of rows in the ranges before is then added. Equal values are always
    in the same range, so no tie crosses a border.
    """
    edges = df.select(F.percentile_approx(value, [i / parts for i in range(1, parts)], 20 * parts)).scalar()
    cut = (df.withColumn("_edges", edges)
           .withColumn("_part", F.size(F.filter("_edges", lambda edge: edge < F.col(value)))).drop("_edges"))
    sizes = cut.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    upto = Window.partitionBy(F.lit(0)).orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sizes = sizes.select("_part", (F.sum("_size").over(upto) - F.col("_size")).alias("_before"),
                         F.sum("_size").over(Window.partitionBy(F.lit(0))).alias("rows"))
    within = Window.partitionBy("_part")
    return (cut.join(sizes, "_part")
            .withColumn("rank", F.col("_before") + F.rank().over(within.orderBy(value)))
            .withColumn("place", F.col("_before") + F.row_number().over(within.orderBy(value, *ties)))
            .drop("_part", "_before"))


def tile(place: str, rows: str, n: int) -> Column:
    """The bin (1 to ``n``) of a place among ``rows``, as ``ntile`` numbers it: sizes differ by at
    most one, larger bins first."""
    return F.expr(f"""CAST(CASE WHEN {place} <= ({rows} % {n}) * ({rows} div {n} + 1)
        THEN ({place} - 1) div ({rows} div {n} + 1)
        ELSE {rows} % {n} + ({place} - 1 - ({rows} % {n}) * ({rows} div {n} + 1)) div greatest({rows} div {n}, 1) END + 1 AS INT)""")


def period_change(df: DataFrame, value: str, order, name: str = "change", lag: int = 1,
                  partition_by=()) -> DataFrame:
    """Value minus the value ``lag`` rows earlier; null on the first rows.
    Rows are counted, so a missing period is skipped, not treated as zero."""
    w = _window(order, partition_by)
    return df.withColumn(name, F.col(value) - F.lag(value, lag).over(w))


def rolling_mean(df: DataFrame, value: str, order, n: int = 3, name: str = "rolling",
                 partition_by=()) -> DataFrame:
    """Mean of this row and up to ``n - 1`` preceding rows (partial at the start)."""
    w = _window(order, partition_by).rowsBetween(-(n - 1), 0)
    return df.withColumn(name, F.avg(value).over(w))


def vs_peer(df: DataFrame, value: str, group, name: str = "vs_peer") -> DataFrame:
    """Value minus the unweighted mean of ``value`` over its group (itself included)."""
    w = Window.partitionBy(*_cols(group))
    return df.withColumn(name, F.col(value) - F.avg(value).over(w))


def top_per_group(df: DataFrame, group, order, k: int = 1, keep_ties: bool = True) -> DataFrame:
    """Rows ranked within ``k`` of the top of their group by ``order``.

    With ``keep_ties`` all rows tied at the cut are kept (``rank``), else
    exactly ``k`` rows per group (``row_number``; put a unique key in order).
    """
    w = Window.partitionBy(*_cols(group)).orderBy(*_cols(order))
    fn = F.rank() if keep_ties else F.row_number()
    return df.withColumn("_rank", fn.over(w)).filter(F.col("_rank") <= k).drop("_rank")


def top_k(df: DataFrame, order, k: int, name: str = "rank_no") -> DataFrame:
    """The first ``k`` rows by ``order`` numbered 1..k (a top-k report).

    Spark plans ``orderBy().limit()`` as a distributed take-ordered: each task
    keeps its own k best rows and only those reach the final merge.
    """
    top = df.orderBy(*_cols(order)).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*_cols(order))).cast("int"))
