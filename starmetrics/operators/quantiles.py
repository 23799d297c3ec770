"""Exact quantiles of large groups, spread over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(rows: DataFrame, group: str, columns: list[str], points: list[float],
                    width: float = 100.0) -> DataFrame:
    """Per group: ``rows``, and for each column an array of its quantiles at ``points``.

    Quantiles are interpolated linearly between neighbouring ranks; null values have no rank.
    Equal values are counted together, then the counts are added up over bins of ``width``.
    Running totals of the bins tell which ones hold the wanted ranks, and only the values of
    those are sorted. So no task holds all values of a group, however large it is.
    """
    pair = F.explode(F.array(*[F.struct(F.lit(i).alias("column"), F.col(c).cast("double").alias("value"))
                               for i, c in enumerate(columns)]))
    counts = (rows.select(F.col(group).alias("group"), pair.alias("p")).groupBy("group", "p.column", "p.value")
              .agg(F.count(F.lit(1)).alias("n")).withColumn("bin", F.floor(F.col("value") / width)))
    whole = Window.partitionBy("group", "column")
    bins = (counts.groupBy("group", "column", "bin").agg(F.sum("n").alias("held"))
            .withColumn("rows", F.sum("held").over(whole))
            .withColumn("ranked", F.sum(F.when(F.col("bin").isNotNull(), F.col("held"))).over(whole))
            .where("bin is not null")
            .withColumn("upto", F.sum("held").over(whole.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0))))
    place = [F.lit(p) * (F.col("ranked") - 1) for p in points]
    wanted = F.explode(F.array(*[
        F.struct(F.lit(i).alias("point"), rank(x).cast("long").alias("rank"), (x - F.floor(x)).alias("part"))
        for i, x in enumerate(place) for rank in (F.floor, F.ceil)]))
    ranks = (bins.withColumn("w", wanted).where("w.rank < upto and w.rank >= upto - held")
             .select(F.col("group").alias("g"), F.col("column").alias("c"), F.col("bin").alias("b"), "rows", "w.*",
                     (F.col("upto") - F.col("held")).alias("before")).distinct())
    inside = Window.partitionBy("group", "column", "point", "rank").orderBy("value")
    found = (counts.join(ranks, F.col("group").eqNullSafe(F.col("g")) & (F.col("column") == F.col("c"))
                         & (F.col("bin") == F.col("b")))
             .withColumn("upto", F.col("before") + F.sum("n").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
             .where("rank < upto and rank >= upto - n"))
    low, high = F.min("value"), F.max("value")
    quantiles = found.groupBy("group", "column", "point").agg(
        F.max("rows").alias("rows"), (low + (high - low) * F.max("part")).alias("quantile"))
    return quantiles.groupBy(F.col("group").alias(group)).agg(F.max("rows").alias("rows"), *[
        F.array(*[F.max(F.when((F.col("column") == i) & (F.col("point") == k), F.col("quantile")))
                  for k in range(len(points))]).alias(c) for i, c in enumerate(columns)])
