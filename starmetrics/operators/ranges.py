"""Looking values up in a table of ranges, without comparing every value with every range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_range(values: DataFrame, value: str, ranges: DataFrame, order: str, width: float = 10.0) -> DataFrame:
    """``values`` with the other columns of the first range (by ``order``) that holds ``value``.

    ``ranges`` has the columns ``low`` and ``high``, both included; ranges may overlap or leave
    gaps. Values in none, and nulls, get nulls.

    The number line is cut into buckets of ``width``. Each range is listed under its buckets, so
    values meet only ranges of their own bucket, in an ordinary join; a good width is that of a
    typical range. Each distinct value is looked up once, however many rows have it.
    """
    found = [c for c in ranges.columns if c not in ("low", "high", order)]
    listed = ranges.where("low <= high").select(
        F.explode(F.sequence(F.floor(F.col("low") / width), F.floor(F.col("high") / width))).alias("_bucket"),
        "low", "high", F.struct(order, *found).alias("_range"))
    distinct = (values.select(F.col(value).alias("_value")).where("_value is not null").distinct()
                .withColumn("_bucket", F.floor(F.col("_value") / width)))
    first = (distinct.join(listed, "_bucket").where("_value between low and high")
             .groupBy("_value").agg(F.min("_range").alias("_range")))
    return (values.join(first, values[value] == first["_value"], "left")
            .select(*[values[c] for c in values.columns], *[F.col(f"_range.{c}").alias(c) for c in found]))
