"""Aggregation operators: pivots, drill-down rollups, filter domains, diffs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_counts(df: DataFrame, rows: list[str], column: str, values: list[str],
                 measure: Column | None = None) -> DataFrame:
    """Long -> wide: one row per ``rows`` key, one column per listed value.

    The values are listed up front, so Spark needs no extra pass to discover
    them. A combination with no rows is null, not 0; rows whose ``column``
    value is not listed count in no column.
    """
    agg = measure if measure is not None else F.count(F.lit(1))
    return df.groupBy(*rows).pivot(column, values).agg(agg)


def drill(df: DataFrame, hierarchy: list[str], measures: list[Column],
          level_names: list[str] | None = None, level_col: str = "level") -> DataFrame:
    """Aggregate at every level of a hierarchy in one pass (``rollup``).

    Returns one row per group at each level plus a grand total, with
    ``level_col`` naming the level ('total', then ``level_names``) and the
    columns below a row's level null. Spark evaluates all levels from one
    scan with an Expand + partial aggregate.
    """
    names = level_names or list(hierarchy)
    gid = F.grouping_id(*hierarchy)
    out = df.rollup(*hierarchy).agg(*measures, gid.alias("_gid"))
    # grouping_id bit i (from the right) is 1 when hierarchy[-1 - i] is rolled up.
    level = F.when(F.col("_gid") == (1 << len(hierarchy)) - 1, F.lit("total"))
    for depth in range(1, len(hierarchy) + 1):
        rolled = (1 << (len(hierarchy) - depth)) - 1
        level = level.when(F.col("_gid") == rolled, F.lit(names[depth - 1]))
    return out.withColumn(level_col, level).drop("_gid")


def filter_domains(df: DataFrame, fields: list[str]) -> DataFrame:
    """Distinct non-null values of each field as (field, value) rows.

    All fields are unpivoted in one scan and de-duplicated by a single
    aggregation (with map-side partial de-duplication), instead of one
    ``distinct`` pass per field.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in fields]))
    return (df.select(pairs.alias("p")).select("p.field", "p.value")
            .filter(F.col("value").isNotNull()).distinct())


def table_diff(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Multiset difference in both directions, tagged 'extra' / 'missing'."""
    extra = actual.exceptAll(expected).withColumn("side", F.lit("extra"))
    missing = expected.exceptAll(actual).withColumn("side", F.lit("missing"))
    return extra.unionByName(missing)


def global_row(df_agg: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Guarantee one grand-total row from a grouping-sets result.

    ``df_agg`` holds zero or one total row. A default row (``defaults`` for
    the measures, e.g. count 0; null elsewhere) is unioned under it with a
    lower priority and a global ``max_by`` keeps the best: exactly one row,
    even over empty input, with no join.
    """
    spark = df_agg.sparkSession
    cols = df_agg.columns
    types = {f.name: f.dataType for f in df_agg.schema.fields}
    fallback = spark.range(1).select(
        *[(defaults[c] if c in defaults else F.lit(None)).cast(types[c]).alias(c) for c in cols],
        F.lit(0).alias("_priority"))
    both = df_agg.select(*cols, F.lit(1).alias("_priority")).unionByName(fallback)
    best = both.agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("_priority")).alias("_row"))
    return best.select(*[F.col(f"_row.{c}").alias(c) for c in cols])
