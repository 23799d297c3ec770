"""Incremental loads by key: latest version per key, merge, append.

All steps are joins and aggregations on the key. ``latest_versions`` uses
``max_by`` per key (a hash aggregate with a map-side partial step), so a key
corrected many times, or exact redeliveries, never gather in one task as a
sort-based window would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITMAP_BITS = 1 << 26       # of changed keys: 8 MB in at most a million rows, whatever the tables hold


def split_loadable(changes: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(rows with a key, rows without one). Rows without a key cannot be loaded."""
    return changes.filter(F.col(key).isNotNull()), changes.filter(F.col(key).isNull())


def latest_versions(changes: DataFrame, key: str, version: str, columns: list[str]) -> DataFrame:
    """One row per key: the version with the greatest ``version`` value.

    Rows equal in (key, version) are copies, so exact repeats count once.
    Returns ``columns`` plus ``version``.
    """
    payload = [c for c in columns if c != key] + [version]
    picked = changes.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in payload]), F.col(version)).alias("_v"))
    return picked.select(key, *[F.col(f"_v.{c}").alias(c) for c in payload]).select(*columns, version)


def without_keys(current: DataFrame, changed: DataFrame, key: str) -> DataFrame:
    """Rows of ``current`` whose key is not among those of ``changed``; null keys stay.

    A bitmap of the changed keys' hashes, of one size for any input, shows which rows surely
    stay: these are neither shuffled nor sorted, and keep their order. An anti join decides
    about the others.
    """
    keys = changed.select(key)
    bit = F.pmod(F.xxhash64(key), F.lit(BITMAP_BITS))
    bitmap = (keys.select(bit.alias("_bit")).groupBy(F.expr("_bit div 64").alias("_word"))
              .agg(F.expr("bit_or(shiftleft(1L, cast(_bit % 64 as int)))").alias("_bits")))
    marked = (current.withColumn("_bit", bit).withColumn("_word", F.expr("_bit div 64"))
              .join(F.broadcast(bitmap), "_word", "left")
              .withColumn("_hit", F.expr("coalesce(shiftright(_bits, cast(_bit % 64 as int)) & 1, 0) = 1")))
    stay = marked.where("not _hit").select(*current.columns)
    return stay.unionByName(marked.where("_hit").select(*current.columns).join(keys, on=key, how="left_anti"))


def upsert(current: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Rows of ``updates`` replace or add rows of ``current`` by key."""
    return without_keys(current, updates, key).unionByName(updates.select(*current.columns))


def new_rows(current: DataFrame, candidates: DataFrame, key: str) -> DataFrame:
    """Candidate rows whose key the current table does not hold (for appends)."""
    return candidates.join(current.select(key), on=key, how="left_anti")
