"""Data-quality reports over the star schema and the incremental feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.operators.keys import exact_repeats, orphan_counts, primary_key_violations
from starmetrics.session import default_database
from starmetrics.sources import catalog
from starmetrics.sources.tables import FOREIGN_KEYS, PRIMARY_KEYS, StarTables, read_table

_CHECK_COLUMNS = ("table_name", "column_name", "check", "references", "violations")


def star_key_report(tables: StarTables) -> DataFrame:
    """23 rows: not_null and unique for each of the seven primary keys, and
    foreign_key orphans for each of the nine foreign keys (nulls are not
    orphans). Exact, case-sensitive comparison."""
    frames = dict(tables.items())
    parts = []
    for table, key in PRIMARY_KEYS.items():
        v = primary_key_violations(frames[table], key)
        parts.append(v.select(F.lit(table).alias("table_name"), F.lit(key).alias("column_name"),
                              F.explode(F.array(
                                  F.struct(F.lit("not_null").alias("check"), F.col("null_rows").alias("n")),
                                  F.struct(F.lit("unique").alias("check"), F.col("duplicated_values").alias("n")),
                              )).alias("c"))
                     .select("table_name", "column_name", "c.check",
                             F.lit(None).cast("string").alias("references"), F.col("c.n").alias("violations")))
    children = {}
    for child, col, parent, pcol in FOREIGN_KEYS:
        children.setdefault(child, []).append((col, frames[parent], pcol, f"{col}|{parent}.{pcol}"))
    for child, links in children.items():
        counts = orphan_counts(frames[child], links)
        labels = [label for _, _, _, label in links]
        parts.append(counts.select(F.explode(F.array(*[
            F.struct(F.lit(label.split("|")[0]).alias("column_name"),
                     F.lit(label.split("|")[1]).alias("references"),
                     F.col(f"`{label}`").alias("n")) for label in labels])).alias("c"))
            .select(F.lit(child).alias("table_name"), "c.column_name", F.lit("foreign_key").alias("check"),
                    "c.references", F.col("c.n").alias("violations")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*_CHECK_COLUMNS)


def validate_star_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared-key checks of the star schema read from ``tables_dir``."""
    return star_key_report(StarTables.read(spark, tables_dir))


VALIDATE_STAR_KEYS_SQL = " UNION ALL ".join(
    [f"""SELECT '{t}' AS table_name, '{k}' AS column_name, 'not_null' AS "check", NULL::VARCHAR AS "references",
                count(*) - count({k}) AS violations FROM {t}
         UNION ALL SELECT '{t}', '{k}', 'unique', NULL,
                (SELECT count(*) FROM (SELECT {k} FROM {t} WHERE {k} IS NOT NULL GROUP BY 1 HAVING count(*) > 1))"""
     for t, k in PRIMARY_KEYS.items()]
    + [f"""SELECT '{c}', '{col}', 'foreign_key', '{p}.{pc}',
              (SELECT count(*) FROM {c} x WHERE x.{col} IS NOT NULL
                 AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pc} = x.{col}))"""
       for c, col, p, pc in FOREIGN_KEYS])


_FEED_LINKS = (
    ("orphan_patient", "patient_id", "dim_patient", "patient_id"),
    ("orphan_provider", "provider_id", "dim_provider", "provider_id"),
    ("orphan_facility", "facility_id", "dim_facility", "facility_id"),
    ("orphan_diagnosis", "primary_icd10_code", "dim_diagnosis", "icd10_code"),
    ("orphan_procedure", "primary_procedure_code", "dim_procedure", "procedure_code"),
    ("orphan_visit_type", "visit_type_id", "dim_visit_type", "visit_type_id"),
)


def feed_report(changes: DataFrame, tables: StarTables) -> DataFrame:
    """Eight checks over every feed row: null_key, repeated_row, six orphan
    checks and multi_version (ids with more than one distinct loaded_at)."""
    frames = dict(tables.items())
    nulls = changes.agg(F.count_if(F.col("encounter_id").isNull()).cast("bigint").alias("null_key"))
    repeats = exact_repeats(changes).withColumnRenamed("repeats", "repeated_row")
    orphans = orphan_counts(changes, [(col, frames[p], pc, label) for label, col, p, pc in _FEED_LINKS])
    versions = (changes.filter(F.col("encounter_id").isNotNull())
                .groupBy("encounter_id").agg(F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last"))
                .agg(F.count_if(F.col("first") < F.col("last")).cast("bigint").alias("multi_version")))
    names = ["null_key", "repeated_row", *[label for label, *_ in _FEED_LINKS], "multi_version"]
    sources = {"null_key": nulls, "repeated_row": repeats, "multi_version": versions}
    parts = []
    for name in names:
        frame = sources.get(name, orphans)
        parts.append(frame.select(F.lit(name).alias("check"), F.col(name).alias("violations")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_encounter_changes(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Validate the feed before loading; rows with a null encounter_id are
    written to a quarantine table."""
    changes = read_table(spark, tables_dir, "encounter_changes")
    db = database or default_database("encounters_feed", tables_dir)
    catalog.publish(changes.filter(F.col("encounter_id").isNull()), db, "encounter_changes_quarantine",
                    "Encounter change rows that could not be loaded: the encounter_id is null.")
    return feed_report(changes, StarTables.read(spark, tables_dir))


VALIDATE_ENCOUNTER_CHANGES_SQL = f"""
SELECT 'null_key' AS "check", count(*) - count(encounter_id) AS violations FROM encounter_changes
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM encounter_changes) -
                                 (SELECT count(*) FROM (SELECT DISTINCT * FROM encounter_changes))
""" + "".join(f"""UNION ALL SELECT '{label}', (SELECT count(*) FROM encounter_changes x WHERE x.{col} IS NOT NULL
                 AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pc} = x.{col}))
""" for label, col, p, pc in _FEED_LINKS) + """
UNION ALL SELECT 'multi_version', (SELECT count(*) FROM (SELECT encounter_id FROM encounter_changes
                 WHERE encounter_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT loaded_at) > 1))
"""
