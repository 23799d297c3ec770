"""Publishing the star schema and loading the incremental encounter feed.

Tables are published with :func:`starmetrics.sources.catalog.publish`: each
version is written to a new folder and the table is switched to it only when
complete, so no reader ever sees a half-written table, and a load can read
the table it replaces.

At very large scale the merge rewrites the fact table (copy-on-write on plain
Parquet), but only rows whose key may have changed are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.operators.merge import latest_versions, new_rows, split_loadable, upsert
from starmetrics.plans.schema_docs import COLUMN_COMMENTS, TABLE_COMMENTS
from starmetrics.session import default_database
from starmetrics.sources import catalog
from starmetrics.sources.tables import (CATALOG_PREFIX, FACT, FACT_COLUMNS, FOREIGN_KEYS, PRIMARY_KEYS, StarTables,
                                        read_table, table_path)

FACT_KEY = "encounter_id"
VERSION = "loaded_at"
QUARANTINE = "encounter_changes_quarantine"


def _foreign_keys(table: str) -> list[tuple[str, str, str]]:
    return [(c, p, pc) for t, c, p, pc in FOREIGN_KEYS if t == table]


def publish_table(df: DataFrame, database: str, table: str,
                  bucket_by: tuple[int, str] | None = None, cluster_by: str | None = None) -> DataFrame:
    """Publish one star-schema table with its comments and key declarations."""
    return catalog.publish(df, database, table, TABLE_COMMENTS.get(table),
                           {c: t for c, t in COLUMN_COMMENTS.get(table, {}).items() if c in df.columns},
                           primary_key=PRIMARY_KEYS.get(table), foreign_keys=_foreign_keys(table),
                           bucket_by=bucket_by, cluster_by=cluster_by)


# Tables co-located on the patient key when bucketing is asked for.
_PATIENT_BUCKETED = ("fact_encounters", "dim_patient")


def publish_star(tables: StarTables, database: str, patient_buckets: int | None = None,
                 cluster_fact_by: str | None = None) -> DataFrame:
    """Publish the seven tables (schema created if missing; re-runnable) and
    report table_name, row_count and primary_key for each.

    With ``patient_buckets`` the fact and the patient dimension are bucketed
    on ``patient_id`` into that many buckets, so jobs reading the published
    tables (``catalog:<database>``) join them without shuffling either side.
    Size it so a bucket of the fact is a few hundred MB. ``cluster_fact_by``
    (e.g. ``admit_date``) instead clusters the fact's files on a column so
    date-window queries skip files.
    """
    catalog.ensure_database(tables.fact_encounters.sparkSession, database,
                            "Hospital encounter star schema.")
    report = None
    for name, df in tables.items():
        bucketing = (patient_buckets, "patient_id") if patient_buckets and name in _PATIENT_BUCKETED else None
        clustering = cluster_fact_by if name == FACT else None
        published = publish_table(df, database, name, bucketing, clustering)
        row = published.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(PRIMARY_KEYS[name]).alias("primary_key"))
        report = row if report is None else report.unionByName(row)
    return report


def publish_star_schema(spark: SparkSession, tables_dir: str, database: str | None = None,
                        patient_buckets: int | None = None, cluster_fact_by: str | None = None) -> DataFrame:
    """Publish the star schema read from ``tables_dir`` into ``database``."""
    db = database or default_database("star", tables_dir)
    return publish_star(StarTables.read(spark, tables_dir), db, patient_buckets, cluster_fact_by)


def current_fact(spark: SparkSession, tables_dir: str, database: str | None) -> DataFrame:
    """The fact table of ``database`` if it has one, else the source fact."""
    if database and catalog.table_exists(spark, database, FACT):
        return spark.table(f"{database}.{FACT}")
    return read_table(spark, tables_dir, FACT)


def quarantine_unloadable(changes: DataFrame, database: str, table: str = QUARANTINE) -> DataFrame:
    """Publish feed rows without a key to a side table; return the loadable rows."""
    loadable, unloadable = split_loadable(changes, FACT_KEY)
    catalog.publish(unloadable, database, table,
                    "Encounter feed rows that could not be loaded: the encounter_id is null.")
    return loadable


def merge_changes(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Latest version of each changed encounter replaces or adds its fact row."""
    latest = latest_versions(changes.filter(F.col(FACT_KEY).isNotNull()), FACT_KEY, VERSION,
                             list(FACT_COLUMNS))
    return upsert(current.select(*FACT_COLUMNS), latest.select(*FACT_COLUMNS), FACT_KEY)


def upsert_encounter_changes(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Merge the encounter feed into the fact table by encounter_id (latest
    ``loaded_at`` wins) and publish the new fact table.

    Rows with a null encounter_id go to a quarantine table. Runs that name a
    ``database`` continue from its fact table; others start from the source
    fact. Applying the same feed again changes nothing.
    """
    db = database or default_database("encounters_merge", tables_dir)
    catalog.ensure_database(spark, db)
    changes = quarantine_unloadable(read_table(spark, tables_dir, "encounter_changes"), db)
    merged = merge_changes(current_fact(spark, tables_dir, database), changes)
    return publish_table(merged, db, FACT)


def late_arrivals(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Feed encounters the fact does not hold yet, one row each (latest version)."""
    loadable = changes.filter(F.col(FACT_KEY).isNotNull())
    latest = latest_versions(loadable, FACT_KEY, VERSION, list(FACT_COLUMNS)).select(*FACT_COLUMNS)
    return new_rows(current, latest, FACT_KEY)


LATE = "late_encounters"
SOURCE = "source_encounters"


def _start_from_source(spark: SparkSession, tables_dir: str, db: str) -> None:
    """Make the fact of ``db`` a view of the source's own files and an empty table for late rows."""
    if tables_dir.startswith(CATALOG_PREFIX):
        source = f"{tables_dir[len(CATALOG_PREFIX):]}.{FACT}"
    else:
        source = f"{db}.{SOURCE}"
        catalog.switch_table(spark, db, SOURCE, table_path(tables_dir, FACT), "Encounters where they were first stored.")
    columns = ", ".join(FACT_COLUMNS)
    catalog.publish(spark.table(source).select(*FACT_COLUMNS).limit(0), db, LATE, "Encounters that arrived late.",
                    primary_key=FACT_KEY)
    spark.sql(f"CREATE OR REPLACE VIEW {db}.{FACT} COMMENT 'All encounters: the stored ones and those that arrived late.' "
              f"AS SELECT {columns} FROM {source} UNION ALL SELECT {columns} FROM {db}.{LATE}")


def append_late_encounters(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Incremental load by append: add feed encounters the fact table lacks.

    Corrections to existing encounters are ignored by this load. Only the new
    rows are written, and no existing file is touched; a re-run with the same
    feed appends nothing. The first run in a ``database`` without a fact table,
    and every run that names none, starts from the source fact, whose files
    stay where they are and become part of the table.
    """
    db = database or default_database("encounters_append", tables_dir)
    catalog.ensure_database(spark, db)
    if database is None or not catalog.table_exists(spark, db, FACT):
        _start_from_source(spark, tables_dir, db)
    current = spark.table(f"{db}.{FACT}")
    additions = late_arrivals(current, read_table(spark, tables_dir, "encounter_changes"))
    # Materialize the additions before writing into the table they were computed from.
    staged_path = catalog.new_version_path(spark, db, "_staged_appends")
    additions.write.mode("errorifexists").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    if not staged.isEmpty():
        catalog.append(staged, db, LATE if catalog.table_exists(spark, db, LATE) else FACT)
    return spark.table(f"{db}.{FACT}")


# --- reference SQL (DuckDB) --------------------------------------------------------------------

_FACT_LIST = ", ".join(FACT_COLUMNS)

_LATEST_CHANGES_SQL = f"""
latest AS (
  SELECT {_FACT_LIST} FROM (SELECT DISTINCT * FROM encounter_changes WHERE encounter_id IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY loaded_at DESC) = 1)
"""

UPSERT_ENCOUNTER_CHANGES_SQL = "WITH " + _LATEST_CHANGES_SQL + f"""
SELECT {_FACT_LIST} FROM fact_encounters WHERE encounter_id NOT IN (SELECT encounter_id FROM latest)
UNION ALL SELECT * FROM latest
"""

APPEND_LATE_ENCOUNTERS_SQL = "WITH " + _LATEST_CHANGES_SQL + f"""
SELECT {_FACT_LIST} FROM fact_encounters
UNION ALL SELECT * FROM latest WHERE encounter_id NOT IN (SELECT encounter_id FROM fact_encounters)
"""

PUBLISH_STAR_SCHEMA_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, '{k}' AS primary_key FROM {t}"
    for t, k in PRIMARY_KEYS.items())
