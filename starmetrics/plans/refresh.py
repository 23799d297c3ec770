"""The published star schema, brought up to date from all raw feeds as one release."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.operators.keys import orphan_rows, version_changes
from starmetrics.operators.merge import upsert
from starmetrics.plans.facilities import DIM_COLUMNS, UPSERT_FACILITY_DIMENSION_SQL, conformed_facilities
from starmetrics.plans.loads import quarantine_unloadable
from starmetrics.plans.restatements import DELETIONS_QUARANTINE, FEED_SQL, apply_latest, latest_feed_rows
from starmetrics.plans.schema_docs import COLUMN_COMMENTS, TABLE_COMMENTS
from starmetrics.session import default_database
from starmetrics.sources import catalog
from starmetrics.sources.releases import ReleaseBuilder, Slice, current_slices, read_slices
from starmetrics.sources.tables import FACT, FACT_COLUMNS, FOREIGN_KEYS, PRIMARY_KEYS, StarTables, read_table

NO_CHANGES = {"added": 0, "removed": 0, "changed": 0}


def admission_month(column: str = "admit_date") -> Column:
    return F.date_format(column, "yyyy-MM")


def changed_months(spark: SparkSession, database: str, latest: DataFrame) -> list[str]:
    """Months of the released encounters that ``latest`` feed rows change, or move encounters to.

    A scan of the ids alone finds the months that hold an encounter of the feed; only their
    rows are compared with the new versions.
    """
    ids = latest.select("encounter_id")
    holding = [r[0] for r in read_slices(spark, database, FACT).select("encounter_id", "slice")
               .join(ids, "encounter_id", "left_semi").select("slice").distinct().collect()]
    old = read_slices(spark, database, FACT, holding).select(
        "encounter_id", F.col("slice").alias("old_month"), F.xxhash64(*FACT_COLUMNS).alias("old"))
    new = latest.select("encounter_id", admission_month("last.row.admit_date").alias("new_month"),
                        F.when(~F.col("last.gone"), F.xxhash64(*[f"last.row.{c}" for c in FACT_COLUMNS])).alias("new"))
    months = (new.join(old, "encounter_id", "left").where(~F.col("old").eqNullSafe(F.col("new")))
              .select(F.explode(F.array("old_month", "new_month")).alias("month")).where("month is not null"))
    return sorted(r[0] for r in months.distinct().collect())


def _refresh_fact(release: ReleaseBuilder, before: dict[str, Slice], source: DataFrame | None,
                  latest: DataFrame) -> DataFrame | None:
    """Write the months that change, keep the others, and compare old and new rows.

    Without an earlier release, ``source`` is the old state and all months are written.
    """
    if source is not None:
        after, old = apply_latest(source, latest), source.select(*FACT_COLUMNS)
        months = None
    else:
        months = changed_months(release.spark, release.database, latest)
        if not months:
            release.keep(FACT, before)
            return None
        old = read_slices(release.spark, release.database, FACT, months).select(*FACT_COLUMNS)
        after = apply_latest(old, latest).where(admission_month().isin(months))
    written = release.write(after, FACT, admission_month())
    if months is not None:
        release.keep(FACT, {m: s for m, s in before.items() if m not in months})
    new = release.spark.read.schema(old.schema).parquet(*[s.location for s in written.values()]) if written else old.limit(0)
    return version_changes(old, new, PRIMARY_KEYS[FACT])


def refresh_star(spark: SparkSession, tables_dir: str, database: str, restart: bool = False) -> DataFrame:
    """Apply the facility extract, the encounter changes and the deletion notices in ``tables_dir``
    to the star schema released in ``database``, and publish the outcome as its next release.

    The first run, and one with ``restart``, starts from the star tables in ``tables_dir``. Only
    months with changed encounters and a changed facility table are written; readers see all
    seven tables change at once. Feed rows without an encounter_id go to quarantine tables.
    """
    catalog.ensure_database(spark, database, "Hospital encounter star schema, by releases.")
    before = {} if restart else current_slices(spark, database)
    source = StarTables.read(spark, tables_dir)
    old = StarTables.from_catalog(spark, database) if before else source
    release = ReleaseBuilder(spark, database)
    release.prepare()

    changes = quarantine_unloadable(read_table(spark, tables_dir, "encounter_changes"), database)
    deletions = quarantine_unloadable(read_table(spark, tables_dir, "encounter_deletions"), database, DELETIONS_QUARANTINE)
    feed = catalog.new_version_path(spark, database, "latest_feed_rows")
    latest_feed_rows(changes, deletions).write.parquet(feed)
    compared = {FACT: _refresh_fact(release, before.get(FACT, {}), None if before else source.fact_encounters,
                                    spark.read.parquet(feed))}

    facilities = upsert(old.dim_facility.select(*DIM_COLUMNS), conformed_facilities(spark, tables_dir), "facility_id")
    differs = version_changes(old.dim_facility.select(*DIM_COLUMNS), facilities, "facility_id").first().asDict()
    for name in PRIMARY_KEYS:
        if name == FACT:
            continue
        if before and (name != "dim_facility" or not any(differs.values())):
            release.keep(name, before[name])
        else:
            release.write(facilities if name == "dim_facility" else dict(source.items())[name], name)
    for name, df in source.items():
        release.register(name, df.schema, TABLE_COMMENTS.get(name), COLUMN_COMMENTS.get(name), PRIMARY_KEYS[name])

    counts = {name: compared[name].first().asDict() if compared.get(name) is not None else NO_CHANGES for name in compared}
    counts["dim_facility"] = differs
    rows_before = {name: sum(s.row_count for s in before[name].values()) if before else df.count()
                   for name, df in old.items()}
    release.publish()

    now = dict(StarTables.from_catalog(spark, database).items())
    report = [(name, rows_before[name], sum(s.row_count for s in release.tables.get(name, {}).values()),
               *(counts.get(name, NO_CHANGES)[k] for k in ("added", "removed", "changed")), _orphans(now, name))
              for name in now]
    return spark.createDataFrame(report, "table_name string, rows_before long, rows_after long, added long, "
                                         "removed long, changed long, orphan_rows long")


def _orphans(tables: dict[str, DataFrame], name: str) -> int:
    links = [(column, tables[parent], key, column) for child, column, parent, key in FOREIGN_KEYS if child == name]
    return orphan_rows(tables[name], links).first()[0] if links else 0


def refresh_star_schema(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """What the feeds change in each of the seven star tables: rows before and after, keys added,
    removed and changed, and rows that refer to something missing.

    Runs that name a ``database`` continue from its latest release; others start from the star
    tables of ``tables_dir``.
    """
    return refresh_star(spark, tables_dir, database or default_database("star_releases", tables_dir),
                        restart=database is None)


# --- reference SQL (DuckDB) --------------------------------------------------------------------

def _table_report_sql(name: str, before: str, after: str) -> str:
    key = PRIMARY_KEYS[name]
    parents = {t: "facilities_after" if t == "dim_facility" else t for t in PRIMARY_KEYS}
    orphan = " OR ".join(f"({c} IS NOT NULL AND {c} NOT IN (SELECT {k} FROM {parents[p]} WHERE {k} IS NOT NULL))"
                         for child, c, p, k in FOREIGN_KEYS if child == name) or "false"
    return f"""
SELECT '{name}' AS table_name, (SELECT count(*) FROM {before}) AS rows_before, (SELECT count(*) FROM {after}) AS rows_after,
  (SELECT count(DISTINCT {key}) FROM {after} WHERE {key} NOT IN (SELECT {key} FROM {before} WHERE {key} IS NOT NULL)) AS added,
  (SELECT count(DISTINCT {key}) FROM {before} WHERE {key} NOT IN (SELECT {key} FROM {after} WHERE {key} IS NOT NULL)) AS removed,
  (SELECT count(DISTINCT {key}) FROM (SELECT * FROM {after} EXCEPT SELECT * FROM {before})
   WHERE {key} IN (SELECT {key} FROM {before})) AS changed,
  (SELECT count(*) FROM {after} WHERE {orphan}) AS orphan_rows"""


REFRESH_STAR_SCHEMA_SQL = (
    "WITH " + FEED_SQL + ", facilities_after AS (" + UPSERT_FACILITY_DIMENSION_SQL + ")"
    + " UNION ALL ".join(_table_report_sql(t, t, {FACT: "after_feeds", "dim_facility": "facilities_after"}.get(t, t))
                         for t in PRIMARY_KEYS))
