"""A small table of encounter outcomes that both encounter feeds keep up to date.

The summary holds sums and counts per facility, month, clinical category, encounter type and
payer type, so dashboards add up the groups that a filter leaves and never read encounters.

The feeds are read as one stream. For each batch of it, encounters whose latest version has
changed leave their old group and enter their new one. The new summary and the batch's feed
rows, which later batches need to know what is latest, are published as one release. So after
a stop either all of a batch has counted or nothing of it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.functions.dates import month_start
from starmetrics.functions.rounding import cents
from starmetrics.operators.joins import star_join
from starmetrics.plans.restatements import FEED_SQL
from starmetrics.plans.streaming_loads import feed_pattern
from starmetrics.session import default_database, work_root
from starmetrics.sources import catalog
from starmetrics.sources.releases import ReleaseBuilder, current_slices, read_slices
from starmetrics.sources.tables import SCHEMAS, StarTables, table_path

SUMMARY, LOG = "outcome_summary", "summarized_feed_rows"
GROUPS = ["facility_id", "month", "clinical_category", "encounter_type", "payer_type", "facility_name", "region"]
COUNTS = {"encounters": "1", "readmissions": "readmitted_30d", "deaths": "mortality_flag",
          "complications": "complication_flag", "stay_days": "length_of_stay_days",
          "paid_encounters": "total_paid is not null"}
AMOUNTS = {"charges": "total_charges", "paid": "total_paid"}
_USED = ["patient_id", "provider_id", "facility_id", "primary_icd10_code", "encounter_type", "payer_type", "admit_date",
         "length_of_stay_days", "total_charges", "total_paid", "readmitted_30d", "mortality_flag", "complication_flag"]
COMPACT_AT = 20      # batches of feed rows that are kept apart
COMMENT = "Encounter outcomes per facility, month, clinical category, encounter type and payer type; sums add up over any groups."


def summarize(encounters: DataFrame, tables: StarTables) -> DataFrame:
    """Sums per group of ``encounters``; their column ``sign`` is 1 for those that enter a group and -1 for
    those that leave it. Amounts are kept to the cent, so that what enters and leaves cancels out."""
    rows = star_join(tables, ["provider", "facility", "diagnosis"], fact=encounters, columns={
        "provider": ["specialty"], "facility": ["facility_name", "region"], "diagnosis": ["clinical_category"]})
    return rows.groupBy(*[month_start("admit_date").alias("month") if g == "month" else g for g in GROUPS]).agg(
        *[F.sum(F.coalesce(F.expr(value).cast("long"), F.lit(0)) * F.col("sign")).alias(name) for name, value in COUNTS.items()],
        *[F.coalesce(F.sum(cents(c) * F.col("sign")) / 100, F.lit(0)).cast("decimal(38,2)").alias(name)
          for name, c in AMOUNTS.items()])


def _added_up(parts: DataFrame) -> DataFrame:
    return (parts.groupBy(*GROUPS)
            .agg(*[F.sum(c).alias(c) for c in COUNTS], *[F.sum(c).cast("decimal(38,2)").alias(c) for c in AMOUNTS])
            .where("encounters > 0"))


def _latest(rows: DataFrame) -> DataFrame:
    """The latest feed row of each encounter; at equal times a deletion notice wins."""
    return rows.groupBy("encounter_id").agg(F.max_by(F.struct("at", "gone", "row"), F.struct("at", "gone")).alias("last"))


def _moves(rows: DataFrame, log: DataFrame, fact: DataFrame) -> DataFrame:
    """What the feed rows change: encounters with sign -1 as they counted so far, and with 1 as they count now."""
    batch = _latest(rows)
    ids = batch.select("encounter_id")
    before = _latest(log.join(ids, "encounter_id", "left_semi")).withColumnRenamed("last", "known")
    stored = fact.select("encounter_id", F.struct(*_USED).alias("stored")).join(ids, "encounter_id", "left_semi")
    when = F.struct("last.at", "last.gone")
    changed = (batch.join(before, "encounter_id", "left").join(stored, "encounter_id", "left")
               .where(F.col("known").isNull() | (when > F.struct("known.at", "known.gone"))))
    old = F.when(F.col("known").isNull(), F.col("stored")).when(~F.col("known.gone"), F.col("known.row"))
    new = F.when(~F.col("last.gone"), F.col("last.row"))
    both = F.explode(F.array(F.struct(F.lit(-1).alias("sign"), old.alias("row")), F.struct(F.lit(1).alias("sign"), new.alias("row"))))
    return changed.select(both.alias("m")).where("m.row is not null").select("m.sign", "m.row.*")


def _publish(release: ReleaseBuilder, summary: DataFrame, log: DataFrame) -> None:
    release.register(SUMMARY, summary.schema, COMMENT)
    release.register(LOG, log.schema, "Feed rows that the outcome summary has counted.")
    release.publish()


def _start(spark: SparkSession, tables: StarTables, database: str) -> None:
    """Summarize the starting encounters."""
    release = ReleaseBuilder(spark, database)
    release.prepare()
    summary = summarize(tables.fact_encounters.select(*_USED).withColumn("sign", F.lit(1)), tables)
    release.write(summary.coalesce(1), SUMMARY)
    _publish(release, summary, _feed_rows(spark.createDataFrame([], SCHEMAS["encounter_changes"]), "loaded_at"))


def _feed_rows(rows: DataFrame, time: str) -> DataFrame:
    version = F.struct(*_USED) if "admit_date" in rows.columns else F.lit(None).cast(_ROW_TYPE)
    return rows.where("encounter_id is not null").select(
        "encounter_id", F.col(time).alias("at"), F.lit("admit_date" not in rows.columns).alias("gone"), version.alias("row"))


_TYPES = dict(c.split() for c in SCHEMAS["fact_encounters"].split(", "))
_ROW_TYPE = "struct<" + ", ".join(f"{c}: {_TYPES[c]}" for c in _USED) + ">"


def apply_batch(rows: DataFrame, tables: StarTables, database: str) -> None:
    """Count one batch of feed rows. A batch that counted before the stream could note it changes
    nothing when it comes again, as none of its rows is later than what is known."""
    spark = rows.sparkSession
    kept = current_slices(spark, database).get(LOG, {})
    release = ReleaseBuilder(spark, database)
    log = read_slices(spark, database, LOG).drop("slice")
    current = read_slices(spark, database, SUMMARY).drop("slice")
    moves = summarize(_moves(rows, log, tables.fact_encounters), tables)
    release.write(_added_up(current.unionByName(moves)).coalesce(1), SUMMARY)
    if len(kept) < COMPACT_AT:
        release.keep(LOG, kept)
        release.write(rows, LOG, F.lit(f"batch-{release.build}"))
    else:
        release.write(_latest(log.unionByName(rows)).select("encounter_id", "last.*"), LOG)
    _publish(release, current, log)


def maintain_outcome_summary(spark: SparkSession, tables_dir: str, database: str | None = None,
                             state_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the outcome summary up to date with all feed rows that have arrived, and return it.

    Runs that name a ``database`` and ``state_dir`` go on where the last one stopped and read only new
    files; others start from the encounters of ``tables_dir``. The summary is the table
    ``outcome_summary``. Repeated and replayed rows change nothing, in whatever order they come.
    """
    db = database or default_database("outcome_summary", tables_dir)
    state = state_dir or f"{work_root(spark)}/outcome_summary/{uuid.uuid4().hex}"
    tables = StarTables.read(spark, tables_dir)
    catalog.ensure_database(spark, db)
    if database is None or not current_slices(spark, db):
        _start(spark, tables, db)

    def stream(name: str, time: str) -> DataFrame:
        reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return _feed_rows(reader.parquet(feed_pattern(table_path(tables_dir, name))), time)

    feeds = stream("encounter_changes", "loaded_at").unionByName(stream("encounter_deletions", "deleted_at"))
    (feeds.writeStream.foreachBatch(lambda rows, _: apply_batch(rows, tables, db))
     .option("checkpointLocation", f"{state}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    return outcome_summary(spark, db)


def outcome_summary(spark: SparkSession, database: str) -> DataFrame:
    """The stored summary, with amounts in dollars."""
    return spark.table(f"{database}.{SUMMARY}").select(
        *GROUPS, *list(COUNTS)[:5], *[F.col(c).cast("double").alias(c) for c in AMOUNTS], "paid_encounters")


MAINTAIN_OUTCOME_SUMMARY_SQL = "WITH " + FEED_SQL + """
SELECT e.facility_id, CAST(date_trunc('month', e.admit_date) AS DATE) AS month, d.clinical_category, e.encounter_type,
       e.payer_type, f.facility_name, f.region, count(*) AS encounters, CAST(sum(readmitted_30d) AS BIGINT) AS readmissions,
       CAST(sum(mortality_flag) AS BIGINT) AS deaths, CAST(sum(complication_flag) AS BIGINT) AS complications,
       CAST(sum(length_of_stay_days) AS BIGINT) AS stay_days, sum(total_charges) AS charges,
       coalesce(sum(total_paid), 0) AS paid, count(total_paid) AS paid_encounters
FROM after_feeds e JOIN dim_provider p ON e.provider_id = p.provider_id JOIN dim_facility f ON e.facility_id = f.facility_id
JOIN dim_diagnosis d ON e.primary_icd10_code = d.icd10_code
GROUP BY 1, 2, 3, 4, 5, 6, 7
"""
