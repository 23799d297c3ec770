"""Encounters after late changes and deletions, and what that does to published figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.functions.dates import month_start
from starmetrics.functions.rounding import mean_dollars, pct_unrounded
from starmetrics.operators.merge import without_keys
from starmetrics.plans.loads import current_fact, publish_table, quarantine_unloadable
from starmetrics.session import default_database
from starmetrics.sources import catalog
from starmetrics.sources.tables import FACT, FACT_COLUMNS, StarTables, read_table

DELETIONS_QUARANTINE = "encounter_deletions_quarantine"


def latest_feed_rows(changes: DataFrame, deletions: DataFrame) -> DataFrame:
    """Each encounter's latest row in either feed: ``last.row`` is its new version, or
    ``last.gone`` is true. At equal times a notice wins.

    One aggregation finds the latest row of both feeds together, so an encounter with very
    many versions or notices needs no task of its own.
    """
    version = F.struct(*FACT_COLUMNS)
    feed = (changes.select("encounter_id", F.col("loaded_at").alias("at"), F.lit(False).alias("gone"),
                           version.alias("row"))
            .unionByName(deletions.select("encounter_id", F.col("deleted_at").alias("at"), F.lit(True).alias("gone")),
                         allowMissingColumns=True))
    return (feed.where("encounter_id is not null").groupBy("encounter_id")
            .agg(F.max_by(F.struct("gone", "row"), F.struct("at", "gone")).alias("last")))


def apply_latest(current: DataFrame, latest: DataFrame) -> DataFrame:
    """``current`` with each encounter of ``latest_feed_rows`` replaced, added or removed."""
    return (without_keys(current.select(*FACT_COLUMNS), latest, "encounter_id")
            .unionByName(latest.where("not last.gone").select("last.row.*")))


def apply_feeds(current: DataFrame, changes: DataFrame, deletions: DataFrame) -> DataFrame:
    """``current`` after each encounter's latest feed row: a version replaces or adds it, a
    notice removes it, and at equal times the notice wins."""
    return apply_latest(current, latest_feed_rows(changes, deletions))


def apply_encounter_changes_and_deletions(spark: SparkSession, tables_dir: str,
                                          database: str | None = None) -> DataFrame:
    """Bring the encounter table up to date from both feeds and publish it as a whole.

    Feed rows without an encounter_id go to quarantine tables. Runs that name a ``database``
    continue from its fact table; others start from the source fact.
    """
    db = database or default_database("encounters_current", tables_dir)
    catalog.ensure_database(spark, db)
    changes = quarantine_unloadable(read_table(spark, tables_dir, "encounter_changes"), db)
    deletions = quarantine_unloadable(read_table(spark, tables_dir, "encounter_deletions"), db, DELETIONS_QUARANTINE)
    return publish_table(apply_feeds(current_fact(spark, tables_dir, database), changes, deletions), db, FACT)


FEED_SQL = f"""
feed AS (
  SELECT DISTINCT {", ".join(FACT_COLUMNS)}, loaded_at AS moment, 0 AS gone FROM encounter_changes
  UNION ALL BY NAME SELECT DISTINCT encounter_id, deleted_at AS moment, 1 AS gone FROM encounter_deletions),
latest AS (
  SELECT * FROM feed WHERE encounter_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY moment DESC, gone DESC) = 1),
after_feeds AS (
  SELECT {", ".join(FACT_COLUMNS)} FROM fact_encounters WHERE encounter_id NOT IN (SELECT encounter_id FROM latest)
  UNION ALL SELECT {", ".join(FACT_COLUMNS)} FROM latest WHERE gone = 0)
"""

APPLY_ENCOUNTER_CHANGES_AND_DELETIONS_SQL = "WITH " + FEED_SQL + "SELECT * FROM after_feeds"


def restated_monthly_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, readmission and paid amount per region and month, before and after both feeds.

    An encounter that changed counts under its old region and month before, and under its
    new ones after. Both states are aggregated before they meet.
    """
    tables = StarTables.read(spark, tables_dir)
    after = apply_feeds(tables.fact_encounters, read_table(spark, tables_dir, "encounter_changes"),
                        read_table(spark, tables_dir, "encounter_deletions"))

    def monthly(fact: DataFrame, state: str) -> DataFrame:
        return (fact.join(tables.dim_facility.select("facility_id", "region"), "facility_id")
                .groupBy("region", month_start("admit_date").alias("month"))
                .agg(F.count(F.lit(1)).alias(f"encounters_{state}"),
                     pct_unrounded(F.sum("readmitted_30d"), F.count("readmitted_30d")).alias(f"readmit_pct_{state}"),
                     mean_dollars("total_paid").alias(f"avg_paid_{state}")))

    both = monthly(tables.fact_encounters, "before").unionByName(monthly(after, "after"), allowMissingColumns=True)
    return both.groupBy("region", "month").agg(
        *[F.coalesce(F.max(f"encounters_{s}"), F.lit(0)).alias(f"encounters_{s}") for s in ("before", "after")],
        *[F.max(f"{c}_{s}").alias(f"{c}_{s}") for c in ("readmit_pct", "avg_paid") for s in ("before", "after")])


RESTATED_MONTHLY_OUTCOMES_SQL = "WITH " + FEED_SQL + """,
s AS (SELECT true AS old, facility_id, admit_date, readmitted_30d, total_paid FROM fact_encounters
      UNION ALL SELECT false, facility_id, admit_date, readmitted_30d, total_paid FROM after_feeds)
SELECT f.region, CAST(date_trunc('month', s.admit_date) AS DATE) AS month,
       count(*) FILTER (WHERE old) AS encounters_before, count(*) FILTER (WHERE NOT old) AS encounters_after,
       100 * avg(readmitted_30d) FILTER (WHERE old) AS readmit_pct_before,
       100 * avg(readmitted_30d) FILTER (WHERE NOT old) AS readmit_pct_after,
       avg(total_paid) FILTER (WHERE old) AS avg_paid_before,
       avg(total_paid) FILTER (WHERE NOT old) AS avg_paid_after
FROM s JOIN dim_facility f ON s.facility_id = f.facility_id GROUP BY 1, 2
"""
