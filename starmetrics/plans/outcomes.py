"""Outcome analytics: rates, scorecards, trends, peer benchmarks, pivots,
rankings and distributions over encounters.

Conventions shared by every job here:

* A rate is ``100 x flag sum / rows``. Rounded rates are computed from the
  integer counts with :func:`~starmetrics.functions.rounding.exact_round`
  (half away from zero), so they never depend on float summation order.
* Money means are taken over exact cents.
* Windows (ranks, quartiles, lags) run over aggregated rows only.
* Volume floors are parameters; rankings apply them before ranking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmetrics.functions.dates import month_start, year_window
from starmetrics.functions.rounding import (cents, exact_round, mean_dollars, mean_dollars_rounded, pct,
                                            pct_unrounded, round_difference, sum_cents)
from starmetrics.operators.aggregates import drill, global_row, pivot_counts
from starmetrics.operators.joins import encounters_enriched, star_join
from starmetrics.operators.metric_view import MetricView
from starmetrics.operators.quantiles import exact_quantiles
from starmetrics.operators.windows import spread_ranks, tile, top_k, top_per_group
from starmetrics.session import written
from starmetrics.sources.tables import StarTables

ENCOUNTER_TYPES = ["Inpatient", "Outpatient", "Emergency"]


def _rows():
    return F.count(F.lit(1))


def _flag_sum(flag: str):
    return F.sum(F.col(flag)).cast("bigint")


def _sql_pct(n: str, d: str, digits: int = 1) -> str:
    """DuckDB: 100 * n / d rounded half away from zero to ``digits``, from integers."""
    k = 100 * 10 ** digits
    return (f"(CASE WHEN {d} = 0 THEN NULL ELSE "
            f"((2 * {k} * CAST({n} AS BIGINT) + {d}) // (2 * {d})) / {10 ** digits}.0 END)")


def _sql_mean_round(s: str, d: str, digits: int) -> str:
    """DuckDB: s / d rounded half away from zero (non-negative s), from integers."""
    k = 10 ** digits
    return (f"(CASE WHEN {d} = 0 THEN NULL ELSE "
            f"((2 * {k} * CAST({s} AS HUGEINT) + {d}) // (2 * {d})) / {k}.0 END)")


def _sql_mean_dollars(c: str, cond: str | None = None) -> str:
    """DuckDB: mean of a dollar column over exact cents, as the Spark jobs compute it."""
    cents = f"CAST(round({c} * 100) AS BIGINT)"
    if cond:
        cents = f"CASE WHEN {cond} THEN {cents} END"
    return f"(sum({cents})::DOUBLE / nullif(count({cents}), 0)::DOUBLE / 100.0)"


def _headline_procedure(fact: DataFrame) -> Column:
    """Scalar subquery: the most frequent real procedure code (ties: smallest code)."""
    top = (fact.filter(F.col("primary_procedure_code") != "NONE")
           .groupBy("primary_procedure_code").agg(_rows().alias("n"))
           .orderBy(F.desc("n"), F.asc("primary_procedure_code")).limit(1))
    return top.select("primary_procedure_code").scalar()


_HEADLINE_SQL = ("(SELECT primary_procedure_code FROM fact_encounters "
                 "WHERE primary_procedure_code <> 'NONE' GROUP BY 1 "
                 "ORDER BY count(*) DESC, 1 LIMIT 1)")


# --- governed outcome measures -----------------------------------------------------------------

def outcome_metrics(rows: DataFrame) -> MetricView:
    """Outcome measures over encounter rows carrying region and admit date.

    Measures: encounters, readmission_rate, complication_rate, mortality_rate
    (``100 x flag sum / rows``, unrounded) and avg_los. Dimensions: region,
    facility_name, month, encounter_type, payer_type. Named filter:
    ``inpatient_only``.
    """
    return MetricView(
        source=rows,
        dimensions={
            "region": F.col("region"),
            "facility_name": F.col("facility_name"),
            "month": month_start("admit_date"),
            "encounter_type": F.col("encounter_type"),
            "payer_type": F.col("payer_type"),
        },
        measures={
            "encounters": _rows(),
            "readmission_rate": pct_unrounded(F.sum("readmitted_30d"), _rows()),
            "complication_rate": pct_unrounded(F.sum("complication_flag"), _rows()),
            "mortality_rate": pct_unrounded(F.sum("mortality_flag"), _rows()),
            "avg_los": F.avg("length_of_stay_days"),
        },
        named_filters={"inpatient_only": F.col("encounter_type") == "Inpatient"},
    )


def outcome_metrics_by_region_month(spark: SparkSession, tables_dir: str,
                                    inpatient_only: bool = False) -> DataFrame:
    """Outcome measures at region x month grain, optionally inpatient only."""
    tables = StarTables.read(spark, tables_dir)
    rows = star_join(tables, ["facility"], columns={"facility": ["region", "facility_name"]})
    view = outcome_metrics(rows)
    return view.query(["encounters", "readmission_rate", "complication_rate", "mortality_rate",
                       "avg_los"], by=["region", "month"],
                      where=["inpatient_only"] if inpatient_only else [])


OUTCOME_METRICS_BY_REGION_MONTH_SQL = """
SELECT f.region, CAST(date_trunc('month', e.admit_date) AS DATE) AS month, count(*) AS encounters,
       100.0 * sum(e.readmitted_30d) / count(*) AS readmission_rate,
       100.0 * sum(e.complication_flag) / count(*) AS complication_rate,
       100.0 * sum(e.mortality_flag) / count(*) AS mortality_rate,
       avg(e.length_of_stay_days) AS avg_los
FROM fact_encounters e JOIN dim_facility f ON e.facility_id = f.facility_id
GROUP BY 1, 2
"""


# --- provider scorecards -----------------------------------------------------------------------

def provider_performance(spark: SparkSession, tables_dir: str, min_encounters: int = 200) -> DataFrame:
    """Per provider name and specialty above a volume floor: volume, rates, mean
    stay, readmission percentile rank and quartile (the floor applies first)."""
    tables = StarTables.read(spark, tables_dir)
    rows = star_join(tables, ["provider"], columns={"provider": ["provider_name", "specialty"]})
    agg = (rows.groupBy("provider_name", "specialty")
           .agg(_rows().alias("enc"), _flag_sum("readmitted_30d").alias("readmits"),
                _flag_sum("complication_flag").alias("comps"),
                F.sum("length_of_stay_days").alias("los"))
           .filter(F.col("enc") >= min_encounters)
           .withColumn("rate", F.col("readmits") / F.col("enc")))
    return spread_ranks(written(agg), "rate", ["provider_name", "specialty"]).select(
        "provider_name", "specialty", "enc",
        pct("readmits", "enc").alias("readmit_rate_pct"),
        pct("comps", "enc").alias("comp_rate_pct"),
        exact_round("los", "enc", scale=1, digits=1).alias("avg_los_days"),
        F.round((F.col("rank") - 1) / F.greatest(F.col("rows") - 1, F.lit(1)), 2).alias("readmit_pctile"),
        tile("place", "rows", 4).alias("readmit_quartile"))


PROVIDER_PERFORMANCE_SQL = """
WITH g AS (
  SELECT p.provider_name, p.specialty, count(*) AS enc, sum(e.readmitted_30d) AS readmits,
         sum(e.complication_flag) AS comps, sum(e.length_of_stay_days) AS los,
         sum(e.readmitted_30d) / count(*) AS rate
  FROM fact_encounters e JOIN dim_provider p ON e.provider_id = p.provider_id
  GROUP BY 1, 2 HAVING count(*) >= 200)
SELECT provider_name, specialty, enc, """ + _sql_pct("readmits", "enc") + """ AS readmit_rate_pct,
       """ + _sql_pct("comps", "enc") + """ AS comp_rate_pct,
       """ + _sql_mean_round("los", "enc", 1) + """ AS avg_los_days,
       round(percent_rank() OVER (ORDER BY rate), 2) AS readmit_pctile,
       CAST(ntile(4) OVER (ORDER BY rate, provider_name, specialty) AS INTEGER) AS readmit_quartile
FROM g
"""


def provider_outcomes(spark: SparkSession, tables_dir: str, floor: int = 200) -> DataFrame:
    """Complication scorecard per provider name with strictly more than ``floor`` encounters."""
    tables = StarTables.read(spark, tables_dir)
    rows = star_join(tables, ["provider"], columns={"provider": ["provider_name"]})
    agg = (rows.groupBy("provider_name")
           .agg(_rows().alias("enc"), _flag_sum("complication_flag").alias("comps"))
           .filter(F.col("enc") > floor))
    return agg.select("provider_name", "enc", pct("comps", "enc").alias("comp_rate"))


PROVIDER_OUTCOMES_SQL = """
SELECT p.provider_name, count(*) AS enc, """ + _sql_pct("sum(e.complication_flag)", "count(*)") + """ AS comp_rate
FROM fact_encounters e JOIN dim_provider p ON e.provider_id = p.provider_id
GROUP BY 1 HAVING count(*) > 200
"""


def _provider_totals(tables: StarTables) -> DataFrame:
    """Encounters and readmissions per provider id, aggregated before the
    dimension join so the join sees one row per provider, not per encounter."""
    per_id = (tables.fact_encounters.groupBy("provider_id")
              .agg(_rows().alias("encounters"), _flag_sum("readmitted_30d").alias("readmits")))
    return per_id.join(tables.dim_provider.select("provider_id", "provider_name", "specialty"),
                       "provider_id")


def top_providers_by_readmission(spark: SparkSession, tables_dir: str, k: int = 10,
                                 min_encounters: int = 200) -> DataFrame:
    """The ``k`` providers with the highest readmission rate above a volume floor."""
    totals = (_provider_totals(StarTables.read(spark, tables_dir))
              .filter(F.col("encounters") >= min_encounters)
              .withColumn("rate", F.col("readmits") / F.col("encounters")))
    top = top_k(totals, [F.desc("rate"), F.asc("provider_id")], k)
    return top.select("rank_no", "provider_id", "provider_name", "specialty", "encounters",
                      pct("readmits", "encounters").alias("readmit_rate_pct"))


TOP_PROVIDERS_BY_READMISSION_SQL = """
WITH g AS (
  SELECT e.provider_id, p.provider_name, p.specialty, count(*) AS encounters,
         sum(e.readmitted_30d) AS readmits, sum(e.readmitted_30d) / count(*) AS rate
  FROM fact_encounters e JOIN dim_provider p ON e.provider_id = p.provider_id
  GROUP BY 1, 2, 3 HAVING count(*) >= 200)
SELECT CAST(row_number() OVER (ORDER BY rate DESC, provider_id) AS INTEGER) AS rank_no,
       provider_id, provider_name, specialty, encounters,
       """ + _sql_pct("readmits", "encounters") + """ AS readmit_rate_pct
FROM g ORDER BY rate DESC, provider_id LIMIT 10
"""


def top_providers_by_volume(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` providers with the most encounters (ties by provider id)."""
    totals = _provider_totals(StarTables.read(spark, tables_dir))
    top = top_k(totals, [F.desc("encounters"), F.asc("provider_id")], k)
    return top.select("rank_no", "provider_id", "provider_name", "specialty", "encounters")


TOP_PROVIDERS_BY_VOLUME_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, e.provider_id) AS INTEGER) AS rank_no,
       e.provider_id, p.provider_name, p.specialty, count(*) AS encounters
FROM fact_encounters e JOIN dim_provider p ON e.provider_id = p.provider_id
GROUP BY 2, 3, 4 ORDER BY encounters DESC, e.provider_id LIMIT 10
"""


# --- trends ------------------------------------------------------------------------------------

def outcome_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly volume, month-over-month change, trailing 3-month mean and
    readmission rate. Months without encounters are skipped, not zero."""
    fact = StarTables.read(spark, tables_dir).fact_encounters
    monthly = (fact.groupBy(month_start("admit_date").alias("month"))
               .agg(_rows().alias("encounters"), _flag_sum("readmitted_30d").alias("readmits")))
    w = Window.orderBy("month")
    trailing = w.rowsBetween(-2, 0)
    return monthly.select(
        "month", "encounters",
        (F.col("encounters") - F.lag("encounters").over(w)).alias("mom_change"),
        exact_round(F.sum("encounters").over(trailing), F.count(F.lit(1)).over(trailing),
                    scale=1, digits=0).alias("rolling_3mo"),
        pct("readmits", "encounters").alias("readmit_rate_pct"))


OUTCOME_TREND_SQL = """
WITH m AS (
  SELECT CAST(date_trunc('month', admit_date) AS DATE) AS month, count(*) AS encounters,
         sum(readmitted_30d) AS readmits
  FROM fact_encounters GROUP BY 1)
SELECT month, encounters, encounters - lag(encounters) OVER (ORDER BY month) AS mom_change,
       """ + _sql_mean_round("sum(encounters) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)",
                             "count(*) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)", 0) + """ AS rolling_3mo,
       """ + _sql_pct("readmits", "encounters") + """ AS readmit_rate_pct
FROM m
"""


def recent_monthly_volume(spark: SparkSession, tables_dir: str, months: int = 24) -> DataFrame:
    """Monthly volume over the last ``months`` months, anchored on the latest
    admission month in the data (found by a scalar subquery, not a collect)."""
    fact = StarTables.read(spark, tables_dir).fact_encounters
    last = month_start(fact.select(F.max("admit_date")).scalar())
    recent = fact.filter(F.col("admit_date") >= F.add_months(last, -(months - 1)))
    return recent.groupBy(month_start("admit_date").alias("month")).agg(_rows().alias("encounters"))


RECENT_MONTHLY_VOLUME_SQL = """
SELECT CAST(date_trunc('month', admit_date) AS DATE) AS month, count(*) AS encounters
FROM fact_encounters
WHERE admit_date >= (SELECT date_trunc('month', max(admit_date)) - INTERVAL 23 MONTH FROM fact_encounters)
GROUP BY 1
"""


def procedure_deep_dive(spark: SparkSession, tables_dir: str, code: str | None = None) -> DataFrame:
    """For one procedure code (default: the most frequent real procedure), mean
    stay and readmission rate by admission month and facility."""
    tables = StarTables.read(spark, tables_dir)
    fact = tables.fact_encounters
    target = F.lit(code) if code is not None else _headline_procedure(fact)
    rows = star_join(tables, ["facility"], fact=fact.filter(F.col("primary_procedure_code") == target),
                     columns={"facility": ["facility_name"]})
    agg = (rows.groupBy(month_start("admit_date").alias("month"), "facility_id", "facility_name")
           .agg(_rows().alias("encounters"), F.avg("length_of_stay_days").alias("avg_los_days"),
                _flag_sum("readmitted_30d").alias("readmits")))
    return agg.select("month", "facility_id", "facility_name", "encounters", "avg_los_days",
                      pct("readmits", "encounters").alias("readmit_rate_pct"))


PROCEDURE_DEEP_DIVE_SQL = """
SELECT CAST(date_trunc('month', e.admit_date) AS DATE) AS month, e.facility_id, f.facility_name,
       count(*) AS encounters, avg(e.length_of_stay_days) AS avg_los_days,
       """ + _sql_pct("sum(e.readmitted_30d)", "count(*)") + """ AS readmit_rate_pct
FROM fact_encounters e JOIN dim_facility f ON e.facility_id = f.facility_id
WHERE e.primary_procedure_code = """ + _HEADLINE_SQL + """
GROUP BY 1, 2, 3
"""


# --- facility and region tables ----------------------------------------------------------------

def _by_facility_rows(tables: StarTables, columns: list[str]) -> DataFrame:
    return star_join(tables, ["facility"], columns={"facility": columns})


def region_outcomes_of(tables: StarTables) -> DataFrame:
    """Outcomes per facility region: volume and three rounded percentages."""
    rows = _by_facility_rows(tables, ["region"])
    agg = rows.groupBy("region").agg(
        _rows().alias("cnt"), _flag_sum("readmitted_30d").alias("r"),
        _flag_sum("mortality_flag").alias("m"), _flag_sum("complication_flag").alias("c"))
    return agg.select("region", "cnt", pct("r", "cnt").alias("readmit_pct"),
                      pct("m", "cnt", digits=2).alias("mortality_pct"),
                      pct("c", "cnt").alias("complication_pct"))


def region_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sanity table of outcomes per region."""
    return region_outcomes_of(StarTables.read(spark, tables_dir))


REGION_OUTCOMES_SQL = """
SELECT f.region, count(*) AS cnt,
       """ + _sql_pct("sum(e.readmitted_30d)", "count(*)") + """ AS readmit_pct,
       """ + _sql_pct("sum(e.mortality_flag)", "count(*)", 2) + """ AS mortality_pct,
       """ + _sql_pct("sum(e.complication_flag)", "count(*)") + """ AS complication_pct
FROM fact_encounters e JOIN dim_facility f ON e.facility_id = f.facility_id
GROUP BY 1
"""


def readmission_by_facility(spark: SparkSession, tables_dir: str, min_encounters: int = 200) -> DataFrame:
    """Readmission rate per facility name with at least ``min_encounters``."""
    rows = _by_facility_rows(StarTables.read(spark, tables_dir), ["facility_name"])
    agg = (rows.groupBy("facility_name")
           .agg(_rows().alias("encounters"), _flag_sum("readmitted_30d").alias("r"))
           .filter(F.col("encounters") >= min_encounters))
    return agg.select("facility_name", pct("r", "encounters").alias("readmit_rate_pct"), "encounters")


READMISSION_BY_FACILITY_SQL = """
SELECT f.facility_name, """ + _sql_pct("sum(e.readmitted_30d)", "count(*)") + """ AS readmit_rate_pct,
       count(*) AS encounters
FROM fact_encounters e JOIN dim_facility f ON e.facility_id = f.facility_id
GROUP BY 1 HAVING count(*) >= 200
"""


def cost_vs_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean paid amount beside readmission rate per facility name (unrounded)."""
    rows = _by_facility_rows(StarTables.read(spark, tables_dir), ["facility_name"])
    return rows.groupBy("facility_name").agg(
        mean_dollars("total_paid").alias("avg_paid"),
        pct_unrounded(F.sum("readmitted_30d"), _rows()).alias("readmit_rate"))


COST_VS_OUTCOME_SQL = """
SELECT f.facility_name, """ + _sql_mean_dollars("e.total_paid") + """ AS avg_paid,
       100.0 * sum(e.readmitted_30d) / count(*) AS readmit_rate
FROM fact_encounters e JOIN dim_facility f ON e.facility_id = f.facility_id
GROUP BY 1
"""


def payer_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encounter counts per region and payer type (null payer is its own group)."""
    rows = _by_facility_rows(StarTables.read(spark, tables_dir), ["region"])
    return rows.groupBy("region", "payer_type").agg(_rows().alias("enc"))


PAYER_MIX_SQL = """
SELECT f.region, e.payer_type, count(*) AS enc
FROM fact_encounters e JOIN dim_facility f ON e.facility_id = f.facility_id
GROUP BY 1, 2
"""


def outcomes_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume and readmission rate per facility state."""
    rows = _by_facility_rows(StarTables.read(spark, tables_dir), ["state"])
    agg = rows.groupBy("state").agg(_rows().alias("enc"), _flag_sum("readmitted_30d").alias("r"))
    return agg.select("state", "enc", pct("r", "enc").alias("readmit_rate_pct"))


OUTCOMES_BY_STATE_SQL = """
SELECT f.state, count(*) AS enc, """ + _sql_pct("sum(e.readmitted_30d)", "count(*)") + """ AS readmit_rate_pct
FROM fact_encounters e JOIN dim_facility f ON e.facility_id = f.facility_id
GROUP BY 1
"""


def encounters_by_region_year(spark: SparkSession, tables_dir: str, year: int = 2024) -> DataFrame:
    """Encounters admitted in one calendar year, by region (a prunable date range)."""
    tables = StarTables.read(spark, tables_dir)
    fact = tables.fact_encounters.filter(year_window("admit_date", year))
    rows = star_join(tables, ["facility"], fact=fact, columns={"facility": ["region"]})
    return rows.groupBy("region").agg(_rows().alias("encounters"))


ENCOUNTERS_BY_REGION_YEAR_SQL = """
SELECT f.region, count(*) AS encounters
FROM fact_encounters e JOIN dim_facility f ON e.facility_id = f.facility_id
WHERE e.admit_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
GROUP BY 1
"""


def facility_vs_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each facility's readmission rate against the unweighted mean of the
    facility rates in its region (the facility itself included)."""
    rows = _by_facility_rows(StarTables.read(spark, tables_dir), ["region", "facility_name"])
    agg = (rows.groupBy("region", "facility_name")
           .agg(_rows().alias("n"), _flag_sum("readmitted_30d").alias("r"))
           .withColumn("rate", pct_unrounded("r", "n")))
    peers = Window.partitionBy("region")
    return agg.select("region", "facility_name", pct("r", "n").alias("rate_pct"),
                      round_difference(F.col("rate") - F.avg("rate").over(peers)).alias("vs_region_avg_pts"))


FACILITY_VS_REGION_SQL = """
WITH g AS (
  SELECT f.region, f.facility_name, count(*) AS n, sum(e.readmitted_30d) AS r,
         100.0 * sum(e.readmitted_30d) / count(*) AS rate
  FROM fact_encounters e JOIN dim_facility f ON e.facility_id = f.facility_id
  GROUP BY 1, 2)
SELECT region, facility_name, """ + _sql_pct("r", "n") + """ AS rate_pct,
       round(round(rate - avg(rate) OVER (PARTITION BY region), 9), 1) AS vs_region_avg_pts
FROM g
"""


def rank_facilities(spark: SparkSession, tables_dir: str, measure: str = "complication_rate",
                    inpatient_only: bool = False, k: int = 10, min_encounters: int = 200) -> DataFrame:
    """Top ``k`` facility names by an outcome or cost measure above a volume floor.

    ``measure`` is one of complication_rate, readmission_rate, avg_los,
    avg_charges. Ordering uses the exact value; the reported value is rounded
    (rates and stay to 1 decimal, charges to whole dollars).
    """
    tables = StarTables.read(spark, tables_dir)
    fact = tables.fact_encounters
    if inpatient_only:
        fact = fact.filter(F.col("encounter_type") == "Inpatient")
    rows = star_join(tables, ["facility"], fact=fact, columns={"facility": ["facility_name"]})
    agg = (rows.groupBy("facility_name")
           .agg(_rows().alias("encounters"), _flag_sum("complication_flag").alias("c"),
                _flag_sum("readmitted_30d").alias("r"), F.sum("length_of_stay_days").alias("los"),
                sum_cents("total_charges").alias("charges_cents"),
                F.count("total_charges").alias("charged"))
           .filter(F.col("encounters") >= min_encounters))
    exact = {
        "complication_rate": (F.col("c") / F.col("encounters"), pct("c", "encounters")),
        "readmission_rate": (F.col("r") / F.col("encounters"), pct("r", "encounters")),
        "avg_los": (F.col("los") / F.col("encounters"),
                    exact_round("los", "encounters", scale=1, digits=1)),
        "avg_charges": (F.col("charges_cents").cast("double") / F.col("charged"),
                        exact_round("charges_cents", F.col("charged") * 100, scale=1, digits=0)),
    }
    if measure not in exact:
        raise ValueError(f"unknown measure {measure!r}; choose from {sorted(exact)}")
    order_value, shown = exact[measure]
    ranked = top_k(agg.withColumn("_v", order_value).withColumn("value", shown),
                   [F.desc("_v"), F.asc("facility_name")], k)
    return ranked.select("rank_no", "facility_name", "encounters", "value")


RANK_FACILITIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY sum(e.complication_flag) / count(*) DESC, f.facility_name) AS INTEGER) AS rank_no,
       f.facility_name, count(*) AS encounters,
       """ + _sql_pct("sum(e.complication_flag)", "count(*)") + """ AS value
FROM fact_encounters e JOIN dim_facility f ON e.facility_id = f.facility_id
GROUP BY 2 HAVING count(*) >= 200
ORDER BY sum(e.complication_flag) / count(*) DESC, f.facility_name LIMIT 10
"""


def facility_quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per facility: outcome rates, mean stay and paid amount, beside
    primary-care continuity over standard visits (0 visits -> null pct).

    One scan of the fact: outcome measures count every encounter at a known
    facility, while the continuity counts are conditional aggregates over the
    rows that also match a patient, a visit type and an attending provider
    (left joins with match markers), the rows of the enriched encounter view.
    Dimension keys are unique, so the left joins add no rows.
    """
    tables = StarTables.read(spark, tables_dir)
    fact = tables.fact_encounters.select(
        "facility_id", "patient_id", "visit_type_id", "provider_id", "readmitted_30d",
        "complication_flag", "mortality_flag", "length_of_stay_days", "total_paid")
    rows = star_join(tables, ["facility"], fact=fact, columns={"facility": ["facility_name", "region"]})
    patient = tables.dim_patient.select("patient_id", "assigned_pcp_id", F.lit(True).alias("_has_patient"))
    visit = tables.dim_visit_type.select("visit_type_id", "is_standard")
    provider = tables.dim_provider.select("provider_id", F.lit(True).alias("_has_provider"))
    rows = (rows.join(patient, "patient_id", "left").join(visit, "visit_type_id", "left")
            .join(provider, "provider_id", "left"))
    standard = (F.col("_has_patient").isNotNull() & F.col("_has_provider").isNotNull()
                & F.coalesce(F.col("is_standard"), F.lit(False)))
    joined = rows.groupBy("facility_id", "facility_name", "region").agg(
        _rows().alias("encounters"), _flag_sum("readmitted_30d").alias("r"),
        _flag_sum("complication_flag").alias("c"), _flag_sum("mortality_flag").alias("m"),
        F.sum("length_of_stay_days").alias("los"),
        mean_dollars_rounded("total_paid", 0).alias("avg_paid"),
        F.count_if(standard).alias("standard_visits"),
        F.count_if(standard & (F.col("provider_id") == F.col("assigned_pcp_id"))).alias("matched"))
    return joined.select(
        "facility_id", "facility_name", "region", "encounters",
        pct("r", "encounters").alias("readmission_rate_pct"),
        pct("c", "encounters").alias("complication_rate_pct"),
        pct("m", "encounters", digits=2).alias("mortality_rate_pct"),
        exact_round("los", "encounters", scale=1, digits=1).alias("avg_los_days"),
        "avg_paid", F.col("standard_visits").cast("bigint").alias("standard_visits"),
        pct("matched", "standard_visits").alias("continuity_pct"))


FACILITY_QUALITY_SCORECARD_SQL = """
WITH o AS (
  SELECT e.facility_id, f.facility_name, f.region, count(*) AS encounters,
         sum(e.readmitted_30d) AS r, sum(e.complication_flag) AS c, sum(e.mortality_flag) AS m,
         sum(e.length_of_stay_days) AS los,
         sum(CAST(round(e.total_paid * 100) AS BIGINT)) AS paid_cents, count(e.total_paid) AS paid_n
  FROM fact_encounters e JOIN dim_facility f ON e.facility_id = f.facility_id
  GROUP BY 1, 2, 3),
c AS (
  SELECT e.facility_id, count(*) AS standard_visits, count(*) FILTER (WHERE e.provider_id = p.assigned_pcp_id) AS matched
  FROM fact_encounters e
  JOIN dim_patient p ON e.patient_id = p.patient_id
  JOIN dim_visit_type vt ON e.visit_type_id = vt.visit_type_id
  JOIN dim_facility f ON e.facility_id = f.facility_id
  JOIN dim_provider pr ON e.provider_id = pr.provider_id
  WHERE vt.is_standard GROUP BY 1)
SELECT o.facility_id, facility_name, region, encounters,
       """ + _sql_pct("r", "encounters") + """ AS readmission_rate_pct,
       """ + _sql_pct("c", "encounters") + """ AS complication_rate_pct,
       """ + _sql_pct("m", "encounters", 2) + """ AS mortality_rate_pct,
       """ + _sql_mean_round("los", "encounters", 1) + """ AS avg_los_days,
       """ + _sql_mean_round("paid_cents", "paid_n * 100", 0) + """ AS avg_paid,
       coalesce(standard_visits, 0) AS standard_visits,
       """ + _sql_pct("coalesce(matched, 0)", "coalesce(standard_visits, 0)") + """ AS continuity_pct
FROM o LEFT JOIN c ON o.facility_id = c.facility_id
"""


# --- clinical categories -----------------------------------------------------------------------

def _by_category_rows(tables: StarTables, extra: list[str] | None = None) -> DataFrame:
    paths = ["diagnosis"] + (["facility"] if extra else [])
    cols = {"diagnosis": ["clinical_category"]}
    if extra:
        cols["facility"] = extra
    return star_join(tables, paths, columns=cols)


def category_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heatmap cells: complication rate and volume per clinical category and region."""
    tables = StarTables.read(spark, tables_dir)
    rows = star_join(tables, ["facility", "diagnosis"],
                     columns={"facility": ["region"], "diagnosis": ["clinical_category"]})
    agg = rows.groupBy("clinical_category", "region").agg(
        _rows().alias("enc"), _flag_sum("complication_flag").alias("c"))
    return agg.select("clinical_category", "region", pct("c", "enc").alias("comp_rate_pct"), "enc")


CATEGORY_BY_REGION_SQL = """
SELECT d.clinical_category, f.region, """ + _sql_pct("sum(e.complication_flag)", "count(*)") + """ AS comp_rate_pct,
       count(*) AS enc
FROM fact_encounters e
JOIN dim_facility f ON e.facility_id = f.facility_id
JOIN dim_diagnosis d ON e.primary_icd10_code = d.icd10_code
GROUP BY 1, 2
"""


def category_by_encounter_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encounter counts per clinical category and encounter type, long form."""
    rows = _by_category_rows(StarTables.read(spark, tables_dir))
    return rows.groupBy("clinical_category", "encounter_type").agg(_rows().alias("enc"))


CATEGORY_BY_ENCOUNTER_TYPE_SQL = """
SELECT d.clinical_category, e.encounter_type, count(*) AS enc
FROM fact_encounters e JOIN dim_diagnosis d ON e.primary_icd10_code = d.icd10_code
GROUP BY 1, 2
"""


def category_by_encounter_type_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per clinical category, one count column per encounter type
    (null where a combination has no rows)."""
    rows = _by_category_rows(StarTables.read(spark, tables_dir))
    return pivot_counts(rows, ["clinical_category"], "encounter_type", ENCOUNTER_TYPES)


CATEGORY_BY_ENCOUNTER_TYPE_PIVOT_SQL = """
SELECT d.clinical_category,
       nullif(count(*) FILTER (WHERE e.encounter_type = 'Inpatient'), 0)::BIGINT AS Inpatient,
       nullif(count(*) FILTER (WHERE e.encounter_type = 'Outpatient'), 0)::BIGINT AS Outpatient,
       nullif(count(*) FILTER (WHERE e.encounter_type = 'Emergency'), 0)::BIGINT AS Emergency
FROM fact_encounters e JOIN dim_diagnosis d ON e.primary_icd10_code = d.icd10_code
GROUP BY 1
"""


def mortality_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mortality rate per clinical category."""
    rows = _by_category_rows(StarTables.read(spark, tables_dir))
    agg = rows.groupBy("clinical_category").agg(_rows().alias("encounters"),
                                                _flag_sum("mortality_flag").alias("m"))
    return agg.select("clinical_category", "encounters",
                      pct("m", "encounters").alias("mortality_rate_pct"))


MORTALITY_BY_CATEGORY_SQL = """
SELECT d.clinical_category, count(*) AS encounters,
       """ + _sql_pct("sum(e.mortality_flag)", "count(*)") + """ AS mortality_rate_pct
FROM fact_encounters e JOIN dim_diagnosis d ON e.primary_icd10_code = d.icd10_code
GROUP BY 1
"""


def top_diagnosis_per_facility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per facility, the primary diagnosis (or tied diagnoses) with the most encounters."""
    tables = StarTables.read(spark, tables_dir)
    rows = star_join(tables, ["facility", "diagnosis"],
                     columns={"facility": ["facility_name"], "diagnosis": ["icd10_description"]})
    counts = (rows.groupBy("facility_id", "facility_name", "primary_icd10_code", "icd10_description")
              .agg(_rows().alias("encounters")))
    top = top_per_group(counts, "facility_id", F.desc("encounters"), k=1, keep_ties=True)
    return top.select("facility_id", "facility_name",
                      F.col("primary_icd10_code").alias("icd10_code"), "icd10_description", "encounters")


TOP_DIAGNOSIS_PER_FACILITY_SQL = """
WITH c AS (
  SELECT e.facility_id, f.facility_name, d.icd10_code, d.icd10_description, count(*) AS encounters
  FROM fact_encounters e
  JOIN dim_facility f ON e.facility_id = f.facility_id
  JOIN dim_diagnosis d ON e.primary_icd10_code = d.icd10_code
  GROUP BY 1, 2, 3, 4)
SELECT facility_id, facility_name, icd10_code, icd10_description, encounters
FROM c QUALIFY rank() OVER (PARTITION BY facility_id ORDER BY encounters DESC) = 1
"""


def stay_and_charge_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact (linearly interpolated) median and 90th percentile of stay and
    charges per clinical category.

    Values are counted and ranked in bins, so a category's charges spread over many tasks.
    """
    rows = _by_category_rows(StarTables.read(spark, tables_dir))
    found = exact_quantiles(rows, "clinical_category", ["length_of_stay_days", "total_charges"], [0.5, 0.9])
    los, charges = F.col("length_of_stay_days"), F.col("total_charges")
    return found.select("clinical_category", F.col("rows").alias("encounters"),
                        los[0].alias("los_p50"), los[1].alias("los_p90"),
                        charges[0].alias("charges_p50"), charges[1].alias("charges_p90"))


STAY_AND_CHARGE_PERCENTILES_SQL = """
SELECT d.clinical_category, count(*) AS encounters,
       quantile_cont(e.length_of_stay_days, 0.5)::DOUBLE AS los_p50,
       quantile_cont(e.length_of_stay_days, 0.9)::DOUBLE AS los_p90,
       quantile_cont(e.total_charges, 0.5) AS charges_p50,
       quantile_cont(e.total_charges, 0.9) AS charges_p90
FROM fact_encounters e JOIN dim_diagnosis d ON e.primary_icd10_code = d.icd10_code
GROUP BY 1
"""


def approx_charge_percentiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of charges per facility in one pass with a
    mergeable quantile sketch: rank error at most ``1/accuracy`` of the group,
    and each value is an actual charge of the group."""
    fact = StarTables.read(spark, tables_dir).fact_encounters
    agg = fact.groupBy("facility_id").agg(
        _rows().alias("encounters"),
        F.percentile_approx("total_charges", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return agg.select("facility_id", "encounters", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


# --- cost --------------------------------------------------------------------------------------

def age_band(c: str = "patient_age", edges: tuple = (40, 65),
             labels: tuple = ("<40", "40-64", "65+")) -> Column:
    """Band an age: below each edge gets its label; the last band is open and
    also takes a null age (the final ELSE branch)."""
    expr = None
    for edge, label in zip(edges, labels):
        expr = (F.when(F.col(c) < edge, label) if expr is None
                else expr.when(F.col(c) < edge, label))
    return expr.otherwise(labels[-1])


def cost_by_age_band(spark: SparkSession, tables_dir: str, edges: tuple[int, ...] | None = None) -> DataFrame:
    """Mean charges, mean paid and mean unpaid gap per patient age band.

    ``edges`` are the ages at which a new band begins, e.g. ``(1, 5, 12, 18)``
    for a pediatric population; the default bands suit adults.
    """
    if edges:
        names = [f"<{edges[0]}", *(f"{a}-{b - 1}" for a, b in zip(edges, edges[1:])), f"{edges[-1]}+"]
        band = age_band(edges=tuple(edges), labels=tuple(names))
    else:
        band = age_band()
    fact = StarTables.read(spark, tables_dir).fact_encounters
    gap_cents = F.when(F.col("total_paid").isNotNull(), cents("total_charges") - cents("total_paid"))
    agg = fact.groupBy(band.alias("age_band")).agg(
        _rows().alias("encounters"), mean_dollars("total_charges").alias("avg_charges"),
        mean_dollars("total_paid").alias("avg_paid"),
        F.sum(gap_cents).alias("gap"), F.count(gap_cents).alias("gap_n"))
    return agg.select("age_band", "encounters", "avg_charges", "avg_paid",
                      (F.try_divide(F.col("gap").cast("double"), F.col("gap_n").cast("double"))
                       / 100.0).alias("avg_unpaid_gap"))


COST_BY_AGE_BAND_SQL = """
SELECT CASE WHEN patient_age < 40 THEN '<40' WHEN patient_age < 65 THEN '40-64' ELSE '65+' END AS age_band,
       count(*) AS encounters, """ + _sql_mean_dollars("total_charges") + """ AS avg_charges,
       """ + _sql_mean_dollars("total_paid") + """ AS avg_paid,
       (sum(CASE WHEN total_paid IS NOT NULL THEN CAST(round(total_charges * 100) AS BIGINT)
                                                - CAST(round(total_paid * 100) AS BIGINT) END)::DOUBLE
        / nullif(count(total_paid), 0)::DOUBLE / 100.0) AS avg_unpaid_gap
FROM fact_encounters GROUP BY 1
"""


def paid_by_payer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean paid per encounter by payer type, in whole dollars (null payer is a group)."""
    fact = StarTables.read(spark, tables_dir).fact_encounters
    return fact.groupBy("payer_type").agg(_rows().alias("encounters"),
                                          mean_dollars_rounded("total_paid", 0).alias("avg_paid"))


PAID_BY_PAYER_SQL = """
SELECT payer_type, count(*) AS encounters,
       """ + _sql_mean_round("sum(CAST(round(total_paid * 100) AS BIGINT))", "count(total_paid) * 100", 0) + """ AS avg_paid
FROM fact_encounters GROUP BY 1
"""


def procedure_mean_stay(spark: SparkSession, tables_dir: str, p: str | None = None) -> DataFrame:
    """Mean stay for a procedure named by exact code or by description (trimmed,
    case-insensitive). Default: the most frequent real procedure."""
    tables = StarTables.read(spark, tables_dir)
    target = F.lit(p) if p is not None else _headline_procedure(tables.fact_encounters)
    procs = tables.dim_procedure.filter(
        (F.col("procedure_code") == target)
        | (F.lower(F.trim(F.col("procedure_description"))) == F.lower(F.trim(target))))
    rows = tables.fact_encounters.join(
        procs.select(F.col("procedure_code").alias("primary_procedure_code"), "procedure_description"),
        "primary_procedure_code")
    agg = rows.groupBy("primary_procedure_code", "procedure_description").agg(
        _rows().alias("encounters"), F.sum("length_of_stay_days").alias("los"))
    return agg.select(F.col("primary_procedure_code").alias("procedure_code"), "procedure_description",
                      "encounters", exact_round("los", "encounters", scale=1, digits=2).alias("avg_los_days"))


PROCEDURE_MEAN_STAY_SQL = """
SELECT p.procedure_code, p.procedure_description, count(*) AS encounters,
       """ + _sql_mean_round("sum(e.length_of_stay_days)", "count(*)", 2) + """ AS avg_los_days
FROM fact_encounters e JOIN dim_procedure p ON e.primary_procedure_code = p.procedure_code
WHERE p.procedure_code = """ + _HEADLINE_SQL + """
   OR lower(trim(p.procedure_description)) = lower(trim(""" + _HEADLINE_SQL + """))
GROUP BY 1, 2
"""


# --- drill-down --------------------------------------------------------------------------------

def outcome_drilldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume and readmission rate at every level of region > facility > provider,
    plus a grand total, from one scan (rollup)."""
    tables = StarTables.read(spark, tables_dir)
    rows = star_join(tables, ["facility", "provider"],
                     columns={"facility": ["region", "facility_name"], "provider": ["provider_name"]})
    levels = drill(rows, ["region", "facility_name", "provider_name"],
                   [_rows().alias("encounters"), _flag_sum("readmitted_30d").alias("r")],
                   level_names=["region", "facility", "provider"])
    cols = ["level", "region", "facility_name", "provider_name", "encounters", "r"]
    groups = levels.filter(F.col("level") != "total").select(*cols)
    total = global_row(levels.filter(F.col("level") == "total").select(*cols),
                       {"level": F.lit("total"), "encounters": F.lit(0).cast("bigint"),
                        "r": F.lit(0).cast("bigint")})
    out = groups.unionByName(total)
    return out.select("level", "region", "facility_name", "provider_name", "encounters",
                      pct("r", "encounters").alias("readmit_rate_pct"))


OUTCOME_DRILLDOWN_SQL = """
WITH b AS (
  SELECT f.region, f.facility_name, p.provider_name, e.readmitted_30d
  FROM fact_encounters e
  JOIN dim_facility f ON e.facility_id = f.facility_id
  JOIN dim_provider p ON e.provider_id = p.provider_id)
SELECT CASE grouping(region, facility_name, provider_name)
         WHEN 7 THEN 'total' WHEN 3 THEN 'region' WHEN 1 THEN 'facility' ELSE 'provider' END AS level,
       region, facility_name, provider_name, count(*) AS encounters,
       """ + _sql_pct("sum(readmitted_30d)", "count(*)") + """ AS readmit_rate_pct
FROM b GROUP BY ROLLUP (region, facility_name, provider_name)
"""


# --- setup smoke check -------------------------------------------------------------------------

def setup_smoke_summary(spark: SparkSession, tables_dir: str, code: str | None = None) -> DataFrame:
    """One row after setup: encounter and provider counts, overall continuity
    percentage and one procedure's mean stay (default: the most frequent real
    procedure). The encounter count and the procedure's stay come from one
    aggregation over the fact; the other figures are scalar subqueries."""
    tables = StarTables.read(spark, tables_dir)
    fact = tables.fact_encounters
    target = F.lit(code) if code is not None else _headline_procedure(fact)
    is_target = F.col("primary_procedure_code") == target
    fact_figures = fact.agg(
        _rows().alias("encounters"),
        exact_round(F.sum(F.when(is_target, F.col("length_of_stay_days"))), F.count_if(is_target),
                    scale=1, digits=2).alias("headline_surgery_los"))
    std = encounters_enriched(tables).filter(F.col("is_standard"))
    continuity = std.agg(pct(F.count_if(F.col("is_pcp_match")), _rows()).alias("v"))
    return fact_figures.select(
        "encounters",
        tables.dim_provider.select(_rows()).scalar().alias("providers"),
        continuity.scalar().alias("pcp_continuity_pct"),
        "headline_surgery_los")


SETUP_SMOKE_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM fact_encounters) AS encounters,
       (SELECT count(*) FROM dim_provider) AS providers,
       (SELECT """ + _sql_pct("count(*) FILTER (WHERE e.provider_id = p.assigned_pcp_id)", "count(*)") + """
        FROM fact_encounters e
        JOIN dim_patient p ON e.patient_id = p.patient_id
        JOIN dim_visit_type vt ON e.visit_type_id = vt.visit_type_id
        JOIN dim_facility f ON e.facility_id = f.facility_id
        JOIN dim_provider pr ON e.provider_id = pr.provider_id
        WHERE vt.is_standard) AS pcp_continuity_pct,
       (SELECT """ + _sql_mean_round("sum(length_of_stay_days)", "count(*)", 2) + """
        FROM fact_encounters WHERE primary_procedure_code = """ + _HEADLINE_SQL + """) AS headline_surgery_los
"""


def payer_cost_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payer type and clinical category: volume, mean charges, mean paid
    and the paid share of charges (over encounters with a paid amount),
    rounded from exact cents. A null payer is its own group."""
    rows = _by_category_rows(StarTables.read(spark, tables_dir))
    paid_rows_charges = F.when(F.col("total_paid").isNotNull(), cents("total_charges"))
    agg = rows.groupBy("payer_type", "clinical_category").agg(
        _rows().alias("encounters"),
        mean_dollars("total_charges").alias("avg_charges"),
        mean_dollars("total_paid").alias("avg_paid"),
        sum_cents("total_paid").alias("paid"), F.sum(paid_rows_charges).alias("billed"))
    return agg.select("payer_type", "clinical_category", "encounters", "avg_charges", "avg_paid",
                      pct("paid", "billed").alias("paid_share_pct"))


PAYER_COST_BY_CATEGORY_SQL = """
SELECT e.payer_type, d.clinical_category, count(*) AS encounters,
       """ + _sql_mean_dollars("e.total_charges") + """ AS avg_charges,
       """ + _sql_mean_dollars("e.total_paid") + """ AS avg_paid,
       """ + _sql_pct("sum(CAST(round(e.total_paid * 100) AS BIGINT))",
                      "sum(CASE WHEN e.total_paid IS NOT NULL THEN CAST(round(e.total_charges * 100) AS BIGINT) END)") + """
         AS paid_share_pct
FROM fact_encounters e JOIN dim_diagnosis d ON e.primary_icd10_code = d.icd10_code
GROUP BY 1, 2
"""


def readmission_flag_check(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Check the recorded readmission flag against the encounter history.

    For every inpatient encounter, the next inpatient admission of the same
    patient strictly after its discharge date is found; the encounter counts
    as a derived readmission when that admission is at most ``days`` days
    after discharge. Per facility of the index encounter: index admissions,
    flagged (readmitted_30d = 1), derived, and the percentage on which flag
    and history agree.

    The fact is scanned once and reduced to one row per patient, day, facility
    and flag before days are put in order. What a window holds for one patient
    is therefore bounded by the calendar, however many rows carry that id.
    """
    fact = StarTables.read(spark, tables_dir).fact_encounters
    none = F.lit(None)
    events = (fact.filter(F.col("encounter_type") == "Inpatient")
              .select("patient_id", F.explode(F.array(
                  F.struct(F.col("admit_date").alias("day"), F.lit(0).alias("left"),
                           none.cast("string").alias("facility_id"), none.cast("int").alias("flag")),
                  F.struct(F.col("discharge_date").alias("day"), F.lit(1).alias("left"),
                           "facility_id", F.col("readmitted_30d").alias("flag")))).alias("e"))
              .select("patient_id", "e.*").groupBy("patient_id", "day", "left", "facility_id", "flag")
              .agg(F.count(F.lit(1)).alias("n")))
    # Admissions sort before discharges on the same day, so "following" means strictly later.
    later = (Window.partitionBy("patient_id").orderBy("day", "left").rowsBetween(1, Window.unboundedFollowing))
    next_admit = F.min(F.when((F.col("left") == 0) & F.col("patient_id").isNotNull(), F.col("day"))).over(later)
    rows = events.withColumn("next_admit", next_admit).filter(F.col("left") == 1)
    derived = F.coalesce(F.col("next_admit") <= F.date_add("day", days), F.lit(False))
    flagged = F.col("flag") == 1

    def total(condition):
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    agg = rows.groupBy("facility_id").agg(
        F.sum("n").alias("index_admissions"), total(flagged).alias("flagged"),
        total(derived).alias("derived"), total(derived == flagged).alias("_agree"))
    return agg.select("facility_id", "index_admissions", "flagged", "derived",
                      pct("_agree", "index_admissions").alias("agreement_pct"))


READMISSION_FLAG_CHECK_SQL = """
WITH i AS (SELECT * FROM fact_encounters WHERE encounter_type = 'Inpatient'),
n AS (SELECT a.encounter_id, min(b.admit_date) AS next_admit
      FROM i a LEFT JOIN i b ON a.patient_id = b.patient_id AND b.admit_date > a.discharge_date
      GROUP BY 1),
r AS (SELECT i.*, coalesce(n.next_admit <= i.discharge_date + 30, false) AS derived
      FROM i JOIN n ON i.encounter_id = n.encounter_id)
SELECT facility_id, count(*) AS index_admissions,
       count(*) FILTER (WHERE readmitted_30d = 1) AS flagged,
       count(*) FILTER (WHERE derived) AS derived,
       """ + _sql_pct("count(*) FILTER (WHERE derived = (readmitted_30d = 1))", "count(*)") + """ AS agreement_pct
FROM r GROUP BY 1
"""
