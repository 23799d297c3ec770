"""How care is spread: over age bands, days, months, providers and kinds of patients.

Each job aggregates the fact once, before any window or ranking runs, so what is
sorted is at most one row per provider, facility or day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmetrics.functions.dates import month_start
from starmetrics.functions.rounding import cents, pct_unrounded, ratio
from starmetrics.operators.joins import star_join
from starmetrics.operators.ranges import first_range
from starmetrics.plans.outcomes import age_band
from starmetrics.sources.tables import StarTables

# Band sets: (label, first age above the band), the last label taking everything else.
AGE_BANDS = {
    "adult": [("<40", 40), ("40-64", 65), ("65+", None)],
    "pediatric": [("<1 (infant)", 1), ("1-4", 5), ("5-12", 13), ("13-18", None)],
}


def age_band_outcomes(spark: SparkSession, tables_dir: str,
                      bands: dict[str, list[tuple[str, int | None]]] | None = None) -> DataFrame:
    """Volume, readmission and cost per age band, for every set of ``bands``.

    Ages are counted first, so the band sets share one scan however many there are.
    Null ages fall into the last band of each set.
    """
    paid = F.col("total_paid").isNotNull()
    ages = StarTables.read(spark, tables_dir).fact_encounters.groupBy("patient_age").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("readmitted_30d").alias("readmitted"),
        F.count("readmitted_30d").alias("known"),
        F.sum(cents("total_charges")).alias("charges"), F.count("total_charges").alias("charged"),
        F.sum(cents("total_paid")).alias("paid"), F.count("total_paid").alias("payments"),
        F.sum(F.when(paid, cents("total_charges") - cents("total_paid"))).alias("gap"),
        F.count(F.when(paid, F.col("total_charges"))).alias("gaps"))
    in_sets = F.explode(F.array(*[
        F.struct(F.lit(name).alias("band_set"),
                 age_band(edges=tuple(e for _, e in band[:-1]), labels=tuple(n for n, _ in band)).alias("age_band"))
        for name, band in (bands or AGE_BANDS).items()]))
    total = (ages.withColumn("band", in_sets).groupBy("band.band_set", "band.age_band")
             .agg(*[F.sum(c).alias(c) for c in ages.columns[1:]]))
    return total.select("band_set", "age_band", F.col("rows").alias("encounters"),
                        pct_unrounded("readmitted", "known").alias("readmit_pct"),
                        (ratio("charges", "charged") / 100).alias("avg_charges"),
                        (ratio("paid", "payments") / 100).alias("avg_paid"),
                        (ratio("gap", "gaps") / 100).alias("avg_unpaid_gap"))


AGE_BAND_OUTCOMES_SQL = """
WITH b AS (
  SELECT *, 'adult' AS band_set,
         CASE WHEN patient_age < 40 THEN '<40' WHEN patient_age < 65 THEN '40-64' ELSE '65+' END AS age_band
  FROM fact_encounters
  UNION ALL
  SELECT *, 'pediatric', CASE WHEN patient_age < 1 THEN '<1 (infant)' WHEN patient_age < 5 THEN '1-4'
                              WHEN patient_age < 13 THEN '5-12' ELSE '13-18' END
  FROM fact_encounters)
SELECT band_set, age_band, count(*) AS encounters, 100 * avg(readmitted_30d) AS readmit_pct,
       avg(total_charges) AS avg_charges, avg(total_paid) AS avg_paid,
       avg(total_charges - total_paid) AS avg_unpaid_gap
FROM b GROUP BY 1, 2
"""


def attribute_patients_to_pcp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The primary care provider that each patient sees most, beside the assigned one.

    Standard visits to primary care providers count. Ties go to the provider seen last,
    then to the smallest id. Patients without such visits have no attributed provider.
    """
    tables = StarTables.read(spark, tables_dir)
    visits = (tables.fact_encounters.select("patient_id", "provider_id", "visit_type_id", "admit_date")
              .join(tables.dim_visit_type.where("is_standard"), "visit_type_id", "left_semi")
              .join(tables.dim_provider.where("is_pcp"), "provider_id", "left_semi")
              .groupBy("patient_id", "provider_id")
              .agg(F.count(F.lit(1)).alias("n"), F.max("admit_date").alias("last")))
    # The least of these structs is the most visited provider, by the rule for ties.
    rank = F.struct((-F.col("n")).alias("fewer"), (-F.unix_date("last")).alias("earlier"), "provider_id", "n")
    seen = visits.groupBy("patient_id").agg(F.sum("n").alias("pcp_visits"), F.min(rank).alias("top"))
    return tables.dim_patient.join(seen, "patient_id", "left").select(
        "patient_id", "assigned_pcp_id", F.col("top.provider_id").alias("attributed_pcp_id"),
        F.coalesce("pcp_visits", F.lit(0)).alias("pcp_visits"),
        F.coalesce("top.n", F.lit(0)).alias("attributed_visits"),
        (F.col("top.provider_id") == F.col("assigned_pcp_id")).alias("is_match"))


ATTRIBUTE_PATIENTS_TO_PCP_SQL = """
WITH v AS (
  SELECT patient_id, provider_id, count(*) AS n, max(admit_date) AS last FROM fact_encounters
  WHERE visit_type_id IN (SELECT visit_type_id FROM dim_visit_type WHERE is_standard)
    AND provider_id IN (SELECT provider_id FROM dim_provider WHERE is_pcp)
  GROUP BY 1, 2),
t AS (
  SELECT *, CAST(sum(n) OVER (PARTITION BY patient_id) AS BIGINT) AS pcp_visits FROM v
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY n DESC, last DESC, provider_id) = 1)
SELECT p.patient_id, p.assigned_pcp_id, t.provider_id AS attributed_pcp_id,
       coalesce(t.pcp_visits, 0) AS pcp_visits, coalesce(t.n, 0) AS attributed_visits,
       t.provider_id = p.assigned_pcp_id AS is_match
FROM dim_patient p LEFT JOIN t ON p.patient_id = t.patient_id
"""


def facility_daily_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inpatients that each facility holds at the end of every day.

    Stays become one arrival and one departure; the census is their running difference
    over the days of a facility. No stay is spread over its nights, so long stays cost
    no more than short ones.
    """
    tables = StarTables.read(spark, tables_dir)
    stays = tables.fact_encounters.where("encounter_type = 'Inpatient' and discharge_date >= admit_date")
    moves = F.explode(F.array(
        F.struct(F.col("admit_date").alias("day"), F.lit(1).alias("come"), F.lit(0).alias("go")),
        F.struct(F.col("discharge_date").alias("day"), F.lit(0).alias("come"), F.lit(1).alias("go"))))
    moved = (stays.select("facility_id", moves.alias("m")).groupBy("facility_id", "m.day")
             .agg(F.sum("m.come").alias("admissions"), F.sum("m.go").alias("discharges")))
    first, last = (stays.select(f("admit_date" if f is F.min else "discharge_date")).scalar() for f in (F.min, F.max))
    quiet = moved.select("facility_id").distinct().select(
        "facility_id", F.explode(F.sequence(first, last)).alias("day"),
        F.lit(0).cast("long").alias("admissions"), F.lit(0).cast("long").alias("discharges"))
    days = (moved.union(quiet).groupBy("facility_id", "day")
            .agg(F.sum("admissions").alias("admissions"), F.sum("discharges").alias("discharges")))
    so_far = Window.partitionBy("facility_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (days.withColumn("census", F.sum(F.col("admissions") - F.col("discharges")).over(so_far))
            .join(tables.dim_facility.select("facility_id", "facility_name"), "facility_id", "left")
            .select("facility_id", "day", "facility_name", "admissions", "discharges", "census"))


FACILITY_DAILY_CENSUS_SQL = """
WITH s AS (SELECT facility_id, admit_date, discharge_date FROM fact_encounters
           WHERE encounter_type = 'Inpatient' AND discharge_date >= admit_date),
d AS (SELECT CAST(unnest(generate_series(min(admit_date), max(discharge_date), INTERVAL 1 DAY)) AS DATE) AS day FROM s),
a AS (SELECT facility_id, admit_date AS day, count(*) AS n FROM s GROUP BY 1, 2),
b AS (SELECT facility_id, discharge_date AS day, count(*) AS n FROM s GROUP BY 1, 2),
g AS (SELECT f.facility_id, d.day, coalesce(a.n, 0) AS admissions, coalesce(b.n, 0) AS discharges
      FROM (SELECT DISTINCT facility_id FROM s) f CROSS JOIN d
      LEFT JOIN a ON a.facility_id = f.facility_id AND a.day = d.day
      LEFT JOIN b ON b.facility_id = f.facility_id AND b.day = d.day),
c AS (SELECT *, CAST(sum(admissions - discharges) OVER (PARTITION BY facility_id ORDER BY day) AS BIGINT) AS census FROM g)
SELECT c.facility_id, c.day, f.facility_name, c.admissions, c.discharges, c.census
FROM c LEFT JOIN dim_facility f ON c.facility_id = f.facility_id
"""


def provider_load_by_month(spark: SparkSession, tables_dir: str, factor: float = 1.5) -> DataFrame:
    """Monthly encounters per attending provider against the provider's median month.

    A month is overloaded above ``factor`` times the median. Months without encounters
    give no row and do not lower the median.
    """
    tables = StarTables.read(spark, tables_dir)
    months = (tables.fact_encounters.groupBy("provider_id", month_start("admit_date").alias("month"))
              .agg(F.count(F.lit(1)).alias("encounters"))
              .withColumn("median_encounters", F.median("encounters").over(Window.partitionBy("provider_id"))))
    return (months.join(tables.dim_provider.select("provider_id", "provider_name"), "provider_id", "left")
            .select("provider_id", "month", "provider_name", "encounters", "median_encounters",
                    ratio("encounters", "median_encounters").alias("load_ratio"),
                    (F.col("encounters") > factor * F.col("median_encounters")).alias("overloaded")))


PROVIDER_LOAD_BY_MONTH_SQL = """
WITH m AS (SELECT provider_id, CAST(date_trunc('month', admit_date) AS DATE) AS month, count(*) AS encounters
           FROM fact_encounters GROUP BY 1, 2),
w AS (SELECT *, CAST(median(encounters) OVER (PARTITION BY provider_id) AS DOUBLE) AS median_encounters FROM m)
SELECT w.provider_id, w.month, p.provider_name, w.encounters, w.median_encounters,
       w.encounters / w.median_encounters AS load_ratio,
       w.encounters > 1.5 * w.median_encounters AS overloaded
FROM w LEFT JOIN dim_provider p ON w.provider_id = p.provider_id
"""


def risk_adjusted_readmission(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readmissions of each facility against those expected for its mix of patients.

    Survivors are grouped by clinical category and age band; a facility is expected to
    readmit each group at that group's rate over all facilities. Above 1, the ratio means
    more readmissions than the mix explains.
    """
    rows = star_join(StarTables.read(spark, tables_dir), ["facility", "diagnosis"],
                     columns={"facility": ["facility_name", "region"], "diagnosis": ["clinical_category"]})
    facility = ["facility_id", "facility_name", "region"]
    groups = (rows.where("mortality_flag = 0").groupBy(*facility, "clinical_category", age_band().alias("age_band"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum("readmitted_30d").alias("readmitted")))
    stratum = Window.partitionBy("clinical_category", "age_band")
    expected = F.col("n") * ratio(F.sum("readmitted").over(stratum), F.sum("n").over(stratum))
    overall = groups.select(pct_unrounded(F.sum("readmitted"), F.sum("n"))).scalar()
    return (groups.withColumn("expected", expected).groupBy(*facility)
            .agg(F.sum("n").alias("encounters"), F.sum("readmitted").alias("observed"),
                 F.sum("expected").alias("expected"))
            .withColumn("oe_ratio", ratio("observed", "expected"))
            .withColumn("adjusted_rate_pct", F.col("oe_ratio") * overall))


RISK_ADJUSTED_READMISSION_SQL = """
WITH e AS (
  SELECT f.facility_id, f.facility_name, f.region, e.readmitted_30d AS r,
         avg(e.readmitted_30d) OVER (PARTITION BY d.clinical_category,
           CASE WHEN patient_age < 40 THEN 0 WHEN patient_age < 65 THEN 1 ELSE 2 END) AS rate,
         avg(e.readmitted_30d) OVER () AS overall
  FROM fact_encounters e JOIN dim_facility f ON e.facility_id = f.facility_id
  JOIN dim_diagnosis d ON e.primary_icd10_code = d.icd10_code WHERE e.mortality_flag = 0)
SELECT facility_id, facility_name, region, count(*) AS encounters, CAST(sum(r) AS BIGINT) AS observed,
       sum(rate) AS expected, sum(r) / nullif(sum(rate), 0) AS oe_ratio,
       100 * sum(r) / nullif(sum(rate), 0) * any_value(overall) AS adjusted_rate_pct
FROM e GROUP BY 1, 2, 3
"""


# --- cost on equal terms -----------------------------------------------------------------------

# (low, high, multiplier): what encounters of these ages cost, compared with others.
COST_BANDS = [(0, 39, 0.8), (40, 64, 1.1), (65, 99, 1.6)]


def age_adjusted_facility_cost(spark: SparkSession, tables_dir: str,
                               cost_bands: list[tuple[float, float, float]] | None = None) -> DataFrame:
    """Charges per facility with the effect of its patients' ages taken out.

    An encounter's charges are divided by the multiplier of the first of ``cost_bands`` that holds
    the age, or by 1 if none does. ``cost_index`` compares a facility's mean with that of all
    encounters. Charges are added up by facility and age before any band is looked up.
    """
    rows = star_join(StarTables.read(spark, tables_dir), ["facility"], columns={"facility": ["facility_name", "region"]})
    facility = ["facility_id", "facility_name", "region"]
    by_age = rows.groupBy(*facility, "patient_age").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(cents("total_charges")).cast("double").alias("charges"))
    bands = spark.createDataFrame([(i, float(low), float(high), float(m))
                                   for i, (low, high, m) in enumerate(COST_BANDS if cost_bands is None else cost_bands)],
                                  "place int, low double, high double, multiplier double")
    each = (first_range(by_age, "patient_age", bands, "place")
            .withColumn("adjusted", F.col("charges") / F.coalesce("multiplier", F.lit(1.0))))
    per_facility = each.groupBy(*facility).agg(*[F.sum(c).alias(c) for c in ("rows", "charges", "adjusted")])
    everywhere = Window.partitionBy(F.lit(0))      # one row per facility by now
    mean = F.col("adjusted") / F.col("rows")
    return per_facility.select(
        *facility, F.col("rows").alias("encounters"), (F.col("charges") / F.col("rows") / 100).alias("avg_charges"),
        (mean / 100).alias("adjusted_avg_charges"),
        F.try_divide(mean, F.sum("adjusted").over(everywhere) / F.sum("rows").over(everywhere)).alias("cost_index"))


AGE_ADJUSTED_FACILITY_COST_SQL = """
WITH a AS (
  SELECT f.facility_id, f.facility_name, f.region, e.total_charges,
         e.total_charges / CASE WHEN e.patient_age BETWEEN 0 AND 39 THEN 0.8 WHEN e.patient_age BETWEEN 40 AND 64 THEN 1.1
                                WHEN e.patient_age BETWEEN 65 AND 99 THEN 1.6 ELSE 1.0 END AS adjusted
  FROM fact_encounters e JOIN dim_facility f ON e.facility_id = f.facility_id)
SELECT facility_id, facility_name, region, count(*) AS encounters, avg(total_charges) AS avg_charges,
       avg(adjusted) AS adjusted_avg_charges, avg(adjusted) / nullif((SELECT avg(adjusted) FROM a), 0) AS cost_index
FROM a GROUP BY 1, 2, 3
"""
