"""Each value rule finds the row made for it, and nothing else. All rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from builders import star
from starmetrics.plans.value_checks import ENCOUNTER_RULES, check_encounter_values

BAD = {
    "encounter_type": {"encounter_type": "inpatient"}, "payer_type": {"payer_type": "None"}, "patient_age": {"patient_age": 100},
    "flags": {"complication_flag": 2, "complication_type": "x"}, "stay": {"length_of_stay_days": 3},
    "outpatient_stay": {"encounter_type": "Outpatient"}, "readmitted_after_death": {"mortality_flag": 1, "readmitted_30d": 1},
    "complication_type": {"complication_flag": 1}, "amounts": {"total_paid": 1000.01},
}


def test_each_rule_finds_its_rows(spark, tmp_path):
    nulls = dict(payer_type=None, patient_age=None, total_paid=None)
    several = {"patient_age": -1, "total_charges": float("inf"), "discharge_date": dt.date(2024, 1, 14), "length_of_stay_days": -1}
    fact = star(spark, [{}, nulls, *BAD.values(), several, {"total_paid": float("nan")}]).fact_encounters
    fact.write.parquet(f"{tmp_path}/fact_encounters.parquet")
    (fact.where("encounter_id in ('E0000', 'E0002')").unionAll(fact.where("encounter_id = 'E0002'"))
     .withColumns({"batch_id": F.lit(1).cast("long"), "loaded_at": F.lit("2026-01-05").cast("timestamp")})
     .write.parquet(f"{tmp_path}/encounter_changes.parquet"))
    got = {(r.table_name, r.rule): r.violations for r in check_encounter_values(spark, str(tmp_path), "value_checks").collect()}
    extra = {"patient_age": 2, "stay": 2, "amounts": 3}
    assert got == {**{("fact_encounters", rule): extra.get(rule, 1) for rule in ENCOUNTER_RULES},
                   **{("encounter_changes", rule): 2 * (rule == "encounter_type") for rule in ENCOUNTER_RULES}}
    kept = spark.table("value_checks.encounters_with_bad_values")
    assert kept.count() == len(BAD) + 2 + 2
    assert kept.where("patient_age = -1").first().broken_rules == ["patient_age", "stay", "amounts"]
