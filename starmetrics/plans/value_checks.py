"""Value rules for encounters, stored and incoming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.operators.rules import broken_rules, count_violations
from starmetrics.session import default_database
from starmetrics.sources import catalog
from starmetrics.sources.tables import FACT, FACT_COLUMNS, read_table

# What makes an encounter bad; unknown (null) values are not held against it, unless the rule says so.
ENCOUNTER_RULES = {
    "encounter_type": "encounter_type NOT IN ('Inpatient', 'Outpatient', 'Emergency')",
    "payer_type": "payer_type NOT IN ('Commercial', 'Medicare', 'Medicaid', 'Self-Pay')",
    "patient_age": "patient_age NOT BETWEEN 0 AND 99",
    "flags": "readmitted_30d NOT IN (0, 1) OR mortality_flag NOT IN (0, 1) OR complication_flag NOT IN (0, 1)",
    "stay": "length_of_stay_days < 0 OR length_of_stay_days <> datediff(discharge_date, admit_date)",
    "outpatient_stay": "encounter_type = 'Outpatient' AND length_of_stay_days <> 0",
    "readmitted_after_death": "mortality_flag = 1 AND readmitted_30d = 1",
    "complication_type": "(complication_flag = 1 AND complication_type IS NULL) "
                         "OR (complication_flag = 0 AND complication_type IS NOT NULL)",
    "amounts": "total_charges < 0 OR total_paid < 0 OR total_paid > total_charges OR isnan(total_charges) OR isnan(total_paid) "
               "OR abs(total_charges) = double('Infinity') OR abs(total_paid) = double('Infinity')",
}
INPUTS = (FACT, "encounter_changes")
QUARANTINE = "encounters_with_bad_values"


def check_encounter_values(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """How many stored and incoming encounters break each value rule.

    Every row that breaks one goes to the quarantine table ``encounters_with_bad_values``, with
    its table's name and all rules that it breaks. Each table is read once for the counts and once
    for the quarantine.
    """
    checked = {name: broken_rules(read_table(spark, tables_dir, name), ENCOUNTER_RULES) for name in INPUTS}
    bad = [rows.where(F.size("broken_rules") > 0).select(F.lit(name).alias("table_name"), *FACT_COLUMNS, "broken_rules")
           for name, rows in checked.items()]
    catalog.publish(bad[0].unionByName(bad[1]), database or default_database("encounter_values", tables_dir), QUARANTINE,
                    "Encounters that break value rules, with the names of the rules.")
    counts = [count_violations(rows, ENCOUNTER_RULES).select(F.lit(name).alias("table_name"), "rule", "violations")
              for name, rows in checked.items()]
    return counts[0].unionByName(counts[1])


CHECK_ENCOUNTER_VALUES_SQL = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, unnest(['encounter_type', 'payer_type', 'patient_age', 'flags', 'stay', 'outpatient_stay',
         'readmitted_after_death', 'complication_type', 'amounts']) AS rule,
       unnest([count(*) FILTER (WHERE encounter_type NOT IN ('Inpatient', 'Outpatient', 'Emergency')),
         count(*) FILTER (WHERE payer_type NOT IN ('Commercial', 'Medicare', 'Medicaid', 'Self-Pay')),
         count(*) FILTER (WHERE patient_age < 0 OR patient_age > 99),
         count(*) FILTER (WHERE greatest(readmitted_30d, mortality_flag, complication_flag) > 1
                             OR least(readmitted_30d, mortality_flag, complication_flag) < 0),
         count(*) FILTER (WHERE length_of_stay_days < 0 OR admit_date + length_of_stay_days <> discharge_date),
         count(*) FILTER (WHERE encounter_type = 'Outpatient' AND length_of_stay_days <> 0),
         count(*) FILTER (WHERE mortality_flag + readmitted_30d = 2),
         count(*) FILTER (WHERE complication_flag = (CASE WHEN complication_type IS NULL THEN 1 ELSE 0 END)),
         count(*) FILTER (WHERE total_charges < 0 OR total_paid < 0 OR NOT isfinite(total_charges)
                             OR NOT isfinite(total_paid) OR total_paid > total_charges)]) AS violations
FROM {table}""" for table in INPUTS)
