"""Small hand-made star schemas for unit tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from starmetrics.sources.tables import StarTables

def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


FACT_SCHEMA = ("encounter_id string, patient_id string, provider_id string, facility_id string, "
               "primary_icd10_code string, primary_procedure_code string, encounter_type string, "
               "payer_type string, visit_type_id string, admit_date date, discharge_date date, "
               "length_of_stay_days int, patient_age int, patient_sex string, total_charges double, "
               "total_paid double, readmitted_30d int, mortality_flag int, complication_flag int, "
               "complication_type string")

FACT_DEFAULTS = dict(patient_id="P1", provider_id="D1", facility_id="F1", primary_icd10_code="I1",
                     primary_procedure_code="NONE", encounter_type="Inpatient", payer_type="Commercial",
                     visit_type_id="OV", admit_date=dt.date(2024, 1, 15), discharge_date=dt.date(2024, 1, 17),
                     length_of_stay_days=2, patient_age=50, patient_sex="F", total_charges=1000.0,
                     total_paid=600.0, readmitted_30d=0, mortality_flag=0, complication_flag=0,
                     complication_type=None)

FACT_ORDER = [c.split()[0] for c in FACT_SCHEMA.split(", ")]


def fact_rows(rows: list[dict]) -> list[tuple]:
    out = []
    for i, r in enumerate(rows):
        merged = {"encounter_id": f"E{i:04d}", **FACT_DEFAULTS, **r}
        out.append(tuple(merged[c] for c in FACT_ORDER))
    return out


def star(spark, facts: list[dict], patients=None, providers=None, facilities=None, diagnoses=None,
         procedures=None, visit_types=None) -> StarTables:
    patients = patients or [("P1", "D1", "F1", "F"), ("P2", "D2", "F1", "M"), ("P3", None, "F2", "F"),
                            ("P4", "D1", "F2", "M")]
    providers = providers or [("D1", "1000000001", "Dr. Ada", "Family Medicine", "F1", True),
                              ("D2", "1000000002", "Dr. Bo", "Internal Medicine", "F1", True),
                              ("D3", "1000000003", "Dr. Ada", "Cardiology", "F2", False)]
    facilities = facilities or [("F1", "North Clinic", "Community Clinic", "Ames", "IA", "Plains"),
                                ("F2", "South Hospital", "Acute Care Hospital", "Boone", "IA", "Plains"),
                                ("F3", "West Center", "Surgery Center", "Cody", "WY", "Mountain")]
    diagnoses = diagnoses or [("I1", "Heart failure", "Cardiovascular"), ("J1", "Asthma", "Respiratory")]
    procedures = procedures or [("NONE", "No procedure", "None"), ("X1", "Knee repair", "Surgery")]
    visit_types = visit_types or [("OV", "Office visit", True), ("TH", "Telehealth visit", False)]
    return StarTables(
        fact_encounters=spark.createDataFrame(fact_rows(facts), FACT_SCHEMA),
        dim_patient=spark.createDataFrame(
            patients, "patient_id string, assigned_pcp_id string, home_facility_id string, patient_sex string"),
        dim_provider=spark.createDataFrame(
            providers, "provider_id string, npi string, provider_name string, specialty string, "
                       "primary_facility_id string, is_pcp boolean"),
        dim_facility=spark.createDataFrame(
            facilities, "facility_id string, facility_name string, facility_type string, city string, "
                        "state string, region string"),
        dim_diagnosis=spark.createDataFrame(
            diagnoses, "icd10_code string, icd10_description string, clinical_category string"),
        dim_procedure=spark.createDataFrame(
            procedures, "procedure_code string, procedure_description string, procedure_category string"),
        dim_visit_type=spark.createDataFrame(
            visit_types, "visit_type_id string, visit_type_name string, is_standard boolean"),
    )


def write_star(tables: StarTables, folder: str) -> str:
    """Write a hand-made star schema as <folder>/<name>.parquet."""
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
