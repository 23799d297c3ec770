"""Comments and key declarations of the published star schema."""

TABLE_COMMENTS = {
    "fact_encounters": "One row per hospital encounter: who, where, what was done, cost and outcomes.",
    "dim_patient": "One row per patient, with the assigned primary care provider and home facility.",
    "dim_provider": "One row per provider: name, specialty, primary facility and primary-care flag.",
    "dim_facility": "One row per facility: name, type, city, state and operating region.",
    "dim_diagnosis": "ICD-10 diagnosis codes with descriptions and clinical categories.",
    "dim_procedure": "Procedure codes with descriptions and categories; NONE means no procedure.",
    "dim_visit_type": "Visit types; only standard visits count toward primary-care continuity.",
}

COLUMN_COMMENTS = {
    "fact_encounters": {
        "encounter_id": "Encounter key.",
        "patient_id": "Patient seen (dim_patient).",
        "provider_id": "Attending provider (dim_provider).",
        "facility_id": "Facility where the encounter took place (dim_facility).",
        "primary_icd10_code": "Primary diagnosis (dim_diagnosis).",
        "primary_procedure_code": "Primary procedure (dim_procedure); NONE when there was none.",
        "encounter_type": "Inpatient, Outpatient or Emergency.",
        "payer_type": "Commercial, Medicare, Medicaid or Self-Pay.",
        "visit_type_id": "Visit type (dim_visit_type).",
        "admit_date": "Admission date.",
        "discharge_date": "Discharge date: admission plus length of stay.",
        "length_of_stay_days": "Length of stay in days; 0 for outpatients.",
        "patient_age": "Patient age at the encounter, in years.",
        "patient_sex": "Patient sex at the encounter (F or M).",
        "total_charges": "Billed charges in dollars.",
        "total_paid": "Amount paid in dollars.",
        "readmitted_30d": "1 if readmitted within 30 days, else 0.",
        "mortality_flag": "1 if the patient died, else 0.",
        "complication_flag": "1 if a complication occurred, else 0.",
        "complication_type": "Kind of complication; null when there was none.",
    },
    "dim_patient": {
        "patient_id": "Patient key.",
        "assigned_pcp_id": "Assigned primary care provider (dim_provider); may be null.",
        "home_facility_id": "Home facility (dim_facility).",
        "patient_sex": "Patient sex (F or M).",
    },
    "dim_provider": {
        "provider_id": "Provider key.",
        "npi": "National provider identifier, 10 digits.",
        "provider_name": "Display name; names can repeat across providers.",
        "specialty": "Clinical specialty.",
        "primary_facility_id": "Facility where the provider mainly practices (dim_facility).",
        "is_pcp": "True for primary care providers.",
    },
    "dim_facility": {
        "facility_id": "Facility key.",
        "facility_name": "Facility display name.",
        "facility_type": "Kind of facility.",
        "city": "City.",
        "state": "Two-letter state code.",
        "region": "Operating region.",
    },
    "dim_diagnosis": {
        "icd10_code": "ICD-10 diagnosis code.",
        "icd10_description": "Diagnosis description.",
        "clinical_category": "Clinical category of the diagnosis.",
    },
    "dim_procedure": {
        "procedure_code": "Procedure code; NONE is the no-procedure sentinel.",
        "procedure_description": "Procedure description.",
        "procedure_category": "Procedure category.",
    },
    "dim_visit_type": {
        "visit_type_id": "Visit type key.",
        "visit_type_name": "Visit type name.",
        "is_standard": "True for standard visits, the only ones counted for continuity.",
    },
}
