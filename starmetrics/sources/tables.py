"""The encounter star schema as a bundle of lazily read DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Table names of the star schema, the fact first.
FACT = "fact_encounters"
DIMENSIONS = ("dim_patient", "dim_provider", "dim_facility", "dim_diagnosis",
              "dim_procedure", "dim_visit_type")

# Primary key of each table: its first column.
PRIMARY_KEYS = {
    "fact_encounters": "encounter_id",
    "dim_patient": "patient_id",
    "dim_provider": "provider_id",
    "dim_facility": "facility_id",
    "dim_diagnosis": "icd10_code",
    "dim_procedure": "procedure_code",
    "dim_visit_type": "visit_type_id",
}

# The nine foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("fact_encounters", "patient_id", "dim_patient", "patient_id"),
    ("fact_encounters", "provider_id", "dim_provider", "provider_id"),
    ("fact_encounters", "facility_id", "dim_facility", "facility_id"),
    ("fact_encounters", "primary_icd10_code", "dim_diagnosis", "icd10_code"),
    ("fact_encounters", "primary_procedure_code", "dim_procedure", "procedure_code"),
    ("fact_encounters", "visit_type_id", "dim_visit_type", "visit_type_id"),
    ("dim_provider", "primary_facility_id", "dim_facility", "facility_id"),
    ("dim_patient", "home_facility_id", "dim_facility", "facility_id"),
    ("dim_patient", "assigned_pcp_id", "dim_provider", "provider_id"),
)

FACT_COLUMNS = (
    "encounter_id", "patient_id", "provider_id", "facility_id", "primary_icd10_code",
    "primary_procedure_code", "encounter_type", "payer_type", "visit_type_id",
    "admit_date", "discharge_date", "length_of_stay_days", "patient_age", "patient_sex",
    "total_charges", "total_paid", "readmitted_30d", "mortality_flag",
    "complication_flag", "complication_type",
)


_FACT_DDL = ("encounter_id string, patient_id string, provider_id string, facility_id string, "
             "primary_icd10_code string, primary_procedure_code string, encounter_type string, "
             "payer_type string, visit_type_id string, admit_date date, discharge_date date, "
             "length_of_stay_days int, patient_age int, patient_sex string, total_charges double, "
             "total_paid double, readmitted_30d int, mortality_flag int, complication_flag int, "
             "complication_type string")

# Declared schema of each table, so scans need no schema inference and a
# drifting file type fails loudly instead of changing results.
SCHEMAS = {
    "fact_encounters": _FACT_DDL,
    "dim_patient": "patient_id string, assigned_pcp_id string, home_facility_id string, patient_sex string",
    "dim_provider": ("provider_id string, npi string, provider_name string, specialty string, "
                     "primary_facility_id string, is_pcp boolean"),
    "dim_facility": ("facility_id string, facility_name string, facility_type string, city string, "
                     "state string, region string"),
    "dim_diagnosis": "icd10_code string, icd10_description string, clinical_category string",
    "dim_procedure": "procedure_code string, procedure_description string, procedure_category string",
    "dim_visit_type": "visit_type_id string, visit_type_name string, is_standard boolean",
    "facility_extract": ("source_file string, line_no bigint, facility_id string, facility_name string, "
                         "type string, city string, state string, region string"),
    "encounter_changes": _FACT_DDL + ", batch_id bigint, loaded_at timestamp",
    "encounter_deletions": "encounter_id string, deleted_at timestamp, reason string",
}


CATALOG_PREFIX = "catalog:"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table stored as ``<tables_dir>/<name>.parquet`` (with its
    declared schema when it is one of the known tables).

    ``tables_dir`` may also be ``catalog:<database>``: the table published in
    that database is read, keeping its bucketing for shuffle-free joins.
    """
    if tables_dir.startswith(CATALOG_PREFIX):
        return spark.table(f"{tables_dir[len(CATALOG_PREFIX):]}.{name}")
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


_TABLE_NAMES = (FACT,) + DIMENSIONS


class StarTables:
    """The fact table and its six dimensions.

    Tables given as DataFrames are used as they are; tables of a folder are
    scanned lazily, on first use, so a query touching two tables never opens
    the other five. Any table can be swapped for a user's own copy with
    :meth:`replace`, e.g. a freshly conformed facility dimension.
    """

    def __init__(self, fact_encounters: DataFrame | None = None, dim_patient: DataFrame | None = None,
                 dim_provider: DataFrame | None = None, dim_facility: DataFrame | None = None,
                 dim_diagnosis: DataFrame | None = None, dim_procedure: DataFrame | None = None,
                 dim_visit_type: DataFrame | None = None, *, loader=None):
        given = dict(fact_encounters=fact_encounters, dim_patient=dim_patient, dim_provider=dim_provider,
                     dim_facility=dim_facility, dim_diagnosis=dim_diagnosis, dim_procedure=dim_procedure,
                     dim_visit_type=dim_visit_type)
        self._frames = {k: v for k, v in given.items() if v is not None}
        self._loader = loader
        missing = [k for k in _TABLE_NAMES if k not in self._frames]
        if missing and loader is None:
            raise ValueError(f"missing tables: {missing}")

    def _get(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._loader(name)
        return self._frames[name]

    fact_encounters = property(lambda self: self._get("fact_encounters"))
    dim_patient = property(lambda self: self._get("dim_patient"))
    dim_provider = property(lambda self: self._get("dim_provider"))
    dim_facility = property(lambda self: self._get("dim_facility"))
    dim_diagnosis = property(lambda self: self._get("dim_diagnosis"))
    dim_procedure = property(lambda self: self._get("dim_procedure"))
    dim_visit_type = property(lambda self: self._get("dim_visit_type"))

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str) -> "StarTables":
        """The seven Parquet tables of a folder, each scanned on first use."""
        return cls(loader=lambda name: read_table(spark, tables_dir, name))

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> "StarTables":
        """The seven tables published in a catalog database."""
        return cls(loader=lambda name: spark.table(f"{database}.{name}"))

    def replace(self, **tables: DataFrame) -> "StarTables":
        """Return a copy with some tables swapped, e.g. ``dim_facility=my_dim``."""
        unknown = set(tables) - set(_TABLE_NAMES)
        if unknown:
            raise KeyError(f"unknown tables: {sorted(unknown)}")
        out = StarTables(loader=self._loader or (lambda name: self._get(name)))
        out._frames = {**self._frames, **tables}
        return out

    def items(self):
        """(name, DataFrame) pairs in schema order, the fact first."""
        return [(name, self._get(name)) for name in _TABLE_NAMES]
