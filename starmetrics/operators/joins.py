"""Star joins along named join paths.

Provider and facility play several roles in the schema (attending provider,
assigned primary care provider, encounter facility, home facility), so a join
is named by its path, never inferred from the target table alone.

No join hint is given. Spark broadcasts a dimension when its estimated size is
under ``spark.sql.autoBroadcastJoinThreshold`` and adaptive execution
re-plans from the real size at runtime; a dimension that grows with the fact
(patients) falls back to a shuffle join, with skewed partitions split by
adaptive execution.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmetrics.sources.tables import StarTables


@dataclass(frozen=True)
class JoinPath:
    table: str          # attribute of StarTables holding the dimension
    fact_key: str       # column of the fact table
    dim_key: str        # key column of the dimension


# The fact's many-to-one paths into its dimensions.
JOIN_PATHS = {
    "patient": JoinPath("dim_patient", "patient_id", "patient_id"),
    "visit_type": JoinPath("dim_visit_type", "visit_type_id", "visit_type_id"),
    "facility": JoinPath("dim_facility", "facility_id", "facility_id"),
    "provider": JoinPath("dim_provider", "provider_id", "provider_id"),
    "diagnosis": JoinPath("dim_diagnosis", "primary_icd10_code", "icd10_code"),
    "procedure": JoinPath("dim_procedure", "primary_procedure_code", "procedure_code"),
}


def join_dimension(left: DataFrame, dim: DataFrame, left_key: str, dim_key: str,
                   columns: list[str] | None = None, how: str = "inner",
                   prefix: str = "") -> DataFrame:
    """Attach dimension columns to ``left`` on ``left[left_key] = dim[dim_key]``.

    The join key is emitted once, under the left table's name. Dimension
    columns that already exist on the left are renamed with ``prefix``;
    ``columns`` limits what is brought over (default: all but the key).
    """
    wanted = [c for c in (columns if columns is not None else dim.columns) if c != dim_key]
    existing = set(left.columns)
    renamed = [F.col(dim_key).alias(left_key)]
    for c in wanted:
        name = c if c not in existing else f"{prefix or 'dim_'}{c}"
        renamed.append(F.col(c).alias(name))
    return left.join(dim.select(*renamed), on=left_key, how=how)


def star_join(tables: StarTables, paths: list[str], columns: dict[str, list[str]] | None = None,
              fact: DataFrame | None = None, how: str = "inner") -> DataFrame:
    """Join the fact to the dimensions named in ``paths``, in that order.

    Only the listed dimensions are joined: an inner join can drop orphan rows,
    so a join is part of a query's meaning and is never added implicitly.
    ``columns`` optionally limits the columns taken from each path.
    """
    out = fact if fact is not None else tables.fact_encounters
    for name in paths:
        path = JOIN_PATHS[name]
        cols = (columns or {}).get(name)
        out = join_dimension(out, getattr(tables, path.table), path.fact_key, path.dim_key,
                             cols, how=how, prefix=f"{name}_")
    return out


# Columns of the enriched encounter view, in order.
ENRICHED_COLUMNS = (
    "encounter_id", "admit_date", "facility_id", "facility_name", "region", "visit_type_id",
    "visit_type_name", "is_standard", "patient_id", "home_facility_id", "assigned_pcp_id",
    "attending_provider_id", "attending_provider_name", "is_pcp_match",
)


def encounters_enriched(tables: StarTables) -> DataFrame:
    """One row per encounter joined to patient, visit type, facility and attending
    provider, with ``is_pcp_match`` = attending provider is the assigned PCP
    (null when the patient has no assigned PCP). Unmatched encounters drop out.
    """
    fact = tables.fact_encounters.select(
        "encounter_id", "admit_date", "facility_id", "visit_type_id", "patient_id", "provider_id")
    joined = star_join(tables, ["patient", "visit_type", "facility", "provider"], fact=fact, columns={
        "patient": ["assigned_pcp_id", "home_facility_id"],
        "visit_type": ["visit_type_name", "is_standard"],
        "facility": ["facility_name", "region"],
        "provider": ["provider_name"],
    })
    return joined.select(
        "encounter_id", "admit_date", "facility_id", "facility_name", "region",
        "visit_type_id", "visit_type_name", "is_standard", "patient_id", "home_facility_id",
        "assigned_pcp_id",
        F.col("provider_id").alias("attending_provider_id"),
        F.col("provider_name").alias("attending_provider_name"),
        (F.col("provider_id") == F.col("assigned_pcp_id")).alias("is_pcp_match"),
    )


# Columns of the dashboard's base dataset, in order.
DASHBOARD_COLUMNS = (
    "encounter_id", "admit_date", "encounter_type", "payer_type", "length_of_stay_days",
    "total_charges", "total_paid", "readmitted_30d", "mortality_flag", "complication_flag",
    "readmit_pct", "mortality_pct", "complication_pct", "provider_name", "specialty",
    "facility_name", "region", "facility_type", "clinical_category",
)


def percent_flag(flag: str):
    """A 0/1 flag scaled to 0.0/100.0, so a plain mean is a percentage."""
    return F.col(flag).cast("double") * F.lit(100.0)


def dashboard_dataset(tables: StarTables) -> DataFrame:
    """Encounters joined to attending provider, facility and diagnosis, with
    percent-scaled outcome flags: the base rows of every dashboard widget."""
    fact = tables.fact_encounters.select(
        "encounter_id", "admit_date", "encounter_type", "payer_type", "length_of_stay_days",
        "total_charges", "total_paid", "readmitted_30d", "mortality_flag", "complication_flag",
        "provider_id", "facility_id", "primary_icd10_code")
    joined = star_join(tables, ["provider", "facility", "diagnosis"], fact=fact, columns={
        "provider": ["provider_name", "specialty"],
        "facility": ["facility_name", "region", "facility_type"],
        "diagnosis": ["clinical_category"],
    })
    return joined.select(
        *DASHBOARD_COLUMNS[:10],
        percent_flag("readmitted_30d").alias("readmit_pct"),
        percent_flag("mortality_flag").alias("mortality_pct"),
        percent_flag("complication_flag").alias("complication_pct"),
        *DASHBOARD_COLUMNS[13:],
    )
