"""The facility dimension: conforming raw extracts, verifying, round trips
and incremental loads.

The raw extract is read as lines in file order (``source_file``, then
``line_no``), cleaned into one row per facility id and published as a
documented table. Verification lists every problem as a row; the round trip
renders a clean dimension as a messy extract by a fixed defect recipe,
writes it, reads it back and checks that conforming undoes the damage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmetrics.operators.cleaning import FACILITY_COLUMNS, conform_facilities
from starmetrics.operators.merge import upsert
from starmetrics.plans.outcomes import region_outcomes_of
from starmetrics.session import default_database, source_tag, work_root
from starmetrics.sources import catalog
from starmetrics.sources.csv import read_raw_csv, write_raw_csv
from starmetrics.sources.tables import StarTables, read_table
from starmetrics.functions.text import US_STATE_CODES

DIM_COLUMNS = list(FACILITY_COLUMNS.values())

FACILITY_COMMENT = "Conformed facility dimension: one row per facility, cleaned from the raw extracts."
FACILITY_COLUMN_COMMENTS = {
    "facility_id": "Facility key.",
    "facility_name": "Facility display name.",
    "facility_type": "Kind of facility, title-cased.",
    "city": "City of the facility.",
    "state": "Two-letter state code.",
    "region": "Operating region; filled from the same city when the extract left it blank.",
}

# Header of the raw facility extract, and the matching raw column names.
RAW_HEADER = ["Facility ID", "Facility Name", "Type", "City", "State", "Region"]
RAW_COLUMNS = ["facility_id", "facility_name", "type", "city", "state", "region"]


class DataQualityError(RuntimeError):
    """Raised when a verification finds problems and the run must fail."""


def _extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "facility_extract")


def conformed_facilities(spark: SparkSession, tables_dir: str, region_fill: str = "first") -> DataFrame:
    """The conformed facility dimension from the raw extract lines."""
    return conform_facilities(_extract(spark, tables_dir), ["source_file", "line_no"], region_fill)


def publish_facility_dimension(df: DataFrame, database: str, table: str = "dim_facility") -> DataFrame:
    return catalog.publish(df, database, table, FACILITY_COMMENT, FACILITY_COLUMN_COMMENTS,
                           primary_key="facility_id")


def conform_facility_extract(spark: SparkSession, tables_dir: str,
                             database: str | None = None) -> DataFrame:
    """Clean the raw facility extract and publish it as ``<database>.dim_facility``
    (created or replaced, with comments and a primary key). Re-runnable."""
    db = database or default_database("facilities", tables_dir)
    return publish_facility_dimension(conformed_facilities(spark, tables_dir), db)


def conform_facility_extract_max_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variant: fill a blank region with the greatest region of the same city
    among the de-duplicated rows."""
    return conformed_facilities(spark, tables_dir, region_fill="max")


def region_outcomes_conformed_facilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region outcomes with the freshly conformed facility dimension swapped in."""
    tables = StarTables.read(spark, tables_dir)
    return region_outcomes_of(tables.replace(dim_facility=conformed_facilities(spark, tables_dir)))


# --- comparison --------------------------------------------------------------------------------

def compare_dimensions(actual: DataFrame, expected: DataFrame, key: str = "facility_id",
                       columns: list[str] | None = None) -> DataFrame:
    """Row per (key, column) whose values differ (null equals only null), plus
    'missing' / 'extra' rows for keys on one side only.

    Columns: key, problem, column_name, expected, actual.
    """
    cols = columns or [c for c in expected.columns if c != key]
    e = expected.select(F.col(key).alias("_k"), *[F.col(c).cast("string").alias(f"e_{c}") for c in cols],
                        F.lit(True).alias("_in_e"))
    a = actual.select(F.col(key).alias("_k"), *[F.col(c).cast("string").alias(f"a_{c}") for c in cols],
                      F.lit(True).alias("_in_a"))
    both = e.join(a, on=e["_k"].eqNullSafe(a["_k"]), how="full_outer").select(
        F.coalesce(e["_k"], a["_k"]).alias(key), "_in_e", "_in_a",
        *[f"e_{c}" for c in cols], *[f"a_{c}" for c in cols])
    checks = [F.when(F.col("_in_e").isNull(), F.struct(F.lit("extra").alias("problem"),
                                                       F.lit(None).cast("string").alias("column_name"),
                                                       F.lit(None).cast("string").alias("expected"),
                                                       F.col(key).cast("string").alias("actual"))),
              F.when(F.col("_in_a").isNull(), F.struct(F.lit("missing").alias("problem"),
                                                       F.lit(None).cast("string").alias("column_name"),
                                                       F.col(key).cast("string").alias("expected"),
                                                       F.lit(None).cast("string").alias("actual")))]
    for c in cols:
        differs = F.col("_in_e") & F.col("_in_a") & ~F.col(f"e_{c}").eqNullSafe(F.col(f"a_{c}"))
        checks.append(F.when(differs, F.struct(F.lit("different").alias("problem"),
                                               F.lit(c).alias("column_name"),
                                               F.col(f"e_{c}").alias("expected"),
                                               F.col(f"a_{c}").alias("actual"))))
    found = both.select(key, F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("p"))
    return found.select(key, "p.problem", "p.column_name", "p.expected", "p.actual")


def verify_conformed(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Problems between a conformed dimension and the published one: missing,
    extra and different values, blank regions, and a row-count mismatch."""
    diffs = compare_dimensions(actual, expected, "facility_id", DIM_COLUMNS[1:])
    blank = actual.filter(F.col("region").isNull() | (F.trim(F.col("region")) == "")).select(
        "facility_id", F.lit("blank_region").alias("problem"), F.lit(None).cast("string").alias("column_name"),
        F.lit(None).cast("string").alias("expected"), F.col("region").alias("actual"))
    spark = actual.sparkSession
    counts = (spark.range(1).select(expected.select(F.count(F.lit(1))).scalar().alias("e"),
                                    actual.select(F.count(F.lit(1))).scalar().alias("a"))
              .filter(F.col("e") != F.col("a"))
              .select(F.lit(None).cast("string").alias("facility_id"), F.lit("row_count").alias("problem"),
                      F.lit(None).cast("string").alias("column_name"),
                      F.col("e").cast("string").alias("expected"), F.col("a").cast("string").alias("actual")))
    return diffs.unionByName(blank).unionByName(counts)


def verify_conformed_facilities(spark: SparkSession, tables_dir: str, fail: bool = False) -> DataFrame:
    """Compare the conformed extract with the published facility dimension.

    With ``fail=True`` a non-empty result raises :class:`DataQualityError`
    (the command line turns that into a non-zero exit status).
    """
    problems = verify_conformed(conformed_facilities(spark, tables_dir),
                                read_table(spark, tables_dir, "dim_facility"))
    if fail and not problems.isEmpty():
        raise DataQualityError("conformed facilities differ from the published dimension")
    return problems


# --- round trip --------------------------------------------------------------------------------

_CODE_TO_NAME = {code: name.title() for name, code in US_STATE_CODES.items()}


def inject_defects(dim: DataFrame) -> DataFrame:
    """Render a clean facility dimension as messy extract lines by a fixed recipe.

    With ``i`` the 0-based position in facility_id order: the name gets two
    leading spaces and one trailing space when ``i % 4 == 0``; the state is,
    by ``i % 4``, the full state name, the code plus a space, the lower-case
    code, or the code; the type is, by ``i % 3``, lower-case, upper-case or
    unchanged; the region is blank on the first two rows that are not the
    first of their city; row ``i = 2`` is repeated right after itself with the
    defects of ``i = 3`` and a space after the city.

    Returns raw columns plus ``line_pos`` (a number giving the line order).
    The positions come from one ordered window over the dimension, which is
    small by nature (one row per facility).
    """
    by_id = Window.orderBy("facility_id")
    ranked = dim.select(*DIM_COLUMNS, (F.row_number().over(by_id) - 1).alias("i"))
    first_of_city = F.min("i").over(Window.partitionBy("city"))
    ranked = ranked.withColumn("_not_first", F.col("i") != first_of_city)
    blank_rank = F.sum(F.col("_not_first").cast("int")).over(
        Window.orderBy("i").rowsBetween(Window.unboundedPreceding, 0))
    ranked = ranked.withColumn("_blank", F.col("_not_first") & (blank_rank <= 2))
    names = F.create_map(*[F.lit(x) for kv in sorted(_CODE_TO_NAME.items()) for x in kv])

    def render(frame: DataFrame, j, city_suffix: str, pad_names: bool, pos) -> DataFrame:
        state = (F.when(j % 4 == 0, F.coalesce(F.try_element_at(names, F.col("state")), F.col("state")))
                 .when(j % 4 == 1, F.concat(F.col("state"), F.lit(" ")))
                 .when(j % 4 == 2, F.lower("state")).otherwise(F.col("state")))
        ftype = (F.when(j % 3 == 0, F.lower("facility_type"))
                 .when(j % 3 == 1, F.upper("facility_type")).otherwise(F.col("facility_type")))
        name = (F.when(j % 4 == 0, F.concat(F.lit("  "), F.col("facility_name"), F.lit(" ")))
                .otherwise(F.col("facility_name"))) if pad_names else F.col("facility_name")
        return frame.select(
            pos.alias("line_pos"), F.col("facility_id"), name.alias("facility_name"), ftype.alias("type"),
            F.concat(F.col("city"), F.lit(city_suffix)).alias("city"), state.alias("state"),
            F.when(F.col("_blank"), F.lit("")).otherwise(F.col("region")).alias("region"))

    rows = render(ranked, F.col("i"), "", True, F.col("i").cast("double"))
    repeat = render(ranked.filter(F.col("i") == 2), F.lit(3), " ", False, F.lit(2.5))
    return rows.unionByName(repeat)


def facility_extract_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Messy extract from dim_facility -> CSV file -> read back -> conform -> diff.

    Returns one row per (facility_id, column_name) whose conformed value
    differs from the dimension, plus rows for missing or extra ids (column
    name null). Types that title-casing changes (``Walk-in`` -> ``Walk-In``)
    show up as differences. The extract is written to a new folder under the
    shared work root unless ``out_dir`` is given.
    """
    dim = read_table(spark, tables_dir, "dim_facility")
    lines = inject_defects(dim)
    if out_dir is None:
        out_dir = f"{work_root(spark)}/round_trip/{source_tag(tables_dir)}/{uuid.uuid4().hex}"
    write_raw_csv(lines, out_dir, RAW_HEADER, "line_pos", RAW_COLUMNS)
    raw = read_raw_csv(spark, out_dir, RAW_COLUMNS)
    conformed = conform_facilities(raw, ["source_file", "line_order"])
    diffs = compare_dimensions(conformed, dim, "facility_id", DIM_COLUMNS[1:])
    return diffs.select("facility_id", "column_name", "expected", "actual")


# --- incremental load --------------------------------------------------------------------------

def upsert_facility_dimension(spark: SparkSession, tables_dir: str,
                              database: str | None = None) -> DataFrame:
    """Merge the conformed extract into the facility dimension by facility_id
    and publish the result to a new location (keys and comments kept).

    Runs that name a ``database`` continue from its table; others start from
    the source dimension. Applying the same extract again changes nothing.
    """
    db = database or default_database("facility_upsert", tables_dir)
    if database and catalog.table_exists(spark, db, "dim_facility"):
        current = spark.table(f"{db}.dim_facility")
    else:
        current = read_table(spark, tables_dir, "dim_facility")
    merged = upsert(current.select(*DIM_COLUMNS), conformed_facilities(spark, tables_dir), "facility_id")
    return publish_facility_dimension(merged, db)


# --- reference SQL (DuckDB) --------------------------------------------------------------------

# Unicode white space in RE2 syntax: separators plus the ASCII and NEL controls.
_WS = r"[\pZ\t\n\x{0B}\f\r\x{85}]"


def _sql_strip(c: str) -> str:
    return f"regexp_replace(coalesce({c}, ''), '^{_WS}+|{_WS}+$', '', 'g')"


def _sql_squish(c: str) -> str:
    return f"regexp_replace({_sql_strip(c)}, '{_WS}+', ' ', 'g')"


def _sql_title(expr: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all({expr}, '(\\pL+|\\PL+)'), "
            f"lambda x: upper(x[1]) || lower(x[2:])), '')")


_STATES_SQL = ", ".join(f"('{n}', '{c}')" for n, c in US_STATE_CODES.items())

_CONFORM_PRELUDE = f"""
WITH states(name, code) AS (VALUES {_STATES_SQL}),
cleaned AS (
  SELECT source_file, line_no, {_sql_strip('facility_id')} AS facility_id,
         {_sql_squish('facility_name')} AS facility_name,
         {_sql_title(_sql_squish('type'))} AS facility_type,
         {_sql_squish('city')} AS city, {_sql_strip('state')} AS raw_state,
         {_sql_squish('region')} AS region
  FROM facility_extract),
kept AS (
  SELECT k.*, CASE WHEN raw_state = '' THEN '' WHEN length(raw_state) = 2 THEN upper(raw_state)
                   ELSE coalesce(s.code, upper(raw_state)) END AS state
  FROM cleaned k LEFT JOIN states s ON lower(k.raw_state) = s.name
  WHERE k.facility_id <> ''),
latest AS (
  SELECT * FROM kept
  QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY source_file DESC, line_no DESC) = 1)
"""

CONFORM_FACILITY_EXTRACT_SQL = _CONFORM_PRELUDE + """,
donor AS (
  SELECT city, region AS fill FROM kept WHERE region <> ''
  QUALIFY row_number() OVER (PARTITION BY city ORDER BY source_file, line_no) = 1)
SELECT l.facility_id, l.facility_name, l.facility_type, l.city, l.state,
       CASE WHEN l.region = '' THEN d.fill ELSE l.region END AS region
FROM latest l LEFT JOIN donor d ON l.city = d.city
"""

CONFORM_FACILITY_EXTRACT_MAX_REGION_SQL = _CONFORM_PRELUDE + """,
donor AS (SELECT city, max(region) AS fill FROM latest WHERE region <> '' GROUP BY city)
SELECT l.facility_id, l.facility_name, l.facility_type, l.city, l.state,
       CASE WHEN l.region = '' THEN d.fill ELSE l.region END AS region
FROM latest l LEFT JOIN donor d ON l.city = d.city
"""

_CONFORMED_CTE = "WITH conformed AS (" + CONFORM_FACILITY_EXTRACT_SQL + ") "

REGION_OUTCOMES_CONFORMED_FACILITIES_SQL = _CONFORMED_CTE + """
SELECT f.region, count(*) AS cnt,
       ((2000 * CAST(sum(e.readmitted_30d) AS BIGINT) + count(*)) // (2 * count(*))) / 10.0 AS readmit_pct,
       ((20000 * CAST(sum(e.mortality_flag) AS BIGINT) + count(*)) // (2 * count(*))) / 100.0 AS mortality_pct,
       ((2000 * CAST(sum(e.complication_flag) AS BIGINT) + count(*)) // (2 * count(*))) / 10.0 AS complication_pct
FROM fact_encounters e JOIN conformed f ON e.facility_id = f.facility_id
GROUP BY 1
"""

UPSERT_FACILITY_DIMENSION_SQL = _CONFORMED_CTE + """
SELECT * FROM dim_facility WHERE facility_id NOT IN (SELECT facility_id FROM conformed)
UNION ALL SELECT * FROM conformed
"""

_CMP = """
SELECT coalesce(e.facility_id, a.facility_id) AS facility_id, e.facility_id IS NOT NULL AS in_e,
       a.facility_id IS NOT NULL AS in_a,
       e.facility_name AS e_facility_name, a.facility_name AS a_facility_name,
       e.facility_type AS e_facility_type, a.facility_type AS a_facility_type,
       e.city AS e_city, a.city AS a_city, e.state AS e_state, a.state AS a_state,
       e.region AS e_region, a.region AS a_region
FROM dim_facility e FULL OUTER JOIN conformed a ON e.facility_id = a.facility_id
"""

VERIFY_CONFORMED_FACILITIES_SQL = _CONFORMED_CTE + ", cmp AS (" + _CMP + """)
SELECT facility_id, 'missing' AS problem, NULL::VARCHAR AS column_name, facility_id AS expected,
       NULL::VARCHAR AS actual FROM cmp WHERE NOT in_a
UNION ALL SELECT facility_id, 'extra', NULL, NULL, facility_id FROM cmp WHERE NOT in_e
""" + "".join(f"""UNION ALL SELECT facility_id, 'different', '{c}', e_{c}, a_{c} FROM cmp
          WHERE in_e AND in_a AND e_{c} IS DISTINCT FROM a_{c}
""" for c in DIM_COLUMNS[1:]) + """
UNION ALL SELECT facility_id, 'blank_region', NULL, NULL, region FROM conformed
          WHERE region IS NULL OR trim(region) = ''
UNION ALL SELECT NULL, 'row_count', NULL, CAST(e AS VARCHAR), CAST(a AS VARCHAR)
          FROM (SELECT (SELECT count(*) FROM dim_facility) AS e, (SELECT count(*) FROM conformed) AS a)
          WHERE e <> a
"""
