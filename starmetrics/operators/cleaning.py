"""Cleaning and conforming operators for raw extracts.

Order-dependent steps (last line wins, first region donor) take explicit
order columns: a DataFrame has no row order, so the file order captured at
the scan is carried as data. De-duplication and group fills are aggregations
(``max_by`` / ``min_by`` / ``max`` per key) rather than windows, so a key or
city holding a large share of the rows is pre-aggregated map-side instead of
being sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmetrics.functions.text import squish, standardize_code, strip, title_letter_runs


def normalize_whitespace(df: DataFrame, cols: list[str], collapse: bool = True) -> DataFrame:
    """Null -> '', strip Unicode white space, and (``collapse``) reduce inner runs."""
    fn = squish if collapse else strip
    return df.withColumns({c: fn(c) for c in cols})


def standardize_state(df: DataFrame, col: str) -> DataFrame:
    """Replace a state column by its two-letter code (see ``standardize_code``)."""
    return df.withColumn(col, standardize_code(col))


def proper_case(df: DataFrame, cols: list[str]) -> DataFrame:
    """Title-case each run of letters."""
    return df.withColumns({c: title_letter_runs(c) for c in cols})


def drop_blank_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Drop rows whose key is null, empty or white space only."""
    out = df
    for k in keys:
        out = out.filter(F.coalesce(strip(k), F.lit("")) != "")
    return out


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns, e.g. raw headers to snake_case names."""
    return df.withColumnsRenamed(mapping)


def dedupe_last(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """One row per key: the row that is last by ``order_by`` wins.

    Computed as ``max_by(row, order)`` per key, a hash aggregate with a
    map-side partial step, so a heavily repeated key costs no more than others.
    """
    others = [c for c in df.columns if c not in keys]
    order = F.struct(*[F.col(c) for c in order_by])
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in others]), order).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def fill_from_group_first(df: DataFrame, donors: DataFrame, col: str, by: str,
                          order_by: list[str]) -> DataFrame:
    """Fill an empty ``col`` with the first non-empty value of the same ``by``
    group among ``donors`` (in ``order_by`` order); null when there is none.
    Non-empty values are never replaced."""
    order = F.struct(*[F.col(c) for c in order_by])
    fill = (donors.filter(F.col(col) != "").groupBy(by)
            .agg(F.min_by(F.col(col), order).alias("_fill")))
    return _apply_fill(df, fill, col, by)


def fill_from_group_max(df: DataFrame, col: str, by: str) -> DataFrame:
    """Fill an empty ``col`` with the greatest non-empty value of the same
    ``by`` group within ``df``; null when there is none."""
    fill = df.filter(F.col(col) != "").groupBy(by).agg(F.max(col).alias("_fill"))
    return _apply_fill(df, fill, col, by)


def _apply_fill(df: DataFrame, fill: DataFrame, col: str, by: str) -> DataFrame:
    fill = fill.select(F.col(by).alias("_fill_key"), "_fill")
    joined = df.join(fill, on=F.col(by).eqNullSafe(F.col("_fill_key")), how="left").drop("_fill_key")
    filled = F.when(F.col(col) == "", F.col("_fill")).otherwise(F.col(col))
    return joined.withColumn(col, filled).drop("_fill").select(*df.columns)


def fill_sentinel(df: DataFrame, col: str, value: str = "NONE") -> DataFrame:
    """A missing code becomes a sentinel key, keeping inner joins lossless."""
    return df.withColumn(col, F.coalesce(F.nullif(strip(col), F.lit("")), F.lit(value)))


# Raw extract column -> conformed dimension column.
FACILITY_COLUMNS = {"facility_id": "facility_id", "facility_name": "facility_name",
                    "type": "facility_type", "city": "city", "state": "state", "region": "region"}


def conform_facilities(raw: DataFrame, order_by: list[str] = ("source_file", "line_no"),
                       region_fill: str = "first") -> DataFrame:
    """Raw facility extract lines -> conformed facility dimension.

    Steps: null = empty; strip every column, and collapse inner white space in
    name, type, city and region; state to a two-letter code; title-case type;
    drop lines with an empty id; keep the last line per id in file order;
    fill an empty region from the same city; rename type to facility_type.

    ``region_fill='first'`` takes the first non-empty region of the city in
    file order among all kept lines, superseded ones included (filled after
    de-duplication from donors collected before it). ``region_fill='max'``
    takes the greatest non-empty region among the de-duplicated rows.
    """
    order_by = list(order_by)
    cleaned = normalize_whitespace(raw.select(*order_by, *FACILITY_COLUMNS), ["facility_id"], collapse=False)
    cleaned = normalize_whitespace(cleaned, ["facility_name", "type", "city", "region"])
    cleaned = standardize_state(proper_case(cleaned, ["type"]), "state")
    kept = drop_blank_keys(cleaned, ["facility_id"])
    latest = dedupe_last(kept, ["facility_id"], order_by)
    if region_fill == "first":
        filled = fill_from_group_first(latest, kept, "region", "city", order_by)
    elif region_fill == "max":
        filled = fill_from_group_max(latest, "region", "city")
    else:
        raise ValueError("region_fill must be 'first' or 'max'")
    return rename_columns(filled, FACILITY_COLUMNS).select(*FACILITY_COLUMNS.values())
