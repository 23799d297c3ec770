"""Encounter volume forecasts: the monthly series with a projection and band."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.functions.dates import month_start
from starmetrics.operators.forecast import forecast
from starmetrics.operators.joins import star_join
from starmetrics.sources.tables import StarTables

DEFAULT_HORIZON = "2026-06-01"


def monthly_volume(fact: DataFrame, by: list[str] | tuple = ()) -> DataFrame:
    """Encounter rows per admission month (and ``by``), as a double series."""
    return (fact.groupBy(*by, month_start("admit_date").alias("ds"))
            .agg(F.count(F.lit(1)).cast("double").alias("y")))


def volume_forecast(spark: SparkSession, tables_dir: str, horizon: str = DEFAULT_HORIZON) -> DataFrame:
    """Monthly encounter volume with a trend-plus-season projection and a 95%
    band up to ``horizon``, actual and forecast rows stacked in one series."""
    fact = StarTables.read(spark, tables_dir).fact_encounters
    series = monthly_volume(fact)
    fc = forecast(series, "ds", "y", horizon)
    actual = series.select("ds", F.col("y").alias("encounters"))
    projected = fc.select("ds", F.col("y_forecast").alias("forecast"), F.col("y_lower").alias("lower"),
                          F.col("y_upper").alias("upper"))
    return actual.unionByName(projected, allowMissingColumns=True).select(
        "ds", "encounters", "forecast", "lower", "upper")


def regional_volume_forecast(spark: SparkSession, tables_dir: str, horizon: str = DEFAULT_HORIZON) -> DataFrame:
    """Per-region monthly encounter forecasts, one independent series per region."""
    tables = StarTables.read(spark, tables_dir)
    rows = star_join(tables, ["facility"], columns={"facility": ["region"]})
    return forecast(monthly_volume(rows, ["region"]), "ds", "y", horizon, by=["region"])


def forecast_backtest(spark: SparkSession, tables_dir: str, min_history: int = 24, horizon: int = 6,
                      level: float = 0.9) -> DataFrame:
    """The regional forecast repeated from past months, beside what happened.

    Each month from a region's ``min_history``-th to its last but one is a ``cutoff``: the last
    month that its forecast knows. All cutoffs are fitted together, as series of their own. The
    band should hold the actual number in a share ``level`` of the rows.
    """
    tables = StarTables.read(spark, tables_dir)
    volume = monthly_volume(star_join(tables, ["facility"], columns={"facility": ["region"]}), ["region"])
    span = volume.groupBy("region").agg(F.min("ds").alias("first"), F.max("ds").alias("last"))
    months = span.select("region", "first", "last",
                         F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("ds"))
    series = months.join(volume, ["region", "ds"], "left").fillna(0.0, ["y"])      # quiet months count 0
    cutoffs = months.where(F.months_between("ds", "first") >= min_history - 1).where("ds < last").select(
        "region", F.col("ds").alias("cutoff"))
    known = series.join(cutoffs, "region").where("ds <= cutoff").select("region", "cutoff", "ds", "y")
    ahead = forecast(known, "ds", "y", F.add_months("_last", horizon), by=["region", "cutoff"],
                     z=NormalDist().inv_cdf((1 + level) / 2))
    inside = F.col("y").between(F.col("y_lower"), F.col("y_upper"))
    return ahead.join(series, ["region", "ds"]).select(
        "region", "cutoff", F.col("ds").alias("month"), F.months_between("ds", "cutoff").cast("int").alias("months_ahead"),
        F.col("y").cast("long").alias("actual"), F.col("y_forecast").alias("forecast"), F.col("y_lower").alias("lower"),
        F.col("y_upper").alias("upper"), inside.alias("in_band"))
