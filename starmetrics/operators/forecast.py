"""Monthly series forecasting: linear trend plus yearly season, with a band.

Per series the model is a line plus an effect of each calendar month. The
effects are drawn towards zero by a pull that fades as calendar months repeat, so
one model serves every length: a few months give little more than a line, two
years or more a full season. The fit is the closed form of a random-intercept
model, from aggregates per calendar month. With ``n`` the month's rows and ``k =
pull / (n + pull)``, the slope weighs what happens within a calendar month fully
and what happens between them by ``k``. The band is as wide as ``z`` says (a 95%
interval for ``z = 1.96``): it counts the scatter of single months, that of the
month's effect and of the slope, which grows with the distance, and that the
scatter itself is estimated from few months.

Everything runs as grouped aggregates and joins over the series rows
(one row per series and month), so many series fit in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


FADE = 1.4      # how fast the pull fades with each repeated calendar month


def forecast(series: DataFrame, time_col: str, value_col: str, horizon: str | Column, by: list[str] | tuple = (),
             z: float = 1.96, fit_until: str | None = None) -> DataFrame:
    """Project each series to ``horizon`` (a month start, inclusive; a column may depend on ``_last``,
    the series' last month).

    ``series`` has one row per (``by``..., month) with ``time_col`` a month
    start date. ``fit_until`` optionally excludes later months from the fit
    (e.g. a partial last month); forecasts still start after the last month.
    Returns ``by``..., ds, y_forecast, y_lower, y_upper for the months after
    each series' last month up to the horizon.
    """
    by = list(by)
    single = not by
    if single:
        # One series: key it by a value derived from the data (always 0) so
        # every step stays an equi-join on the key; a literal key would be
        # folded into a keyless (cartesian) join.
        series = series.withColumn("_series", F.year(F.col(time_col)) * 0)
        by = ["_series"]
    s = series.select(*by, F.col(time_col).alias("ds"), F.col(value_col).cast("double").alias("y"))
    bounds = s.groupBy(*by).agg(F.min("ds").alias("_first"), F.max("ds").alias("_last"))
    s = s.join(bounds, by, "inner")
    s = s.withColumn("x", F.months_between("ds", "_first").cast("int")).withColumn("m", F.month("ds"))
    fit = s.filter(F.col("ds") <= F.to_date(F.lit(fit_until))) if fit_until else s

    per_month = fit.groupBy(*by, "m").agg(
        F.count(F.lit(1)).alias("n_m"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
        F.coalesce(F.regr_sxy("y", "x"), F.lit(0.0)).alias("sxy"),
        F.coalesce(F.regr_sxx("y", "x"), F.lit(0.0)).alias("sxx"))
    repeats = F.sum(F.col("n_m") - 1).over(Window.partitionBy(*by))
    # Never quite zero: series without a repeated month still need a slope.
    per_month = per_month.withColumn("pull", F.greatest(F.exp(-FADE * repeats), F.lit(1e-12)))
    k = F.expr("n_m * pull / (n_m + pull)")
    model = (per_month.groupBy(*by).agg(
        F.sum(k).alias("w"), F.sum(k * F.col("mx")).alias("wx"), F.sum(k * F.col("my")).alias("wy"),
        F.sum(k * F.col("mx") * F.col("mx")).alias("wxx"), F.sum(k * F.col("mx") * F.col("my")).alias("wxy"),
        F.sum("sxy").alias("sxy"), F.sum("sxx").alias("sxx"),
        (1 + F.sum(F.expr("n_m / (n_m + pull)"))).alias("params"))
        .withColumn("slope", F.coalesce(F.try_divide(F.expr("sxy + wxy - wx * wy / w"),
                                                     F.expr("sxx + wxx - wx * wx / w")), F.lit(0.0)))
        .select(*by, "slope", F.expr("(wy - slope * wx) / w").alias("level"), "params",
                F.expr("sxx + wxx - wx * wx / w").alias("spread")))
    levels = per_month.select(*by, "m", "n_m", "pull", "mx", "my")

    def fitted(frame: DataFrame) -> DataFrame:
        keyed = frame.join(model, by, "inner").join(levels, [*by, "m"], "left")
        effect = F.expr("coalesce(n_m / (n_m + pull) * (my - slope * mx - level), 0.0)")
        return keyed.withColumn("yhat", F.col("level") + effect + F.col("slope") * F.col("x"))

    resid = (fitted(fit).groupBy(*by)
             .agg(F.sum((F.col("y") - F.col("yhat")) ** 2).alias("squares"),
                  F.greatest(F.count(F.lit(1)) - F.max("params"), F.lit(1.0)).alias("free"))
             .withColumn("sigma", F.sqrt(F.expr("squares / free"))))
    until = horizon if isinstance(horizon, Column) else F.to_date(F.lit(horizon))
    future = (bounds.filter(F.add_months("_last", 1) <= until)
              .select(*by, "_first", F.explode(F.sequence(F.add_months("_last", 1), until,
                                                          F.expr("INTERVAL 1 MONTH"))).alias("ds")))
    future = (future.withColumn("x", F.months_between("ds", "_first").cast("int"))
              .withColumn("m", F.month("ds")))
    out = fitted(future)
    out = out.join(resid, by, "inner")
    estimated = F.expr("1 + 1 / coalesce(n_m, 1) + coalesce(try_divide(pow(x - coalesce(mx, 0), 2), spread), 0)")
    few = F.lit(z) + (z ** 3 + z) / (4 * F.col("free"))      # Student's t, nearly
    band = few * F.coalesce(F.col("sigma") * F.sqrt(estimated), F.lit(0.0))
    keys = [] if single else by
    return out.select(*keys, "ds", F.col("yhat").alias("y_forecast"),
                      (F.col("yhat") - band).alias("y_lower"), (F.col("yhat") + band).alias("y_upper"))
