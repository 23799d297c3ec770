import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from builders import star, write_star

from starmetrics.operators.metric_view import MetricView
from starmetrics.operators.windows import (period_change, quantile_bin, rolling_mean, spread_ranks, tile, top_per_group,
                                           vs_peer)
from starmetrics.plans.outcomes import age_band, facility_vs_region


def test_peer_mean_is_unweighted_while_pooled_rate_is_weighted(spark):
    rows = [("R", "A", 1, 2), ("R", "B", 9, 10)]
    df = spark.createDataFrame(rows, "region string, facility string, r long, n long")
    df = df.withColumn("rate", 100.0 * F.col("r") / F.col("n"))
    got = {r.facility: round(r.vs_peer, 6) for r in vs_peer(df, "rate", "region").collect()}
    assert got == {"A": -20.0, "B": 20.0}
    pooled = df.agg(F.round(100.0 * F.sum("r") / F.sum("n"), 1)).first()[0]
    assert pooled == 83.3


def test_quartiles_follow_the_key_on_ties(spark):
    df = spark.createDataFrame([(k, 0.5) for k in "abcde"], "k string, rate double")
    got = {r.k: r.q for r in quantile_bin(df, ["rate", "k"], 4, "q").collect()}
    assert got == {"a": 1, "b": 1, "c": 2, "d": 3, "e": 4}


def test_lag_and_rolling_skip_missing_months(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1), 10), (dt.date(2024, 2, 1), 20), (dt.date(2024, 4, 1), 60)],
                               "month date, n long")
    out = rolling_mean(period_change(df, "n", "month", "chg"), "n", "month", 3, "roll").orderBy("month").collect()
    assert [r.chg for r in out] == [None, 10, 40]
    assert [r.roll for r in out] == [10.0, 15.0, 30.0]


def test_top_per_group_keeps_ties(spark):
    df = spark.createDataFrame([("F1", "a", 3), ("F1", "b", 3), ("F1", "c", 1), ("F2", "a", 2)], "f string, d string, n long")
    got = sorted((r.f, r.d) for r in top_per_group(df, "f", F.desc("n")).collect())
    assert got == [("F1", "a"), ("F1", "b"), ("F2", "a")]


def test_age_bands_put_null_in_the_open_top_band(spark):
    df = spark.createDataFrame([(39,), (40,), (64,), (65,), (None,)], "patient_age int")
    assert [r[0] for r in df.select(age_band()).collect()] == ["<40", "40-64", "40-64", "65+", "65+"]


def test_metric_view_grain_and_errors(spark):
    rows = [("A", True, True), ("A", True, False), ("B", True, True), ("B", False, True)]
    df = spark.createDataFrame(rows, "f string, std boolean, m boolean")
    view = MetricView(df, {"F": F.col("f")},
                      {"visits": F.count(F.lit(1)), "ratio": F.try_divide(F.count_if("m"), F.count(F.lit(1)))},
                      filter=F.col("std"), named_filters={"only_a": F.col("f") == "A"})
    by_f = {r.F: (r.visits, r.ratio) for r in view.query(["visits", "ratio"], by=["F"]).collect()}
    assert by_f == {"A": (2, 0.5), "B": (1, 1.0)}
    total = view.query(["visits", "ratio"]).first()
    assert (total.visits, round(total.ratio, 6)) == (3, round(2 / 3, 6))
    assert view.query(["visits"], where=["only_a"]).first().visits == 2
    empty = view.query(["visits", "ratio"], where=[F.lit(False)]).collect()
    assert len(empty) == 1 and empty[0].visits == 0 and empty[0].ratio is None
    with pytest.raises(KeyError):
        view.query(["visits"], by=["Provider"])
    with pytest.raises(KeyError):
        view.query(["nope"])


@pytest.mark.parametrize("rows", [0, 1, 3, 500])
def test_ranks_spread_over_tasks_equal_those_of_one_task(spark, rows):
    df = spark.range(rows).selectExpr("string(id) AS k", "double((id * 7919) % 101 % 23) / 7 AS v")
    by_value, by_key = Window.orderBy("v"), Window.orderBy("v", "k")
    want = df.select("k", F.rank().over(by_value), F.row_number().over(by_key), F.ntile(4).over(by_key)).collect()
    got = spread_ranks(df, "v", ["k"], parts=9)
    assert sorted(want) == sorted(got.select("k", "rank", "place", tile("place", "rows", 4)).collect())
    assert {r.rows for r in got.collect()} <= {rows}


def test_differences_of_exact_halves_round_away_from_zero(spark, tmp_path):
    facts = [{"facility_id": f, "readmitted_30d": int(i < r)} for f, r, n in (("F1", 1, 8), ("F2", 63, 500)) for i in range(n)]
    rows = facility_vs_region(spark, write_star(star(spark, facts), str(tmp_path / "star"))).collect()
    assert {(r.rate_pct, r.vs_region_avg_pts) for r in rows} == {(12.5, -0.1), (12.6, 0.1)}
