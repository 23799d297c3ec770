import datetime as dt
import math
import os

from starmetrics.operators.forecast import forecast
from starmetrics.plans import forecasting, outcomes


def _series(spark, n=36, noise=False):
    rows = []
    for x in range(n):
        y = 100 + 2 * x + 10 * abs(x % 12 - 4) + (3 * ((x * 7) % 5 - 2) if noise else 0)
        rows.append((dt.date(2020 + x // 12, x % 12 + 1, 1), float(y)))
    return spark.createDataFrame(rows, "ds date, y double")


def test_recovers_trend_and_season(spark):
    out = forecast(_series(spark), "ds", "y", "2023-12-01").orderBy("ds").collect()
    assert len(out) == 12
    assert math.isclose(out[0].y_forecast, 212.0, abs_tol=1e-6)
    assert math.isclose(out[1].y_forecast - out[0].y_forecast, 2.0 - 10.0, abs_tol=1e-6)
    assert all(r.y_lower <= r.y_forecast <= r.y_upper for r in out)


def test_band_widens_with_noise_and_short_series_get_a_line(spark):
    noisy = forecast(_series(spark, noise=True), "ds", "y", "2023-01-01").first()
    assert noisy.y_upper - noisy.y_lower > 1.0
    short = forecast(_series(spark, n=10), "ds", "y", "2020-12-01").orderBy("ds").collect()
    assert [r.ds for r in short] == [dt.date(2020, 11, 1), dt.date(2020, 12, 1)]


def test_volume_forecast_shape(spark, sf0001):
    out = forecasting.volume_forecast(spark, sf0001, "2026-06-01")
    actual = out.filter("encounters is not null")
    future = out.filter("encounters is null").orderBy("ds").collect()
    assert actual.filter("forecast is not null").count() == 0
    assert [r.ds for r in future] == [dt.date(2026, m, 1) for m in range(1, 7)]
    assert all(r.lower <= r.forecast <= r.upper for r in future)
    regional = forecasting.regional_volume_forecast(spark, sf0001, "2026-03-01")
    assert regional.groupBy("region").count().filter("count != 3").count() == 0


def test_approximate_percentiles_are_within_rank_tolerance(spark, sf0001):
    approx = {r.facility_id: r for r in outcomes.approx_charge_percentiles(spark, sf0001).collect()}
    fact = spark.read.parquet(os.path.join(sf0001, "fact_encounters.parquet"))
    values = {}
    for r in fact.select("facility_id", "total_charges").collect():
        values.setdefault(r.facility_id, []).append(r.total_charges)
    for fid, vals in values.items():
        vals.sort()
        n = len(vals)
        row = approx[fid]
        assert row.encounters == n
        for p, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (fid, p, v)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9
