"""Ranges that overlap or leave gaps, costs by them, and forecasts repeated from past months."""

import datetime as dt

import pytest

from builders import star, write_star
from starmetrics.operators.ranges import first_range
from starmetrics.plans.care_patterns import age_adjusted_facility_cost
from starmetrics.plans.forecasting import forecast_backtest


def test_the_first_range_that_holds_a_value_wins(spark):
    ranges = [(3, 0.0, 100.0, "wide"), (1, 10.0, 12.5, "a"), (2, 12.5, 30.0, "b"), (0, 50.0, 40.0, "backwards"), (4, -25.0, -5.0, "below")]
    values = spark.createDataFrame([(v,) for v in (None, -30.0, -25.0, -5.0, -1.0, 0.0, 10.0, 12.5, 12.6, 30.0, 45.0, 100.0, 100.5, 12.5)],
                                   "v double")
    got = first_range(values, "v", spark.createDataFrame(ranges, "place int, low double, high double, name string"), "place")
    want = {None: None, -30.0: None, -25.0: "below", -5.0: "below", -1.0: None, 0.0: "wide", 10.0: "a", 12.5: "a", 12.6: "b",
            30.0: "b", 45.0: "wide", 100.0: "wide", 100.5: None}
    rows = got.collect()
    assert len(rows) == 14 and all(r.name == want[r.v] for r in rows)
    assert "NestedLoop" not in got._jdf.queryExecution().toString()


def test_costs_with_overlapping_bands(spark, tmp_path):
    folder = write_star(star(spark, [
        {"patient_age": 20, "total_charges": 100.0}, {"patient_age": 65, "total_charges": 300.0},
        {"patient_age": 120, "total_charges": 50.0, "facility_id": "F2"}, {"patient_age": None, "total_charges": 150.0, "facility_id": "F2"},
        {"facility_id": "F?"}]), str(tmp_path / "star"))
    rows = {r.facility_id: tuple(r)[3:] for r in age_adjusted_facility_cost(spark, folder, [(0, 65, 2.0), (65, 99, 3.0)]).collect()}
    assert rows == {"F1": (2, 200.0, 100.0, 1.0), "F2": (2, 100.0, 100.0, 1.0)}


def test_a_backtest_knows_nothing_later_than_its_cutoff(spark, tmp_path):
    def volume(months, last):
        return [{"admit_date": dt.date(2022 + m // 12, m % 12 + 1, 3)} for m in range(months) if m != 5
                for _ in range(last if m == months - 1 else 5 + m % 12)]

    found = {}
    for last in (8, 80):
        folder = write_star(star(spark, volume(28, last)), str(tmp_path / f"star{last}"))
        rows = forecast_backtest(spark, folder, horizon=2).collect()
        found[last] = {(r.cutoff, r.months_ahead): (r.month, round(r.forecast, 6), round(r.upper, 6)) for r in rows}
        assert all(r.lower <= r.forecast <= r.upper and r.in_band == (r.lower <= r.actual <= r.upper) for r in rows)
    assert found[8] == found[80]
    assert {(c.month, a): m[0].month for (c, a), m in found[8].items()} == {
        (12, 1): 1, (12, 2): 2, (1, 1): 2, (1, 2): 3, (2, 1): 3, (2, 2): 4, (3, 1): 4}
    assert found[8][dt.date(2024, 3, 1), 1][1] == pytest.approx(8, abs=1)
