from pyspark.sql import functions as F
from starmetrics.operators.aggregates import table_diff
from starmetrics.operators.keys import value_violations
from starmetrics.operators.metric_view import MetricView
from starmetrics.plans.outcomes import age_band


def test_table_diff_is_a_multiset_difference(spark):
    a = spark.createDataFrame([(1,), (1,), (2,)], "v int")
    b = spark.createDataFrame([(1,), (3,)], "v int")
    got = sorted((r.v, r.side) for r in table_diff(a, b).collect())
    assert got == [(1, "extra"), (2, "extra"), (3, "missing")]
    assert table_diff(a, a).count() == 0


def test_calculated_fields_are_recomputed_under_filters(spark):
    rows = spark.createDataFrame([(30, 100.0, 60.0), (70, 300.0, None), (70, 500.0, 100.0)],
                                 "age int, charges double, paid double")
    view = MetricView(rows, {}, {"n": F.count(F.lit(1))})
    view = view.with_fields(dimensions={"band": age_band("age")},
                            measures={"gap": F.avg(F.col("charges") - F.col("paid"))},
                            named_filters={"paid_only": F.col("paid").isNotNull()})
    got = {r.band: (r.n, r.gap) for r in view.query(["n", "gap"], by=["band"]).collect()}
    assert got == {"<40": (1, 40.0), "65+": (2, 400.0)}
    assert view.query(["n"], where=["paid_only"]).first().n == 2


def test_pediatric_bands(spark):
    df = spark.createDataFrame([(0,), (1,), (4,), (5,), (12,), (13,), (18,), (19,)], "patient_age int")
    band = age_band(edges=(1, 5, 13), labels=("<1 (infant)", "1-4", "5-12", "13-18"))
    assert [r[0] for r in df.select(band).collect()] == [
        "<1 (infant)", "1-4", "1-4", "5-12", "5-12", "13-18", "13-18", "13-18"]


def test_value_violations(spark):
    df = spark.createDataFrame([("F1", 0.6), ("F2", 0.95), ("F3", None)], "f string, r double")
    got = sorted(tuple(r) for r in value_violations(df, "r", low=0.55, high=0.90, key="f").collect())
    assert got == [("F2", 0.95, "out_of_range"), ("F3", None, "out_of_range")]
    codes = spark.createDataFrame([("OV",), ("XX",), (None,)], "c string")
    assert sorted((r.c or "") for r in value_violations(codes, "c", allowed=["OV", "TH"]).collect()) == ["", "XX"]
