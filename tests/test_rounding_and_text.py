from starmetrics.functions.rounding import exact_round, mean_dollars_rounded, pct
from starmetrics.functions.text import squish, standardize_code, strip, title_letter_runs


def test_percent_rounds_the_exact_fraction(spark):
    df = spark.createDataFrame([(23, 80), (1, 8), (0, 5), (3, 0), (-1, 8), (2, 3)], "n long, d long")
    got = [r[0] for r in df.select(pct("n", "d")).collect()]
    # 23/80 = 28.75% exactly: a double AVG*100 gives 28.749999..., exact rounding 28.8
    assert got == [28.8, 12.5, 0.0, None, -12.5, 66.7]
    two = [r[0] for r in df.select(pct("n", "d", digits=2)).collect()]
    assert two[0] == 28.75


def test_half_away_from_zero_at_any_digit(spark):
    df = spark.createDataFrame([(5, 2), (-5, 2), (1, 3)], "n long, d long")
    assert [r[0] for r in df.select(exact_round("n", "d", scale=1, digits=0)).collect()] == [3.0, -3.0, 0.0]


def test_mean_dollars_rounds_from_cents(spark):
    df = spark.createDataFrame([(1.005,), (2.0,), (None,)], "v double")
    # mean of 1.005 and 2.00 is 1.5025 -> whole dollars 2.0; the null is skipped
    assert df.agg(mean_dollars_rounded("v", 0)).first()[0] == 2.0
    assert df.filter("v is null").agg(mean_dollars_rounded("v", 0)).first()[0] is None


def test_unicode_white_space_and_title_case(spark):
    # made-up raw values with tabs and no-break spaces
    df = spark.createDataFrame([("\tx-ray  CLINIC",), (" Glen  Haven ",), (None,), ("walk-in clinic",)], "s string")
    rows = df.select(squish("s").alias("sq"), strip("s").alias("st"),
                     title_letter_runs(squish("s")).alias("t")).collect()
    assert [r.sq for r in rows] == ["x-ray CLINIC", "Glen Haven", "", "walk-in clinic"]
    assert rows[1].st == "Glen  Haven"
    assert [r.t for r in rows] == ["X-Ray Clinic", "Glen Haven", "", "Walk-In Clinic"]


def test_state_codes(spark):
    df = spark.createDataFrame([(" ohio ",), ("zz",), ("Ontario",), ("",), (None,), (" NEW YORK",), ("mt ",)], "s string")
    assert [r[0] for r in df.select(standardize_code("s")).collect()] == ["OH", "ZZ", "ONTARIO", "", "", "NY", "MT"]
