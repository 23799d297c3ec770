import datetime as dt
import os
import random
import tempfile
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from starmetrics.functions.rounding import exact_round


def _half_away(x: Fraction, digits: int) -> float:
    scaled = abs(x) * 10 ** digits
    whole = int(scaled)
    if scaled - whole >= Fraction(1, 2):
        whole += 1
    return (whole if x >= 0 else -whole) / 10 ** digits


def test_exact_round_matches_rational_rounding(spark):
    rng = random.Random(7)
    pairs = [(rng.randint(-10 ** 9, 10 ** 12), rng.randint(1, 10 ** 9)) for _ in range(3000)]
    pairs += [(23, 80), (1, 8), (5, 2), (-5, 2), (10 ** 15, 3), (0, 7)]
    df = spark.createDataFrame(pairs, "n long, d long")
    for scale, digits in [(100, 1), (100, 2), (1, 0), (1, 2)]:
        got = df.select("n", "d", exact_round("n", "d", scale, digits).alias("r")).collect()
        for row in got:
            assert row.r == pytest.approx(_half_away(Fraction(row.n * scale, row.d), digits), abs=0, rel=1e-15), row
