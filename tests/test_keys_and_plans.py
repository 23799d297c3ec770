import os
import tempfile

import pytest

from builders import star, write_star
from starmetrics.operators import merge
from starmetrics.operators.keys import exact_repeats, orphan_counts, primary_key_violations
from starmetrics.plans import outcomes, quality


def test_primary_key_and_orphan_counts(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "k string")
    v = primary_key_violations(df, "k").first()
    assert (v.null_rows, v.duplicated_values) == (2, 1)
    parent = spark.createDataFrame([("a",), ("a",)], "k string")
    child = spark.createDataFrame([("a", 1), ("A", 2), (None, 3), ("b", 4)], "fk string, x int")
    assert orphan_counts(child, [("fk", parent, "k", "orphans")]).first().orphans == 2
    assert exact_repeats(spark.createDataFrame([(1,), (1,), (1,), (2,)], "v int")).first().repeats == 2


def test_repeats_are_grouped_by_short_keys(spark):
    rows = [("a", None, [None, 1]), (None, "a", [None, 1]), ("a", None, [1, None]), ("a", None, [None, 1])]
    assert exact_repeats(spark.createDataFrame(rows, "x string, y string, z array<int>")).first().repeats == 1
    wide = exact_repeats(spark.createDataFrame([("a", "b"), ("a", "b")], "x string, y string"))
    plan = wide._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [_a" in plan and "Aggregate [x" not in plan and wide.first().repeats == 1


def test_rows_that_no_update_touches_are_not_shuffled(spark, monkeypatch):
    current = spark.createDataFrame([(None, -1), *((f"k{i}", i) for i in range(300))], "k string, v int").coalesce(1)
    updates = spark.createDataFrame([("k7", 1007), ("new", 1000)], "k string, v int")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        want = [-1, *(i for i in range(300) if i != 7), 1007, 1000]
        assert [r.v for r in merge.upsert(current, updates, "k").collect()] == want
        # In a bitmap of few bits many keys fall together; the exact join decides about them.
        monkeypatch.setattr(merge, "BITMAP_BITS", 64)
        many = updates.union(spark.createDataFrame([(f"k{i}", -i) for i in range(100, 200)], "k string, v int"))
        rows = {r.k: r.v for r in merge.upsert(current, many, "k").collect()}
        assert len(rows) == 302 and rows[None] == -1 and rows["k150"] == -150 and rows["k99"] == 99
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_star_key_report_has_23_checks(spark, sf0001):
    rows = quality.validate_star_keys(spark, sf0001).collect()
    assert len(rows) == 23
    assert {r.check for r in rows} == {"not_null", "unique", "foreign_key"}


def test_volume_floors_bite(spark):
    facts = ([dict(provider_id="D1")] * 3 + [dict(provider_id="D2")] * 2 + [dict(provider_id="D3")])
    folder = write_star(star(spark, facts), os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "s"))
    ge = outcomes.provider_performance(spark, folder, min_encounters=2).collect()
    assert sorted((r.provider_name, r.specialty) for r in ge) == [("Dr. Ada", "Family Medicine"),
                                                                   ("Dr. Bo", "Internal Medicine")]
    gt = outcomes.provider_outcomes(spark, folder, floor=3).collect()
    assert [(r.provider_name, r.enc) for r in gt] == [("Dr. Ada", 4)]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    one = sorted(tuple(r) for r in outcomes.provider_performance(spark, sf0001, 50).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    seven = sorted(tuple(r) for r in outcomes.provider_performance(spark, sf0001, 50).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert one == seven


def test_readmission_history_across_month_and_year_edges(spark):
    d = __import__("datetime").date
    facts = [
        # patient P1: discharged Jan 31 2023, back Mar 2 (30 days later, two months ahead)
        dict(patient_id="P1", admit_date=d(2023, 1, 30), discharge_date=d(2023, 1, 31), readmitted_30d=1),
        dict(patient_id="P1", admit_date=d(2023, 3, 2), discharge_date=d(2023, 3, 2), readmitted_30d=0),
        # patient P2: admitted again on the discharge day (not strictly after) and 31 days later
        dict(patient_id="P2", admit_date=d(2024, 12, 20), discharge_date=d(2024, 12, 22), readmitted_30d=0),
        dict(patient_id="P2", admit_date=d(2024, 12, 22), discharge_date=d(2024, 12, 22), readmitted_30d=0,
             encounter_type="Emergency"),
        dict(patient_id="P2", admit_date=d(2025, 1, 22), discharge_date=d(2025, 1, 23), readmitted_30d=0),
        # patient P3: readmitted across the year boundary
        dict(patient_id="P3", admit_date=d(2024, 12, 30), discharge_date=d(2024, 12, 31), readmitted_30d=0),
        dict(patient_id="P3", admit_date=d(2025, 1, 15), discharge_date=d(2025, 1, 16), readmitted_30d=0),
        # patient P4: in a leap year Jan 31 to Mar 2 is 31 days: not a readmission
        dict(patient_id="P4", admit_date=d(2024, 1, 30), discharge_date=d(2024, 1, 31), readmitted_30d=0),
        dict(patient_id="P4", admit_date=d(2024, 3, 2), discharge_date=d(2024, 3, 2), readmitted_30d=0),
    ]
    folder = write_star(star(spark, facts), os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "s"))
    row = outcomes.readmission_flag_check(spark, folder).first()
    # index admissions: the eight inpatient rows; derived: P1 Jan and P3 Dec
    assert (row.index_admissions, row.flagged, row.derived) == (8, 1, 2)
    # one disagreement: P3 Dec (derived, not flagged) -> 7 of 8 agree
    assert row.agreement_pct == 87.5
