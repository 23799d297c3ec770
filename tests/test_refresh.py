"""Releases of the star schema: what changes, what stays where it is, and what readers see."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import FACT_SCHEMA, fact_rows, star, write_star
from starmetrics.plans.refresh import refresh_star
from starmetrics.sources.releases import ReleaseBuilder, current_slices
from starmetrics.sources.tables import SCHEMAS

AT = dt.datetime(2026, 1, 5)


def day(month, d=10):
    return dt.date(2024, month, d)


def raw_feeds(spark, folder, changes=(), deletions=(), extract=()):
    """Feeds of their own folder, beside star tables that stand for an empty first state."""
    rows = [r + (20260105, c["at"]) for r, c in zip(fact_rows([{k: v for k, v in c.items() if k != "at"} for c in changes]), changes)]
    spark.createDataFrame(rows, FACT_SCHEMA + ", batch_id long, loaded_at timestamp").write.parquet(f"{folder}/encounter_changes.parquet")
    spark.createDataFrame(list(deletions), SCHEMAS["encounter_deletions"]).write.parquet(f"{folder}/encounter_deletions.parquet")
    spark.createDataFrame(list(extract), SCHEMAS["facility_extract"]).write.parquet(f"{folder}/facility_extract.parquet")
    return folder


@pytest.fixture()
def released(spark, tmp_path):
    tables = star(spark, [{"encounter_id": f"E{m}", "admit_date": day(m), "patient_id": p} for m, p in
                          ((1, "P1"), (2, "P2"), (3, "P?"), (4, "P4"))])
    folder = raw_feeds(spark, write_star(tables, str(tmp_path / "first")))
    database = f"released_{tmp_path.name}".replace("-", "_")
    report = {r.table_name: tuple(r)[1:] for r in refresh_star(spark, folder, database).collect()}
    assert report["fact_encounters"] == (4, 4, 0, 0, 0, 1) and report["dim_facility"] == (3, 3, 0, 0, 0, 0)
    return database, tables, tmp_path


def changed_feeds(spark, tables, tmp_path, name="second"):
    """E1 is corrected, E2 moves from February to March, E4 goes, N5 is new, and one row has no id."""
    return raw_feeds(spark, write_star(tables, str(tmp_path / name)), [
        {"encounter_id": "E1", "admit_date": day(1), "patient_id": "P1", "total_paid": 1.0, "at": AT},
        {"encounter_id": "E2", "admit_date": day(3), "patient_id": "P2", "at": AT},
        {"encounter_id": "N5", "admit_date": day(1), "facility_id": "F9", "at": AT},
        {"encounter_id": None, "admit_date": day(1), "at": AT}],
        [("E4", AT, None), ("unknown", AT, None), (None, AT, None)],
        [("a.csv", 2, "F3 ", "West  Center", "surgery center", "Cody", "wyoming", "Mountain"),
         ("a.csv", 3, "F9", "New Clinic", "Clinic", "Cody", "WY", "")])


def test_a_refresh_reports_what_the_feeds_change(spark, released):
    database, tables, tmp_path = released
    feeds = changed_feeds(spark, tables, tmp_path)
    report = {r.table_name: tuple(r)[1:] for r in refresh_star(spark, feeds, database).collect()}
    assert report["fact_encounters"] == (4, 4, 1, 1, 2, 1)
    assert report["dim_facility"] == (3, 4, 1, 0, 0, 0) and report["dim_patient"] == (4, 4, 0, 0, 0, 0)
    rows = {r.encounter_id: (r.admit_date, r.total_paid) for r in spark.newSession().table(f"{database}.fact_encounters").collect()}
    assert rows == {"E1": (day(1), 1.0), "E2": (day(3), 600.0), "E3": (day(3), 600.0), "N5": (day(1), 600.0)}
    assert spark.table(f"{database}.encounter_changes_quarantine").count() == 1
    assert spark.table(f"{database}.encounter_deletions_quarantine").count() == 1
    again = {r.table_name: tuple(r)[1:] for r in refresh_star(spark, feeds, database).collect()}
    assert again == {name: (r[1], r[1], 0, 0, 0, r[5]) for name, r in report.items()}


def test_only_changed_months_are_written(spark, released):
    database, tables, tmp_path = released
    before = current_slices(spark, database)
    feeds = raw_feeds(spark, write_star(tables, str(tmp_path / "one")),
                      [{"encounter_id": "E1", "admit_date": day(1), "patient_id": "P3", "at": AT},
                       {"encounter_id": "E2", "admit_date": day(2), "patient_id": "P2", "at": AT}])    # E2 as it is
    refresh_star(spark, feeds, database)
    after = current_slices(spark, database)
    assert [m for m, s in after["fact_encounters"].items() if s != before["fact_encounters"][m]] == ["2024-01"]
    assert {t: s for t, s in after.items() if t != "fact_encounters"} == {
        t: s for t, s in before.items() if t != "fact_encounters"}


def test_a_run_that_stops_leaves_the_old_release(spark, released, monkeypatch):
    database, tables, tmp_path = released
    feeds = changed_feeds(spark, tables, tmp_path, "stopped")

    def stop(self):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(ReleaseBuilder, "publish", stop)
        with pytest.raises(RuntimeError):
            refresh_star(spark, feeds, database)
    assert spark.table(f"{database}.fact_encounters").where(F.col("encounter_id") == "E4").count() == 1
    assert spark.table(f"{database}.dim_facility").count() == 3
    assert refresh_star(spark, feeds, database).where("table_name = 'fact_encounters'").first().added == 1
