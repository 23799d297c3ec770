"""Loads, streams and checks depend on the tables they are given."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from builders import star, write_star
from starmetrics.functions.dates import in_window
from starmetrics.operators.forecast import forecast
from starmetrics.plans import loads, outcomes, streaming_loads
from starmetrics.sources.csv import read_raw_csv, write_raw_csv
from starmetrics.streaming.encounter_changes import FEED_SCHEMA


def feed(spark, fact, encounter, day, path):
    rows = fact.limit(1).withColumns({
        "encounter_id": F.lit(encounter).cast("string"), "batch_id": F.lit(20260101).cast("long"),
        "loaded_at": F.lit(f"2026-01-{day:02d}").cast("timestamp")})
    rows.select(*FEED_SCHEMA.fieldNames()).coalesce(1).write.mode("append").parquet(path)


def test_stream_takes_files_written_long_ago(spark, tmp_path):
    tables = star(spark, [{}])
    folder = write_star(tables, str(tmp_path / "star"))
    changes = f"{folder}/encounter_changes.parquet"
    feed(spark, tables.fact_encounters, "LATE1", 5, changes)
    state = str(tmp_path / "state")
    assert streaming_loads.stream_encounter_changes(spark, folder, state_dir=state).count() == 2
    before = set(os.listdir(changes))
    feed(spark, tables.fact_encounters, "LATE2", 6, changes)
    old = time.time() - 60 * 86400
    for name in set(os.listdir(changes)) - before:
        os.utime(os.path.join(changes, name), (old, old))
    assert streaming_loads.stream_encounter_changes(spark, folder, state_dir=state).count() == 3


def test_loads_without_a_database_start_from_the_given_tables(spark, tmp_path):
    for rows in (3, 1):
        tables = star(spark, [{} for _ in range(rows)])
        folder = str(tmp_path / "star")
        if rows == 1:      # the same folder, with other tables
            os.rename(folder, tmp_path / "before")
        write_star(tables, folder)
        feed(spark, tables.fact_encounters, "NEW", 5, f"{folder}/encounter_changes.parquet")
        assert loads.upsert_encounter_changes(spark, folder).count() == rows + 1
        assert loads.append_late_encounters(spark, folder).count() == rows + 1


def test_readmissions_are_found_however_far_ahead(spark, tmp_path):
    day = dt.date
    stays = [(day(2024, 1, 1), day(2024, 1, 2)), (day(2024, 3, 30), day(2024, 4, 1)), (day(2024, 12, 1), day(2024, 12, 1))]
    tables = star(spark, [{"admit_date": a, "discharge_date": b} for a, b in stays])
    folder = write_star(tables, str(tmp_path / "star"))
    for days, found in ((30, 0), (88, 1), (244, 2)):
        row = outcomes.readmission_flag_check(spark, folder, days=days).first()
        assert (row.index_admissions, row.derived) == (3, found)


def test_republishing_a_commented_table_keeps_it(spark, monkeypatch):
    fact = star(spark, [{}]).fact_encounters
    loads.catalog.ensure_database(spark, "republished")
    loads.publish_table(fact, "republished", "fact_encounters")
    said = []
    monkeypatch.setattr(type(spark), "sql", lambda self, q, *a, f=type(spark).sql, **k: (said.append(q), f(self, q, *a, **k))[1])
    loads.publish_table(fact, "republished", "fact_encounters")
    assert said and not [q for q in said if "DROP" in q]


def test_malformed_dates_are_errors():
    for bound in ("2024", "2024-1", "2024-1-01"):
        with pytest.raises(ValueError):
            in_window("admit_date", bound, None)


def test_quoted_line_breaks_survive_a_csv_file(spark, tmp_path):
    rows = spark.createDataFrame([(1.0, "a\nb", "x, y"), (2.0, "c", 'say "d"')], "pos double, one string, two string")
    path = write_raw_csv(rows, str(tmp_path / "csv"), ["one", "two"], "pos", ["one", "two"])
    back = read_raw_csv(spark, path, ["one", "two"], multi_line=True).orderBy("line_order").select("one", "two").collect()
    assert [tuple(r) for r in back] == [("a\nb", "x, y"), ("c", 'say "d"')]


def test_one_forecast_model_at_every_length(spark):
    def ahead(months):
        rows = [(dt.date(2022 + m // 12, m % 12 + 1, 1), 100.0 + m + 20 * (m % 12 == 0)) for m in range(months)]
        out = forecast(spark.createDataFrame(rows, "ds date, y double"), "ds", "y", "2024-06-01")
        return {r.ds: r.y_forecast for r in out.collect()}
    shorter, longer = ahead(23), ahead(24)
    assert max(abs(shorter[d] - longer[d]) for d in longer) < 2


def test_age_bands_by_given_edges(spark, tmp_path):
    folder = write_star(star(spark, [{"patient_age": a} for a in (0, 3, 11, 17)]), str(tmp_path / "star"))
    bands = {r.age_band for r in outcomes.cost_by_age_band(spark, folder, edges=(1, 5, 12)).collect()}
    assert bands == {"<1", "1-4", "5-11", "12+"}


def test_late_encounters_are_the_only_rows_written(spark, tmp_path):
    tables = star(spark, [{}, {}])
    folder = write_star(tables, str(tmp_path / "star"))
    for encounter in ("E0000", "NEW", None):
        feed(spark, tables.fact_encounters, encounter, 5, f"{folder}/encounter_changes.parquet")
    for run in range(2):
        assert loads.append_late_encounters(spark, folder, "appended").count() == 3
    files = spark.table("appended.fact_encounters").inputFiles()
    own = [f for f in files if "/star/fact_encounters.parquet/" in f]
    assert own and spark.read.parquet(*[f for f in files if f not in own]).select("encounter_id").collect() == [("NEW",)]
