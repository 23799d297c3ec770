import os
import tempfile

from starmetrics.operators.cleaning import conform_facilities, fill_sentinel
from starmetrics.plans.facilities import RAW_COLUMNS, RAW_HEADER, compare_dimensions, inject_defects
from starmetrics.sources.csv import read_raw_csv, write_raw_csv

RAW = "source_file string, line_no long, facility_id string, facility_name string, type string, city string, state string, region string"


def _conform(spark, rows, fill="first"):
    raw = spark.createDataFrame(rows, RAW)
    return {r.facility_id: r for r in conform_facilities(raw, ["source_file", "line_no"], fill).collect()}


def test_region_fill_first_and_max(spark):
    # made-up extract lines: one city with regions East, West and a blank, in that order
    rows = [("a.csv", 2, "F1", "One", "clinic", "Ames", "IA", "East"),
            ("a.csv", 3, "F2", "Two", "clinic", "Ames", "IA", "West"),
            ("a.csv", 4, "F3", "Three", "clinic", "Ames", "IA", "")]
    assert _conform(spark, rows)["F3"].region == "East"
    assert _conform(spark, rows, "max")["F3"].region == "West"


def test_superseded_line_still_donates_only_for_first(spark):
    rows = [("a.csv", 2, "F1", "One", "clinic", "Ames", "IA", "East"),
            ("b.csv", 2, "F1", "One", "clinic", "Boone", "IA", "East"),
            ("b.csv", 3, "F2", "Two", "clinic", "Ames", "IA", " ")]
    first = _conform(spark, rows)
    assert first["F2"].region == "East"
    assert _conform(spark, rows, "max")["F2"].region is None


def test_no_sibling_gives_null_and_later_line_wins(spark):
    rows = [("a.csv", 2, "F1", "Old Name", "clinic", "Cody", "WY", ""),
            ("a.csv", 3, "F1", "New Name", "clinic", "Cody", "WY", ""),
            ("a.csv", 4, "  ", "Ghost", "clinic", "Cody", "WY", "West"),
            ("a.csv", 5, None, None, None, None, None, None)]
    got = _conform(spark, rows)
    assert set(got) == {"F1"}
    assert got["F1"].facility_name == "New Name" and got["F1"].region is None


def test_conform_is_idempotent(spark):
    rows = [("a.csv", 2, " F1 ", "  North  Clinic ", "\tcommunity   CLINIC", "Ames ", "iowa", " Plains")]
    once = conform_facilities(spark.createDataFrame(rows, RAW), ["source_file", "line_no"])
    again_raw = once.selectExpr("'a.csv' as source_file", "2L as line_no", "facility_id", "facility_name",
                                "facility_type as type", "city", "state", "region")
    again = conform_facilities(again_raw, ["source_file", "line_no"])
    assert once.collect() == again.collect()
    assert tuple(once.first()) == ("F1", "North Clinic", "Community Clinic", "Ames", "IA", "Plains")


def test_round_trip_through_a_csv_file_is_exact(spark):
    dim = spark.createDataFrame([
        ("F1", "North Clinic, Main Campus", "Community Clinic", "Ames", "IA", "Plains"),
        ("F2", 'The "Big" Hospital', "Acute Care Hospital", "Ames", "IA", "Plains"),
        ("F3", "South Hospital", "Acute Care Hospital", "Boone", "NE", "Plains"),
        ("F4", "West Center", "Surgery Center", "Boone", "WY", "Plains"),
        ("F5", "East Clinic", "Community Clinic", "Cody", "OH", "Lakes"),
    ], "facility_id string, facility_name string, facility_type string, city string, state string, region string")
    lines = inject_defects(dim)
    assert lines.count() == 6
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "extract")
    write_raw_csv(lines, out, RAW_HEADER, "line_pos", RAW_COLUMNS)
    text = open([os.path.join(out, f) for f in os.listdir(out) if f.startswith("part-")][0]).read()
    assert text.startswith("Facility ID,Facility Name,Type,City,State,Region\n")
    assert text.endswith("\n\n")
    assert '"  North Clinic, Main Campus "' in text and '"The ""Big"" Hospital"' in text
    raw = read_raw_csv(spark, out, RAW_COLUMNS)
    assert raw.filter("facility_id = 'F1'").first().facility_name == "  North Clinic, Main Campus "
    conformed = conform_facilities(raw, ["source_file", "line_order"])
    assert compare_dimensions(conformed, dim, "facility_id").count() == 0


def test_missing_codes_become_a_sentinel(spark):
    df = spark.createDataFrame([("X1",), (" X1 ",), ("",), (" \u00a0",), (None,)], "code string")
    assert [r.code for r in fill_sentinel(df, "code").collect()] == ["X1", "X1", "NONE", "NONE", "NONE"]
