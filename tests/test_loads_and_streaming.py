import os
import tempfile

from pyspark.sql import functions as F

from oracle import assert_same, duckdb_answer
from starmetrics.plans import loads, streaming_loads
from starmetrics.sources import catalog
from starmetrics.streaming.encounter_changes import current_state, quarantined, start_encounter_stream


def test_upsert_is_idempotent_and_keeps_keys(spark, sf0001):
    db = "upsert_test"
    first = loads.upsert_encounter_changes(spark, sf0001, database=db)
    expected = duckdb_answer(sf0001, loads.UPSERT_ENCOUNTER_CHANGES_SQL)
    assert_same(first, expected)
    again = loads.upsert_encounter_changes(spark, sf0001, database=db)
    assert_same(again, expected)
    props = catalog.table_properties(spark, db, "fact_encounters")
    assert props["primary_key"] == "encounter_id"
    assert "patient_id->dim_patient.patient_id" in props["foreign_keys"]
    assert spark.table(f"{db}.encounter_changes_quarantine").count() == \
        spark.read.parquet(os.path.join(sf0001, "encounter_changes.parquet")).filter("encounter_id is null").count()


def test_append_adds_only_new_ids_and_rewrites_no_file(spark, sf0001):
    db = "append_test"
    table = loads.append_late_encounters(spark, sf0001, database=db)
    expected = duckdb_answer(sf0001, loads.APPEND_LATE_ENCOUNTERS_SQL)
    assert_same(table, expected)

    def files():
        return {f: os.path.getmtime(f.replace("file://", "")) for f in spark.table(f"{db}.fact_encounters").inputFiles()}

    before = files()
    assert os.path.join(sf0001, "fact_encounters.parquet") in {f.replace("file://", "") for f in before} and len(before) > 1
    again = loads.append_late_encounters(spark, sf0001, database=db)
    assert_same(again, expected)
    assert files() == before


def test_publish_star_schema_attaches_comments_and_keys(spark, sf0001):
    db = "star_test"
    report = {r.table_name: (r.row_count, r.primary_key) for r in loads.publish_star_schema(spark, sf0001, db).collect()}
    assert report["dim_visit_type"] == (4, "visit_type_id")
    loads.publish_star_schema(spark, sf0001, db)
    assert catalog.table_comment(spark, db, "dim_patient").startswith("One row per patient")
    cols = {c.name: c.description for c in spark.catalog.listColumns(f"{db}.fact_encounters")}
    assert all(cols.values())
    assert catalog.table_properties(spark, db, "dim_patient")["foreign_keys"] == \
        "home_facility_id->dim_facility.facility_id;assigned_pcp_id->dim_provider.provider_id"


def test_stream_in_pieces_with_a_restart_equals_the_batch_merge(spark, sf0001):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    feed = spark.read.parquet(os.path.join(sf0001, "encounter_changes.parquet"))
    # arrival order is not load order: later files hold older versions too
    pieces = feed.withColumn("_piece", F.abs(F.hash("encounter_id", "loaded_at")) % 4)
    for i in (3, 1):
        pieces.filter(F.col("_piece") == i).drop("_piece").write.parquet(f"{landing}/part{i}")
    q = start_encounter_stream(spark, f"{landing}/*", state, max_files_per_trigger=1)
    q.awaitTermination()
    for i in (0, 2):
        pieces.filter(F.col("_piece") == i).drop("_piece").write.parquet(f"{landing}/part{i}")
    q = start_encounter_stream(spark, f"{landing}/*", state, max_files_per_trigger=1)
    q.awaitTermination()
    fact = spark.read.parquet(os.path.join(sf0001, "fact_encounters.parquet"))
    expected = duckdb_answer(sf0001, loads.UPSERT_ENCOUNTER_CHANGES_SQL)
    assert_same(current_state(fact, spark, state), expected)
    # a replay of the same input changes nothing
    q = start_encounter_stream(spark, f"{landing}/*", state, max_files_per_trigger=1)
    q.awaitTermination()
    assert_same(current_state(fact, spark, state), expected)
    assert quarantined(spark, state).count() == feed.filter("encounter_id is null").count()


def test_registered_stream_resumes(spark, sf0001):
    state = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "state")
    expected = duckdb_answer(sf0001, loads.UPSERT_ENCOUNTER_CHANGES_SQL)
    for _ in range(2):
        assert_same(streaming_loads.stream_encounter_changes(spark, sf0001, state_dir=state), expected)


def test_compacting_the_stream_publishes_the_merged_fact(spark, sf0001):
    state = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "state")
    streaming_loads.stream_encounter_changes(spark, sf0001, state_dir=state)
    expected = duckdb_answer(sf0001, loads.UPSERT_ENCOUNTER_CHANGES_SQL)
    for _ in range(2):
        table = streaming_loads.compact_stream_state(spark, sf0001, state, database="stream_compact")
        assert_same(table, expected)
    assert catalog.table_properties(spark, "stream_compact", "fact_encounters")["primary_key"] == "encounter_id"


def test_date_clustered_fact_files_cover_narrow_date_ranges(spark, sf0001):
    db = "clustered_star"
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    loads.publish_star_schema(spark, sf0001, db, cluster_fact_by="admit_date")
    fact = spark.table(f"{db}.fact_encounters")
    assert_same(fact, duckdb_answer(sf0001, "SELECT * FROM fact_encounters"))
    spans = (fact.withColumn("f", F.input_file_name()).groupBy("f")
             .agg(F.min("admit_date").alias("lo"), F.max("admit_date").alias("hi")).orderBy("lo").collect())
    assert len(spans) > 1
    assert all(a.hi <= b.lo for a, b in zip(spans, spans[1:]))
