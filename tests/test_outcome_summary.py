"""The outcome summary under feeds that come in parts, twice, late, and after a stop."""

import datetime as dt
import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from builders import FACT_SCHEMA, fact_rows, star, write_star
from starmetrics.plans.outcome_summary import COUNTS, maintain_outcome_summary, summarize
from starmetrics.plans.restatements import apply_feeds
from starmetrics.sources.releases import ReleaseBuilder
from starmetrics.sources.tables import SCHEMAS


def version(rng, encounter):
    return {"encounter_id": encounter, "facility_id": rng.choice(["F1", "F2", "F?"]), "admit_date": dt.date(2024, rng.randint(1, 3), 9),
            "payer_type": rng.choice([None, "Medicare"]), "total_paid": rng.choice([None, 0.1, 0.2]), "readmitted_30d": rng.randint(0, 1)}


def feed_files(spark, folder, seed):
    """Three files of each feed, with versions and notices of twelve encounters in any order."""
    rng, times = random.Random(seed), []
    for name, schema in (("encounter_changes", FACT_SCHEMA + ", batch_id long, loaded_at timestamp"),
                         ("encounter_deletions", SCHEMAS["encounter_deletions"])):
        for _ in range(3):
            ids = [f"E{rng.randint(0, 11):04d}" for _ in range(6)] + [None]
            if "changes" in name:
                new = [dt.datetime(2026, 1, rng.randint(1, 6), microsecond=len(times) + k) for k in range(len(ids))]
                rows = [r + (1, t) for r, t in zip(fact_rows([version(rng, i) for i in ids]), new)]
                times += zip(ids, new)
            else:      # some notices come at the very time of a version
                rows = [(*rng.choice(times), None) for _ in range(2)] + [(i, dt.datetime(2026, 1, 4), None) for i in ids[:2]]
            df = spark.createDataFrame(rows, schema)
            df.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
            df.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")      # delivered twice


@pytest.mark.parametrize("seed", [1, 2])
def test_summary_after_a_stop_equals_that_of_all_encounters(spark, tmp_path, monkeypatch, seed):
    rng = random.Random(seed + 10)
    tables = star(spark, [version(rng, f"E{i:04d}") for i in range(8)])
    folder = write_star(tables, str(tmp_path / "star"))
    feed_files(spark, folder, seed)
    args = dict(database=f"summary_{seed}", state_dir=str(tmp_path / "state"), max_files_per_trigger=2)
    published, publish = [], ReleaseBuilder.publish

    def stop(self):
        published.append(publish(self))
        if len(published) == 3:      # the batch has counted, but the stream can't note it
            raise RuntimeError("stopped")

    monkeypatch.setattr(ReleaseBuilder, "publish", stop)
    with pytest.raises(StreamingQueryException):
        maintain_outcome_summary(spark, folder, **args)
    got = maintain_outcome_summary(spark, folder, **args)
    assert len(published) > 4
    changes, deletions = (spark.read.parquet(f"{folder}/{n}.parquet") for n in ("encounter_changes", "encounter_deletions"))
    want = summarize(apply_feeds(tables.fact_encounters, changes, deletions).withColumn("sign", F.lit(1)), tables)
    columns = ["facility_id", "month", "payer_type", *COUNTS, "charges", "paid"]
    shown = [F.col(c).cast("double") if c in ("charges", "paid") else c for c in columns]
    assert sorted(map(str, got.select(*shown).collect())) == sorted(map(str, want.select(*shown).collect()))
