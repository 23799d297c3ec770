"""The encounter feed applied as a stream, from the star-schema folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from starmetrics.plans.loads import FACT, publish_table
from starmetrics.session import default_database, work_root
from starmetrics.sources import catalog
from starmetrics.sources.tables import read_table
from starmetrics.streaming.encounter_changes import current_state, start_encounter_stream


def feed_pattern(path: str) -> str:
    """A stream source path for the feed: folders as they are; a single file as
    a one-file glob (file streams watch folders or patterns, not files)."""
    if os.path.isdir(path) or any(ch in path for ch in "*?[{"):
        return path
    folder, name = os.path.split(path)
    stem, _, ext = name.rpartition(".")
    return f"{folder}/{stem}.{{{ext}}}" if stem else f"{folder}/{{{name}}}"


def stream_encounter_changes(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``encounter_changes`` onto ``fact_encounters`` and return the state.

    Processes everything that has arrived (an available-now trigger). Runs
    that name a ``state_dir`` resume from its checkpoint and apply only new
    files; others start afresh.
    """
    state = state_dir or f"{work_root(spark)}/encounter_stream/{uuid.uuid4().hex}"
    feed = feed_pattern(f"{tables_dir.rstrip('/')}/encounter_changes.parquet")
    query = start_encounter_stream(spark, feed, state, max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    return current_state(read_table(spark, tables_dir, "fact_encounters"), spark, state)


def compact_stream_state(spark: SparkSession, tables_dir: str, state_dir: str,
                         database: str | None = None) -> DataFrame:
    """Publish the streamed state (starting fact + every logged change, latest
    version winning) as the fact table of ``database``.

    Later runs start from the published table, so the change log only needs
    to hold what arrived since; the merge is idempotent, so compacting twice
    changes nothing.
    """
    db = database or default_database("encounters_stream", tables_dir)
    catalog.ensure_database(spark, db)
    if catalog.table_exists(spark, db, FACT):
        base = spark.table(f"{db}.{FACT}")
    else:
        base = read_table(spark, tables_dir, FACT)
    return publish_table(current_state(base, spark, state_dir), db, FACT)
