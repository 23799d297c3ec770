"""The encounter feed as a restartable stream.

The feed (files of change rows) is read with a fixed schema by Structured
Streaming. Each micro-batch is reduced to the latest version per encounter
within the batch and appended to a change log; rows without an
encounter_id go to a quarantine folder. Progress lives in the stream's
checkpoint, so a stopped stream resumes where it left off.

The change log is append-only and every write goes to a fresh folder, so a
micro-batch replayed after a failure only adds an identical copy. That is
harmless: the state is resolved as "latest ``loaded_at`` per encounter wins"
over the starting fact plus the whole log, which ignores copies and is
independent of arrival order and of how the feed was split into batches.
The resolved state therefore equals the batch merge of the same feed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starmetrics.operators.merge import latest_versions
from starmetrics.plans.loads import FACT_KEY, VERSION, merge_changes
from starmetrics.sources.tables import FACT_COLUMNS

_TYPES = {"admit_date": T.DateType(), "discharge_date": T.DateType(),
          "length_of_stay_days": T.IntegerType(), "patient_age": T.IntegerType(),
          "total_charges": T.DoubleType(), "total_paid": T.DoubleType(),
          "readmitted_30d": T.IntegerType(), "mortality_flag": T.IntegerType(),
          "complication_flag": T.IntegerType()}

# Fixed schema of the feed: the fact columns, then the load batch and time.
FEED_SCHEMA = T.StructType(
    [T.StructField(c, _TYPES.get(c, T.StringType()), True) for c in FACT_COLUMNS]
    + [T.StructField("batch_id", T.LongType(), True), T.StructField("loaded_at", T.TimestampType(), True)])


def _apply_batch(state_dir: str):
    def apply(batch: DataFrame, epoch_id: int) -> None:
        attempt = f"epoch={epoch_id:012d}/attempt={uuid.uuid4().hex}"
        loadable = batch.filter(F.col(FACT_KEY).isNotNull())
        latest = latest_versions(loadable, FACT_KEY, VERSION, list(FACT_COLUMNS))
        latest.write.mode("errorifexists").parquet(f"{state_dir}/log/{attempt}")
        batch.filter(F.col(FACT_KEY).isNull()).write.mode("errorifexists").parquet(
            f"{state_dir}/quarantine/{attempt}")
    return apply


def start_encounter_stream(spark: SparkSession, feed_path: str, state_dir: str,
                           max_files_per_trigger: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Start streaming the feed at ``feed_path`` (a folder or glob) into the
    change log under ``state_dir``; the checkpoint is ``state_dir/checkpoint``.

    With ``available_now`` the stream processes what has arrived and stops;
    otherwise it keeps running on a processing-time trigger.
    """
    # A file may arrive long after it was written: no age makes the stream pass over it.
    reader = spark.readStream.schema(FEED_SCHEMA).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(feed_path).writeStream
              .foreachBatch(_apply_batch(state_dir))
              .option("checkpointLocation", f"{state_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def change_log(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every change version appended so far (copies included)."""
    empty = spark.createDataFrame([], T.StructType([f for f in FEED_SCHEMA.fields if f.name != "batch_id"]))
    try:
        log = spark.read.schema(empty.schema).parquet(f"{state_dir}/log")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return empty
        raise
    return log.select(*empty.columns)


def quarantined(spark: SparkSession, state_dir: str) -> DataFrame:
    """Feed rows set aside because their encounter_id is null."""
    try:
        return spark.read.schema(FEED_SCHEMA).parquet(f"{state_dir}/quarantine")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], FEED_SCHEMA)
        raise


def current_state(fact: DataFrame, spark: SparkSession, state_dir: str) -> DataFrame:
    """The fact table with every streamed change applied (latest version wins)."""
    return merge_changes(fact, change_log(spark, state_dir))
