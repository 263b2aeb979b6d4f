"""Jobs fed by the raw session stream.

Raw sessions keep arriving after their month ends (weeks late, sometimes
delivered again). These jobs read ``session_raw`` with Structured Streaming
and keep their results current as files land in the raw table's folder; the
seven other tables are read as static tables in every micro-batch.

Every job here is a streaming aggregation without a watermark: no row is
ever dropped for arriving late, and its state holds one row per result key
(a month, a path, a session key), never the raw rows themselves. The
aggregation runs in *update* mode; each micro-batch writes the keys it
changed into its own folder ``changes/batch_id=<n>``, overwriting that folder
when a batch is replayed after a failure, so restarts from the checkpoint
neither lose nor repeat rows. The results table is the latest row per key
over all batches; every ``SNAPSHOT_EVERY`` batches that table is also
written as ``snapshots/upto=<n>``, so reading it touches one snapshot and the
batches after it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stageflow.functions.constants import MIN_DURATION_SECONDS
from stageflow.functions.filters import longer_than
from stageflow.functions.labels import linear_stage_label, minutes, rounded_minutes
from stageflow.operators.lineage import SESSION_KEY, FlowRequest, session_flows
from stageflow.operators.paths import PATH_KEY, supported
from stageflow.sources.dataset import Dataset
from stageflow.sources.schemas import STAGES
from stageflow.sources.sinks import fresh_location, list_names, path_exists

def raw_stream(spark: SparkSession, location: str, source: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """``session_raw`` read as a stream of Parquet files, with its declared columns.

    ``source`` is the folder new raw files land in (by default the dataset's
    raw table); its schema is taken from the dataset's raw table.
    """
    ds = Dataset(spark, location)
    ds.require("session_raw", "loaded_at")
    schema = ds._source("session_raw").schema
    path = source or _table_path(ds, "session_raw")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        # A table stored as one file: watch its folder for that file name only.
        folder, _, name = path.rstrip("/").rpartition("/")
        stream = reader.option("pathGlobFilter", name).parquet(folder)
    else:
        stream = reader.parquet(path)
    # The same projection and casts as the batch reader, applied to the stream.
    declared = ds.table("session_raw")
    return stream.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                           for f in declared.schema.fields])


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def _table_path(ds: Dataset, name: str) -> str:
    base = ds.location.rstrip("/")
    path = f"{base}/{name}.parquet"
    return path if path_exists(ds.spark, path) else f"{base}/{name}"


# Every this many micro-batches the latest row per key is folded into a snapshot,
# so reading the results touches one snapshot and the batches after it.
SNAPSHOT_EVERY = 50


def _write_changes(changes: str, keep: Column | None, key: Sequence[str],
                   schema: T.StructType) -> Callable[[DataFrame, int], None]:
    state_dir = changes.rsplit("/", 1)[0]

    def write(batch: DataFrame, batch_id: int) -> None:
        if keep is not None:
            batch = batch.where(keep)
        batch.write.mode("overwrite").parquet(f"{changes}/batch_id={batch_id}")
        if batch_id > 0 and batch_id % SNAPSHOT_EVERY == 0:
            snapshot = latest_rows(batch.sparkSession, state_dir, key, schema, upto=batch_id)
            snapshot.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode(
                "overwrite").parquet(f"{state_dir}/snapshots/upto={batch_id}")
    return write


def run_update_stream(agg: DataFrame, state_dir: str, key: Sequence[str],
                      available_now: bool = True, processing_time: str | None = None,
                      keep: Column | None = None):
    """Start an update-mode aggregation that records changed keys per batch.

    ``state_dir`` holds ``checkpoint`` and ``changes``; starting again with the
    same folder resumes where the last run stopped. With ``available_now`` the
    query processes what has arrived and stops. ``keep`` limits the recorded
    rows to those the results table can ever show.
    """
    writer = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .foreachBatch(_write_changes(f"{state_dir}/changes", keep, key, agg.schema))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _snapshots(spark: SparkSession, state_dir: str, upto: int | None) -> list[int]:
    names = list_names(spark, f"{state_dir}/snapshots")
    ids = [int(n.split("=", 1)[1]) for n in names if n.startswith("upto=")]
    return sorted(i for i in ids if upto is None or i < upto)


def latest_rows(spark: SparkSession, state_dir: str, key: Sequence[str],
                schema: T.StructType, upto: int | None = None) -> DataFrame:
    """The results table: for every key, its row from the latest batch that changed it.

    Reads the newest snapshot (if any) and the batches after it; ``upto``
    limits the batches read to those up to that id.
    """
    changes = f"{state_dir}/changes"
    if not path_exists(spark, changes):
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(changes)
    snaps = _snapshots(spark, state_dir, upto)
    if snaps:
        base = spark.read.parquet(f"{state_dir}/snapshots/upto={snaps[-1]}")
        df = df.where(F.col("batch_id") > snaps[-1]).unionByName(base)
    if upto is not None:
        df = df.where(F.col("batch_id") <= upto)
    values = [c for c in schema.fieldNames() if c not in key]
    if not values:
        return df.select(*key).distinct()
    latest = df.groupBy(*key).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*key, *[F.col(f"_v.{c}").alias(c) for c in values])


def _finish(spark: SparkSession, agg: DataFrame, key: Sequence[str], state_dir: str | None,
            name: str, keep: Column | None = None) -> tuple[DataFrame, str]:
    state_dir = state_dir or fresh_location(spark, name)
    query = run_update_stream(agg, state_dir, key, keep=keep)
    query.awaitTermination()
    return latest_rows(spark, state_dir, key, agg.schema), state_dir


def stream_flow_paths(spark: SparkSession, location: str, state_dir: str | None = None,
                      source: str | None = None) -> DataFrame:
    """Per-month flow paths kept current as raw sessions stream in.

    Each arriving raw row is traced and phase-resolved against the static
    tables and added to its month's path totals; the support rule is applied
    to the running totals, so once every row has arrived the result is the
    every-month flow report exactly.
    """
    ds = Dataset(spark, location, keep_derived=True)
    raw = raw_stream(spark, location, source)
    flows = session_flows(ds, FlowRequest(), ["start_month", *STAGES], raw=raw, collapse=False)
    agg = flows.groupBy("start_month", *PATH_KEY).agg(
        F.sum("rows").alias("rows"), F.sum("seconds").alias("seconds"))
    try:
        totals, _ = _finish(spark, agg, ["start_month", *PATH_KEY], state_dir,
                            "stream_flow_paths")
    finally:
        ds.release()
    return totals.where(supported()).select(
        "start_month", *PATH_KEY, rounded_minutes("seconds").alias("value"))


def stream_late_arrivals(spark: SparkSession, location: str, state_dir: str | None = None,
                         source: str | None = None) -> DataFrame:
    """Per reporting month: all rows, rows loaded after the month closed, and the
    latest load time seen."""
    raw = raw_stream(spark, location, source)
    closes = F.add_months(F.trunc("start_month", "month"), 1).cast("timestamp_ntz")
    agg = raw.groupBy("start_month").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.sum(F.when(F.col("loaded_at") >= closes, 1).otherwise(0)).cast("long").alias("late_rows"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    result, _ = _finish(spark, agg, ["start_month"], state_dir, "stream_late_arrivals")
    return result


def stream_stage_minutes(spark: SparkSession, location: str, state_dir: str | None = None,
                         source: str | None = None) -> DataFrame:
    """Running rows and minutes per month and label at stages 1 and 2."""
    raw = raw_stream(spark, location, source).where(longer_than(MIN_DURATION_SECONDS))
    labels = F.array(
        F.struct(F.lit(1).cast("long").alias("stage"),
                 linear_stage_label("old_service", "old_content_type").alias("label")),
        F.struct(F.lit(2).cast("long").alias("stage"),
                 linear_stage_label("service", "content_type").alias("label")),
    )
    per_stage = raw.select("start_month", "duration", F.explode(labels).alias("_l")).select(
        "start_month", "_l.stage", "_l.label", "duration")
    agg = per_stage.groupBy("start_month", "stage", "label").agg(
        F.count(F.lit(1)).cast("long").alias("rows"), F.sum("duration").alias("seconds"))
    result, _ = _finish(spark, agg, ["start_month", "stage", "label"], state_dir,
                        "stream_stage_minutes")
    return result.select("start_month", "stage", "label", "rows",
                         minutes("seconds").alias("minutes"))


def stream_redelivered_sessions(spark: SparkSession, location: str,
                                state_dir: str | None = None,
                                source: str | None = None) -> DataFrame:
    """Session keys delivered more than once, with how many distinct durations
    their deliveries carry and when they were first and last loaded.

    The state holds one row per session key (the set of distinct durations of
    a key stays as small as its number of differing deliveries).
    """
    raw = raw_stream(spark, location, source)
    for k in SESSION_KEY:
        raw = raw.where(F.col(k).isNotNull())
    agg = raw.groupBy(*SESSION_KEY).agg(
        F.count(F.lit(1)).cast("long").alias("deliveries"),
        F.collect_set("duration").alias("_durations"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    result, _ = _finish(spark, agg, list(SESSION_KEY), state_dir, "stream_redelivered_sessions",
                        keep=F.col("deliveries") > 1)
    return result.where(F.col("deliveries") > 1).select(
        *SESSION_KEY, "deliveries",
        F.size("_durations").cast("long").alias("distinct_durations"),
        "first_loaded_at", "last_loaded_at")

