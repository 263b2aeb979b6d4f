"""Dominant label paths of each month from the raw stream, within a stated error.

Keeping exact totals for every path of every month grows with the variety
of labels. This job keeps, per month, at most ``k`` weighted Misra-Gries
counters (a mergeable summary) plus the month's exact total minutes ``W``.
Every micro-batch is traced and phase-resolved like the flow report, totalled
per path, and merged into the summary: counters of the same path add up, and
when a month holds more than ``k`` counters the ``(k+1)``-th largest value is
subtracted from all of them and non-positive counters are dropped.

A counter never exceeds its path's true minutes and falls short of it by at
most ``W / (k + 1)``. With ``k = 1000`` that is under 0.1% of ``W``, so
reporting every counter of at least 0.9% of ``W`` includes every path above
1% and no path below 0.5%.

State lives in Parquet under ``state_dir``: ``summary/batch_id=<n>`` and
``totals/batch_id=<n>`` hold the summary after batch ``n``; a replayed batch
rewrites its own folder from the summary of the batch before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stageflow.operators.lineage import FlowRequest, session_flows
from stageflow.operators.paths import PATH_KEY
from stageflow.sources.dataset import Dataset
from stageflow.sources.schemas import STAGES
from stageflow.sources.sinks import fresh_location, list_names
from stageflow.streaming.raw_stream import raw_stream

COUNTERS = 1000
REPORT_SHARE = 0.009

SUMMARY_SCHEMA = T.StructType(
    [T.StructField("start_month", T.DateType())]
    + [T.StructField(c, T.StringType()) for c in PATH_KEY]
    + [T.StructField("seconds", T.LongType())]
)
TOTALS_SCHEMA = T.StructType([T.StructField("start_month", T.DateType()),
                              T.StructField("seconds", T.LongType())])


def _previous(spark: SparkSession, folder: str, batch_id: int,
              schema: T.StructType) -> DataFrame:
    ids = [int(n.split("=", 1)[1]) for n in list_names(spark, folder)
           if n.startswith("batch_id=") and int(n.split("=", 1)[1]) < batch_id]
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/batch_id={max(ids)}")


def merge_summaries(counters: DataFrame, k: int = COUNTERS) -> DataFrame:
    """Merge weighted counters per month and path, keeping at most ``k`` per month."""
    summed = counters.groupBy("start_month", *PATH_KEY).agg(F.sum("seconds").alias("seconds"))
    by_size = Window.partitionBy("start_month").orderBy(F.col("seconds").desc(),
                                                        *[F.col(c) for c in PATH_KEY])
    ranked = summed.withColumn("_rank", F.row_number().over(by_size))
    cut = (
        ranked.where(F.col("_rank") == k + 1)
        .select("start_month", F.col("seconds").alias("_cut"))
    )
    return (
        ranked.where(F.col("_rank") <= k)
        .join(cut, "start_month", "left")
        .select("start_month", *PATH_KEY,
                (F.col("seconds") - F.coalesce(F.col("_cut"), F.lit(0))).alias("seconds"))
        .where(F.col("seconds") > 0)
    )


def _update(ds: Dataset, state_dir: str, k: int):
    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        flows = session_flows(ds, FlowRequest(), ["start_month", *STAGES], raw=batch)
        per_path = flows.groupBy("start_month", *PATH_KEY).agg(
            F.sum("seconds").cast("long").alias("seconds")).persist()
        try:
            # The summary and the totals read the batch's paths three times; its sessions are traced once.
            prev = _previous(spark, f"{state_dir}/summary", batch_id, SUMMARY_SCHEMA)
            merge_summaries(prev.unionByName(per_path), k).write.mode("overwrite").parquet(
                f"{state_dir}/summary/batch_id={batch_id}")
            prev_totals = _previous(spark, f"{state_dir}/totals", batch_id, TOTALS_SCHEMA)
            (
                prev_totals.unionByName(per_path.groupBy("start_month").agg(
                    F.sum("seconds").cast("long").alias("seconds")))
                .groupBy("start_month").agg(F.sum("seconds").cast("long").alias("seconds"))
                .write.mode("overwrite").parquet(f"{state_dir}/totals/batch_id={batch_id}")
            )
        finally:
            per_path.unpersist()
    return update


def heavy_paths_report(spark: SparkSession, state_dir: str,
                       share: float = REPORT_SHARE) -> DataFrame:
    """Paths whose estimated minutes reach ``share`` of their month's total."""
    summary = _previous(spark, f"{state_dir}/summary", 1 << 62, SUMMARY_SCHEMA)
    totals = _previous(spark, f"{state_dir}/totals", 1 << 62, TOTALS_SCHEMA).withColumnRenamed(
        "seconds", "_total")
    return (
        summary.join(totals, "start_month")
        .where(F.col("seconds") >= F.lit(share) * F.col("_total"))
        .select("start_month", *PATH_KEY, (F.col("seconds") / F.lit(60.0)).alias("minutes"))
    )


def approx_heavy_paths(spark: SparkSession, location: str, state_dir: str | None = None,
                       source: str | None = None, k: int = COUNTERS) -> DataFrame:
    """Run the stream over what has arrived and report the heavy paths of each month."""
    state_dir = state_dir or fresh_location(spark, "approx_heavy_paths")
    ds = Dataset(spark, location, keep_derived=True)
    query = (
        raw_stream(spark, location, source).writeStream
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .foreachBatch(_update(ds, state_dir, k))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        ds.release()
    return heavy_paths_report(spark, state_dir)
