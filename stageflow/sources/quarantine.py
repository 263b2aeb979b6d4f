"""Validating raw sessions on load and setting malformed rows aside."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.sources.dataset import Dataset
from stageflow.sources.sinks import AUTO, export_flows, resolve_output

log = logging.getLogger(__name__)

QUARANTINE_COLUMNS = ("smba_id", "content_id", "start_time", "start_month", "loaded_at")


def failure_reasons() -> Column:
    """Codes of the checks a raw row fails, sorted ascending (empty when clean).

    missing_key   smba_id, content_id or start_time is null
    bad_duration  duration is null or negative
    bad_score     a score outside [0, 1]
    bad_month     start_month null or not a first of month
    """
    checks = [
        ("bad_duration", F.col("duration").isNull() | (F.col("duration") < 0)),
        ("bad_month", F.col("start_month").isNull() | (F.dayofmonth("start_month") != 1)),
        ("bad_score", F.col("app_probability_score").isNotNull()
         & ((F.col("app_probability_score") < 0) | (F.col("app_probability_score") > 1))),
        ("missing_key", F.col("smba_id").isNull() | F.col("content_id").isNull()
         | F.col("start_time").isNull()),
    ]
    return F.filter(
        F.array(*[F.when(cond, F.lit(code)) for code, cond in checks]),
        lambda x: x.isNotNull(),
    )


def quarantine_raw_sessions(spark: SparkSession, location: str,
                            clean_output: str | None = AUTO,
                            quarantine_output: str | None = AUTO) -> DataFrame:
    """Rows of ``session_raw`` that fail validation, with the reasons.

    The clean rows (unchanged, with all their columns) and the quarantined rows are written as two
    tables (by default to fresh shared folders; ``None`` skips a table);
    every input row lands in exactly one of them. Both row counts are logged,
    and the quarantined table is returned as read back.
    """
    ds = Dataset(spark, location)
    raw = ds.table("session_raw", undeclared=True)
    reasons = failure_reasons()
    quarantined = raw.where(F.size(reasons) > 0).select(*QUARANTINE_COLUMNS, reasons.alias("reasons"))
    clean_target = resolve_output(spark, clean_output, "session_raw_clean")
    bad_target = resolve_output(spark, quarantine_output, "session_raw_quarantine")
    if clean_target is not None:
        columns = [F.col(f"`{c}`") for c in ds.found_types("session_raw")]
        export_flows(raw.where(F.size(reasons) == 0).select(*columns), clean_target)
    if bad_target is not None:
        quarantined = export_flows(quarantined, bad_target)
    if clean_target is not None and bad_target is not None:
        counts = {r.output: r.rows for r in
                  quarantine_counts(spark, clean_target, bad_target).collect()}
        log.info("session_raw: %d clean rows, %d quarantined rows",
                 counts["clean"], counts["quarantined"])
    return quarantined


def quarantine_counts(spark: SparkSession, clean_output: str,
                      quarantine_output: str) -> DataFrame:
    """Row counts of the two written tables: one row each for 'clean' and 'quarantined'."""
    clean = spark.read.parquet(clean_output).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("clean").alias("output"), F.col("rows").cast("long"))
    bad = spark.read.parquet(quarantine_output).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("quarantined").alias("output"), F.col("rows").cast("long"))
    return clean.unionByName(bad)
