"""Maintaining a standing every-month flow table: backfill, upsert and refresh.

Months are replaced whole and in one commit (see :mod:`stageflow.sources.month_table`).
Because a month reads only its own rows of every input table, months can be
computed, replaced and refreshed independently.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.functions.filters import parse_month, timestamp_ntz
from stageflow.operators.lineage import FlowRequest, eligible_sessions, resolve_phases, trace_stages
from stageflow.operators.paths import PATH_KEY, aggregate_paths, keep_paths
from stageflow.plans.flows import DEFAULT_MONTH, MONTH, PATH_COLUMNS, kept_paths, month_close
from stageflow.sources.dataset import Dataset
from stageflow.sources.month_table import read_months, read_version, replace_months
from stageflow.sources.schemas import PATHS_SCHEMA, STAGES
from stageflow.sources.sinks import fresh_location, read_table, write_table


def read_flow_table(spark: SparkSession, target: str) -> DataFrame:
    """The published rows of a standing flow table."""
    return read_months(spark, target.rstrip("/"), PATHS_SCHEMA)


def raw_months(ds: Dataset) -> list[dt.date]:
    """The report months present in the raw table (a short list, one per month)."""
    rows = ds.table("session_raw").select("start_month").distinct().collect()
    return sorted(r[0] for r in rows if r[0] is not None)


def backfill_flow_paths_resumable(spark: SparkSession, location: str,
                                  target: str | None = None) -> DataFrame:
    """Build the every-month flow table one month at a time, resumably.

    A month is finished once it is committed; it may hold no path. Started
    again after a stop, the job skips finished months and computes the
    unfinished one from scratch, so the target ends with every month exactly
    once. Rerunning a finished backfill changes nothing. Returns the target's rows.
    """
    target = (target or fresh_location(spark, "flow_paths_all_months")).rstrip("/")
    ds = Dataset(spark, location)
    finished = committed_months(spark, target)
    for month in raw_months(ds):
        if month.isoformat() not in finished:
            replace_months(spark, kept_paths(ds, FlowRequest(month=month), MONTH), target, [month])
    return read_flow_table(spark, target)


def committed_months(spark: SparkSession, target: str) -> list[str]:
    """Months that the table holds, those without paths included."""
    return sorted(read_version(spark, target.rstrip("/"))["months"])


def upsert_flow_paths_month(spark: SparkSession, location: str,
                            month: str | dt.date = DEFAULT_MONTH,
                            target: str | None = None) -> DataFrame:
    """Recompute one month and merge it into a standing paths table.

    The month's rows become exactly its flow report: new paths inserted,
    changed values updated, paths no longer kept removed; other months are
    untouched. Returns the target's rows afterwards.
    """
    m = parse_month(month)
    target = (target or fresh_location(spark, "flow_paths_all_months")).rstrip("/")
    rows = kept_paths(Dataset(spark, location), FlowRequest(month=m), MONTH)
    replace_months(spark, rows, target, [m])
    return read_flow_table(spark, target)


def _path_totals(ds: Dataset, cutoff: dt.datetime) -> DataFrame:
    """Stored totals of every month's paths, apart for sessions loaded by the cutoff (``in_time``) and others."""
    req = FlowRequest()
    sessions = eligible_sessions(ds.table("session_raw"), req, keep=["loaded_at"]).withColumn(
        "in_time", F.coalesce(F.col("loaded_at") <= timestamp_ntz(cutoff), F.lit(False))).drop("loaded_at")
    resolved = resolve_phases(trace_stages(sessions, ds, req), ds, req, carry=[*MONTH, "in_time", *STAGES])
    place = fresh_location(ds.spark, "path-totals")
    write_table(resolved.groupBy(*MONTH, "in_time", *PATH_KEY).agg(
        F.sum("rows").alias("rows"), F.sum("seconds").alias("seconds")), place)
    return read_table(ds.spark, place)


def refresh_late_sessions(spark: SparkSession, location: str,
                          cutoff: dt.datetime | str | None = None,
                          target: str | None = None) -> DataFrame:
    """Bring the every-month table up to date after late raw sessions arrive.

    Builds the table as it stood at ``cutoff`` (raw rows loaded by then, other
    tables in full), finds the months that received raw rows after it,
    recomputes only those months from all rows and replaces them in one commit,
    which records them. Sessions are traced once for both. Returns the table with
    ``refreshed`` marking rows of recomputed months. By default the cutoff is
    the close of the default report month.
    """
    if cutoff is None:
        cutoff = month_close(parse_month(DEFAULT_MONTH))
    elif isinstance(cutoff, str):
        cutoff = dt.datetime.fromisoformat(cutoff)
    target = (target or fresh_location(spark, "flow_paths_all_months")).rstrip("/")
    ds = Dataset(spark, location)
    ds.require("session_raw", "loaded_at")
    months = raw_months(ds)
    totals = _path_totals(ds, cutoff)

    def paths(found: DataFrame) -> DataFrame:
        return keep_paths(aggregate_paths(found, MONTH)).select(*MONTH, *PATH_COLUMNS)

    replace_months(spark, paths(totals.where("in_time")), target, months)
    late = (
        ds.table("session_raw").where(F.col("loaded_at") > timestamp_ntz(cutoff))
        .select("start_month").distinct().collect()
    )
    touched = sorted(r[0] for r in late if r[0] is not None)
    if touched:
        fresh = totals.where(F.col("start_month").isin(touched))
        replace_months(spark, paths(fresh), target, touched, refreshed=touched)
    return read_flow_table(spark, target).withColumn(
        "refreshed", F.col("start_month").isin([F.lit(m) for m in touched]) if touched
        else F.lit(False))
