"""Jobs that count viewers rather than minutes: who watches what, and when at once."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stageflow.functions.constants import MISSING_LABEL, UNKNOWN
from stageflow.functions.filters import longer_than
from stageflow.functions.labels import minutes
from stageflow.operators.lineage import SESSION_KEY, FlowRequest, eligible_sessions
from stageflow.sources.dataset import Dataset

SECOND = 1_000_000
# Sessions' starts and ends are swept hour by hour, so that no viewer's month has to fit into one task.
SWEEP = 3600 * SECOND
# Starts and ends that one task sweeps; larger tables take more tasks, not larger ones.
MOMENTS_PER_TASK = 250_000


def _microseconds(frame: DataFrame, column: str) -> Column:
    """A time as microseconds since 1970; zone-less times are not moved by the session's time zone."""
    if frame.schema[column].dataType == T.TimestampType():
        return F.unix_micros(column)
    since = F.col(column) - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (since.cast("interval second").cast("decimal(20, 6)") * SECOND).cast("bigint")


def concurrent_viewing(spark: SparkSession, location: str) -> DataFrame:
    """Viewers with overlapping sessions, and the time their screens were really on.

    One row per month and viewer with two or more sessions running at one
    moment: ``sessions``, the ``minutes`` they add up to, ``screen_minutes``
    with each moment counted once, and the most sessions at one moment. Repeated
    rows of a session count once, with its longest duration; sessions that only
    touch do not overlap.

    Starts and ends are netted per moment and swept in order. A running count
    over hours gives each hour the sessions that were already running, so the
    hours of one viewer are swept by different tasks.
    """
    raw = Dataset(spark, location).table("session_raw")
    viewer = ["start_month", "smba_id"]
    tasks = max(1, math.ceil(2 * raw.count() / MOMENTS_PER_TASK))
    sessions = (
        raw.where(longer_than())
        .select("start_month", *SESSION_KEY, "duration", _microseconds(raw, "start_time").alias("begin"))
        .groupBy("start_month", *SESSION_KEY, "begin").agg(F.max("duration").alias("duration"))
    )
    end = F.col("begin") + F.round(F.col("duration") * SECOND).cast("bigint")
    moments = (
        sessions.select(*viewer, "duration", F.explode(F.array(
            F.struct(F.col("begin").alias("at"), F.lit(1).alias("step")),
            F.struct(end.alias("at"), F.lit(-1).alias("step")))).alias("edge"))
        .select(*viewer, F.floor(F.col("edge.at") / SWEEP).alias("hour"), "edge.at", "edge.step", "duration")
        .repartition(tasks, *viewer, "hour")
        .groupBy(*viewer, "hour", "at")
        .agg(F.sum("step").alias("step"),
             F.sum(F.when(F.col("step") > 0, 1).otherwise(0)).alias("started"),
             F.sum(F.when(F.col("step") > 0, F.col("duration")).otherwise(0)).alias("seconds"))
    )
    by_viewer = Window.partitionBy(*viewer).orderBy("hour")
    within = Window.partitionBy(*viewer, "hour").orderBy("at")
    swept = (
        moments.withColumn("running", F.sum("step").over(within))
        .withColumn("lasts", F.lead("at").over(within) - F.col("at"))
    )
    # An hour's own sweep leaves open how many sessions came over from before, so its counts are
    # relative. Nothing runs only at their lowest, and only if that cancels what came over.
    counts = swept.groupBy(*viewer, "hour", "running").agg(
        F.coalesce(F.sum("lasts"), F.lit(0)).alias("lasts"), F.min("at").alias("first"), F.max("at").alias("last"),
        F.sum("step").alias("step"), F.sum("started").alias("started"), F.sum("seconds").alias("seconds"))
    hours = (
        counts.groupBy(*viewer, "hour")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("step").alias("step"),
             F.sum("started").alias("started"), F.sum("seconds").alias("seconds"),
             F.max("running").alias("highest"), F.min(F.struct("running", "lasts")).alias("lowest"))
        .withColumn("after", F.sum("step").over(by_viewer))
        .withColumn("before", F.col("after") - F.col("step"))
        .withColumn("until", F.lead("first").over(by_viewer))
    )
    idle = F.when(F.col("lowest.running") + F.col("before") == 0, F.col("lowest.lasts")).otherwise(0)
    on = F.col("last") - F.col("first") - idle
    to_next = F.when(F.col("after") > 0, F.col("until") - F.col("last")).otherwise(0)
    return (
        hours.groupBy(*viewer)
        .agg(F.sum("started").cast("bigint").alias("sessions"), minutes(F.sum("seconds")).alias("minutes"),
             (F.sum(on + to_next).cast("double") / (60.0 * SECOND)).alias("screen_minutes"),
             F.max(F.col("before") + F.col("highest")).cast("bigint").alias("peak_sessions"))
        .where("peak_sessions > 1")
    )


def service_viewers(ds: Dataset) -> DataFrame:
    """``(start_month, smba_id, service)``: viewers with a joined row whose final label is the service.

    The missing and the unknown label are no services. Stages 3 and 4, decisions
    and candidates can repeat a joined row but neither add nor remove a final
    label, so they are not read. Rows may repeat.
    """
    req = FlowRequest()
    key = ["start_month", *SESSION_KEY]
    final = ds.table("session_unknown_assign").where(~F.col("service").isin(MISSING_LABEL, UNKNOWN))
    sessions = eligible_sessions(ds.table("session_raw"), req).select(*key)
    return final.join(sessions, key, "left_semi").select("start_month", "smba_id", "service")


def service_audience_movement(spark: SparkSession, location: str) -> DataFrame:
    """Per month and final service, how many viewers are new, kept, returned or lost.

    A viewer is kept if the service also had them in the calendar month before,
    returned if only in earlier ones, new if in none. Lost viewers were there
    the month before and are not now. Only months of the raw table have rows.
    """
    ds = Dataset(spark, location)
    months = F.col("months")
    history = service_viewers(ds).groupBy("smba_id", "service").agg(
        F.sort_array(F.collect_set("start_month")).alias("months"))
    visits = history.select("service", months, F.posexplode("months").alias("at", "month"))
    before, after = F.get(months, F.col("at") - 1), F.get(months, F.col("at") + 1)
    status = (F.when(before.isNull(), "new").when(before == F.add_months("month", -1), "kept")
              .otherwise("returned"))
    following = F.add_months("month", 1)
    gone = after.isNull() | (after != following)
    changes = visits.select("service", F.explode(F.array(
        F.struct(F.col("month").alias("start_month"), status.alias("status")),
        F.struct(following.alias("start_month"), F.when(gone, "lost").alias("status")))).alias("change")).select(
        "change.*", "service").where("status is not null")

    def viewers(*statuses: str) -> Column:
        return F.count(F.when(F.col("status").isin(*statuses), 1))

    return (
        changes.join(ds.table("session_raw").select("start_month").distinct(), "start_month", "left_semi")
        .groupBy("start_month", "service")
        .agg(viewers("new", "kept", "returned").alias("viewers"), viewers("new").alias("new_viewers"),
             viewers("kept").alias("kept_viewers"), viewers("returned").alias("returned_viewers"),
             viewers("lost").alias("lost_viewers"))
    )


def service_audience_overlap(spark: SparkSession, location: str) -> DataFrame:
    """Per month and two final services with a viewer in common, how much their audiences overlap.

    ``overlap`` is the share of the two services' viewers who watch both. Viewers
    are first counted per set of services, so pairs are made once for each set.
    """
    sets = (
        service_viewers(Dataset(spark, location)).groupBy("start_month", "smba_id")
        .agg(F.sort_array(F.collect_set("service")).alias("services"))
        .groupBy("start_month", "services").agg(F.count("*").alias("viewers"))
    )
    # Every service also forms a pair with itself, which counts its own viewers.
    pairs = F.flatten(F.transform("services", lambda a, i: F.transform(
        F.slice("services", i + 1, F.size("services")), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    shared = (
        sets.select("start_month", "viewers", F.explode(pairs).alias("pair"))
        .groupBy("start_month", F.col("pair.a").alias("service_a"), F.col("pair.b").alias("service_b"))
        .agg(F.sum("viewers").alias("shared_viewers"))
    )
    own = shared.where("service_a = service_b")

    def totals(side: str) -> DataFrame:
        return own.select("start_month", F.col("service_a").alias(f"service_{side}"),
                          F.col("shared_viewers").alias(f"viewers_{side}"))

    either = F.col("viewers_a") + F.col("viewers_b") - F.col("shared_viewers")
    return (
        shared.where("service_a != service_b")
        .join(totals("a"), ["start_month", "service_a"]).join(totals("b"), ["start_month", "service_b"])
        .select("start_month", "service_a", "service_b", "viewers_a", "viewers_b", "shared_viewers",
                (F.col("shared_viewers") / either).alias("overlap"))
    )
