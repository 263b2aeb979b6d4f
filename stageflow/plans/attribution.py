"""Jobs that question the final attribution: restated minutes, sudden shifts, scores and decisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stageflow.functions.constants import CONFIDENCE_STEPS, MISSING_LABEL, NO_PHASE, UNKNOWN
from stageflow.functions.filters import is_linear, longer_than
from stageflow.functions.labels import minutes
from stageflow.operators.lineage import (
    SESSION_KEY,
    FlowRequest,
    decision_evidence,
    eligible_sessions,
    resolve_phases,
    session_flows,
    trace_stages,
)
from stageflow.sources.dataset import Dataset

DECISION_KEY = ("smba_id", "start_month", "title_id", "season")


def service_minutes_restated(spark: SparkSession, location: str) -> DataFrame:
    """Each final label's minutes per month with every session counted once, beside the reported figure.

    The report counts joined rows, so repeated and competing rows inflate it.
    Here a session lasts as long as its latest delivered raw row (the longest if
    several) and counts once per label: under ``sole_minutes`` if it has no
    other final label, else in full under each one's ``contested_minutes``.
    """
    ds, req = Dataset(spark, location), FlowRequest()
    ds.require("session_raw", "loaded_at")
    session = ["start_month", *SESSION_KEY]
    # Raw rows of one session meet the same rows of every other table, so they are traced as one.
    sessions = (
        eligible_sessions(ds.table("session_raw"), req, keep=["loaded_at"]).groupBy(*session)
        .agg(F.sum("duration").alias("duration"), F.max(F.struct("loaded_at", "duration")).alias("latest"))
        .select(*session, "duration", F.col("latest.duration").alias("once"))
    )
    resolved = resolve_phases(trace_stages(sessions, ds, req), ds, req, [*session, "once", "stage5"])
    labels = (
        # Partitioned by session once, for the totals per label and for the number of labels.
        resolved.repartition(*session).groupBy(*session, "once", "stage5").agg(F.sum("seconds").alias("reported"))
        .withColumn("labels", F.count("*").over(Window.partitionBy(*session)))
    )

    def total(contested: bool) -> Column:
        return minutes(F.sum(F.when((F.col("labels") > 1) == contested, F.col("once")).otherwise(0)))

    return labels.groupBy("start_month", "stage5").agg(
        F.count("*").alias("sessions"), minutes(F.sum("reported")).alias("reported_minutes"),
        total(False).alias("sole_minutes"), total(True).alias("contested_minutes"))


def title_mix_shift(spark: SparkSession, location: str) -> DataFrame:
    """How far each title's mix of final labels moved from one calendar month to the next.

    ``shift`` is half the summed difference of the labels' parts of the title's
    minutes: 0 for the same mix, 1 for no label in common. Titles need viewing
    in both months. Each month's totals are also filed under the month after,
    so the two mixes meet in one aggregation rather than in a join.
    """
    flows = session_flows(Dataset(spark, location), FlowRequest(), ["start_month", "title_id", "stage5"])
    nothing = F.lit(0).cast(flows.schema["seconds"].dataType)
    filed = F.explode(F.array(
        F.struct(F.col("start_month").alias("month"), F.col("seconds").alias("now"), nothing.alias("before")),
        F.struct(F.add_months("start_month", 1).alias("month"), nothing.alias("now"),
                 F.col("seconds").alias("before"))))
    labels = (
        flows.where(F.col("title_id").isNotNull()).select("title_id", "stage5", filed.alias("filed"))
        .groupBy(F.col("filed.month").alias("start_month"), "title_id", "stage5")
        .agg(F.sum("filed.now").alias("now"), F.sum("filed.before").alias("before"))
    )
    # A title has as many entries as labels; in order, so that the sum never depends on the run.
    titles = labels.groupBy("start_month", "title_id").agg(
        F.sum("now").alias("now"), F.sum("before").alias("before"),
        F.sort_array(F.collect_list(F.struct("now", "before"))).alias("mix")).where("now > 0 and before > 0")
    moved = F.aggregate("mix", F.lit(0.0), lambda total, label: total + F.abs(
        label["now"] / F.col("now") - label["before"] / F.col("before")))
    return titles.select("start_month", "title_id", minutes("now").alias("minutes"),
                         minutes("before").alias("prev_minutes"), F.round(moved / 2, 6).alias("shift"))


def reached_threshold(score: str = "app_probability_score") -> Column:
    """The highest offered confidence threshold that a score reaches; null for null, NaN and negative scores."""
    reached = F.filter(F.array(*[F.lit(c) for c in CONFIDENCE_STEPS]), lambda c: c <= F.col(score))
    return F.when(~F.isnan(score), F.array_max(reached))


def score_reliability(spark: SparkSession, location: str) -> DataFrame:
    """Per month and confidence threshold reached, how many joined rows keep their service to the end.

    Linear content passes any threshold, and rows without a service at stage 2
    have none to keep; both are left out. A score that means something keeps
    more of its rows the higher it is.
    """
    ds, req = Dataset(spark, location), FlowRequest()
    sessions = eligible_sessions(ds.table("session_raw"), req).where(
        ~F.coalesce(is_linear(), F.lit(False)) & ~F.col("stage2").isin(MISSING_LABEL, UNKNOWN)
    ).withColumn("min_confidence", reached_threshold())
    by = ["start_month", "min_confidence"]
    flows = resolve_phases(trace_stages(sessions, ds, req), ds, req, [*by, "stage2", "stage5"])
    kept = F.col("stage2") == F.col("stage5")
    return flows.groupBy(*by).agg(
        F.sum("rows").alias("rows"), F.sum(F.when(kept, F.col("rows")).otherwise(0)).alias("kept_rows"),
        F.sum("seconds").alias("seconds"), F.sum(F.when(kept, F.col("seconds")).otherwise(0)).alias("kept_seconds"),
    ).select(*by, "rows", "kept_rows", (F.col("kept_rows") / F.col("rows")).alias("kept_share"),
             minutes("seconds").alias("minutes"), minutes("kept_seconds").alias("kept_minutes"))


def decision_minutes(spark: SparkSession, location: str) -> DataFrame:
    """How much viewing rests on each decision, so that those moving most can be reviewed first.

    One row per distinct decision with its evidence phase. A phase 2 decision
    that repeats a phase 1 one, or has no candidate, explains nothing. The
    others explain the sessions that were unknown after stage 4 and end with the
    decision's title, season and service; each counts once, with its longest raw row.
    """
    ds, req = Dataset(spark, location), FlowRequest()
    session = [*SESSION_KEY, "start_month"]
    named = decision_evidence(ds, req).select(
        F.col("k_smba_id").alias("smba_id"), F.col("k_start_month").alias("start_month"),
        F.col("k_title").alias("title_id"), F.col("k_season").alias("season"), F.explode("services").alias("s"))
    second = (F.when((F.col("s.n1") > 0) | (F.col("s.n_cand") == 0), NO_PHASE)
              .when(F.col("s.has_usage"), "phase2a").otherwise("phase2b"))
    phases = F.array_compact(F.array(F.when(F.col("s.n1") > 0, "phase1"), F.when(F.col("s.n2") > 0, second)))
    decisions = named.select(F.explode(phases).alias("phase"), *DECISION_KEY, F.col("s.service").alias("service"))

    unknown = ds.table("session_apv_assign").where(F.col("service") == UNKNOWN).select(*session)
    lengths = (ds.table("session_raw").where(longer_than()).groupBy(*session)
               .agg(F.max("duration").alias("duration")))
    explained = (
        ds.table("session_unknown_assign").select(*session, "title_id", "season", "service").distinct()
        .join(unknown, session, "left_semi").join(lengths, session)
        .groupBy(*DECISION_KEY, "service").agg(F.count("*").alias("found"), F.sum("duration").alias("seconds"))
    )
    same = [decisions[c].eqNullSafe(explained[c]) if c == "season" else decisions[c] == explained[c]
            for c in (*DECISION_KEY, "service")]
    counts = F.col("phase") != NO_PHASE
    return decisions.join(explained, same, "left").select(
        "phase", *[decisions[c] for c in (*DECISION_KEY, "service")],
        F.coalesce(F.when(counts, F.col("found")), F.lit(0)).alias("sessions"),
        F.coalesce(F.when(counts, minutes("seconds")), F.lit(0.0)).alias("minutes")
    ).select("phase", "smba_id", "start_month", "title_id", "season", "service", "sessions", "minutes")


def history_behind_decisions(spark: SparkSession, location: str) -> DataFrame:
    """Whether the viewer's own history for a title and season backs each phase 1 decision.

    The history are the viewer's sessions of that title and season up to the
    decision's month whose service stage 4 knew. ``usual_services`` are those
    known for most of them. Sessions are counted from the first month in which a
    service was known, so one small table per title serves decisions of every month.
    """
    ds = Dataset(spark, location)
    title = ["smba_id", "title_id", "season"]
    known = ds.table("session_apv_assign").where(F.col("service") != UNKNOWN).select(
        *SESSION_KEY, "start_month", F.col("service").alias("known"))
    services = (
        ds.table("session_raw").select(*SESSION_KEY, "title_id", "season", "start_month").distinct()
        .join(known, [*SESSION_KEY, "start_month"])
        .groupBy(*title, "content_id", "start_time", "known").agg(F.min("start_month").alias("since"))
    )
    history = (
        # Beside each service's first month, the session's own first month under no service.
        services.groupBy(*title, "content_id", "start_time").agg(
            F.min("since").alias("since"), F.collect_list(F.struct("known", "since")).alias("services"))
        .select(*title, F.explode(F.concat(F.array(F.struct(F.lit(None).cast("string").alias("known"), "since")),
                                           "services")).alias("s"))
        .groupBy(*title, "s.known", "s.since").agg(F.count("*").alias("sessions"))
        .groupBy(*title, "known").agg(F.collect_list(F.struct("since", "sessions")).alias("months"))
        .groupBy(*title).agg(F.collect_list(F.struct("known", "months")).alias("history"))
    )
    decisions = ds.table("title_update_specific").select(
        "smba_id", "start_month", "title_id", "season", "service").distinct()
    same = [decisions[c].eqNullSafe(history[c]) if c == "season" else decisions[c] == history[c] for c in title]

    def up_to_month(entry: Column) -> Column:
        return F.aggregate(entry["months"], F.lit(0).cast("bigint"), lambda total, m: total + F.when(
            m["since"] <= F.col("start_month"), m["sessions"]).otherwise(0))

    counted = decisions.join(history, same, "left").select(
        *[decisions[c] for c in ("smba_id", "start_month", "title_id", "season", "service")],
        F.transform(F.coalesce("history", F.array().cast(history.schema["history"].dataType)),
                    lambda h: F.struct(h["known"].alias("known"), up_to_month(h).alias("sessions"))).alias("counts"))

    def sessions(of) -> Column:
        return F.coalesce(F.get(F.filter("counts", of), F.lit(0))["sessions"], F.lit(0))

    most = F.array_max(F.transform(F.filter("counts", lambda c: c["known"].isNotNull()), lambda c: c["sessions"]))
    usual = F.transform(F.filter("counts", lambda c: c["known"].isNotNull() & (c["sessions"] == most) & (most > 0)),
                        lambda c: c["known"])
    return counted.select(
        "smba_id", "start_month", "title_id", "season", "service",
        sessions(lambda c: c["known"].isNull()).alias("known_sessions"),
        sessions(lambda c: c["known"] == F.col("service")).alias("agreeing_sessions"),
        F.array_sort(usual).alias("usual_services"))
