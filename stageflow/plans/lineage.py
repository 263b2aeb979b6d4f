"""Jobs over the session lineage: the joined rows behind the flow report.

Every job here reads the same traced and phase-resolved rows that the flow
report groups, but keeps other columns (the session key, a hop, a title) so
it can explain where the report's volume comes from. Joined rows stay
weighted (``rows`` and ``seconds``) until the final aggregate; only
:func:`session_lineage` expands them into one output row per joined row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stageflow.functions.constants import MISSING_LABEL, TOP_N, UNKNOWN
from stageflow.functions.labels import minutes
from stageflow.operators.expand import expand_rows
from stageflow.operators.lineage import SESSION_KEY, FlowRequest, session_flows
from stageflow.operators.paths import PATH_KEY, keep_paths, supported, top_paths
from stageflow.plans.flows import DEFAULT_MONTH, MONTH, path_groups
from stageflow.sources.dataset import Dataset
from stageflow.sources.schemas import STAGES
from stageflow.sources.sinks import AUTO, export_flows, resolve_output

LINEAGE_COLUMNS = (*SESSION_KEY, "title_id", "start_month", "duration", *STAGES,
                   "assignment_phase")


def session_lineage(spark: SparkSession, location: str, month: str | dt.date = DEFAULT_MONTH,
                    title_id: str = "", min_confidence: float = 0.0,
                    output: str | None = AUTO) -> DataFrame:
    """Every joined row the flow report groups, before grouping and the support rule.

    One row per combination of matching stage, decision and candidate rows of
    an eligible raw session, with its five labels and phase. Summing duration
    per labels and phase, dividing by 60 and rounding gives the report's
    values. It is written partitioned by ``start_month`` (by default to a fresh
    shared folder) and read back; ``output=None`` returns the plan unwritten.
    """
    req = FlowRequest.of(month, title_id, min_confidence)
    ds = Dataset(spark, location)
    carry = [*SESSION_KEY, "title_id", "start_month", "duration", *STAGES]
    weighted = session_flows(ds, req, carry).drop("seconds")
    lineage = expand_rows(weighted, "rows").select(*LINEAGE_COLUMNS)
    target = resolve_output(spark, output, "session_lineage")
    if target is not None:
        return export_flows(lineage, target, partition_by=MONTH)
    return lineage


def _month_flows(spark: SparkSession, location: str, carry: list[str]) -> DataFrame:
    """Weighted lineage of every month (threshold 0, all titles) per ``carry``."""
    return session_flows(Dataset(spark, location), FlowRequest(), ["start_month", *carry])


def _hops(df: DataFrame) -> DataFrame:
    """One row per joined group and hop: ``hop``, ``from_label``, ``to_label``."""
    pairs = F.array(*[
        F.struct(F.lit(h).cast("long").alias("hop"), F.col(STAGES[h]).alias("from_label"),
                 F.col(STAGES[h + 1]).alias("to_label"))
        for h in range(len(STAGES) - 1)
    ])
    return df.select("start_month", "rows", "seconds", F.explode(pairs).alias("_h")).select(
        "start_month", "_h.hop", "_h.from_label", "_h.to_label", "rows", "seconds")


def stage_transition_matrix(spark: SparkSession, location: str) -> DataFrame:
    """Joined rows and minutes moving from each label to each label at every hop,
    per month, with no support rule and no top-N cut."""
    flows = _month_flows(spark, location, list(STAGES))
    return (
        _hops(flows).groupBy("start_month", "hop", "from_label", "to_label")
        .agg(F.sum("rows").alias("rows"), F.sum("seconds").alias("_s"))
        .select("start_month", "hop", "from_label", "to_label", "rows",
                minutes("_s").alias("minutes"))
    )


def relabel_rate_by_stage(spark: SparkSession, location: str) -> DataFrame:
    """Per month and hop, how many joined rows (and minutes) change label."""
    flows = _month_flows(spark, location, list(STAGES))
    changed = F.col("from_label") != F.col("to_label")
    return (
        _hops(flows).groupBy("start_month", "hop")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum(F.when(changed, F.col("rows")).otherwise(0)).alias("changed_rows"),
            F.sum(F.when(changed, F.col("seconds")).otherwise(0)).alias("_cs"),
        )
        .select(
            "start_month", "hop", "rows", "changed_rows",
            (F.col("changed_rows") / F.col("rows")).alias("changed_share"),
            minutes("_cs").alias("changed_minutes"),
        )
    )


def service_share_by_stage(spark: SparkSession, location: str) -> DataFrame:
    """Each label's share of a month's viewing minutes at every stage."""
    flows = _month_flows(spark, location, list(STAGES))
    per_stage = flows.select(
        "start_month", "rows", "seconds",
        F.posexplode(F.array(*[F.col(s) for s in STAGES])).alias("_i", "label"),
    )
    by_label = per_stage.groupBy("start_month", (F.col("_i") + 1).cast("long").alias("stage"),
                                 "label").agg(F.sum("rows").alias("rows"),
                                              F.sum("seconds").alias("_s"))
    month_total = Window.partitionBy("start_month", "stage")
    return by_label.select(
        "start_month", "stage", "label", "rows", minutes("_s").alias("minutes"),
        (F.col("_s").cast("double") / F.sum("_s").over(month_total)).alias("share"),
    )


def phase_breakdown(spark: SparkSession, location: str) -> DataFrame:
    """Per month and phase, joined rows and minutes before the support rule, and
    the value the phase keeps in the report after it."""
    groups = path_groups(Dataset(spark, location), FlowRequest(), MONTH)
    return (
        groups.groupBy("start_month", "assignment_phase")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("seconds").alias("_s"),
            F.sum(F.when(supported(), F.col("value")).otherwise(F.lit(0.0))).alias("kept_value"),
        )
        .select("start_month", "assignment_phase", "rows", minutes("_s").alias("minutes"),
                "kept_value")
    )


def path_support(spark: SparkSession, location: str) -> DataFrame:
    """Every path group of every month with its support and fate under the rule:
    'kept' (over 10 rows), 'exempt' (linear at stage 2) or 'dropped'."""
    groups = path_groups(Dataset(spark, location), FlowRequest(), MONTH)
    status = (
        F.when(F.col("rows") > 10, F.lit("kept"))
        .when(F.col("stage2") == F.lit("Linear TV"), F.lit("exempt"))
        .otherwise(F.lit("dropped"))
    )
    return groups.select("start_month", *PATH_KEY, "rows", "value", status.alias("status"))


def unknown_resolution_rate(spark: SparkSession, location: str) -> DataFrame:
    """Per month, joined rows still 'Unknown' after stage 4, and how stage 5 resolved them.

    A month without such rows has a row of zeros.
    """
    unknown = F.col("stage4") == F.lit(UNKNOWN)
    months = Dataset(spark, location).table("session_raw").select("start_month").distinct()
    flows = months.join(_month_flows(spark, location, ["stage4", "stage5"]), "start_month", "left").withColumns({
        "rows": F.when(unknown, F.col("rows")).otherwise(0),
        "seconds": F.when(unknown, F.col("seconds")).otherwise(0)})
    still = F.col("stage5") == F.lit(UNKNOWN)
    missing = F.col("stage5") == F.lit(MISSING_LABEL)
    resolved = ~still & ~missing

    def rows_if(cond):
        return F.sum(F.when(cond, F.col("rows")).otherwise(0)).cast("long")

    phase = F.col("assignment_phase")
    return flows.groupBy("start_month").agg(
        F.sum("rows").cast("long").alias("rows"),
        rows_if(still).alias("still_unknown"),
        rows_if(missing).alias("missing"),
        rows_if(resolved).alias("resolved"),
        rows_if(resolved & (phase == "phase1")).alias("phase1"),
        rows_if(resolved & (phase == "phase2a")).alias("phase2a"),
        rows_if(resolved & (phase == "phase2b")).alias("phase2b"),
        rows_if(resolved & (phase == "none")).alias("unexplained"),
        minutes(F.sum(F.when(resolved, F.col("seconds")).otherwise(0))).alias("resolved_minutes"),
    )


def top_titles_by_phase(spark: SparkSession, location: str, n: int = 10) -> DataFrame:
    """Per month and phase, the ``n`` titles with the most minutes (raw title).

    The rank filter lets Spark keep only ``n`` titles per group on each task
    before the shuffle, so a month with many titles never gathers in one task.
    """
    flows = _month_flows(spark, location, ["title_id"]).where(F.col("title_id").isNotNull())
    per_title = flows.groupBy("start_month", "assignment_phase", "title_id").agg(
        F.sum("seconds").alias("_s"))
    w = Window.partitionBy("start_month", "assignment_phase").orderBy(
        F.col("_s").desc(), F.col("title_id").asc())
    return (
        per_title.withColumn("rank", F.row_number().over(w).cast("long"))
        .where(F.col("rank") <= n)
        .select("start_month", "assignment_phase", "rank", "title_id",
                minutes("_s").alias("minutes"))
    )


def viewer_path_reach(spark: SparkSession, location: str) -> DataFrame:
    """Exact distinct viewers and sessions behind each kept path of each month.

    Counted in two grouping steps (per path and session, then per path), so
    repeated rows and fanout never raise the counts and no distinct aggregate
    has to hold a whole path in memory. The kept paths come from the same
    weighted lineage, so it is computed once.
    """
    flows = _month_flows(spark, location, [*STAGES, *SESSION_KEY])
    per_session = flows.groupBy("start_month", *PATH_KEY, *SESSION_KEY).agg(
        F.sum("rows").alias("_rows"))
    per_viewer = per_session.groupBy("start_month", *PATH_KEY, "smba_id").agg(
        F.count(F.lit(1)).alias("_sessions"), F.sum("_rows").alias("_rows"))
    reach = per_viewer.groupBy("start_month", *PATH_KEY).agg(
        F.count(F.lit(1)).cast("long").alias("viewers"),
        F.sum("_sessions").cast("long").alias("sessions"),
        F.sum("_rows").alias("rows"),
    )
    return reach.where(supported()).select("start_month", *PATH_KEY, "viewers", "sessions")


def approx_viewer_reach(spark: SparkSession, location: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct viewers behind each kept path of each month.

    A HyperLogLog++ sketch per path (relative standard deviation ``rsd``,
    exact for small counts) is merged map-side, so only sketches are shuffled;
    the support rule is applied to the same aggregate.
    """
    flows = _month_flows(spark, location, [*STAGES, "smba_id"])
    est = flows.groupBy("start_month", *PATH_KEY).agg(
        F.approx_count_distinct("smba_id", rsd).cast("double").alias("viewers_estimate"),
        F.sum("rows").alias("rows"))
    return est.where(supported()).select("start_month", *PATH_KEY, "viewers_estimate")


def phase_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Sessions that competing or repeated decisions put in more than one phase."""
    flows = _month_flows(spark, location, list(SESSION_KEY))
    for k in SESSION_KEY:
        flows = flows.where(F.col(k).isNotNull())
    per_phase = flows.groupBy("start_month", *SESSION_KEY, "assignment_phase").agg(
        F.sum("rows").alias("_r"))
    return (
        per_phase.groupBy("start_month", *SESSION_KEY)
        .agg(F.sort_array(F.collect_list("assignment_phase")).alias("phases"),
             F.sum("_r").cast("long").alias("rows"))
        .where(F.size("phases") > 1)
    )


def decision_key_fanout(spark: SparkSession, location: str) -> DataFrame:
    """How many joined rows each qualifying raw row turns into, per month.

    All raw rows of one session key and month meet the same stage, decision
    and candidate rows, so they share one fanout: the key's joined rows divided
    by its raw rows.
    """
    from stageflow.operators.lineage import eligible_sessions

    ds = Dataset(spark, location)
    req = FlowRequest()
    flows = session_flows(ds, req, ["start_month", *SESSION_KEY])
    joined = flows.groupBy("start_month", *SESSION_KEY).agg(F.sum("rows").alias("_joined"))
    raw = eligible_sessions(ds.table("session_raw"), req).groupBy("start_month", *SESSION_KEY).agg(
        F.count(F.lit(1)).alias("_raw"), F.sum("duration").alias("_s"))
    cond = [raw[c].eqNullSafe(joined[c]) for c in ("start_month", *SESSION_KEY)]
    per_key = raw.join(joined, cond, "inner").select(
        raw["start_month"], (F.col("_joined") / F.col("_raw")).cast("long").alias("fanout"),
        "_raw", "_s")
    return per_key.groupBy("start_month", "fanout").agg(
        F.sum("_raw").cast("long").alias("raw_rows"),
        (F.col("fanout") * F.sum("_raw")).cast("long").alias("joined_rows"),
        minutes(F.sum("_s")).alias("minutes"),
    )


def approx_duration_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Median, 90th and 99th percentile duration per month and final label.

    Joined rows are first counted per distinct duration, so each group's
    window holds at most its number of distinct durations; the quantiles
    then come out exact, well inside the allowed 1% rank error.
    """
    flows = _month_flows(spark, location, ["stage5", "duration"])
    counts = flows.groupBy("start_month", "stage5", "duration").agg(F.sum("rows").alias("_c"))
    grp = Window.partitionBy("start_month", "stage5")
    cum = counts.withColumn(
        "_le", F.sum("_c").over(grp.orderBy("duration").rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("_n", F.sum("_c").over(grp))

    def quantile(q: float):
        return F.min(F.when(F.col("_le") >= F.lit(q) * F.col("_n"), F.col("duration")))

    return cum.groupBy("start_month", "stage5").agg(
        F.first("_n").cast("long").alias("rows"),
        quantile(0.5).cast("long").alias("p50"),
        quantile(0.9).cast("long").alias("p90"),
        quantile(0.99).cast("long").alias("p99"),
    )


def flow_funnel(spark: SparkSession, location: str, top_n: int = TOP_N) -> DataFrame:
    """Per month, where volume goes: raw rows, eligible rows, joined rows, path
    groups, kept paths, their value and the value of the top paths."""
    from stageflow.operators.lineage import eligible_sessions

    ds = Dataset(spark, location)
    req = FlowRequest()
    raw = ds.table("session_raw")
    raw_rows = raw.groupBy("start_month").agg(F.count(F.lit(1)).alias("raw_rows"))
    eligible = eligible_sessions(raw, req).groupBy("start_month").agg(
        F.count(F.lit(1)).alias("eligible_rows"))
    groups = path_groups(ds, req, MONTH)
    kept = keep_paths(groups)
    group_stats = groups.groupBy("start_month").agg(
        F.sum("rows").alias("joined_rows"), F.count(F.lit(1)).alias("groups"))
    kept_stats = kept.groupBy("start_month").agg(
        F.count(F.lit(1)).alias("paths"), F.sum("value").alias("value_sum"))
    top_stats = top_paths(kept, top_n, MONTH).groupBy("start_month").agg(
        F.sum("value").alias("top_value"))
    out = (
        raw_rows.join(eligible, "start_month", "left")
        .join(group_stats, "start_month", "left")
        .join(kept_stats, "start_month", "left")
        .join(top_stats, "start_month", "left")
    )
    zero = F.lit(0)
    return out.select(
        "start_month",
        F.col("raw_rows").cast("long"),
        F.coalesce("eligible_rows", zero).cast("long").alias("eligible_rows"),
        F.coalesce("joined_rows", zero).cast("long").alias("joined_rows"),
        F.coalesce("groups", zero).cast("long").alias("groups"),
        F.coalesce("paths", zero).cast("long").alias("paths"),
        F.coalesce("value_sum", F.lit(0.0)).cast("double").alias("value_sum"),
        F.coalesce("top_value", F.lit(0.0)).cast("double").alias("top_value"),
    )


def path_month_over_month(spark: SparkSession, location: str) -> DataFrame:
    """Each kept path's value against the calendar month before.

    One row per path and report month where the path is kept in that month
    or the month before; ``prev_value`` is null when the raw table has no
    rows in the month before.
    """
    ds = Dataset(spark, location)
    kept = keep_paths(path_groups(ds, FlowRequest(), MONTH)).select(
        "start_month", *PATH_KEY, "value")
    months = ds.table("session_raw").select("start_month").distinct()
    prev = kept.select(F.add_months("start_month", 1).alias("start_month"), *PATH_KEY,
                       F.col("value").alias("_prev"))
    both = kept.join(prev, on=["start_month", *PATH_KEY], how="full")
    have_prev = months.select(F.add_months("start_month", 1).alias("start_month"),
                              F.lit(True).alias("_has_prev"))
    return (
        both.join(months.select("start_month"), "start_month", "inner")
        .join(have_prev, "start_month", "left")
        .select(
            "start_month", *PATH_KEY,
            F.coalesce("value", F.lit(0.0)).alias("value"),
            F.when(F.col("_has_prev"), F.coalesce("_prev", F.lit(0.0))).alias("prev_value"),
        )
        .withColumn("change", F.col("value") - F.col("prev_value"))
    )


def label_net_flow(spark: SparkSession, location: str) -> DataFrame:
    """Per month, hop and label: minutes the hop moves into the label from other
    labels, minutes it moves away to other labels, and the net gain.

    Unchanged labels move nothing. Across all labels of a hop, gains and losses
    cancel, so a label's net shows who wins volume at that stage.
    """
    flows = _month_flows(spark, location, list(STAGES))
    moved = _hops(flows).where(F.col("from_label") != F.col("to_label"))
    out = moved.select("start_month", "hop", F.col("from_label").alias("label"),
                       F.lit(0).cast("long").alias("_in"), F.col("seconds").alias("_out"))
    into = moved.select("start_month", "hop", F.col("to_label").alias("label"),
                        F.col("seconds").alias("_in"), F.lit(0).cast("long").alias("_out"))
    return (
        out.unionByName(into).groupBy("start_month", "hop", "label")
        .agg(F.sum("_in").alias("_i"), F.sum("_out").alias("_o"))
        .select("start_month", "hop", "label", minutes("_i").alias("minutes_in"),
                minutes("_o").alias("minutes_out"),
                minutes(F.col("_i") - F.col("_o")).alias("net_minutes"))
    )
