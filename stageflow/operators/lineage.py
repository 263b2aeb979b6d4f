"""Tracing sessions through the five stages and explaining their final label.

The flow report joins every eligible raw session to the stage 3, 4 and 5
snapshots on the session key, then joins the stage 5 row to the phase 1 and
phase 2 decisions and to the candidate evidence on the decision key. Nothing
is deduplicated: a repeated right-hand row multiplies the session, so the
report counts *joined rows*, not sessions.

Rather than materialising those products, every right-hand side is first
collapsed to one row per key and value with a multiplicity, and the joined
row count travels as a ``weight``. The results are identical to the plain
left joins, but copied rows cost a counter instead of a cross product, and a
viewer with a huge number of sessions is collapsed per decision key before
the decision joins are shuffled.

Columns produced along the way:

* ``stage1``..``stage5`` - the labels of the report;
* ``s5_service``, ``s5_title``, ``s5_season`` - the stage 5 row's own values,
  which form the decision key together with ``smba_id`` and ``start_month``;
* ``weight`` - how many joined rows the traced row stands for;
* ``seconds`` - ``weight * duration``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageflow.functions.constants import NO_PHASE
from stageflow.functions.filters import (
    check_confidence,
    confident,
    for_title,
    in_month,
    longer_than,
    parse_month,
    timestamp_ntz,
)
from stageflow.functions.labels import linear_stage_label, stage_label
from stageflow.sources.dataset import Dataset

SESSION_KEY = ("smba_id", "content_id", "start_time")
STAGE_TABLES = (
    ("session_processed", "s3"),
    ("session_apv_assign", "s4"),
    ("session_unknown_assign", "s5"),
)


@dataclass(frozen=True)
class FlowRequest:
    """What one flow report covers.

    month           one report month, a tuple of months, or None for every month
    title_id        one title, or '' for all titles (null titles included)
    min_confidence  score threshold in [0, 1]; 0 disables it
    per_title       report every title separately (tables cut per title)
    loaded_by       only raw rows loaded at or before this time
    viewer_fraction share of viewers kept (a hash sample, same in every table)
    sample_seed     seed of the viewer sample
    """

    month: dt.date | tuple[dt.date, ...] | None = None
    title_id: str = ""
    min_confidence: float = 0.0
    per_title: bool = False
    loaded_by: dt.datetime | None = None
    viewer_fraction: float = 1.0
    sample_seed: int = 0

    @classmethod
    def of(cls, month: str | dt.date | None, title_id: str = "",
           min_confidence: float = 0.0, **kw) -> FlowRequest:
        """A validated request: the month must be a first of month, the
        threshold between 0 and 1."""
        return cls(
            month=None if month is None else parse_month(month),
            title_id=title_id or "",
            min_confidence=check_confidence(min_confidence),
            **kw,
        )

    def with_(self, **kw) -> FlowRequest:
        return replace(self, **kw)

    @property
    def scope(self) -> list[str]:
        """Columns every table is cut on before joining; they join too."""
        if self.per_title or self.title_id:
            return ["start_month", "title_id"]
        return ["start_month"]

    def cut(self, with_title: bool = True) -> Column:
        """Month (and title) predicate applied to each input table on its own columns."""
        pred = in_month(self.month)
        if with_title and self.title_id:
            pred = pred & for_title(self.title_id)
        if with_title and self.per_title:
            pred = pred & F.col("title_id").isNotNull()
        if self.viewer_fraction < 1.0:
            pred = pred & viewer_sample(self.viewer_fraction, self.sample_seed)
        return pred


def viewer_sample(fraction: float, seed: int = 0, column: str = "smba_id") -> Column:
    """A Bernoulli sample of viewers by hash: a viewer is in or out in every table,
    so a sampled viewer's sessions still meet their own stage and decision rows."""
    bits = F.xxhash64(F.col(column), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
    unit = bits.cast("double") / F.lit(float(1 << 53))
    return unit < F.lit(float(fraction))


def eligible_sessions(raw: DataFrame, req: FlowRequest, confidence: bool = True,
                      keep: Sequence[str] = ()) -> DataFrame:
    """Raw sessions that enter the report, with their stage 1 and 2 labels.

    Keeps rows of the requested month and title that are longer than 30
    seconds and pass the confidence test; projects only what the joins need,
    and the columns named in ``keep``.
    """
    df = raw.where(req.cut() & longer_than())
    if confidence:
        df = df.where(confident(req.min_confidence))
    if req.loaded_by is not None:
        df = df.where(F.col("loaded_at") <= timestamp_ntz(req.loaded_by))
    return df.select(
        *SESSION_KEY,
        "start_month",
        "title_id",
        "duration",
        linear_stage_label("old_service", "old_content_type").alias("stage1"),
        linear_stage_label("service", "content_type").alias("stage2"),
        "app_probability_score",
        "content_type",
        *keep,
    )


def snapshot_counts(ds: Dataset, table: str, prefix: str, req: FlowRequest) -> DataFrame:
    """One stage snapshot cut to the request, collapsed to key, service and count.

    Rows with a null key part can never match and are dropped before the
    shuffle; exact copies become one row with their multiplicity.
    """
    key = [*SESSION_KEY, *req.scope]
    snap = ds.table(table).where(req.cut())
    for k in SESSION_KEY:
        snap = snap.where(F.col(k).isNotNull())
    extra: list[Column] = []
    if prefix == "s5":
        extra = [F.col("title_id").alias("s5_title"), F.col("season").alias("s5_season")]
    return (
        snap.groupBy(*[F.col(c) for c in key], *extra,
                     F.col("service").alias(f"{prefix}_service"))
        .agg(F.count(F.lit(1)).alias(f"{prefix}_n"))
    )


def trace_stages(sessions: DataFrame, ds: Dataset, req: FlowRequest) -> DataFrame:
    """Left-join sessions to the stage 3, 4 and 5 snapshots on the session key.

    Each snapshot joins the raw row itself, not the previous stage, so a
    session can be missing at stage 3 and present at stage 4. Adds labels
    ``stage3``..``stage5`` and the joined-row ``weight``.
    """
    key = [*SESSION_KEY, *req.scope]
    traced = sessions
    for table, prefix in STAGE_TABLES:
        counts = ds.derived(("snapshot", table, req),
                            lambda t=table, p=prefix: snapshot_counts(ds, t, p, req))
        traced = traced.join(counts, on=key, how="left")
    weight = F.lit(1).cast("long")
    for _, prefix in STAGE_TABLES:
        weight = weight * F.coalesce(F.col(f"{prefix}_n"), F.lit(1).cast("long"))
    return traced.select(
        *sessions.columns,
        "s3_service", "s4_service", "s5_service", "s5_title", "s5_season",
        stage_label("s3_service").alias("stage3"),
        stage_label("s4_service").alias("stage4"),
        stage_label("s5_service").alias("stage5"),
        weight.alias("weight"),
    )


def decision_evidence(ds: Dataset, req: FlowRequest) -> DataFrame:
    """What the decision and candidate tables say, as one row per decision key.

    ``k_*`` is the key; ``n1_tot`` and ``n2_tot`` count its phase 1 and phase 2
    rows. ``services`` holds, for each service named under the key, the rows
    naming it: ``n1`` and ``n2`` decisions and ``n_cand`` candidates, and
    ``has_usage`` when the viewer used that service in that month. The array is
    as long as a viewer's title has competing services, so a final label is
    looked up in place and each table is scanned and joined once.
    """
    cut = req.cut()
    dkey = ["smba_id", "start_month", "title_id", "season"]

    def rows(table: str, *counts: int) -> DataFrame:
        return ds.table(table, optional=False).where(cut).select(
            *dkey, "service", *[F.lit(c).alias(n) for c, n in zip(counts, ("is1", "is2", "isc"))])

    per_service = (
        rows("title_update_specific", 1, 0, 0)
        .unionByName(rows("title_update_generic", 0, 1, 0))
        .unionByName(rows("title_app_dist", 0, 0, 1))
        .groupBy(*dkey, "service")
        .agg(F.sum("is1").alias("n1"), F.sum("is2").alias("n2"), F.sum("isc").alias("n_cand"))
    )
    usage = (
        ds.table("app_dist", optional=False).where(req.cut(with_title=False))
        .where(F.col("service").isNotNull())
        .select("smba_id", "start_month", "service").distinct()
        .withColumn("has_usage", F.lit(True))
    )
    return (
        per_service.join(usage, on=["smba_id", "start_month", "service"], how="left")
        .groupBy(*dkey)
        .agg(F.sum("n1").alias("n1_tot"), F.sum("n2").alias("n2_tot"),
             F.collect_list(F.struct(
                 "service", "n1", "n2", "n_cand",
                 F.coalesce("has_usage", F.lit(False)).alias("has_usage"))).alias("services"))
        .select(F.col("smba_id").alias("k_smba_id"), F.col("start_month").alias("k_start_month"),
                F.col("title_id").alias("k_title"), F.col("season").alias("k_season"),
                "n1_tot", "n2_tot", "services")
    )


def attach_decisions(rows: DataFrame, ds: Dataset, req: FlowRequest) -> DataFrame:
    """Left-join traced rows to the evidence of their stage 5 decision key.

    Adds the columns of :func:`decision_evidence`, all null where the key has
    no row, and ``match``, the entry of ``services`` for the final service.
    """
    evidence = ds.derived(("evidence", req), lambda: decision_evidence(ds, req))
    on_key = (
        (F.col("smba_id") == F.col("k_smba_id"))
        & (F.col("start_month") == F.col("k_start_month"))
        & (F.col("s5_title") == F.col("k_title"))
        & F.col("s5_season").eqNullSafe(F.col("k_season"))
    )
    same_service = F.filter("services", lambda s: s["service"] == F.col("s5_service"))
    return rows.join(evidence, on_key, "left").withColumn("match", F.get(same_service, F.lit(0)))


def _phase_rows(a: Column, n1: Column, c: Column, n2: Column, t: Column,
                usage: Column) -> Column:
    """Joined-row multiplicity of each phase for one traced row.

    a  specific rows naming the final service;  n1  all specific rows of the key
    c  generic rows naming the final service;   n2  all generic rows of the key
    t  candidate rows for the final service;    usage  viewer used that service

    Each specific row (or one null row when there is none) pairs with each
    generic row and each candidate row. A pair is phase 1 when its specific
    row names the final service; otherwise phase 2 when its generic row names
    it and a candidate joined; otherwise 'none'.
    """
    b = F.when(n1 > 0, n1 - a).otherwise(F.lit(1))
    d = F.when(n2 > 0, n2 - c).otherwise(F.lit(1))
    tt = F.when(t > 0, t).otherwise(F.lit(1))
    phase2 = F.when(usage, F.lit("phase2a")).otherwise(F.lit("phase2b"))
    none_rows = b * d * tt + F.when(t > 0, F.lit(0)).otherwise(b * c)
    return F.array(
        F.struct(F.lit("phase1").alias("phase"), (a * (c + d) * tt).alias("mult")),
        F.struct(phase2.alias("phase"), F.when(t > 0, b * c * t).otherwise(F.lit(0)).alias("mult")),
        F.struct(F.lit(NO_PHASE).alias("phase"), none_rows.alias("mult")),
    )


def resolve_phases(traced: DataFrame, ds: Dataset, req: FlowRequest,
                   carry: Sequence[str], collapse: bool = True) -> DataFrame:
    """Attach the evidence phase to traced rows and total them per ``carry``.

    Traced rows are first collapsed per carried columns, stage 5 decision key
    and final service (so a viewer's many sessions become a handful of rows),
    then joined to the evidence of their decision key. Returns ``carry`` plus
    ``assignment_phase``, ``rows`` (joined rows) and ``seconds`` (their summed
    duration); only phases with rows are emitted.

    With ``collapse=False`` rows are joined one by one, which a streaming
    plan needs (it allows a single aggregation, at the end).
    """
    dkey = ["smba_id", "start_month", "s5_title", "s5_season", "s5_service"]
    group_cols = list(dict.fromkeys([*carry, *dkey]))
    if collapse:
        collapsed = traced.groupBy(*group_cols).agg(
            F.sum("weight").alias("_w"),
            F.sum(F.col("weight") * F.col("duration")).alias("_s"),
        )
    else:
        collapsed = traced.select(*group_cols, F.col("weight").alias("_w"),
                                  (F.col("weight") * F.col("duration")).alias("_s"))
    joined = attach_decisions(collapsed, ds, req)

    def count(column: str) -> Column:
        return F.coalesce(F.col(column), F.lit(0).cast("long"))

    phases = _phase_rows(
        count("match.n1"), count("n1_tot"), count("match.n2"), count("n2_tot"),
        count("match.n_cand"), F.coalesce(F.col("match.has_usage"), F.lit(False)),
    )
    return (
        joined.select(*carry, "_w", "_s", F.explode(phases).alias("_p"))
        .where(F.col("_p.mult") > 0)
        .select(
            *carry,
            F.col("_p.phase").alias("assignment_phase"),
            (F.col("_w") * F.col("_p.mult")).alias("rows"),
            (F.col("_s") * F.col("_p.mult")).alias("seconds"),
        )
    )


def session_flows(ds: Dataset, req: FlowRequest, carry: Sequence[str],
                  raw: DataFrame | None = None, confidence: bool = True,
                  collapse: bool = True) -> DataFrame:
    """Eligible sessions traced and phase-resolved, totalled per ``carry``.

    ``carry`` may name any column of the traced rows: the stage labels, the
    session key, ``start_month``, ``title_id``, ``duration`` and so on.
    ``raw`` replaces the dataset's raw table (a stream or an earlier load).
    """
    source = raw if raw is not None else ds.table("session_raw")
    sessions = eligible_sessions(source, req, confidence=confidence)
    traced = trace_stages(sessions, ds, req)
    return resolve_phases(traced, ds, req, carry, collapse=collapse)
