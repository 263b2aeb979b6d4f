"""The flow report: paths, diagram nodes and links, for one request or many.

A *request* is a month, an optional title and a confidence threshold. The
report traces every eligible session through the five stages, explains its
final label by an evidence phase, totals viewing minutes per path of labels
and phase, drops rare paths and ranks the rest. The 30 largest paths become
the nodes and links of a five-layer flow diagram.

Jobs over many requests (every month, every title, every threshold) do not
loop over requests: the month (and title, and threshold level) become part
of the join and grouping keys, so one distributed plan computes them all.
"""

from __future__ import annotations

import datetime as dt
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.functions.constants import CONFIDENCE_STEPS, TOP_N
from stageflow.functions.filters import is_linear
from stageflow.operators.graph import build_links, build_nodes
from stageflow.operators.lineage import FlowRequest, session_flows
from stageflow.operators.paths import PATH_KEY, aggregate_paths, keep_paths, top_paths
from stageflow.sources.dataset import Dataset
from stageflow.sources.schemas import LINKS_SCHEMA, NODES_SCHEMA, PATHS_SCHEMA, STAGES
from stageflow.sources.sinks import (
    AUTO,
    export_flows,
    fresh_location,
    path_exists,
    read_table,
    rename,
    resolve_output,
    write_table,
)

# Month the report opens on when none is given.
DEFAULT_MONTH = "2025-08-01"

PATH_COLUMNS = (*STAGES, "assignment_phase", "value")


def path_groups(ds: Dataset, req: FlowRequest, by: tuple[str, ...] = ()) -> DataFrame:
    """Every path group before the support rule, with ``rows``, ``seconds``, ``value``.

    ``by`` adds grouping columns such as ``start_month`` or ``title_id``; they
    must be part of the request's scope so tables are cut on them first.
    """
    resolved = session_flows(ds, req, carry=[*by, *STAGES])
    return aggregate_paths(resolved, by)


def kept_paths(ds: Dataset, req: FlowRequest, by: tuple[str, ...] = ()) -> DataFrame:
    """Paths that pass the support rule, as ``by`` + labels, phase and value."""
    return keep_paths(path_groups(ds, req, by)).select(*by, *PATH_COLUMNS)


def flow_paths(spark: SparkSession, location: str, month: str | dt.date = DEFAULT_MONTH,
               title_id: str = "", min_confidence: float = 0.0,
               output: str | None = AUTO) -> DataFrame:
    """Viewing minutes per path of service labels and evidence phase for one month.

    Returns ``stage1``..``stage5``, ``assignment_phase`` and ``value`` (rounded
    minutes). The paths are written as a table at ``output`` (by default a
    fresh folder under the shared checkpoint folder) and the written table is
    returned; ``output=None`` returns the plan unwritten.
    """
    req = FlowRequest.of(month, title_id, min_confidence)
    paths = kept_paths(Dataset(spark, location), req)
    target = resolve_output(spark, output, "flow_paths")
    if target is not None:
        return export_flows(paths, target)
    return paths


def flow_count(spark: SparkSession, location: str, month: str | dt.date = DEFAULT_MONTH,
               title_id: str = "", min_confidence: float = 0.0) -> DataFrame:
    """How many paths the request yields before the top-30 cut; one row, 0 when empty."""
    req = FlowRequest.of(month, title_id, min_confidence)
    paths = kept_paths(Dataset(spark, location), req)
    return paths.agg(F.count(F.lit(1)).cast("long").alias("flows"))


def nodes_of(paths: DataFrame, palette: DataFrame | None, top_n: int = TOP_N,
             by: tuple[str, ...] = ()) -> DataFrame:
    """Node table of the ``top_n`` largest of the given kept paths."""
    return build_nodes(top_paths(paths, top_n, by), palette, by)


def links_of(paths: DataFrame, top_n: int = TOP_N, by: tuple[str, ...] = ()) -> DataFrame:
    """Link table of the ``top_n`` largest of the given kept paths."""
    kept = top_paths(paths, top_n, by)
    nodes = build_nodes(kept, None, by)
    return build_links(kept, nodes, by, broadcast_nodes=not by)


def flow_nodes(spark: SparkSession, location: str, month: str | dt.date = DEFAULT_MONTH,
               title_id: str = "", min_confidence: float = 0.0,
               top_n: int = TOP_N) -> DataFrame:
    """Nodes of the flow diagram of one request: totals, positions and colours."""
    req = FlowRequest.of(month, title_id, min_confidence)
    ds = Dataset(spark, location)
    return nodes_of(kept_paths(ds, req), ds.palette(), top_n)


def flow_links(spark: SparkSession, location: str, month: str | dt.date = DEFAULT_MONTH,
               title_id: str = "", min_confidence: float = 0.0,
               top_n: int = TOP_N) -> DataFrame:
    """Links of the flow diagram of one request: four per kept path, classed by phase."""
    req = FlowRequest.of(month, title_id, min_confidence)
    return links_of(kept_paths(Dataset(spark, location), req), top_n)


def request_name(req: FlowRequest) -> str:
    """A folder name that identifies a request."""
    month = req.month.isoformat() if req.month else "all"
    title = f"_title={quote(req.title_id, safe='')}" if req.title_id else ""
    return f"month={month}{title}_conf={req.min_confidence:g}"


def flow_report(spark: SparkSession, location: str, output_dir: str | None = None,
                month: str | dt.date = DEFAULT_MONTH, title_id: str = "",
                min_confidence: float = 0.0, top_n: int = TOP_N) -> DataFrame:
    """One report request as a batch job, written as three tables.

    Writes ``paths``, ``nodes`` and ``links`` under ``output_dir/<request>``
    and returns one row per output with its row count, read back from
    storage. The three are staged together and published by one rename, so
    a failure leaves no partial report. Parameters are validated before any
    data is read. Without ``output_dir`` a fresh folder under the cluster's
    shared checkpoint folder is used.
    """
    req = FlowRequest.of(month, title_id, min_confidence)
    if output_dir is None:
        output_dir = fresh_location(spark, "flow_report")
    ds = Dataset(spark, location)
    final = f"{output_dir.rstrip('/')}/{request_name(req)}"
    if path_exists(spark, final):
        raise FileExistsError(f"report already written: {final}")
    staging = f"{output_dir.rstrip('/')}/_staging-{request_name(req)}-{dt.datetime.now():%Y%m%d%H%M%S%f}"
    write_table(kept_paths(ds, req), f"{staging}/paths")
    paths = read_table(spark, f"{staging}/paths", PATHS_SCHEMA)
    write_table(nodes_of(paths, ds.palette(), top_n), f"{staging}/nodes")
    write_table(links_of(paths, top_n), f"{staging}/links")
    rename(spark, staging, final)
    counts = [
        read_table(spark, f"{final}/{name}", schema)
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
        .select(F.lit(name).alias("output"), "rows")
        for name, schema in (("paths", PATHS_SCHEMA), ("nodes", NODES_SCHEMA),
                             ("links", LINKS_SCHEMA))
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


# ---------------------------------------------------------------- every month

MONTH = ("start_month",)


def flow_paths_all_months(spark: SparkSession, location: str,
                          output: str | None = AUTO) -> DataFrame:
    """The monthly flow report for every month at once (threshold 0, all titles).

    Months never mix: the month is part of every join key. The table is
    written partitioned by ``start_month`` (by default to a fresh shared
    folder) and read back; ``output=None`` returns the plan unwritten.
    """
    paths = kept_paths(Dataset(spark, location), FlowRequest(), MONTH)
    target = resolve_output(spark, output, "flow_paths_all_months")
    if target is not None:
        return export_flows(paths, target, partition_by=MONTH)
    return paths


def flow_nodes_all_months(spark: SparkSession, location: str, top_n: int = TOP_N,
                          output: str | None = AUTO) -> DataFrame:
    """Diagram nodes for every month; ids restart at 0 in each month. Written
    partitioned by ``start_month`` unless ``output=None``."""
    ds = Dataset(spark, location)
    nodes = nodes_of(kept_paths(ds, FlowRequest(), MONTH), ds.palette(), top_n, MONTH)
    target = resolve_output(spark, output, "flow_nodes_all_months")
    if target is not None:
        return export_flows(nodes, target, partition_by=MONTH)
    return nodes


def flow_links_all_months(spark: SparkSession, location: str, top_n: int = TOP_N,
                          output: str | None = AUTO) -> DataFrame:
    """Diagram links for every month; ids refer to that month's node ids. Written
    partitioned by ``start_month`` unless ``output=None``."""
    ds = Dataset(spark, location)
    links = links_of(kept_paths(ds, FlowRequest(), MONTH), top_n, MONTH)
    target = resolve_output(spark, output, "flow_links_all_months")
    if target is not None:
        return export_flows(links, target, partition_by=MONTH)
    return links


def flow_paths_by_title(spark: SparkSession, location: str,
                        output: str | None = AUTO) -> DataFrame:
    """The flow report of every title and month at once.

    Every table is cut to each title on its own ``title_id``; ``app_dist`` is
    cut by month only. Null titles belong to no title's report. Written
    partitioned by ``start_month`` unless ``output=None``.
    """
    by = ("start_month", "title_id")
    paths = kept_paths(Dataset(spark, location), FlowRequest(per_title=True), by)
    target = resolve_output(spark, output, "flow_paths_by_title")
    if target is not None:
        return export_flows(paths, target, partition_by=MONTH)
    return paths


def confidence_level(score: str = "app_probability_score",
                     content_type: str = "content_type"):
    """How many of the thresholds 0.1 .. 1.0 a session passes (10 for linear content).

    A session passes threshold ``CONFIDENCE_STEPS[k]`` exactly when ``k <= level``;
    every session passes threshold 0.
    """
    passed = [F.when(F.col(score) >= F.lit(c), 1).otherwise(0) for c in CONFIDENCE_STEPS[1:]]
    level = passed[0]
    for p in passed[1:]:
        level = level + p
    return F.when(is_linear(content_type), F.lit(len(CONFIDENCE_STEPS) - 1)).otherwise(level)


def flow_paths_confidence_sweep(spark: SparkSession, location: str) -> DataFrame:
    """The flow report of every month at each threshold 0.0, 0.1, ..., 1.0.

    Each session is traced once and tagged with the highest threshold it
    passes; path groups are then totalled per month and level and spread
    to the thresholds at or below that level, all before the support rule.
    """
    from stageflow.operators.lineage import eligible_sessions, resolve_phases, trace_stages

    ds = Dataset(spark, location)
    req = FlowRequest()
    sessions = eligible_sessions(ds.table("session_raw"), req, confidence=False).withColumn(
        "level", confidence_level())
    resolved = resolve_phases(trace_stages(sessions, ds, req), ds, req,
                              carry=["start_month", "level", *STAGES])
    per_level = resolved.groupBy("start_month", "level", *PATH_KEY).agg(
        F.sum("rows").alias("rows"), F.sum("seconds").alias("seconds"))
    steps = F.array(*[F.lit(c) for c in CONFIDENCE_STEPS])
    spread = per_level.select(
        "*", F.posexplode(steps).alias("_k", "min_confidence")
    ).where(F.col("_k") <= F.col("level"))
    groups = aggregate_paths(spread.drop("level", "_k"), ("start_month", "min_confidence"))
    return keep_paths(groups).select("start_month", "min_confidence", *PATH_COLUMNS)


def month_close(month: dt.date) -> dt.datetime:
    """Midnight of the first day of the month after ``month``."""
    year, mon = (month.year + 1, 1) if month.month == 12 else (month.year, month.month + 1)
    return dt.datetime(year, mon, 1)


def flow_paths_as_of(spark: SparkSession, location: str, month: str | dt.date = DEFAULT_MONTH,
                     as_of: dt.datetime | str | None = None, title_id: str = "",
                     min_confidence: float = 0.0) -> DataFrame:
    """The month's flow report as it stood at an earlier load time.

    Only raw sessions loaded at or before ``as_of`` count; the stage, decision
    and evidence tables are read in full. By default ``as_of`` is the close of
    the month (midnight of the next month's first day): the report as it
    could first be published.
    """
    req = FlowRequest.of(month, title_id, min_confidence)
    if as_of is None:
        as_of = month_close(req.month)
    elif isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    ds = Dataset(spark, location)
    ds.require("session_raw", "loaded_at")
    return kept_paths(ds, req.with_(loaded_by=as_of))


def compare_dataset_flows(spark: SparkSession, location_a: str, location_b: str,
                          month: str | dt.date = DEFAULT_MONTH, title_id: str = "",
                          min_confidence: float = 0.0) -> DataFrame:
    """One month's flow paths of two datasets side by side, path by path."""
    req = FlowRequest.of(month, title_id, min_confidence)
    a = kept_paths(Dataset(spark, location_a), req).withColumnRenamed("value", "value_a")
    b = kept_paths(Dataset(spark, location_b), req).withColumnRenamed("value", "value_b")
    # Labels and phase are never null, so a plain equi-join on them is exact.
    joined = a.join(b, on=list(PATH_KEY), how="full")
    return joined.select(
        *PATH_KEY,
        F.coalesce("value_a", F.lit(0.0)).alias("value_a"),
        F.coalesce("value_b", F.lit(0.0)).alias("value_b"),
    ).withColumn("diff", F.col("value_b") - F.col("value_a"))


def approx_flow_paths_sampled(spark: SparkSession, location: str,
                              month: str | dt.date = DEFAULT_MONTH, title_id: str = "",
                              min_confidence: float = 0.0, fraction: float = 0.1,
                              seed: int = 0) -> DataFrame:
    """A quick preview of one month's flow paths from a sample of viewers.

    Every table is cut to the same hash sample of viewers (about ``fraction``
    of them), so each sampled session keeps all its stage, decision and
    evidence rows; rows and minutes are then scaled up by ``1 / fraction`` and
    the support rule applied to the scaled rows. ``sampled_rows`` is the
    joined-row count actually seen. With ``fraction`` 1 this is the report.
    """
    if not 0.0 < fraction <= 1.0:
        raise ValueError(f"fraction must lie in (0, 1]: {fraction!r}")
    req = FlowRequest.of(month, title_id, min_confidence, viewer_fraction=fraction,
                         sample_seed=seed)
    groups = path_groups(Dataset(spark, location), req)
    scale = F.lit(1.0 / fraction)
    scaled = groups.select(
        *PATH_KEY,
        (F.col("rows") * scale).alias("rows"),
        F.round(F.col("seconds") * scale / F.lit(60.0), 0).alias("value"),
        F.col("rows").cast("long").alias("sampled_rows"),
    )
    return keep_paths(scaled).select(*PATH_KEY, "value", "sampled_rows",
                                     F.lit(float(fraction)).alias("fraction"))


def flow_paths_weekly(spark: SparkSession, location: str) -> DataFrame:
    """The every-month flow report split by the week (Monday) a session started in.

    Tables are cut per month as in the monthly report; sessions are then
    grouped by their start week inside the month, and the support rule applies
    to each month, week and path. Shows attribution changes within a month.
    """
    from stageflow.operators.lineage import eligible_sessions, resolve_phases, trace_stages

    ds, req = Dataset(spark, location), FlowRequest()
    sessions = eligible_sessions(ds.table("session_raw"), req).withColumn(
        "week", F.date_trunc("week", F.col("start_time")).cast("date"))
    resolved = resolve_phases(trace_stages(sessions, ds, req), ds, req,
                              ["start_month", "week", *STAGES])
    groups = aggregate_paths(resolved, ("start_month", "week"))
    return keep_paths(groups).select("start_month", "week", *PATH_COLUMNS)
