"""Each step of the flow report as a job of its own, for inspection and testing.

The flow report is one plan, but a data team debugging a figure wants to see
the intermediate tables: what the scans read, what each filter keeps, how the
joins label sessions, how paths are ranked and how the diagram is laid out.
Every function here runs one step on the whole tables of a dataset for the
default request (month 2025-08-01, all titles, confidence 0) and returns a
small, checkable table. They reuse the operators the report itself runs.

Steps that work on joined rows return them counted (``rows``) rather than
repeated, so they stay small whatever the duplication in the inputs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stageflow.functions.filters import confident, for_title, in_month, longer_than, parse_month
from stageflow.functions.labels import linear_stage_label, minutes, node_key, rounded_minutes
from stageflow.operators.graph import (
    build_links,
    build_nodes,
    expand_links,
    order_by_phase,
    unpivot_stages,
)
from stageflow.operators.lineage import (
    SESSION_KEY,
    STAGE_TABLES,
    FlowRequest,
    attach_decisions,
    eligible_sessions,
    resolve_phases,
    trace_stages,
)
from stageflow.operators.paths import (
    PATH_KEY,
    aggregate_paths,
    keep_paths,
    path_order_columns,
    top_paths,
)
from stageflow.plans.flows import DEFAULT_MONTH, TOP_N, kept_paths
from stageflow.sources.dataset import Dataset
from stageflow.sources.schemas import STAGES
from stageflow.sources.sinks import AUTO, export_flows as write_and_read, resolve_output

# Threshold used by the confidence filter step, so the step shows the rule at work.
STEP_CONFIDENCE = 0.5


def _req() -> FlowRequest:
    return FlowRequest.of(DEFAULT_MONTH)


# ------------------------------------------------------------------ scans

def scan_raw_sessions(spark: SparkSession, location: str) -> DataFrame:
    """The raw sessions of the request's month and title, with the columns the report reads."""
    req = _req()
    return Dataset(spark, location).table("session_raw", optional=False).where(req.cut())


def scan_stage_snapshots(spark: SparkSession, location: str) -> DataFrame:
    """Stages 3, 4 and 5 cut to the request, as one table named by ``stage_table``."""
    ds, req = Dataset(spark, location), _req()
    parts = [
        ds.table(t).where(req.cut()).select(
            F.lit(t).alias("stage_table"), *SESSION_KEY, "title_id",
            (F.col("season") if t == "session_unknown_assign" else F.lit(None).cast("long"))
            .alias("season"), "start_month", "service")
        for t, _ in STAGE_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def scan_decisions(spark: SparkSession, location: str) -> DataFrame:
    """Phase 1 and phase 2 decisions cut to the request, named by ``decision_table``."""
    ds, req = Dataset(spark, location), _req()
    return reduce(DataFrame.unionByName, [
        ds.table(t).where(req.cut()).select(F.lit(t).alias("decision_table"), "smba_id",
                                             "start_month", "title_id", "season", "service")
        for t in ("title_update_specific", "title_update_generic")
    ])


def scan_evidence(spark: SparkSession, location: str) -> DataFrame:
    """Candidate rows (month and title cut) and usage rows (month cut only), as one table."""
    ds, req = Dataset(spark, location), _req()
    cands = ds.table("title_app_dist", optional=False).where(req.cut()).select(
        F.lit("title_app_dist").alias("evidence_table"), "smba_id", "start_month", "title_id",
        "season", "service")
    usage = ds.table("app_dist", optional=False).where(req.cut(with_title=False)).select(
        F.lit("app_dist").alias("evidence_table"), "smba_id", "start_month",
        F.lit(None).cast("string").alias("title_id"), F.lit(None).cast("long").alias("season"),
        "service")
    return cands.unionByName(usage)


def export_flows(spark: SparkSession, location: str, output: str | None = AUTO) -> DataFrame:
    """The request's paths written as a table and read back from storage."""
    paths = kept_paths(Dataset(spark, location), _req())
    target = resolve_output(spark, output, "flow_paths")
    return write_and_read(paths, target) if target is not None else paths


# ---------------------------------------------------------------- filters

def filter_month(spark: SparkSession, location: str) -> DataFrame:
    """Raw sessions filed under the request month."""
    raw = Dataset(spark, location).table("session_raw", optional=False)
    return raw.where(in_month(parse_month(DEFAULT_MONTH)))


def filter_title(spark: SparkSession, location: str, title_id: str | None = None) -> DataFrame:
    """Raw sessions of one title; the empty title keeps every row, null titles included.

    By default the title with the most raw sessions is kept, the smallest id if several.
    """
    raw = Dataset(spark, location).table("session_raw", optional=False)
    if title_id is None:
        largest = (raw.where(F.col("title_id").isNotNull()).groupBy("title_id").count()
                   .orderBy(F.desc("count"), "title_id").first())
        title_id = largest["title_id"] if largest else ""
    return raw.where(for_title(title_id))


def filter_duration(spark: SparkSession, location: str) -> DataFrame:
    """Raw sessions strictly longer than 30 seconds."""
    return Dataset(spark, location).table("session_raw", optional=False).where(longer_than())


def filter_confidence(spark: SparkSession, location: str,
                      min_confidence: float = STEP_CONFIDENCE) -> DataFrame:
    """Raw sessions passing the confidence test: score at or above the threshold,
    or linear content (a zero threshold keeps every row)."""
    raw = Dataset(spark, location).table("session_raw", optional=False)
    return raw.where(confident(min_confidence))


# ----------------------------------------------------------------- labels

def label_linear_stage(spark: SparkSession, location: str) -> DataFrame:
    """Stage 1 and 2 labels of the request's raw sessions."""
    raw = scan_raw_sessions(spark, location)
    return raw.select(*SESSION_KEY, "start_month",
                      linear_stage_label("old_service", "old_content_type").alias("stage1"),
                      linear_stage_label("service", "content_type").alias("stage2"))


def _traced(spark: SparkSession, location: str) -> tuple[Dataset, FlowRequest, DataFrame]:
    ds, req = Dataset(spark, location), _req()
    return ds, req, trace_stages(eligible_sessions(ds.table("session_raw"), req), ds, req)


def trace_stages_step(spark: SparkSession, location: str) -> DataFrame:
    """Eligible sessions joined to stages 3-5: labels and the stage 5 decision key,
    with the joined rows they stand for."""
    _, _, traced = _traced(spark, location)
    return traced.groupBy(*SESSION_KEY, "start_month", "stage3", "stage4", "stage5",
                          "s5_title", "s5_season").agg(F.sum("weight").alias("rows"))


def label_missing_stage(spark: SparkSession, location: str) -> DataFrame:
    """Stage 3-5 labels of the eligible sessions ('NULL' for a missing row or
    service), with the joined rows they stand for."""
    _, _, traced = _traced(spark, location)
    return traced.groupBy(*SESSION_KEY, "start_month", "stage3", "stage4", "stage5").agg(
        F.sum("weight").alias("rows"))


def classify_phase(spark: SparkSession, location: str) -> DataFrame:
    """Joined rows per session and evidence phase."""
    ds, req, traced = _traced(spark, location)
    resolved = resolve_phases(traced, ds, req, [*SESSION_KEY, "start_month"])
    return resolved.groupBy(*SESSION_KEY, "start_month", "assignment_phase").agg(
        F.sum("rows").alias("rows"))


def _decision_step(spark: SparkSession, location: str, count: str, name: str) -> DataFrame:
    """Joined rows per final label and each service that one kind of decision names."""
    ds, req, traced = _traced(spark, location)
    named = F.filter("services", lambda s: s[count] > 0)
    return (
        attach_decisions(traced, ds, req)
        .select("start_month", "stage5", "weight", F.explode_outer(named).alias("decision"))
        .groupBy("start_month", "stage5", F.col("decision.service").alias(name))
        .agg(F.sum(F.col("weight") * F.coalesce(F.col("decision")[count], F.lit(1))).alias("rows"))
    )


def join_specific_decision(spark: SparkSession, location: str) -> DataFrame:
    """Stage 5 rows joined to phase 1 decisions on the decision key (season null-safe)."""
    return _decision_step(spark, location, "n1", "specific_service")


def join_generic_decision(spark: SparkSession, location: str) -> DataFrame:
    """Stage 5 rows joined to phase 2 decisions on the decision key (season null-safe)."""
    return _decision_step(spark, location, "n2", "generic_service")


def join_candidate_evidence(spark: SparkSession, location: str) -> DataFrame:
    """Stage 5 rows joined to candidates on the decision key and the final service,
    with the candidate's usage flag: joined rows per final label and flag."""
    ds, req, traced = _traced(spark, location)
    found = F.col("match.n_cand") > 0
    flag = F.when(found, F.when(F.col("match.has_usage"), F.lit("phase2a")).otherwise(F.lit("phase2b")))
    return attach_decisions(traced, ds, req).groupBy(
        "start_month", "stage5", flag.alias("phase2_type")).agg(
        F.sum(F.col("weight") * F.when(found, F.col("match.n_cand")).otherwise(1)).alias("rows"))


# ------------------------------------------------------------ aggregation

def _groups(spark: SparkSession, location: str) -> DataFrame:
    ds, req, traced = _traced(spark, location)
    return aggregate_paths(resolve_phases(traced, ds, req, list(STAGES)))


def aggregate_paths_step(spark: SparkSession, location: str) -> DataFrame:
    """Every path group of the request before the support rule: rows and value."""
    return _groups(spark, location).select(*PATH_KEY, "rows", "value")


def prune_rare_paths(spark: SparkSession, location: str) -> DataFrame:
    """Path groups that pass the support rule (over 10 rows, or linear at stage 2)."""
    return keep_paths(_groups(spark, location)).select(*PATH_KEY, "value")


def rounded_minutes_step(spark: SparkSession, location: str) -> DataFrame:
    """Every path group's summed minutes, unrounded and rounded once."""
    groups = _groups(spark, location)
    return groups.select(*PATH_KEY, minutes("seconds").alias("minutes"),
                         rounded_minutes("seconds").alias("value"))


def count_flows(spark: SparkSession, location: str) -> DataFrame:
    """How many paths the request keeps; one row."""
    return kept_paths(Dataset(spark, location), _req()).agg(
        F.count(F.lit(1)).cast("long").alias("flows"))


# ---------------------------------------------------------- ranking, top-N

def sort_paths(spark: SparkSession, location: str) -> DataFrame:
    """Kept paths with their rank: value descending, ties by labels and phase."""
    paths = kept_paths(Dataset(spark, location), _req())
    return paths.withColumn("rank", F.row_number().over(
        Window.orderBy(*path_order_columns())).cast("long"))


def _top(spark: SparkSession, location: str) -> DataFrame:
    return top_paths(kept_paths(Dataset(spark, location), _req()), TOP_N)


def top_paths_step(spark: SparkSession, location: str) -> DataFrame:
    """The 30 largest kept paths with their 0-based rank in the cut."""
    return _top(spark, location)


def order_by_phase_step(spark: SparkSession, location: str) -> DataFrame:
    """The top paths in diagram order: phase1, phase2a, phase2b, none, then value."""
    return order_by_phase(_top(spark, location)).drop("n_paths", "cut_rank")


# ------------------------------------------------------------------ diagram

def unpivot_stages_step(spark: SparkSession, location: str) -> DataFrame:
    """One row per top path and stage: the path's cut rank, stage index, label, value."""
    return unpivot_stages(_top(spark, location), ["cut_rank"])


def node_totals(spark: SparkSession, location: str) -> DataFrame:
    """Value of the top paths through each stage and label."""
    return unpivot_stages(_top(spark, location)).groupBy("stage_index", "label").agg(
        F.sum("value").alias("total"))


def _nodes(spark: SparkSession, location: str) -> DataFrame:
    ds = Dataset(spark, location)
    return build_nodes(top_paths(kept_paths(ds, _req()), TOP_N), ds.palette())


def rank_nodes(spark: SparkSession, location: str) -> DataFrame:
    """Each node's position in its stage: total descending, ties by label."""
    return _nodes(spark, location).select("stage_index", "label", "total", "position")


def count_stage_nodes(spark: SparkSession, location: str) -> DataFrame:
    """Number of nodes in each stage."""
    return _nodes(spark, location).select("stage_index", "n_nodes").distinct()


def number_nodes(spark: SparkSession, location: str) -> DataFrame:
    """Gap-free node ids, by stage and then position."""
    return _nodes(spark, location).select("node_id", "stage_index", "label")


def node_keys(spark: SparkSession, location: str) -> DataFrame:
    """Stage-qualified node identities such as ``stage4_Unknown``."""
    totals = node_totals(spark, location)
    return totals.select("stage_index", "label", node_key("stage_index", "label").alias("node_key"))


def node_coordinates(spark: SparkSession, location: str) -> DataFrame:
    """Each node's x (from its stage) and y (from its position)."""
    return _nodes(spark, location).select("node_id", "x", "y")


def lookup_node_color(spark: SparkSession, location: str) -> DataFrame:
    """Each node's palette colour, or the default grey."""
    return _nodes(spark, location).select("node_id", "label", "color")


def expand_links_step(spark: SparkSession, location: str) -> DataFrame:
    """Four links per top path, one per adjacent stage pair, before node ids."""
    return expand_links(order_by_phase(_top(spark, location))).drop("n_paths")


def _links(spark: SparkSession, location: str) -> DataFrame:
    top = _top(spark, location)
    return build_links(top, build_nodes(top, None))


def resolve_link_endpoints(spark: SparkSession, location: str) -> DataFrame:
    """Each link's source and target node ids."""
    return _links(spark, location).select("link_id", "hop", "source_label", "target_label",
                                          "source", "target")


def classify_links(spark: SparkSession, location: str) -> DataFrame:
    """Each link's class and colour: its phase on the last hop out of 'Unknown'."""
    return _links(spark, location).select("link_id", "hop", "source_label", "assignment_phase",
                                          "link_class", "color")

