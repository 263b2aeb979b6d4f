"""The flow diagram: nodes and links built from the kept top paths.

Both tables are derived from at most ``top_n`` paths per group, so the
windows here run over a bounded number of rows (five nodes and four links
per path); they are never applied to sessions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stageflow.functions.constants import (
    DEFAULT_NODE_COLOR,
    LINK_COLORS,
    NO_PHASE,
    PHASES,
    UNKNOWN,
)
from stageflow.functions.labels import node_key, node_x, node_y
from stageflow.operators.joins import broadcast_if_small
from stageflow.operators.paths import PATH_KEY
from stageflow.sources.schemas import STAGES

N_STAGES = len(STAGES)
# Upper bound on palette rows that is still joined by broadcast.
PALETTE_BROADCAST_ROWS = 100_000


def unpivot_stages(paths: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per path and stage: ``stage_index`` (0-based), ``label`` and ``value``."""
    return paths.select(
        *by,
        F.posexplode(F.array(*[F.col(s) for s in STAGES])).alias("stage_index", "label"),
        "value",
    ).withColumn("stage_index", F.col("stage_index").cast("long"))


def with_color(nodes: DataFrame, palette: DataFrame | None,
               default: str = DEFAULT_NODE_COLOR) -> DataFrame:
    """Exact-label colour lookup in the palette, falling back to ``default``."""
    if palette is None:
        return nodes.withColumn("color", F.lit(default))
    pal = palette.select(F.col("label").alias("_pal_label"), F.col("color").alias("_pal_color"))
    pal = broadcast_if_small(pal, PALETTE_BROADCAST_ROWS)
    return (
        nodes.join(pal, nodes["label"] == pal["_pal_label"], "left")
        .withColumn("color", F.coalesce(F.col("_pal_color"), F.lit(default)))
        .drop("_pal_label", "_pal_color")
    )


def build_nodes(kept: DataFrame, palette: DataFrame | None = None,
                by: Sequence[str] = ()) -> DataFrame:
    """Node table of the kept paths (per ``by`` group).

    One node per stage and label; ``total`` sums the values of the kept paths
    through it; ``position`` ranks nodes in a stage by total descending, ties
    by label; ``node_id`` numbers nodes by stage then position.
    """
    totals = (
        unpivot_stages(kept, by)
        .groupBy(*by, "stage_index", "label")
        .agg(F.sum("value").alias("total"))
    )
    in_stage = Window.partitionBy(*by, "stage_index")
    ranked = totals.withColumn(
        "position",
        (F.row_number().over(in_stage.orderBy(F.col("total").desc(), F.col("label").asc())) - 1)
        .cast("long"),
    ).withColumn("n_nodes", F.count(F.lit(1)).over(in_stage).cast("long"))
    numbered = ranked.withColumn(
        "node_id",
        (F.row_number().over(Window.partitionBy(*by).orderBy("stage_index", "position")) - 1)
        .cast("long"),
    )
    placed = numbered.select(
        *by,
        "node_id",
        node_key("stage_index", "label").alias("node_key"),
        "stage_index",
        "label",
        F.col("total").cast("double").alias("total"),
        "position",
        "n_nodes",
        node_x("stage_index", N_STAGES).alias("x"),
        node_y("position", "n_nodes").alias("y"),
    )
    return with_color(placed, palette).select(*by, *[c for c in NODE_COLUMNS])


NODE_COLUMNS = ("node_id", "node_key", "stage_index", "label", "total", "position",
                "n_nodes", "x", "y", "color")
LINK_COLUMNS = ("link_id", "hop", "path_order", "source", "target", "source_label",
                "target_label", "assignment_phase", "value", "link_class", "color")


def order_by_phase(kept: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Adds ``path_order``: phase1, phase2a, phase2b, none, then value descending,
    then the tie order of the top-N cut; and ``n_paths`` per group."""
    phase_rank = F.coalesce(
        F.array_position(F.array(*[F.lit(p) for p in PHASES]), F.col("assignment_phase")),
        F.lit(len(PHASES) + 1),
    )
    order = [phase_rank.asc(), F.col("value").desc(), *[F.col(c).asc() for c in PATH_KEY]]
    w = Window.partitionBy(*by)
    return kept.withColumn(
        "path_order", (F.row_number().over(w.orderBy(*order)) - 1).cast("long")
    ).withColumn("n_paths", F.count(F.lit(1)).over(w).cast("long"))


def expand_links(ordered: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Four links per path, one per adjacent stage pair; parallel links are kept."""
    pairs = F.array(*[
        F.struct(F.col(STAGES[h]).alias("source_label"), F.col(STAGES[h + 1]).alias("target_label"))
        for h in range(N_STAGES - 1)
    ])
    return ordered.select(
        *by, "path_order", "n_paths", "assignment_phase", "value",
        F.posexplode(pairs).alias("hop", "_pair"),
    ).select(
        *by,
        F.col("hop").cast("long").alias("hop"),
        "path_order",
        "n_paths",
        F.col("_pair.source_label").alias("source_label"),
        F.col("_pair.target_label").alias("target_label"),
        "assignment_phase",
        "value",
    )


def classify_links(links: DataFrame, unresolved: str = UNKNOWN) -> DataFrame:
    """Last-hop links leaving the unresolved label take their phase as class."""
    last_hop = N_STAGES - 2
    cls = F.when(
        (F.col("hop") == F.lit(last_hop))
        & (F.col("source_label") == F.lit(unresolved))
        & (F.col("assignment_phase") != F.lit(NO_PHASE))
        & F.col("assignment_phase").isin(*PHASES),
        F.col("assignment_phase"),
    ).otherwise(F.lit("default"))
    color_map = F.create_map(*[x for k, v in LINK_COLORS.items() for x in (F.lit(k), F.lit(v))])
    return links.withColumn("link_class", cls).withColumn("color", color_map[F.col("link_class")])


def build_links(kept: DataFrame, nodes: DataFrame, by: Sequence[str] = (),
                broadcast_nodes: bool = True) -> DataFrame:
    """Link table: ``link_id = hop * n_paths + path_order``; ends resolved to node ids.

    ``nodes`` has at most five rows per kept path, so with a single request it
    is broadcast; per-group node tables are left to the adaptive planner.
    """
    links = expand_links(order_by_phase(kept, by), by).withColumn(
        "link_id", F.col("hop") * F.col("n_paths") + F.col("path_order")
    )
    ends = nodes.select(*by, "stage_index", "label", "node_id")
    if broadcast_nodes:
        ends = F.broadcast(ends)
    src = ends.withColumnRenamed("node_id", "source").withColumnRenamed("label", "source_label")
    tgt = ends.withColumnRenamed("node_id", "target").withColumnRenamed("label", "target_label")
    resolved = (
        links.join(src.withColumnRenamed("stage_index", "hop"), on=[*by, "hop", "source_label"])
        .join(tgt.withColumn("hop", F.col("stage_index") - 1).drop("stage_index"),
              on=[*by, "hop", "target_label"])
    )
    return classify_links(resolved).select(*by, *LINK_COLUMNS)
