"""Checks of the flow diagram tables: balance of flows and unstyled labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.functions.constants import TOP_N
from stageflow.operators.graph import N_STAGES
from stageflow.plans.flows import (
    DEFAULT_MONTH,
    flow_links,
    flow_nodes,
    flow_nodes_all_months,
)
from stageflow.sources.dataset import Dataset


def node_flow_balance(spark: SparkSession, location: str,
                      month: str | dt.date = DEFAULT_MONTH, title_id: str = "",
                      min_confidence: float = 0.0, top_n: int = TOP_N) -> DataFrame:
    """For each node of one request's diagram: inflow and outflow against its total."""
    nodes = flow_nodes(spark, location, month, title_id, min_confidence, top_n)
    links = flow_links(spark, location, month, title_id, min_confidence, top_n)
    inflow = links.groupBy(F.col("target").alias("node_id")).agg(F.sum("value").alias("inflow"))
    outflow = links.groupBy(F.col("source").alias("node_id")).agg(F.sum("value").alias("outflow"))
    out = (
        nodes.select("node_id", "stage_index", "label", "total")
        .join(inflow, "node_id", "left")
        .join(outflow, "node_id", "left")
        .select("node_id", "stage_index", "label", "total",
                F.coalesce("inflow", F.lit(0.0)).alias("inflow"),
                F.coalesce("outflow", F.lit(0.0)).alias("outflow"))
    )
    balanced = (
        ((F.col("stage_index") == 0) | (F.col("inflow") == F.col("total")))
        & ((F.col("stage_index") == N_STAGES - 1) | (F.col("outflow") == F.col("total")))
    )
    return out.withColumn("balanced", balanced)


def unstyled_labels(spark: SparkSession, location: str, top_n: int = TOP_N) -> DataFrame:
    """Diagram labels without an exact palette entry, over every month's nodes."""
    nodes = flow_nodes_all_months(spark, location, top_n)
    palette = Dataset(spark, location).palette().select(F.col("label"))
    missing = nodes.join(palette, on="label", how="left_anti")
    return missing.groupBy("label").agg(
        F.countDistinct("start_month").cast("long").alias("months"),
        F.count(F.lit(1)).cast("long").alias("nodes"),
    )
