"""Path groups: totals per five labels and phase, the support rule and ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stageflow.functions.constants import LINEAR_TV, MIN_PATH_ROWS
from stageflow.functions.labels import rounded_minutes
from stageflow.sources.schemas import STAGES

PATH_KEY = (*STAGES, "assignment_phase")


def aggregate_paths(resolved: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Total joined rows and seconds per ``by`` columns, five labels and phase.

    ``resolved`` comes from :func:`stageflow.operators.lineage.resolve_phases`
    and carries ``rows`` and ``seconds``. Adds the rounded ``value`` in minutes:
    sum first, then divide, then round once.
    """
    return (
        resolved.groupBy(*by, *PATH_KEY)
        .agg(F.sum("rows").alias("rows"), F.sum("seconds").alias("seconds"))
        .withColumn("value", rounded_minutes("seconds"))
    )


def supported(min_rows: int = MIN_PATH_ROWS) -> Column:
    """The support rule: more than ``min_rows`` joined rows, or linear at stage 2."""
    return (F.col("rows") > F.lit(min_rows)) | (F.col("stage2") == F.lit(LINEAR_TV))


def keep_paths(groups: DataFrame, min_rows: int = MIN_PATH_ROWS) -> DataFrame:
    """Drop rare paths; dropped paths are not pooled into any other row."""
    return groups.where(supported(min_rows))


def path_order_columns() -> list[Column]:
    """Rank order of paths: value descending, ties by labels then phase ascending."""
    return [F.col("value").desc(), *[F.col(c).asc() for c in PATH_KEY]]


def top_paths(paths: DataFrame, n: int, by: Sequence[str] = ()) -> DataFrame:
    """The ``n`` largest paths (per ``by`` group), with their 0-based ``cut_rank``.

    Without ``by`` this is a distributed top-k (only ``n`` rows reach the final
    task); with ``by`` a per-group window rank on the already aggregated paths.
    """
    order = path_order_columns()
    if not by:
        top = paths.orderBy(*order).limit(n)
        return top.withColumn(
            "cut_rank", (F.row_number().over(Window.orderBy(*order)) - 1).cast("long")
        )
    w = Window.partitionBy(*by).orderBy(*order)
    return (
        paths.withColumn("cut_rank", F.row_number().over(w))
        # On the plain row number Spark trims each task's paths before the shuffle.
        .where(F.col("cut_rank") <= n)
        .withColumn("cut_rank", (F.col("cut_rank") - 1).cast("long"))
    )
