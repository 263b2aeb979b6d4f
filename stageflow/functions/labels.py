"""Label, weight and layout expressions shared by the flow jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stageflow.functions.constants import LINEAR_TV, MISSING_LABEL


def linear_stage_label(service: str, content_type: str) -> Column:
    """Label at stages 1 and 2: the service; if null, 'Linear TV' for linear
    content; otherwise the text 'NULL'."""
    return F.coalesce(
        F.col(service),
        F.when(F.col(content_type) == F.lit(LINEAR_TV), F.lit(LINEAR_TV)),
        F.lit(MISSING_LABEL),
    )


def stage_label(service: str | Column) -> Column:
    """Label at stages 3-5: the service, or 'NULL' for a missing row or null service."""
    col = F.col(service) if isinstance(service, str) else service
    return F.coalesce(col, F.lit(MISSING_LABEL))


def minutes(seconds: str | Column) -> Column:
    """Seconds to minutes, unrounded."""
    col = F.col(seconds) if isinstance(seconds, str) else seconds
    return col.cast("double") / F.lit(60.0)


def rounded_minutes(seconds: str | Column) -> Column:
    """Summed seconds to whole minutes, halves rounded up."""
    return F.round(minutes(seconds), 0)


def node_key(stage_index: str | Column, label: str | Column) -> Column:
    """Stage-qualified node identity such as ``stage4_Unknown`` (stages count from 1)."""
    s = F.col(stage_index) if isinstance(stage_index, str) else stage_index
    lab = F.col(label) if isinstance(label, str) else label
    return F.concat(F.lit("stage"), (s + 1).cast("string"), F.lit("_"), lab)


def node_x(stage_index: str, n_stages: int) -> Column:
    """Horizontal position: stages spread evenly from 0 to 1."""
    return F.col(stage_index).cast("double") / F.lit(float(n_stages - 1))


def node_y(position: str, n_nodes: str) -> Column:
    """Vertical position: 0.05 for the first node, spread to 0.95 for the last."""
    return F.lit(0.05) + F.col(position).cast("double") * F.lit(0.9) / F.greatest(
        F.col(n_nodes) - F.lit(1), F.lit(1)
    ).cast("double")
