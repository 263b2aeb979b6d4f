"""Row filters of the flow report, as Column expressions.

Each returns a boolean Column that Catalyst can push into the Parquet scan
(month, title, duration and score are plain comparisons on input columns).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from stageflow.functions.constants import LINEAR_TV, MIN_DURATION_SECONDS


def parse_month(month: str | dt.date) -> dt.date:
    """A report month: a ``YYYY-MM-DD`` date that is the first of its month."""
    if isinstance(month, dt.datetime):
        raise ValueError(f"month must be a date, not a timestamp: {month!r}")
    if isinstance(month, dt.date):
        value = month
    else:
        if not isinstance(month, str) or len(month) != 10:
            raise ValueError(f"month must be written YYYY-MM-DD: {month!r}")
        try:
            value = dt.date.fromisoformat(month)
        except ValueError as exc:
            raise ValueError(f"month must be written YYYY-MM-DD: {month!r}") from exc
    if value.day != 1:
        raise ValueError(f"month must be the first day of a month: {month!r}")
    return value


def timestamp_ntz(value: dt.datetime) -> Column:
    """A zone-less timestamp literal, built from text so no time zone shifts it."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def check_confidence(min_confidence: float) -> float:
    """A confidence threshold between 0 and 1 inclusive."""
    value = float(min_confidence)
    if not 0.0 <= value <= 1.0:
        raise ValueError(f"confidence threshold must lie in [0, 1]: {min_confidence!r}")
    return value


def in_month(month: dt.date | Iterable[dt.date] | None, column: str = "start_month") -> Column:
    """Keep rows filed under the month (or any of the months); None keeps all."""
    if month is None:
        return F.lit(True)
    if isinstance(month, dt.date):
        return F.col(column) == F.lit(month)
    return F.col(column).isin([F.lit(m) for m in month])


def for_title(title_id: str = "", column: str = "title_id") -> Column:
    """Keep one title; the empty string keeps every row, null titles included."""
    if not title_id:
        return F.lit(True)
    return F.col(column) == F.lit(title_id)


def longer_than(seconds: int = MIN_DURATION_SECONDS, column: str = "duration") -> Column:
    """Sessions strictly longer than the bound; a null duration gives null, which no filter keeps."""
    return F.col(column) > F.lit(seconds)


def is_linear(column: str = "content_type") -> Column:
    """Exact match on the linear content type; case and spaces count."""
    return F.col(column) == F.lit(LINEAR_TV)


def confident(min_confidence: float = 0.0,
              score: str = "app_probability_score",
              content_type: str = "content_type") -> Column:
    """Score at or above the threshold, or threshold 0, or linear content.

    A null score passes only through the zero threshold or the linear bypass.
    """
    if min_confidence == 0.0:
        return F.lit(True)
    return (F.col(score) >= F.lit(float(min_confidence))) | is_linear(content_type)
