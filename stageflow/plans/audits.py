"""Data-quality audits of the input tables that explain odd flow reports.

They look at one table at a time, or pair the stage snapshots with the raw
sessions, to measure what the flow report silently absorbs: short or
missing durations, misfiled months, repeated or conflicting rows, stage rows
that match no session, labels spelled several ways.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stageflow.functions.constants import MIN_DURATION_SECONDS
from stageflow.functions.filters import confident, is_linear, longer_than
from stageflow.functions.labels import linear_stage_label, minutes, rounded_minutes
from stageflow.operators.lineage import SESSION_KEY, STAGE_TABLES
from stageflow.plans.flows import DEFAULT_MONTH
from stageflow.sources.dataset import Dataset
from stageflow.sources.schemas import INPUT_TABLES, SESSION_TABLES

STAGE_TABLE_NAMES = tuple(t for t, _ in STAGE_TABLES)


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def stage12_flows(spark: SparkSession, location: str,
                  month: str | dt.date = DEFAULT_MONTH) -> DataFrame:
    """Sessions and minutes moving from stage 1 to stage 2 labels in one month,
    from the raw table alone, with no support threshold."""
    from stageflow.functions.filters import parse_month

    m = parse_month(month)
    raw = Dataset(spark, location).table("session_raw")
    return (
        raw.where((F.col("start_month") == F.lit(m)) & longer_than())
        .groupBy(linear_stage_label("old_service", "old_content_type").alias("stage1"),
                 linear_stage_label("service", "content_type").alias("stage2"))
        .agg(F.count(F.lit(1)).cast("long").alias("sessions"),
             rounded_minutes(F.sum("duration")).alias("value"))
    )


def eligibility_breakdown(spark: SparkSession, location: str,
                          min_confidence: float = 0.0) -> DataFrame:
    """Per month, why raw sessions are left out of the report, and how many get
    in only through the linear bypass of the confidence test."""
    from stageflow.functions.filters import check_confidence

    c = check_confidence(min_confidence)
    raw = Dataset(spark, location).table("session_raw")
    dur = F.col("duration")
    long_enough = longer_than()
    passes = F.coalesce(confident(c), F.lit(False))
    score_passes = F.lit(True) if c == 0.0 else F.coalesce(
        F.col("app_probability_score") >= F.lit(c), F.lit(False))
    return raw.groupBy("start_month").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        _count_if(dur.isNull()).alias("no_duration"),
        _count_if(dur <= MIN_DURATION_SECONDS).alias("too_short"),
        _count_if(long_enough & ~passes).alias("low_confidence"),
        _count_if(long_enough & passes).alias("eligible"),
        _count_if(long_enough & passes & ~score_passes & is_linear()).alias("linear_bypass"),
    )


def duration_anomalies(spark: SparkSession, location: str) -> DataFrame:
    """Per month, counts of missing, negative, zero, short, exactly-30 and
    over-a-day durations; the report keeps only durations over 30 seconds."""
    raw = Dataset(spark, location).table("session_raw")
    d = F.col("duration")
    return raw.groupBy("start_month").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        _count_if(d.isNull()).alias("null_duration"),
        _count_if(d < 0).alias("negative"),
        _count_if(d == 0).alias("zero"),
        _count_if((d >= 1) & (d <= 29)).alias("short"),
        _count_if(d == MIN_DURATION_SECONDS).alias("exactly_30"),
        _count_if(d > 86400).alias("over_day"),
    )


def month_misfiled_sessions(spark: SparkSession, location: str) -> DataFrame:
    """Raw sessions filed under a month other than the one they started in."""
    raw = Dataset(spark, location).table("session_raw")
    misfiled = F.coalesce(
        F.col("start_month") != F.trunc(F.col("start_time").cast("date"), "month"), F.lit(True))
    return raw.groupBy("start_month").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        _count_if(misfiled).alias("misfiled"),
        F.min(F.when(misfiled, F.col("start_time"))).alias("first_start"),
        F.max(F.when(misfiled, F.col("start_time"))).alias("last_start"),
    )


def heavy_viewers(spark: SparkSession, location: str, n: int = 20) -> DataFrame:
    """Per month, the ``n`` viewers with the most minutes and their share.

    Minutes are first totalled per viewer (map-side partial sums), and the
    rank filter keeps only ``n`` viewers per month on each task before the
    final ranking.
    """
    raw = Dataset(spark, location).table("session_raw").where(longer_than())
    per_viewer = raw.groupBy("start_month", "smba_id").agg(F.sum("duration").alias("_s"))
    month_total = raw.groupBy("start_month").agg(F.sum("duration").alias("_t"))
    w = Window.partitionBy("start_month").orderBy(F.col("_s").desc(), F.col("smba_id").asc())
    top = per_viewer.withColumn("rank", F.row_number().over(w).cast("long")).where(
        F.col("rank") <= n)
    return top.join(month_total, "start_month").select(
        "start_month", "rank", "smba_id", minutes("_s").alias("minutes"),
        (F.col("_s").cast("double") / F.col("_t").cast("double")).alias("share"),
    )


def table_month_profile(spark: SparkSession, location: str) -> DataFrame:
    """Rows, distinct viewers and null services of every input table per month."""
    ds = Dataset(spark, location)
    parts = []
    for name in INPUT_TABLES:
        df = ds.table(name, optional=False)
        # Distinct viewers are counted in two steps: one row per month and
        # viewer first, so no month's viewers are gathered in one task.
        per_viewer = df.groupBy("start_month", "smba_id").agg(
            F.count(F.lit(1)).alias("_rows"),
            _count_if(F.col("service").isNull()).alias("_null"))
        parts.append(per_viewer.groupBy("start_month").agg(
            F.sum("_rows").cast("long").alias("rows"),
            F.count("smba_id").cast("long").alias("viewers"),
            F.sum("_null").cast("long").alias("null_service"),
        ).select(F.lit(name).alias("table_name"), "start_month", "rows", "viewers",
                 "null_service"))
    return reduce(DataFrame.unionByName, parts)


def label_variants(spark: SparkSession, location: str) -> DataFrame:
    """Service labels that differ only by case or surrounding white space."""
    ds = Dataset(spark, location)
    cells = [ds.table("session_raw").select(F.col("old_service").alias("label")),
             ds.table("session_raw").select(F.col("service").alias("label"))]
    cells += [ds.table(t, optional=False).select(F.col("service").alias("label"))
              for t in INPUT_TABLES if t != "session_raw"]
    spellings = (
        reduce(DataFrame.unionByName, cells).where(F.col("label").isNotNull())
        .groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
    )
    # Only leading and trailing white space is removed; inner spaces stay.
    normal = F.lower(F.regexp_replace(F.col("label"), r"^\s+|\s+$", ""))
    return (
        spellings.groupBy(normal.alias("normal_form"))
        .agg(F.sort_array(F.collect_list("label")).alias("variants"),
             F.sum("_n").cast("long").alias("rows"))
        .where(F.size("variants") >= 2)
    )


def _stage_union(ds: Dataset) -> DataFrame:
    """The three stage snapshots as one table tagged with ``stage_table``."""
    return reduce(DataFrame.unionByName, [
        ds.table(t).select(F.lit(t).alias("stage_table"), *SESSION_KEY, "start_month", "title_id",
                           (F.col("season") if t == "session_unknown_assign"
                            else F.lit(None).cast("long")).alias("season"))
        for t in STAGE_TABLE_NAMES
    ])


def stage_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Per month and stage snapshot, raw sessions missing, present once, or repeated."""
    ds = Dataset(spark, location)
    keys = ds.table("session_raw").select("start_month", *SESSION_KEY).distinct()
    sessions = keys.groupBy("start_month").agg(F.count(F.lit(1)).alias("sessions"))
    stage_counts = (
        _stage_union(ds).where(reduce(lambda a, b: a & b,
                                      [F.col(k).isNotNull() for k in SESSION_KEY]))
        .groupBy("stage_table", "start_month", *SESSION_KEY).agg(F.count(F.lit(1)).alias("_n"))
    )
    matched = keys.join(stage_counts, on=["start_month", *SESSION_KEY], how="inner")
    per_table = matched.groupBy("start_month", "stage_table").agg(
        _count_if(F.col("_n") == 1).alias("single"),
        _count_if(F.col("_n") > 1).alias("multiple"))
    per_month = reduce(DataFrame.unionByName, [
        sessions.select("start_month", F.lit(t).alias("stage_table"), "sessions")
        for t in STAGE_TABLE_NAMES
    ])
    return (
        per_month.join(per_table, on=["start_month", "stage_table"], how="left")
        .select(
            "start_month", "stage_table", F.col("sessions").cast("long"),
            (F.col("sessions") - F.coalesce("single", F.lit(0))
             - F.coalesce("multiple", F.lit(0))).cast("long").alias("missing"),
            F.coalesce("single", F.lit(0)).cast("long").alias("single"),
            F.coalesce("multiple", F.lit(0)).cast("long").alias("multiple"),
        )
    )


def orphan_stage_rows(spark: SparkSession, location: str) -> DataFrame:
    """Stage snapshot rows whose session key matches no raw session in any month."""
    ds = Dataset(spark, location)
    raw_keys = ds.table("session_raw").select(*SESSION_KEY).distinct().withColumn(
        "_known", F.lit(True))
    stages = _stage_union(ds)
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in SESSION_KEY])
    flagged = stages.join(raw_keys, on=list(SESSION_KEY), how="left")
    return flagged.groupBy("stage_table", "start_month").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        _count_if(null_key).alias("null_key_rows"),
        _count_if(~null_key & F.col("_known").isNull()).alias("orphan_rows"),
    )


def duplicate_session_keys(spark: SparkSession, location: str) -> DataFrame:
    """Repeated and conflicting rows in each session table.

    Rows are first collapsed to distinct whole rows with a count (copies
    cost one counter), then to session keys.
    """
    ds = Dataset(spark, location)
    parts = []
    for name in SESSION_TABLES:
        df = ds.table(name, undeclared=True)
        whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
        per_key = whole.groupBy(*SESSION_KEY).agg(
            F.sum("_c").alias("_n"), F.count(F.lit(1)).alias("_variants"))
        keyed = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in SESSION_KEY])
        parts.append(per_key.agg(
            F.lit(name).alias("table_name"),
            F.sum("_n").cast("long").alias("rows"),
            F.sum(F.when(keyed, F.col("_n")).otherwise(0)).cast("long").alias("keyed_rows"),
            _count_if(keyed).alias("distinct_keys"),
            _count_if(keyed & (F.col("_n") > 1)).alias("repeated_keys"),
            (F.sum("_n") - F.sum("_variants")).cast("long").alias("exact_repeats"),
            _count_if(keyed & (F.col("_variants") > 1)).alias("conflicting_keys"),
        ))
    return reduce(DataFrame.unionByName, parts)


def title_month_drift(spark: SparkSession, location: str) -> DataFrame:
    """Stage rows whose title, month or season disagrees with their raw session.

    Both sides are collapsed to distinct (key, title, month, season) with a
    count before joining on the session key, so pairs are counted, not built.
    """
    ds = Dataset(spark, location)
    keyed = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in SESSION_KEY])
    raw = (
        ds.table("session_raw").where(keyed)
        .groupBy(*SESSION_KEY, F.col("title_id").alias("r_title"),
                 F.col("start_month").alias("r_month"), F.col("season").alias("r_season"))
        .agg(F.count(F.lit(1)).alias("_rn"))
    )
    stages = (
        _stage_union(ds).where(keyed)
        .groupBy("stage_table", *SESSION_KEY, "title_id", "start_month", "season")
        .agg(F.count(F.lit(1)).alias("_sn"))
    )
    pairs = stages.join(raw, on=list(SESSION_KEY), how="inner").withColumn(
        "_p", F.col("_rn") * F.col("_sn"))

    def pairs_if(cond):
        return F.sum(F.when(cond, F.col("_p")).otherwise(0)).cast("long")

    has_season = F.col("stage_table") == F.lit("session_unknown_assign")
    return pairs.groupBy("stage_table", F.col("r_month").alias("start_month")).agg(
        F.sum("_p").cast("long").alias("pairs"),
        pairs_if(~F.col("title_id").eqNullSafe(F.col("r_title"))).alias("title_changed"),
        pairs_if(F.col("start_month") != F.col("r_month")).alias("month_changed"),
        F.when(F.max(has_season.cast("int")) == 1,
               pairs_if(~F.col("season").eqNullSafe(F.col("r_season")))).alias("season_changed"),
    )
