"""Cleaned copies of a whole dataset: sessions counted once, viewers erased.

Both jobs read a dataset and write a new one; the input stays as it is. A copy is
written beside its destination and renamed into place once all its tables are
complete, so that no report ever reads half of it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stageflow.operators.lineage import SESSION_KEY, FlowRequest
from stageflow.plans.decisions import DECISION_KEY
from stageflow.plans.flows import MONTH, kept_paths
from stageflow.plans.incremental import committed_months, raw_months
from stageflow.sources.dataset import Dataset
from stageflow.sources.month_table import replace_months
from stageflow.sources.schemas import DECISION_TABLES, INPUT_TABLES, SESSION_TABLES
from stageflow.sources.sinks import export_flows, fresh_location, read_table, rename, write_table

# What makes two rows of a table speak of the same thing.
ROW_KEYS = {
    **dict.fromkeys(SESSION_TABLES, tuple(SESSION_KEY)),
    **dict.fromkeys(DECISION_TABLES, tuple(DECISION_KEY)),
    "title_app_dist": (*DECISION_KEY, "service"),
    "app_dist": ("smba_id", "start_month", "service"),
}


def _distinct_rows(ds: Dataset, name: str, sessions: DataFrame | None = None) -> DataFrame:
    """``(key, rest, copies)``: each different row once, as its key and its other columns.

    Rows that share a key are in one task, so they move once. The keys of ``sessions``
    come with them and have no ``rest``.
    """
    key = ROW_KEYS[name]
    rows = ds.table(name, undeclared=True).select(F.struct(*key).alias("key"),
                                                  F.struct("*").dropFields(*key).alias("rest"))
    if sessions is not None:
        rows = rows.unionByName(sessions, allowMissingColumns=True)
    return rows.repartition("key").groupBy("key", "rest").agg(F.count("*").alias("copies"))


def _whole_row(ds: Dataset, name: str) -> Column:
    """The columns of ``key`` and ``rest`` in the table's order."""
    return F.struct(*[F.col("key" if c in ROW_KEYS[name] else "rest").getField(c).alias(c)
                      for c in ds.table(name, undeclared=True).columns])


def _raw_outcomes(rows: DataFrame) -> DataFrame:
    """The newest delivery of each session stays, unless several differ."""
    same_key = Window.partitionBy("key")
    is_newest = F.col("rest.loaded_at").eqNullSafe(F.col("newest"))
    return (rows.withColumn("newest", F.max("rest.loaded_at").over(same_key))
            .withColumn("rivals", F.count_if(is_newest).over(same_key))
            .select("key", "rest", "copies", F.when(F.col("key.content_id").isNull(), "kept")
                    .when(~is_newest, "superseded")
                    .when(F.col("rivals") > 1, "conflict").otherwise("kept").alias("outcome")))


def _outcomes(rows: DataFrame, of_sessions: bool = False) -> DataFrame:
    """Rows that share a key contradict each other; in tables ``of_sessions``, rows without a session are orphans."""
    same_key = Window.partitionBy("key")
    judged = F.when(F.col("rivals") > 1, "conflict").otherwise("kept")
    if of_sessions:
        judged = F.when(F.col("sessions") == 0, "orphan").otherwise(judged)
    return (rows.withColumns({"rivals": F.count("rest").over(same_key),
                              "sessions": F.count_if(F.col("rest").isNull()).over(same_key)})
            .where("rest is not null").select("key", "rest", "copies", judged.alias("outcome")))


def repair_dataset(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Write a copy in which every session and decision stands once, and report what was set aside.

    The first rule that fits decides about a row:

    - ``repeat``: an equal row is dealt with already;
    - ``superseded``: the raw session was delivered again later (a missing ``loaded_at`` counts as earliest);
    - ``orphan``: a stage row whose session is not among the raw sessions kept;
    - ``conflict``: other rows have the same key but differ, so none of them can be trusted;
    - ``kept``.

    A raw session without ``content_id`` can't be matched and is kept; a stage row without it is an orphan.

    Kept rows go to ``<output>/dataset``, which can be opened as any dataset. The others go to
    ``<output>/set_aside/<table>`` as ``outcome``, ``rows`` (how many equal rows there were) and
    ``row``. Returns the number of rows per table, month and outcome.
    """
    output = (output or fresh_location(spark, "repaired")).rstrip("/")
    staging = _staging(output)
    ds = Dataset(spark, location)
    ds.require("session_raw", "loaded_at")
    sessions, reports = None, []
    for name in INPUT_TABLES:
        if name == "session_raw":
            judged = _raw_outcomes(_distinct_rows(ds, name))
        elif name in SESSION_TABLES:
            judged = _outcomes(_distinct_rows(ds, name, sessions), of_sessions=True)
        else:
            judged = _outcomes(_distinct_rows(ds, name))
        found = judged.select(_whole_row(ds, name).alias("row"), F.explode(F.array(
            F.struct("outcome", F.lit(1).cast("long").alias("rows")),
            F.struct(F.lit("repeat").alias("outcome"), (F.col("copies") - 1).alias("rows")))).alias("found")
        ).where("found.rows > 0").select("found.*", "row")
        # Stored apart per outcome: the few rows set aside are found without reading the others.
        found = export_flows(found, fresh_location(spark, f"judged-{name}"), ["outcome"])
        kept = found.where("outcome = 'kept'").select("row.*")
        write_table(kept, f"{staging}/dataset/{name}")
        if name == "session_raw":
            sessions = kept.where("content_id is not null").select(F.struct(*SESSION_KEY).alias("key"))
        write_table(found.where("outcome != 'kept'"), f"{staging}/set_aside/{name}")
        reports.append(found.groupBy(F.lit(name).alias("table_name"), F.col("row.start_month").alias("start_month"),
                                     "outcome").agg(F.sum("rows").alias("rows")))
    _copy_palette(ds, f"{staging}/dataset")
    rename(spark, staging, output)
    return reduce(DataFrame.unionByName, reports)


def _staging(output: str) -> str:
    parent, _, leaf = output.rpartition("/")
    return f"{parent}/_staging-{leaf}-{uuid.uuid4().hex[:12]}"


def _copy_palette(ds: Dataset, folder: str) -> None:
    """Diagrams of the copy need the label colours too, if the dataset has any."""
    if ds.has_table("service_palette"):
        write_table(ds.palette(), f"{folder}/service_palette")


def busiest_viewer(ds: Dataset) -> list[str]:
    """The viewer with the most raw sessions, usually a test device; the smallest id if several."""
    top = (ds.table("session_raw").where("smba_id is not null").groupBy("smba_id").count()
           .orderBy(F.desc("count"), "smba_id").first())
    return [top.smba_id] if top else []


def erase_viewers(spark: SparkSession, location: str, viewers: Sequence[str] | None = None,
                  output: str | None = None, target: str | None = None) -> DataFrame:
    """Write the dataset without the given viewers and bring the every-month flow report up to date.

    ``viewers`` lists their ids, compared exactly; by default the busiest one goes. The remaining
    rows, repeats included, are written to ``output``. In the standing flow table ``target``, the
    months that lost rows, and those it lacks, are computed from the new dataset and replaced in
    one commit. The job fails before anything is published if a row of the viewers is left.

    Returns ``removed_rows`` and ``left_rows`` per table and month that lost rows. The old dataset,
    and older versions of the flow table, are left for their owner to delete.
    """
    output = (output or fresh_location(spark, "without-viewers")).rstrip("/")
    target = (target or fresh_location(spark, "flow_paths_all_months")).rstrip("/")
    staging = _staging(output)
    ds = Dataset(spark, location)
    # A short list, sent to the rows: the tables themselves are not shuffled.
    ids = F.broadcast(spark.createDataFrame(
        [(v,) for v in sorted(set(busiest_viewer(ds) if viewers is None else viewers))], "erased_id string"))
    erased = F.col("smba_id") == F.col("erased_id")
    counts, left = [], []
    for name in INPUT_TABLES:
        rows = ds.table(name, undeclared=True)
        write_table(rows.join(ids, erased, "left_anti"), f"{staging}/{name}")
        left.append(read_table(spark, f"{staging}/{name}").join(ids, erased, "left_semi")
                    .select(F.lit(name).alias("table_name")))
        counts.append(rows.select("smba_id", "start_month").join(ids, erased, "left")
                      .groupBy(F.lit(name).alias("table_name"), "start_month")
                      .agg(F.count("erased_id").alias("removed_rows"),
                           F.count_if(F.col("erased_id").isNull()).alias("left_rows")))
    if found := reduce(DataFrame.union, left).first():
        raise RuntimeError(f"rows of erased viewers are left in {found.table_name}")
    _copy_palette(ds, staging)
    rename(spark, staging, output)
    report = reduce(DataFrame.unionByName, counts).where("removed_rows > 0")
    # One row per table and month.
    changes = report.collect()
    remaining = Dataset(spark, output)
    done = committed_months(spark, target)
    months = {row.start_month for row in changes} | {m for m in raw_months(ds) if m.isoformat() not in done}
    if months := sorted(months - {None}):
        replace_months(spark, kept_paths(remaining, FlowRequest(month=tuple(months)), MONTH), target, months)
    return spark.createDataFrame(changes, report.schema)
