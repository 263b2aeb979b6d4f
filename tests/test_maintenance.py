"""Repaired copies and erased viewers, on hand-made rows and on whole tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stageflow.plans import flows, incremental, lineage, maintenance
from stageflow.sources.dataset import Dataset
from stageflow.sources.schemas import INPUT_TABLES
from tests.conftest import MONTH, base_session, stage_row, write_dataset

NEXT = dt.date(2024, 2, 1)


def _found(df):
    return {(r.table_name, r.start_month, r.outcome): r.rows for r in df.collect()}


def test_each_row_gets_the_first_outcome_that_fits(spark, scratch):
    later = dt.datetime(2024, 3, 1)
    single, redelivered, disputed = base_session(0), base_session(1), base_session(2)
    keyless = base_session(3, content_id=None)
    candidate = dict(smba_id="v1", start_month=MONTH, title_id="t1", season=None, service="A", share=0.5)
    folder = write_dataset(spark, f"{scratch}/in", {
        "session_raw": [single, single, single, redelivered, redelivered,
                        {**redelivered, "loaded_at": later, "start_month": NEXT},
                        disputed, {**disputed, "duration": 61}, keyless, {**keyless, "duration": 5}, keyless],
        "session_processed": [stage_row(single), stage_row(single), stage_row(redelivered, "B"),
                              stage_row(redelivered, None), stage_row(disputed), stage_row(keyless)],
        "title_app_dist": [candidate, {**candidate, "service": "B"}, {**candidate, "share": float("nan")},
                           {**candidate, "service": "C", "share": float("nan")},
                           {**candidate, "service": "C", "share": float("nan")}],
    })
    out = f"{scratch}/out"
    assert _found(maintenance.repair_dataset(spark, folder, out)) == {
        ("session_raw", MONTH, "repeat"): 4, ("session_raw", MONTH, "superseded"): 1,
        ("session_raw", MONTH, "conflict"): 2, ("session_raw", MONTH, "kept"): 3, ("session_raw", NEXT, "kept"): 1,
        ("session_processed", MONTH, "repeat"): 1, ("session_processed", MONTH, "kept"): 1,
        ("session_processed", MONTH, "conflict"): 2, ("session_processed", MONTH, "orphan"): 2,
        ("title_app_dist", MONTH, "conflict"): 2, ("title_app_dist", MONTH, "repeat"): 1,
        ("title_app_dist", MONTH, "kept"): 2,
    }
    aside = spark.read.parquet(f"{out}/set_aside/session_raw")
    assert Counter((r.outcome, r.rows, r.row.duration) for r in aside.collect()) == Counter(
        [("repeat", 2, 60), ("repeat", 1, 60), ("superseded", 1, 60), ("conflict", 1, 60), ("conflict", 1, 61),
         ("repeat", 1, 60)])


@pytest.mark.parametrize("tables", ["sf0.001"])
def test_a_repaired_dataset_counts_sessions_once_and_stays_as_it_is(spark, data_dir, scratch, tables):
    folder, out = os.path.join(data_dir, tables), f"{scratch}/out"
    found = maintenance.repair_dataset(spark, folder, out).collect()
    totals = Counter()
    for row in found:
        totals[row.table_name] += row.rows
    ds = Dataset(spark, folder)
    assert totals == {name: ds.table(name).count() for name in INPUT_TABLES}
    again = maintenance.repair_dataset(spark, f"{out}/dataset", f"{scratch}/again").collect()
    assert sorted(again) == sorted(r for r in found if r.outcome == "kept")
    sessions = lineage.session_lineage(spark, f"{out}/dataset", output=None).where("content_id is not null")
    assert sessions.count() > 0
    assert sessions.groupBy(*maintenance.SESSION_KEY).count().where("count > 1").count() == 0


def test_erased_viewers_leave_every_table_and_the_flow_report(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    ds = Dataset(spark, folder)
    sizes = Counter(r.smba_id for r in ds.table("session_raw").select("smba_id").collect())
    busiest = min(sizes, key=lambda v: (-sizes[v], v))
    target, out = f"{scratch}/flows", f"{scratch}/out"
    incremental.backfill_flow_paths_resumable(spark, folder, target)
    found = {(r.table_name, r.start_month): (r.removed_rows, r.left_rows)
             for r in maintenance.erase_viewers(spark, folder, output=out, target=target).collect()}
    expected = {}
    for name in INPUT_TABLES:
        rows = [tuple(r) for r in ds.table(name).select("start_month", "smba_id").collect()]
        gone = Counter(month for month, viewer in rows if viewer == busiest)
        every = Counter(month for month, _ in rows)
        expected |= {(name, month): (n, every[month] - n) for month, n in gone.items()}
        left = Dataset(spark, out).table(name)
        assert left.exceptAll(ds.table(name).where(F.col("smba_id") != busiest)).count() == 0
        assert left.count() == len(rows) - sum(gone.values())
    assert found == expected

    def paths(df):
        return sorted(tuple(r[c] for c in ["start_month", *flows.PATH_COLUMNS]) for r in df.collect())

    assert paths(incremental.read_flow_table(spark, target)) == paths(flows.flow_paths_all_months(spark, out))
    assert maintenance.erase_viewers(spark, out, [busiest], f"{scratch}/again", target).count() == 0


def test_unknown_viewers_and_empty_tables_change_nothing(spark, scratch):
    folder = write_dataset(spark, f"{scratch}/in", {"session_raw": [base_session(0), base_session(0)]})
    assert maintenance.erase_viewers(spark, folder, ["V1", "v1 "], f"{scratch}/same").count() == 0
    assert Dataset(spark, f"{scratch}/same").table("session_raw").count() == 2
    empty = write_dataset(spark, f"{scratch}/empty", {})
    assert maintenance.erase_viewers(spark, empty, output=f"{scratch}/none").count() == 0
    assert maintenance.repair_dataset(spark, empty, f"{scratch}/repaired").count() == 0


def test_a_table_moves_once_to_be_judged(spark, data_dir):
    ds = Dataset(spark, os.path.join(data_dir, "sf0.001"))
    sessions = ds.table("session_raw").select(F.struct(*maintenance.SESSION_KEY).alias("key"))
    for judged in (maintenance._raw_outcomes(maintenance._distinct_rows(ds, "session_raw")),
                   maintenance._outcomes(maintenance._distinct_rows(ds, "session_processed", sessions), True),
                   maintenance._outcomes(maintenance._distinct_rows(ds, "title_app_dist"))):
        plan = judged._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1


def test_kept_rows_and_others_are_read_apart(spark, data_dir, scratch, monkeypatch):
    plans, write = {}, maintenance.write_table

    def noted(df, path, *args, **kwargs):
        plans["/".join(path.split("/")[-2:])] = df._jdf.queryExecution().executedPlan().toString()
        write(df, path, *args, **kwargs)

    monkeypatch.setattr(maintenance, "write_table", noted)
    maintenance.repair_dataset(spark, os.path.join(data_dir, "sf0.001"), f"{scratch}/out")
    for folder in ("dataset", "set_aside"):
        assert all("PartitionFilters: [isnotnull(outcome" in plans[f"{folder}/{name}"] for name in INPUT_TABLES)


def test_null_keys_and_other_columns_survive_a_repair(spark, scratch):
    timeless = base_session(0, start_time=None)
    viewerless = base_session(1, smba_id=None)
    folder = write_dataset(spark, f"{scratch}/in", {
        "session_raw": [timeless, viewerless, viewerless],
        "session_processed": [stage_row(timeless), stage_row(viewerless), stage_row(base_session(2, smba_id=None))],
        "session_apv_assign": [stage_row(timeless, None), stage_row(timeless, None), stage_row(timeless, "B")],
    })
    # A dataset may have columns of its own, also with names that the job uses itself.
    wide = f"{scratch}/wide"
    for name in INPUT_TABLES:
        spark.read.parquet(f"{folder}/{name}.parquet").select(
            F.lit("k").alias("key"), "*", F.lit(7).alias("outcome"), F.lit(1).alias("a.b")
        ).write.parquet(f"{wide}/{name}")
    out = f"{scratch}/out"
    assert _found(maintenance.repair_dataset(spark, wide, out)) == {
        ("session_raw", MONTH, "kept"): 2, ("session_raw", MONTH, "repeat"): 1,
        ("session_processed", MONTH, "kept"): 2, ("session_processed", MONTH, "orphan"): 1,
        ("session_apv_assign", MONTH, "repeat"): 1, ("session_apv_assign", MONTH, "conflict"): 2,
    }
    for name in INPUT_TABLES:
        kept = spark.read.parquet(f"{out}/dataset/{name}")
        assert kept.schema == Dataset(spark, wide).table(name, undeclared=True).schema
    assert {(r.key, r.outcome, r["a.b"]) for r in spark.read.parquet(f"{out}/dataset/session_raw").collect()} == {
        ("k", 7, 1)}


def test_tables_are_not_shuffled_to_erase_viewers(spark, data_dir, scratch, monkeypatch):
    plans, write = {}, maintenance.write_table

    def noted(df, path, *args, **kwargs):
        plans[path.rpartition("/")[2]] = df._jdf.queryExecution().executedPlan().toString()
        write(df, path, *args, **kwargs)

    monkeypatch.setattr(maintenance, "write_table", noted)
    maintenance.erase_viewers(spark, os.path.join(data_dir, "sf0.001"), output=f"{scratch}/out",
                              target=f"{scratch}/flows")
    assert all("Exchange hashpartitioning" not in plans[name] for name in INPUT_TABLES)
