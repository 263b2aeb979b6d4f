"""Maintaining the every-month table: backfill after a stop, upserts, late refresh."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from stageflow.operators import lineage
from stageflow.plans import flows, incremental
from stageflow.sources import month_table


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def every_month(spark, sf):
    return sorted(map(tuple, flows.flow_paths_all_months(spark, sf).collect()))


def _rows(df):
    return sorted(tuple(r[c] for c in ["start_month", *flows.PATH_COLUMNS]) for r in df.collect())


def test_backfill_resumes_after_a_stop(spark, sf, scratch, every_month):
    target = os.path.join(scratch, "table")
    # A stopped run: two months were published, a third was being staged.
    incremental.upsert_flow_paths_month(spark, sf, "2025-03-01", target)
    incremental.upsert_flow_paths_month(spark, sf, "2025-04-01", target)
    os.makedirs(os.path.join(target, "_data-stopped", "start_month=2025-05-01"))
    done = incremental.backfill_flow_paths_resumable(spark, sf, target)
    assert _rows(done) == every_month
    assert len(incremental.committed_months(spark, target)) == 6
    assert _rows(incremental.backfill_flow_paths_resumable(spark, sf, target)) == every_month


class Stopped(Exception):
    pass


@pytest.mark.parametrize("step", ["write_table", "list_names", "write_file", "rename"])
@pytest.mark.parametrize("done", [False, True])
def test_a_stopped_replacement_shows_the_old_or_the_new_months(spark, scratch, monkeypatch, step, done):
    months = [dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2025, 3, 1)]

    def rows(value: int, some: list[dt.date]):
        return spark.createDataFrame([(m, value) for m in some for _ in range(3)], "start_month date, value int")

    rows(0, months[:1]).write.partitionBy("start_month").parquet(f"{scratch}/t")
    target, schema = f"{scratch}/t", rows(0, []).drop("start_month").schema
    month_table.replace_months(spark, rows(1, months[1:]), target, months[1:])
    original = getattr(month_table, step)

    def stop(*args, **kw):
        if done:
            original(*args, **kw)
        raise Stopped

    monkeypatch.setattr(month_table, step, stop)
    with pytest.raises(Stopped):
        month_table.replace_months(spark, rows(2, months[:2]), target, months)
    monkeypatch.undo()
    found = sorted(map(tuple, month_table.read_months(spark, target, schema).collect()))
    old = [(m, 0 if m == months[0] else 1) for m in months for _ in range(3)]
    new = [(m, 2) for m in months[:2] for _ in range(3)]
    assert found == (new if done and step == "rename" else old)
    assert sorted(map(tuple, month_table.read_months(spark, target, schema, 1).collect())) == old


def test_upsert_in_any_order_and_repeated(spark, sf, scratch, every_month):
    target = os.path.join(scratch, "table")
    months = ["2025-08-01", "2025-03-01", "2025-06-01", "2025-04-01", "2025-07-01", "2025-05-01"]
    for m in months + months[:2]:
        out = incremental.upsert_flow_paths_month(spark, sf, m, target)
    assert _rows(out) == every_month


def test_refresh_replaces_only_touched_months(spark, sf, scratch, every_month):
    out = incremental.refresh_late_sessions(spark, sf, cutoff="2025-09-01 00:00:00",
                                            target=os.path.join(scratch, "table"))
    rows = out.collect()
    assert sorted(tuple(r[c] for c in ["start_month", *flows.PATH_COLUMNS]) for r in rows) == every_month
    refreshed = {r.start_month.isoformat() for r in rows if r.refreshed}
    raw = spark.read.parquet(f"{sf}/session_raw.parquet")
    late = {r[0].isoformat() for r in raw.where("loaded_at > timestamp_ntz'2025-09-01 00:00:00'")
            .select("start_month").distinct().collect()}
    assert refreshed == late


def test_refresh_traces_sessions_once(spark, data_dir, scratch, monkeypatch):
    calls, trace = [], lineage.trace_stages

    def counted(*args):
        calls.append(args)
        return trace(*args)

    monkeypatch.setattr(lineage, "trace_stages", counted)
    monkeypatch.setattr(incremental, "trace_stages", counted, raising=False)
    out = incremental.refresh_late_sessions(spark, os.path.join(data_dir, "sf0.001"), cutoff="2025-09-01 00:00:00",
                                            target=os.path.join(scratch, "table"))
    assert out.where("refreshed").count() and len(calls) == 1
