"""Raw-stream jobs: results once every row has arrived, across stops and restarts."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stageflow.operators.paths import PATH_KEY
from stageflow.plans import flows
from stageflow.plans.lineage import _month_flows
from stageflow.streaming import heavy_paths, raw_stream


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _arrivals(sf: str, folder: str, parts: int) -> list[tuple[str, str]]:
    """Split the raw table into files in load order, staged beside the watched folder."""
    table = pq.read_table(f"{sf}/session_raw.parquet")
    table = table.take(pc.sort_indices(table, [("loaded_at", "ascending")]))
    step = (table.num_rows + parts - 1) // parts
    pending = folder + "-pending"
    os.makedirs(pending, exist_ok=True)
    files = []
    for i in range(parts):
        name = f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), f"{pending}/{name}")
        files.append((f"{pending}/{name}", f"{folder}/{name}"))
    return files


def _arrive(move: tuple[str, str]) -> None:
    os.replace(*move)


def test_stream_flow_paths_survives_restarts(spark, sf, scratch):
    source = os.path.join(scratch, "incoming")
    os.makedirs(source)
    files = _arrivals(sf, source, 3)
    state = os.path.join(scratch, "state")
    seen = None
    for path in files:
        _arrive(path)
        # Each run processes what has arrived and stops; the next resumes from the checkpoint.
        seen = raw_stream.stream_flow_paths(spark, sf, state_dir=state, source=source)
    again = raw_stream.stream_flow_paths(spark, sf, state_dir=state, source=source)
    expected = sorted(map(tuple, flows.flow_paths_all_months(spark, sf).collect()))
    assert sorted(map(tuple, seen.collect())) == expected
    assert sorted(map(tuple, again.collect())) == expected


def test_stream_counters_in_parts(spark, sf, scratch):
    source = os.path.join(scratch, "incoming")
    os.makedirs(source)
    files = _arrivals(sf, source, 2)
    state = os.path.join(scratch, "late")
    for path in files:
        _arrive(path)
        late = raw_stream.stream_late_arrivals(spark, sf, state_dir=state, source=source)
    raw = spark.read.parquet(f"{sf}/session_raw.parquet")
    assert {r.start_month: r.rows for r in late.collect()} == {
        r[0]: r[1] for r in raw.groupBy("start_month").count().collect()}


def test_heavy_paths_within_stated_error(spark, sf):
    report = heavy_paths.approx_heavy_paths(spark, sf)
    got = {tuple(r[:7]): r.minutes for r in report.collect()}
    exact = _month_flows(spark, sf, ["stage1", "stage2", "stage3", "stage4", "stage5"]).groupBy(
        "start_month", *PATH_KEY).agg((F.sum("seconds") / 60.0).alias("w"))
    rows = exact.collect()
    total = {}
    for r in rows:
        total[r.start_month] = total.get(r.start_month, 0.0) + r.w
    for r in rows:
        key, w, big = tuple(r[:7]), r.w, total[r.start_month]
        if w > 0.01 * big:
            assert key in got
        if w < 0.005 * big:
            assert key not in got
        if key in got:
            assert w - 0.001 * big - 1e-6 <= got[key] <= w + 1e-6


def test_merge_summaries_keeps_k_counters(spark):
    rows = [("2024-01-01", f"p{i}", "x", "x", "x", "x", "none", 100 - i) for i in range(10)]
    df = spark.createDataFrame(rows, "start_month string, stage1 string, stage2 string, "
                               "stage3 string, stage4 string, stage5 string, "
                               "assignment_phase string, seconds long")
    merged = heavy_paths.merge_summaries(df, k=3).collect()
    assert len(merged) == 3
    assert sorted(r.seconds for r in merged) == [1, 2, 3]


def test_snapshots_do_not_change_results(spark, sf, scratch, monkeypatch):
    monkeypatch.setattr(raw_stream, "SNAPSHOT_EVERY", 1)
    source = os.path.join(scratch, "incoming")
    os.makedirs(source)
    state = os.path.join(scratch, "minutes")
    for move in _arrivals(sf, source, 3):
        _arrive(move)
        result = raw_stream.stream_stage_minutes(spark, sf, state_dir=state, source=source)
    assert sorted(os.listdir(os.path.join(state, "snapshots"))) == ["upto=1", "upto=2"]
    raw = spark.read.parquet(f"{sf}/session_raw.parquet").where("duration > 30")
    rows = {(r.start_month, r.stage): r.rows for r in
            result.groupBy("start_month", "stage").agg(F.sum("rows").alias("rows")).collect()}
    per_month = {r[0]: r[1] for r in raw.groupBy("start_month").count().collect()}
    assert rows == {(m, s): n for m, n in per_month.items() for s in (1, 2)}


def test_heavy_paths_trace_a_batch_once(spark, scratch, monkeypatch):
    traced = spark.sparkContext.accumulator(0)

    def seconds(n):
        traced.add(1)
        return n

    rows = spark.range(5).select(
        F.lit("2024-01-01").cast("date").alias("start_month"), *[F.col("id").cast("string").alias(c) for c in PATH_KEY],
        F.udf(seconds, "bigint").asNondeterministic()("id").alias("seconds"))
    monkeypatch.setattr(heavy_paths, "session_flows", lambda *args, **kwargs: rows)
    heavy_paths._update(None, scratch, 3)(rows, 0)
    assert traced.value == 5
    assert spark.read.parquet(f"{scratch}/totals").first().seconds == 10
