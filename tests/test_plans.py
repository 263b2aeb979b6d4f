"""Shape of the physical plans: pushed filters, no Python, no nested loops."""

from __future__ import annotations

import os

from stageflow.plans import flows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flow_paths_plan(spark, data_dir):
    df = flows.flow_paths(spark, os.path.join(data_dir, "sf0.01"), output=None)
    plan = _plan(df)
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                   "BroadcastNestedLoopJoin"):
        assert banned not in plan
    # The month filter reaches every Parquet scan of the eight tables.
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(scans) >= 8
    assert all("start_month" in line and "PushedFilters" in line for line in scans)


def test_every_month_plan_has_no_python(spark, data_dir):
    plan = _plan(flows.flow_links_all_months(spark, os.path.join(data_dir, "sf0.01"), output=None))
    assert "EvalPython" not in plan and "CartesianProduct" not in plan


def test_month_partitioned_tables_are_pruned(spark, data_dir, scratch):
    sf = os.path.join(data_dir, "sf0.01")
    names = ["session_raw", "session_processed", "session_apv_assign", "session_unknown_assign",
             "title_update_specific", "title_update_generic", "title_app_dist", "app_dist"]
    for name in names:
        spark.read.parquet(f"{sf}/{name}.parquet").write.partitionBy("start_month").parquet(
            os.path.join(scratch, name))
    spark.read.parquet(f"{sf}/service_palette.parquet").write.parquet(
        os.path.join(scratch, "service_palette"))
    df = flows.flow_paths(spark, scratch, output=None)
    plan = _plan(df)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(scans) >= 8
    assert all("PartitionFilters: [isnotnull(start_month" in line for line in scans)
    expected = flows.flow_paths(spark, sf, output=None).collect()
    assert sorted(map(tuple, df.collect())) == sorted(map(tuple, expected))
