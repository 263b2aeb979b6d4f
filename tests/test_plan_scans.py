"""The flow report's physical plan: every table is read once, with its filters pushed down."""

from __future__ import annotations

import os
import re

from stageflow.plans import flows


def test_every_table_is_scanned_once(spark, data_dir):
    paths = flows.flow_paths(spark, os.path.join(data_dir, "sf0.01"), output=None)
    paths.collect()
    plan = paths._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    scanned = re.findall(r"/(\w+)\.parquet\]", plan)
    assert len(scanned) == len(set(scanned)) == 8
    assert plan.count("EqualTo(start_month") == 8
