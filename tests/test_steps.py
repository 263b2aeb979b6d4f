"""Decision steps and rankings against the row-by-row evaluation, on hand-made and whole tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from stageflow.plans import lineage, steps
from tests.conftest import base_session, stage_row, write_dataset
from tests.plain_report import joined_rows, read_tables, report

MONTH = dt.date(2025, 8, 1)


def test_decisions_join_on_their_key(spark, scratch):
    raws = [base_session(i, start_month=MONTH, season=None if i else 1) for i in range(3)]
    key = dict(smba_id="v1", start_month=MONTH, title_id="t1")
    folder = write_dataset(spark, scratch, {
        "session_raw": raws, "session_unknown_assign": [stage_row(r, with_season=True) for r in raws],
        "title_update_specific": [dict(key, season=1, service="A"), dict(key, season=1, service="B")],
        "title_update_generic": [dict(key, season=None, service="A")] * 2,
        "title_app_dist": [dict(key, season=None, service="A", share=0.5), dict(key, season=1, service="B", share=1.0)],
        "app_dist": [dict(smba_id="v1", start_month=MONTH, service="A", share=1.0)]})

    def found(step) -> dict:
        return {tuple(r)[1:-1]: r.rows for r in step(spark, folder).collect()}

    assert found(steps.join_specific_decision) == {("A", "A"): 1, ("A", "B"): 1, ("A", None): 2}
    assert found(steps.join_generic_decision) == {("A", "A"): 4, ("A", None): 1}
    assert found(steps.join_candidate_evidence) == {("A", "phase2a"): 2, ("A", None): 1}


def test_paths_are_ranked_by_value_and_labels(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    paths = report(joined_rows(read_tables(folder), MONTH))
    order = sorted(paths, key=lambda p: (-paths[p], [label.encode() for label in p]))
    ranked = {tuple(r)[:6]: r["rank"] for r in steps.sort_paths(spark, folder).collect()}
    assert ranked == {path: n for n, path in enumerate(order, 1)}
    totals = Counter()
    for path in order[:30]:
        for stage, label in enumerate(path[:5]):
            totals[stage, label] += paths[path]
    assert {(r.stage_index, r.label): r.total for r in steps.node_totals(spark, folder).collect()} == totals


def test_the_title_filter_keeps_one_title(spark, data_dir):
    rows = steps.filter_title(spark, os.path.join(data_dir, "sf0.001")).select("title_id").collect()
    assert rows and len(set(rows)) == 1


def test_months_without_eligible_sessions_have_a_row(spark, scratch):
    folder = write_dataset(spark, scratch, {"session_raw": [base_session(0, duration=5)]})
    assert [tuple(r)[1:] for r in lineage.unknown_resolution_rate(spark, folder).collect()] == [(0,) * 8 + (0.0,)]
