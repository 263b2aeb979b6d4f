"""The flow report on small hand-built datasets, one rule at a time.

Every dataset starts from the same base: 11 sessions of one viewer with
distinct start times, content c1, title t1, season 1, month 2024-01-01,
duration 60 s, score 0.9, content type 'Streaming' and service A at all five
stages, and no decision or evidence rows.
"""

from __future__ import annotations

import datetime as dt

import pytest

from stageflow.plans.flows import flow_paths
from tests.conftest import MONTH, base_session, stage_row, write_dataset

A5 = ("A", "A", "A", "A", "A")


def build(n=11, raw=None, s3=None, s4=None, s5=None, **extra):
    raws = [base_session(i, **(raw or {})) for i in range(n)]
    return {
        "session_raw": raws,
        "session_processed": [stage_row(r, **(s3 or {})) for r in raws],
        "session_apv_assign": [stage_row(r, **(s4 or {})) for r in raws],
        "session_unknown_assign": [stage_row(r, with_season=True, **(s5 or {})) for r in raws],
        **extra,
    }


def decision(service, **kw):
    row = dict(smba_id="v1", start_month=MONTH, title_id="t1", season=1, service=service)
    row.update(kw)
    return row


def candidate(service, **kw):
    return {**decision(service, **kw), "share": 0.5}


def usage(service):
    return dict(smba_id="v1", start_month=MONTH, service=service, share=1.0)


def run(spark, scratch, tables, title="", conf=0.0):
    loc = write_dataset(spark, scratch, tables)
    rows = flow_paths(spark, loc, "2024-01-01", title, conf).collect()
    return sorted((tuple(r[:5]), r[5], r[6]) for r in rows)


CASES = {
    "base": (build(), {}, [(A5, "none", 11.0)]),
    "ten_sessions_dropped": (build(n=10), {}, []),
    "duration_exactly_30_dropped": (build(raw={"duration": 30}), {}, []),
    "duration_31_rounds": (build(raw={"duration": 31}), {}, [(A5, "none", 6.0)]),
    "half_minute_rounds_up": (build(n=15, raw={"duration": 34}), {}, [(A5, "none", 9.0)]),
    "null_score_at_zero": (build(raw={"app_probability_score": None}), {}, [(A5, "none", 11.0)]),
    "null_score_fails_threshold": (build(raw={"app_probability_score": None}), {"conf": 0.5}, []),
    "score_equal_threshold_passes": (build(raw={"app_probability_score": 0.5}), {"conf": 0.5},
                                     [(A5, "none", 11.0)]),
    "linear_bypass": (build(raw={"app_probability_score": 0.1, "content_type": "Linear TV"}),
                      {"conf": 0.5}, [(A5, "none", 11.0)]),
    "old_linear_no_bypass": (build(raw={"app_probability_score": 0.1,
                                        "old_content_type": "Linear TV"}), {"conf": 0.5}, []),
    "linear_exemption": ({"session_raw": [base_session(0, service=None, content_type="Linear TV")]},
                         {}, [(("A", "Linear TV", "NULL", "NULL", "NULL"), "none", 1.0)]),
    "linear_content_named_service_not_exempt": (
        build(n=1, raw={"content_type": "Linear TV"}), {}, []),
    "stage1_linear_fallback": (
        build(raw={"old_service": None, "service": None, "old_content_type": "Linear TV"}), {},
        [(("Linear TV", "NULL", "A", "A", "A"), "none", 11.0)]),
    "null_content_never_matches": (
        build(raw={"content_id": None}, s3={"content_id": None}, s4={"content_id": None},
              s5={"content_id": None}), {}, [(("A", "A", "NULL", "NULL", "NULL"), "none", 11.0)]),
    "specific_phase1": (build(title_update_specific=[decision("A")],
                              title_update_generic=[decision("A")],
                              title_app_dist=[candidate("A")], app_dist=[usage("A")]),
                        {}, [(A5, "phase1", 11.0)]),
    "null_season_matches_null_season": (
        build(raw={"season": None}, s5={"season": None},
              title_update_specific=[decision("A", season=None)]), {}, [(A5, "phase1", 11.0)]),
    "null_title_never_matches": (
        build(raw={"title_id": None}, s3={"title_id": None}, s4={"title_id": None},
              s5={"title_id": None}, title_update_specific=[decision("A", title_id=None)]),
        {}, [(A5, "none", 11.0)]),
    "phase2a_with_usage": (
        build(s4={"service": "Unknown"}, title_update_generic=[decision("A")],
              title_app_dist=[candidate("A")], app_dist=[usage("A"), usage("A")]),
        {}, [(("A", "A", "A", "Unknown", "A"), "phase2a", 11.0)]),
    "phase2b_usage_of_other_service": (
        build(s4={"service": "Unknown"}, title_update_specific=[decision("B")],
              title_update_generic=[decision("A")],
              title_app_dist=[candidate("A"), candidate("B")], app_dist=[usage("B")]),
        {}, [(("A", "A", "A", "Unknown", "A"), "phase2b", 11.0)]),
    "generic_without_candidate_is_none": (
        build(title_update_generic=[decision("A")], app_dist=[usage("A")]),
        {}, [(A5, "none", 11.0)]),
    "competing_specific_decisions_split": (
        build(title_update_specific=[decision("A"), decision("B")]), {},
        [(A5, "none", 11.0), (A5, "phase1", 11.0)]),
    "title_filter_cuts_each_table": (build(s3={"title_id": "t2"}), {"title": "t1"},
                                     [(("A", "A", "NULL", "A", "A"), "none", 11.0)]),
    "no_title_filter_keeps_changed_title": (build(s3={"title_id": "t2"}), {}, [(A5, "none", 11.0)]),
    "month_cut_per_table": (build(s3={"start_month": dt.date(2023, 12, 1)}), {},
                            [(("A", "A", "NULL", "A", "A"), "none", 11.0)]),
    "decision_key_from_stage5": (
        build(s5={"season": 2}, title_update_specific=[decision("A", season=2)]), {},
        [(A5, "phase1", 11.0)]),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_edge_case(spark, scratch, case):
    tables, params, expected = CASES[case]
    assert run(spark, scratch, tables, **params) == expected


def test_repeated_stage_rows_multiply(spark, scratch):
    raws = [base_session(i) for i in range(6)]
    tables = {
        "session_raw": raws,
        "session_processed": [stage_row(r) for r in raws for _ in range(2)],
        "session_apv_assign": [stage_row(r) for r in raws],
        "session_unknown_assign": [stage_row(r, with_season=True) for r in raws],
    }
    assert run(spark, scratch, tables) == [(A5, "none", 12.0)]


def test_missing_stage_row_shows_null_label(spark, scratch):
    tables = build()
    tables["session_processed"] = []
    assert run(spark, scratch, tables) == [(("A", "A", "NULL", "A", "A"), "none", 11.0)]


def test_text_null_label_is_a_label(spark, scratch):
    # A service really named 'NULL' groups with missing rows; 'Unknown' is ordinary.
    tables = build(s3={"service": "NULL"})
    assert run(spark, scratch, tables) == [(("A", "A", "NULL", "A", "A"), "none", 11.0)]
