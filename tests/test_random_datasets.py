"""Random small datasets: the weighted report equals the plain left joins.

Datasets are drawn with few viewers, titles and services so that copies,
competing decisions, null seasons and null services collide often. Path
groups are compared before the support rule, so every joined row counts.
"""

from __future__ import annotations

import datetime as dt
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stageflow.plans import steps
from tests.conftest import write_dataset
from tests.plain_report import joined_rows, path_groups

MONTH = dt.date(2025, 8, 1)
SERVICES = ["A", "B", "Unknown", None]


@st.composite
def datasets(draw):
    viewers = ["v1", "v2"]
    sessions = []
    for i in range(draw(st.integers(1, 6))):
        sessions.append(dict(
            smba_id=draw(st.sampled_from(viewers)), content_id=draw(st.sampled_from(["c1", None])),
            start_time=dt.datetime(2025, 8, 2, 10, i), title_id=draw(st.sampled_from(["t1", "t2"])),
            season=draw(st.sampled_from([1, None])), start_month=MONTH,
            old_service=draw(st.sampled_from(SERVICES)),
            old_content_type=draw(st.sampled_from(["Streaming", "Linear TV"])),
            service=draw(st.sampled_from(SERVICES)),
            content_type=draw(st.sampled_from(["Streaming", "Linear TV", None])),
            duration=draw(st.sampled_from([20, 31, 90, None])), app_probability_score=0.9,
            loaded_at=dt.datetime(2025, 8, 3)))
    raw = [s for s in sessions for _ in range(draw(st.integers(1, 3)))]

    def stage(with_season):
        rows = []
        for s in sessions:
            for _ in range(draw(st.integers(0, 2))):
                row = dict(smba_id=s["smba_id"], content_id=s["content_id"],
                           start_time=s["start_time"], title_id=s["title_id"],
                           start_month=MONTH, service=draw(st.sampled_from(SERVICES)))
                if with_season:
                    row["season"] = draw(st.sampled_from([s["season"], None]))
                rows.append(row)
        return rows

    def keyed(n, with_share=False):
        rows = []
        for _ in range(n):
            row = dict(smba_id=draw(st.sampled_from(viewers)), start_month=MONTH,
                       title_id=draw(st.sampled_from(["t1", "t2"])),
                       season=draw(st.sampled_from([1, None])),
                       service=draw(st.sampled_from(["A", "B"])))
            if with_share:
                row["share"] = 0.5
            rows.append(row)
        return rows

    usage = [dict(smba_id=draw(st.sampled_from(viewers)), start_month=MONTH,
                  service=draw(st.sampled_from(["A", "B", None])), share=1.0)
             for _ in range(draw(st.integers(0, 3)))]
    return {
        "session_raw": raw,
        "session_processed": stage(False),
        "session_apv_assign": stage(False),
        "session_unknown_assign": stage(True),
        "title_update_specific": keyed(draw(st.integers(0, 3))),
        "title_update_generic": keyed(draw(st.integers(0, 3))),
        "title_app_dist": keyed(draw(st.integers(0, 4)), with_share=True),
        "app_dist": usage,
    }


@settings(max_examples=25, deadline=None, derandomize=True,
          suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(tables=datasets())
def test_path_groups_equal_plain_joins(spark, scratch, tables):
    folder = os.path.join(scratch, f"d{len(os.listdir(scratch))}")
    write_dataset(spark, folder, tables)
    got = sorted(tuple(r) for r in steps.aggregate_paths_step(spark, folder).collect())
    want = sorted((*path, *group) for path, group in path_groups(joined_rows(tables, MONTH)).items())
    assert got == want
