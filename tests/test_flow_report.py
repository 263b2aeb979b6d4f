"""The flow report on whole test tables against the row-by-row evaluation."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from stageflow.plans import flows
from tests.plain_report import joined_rows, read_tables, report

MONTH = dt.date(2025, 8, 1)


@pytest.fixture(scope="module")
def tables(data_dir):
    return read_tables(os.path.join(data_dir, "sf0.01"))


@pytest.mark.parametrize("confidence", [0.0, 0.7])
def test_every_path_and_its_minutes(spark, data_dir, tables, confidence):
    got = flows.flow_paths(spark, os.path.join(data_dir, "sf0.01"), min_confidence=confidence).collect()
    assert {tuple(r)[:-1]: r.value for r in got} == report(joined_rows(tables, MONTH, confidence=confidence))


def test_a_title_that_exists(spark, data_dir, tables):
    titles = [r["title_id"] for r in tables["session_raw"] if r["start_month"] == MONTH and r["title_id"]]
    title = max(sorted(set(titles)), key=titles.count)
    got = flows.flow_paths(spark, os.path.join(data_dir, "sf0.01"), title_id=title).collect()
    want = report(joined_rows(tables, MONTH, title))
    assert want and {tuple(r)[:-1]: r.value for r in got} == want


def test_every_month_at_once(spark, data_dir, tables):
    got = flows.flow_paths_all_months(spark, os.path.join(data_dir, "sf0.01")).collect()
    months = {r["start_month"] for r in tables["session_raw"]}
    want = {(month, *path, value) for month in months for path, value in report(joined_rows(tables, month)).items()}
    names = ["start_month", "stage1", "stage2", "stage3", "stage4", "stage5", "assignment_phase", "value"]
    assert {tuple(r[n] for n in names) for r in got} == want
