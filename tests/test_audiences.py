"""Viewer counts on whole tables and on hand-made rows, against plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import re
from collections import defaultdict

import pytest

from stageflow.plans import audiences
from tests.conftest import base_session, stage_row, write_dataset
from tests.plain_report import joined_rows, read_tables


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def tables(sf):
    return read_tables(sf)


@pytest.fixture(scope="module")
def viewers(tables):
    """Viewers of every final service by month and service."""
    found = defaultdict(set)
    for month in {r["start_month"] for r in tables["session_raw"]}:
        for row in joined_rows(tables, month):
            if row["stage5"] not in ("NULL", "Unknown"):
                found[month, row["stage5"]].add(row["raw"]["smba_id"])
    return found


def month_after(month: dt.date, by: int = 1) -> dt.date:
    number = month.year * 12 + month.month - 1 + by
    return dt.date(number // 12, number % 12 + 1, 1)


def concurrent(raw: list[dict]) -> dict:
    """Overlaps found by looking at every moment when something starts or ends."""
    sessions = defaultdict(dict)
    for r in raw:
        if r["duration"] is not None and r["duration"] > 30:
            own, key = sessions[r["start_month"], r["smba_id"]], (r["content_id"], r["start_time"])
            own[key] = max(own.get(key, 0), r["duration"])
    result = {}
    for viewer, own in sessions.items():
        spans = [(start, start + dt.timedelta(seconds=d)) for (_, start), d in own.items()]
        steps = defaultdict(int)
        for start, end in spans:
            steps[start] += 1
            steps[end] -= 1
        times = sorted(steps)
        running = list(itertools.accumulate(steps[t] for t in times))
        on = sum((b - a).total_seconds() for a, b, n in zip(times, times[1:], running) if n)
        if max(running) > 1:
            result[viewer] = (len(own), sum(own.values()) / 60, on / 60, max(running))
    return result


def as_found(frame) -> dict:
    return {(r.start_month, r.smba_id): tuple(r)[2:] for r in frame.collect()}


def test_overlaps_in_whole_tables(spark, sf, tables):
    want = concurrent(tables["session_raw"])
    got = as_found(audiences.concurrent_viewing(spark, sf))
    assert got.keys() == want.keys() and want
    assert all(got[viewer] == pytest.approx(want[viewer]) for viewer in want)


def test_overlaps_by_hand(spark, scratch):
    def session(viewer, start, seconds, content="c", **other):
        return base_session(0, smba_id=viewer, content_id=content, duration=seconds,
                            start_time=dt.datetime(2024, 1, 31, 22) + dt.timedelta(seconds=start), **other)

    rows = [
        session("touching", 0, 60), session("touching", 60, 60),
        # Over three hours and into the next month, with a short one in the first and the last hour.
        session("long", 0, 4 * 3600), session("long", 10, 40, "d"), session("long", 3 * 3600, 50, None),
        session("long", 5 * 3600, 100),
        session("copies", 0, 60), session("copies", 0, 90), session("copies", 0, 90),
        session("short", 0, 60), session("short", 10, 30, "d"), session("short", 20, None, "e"),
        session("months", 0, 60), session("months", 0, 60, "d", start_month=dt.date(2024, 2, 1)),
        session("three", 0, 100, "a"), session("three", 0, 100, "b"), session("three", 0, 100, None),
        session("three", 0, 50, None),
    ]
    folder = write_dataset(spark, scratch, {"session_raw": rows})
    month = dt.date(2024, 1, 1)
    assert as_found(audiences.concurrent_viewing(spark, folder)) == {
        (month, "long"): pytest.approx((4, (4 * 3600 + 190) / 60, (4 * 3600 + 100) / 60, 2)),
        (month, "three"): pytest.approx((3, 5.0, 100 / 60, 3))}


def test_overlaps_do_not_depend_on_the_time_zone(spark, scratch):
    # Clocks in this zone went forward by an hour on that night.
    start = dt.datetime(2024, 3, 10, 1, 50)
    rows = [base_session(0, start_time=start, duration=1200),
            base_session(0, start_time=start + dt.timedelta(minutes=15), duration=1200)]
    folder = write_dataset(spark, scratch, {"session_raw": rows})
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [tuple(r)[2:] for r in audiences.concurrent_viewing(spark, folder).collect()] == [(2, 40.0, 35.0, 2)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def movement(viewers: dict, months: set) -> dict:
    result = {}
    for month, service in itertools.product(months, {s for _, s in viewers}):
        now, last = (viewers.get((m, service), set()) for m in (month, month_after(month, -1)))
        earlier = set().union(*(v for (m, s), v in viewers.items() if s == service and m < month))
        if now or last:
            result[month, service] = (len(now), len(now - earlier), len(now & last), len(now & earlier - last),
                                      len(last - now))
    return result


def test_movement_in_whole_tables(spark, sf, tables, viewers):
    got = {tuple(r)[:2]: tuple(r)[2:] for r in audiences.service_audience_movement(spark, sf).collect()}
    assert got == movement(viewers, {r["start_month"] for r in tables["session_raw"]})


def watched(**months: str) -> dict:
    """Tables in which each viewer watches service A in the months given by their numbers."""
    raws = [base_session(i, smba_id=viewer, start_month=dt.date(2024, int(month), 1))
            for viewer, numbers in months.items() for i, month in enumerate(numbers)]
    return {"session_raw": raws * 2, "session_unknown_assign": [stage_row(r, with_season=True) for r in raws] * 2}


def test_movement_by_hand(spark, scratch):
    tables = watched(steady="123", back="13", gone="1", late="3")
    tables["session_raw"].append(base_session(0, start_month=dt.date(2024, 6, 1), duration=5))
    folder = write_dataset(spark, scratch, tables)
    got = {r.start_month.month: tuple(r)[2:] for r in audiences.service_audience_movement(spark, folder).collect()}
    # Nobody watched in June, nor in May; April has no raw rows and so no lost viewers either.
    assert got == {1: (3, 3, 0, 0, 0), 2: (1, 0, 1, 0, 2), 3: (3, 1, 1, 1, 0)}


def test_overlap_in_whole_tables(spark, sf, viewers):
    want = {}
    for (month, a), (other, b) in itertools.combinations(sorted(viewers, key=lambda k: (k[0], k[1].encode())), 2):
        both = viewers[month, a] & viewers[other, b]
        if month == other and both:
            one, two = viewers[month, a], viewers[month, b]
            want[month, a, b] = (len(one), len(two), len(both), len(both) / len(one | two))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in audiences.service_audience_overlap(spark, sf).collect()}
    assert got == want and want


def test_larger_tables_are_swept_by_more_tasks(spark, data_dir, monkeypatch):
    folder = os.path.join(data_dir, "sf0.001")
    whole = sorted(audiences.concurrent_viewing(spark, folder).collect())
    rows = spark.read.parquet(f"{folder}/session_raw.parquet").count()
    monkeypatch.setattr(audiences, "MOMENTS_PER_TASK", rows // 10, raising=False)
    parts = audiences.concurrent_viewing(spark, folder)
    plan = parts._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(start_month#\d+, smba_id#\d+, hour#\d+L?, 2[01]\), REPARTITION_BY_NUM", plan)
    assert sorted(parts.collect()) == whole
