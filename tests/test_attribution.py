"""Questions to the final attribution on whole tables and hand-made rows, against plain Python."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from stageflow.plans import attribution
from tests.conftest import MONTH, base_session, stage_row, write_dataset
from tests.plain_report import joined_rows, read_tables
from tests.test_audiences import month_after


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def tables(sf):
    return read_tables(sf)


@pytest.fixture(scope="module")
def rows(tables):
    """Every month's joined rows."""
    return {month: joined_rows(tables, month) for month in {r["start_month"] for r in tables["session_raw"]}}


def equal(frame, keys: int, want: dict) -> bool:
    got = {tuple(r)[:keys]: tuple(r)[keys:] for r in frame.collect()}
    assert got.keys() == want.keys() and want
    assert all(got[key] == pytest.approx(want[key]) for key in want)
    return True


def session_of(raw: dict) -> tuple:
    return raw["smba_id"], raw["content_id"], raw["start_time"]


def restated(month_rows: list[dict]) -> dict:
    labels, latest, reported = defaultdict(set), {}, Counter()
    for row in month_rows:
        key, raw = session_of(row["raw"]), row["raw"]
        labels[key].add(row["stage5"])
        latest[key] = max(latest.get(key, (dt.datetime.min, 0)), (raw["loaded_at"], raw["duration"]))
        reported[row["stage5"]] += row["duration"]
    result = {}
    for label, seconds in reported.items():
        own = [key for key, names in labels.items() if label in names]
        sole = sum(latest[key][1] for key in own if len(labels[key]) == 1)
        contested = sum(latest[key][1] for key in own if len(labels[key]) > 1)
        result[label] = (len(own), seconds / 60, sole / 60, contested / 60)
    return result


def test_restated_minutes_in_whole_tables(spark, sf, rows):
    want = {(month, label): found for month, own in rows.items() for label, found in restated(own).items()}
    assert equal(attribution.service_minutes_restated(spark, sf), 2, want)


def test_restated_minutes_by_hand(spark, scratch):
    later = dict(loaded_at=dt.datetime(2024, 1, 9))
    first, second = base_session(0, duration=600), base_session(1, content_id=None)
    raws = [first, first, {**first, "duration": 120, **later}, {**first, "duration": 60, **later},
            {**first, "duration": 5, "loaded_at": dt.datetime(2024, 2, 1)}, second]
    folder = write_dataset(spark, scratch, {
        "session_raw": raws,
        "session_unknown_assign": [stage_row(first, with_season=True), stage_row(first, "B", with_season=True)]})
    assert equal(attribution.service_minutes_restated(spark, folder), 2, {
        (MONTH, "A"): (1, 23.0, 0.0, 2.0), (MONTH, "B"): (1, 23.0, 0.0, 2.0), (MONTH, "NULL"): (1, 1.0, 1.0, 0.0)})


def test_mix_shift_in_whole_tables(spark, sf, rows):
    mixes = defaultdict(Counter)
    for month, own in rows.items():
        for row in own:
            if row["raw"]["title_id"] is not None:
                mixes[month, row["raw"]["title_id"]][row["stage5"]] += row["duration"]
    want = {}
    for (month, title), now in mixes.items():
        before = mixes.get((month_after(month, -1), title))
        if before:
            shift = sum(abs(now[s] / now.total() - before[s] / before.total()) for s in {*now, *before}) / 2
            want[month, title] = (now.total() / 60, before.total() / 60, round(shift, 6))
    assert equal(attribution.title_mix_shift(spark, sf), 2, want)


def test_mix_shift_by_hand(spark, scratch):
    def viewing(title: str, month: int, **seconds: int) -> tuple[list[dict], list[dict]]:
        raws = [base_session(i, title_id=title, content_id=title, start_month=dt.date(2024, month, 1), duration=n)
                for i, n in enumerate(seconds.values())]
        return raws, [stage_row(r, service, with_season=True) for r, service in zip(raws, seconds)]

    parts = [viewing("same", 1, A=60, B=120), viewing("same", 2, A=120, B=240), viewing("other", 1, A=60),
             viewing("other", 2, B=60), viewing("half", 1, A=60, B=60), viewing("half", 2, A=60),
             viewing("pause", 1, A=60), viewing("pause", 3, A=60), viewing("half", 3, A=60)]
    folder = write_dataset(spark, scratch, {"session_raw": sum((p[0] for p in parts), []),
                                            "session_unknown_assign": sum((p[1] for p in parts), [])})
    got = {(r.title_id, r.start_month.month): r.shift for r in attribution.title_mix_shift(spark, folder).collect()}
    assert got == {("same", 2): 0.0, ("other", 2): 1.0, ("half", 2): 0.5, ("half", 3): 0.0}


def test_score_reliability_in_whole_tables(spark, sf, rows):
    groups = defaultdict(list)
    for month, own in rows.items():
        for row in own:
            score = row["raw"]["app_probability_score"]
            if row["raw"]["content_type"] != "Linear TV" and row["stage2"] not in ("NULL", "Unknown"):
                level = max((k / 10 for k in range(11) if score is not None and score >= k / 10), default=None)
                groups[month, level].append(row)
    want = {}
    for key, own in groups.items():
        kept = [r for r in own if r["stage2"] == r["stage5"]]
        want[key] = (len(own), len(kept), len(kept) / len(own), sum(r["duration"] for r in own) / 60,
                     sum(r["duration"] for r in kept) / 60)
    assert equal(attribution.score_reliability(spark, sf), 2, want)


def test_thresholds_reached(spark):
    scores = [0.3, 0.29, 1.0, 0.0, -0.1, float("nan"), None, 7.0, 0.7]
    frame = spark.createDataFrame([(s,) for s in scores], "app_probability_score double")
    got = [r[0] for r in frame.select(attribution.reached_threshold()).collect()]
    assert got == [0.3, 0.2, 1.0, 0.0, None, None, None, 1.0, 0.7]


def decision_key(row: dict) -> tuple:
    return row["smba_id"], row["start_month"], row["title_id"], row["season"], row["service"]


def filed_session(row: dict) -> tuple | None:
    key = (*session_of(row), row["start_month"])
    return None if None in key else key


def explained_minutes(tables: dict) -> dict:
    specific, generic, candidates = ({decision_key(r) for r in tables[t]} for t in (
        "title_update_specific", "title_update_generic", "title_app_dist"))
    used = {(r["smba_id"], r["start_month"], r["service"]) for r in tables["app_dist"]}
    unknown = {filed_session(r) for r in tables["session_apv_assign"] if r["service"] == "Unknown"}
    lengths = defaultdict(int)
    for r in tables["session_raw"]:
        if r["duration"] is not None and r["duration"] > 30:
            lengths[filed_session(r)] = max(lengths[filed_session(r)], r["duration"])
    sessions = defaultdict(set)
    for r in tables["session_unknown_assign"]:
        key = filed_session(r)
        if key and key in unknown and key in lengths:
            sessions[decision_key(r)].add(key)
    result = {}
    for phase, keys in (("phase1", specific), (None, generic)):
        for key in keys:
            own = phase or ("none" if key in specific or key not in candidates
                            else "phase2a" if (key[0], key[1], key[4]) in used else "phase2b")
            found = sessions[key] if own != "none" else ()
            result[own, *key] = (len(found), sum(lengths[s] for s in found) / 60)
    return result


def test_decision_minutes_in_whole_tables(spark, sf, tables):
    want = explained_minutes(tables)
    assert {k[0] for k, v in want.items() if v[0]} == {"phase1", "phase2a", "phase2b"}
    assert equal(attribution.decision_minutes(spark, sf), 6, want)


def backing(tables: dict) -> dict:
    known = defaultdict(set)
    for r in tables["session_apv_assign"]:
        if r["service"] not in (None, "Unknown"):
            known[filed_session(r)].add(r["service"])
    titles = defaultdict(lambda: defaultdict(set))
    for r in tables["session_raw"]:
        for service in known.get(filed_session(r), ()) if filed_session(r) else ():
            titles[r["smba_id"], r["title_id"], r["season"]][r["content_id"], r["start_time"]].add(
                (service, r["start_month"]))
    result = {}
    for key in {decision_key(r) for r in tables["title_update_specific"]}:
        viewer, month, title, season, service = key
        services = [{s for s, m in found if m <= month} for found in titles[viewer, title, season].values()]
        counts = Counter(s for own in services for s in own)
        most = max(counts.values(), default=0)
        result[key] = (sum(map(bool, services)), counts[service], sorted(s for s, n in counts.items() if n == most))
    return result


def test_history_in_whole_tables(spark, sf, tables):
    got = {tuple(r)[:5]: tuple(r)[5:] for r in attribution.history_behind_decisions(spark, sf).collect()}
    want = backing(tables)
    assert got == want and any(found[1] for found in want.values())


def test_history_by_hand(spark, scratch):
    def seen(minute: int, service: str | None, month: int = 1) -> tuple[dict, dict]:
        raw = base_session(minute, start_month=dt.date(2024, month, 1), season=None, duration=1)
        return raw, stage_row(raw, service)

    pairs = [seen(0, "A"), seen(0, "A"), seen(0, "B"), seen(1, "B", 2), seen(2, "Unknown"), seen(3, None),
             seen(4, "B", 3), seen(0, "A", 2)]
    decisions = [dict(smba_id="v1", start_month=dt.date(2024, month, 1), title_id=title, season=None, service="A")
                 for month, title in ((1, "t1"), (2, "t1"), (2, "t2"))]
    folder = write_dataset(spark, scratch, {
        "session_raw": [p[0] for p in pairs], "session_apv_assign": [p[1] for p in pairs],
        "title_update_specific": decisions * 2})
    got = {(r.title_id, r.start_month.month): tuple(r)[5:]
           for r in attribution.history_behind_decisions(spark, folder).collect()}
    assert got == {("t1", 1): (1, 1, ["A", "B"]), ("t1", 2): (2, 1, ["B"]), ("t2", 2): (0, 0, [])}
