"""The flow report worked out row by row in plain Python, as an expectation for tests.

Tables are lists of dicts. Every joined row is written out, so this is slow and
obvious where the library is fast and indirect.
"""

from __future__ import annotations

import math
from collections import defaultdict

import pyarrow.parquet as pq

STAGE_TABLES = ["session_processed", "session_apv_assign", "session_unknown_assign"]
TABLES = ["session_raw", *STAGE_TABLES, "title_update_specific", "title_update_generic",
          "title_app_dist", "app_dist"]


def read_tables(folder: str) -> dict[str, list[dict]]:
    return {name: pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in TABLES}


def _session(row: dict) -> tuple | None:
    key = (row["smba_id"], row["content_id"], row["start_time"])
    return None if None in key else key


def _decision(row: dict) -> tuple | None:
    key = (row["smba_id"], row["title_id"], row["start_month"])
    return None if None in key else (*key, row["season"])


def _index(rows: list[dict], key) -> dict:
    found = defaultdict(list)
    for row in rows:
        if key(row) is not None:
            found[key(row)].append(row)
    return found


def _first_label(service: str | None, content_type: str | None) -> str:
    if service is not None:
        return service
    return "Linear TV" if content_type == "Linear TV" else "NULL"


def _phase(service, specific, generic, candidate, used: bool) -> str:
    if service is not None and specific == service:
        return "phase1"
    if service is not None and generic == service and candidate:
        return "phase2a" if used else "phase2b"
    return "none"


def joined_rows(tables: dict[str, list[dict]], month, title: str = "", confidence: float = 0.0) -> list[dict]:
    """Every joined row of a request: five labels, the phase, the duration and the ``raw`` row behind it."""
    wanted = {name: [r for r in rows if r["start_month"] == month
                     and (not title or name == "app_dist" or r["title_id"] == title)]
              for name, rows in tables.items()}
    stages = [_index(wanted[name], _session) for name in STAGE_TABLES]
    specific = _index(wanted["title_update_specific"], _decision)
    generic = _index(wanted["title_update_generic"], _decision)
    candidates = _index(wanted["title_app_dist"], _decision)
    used = {(r["smba_id"], r["service"]) for r in wanted["app_dist"]}
    none = [{"service": None}]
    result = []
    for raw in wanted["session_raw"]:
        score = raw["app_probability_score"]
        if not (raw["duration"] is not None and raw["duration"] > 30):
            continue
        if confidence and raw["content_type"] != "Linear TV" and (score is None or score < confidence):
            continue
        third, fourth, fifth = (s.get(_session(raw)) or none for s in stages)
        for last in fifth:
            service = last["service"]
            key = _decision(last) if "smba_id" in last else None
            matching = [c for c in candidates.get(key, []) if service is not None and c["service"] == service]
            phases = [_phase(service, a["service"], b["service"], c, (raw["smba_id"], service) in used)
                      for a in specific.get(key) or none for b in generic.get(key) or none
                      for c in matching or [None]]
            for s3 in third:
                for s4 in fourth:
                    for phase in phases:
                        result.append({
                            "stage1": _first_label(raw["old_service"], raw["old_content_type"]),
                            "stage2": _first_label(raw["service"], raw["content_type"]),
                            "stage3": s3["service"] or "NULL" if s3["service"] != "" else "",
                            "stage4": s4["service"] or "NULL" if s4["service"] != "" else "",
                            "stage5": service if service is not None else "NULL",
                            "assignment_phase": phase, "duration": raw["duration"], "raw": raw})
    return result


def path_groups(rows: list[dict]) -> dict[tuple, tuple[int, float]]:
    """Row count and rounded minutes of every path, before rare paths are dropped."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[f"stage{i}"] for i in range(1, 6)) + (row["assignment_phase"],)].append(row["duration"])
    return {path: (len(d), float(math.floor(sum(d) / 60 + 0.5))) for path, d in groups.items()}


def report(rows: list[dict]) -> dict[tuple, float]:
    """The report's paths: over ten joined rows, or linear television at stage 2."""
    return {path: value for path, (count, value) in path_groups(rows).items()
            if count > 10 or path[1] == "Linear TV"}
