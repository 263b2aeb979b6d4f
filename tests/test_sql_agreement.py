"""Every job with an exact answer agrees with its plain SQL statement.

The statements (in the library, beside each job) spell the report the direct
way: one row per joined row, window ranks, unions. They run on DuckDB over
the same Parquet tables. Checked on the sf0.01 tables and on the odd tables
(nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from stageflow.plans import (
    audits,
    audits_sql,
    flows,
)
from stageflow.sources import dataset, dataset_sql, quarantine

TABLES = ["session_raw", "session_processed", "session_apv_assign", "session_unknown_assign",
          "title_update_specific", "title_update_generic", "title_app_dist", "app_dist",
          "service_palette"]

JOBS = {
    "check_input_schemas": (dataset.check_input_schemas, dataset_sql.CHECK_INPUT_SCHEMAS_SQL),
    "stage12_flows": (audits.stage12_flows, audits_sql.STAGE12_FLOWS_SQL),
    "eligibility_breakdown": (audits.eligibility_breakdown, audits_sql.ELIGIBILITY_BREAKDOWN_SQL),
    "duration_anomalies": (audits.duration_anomalies, audits_sql.DURATION_ANOMALIES_SQL),
    "month_misfiled_sessions": (audits.month_misfiled_sessions,
                                audits_sql.MONTH_MISFILED_SESSIONS_SQL),
    "heavy_viewers": (audits.heavy_viewers, audits_sql.HEAVY_VIEWERS_SQL),
    "table_month_profile": (audits.table_month_profile, audits_sql.TABLE_MONTH_PROFILE_SQL),
    "label_variants": (audits.label_variants, audits_sql.LABEL_VARIANTS_SQL),
    "stage_coverage": (audits.stage_coverage, audits_sql.STAGE_COVERAGE_SQL),
    "orphan_stage_rows": (audits.orphan_stage_rows, audits_sql.ORPHAN_STAGE_ROWS_SQL),
    "duplicate_session_keys": (audits.duplicate_session_keys, audits_sql.DUPLICATE_SESSION_KEYS_SQL),
    "title_month_drift": (audits.title_month_drift, audits_sql.TITLE_MONTH_DRIFT_SQL),
    "quarantine_raw_sessions": (quarantine.quarantine_raw_sessions,
                                audits_sql.QUARANTINE_RAW_SESSIONS_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def _duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _folders(data_dir):
    out = [os.path.join(data_dir, "sf0.01")]
    odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, data_dir, name):
    job, sql = JOBS[name]
    for folder in _folders(data_dir):
        df = job(spark, folder)
        cols = ", ".join(f'"{c}"' for c in df.columns)
        expected = _duck(folder).execute(f"SELECT {cols} FROM ({sql}) q").fetchall()
        assert _rows(df.collect()) == _rows(expected), f"{name} differs on {folder}"


def test_month_values_are_dates(spark, data_dir):
    row = flows.flow_paths_all_months(spark, os.path.join(data_dir, "sf0.001")).first()
    assert row is None or isinstance(row.start_month, dt.date)
