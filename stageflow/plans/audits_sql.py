"""Plain SQL statements of the input-table audits, for tests on DuckDB."""

from stageflow.plans.flows import DEFAULT_MONTH

_STAGE_LABEL_1 = "COALESCE(old_service, CASE WHEN old_content_type = 'Linear TV' THEN 'Linear TV' END, 'NULL')"
_STAGE_LABEL_2 = "COALESCE(service, CASE WHEN content_type = 'Linear TV' THEN 'Linear TV' END, 'NULL')"
_TABLES = ("session_raw", "session_processed", "session_apv_assign", "session_unknown_assign",
           "title_update_specific", "title_update_generic", "title_app_dist", "app_dist")
_STAGES = ("session_processed", "session_apv_assign", "session_unknown_assign")

STAGE12_FLOWS_SQL = f"""
SELECT {_STAGE_LABEL_1} AS stage1, {_STAGE_LABEL_2} AS stage2, COUNT(*) AS sessions,
       ROUND(SUM(duration)::DOUBLE / 60) AS value
FROM session_raw WHERE start_month = DATE '{DEFAULT_MONTH}' AND duration > 30
GROUP BY ALL
"""

ELIGIBILITY_BREAKDOWN_SQL = """
SELECT start_month, COUNT(*) AS rows,
       SUM(CASE WHEN duration IS NULL THEN 1 ELSE 0 END)::BIGINT AS no_duration,
       SUM(CASE WHEN duration <= 30 THEN 1 ELSE 0 END)::BIGINT AS too_short,
       0::BIGINT AS low_confidence,
       SUM(CASE WHEN duration > 30 THEN 1 ELSE 0 END)::BIGINT AS eligible,
       0::BIGINT AS linear_bypass
FROM session_raw GROUP BY start_month
"""

DURATION_ANOMALIES_SQL = """
SELECT start_month, COUNT(*) AS rows,
       SUM(CASE WHEN duration IS NULL THEN 1 ELSE 0 END)::BIGINT AS null_duration,
       SUM(CASE WHEN duration < 0 THEN 1 ELSE 0 END)::BIGINT AS negative,
       SUM(CASE WHEN duration = 0 THEN 1 ELSE 0 END)::BIGINT AS zero,
       SUM(CASE WHEN duration BETWEEN 1 AND 29 THEN 1 ELSE 0 END)::BIGINT AS short,
       SUM(CASE WHEN duration = 30 THEN 1 ELSE 0 END)::BIGINT AS exactly_30,
       SUM(CASE WHEN duration > 86400 THEN 1 ELSE 0 END)::BIGINT AS over_day
FROM session_raw GROUP BY start_month
"""

MONTH_MISFILED_SESSIONS_SQL = """
SELECT start_month, COUNT(*) AS rows,
       SUM(CASE WHEN start_month <> date_trunc('month', start_time)::DATE THEN 1 ELSE 0 END)::BIGINT
           AS misfiled,
       MIN(CASE WHEN start_month <> date_trunc('month', start_time)::DATE THEN start_time END)
           AS first_start,
       MAX(CASE WHEN start_month <> date_trunc('month', start_time)::DATE THEN start_time END)
           AS last_start
FROM session_raw GROUP BY start_month
"""

HEAVY_VIEWERS_SQL = """
WITH v AS (SELECT start_month, smba_id, SUM(duration) AS s FROM session_raw
           WHERE duration > 30 GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY start_month ORDER BY s DESC, smba_id) AS rank,
             SUM(s) OVER (PARTITION BY start_month) AS t FROM v)
SELECT start_month, rank, smba_id, s::DOUBLE / 60 AS minutes, s::DOUBLE / t::DOUBLE AS share
FROM r WHERE rank <= 20
"""

TABLE_MONTH_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, start_month, COUNT(*) AS rows,
              COUNT(DISTINCT smba_id) AS viewers,
              SUM(CASE WHEN service IS NULL THEN 1 ELSE 0 END)::BIGINT AS null_service
       FROM {t} GROUP BY start_month"""
    for t in _TABLES
)

LABEL_VARIANTS_SQL = """
WITH cells AS (
    SELECT old_service AS label FROM session_raw
    UNION ALL SELECT service FROM session_raw
    UNION ALL SELECT service FROM session_processed
    UNION ALL SELECT service FROM session_apv_assign
    UNION ALL SELECT service FROM session_unknown_assign
    UNION ALL SELECT service FROM title_update_specific
    UNION ALL SELECT service FROM title_update_generic
    UNION ALL SELECT service FROM title_app_dist
    UNION ALL SELECT service FROM app_dist
)
SELECT lower(regexp_replace(label, '^\\s+|\\s+$', '', 'g')) AS normal_form,
       list_sort(list(DISTINCT label)) AS variants, COUNT(*) AS rows
FROM cells WHERE label IS NOT NULL
GROUP BY 1 HAVING COUNT(DISTINCT label) >= 2
"""

_STAGE_UNION = " UNION ALL ".join(
    f"SELECT '{t}' AS stage_table, smba_id, content_id, start_time, start_month, title_id, "
    f"{'season' if t == 'session_unknown_assign' else 'NULL::BIGINT'} AS season FROM {t}"
    for t in _STAGES
)

STAGE_COVERAGE_SQL = f"""
WITH keys AS (SELECT DISTINCT start_month, smba_id, content_id, start_time FROM session_raw),
st AS ({_STAGE_UNION}),
tables AS (SELECT DISTINCT stage_table FROM st),
c AS (
    SELECT k.start_month, t.stage_table,
           (SELECT COUNT(*) FROM st s WHERE s.stage_table = t.stage_table
              AND s.smba_id = k.smba_id AND s.content_id = k.content_id
              AND s.start_time = k.start_time AND s.start_month = k.start_month) AS n
    FROM keys k, tables t
)
SELECT start_month, stage_table, COUNT(*) AS sessions,
       SUM(CASE WHEN n = 0 THEN 1 ELSE 0 END)::BIGINT AS missing,
       SUM(CASE WHEN n = 1 THEN 1 ELSE 0 END)::BIGINT AS single,
       SUM(CASE WHEN n > 1 THEN 1 ELSE 0 END)::BIGINT AS multiple
FROM c GROUP BY ALL
"""

ORPHAN_STAGE_ROWS_SQL = f"""
WITH st AS ({_STAGE_UNION}),
rk AS (SELECT DISTINCT smba_id, content_id, start_time FROM session_raw)
SELECT stage_table, start_month, COUNT(*) AS rows,
       SUM(CASE WHEN smba_id IS NULL OR content_id IS NULL OR start_time IS NULL
                THEN 1 ELSE 0 END)::BIGINT AS null_key_rows,
       SUM(CASE WHEN smba_id IS NOT NULL AND content_id IS NOT NULL AND start_time IS NOT NULL
                 AND NOT EXISTS (SELECT 1 FROM rk WHERE rk.smba_id = st.smba_id
                                 AND rk.content_id = st.content_id
                                 AND rk.start_time = st.start_time)
                THEN 1 ELSE 0 END)::BIGINT AS orphan_rows
FROM st GROUP BY ALL
"""

DUPLICATE_SESSION_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS rows,
              (SELECT COUNT(*) FROM {t} WHERE smba_id IS NOT NULL AND content_id IS NOT NULL
                  AND start_time IS NOT NULL) AS keyed_rows,
              (SELECT COUNT(*) FROM (SELECT DISTINCT smba_id, content_id, start_time FROM {t}
                  WHERE smba_id IS NOT NULL AND content_id IS NOT NULL AND start_time IS NOT NULL))
                  AS distinct_keys,
              (SELECT COUNT(*) FROM (SELECT 1 FROM {t} WHERE smba_id IS NOT NULL
                  AND content_id IS NOT NULL AND start_time IS NOT NULL
                  GROUP BY smba_id, content_id, start_time HAVING COUNT(*) > 1)) AS repeated_keys,
              (SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t}))
                  AS exact_repeats,
              (SELECT COUNT(*) FROM (SELECT 1 FROM (SELECT DISTINCT * FROM {t}) d
                  WHERE smba_id IS NOT NULL AND content_id IS NOT NULL AND start_time IS NOT NULL
                  GROUP BY smba_id, content_id, start_time HAVING COUNT(*) > 1)) AS conflicting_keys"""
    for t in ("session_raw", "session_processed", "session_apv_assign", "session_unknown_assign")
)

TITLE_MONTH_DRIFT_SQL = f"""
WITH st AS ({_STAGE_UNION})
SELECT s.stage_table, r.start_month, COUNT(*) AS pairs,
       SUM(CASE WHEN s.title_id IS DISTINCT FROM r.title_id THEN 1 ELSE 0 END)::BIGINT AS title_changed,
       SUM(CASE WHEN s.start_month <> r.start_month THEN 1 ELSE 0 END)::BIGINT AS month_changed,
       CASE WHEN s.stage_table = 'session_unknown_assign'
            THEN SUM(CASE WHEN s.season IS DISTINCT FROM r.season THEN 1 ELSE 0 END)::BIGINT
       END AS season_changed
FROM st s JOIN session_raw r
  ON s.smba_id = r.smba_id AND s.content_id = r.content_id AND s.start_time = r.start_time
GROUP BY s.stage_table, r.start_month
"""

QUARANTINE_RAW_SESSIONS_SQL = """
SELECT smba_id, content_id, start_time, start_month, loaded_at, reasons FROM (
    SELECT *, list_filter([
        CASE WHEN duration IS NULL OR duration < 0 THEN 'bad_duration' END,
        CASE WHEN start_month IS NULL OR day(start_month) <> 1 THEN 'bad_month' END,
        CASE WHEN app_probability_score IS NOT NULL
                  AND (app_probability_score < 0 OR app_probability_score > 1) THEN 'bad_score' END,
        CASE WHEN smba_id IS NULL OR content_id IS NULL OR start_time IS NULL THEN 'missing_key' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM session_raw
) WHERE len(reasons) > 0
"""
