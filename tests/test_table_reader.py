"""The table reader keeps fractions, notices changed tables and lets filters reach the scan."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stageflow.plans import audits, flows, steps
from stageflow.sources import dataset, quarantine
from tests.conftest import base_session, stage_row, write_dataset


def test_fractional_durations_count_in_full(spark, scratch):
    raw = [base_session(i) for i in range(12)]
    folder = write_dataset(spark, os.path.join(scratch, "d"), {
        "session_raw": raw, "session_unknown_assign": [stage_row(r, with_season=True) for r in raw]})
    file = f"{folder}/session_raw.parquet"
    table = pq.read_table(file)
    place = table.schema.get_field_index("duration")
    pq.write_table(table.set_column(place, "duration", pa.array([30.5] * 12)), file)
    paths = flows.flow_paths(spark, folder, month="2024-01-01", output=None).collect()
    assert [r.value for r in paths] == [6.0]


def test_a_column_dropped_during_the_session_is_noticed(spark, scratch):
    folder = write_dataset(spark, os.path.join(scratch, "d"), {"session_raw": [base_session(0)]})
    assert dataset.check_input_schemas(spark, folder).where("not ok").count() == 0
    file = f"{folder}/session_processed.parquet"
    pq.write_table(pq.read_table(file).drop_columns(["service"]), file)
    bad = dataset.check_input_schemas(spark, folder).where("not ok").collect()
    assert [(r.table_name, r.column_name, r.found_type) for r in bad] == [("session_processed", "service", None)]
    with pytest.raises(dataset.SchemaError):
        flows.flow_paths(spark, folder, month="2024-01-01")


def test_columns_beyond_the_declared_ones_count_and_are_kept(spark, scratch):
    folder = write_dataset(spark, os.path.join(scratch, "d"), {"session_raw": [base_session(0), base_session(0)]})
    file = f"{folder}/session_raw.parquet"
    table = pq.read_table(file)
    pq.write_table(table.append_column("reasons", pa.array(["a", "b"])), file)
    found = audits.duplicate_session_keys(spark, folder).where("table_name = 'session_raw'").first()
    assert (found.exact_repeats, found.conflicting_keys) == (0, 1)
    clean = os.path.join(scratch, "clean")
    assert quarantine.quarantine_raw_sessions(spark, folder, clean, None).count() == 0
    kept = spark.read.parquet(clean)
    assert kept.columns == [*table.column_names, "reasons"]
    assert sorted(r.reasons for r in kept.collect()) == ["a", "b"]


def test_duration_filter_reaches_the_scan(spark, data_dir):
    plan = steps.filter_duration(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().toString()
    assert "GreaterThan(duration,30)" in plan


def test_requests_with_similar_titles_have_names_of_their_own():
    titles = ["", "all", "a/b", "a_b", "a%2Fb"]
    names = {flows.request_name(flows.FlowRequest.of("2024-01-01", title, 0.0)) for title in titles}
    assert len(names) == len(titles) and not any("/" in n for n in names)
