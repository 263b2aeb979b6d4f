"""Laws the flow report must obey whatever the data."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stageflow.operators.expand import expand_rows
from stageflow.plans import flows, lineage
from stageflow.plans.flows import PATH_COLUMNS
from tests.conftest import base_session, stage_row, write_dataset


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _as_dict(df, key, value):
    return {tuple(r[k] for k in key): r[value] for r in df.collect()}


def test_raising_threshold_never_adds(spark, sf):
    sweep = flows.flow_paths_confidence_sweep(spark, sf)
    key = ["start_month", "stage1", "stage2", "stage3", "stage4", "stage5", "assignment_phase"]
    by_c = {}
    for r in sweep.collect():
        by_c.setdefault(r.min_confidence, {})[tuple(r[k] for k in key)] = r.value
    levels = sorted(by_c)
    assert levels == [k / 10 for k in range(11)]
    for lo, hi in zip(levels, levels[1:]):
        for path, value in by_c[hi].items():
            assert path in by_c[lo] and by_c[lo][path] >= value


def test_stage_totals_equal_and_flows_balance(spark, sf):
    nodes = flows.flow_nodes(spark, sf)
    totals = {r[0]: r[1] for r in nodes.groupBy("stage_index").agg(F.sum("total")).collect()}
    assert len(set(totals.values())) == 1
    ids = sorted(r.node_id for r in nodes.collect())
    assert ids == list(range(len(ids)))
    from stageflow.plans.diagram import node_flow_balance
    assert all(r.balanced for r in node_flow_balance(spark, sf).collect())


def test_four_links_per_path(spark, sf):
    links = flows.flow_links(spark, sf)
    n_paths = min(30, flows.flow_paths(spark, sf).count())
    assert links.count() == 4 * n_paths
    assert sorted(r.link_id for r in links.collect()) == list(range(4 * n_paths))


def test_lineage_sums_to_paths(spark, sf):
    lin = lineage.session_lineage(spark, sf)
    grouped = lin.groupBy("stage1", "stage2", "stage3", "stage4", "stage5", "assignment_phase").agg(
        F.count(F.lit(1)).alias("rows"), F.round(F.sum("duration") / 60.0, 0).alias("value"))
    kept = grouped.where((F.col("rows") > 10) | (F.col("stage2") == "Linear TV")).drop("rows")
    assert sorted(map(tuple, kept.collect())) == sorted(
        map(tuple, flows.flow_paths(spark, sf).collect()))


def test_partition_count_does_not_matter(spark, sf):
    before = sorted(map(tuple, flows.flow_paths_all_months(spark, sf).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(map(tuple, flows.flow_paths_all_months(spark, sf).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_repeated_usage_rows_change_nothing(spark, scratch):
    raws = [base_session(i) for i in range(11)]
    tables = {
        "session_raw": raws,
        "session_processed": [stage_row(r) for r in raws],
        "session_apv_assign": [stage_row(r, service="Unknown") for r in raws],
        "session_unknown_assign": [stage_row(r, with_season=True) for r in raws],
        "title_update_generic": [dict(smba_id="v1", start_month=raws[0]["start_month"],
                                      title_id="t1", season=1, service="A")],
        "title_app_dist": [dict(smba_id="v1", start_month=raws[0]["start_month"], title_id="t1",
                                season=1, service="A", share=1.0)],
    }
    usage = dict(smba_id="v1", start_month=raws[0]["start_month"], service="A", share=0.5)
    once = write_dataset(spark, os.path.join(scratch, "once"), {**tables, "app_dist": [usage]})
    many = write_dataset(spark, os.path.join(scratch, "many"), {**tables, "app_dist": [usage] * 5})
    a = flows.flow_paths(spark, once, "2024-01-01").collect()
    b = flows.flow_paths(spark, many, "2024-01-01").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert [r.assignment_phase for r in a] == ["phase2a"]


def test_expand_rows_splits_large_weights(spark):
    df = spark.createDataFrame([("a", 3), ("b", 10_000), ("c", 1)], "k string, n long")
    out = expand_rows(df, "n", chunk=64)
    counts = {r.k: r["count"] for r in out.groupBy("k").count().collect()}
    assert counts == {"a": 3, "b": 10_000, "c": 1}
    assert out.columns == ["k"]


def test_validation_before_reading(spark, scratch):
    with pytest.raises(ValueError):
        flows.flow_paths(spark, scratch, "2024-01")
    with pytest.raises(ValueError):
        flows.flow_paths(spark, scratch, "2024-01-15")
    with pytest.raises(ValueError):
        flows.flow_paths(spark, scratch, "2024-01-01", min_confidence=1.5)
    with pytest.raises(ValueError):
        flows.flow_report(spark, scratch, scratch, "2024-13-01")


def test_missing_table_and_column_fail(spark, scratch):
    from stageflow.sources.dataset import SchemaError, load_dataset
    folder = write_dataset(spark, scratch, {})
    assert {r.table_name: r.rows for r in load_dataset(spark, folder).collect()}["app_dist"] == 0
    spark.read.parquet(f"{folder}/app_dist.parquet").drop("service").write.parquet(
        f"{scratch}/broken/app_dist.parquet")
    for name in ["session_raw", "session_processed", "session_apv_assign",
                 "session_unknown_assign", "title_update_specific", "title_update_generic",
                 "title_app_dist"]:
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(
            f"{scratch}/broken/{name}.parquet")
    with pytest.raises(SchemaError, match="app_dist.*service"):
        load_dataset(spark, f"{scratch}/broken")
    with pytest.raises(FileNotFoundError):
        load_dataset(spark, f"{scratch}/nowhere")


def test_check_input_schemas_reports_types(spark, data_dir):
    from stageflow.sources.dataset import check_input_schemas
    rows = check_input_schemas(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert all(r.ok for r in rows)
    assert len(rows) == 12 + 6 + 6 + 7 + 5 + 5 + 5 + 3


def test_flow_report_writes_three_outputs(spark, sf, scratch):
    out = flows.flow_report(spark, sf, scratch)
    rows = {r.output: r.rows for r in out.collect()}
    n = flows.flow_count(spark, sf).first().flows
    assert rows["paths"] == n and rows["links"] == 4 * min(30, n)
    with pytest.raises(FileExistsError):
        flows.flow_report(spark, sf, scratch)


def test_empty_request_writes_empty_outputs(spark, sf, scratch):
    out = flows.flow_report(spark, sf, scratch, month="2020-01-01")
    assert {r.output: r.rows for r in out.collect()} == {"paths": 0, "nodes": 0, "links": 0}
    assert flows.flow_count(spark, sf, "2020-01-01").first().flows == 0


def test_compare_dataset_with_itself(spark, sf):
    rows = flows.compare_dataset_flows(spark, sf, sf).collect()
    assert rows and all(r.diff == 0 for r in rows)


def test_sampled_preview(spark, sf):
    full = flows.approx_flow_paths_sampled(spark, sf, fraction=1.0).select(*PATH_COLUMNS)
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, flows.flow_paths(spark, sf).collect()))
    part = flows.approx_flow_paths_sampled(spark, sf, fraction=0.5).collect()
    assert part and all(r.value >= 0 and r.fraction == 0.5 for r in part)


def test_approx_reach_within_five_percent(spark, sf):
    exact = {tuple(r[:7]): r.viewers for r in lineage.viewer_path_reach(spark, sf).collect()}
    approx = {tuple(r[:7]): r.viewers_estimate
              for r in lineage.approx_viewer_reach(spark, sf).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())


def test_quarantine_splits_every_row(spark, sf, scratch):
    from stageflow.sources.quarantine import quarantine_counts, quarantine_raw_sessions
    clean, bad = os.path.join(scratch, "clean"), os.path.join(scratch, "bad")
    rows = quarantine_raw_sessions(spark, sf, clean, bad).collect()
    counts = {r.output: r.rows for r in quarantine_counts(spark, clean, bad).collect()}
    total = spark.read.parquet(f"{sf}/session_raw.parquet").count()
    assert counts["quarantined"] == len(rows) and counts["clean"] + len(rows) == total
    assert all(r.reasons == sorted(r.reasons) and r.reasons for r in rows)


def test_every_month_table_is_partitioned_by_month(spark, sf, scratch):
    target = os.path.join(scratch, "paths")
    out = flows.flow_paths_all_months(spark, sf, output=target)
    months = {r.start_month.isoformat() for r in out.select("start_month").distinct().collect()}
    folders = {n.split("=", 1)[1] for n in os.listdir(target) if n.startswith("start_month=")}
    assert months == folders


def test_copied_rows_multiply_as_counts(spark, scratch):
    # One session copied 4,000 times in the raw table and 3,000 times at stage 3
    # stands for 12 million joined rows; the report counts them without building them.
    raw = base_session(0)
    tables = {
        "session_raw": [raw] * 4000 + [base_session(i) for i in range(1, 12)],
        "session_processed": [stage_row(raw)] * 3000,
        "session_apv_assign": [stage_row(raw)],
        "session_unknown_assign": [stage_row(raw, with_season=True)],
    }
    folder = write_dataset(spark, scratch, tables)
    rows = sorted(tuple(r) for r in flows.flow_paths(spark, folder, "2024-01-01").collect())
    assert rows == [
        ("A", "A", "A", "A", "A", "none", 12_000_000.0),
        ("A", "A", "NULL", "NULL", "NULL", "none", 11.0),
    ]
    fan = {r.fanout: r.raw_rows for r in lineage.decision_key_fanout(spark, folder).collect()}
    assert fan == {3000: 4000, 1: 11}


def test_as_of_cutoff_ignores_session_time_zone(spark, sf):
    before = sorted(map(tuple, flows.flow_paths_as_of(spark, sf, as_of="2025-08-20 12:00:00").collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = sorted(map(tuple, flows.flow_paths_as_of(
            spark, sf, as_of="2025-08-20 12:00:00").collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_per_title_report_equals_single_title_requests(spark, sf):
    by_title = flows.flow_paths_by_title(spark, sf, output=None).where(
        F.col("start_month") == F.lit("2025-08-01").cast("date"))
    titles = [r.title_id for r in by_title.groupBy("title_id").count()
              .orderBy(F.desc("count"), "title_id").limit(3).collect()]
    assert titles
    for title in titles:
        expected = sorted(map(tuple, flows.flow_paths(spark, sf, "2025-08-01", title,
                                                      output=None).collect()))
        got = sorted(tuple(r[c] for c in PATH_COLUMNS)
                     for r in by_title.where(F.col("title_id") == title).collect())
        assert got == expected


def test_sweep_equals_single_threshold_requests(spark, sf):
    sweep = flows.flow_paths_confidence_sweep(spark, sf).where(
        (F.col("start_month") == F.lit("2025-08-01").cast("date"))
        & (F.col("min_confidence") == F.lit(0.7)))
    got = sorted(tuple(r[c] for c in PATH_COLUMNS) for r in sweep.collect())
    expected = sorted(map(tuple, flows.flow_paths(spark, sf, "2025-08-01", "", 0.7,
                                                  output=None).collect()))
    assert got == expected and got


def test_as_of_after_last_load_equals_report(spark, sf):
    last = spark.read.parquet(f"{sf}/session_raw.parquet").agg(F.max("loaded_at")).first()[0]
    got = sorted(map(tuple, flows.flow_paths_as_of(spark, sf, as_of=last).collect()))
    expected = sorted(map(tuple, flows.flow_paths(spark, sf, output=None).collect()))
    assert got == expected


def test_catalog_dataset_matches_folder(spark, data_dir):
    small = os.path.join(data_dir, "sf0.001")
    for name in ["session_raw", "session_processed", "session_apv_assign",
                 "session_unknown_assign", "title_update_specific", "title_update_generic",
                 "title_app_dist", "app_dist", "service_palette"]:
        spark.read.parquet(f"{small}/{name}.parquet").createOrReplaceGlobalTempView(name)
    got = flows.flow_nodes(spark, "catalog:global_temp")
    expected = flows.flow_nodes(spark, small)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
