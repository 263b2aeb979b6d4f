"""Shared fixtures: one local Spark session and helpers to build small datasets."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from stageflow.sources.schemas import declared_schema


def _data_dir() -> str:
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return value


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _data_dir()


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("stageflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None and not session.conf.get(
            "spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stageflow-ckpt-"))
    yield session


@pytest.fixture()
def scratch():
    """A fresh folder for one test's own output."""
    return tempfile.mkdtemp(prefix="stageflow-test-")


MONTH = dt.date(2024, 1, 1)


def base_session(i: int, **overrides) -> dict:
    """One raw session of the base viewer: service A at both raw stages."""
    row = dict(
        smba_id="v1", content_id="c1",
        start_time=dt.datetime(2024, 1, 2, 10, 0, 0) + dt.timedelta(minutes=i),
        title_id="t1", season=1, start_month=MONTH,
        old_service="A", old_content_type="Streaming", service="A", content_type="Streaming",
        duration=60, app_probability_score=0.9,
        loaded_at=dt.datetime(2024, 1, 3, 0, 0, 0),
    )
    row.update(overrides)
    return row


def stage_row(raw: dict, service: str | None = "A", with_season: bool = False, **overrides) -> dict:
    row = dict(smba_id=raw["smba_id"], content_id=raw["content_id"], start_time=raw["start_time"],
               title_id=raw["title_id"], start_month=raw["start_month"], service=service)
    if with_season:
        row["season"] = raw["season"]
    row.update(overrides)
    return row


_ARROW_TYPES = {
    "string": pa.string(), "bigint": pa.int64(), "double": pa.float64(), "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_dataset(spark: SparkSession, folder: str, tables: dict[str, list[dict]]) -> str:
    """Write the eight input tables (and the palette) of a small dataset as Parquet files."""
    names = ["session_raw", "session_processed", "session_apv_assign", "session_unknown_assign",
             "title_update_specific", "title_update_generic", "title_app_dist", "app_dist",
             "service_palette"]
    os.makedirs(folder, exist_ok=True)
    for name in names:
        schema = declared_schema(name)
        arrow_schema = pa.schema([(f.name, _ARROW_TYPES[f.dataType.simpleString()])
                                  for f in schema.fields])
        rows = tables.get(name, [])
        columns = {f.name: [r.get(f.name) for r in rows] for f in schema.fields}
        pq.write_table(pa.table(columns, schema=arrow_schema), f"{folder}/{name}.parquet")
    return folder
