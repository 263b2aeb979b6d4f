"""A table of monthly results whose months are replaced in one step.

Each write puts its months into a new folder of their own. Which folder holds
which month is listed in a small version file, and a write takes effect when its
version file appears under the next number. Readers follow the highest version,
so they see all months of a write or none, and a stopped writer leaves only a
folder that no version names. Earlier versions stay readable for audits.

Folders and versions have hidden names: read the table with :func:`read_months`,
not as plain Parquet.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stageflow.sources.sinks import list_names, rename, write_file, write_table

VERSIONS = "_versions"
PARTITION = "start_month="


def versions(spark: SparkSession, target: str) -> list[int]:
    """Numbers of all versions, in order."""
    return sorted(int(n.split(".")[0]) for n in list_names(spark, f"{target}/{VERSIONS}") if n[0].isdigit())


def _version_file(target: str, number: int) -> str:
    return f"{target}/{VERSIONS}/{number:010d}.json"


def read_version(spark: SparkSession, target: str, number: int | None = None) -> dict:
    """``months`` (each month's folder, null if it has no rows) and ``refreshed`` (months recomputed by that write).

    A target without versions starts from its plain partition folders, if any.
    """
    number = number if number is not None else max(versions(spark, target), default=None)
    if number is None:
        folders = [n for n in list_names(spark, target) if n.startswith(PARTITION)]
        return {"months": {n.removeprefix(PARTITION): n for n in folders}, "refreshed": []}
    return json.loads(spark.read.text(_version_file(target, number), wholetext=True).first()[0])


def replace_months(spark: SparkSession, rows: DataFrame, target: str, months: Iterable[dt.date],
                   refreshed: Iterable[dt.date] = ()) -> None:
    """Replace the listed months by ``rows``, which hold only those months, in one commit.

    A listed month without rows ends with no rows. If another writer commits
    first, this one builds on its version.
    """
    folder = f"_data-{uuid.uuid4().hex}"
    write_table(rows, f"{target}/{folder}", partition_by=["start_month"])
    written = set(list_names(spark, f"{target}/{folder}"))
    changed = {m.isoformat(): f"{folder}/{PARTITION}{m}" if f"{PARTITION}{m}" in written else None for m in months}
    while True:
        number = max(versions(spark, target), default=0)
        content = {"months": read_version(spark, target, number or None)["months"] | changed,
                   "refreshed": [m.isoformat() for m in refreshed]}
        draft = f"{target}/{VERSIONS}/_draft-{uuid.uuid4().hex}"
        write_file(spark, draft, json.dumps(content, indent=1))
        try:
            rename(spark, draft, _version_file(target, number + 1))
            return
        except FileExistsError:
            continue


def read_months(spark: SparkSession, target: str, schema: T.StructType, number: int | None = None) -> DataFrame:
    """The rows of the newest or a given version, with ``start_month`` first.

    A filter on ``start_month`` leaves out the other months' folders when the plan is made.
    """
    months = read_version(spark, target, number)["months"]
    month = F.lit(None).cast("date").alias("start_month")
    parts = [spark.createDataFrame([], schema).select(month, "*")]
    parts += [spark.read.schema(schema).parquet(f"{target}/{folder}").select(
        F.lit(name).cast("date").alias("start_month"), "*") for name, folder in sorted(months.items()) if folder]
    return reduce(DataFrame.unionByName, parts)
