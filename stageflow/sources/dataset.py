"""Opening a dataset: the eight input tables of one attribution pipeline run.

A dataset is a location holding tables with fixed names. It may be a
directory of Parquet tables (``<location>/<name>.parquet`` or
``<location>/<name>``) or a catalog database written as ``catalog:<db>``.
Tables are read lazily; every read checks the table's own schema against
the declaration in :mod:`stageflow.sources.schemas` and projects only the
declared columns, so Parquet column pruning and filter pushdown apply.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stageflow.sources.schemas import (
    ACCEPTED_ALTERNATIVES,
    INPUT_TABLES,
    OPTIONAL_COLUMNS,
    REQUIRED_COLUMNS,
    SESSION_TABLES,
)


class SchemaError(ValueError):
    """A table lacks a required column or holds it with an unusable type."""


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


@dataclass
class Dataset:
    """The input tables of one pipeline run, read with declared schemas.

    With ``keep_derived`` the aggregates built from the static tables (stage
    and decision counts) are persisted the first time they are planned and
    reused afterwards; stream jobs use this so every micro-batch joins
    against the same prepared tables instead of rebuilding them.
    """

    spark: SparkSession
    location: str
    keep_derived: bool = False
    _raw: dict[str, DataFrame] = field(default_factory=dict, repr=False)
    _derived: dict[tuple, object] = field(default_factory=dict, repr=False)

    def derived(self, key: tuple, build):
        """``build()`` (a DataFrame or a tuple of them), remembered and persisted
        under ``key`` when ``keep_derived`` is set."""
        if not self.keep_derived:
            return build()
        if key not in self._derived:
            built = build()
            if isinstance(built, tuple):
                built = tuple(df.persist(StorageLevel.MEMORY_AND_DISK) for df in built)
            else:
                built = built.persist(StorageLevel.MEMORY_AND_DISK)
            self._derived[key] = built
        return self._derived[key]

    def release(self) -> None:
        """Unpersist the aggregates this dataset persisted."""
        for built in self._derived.values():
            for df in built if isinstance(built, tuple) else (built,):
                df.unpersist()
        self._derived.clear()

    def _source(self, name: str) -> DataFrame:
        if name not in self._raw:
            if self.location.startswith("catalog:"):
                db = self.location[len("catalog:"):]
                self._raw[name] = self.spark.table(f"{db}.{name}")
            else:
                base = self.location.rstrip("/")
                path = f"{base}/{name}.parquet"
                if not _path_exists(self.spark, path):
                    alt = f"{base}/{name}"
                    if not _path_exists(self.spark, alt):
                        raise FileNotFoundError(f"table {name} not found under {self.location}")
                    path = alt
                self._raw[name] = self.spark.read.parquet(path)
        return self._raw[name]

    def has_table(self, name: str) -> bool:
        if self.location.startswith("catalog:"):
            return self.spark.catalog.tableExists(f"{self.location[len('catalog:'):]}.{name}")
        base = self.location.rstrip("/")
        return any(_path_exists(self.spark, f"{base}/{leaf}") for leaf in (f"{name}.parquet", name))

    def found_types(self, name: str) -> dict[str, T.DataType]:
        """Column name to type, as the table itself declares them."""
        return {f.name: f.dataType for f in self._source(name).schema.fields}

    def _session_time_type(self) -> T.DataType:
        """start_time may be a zoned timestamp, but only if every session table agrees."""
        kinds = {self.found_types(t).get("start_time") for t in SESSION_TABLES}
        if kinds == {T.TimestampType()}:
            return T.TimestampType()
        return T.TimestampNTZType()

    def table(self, name: str, optional: bool = True, undeclared: bool = False) -> DataFrame:
        """The table with its declared columns only, validated; with ``undeclared``, its other columns follow.

        Raises :class:`SchemaError` naming the table and column when a required
        column is missing or has a type that cannot be used.
        """
        df = self._source(name)
        found = self.found_types(name)
        cols: list[Column] = []
        for col_name, expected in REQUIRED_COLUMNS[name]:
            if col_name == "start_time" and name in SESSION_TABLES:
                expected = self._session_time_type()
            got = found.get(col_name)
            if got is None:
                raise SchemaError(f"table {name}: required column {col_name} is missing")
            if got != expected and got not in ACCEPTED_ALTERNATIVES.get(col_name, ()):
                raise SchemaError(
                    f"table {name}: column {col_name} has type {got.simpleString()}, "
                    f"expected {expected.simpleString()}"
                )
            # An accepted alternative is kept as it is, so that no fraction is lost.
            cols.append(F.col(col_name))
        if optional:
            for col_name, expected in OPTIONAL_COLUMNS.get(name, []):
                got = found.get(col_name)
                if got is None:
                    cols.append(F.lit(None).cast(expected).alias(col_name))
                elif got == expected:
                    cols.append(F.col(col_name))
                else:
                    cols.append(F.col(col_name).cast(expected).alias(col_name))
        if undeclared:
            declared = {c for c, _ in [*REQUIRED_COLUMNS[name], *OPTIONAL_COLUMNS.get(name, [])]}
            cols += [df[f"`{c}`"] for c in df.columns if c not in declared]
        return df.select(*cols)

    def require(self, name: str, column: str) -> None:
        """Fail unless an optional column is really present in the table."""
        if column not in self.found_types(name):
            raise SchemaError(f"table {name}: column {column} is required by this job")

    def palette(self) -> DataFrame:
        return self.table("service_palette")


def open_dataset(spark: SparkSession, location: str) -> Dataset:
    """Open a dataset location; every input table must exist and validate."""
    ds = Dataset(spark, location)
    for name in INPUT_TABLES:
        ds.table(name)
    return ds


def load_dataset(spark: SparkSession, location: str) -> DataFrame:
    """One row per input table: its name and row count, repeated rows included.

    A missing table raises :class:`FileNotFoundError`; a missing or mistyped
    required column raises :class:`SchemaError`.
    """
    ds = open_dataset(spark, location)
    counts = [
        ds.table(name, optional=False)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), F.col("rows").cast("long"))
        for name in INPUT_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


def check_input_schemas(spark: SparkSession, location: str) -> DataFrame:
    """Compare each required column's type with the declared one.

    One row per table and required column: expected_type, found_type (null
    when absent) and ok. ``duration`` may also be double, and ``start_time``
    may be a zoned timestamp when all four session tables agree on it.
    """
    ds = Dataset(spark, location)
    found_by_table = {name: ds.found_types(name) for name in INPUT_TABLES}
    zoned = all(
        found_by_table[t].get("start_time") == T.TimestampType() for t in SESSION_TABLES
    )
    rows = []
    for name in INPUT_TABLES:
        found = found_by_table[name]
        for col_name, expected in REQUIRED_COLUMNS[name]:
            got = found.get(col_name)
            ok = got == expected
            if got is not None and not ok:
                if got in ACCEPTED_ALTERNATIVES.get(col_name, ()):
                    ok = True
                elif col_name == "start_time" and name in SESSION_TABLES and zoned:
                    ok = True
            rows.append(
                (name, col_name, expected.simpleString(),
                 got.simpleString() if got is not None else None, ok)
            )
    schema = T.StructType([
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("expected_type", T.StringType()),
        T.StructField("found_type", T.StringType()),
        T.StructField("ok", T.BooleanType()),
    ])
    return spark.createDataFrame(rows, schema)
