"""Writing results: Parquet tables, committed as a whole by a directory rename.

Jobs that must never expose partial output write into a hidden staging
folder next to the destination and rename it into place once every part
has been written. On HDFS and local file systems a rename is atomic; on
object stores use a table format with its own commit protocol.

Scratch and result locations come from the cluster's shared checkpoint
folder (``spark.checkpoint.dir``), never a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster names for checkpoints and intermediate tables."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return value.rstrip("/")


# Output choice meaning "write to a fresh folder under the shared checkpoint folder".
AUTO = "auto"


def resolve_output(spark: SparkSession, output: str | None, name: str) -> str | None:
    """Where a job writes: ``None`` (do not write), a path, or ``AUTO`` for a fresh folder."""
    if output == AUTO:
        return fresh_location(spark, name)
    return output


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/stageflow/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder if it has no folder yet."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/stageflow-checkpoints")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Atomically move a folder into place; the destination must not exist."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if fs.exists(d):
        raise FileExistsError(f"{dst} already exists")
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def write_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file; it must not exist yet."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    out.write(bytearray(text.encode()))
    out.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder (empty when it is missing)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                mode: str = "errorifexists") -> None:
    """Write a Parquet table; an empty DataFrame still writes its schema."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def export_flows(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a result table whole and return it read back from storage.

    The table is written into a staging folder beside ``path`` and renamed
    into place, so readers never see part of it.
    """
    spark = df.sparkSession
    parent, _, leaf = path.rstrip("/").rpartition("/")
    staging = f"{parent}/_staging-{leaf}-{uuid.uuid4().hex[:12]}"
    write_table(df, staging, partition_by)
    rename(spark, staging, path)
    return read_table(spark, path, _ordered_schema(df, partition_by)).select(*df.columns)


def _ordered_schema(df: DataFrame, partition_by: Sequence[str]) -> T.StructType:
    """Schema of the written table: data columns first, partition columns last."""
    fields = [f for f in df.schema.fields if f.name not in partition_by]
    fields += [f for f in df.schema.fields if f.name in partition_by]
    return T.StructType(fields)
