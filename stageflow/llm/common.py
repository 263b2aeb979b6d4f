"""Pieces shared by the corpus operators: row keys, row picking and durable intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stageflow.sources.sinks import ensure_checkpoint_dir, fresh_location

# A word is a run of characters other than ASCII white space; bytes.split() finds the same words.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def row_key(id_column: str, text_column: str) -> Column:
    """A key made from a row's content, so that a recomputed task gives every row the same key.

    Rows share a key only if id and text are equal; operators treat those rows alike.
    """
    return F.struct(F.col(id_column).alias("id"), F.xxhash64(F.col(text_column)).alias("text_hash"))


def durable(frame: DataFrame) -> DataFrame:
    """The frame computed once and kept in the shared checkpoint folder, safe from lost executors."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Like ``durable`` for larger tables: compressed Parquet in a new folder beside the checkpoints."""
    place = fresh_location(frame.sparkSession, name)
    frame.write.parquet(place)
    return frame.sparkSession.read.parquet(place)


def one_row_per(frame: DataFrame, key: str) -> DataFrame:
    """Keep any one row of every key; meant for rows that are equal in all that matters."""
    numbered = frame.withColumn("_copy", F.row_number().over(
        Window.partitionBy(key).orderBy(F.lit(1))))
    return numbered.where("_copy = 1").drop("_copy")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
