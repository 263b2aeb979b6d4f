"""Turning weighted rows back into one row per counted row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of copies produced from one input row inside one task.
CHUNK = 4096


def expand_rows(df: DataFrame, count_col: str, chunk: int = CHUNK) -> DataFrame:
    """Repeat each row ``count_col`` times and drop that column.

    Rows standing for more than ``chunk`` copies are first cut into chunks,
    which are spread over tasks before being expanded, so a group of copies
    holding a large share of all rows never lands in one task or one array.
    """
    cols = [c for c in df.columns if c != count_col]
    n = F.col(count_col)
    small = df.where(n <= F.lit(chunk)).select(
        *cols, F.explode(F.sequence(F.lit(1).cast("long"), n)).alias("_i"))
    chunks = (
        df.where(n > F.lit(chunk))
        .select(*cols, n.alias("_n"),
                F.explode(F.sequence(F.lit(0).cast("long"),
                                     F.floor((n - 1) / F.lit(chunk)).cast("long"))).alias("_c"))
        .repartition(F.col("_c"), F.xxhash64(*cols))
        .select(*cols, F.explode(F.sequence(
            F.col("_c") * chunk + 1,
            F.least(F.col("_c") * chunk + chunk, F.col("_n")))).alias("_i"))
    )
    return small.unionByName(chunks).drop("_i")
