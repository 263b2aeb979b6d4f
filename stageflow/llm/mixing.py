"""Mixing sources to target weights by entropy balancing.

Each document gets a rate: how many times the mix takes it on average. Of all
rates that meet every source's target in words, the balanced ones stay as
close as possible (in relative entropy, counted over words) to the rates given
beforehand. They are the given rates tilted by ``exp(lambda)`` of their source
and cut at the largest number of copies. Newton steps on the convex dual find
the lambdas; every step is one distributed aggregation. The rates are then
rounded into whole copies.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stageflow.llm.common import WORD_PATTERN, durable, row_key

# Documents rounded together; a larger source is dealt into several groups of about this size.
ROUNDING_GROUP = 8192


def capped_targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to ``sources(source, source_size)``: words that the mix should take of each.

    Sources in order of code point, null last, take the weights in turn and
    share ``share`` times all words by weight. No target exceeds ``most`` times
    its source; what is cut off is shared among the others by weight. A source
    is cut if the common level (target per weight) lies above its own limit, so
    ordering the sources by that limit gives the level without repeated sharing.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(in_order) - 1) % len(weights) + 1
    weighed = sources.select("source", "source_size",
                             F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place).alias("weight"),
                             (most * F.col("source_size")).alias("limit"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source"))
    everything = Window.partitionBy()
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    from_here = by_limit.rowsBetween(0, Window.unboundedFollowing)
    level = ((share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(from_here))
    # The level before the first source that keeps its full share holds for all after it.
    levels = weighed.withColumn("level", level)
    first_free = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(
        F.col("limit") / F.col("weight"), F.col("source"), F.col("level")))).over(everything)
    return levels.withColumn("first_free", first_free["level"]).select(
        "source", "source_size",
        F.when(F.col("first_free").isNull(), F.col("limit"))
        .otherwise(F.least("limit", F.col("first_free") * F.col("weight"))).alias("target"))


def balanced_tilts(cells: DataFrame, targets: DataFrame, most: float, tolerance: float = 1e-9) -> DataFrame:
    """``(source, source_size, target, tilt)``: each source's tilt of the given rates.

    ``cells(source, prior, words)`` holds the words of each source by given
    rate. A Newton step solves each source's dual condition, the words taken at
    the present tilt against the target; steps are taken on logarithms, which
    converge from any start. A target at the limit takes every document
    ``most`` times. Raises an error if 50 steps do not suffice.
    """
    state = durable(targets.withColumn("tilt", F.lit(0.0)).withColumn("error", F.lit(1.0)))
    for _ in range(50):
        joined = cells.withColumnRenamed("source", "cell_source").join(
            state, F.col("cell_source").eqNullSafe(F.col("source")))
        rate = F.col("prior") * F.exp("tilt")
        taken = joined.groupBy("source", "source_size", "target", "tilt").agg(
            F.sum(F.col("words") * F.least(rate, F.lit(most))).alias("taken"),
            F.sum(F.when(rate < most, F.col("words") * rate).otherwise(0.0)).alias("slope"),
            F.min("prior").alias("least_prior"))
        full = F.col("target") >= most * F.col("source_size") * (1 - 1e-12)
        step = F.log(F.col("target") / F.col("taken")) * F.col("taken") / F.col("slope")
        tilt = (F.when((F.col("target") <= 0) | (F.col("taken") <= 0), F.lit(0.0))
                .when(full, F.log(most / F.col("least_prior")))
                .when(F.col("slope") <= 0, F.col("tilt") - 1).otherwise(F.col("tilt") + step))
        error = F.when(full | (F.col("target") <= 0) | (F.col("taken") <= 0), F.lit(0.0)).otherwise(
            F.abs(F.col("taken") / F.col("target") - 1))
        state = durable(taken.select("source", "source_size", "target", tilt.alias("tilt"), error.alias("error")))
        if (state.agg(F.max("error")).first()[0] or 0.0) < tolerance:
            return state.drop("error")
    raise RuntimeError("the mixing rates did not converge")


def whole_copies(sizes: list[int], rates: list[float]) -> list[int]:
    """Copies for documents in order of falling size: each rate rounded up or down.

    What rounding one document adds or leaves out is carried to the next, so
    small documents make up for large ones and the sum stays near its target.
    """
    copies, owed = [], 0.0
    for size, rate in zip(sizes, rates):
        low, high = math.floor(rate + 1e-9), math.ceil(rate - 1e-9)
        owed += size * rate
        take = min(max(round(owed / size), low), high) if size else round(rate)
        owed -= take * size
        copies.append(take)
    return copies


def _round_group(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values(["words", "item"], ascending=[False, True])
    group["copies"] = whole_copies(group["words"].tolist(), group["rate"].tolist())
    return group[["item", "item_size", "source_size", "target", "copies"]]


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                most: int = 2, prior: Column | None = None) -> DataFrame:
    """How often the mix takes each document.

    Returns ``row`` (all columns of ``docs``), ``size`` in words, ``source_size``,
    ``target`` and ``copies`` (0 to ``most``). Null texts have size 0, null
    sources form a source of their own, and ``prior`` may give rates to start
    from (default 1). Rows equal in id, source and text are taken equally often.
    Reruns give the same mix.
    """
    limit = float(most)
    size = F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")
    item = F.xxhash64(row_key(id_column, text_column), F.col(source_column).isNull(), F.col(source_column))
    sized = docs.select(F.struct("*").alias("row"), F.col(source_column).alias("source"), size.alias("size"),
                        item.alias("item"), (F.lit(1.0) if prior is None else prior).cast("double").alias("prior"))
    items = durable(sized.groupBy("source", F.col("size").alias("item_size"), "item", "prior").agg(
        (F.count("*") * F.col("size")).alias("words")))
    cells = items.groupBy("source", "prior").agg(F.sum("words").alias("words"), F.count("*").alias("items"))
    sources = durable(cells.groupBy("source").agg(F.sum("words").alias("source_size"),
                                                  F.sum("items").alias("items")))
    targets = capped_targets(sources, weights, share, limit)
    tilts = balanced_tilts(cells, targets, limit).withColumnRenamed("source", "tilt_source")
    counts = sources.select(F.col("source").alias("count_source"),
                            F.ceil(F.col("items") / ROUNDING_GROUP).alias("groups"))
    tilted = tilts.join(counts, F.col("tilt_source").eqNullSafe(F.col("count_source")))
    rate = F.when(F.col("target") > 0, F.least(F.col("prior") * F.exp("tilt"), F.lit(limit))).otherwise(0.0)
    rated = items.join(tilted, F.col("source").eqNullSafe(F.col("tilt_source"))).select(
        "source", F.pmod("item", "groups").alias("group"), "item", "item_size", "words", "source_size", "target",
        rate.alias("rate"))
    rounded = rated.groupBy("source", "group").applyInPandas(
        _round_group, "item bigint, item_size bigint, source_size bigint, target double, copies int")
    return (sized.join(rounded, (F.col("size") == F.col("item_size")) & (sized["item"] == rounded["item"]))
            .select("row", "size", "source_size", "target", "copies"))


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each as often as ``mix_sources`` takes it, with the columns of ``docs``."""
    mixed = mix_sources(docs, **options).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
