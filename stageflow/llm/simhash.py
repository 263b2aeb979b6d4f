"""Near-duplicate documents by SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints within ``max_distance`` bits of each other have a common
variant that lies within half that distance of both. So every fingerprint
stands for its ball of variants, variants are brought together by a shuffle,
and fingerprints that meet on a variant are verified and linked.

A ball of radius 2 holds 2,081 variants. Variants that agree in a few routing
bits travel as one row holding the fingerprint and the number of flips left,
and the receiving task expands them. This sends tens of rows for a
fingerprint in place of thousands and meets on exactly the same variants.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stageflow.llm.common import durable, row_key
from stageflow.llm.components import connected_components

HASH_SEED = 42
# Fingerprints that a routing bucket receives as its own, on average, and variants sorted at once.
BUCKET_FINGERPRINTS = 2048
VARIANTS_AT_ONCE = 1 << 20

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
_BYTE_COLUMN = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """The signed 64-bit SimHash of a text; 0 for a text without words."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))[:len(words) - size + 1].tolist()
    ends = (ends[size - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends)),
                         np.uint64, len(starts))
    columns = hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + _BYTE_COLUMN
    counts = np.bincount(columns.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    bits = (2 * counts.ravel() > len(starts)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def fingerprint_column(text_column: str, shingle_words: int):
    """A bigint column with the fingerprint of a text column."""
    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return prints(F.col(text_column).cast("binary"))


def _flips(bits: list[int], most: int) -> list[np.ndarray]:
    """For each count of flips up to ``most``, the masks that flip so many of ``bits``."""
    return [np.array([sum(1 << b for b in chosen) for chosen in combinations(bits, n)], np.uint64)
            for n in range(most + 1)]


def _meetings(values: np.ndarray, owners: np.ndarray, left: np.ndarray, free: list[int],
              radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of owners that share a variant: each owner with the one nearest to the variant.

    ``values`` may flip up to ``left`` of the ``free`` bits. Too many variants
    are split by the next free bit, so memory stays bounded for any number of rows.
    """
    ball = [sum(math.comb(len(free), n) for n in range(k + 1)) for k in range(radius + 1)]
    total = sum(int((left == k).sum()) * ball[k] for k in range(radius + 1))
    if total > VARIANTS_AT_ONCE and free:
        bit, rest = np.uint64(1 << free[0]), free[1:]
        high = (values & bit) != 0
        for side in (high, ~high):
            moved = ~side & (left > 0)
            yield from _meetings(np.concatenate((values[side], values[moved] ^ bit)),
                                 np.concatenate((owners[side], owners[moved])),
                                 np.concatenate((left[side], left[moved] - 1)), rest, radius)
        return
    variants, who, used = [], [], []
    masks = _flips(free, radius)
    for k in range(radius + 1):
        mine = left == k
        if mine.any():
            for flips in range(k + 1):
                if len(masks[flips]):
                    variants.append((values[mine][:, None] ^ masks[flips]).ravel())
                    who.append(np.repeat(owners[mine], len(masks[flips])))
                    used.append(np.full(len(who[-1]), radius - k + flips))
    if not variants:
        return
    variants, who, used = (np.concatenate(x) for x in (variants, who, used))
    order = np.argsort(variants)
    ordered = variants[order]
    same = ordered[1:] == ordered[:-1]
    shared = np.concatenate((same, [False])) | np.concatenate(([False], same))
    if not shared.any():
        return
    order, ordered = order[shared], ordered[shared]
    starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    count = int(owners.max()) + 1
    nearest = np.minimum.reduceat(used[order] * count + who[order], starts) % count
    pairs = np.unique(np.repeat(nearest, np.diff(np.append(starts, len(order)))) * count + who[order])
    yield pairs // count, pairs % count


def _union(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of each pair; a group is labelled by its smallest member."""
    while True:
        la, lb = labels[a], labels[b]
        if (la == lb).all():
            return labels
        low = np.minimum(la, lb)
        np.minimum.at(labels, la, low)
        np.minimum.at(labels, lb, low)
        while (labels != labels[labels]).any():
            labels = labels[labels]


def _bucket_links(routing: list[int], max_distance: int):
    """A group function: a routing bucket's fingerprints to links that join those which are near."""
    radius = (max_distance + 1) // 2
    free = [b for b in range(64) if b not in routing]
    fixed = np.uint64(sum(1 << b for b in routing))

    def links(table: pa.Table) -> pa.Table:
        prints = table["fingerprint"].to_numpy().view(np.uint64)
        labels = np.arange(len(prints))
        for a, b in _meetings(prints & ~fixed, labels.copy(), table["flips_left"].to_numpy(),
                              free, radius):
            near = np.bitwise_count(prints[a] ^ prints[b]) <= max_distance
            labels = _union(labels, a[near], b[near])
        linked = labels != np.arange(len(prints))
        return pa.table({"node": prints[linked].view(np.int64),
                         "other": prints[labels[linked]].view(np.int64)})

    return links


def near_fingerprints(prints: DataFrame, max_distance: int = 4) -> DataFrame:
    """``(node, component)``: fingerprints that chains of near pairs join to a smaller one.

    ``prints`` has distinct ``fingerprint`` values and is read more than once.
    The routing bits are those set in closest to half of the fingerprints, and
    their number follows the logarithm of the fingerprints' number.
    """
    bit = [F.shiftrightunsigned("fingerprint", b).bitwiseAND(F.lit(1).cast("long")) for b in range(64)]
    total, *ones = prints.agg(F.count("*"), *[F.sum(b) for b in bit]).first()
    if not total:
        return prints.select(F.col("fingerprint").alias("node"), F.col("fingerprint").alias("component"))
    wanted = max(0, min(32, math.ceil(math.log2(total / BUCKET_FINGERPRINTS))))
    routing = sorted(range(64), key=lambda b: (abs(2 * ones[b] - total), b))[:wanted]
    radius = (max_distance + 1) // 2
    route = F.lit(0).cast("long")
    for place, b in enumerate(routing):
        route = route.bitwiseOR(F.shiftleft(bit[b], place))
    moves = [F.struct(F.lit(int(mask)).alias("mask"), F.lit(radius - n).alias("flips_left"))
             for n, masks in enumerate(_flips(list(range(wanted)), radius)) for mask in masks]
    sent = (prints.select("fingerprint", route.alias("route"), F.explode(F.array(*moves)).alias("move"))
            .select("fingerprint", F.col("move.flips_left").cast("long").alias("flips_left"),
                    F.col("route").bitwiseXOR(F.col("move.mask")).alias("bucket")))
    return connected_components(sent.groupBy("bucket").applyInArrow(
        _bucket_links(routing, max_distance), "node bigint, other bigint"))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Every document's fingerprint and the group of near copies that it belongs to.

    Returns ``key`` (see ``row_key``), the id, ``fingerprint`` (bigint) and
    ``component_id``, the smallest id that links reach, itself included. Texts
    without a word, null ones too, have fingerprint 0 and are linked like any
    other. Repeated rows each get their row. A null id takes part and is never
    the smallest; ``component_id`` is null only where a whole group has null ids.
    """
    prints = durable(docs.select(row_key(id_column, text_column).alias("key"),
                                 F.col(id_column).alias("doc_id"),
                                 fingerprint_column(text_column, shingle_words).alias("fingerprint")))
    first = durable(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    near = near_fingerprints(first.select("fingerprint"), max_distance)
    rooted = first.join(near, first.fingerprint == near.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fingerprint", "root", "component_id")
    return prints.join(groups, "fingerprint")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """One document of every group of near copies: the one with the smallest id.

    Keeps the columns of ``docs``. Among rows with equal id the text's hash
    decides, and of rows that are equal in id and text one stays.
    """
    groups = near_duplicate_groups(docs, id_column, text_column, shingle_words, max_distance)
    by_id = Window.partitionBy("root").orderBy(F.col("doc_id").asc_nulls_last(), "key")
    winners = (groups.withColumn("place", F.row_number().over(by_id)).where("place = 1")
               .select(F.col("key").alias("winner")))
    rows = docs.select(F.struct("*").alias("row"), row_key(id_column, text_column).alias("key"))
    kept = rows.join(winners, F.col("key") == F.col("winner"), "left_semi")
    copy = F.row_number().over(Window.partitionBy("key").orderBy(F.lit(1)))
    return kept.withColumn("copy", copy).where("copy = 1").select("row.*")
