"""Packing documents into training sequences of several permitted lengths by best fit.

Pieces are placed in order of falling length, each into the open sequence
whose free space fits it best. If none has room, the length that costs least
per word is opened, given what is still to be placed. In the end every
sequence shrinks to the smallest permitted length that holds its contents.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stageflow.llm.common import WORD_PATTERN, durable, one_row_per, row_key

LENGTHS = (256, 512, 1024, 2048, 4096)
# What a sequence costs besides its length, in words: start-up work and the separator.
SEQUENCE_COST = 32
# Pieces packed by one task at a time; the loss is at most a few half-empty sequences in each group.
PACKING_GROUP = 20_000

_WORD = re.compile(WORD_PATTERN)


def best_fit(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS,
             sequence_cost: float = SEQUENCE_COST) -> tuple[list[int], list[int], list[int]]:
    """Place sizes given in falling order: each one's sequence and start, and every sequence's length.

    No size may exceed the longest permitted length.
    """
    lengths = sorted(lengths)
    open_by_space = [[] for _ in range(lengths[-1] + 1)]
    has_space = bytearray(lengths[-1] + 1)
    used, places, starts = [], [], []
    ahead = sum(sizes)
    for size in sizes:
        space = has_space.find(1, size)
        if space < 0:
            space = min((n for n in lengths if n >= size),
                        key=lambda n: ((n + sequence_cost) / max(1, min(n, ahead)), n))
            sequence = len(used)
            used.append(0)
        else:
            sequence = open_by_space[space].pop()
            has_space[space] = bool(open_by_space[space])
        places.append(sequence)
        starts.append(used[sequence])
        used[sequence] += size
        ahead -= size
        if space > size:
            open_by_space[space - size].append(sequence)
            has_space[space - size] = 1
    return places, starts, [next(n for n in lengths if n >= total) for total in used]


def pack_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   lengths: Sequence[int] = LENGTHS, length: Column | None = None) -> DataFrame:
    """Where each piece of each document goes.

    Returns ``key`` (see ``row_key``), ``doc_id``, ``first_word``, ``n_words``,
    ``sequence_id``, ``capacity`` and ``start`` (the piece's place in its
    sequence). Documents longer than the longest permitted length are cut into
    pieces of that length and a rest, so that every word is packed exactly
    once. ``length`` may give other units than words, such as a token count.
    Texts without words, null ones too, need no space and have no piece.
    Repeated rows are packed as often as they occur.
    """
    longest = max(lengths)
    size = F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD_PATTERN)), F.lit(0)) if length is None else length
    sized = docs.select(row_key(id_column, text_column).alias("key"), F.col(id_column).alias("doc_id"),
                        size.cast("bigint").alias("size")).where("size > 0")
    pieces = durable(sized.select("key", "doc_id", "size", F.explode(F.sequence(
        F.lit(0).cast("bigint"), F.col("size") - 1, F.lit(longest).cast("bigint"))).alias("first_word"))
        .select("key", "doc_id", "first_word",
                F.least(F.col("size") - F.col("first_word"), F.lit(longest)).alias("n_words")))
    groups = max(1, -(-pieces.count() // PACKING_GROUP))

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by([("n_words", "descending"), ("piece", "ascending")])
        places, starts, capacities = best_fit(group["n_words"].to_pylist(), lengths)
        base = group["group"][0].as_py() << 32
        return group.drop_columns(["group", "piece"]).append_column(
            "sequence_id", pa.array([base + place for place in places], pa.int64())).append_column(
            "capacity", pa.array([capacities[place] for place in places], pa.int32())).append_column(
            "start", pa.array(starts, pa.int64()))

    # The pieces are stored, so their numbers stay the same when a task runs again.
    dealt = pieces.select("doc_id", "key.text_hash", "first_word", "n_words",
                          F.monotonically_increasing_id().alias("piece")).withColumn(
        "group", F.pmod(F.xxhash64("piece"), F.lit(groups)))
    packed = dealt.groupBy("group").applyInArrow(
        pack, f"doc_id {dict(pieces.dtypes)['doc_id']}, text_hash bigint, "
              "first_word bigint, n_words bigint, sequence_id bigint, capacity int, start bigint")
    return packed.select(F.struct(F.col("doc_id").alias("id"), "text_hash").alias("key"), "doc_id", "first_word", "n_words",
                         "sequence_id", "capacity", "start")


@F.arrow_udf(T.StringType())
def _piece_text(texts: pa.Array, first_words: pa.Array, counts: pa.Array) -> pa.Array:
    def cut(text: str, first: int, count: int) -> str:
        starts = [m.start() for m in islice(_WORD.finditer(text), first, first + count + 1)]
        return text[starts[0] if first else 0:starts[count] if len(starts) > count else len(text)]

    return pa.array([cut(*(x.as_py() for x in row)) for row in zip(texts, first_words, counts)], pa.string())


def packed_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """``pack_documents`` with the text of each piece; a document's pieces join up to its whole text."""
    packed = pack_documents(docs, id_column, text_column, lengths)
    texts = one_row_per(docs.select(row_key(id_column, text_column).alias("text_key"),
                                    F.col(text_column).alias("text")), "text_key")
    return packed.join(texts, F.col("key") == F.col("text_key")).select(
        "sequence_id", "capacity", "start", "doc_id", "first_word", "n_words",
        _piece_text("text", "first_word", "n_words").alias("text"))
