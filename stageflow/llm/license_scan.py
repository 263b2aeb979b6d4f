"""Licence phrases and notices in documents by diagonal voting.

Every pair of neighbouring words of a document is hashed and joined with the
positions of that pair in the templates. Each hit votes for a diagonal: the
place where the template would start. Neighbouring diagonals are merged, which
allows for words added or left out, and a span counts if the votes cover
enough of its template. Words that tell licences apart are verified: they must
stand in full on one diagonal, so none of them is changed and nothing stands
between them. The same holds for all words of set phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stageflow.llm.common import row_key

# Phrases that must occur word for word, with the label they give.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
# Customary sentences of licence notices, at most 63 words each: label, and the words that name the licence,
# its variant and its version. Those must stand as they are; small changes are allowed elsewhere.
NOTICES = {
    "licensed under the apache license version 2 0": ("apache-2.0", "apache license version 2 0"),
    "released under the mit license": ("mit", "mit license"),
    "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files": ("mit", "associated documentation files"),
    "redistribution and use in source and binary forms with or without modification are permitted":
        ("bsd", "redistribution and use in source"),
    "this work is licensed under the gnu general public license version 3":
        ("gpl-3.0", "gnu general public license version 3"),
    "gnu lesser general public license": ("lgpl", "gnu lesser general public license"),
    "gnu affero general public license": ("agpl", "gnu affero general public license"),
    "licensed under cc by nc 4 0": ("cc-by-nc", "cc by nc 4 0"),
    "licensed under cc by sa 4 0": ("cc-by-sa", "cc by sa 4 0"),
    "licensed under a creative commons attribution 4 0 international license":
        ("cc-by", "creative commons attribution 4 0 international license"),
    "subject to the terms of the mozilla public license v 2 0": ("mpl-2.0", "mozilla public license v 2 0"),
    "this is free and unencumbered software released into the public domain":
        ("unlicense", "free and unencumbered software"),
}
# Share of a notice that must be found; short ones must be whole, as one word tells licences apart.
COVERAGE = 0.8
SHORT_NOTICE = 8
# Diagonals this far apart may belong to one span.
DRIFT = 2

_SEPARATORS = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_BASE = np.uint64(0x9E3779B97F4A7C15)
REMEMBERED_WORDS = 1_000_000


def license_words(text: bytes) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return text.lower().translate(_SEPARATORS).split()


def pair_hashes(words: list[bytes], known: dict[bytes, int]) -> np.ndarray:
    """A hash of each two neighbouring words; ``known`` remembers the hashes of words."""
    for word in (w for w in set(words) if w not in known):
        known[word] = xxhash.xxh64_intdigest(word, 0)
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    return (hashes[:-1] * _BASE + hashes[1:]).view(np.int64)


@F.arrow_udf(T.StructType().add("n_words", "long").add("pairs", T.ArrayType(T.LongType())))
def _scanned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Word count and pair hashes, with a null in front of the hashes that stands for the document itself."""
    known: dict[bytes, int] = {}
    for texts in batches:
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        counts, hashes = [], []
        for text in texts:
            words = license_words(text.as_py() or b"")
            counts.append(len(words))
            hashes.append(np.append(np.int64(0), pair_hashes(words, known)))
        offsets = np.concatenate(([0], np.cumsum([len(h) for h in hashes]))).astype(np.int32)
        flat = np.concatenate(hashes) if hashes else np.zeros(0, np.int64)
        front = np.zeros(len(flat), bool)
        front[offsets[:-1]] = True
        pairs = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, mask=front))
        yield pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pairs], names=["n_words", "pairs"])


def _templates(spark) -> DataFrame:
    """Every pair of every template with its position, a few hundred rows.

    ``naming`` has a bit for each position whose pair belongs to the words that name the licence.
    """
    rows = []
    phrases = [(phrase, label, phrase) for phrase, label in PHRASES.items()]
    for number, (phrase, label, name) in enumerate([*phrases, *((n, *kind) for n, kind in NOTICES.items())]):
        words = phrase.encode().split()
        first = len(phrase[:phrase.index(name)].split())
        naming = (1 << len(name.split()) - 1) - 1 << first
        for position, pair in enumerate(pair_hashes(words, {}).tolist()):
            rows.append((pair, number, label, number < len(PHRASES), len(words), naming, position))
    return spark.createDataFrame(rows, "pair bigint, template int, label string, exact boolean, "
                                       "words int, naming bigint, position int")


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The licence phrases and notices of every document.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of set phrases), ``first_word`` and ``last_word``
    (their smallest and largest start, else null), ``base_labels``, ``labels`` (notices too), ``score`` (the
    largest share of a template that was found) and ``spans``, the sorted ``(start, label)`` of all finds.
    Null texts count as empty. Repeated rows each get their row.
    """
    scanned = docs.select(F.col(id_column).alias("doc_id"), row_key(id_column, text_column).alias("key"),
                          _scanned(F.col(text_column).cast("binary")).alias("scan"))
    # Taken apart before exploding, or every pair would carry all pairs of its document. The arrays are never
    # empty; an inner explode would have Spark test that first, which scans the texts twice.
    parts = scanned.select("doc_id", "key", F.col("scan.n_words").alias("n_words"), F.col("scan.pairs").alias("pairs"))
    pairs = parts.select("doc_id", "key", "n_words", F.posexplode_outer("pairs").alias("place", "hash"))
    hits = pairs.join(F.broadcast(_templates(docs.sparkSession)), F.col("hash") == F.col("pair"), "left").where(
        "place = 0 or template is not null")
    one = F.lit(1).cast("bigint")
    votes = hits.groupBy("doc_id", "key", "n_words", "template", "label", "exact", "words", "naming",
                         (F.col("place") - 1 - F.col("position")).alias("diagonal")).agg(
        F.count("*").alias("rows"), F.bit_or(F.call_function("shiftleft", one, F.col("position"))).alias("votes"))
    near = Window.partitionBy("key", "template").orderBy("diagonal").rangeBetween(0, DRIFT)
    named = F.max(F.col("votes").bitwiseAND(F.col("naming")) == F.col("naming")).over(near)
    merged = votes.withColumn("named", named).withColumn("votes", F.when(F.col("exact"), F.col("votes")).otherwise(
        F.bit_or("votes").over(near)))
    # A vote covers two words: its own position and the next.
    covered = F.bit_count(F.col("votes").bitwiseOR(F.shiftleft("votes", 1))) / F.col("words")
    spans = merged.withColumn("covered", covered).where(
        F.col("template").isNull() | (F.col("named") & (F.col("covered") >= F.when(
            F.col("exact") | (F.col("words") < SHORT_NOTICE), 1.0).otherwise(COVERAGE))))
    base = F.when(F.col("exact"), F.col("diagonal")).cast("bigint")
    found = spans.groupBy("doc_id", "key", "n_words").agg(
        F.max(F.when(F.col("template").isNull(), F.col("rows"))).alias("rows"),
        F.count(base).alias("n_base"), F.min(base).alias("first_word"), F.max(base).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.coalesce(F.max(F.when(F.col("template").isNotNull(), F.col("covered"))), F.lit(0.0)).alias("score"),
        F.array_sort(F.collect_set(F.when(F.col("template").isNotNull(), F.struct(
            F.greatest("diagonal", F.lit(0)).alias("start"), "label")))).alias("spans"))
    return found.select("*", F.explode(F.sequence(one, F.col("rows"))).alias("row")).drop("row", "rows", "key")
