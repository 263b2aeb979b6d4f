"""Grouping words that differ by one letter, by pairs of trie nodes.

Words are entered into a trie, and reversed words into another. The node of a
prefix and the node of a suffix are two integers that together stand for a word
with a place in between. If two words share the pair around one skipped letter
of each, that letter was replaced; if the pair around a skipped letter of one
meets at a place within the other, it was inserted. So equal pairs give exactly
the words one edit apart. A pair is shared by no more words than there are
letters, whatever the number of words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageflow.llm.common import durable

# Runs of Latin letters up to U+00FF, as UTF-8.
WORD = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\xbf])+")
MIN_LETTERS = 5
MIN_COUNT = 3
# A word is a form of another that occurs at least so many times as often.
FORM_RATIO = 2
# Words whose counts a task holds before passing them on.
HELD_WORDS = 200_000
# A task numbers all nodes below its own prefixes of this many letters; the few nodes above have fixed numbers.
TASK_PREFIX = 3


def count_words(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``(word, n)``: how often every word occurs in all texts, with A-Z in lower case. Null texts have none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                held.update(WORD.findall((text.as_py() or b"").lower()))
                if len(held) > HELD_WORDS:
                    yield _counts(held)
                    held.clear()
        yield _counts(held)

    texts = docs.select(F.col(text_column).cast("binary").alias("text"))
    return texts.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _counts(held: Counter[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()).cast(pa.string()),
                                       pa.array(held.values(), pa.int64())], names=["word", "n"])


def trie_nodes(words: Iterator[str], first_number: int) -> Iterator[list[int]]:
    """For sorted words, the numbers of the nodes on each one's path from the root.

    Nodes with fewer letters than ``TASK_PREFIX`` are numbered by their letters,
    from -1 down, so that every task gives them the same numbers.
    """
    last, path, number = "", [0], first_number
    for word in words:
        same = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        del path[same + 1:]
        for depth in range(same + 1, len(word) + 1):
            if depth < TASK_PREFIX:
                code = 0
                for letter in word[:depth]:
                    code = code * 0x110001 + ord(letter) + 1
                path.append(-code)
            else:
                number += 1
                path.append(number)
        last = word
        yield list(path)


def _numbered(words: DataFrame, word: Column, name: str) -> DataFrame:
    """``(id, <name>)``: the trie nodes of each word, or of what ``word`` makes of it."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []

        def each() -> Iterator[str]:
            for batch in batches:
                for place in range(len(batch)):
                    ids.append(batch["id"][place].as_py())
                    yield batch["word"][place].as_py()

        paths, size = [], 0
        for path in trie_nodes(each(), TaskContext.get().partitionId() << 40):
            paths.append(path)
            size += len(path)
            if size > 1 << 20:
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(paths, pa.list_(pa.int64()))], names=["id", name])
                ids.clear()
                paths, size = [], 0
        if paths:
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(paths, pa.list_(pa.int64()))], names=["id", name])

    return (words.select("id", word.alias("word"))
            .repartition(F.substring("word", 1, TASK_PREFIX)).sortWithinPartitions("word")
            .mapInArrow(number, f"id bigint, {name} array<bigint>"))


def _pairs(words: DataFrame) -> DataFrame:
    """``(prefix, suffix, member)``: the node pairs of every word around each letter and at each place."""
    letters = F.split("word", "")
    tries = _numbered(words, F.col("word"), "prefixes").join(
        _numbered(words, F.reverse("word"), "suffixes"), "id").join(words, "id")
    size = F.size("prefixes") - 1

    def pair(prefix: Column, place: Column, skipped: bool, first: Column) -> Column:
        suffix = F.get("suffixes", size - place - (1 if skipped else 0))
        return F.struct(prefix.alias("prefix"), suffix.alias("suffix"), F.lit(skipped).alias("skipped"), first.alias("first"))

    # Leaving out any letter of a run of equal ones gives the same word; only the first counts as an insertion.
    skips = F.transform(F.slice("prefixes", 1, size), lambda p, i: pair(
        p, i, True, (i == 0) | (F.get(letters, i) != F.get(letters, i - 1))))
    places = F.transform("prefixes", lambda p, i: pair(p, i, False, F.lit(True)))
    # The most frequent word comes first, of equally frequent ones the first by code point, as ids are in that order.
    member = F.struct((-F.col("n")).alias("order"), "id", "pair.skipped", "pair.first")
    return tries.select("id", "n", F.explode(F.concat(skips, places)).alias("pair")).select(
        "pair.prefix", "pair.suffix", member.alias("member"))


def near_words(words: DataFrame) -> DataFrame:
    """``(id, n_near, best)`` for words with a neighbour: how many there are, and the most frequent one.

    ``words`` has ``id``, rising with the words' code points, ``word`` and ``n``.
    """
    shared = (_pairs(words).groupBy("prefix", "suffix").agg(F.sort_array(F.collect_list("member")).alias("members"))
              .where(F.size("members") > 1))

    def neighbours(m: Column) -> Column:
        # Two skipped letters replace each other; a skipped letter is an insertion into a whole word.
        return F.filter("members", lambda o: (o["id"] != m["id"]) & F.when(
            o["skipped"] & m["skipped"], True).otherwise((o["skipped"] | m["skipped"]) & o["first"] & m["first"]))

    found = shared.select(F.explode(F.transform("members", lambda m: F.struct(
        m["id"].alias("id"), neighbours(m).alias("near")))).alias("m")).where(F.size("m.near") > 0)
    return found.groupBy("m.id").agg(
        F.sum(F.size("m.near")).alias("n_near"),
        F.min(F.struct(F.get("m.near", F.lit(0))["order"].alias("order"), F.get("m.near", F.lit(0))["id"].alias("id")))
        .alias("best"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``(id, root)`` for ``(id, form)``: where the forms lead. Each round doubles the steps taken.

    A form is ``FORM_RATIO`` times as frequent as its word, so chains are short and have no circle.
    """
    reached = durable(forms.select("id", F.col("form").alias("root")))
    while True:
        further = reached.select(F.col("id").alias("at"), F.col("root").alias("next"))
        joined = durable(reached.join(further, F.col("root") == F.col("at"), "left").select("id", "root", "next"))
        reached = joined.select("id", F.coalesce("next", "root").alias("root"))
        if joined.where("next is not null").isEmpty():
            return reached


def spelling_groups(docs: DataFrame, text_column: str = "text", min_letters: int = MIN_LETTERS,
                    min_count: int = MIN_COUNT, form_ratio: int = FORM_RATIO) -> DataFrame:
    """Every frequent word with the more usual spelling it varies and the root of its group.

    Returns ``word``, ``form`` (its most frequent neighbour by one inserted,
    deleted or replaced letter, if that is ``form_ratio`` times as frequent; of
    equally frequent ones the first by code point; else null), ``root`` (where
    forms lead, or the word itself), ``n`` (occurrences), ``n_near`` (neighbours)
    and ``form_n``. Words need ``min_letters`` letters and ``min_count`` occurrences.
    """
    counted = count_words(docs, text_column).where(
        (F.char_length("word") >= min_letters) & (F.col("n") >= min_count))
    words = durable(counted.orderBy("word").withColumn("id", F.monotonically_increasing_id()))
    near = durable(words.join(near_words(words), "id", "left"))
    forms = near.where(-F.col("best.order") >= form_ratio * F.col("n")).select(
        "id", F.col("best.id").alias("form"), (-F.col("best.order")).alias("form_n"))
    roots = follow_forms(forms)

    def names(column: str) -> DataFrame:
        return words.select(F.col("id").alias(column), F.col("word").alias(f"{column}_word"))

    found = forms.join(roots, "id").join(names("form"), "form").join(names("root"), "root").select(
        "id", "form_word", "root_word", "form_n")
    return near.join(found, "id", "left").select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
