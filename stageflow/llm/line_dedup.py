"""Repeated lines across a corpus, up to one changed word in ten.

Lines under twenty words may differ by one word edit (a word changed, added or
removed). Every line stands for itself and for its variants with one word left
out. Two lines within one edit share such a variant, so equal variants are
joined by their hashes and the pairs verified. Before variants are made, lines
without a possible partner are set aside: if two lines are one edit apart, their
first or their last halves are equal. This loses no pair and leaves a small part
of the lines to expand.

Longer lines may differ by more edits, and variants for several edits would be
too many. But so few edits leave a run of at least ``shared_run`` words equal
somewhere. Of every such run in a line, the five neighbouring words with the
smallest hash are its seed. Equal runs have equal seeds wherever they stand, so
near lines share a seed, which loses no pair either. Lines are gathered under one
line of each of their seeds, the one with the smallest hash: lines that share a seed share that line too,
so the gathered rows grow with the lines and not with their pairs. The groups hold
sketches in place of texts: near lines have near sketches. Each line is verified
against the earlier line with the nearest sketch. Only where that one is not near,
though others may be, are the texts of the line's groups compared.

A line is compared with all earlier lines, whether or not these are repeated
themselves. So the last of a chain of lines, each near the one before, goes even
if it is not near the first.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stageflow.llm.common import durable, one_row_per, row_key, stored

# Shorter lines must be equal: one word in fewer than five is over a fifth of the line.
MIN_WORDS = 5
# From here on a line may differ by a tenth of its words, two or more.
LONG_LINE = 20
# The fewest words of a line that is near one of LONG_LINE words.
_SEEDED_LINE = LONG_LINE - LONG_LINE // 10
_SEED_WORDS = 5
# Bytes of the sketch of a longer line.
_SKETCH_BYTES = 64
# Lines of a group that a task compares at once; larger groups are compared block by block.
_BLOCK = 2000
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_MIXER = 0xD6E8FEB86659FD93
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_TEXTS_AT_ONCE = 500
# Seeds that one task sorts, on average.
_TASK_SEEDS = 2_000_000


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _digest(words: list[bytes], seed: int) -> int:
    return _signed(xxhash.xxh64_intdigest(b" ".join(words), seed))


def most_edits(longer: int) -> int:
    """Word edits allowed between two lines, if the longer one has ``longer`` words."""
    return max(1, longer // 10)


def half_words(longer: int) -> int:
    """Words compared at each end, if the longer of two lines has ``longer``: nearly half of them.

    Rounded down to three binary digits, so that most neighbouring lengths
    share a value and a line needs only one pair of half hashes.
    """
    half = (longer - 1) // 2
    return half - half % (1 << max(half.bit_length() - 3, 0))


def line_prints(text: bytes | None) -> list[tuple[int, int, list[int]]]:
    """``(line number, hash, half hashes)`` of every line with a word.

    A partner is as long or one word longer or shorter, so halves are taken
    for the line as the longer of the two and as the shorter.
    """
    found = []
    for number, line in enumerate((text or b"").split(b"\n")):
        words = line.split()
        size = len(words)
        halves = []
        if size >= MIN_WORDS:
            for half in {half_words(longer) for longer in (size, size + 1) if longer < LONG_LINE}:
                halves.append(_digest(words[:half], 2 * half))
                halves.append(_digest(words[size - half:], 2 * half + 1))
        if words:
            found.append((number, _digest(words, 0), halves))
    return found


@F.arrow_udf(T.ArrayType(T.StructType().add("line", "integer").add("hash", "long").add(
    "halves", T.ArrayType(T.LongType()))))
def _line_prints(texts: pa.Array) -> pa.Array:
    found, ends = [], [0]
    for text in texts:
        found += line_prints(text.as_py())
        ends.append(len(found))
    kinds = {"line": pa.int32(), "hash": pa.int64(), "halves": pa.list_(pa.int64())}
    columns = zip(*found) if found else [[]] * 3
    rows = pa.StructArray.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds.values())], list(kinds))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)


def deletion_variants(line: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a line without each of its words, then of the whole line, and the gaps' places (-1: none)."""
    words = line.split()
    size = len(words)
    powers = np.cumprod(np.full(size, _BASE, np.uint64))
    terms = np.fromiter((xxhash.xxh64_intdigest(w, 0) for w in words), np.uint64, size) * powers
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)))
    without = sums[:-1] + (sums[-1] - sums[1:]) * np.uint64(_BASE_INVERSE)
    return (np.append(without, sums[-1]).view(np.int64),
            np.append(np.arange(size, dtype=np.int32), np.int32(-1)))


def _variant_rows(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tables:
        for start in range(0, len(batch), 500):
            some = batch.slice(start, 500)
            found = [deletion_variants(line.as_py()) for line in some["line"]]
            owners = np.repeat(np.arange(len(found)), [len(gaps) for _, gaps in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([v for v, _ in found])), pa.array(np.concatenate([g for _, g in found])),
                 some["place"].take(pa.array(owners))], names=["variant", "gap", "place"])


def within_one_edit(a: bytes, b: bytes) -> bool:
    """Whether one changed, added or removed word turns one line into the other."""
    a, b = sorted((a.split(), b.split()), key=len)
    if len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def near_lines(a: bytes, b: bytes) -> bool:
    """Whether at most ``most_edits`` changed, added or removed words turn one line into the other."""
    if within_one_edit(a, b):
        return True
    a, b = sorted((a.split(), b.split()), key=len)
    most, longer_by = most_edits(len(b)), len(b) - len(a)
    if most == 1 or longer_by > most or (Counter(b) - Counter(a)).total() > most:
        return False
    # How many words of a are matched or edited at best, by how much further b is.
    reached = {0: -1}
    for edits in range(most + 1):
        further = {}
        # Further off, the edits left would not lead back to the lines' ends.
        for shift in range(max(-edits, longer_by - most + edits), min(edits, longer_by + most - edits) + 1):
            at = max(reached.get(shift, -1) + 1, reached.get(shift - 1, 0), reached.get(shift + 1, -1) + 1, -shift)
            at = min(at, len(a), len(b) - shift)
            while at < len(a) and at + shift < len(b) and a[at] == b[at + shift]:
                at += 1
            further[shift] = at
        if further.get(longer_by) == len(a):
            return True
        reached = further
    return False


@F.arrow_udf(T.BooleanType())
def _are_near(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([near_lines(x.as_py(), y.as_py()) for x, y in zip(a, b)], pa.bool_())


def shared_run(size):
    """Neighbouring words that a line of ``size`` words has in common with any near line that is as long or longer.

    A tenth of n words edited leaves 0.9 n words in at most n / 10 + 1 runs; the longest has at least their mean.
    """
    return -(-9 * size // (size + 10))


class _Lines:
    """The lines of texts and where their words are, found for all texts at once.

    ``sizes`` has each line's number of words, ``starts`` and ``ends`` the words' places in the joined texts.
    """

    def __init__(self, texts: list[bytes | None]):
        self.joined = b"\n".join(text or b"" for text in texts)
        data = np.frombuffer(self.joined, np.uint8)
        in_word = np.zeros(len(data) + 2, np.int8)
        in_word[1:-1] = ~_IS_SPACE[data]
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        breaks = np.append(np.flatnonzero(data == ord("\n")), len(data))
        self.last = np.searchsorted(self.starts, breaks)
        self.sizes = np.diff(self.last, prepend=0)
        # Lines whose words are parted by single blanks are hashed as they are.
        self._other_spaces = np.append(0, np.cumsum(_IS_SPACE[data] & (data != ord(" "))))
        self._letters = np.append(0, np.cumsum(self.ends - self.starts))

    def cut(self, lines: np.ndarray) -> list[bytes]:
        """The words of each of ``lines``, which have some, joined by single blanks."""
        first, last = self.last[lines] - self.sizes[lines], self.last[lines] - 1
        a, b = self.starts[first], self.ends[last]
        plain = ((self._other_spaces[a] == self._other_spaces[b])
                 & (b - a == self._letters[last + 1] - self._letters[first] + self.sizes[lines] - 1))
        return [self.joined[x:y] if as_is else b" ".join(self.joined[x:y].split())
                for x, y, as_is in zip(a.tolist(), b.tolist(), plain.tolist())]

    def word_hashes(self, lines: np.ndarray) -> np.ndarray:
        """A hash of every word of ``lines``, one line after the other; ``lines`` ascend."""
        chosen = np.zeros(len(self.sizes), bool)
        chosen[lines] = True
        chosen = np.repeat(chosen, self.sizes)
        at, left = self.starts[chosen], (self.ends - self.starts)[chosen]
        # Eight bytes from every place on.
        eights = np.ndarray(len(self.joined) + 1, "<u8", self.joined + bytes(8), 0, (1,))
        hashes, some = left.astype(np.uint64) * np.uint64(_BASE), np.arange(len(at))
        while len(some):
            mixed = (hashes[some] ^ eights[at[some]] & _FIRST_BYTES[np.minimum(left[some], 8)]) * np.uint64(_BASE)
            mixed ^= mixed >> np.uint64(32)
            mixed *= np.uint64(_MIXER)
            hashes[some] = mixed ^ mixed >> np.uint64(29)
            at[some] += 8
            left[some] -= 8
            some = some[left[some] > 0]
        return hashes


def _digests(lines: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, lines), np.uint64, len(lines)).view(np.int64)


def line_seeds(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Seeds of the texts' longer lines, equal lines once, and the hash of the line that each is from."""
    found = _Lines(texts)
    lines = np.flatnonzero(found.sizes >= _SEEDED_LINE)
    if not len(lines):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = _digests(found.cut(lines))
    once = np.sort(np.unique(hashes, return_index=True)[1])
    lines, hashes = lines[once], hashes[once]
    sizes, words = found.sizes[lines], found.word_hashes(lines)
    count = len(words) - _SEED_WORDS + 1
    grams = np.zeros(count, np.uint64)
    for i in range(_SEED_WORDS):
        grams = grams * np.uint64(_BASE) + words[i:count + i]
    choices = shared_run(sizes) - _SEED_WORDS + 1
    # How many runs of a line begin before its end comes too near.
    runs = sizes - choices - _SEED_WORDS + 2
    first = np.cumsum(sizes) - sizes
    chosen, owner = [], []
    for width in np.unique(choices):
        some = np.flatnonzero(choices == width)
        at = np.repeat(first[some] - np.cumsum(runs[some]) + runs[some], runs[some]) + np.arange(runs[some].sum())
        least, place = grams[at], at.copy()
        for i in range(1, width):
            after = grams[at + i]
            smaller = after <= least
            least, place = np.where(smaller, after, least), np.where(smaller, at + i, place)
        # Neighbouring runs mostly have the same seed.
        new = np.append(True, place[1:] != place[:-1])
        chosen.append(least[new])
        owner.append(np.repeat(some, runs[some])[new])
    return np.concatenate(chosen).view(np.int64), hashes[np.concatenate(owner)]


def _seed_parcels(tables: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Seeds with their lines' hashes, those of a part in one row: Spark moves few large rows faster than many small ones."""
    texts = (batch["text"].slice(start, _TEXTS_AT_ONCE).to_pylist()
             for batch in tables for start in range(0, len(batch), _TEXTS_AT_ONCE))
    for some in batched(map(line_seeds, texts), 8):
        seeds, hashes = map(np.concatenate, zip(*some))
        part = (seeds.view(np.uint64) >> np.uint64(32)) % np.uint64(parts)
        order = np.argsort(part)
        used, starts = np.unique(part[order], return_index=True)
        ends = pa.array(np.append(starts, len(seeds)) * 8, pa.int32()).buffers()[1]
        yield pa.RecordBatch.from_arrays(
            [pa.array(used.astype(np.int32)),
             *(pa.Array.from_buffers(pa.binary(), len(used), [None, ends, pa.py_buffer(x[order])]) for x in (seeds, hashes))],
            names=["part", "seeds", "hashes"])


def _unpacked(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tables:
        columns = [np.frombuffer(b"".join(batch[name].to_pylist()), np.int64) for name in ("seeds", "hashes")]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["seed", "hash"])


def _shared_seed_rows(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of every seed that several lines have, each with the smallest hash among them."""
    held = [(batch["seed"].to_numpy(), batch["hash"].to_numpy()) for batch in tables if len(batch)]
    if not held:
        return
    seeds, hashes = map(np.concatenate, zip(*held))
    del held
    order = np.argsort(seeds)
    seeds, hashes = seeds[order], hashes[order]
    starts = np.flatnonzero(np.append(True, seeds[1:] != seeds[:-1]))
    least, most = np.minimum.reduceat(hashes, starts), np.maximum.reduceat(hashes, starts)
    shared = np.repeat(least != most, np.diff(starts, append=len(seeds)))
    leaders = np.repeat(least, np.diff(starts, append=len(seeds)))[shared]
    yield pa.RecordBatch.from_arrays([pa.array(leaders), pa.array(hashes[shared])], names=["leader", "hash"])


def _seed_groups(texts: DataFrame, first: DataFrame) -> DataFrame:
    """``(leader, hash, place)``: longer lines under one line of each of their shared seeds, that line included."""
    # A longer line has about twenty seeds.
    tasks = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), 20 * first.count() // _TASK_SEEDS)
    seeds = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(
        lambda tables: _seed_parcels(tables, 8 * tasks), "part int, seeds binary, hashes binary")
    shared = seeds.repartition(tasks, "part").mapInArrow(
        lambda tables: _shared_seed_rows(_unpacked(tables)), "leader bigint, hash bigint").distinct()
    return stored(shared.join(first.select("hash", "place"), "hash"), "line-groups")


def line_sketches(found: _Lines, lines: np.ndarray) -> list[bytes]:
    """One bit for each remainder of the words' hashes: whether an odd number of words has it.

    So an added or removed word turns one bit, and a changed word two at most.
    """
    bits = (found.word_hashes(lines) >> np.uint64(32)) % np.uint64(8 * _SKETCH_BYTES)
    line = np.repeat(np.arange(len(lines)), found.sizes[lines])
    odd = np.bincount(line * 8 * _SKETCH_BYTES + bits.astype(np.int64), minlength=len(lines) * 8 * _SKETCH_BYTES) & 1
    packed = np.packbits(odd.astype(np.uint8)).tobytes()
    return [packed[i:i + _SKETCH_BYTES] for i in range(0, len(packed), _SKETCH_BYTES)]


def line_sketch(words: list[bytes]) -> bytes:
    """The sketch of one line."""
    return line_sketches(_Lines([b" ".join(words)]), np.zeros(1, np.int64))[0]


def line_measures(lines: list[bytes]) -> pa.Array:
    """Each line's number of words and, if it may be near a long one, its hash and sketch."""
    found = _Lines(lines)
    seeded = np.flatnonzero(found.sizes >= _SEEDED_LINE)
    place = np.full(len(lines), -1)
    place[seeded] = np.arange(len(seeded))
    place = pa.array(place, mask=place < 0)
    return pa.StructArray.from_arrays(
        [pa.array(found.sizes[:len(lines)], pa.int32()), pa.array(_digests(found.cut(seeded))).take(place),
         pa.array(line_sketches(found, seeded), pa.binary()).take(place)], ["size", "hash", "sketch"])


@F.arrow_udf(T.StructType().add("size", "integer").add("hash", "long").add("sketch", "binary"))
def _measures(lines: pa.Array) -> pa.Array:
    return pa.concat_arrays([line_measures(lines.slice(start, 2000).to_pylist())
                             for start in range(0, max(len(lines), 1), 2000)])


def _whole_groups(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The sorted rows in parts, where no pair of blocks goes on in the next part."""
    held, key = [], None
    for batch in filter(len, tables):
        group = [batch[name].to_numpy() for name in ("leader", "low", "high")]
        last = int(np.argmax(np.logical_and.reduce([x == x[-1] for x in group])))
        ended, key = key, [x[-1] for x in group]
        if last or ended != key:
            if held or last:
                yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def _likely_partners(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row the earlier row of its group with the nearest sketch, the bits apart, and how many may be near.

    A later block is compared with an earlier one only, not with itself.
    """
    leader, low, high, block, size = (rows[x].to_numpy() for x in ("leader", "low", "high", "block", "size"))
    sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint64).reshape(len(rows), -1)
    new = np.append(True, (leader[1:] != leader[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1]))
    before = np.arange(len(rows)) - np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0))
    partner, likely = np.full(len(rows), -1), np.zeros(len(rows), np.int64)
    nearest = np.full(len(rows), 8 * _SKETCH_BYTES + 1)
    some, back = np.flatnonzero((before > 0) & (block == high)), 1
    while len(some):
        here = some[block[some - back] == low[some]]
        most = np.maximum(np.maximum(size[here], size[here - back]) // 10, 1)
        fits = np.abs(size[here] - size[here - back]) <= most
        here, most = here[fits], most[fits]
        apart = np.bitwise_count(sketches[here] ^ sketches[here - back]).sum(axis=1, dtype=np.int64)
        here, apart = here[apart <= 2 * most], apart[apart <= 2 * most]
        likely[here] += 1
        nearer = apart <= nearest[here]
        nearest[here[nearer]], partner[here[nearer]] = apart[nearer], here[nearer] - back
        back += 1
        some = some[before[some] >= back]
    return partner, nearest, likely


def _likely_rows(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _whole_groups(tables):
        partner, apart, likely = _likely_partners(rows)
        found, hashes = np.flatnonzero(likely), rows["hash"].to_numpy()
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (hashes[found], hashes[partner[found]], apart[found], likely[found])],
            names=["hash", "partner", "apart", "likely"])


def _grouped(tables: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of each pair of blocks."""
    rows = (row for batch in tables for start in range(0, len(batch), 500) for row in batch.slice(start, 500).to_pylist())
    for _, group in groupby(rows, key=lambda row: (row["leader"], row["low"], row["high"])):
        yield list(group)


def _open_partners(rows: list[dict]) -> Iterator[tuple[dict, np.ndarray]]:
    """Open lines that may be near earlier ones by their sketches: the row and the places of those rows, nearest first."""
    sketches = np.frombuffer(b"".join(row["sketch"] for row in rows), np.uint64).reshape(len(rows), -1)
    sizes = np.fromiter((row["size"] for row in rows), np.int64, len(rows))
    in_low = sum(row["block"] == row["low"] for row in rows)
    for i, row in enumerate(rows):
        end = min(i, in_low)
        if not row["open"] or row["block"] != row["high"] or not end:
            continue
        most = np.maximum(np.maximum(sizes[:end], sizes[i]) // 10, 1)
        apart = np.bitwise_count(sketches[:end] ^ sketches[i]).sum(axis=1, dtype=np.int64)
        likely = np.flatnonzero((apart <= 2 * most) & (np.abs(sizes[:end] - sizes[i]) <= most))
        if len(likely):
            yield row, likely[np.argsort(apart[likely], kind="stable")]


def _repeated_rows(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of open lines that are near an earlier one."""
    found = (row["hash"] for rows in _grouped(tables) for row, likely in _open_partners(rows)
             if any(near_lines(row["line"], rows[i]["line"]) for i in likely))
    for some in batched(found, 10_000):
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64())], names=["hash"])


def _dealt(groups: DataFrame, lines: DataFrame) -> DataFrame:
    """Every two blocks of each group brought together in order, with the columns of ``lines(hash, ...)``."""
    leader = Window.partitionBy("leader")
    blocks = (groups.withColumn("block", F.floor((F.row_number().over(leader.orderBy("place")) - 1) / _BLOCK))
              .withColumn("last", F.max("block").over(leader)))
    dealt = blocks.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), "last")).alias("other")).select(
        *groups.columns, "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    group = ["leader", "low", "high"]
    return (dealt.join(lines, "hash").repartition(*group).sortWithinPartitions(*group, "place").drop("place"))


def _repeated_long_lines(groups: DataFrame, lines: DataFrame) -> DataFrame:
    """``(hash)`` of the grouped lines that are near an earlier one."""
    likely = _dealt(groups, lines.select("hash", "size", "sketch")).mapInArrow(
        _likely_rows, "hash bigint, partner bigint, apart bigint, likely bigint")
    nearest = stored(likely.groupBy("hash").agg(
        F.min(F.struct("apart", "partner"))["partner"].alias("partner"),
        ((F.max("likely") > 1) | (F.min("partner") != F.max("partner"))).alias("has_others")), "nearest-lines")
    # Few lines have a likely partner, so the others' texts stay where they are.
    asked = nearest.select("hash").unionByName(nearest.select(F.col("partner").alias("hash"))).distinct()
    texts = stored(lines.select("hash", "line").join(asked, "hash", "left_semi"), "likely-lines")
    partners = texts.select(F.col("hash").alias("partner"), F.col("line").alias("partner_line"))
    judged = durable(nearest.join(texts, "hash").join(partners, "partner")
                     .select("hash", "has_others", _are_near("line", "partner_line").alias("near")))
    still_open = judged.where("has_others and not near").select("hash", F.lit(True).alias("open"))
    leaders = groups.join(still_open, "hash", "left_semi").select("leader").distinct()
    again = stored(groups.join(leaders, "leader", "left_semi").join(still_open, "hash", "left")
                   .fillna(False, ["open"]), "open-groups")
    compared = _dealt(again, lines.join(again.select("hash").distinct(), "hash", "left_semi")).mapInArrow(
        _repeated_rows, "hash bigint")
    return judged.where("near").select("hash").unionByName(compared.distinct())


def _near_lines(texts: DataFrame, first: DataFrame) -> DataFrame:
    """``(place)`` of lines whose near copy first occurs earlier. ``first`` has each line's first place."""
    seeded = _seed_groups(texts, first)
    halves = first.select("place", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("lines")).where("lines > 1").select("half")
    # Stored, so that Spark knows its size: while it is small, the texts need no shuffle.
    wanted = stored(halves.join(shared, "half", "left_semi").select("place")
                    .unionByName(seeded.select("place")).distinct()
                    .groupBy("place.key").agg(F.collect_list("place.line").alias("numbers")), "lines-to-compare")
    line = F.explode(F.transform("numbers", lambda n: F.struct(
        n.alias("number"), F.element_at("lines", n + 1).alias("text"))))
    lines = stored(one_row_per(
        texts.join(wanted, "key").select("key", "numbers", F.split("text", "\n", -1).alias("lines"))
        .select("key", line.alias("line"))
        .select(F.struct("key", F.col("line.number").alias("line")).alias("place"),
                F.col("line.text").cast("binary").alias("line")), "place")
        .withColumn("measures", _measures("line")).select("place", "line", "measures.*"), "compared-lines")
    short_lines = lines.where(F.col("size") < LONG_LINE).select("place", "line")
    schema = f"variant bigint, gap int, place {dict(lines.dtypes)['place']}"
    every = short_lines.repartition(F.col("place")).mapInArrow(_variant_rows, schema)
    met = every.groupBy("variant").agg(F.count("*").alias("lines")).where("lines > 1").select("variant")
    variants = durable(every.join(met, "variant", "left_semi"))
    # Lines with the same gap differ in that word; a whole line differs from any variant by one word.
    changed = (variants.where("gap >= 0").groupBy("variant", "gap")
               .agg(F.min("place").alias("keeper"), F.count("*").alias("lines")).where("lines > 1"))
    whole = variants.where("gap < 0").select("variant", F.col("place").alias("whole"))
    shorter = variants.where("gap >= 0").join(whole, "variant").select(
        F.greatest("place", "whole").alias("place"), F.least("place", "whole").alias("keeper"))
    pairs = (variants.join(changed, ["variant", "gap"]).select("place", "keeper").unionByName(shorter)
             .where("keeper < place").distinct())
    kept = short_lines.select(F.col("place").alias("keeper"), F.col("line").alias("kept_line"))
    short = pairs.join(short_lines, "place").join(kept, "keeper").where(_are_near("line", "kept_line")).select("place")
    long = _repeated_long_lines(seeded, lines.where("hash is not null").drop("place")).join(first.select("hash", "place"), "hash").select("place")
    return short.unionByName(long).distinct()


def repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(key, removed)``: for each document with repeated lines, the numbers of those lines, sorted.

    Documents are ordered by id (null first), then text. A line is repeated
    if an equal line occurs earlier, in the same document or another, or if,
    from five words on, a line within one word edit first occurs earlier; from
    twenty words on, one edit is allowed for every ten words of the longer line.
    White space between words does not count. Lines without words are never
    repeated, null texts have no lines. Rows equal in id and text count as one document.
    """
    texts = docs.select(row_key(id_column, text_column).alias("key"), F.col(text_column).alias("text"))
    found = texts.select("key", F.explode(_line_prints(F.col("text").cast("binary"))).alias("found"))
    lines = stored(found.select(F.struct("key", F.col("found.line").alias("line")).alias("place"),
                                F.col("found.hash").alias("hash"), F.col("found.halves").alias("halves")), "lines")
    first = stored(lines.groupBy("hash").agg(F.min("place").alias("place"), F.first("halves").alias("halves")),
                   "first-lines")
    near = _near_lines(texts, first).select(F.col("place").alias("near_place"))
    kept = (first.select("hash", F.col("place").alias("first_place"))
            .join(near, F.col("first_place") == F.col("near_place"), "left"))
    return (lines.join(kept, "hash").where("place != first_place or near_place is not null")
            .groupBy("place.key").agg(F.array_sort(F.collect_set("place.line")).alias("removed")))


@F.arrow_udf(T.StringType())
def _without_lines(texts: pa.Array, removed: pa.Array) -> pa.Array:
    def cut(text: str | None, numbers: list[int] | None) -> str | None:
        if text is None or not numbers:
            return text
        gone = set(numbers)
        return "\n".join(line for n, line in enumerate(text.split("\n")) if n not in gone)

    return pa.array([cut(t.as_py(), n.as_py()) for t, n in zip(texts, removed)], pa.string())


def line_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: id, ``n_lines`` and ``removed``, the numbers of its repeated lines (from 0)."""
    found = repeated_lines(docs, id_column, text_column).withColumnRenamed("key", "found_key")
    sizes = docs.select(F.col(id_column).alias("doc_id"), row_key(id_column, text_column).alias("key"),
                        F.coalesce(F.size(F.split(text_column, "\n", -1)), F.lit(0)).alias("n_lines"))
    return (sizes.join(found, F.col("key") == F.col("found_key"), "left")
            .select("doc_id", F.when(F.col("key.text_hash").isNotNull(), F.greatest("n_lines", F.lit(0)))
                    .alias("n_lines"), F.coalesce("removed", F.array().cast("array<int>")).alias("removed")))


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without their repeated lines, with all columns of ``docs``.

    A document that loses its last line with a word goes; one that had none stays as it is.
    """
    found = repeated_lines(docs, id_column, text_column).withColumnRenamed("key", "found_key")
    rows = docs.select(F.struct("*").alias("row"), row_key(id_column, text_column).alias("key"))
    # Declared so, the function is called once; else Spark calls it for the filter and again for the result.
    joined = rows.join(found, F.col("key") == F.col("found_key"), "left").withColumn(
        "new_text", _without_lines.asNondeterministic()(F.col("row")[text_column], F.col("removed")))
    return (joined.where(r"removed is null or new_text rlike '[^\\x20\\x09-\\x0D]'")
            .select(*[F.col("new_text").alias(c) if c == text_column else F.col("row")[c].alias(c)
                      for c in docs.columns]))
