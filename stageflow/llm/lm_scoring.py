"""How well a language model that learnt from the corpus predicts each document.

The model is prediction by partial matching over bytes. A trie of byte contexts,
up to five bytes back, holds how often each byte followed. Contexts run through
the whole text, across words, so the order of words counts. A byte that is new in
a context escapes to the next shorter one, where the bytes that the longer context
knows are excluded. The chance to escape grows with the number of different bytes
that the context has seen, and with what the shorter one expects of all others.
Below the empty context all bytes are equal.

Each word is predicted twice, by its bytes and by its frequency, and both count half.

Every place of a text has one key, its byte with the five before it. The counts of
shorter contexts are sums over longer ones, so only these keys are counted. The
model grows with the corpus and is never sent to every task: neighbouring texts form
shards, and each shard asks for the keys and words that it holds. It asks each part of
the model once, for all of them in one compressed parcel.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from stageflow.llm.common import stored

ORDER = 5
# How much a context trusts the next shorter one, in places seen for each different byte.
SHORTER_WEIGHT = 6
# Text that asks for its keys together. Larger shards ask for fewer in all, but a task holds one at once.
SHARD_BYTES = 16 << 20
# Texts that are compressed together.
_TEXTS = 128
# A text ends with this token; no word holds a line break.
END = b"\n"


def text_tokens(text: bytes | None) -> list[bytes]:
    """The words of a text with A-Z in lower case, then the end token."""
    return [*(text or b"").lower().split(), END]


def text_grams(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The key of every byte of the texts' tokens, and each text's number of keys.

    Tokens are joined by one space, and a text starts as if spaces stood before it.
    A key holds the byte in its lowest eight bits and the bytes before it above them.
    """
    whole = [b" " * ORDER + b" ".join(tokens) for tokens in texts]
    sizes = np.fromiter(map(len, whole), np.int64, len(whole))
    codes = np.frombuffer(b"".join(whole), np.uint8).astype(np.int64)
    keys = codes.copy()
    for back in range(1, ORDER + 1):
        keys[back:] |= codes[:-back] << 8 * back
    inside = np.ones(len(codes), bool)
    inside[((np.cumsum(sizes) - sizes)[:, None] + np.arange(ORDER)).ravel()] = False
    return keys[inside], sizes - ORDER


def next_level(keys: np.ndarray, counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """The chance of each key's byte after its context.

    ``keys`` are sorted and hold every byte seen after these contexts, others with a count of zero;
    ``shorter`` is each byte's chance after the context that is one byte shorter.

    With weight w for the shorter context, of which the unseen bytes have the part u, the chance to
    escape is w * u / (total + w). Shared among the bytes not excluded, ``shorter / u`` each, u cancels out.
    """
    starts = np.flatnonzero(np.diff(keys >> 8, prepend=-1))
    sizes = np.diff(starts, append=len(keys))
    total, kinds = (np.repeat(np.add.reduceat(x.astype(np.float64), starts), sizes) for x in (counts, counts > 0))
    weight = SHORTER_WEIGHT * kinds
    return np.where(total > 0, (counts + weight * shorter) / np.maximum(total + weight, 1), shorter)


def level_chances(keys: np.ndarray, counts: np.ndarray, orders: range,
                  shorter: Callable[[np.ndarray], np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys of the longest of ``orders``, and their chances; ``shorter`` looks up those of the order below."""
    by_key = np.argsort(keys)
    levels, places = [(keys[by_key], counts[by_key])], []
    for order in reversed(orders[:-1]):
        longer, n = levels[-1]
        found, place = np.unique(longer & ((1 << 8 * (order + 1)) - 1), return_inverse=True)
        levels.append((found, np.bincount(place, n).astype(np.int64)))
        places.append(place)
    least = levels[-1][0]
    chances = next_level(*levels.pop(), np.full(len(least), 1 / 256) if shorter is None else shorter(least))
    while levels:
        chances = next_level(*levels.pop(), chances[places.pop()])
    return by_key, chances


def _pressed(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _unpressed(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)


def pressed_numbers(numbers: np.ndarray) -> bytes:
    """Whole numbers in little space if neighbours are close: their differences, all lowest bytes first."""
    return _pressed(np.diff(numbers, prepend=0).view(np.uint8).reshape(-1, 8).T.tobytes())


def unpressed_numbers(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(_unpressed(data), np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel())


def _summed(parts: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of all parts, sorted, and their counts."""
    keys, counts = map(np.concatenate, zip(*parts))
    found, place = np.unique(keys, return_inverse=True)
    return found, np.bincount(place, counts).astype(np.int64)


def _word_parcels(counts: dict[bytes, int], parts: int) -> Iterator[dict]:
    dealt = defaultdict(list)
    for word in counts:
        dealt[crc32(word) % parts].append(word)
    for part, words in dealt.items():
        words.sort()
        yield {"part": part, "words": _pressed(b" ".join(words)),
               "counts": pressed_numbers(np.fromiter(map(counts.__getitem__, words), np.int64, len(words)))}


def _gram_parcels(grams: np.ndarray, counts: np.ndarray, parts: int) -> Iterator[dict]:
    """Contexts that end in the same two bytes go to the same part."""
    ending = grams >> 8 & 0xFFFF
    part = (ending * 0x9E3779B1 >> 16) % parts
    order = np.lexsort((grams, ending, part))
    starts = np.flatnonzero(np.diff(part[order], prepend=-1))
    for own in np.split(order, starts[1:]):
        yield {"part": int(part[own[0]]), "grams": pressed_numbers(grams[own]), "counts": pressed_numbers(counts[own])}


def _shard_rows(parts: int, schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each shard's texts, and parcels of its distinct words and keys with how often its training texts hold them."""
    def parcels(shard: int, words: set[bytes], learnt: Counter, grams: list) -> Iterator[pa.RecordBatch]:
        # The lowest bit of a key tells whether its text is learnt from.
        keys, counts = _summed((marked >> 1, times * (marked & 1)) for marked, times in grams)
        for rows in (_word_parcels(dict.fromkeys(words, 0) | learnt, parts), _gram_parcels(keys, counts, parts)):
            yield pa.RecordBatch.from_pylist([{"shard": shard, **row} for row in rows], schema)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, size = TaskContext.get().partitionId() << 32, 0
        words, learnt, grams = set(), Counter(), []
        for batch in batches:
            for start in range(0, len(batch), _TEXTS):
                some = batch.slice(start, _TEXTS)
                texts, held_out = [text_tokens(text) for text in some["text"].to_pylist()], some["held_out"].to_pylist()
                for tokens, held in zip(texts, held_out):
                    (words if held else learnt).update(tokens)
                keys, sizes = text_grams(texts)
                marks = np.repeat(np.array([not held for held in held_out], np.int64), sizes)
                grams.append(np.unique(keys << 1 | marks, return_counts=True))
                if len(grams) == 8:
                    grams = [_summed(grams)]
                yield pa.RecordBatch.from_pylist([{
                    "shard": shard, "doc_ids": some["doc_id"].to_pylist(), "held_out": held_out,
                    "texts": _pressed(b"\n".join(b" ".join(tokens[:-1]) for tokens in texts))}], schema)
                size += len(keys)
                if size >= SHARD_BYTES:
                    yield from parcels(shard, words, learnt, grams)
                    shard, size = shard + 1, 0
                    words, learnt, grams = set(), Counter(), []
        if size:
            yield from parcels(shard, words, learnt, grams)

    return rows


def _word_answers(parcels: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shards' words with their counts in all training texts; the first row has the part's totals."""
    asked = [row for batch in parcels for row in batch.select(["shard", "words", "counts"]).to_pylist()]
    counts = Counter()
    for row in asked:
        for word, n in zip(_unpressed(row["words"]).split(b" "), unpressed_numbers(row["counts"]).tolist()):
            counts[word] += n
    total, kinds = counts.total(), sum(n > 0 for n in counts.values())
    for row in asked:
        words = _unpressed(row["words"]).split(b" ")
        found = pressed_numbers(np.fromiter(map(counts.__getitem__, words), np.int64, len(words)))
        yield pa.RecordBatch.from_pylist([row | {"counts": found, "total": total, "kinds": kinds}])
        total = kinds = 0


def _pair_counts(parcels: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each byte follows the one before it."""
    for batch in parcels:
        pairs, counts = _summed((unpressed_numbers(row["grams"]) & 0xFFFF, unpressed_numbers(row["counts"]))
                                for row in batch.to_pylist())
        yield pa.RecordBatch.from_pydict({"pair": pairs, "n": counts})


def _gram_answers(pairs: DataFrame) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The shards' keys with the logarithms of their chances.

    Contexts that end in the same two bytes are computed together. What they
    share with others, the chances after one byte (65,536 at most), goes to every task.
    """
    counted = pairs.toPandas()
    pair_keys = counted["pair"].to_numpy(np.int64)
    order, pair_chances = level_chances(pair_keys, counted["n"].to_numpy(np.int64), range(2))
    pair_keys = pair_keys[order]

    def after_one_byte(keys: np.ndarray) -> np.ndarray:
        return pair_chances[np.searchsorted(pair_keys, keys & 0xFFFF)]

    def answers(parcels: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = [row for batch in parcels for row in batch.select(["shard", "grams", "counts"]).to_pylist()]
        model = []
        for some in batched(asked, 64):
            model = [_summed([*model, *((unpressed_numbers(row["grams"]), unpressed_numbers(row["counts"])) for row in some)])]
        grams = model[0][0]
        logs = np.log(level_chances(*model[0], range(2, ORDER + 1), after_one_byte)[1])
        for row in asked:
            found = logs[np.searchsorted(grams, unpressed_numbers(row["grams"]))]
            yield pa.RecordBatch.from_pylist([{"shard": row["shard"], "grams": row["grams"], "logs": found.tobytes()}])

    return answers


def _looked_up(known: np.ndarray, values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The value of each key. Keys are looked up in order, as jumps through a large table take most of the time."""
    found = np.empty(len(keys))
    for start in range(0, len(keys), 1 << 16):
        some = keys[start:start + (1 << 16)].astype(np.uint64)
        placed = np.sort(some << np.uint64(16) | np.arange(len(some), dtype=np.uint64))
        found[start + (placed & np.uint64(0xFFFF)).astype(np.int64)] = values[
            np.searchsorted(known, (placed >> np.uint64(16)).astype(np.int64))]
    return found


def _document_scores(total: int, kinds: int, id_type: pa.DataType) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def scores(shard: pa.Table, answers: pa.Table) -> pa.Table:
        counts, grams, logs = {}, [], []
        for row in answers.to_pylist():
            if row["words"] is None:
                grams.append(unpressed_numbers(row["grams"]))
                logs.append(np.frombuffer(row["logs"]))
            else:
                counts.update(zip(_unpressed(row["words"]).split(b" "), unpressed_numbers(row["counts"]).tolist()))
        grams, logs = np.concatenate(grams), np.concatenate(logs)
        order = np.argsort(grams)
        grams, logs = grams[order], logs[order]
        rows = []
        for some in shard["texts"]:
            texts = [text_tokens(text) for text in _unpressed(some.as_py()).split(b"\n")]
            keys, _ = text_grams(texts)
            ends = np.cumsum([len(tokens) for tokens in texts])
            tokens = list(chain.from_iterable(texts))
            n = np.fromiter(map(counts.__getitem__, tokens), np.int64, len(tokens))
            sizes = np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1
            sizes[ends - 1] = 1  # no space after a text's end
            by_bytes = np.add.reduceat(_looked_up(grams, logs, keys), np.cumsum(sizes) - sizes)
            if total:
                with np.errstate(divide="ignore"):  # new words have no frequency
                    by_bytes = np.logaddexp(by_bytes, np.log(n / total)) - math.log(2)
            base = np.log10((n + 1) / (total + kinds + 1))
            for start, end in zip([0, *ends[:-1]], ends):
                rows.append((end - start, np.count_nonzero(n[start:end]), base[start:end].sum(),
                             by_bytes[start:end].sum() / math.log(10)))
        n_tokens, n_known, base_score, score = zip(*rows)
        return pa.table({"doc_id": pa.array([i for ids in shard["doc_ids"].to_pylist() for i in ids], id_type),
                         "held_out": pa.array([held for some in shard["held_out"].to_pylist() for held in some], pa.bool_()),
                         "n_tokens": pa.array(n_tokens, pa.int64()), "n_known": pa.array(n_known, pa.int64()),
                         "train_tokens": pa.array([total] * len(rows), pa.int64()),
                         "base_score": pa.array(base_score, pa.float64()), "score": pa.array(score, pa.float64())})

    return scores


def score_documents(docs: DataFrame, held_out, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The log10 probability of every document under a model of those that are not held out.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens that the
    training texts hold), ``train_tokens``, ``base_score`` (word frequencies with one added to each) and
    ``score`` (the model). ``held_out`` is a boolean column; where it is null, the document is learnt
    from. Null texts count as empty and consist of the end token. Repeated rows each get their row. If
    nothing is learnt from, every byte is equally likely. White space between words does not count.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # The root, so that neither the parts nor the parcels that a shard sends grow with the whole corpus.
    parts = max(64, math.ceil(16 * math.sqrt(size / SHARD_BYTES)))
    id_type, id_name = to_arrow_type(docs.schema[id_column].dataType), dict(texts.dtypes)["doc_id"]
    schema = pa.schema({"shard": pa.int64(), "part": pa.int32(), "words": pa.binary(), "grams": pa.binary(),
                        "counts": pa.binary(), "doc_ids": pa.list_(id_type), "held_out": pa.list_(pa.bool_()),
                        "texts": pa.binary()})
    # Stored, as all later steps read them.
    shards = stored(texts.mapInArrow(
        _shard_rows(parts, schema), "shard bigint, part int, words binary, grams binary, counts binary, "
        f"doc_ids array<{id_name}>, held_out array<boolean>, texts binary"), "shards")
    words = stored(shards.where("words is not null").select("part", "shard", "words", "counts").groupBy("part").applyInArrow(
        _word_answers, "shard bigint, words binary, counts binary, total bigint, kinds bigint"), "word-counts")
    total, kinds = words.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("kinds"), F.lit(0))).first()
    grams = shards.where("grams is not null").select("part", "shard", "grams", "counts")
    pairs = grams.mapInArrow(_pair_counts, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    answers = words.select("shard", "words", "counts").unionByName(
        grams.groupBy("part").applyInArrow(_gram_answers(pairs), "shard bigint, grams binary, logs binary"),
        allowMissingColumns=True)
    return (shards.where("texts is not null").select("shard", "doc_ids", "held_out", "texts").groupBy("shard")
            .cogroup(answers.groupBy("shard")).applyInArrow(
                _document_scores(total, kinds, id_type),
                f"doc_id {id_name}, held_out boolean, n_tokens bigint, n_known bigint, "
                "train_tokens bigint, base_score double, score double"))
