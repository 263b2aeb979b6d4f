"""Packing token ids into sequences of one length by first-fit decreasing.

Documents are dealt into random groups, each packed on its own. In a group,
pieces are placed in order of falling length, each into the first sequence with
room for it. The leaves of a tournament tree hold the sequences' free space and
every inner node the larger of its two, so the first fit is found along one path.

What first fit leaves open is then filled by cutting documents: the last
sequences are dissolved into the gaps of the others. The one sequence that
remains unfilled is split into powers of two, which need no padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from stageflow.llm.token_counts import byte_characters

# Tokens packed at once. A group leaves no padding but for gaps shorter than SMALLEST_PIECE.
GROUP_TOKENS = 1 << 22
# Shorter gaps are padded rather than filled with a scrap of a document.
SMALLEST_PIECE = 64
# Words whose ids a task remembers; beyond, it starts afresh. Results do not depend on it.
REMEMBERED_WORDS = 700_000


class TokenIds:
    """Ids of texts, as little-endian 32-bit numbers.

    White space never becomes part of a token of the vocabulary, so a text's ids
    are those of its parts between white space. Each part is worked out when first
    met and then looked up.
    """

    def __init__(self, vocabulary: str):
        self.library = Tokenizer.from_str(vocabulary)
        self.special = [t.content.encode() for t in self.library.get_added_tokens_decoder().values()]
        self.normalizer, self.model = self.library.normalizer, self.library.model
        self.split = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
        self.characters = dict(enumerate(byte_characters()))
        self.codes = [n.to_bytes(4, "little") for n in range(self.library.get_vocab_size())]
        self.parts: dict[bytes, bytes] = {}
        self.words: dict[str, bytes] = {}

    @staticmethod
    def _lower(text: bytes) -> bytes:
        """A-Z in lower case, as the vocabulary has it, so that fewer parts differ; special tokens must stay as written."""
        return text if b"<|" in text else text.lower()

    def _part(self, part: bytes) -> bytes:
        if b"<" in part and any(s in part for s in self.special):
            return b"".join(map(self.codes.__getitem__, self.library.encode(part.decode(), add_special_tokens=False).ids))
        text = part.decode()
        # Below the combining marks the vocabulary's normal form is just the text in lower case.
        text = text.lower() if max(text) < "\u0300" else self.normalizer.normalize_str(text)
        return b"".join([self.words.get(w) or self._word(w) for w in self.split.findall(text)])

    def _word(self, word: str) -> bytes:
        symbols = word if word.isalpha() and word.isascii() else word.encode().decode("latin-1").translate(self.characters)
        found = self.words[word] = b"".join([self.codes[t.id] for t in self.model.tokenize(symbols)])
        return found

    def of(self, texts: Iterable[bytes | None]) -> list[bytes]:
        for known in (self.parts, self.words):
            if len(known) > REMEMBERED_WORDS:
                known.clear()
        split = [self._lower(text or b"").split() for text in texts]
        for part in set().union(*split).difference(self.parts):
            self.parts[part] = self._part(part)
        return [b"".join(map(self.parts.__getitem__, parts)) for parts in split]


class Tournament:
    """Free space of numbered sequences; finds the first with at least a given space."""

    def __init__(self, sequences: int, space: int):
        self.leaves = 1 << max(0, sequences - 1).bit_length()
        self.best = [space] * (2 * self.leaves)

    def first(self, space: int) -> int:
        """The first sequence with so much space; there must be one."""
        at = 1
        while at < self.leaves:
            at *= 2
            if self.best[at] < space:
                at += 1
        return at - self.leaves

    def free(self, sequence: int) -> int:
        return self.best[self.leaves + sequence]

    def set_free(self, sequence: int, space: int) -> None:
        at = self.leaves + sequence
        self.best[at] = space
        while at > 1:
            at //= 2
            space = max(self.best[2 * at], self.best[2 * at + 1])
            if self.best[at] == space:
                break
            self.best[at] = space


def pack(sizes: Sequence[int], length: int, smallest: int = SMALLEST_PIECE) -> list[list[tuple[int, int, int]]]:
    """Sequences as lists of ``(document, start, size)``; every part of every document lies in one of them."""
    full, rests = [], []
    for document, size in enumerate(sizes):
        whole = size - size % length
        full += [[(document, start, length)] for start in range(0, whole, length)]
        if size > whole:
            rests.append((document, whole, size - whole))
    rests.sort(key=lambda piece: (-piece[2], piece[0]))
    space = Tournament(len(rests) + 1, length)
    opened: list[list[tuple[int, int, int]]] = []
    for piece in rests:
        sequence = space.first(piece[2])
        if sequence == len(opened):
            opened.append([])
        opened[sequence].append(piece)
        space.set_free(sequence, space.free(sequence) - piece[2])
    _fill_gaps(opened, space, smallest)
    last = opened.pop() if opened else []
    return full + opened + split_by_powers(last)


def _fill_gaps(opened: list[list[tuple[int, int, int]]], space: Tournament, smallest: int) -> None:
    """Dissolve the last sequences into the gaps of the others, cutting pieces to fit."""
    while len(opened) > 1:
        last = len(opened) - 1
        pieces = opened[last]
        while pieces:
            document, start, size = pieces[-1]
            gap = space.first(min(size, smallest))
            if gap >= last:
                return
            part = min(size, space.free(gap))
            opened[gap].append((document, start, part))
            space.set_free(gap, space.free(gap) - part)
            pieces.pop()
            if part < size:
                pieces.append((document, start + part, size - part))
        opened.pop()
        space.set_free(last, 0)


def split_by_powers(pieces: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """The pieces, cut so that each sequence's size is a power of two, larger ones first."""
    left, sequences = sum(size for *_, size in pieces), []
    rest = iter(pieces)
    document, start, size = next(rest, (0, 0, 0))
    while left:
        room = 1 << left.bit_length() - 1
        left -= room
        sequences.append([])
        while room:
            if not size:
                document, start, size = next(rest)
            part = min(room, size)
            sequences[-1].append((document, start, part))
            start, size, room = start + part, size - part, room - part
    return sequences


def _packed(ids: pa.Array, tokens: list[np.ndarray], length: int, first_sequence: int) -> tuple[pa.RecordBatch, int]:
    sequences = pack([len(t) for t in tokens], length)
    pieces = np.array([(document, start, size, first_sequence + number)
                       for number, own in enumerate(sequences) for document, start, size in own], np.int64)
    documents, starts, sizes, numbers = pieces.T
    ends = np.cumsum(sizes)
    begins = np.flatnonzero(np.diff(numbers, prepend=-1))
    offsets = ends - sizes
    offsets -= np.repeat(offsets[begins], np.diff(np.append(begins, len(numbers))))
    totals = np.fromiter(map(len, tokens), np.int64, len(tokens))
    columns = {
        "doc_id": ids.take(pa.array(documents)), "start": starts, "length": sizes, "doc_tokens": totals[documents],
        "sequence_id": numbers, "offset": offsets,
        "ids": pa.array([tokens[d][s:s + n].tobytes() for d, s, n in zip(documents, starts, sizes)], pa.binary())}
    return pa.RecordBatch.from_pydict(columns), first_sequence + len(sequences)


def pack_tokens(docs: DataFrame, vocabulary_file: str, end_token: int, length: int = 4096,
                id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document's token ids in pieces, with their places in sequences of at most ``length`` tokens.

    Returns ``doc_id``, ``start`` (the document's ids before the piece),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (the piece's place in
    its sequence) and ``ids``, the piece's ids as little-endian 32-bit numbers.
    Each document ends with ``end_token``, so one with an empty or null text has
    one id. Repeated rows are packed as often as they occur. ``length`` must be a
    power of two. The vocabulary is a tokenizers file with byte-level pairs and
    word ends; it is read once and sent along.

    Rows are dealt and ordered by a hash of their content, so a task that runs
    again packs them alike.
    """
    with open(os.path.expanduser(vocabulary_file), encoding="utf-8") as file:
        vocabulary = file.read()
    end = np.array([end_token], "<u4").tobytes()

    def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = TokenIds(vocabulary)
        sequence = TaskContext.get().partitionId() << 32
        ids, tokens, held = [], [], 0
        for batch in batches:
            for start in range(0, len(batch), 256):
                rows = batch.slice(start, 256)
                for document, found in zip(rows["doc_id"].to_pylist(), words.of(rows["text"].to_pylist())):
                    ids.append(document)
                    tokens.append(np.frombuffer(found + end, "<u4"))
                    held += len(tokens[-1])
                    if held >= GROUP_TOKENS:
                        packed, sequence = _packed(pa.array(ids, kind), tokens, length, sequence)
                        yield packed
                        ids, tokens, held = [], [], 0
        if tokens:
            yield _packed(pa.array(ids, kind), tokens, length, sequence)[0]

    kind = to_arrow_type(docs.schema[id_column].dataType)
    dealt = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("binary").alias("text"),
                        F.xxhash64(id_column, text_column).alias("dealt"))
    return (dealt.repartition("dealt").sortWithinPartitions("dealt", "doc_id").select("doc_id", "text")
            .mapInArrow(pack_rows, f"doc_id {dict(dealt.dtypes)['doc_id']}, start bigint, length bigint, "
                                   "doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"))

