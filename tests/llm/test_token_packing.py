"""Token packing: exact ids, every id once, little padding. All texts are made up for these tests."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from stageflow.llm import token_packing
from stageflow.llm.token_packing import Tournament, pack, split_by_powers
from tests.llm.test_operators import TEXTS

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_equal_the_library():
    with open(FILE, encoding="utf-8") as file:
        found = token_packing.TokenIds(file.read())
    draw = random.Random(4)
    texts = ["".join(draw.choices("abAB' <|endoftx>\n\t\x0b\x1c\x85 Σσé.,1½é日😀'sll", k=draw.randint(0, 40)))
             for _ in range(4000)]
    texts += ["x<|endoftext|>y <|STARTOFTEXT|>", "a" * 999, *[t or "" for t in TEXTS]]
    library = Tokenizer.from_file(FILE)
    for ids, encoded in zip(found.of([t.encode() for t in texts]), library.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(ids, "<u4").tolist() == encoded.ids


def test_first_fit_finds_the_first_sequence_with_room():
    draw, space, free = random.Random(2), Tournament(50, 100), [100] * 64
    for _ in range(500):
        size = draw.randint(1, max(free))
        first = next(i for i, f in enumerate(free) if f >= size)
        assert space.first(size) == first
        free[first] = draw.randint(0, 100)
        space.set_free(first, free[first])


@pytest.mark.parametrize("sizes", [[], [1], [64], [65, 3], [200], [60, 50, 14, 4], [64] * 5,
                                   *[[random.Random(s).randint(1, 150) for _ in range(80)] for s in range(20)]])
def test_every_token_is_packed_once(sizes):
    parts, padding = defaultdict(list), 0
    for sequence in pack(sizes, 64, smallest=4):
        total = sum(size for *_, size in sequence)
        assert 0 < total <= 64
        padding += 0 if total & (total - 1) == 0 else 64 - total
        for document, start, size in sequence:
            parts[document].append((start, start + size))
    for document, size in enumerate(sizes):
        spans = sorted(parts[document])
        assert [a for a, _ in spans] == [0, *[b for _, b in spans[:-1]]] and spans[-1][1] == size
    assert padding <= 3 * len(sizes)


def test_unfilled_sequences_become_powers_of_two():
    assert split_by_powers([(7, 10, 9), (8, 0, 4)]) == [[(7, 10, 8)], [(7, 18, 1), (8, 0, 3)], [(8, 3, 1)]]


def test_packed_documents_on_spark(spark):
    texts = [*TEXTS, "word " * 9000]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "null id", None, None), (3, "", "x", 1), (0, TEXTS[0], "x", 1)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, dealt string, length int")
    pieces = token_packing.pack_tokens(table, FILE, 2).collect()
    ends, sequences, documents = {}, defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        documents[p.doc_id].append(p)
    for own in sequences.values():
        total = 0
        for offset, length in sorted(own):
            assert offset == total
            total += length
        assert total <= 4096
        ends[total] = ends.get(total, 0) + 1
    library = Tokenizer.from_file(FILE)
    for i in range(len(texts)):
        want = [*library.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        own = sorted(documents[i], key=lambda p: p.start)
        if i not in (0, 3):
            assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == want
        assert sum(p.length for p in own) == len(want) * (2 if i in (0, 3) else 1)
        assert {p.doc_tokens for p in own} == {len(want)}
    assert len(documents[None]) >= 1
    assert token_packing.pack_tokens(table.where("false"), FILE, 2).count() == 0
