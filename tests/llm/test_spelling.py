"""Spelling variants against a comparison of all words. All texts are made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from stageflow.llm import spelling


def edits(word: str, letters: str) -> set[str]:
    """Every word one edit away."""
    parts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in parts if b} | {a + c + b for a, b in parts for c in letters}
    return (found | {a + c + b[1:] for a, b in parts if b for c in letters}) - {word}


def expected(texts: list[str | None]) -> dict:
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", "".join(
        c.lower() if c < "\x80" else c for c in t or "")))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    letters, found = "".join(sorted({c for w in words for c in w})), {}
    for word, n in words.items():
        near = sorted((-words[o], o) for o in edits(word, letters) if o in words)
        form = near[0][1] if near and -near[0][0] >= 2 * n else None
        found[word] = [form, word, n, len(near), words.get(form)]
    for word, row in found.items():
        while found[row[1]][0]:
            row[1] = found[row[1]][0]
    return {w: tuple(r) for w, r in found.items()}


def test_groups_equal_a_comparison_of_all_words(spark):
    draw, texts = random.Random(6), []
    for _ in range(400):
        word = "".join(draw.choices("abÀ", k=draw.randint(4, 7)))
        texts.append(" ".join([word] * draw.choice([1, 2, 3, 3, 4, 7, 15, 40])))
    texts += ["Hello hello, HELLO helo", "heello heello heello " * 3, "ÀÀÀÀÀ àÀÀÀÀ " * 3, None, "", "1 2 ! × ÷",
              ("a" * 3000 + " ") * 3, ("a" * 3001 + " ") * 6, "hello " * 40]
    table = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, id int")
    rows = spelling.spelling_groups(table).collect()
    want = expected([t for t in texts if t is None or len(t) < 5000])
    got = {r.word: tuple(r)[1:] for r in rows}
    assert len(rows) == len(got)
    long, longer = "a" * 3000, "a" * 3001
    assert got.pop(long) == (longer, longer, 3, 1, 6) and got.pop(longer) == (None, longer, 6, 1, None)
    assert got == want and max(r[3] for r in want.values()) > 5 and any(r[0] and r[0] != r[1] for r in want.values())
    assert spelling.spelling_groups(table.where("false")).count() == 0
