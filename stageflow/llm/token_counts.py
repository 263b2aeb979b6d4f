"""Token counts under a byte-pair vocabulary, by merging batches of words in step.

Distinct words of a batch are held as one ragged numpy array of symbols. In
each round every word applies its own lowest-ranked pair, all words at once,
until no pair of any word is in the merge table. What is left are the tokens.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Words whose counts a task remembers; beyond, it starts afresh. Results do not depend on it.
REMEMBERED_WORDS = 500_000
NO_PAIR = np.iinfo(np.int64).max


class WordMerges:
    """The merge table of a vocabulary file whose words end in a suffix."""

    def __init__(self, settings: dict):
        model = settings["model"]
        ids = model["vocab"]
        suffix = model["end_of_word_suffix"]
        alphabet = byte_characters()
        self.inner = np.array([ids[c] for c in alphabet], np.int64)
        self.final = np.array([ids[c + suffix] for c in alphabet], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.width = max(ids.values()) + 1
        keys = np.array([ids[a] * self.width + ids[b] for a, b in pairs], np.int64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)

    def ranks(self, keys: np.ndarray) -> np.ndarray:
        """The rank of each pair, or ``NO_PAIR``."""
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], NO_PAIR)

    def counts(self, words: list[bytes]) -> np.ndarray:
        """Tokens of each word; no word may be empty."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        codes = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum(sizes) - 1
        symbols = self.inner[codes]
        symbols[ends] = self.final[codes[ends]]
        owner = np.repeat(np.arange(len(words)), sizes)
        result = np.zeros(len(words), np.int64)
        while len(symbols):
            joined = owner[1:] == owner[:-1]
            ranks = np.full(len(symbols), NO_PAIR)
            ranks[:-1][joined] = self.ranks(symbols[:-1][joined] * self.width + symbols[1:][joined])
            starts = np.flatnonzero(np.concatenate(([True], ~joined)))
            lowest = np.minimum.reduceat(ranks, starts)
            lengths = np.diff(np.append(starts, len(symbols)))
            done = lowest == NO_PAIR
            result[owner[starts[done]]] = lengths[done]
            merge = (ranks == np.repeat(lowest, lengths)) & (ranks != NO_PAIR)
            # Equal pairs may overlap ("aaa"): of a run of overlapping ones every second is merged.
            places = np.flatnonzero(merge)
            follows = np.concatenate(([False], np.diff(places) == 1))
            heads = np.maximum.accumulate(np.where(follows, 0, np.arange(len(places))))
            places = places[(np.arange(len(places)) - heads) % 2 == 0]
            symbols[places] = self.merged[ranks[places]]
            stay = ~np.repeat(done, lengths)
            stay[places + 1] = False
            symbols, owner = symbols[stay], owner[stay]
        return result


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class TokenCounter:
    """Counts tokens of texts as the vocabulary's own library does, without begin or end tokens."""

    def __init__(self, vocabulary: str):
        settings = json.loads(vocabulary)
        self.merges = WordMerges(settings)
        self.normalizer = Tokenizer.from_str(vocabulary).normalizer
        self.special = [t["content"] for t in settings["added_tokens"]]
        split = settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(split)
        self.known: dict[str, int] = {}

    def _sections(self, text: str) -> tuple[int, list[str]]:
        """Special tokens in the text, which count as one token each, and the stretches between them."""
        found, parts = 0, [text]
        if any(s in text for s in self.special):
            parts = regex.split("|".join(map(regex.escape, self.special)), text)
            found = len(parts) - 1
        return found, parts

    def counts(self, texts: Iterable[str | None]) -> list[int]:
        """Tokens of each text; a null text has none."""
        fixed, split = [], []
        for text in texts:
            found, parts = self._sections(text or "")
            fixed.append(found)
            split.append([w for part in parts for w in self.words.findall(self.normalizer.normalize_str(part))])
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = list({w for words in split for w in words if w not in self.known})
        if new:
            self.known.update(zip(new, self.merges.counts([w.encode() for w in new]).tolist()))
        return [n + sum(map(self.known.__getitem__, words)) for n, words in zip(fixed, split)]


def count_tokens(docs: DataFrame, vocabulary_file: str, id_column: str = "doc_id", text_column: str = "text",
                 limit: int = 2048) -> DataFrame:
    """Id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every document.

    The vocabulary is a tokenizers file with byte-level pairs and a word-end
    suffix; it is read once and sent along, so executors need no copy. Null
    texts count as empty: no bytes, no tokens. Repeated rows each get their row.
    """
    with open(os.path.expanduser(vocabulary_file), encoding="utf-8") as file:
        vocabulary = file.read()

    @F.arrow_udf("bigint")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(vocabulary)
        for texts in batches:
            counts = []
            for start in range(0, len(texts), 256):
                counts += counter.counts(texts.slice(start, 256).to_pylist())
            yield pa.array(counts, pa.int64())

    counted = docs.select(F.col(id_column).alias("doc_id"),
                          F.coalesce(F.octet_length(F.col(text_column)), F.lit(0)).cast("bigint").alias("n_bytes"),
                          tokens(F.col(text_column)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
