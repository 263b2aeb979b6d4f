"""Document quality by weak supervision: rules vote or abstain, and their accuracies are estimated.

No single rule decides. Every rule votes for or against a document or
abstains. Expectation-maximisation over the counts of vote patterns estimates
how often each rule is right and how common good documents are, without
labels. A document's posterior probability of being good follows from that.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageflow.llm.common import durable

WINDOW_WORDS = 5
SYMBOLS = "#*$%&|<>"
_WHITE = " \t\n\v\f\r"
# Runs of two or more marks, or one symbol by itself: both are rare in prose.
_MARKS = re.compile(rb"[!-/:-@\[-`{-~]{2,}|[#*$%&|<>]")
_NOT_UPPER = bytes(b for b in range(256) if not 65 <= b <= 90)
_NOT_LOWER = bytes(b for b in range(256) if not 97 <= b <= 122)
_STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_marks", "n_upper", "n_lower"]


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a five-word window which occurs twice or more."""
    windows = list(zip(*(words[i:] for i in range(WINDOW_WORDS))))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered, end = 0, 0
    for start, window in enumerate(windows):
        if times[window] > 1:
            covered += start + WINDOW_WORDS - max(end, start)
            end = start + WINDOW_WORDS
    return covered


def text_stats(text: str | None) -> tuple[int, ...]:
    """The measures in ``_STATS`` of one text; all 0 for a null or empty one."""
    if not text:
        return (0,) * len(_STATS)
    raw = text.encode()
    words = raw.split()
    lines = raw.split(b"\n")
    repeats = len(lines) - len(set(lines))
    if repeats:
        blank = [x for x in lines if not x.strip()]
        repeats -= len(blank) - len(set(blank))
    return (len(words), len(text) - sum(map(text.count, _WHITE)), sum(map(text.count, SYMBOLS)),
            repeats, repeated_words(words), len(_MARKS.findall(raw)),
            len(raw.translate(None, _NOT_UPPER)), len(raw.translate(None, _NOT_LOWER)))


def stats_column(text_column: str) -> Column:
    """A struct column with the measures of a text column."""
    @F.arrow_udf(", ".join(f"{name} bigint" for name in _STATS))
    def stats(texts: pa.Array) -> pa.Array:
        rows = np.array([text_stats(t.as_py()) for t in texts], np.int64).reshape(-1, len(_STATS))
        return pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(len(_STATS))], names=_STATS)

    return stats(F.col(text_column))


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def rule_votes(stats: str) -> dict[str, Column]:
    """Each rule's vote, from a stats column: 1 good, -1 bad, 0 abstains.

    Only plain words speak for a document. Most rules look for one kind of
    fault, and its absence says nothing about the others, so they abstain then.
    """
    s = F.col(stats)
    words, letters = s.n_words, s.n_upper + s.n_lower
    never = F.lit(False)
    return {
        "plain_words": _vote(s.n_marks <= 0.1 * words, s.n_marks > 0.3 * words),
        "letter_case": _vote(never, s.n_upper > 0.5 * letters),
        "symbols": _vote(never, s.n_symbols > 0.2 * words),
        "word_length": _vote(never, (s.word_chars < 2 * words) | (s.word_chars > 20 * words)),
        "repeated_words": _vote(never, s.n_repeat_words > 0.2 * words),
        "repeated_lines": _vote(never, s.n_dup_lines * 20 > words),
    }


def fit_rules(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[float, np.ndarray]:
    """The share of good documents and each rule's accuracy, from vote patterns and their counts.

    Weak prior counts (nine right votes in ten, two good documents in three)
    keep the estimates inside (0, 1) and say which of the two classes is the good one.
    """
    share, accuracy = 2 / 3, np.full(votes.shape[1], 0.9)
    prior = 0.01 * counts.sum() + 1
    for _ in range(rounds):
        good = posterior(votes, share, accuracy)
        right = counts @ (np.where(votes > 0, good[:, None], 0) + np.where(votes < 0, 1 - good[:, None], 0))
        cast = counts @ (votes != 0)
        new = (right + 0.9 * prior) / (cast + prior)
        share = (counts @ good + 2 / 3 * prior) / (counts.sum() + prior)
        if np.abs(new - accuracy).max() < 1e-9:
            break
        accuracy = new
    return float(share), np.clip(accuracy, 0.5, 1 - 1e-6)


def posterior(votes: np.ndarray, share: float, accuracy: np.ndarray) -> np.ndarray:
    """Probability that documents with these votes are good."""
    logit = np.log(share / (1 - share)) + votes @ np.log(accuracy / (1 - accuracy))
    return 1 / (1 + np.exp(-np.clip(logit, -500, 500)))


def good_probability(measured: DataFrame, stats: str) -> Column:
    """The posterior of each row, with rules fitted on all rows of ``measured``.

    Only the counts of vote patterns reach the driver: at most three to the power of six.
    """
    votes = rule_votes(stats)
    patterns = measured.groupBy(*[v.alias(n) for n, v in votes.items()]).count().collect()
    if not patterns:
        return F.lit(0.0)
    table = np.array(patterns, np.float64)
    share, accuracy = fit_rules(table[:, :-1], table[:, -1])
    logit = F.lit(float(np.log(share / (1 - share))))
    for weight, vote in zip(np.log(accuracy / (1 - accuracy)), votes.values()):
        logit = logit + vote * F.lit(float(weight))
    return 1 / (1 + F.exp(-logit))


def _failed(stats: str) -> Column:
    s = F.col(stats)
    return (s.n_words < 10) | (100 * s.n_repeat_words > 20 * s.n_words)


def assess_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   threshold: float = 0.5) -> DataFrame:
    """Measures and verdict of every document: id, the measures, ``probability``, ``base_failed``, ``kept``.

    A document with fewer than 10 words, or with over a fifth of its words in
    repeated windows, fails outright; the rules' posterior decides on the
    others. Null and empty texts have no words and fail. Repeated rows each
    get their row; an empty table gives an empty result.
    """
    measured = durable(docs.select(F.col(id_column).alias("doc_id"), stats_column(text_column).alias("stats")))
    probability = good_probability(measured, "stats")
    return measured.select("doc_id", "stats.*", probability.alias("probability"),
                           _failed("stats").alias("base_failed"),
                           (~_failed("stats") & (probability >= threshold)).alias("kept"))


def keep_good_documents(docs: DataFrame, text_column: str = "text", threshold: float = 0.5) -> DataFrame:
    """The documents that ``assess_quality`` keeps, with all columns of ``docs``.

    The texts are measured once to fit the rules and again to filter, which costs less than
    shuffling the texts to join them with their verdicts.
    """
    rows = docs.select(F.struct("*").alias("row"), stats_column(text_column).alias("stats"))
    probability = good_probability(rows, "stats")
    return rows.where(~_failed("stats") & (probability >= threshold)).select("row.*")
